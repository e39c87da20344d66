"""The nightly run: ingest the run date's feed, then refresh everything built on it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from pantau.jobs.charts import CHART, refresh_charts_all_years
from pantau.jobs.common import store_over
from pantau.jobs.dashboard import refresh_dashboard
from pantau.jobs.ingest import FeedRejected, refresh_current
from pantau.sinks.store import TableStore

LOG = logging.getLogger(__name__)


def nightly_refresh(store: TableStore, as_of=None) -> dict[str, Exception]:
    """Ingest, then refresh headline figures, targets, map and charts.

    A rejected fetch leaves the current-year table as it was, and the refreshes use
    that. The charts are refreshed even if the dashboard refresh fails. Returns the
    error of each step that failed; a rerun gives the same tables.
    """
    failed: dict[str, Exception] = {}
    try:
        refresh_current(store, store.read("feed_fetches"), store.read("feed_records"), as_of)
    except FeedRejected as error:
        failed["ingest"] = error
    try:
        refresh_dashboard(store, as_of=as_of)
    except Exception as error:
        failed["dashboard"] = error
    refresh_charts_all_years(store)
    for step, error in failed.items():
        LOG.warning("nightly refresh: %s failed: %s", step, error)
    return failed


def run_nightly_refresh(spark: SparkSession, root: str, as_of=None,
                        warehouse: str | None = None) -> DataFrame:
    """Nightly run over the tables under ``root``; returns the chart table after it."""
    store = store_over(spark, root, warehouse)
    nightly_refresh(store, as_of)
    return store.read(CHART)
