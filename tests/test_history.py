"""Archive, back-fill and nightly run: reruns, stops and overlapping writers."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from pantau.jobs import charts as chart_jobs
from pantau.jobs.common import store_over
from pantau.jobs.ingest import CURRENT
from pantau.jobs.nightly import nightly_refresh
from pantau.schemas import FEED_FETCHES_SCHEMA, FEED_RECORDS_SCHEMA
from tests.helpers import rows_of

NEW_YEAR = dt.datetime(2027, 1, 1)


ARCHIVED = [(0, 3), (0, 3), (2024, 1), (2025, 2), (2026, 4)]


def _snapshot(spark, reply, *lines):
    """A made-up fetch of 2025, newer than a failed one, with the given lines."""
    fetches = [(1, NEW_YEAR.date(), 2025, NEW_YEAR, "NOK", "feed.example.invalid"),
               (2, NEW_YEAR.date(), 2025, NEW_YEAR + dt.timedelta(hours=1), reply,
                "feed.example.invalid")]
    records = [(2, 1, n, NEW_YEAR, line) for n, line in enumerate(lines)]
    return (spark.createDataFrame(fetches, FEED_FETCHES_SCHEMA),
            spark.createDataFrame(records, FEED_RECORDS_SCHEMA))


def test_nightly_run_refreshes_charts_from_the_new_table(spark, sf001, odd, work):
    as_of = dt.datetime(2026, 12, 31)
    store = store_over(spark, sf001, f"{work}/full")
    assert nightly_refresh(store, as_of) == {}
    charts = rows_of(store.read("dashboard_chart"))
    assert store.latest_version("dashboard_totals") == store.latest_version(CURRENT) == 1
    chart_jobs.refresh_charts_all_years(store)
    assert rows_of(store.read("dashboard_chart")) == charts

    store = store_over(spark, odd, f"{work}/odd")
    assert "dashboard" in nightly_refresh(store, as_of)
    assert store.latest_version("dashboard_chart") == 1
