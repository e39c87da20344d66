"""Replace the current-year fact table with the run date's feed snapshot.

The fetch used is the one for the run date (cod) and its year requested last.
It is judged before anything is replaced: an error reply, a missing fetch, or
an empty fetch (reply '[]' or no good line, unless ``allow_empty``) raises
FeedRejected and leaves the table as it was. Good lines become the new table
whole, stored by year so that year filters prune folders; bad lines go to
the ``feed_quarantine`` table with their position.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantau.functions.scalar import run_date_parts
from pantau.jobs.common import store_over
from pantau.schemas import FACT_COLUMNS
from pantau.sinks.store import TableStore
from pantau.sources.feed import EMPTY_REPLY, POSITION, choose_fetch, judge_lines, typed_fact_columns

CURRENT = "disbursements_current"
QUARANTINE = "feed_quarantine"


class FeedRejected(RuntimeError):
    """The run date's fetch failed or is empty; nothing was replaced."""


def refresh_current(store: TableStore, fetches: DataFrame, records: DataFrame,
                    as_of=None, allow_empty: bool = False) -> int:
    """Publish the run date's good feed lines as the current-year table.

    Returns the new version of the table. The chosen fetch's lines are read
    with a literal fetch_id filter (pushed into the Parquet scan) and judged
    once; the judged lines are cached for the two writes. A stopped run
    commits nothing, and a rerun publishes the same table again.
    """
    cod, year = run_date_parts(as_of)
    chosen = choose_fetch(fetches, as_of)
    if chosen is None:
        raise FeedRejected(f"no fetch for run date {cod} and year {year}")
    reply = chosen["reply"]
    if reply is not None and reply != EMPTY_REPLY:
        raise FeedRejected(f"fetch {chosen['fetch_id']} failed: {reply[:200]!r}")
    lines = records.where(F.col("fetch_id") == F.lit(chosen["fetch_id"]))
    judged = judge_lines(lines.select(*POSITION, "record")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = judged.where(F.col("good")).select(*typed_fact_columns())
        if reply == EMPTY_REPLY:
            good = good.limit(0)
        has_rows = good.limit(1).count() > 0
        if not has_rows and not allow_empty:
            raise FeedRejected(f"fetch {chosen['fetch_id']} holds no good line")
        bad = judged.where(~F.col("good")).select(*POSITION, "record", "reason")
        # Tagged with the fetch, so a rerun for the same fetch adds nothing twice.
        store.append(QUARANTINE, bad, tag=f"fetch-{chosen['fetch_id']}")
        return store.publish(CURRENT, good.select(*FACT_COLUMNS), partition_by=["tahun"])
    finally:
        judged.unpersist()


def run_refresh_current(spark: SparkSession, root: str, as_of=None, allow_empty: bool = False,
                        warehouse: str | None = None) -> DataFrame:
    """Ingest over the tables under ``root``; returns the current-year table
    after the job. A rejected fetch raises FeedRejected and leaves the table as it was."""
    store = store_over(spark, root, warehouse)
    refresh_current(store, store.read("feed_fetches"), store.read("feed_records"),
                    as_of, allow_empty)
    return store.read(CURRENT)
