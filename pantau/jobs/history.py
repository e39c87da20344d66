"""Keep the history table complete: archive an ending year, replace a past one."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantau.functions.scalar import blank_to_null, run_date_parts
from pantau.jobs.common import store_over
from pantau.jobs.ingest import CURRENT, QUARANTINE, FeedRejected
from pantau.schemas import FACT_COLUMNS
from pantau.sinks.store import CommitConflict, TableStore
from pantau.sources.feed import POSITION, judge_lines, newest_fetch, typed_fact_columns

HISTORY = "disbursements_history"


def archive_current_year(store: TableStore, as_of=None) -> bool:
    """Move all rows of the current-year table into history; false if nothing moved.

    Runs before the first ingest of the run date's year, which replaces the table. If
    rows of that year are there, the ingest has already happened and nothing moves. The
    append to history is tagged with the version that it moves, so a run after a stop
    between the two writes only empties the current-year table.
    """
    _, year = run_date_parts(as_of)
    version = store.latest_version(CURRENT)
    ending = store.read(CURRENT, version)
    if ending.isEmpty() or not ending.where(F.col("tahun") == F.lit(year)).isEmpty():
        return False
    tag = f"archive-{CURRENT}-{version}"
    while not store.has_tag(HISTORY, tag):
        try:
            store.append(HISTORY, ending, tag=tag)
        except CommitConflict:
            continue
    store.publish(CURRENT, ending.limit(0), expected_version=version)
    return True


def backfill_history_year(store: TableStore, fetches: DataFrame, records: DataFrame, year: int
                          ) -> int:
    """Replace one year of history with the newest feed snapshot requested for it.

    Good lines of that year become its rows; the snapshot's other lines go to the
    quarantine table. A missing, failed or empty snapshot raises FeedRejected and
    leaves history as it was. Returns the new version.
    """
    chosen = newest_fetch(fetches.where(F.col("req_year") == F.lit(year)))
    if chosen is None or chosen["reply"] is not None:
        raise FeedRejected(f"no usable fetch for year {year}")
    lines = records.where(F.col("fetch_id") == F.lit(chosen["fetch_id"]))
    of_year = blank_to_null(F.col("tahun")).try_cast("int") == F.lit(year)
    judged = (judge_lines(lines.select(*POSITION, "record"))
              .withColumn("usable", F.coalesce(F.col("good") & of_year, F.lit(False)))
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        usable = judged.where("usable").select(*typed_fact_columns()).select(*FACT_COLUMNS)
        if usable.isEmpty():
            raise FeedRejected(f"fetch {chosen['fetch_id']} holds no good line of {year}")
        reason = F.when(F.col("good"), F.lit("other year")).otherwise(F.col("reason"))
        tag = f"backfill-{chosen['fetch_id']}"
        if not store.has_tag(QUARANTINE, tag):
            store.append(QUARANTINE, judged.where("NOT usable").select(
                *POSITION, "record", reason.alias("reason")), tag=tag)
        others = ~F.col("tahun").eqNullSafe(F.lit(year))
        return store.rewrite(HISTORY, lambda stored: stored.where(others).unionByName(usable))
    finally:
        judged.unpersist()


def run_archive_current_year(spark: SparkSession, root: str, as_of="2027-01-01",
                             warehouse: str | None = None) -> DataFrame:
    """Archive over the tables under ``root``; returns history after the job."""
    store = store_over(spark, root, warehouse)
    archive_current_year(store, as_of)
    return store.read(HISTORY)


def run_backfill_history_year(spark: SparkSession, root: str, year: int = 2025,
                              warehouse: str | None = None) -> DataFrame:
    """Back-fill of ``year`` over the tables under ``root``; returns history after it."""
    store = store_over(spark, root, warehouse)
    backfill_history_year(store, store.read("feed_fetches"), store.read("feed_records"), year)
    return store.read(HISTORY)


# History after the archive job, when no row of the new year has been ingested.
ARCHIVE_CURRENT_YEAR_SQL = f"""
SELECT {", ".join(FACT_COLUMNS)} FROM disbursements_history
UNION ALL SELECT {", ".join(FACT_COLUMNS)} FROM disbursements_current
"""
