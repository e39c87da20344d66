"""Job flags: run a refresh only while its flag is idle.

``job_flags`` holds (type, status) rows, status '0' idle and '1' busy. The
dispatcher publishes the busy flag before the job starts, runs it, and
publishes the idle flag after it completes; a job that fails or is stopped
leaves its flag busy, and a busy job is skipped. The busy flag is committed
conditionally on the flag table's version, so two dispatchers racing for the
same idle job cannot both start it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantau.functions.scalar import ALL_YEARS
from pantau.jobs.charts import refresh_charts
from pantau.jobs.common import store_over
from pantau.jobs.dashboard import refresh_dashboard
from pantau.jobs.ingest import refresh_current
from pantau.sinks.store import CommitConflict, TableStore

FLAGS = "job_flags"
IDLE, BUSY = "0", "1"

# Job names as stored in job_flags.
INGEST_CURRENT = "ingest_current"
DASHBOARD = "dashboard"
DASHBOARD_CHART = "dashboard_chart"
DAILY_DISBURSEMENT = "daily_disbursement"


def _set_status(flags: DataFrame, job: str | None, status: str) -> DataFrame:
    hit = F.lit(True) if job is None else (F.col("type") == F.lit(job))
    return flags.select("type", F.when(hit, F.lit(status)).otherwise(F.col("status"))
                        .alias("status"))


def dispatch_job(store: TableStore, job: str, jobs: Mapping[str, Callable[[], object]]
                 ) -> DataFrame:
    """Run ``jobs[job]`` when some flag row of that type is idle.

    Returns the flag table after the dispatch with a ``ran`` column, true on the
    rows of ``job`` when it ran. Unknown job names run nothing.
    """
    flags = store.read(FLAGS)
    if job not in jobs or not _change_status(store, job, BUSY, only_from=IDLE):
        return flags.withColumn("ran", F.lit(False))
    jobs[job]()
    _change_status(store, job, IDLE)
    return store.read(FLAGS).withColumn("ran", F.col("type") == F.lit(job))


def _change_status(store: TableStore, job: str, status: str, only_from: str | None = None
                   ) -> bool:
    """Set the flag of ``job`` in the newest flag table, leaving all others as they are.

    Starts again when another job changed its flag meanwhile. With ``only_from``
    nothing changes, and the result is false, unless some row has that status.
    """
    while True:
        base = store.latest_version(FLAGS)
        flags = store.read(FLAGS, base)
        if only_from is not None and flags.where(
                (F.col("type") == F.lit(job)) & (F.col("status") == F.lit(only_from))).isEmpty():
            return False
        try:
            store.publish(FLAGS, _set_status(flags, job, status), expected_version=base)
            return True
        except CommitConflict:
            continue


def reset_job_flags(store: TableStore) -> int:
    """Set every flag to idle so that jobs left busy by a stopped run can run."""
    return store.rewrite(FLAGS, lambda flags: _set_status(flags, None, IDLE))


def standard_jobs(store: TableStore, year=ALL_YEARS, as_of=None
                  ) -> dict[str, Callable[[], object]]:
    """The refresh jobs under their flag names. The daily job has no data work:
    its feed call returns nothing to store."""
    return {
        INGEST_CURRENT: lambda: refresh_current(store, store.read("feed_fetches"),
                                                store.read("feed_records"), as_of),
        DASHBOARD: lambda: refresh_dashboard(store, year, as_of),
        DASHBOARD_CHART: lambda: refresh_charts(store, year),
        DAILY_DISBURSEMENT: lambda: None,
    }


def run_dispatch_job(spark: SparkSession, root: str, job: str = DASHBOARD, year=ALL_YEARS,
                     as_of=None, warehouse: str | None = None) -> DataFrame:
    """Dispatch ``job`` over the tables under ``root``; returns the flags."""
    store = store_over(spark, root, warehouse)
    return dispatch_job(store, job, standard_jobs(store, year, as_of))


def run_reset_job_flags(spark: SparkSession, root: str,
                        warehouse: str | None = None) -> DataFrame:
    """Flag reset over the tables under ``root``; returns the flags."""
    store = store_over(spark, root, warehouse)
    reset_job_flags(store)
    return store.read(FLAGS)


# The flags after the reset, and after dispatching the dashboard refresh.
RESET_JOB_FLAGS_SQL = "SELECT type, '0' AS status FROM job_flags"
DISPATCH_JOB_SQL = """
SELECT type, status,
       COALESCE(type = 'dashboard', FALSE)
       AND EXISTS (SELECT 1 FROM job_flags WHERE type = 'dashboard' AND status = '0') AS ran
FROM job_flags
"""
