"""Alerts for fetches of the feed that stay incomplete.

The service announces how many lines every page of a fetch has. A fetch has a waiting time
after its request; lines received later do not count. Landed lines are counted as a stream:
every micro-batch adds one row per fetch and page, and no line is read twice.

Files may arrive in any order, so one micro-batch cannot tell whether a fetch is complete.
An alert is therefore raised between two runs of the stream: once all files that had landed
by some moment are counted, every fetch whose waiting time ended before that moment can be
judged for good. Raised alerts are kept in a table, and a restart raises none of them again.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pantau.operators.join import broadcast_if_small
from pantau.session import new_work_folder
from pantau.sinks.store import TableStore
from pantau.sources.feed import compared_with_announced
from pantau.sources.tables import scan_table
from pantau.streaming.feed import feed_inputs, state_partitions

LINE_COUNTS = "feed_line_counts"
ALERTS = "incomplete_fetches"
ALERT_SCHEMAS = {
    LINE_COUNTS: T.StructType([T.StructField("fetch_id", T.LongType()),
                               T.StructField("page_no", T.IntegerType()),
                               T.StructField("landed", T.LongType())]),
    ALERTS: T.StructType([T.StructField("fetch_id", T.LongType()), T.StructField("cod", T.DateType()),
                          T.StructField("deadline", T.TimestampType()),
                          T.StructField("announced_records", T.LongType()),
                          T.StructField("landed_records", T.LongType()),
                          T.StructField("missing_records", T.LongType())])}
#: Hours that a fetch may take, until the next nightly run.
WAIT_HOURS = 24


def deadline(wait_hours: int) -> Column:
    """When the waiting time of a fetch is over."""
    return F.col("requested_at") + F.make_dt_interval(hours=F.lit(wait_hours))


def read_or_empty(store: TableStore, name: str) -> DataFrame:
    """Table ``name``, without rows as long as nothing was written to it."""
    if store.has_table(name):
        return store.read(name)
    return store.spark.createDataFrame([], ALERT_SCHEMAS[name])


def count_lines(lines: DataFrame, fetches: DataFrame, store: TableStore, checkpoint: str,
                wait_hours: int = WAIT_HOURS):
    """Start counting the lines in time of every fetch and page that have landed by now.

    The query ends when all of them are counted; started again, it goes on from there. A
    batch that runs twice after a failure carries the same tag and is added once.
    """
    due = broadcast_if_small(fetches.select("fetch_id", deadline(wait_hours).alias("deadline"))
                             .distinct())
    in_time = (lines.join(due, "fetch_id").where("received_at <= deadline")
               .select("fetch_id", "page_no"))

    def add(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("fetch_id", "page_no").agg(F.count(F.lit(1)).alias("landed"))
        store.append(LINE_COUNTS, counts, tag=f"batch-{batch_id}")

    return (in_time.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
            .trigger(availableNow=True).start())


def raise_alerts(fetches: DataFrame, pages: DataFrame, store: TableStore,
                 counted_until: dt.datetime | None = None, wait_hours: int = WAIT_HOURS) -> int:
    """Add an alert for each incomplete fetch that has none yet; returns how many are new.

    Only fetches whose waiting time ended before ``counted_until`` are judged, all without
    one. Lines that had landed by then must have been counted.
    """
    open_fetches = fetches.withColumn("deadline", deadline(wait_hours))
    if counted_until is not None:
        open_fetches = open_fetches.where(F.col("deadline") < F.lit(counted_until))
    raised = read_or_empty(store, ALERTS).select("fetch_id")
    open_fetches = open_fetches.join(raised, "fetch_id", "left_anti")
    landed = read_or_empty(store, LINE_COUNTS).groupBy("fetch_id", "page_no").agg(
        F.sum("landed").alias("landed"))
    new = (compared_with_announced(open_fetches, landed, pages).where("missing_records > 0")
           .select(*ALERT_SCHEMAS[ALERTS].names).persist())
    try:
        if count := new.count():
            store.append(ALERTS, new)
        return count
    finally:
        new.unpersist()


def watch_fetches(lines: DataFrame, fetches: DataFrame, pages: DataFrame, store: TableStore,
                  checkpoint: str, wait_hours: int = WAIT_HOURS, pause_seconds: float = 60,
                  until: dt.datetime | None = None) -> None:
    """Count landed lines and raise due alerts, again and again, up to the time ``until``."""
    while True:
        now = dt.datetime.now(dt.timezone.utc)
        count_lines(lines, fetches, store, checkpoint, wait_hours).awaitTermination()
        raise_alerts(fetches, pages, store, now, wait_hours)
        if until is not None and now >= until:
            return
        time.sleep(pause_seconds)


def run_stream_incomplete_fetches(spark: SparkSession, root: str, work: str | None = None
                                  ) -> DataFrame:
    """Alerts over every line available under ``root``, with all waiting times over."""
    work = work or new_work_folder(spark, "pantau-alerts")
    store = TableStore(spark, f"{work}/tables", schemas=ALERT_SCHEMAS)
    lines, fetches = feed_inputs(spark, root)
    with state_partitions(spark):
        count_lines(lines, fetches, store, f"{work}/_checkpoint").awaitTermination()
    raise_alerts(fetches, scan_table(spark, root, "feed_pages"), store)
    return read_or_empty(store, ALERTS)


STREAM_INCOMPLETE_FETCHES_SQL = """
WITH due AS (SELECT fetch_id, cod, requested_at + INTERVAL 24 HOUR AS deadline FROM feed_fetches),
landed AS (
    SELECT r.fetch_id, r.page_no, COUNT(*) AS n
    FROM feed_records r JOIN (SELECT DISTINCT fetch_id, deadline FROM due) d USING (fetch_id)
    WHERE r.received_at <= d.deadline GROUP BY ALL),
announced AS (
    SELECT p.fetch_id, SUM(announced_records)::BIGINT AS announced,
           SUM(GREATEST(announced_records - COALESCE(n, 0), 0))::BIGINT AS missing
    FROM feed_pages p LEFT JOIN landed l ON l.fetch_id = p.fetch_id AND l.page_no = p.page_no
    GROUP BY p.fetch_id)
SELECT fetch_id, cod, deadline, announced AS announced_records,
       COALESCE((SELECT SUM(n) FROM landed l WHERE l.fetch_id = due.fetch_id), 0)::BIGINT
           AS landed_records, missing AS missing_records
FROM due JOIN announced USING (fetch_id) WHERE missing > 0
"""
