"""Streaming ingest of landed feed lines.

Lines are read with the file source (new Parquet files under a landing folder,
in any order) and judged with the same rules as the batch ingest. Progress lives
in checkpoints under a work folder, so a stopped query resumes where it left
off: the file source never hands a committed file out twice, and every write
of a micro-batch carries the batch's tag, so a replayed batch is not written
twice.

Repeated deliveries of one position (fetch_id, page_no, line_no) are dropped within
each micro-batch and against what has landed for the batch's fetches. However late
a line arrives, it is kept.

* ``land_feed``: good lines of fetches without an error reply become typed fact
  rows in ``feed_facts``; bad lines go to ``feed_quarantine``. One query parses
  each line once and writes both tables per micro-batch with tagged appends.
* ``maintain_current_snapshot``: per requested year, a table equal to the good
  lines of the newest usable fetch (latest request, ties by fetch_id). A year's
  rows are replaced whole when a newer fetch lands; an older fetch never
  displaces a newer one, whatever the arrival order.
* ``maintain_current_totals``: lines, borrowers and amount per requested year
  and province over that same newest fetch.
"""

from __future__ import annotations

import contextlib
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from pantau.operators.join import broadcast_if_small, null_safe_condition
from pantau.schemas import FACT_COLUMNS, FACT_SCHEMA, FEED_RECORDS_SCHEMA, MONEY_SUM
from pantau.session import new_work_folder
from pantau.sinks.store import TableStore, is_folder
from pantau.sources.feed import POSITION, judge_lines, typed_fact_columns
from pantau.sources.tables import scan_table, table_path

LANDED_FACTS = "feed_facts"
QUARANTINE = "feed_quarantine"
TOTALLED = "fetch_positions"
SNAPSHOT = "current_snapshot"
SNAPSHOT_YEARS = "current_snapshot_years"
FETCH_TOTALS = "fetch_province_totals"
CURRENT_TOTALS = "current_totals"

# Landed fact rows: the line's position and arrival time, then the 16 columns.
LANDED_FACTS_SCHEMA = T.StructType(
    [f for f in FEED_RECORDS_SCHEMA.fields if f.name != "record"] + list(FACT_SCHEMA.fields))
# Quarantined lines: position, arrival time, the line as landed and the reason.
QUARANTINE_SCHEMA = T.StructType(
    list(FEED_RECORDS_SCHEMA.fields) + [T.StructField("reason", T.StringType())])
# Snapshot rows: the year and time of the fetch's request, then the landed fact row.
SNAPSHOT_SCHEMA = T.StructType(
    [T.StructField("req_year", T.IntegerType()), T.StructField("requested_at", T.TimestampType())]
    + LANDED_FACTS_SCHEMA.fields)
LANDING_SCHEMAS = {LANDED_FACTS: LANDED_FACTS_SCHEMA, QUARANTINE: QUARANTINE_SCHEMA}


def feed_line_stream(spark: SparkSession, landing: str, file_pattern: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of landed lines from Parquet files under ``landing``."""
    reader = spark.readStream.schema(FEED_RECORDS_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def _not_landed(store: TableStore, name: str, batch: DataFrame) -> DataFrame:
    """One line per position of the batch that table ``name`` does not hold yet."""
    lines = batch.dropDuplicates(POSITION)
    if not store.has_table(name):
        return lines
    fetches = [r[0] for r in lines.select("fetch_id").distinct().collect()]
    landed = store.read(name).where(F.col("fetch_id").isin(fetches)).select(*POSITION)
    return lines.join(landed, POSITION, "left_anti").select(*batch.columns)


def _usable_lookup(fetches: DataFrame) -> DataFrame:
    return broadcast_if_small(fetches.where(F.col("reply").isNull())
                              .select("fetch_id", "req_year", "requested_at"))


def _typed(judged: DataFrame, *extra: str) -> DataFrame:
    return judged.where(F.col("good")).select(*extra, *POSITION, "received_at",
                                              *typed_fact_columns())


def landing_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    """Write one micro-batch of judged lines: typed good lines of fetches without
    an error reply to ``feed_facts``, bad lines to ``feed_quarantine``.

    Both appends carry the batch's tag, so a replayed batch adds nothing twice.
    The batch is cached for its two writes, so each line is parsed once.
    """
    tag = f"batch-{batch_id}"
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        facts = (batch.where(F.col("good") & F.col("__usable"))
                 .select(*POSITION, "received_at", *typed_fact_columns()))
        bad = batch.where(~F.col("good")).select(*POSITION, "received_at", "record", "reason")
        # Laid out by fetch, so that a later batch searches only its own fetches for repeats.
        for name, lines in ((LANDED_FACTS, facts), (QUARANTINE, bad)):
            store.append(name, _not_landed(store, name, lines), tag=tag,
                         partition_by=["fetch_id"])
    finally:
        batch.unpersist()


def land_feed(lines: DataFrame, fetches: DataFrame, store: TableStore, checkpoint: str,
              available_now: bool = True):
    """Start the landing query; facts and quarantine go to ``store``."""
    judged = judge_lines(lines)
    usable = _usable_lookup(fetches).select("fetch_id", F.lit(True).alias("__usable"))
    marked = (judged.join(usable, "fetch_id", "left")
              .withColumn("__usable", F.coalesce(F.col("__usable"), F.lit(False))))
    writer = (marked.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: landing_batch(store, df, batch_id)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _newest_fetch_per_year(candidates: DataFrame) -> DataFrame:
    """(req_year, fetch_id) of the newest fetch among ``candidates``."""
    newest_first = Window.partitionBy("req_year").orderBy(F.col("requested_at").desc(),
                                                         F.col("fetch_id").desc())
    return (candidates.select("req_year", "fetch_id", "requested_at").distinct()
            .withColumn("__rank", F.row_number().over(newest_first))
            .where(F.col("__rank") == 1).select("req_year", "fetch_id"))


def snapshot_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    """Bring the snapshot of every year that a micro-batch of typed good lines touches
    up to date.

    A year's table is replaced when a newer fetch first appears, gains the batch's
    lines while the fetch stays the same, and ignores older fetches, so no batch
    rewrites what has landed. Writes carry the batch's tag: a replayed batch
    changes nothing twice.
    """
    tag = f"batch-{batch_id}"
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for row in _newest_fetch_per_year(batch).collect():
            name = _snapshot_table(row["req_year"])
            if store.latest_tag(name) == tag if store.has_table(name) else False:
                continue
            lines = batch.where(F.col("fetch_id") == F.lit(row["fetch_id"]))
            held = (store.read(name).select("requested_at", "fetch_id").limit(1).collect()
                    if store.has_table(name) else [])
            newest = lines.select("requested_at", "fetch_id").first()
            if not held or tuple(newest) > tuple(held[0]):
                store.publish(name, lines.dropDuplicates(POSITION), tag=tag)
            elif newest == held[0]:
                store.append(name, _not_landed(store, name, lines), tag=tag)
        years = batch.select("req_year").distinct()
        if store.has_table(SNAPSHOT_YEARS):
            years = years.exceptAll(store.read(SNAPSHOT_YEARS).distinct())
        if not years.isEmpty():
            store.append(SNAPSHOT_YEARS, years)
    finally:
        batch.unpersist()


def _snapshot_table(year) -> str:
    return f"{SNAPSHOT}_{'null' if year is None else year}"


def read_current_snapshot(store: TableStore) -> DataFrame:
    """The snapshot of every requested year, as one frame; no rows before any usable line."""
    if not store.has_table(SNAPSHOT_YEARS):
        return store.spark.createDataFrame([], SNAPSHOT_SCHEMA)
    years = sorted({r["req_year"] for r in store.read(SNAPSHOT_YEARS).collect()}, key=str)
    return reduce(DataFrame.unionByName, [store.read(_snapshot_table(y)) for y in years])


def maintain_current_snapshot(lines: DataFrame, fetches: DataFrame, store: TableStore,
                              checkpoint: str,
                              available_now: bool = True):
    """Start the query that keeps ``current_snapshot`` in ``store`` up to date."""
    judged = judge_lines(lines)
    typed = _typed(judged.join(_usable_lookup(fetches), "fetch_id", "inner"),
                   "req_year", "requested_at")
    writer = (typed.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: snapshot_batch(store, df, batch_id)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _add(a, b):
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


def totals_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    """Add one micro-batch to the per-(year, fetch, province) totals and
    republish the totals of each year's newest fetch.

    Idempotent per batch: a replayed batch whose sums are already merged skips
    the merge but still republishes the newest-fetch totals, so a failure
    between the two writes heals on the replay.
    """
    tag = f"batch-{batch_id}"
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if not store.has_table(FETCH_TOTALS) or store.latest_tag(FETCH_TOTALS) != tag:
            _merge_batch_totals(store, _not_landed(store, TOTALLED, batch), tag)
        store.append(TOTALLED, batch.select(*POSITION), tag=tag)
    finally:
        batch.unpersist()
    totals = store.read(FETCH_TOTALS)
    newest = _newest_fetch_per_year(totals)
    store.publish(CURRENT_TOTALS, totals.join(newest, ["req_year", "fetch_id"], "left_semi")
                  .select("req_year", "provinsi", "lines", "debitur", "penyaluran"))


def _merge_batch_totals(store: TableStore, batch: DataFrame, tag: str) -> None:
    keys = ["req_year", "fetch_id", "requested_at", "provinsi"]
    summed = batch.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("debitur").alias("debitur"),
        F.sum("penyaluran").cast(MONEY_SUM).alias("penyaluran"))
    if store.has_table(FETCH_TOTALS):
        old = store.read(FETCH_TOTALS)
        new = summed.select(*[F.col(c).alias(f"__n_{c}") for c in summed.columns])
        joined = old.join(new, null_safe_condition(old, new, [(k, f"__n_{k}") for k in keys]),
                          "full")
        summed = joined.select(
            *[F.coalesce(F.col(k), F.col(f"__n_{k}")).alias(k) if k != "provinsi" else
              F.when(F.col("req_year").isNotNull(), F.col(k)).otherwise(F.col(f"__n_{k}"))
              .alias(k) for k in keys],
            _add(F.col("lines"), F.col("__n_lines")).alias("lines"),
            _add(F.col("debitur"), F.col("__n_debitur")).alias("debitur"),
            _add(F.col("penyaluran"), F.col("__n_penyaluran")).cast(MONEY_SUM)
            .alias("penyaluran"))
    store.publish(FETCH_TOTALS, summed, tag=tag)


def maintain_current_totals(lines: DataFrame, fetches: DataFrame, store: TableStore,
                            checkpoint: str,
                            available_now: bool = True):
    """Start the query that keeps ``current_totals`` in ``store`` up to date."""
    judged = judge_lines(lines)
    typed = _typed(judged.join(_usable_lookup(fetches), "fetch_id", "inner"),
                   "req_year", "requested_at")
    writer = (typed.select("req_year", *POSITION, "requested_at", "provinsi", "debitur",
                           "penyaluran").writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: totals_batch(store, df, batch_id)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


@contextlib.contextmanager
def state_partitions(spark: SparkSession, partitions: int | None = None):
    """Run a block with ``spark.sql.shuffle.partitions`` set for new streaming
    queries, restoring the session's value afterwards.

    A stateful query fixes its number of state partitions when it first starts
    and keeps it across restarts. The default is the cluster's default
    parallelism, one state partition per core, rather than the session's
    batch-oriented setting.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions or spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def feed_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The lines landed under ``root`` as a stream, and the table of fetches."""
    path = table_path(root, "feed_records")
    lines = (feed_line_stream(spark, path) if is_folder(spark, path)
             else feed_line_stream(spark, root, path.rsplit("/", 1)[-1]))
    return lines, scan_table(spark, root, "feed_fetches")


def run_stream_feed_landing(spark: SparkSession, root: str, work: str | None = None
                            ) -> DataFrame:
    """Land every line available under ``root`` and return the landed facts."""
    work = work or new_work_folder(spark, "pantau-landing")
    store = TableStore(spark, f"{work}/tables", schemas=LANDING_SCHEMAS)
    lines, fetches = feed_inputs(spark, root)
    with state_partitions(spark):
        land_feed(lines, fetches, store, f"{work}/_checkpoint").awaitTermination()
    return store.read(LANDED_FACTS)


def run_stream_current_snapshot(spark: SparkSession, root: str, work: str | None = None
                                ) -> DataFrame:
    """Keep the snapshot over every line available under ``root``; return it."""
    work = work or new_work_folder(spark, "pantau-snapshot")
    store = TableStore(spark, f"{work}/tables")
    lines, fetches = feed_inputs(spark, root)
    with state_partitions(spark):
        maintain_current_snapshot(lines, fetches, store,
                                  f"{work}/_checkpoint").awaitTermination()
    return read_current_snapshot(store).select("req_year", *POSITION, *FACT_COLUMNS)


def run_stream_current_totals(spark: SparkSession, root: str, work: str | None = None
                              ) -> DataFrame:
    """Keep the running totals over every line available under ``root``."""
    work = work or new_work_folder(spark, "pantau-totals")
    store = TableStore(spark, f"{work}/tables")
    lines, fetches = feed_inputs(spark, root)
    with state_partitions(spark):
        maintain_current_totals(lines, fetches, store,
                                f"{work}/_checkpoint").awaitTermination()
    return store.read(CURRENT_TOTALS)
