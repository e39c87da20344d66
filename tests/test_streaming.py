"""Streaming ingest: lines arrive as files in any order, the queries stop and
restart, and the results equal the batch computation over all lines."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pantau.plans import feed
from pantau.sources.tables import scan_table
from pantau.streaming import feed as streaming


def _land_files(root: str, landing: str, parts: int = 4) -> list[str]:
    """Split the landed lines into ``parts`` files, newest arrivals first."""
    os.makedirs(landing, exist_ok=True)
    table = pq.read_table(f"{root}/feed_records.parquet")
    order = pc.sort_indices(table, sort_keys=[("received_at", "descending")])
    table = table.take(order)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{landing}/lines-{i}.parquet"
        paths.append(path)
        pq.write_table(table.slice(i * size, size), path)
    return paths


def _stage(paths, landing, upto):
    os.makedirs(landing, exist_ok=True)
    for p in paths[:upto]:
        target = f"{landing}/{p.rsplit('/', 1)[1]}"
        if not os.path.exists(target):
            os.link(p, target)


@pytest.fixture()
def staged(sf001, work):
    paths = _land_files(sf001, f"{work}/all")
    return paths, f"{work}/landing"


def _expected_snapshot(spark, root):
    conformed = feed.conform_feed_records(spark, root)
    fetches = scan_table(spark, root, "feed_fetches").where(F.col("reply").isNull())
    usable = conformed.join(fetches.select("fetch_id", "requested_at"), "fetch_id")
    newest = (usable.groupBy("req_year")
              .agg(F.max(F.struct("requested_at", "fetch_id")).alias("m"))
              .select("req_year", F.col("m.fetch_id").alias("fetch_id")))
    return usable.join(newest, ["req_year", "fetch_id"], "left_semi"), usable


def test_very_late_and_repeated_lines_from_a_folder_are_landed_once(spark, work):
    import datetime as dt
    day = dt.datetime(2026, 12, 1)
    schema = "fetch_id bigint, page_no int, line_no int, received_at timestamp, record string"
    table = f"{work}/in/feed_records.parquet"
    fetches = "fetch_id bigint, cod date, req_year int, requested_at timestamp, reply string, endpoint string"
    spark.createDataFrame([(1, day.date(), 2026, day, None, "x")], fetches).write.parquet(
        f"{work}/in/feed_fetches.parquet")

    def land(days_back: int, *lines: int) -> None:
        at = day - dt.timedelta(days=days_back)
        spark.createDataFrame([(1, 1, n, at, f'{{"bulan":7,"provinsi":"Aceh","debitur":{n}}}')
                               for n in lines], schema).write.mode("append").parquet(table)

    runs = {"facts": streaming.run_stream_feed_landing,
            "snapshot": streaming.run_stream_current_snapshot,
            "totals": streaming.run_stream_current_totals}
    land(0, 1, 2)
    for name, run in runs.items():
        run(spark, f"{work}/in", f"{work}/{name}")
    land(90, 2, 3)
    got = {name: run(spark, f"{work}/in", f"{work}/{name}") for name, run in runs.items()}
    assert sorted(r["line_no"] for r in got["facts"].collect()) == [1, 2, 3]
    assert sorted(r["line_no"] for r in got["snapshot"].collect()) == [1, 2, 3]
    assert [(r["lines"], r["debitur"]) for r in got["totals"].collect()] == [(3, 6)]


def test_an_empty_feed_gives_no_rows(spark, work):
    from pantau.schemas import FEED_FETCHES_SCHEMA, FEED_RECORDS_SCHEMA
    from tests.helpers import write_tables
    root = write_tables(spark, f"{work}/in", {
        "feed_fetches": spark.createDataFrame([], FEED_FETCHES_SCHEMA),
        "feed_records": spark.createDataFrame([], FEED_RECORDS_SCHEMA).coalesce(1)})
    for run in (streaming.run_stream_feed_landing, streaming.run_stream_current_snapshot,
                streaming.run_stream_current_totals):
        assert run(spark, root).collect() == []
