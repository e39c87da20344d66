"""Changes between feed snapshots, compared with counts of the landed rows in plain Python.

The other reports over time are compared with their SQL in test_oracle.py.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pantau.plans import feed, trends
from pantau.schemas import FACT_COLUMNS, FEED_FETCHES_SCHEMA, FEED_RECORDS_SCHEMA
from pantau.sources.tables import scan_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_changes_explain_the_difference_between_snapshots(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = feed.conform_feed_records(spark, root).select("fetch_id", *FACT_COLUMNS).collect()
    held = defaultdict(Counter)
    for row in rows:
        held[row["fetch_id"]][tuple(row)[1:]] += 1
    newest = {}
    for f in sorted(scan_table(spark, root, "feed_fetches").distinct().collect(),
                    key=lambda f: (f["requested_at"], f["fetch_id"])):
        newest[f["req_year"], f["cod"]] = f
    expected, last = Counter(), {}
    for (year, cod), f in sorted(newest.items()):
        if f["reply"] is not None or not held[f["fetch_id"]]:
            continue
        if year in last:
            previous, before = last[year]
            after = held[f["fetch_id"]]
            expected.update((year, cod, previous, *row, before[row], after[row])
                            for row in before.keys() | after.keys() if before[row] != after[row])
        last[year] = cod, held[f["fetch_id"]]
    assert Counter(map(tuple, trends.feed_snapshot_changes(spark, root).collect())) == expected


def test_withdrawn_and_repeated_lines(spark):
    day = dt.datetime(2026, 12, 1)
    # Made-up fetches: the second failed, so the third is compared with the first.
    fetches = spark.createDataFrame(
        [(i, (day + dt.timedelta(days=i)).date(), 2026, day, reply, "x")
         for i, reply in ((1, None), (2, "NOK"), (3, None))], FEED_FETCHES_SCHEMA)
    lines = {1: ["Aceh", "Bali", "Bali"], 2: ["Riau"], 3: ["Bali", "Jambi"]}
    records = spark.createDataFrame(
        [(i, 0, n, day, f'{{"provinsi":"{name}","debitur":"1"}}')
         for i, names in lines.items() for n, name in enumerate(names)], FEED_RECORDS_SCHEMA)
    got = trends.feed_snapshot_changes_plan(fetches, records).select(
        F.dayofmonth("previous_cod"), F.dayofmonth("cod"), "provinsi", "copies_before", "copies_after")
    assert sorted(map(tuple, got.collect())) == [
        (2, 4, "Aceh", 1, 0), (2, 4, "Bali", 2, 1), (2, 4, "Jambi", 0, 1)]
