"""Refresh jobs: rejection before replacement, all-or-nothing publishing,
reruns, merges and job flags."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pantau.jobs import dashboard as dashboard_jobs
from pantau.jobs.common import store_over
from pantau.operators.join import DuplicateKeyError
from pantau.operators.merge import update_matched, upsert
from pantau.schemas import (
                            FEED_FETCHES_SCHEMA, FEED_RECORDS_SCHEMA)
from tests.helpers import  rows_of

CUT_OFF = dt.datetime(2026, 12, 31)


def _feed(spark, replies_and_lines):
    """Made-up fetches for 2026-12-31 with the given replies and line bodies."""
    fetches, records = [], []
    for i, (reply, lines) in enumerate(replies_and_lines):
        fid = 100 + i
        fetches.append((fid, CUT_OFF.date(), 2026, CUT_OFF + dt.timedelta(minutes=i), reply,
                        "feed.example.invalid"))
        for n, body in enumerate(lines):
            records.append((fid, n // 1000, n % 1000, CUT_OFF, body))
    return (spark.createDataFrame(fetches, FEED_FETCHES_SCHEMA),
            spark.createDataFrame(records, FEED_RECORDS_SCHEMA))


def _line(i):
    return ('{"bulan":"3","debitur":"%d","jk":"P","penyaluran":"%d.50","tahun":2026,'
            '"provinsi":"Aceh"}' % (i, i))


def test_keyed_merges_match_nulls_and_let_nulls_overwrite(spark):
    target = spark.createDataFrame([(None, 1, 1.0), ("", 2, 2.0), ("a", 3, 3.0)],
                                   "k string, v int, w double")
    updates = spark.createDataFrame([(None, 10, None), ("b", 20, 20.0)],
                                    "k string, v int, w double")
    assert rows_of(update_matched(target, updates, ["k"])) == rows_of(
        spark.createDataFrame([(None, 10, None), ("", 2, 2.0), ("a", 3, 3.0)], target.schema))
    assert rows_of(upsert(target, updates, ["k"])) == rows_of(spark.createDataFrame(
        [(None, 10, None), ("", 2, 2.0), ("a", 3, 3.0), ("b", 20, 20.0)], target.schema))
    with pytest.raises(DuplicateKeyError):
        update_matched(target, updates.unionByName(updates), ["k"]).collect()


def test_dashboard_refresh_changes_nothing_on_repeated_coordinates(spark, data_dir, work):
    store = store_over(spark, f"{data_dir}/odd", work)
    with pytest.raises(DuplicateKeyError):
        dashboard_jobs.refresh_dashboard(store, "all", CUT_OFF)
    for name in ("targets", "dashboard_totals", "dashboard_map"):
        assert store.latest_version(name) == 0


def test_dashboard_refresh_for_a_year_keeps_lifetime_totals(spark, sf001, work):
    store = store_over(spark, sf001, work)
    before = store.read("dashboard_totals").first()
    dashboard_jobs.refresh_dashboard(store, 2026, CUT_OFF)
    after = store.read("dashboard_totals").first()
    assert (after["total_debitur"], after["total_penyaluran"]) == \
        (before["total_debitur"], before["total_penyaluran"])
    assert after["moddate"] == CUT_OFF
    dashboard_jobs.refresh_dashboard(store, 2026, CUT_OFF)
    assert store.read("dashboard_totals").first() == after
