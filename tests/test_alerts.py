"""Alerts for incomplete fetches: exact in any order of arrival, and each raised once."""

from __future__ import annotations

import datetime as dt

import pytest

from pantau.plans import feed
from pantau.streaming import alerts
from tests.helpers import assert_matches_sql

DAY = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alerts_match_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_matches_sql(alerts.run_stream_incomplete_fetches(spark, root), root,
                       alerts.STREAM_INCOMPLETE_FETCHES_SQL)


def test_completeness_still_matches_sql(spark, data_dir):
    root = f"{data_dir}/odd"
    assert_matches_sql(feed.feed_completeness(spark, root), root, feed.FEED_COMPLETENESS_SQL)
