"""Feed reports over the landed fetches and lines under a table root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pantau.sources.feed import (conform_feed_records_plan, daily_disbursement_plan,
                                 feed_completeness_plan,
                                 feed_fetch_choice_plan, quarantine_plan, read_feed_plan,
                                 validate_feed_plan)
from pantau.sources.tables import scan_table


def _feed(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return (scan_table(spark, root, "feed_fetches"),
            scan_table(spark, root, "feed_records", balanced=True))


def read_feed(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Lines of the run date's fetch with the 16 fact fields as text."""
    return read_feed_plan(*_feed(spark, root), as_of)


def validate_feed(spark: SparkSession, root: str) -> DataFrame:
    """Verdict (failed, empty, ok) and line counts for every fetch."""
    return validate_feed_plan(*_feed(spark, root))


def feed_fetch_choice(spark: SparkSession, root: str) -> DataFrame:
    """Retries per run date and year and the fetch an ingest would use."""
    return feed_fetch_choice_plan(*_feed(spark, root))


def conform_feed_records(spark: SparkSession, root: str) -> DataFrame:
    """All good landed lines as typed fact rows."""
    return conform_feed_records_plan(*_feed(spark, root))


def quarantine_feed_records(spark: SparkSession, root: str) -> DataFrame:
    """All landed lines that cannot become fact rows, with a reason."""
    return quarantine_plan(scan_table(spark, root, "feed_records", balanced=True))


def daily_disbursement(spark: SparkSession, root: str) -> DataFrame:
    """Totals of each run date's usable feed snapshot and the change since the
    previous run date: the daily disbursement view."""
    return daily_disbursement_plan(*_feed(spark, root))


def feed_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Announced, landed and missing lines of every fetch."""
    return feed_completeness_plan(scan_table(spark, root, "feed_fetches"),
                                  scan_table(spark, root, "feed_records"),
                                  scan_table(spark, root, "feed_pages"))


FEED_COMPLETENESS_SQL = """
WITH landed AS (SELECT fetch_id, page_no, COUNT(*) AS n FROM feed_records GROUP BY ALL),
pages AS (
    SELECT p.fetch_id, SUM(announced_records)::BIGINT AS announced,
           SUM(GREATEST(announced_records - COALESCE(n, 0), 0))::BIGINT AS missing
    FROM feed_pages p LEFT JOIN landed l ON p.fetch_id = l.fetch_id AND p.page_no = l.page_no
    GROUP BY p.fetch_id)
SELECT f.fetch_id, cod, req_year, announced AS announced_records,
       (SELECT COUNT(*) FROM feed_records r WHERE r.fetch_id = f.fetch_id) AS landed_records,
       missing AS missing_records, missing = 0 AS complete
FROM feed_fetches f LEFT JOIN pages p ON f.fetch_id = p.fetch_id
"""
