"""Scalar functions: exact shares, the year parameter and exact number reads."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pantau.functions.scalar import (as_of_timestamp, parse_year, percent_share,
                                     reads_exactly, run_date_parts, year_label)


@pytest.mark.parametrize("part,total,expected", [
    (57, 200, 29), (1, 8, 13), (1, 3, 33), (2, 3, 67), (1, 200, 1), (1, 201, 0),
    (-57, 200, -29), (57, -200, -29), (-1, 8, -13), (0, 5, 0), (5, 0, None),
    (None, 5, None), (5, None, None), (10**15 + 1, 2 * 10**15, 50),
    (4_999_999_999, 10_000_000_000, 50), (4_999_999_999, 9_999_999_999 * 1, 50),
])
def test_percent_share_rounds_half_away_from_zero(spark, part, total, expected):
    df = spark.createDataFrame([(part, total)], "a bigint, t bigint")
    got = df.select(percent_share(F.col("a"), F.col("t")).alias("p")).first()["p"]
    assert got == expected


def test_percent_share_is_exact_near_half(spark):
    # 100 * a / t just below and just above .5 for a large total.
    t = 2 * 10**12 + 2
    cases = [(t // 200, t), (t // 200 + 1, t)]
    df = spark.createDataFrame(cases, "a bigint, t bigint")
    got = [r["p"] for r in df.select(percent_share(F.col("a"), F.col("t")).alias("p")).collect()]
    expected = [int((Decimal(100 * a) / Decimal(t)).to_integral_value("ROUND_HALF_UP"))
                for a, t in cases]
    assert got == expected


@pytest.mark.parametrize("value,expected", [("all", None), (2023, 2023), ("2023", 2023),
                                            ("-5", -5)])
def test_parse_year_accepts_all_and_integers(value, expected):
    assert parse_year(value) == expected


@pytest.mark.parametrize("value", ["", None, "2023' OR '1'='1", "20.5", True, 2023.0, "All"])
def test_parse_year_rejects_everything_else(value):
    with pytest.raises(ValueError):
        parse_year(value)


def test_year_label():
    assert year_label("all") == "all" and year_label(2001) == "2001"


def test_clock_parts():
    assert run_date_parts("2026-12-31") == (dt.date(2026, 12, 31), 2026)
    aware = dt.datetime(2027, 1, 1, 1, 0, tzinfo=dt.timezone(dt.timedelta(hours=7)))
    assert as_of_timestamp(aware) == dt.datetime(2026, 12, 31, 18, 0)


@pytest.mark.parametrize("text,data_type,ok", [
    ("12", T.LongType(), True), ("12.0", T.LongType(), False), ("Des", T.IntegerType(), False),
    ("", T.IntegerType(), True), ("   ", T.IntegerType(), True), (None, T.IntegerType(), True),
    ("99999999999", T.IntegerType(), False), ("-3", T.LongType(), True),
    ("1234567.00", T.DecimalType(20, 2), True), ("1.234.567,00", T.DecimalType(20, 2), False),
    ("1.005", T.DecimalType(20, 2), False), ("7", T.DecimalType(20, 2), True),
    ("123456789012345678901.00", T.DecimalType(20, 2), False),
])
def test_reads_exactly(spark, text, data_type, ok):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(reads_exactly(F.col("s"), data_type).alias("ok")).first()["ok"] is ok
