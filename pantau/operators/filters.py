"""Row filters on the fact tables' year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantau.functions.scalar import ALL_YEARS, as_of_timestamp, parse_year


def filter_year(df: DataFrame, year=ALL_YEARS) -> DataFrame:
    """Rows with ``tahun = year``; every row (NULL years included) for 'all'.

    The year is validated first and compared as an integer literal, so the
    predicate reaches the Parquet scan (and prunes partitions when the table
    is stored by year).
    """
    value = parse_year(year)
    return df if value is None else df.where(F.col("tahun") == F.lit(value))


def filter_current_year(df: DataFrame, as_of=None) -> DataFrame:
    """Rows of the run clock's year."""
    return df.where(F.col("tahun") == F.lit(as_of_timestamp(as_of).year))
