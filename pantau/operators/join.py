"""Lookup joins with a checked broadcast and key-uniqueness guards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest lookup shipped to every executor, in rows and in bytes. Beyond either
# the join falls back to a shuffle join, which Spark's adaptive execution may
# still turn into a broadcast when the measured size turns out small.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


class DuplicateKeyError(ValueError):
    """A table that must be keyed holds a key more than once."""


def require_unique(df: DataFrame, keys: Sequence[str], what: str) -> None:
    """Raise DuplicateKeyError when some key occurs twice (NULLs equal).

    Runs one aggregate job that returns at most one row to the driver.
    """
    repeated = (df.groupBy(*keys).count().where(F.col("count") > 1)
                .select(*keys).limit(1).collect())
    if repeated:
        values = ", ".join(f"{k}={repeated[0][k]!r}" for k in keys)
        raise DuplicateKeyError(f"{what}: key occurs more than once ({values})")


def _row_bytes(df: DataFrame) -> Column:
    widths = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            widths.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)))
        else:
            widths.append(F.lit(16))
    return (sum(widths[1:], widths[0]) if widths else F.lit(0)).cast(T.LongType())


def data_size(df: DataFrame) -> tuple[int, int]:
    """(rows, bytes) of ``df`` from one aggregate: text and binary columns by
    their byte length, every other column at 16 bytes (an upper bound for the
    fixed-width types used here)."""
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(_row_bytes(df)).alias("b")).first()
    return int(row["n"]), int(row["b"] or 0)


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
             max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Whether ``df``, when measured, is small enough to broadcast in rows and in bytes."""
    rows, size = data_size(df)
    return rows <= max_rows and size <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                       max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only after measuring that it is small enough,
    in rows and in bytes; otherwise leave the join strategy to Spark."""
    return F.broadcast(df) if is_small(df, max_rows, max_bytes) else df


def null_safe_condition(left: DataFrame, right: DataFrame,
                        pairs: Sequence[tuple[str, str]]) -> Column:
    """Equality on every (left, right) column pair with NULL matching NULL."""
    cond = None
    for lcol, rcol in pairs:
        term = left[lcol].eqNullSafe(right[rcol])
        cond = term if cond is None else cond & term
    return cond


def attach_coordinates(groups: DataFrame, coordinate: DataFrame, key: str = "provinsi",
                       max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Left-join latitude and longitude by exact name; unknown names get NULLs.

    The lookup must be keyed by name: one aggregate measures its rows, distinct
    names and bytes, and a repeated name raises DuplicateKeyError. A NULL key
    never matches.
    """
    lookup = coordinate.select(F.col("name").alias("__name"), "latitude", "longitude")
    stats = lookup.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("__name").alias("d"),
                       F.count_if(F.col("__name").isNull()).alias("z"),
                       F.sum(_row_bytes(lookup)).alias("b")).first()
    if stats["n"] != stats["d"] + min(stats["z"], 1):
        require_unique(coordinate, ["name"], "province_coordinates")
    small = stats["n"] <= max_broadcast_rows and (stats["b"] or 0) <= MAX_BROADCAST_BYTES
    lookup = F.broadcast(lookup) if small else lookup
    return (groups.join(lookup, groups[key] == lookup["__name"], "left")
            .drop("__name"))
