"""Sums over one or several fact sources.

The dashboard aggregates each fact table on its own and pools the partial results
with a set union, so two tables that give an identical partial row (same key,
same sums) count it once. ``combine_sources`` reproduces that rule; pass
``dedupe_partials=False`` to add every partial row instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantau.schemas import MONEY_SUM

# Output name -> fact column for the two dashboard measures.
FACT_MEASURES = {"ttldebitur": "debitur", "ttlpenyaluran": "penyaluran"}


def _sum_exprs(measures: Mapping[str, str]) -> list[Column]:
    return [F.sum(F.col(src)).alias(out) for out, src in measures.items()]


def global_sums(df: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    """Ungrouped SUMs: always exactly one row, NULL sums on empty input."""
    return df.agg(*_sum_exprs(measures))


def grouped_sums(df: DataFrame, keys: Sequence[str], measures: Mapping[str, str]) -> DataFrame:
    """SUMs per key; NULL is a group of its own. Spark combines map-side first,
    so a hot key costs one partial row per task, not a skewed reducer."""
    return df.groupBy(*keys).agg(*_sum_exprs(measures))


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """SQL UNION: by-name union with whole-row de-duplication (NULLs equal)."""
    return a.unionByName(b).distinct()


def combine_sources(sources: Sequence[DataFrame], keys: Sequence[str],
                    measures: Mapping[str, str], dedupe_partials: bool = True,
                    money_columns: Sequence[str] = ("ttlpenyaluran",)) -> DataFrame:
    """Aggregate each source by ``keys``, pool the partial rows, then sum again.

    With ``dedupe_partials`` the pool is a set union: identical partial rows from
    different sources collapse into one. The partial frames are tiny (one row per
    key and source), so the de-duplication and the second sum cost one small
    shuffle. Without keys the result is exactly one row.
    """
    partials = [
        grouped_sums(src, keys, measures) if keys else global_sums(src, measures)
        for src in sources
    ]
    pooled = partials[0]
    for other in partials[1:]:
        pooled = union_distinct(pooled, other) if dedupe_partials else pooled.unionByName(other)
    again = {out: out for out in measures}
    combined = grouped_sums(pooled, keys, again) if keys else global_sums(pooled, again)
    return combined.select(
        *keys,
        *[F.col(out).cast(MONEY_SUM).alias(out) if out in money_columns else F.col(out)
          for out in measures],
    )
