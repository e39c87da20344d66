"""Keyed merges of computed rows into stored tables, as pure DataFrame plans.

Matching is NULL-safe (a NULL key matches a NULL key) and uses a match marker
rather than ``coalesce(new, old)``, so a computed NULL overwrites a stored value.
Both sides are aggregates or small stored tables; Spark's adaptive execution
picks a broadcast or a shuffle join from their measured sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantau.operators.join import DuplicateKeyError, null_safe_condition, require_unique

_MATCH = "__matched"


def update_where(target: DataFrame, values: DataFrame, condition: Column | None = None
                 ) -> DataFrame:
    """Set the columns of the one-row ``values`` on every target row matching
    ``condition`` (all rows when None). Never adds or removes rows.

    ``values`` is read as one scalar subquery returning a struct, computed once
    and reused for every column; no join is involved. More than one row in
    ``values`` fails the query; no row sets NULLs.
    """
    packed = values.select(F.struct(*values.columns).alias("__v")).scalar()
    hit = F.lit(True) if condition is None else F.coalesce(condition, F.lit(False))
    out = []
    for c in target.columns:
        if c in values.columns:
            new = packed.getField(c).cast(target.schema[c].dataType)
            out.append(F.when(hit, new).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return target.select(*out)


def _keyed_join(target: DataFrame, updates: DataFrame, keys: Sequence[str], how: str,
                check_unique: bool) -> DataFrame:
    if check_unique:
        require_unique(updates, keys, "updates")
    renamed = updates.select(*[F.col(c).alias(f"__u_{c}") for c in updates.columns],
                             F.lit(True).alias(_MATCH))
    cond = null_safe_condition(target, renamed, [(k, f"__u_{k}") for k in keys])
    return target.join(renamed, cond, how)


def update_matched(target: DataFrame, updates: DataFrame, keys: Sequence[str],
                   check_unique: bool = True) -> DataFrame:
    """Keyed UPDATE: matched target rows take the update's values; unmatched
    updates are dropped and unmatched target rows are kept as they are. The row
    count never changes. Repeated keys in ``updates`` raise DuplicateKeyError;
    pass ``check_unique=False`` when the updates come from a GROUP BY on the
    keys and are unique by construction (the check costs one extra job)."""
    joined = _keyed_join(target, updates, keys, "left", check_unique)
    hit = F.col(_MATCH).isNotNull()
    out = []
    for c in target.columns:
        if c in updates.columns and c not in keys:
            out.append(F.when(hit, F.col(f"__u_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str],
           check_unique: bool = True) -> DataFrame:
    """Keyed UPSERT: matched rows take the update's values, new keys are
    inserted, and no target row is deleted. Columns the updates lack are NULL
    on inserted rows. ``check_unique`` as in update_matched."""
    joined = _keyed_join(target, updates, keys, "full", check_unique)
    hit = F.col(_MATCH).isNotNull()
    out = []
    for c in target.columns:
        if c in updates.columns:
            out.append(F.when(hit, F.col(f"__u_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


__all__ = ["DuplicateKeyError", "update_matched", "update_where", "upsert"]
