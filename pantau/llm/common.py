"""Helpers shared by the corpus jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantau.sources.tables import table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` stored as Parquet under ``root``."""
    return spark.read.parquet(table_path(root, name))


def id_remainder(doc_id: Column, folds: int) -> Column:
    """Fold of a document: crc32 of its id as text, modulo ``folds``; NULL id: NULL."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def hash_share(*columns: Column) -> Column:
    """A repeatable number in [0, 1) drawn from the hash of ``columns``."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / float(1 << 30)


def bounded_sample(rows: DataFrame, group: Column, size: int, *key: Column) -> DataFrame:
    """About ``size`` rows of each group at most, chosen by the hash of ``key``.

    Rows whose group is NULL are left out. The choice depends on the rows alone,
    so a task that runs again picks the same ones. Only the groups' counts reach
    the driver.
    """
    counts = rows.where(group.isNotNull()).groupBy(group.alias("g")).count().collect()
    keep = F.lit(False)
    for g, n in counts:
        keep = keep | ((group == F.lit(g)) & (hash_share(*key) < min(1.0, size / n)))
    return rows.where(keep)
