"""Typed scans of the dashboard's tables.

Each table is read with its declared schema (no inference), so column pruning and
filter pushdown reach the Parquet scan and a schema drift fails loudly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pantau.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


#: Scans of this many splits or more are never shuffled to use more cores.
ENOUGH_SPLITS = 32


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan of a few splits over all cores.

    A table stored as one large Parquet row group is read by a single task; a
    round-robin repartition lets every core work on it. A scan of ENOUGH_SPLITS
    splits is returned unchanged however many cores there are: moving a large
    table costs more than idle cores.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(cores, ENOUGH_SPLITS):
        return df.repartition(cores)
    return df


def scan_table(spark: SparkSession, root: str, name: str, balanced: bool = False) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root`` with its schema.

    With ``balanced`` the scan is spread over all cores when it would otherwise
    run in fewer tasks (see ``spread``); use it for large tables whose rows are
    expensive to process.
    """
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))
    return spread(df) if balanced else df


@dataclass(frozen=True)
class Facts:
    """The two disbursement fact tables: archived history and the current year.

    They share the 16 fact columns and are always aggregated separately before
    their partial results are pooled.
    """

    history: DataFrame
    current: DataFrame

    def sources(self) -> list[tuple[str, DataFrame]]:
        """(source label, frame) pairs, history first."""
        return [("history", self.history), ("current", self.current)]

    def frames(self) -> list[DataFrame]:
        return [self.history, self.current]


def load_facts(spark: SparkSession, root: str) -> Facts:
    """Both fact tables under ``root``."""
    return Facts(scan_table(spark, root, "disbursements_history"),
                 scan_table(spark, root, "disbursements_current"))
