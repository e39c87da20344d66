"""Wiring shared by the jobs: the store over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from pantau.schemas import TABLE_SCHEMAS
from pantau.session import new_work_folder
from pantau.sinks.store import TableStore
from pantau.sources.tables import Facts, table_path


def store_over(spark: SparkSession, root: str, warehouse: str | None = None) -> TableStore:
    """A TableStore whose tables start as the Parquet tables under ``root``.

    The inputs are adopted in place as seeds and never modified; new versions go
    to ``warehouse``, by default a fresh folder under the shared work root.
    """
    target = warehouse or new_work_folder(spark, "pantau-store")
    seeds = {name: table_path(root, name) for name in TABLE_SCHEMAS}
    return TableStore(spark, target, seeds=seeds)


def store_facts(store: TableStore) -> Facts:
    """The two fact tables as currently published in ``store``."""
    return Facts(store.read("disbursements_history"), store.read("disbursements_current"))
