"""Comparison helpers and small hand-made tables for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame, SparkSession

from pantau.schemas import FACT_COLUMNS, FACT_SCHEMA, TABLE_SCHEMAS
from pantau.sources.tables import Facts


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def rows_of(df: DataFrame) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duckdb_rows(root: str, sql: str, tables=TABLE_SCHEMAS) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, Counter(tuple(_norm(v) for v in r) for r in result.fetchall())


def assert_matches_sql(df: DataFrame, root: str, sql: str) -> None:
    columns, expected = duckdb_rows(root, sql)
    assert df.columns == columns
    got = rows_of(df)
    assert got == expected, (list((got - expected).items())[:5],
                             list((expected - got).items())[:5])


def fact_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Fact rows from dicts; fields not given are NULL."""
    full = [tuple(r.get(c) for c in FACT_COLUMNS) for r in rows]
    return spark.createDataFrame(full, FACT_SCHEMA)


def golden_rows() -> tuple[list[dict], list[dict]]:
    """Five hand-made fact rows; the two Bali rows have equal measures on
    purpose, so the per-table union collapses them."""
    def row(tahun, prov, jk, usia, tenor, akad, skema, pemb, deb, pen):
        return {"tahun": tahun, "provinsi": prov, "jk": jk, "usia": usia, "tenor": tenor,
                "jenisakad": akad, "skema": skema, "pembiayaan": pemb, "debitur": deb,
                "penyaluran": Decimal(pen)}
    history = [
        row(2022, "Aceh", "P", "young", "short", "conv", "solo", "small", 10, "1000"),
        row(2022, "Bali", "L", "old", "long", "conv", "group", "small", 20, "4000"),
        row(2023, "Aceh", "P", "old", "long", "sharia", "group", "large", 30, "3000"),
    ]
    current = [
        row(2023, "Bali", "L", "young", "short", "conv", "group", "large", 20, "4000"),
        row(2023, "Papua", "P", "young", "long", "conv", "solo", "large", 20, "500"),
    ]
    return history, current


def golden_facts(spark: SparkSession) -> Facts:
    history, current = golden_rows()
    return Facts(fact_frame(spark, history), fact_frame(spark, current))


def write_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> str:
    """Write frames as ``<root>/<name>.parquet`` tables and return ``root``."""
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{root}/{name}.parquet")
    return root
