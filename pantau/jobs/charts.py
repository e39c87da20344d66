"""Chart refreshes: update, upsert or append computed chart rows.

Computed rows come from the single-scan breakdown plan; they are unique per
(type, nama, tahun) by construction, so the merges skip the uniqueness job.
Matching is exact and NULL-safe on (type, nama, tahun).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pantau.functions.scalar import ALL_YEARS
from pantau.jobs.common import store_facts, store_over
from pantau.operators.merge import update_matched, upsert
from pantau.plans.breakdown import breakdowns, breakdowns_by_year
from pantau.plans.charts import (CHART_ALL_YEARS_FIVE_DIMENSIONS_SQL,
                                 CHART_BREAKDOWNS_SIX_DIMENSIONS_SQL, CHART_BREAKDOWNS_SQL,
                                 SHARE_BY_FINANCING_SQL)
from pantau.schemas import ALL_CHART_DIMENSIONS, CHART_DIMENSIONS, FINANCING_DIMENSION
from pantau.sinks.store import TableStore

CHART = "dashboard_chart"
CHART_KEYS = ["type", "nama", "tahun"]


def refresh_charts(store: TableStore, year=ALL_YEARS,
                   dimensions: Sequence[str] = CHART_DIMENSIONS,
                   insert_missing: bool = False) -> int:
    """Update stored chart rows for one year value; with ``insert_missing``,
    categories without a stored row are inserted as well. One write."""
    computed = breakdowns(store_facts(store), dimensions, year)
    merge = upsert if insert_missing else update_matched
    return store.rewrite(CHART, lambda stored: merge(stored, computed, CHART_KEYS,
                                                     check_unique=False))


def refresh_charts_all_years(store: TableStore,
                             dimensions: Sequence[str] = CHART_DIMENSIONS) -> int:
    """Update stored chart rows of every stored year value at once ('all' and
    each year); stored rows whose year matches nothing stay unchanged."""
    computed = breakdowns_by_year(store_facts(store), dimensions)
    return store.rewrite(CHART, lambda stored: update_matched(stored, computed, CHART_KEYS,
                                                              check_unique=False))


def seed_chart_rows(store: TableStore, year=ALL_YEARS,
                    dimensions: Sequence[str] = CHART_DIMENSIONS) -> int:
    """Append freshly computed chart rows without matching; existing rows and
    files stay as they are."""
    computed = breakdowns(store_facts(store), dimensions, year)
    return store.append(CHART, computed)


def run_refresh_charts(spark: SparkSession, root: str, year=ALL_YEARS,
                       warehouse: str | None = None) -> DataFrame:
    """Five-chart update over the tables under ``root``; returns the chart table."""
    store = store_over(spark, root, warehouse)
    refresh_charts(store, year)
    return store.read(CHART)


def run_refresh_charts_all_years(spark: SparkSession, root: str,
                                 warehouse: str | None = None) -> DataFrame:
    """Update of every stored year value; returns the chart table."""
    store = store_over(spark, root, warehouse)
    refresh_charts_all_years(store)
    return store.read(CHART)


def run_refresh_charts_with_inserts(spark: SparkSession, root: str, year=ALL_YEARS,
                                    warehouse: str | None = None) -> DataFrame:
    """Six-chart refresh that inserts missing categories; returns the chart table."""
    store = store_over(spark, root, warehouse)
    refresh_charts(store, year, ALL_CHART_DIMENSIONS, insert_missing=True)
    return store.read(CHART)


def run_upsert_financing_chart(spark: SparkSession, root: str, year=ALL_YEARS,
                               warehouse: str | None = None) -> DataFrame:
    """Financing-class chart upsert; returns the chart table."""
    store = store_over(spark, root, warehouse)
    refresh_charts(store, year, [FINANCING_DIMENSION], insert_missing=True)
    return store.read(CHART)


def run_seed_chart_rows(spark: SparkSession, root: str, year=ALL_YEARS,
                        warehouse: str | None = None) -> DataFrame:
    """Append of computed chart rows; returns the chart table."""
    store = store_over(spark, root, warehouse)
    seed_chart_rows(store, year)
    return store.read(CHART)


def _update_sql(computed: str) -> str:
    return f"""
WITH computed AS ({computed})
SELECT s.type, s.nama,
       CASE WHEN c.type IS NULL THEN s.ttldebitur ELSE c.ttldebitur END AS ttldebitur,
       CASE WHEN c.type IS NULL THEN s.ttlpenyaluran ELSE c.ttlpenyaluran END AS ttlpenyaluran,
       CASE WHEN c.type IS NULL THEN s.persentase ELSE c.persentase END AS persentase,
       s.tahun
FROM dashboard_chart s LEFT JOIN computed c
  ON s.type = c.type AND s.nama IS NOT DISTINCT FROM c.nama AND s.tahun = c.tahun
"""


def _upsert_sql(computed: str) -> str:
    return f"""
WITH computed AS ({computed})
SELECT COALESCE(c.type, s.type) AS type,
       CASE WHEN c.type IS NULL THEN s.nama ELSE c.nama END AS nama,
       CASE WHEN c.type IS NULL THEN s.ttldebitur ELSE c.ttldebitur END AS ttldebitur,
       CASE WHEN c.type IS NULL THEN s.ttlpenyaluran ELSE c.ttlpenyaluran END AS ttlpenyaluran,
       CASE WHEN c.type IS NULL THEN s.persentase ELSE c.persentase END AS persentase,
       COALESCE(c.tahun, s.tahun) AS tahun
FROM dashboard_chart s FULL OUTER JOIN computed c
  ON s.type = c.type AND s.nama IS NOT DISTINCT FROM c.nama AND s.tahun = c.tahun
"""


# The chart table after each job, for the year 'all'.
REFRESH_CHARTS_SQL = _update_sql(CHART_BREAKDOWNS_SQL)
REFRESH_CHARTS_ALL_YEARS_SQL = _update_sql(CHART_ALL_YEARS_FIVE_DIMENSIONS_SQL)
REFRESH_CHARTS_WITH_INSERTS_SQL = _upsert_sql(CHART_BREAKDOWNS_SIX_DIMENSIONS_SQL)
UPSERT_FINANCING_CHART_SQL = _upsert_sql(SHARE_BY_FINANCING_SQL)
SEED_CHART_ROWS_SQL = f"""
SELECT type, nama, ttldebitur, ttlpenyaluran, persentase, tahun FROM dashboard_chart
UNION ALL
SELECT type, nama, ttldebitur, ttlpenyaluran, persentase, tahun FROM ({CHART_BREAKDOWNS_SQL}) AS computed
"""
