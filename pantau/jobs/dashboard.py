"""Dashboard refresh: target progress, the headline row and the province map.

Three outputs, each published once: ``targets`` (borrowers of this year's
history rows on the row typed exactly 'debitur'), ``dashboard_totals`` (lifetime
totals when the year is 'all', outstanding balances, and the stamp) and
``dashboard_map`` (per-province totals upserted by name). The coordinate lookup
is checked before any write, so a repeated name changes no table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantau.functions.scalar import ALL_YEARS, parse_year, stamp_modified
from pantau.jobs.common import store_facts, store_over
from pantau.operators.join import require_unique
from pantau.operators.merge import update_where, upsert
from pantau.plans.dashboard import (LIFETIME_TOTALS_SQL, OUTSTANDING_TOTALS_SQL,
                                    PROVINCE_MAP_SQL, TARGET_PROGRESS_SQL,
                                    lifetime_totals_from_partials, outstanding_totals_plan,
                                    province_map_from_partials, province_map_plan,
                                    province_year_partials, target_progress_from_partials,
                                    target_progress_plan)
from pantau.sinks.store import TableStore

TARGET_TYPE = "debitur"


def target_update(targets: DataFrame, progress: DataFrame) -> DataFrame:
    """Targets with ttldata on rows typed exactly 'debitur' set to the progress
    row's borrowers, NULL included; other rows unchanged."""
    return update_where(targets, progress.select(F.col("ttldebitur").alias("ttldata")),
                        F.col("type") == F.lit(TARGET_TYPE))


def headline_update(totals: DataFrame, lifetime: DataFrame, outstanding: DataFrame,
                    year=ALL_YEARS, as_of=None) -> DataFrame:
    """Every stored headline row with the new balances and stamp, and the
    lifetime totals when ``year`` is 'all' (other years filter nothing)."""
    updated = update_where(totals, stamp_modified(outstanding_totals_plan(outstanding), as_of))
    if parse_year(year) is None:
        updated = update_where(updated, lifetime)
    return updated


def map_update(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """The stored map with computed provinces upserted by exact name."""
    return upsert(stored, computed, ["nama"], check_unique=False)


def update_target_progress(store: TableStore, as_of=None) -> int:
    """Publish targets with this year's history borrowers as progress."""
    progress = target_progress_plan(store.read("disbursements_history"), as_of)
    return store.rewrite("targets", lambda stored: target_update(stored, progress))


def upsert_province_map(store: TableStore) -> int:
    """Publish the dashboard map with refreshed provinces; stale ones stay."""
    coordinate = store.read("province_coordinates")
    require_unique(coordinate, ["name"], "province_coordinates")
    computed = province_map_plan(store_facts(store), coordinate)
    return store.rewrite("dashboard_map", lambda stored: map_update(stored, computed))


def refresh_dashboard(store: TableStore, year=ALL_YEARS, as_of=None) -> dict[str, int]:
    """Refresh targets, the headline row and the map; returns new versions.

    All three come from one aggregate of each fact table by (year, province),
    kept in memory (spilling to disk) for the three writes, so a refresh scans
    each fact table once. The coordinate check runs before any write.
    """
    parse_year(year)
    coordinate = store.read("province_coordinates")
    require_unique(coordinate, ["name"], "province_coordinates")
    partials = province_year_partials(store_facts(store)).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        changes = {
            "targets": lambda stored: target_update(
                stored, target_progress_from_partials(partials, as_of)),
            "dashboard_totals": lambda stored: headline_update(
                stored, lifetime_totals_from_partials(partials),
                store.read("outstanding_balances"), year, as_of),
            "dashboard_map": lambda stored: map_update(
                stored, province_map_from_partials(partials, coordinate)),
        }
        return {name: store.rewrite(name, change) for name, change in changes.items()}
    finally:
        partials.unpersist()


def run_refresh_dashboard(spark: SparkSession, root: str, year=ALL_YEARS, as_of=None,
                          warehouse: str | None = None) -> DataFrame:
    """Dashboard refresh over the tables under ``root``; returns the headline
    table after the job."""
    store = store_over(spark, root, warehouse)
    refresh_dashboard(store, year, as_of)
    return store.read("dashboard_totals")


def run_update_target_progress(spark: SparkSession, root: str, as_of=None,
                               warehouse: str | None = None) -> DataFrame:
    """Target progress update over the tables under ``root``; returns targets."""
    store = store_over(spark, root, warehouse)
    update_target_progress(store, as_of)
    return store.read("targets")


def run_upsert_province_map(spark: SparkSession, root: str,
                            warehouse: str | None = None) -> DataFrame:
    """Map upsert over the tables under ``root``; returns the map after it."""
    store = store_over(spark, root, warehouse)
    upsert_province_map(store)
    return store.read("dashboard_map")


# The tables after each job, for the year 'all' and the run clock 2026-12-31.
REFRESH_DASHBOARD_SQL = f"""
SELECT l.total_debitur, l.total_penyaluran, o.total_debitur_aktif, o.total_penyaluran_osl,
       o.total_pembiayaan, o.total_pengembalian, TIMESTAMP '2026-12-31 00:00:00' AS moddate
FROM dashboard_totals CROSS JOIN ({LIFETIME_TOTALS_SQL}) AS l CROSS JOIN ({OUTSTANDING_TOTALS_SQL}) AS o
"""

UPDATE_TARGET_PROGRESS_SQL = f"""
SELECT t.type, CASE WHEN t.type = 'debitur' THEN p.ttldebitur ELSE t.ttldata END AS ttldata
FROM targets t CROSS JOIN ({TARGET_PROGRESS_SQL}) AS p
"""

UPSERT_PROVINCE_MAP_SQL = f"""
WITH computed AS (SELECT *, TRUE AS hit FROM ({PROVINCE_MAP_SQL}) AS m)
SELECT CASE WHEN c.hit THEN c.nama ELSE s.nama END AS nama,
       CASE WHEN c.hit THEN c.debitur ELSE s.debitur END AS debitur,
       CASE WHEN c.hit THEN c.penyaluran ELSE s.penyaluran END AS penyaluran,
       CASE WHEN c.hit THEN c.latitude ELSE s.latitude END AS latitude,
       CASE WHEN c.hit THEN c.longitude ELSE s.longitude END AS longitude
FROM dashboard_map s FULL OUTER JOIN computed c ON s.nama IS NOT DISTINCT FROM c.nama
"""
