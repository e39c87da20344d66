"""Chart reports: borrowers, amount and borrower share per category.

Every ``share_by_*`` report takes ``(spark, root, year='all')`` where ``root``
holds the fact tables and ``year`` is 'all' or an integer. The ``*_SQL``
constants state the same results in plain SQL over tables registered under
their own names (a year of 'all'); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pantau.functions.scalar import ALL_YEARS
from pantau.plans.breakdown import breakdowns, breakdowns_by_year, share_gaps
from pantau.schemas import ALL_CHART_DIMENSIONS, CHART_DIMENSIONS
from pantau.sources.tables import load_facts


def share_by(spark: SparkSession, root: str, dimension: str, year=ALL_YEARS) -> DataFrame:
    """Breakdown of both fact tables by one fact column."""
    return breakdowns(load_facts(spark, root), [dimension], year)


def share_by_gender(spark: SparkSession, root: str, year=ALL_YEARS) -> DataFrame:
    """Share by gender (jk)."""
    return share_by(spark, root, "jk", year)


def share_by_age(spark: SparkSession, root: str, year=ALL_YEARS) -> DataFrame:
    """Share by age class (usia)."""
    return share_by(spark, root, "usia", year)


def share_by_tenor(spark: SparkSession, root: str, year=ALL_YEARS) -> DataFrame:
    """Share by loan term class (tenor)."""
    return share_by(spark, root, "tenor", year)


def share_by_contract(spark: SparkSession, root: str, year=ALL_YEARS) -> DataFrame:
    """Share by contract type (jenisakad)."""
    return share_by(spark, root, "jenisakad", year)


def share_by_scheme(spark: SparkSession, root: str, year=ALL_YEARS) -> DataFrame:
    """Share by lending scheme (skema)."""
    return share_by(spark, root, "skema", year)


def share_by_financing(spark: SparkSession, root: str, year=ALL_YEARS) -> DataFrame:
    """Share by financing class (pembiayaan)."""
    return share_by(spark, root, "pembiayaan", year)


def share_by_province(spark: SparkSession, root: str, year=ALL_YEARS) -> DataFrame:
    """Share by province (provinsi)."""
    return share_by(spark, root, "provinsi", year)


def share_by_lender(spark: SparkSession, root: str, year=ALL_YEARS) -> DataFrame:
    """Share by lender (penyalur)."""
    return share_by(spark, root, "penyalur", year)


def share_by_sector(spark: SparkSession, root: str, year=ALL_YEARS) -> DataFrame:
    """Share by sector (sektor)."""
    return share_by(spark, root, "sektor", year)


def share_by_sector_group(spark: SparkSession, root: str, year=ALL_YEARS) -> DataFrame:
    """Share by sector group (groupsektor)."""
    return share_by(spark, root, "groupsektor", year)


def share_by_linkage(spark: SparkSession, root: str, year=ALL_YEARS) -> DataFrame:
    """Share by linkage institution (linkage)."""
    return share_by(spark, root, "linkage", year)


def share_by_regency(spark: SparkSession, root: str, year=ALL_YEARS) -> DataFrame:
    """Share by regency or city (kabkota)."""
    return share_by(spark, root, "kabkota", year)


def share_by_month(spark: SparkSession, root: str, year=ALL_YEARS) -> DataFrame:
    """Share by month (bulan); the category is the month as decimal text."""
    return share_by(spark, root, "bulan", year)


def chart_breakdowns(spark: SparkSession, root: str, year=ALL_YEARS) -> DataFrame:
    """The five dashboard charts (gender, age, term, contract, scheme) in one long
    table, computed from a single scan of each fact table."""
    return breakdowns(load_facts(spark, root), CHART_DIMENSIONS, year)


def chart_backfill_all_years(spark: SparkSession, root: str) -> DataFrame:
    """All six chart dimensions for 'all' and for every year present, to rebuild
    the chart store in one pass."""
    return breakdowns_by_year(load_facts(spark, root), ALL_CHART_DIMENSIONS)


def chart_share_gap(spark: SparkSession, root: str) -> DataFrame:
    """How far the shares of each chart and year fall short of 100 (see ``share_gaps``)."""
    return share_gaps(load_facts(spark, root), ALL_CHART_DIMENSIONS)


def _share_sql(dimension: str, where: str = "", label: str = ALL_YEARS) -> str:
    return f"""
WITH partials AS (
    SELECT {dimension} AS nama, SUM(debitur) AS deb, SUM(penyaluran) AS pen
    FROM disbursements_history {where} GROUP BY {dimension}
    UNION
    SELECT {dimension} AS nama, SUM(debitur) AS deb, SUM(penyaluran) AS pen
    FROM disbursements_current {where} GROUP BY {dimension}
),
total AS (
    SELECT SUM(deb) AS t FROM (
        SELECT SUM(debitur) AS deb, SUM(penyaluran) AS pen FROM disbursements_history {where}
        UNION
        SELECT SUM(debitur) AS deb, SUM(penyaluran) AS pen FROM disbursements_current {where}
    ) AS per_table
),
grouped AS (
    SELECT nama, SUM(deb) AS a, SUM(pen) AS b FROM partials GROUP BY nama
)
SELECT '{dimension}' AS type, CAST(nama AS VARCHAR) AS nama, '{label}' AS tahun,
       CAST(a AS BIGINT) AS ttldebitur, CAST(b AS DECIMAL(38,2)) AS ttlpenyaluran,
       CASE WHEN total.t IS NULL OR total.t = 0 OR a IS NULL THEN NULL
            ELSE CAST(sign(a) * sign(total.t)
                      * ((200 * abs(a) + abs(total.t)) // (2 * abs(total.t))) AS INTEGER)
       END AS persentase
FROM grouped CROSS JOIN total
"""


SHARE_BY_GENDER_SQL = _share_sql("jk")
SHARE_BY_AGE_SQL = _share_sql("usia")
SHARE_BY_TENOR_SQL = _share_sql("tenor")
SHARE_BY_CONTRACT_SQL = _share_sql("jenisakad")
SHARE_BY_SCHEME_SQL = _share_sql("skema")
SHARE_BY_FINANCING_SQL = _share_sql("pembiayaan")
SHARE_BY_PROVINCE_SQL = _share_sql("provinsi")
SHARE_BY_LENDER_SQL = _share_sql("penyalur")
SHARE_BY_SECTOR_SQL = _share_sql("sektor")
SHARE_BY_SECTOR_GROUP_SQL = _share_sql("groupsektor")
SHARE_BY_LINKAGE_SQL = _share_sql("linkage")
SHARE_BY_REGENCY_SQL = _share_sql("kabkota")
SHARE_BY_MONTH_SQL = _share_sql("bulan")

CHART_BREAKDOWNS_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({_share_sql(d)}) AS {d}_chart" for d in CHART_DIMENSIONS)


def _backfill_sql(dimensions=ALL_CHART_DIMENSIONS) -> str:
    years = """
    SELECT 'all' AS label, NULL AS y
    UNION
    SELECT CAST(tahun AS VARCHAR), tahun FROM disbursements_history WHERE tahun IS NOT NULL
    UNION
    SELECT CAST(tahun AS VARCHAR), tahun FROM disbursements_current WHERE tahun IS NOT NULL"""
    arms = []
    for d in dimensions:
        arms.append(f"""
    SELECT y.label, '{d}' AS type, CAST(f.{d} AS VARCHAR) AS nama, f.src,
           SUM(f.debitur) AS deb, SUM(f.penyaluran) AS pen
    FROM facts f JOIN years y ON y.y IS NULL OR f.tahun = y.y
    GROUP BY y.label, f.{d}, f.src""")
    return f"""
WITH facts AS (
    SELECT 'h' AS src, * FROM disbursements_history
    UNION ALL
    SELECT 'c' AS src, * FROM disbursements_current
),
years AS ({years}
),
partials AS ({" UNION ALL ".join(arms)}
),
totals_src AS (
    SELECT y.label, f.src, SUM(f.debitur) AS deb, SUM(f.penyaluran) AS pen
    FROM facts f JOIN years y ON y.y IS NULL OR f.tahun = y.y
    GROUP BY y.label, f.src
),
totals AS (
    SELECT label, SUM(deb) AS t FROM (SELECT DISTINCT label, deb, pen FROM totals_src) AS d
    GROUP BY label
),
grouped AS (
    SELECT label, type, nama, SUM(deb) AS a, SUM(pen) AS b
    FROM (SELECT DISTINCT label, type, nama, deb, pen FROM partials) AS d
    GROUP BY label, type, nama
)
SELECT g.type, g.nama, g.label AS tahun, CAST(g.a AS BIGINT) AS ttldebitur,
       CAST(g.b AS DECIMAL(38,2)) AS ttlpenyaluran,
       CASE WHEN t.t IS NULL OR t.t = 0 OR g.a IS NULL THEN NULL
            ELSE CAST(sign(g.a) * sign(t.t) * ((200 * abs(g.a) + abs(t.t)) // (2 * abs(t.t)))
                      AS INTEGER)
       END AS persentase
FROM grouped g LEFT JOIN totals t ON g.label = t.label
"""


CHART_BACKFILL_ALL_YEARS_SQL = _backfill_sql()
CHART_ALL_YEARS_FIVE_DIMENSIONS_SQL = _backfill_sql(CHART_DIMENSIONS)
CHART_BREAKDOWNS_SIX_DIMENSIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({_share_sql(d)}) AS {d}_chart" for d in ALL_CHART_DIMENSIONS)


def _gap_sql() -> str:
    facts = " UNION ALL ".join(
        f"SELECT '{table}' AS src, * FROM disbursements_{table}" for table in ("history", "current"))
    sums = "SUM(debitur) AS deb, SUM(penyaluran) AS pen FROM labelled GROUP BY ALL"
    charts = " UNION ALL ".join(f"SELECT label, '{d}' AS type, deb, pen FROM (SELECT DISTINCT * "
                                f"EXCLUDE (src) FROM (SELECT src, label, {d}, {sums}))"
                                for d in ALL_CHART_DIMENSIONS)
    return f"""
WITH facts AS ({facts}),
labelled AS (SELECT *, 'all' AS label FROM facts
             UNION ALL SELECT *, tahun::VARCHAR FROM facts WHERE tahun IS NOT NULL),
charted AS (SELECT label, type, SUM(deb)::BIGINT AS n FROM ({charts}) GROUP BY ALL),
totals AS (SELECT label, SUM(deb)::BIGINT AS total FROM (
               SELECT DISTINCT label, deb, pen FROM (SELECT src, label, {sums})) GROUP BY label)
SELECT type, label AS tahun, total AS total_debitur, n AS charted_debitur,
       total - n AS missing_debitur, 100.0::DOUBLE * (total - n) / NULLIF(total, 0) AS gap
FROM charted JOIN totals USING (label)
"""


CHART_SHARE_GAP_SQL = _gap_sql()
