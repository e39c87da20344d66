"""Headline figures, target progress, the province map and lender views.

Functions named after a report take ``(spark, root, ...)`` and read the tables
under ``root``; the others are pure DataFrame plans. ``*_SQL`` constants state
the reports in plain SQL over tables registered under their own names, with
the run clock at 2026-12-31 and the year 'all'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pantau.functions.scalar import ALL_YEARS
from pantau.operators.aggregate import FACT_MEASURES, combine_sources, global_sums
from pantau.operators.filters import filter_current_year, filter_year
from pantau.operators.join import attach_coordinates
from pantau.schemas import MONEY_SUM
from pantau.sources.tables import Facts, load_facts, scan_table

# Dashboard column -> balance column. Outstanding financing is stored as
# "total_pengembalian" on purpose; the dashboard has always shown it there.
OUTSTANDING_MEASURES = {
    "total_debitur_aktif": "debituraktif",
    "total_penyaluran_osl": "oslpenyaluran",
    "total_pembiayaan": "totalpencairan",
    "total_pengembalian": "oslpembiayaan",
}


def _money(df: DataFrame, *names: str) -> DataFrame:
    return df.select(*[F.col(c).cast(MONEY_SUM).alias(c) if c in names else F.col(c)
                       for c in df.columns])


def _year_filtered(facts: Facts, year) -> list[DataFrame]:
    return [filter_year(df, year) for df in facts.frames()]


def period_totals_plan(facts: Facts, year=ALL_YEARS, dedupe_partials: bool = True) -> DataFrame:
    """(ttldebitur, ttlpenyaluran) for one year or all; one row. Each table is
    summed on its own and an identical pair from both tables counts once."""
    return combine_sources(_year_filtered(facts, year), [], FACT_MEASURES, dedupe_partials)


def period_totals(spark: SparkSession, root: str, year=ALL_YEARS) -> DataFrame:
    """Chart denominator: borrowers and amount for one year or all years."""
    return period_totals_plan(load_facts(spark, root), year)


def period_totals_all_rows(spark: SparkSession, root: str, year=ALL_YEARS) -> DataFrame:
    """Borrowers and amount with every row of both tables counted (no collapse
    of identical per-table totals)."""
    frames = _year_filtered(load_facts(spark, root), year)
    pooled = frames[0].unionByName(frames[1])
    return _money(global_sums(pooled, FACT_MEASURES), "ttlpenyaluran")


def lifetime_totals_plan(facts: Facts) -> DataFrame:
    """(total_debitur, total_penyaluran) over all rows of both tables."""
    return period_totals_plan(facts, ALL_YEARS).select(
        F.col("ttldebitur").alias("total_debitur"),
        F.col("ttlpenyaluran").alias("total_penyaluran"))


def lifetime_totals(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime borrowers and amount shown on the dashboard headline."""
    return lifetime_totals_plan(load_facts(spark, root))


def outstanding_totals_plan(outstanding: DataFrame) -> DataFrame:
    """The four balance sums under their dashboard names; one row."""
    return _money(global_sums(outstanding, OUTSTANDING_MEASURES),
                  "total_penyaluran_osl", "total_pembiayaan", "total_pengembalian")


def outstanding_totals(spark: SparkSession, root: str) -> DataFrame:
    """Active borrowers and outstanding, drawn and financing balances."""
    return outstanding_totals_plan(scan_table(spark, root, "outstanding_balances"))


def target_progress_plan(history: DataFrame, as_of=None) -> DataFrame:
    """This year's borrowers and amount from the history table alone."""
    return _money(global_sums(filter_current_year(history, as_of), FACT_MEASURES),
                  "ttlpenyaluran")


def target_progress(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The figure stored as borrower target progress (history table only)."""
    return target_progress_plan(scan_table(spark, root, "disbursements_history"), as_of)


def target_progress_all_sources(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """This year's borrowers and amount over both tables, every row counted."""
    facts = load_facts(spark, root)
    pooled = filter_current_year(facts.history.unionByName(facts.current), as_of)
    return _money(global_sums(pooled, FACT_MEASURES), "ttlpenyaluran")


def province_year_partials(facts: Facts) -> DataFrame:
    """Per-table sums by (tahun, provinsi): (__src, tahun, provinsi, debitur,
    penyaluran). One scan of each table; a few hundred rows. The province map,
    the lifetime totals and this year's target progress can all be derived from
    it, because a sum over a group equals the sum of its sub-group sums."""
    frames = [df.groupBy("tahun", "provinsi")
              .agg(F.sum("debitur").alias("debitur"), F.sum("penyaluran").alias("penyaluran"))
              .withColumn("__src", F.lit(src)) for src, df in facts.sources()]
    return frames[0].unionByName(frames[1])


def province_map_from_partials(partials: DataFrame, coordinate: DataFrame,
                               by_year: bool = False) -> DataFrame:
    """The province map from ``province_year_partials``.

    Coordinates are attached to per-province sums, which equals joining before
    summing because coordinate names are unique (checked: a repeated name
    raises DuplicateKeyError). Identical (province, sums, coordinates) rows
    from both tables count once.
    """
    keys = (["tahun"] if by_year else []) + ["provinsi"]
    per_source = partials.groupBy("__src", *keys).agg(
        F.sum("debitur").alias("debitur"), F.sum("penyaluran").alias("penyaluran"))
    located = attach_coordinates(per_source, coordinate).drop("__src").distinct()
    combined = (located.groupBy(*keys, "latitude", "longitude")
                .agg(F.sum("debitur").alias("debitur"), F.sum("penyaluran").alias("penyaluran")))
    return combined.select(
        *(["tahun"] if by_year else []),
        F.col("provinsi").alias("nama"),
        F.col("debitur").cast(T.LongType()).alias("debitur"),
        F.col("penyaluran").cast(MONEY_SUM).alias("penyaluran"),
        "latitude", "longitude")


def lifetime_totals_from_partials(partials: DataFrame) -> DataFrame:
    """Lifetime totals from ``province_year_partials``: per-table totals pooled
    with a set union, then added; one row."""
    per_source = partials.groupBy("__src").agg(F.sum("debitur").alias("deb"),
                                               F.sum("penyaluran").alias("pen"))
    pooled = per_source.select("deb", "pen").distinct()
    return pooled.agg(F.sum("deb").alias("total_debitur"),
                      F.sum("pen").cast(MONEY_SUM).alias("total_penyaluran"))


def target_progress_from_partials(partials: DataFrame, as_of=None) -> DataFrame:
    """This year's history borrowers and amount from ``province_year_partials``."""
    history = partials.where(F.col("__src") == F.lit("history"))
    return _money(global_sums(filter_current_year(history, as_of), FACT_MEASURES),
                  "ttlpenyaluran")


def province_map_plan(facts: Facts, coordinate: DataFrame, by_year: bool = False) -> DataFrame:
    """Borrowers, amount and coordinates per province (and year when asked)."""
    return province_map_from_partials(province_year_partials(facts), coordinate, by_year)


def province_map(spark: SparkSession, root: str) -> DataFrame:
    """Province map rows over all years of both fact tables."""
    return province_map_plan(load_facts(spark, root),
                             scan_table(spark, root, "province_coordinates"))


def province_map_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Province map rows per year."""
    return province_map_plan(load_facts(spark, root),
                             scan_table(spark, root, "province_coordinates"), by_year=True)


def outstanding_by_lender_plan(outstanding: DataFrame) -> DataFrame:
    """Row count and balance sums per lender (NULL is a lender of its own)."""
    return _money(outstanding.groupBy("penyalur").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(c).alias(c) for c in
          ("debituraktif", "oslpenyaluran", "totalpencairan", "oslpembiayaan")]),
        "oslpenyaluran", "totalpencairan", "oslpembiayaan")


def outstanding_by_lender(spark: SparkSession, root: str) -> DataFrame:
    """Active borrowers and balances per lender."""
    return outstanding_by_lender_plan(scan_table(spark, root, "outstanding_balances"))


def lender_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Per lender, lifetime disbursement next to active borrowers and balances.

    Both sides are aggregated to one row per lender before the full outer join
    (NULL matches NULL), so the join only sees per-lender rows.
    """
    facts = load_facts(spark, root)
    disbursed = combine_sources(facts.frames(), ["penyalur"],
                                {"debitur": "debitur", "penyaluran": "penyaluran"},
                                money_columns=("penyaluran",))
    balances = outstanding_by_lender_plan(
        scan_table(spark, root, "outstanding_balances")).drop("rows")
    d = disbursed.withColumnRenamed("penyalur", "__d_key")
    b = balances.withColumnRenamed("penyalur", "__b_key")
    joined = d.join(b, d["__d_key"].eqNullSafe(b["__b_key"]), "full")
    return joined.select(
        F.when(F.col("__d_key").isNotNull(), F.col("__d_key"))
         .otherwise(F.col("__b_key")).alias("penyalur"),
        "debitur", "penyaluran", "debituraktif", "oslpenyaluran", "totalpencairan",
        "oslpembiayaan")


def monthly_trend_plan(facts: Facts) -> DataFrame:
    """Borrowers and amount per (tahun, bulan), each table summed on its own
    and identical per-table month totals counted once, as on the charts."""
    summed = combine_sources(facts.frames(), ["tahun", "bulan"], FACT_MEASURES)
    return summed.select("tahun", "bulan", "ttldebitur", "ttlpenyaluran")


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Disbursement trend: borrowers and amount per year and month."""
    return monthly_trend_plan(load_facts(spark, root))


def outstanding_by_province(spark: SparkSession, root: str) -> DataFrame:
    """Active borrowers and balances per province of the balance table, with
    the map coordinates of the exactly matching name (NULL when none)."""
    balances = scan_table(spark, root, "outstanding_balances")
    summed = _money(balances.groupBy("provinsi").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(c).alias(c) for c in
          ("debituraktif", "oslpenyaluran", "totalpencairan", "oslpembiayaan")]),
        "oslpenyaluran", "totalpencairan", "oslpembiayaan")
    located = attach_coordinates(summed, scan_table(spark, root, "province_coordinates"))
    return located.select("provinsi", "rows", "debituraktif", "oslpenyaluran",
                          "totalpencairan", "oslpembiayaan", "latitude", "longitude")


PERIOD_TOTALS_SQL = """
SELECT CAST(SUM(deb) AS BIGINT) AS ttldebitur, CAST(SUM(pen) AS DECIMAL(38,2)) AS ttlpenyaluran
FROM (
    SELECT SUM(debitur) AS deb, SUM(penyaluran) AS pen FROM disbursements_history
    UNION
    SELECT SUM(debitur) AS deb, SUM(penyaluran) AS pen FROM disbursements_current
) AS per_table
"""

PERIOD_TOTALS_ALL_ROWS_SQL = """
SELECT CAST(SUM(debitur) AS BIGINT) AS ttldebitur,
       CAST(SUM(penyaluran) AS DECIMAL(38,2)) AS ttlpenyaluran
FROM (SELECT debitur, penyaluran FROM disbursements_history
      UNION ALL
      SELECT debitur, penyaluran FROM disbursements_current) AS pooled
"""

LIFETIME_TOTALS_SQL = """
SELECT CAST(SUM(deb) AS BIGINT) AS total_debitur,
       CAST(SUM(pen) AS DECIMAL(38,2)) AS total_penyaluran
FROM (
    SELECT SUM(debitur) AS deb, SUM(penyaluran) AS pen FROM disbursements_history
    UNION
    SELECT SUM(debitur) AS deb, SUM(penyaluran) AS pen FROM disbursements_current
) AS per_table
"""

OUTSTANDING_TOTALS_SQL = """
SELECT CAST(SUM(debituraktif) AS BIGINT) AS total_debitur_aktif,
       CAST(SUM(oslpenyaluran) AS DECIMAL(38,2)) AS total_penyaluran_osl,
       CAST(SUM(totalpencairan) AS DECIMAL(38,2)) AS total_pembiayaan,
       CAST(SUM(oslpembiayaan) AS DECIMAL(38,2)) AS total_pengembalian
FROM outstanding_balances
"""

TARGET_PROGRESS_SQL = """
SELECT CAST(SUM(debitur) AS BIGINT) AS ttldebitur,
       CAST(SUM(penyaluran) AS DECIMAL(38,2)) AS ttlpenyaluran
FROM disbursements_history WHERE tahun = 2026
"""

TARGET_PROGRESS_ALL_SOURCES_SQL = """
SELECT CAST(SUM(debitur) AS BIGINT) AS ttldebitur,
       CAST(SUM(penyaluran) AS DECIMAL(38,2)) AS ttlpenyaluran
FROM (SELECT debitur, penyaluran, tahun FROM disbursements_history
      UNION ALL
      SELECT debitur, penyaluran, tahun FROM disbursements_current) AS pooled
WHERE tahun = 2026
"""


def _map_sql(by_year: bool) -> str:
    year = "f.tahun, " if by_year else ""
    return f"""
WITH partials AS (
    SELECT {year}f.provinsi, SUM(f.debitur) AS deb, SUM(f.penyaluran) AS pen,
           c.latitude, c.longitude
    FROM disbursements_history f LEFT JOIN province_coordinates c ON f.provinsi = c.name
    GROUP BY {year}f.provinsi, c.latitude, c.longitude
    UNION
    SELECT {year}f.provinsi, SUM(f.debitur) AS deb, SUM(f.penyaluran) AS pen,
           c.latitude, c.longitude
    FROM disbursements_current f LEFT JOIN province_coordinates c ON f.provinsi = c.name
    GROUP BY {year}f.provinsi, c.latitude, c.longitude
)
SELECT {"tahun, " if by_year else ""}provinsi AS nama, CAST(SUM(deb) AS BIGINT) AS debitur,
       CAST(SUM(pen) AS DECIMAL(38,2)) AS penyaluran, latitude, longitude
FROM partials
GROUP BY {"tahun, " if by_year else ""}provinsi, latitude, longitude
"""


PROVINCE_MAP_SQL = _map_sql(False)
PROVINCE_MAP_BY_YEAR_SQL = _map_sql(True)

OUTSTANDING_BY_LENDER_SQL = """
SELECT penyalur, COUNT(*) AS rows, CAST(SUM(debituraktif) AS BIGINT) AS debituraktif,
       CAST(SUM(oslpenyaluran) AS DECIMAL(38,2)) AS oslpenyaluran,
       CAST(SUM(totalpencairan) AS DECIMAL(38,2)) AS totalpencairan,
       CAST(SUM(oslpembiayaan) AS DECIMAL(38,2)) AS oslpembiayaan
FROM outstanding_balances GROUP BY penyalur
"""

LENDER_PORTFOLIO_SQL = """
WITH partials AS (
    SELECT penyalur, SUM(debitur) AS deb, SUM(penyaluran) AS pen
    FROM disbursements_history GROUP BY penyalur
    UNION
    SELECT penyalur, SUM(debitur) AS deb, SUM(penyaluran) AS pen
    FROM disbursements_current GROUP BY penyalur
),
disbursed AS (
    SELECT penyalur, CAST(SUM(deb) AS BIGINT) AS debitur,
           CAST(SUM(pen) AS DECIMAL(38,2)) AS penyaluran
    FROM partials GROUP BY penyalur
),
balances AS (
    SELECT penyalur, CAST(SUM(debituraktif) AS BIGINT) AS debituraktif,
           CAST(SUM(oslpenyaluran) AS DECIMAL(38,2)) AS oslpenyaluran,
           CAST(SUM(totalpencairan) AS DECIMAL(38,2)) AS totalpencairan,
           CAST(SUM(oslpembiayaan) AS DECIMAL(38,2)) AS oslpembiayaan
    FROM outstanding_balances GROUP BY penyalur
)
SELECT COALESCE(d.penyalur, b.penyalur) AS penyalur, d.debitur, d.penyaluran,
       b.debituraktif, b.oslpenyaluran, b.totalpencairan, b.oslpembiayaan
FROM disbursed d FULL OUTER JOIN balances b ON d.penyalur IS NOT DISTINCT FROM b.penyalur
"""

MONTHLY_TREND_SQL = """
SELECT tahun, bulan, CAST(SUM(deb) AS BIGINT) AS ttldebitur,
       CAST(SUM(pen) AS DECIMAL(38,2)) AS ttlpenyaluran
FROM (
    SELECT tahun, bulan, SUM(debitur) AS deb, SUM(penyaluran) AS pen
    FROM disbursements_history GROUP BY tahun, bulan
    UNION
    SELECT tahun, bulan, SUM(debitur) AS deb, SUM(penyaluran) AS pen
    FROM disbursements_current GROUP BY tahun, bulan
) AS partials
GROUP BY tahun, bulan
"""

OUTSTANDING_BY_PROVINCE_SQL = """
SELECT o.provinsi, COUNT(*) AS rows, CAST(SUM(o.debituraktif) AS BIGINT) AS debituraktif,
       CAST(SUM(o.oslpenyaluran) AS DECIMAL(38,2)) AS oslpenyaluran,
       CAST(SUM(o.totalpencairan) AS DECIMAL(38,2)) AS totalpencairan,
       CAST(SUM(o.oslpembiayaan) AS DECIMAL(38,2)) AS oslpembiayaan,
       c.latitude, c.longitude
FROM outstanding_balances o LEFT JOIN province_coordinates c ON o.provinsi = c.name
GROUP BY o.provinsi, c.latitude, c.longitude
"""
