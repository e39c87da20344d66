"""Reports over time: balances as they were known, rolling years, drill-downs and feed changes."""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pantau.operators.aggregate import combine_sources
from pantau.schemas import FACT_COLUMNS, MONEY_SUM
from pantau.sources.feed import (POSITION, judge_lines, lines_of, newest_fetch_per_request,
                                 typed_fact_columns)
from pantau.sources.tables import Facts, load_facts, scan_table

PERCENTILES = [10, 25, 50, 75, 90]
#: Bins of loan sizes for each factor of e; a bin spans about 3 %.
BINS_PER_E = 32
BALANCES = ["debituraktif", "oslpenyaluran", "totalpencairan", "oslpembiayaan"]
DRILLDOWNS = {"period": ["tahun", "bulan"], "region": ["provinsi", "kabkota"],
              "sector": ["groupsektor", "sektor"]}
LEVEL_NAMES = {"period": ["all", "year", "month"], "region": ["all", "province", "regency"],
               "sector": ["all", "group", "sector"]}


def balances_by_run_date_plan(fetches: DataFrame, balances: DataFrame) -> DataFrame:
    """Each lender's balances of the latest month known on every run date.

    Balances are summed per lender and month first. Every month then holds from its own
    date until the lender's next one, and is repeated for the run dates in between. The
    run dates are a short array, at most one a day, that each row filters.
    """
    sums = balances.where("periode IS NOT NULL").groupBy("penyalur", "periode").agg(
        F.sum("debituraktif").alias("debituraktif"),
        *[F.sum(c).cast(MONEY_SUM).alias(c) for c in BALANCES[1:]])
    following = F.lead("periode").over(Window.partitionBy("penyalur").orderBy("periode"))
    run_dates = fetches.agg(F.collect_set("cod")).scalar()
    known = F.filter("run_dates", lambda cod: (cod >= F.col("periode")) & (
        F.col("following").isNull() | (cod < F.col("following"))))
    return (sums.withColumns({"following": following, "run_dates": run_dates})
            .select(F.explode(known).alias("cod"), "penyalur", "periode", *BALANCES))


def balances_by_run_date(spark: SparkSession, root: str) -> DataFrame:
    """Newest known balances per run date of the feed and lender."""
    return balances_by_run_date_plan(scan_table(spark, root, "feed_fetches"),
                                     scan_table(spark, root, "outstanding_balances"))


def rolling_year_by_province_plan(facts: Facts) -> DataFrame:
    """Sums over twelve months per province and month, and growth on the year before.

    Facts are summed to one row per province and month before months without rows are
    filled in with zeros, so the windows only see those few rows.
    """
    usable = F.col("tahun").isNotNull() & F.col("bulan").between(1, 12)
    measures = {"debitur": "debitur", "penyaluran": "penyaluran"}
    sums = combine_sources([f.where(usable) for f in facts.frames()],
                           ["provinsi", "tahun", "bulan"], measures, money_columns=["penyaluran"])
    monthly = sums.select("provinsi", (F.col("tahun") * 12 + F.col("bulan") - 1).alias("month"),
                          *measures)
    span = monthly.agg(F.struct(F.min("month").alias("first"), F.max("month").alias("last")))
    zero = F.lit(0)
    grid = (monthly.select("provinsi").distinct().withColumn("span", span.scalar())
            .select("provinsi", "span.first", F.explode(F.sequence("span.first", "span.last"))
                    .alias("month")))
    filled = (grid.select("provinsi", "month", "first", zero.cast("long").alias("debitur"),
                          zero.cast(MONEY_SUM).alias("penyaluran"))
              .unionByName(monthly.withColumn("first", F.lit(None).cast("int")))
              .groupBy("provinsi", "month")
              .agg(F.max("first").alias("first"), *[F.sum(c).alias(c) for c in measures]))
    by_month = Window.partitionBy("provinsi").orderBy("month")
    year = by_month.rowsBetween(-11, 0)
    rolled = filled.select("provinsi", "month", "first",
                           F.sum("debitur").over(year).alias("debitur"),
                           F.sum("penyaluran").over(year).cast(MONEY_SUM).alias("penyaluran"))
    before = F.when(F.col("month") - 12 >= F.col("first") + 11,
                    F.lag("penyaluran", 12).over(by_month)).cast("double")
    growth = F.when(before != 0, 100 * (F.col("penyaluran").cast("double") - before) / before)
    return (rolled.withColumn("growth", growth).where(F.col("month") >= F.col("first") + 11)
            .select("provinsi", F.floor(F.col("month") / 12).cast("int").alias("tahun"),
                    (F.col("month") % 12 + 1).cast("int").alias("bulan"), "debitur", "penyaluran",
                    "growth"))


def rolling_year_by_province(spark: SparkSession, root: str) -> DataFrame:
    """Borrowers and amount of the last twelve months per province and month."""
    return rolling_year_by_province_plan(load_facts(spark, root))


def drilldown_totals_plan(facts: Facts) -> DataFrame:
    """Every subtotal by period, region and sector, three levels each.

    Facts are summed to the finest combination first, so the 27 grouping sets expand
    those rows and not the facts.
    """
    columns = [c for names in DRILLDOWNS.values() for c in names]
    history, current = (f.select(*columns, "debitur", "penyaluran") for f in facts.frames())
    finest = history.unionByName(current).groupBy(*columns).agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("debitur").alias("debitur"),
        F.sum("penyaluran").alias("penyaluran"))
    period, region, sector = DRILLDOWNS.values()
    sets = [[F.col(c) for c in period[:i] + region[:j] + sector[:k]]
            for i in range(3) for j in range(3) for k in range(3)]

    def level(name: str):
        upper, lower = DRILLDOWNS[name]
        names = LEVEL_NAMES[name]
        return (F.when(F.grouping(upper) == 1, names[0]).when(F.grouping(lower) == 1, names[1])
                .otherwise(names[2]).alias(f"{name}_level"))

    totals = finest.groupingSets(sets, *columns).agg(
        *map(level, DRILLDOWNS), F.sum("fact_rows").alias("fact_rows"),
        F.sum("debitur").alias("debitur"), F.sum("penyaluran").cast(MONEY_SUM).alias("penyaluran"))
    return totals.select(*[f"{name}_level" for name in DRILLDOWNS], *columns, "fact_rows",
                         "debitur", "penyaluran")


def drilldown_totals(spark: SparkSession, root: str) -> DataFrame:
    """All subtotals that the dashboard's drill-down can show."""
    return drilldown_totals_plan(load_facts(spark, root))


def feed_snapshot_changes_plan(fetches: DataFrame, records: DataFrame) -> DataFrame:
    """Fact rows whose number of copies differs between consecutive feed snapshots.

    The snapshots of a year repeat most of each other. Equal rows of all of them are
    brought together once, with their copies per run date (at most one a day), and every
    run date is compared with the one before right there.
    """
    chosen = (newest_fetch_per_request(fetches)
              .where((F.col("attempt_rank") == 1) & F.col("reply").isNull())
              .select("fetch_id", "req_year", "cod"))
    good = judge_lines(lines_of(records, chosen).select(*POSITION, "record")).where("good")
    usable = chosen.join(good.select("fetch_id").distinct(), "fetch_id", "left_semi")
    by_date = Window.partitionBy("req_year").orderBy("cod")
    steps = (usable.withColumn("previous_cod", F.lag("cod").over(by_date))
             .where("previous_cod IS NOT NULL").groupBy("req_year")
             .agg(F.collect_list(F.struct("cod", "previous_cod")).alias("steps")))
    copies = (good.select("fetch_id", *typed_fact_columns()).join(chosen, "fetch_id")
              .groupBy("req_year", "cod", *FACT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
              .groupBy("req_year", *FACT_COLUMNS)
              .agg(F.map_from_entries(F.collect_list(F.struct("cod", "n"))).alias("copies")))

    def held(cod):
        return F.coalesce(F.try_element_at("copies", cod), F.lit(0).cast("long"))

    compared = F.transform("steps", lambda s: F.struct(
        s["cod"].alias("cod"), s["previous_cod"].alias("previous_cod"),
        held(s["previous_cod"]).alias("copies_before"), held(s["cod"]).alias("copies_after")))
    changed = F.filter(compared, lambda s: s["copies_before"] != s["copies_after"])
    return (copies.join(steps, "req_year")
            .select("req_year", *FACT_COLUMNS, F.explode(changed).alias("change"))
            .select("req_year", "change.cod", "change.previous_cod", *FACT_COLUMNS,
                    "change.copies_before", "change.copies_after"))


def feed_snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows that the feed added or withdrew from one run date to the next."""
    return feed_snapshot_changes_plan(scan_table(spark, root, "feed_fetches"),
                                      scan_table(spark, root, "feed_records", balanced=True))


def loan_size_spread_plan(facts: Facts) -> DataFrame:
    """Borrowers and percentiles of their loan sizes per lender and month.

    A fact row stands for ``debitur`` loans of equal size. Loans are counted in bins of
    rising size first, which tells the bins that hold a percentile; only loans in those are
    put in order, so no task sorts all loans of a large lender. The percentiles are exact.
    """
    keys, bin_keys = ["penyalur", "tahun", "bulan"], ["penyalur", "tahun", "bulan", "bin"]
    rows = [f.where("debitur > 0 AND penyaluran IS NOT NULL").select(
        *keys, (F.col("penyaluran").cast("double") / F.col("debitur")).alias("size"), "debitur")
        for f in facts.frames()]
    scale = F.signum("size") * F.log1p(F.abs("size"))
    sizes = (rows[0].unionByName(rows[1]).groupBy(*keys, "size").agg(F.sum("debitur").alias("n"))
             .withColumn("bin", F.floor(scale * BINS_PER_E)))
    lender = Window.partitionBy(*keys)
    bins = (sizes.groupBy(*bin_keys).agg(F.sum("n").alias("held"))
            .withColumns({"borrowers": F.sum("held").over(lender),
                          "upto": F.sum("held").over(lender.orderBy("bin"))})
            .withColumn("below", F.col("upto") - F.col("held")))

    def reaches(count: str, percent: int) -> Column:
        return F.col(count) * 100 >= F.col("borrowers") * percent

    wanted = [reaches("upto", p) & ~reaches("below", p) for p in PERCENTILES]
    bins = bins.where(reduce(or_, wanted)).select(
        *[F.col(k).alias(f"bin_{k}") for k in bin_keys], "borrowers", "below")
    match = reduce(and_, [F.col(k).eqNullSafe(F.col(f"bin_{k}")) for k in bin_keys])
    ordered = sizes.join(bins, match).withColumn("reached", F.col("below") + F.sum("n").over(
        Window.partitionBy(*bin_keys).orderBy("size")))
    return ordered.groupBy(*keys).agg(F.max("borrowers").alias("borrowers"), *[
        F.min(F.when(reaches("reached", p), F.col("size"))).alias(f"p{p}") for p in PERCENTILES])


def loan_size_spread(spark: SparkSession, root: str) -> DataFrame:
    """Spread of loan sizes per lender and month: does a lender still serve small borrowers?"""
    return loan_size_spread_plan(load_facts(spark, root))


def forecast_borrowers_plan(facts: Facts, year: int) -> DataFrame:
    """Borrowers expected per province and month of ``year``, from the years before it.

    The yearly totals of all provinces are carried on along a straight line. That total is
    dealt out by each province's and each month's share of all past borrowers: single
    cells are too few and too noisy to have a trend of their own. With one past year its
    total is repeated. Rows without a month count towards no share, and their province is
    still listed.
    """
    past = [f.where(F.col("tahun") < year).groupBy("provinsi", "tahun", "bulan")
            .agg(F.sum("debitur").alias("debitur")) for f in facts.frames()]
    counted = F.when(F.col("bulan").between(1, 12), F.col("debitur"))
    sums = past[0].unionByName(past[1]).withColumn("debitur", F.coalesce(counted, F.lit(0)))
    line = F.regr_slope("debitur", "tahun") * year + F.regr_intercept("debitur", "tahun")
    expected = (sums.groupBy("tahun").agg(F.sum("debitur").alias("debitur"))
                .agg(F.greatest(F.coalesce(line, F.avg("debitur")), F.lit(0.0))).scalar())
    total = sums.agg(F.sum("debitur")).scalar()
    months = (sums.where(F.col("bulan").between(1, 12)).groupBy("bulan")
              .agg(F.sum("debitur").alias("of_month")).agg(F.map_from_entries(
                  F.collect_list(F.struct("bulan", "of_month")))).scalar())
    provinces = (sums.groupBy("provinsi").agg(F.sum("debitur").alias("of_province"))
                 .withColumns({"expected": expected, "total": total, "months": months})
                 .select("*", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("bulan")))
    of_month = F.coalesce(F.try_element_at("months", F.col("bulan")), F.lit(0))
    share = F.col("of_province") / F.col("total") * (of_month / F.col("total"))
    return provinces.select(
        F.lit(year).cast("int").alias("tahun"), "bulan", "provinsi",
        F.when(F.col("total") > 0, F.col("expected") * share).otherwise(0.0).alias("debitur"))


def forecast_borrowers(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Borrowers to expect next year, as a basis for the new borrower target."""
    return forecast_borrowers_plan(load_facts(spark, root), year)


def replay_run_dates_plan(fetches: DataFrame, records: DataFrame, history: DataFrame,
                          balances: DataFrame) -> DataFrame:
    """The headline figures that every nightly run of the feed left on the dashboard.

    A run takes the newest fetch of its date and year. Where that failed or has no good
    line, the current-year table of the last successful run stays. Lines and balances are
    summed per fetch and per month first, so the window over all dates, which runs in one
    task, sees one row a day and one a month.
    """
    chosen = (newest_fetch_per_request(fetches.where(F.col("req_year") == F.year("cod")))
              .where((F.col("attempt_rank") == 1) & F.col("reply").isNull())
              .select("cod", "fetch_id"))
    good = judge_lines(lines_of(records, chosen).select(*POSITION, "record")).where("good")
    sums = [F.sum("debitur").alias("debitur"),
            F.sum("penyaluran").cast(MONEY_SUM).alias("penyaluran")]
    loaded = (good.select("fetch_id", *typed_fact_columns()).groupBy("fetch_id").agg(*sums)
              .join(chosen, "fetch_id").select("cod", F.struct("fetch_id", "debitur", "penyaluran")
                                               .alias("loaded")))
    runs = fetches.select("cod").distinct().join(loaded, "cod", "left")
    months = balances.groupBy(F.col("periode").alias("cod")).agg(
        *[F.sum(c).alias(c) for c in BALANCES])
    # Balances without a month come first and so count on every date.
    by_date = Window.orderBy(F.col("cod").asc_nulls_first())
    replayed = (runs.withColumn("is_run", F.lit(True))
                .unionByName(months, allowMissingColumns=True)
                .select("cod", "is_run", F.last("loaded", ignorenulls=True).over(by_date)
                        .alias("now"), *[F.sum(c).over(by_date).alias(c) for c in BALANCES])
                .where("is_run").withColumn("old", history.agg(F.struct(*sums)).scalar()))
    same = (F.col("old.debitur").eqNullSafe(F.col("now.debitur"))
            & F.col("old.penyaluran").eqNullSafe(F.col("now.penyaluran")))

    def total(name: str) -> Column:
        old, now = F.col(f"old.{name}"), F.col(f"now.{name}")
        both = F.when(same, old).otherwise(F.coalesce(old + now, old, now))
        return F.when(F.col("now").isNotNull(), both)

    active, *money = BALANCES
    return replayed.select(
        "cod", "now.fetch_id", total("debitur").alias("total_debitur"),
        total("penyaluran").cast(MONEY_SUM).alias("total_penyaluran"),
        F.col(active).alias("total_debitur_aktif"),
        *[F.col(c).cast(MONEY_SUM).alias(name) for c, name in zip(
            money, ["total_penyaluran_osl", "total_pembiayaan", "total_pengembalian"])])


def replay_run_dates(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures as the dashboard showed them on each run date."""
    return replay_run_dates_plan(*[scan_table(spark, root, name) for name in (
        "feed_fetches", "feed_records", "disbursements_history", "outstanding_balances")])


LOAN_SIZE_SPREAD_SQL = """
WITH loans AS (
    SELECT penyalur, tahun, bulan, debitur, penyaluran::DOUBLE / debitur AS size
    FROM (SELECT * FROM disbursements_history UNION ALL BY NAME SELECT * FROM disbursements_current)
    WHERE debitur > 0 AND penyaluran IS NOT NULL),
ranked AS (
    SELECT *, SUM(debitur) OVER (PARTITION BY penyalur, tahun, bulan ORDER BY size) AS reached,
           SUM(debitur) OVER (PARTITION BY penyalur, tahun, bulan) AS total
    FROM loans)
SELECT penyalur, tahun, bulan, SUM(debitur)::BIGINT AS borrowers,
       MIN(size) FILTER (reached * 100 >= total * 10) AS p10,
       MIN(size) FILTER (reached * 100 >= total * 25) AS p25,
       MIN(size) FILTER (reached * 100 >= total * 50) AS p50,
       MIN(size) FILTER (reached * 100 >= total * 75) AS p75,
       MIN(size) FILTER (reached * 100 >= total * 90) AS p90
FROM ranked GROUP BY penyalur, tahun, bulan
"""

BALANCES_BY_RUN_DATE_SQL = """
WITH months AS (
    SELECT penyalur, periode, SUM(debituraktif)::BIGINT AS debituraktif,
           SUM(oslpenyaluran) AS oslpenyaluran, SUM(totalpencairan) AS totalpencairan,
           SUM(oslpembiayaan) AS oslpembiayaan
    FROM outstanding_balances WHERE periode IS NOT NULL GROUP BY ALL)
SELECT cod, months.* FROM (SELECT DISTINCT cod FROM feed_fetches) JOIN months ON periode <= cod
QUALIFY ROW_NUMBER() OVER (PARTITION BY cod, penyalur ORDER BY periode DESC) = 1
"""

ROLLING_YEAR_BY_PROVINCE_SQL = """
WITH partials AS (
    SELECT provinsi, tahun, bulan, SUM(debitur) AS d, SUM(penyaluran) AS p
    FROM disbursements_history WHERE tahun IS NOT NULL AND bulan BETWEEN 1 AND 12 GROUP BY ALL
    UNION
    SELECT provinsi, tahun, bulan, SUM(debitur), SUM(penyaluran)
    FROM disbursements_current WHERE tahun IS NOT NULL AND bulan BETWEEN 1 AND 12 GROUP BY ALL),
months AS (SELECT provinsi, tahun * 12 + bulan - 1 AS m, d, p FROM partials),
grid AS (
    SELECT provinsi, UNNEST(RANGE(lo + 11, hi + 1)) AS m
    FROM (SELECT DISTINCT provinsi FROM months), (SELECT MIN(m) AS lo, MAX(m) AS hi FROM months)),
years AS (
    SELECT g.provinsi, g.m, COALESCE(SUM(d), 0)::BIGINT AS debitur,
           COALESCE(SUM(p), 0)::DECIMAL(38, 2) AS penyaluran
    FROM grid g LEFT JOIN months x
      ON x.provinsi IS NOT DISTINCT FROM g.provinsi AND x.m BETWEEN g.m - 11 AND g.m
    GROUP BY ALL)
SELECT y.provinsi, (y.m // 12)::INT AS tahun, (y.m % 12 + 1)::INT AS bulan, y.debitur, y.penyaluran,
       CASE WHEN b.penyaluran <> 0
            THEN 100 * (y.penyaluran::DOUBLE - b.penyaluran::DOUBLE) / b.penyaluran::DOUBLE END
           AS growth
FROM years y LEFT JOIN years b ON b.provinsi IS NOT DISTINCT FROM y.provinsi AND b.m = y.m - 12
"""

DRILLDOWN_TOTALS_SQL = """
SELECT CASE WHEN GROUPING(tahun) = 1 THEN 'all' WHEN GROUPING(bulan) = 1 THEN 'year'
            ELSE 'month' END AS period_level,
       CASE WHEN GROUPING(provinsi) = 1 THEN 'all' WHEN GROUPING(kabkota) = 1 THEN 'province'
            ELSE 'regency' END AS region_level,
       CASE WHEN GROUPING(groupsektor) = 1 THEN 'all' WHEN GROUPING(sektor) = 1 THEN 'group'
            ELSE 'sector' END AS sector_level,
       tahun, bulan, provinsi, kabkota, groupsektor, sektor, COUNT(*) AS fact_rows,
       SUM(debitur)::BIGINT AS debitur, SUM(penyaluran) AS penyaluran
FROM (SELECT * FROM disbursements_history UNION ALL BY NAME SELECT * FROM disbursements_current)
GROUP BY ROLLUP (tahun, bulan), ROLLUP (provinsi, kabkota), ROLLUP (groupsektor, sektor)
"""
