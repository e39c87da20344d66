"""Data-quality reports over the fact tables and the stored dashboard tables.

They explain the dashboard's numbers: values that differ only by case or
spacing, identical partial totals that are counted once, provinces without
coordinates, repeated rows, months held by both tables, and stored rows that a
refresh leaves stale. ``*_SQL`` constants state them in plain SQL (run clock
2026-12-31, year 'all').
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from pantau.functions.scalar import ALL_YEARS, as_of_timestamp, year_label
from pantau.operators.filters import filter_year
from pantau.operators.join import MAX_BROADCAST_BYTES, is_small, null_safe_condition
from pantau.plans.breakdown import source_partials
from pantau.schemas import (CHART_DIMENSIONS, FACT_COLUMNS, FACT_TEXT_COLUMNS, FACT_TYPES,
                            MONEY_SUM)
from pantau.sources.tables import Facts, load_facts, scan_table

# Columns compared by the case/spacing check: every text dimension of the facts.
VARIANT_COLUMNS = ["jk", "usia", "tenor", "jenisakad", "skema", "pembiayaan", "provinsi",
                   "kabkota", "penyalur", "sektor", "groupsektor", "linkage"]

#: Characters in which a misspelt province may differ from its name on the map.
MAX_EDITS = 2

#: Repeated row hashes that are broadcast at most, at four bytes each.
MAX_REPEATED_HASHES = MAX_BROADCAST_BYTES // 4

# Kinds of partial total checked for collisions: the ungrouped total and these.
COLLISION_COLUMNS = ["jk", "usia", "tenor", "jenisakad", "skema", "pembiayaan", "provinsi"]


def _stacked_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(type, nama) for every row and column: a long view from one scan."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("type"), F.col(c).cast(T.StringType()).alias("nama"))
        for c in columns]))
    return df.select(pairs.alias("p")).select("p.type", "p.nama")


def folded(text: Column) -> Column:
    """``text`` in lower case and without white space at both ends."""
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def _variant_counts(facts: Facts, columns: list[str]) -> DataFrame:
    """Rows per column (``type``) and raw value, with the value's trimmed, lower-cased form."""
    long = _stacked_values(facts.history, columns).unionByName(
        _stacked_values(facts.current, columns))
    return (long.where(F.col("nama").isNotNull())
            .groupBy("type", "nama").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("folded", folded(F.col("nama"))))


def category_variants_plan(facts: Facts, columns=VARIANT_COLUMNS) -> DataFrame:
    """Raw values whose trimmed, lower-cased form is shared by another raw value."""
    counts = _variant_counts(facts, columns)
    # Raw values per folded form, counted with a window over the small
    # per-value frame, so the fact scans are not split into two branches.
    per_form = Window.partitionBy("type", "folded")
    return (counts.withColumn("__raw", F.count(F.lit(1)).over(per_form))
            .where(F.col("__raw") >= 2).select("type", "folded", "nama", "rows"))


def category_variants(spark: SparkSession, root: str) -> DataFrame:
    """Category values that differ only by case or surrounding white space."""
    return category_variants_plan(load_facts(spark, root))


def unify_category_spelling_plan(facts: Facts, columns=VARIANT_COLUMNS) -> DataFrame:
    """Fact rows of both tables in which variants of a category have one spelling.

    The spelling found in most rows wins, on a tie the smallest by code point. Only values
    that change are looked up: a short list, broadcast after its size is measured.
    """
    counts = _variant_counts(facts, columns)
    per_form = Window.partitionBy("type", "folded").orderBy(F.desc("rows"), "nama")
    changes = (counts.withColumn("usual", F.first("nama").over(per_form))
               .where(F.col("nama") != F.col("usual")).select("type", "nama", "usual").checkpoint())
    small = is_small(changes)
    frames = [df.select(F.lit(src).alias("src"), *FACT_COLUMNS) for src, df in facts.sources()]
    rows = frames[0].unionByName(frames[1])
    for c in [r["type"] for r in changes.select("type").distinct().collect()]:
        change = changes.where(F.col("type") == c).select(F.col("nama").alias("raw"), "usual")
        rows = (rows.join(F.broadcast(change) if small else change, F.col(c) == F.col("raw"), "left")
                .withColumn(c, F.coalesce("usual", c)).drop("raw", "usual"))
    return rows


def unify_category_spelling(spark: SparkSession, root: str) -> DataFrame:
    """All fact rows, with category values that differ by case or outer spaces made equal."""
    return unify_category_spelling_plan(load_facts(spark, root))


def fact_null_profile_plan(facts: Facts) -> DataFrame:
    """Rows, NULLs and exactly-empty texts per table and column; one scan each."""
    frames = []
    for src, df in facts.sources():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for c in FACT_COLUMNS:
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"n__{c}"))
            empty = F.count_if(F.col(c) == "") if c in FACT_TEXT_COLUMNS else F.lit(0)
            aggs.append(empty.cast(T.LongType()).alias(f"e__{c}"))
        wide = df.agg(*aggs)
        rows = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n__{c}").alias("null_rows"),
                     F.col(f"e__{c}").alias("empty_rows")) for c in FACT_COLUMNS]))
        frames.append(wide.select(F.lit(src).alias("src"), "__rows", rows.alias("r")).select(
            "src", "r.column_name", F.col("__rows").alias("rows"), "r.null_rows",
            "r.empty_rows"))
    return frames[0].unionByName(frames[1])


def fact_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per table and column: rows, NULL rows and empty-text rows."""
    return fact_null_profile_plan(load_facts(spark, root))


def yearly_totals_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Rows, borrowers, amount and distinct months per table and year.

    Summed per (year, month) first and rolled up, so the month count is a plain
    count of non-null months rather than a distinct aggregate.
    """
    frames = []
    for src, df in load_facts(spark, root).sources():
        monthly = df.groupBy("tahun", "bulan").agg(
            F.count(F.lit(1)).alias("rows"), F.sum("debitur").alias("debitur"),
            F.sum("penyaluran").alias("penyaluran"))
        frames.append(monthly.groupBy("tahun").agg(
            F.sum("rows").alias("rows"), F.sum("debitur").alias("debitur"),
            F.sum("penyaluran").cast(MONEY_SUM).alias("penyaluran"),
            F.count("bulan").alias("months"),
        ).select(F.lit(src).alias("src"), "tahun", "rows", "debitur", "penyaluran", "months"))
    return frames[0].unionByName(frames[1])


def current_off_year_rows(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Rows of the current-year table whose year is not the run year (or NULL)."""
    year = as_of_timestamp(as_of).year
    current = scan_table(spark, root, "disbursements_current")
    return current.where(F.col("tahun").isNull() | (F.col("tahun") != F.lit(year)))


def overlap_months(spark: SparkSession, root: str) -> DataFrame:
    """Year-months held by both fact tables, with each table's size there."""
    facts = load_facts(spark, root)

    def sized(df: DataFrame, prefix: str) -> DataFrame:
        return (df.where(F.col("tahun").isNotNull() & F.col("bulan").isNotNull())
                .groupBy("tahun", "bulan").agg(
                    F.count(F.lit(1)).alias(f"{prefix}_rows"),
                    F.sum("debitur").alias(f"{prefix}_debitur"),
                    F.sum("penyaluran").cast(MONEY_SUM).alias(f"{prefix}_penyaluran")))

    joined = sized(facts.history, "history").join(sized(facts.current, "current"),
                                                  ["tahun", "bulan"], "inner")
    return joined.select("tahun", "bulan", "history_rows", "current_rows", "history_debitur",
                         "current_debitur", "history_penyaluran", "current_penyaluran")


def duplicate_rows_plan(df: DataFrame, columns=FACT_COLUMNS) -> DataFrame:
    """Distinct rows occurring at least twice, with their number of copies.

    Nearly all rows are distinct, so only their hashes are shuffled at first. Rows whose
    hash occurs once are then left out where they are read, and a GROUP BY over every
    column compares the others. The repeated hashes are broadcast in short form, in lists
    by their first bits; where they are more than MAX_REPEATED_HASHES, all rows are grouped.
    """
    def short(row_hash: Column) -> tuple[Column, Column]:
        return F.shiftrightunsigned(row_hash, 48), row_hash.bitwiseAND(0x7FFFFFFF).cast("int")

    start, rest = short(F.col("hash"))
    repeated = (df.select(F.xxhash64(*columns).alias("hash")).groupBy("hash").count()
                .where("count > 1").groupBy(start.alias("__start"))
                .agg(F.collect_list(rest).alias("__rests")).checkpoint())
    if (repeated.agg(F.sum(F.size("__rests"))).first()[0] or 0) <= MAX_REPEATED_HASHES:
        start, rest = short(F.xxhash64(*columns))
        df = df.join(F.broadcast(repeated), (start == F.col("__start"))
                     & F.array_contains("__rests", rest), "left_semi")
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def duplicate_fact_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows repeated within a fact table (all 16 columns equal, NULLs equal)."""
    history, current = [df.select(F.lit(src).alias("src"), *FACT_COLUMNS)
                        for src, df in load_facts(spark, root).sources()]
    return duplicate_rows_plan(history.unionByName(current), ["src", *FACT_COLUMNS])


def partial_collisions_plan(facts: Facts, year=ALL_YEARS,
                            columns=COLLISION_COLUMNS) -> DataFrame:
    """Partial totals (per kind and value) that both tables give identically.

    Uses the same single-scan per-source sums as the charts; a table without rows
    for the year counts as a (NULL, NULL) total.
    """
    label = year_label(year)
    partials = source_partials(facts, columns, year).withColumn("__real", F.lit(1))
    # A table without rows for the year has no total row; a NULL filler row per
    # table stands in for it. The filler is unioned rather than joined, so the
    # fact scans feed one branch only.
    filler = (facts.history.sparkSession.range(1)
              .select(F.explode(F.array(F.lit("history"), F.lit("current"))).alias("__src"))
              .select("__src", F.lit("__total__").alias("type"),
                      F.lit(None).cast(T.StringType()).alias("nama"),
                      F.lit(None).cast(partials.schema["deb"].dataType).alias("deb"),
                      F.lit(None).cast(partials.schema["pen"].dataType).alias("pen"),
                      F.lit(0).alias("__real")))
    best = (partials.unionByName(filler).groupBy("__src", "type", "nama")
            .agg(F.max_by(F.struct("deb", "pen"), "__real").alias("__v"))
            .select("__src", "type", "nama", "__v.deb", "__v.pen"))
    shared = (best.groupBy("type", "nama", "deb", "pen")
              .agg(F.min("__src").alias("__a"), F.max("__src").alias("__b"))
              .where(F.col("__a") != F.col("__b")))
    kind = F.when(F.col("type") == "__total__", F.lit("total")).otherwise(F.col("type"))
    return shared.select(kind.alias("type"), "nama", F.lit(label).alias("tahun"),
                         F.col("deb").cast(T.LongType()).alias("ttldebitur"),
                         F.col("pen").cast(MONEY_SUM).alias("ttlpenyaluran"))


def partial_collisions(spark: SparkSession, root: str, year=ALL_YEARS) -> DataFrame:
    """Partial totals counted once because both fact tables give them identically."""
    return partial_collisions_plan(load_facts(spark, root), year)


def unmapped_provinces(spark: SparkSession, root: str) -> DataFrame:
    """Province values without an exactly matching coordinate row, with their size."""
    facts = load_facts(spark, root)
    pooled = facts.history.select("provinsi", "debitur", "penyaluran").unionByName(
        facts.current.select("provinsi", "debitur", "penyaluran"))
    sized = pooled.groupBy("provinsi").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("debitur").alias("debitur"),
        F.sum("penyaluran").cast(MONEY_SUM).alias("penyaluran"))
    names = scan_table(spark, root, "province_coordinates").select("name")
    return sized.join(names, sized["provinsi"] == names["name"], "left_anti")


def closest_names(values: DataFrame, names: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """The name nearest to every value, at most ``max_edits`` changed characters away.

    ``values`` has distinct texts ``value``, ``names`` has ``name``; case and outer white
    space don't count. Returns ``value``, ``match`` and ``edits``, both NULL where no name is
    near enough; of equally near names the smallest by code point is taken.

    No value meets every name. A name is cut into one piece more than there may be edits,
    so one piece at least stands unchanged in the value, moved by ``max_edits`` characters
    at most: those pieces are joined, and only pairs that share one are measured.
    """
    pieces = max_edits + 1

    def edge(length: Column, number: Column) -> Column:
        return F.floor(length * number / pieces).cast("int")

    def piece(text: Column, shift: Column | int = 0) -> Column:
        start = edge(F.col("length"), F.col("number"))
        width = edge(F.col("length"), F.col("number") + 1) - start
        whole = (start + shift >= 0) & (start + shift + width <= F.length(text))
        return F.when(whole, F.substring(text, start + shift + 1, width))

    numbers = F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("number")
    known = names.where("name IS NOT NULL").select("name").distinct().withColumn(
        "known", folded(F.col("name")))
    known = (known.select("*", F.length("known").alias("length"), numbers)
             .withColumn("piece", piece(F.col("known"))))
    asked = values.select("value", folded(F.col("value")).alias("asked"))
    length = F.length("asked")
    asked_pieces = (
        asked.select("*", F.explode(F.sequence(F.greatest(length - max_edits, F.lit(0)),
                                               length + max_edits)).alias("length"))
        .select("*", numbers)
        .select("*", F.explode(F.sequence(F.lit(-max_edits), F.lit(max_edits))).alias("shift"))
        .select("value", "asked", "length", "number", piece(F.col("asked"), F.col("shift"))
                .alias("piece")).where("piece IS NOT NULL").distinct())
    edits = F.levenshtein("asked", "known")
    best = (asked_pieces.join(known, ["length", "number", "piece"])
            .select("value", F.struct(edits.alias("edits"), "name").alias("found"))
            .where(F.col("found.edits") <= max_edits)
            .groupBy("value").agg(F.min("found").alias("found")))
    return values.join(best, "value", "left").select(
        "value", F.col("found.name").alias("match"), F.col("found.edits").alias("edits"))


def match_unmapped_provinces(spark: SparkSession, root: str, max_edits: int = MAX_EDITS
                             ) -> DataFrame:
    """The coordinate row that each province missing from the map probably means."""
    unmapped = unmapped_provinces(spark, root).where("provinsi IS NOT NULL")
    names = scan_table(spark, root, "province_coordinates")
    return (closest_names(unmapped.select(F.col("provinsi").alias("value")), names, max_edits)
            .withColumnRenamed("value", "provinsi"))


def stale_map_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stored map rows whose province occurs in neither fact table."""
    facts = load_facts(spark, root)
    provinces = (facts.history.select("provinsi").unionByName(facts.current.select("provinsi"))
                 .distinct())
    stored = scan_table(spark, root, "dashboard_map")
    return stored.join(provinces, stored["nama"].eqNullSafe(provinces["provinsi"]), "left_anti")


def chart_unmatched_categories_plan(facts: Facts, chart: DataFrame, year=ALL_YEARS,
                                    dimensions=CHART_DIMENSIONS) -> DataFrame:
    """Categories computed but not stored ('new') or stored but not computed
    ('stale') for one year value; NULL matches NULL."""
    label = year_label(year)
    # Distinct combinations first (combined map-side), so the explode into
    # (type, value) pairs sees one row per combination, not per fact row.
    combos = [filter_year(df, year).select(*dimensions) for df in facts.frames()]
    distinct = combos[0].unionByName(combos[1]).distinct()
    computed = _stacked_values(distinct, dimensions).distinct()
    stored = (chart.where(F.col("type").isin(*dimensions) & (F.col("tahun") == F.lit(label)))
              .select("type", "nama").distinct())
    c = computed.select(F.col("type").alias("c_type"), F.col("nama").alias("c_nama"))
    s = stored.select(F.col("type").alias("s_type"), F.col("nama").alias("s_nama"))
    joined = c.join(s, null_safe_condition(c, s, [("c_type", "s_type"), ("c_nama", "s_nama")]),
                    "full")
    one_side = joined.where(F.col("c_type").isNull() | F.col("s_type").isNull())
    new = F.col("s_type").isNull()
    return one_side.select(
        F.when(new, F.col("c_type")).otherwise(F.col("s_type")).alias("type"),
        F.when(new, F.col("c_nama")).otherwise(F.col("s_nama")).alias("nama"),
        F.lit(label).alias("tahun"),
        F.when(new, F.lit("new")).otherwise(F.lit("stale")).alias("side"))


def chart_unmatched_categories(spark: SparkSession, root: str, year=ALL_YEARS) -> DataFrame:
    """Chart categories the refresh would drop (new) or leave stale (stored)."""
    return chart_unmatched_categories_plan(load_facts(spark, root),
                                           scan_table(spark, root, "dashboard_chart"), year)


def _union_all_facts(select: str) -> str:
    return (f"SELECT {select} FROM disbursements_history UNION ALL "
            f"SELECT {select} FROM disbursements_current")


CATEGORY_VARIANTS_SQL = "\nUNION ALL\n".join(f"""
SELECT * FROM (
    WITH v AS (
        SELECT {c} AS nama, COUNT(*) AS rows
        FROM ({_union_all_facts(c)}) AS pooled WHERE {c} IS NOT NULL GROUP BY {c}
    ), f AS (
        SELECT nama, rows, lower(regexp_replace(nama, '^\\s+|\\s+$', '', 'g')) AS folded FROM v
    )
    SELECT '{c}' AS type, folded, nama, rows FROM f
    WHERE folded IN (SELECT folded FROM f GROUP BY folded HAVING COUNT(*) >= 2)
) AS {c}_variants""" for c in VARIANT_COLUMNS)


def _null_profile_sql() -> str:
    arms = []
    for src, table in (("history", "disbursements_history"),
                       ("current", "disbursements_current")):
        for c in FACT_COLUMNS:
            empty = f"COUNT(*) FILTER (WHERE {c} = '')" if c not in FACT_TYPES else "0"
            arms.append(f"SELECT '{src}' AS src, '{c}' AS column_name, COUNT(*) AS rows, "
                        f"COUNT(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
                        f"CAST({empty} AS BIGINT) AS empty_rows FROM {table}")
    return "\nUNION ALL\n".join(arms)


FACT_NULL_PROFILE_SQL = _null_profile_sql()

YEARLY_TOTALS_BY_SOURCE_SQL = """
SELECT 'history' AS src, tahun, COUNT(*) AS rows, CAST(SUM(debitur) AS BIGINT) AS debitur,
       CAST(SUM(penyaluran) AS DECIMAL(38,2)) AS penyaluran, COUNT(DISTINCT bulan) AS months
FROM disbursements_history GROUP BY tahun
UNION ALL
SELECT 'current' AS src, tahun, COUNT(*) AS rows, CAST(SUM(debitur) AS BIGINT) AS debitur,
       CAST(SUM(penyaluran) AS DECIMAL(38,2)) AS penyaluran, COUNT(DISTINCT bulan) AS months
FROM disbursements_current GROUP BY tahun
"""

CURRENT_OFF_YEAR_ROWS_SQL = """
SELECT * FROM disbursements_current WHERE tahun IS NULL OR tahun <> 2026
"""

OVERLAP_MONTHS_SQL = """
WITH h AS (
    SELECT tahun, bulan, COUNT(*) AS n, CAST(SUM(debitur) AS BIGINT) AS d,
           CAST(SUM(penyaluran) AS DECIMAL(38,2)) AS p
    FROM disbursements_history WHERE tahun IS NOT NULL AND bulan IS NOT NULL GROUP BY tahun, bulan
), c AS (
    SELECT tahun, bulan, COUNT(*) AS n, CAST(SUM(debitur) AS BIGINT) AS d,
           CAST(SUM(penyaluran) AS DECIMAL(38,2)) AS p
    FROM disbursements_current WHERE tahun IS NOT NULL AND bulan IS NOT NULL GROUP BY tahun, bulan
)
SELECT h.tahun, h.bulan, h.n AS history_rows, c.n AS current_rows, h.d AS history_debitur,
       c.d AS current_debitur, h.p AS history_penyaluran, c.p AS current_penyaluran
FROM h JOIN c ON h.tahun = c.tahun AND h.bulan = c.bulan
"""

_ALL_FACT_COLUMNS = ", ".join(FACT_COLUMNS)

DUPLICATE_FACT_ROWS_SQL = f"""
SELECT 'history' AS src, {_ALL_FACT_COLUMNS}, COUNT(*) AS copies
FROM disbursements_history GROUP BY ALL HAVING COUNT(*) > 1
UNION ALL
SELECT 'current' AS src, {_ALL_FACT_COLUMNS}, COUNT(*) AS copies
FROM disbursements_current GROUP BY ALL HAVING COUNT(*) > 1
"""


def _collisions_sql() -> str:
    arms = [f"""
    SELECT 'total' AS type, CAST(NULL AS VARCHAR) AS nama, h.deb, h.pen
    FROM (SELECT SUM(debitur) AS deb, SUM(penyaluran) AS pen FROM disbursements_history) h
    JOIN (SELECT SUM(debitur) AS deb, SUM(penyaluran) AS pen FROM disbursements_current) c
      ON h.deb IS NOT DISTINCT FROM c.deb AND h.pen IS NOT DISTINCT FROM c.pen"""]
    for c in COLLISION_COLUMNS:
        arms.append(f"""
    SELECT '{c}' AS type, h.nama, h.deb, h.pen
    FROM (SELECT {c} AS nama, SUM(debitur) AS deb, SUM(penyaluran) AS pen
          FROM disbursements_history GROUP BY {c}) h
    JOIN (SELECT {c} AS nama, SUM(debitur) AS deb, SUM(penyaluran) AS pen
          FROM disbursements_current GROUP BY {c}) c
      ON h.nama IS NOT DISTINCT FROM c.nama AND h.deb IS NOT DISTINCT FROM c.deb
     AND h.pen IS NOT DISTINCT FROM c.pen""")
    return f"""
SELECT type, nama, 'all' AS tahun, CAST(deb AS BIGINT) AS ttldebitur,
       CAST(pen AS DECIMAL(38,2)) AS ttlpenyaluran
FROM ({" UNION ALL ".join(arms)}) AS shared
"""


PARTIAL_COLLISIONS_SQL = _collisions_sql()

UNMAPPED_PROVINCES_SQL = f"""
SELECT provinsi, COUNT(*) AS rows, CAST(SUM(debitur) AS BIGINT) AS debitur,
       CAST(SUM(penyaluran) AS DECIMAL(38,2)) AS penyaluran
FROM ({_union_all_facts("provinsi, debitur, penyaluran")}) AS pooled
WHERE provinsi IS NULL OR provinsi NOT IN (SELECT name FROM province_coordinates)
GROUP BY provinsi
"""

STALE_MAP_ROWS_SQL = f"""
SELECT * FROM dashboard_map m
WHERE NOT EXISTS (
    SELECT 1 FROM ({_union_all_facts("provinsi")}) AS f
    WHERE f.provinsi IS NOT DISTINCT FROM m.nama)
"""


def _unmatched_sql() -> str:
    dims = ", ".join(f"'{d}'" for d in CHART_DIMENSIONS)
    computed = " UNION ".join(
        f"SELECT '{d}' AS type, CAST({d} AS VARCHAR) AS nama FROM disbursements_history "
        f"UNION SELECT '{d}' AS type, CAST({d} AS VARCHAR) AS nama FROM disbursements_current"
        for d in CHART_DIMENSIONS)
    return f"""
WITH computed AS ({computed}),
stored AS (SELECT DISTINCT type, nama FROM dashboard_chart WHERE type IN ({dims}) AND tahun = 'all')
SELECT type, nama, 'all' AS tahun, 'new' AS side FROM computed c
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.type = c.type AND s.nama IS NOT DISTINCT FROM c.nama)
UNION ALL
SELECT type, nama, 'all' AS tahun, 'stale' AS side FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM computed c WHERE s.type = c.type AND s.nama IS NOT DISTINCT FROM c.nama)
"""


CHART_UNMATCHED_CATEGORIES_SQL = _unmatched_sql()
