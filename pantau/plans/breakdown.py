"""Borrowers, amount and borrower share per category, for many dimensions at once.

One scan of each fact table feeds every dimension: the two tables are tagged with
their source, unioned, summed per combination of all requested dimensions, and
then aggregated with GROUPING SETS, one set per (source, [year,] dimension) plus
(source, [year]) for the total. Both aggregations combine map-side, so each
shuffle carries one partial row per (task, group), whatever the data volume, and
the grouping-set expansion only sees one row per key combination.

The per-source partial rows are then pooled with a set union (an identical
(category, sums) row from both tables counts once), summed per category, and
divided by the total found the same way without grouping. All of this runs on
frames with one row per category, so it is cheap at any scale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from pantau.functions.scalar import ALL_YEARS, parse_year, percent_share
from pantau.operators.filters import filter_year
from pantau.schemas import BREAKDOWN_COLUMNS, MONEY_SUM
from pantau.sources.tables import Facts

_SRC = "__src"
_TOTAL = "__total__"


def _tagged(facts: Facts, dimensions: Sequence[str], year: int | None,
            by_year: bool) -> DataFrame:
    columns = list(dict.fromkeys(dimensions))
    keep = columns + (["tahun"] if by_year and "tahun" not in columns else [])
    frames = []
    for src, df in facts.sources():
        df = filter_year(df, ALL_YEARS if year is None else year)
        frames.append(df.select(F.lit(src).alias(_SRC), *keep, "debitur", "penyaluran"))
    return frames[0].unionByName(frames[1])


def source_partials(facts: Facts, dimensions: Sequence[str], year=ALL_YEARS,
                    by_year: bool = False) -> DataFrame:
    """Per-source sums for every dimension and the total, from one scan.

    Returns (__src, [tahun,] type, nama, deb, pen) where type is the dimension
    name, or ``__total__`` for the ungrouped total, and nama is the category as
    text. With ``by_year`` the sums are also split by tahun (NULL included).
    A source without rows yields no total row.
    """
    dims = list(dict.fromkeys(dimensions))
    year_value = parse_year(year)
    tagged = _tagged(facts, dims, year_value, by_year)
    base = [_SRC] + (["tahun"] if by_year else [])
    sets = [base + [d] for d in dims] + [base]
    # Pre-aggregate by the full key combination first: one decimal addition per
    # input row (instead of one per grouping set), and the grouping-set
    # expansion then runs on one row per combination, not per fact row.
    combined = tagged.groupBy(*base, *dims).agg(F.sum("debitur").alias("debitur"),
                                                F.sum("penyaluran").alias("penyaluran"))
    grouped = combined.groupingSets(
        [[F.col(c) for c in s] for s in sets], *[F.col(c) for c in base + dims]
    ).agg(
        F.sum("debitur").alias("deb"),
        F.sum("penyaluran").alias("pen"),
        *[F.grouping(d).alias(f"__g_{d}") for d in dims],
    )
    kind = F.lit(_TOTAL)
    name = F.lit(None).cast(T.StringType())
    for d in reversed(dims):
        active = F.col(f"__g_{d}") == 0
        kind = F.when(active, F.lit(d)).otherwise(kind)
        name = F.when(active, F.col(d).cast(T.StringType())).otherwise(name)
    return grouped.select(*base, kind.alias("type"), name.alias("nama"), "deb", "pen")


def pooled_shares(partials: DataFrame, label_col: str = "tahun") -> DataFrame:
    """Pool per-source partial rows, collapse identical ones, add, and divide.

    ``partials`` holds (__src, <label_col>, type, nama, deb, pen), with type
    ``__total__`` marking each source's total. Returns the breakdown rows.
    """
    pooled = (partials.select(label_col, "type", "nama", "deb", "pen").distinct()
              .groupBy(label_col, "type", "nama")
              .agg(F.sum("deb").alias("ttldebitur"), F.sum("pen").alias("ttlpenyaluran")))
    # The total is spread over its label's rows with a window: one scan of each
    # table feeds both the groups and the denominator, and a window partition
    # holds one row per category of that year label, i.e. output rows only.
    by_label = Window.partitionBy(label_col)
    joined = pooled.withColumn(
        "__t", F.max(F.when(F.col("type") == _TOTAL, F.col("ttldebitur"))).over(by_label))
    return joined.where(F.col("type") != _TOTAL).select(
        "type", "nama", F.col(label_col).alias("tahun"),
        F.col("ttldebitur").cast(T.LongType()).alias("ttldebitur"),
        F.col("ttlpenyaluran").cast(MONEY_SUM).alias("ttlpenyaluran"),
        percent_share(F.col("ttldebitur"), F.col("__t")).alias("persentase"),
    )


def breakdowns(facts: Facts, dimensions: Sequence[str], year=ALL_YEARS) -> DataFrame:
    """Chart rows for ``dimensions`` and one year value ('all' or an integer).

    Columns: type, nama, tahun (the year label), ttldebitur, ttlpenyaluran,
    persentase. NULL and '' are separate categories; text is compared exactly.
    """
    label = ALL_YEARS if parse_year(year) is None else str(parse_year(year))
    partials = source_partials(facts, dimensions, year).withColumn("tahun", F.lit(label))
    return pooled_shares(partials).select(*BREAKDOWN_COLUMNS)


def breakdowns_by_year(facts: Facts, dimensions: Sequence[str],
                       include_all: bool = True) -> DataFrame:
    """Chart rows for every non-null year present, and for 'all' when asked.

    Still one scan per table: sums are taken per (source, tahun, category) and
    the 'all' level is the sum of those per-year partials, which equals the sum
    over all rows (NULL tahun included).
    """
    return pooled_shares(labelled_partials(facts, dimensions, include_all), "label").select(
        *BREAKDOWN_COLUMNS)


def labelled_partials(facts: Facts, dimensions: Sequence[str], include_all: bool = True
                      ) -> DataFrame:
    """Per-source sums of every dimension and the total for each year label."""
    partials = source_partials(facts, dimensions, ALL_YEARS, by_year=True)
    # Each per-year partial row counts for its own year and for 'all'; one
    # generator feeds both levels, so the scan is not split into two branches.
    labels = [F.col("tahun").cast(T.StringType())] + ([F.lit(ALL_YEARS)] if include_all else [])
    return (partials.select(_SRC, "type", "nama", "deb", "pen",
                            F.explode(F.array(*labels)).alias("label"))
            .where(F.col("label").isNotNull())
            .groupBy(_SRC, "label", "type", "nama")
            .agg(F.sum("deb").alias("deb"), F.sum("pen").alias("pen")))


def share_gaps(facts: Facts, dimensions: Sequence[str]) -> DataFrame:
    """How far the shares of each chart and year fall short of 100.

    Both tables' identical partial rows count once, so the categories of a chart can
    add up to fewer borrowers than the total does.
    """
    pooled = (labelled_partials(facts, dimensions).select("label", "type", "nama", "deb", "pen")
              .distinct().groupBy("label", "type").agg(F.sum("deb").alias("charted_debitur")))
    total = F.max(F.when(F.col("type") == _TOTAL, F.col("charted_debitur"))).over(
        Window.partitionBy("label"))
    missing = F.col("total_debitur") - F.col("charted_debitur")
    return (pooled.withColumn("total_debitur", total).where(F.col("type") != _TOTAL)
            .select("type", F.col("label").alias("tahun"), "total_debitur", "charted_debitur",
                    missing.alias("missing_debitur"),
                    F.try_divide((100 * missing).cast("double"), F.col("total_debitur"))
                    .alias("gap")))
