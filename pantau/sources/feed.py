"""The landed records feed: one row per fetch in ``feed_fetches`` and one row per
landed body line in ``feed_records``.

Lines are parsed once with ``from_json`` against a fixed schema of 16 text
fields, so JSON numbers and quoted numbers both arrive as their text and no
value is lost to type inference. A line is *good* when it is a JSON object whose
bulan, tahun, debitur and penyaluran, where present and not blank, convert
exactly to INT, INT, BIGINT and DECIMAL(20,2). Everything stays JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from pantau.functions.scalar import blank_to_null, reads_exactly, run_date_parts
from pantau.operators.join import broadcast_if_small
from pantau.schemas import FACT_COLUMNS, FACT_SCHEMA, FACT_TYPES, MONEY_SUM

CORRUPT = "corrupt_record"
POSITION = ["fetch_id", "page_no", "line_no"]

# Every fact field as text, plus the column that receives unreadable lines.
FEED_TEXT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in FACT_COLUMNS]
    + [T.StructField(CORRUPT, T.StringType())]
)

# Numeric fields that decide whether a line is good, checked in this order.
CHECKED_FIELDS = ["bulan", "tahun", "debitur", "penyaluran"]

# Verdicts of a fetch before ingest.
VERDICT_FAILED, VERDICT_EMPTY, VERDICT_OK = "failed", "empty", "ok"
EMPTY_REPLY = "[]"


# White space that JSON allows around a value, and a number given to one of the fields.
JSON_SPACE = " \t\n\r"
FIELD_NUMBER = (r'(?<!\\)("(?:' + "|".join(FACT_COLUMNS) + r')"\s*:\s*)'
                r'(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}])')


def parse_lines(records: DataFrame) -> DataFrame:
    """Add the 16 fields as text and ``corrupt_record`` to every landed line.

    For a line that is not a JSON object all 16 fields are NULL and
    ``corrupt_record`` holds the line; a NULL line is NULL everywhere.
    """
    # Numbers are quoted first, so that they stay as written; the line is read as the
    # only element of an array, so that text after the object is an error.
    quoted = F.regexp_replace("record", FIELD_NUMBER, '$1"$2"')
    schema = T.ArrayType(T.StructType([f for f in FEED_TEXT_SCHEMA.fields if f.name != CORRUPT]))
    parsed = F.from_json(F.concat(F.lit("["), quoted, F.lit("]")), schema,
                         {"allowSingleQuotes": "false"})
    # The parse sits in a one-element generator: filters on the parsed fields
    # cannot be pushed below it, so the optimizer never inlines (and repeats)
    # the JSON parse into each predicate. Each line is parsed exactly once.
    with_json = records.select(*records.columns, F.explode(F.array(parsed)).alias("__a")
                               ).withColumn("__j", F.get("__a", 0))
    is_object = F.coalesce(F.trim("record", F.lit(JSON_SPACE)).startswith("{")
                           & (F.size("__a") == 1) & F.col("__j").isNotNull(), F.lit(False))
    fields = [F.when(is_object, F.col(f"__j.{c}")).alias(c) for c in FACT_COLUMNS]
    corrupt = F.when(F.col("record").isNotNull() & ~is_object, F.col("record")).alias(CORRUPT)
    keep = [c for c in records.columns]
    return with_json.select(*keep, *fields, corrupt)


def bad_reason(parsed: DataFrame) -> Column:
    """Why a parsed line cannot become a fact row, or NULL for a good line."""
    reason = F.lit(None).cast(T.StringType())
    for c in reversed(CHECKED_FIELDS):
        type_name = FACT_TYPES[c].simpleString().upper()
        reason = F.when(~reads_exactly(F.col(c), FACT_TYPES[c]),
                        F.lit(f"{c} is not a valid {type_name}")).otherwise(reason)
    reason = F.when(F.col(CORRUPT).isNotNull(), F.lit("not a JSON object")).otherwise(reason)
    return F.when(F.col("record").isNull(), F.lit("null line")).otherwise(reason)


def judge_lines(records: DataFrame) -> DataFrame:
    """Parsed lines with ``reason`` (NULL when good) and a ``good`` flag."""
    parsed = parse_lines(records)
    judged = parsed.withColumn("reason", bad_reason(parsed))
    return judged.withColumn("good", F.col("reason").isNull())


def typed_fact_columns() -> list[Column]:
    """The 16 fact columns typed as in the fact tables, from judged text fields.

    Text fields are kept exactly; blank numbers become NULL.
    """
    out = []
    for field in FACT_SCHEMA.fields:
        if field.name in FACT_TYPES:
            out.append(blank_to_null(F.col(field.name)).try_cast(field.dataType)
                       .alias(field.name))
        else:
            out.append(F.col(field.name))
    return out


def line_stats(records: DataFrame) -> DataFrame:
    """(fetch_id, lines, good_lines, bad_lines) per fetch from one scan."""
    judged = judge_lines(records.select(*POSITION, "record"))
    return judged.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("good")).alias("good_lines"),
        F.count_if(~F.col("good")).alias("bad_lines"))


def newest_fetch_per_request(fetches: DataFrame) -> DataFrame:
    """Fetches ranked within (cod, req_year): newest request first, ties by
    larger fetch_id. Adds ``attempt_rank`` (1 = the one an ingest uses) and
    ``attempts``."""
    by_request = Window.partitionBy("cod", "req_year")
    newest_first = by_request.orderBy(F.col("requested_at").desc(), F.col("fetch_id").desc())
    return (fetches.withColumn("attempt_rank", F.row_number().over(newest_first))
            .withColumn("attempts", F.count(F.lit(1)).over(by_request)))


def choose_fetch(fetches: DataFrame, as_of=None):
    """The fetch an ingest on the run date uses, as a Row, or None.

    It is the fetch for the run date's cod and year requested last (ties: larger
    fetch_id). Returns one small row to the driver so that the line scan can
    filter on a literal fetch_id, which reaches the Parquet reader.
    """
    cod, year = run_date_parts(as_of)
    return newest_fetch(fetches.where((F.col("cod") == F.lit(cod))
                                      & (F.col("req_year") == F.lit(year))))


def newest_fetch(fetches: DataFrame):
    """The fetch requested last (ties: larger fetch_id), as a Row, or None."""
    return (fetches.orderBy(F.col("requested_at").desc(), F.col("fetch_id").desc())
            .select("fetch_id", "cod", "req_year", "requested_at", "reply")
            .first())


def read_feed_plan(fetches: DataFrame, records: DataFrame, as_of=None) -> DataFrame:
    """Landed lines of the run date's fetch, every fact field as text."""
    chosen = choose_fetch(fetches, as_of)
    if chosen is None:
        return parse_lines(records.limit(0)).select(*POSITION, *FACT_COLUMNS, CORRUPT)
    lines = records.where(F.col("fetch_id") == F.lit(chosen["fetch_id"]))
    return parse_lines(lines).select(*POSITION, *FACT_COLUMNS, CORRUPT)


def validate_feed_plan(fetches: DataFrame, records: DataFrame) -> DataFrame:
    """One verdict per fetch: failed, empty or ok, with line counts."""
    stats = line_stats(records)
    joined = fetches.join(stats, "fetch_id", "left")
    counts = [F.coalesce(F.col(c), F.lit(0)).cast(T.LongType()).alias(c)
              for c in ("lines", "good_lines", "bad_lines")]
    judged = joined.select("fetch_id", "cod", "req_year", "reply", *counts)
    verdict = (F.when(F.col("reply").isNotNull() & (F.col("reply") != EMPTY_REPLY),
                      F.lit(VERDICT_FAILED))
               .when(F.col("reply") == EMPTY_REPLY, F.lit(VERDICT_EMPTY))
               .when(F.col("good_lines") == 0, F.lit(VERDICT_EMPTY))
               .otherwise(F.lit(VERDICT_OK)))
    return judged.select("fetch_id", "cod", "req_year", verdict.alias("verdict"),
                         "lines", "good_lines", "bad_lines")


def lines_of(records: DataFrame, fetches: DataFrame) -> DataFrame:
    """Lines of ``fetches`` only, so that those of superseded retries are never parsed."""
    wanted = broadcast_if_small(fetches.select("fetch_id"))
    return records.join(wanted, "fetch_id", "left_semi")


def compared_with_announced(fetches: DataFrame, landed: DataFrame, pages: DataFrame) -> DataFrame:
    """``fetches`` with their announced, landed and missing records.

    ``landed`` counts lines per fetch and page. Lines lacking on one page are not made up
    for by extra lines on another. A fetch without pages has no announced or missing records.
    """
    lacking = F.greatest(F.col("announced_records") - F.coalesce("landed", F.lit(0)), F.lit(0))
    announced = (pages.join(landed, ["fetch_id", "page_no"], "left").groupBy("fetch_id")
                 .agg(F.sum("announced_records").alias("announced_records"),
                      F.sum(lacking).alias("missing_records")))
    totals = landed.groupBy("fetch_id").agg(F.sum("landed").alias("landed_records"))
    return (fetches.join(announced, "fetch_id", "left").join(totals, "fetch_id", "left")
            .withColumn("landed_records",
                        F.coalesce("landed_records", F.lit(0)).cast(T.LongType())))


def feed_completeness_plan(fetches: DataFrame, records: DataFrame, pages: DataFrame
                           ) -> DataFrame:
    """Landed lines of every fetch against the counts that the service announced."""
    landed = records.groupBy("fetch_id", "page_no").agg(F.count(F.lit(1)).alias("landed"))
    return compared_with_announced(fetches, landed, pages).select(
        "fetch_id", "cod", "req_year", "announced_records", "landed_records", "missing_records",
        (F.col("missing_records") == 0).alias("complete"))


def feed_fetch_choice_plan(fetches: DataFrame, records: DataFrame) -> DataFrame:
    """Per (cod, req_year): retries, the fetch an ingest would use, and whether
    that fetch is usable (no error reply and at least one good line)."""
    ranked = newest_fetch_per_request(fetches).where(F.col("attempt_rank") == 1)
    stats = line_stats(lines_of(records, ranked)).select("fetch_id", "good_lines")
    joined = ranked.join(stats, "fetch_id", "left")
    good = F.coalesce(F.col("good_lines"), F.lit(0)).cast(T.LongType())
    return joined.select(
        "cod", "req_year", F.col("attempts").cast(T.LongType()).alias("attempts"),
        F.col("fetch_id").alias("chosen_fetch_id"), F.col("reply").alias("chosen_reply"),
        (F.col("reply").isNull() & (good > 0)).alias("usable"),
        good.alias("good_lines"))


def conform_feed_records_plan(fetches: DataFrame, records: DataFrame) -> DataFrame:
    """Every good line of every fetch as a typed fact row with its position and
    its fetch's cod and req_year (NULL for an unknown fetch)."""
    good = judge_lines(records.select(*POSITION, "record")).where(F.col("good"))
    lookup = broadcast_if_small(fetches.select("fetch_id", "cod", "req_year"))
    joined = good.join(lookup, "fetch_id", "left")
    return joined.select(*POSITION, "cod", "req_year", *typed_fact_columns())


def quarantine_plan(records: DataFrame) -> DataFrame:
    """Every landed line that cannot become a fact row, with a reason."""
    judged = judge_lines(records.select(*POSITION, "record"))
    return judged.where(~F.col("good")).select(*POSITION, "record", "reason")


def daily_disbursement_plan(fetches: DataFrame, records: DataFrame) -> DataFrame:
    """Per requested year and run date, the totals of the fetch an ingest would
    use, and the change since the previous run date with a usable fetch.

    Each fetch is a full snapshot of its year up to its run date, so the change
    between consecutive usable snapshots is what was disbursed in between. Run
    dates whose chosen fetch is not usable are left out. The window runs per
    requested year over one row per run date.
    """
    chosen = (newest_fetch_per_request(fetches).where(F.col("attempt_rank") == 1)
              .where(F.col("reply").isNull()))
    lines = lines_of(records, chosen).select(*POSITION, "record")
    typed = judge_lines(lines).where(F.col("good")).select("fetch_id", *typed_fact_columns())
    sums = typed.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("debitur").alias("debitur"),
        F.sum("penyaluran").cast(MONEY_SUM).alias("penyaluran"))
    usable = chosen.join(sums, "fetch_id", "inner")
    by_year = Window.partitionBy("req_year").orderBy("cod")

    def change(c):
        previous = F.lag(c).over(by_year)
        return F.when(previous.isNull(), F.col(c)).otherwise(F.col(c) - previous)

    return usable.select(
        "req_year", "cod", "fetch_id", "lines", "debitur", "penyaluran",
        change("debitur").alias("debitur_change"),
        change("penyaluran").cast(MONEY_SUM).alias("penyaluran_change"))
