"""Quality rules whose verdicts are weighed instead of all having to pass.

Rules over counts of words, symbols and repetition vote for or against a document
or abstain. How far each rule can be trusted is estimated from the votes on all
documents, and a document is kept if it is more likely good than bad. Everything
runs as column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantau.llm.common import read_table
from pantau.llm.weak_labels import ABSTAIN, BAD, GOOD, count_votes, estimate

#: Characters that separate words: ASCII white space.
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 3


def document_counts(docs: DataFrame) -> DataFrame:
    """Counts that the rules look at, for every row of ``docs`` (``doc_id``, ``text``).

    ``n_words``, ``word_chars`` (their code points), ``n_symbols``, ``n_lines`` (lines
    with a word), ``n_dup_lines`` (those equal to an earlier one) and
    ``n_repeat_words`` (words in three-word windows found twice or more). NULL and
    empty texts count as 0.
    """
    trimmed = F.trim(F.coalesce(F.col("text"), F.lit("")), F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, "[ \t\n\\x0B\f\r]+", -1))
    lines = F.filter(F.split("text", "\n", -1), lambda line: F.trim(line, F.lit(SPACES)) != "")
    split = docs.select("doc_id", "text", words.alias("words"), lines.alias("lines"))

    # Windows are hashed to 64 bits and sorted with their places, so equal ones meet.
    hashes = F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - WINDOW + 1, F.lit(0))),
        lambda word, i: F.struct(
            F.xxhash64(word, *[F.get("words", i + k) for k in range(1, WINDOW)]).alias("h"),
            i.alias("at")))
    counted = split.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", SPACES, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long")
        .alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.sort_array(hashes).alias("windows"))
    # Places that repeat, in order; each adds the words up to the next one.
    def same(window, other):
        return window["h"].eqNullSafe(F.get("windows", other)["h"])

    repeated = counted.withColumn("at", F.sort_array(F.transform(
        F.filter("windows", lambda w, i: same(w, i - 1) | same(w, i + 1)), lambda w: w["at"])))
    covered = F.aggregate(
        F.transform("at", lambda place, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get("at", i + 1) - place, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda total, step: total + step)
    filled = {c: F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(0)).cast("long")
              for c in ("word_chars", "n_symbols", "n_lines", "n_dup_lines")}
    return repeated.select("doc_id", "n_words", *[v.alias(c) for c, v in filled.items()],
                           covered.alias("n_repeat_words"))


def rule_votes() -> list[Column]:
    """Votes over the columns of ``document_counts``; a rule without evidence abstains.

    Rules that look for one fault vote against or abstain; the others can also
    speak for a text.
    """
    words = F.greatest("n_words", F.lit(1))
    symbols, repeats = F.col("n_symbols") / words, F.col("n_repeat_words") / words
    length, long_enough = F.col("word_chars") / words, F.col("n_words") >= 20

    def against(fault: Column) -> Column:
        return F.when(fault, BAD).otherwise(ABSTAIN)

    return [
        against(symbols >= 0.25),
        against(long_enough & (repeats >= 0.3)),
        against((F.col("n_lines") >= 3) & (F.col("n_dup_lines") / F.col("n_lines") >= 0.3)),
        F.when(F.col("n_words") == 0, BAD).when(length.between(3, 9), GOOD).otherwise(BAD),
        F.when(F.col("n_words") >= 100, GOOD).when(F.col("n_words") < 3, BAD).otherwise(ABSTAIN),
        F.when(long_enough & (symbols <= 0.05) & (repeats <= 0.1), GOOD).otherwise(ABSTAIN),
    ]


def judge(docs: DataFrame) -> DataFrame:
    """Counts, ``base_failed``, ``quality`` (probability of being good) and ``kept``.

    ``base_failed`` marks texts under 50 words, or with over half of their words in
    repeated windows; these are never kept. Others are kept from a probability of
    one half on.
    """
    counts = document_counts(docs).persist()
    votes = rule_votes()
    model = estimate(count_votes(counts, votes), len(votes))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (counts.withColumn("base_failed", failed)
            .withColumn("quality", model.probability(votes))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts and verdict for every document."""
    return judge(read_table(spark, root, "documents").select("doc_id", "text"))
