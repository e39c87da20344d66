"""Quality classifier trained without labelled documents.

Heuristic rules vote on every document; their accuracies are estimated from how they
agree, and the resulting probabilities serve as labels. A linear scorer over hashed word
shapes and repetition learns them on a bounded sample and then scores
every document by what its text looks like, without counting rule by rule.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantau.llm.common import bounded_sample, read_table
from pantau.llm.linear import fit_weights, sigmoid
from pantau.llm.quality_rules import document_counts, rule_votes
from pantau.llm.weak_labels import count_votes, estimate

BUCKETS = 1 << 14
#: Documents that the scorer is fitted on, at most.
SAMPLE = 6000
#: Letters become a or A, digits 0; other characters stand for themselves.
SHAPES = bytes(
    ord("0") if chr(b).isdigit() and b < 128 else ord("A") if 65 <= b <= 90
    else ord("a") if 97 <= b <= 122 or b >= 128 else b for b in range(256))
#: Features beside the word shapes: any text, and its repeated words.
ANY, REPEATED = 0, 1


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and values of a text: its word shapes by frequency, and how much repeats."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return np.array([ANY], np.int32), np.ones(1)
    shape = np.frombuffer(data.translate(SHAPES), np.uint8)
    kept = np.ones(len(shape), bool)
    kept[1:] = shape[1:] != shape[:-1]
    buckets: Counter = Counter()
    for word, n in Counter(shape[kept].tobytes().split()).items():
        buckets[2 + zlib.crc32(word) % (BUCKETS - 2)] += n
    values = np.sqrt(np.fromiter(buckets.values(), float) / len(words))
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    repeated = 0.0
    if len(words) >= 3:
        windows = (hashes[:-2] * np.uint64(0x9E3779B97F4A7C15) ^ hashes[1:-1]
                   ) * np.uint64(0xC2B2AE3D27D4EB4F) ^ hashes[2:]
        repeated = 1 - len(np.unique(windows)) / len(windows)
    return (np.array([ANY, REPEATED, *buckets], np.int32),
            np.concatenate(([1.0, min(1.0, 3 * repeated)], values)))


def fit_quality(docs: DataFrame, size: int = SAMPLE) -> tuple[np.ndarray, float]:
    """Weights and intercept fitted on about ``size`` documents (``doc_id``, ``text``).

    How far each rule can be trusted is estimated from all documents.
    """
    sample = (bounded_sample(docs.select("doc_id", "text"), F.lit(1), size,
                             F.col("doc_id"), F.col("text"))
              .select(F.xxhash64("doc_id", "text").alias("doc_id"), "text").persist())
    counts = document_counts(sample).persist()
    votes = rule_votes()
    everywhere = document_counts(docs.select("doc_id", "text"))
    model = estimate(count_votes(everywhere, votes), len(votes))
    targets = counts.select("doc_id", model.probability(votes).alias("target")).dropDuplicates(
        ["doc_id"])

    @F.pandas_udf("struct<ids: array<int>, vals: array<float>>")
    def features(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_features(t) for t in texts], columns=["ids", "vals"])

    rows = sample.join(targets, "doc_id").select(features("text").alias("f"), "target")
    try:
        return fit_weights(rows.select("f.ids", "f.vals", "target"), BUCKETS)
    finally:
        counts.unpersist()
        sample.unpersist()


def quality_score(text: Column, model: tuple[np.ndarray, float], spark: SparkSession) -> Column:
    """Probability that ``text`` is of good quality."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights, intercept = shared.value

        def one(text):
            ids, values = text_features(text)
            return sigmoid(intercept + float(weights[ids] @ values))

        for series in texts:
            yield pd.Series([one(t) for t in series], dtype=float)

    return score(text)


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, and whether it is kept (from one half on)."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    scored = documents.select(
        "doc_id", quality_score(F.col("text"), fit_quality(documents), spark).alias("score"))
    return scored.withColumn("kept", F.col("score") >= 0.5)


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """Rows of ``docs``, with all columns, whose text scores one half or more.

    Empty and NULL texts are dropped: they hold nothing to learn from.
    """
    score = quality_score(F.col("text"), fit_quality(docs), docs.sparkSession)
    return docs.where((F.trim(F.coalesce(F.col("text"), F.lit(""))) != "") & (score >= 0.5))
