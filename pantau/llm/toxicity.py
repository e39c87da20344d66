"""Toxicity scores from a character n-gram classifier.

Character 4- and 5-grams of the lower-cased text are hashed into buckets and
counted once per document. Each bucket is scaled by its naive Bayes log-count
ratio (how much more often toxic documents hold it than clean ones), which is 0 where
chance explains the difference. A logistic regression is fitted over the scaled
features. Every whole text is then scored in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantau.llm.common import bounded_sample, id_remainder, read_table
from pantau.llm.linear import fit_weights, sigmoid

BITS = 20
BUCKETS = 1 << BITS
#: Documents of each class that the classifier is fitted on, at most.
SAMPLE_PER_CLASS = 4000
BLOCK = 1 << 20
FOLDS = 5
SMOOTHING = 3.0
#: Standard deviations by which a bucket's toxic documents must differ from the number expected.
CERTAINTY = 4.5


def gram_buckets(text: str | None, mark: np.ndarray) -> np.ndarray:
    """Distinct buckets of the text's character 4- and 5-grams, in no order.

    ``mark`` is scratch space with one int64 per bucket. Long texts are hashed
    block by block with an overlap of four characters, so no gram is lost and
    memory stays bounded.
    """
    found = []
    text = (text or "").lower()
    for start in range(0, len(text), BLOCK):
        piece = text[start:start + BLOCK + 4].encode("utf-32-le", "surrogatepass")
        c = np.frombuffer(piece, dtype=np.uint32)
        two = c[:-1] * np.uint32(0x9E3779B1) + c[1:]
        two ^= two >> np.uint32(15)
        four = two[:-2] * np.uint32(0x85EBCA77) + two[2:]
        five = (four[:-1] ^ np.uint32(0x27D4EB2F)) * np.uint32(0xC2B2AE3D) + c[4:]
        h = np.concatenate((four, five))
        h ^= h >> np.uint32(16)
        found.append((h * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS))
    ids = np.concatenate(found) if found else np.zeros(0, np.uint32)
    order = np.arange(len(ids))
    mark[ids] = order
    return ids[mark[ids] == order]


def log_count_ratio(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """Naive Bayes log-count ratio of each bucket from its document counts.

    Counts are set against those expected at the toxic ``share`` of documents, both
    smoothed. The ratio is 0 unless the toxic count is ``CERTAINTY`` standard deviations
    from the expected one, so the many buckets without a signal don't drown the others.
    """
    n = toxic + clean
    ratio = (np.log((toxic + SMOOTHING) / (n * share + SMOOTHING))
             - np.log((clean + SMOOTHING) / (n * (1 - share) + SMOOTHING)))
    spread = np.sqrt(n * share * (1 - share))
    return np.where(np.abs(toxic - n * share) > CERTAINTY * spread, ratio, 0.0)


@dataclass(frozen=True)
class ToxicityModel:
    """Log-count ratio and weight of every bucket, and the intercept."""

    ratio: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: str | None, mark: np.ndarray) -> float:
        ids = gram_buckets(text, mark)
        return sigmoid(self.intercept + float(self.ratio[ids] @ self.weights[ids]))


def _features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    mark = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        ids = [np.sort(gram_buckets(t, mark)).astype(np.int32) for t in batch["text"]]
        yield pd.DataFrame({"label": batch["label"].astype(float), "ids": ids})


def fit_toxicity(examples: DataFrame) -> ToxicityModel:
    """Fit on rows of (text, label); label 1 is toxic."""
    rows = examples.select(F.col("label").cast("double").alias("label"), "text").mapInPandas(
        _features, "label double, ids array<int>").persist()
    try:
        totals = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
        counts = (rows.select("label", F.explode("ids").alias("id")).groupBy("id")
                  .agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).toPandas())
        toxic, clean = np.zeros(BUCKETS), np.zeros(BUCKETS)
        toxic[counts["id"]] = counts["toxic"]
        clean[counts["id"]] = counts["n"] - counts["toxic"]
        ratio = log_count_ratio(toxic, clean, totals[1] / max(totals[0], 1))
        shared = examples.sparkSession.sparkContext.broadcast(ratio)

        def scaled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                ids = [i[shared.value[i] != 0] for i in batch["ids"]]
                yield pd.DataFrame({"ids": ids, "vals": [shared.value[i] for i in ids],
                                    "target": batch["label"]})

        weights, intercept = fit_weights(
            rows.mapInPandas(scaled, "ids array<int>, vals array<float>, target double"),
            BUCKETS, epochs=20, rate=0.03)
        return ToxicityModel(ratio.astype(np.float32), weights, intercept)
    finally:
        rows.unpersist()


def toxicity_score(text: Column, model: ToxicityModel, spark: SparkSession) -> Column:
    """Probability that ``text`` is toxic; NULL and empty texts get the intercept's score."""
    shared = spark.sparkContext.broadcast((model.ratio, model.weights, model.intercept))

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        mark, known = np.zeros(BUCKETS, np.int64), ToxicityModel(*shared.value)
        for series in texts:
            yield pd.Series([known.score(t, mark) for t in series], dtype=float)

    return score(text)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score every document, learning from the labelled ones outside the held-out fold.

    One row per document: ``doc_id``, ``held_out``, ``score`` and ``predicted``.
    A NULL id is in no fold and is never learnt from. Without any label every
    score is near 0.
    """
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").select("doc_id", F.col("toxic").alias("label"))
    learn = bounded_sample(labels.where(id_remainder(F.col("doc_id"), FOLDS) != 0),
                           F.col("label"), SAMPLE_PER_CLASS, F.col("doc_id"))
    model = fit_toxicity(documents.join(F.broadcast(learn), "doc_id").select("text", "label"))
    held_out = F.coalesce(id_remainder(F.col("doc_id"), FOLDS) == 0, F.lit(False))
    scored = documents.select("doc_id", held_out.alias("held_out"),
                              toxicity_score(F.col("text"), model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
