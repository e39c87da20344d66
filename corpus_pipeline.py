"""Turns raw documents into token ids for training, in five stages.

Low-quality documents, near copies, repeated passages and documents that hold
benchmark questions go before the rest is encoded. Every stage works on all that
the one before kept, written as a table in the shared work folder, so a lost
executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantau.llm.bpe import encode_column
from pantau.llm.common import read_table
from pantau.llm.decontamination import drop_contaminated
from pantau.llm.quality_classifier import drop_low_quality
from pantau.llm.simhash import drop_near_duplicates
from pantau.llm.suffix_dedup import drop_repeated_passages
from pantau.session import new_work_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return drop_low_quality(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that also occur in a document with a smaller id."""
    return drop_repeated_passages(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return drop_contaminated(docs, read_table(spark, root, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the text's token ids, packed as little-endian 32-bit integers."""
    return docs.withColumn("token_ids", encode_column(F.col("text"), spark))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", keep_uncontaminated),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; returns what the last one wrote."""
    folder = new_work_folder(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
