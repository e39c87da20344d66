"""Alignment of two tokenizers over the same texts, byte by byte.

Every text is encoded by a byte-level vocabulary (A) and by a piece vocabulary (B).
Their tokens are intervals of the text's bytes. All intervals are sorted by start, and
a running maximum of their ends shows where both tokenizers have a boundary: there a
group ends. Within a group, every A token is linked to each B token that it overlaps.
Links are then counted over the whole corpus, so that each document can tell how many
of its links are the usual ones for their B token.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantau.llm import bpe, pieces
from pantau.llm.common import read_table
from pantau.session import new_work_folder

#: Id pairs whose counts every task may hold; the others are joined by a shuffle.
COMMON_PAIRS = 500_000
SCHEMA = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, "
          "groups_sha256 string, links array<long>")


def decimal_table(sizes: tuple[int, int]) -> np.ndarray:
    """Decimal ids with the mark that follows them, zero-padded to one width.

    Rows are numbered (vocabulary, mark, id): A ids are followed by "," or "|", B ids by
    "," or ";".
    """
    return np.array([f"{i}{mark}".encode() for size, marks in zip(sizes, (",|", ",;"))
                     for mark in marks for i in range(size)])


def byte_level_encoding(vocabulary: dict) -> tiktoken.Encoding:
    """The public encoder for a loaded byte-level vocabulary; special tokens are plain text.

    It merges by token id, so ids must rise in the order of the merges.
    """
    made = [token for _, _, token in vocabulary["pairs"]]
    if made != sorted(made):
        raise ValueError("the ids of the vocabulary do not follow its merges")
    special = set(vocabulary["special"].values())
    ranks = {token: i for i, token in vocabulary["tokens"].items() if i not in special}
    return tiktoken.Encoding("byte-level", pat_str=bpe.WORD_PATTERN, mergeable_ranks=ranks,
                             special_tokens={})


class Aligner:
    """Groups and links of the tokens that two tokenizers give for the same texts."""

    def __init__(self, vocabulary: dict, model: dict):
        self.vocabulary = vocabulary | {"special": {}}
        self.first = byte_level_encoding(vocabulary)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model["file"])
        first = vocabulary["tokens"]
        spelled = [first.get(i, b"") for i in range(max(first) + 1)], model["spelled"]
        self.widths = tuple(np.array([len(t) for t in side]) for side in spelled)
        self.sizes = tuple(map(len, spelled))
        self.decimals = decimal_table(self.sizes)
        self.digits = np.char.str_len(self.decimals)

    @cached_property
    def patient(self) -> bpe.Encoder:
        return bpe.Encoder(self.vocabulary)

    def first_ids(self, text: str) -> np.ndarray:
        """Ids of A for one text, after a space unless it is empty."""
        text = " " + text if text else ""
        try:
            return self.first.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # The public encoder's pattern search gives up on a million spaces in a row.
            return np.frombuffer(self.patient.encode(text), "<u4")

    def tokens(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of A and B for all texts and how many each text has of either.

        A text whose tokens would not spell a space and the text has none. A byte-level
        vocabulary always spells it.
        """
        texts = [text if pieces.keeps_bytes(text) else "" for text in texts]
        first = [self.first_ids(text) for text in texts]
        second = [np.array(self.second.encode(text), np.int64) for text in texts]
        return (np.concatenate(first).astype(np.int64), np.concatenate(second),
                *(np.array([len(ids) for ids in side]) for side in (first, second)))

    def align(self, texts: list[str]) -> dict[str, np.ndarray | list]:
        """Columns of SCHEMA after ``doc_id``; ``links`` comes as offsets and values.

        A link is the number A id * size of B + B id.
        """
        a, b, n_a, n_b = self.tokens(texts)
        # Texts lie one after the other, so that no interval reaches into the next text.
        ends = [np.cumsum(width[ids]) for width, ids in zip(self.widths, (a, b))]
        starts = [end - width[ids] for end, width, ids in zip(ends, self.widths, (a, b))]
        side = np.repeat([0, 1], [len(a), len(b)])
        start, end, ids = (np.concatenate(pair) for pair in (starts, ends, (a, b)))
        order = np.lexsort((side, start))
        reached = np.maximum.accumulate(end[order])
        opens = np.ones(len(order), bool)
        opens[1:] = start[order][1:] >= reached[:-1]
        group = np.empty(len(order), np.int64)
        group[order] = np.cumsum(opens) - 1

        # Within a group, an A token overlaps the B tokens from the one that ends after its
        # start to the one that starts before its end.
        low = np.searchsorted(ends[1], starts[0], "right")
        count = np.searchsorted(starts[1], ends[0], "left") - low
        before = np.cumsum(count) - count
        partner = np.arange(int(count.sum())) - np.repeat(before - low, count)
        links = np.repeat(a, count) * self.sizes[1] + b[partner]

        owner = np.repeat(np.arange(len(texts)), n_a)
        n_links = np.bincount(owner, count, len(texts)).astype(np.int64)
        closes = np.diff(group[:len(a)], append=-1) != 0
        n_groups = np.bincount(owner, closes, len(texts)).astype(np.int64)
        return {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links,
                "groups_sha256": self._digests(ids, side, group, n_a + n_b),
                "links": (np.concatenate(([0], np.cumsum(n_links))), links)}

    def _digests(self, ids: np.ndarray, side: np.ndarray, group: np.ndarray,
                 sizes: np.ndarray) -> list[str]:
        """Digest of each text's groups, written ``a1,a2|b1;a3|b2,b3``; no tokens: ''."""
        order = np.lexsort((side, group))
        ids, side, group = ids[order], side[order], group[order]
        last = (np.diff(group, append=-1) != 0) | (np.diff(side, append=-1) != 0)
        rows = ids + np.where(side == 0, last * self.sizes[0],
                              2 * self.sizes[0] + last * self.sizes[1])
        ends = np.concatenate(([0], np.cumsum(self.digits[rows])))[
            np.concatenate(([0], np.cumsum(sizes)))].tolist()
        text = self.decimals[rows].tobytes().translate(None, b"\0")
        return [sha256(text[start:end - 1]).hexdigest() if end > start else ""
                for start, end in zip(ends, ends[1:])]


def aligned(documents: DataFrame, vocabulary: str | None = None,
            model: str | None = None) -> DataFrame:
    """Groups and links of every document (``doc_id``, ``text``), as in SCHEMA.

    ``vocabulary`` and ``model`` name the files of A and B on the submitting machine. NULL
    and empty texts, and texts that a tokenizer does not keep byte by byte, have no tokens.
    """
    context = documents.sparkSession.sparkContext
    shared = context.broadcast((bpe.load_vocabulary(bpe.vocabulary_path(vocabulary)),
                                pieces.load_model(pieces.model_path(model))))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        for batch in batches:
            start = 0
            for texts in pieces.blocks(batch.column(1).to_pylist()):
                if not texts:
                    continue
                found = aligner.align(texts)
                offsets, links = found.pop("links")
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), *map(pa.array, found.values()),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(links))],
                    ["doc_id", *found, "links"])
                start += len(texts)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, SCHEMA)


def count_usual_links(stored: DataFrame, size_b: int) -> DataFrame:
    """Per ``row`` of ``stored``: ``n_best`` and ``count_sum`` over its ``links``.

    A link's count is how often its id pair is linked in the whole corpus; it is a best
    one if no other pair with the same B id has a higher count. ``size_b`` is the
    number of B ids. The most frequent pairs, COMMON_PAIRS at most, are sent to every
    task, so that the pairs in nearly all documents are never shuffled; the rest is joined.
    """
    links = stored.select("row", F.explode("links").alias("link"))
    counts = links.groupBy("link").agg(F.count("*").alias("n"))
    best = counts.groupBy((F.col("link") % size_b).alias("b")).agg(F.max("n").alias("most"))
    folder = new_work_folder(stored.sparkSession, "links")
    (counts.join(best, F.col("link") % size_b == F.col("b"))
     .select("link", "n", (F.col("n") == F.col("most")).alias("is_best"),
             F.floor(F.log2("n")).cast("int").alias("level")).write.parquet(folder))
    counts = stored.sparkSession.read.parquet(folder)
    # Counts have 63 binary orders of magnitude at most.
    level, total = 64, 0
    for row in sorted(counts.groupBy("level").count().collect(), reverse=True):
        total += row["count"]
        if total > COMMON_PAIRS:
            break
        level = row["level"]
    common = F.broadcast(counts.where(F.col("level") >= level).drop("level"))
    known = links.join(common, "link", "left")
    rare = (known.where("n is null").select("row", "link")
            .join(counts.where(F.col("level") < level).drop("level"), "link"))
    return (known.where("n is not null").select("row", "n", "is_best")
            .union(rare.select("row", "n", "is_best")).groupBy("row")
            .agg(F.count_if("is_best").alias("n_best"), F.sum("n").alias("count_sum")))


def align_documents(documents: DataFrame, vocabulary: str | None = None,
                    model: str | None = None) -> DataFrame:
    """Alignment figures of every document, one row each.

    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``,
    ``count_sum`` and ``groups_sha256``. Other columns are left out; repeated and NULL
    ids keep their rows. Documents without tokens have zeros and an empty digest.
    """
    spark = documents.sparkSession
    folder = new_work_folder(spark, "alignment")
    (aligned(documents, vocabulary, model)
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(folder))
    stored = spark.read.parquet(folder)
    size_b = len(pieces.load_model(pieces.model_path(model))["spelled"])
    figures = stored.drop("links").join(count_usual_links(stored, size_b), "row", "left")
    zero = F.lit(0).cast("long")
    return figures.select("doc_id", "n_a", "n_b", "n_groups", "n_links",
                          F.coalesce("n_best", zero).alias("n_best"),
                          F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256")


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Align the two default tokenizers over every document stored under ``root``."""
    return align_documents(read_table(spark, root, "documents"))
