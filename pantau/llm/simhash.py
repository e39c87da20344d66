"""Near-duplicate detection with SimHash fingerprints and pigeonring filtering.

Every text gets a 64-bit fingerprint over its word shingles; texts whose
fingerprints differ in few bits are linked, and linked texts form a group.

Comparing all pairs is avoided by cutting fingerprints into a ring of segments.
If two fingerprints differ in at most ``d`` bits, then some segment starts a
chain around the ring whose first 1, 2, 3 ... segments differ in at most
1, 2, 3 ... times ``d / segments`` bits in total. The join looks up the beginning of
such chains, checks the whole chain, and only then counts all differing bits. Two
segments (the first equal, the second with at most one changed bit) tell a few million
fingerprints apart. Among more of them ever more agree there by chance, so four segments
are looked up, with two changed bits at most, and the pairs per fingerprint stay few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pantau.llm.common import read_table
from pantau.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
#: Texts up to which chains of two segments are looked up.
SHORT_CHAIN_TEXTS = 1 << 25
LONG_CHAIN = 4


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text: a bit is set if over half of its shingle hashes set it.

    Only A-Z are lower-cased; words are separated by ASCII white space. A text
    with fewer words than a shingle is hashed whole; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(words[i:i + shingle]), SEED) for i in range(n)),
                         dtype=">u8", count=n)
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(n, 64)
    counts = np.zeros(64, np.int64)
    for start in range(0, n, 255):
        counts += np.add.reduce(bits[start:start + 255], axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big", signed=True)


def fingerprint_column(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of ``text`` as a signed 64-bit column."""
    @F.pandas_udf("long")
    def compute(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in texts:
            yield pd.Series([fingerprint(t, shingle) for t in series], dtype="int64")

    return compute(text)


def segment_layout(distance: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of the ring's segments.

    Half as many segments again as differing bits: a chain then starts with an
    equal segment, and its first two segments differ in one bit at most.
    """
    count = max(2, -(-3 * distance // 2))
    edges = [round(64 * i / count) for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def chain_keys(distance: int, length: int) -> tuple[list[Column], list[Column]]:
    """Keys of ``fp`` for chains of ``length`` segments: as they are, and with one bit changed.

    The second list holds the first one too. Fingerprints linked by a chain share a key if
    one side has the second list and the other the first, where the chain may have one
    changed bit, or the second as well, where it may have two.
    """
    ring = segment_layout(distance)
    plain, changed = [], []
    for start, (low, width) in enumerate(ring):
        size = sum(ring[(start + i) % len(ring)][1] for i in range(length))
        turned = F.shiftrightunsigned("fp", low)
        if low:
            turned = turned.bitwiseOR(F.shiftleft("fp", 64 - low))
        # The start in the top bits only parts the chains; wide ones may still meet.
        key = (turned.bitwiseAND(F.lit(-1 if size == 64 else (1 << size) - 1))
               .bitwiseXOR(F.lit(start << 57)))
        plain.append(key)
        changed += [key, *[key.bitwiseXOR(F.lit(1 << bit if bit < 63 else -1 << 63))
                           for bit in range(width, size)]]
    return plain, changed


def linked_pairs(prints: DataFrame, distance: int, length: int = 2) -> DataFrame:
    """Pairs (a, b) that connect all fingerprints at most ``distance`` bits apart.

    ``prints`` has distinct values ``fp``. Members of one bucket are first tied to
    the bucket's smallest fingerprint where it is near enough; the join then leaves
    out pairs tied to the same one, so a large group of near copies gives links in
    proportion to its size and not all of its pairs. ``length`` is the number of
    segments looked up, 2 to 4; it changes the work and not the groups.
    """
    ring = segment_layout(distance)
    length = min(length, len(ring))
    exact, near = (F.array(*keys) for keys in chain_keys(distance, length))
    other = near if length * distance // len(ring) > 1 else exact

    def segment(fp, i):
        low, width = ring[i % len(ring)]
        return F.shiftrightunsigned(fp, low).bitwiseAND(F.lit((1 << width) - 1))

    def differing(a, b):
        return F.bit_count(a.bitwiseXOR(b))

    keyed = prints.select("fp", F.explode(exact).alias("key"))
    hubs = keyed.groupBy("key").agg(F.min("fp").alias("hub"))
    tied = (keyed.join(hubs, "key").where(differing(F.col("fp"), F.col("hub")) <= distance)
            .select("fp", "hub").union(prints.select("fp", "fp"))
            .groupBy("fp").agg(F.min("hub").alias("hub")).checkpoint())
    left = tied.select(F.col("fp").alias("a"), F.col("hub").alias("a_hub"),
                       F.explode(near).alias("key"))
    right = tied.select(F.col("fp").alias("b"), F.col("hub").alias("b_hub"),
                        F.explode(other).alias("key"))
    change = F.col("a").bitwiseXOR(F.col("b"))
    chains = F.lit(False)
    for start in range(len(ring)):
        total, chain = F.lit(0), F.lit(True)
        for count in range(1, len(ring) + 1):
            total = total + F.bit_count(segment(change, start + count - 1))
            chain = chain & (total <= count * distance // len(ring))
        chains = chains | chain
    pairs = left.join(right, (left["key"] == right["key"]) & (F.col("a") < F.col("b"))
                      & (F.col("a_hub") != F.col("b_hub")) & chains
                      & (F.bit_count(change) <= distance))
    return (pairs.select(F.col("a_hub").alias("a"), F.col("b_hub").alias("b"))
            .union(tied.where("fp != hub").select("fp", "hub")).distinct())


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE_WORDS,
                          distance: int = MAX_DISTANCE) -> DataFrame:
    """Fingerprint and group of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``fp`` (signed 64 bits), ``component_id``, the smallest
    doc_id of the group, and ``keeper``, the fingerprint of the document with that
    id. NULL and empty texts have fingerprint 0 and are linked like others. A NULL
    doc_id never is the smallest, unless the group has no other.
    """
    prints = docs.select("doc_id", fingerprint_column(F.col("text"), shingle).alias("fp")
                         ).checkpoint()
    smallest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "fp"))
    distinct = prints.groupBy("fp").agg(smallest.alias("least"))
    length = 2 if prints.count() <= SHORT_CHAIN_TEXTS else LONG_CHAIN
    groups = connected_components(linked_pairs(distinct.select("fp"), distance, length))
    labelled = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("component"))
    least = labelled.groupBy("component").agg(F.min("least").alias("first"))
    named = labelled.join(least, "component").select(
        "fp", F.col("first.doc_id").alias("component_id"), F.col("first.fp").alias("keeper"))
    return prints.join(named, "fp").select("doc_id", "fp", "component_id", "keeper")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and group of every document."""
    groups = near_duplicate_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                         "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS,
                         distance: int = MAX_DISTANCE) -> DataFrame:
    """Keep one document of each group, with all columns of ``docs``.

    The document with the smallest id stays; of rows that repeat its id and
    fingerprint, one stays.
    """
    stays = F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("fp") == F.col("keeper"))
    keep = (near_duplicate_groups(docs, shingle, distance)
            .groupBy(F.col("doc_id").alias("kept_id"), F.col("fp").alias("kept_fp"))
            .agg(F.bool_or(stays).alias("stays"), F.count("*").alias("n"))
            .withColumn("copies", F.sum("n").over(Window.partitionBy("kept_id")))
            .where("stays").checkpoint())
    # Columns are named by their table, as ``docs`` may have any names.
    same_id = docs["doc_id"].eqNullSafe(keep["kept_id"])
    single = docs.join(keep.where("copies = 1"), same_id, "left_semi")
    repeated = keep.where("copies > 1")
    if repeated.isEmpty():
        return single
    several = docs.join(repeated, same_id, "left_semi")
    prints = fingerprint_column(F.col("text"), shingle)
    packed = several.select(F.struct(*[several[c] for c in docs.columns]).alias("row"),
                            several["doc_id"].alias("kept_id"), prints.alias("kept_fp"))
    one = (packed.join(repeated, packed["kept_id"].eqNullSafe(repeated["kept_id"])
                       & (packed["kept_fp"] == repeated["kept_fp"]), "left_semi")
           .groupBy("kept_id", "kept_fp").agg(F.first("row").alias("row")))
    return single.unionByName(one.select("row.*"))
