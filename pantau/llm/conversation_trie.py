"""Prefix trie of conversations: which first turns do conversations share?

A node of the trie is a distinct sequence of first turns. Tokens of a shared prefix
need to be computed and stored only once, so every node also tells what sharing saves
below it.

Conversations are cut into blocks of a fixed number of turns. They are grouped by the
digests of successive blocks first, so copies fall together after one comparison a
block. Only where different blocks follow the same prefix are the turns inside compared
one by one, and then once per distinct block, not per conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pantau.session import new_work_folder

#: Turns per block.
BLOCK = 8
#: Running totals are taken within slices of 2^SLICE_BITS values of the order column, so
#: that a very long conversation is spread over many tasks.
SLICE_BITS = 10
#: Conversation ids that are joined into one text before they are digested in order.
ID_RANGE = 4096
KEY, PARENT = ["a", "b"], ["parent_a", "parent_b"]


def with_earlier_total(rows: DataFrame, group: str, order: str, value: Column,
                       *ties: str) -> DataFrame:
    """Add ``earlier``: the sum of ``value`` over the rows of the group that come before.

    Rows are ordered by ``order`` (an integer, NULL first), equal ones by ``ties``.
    ``part``, ``value``, ``offset`` and ``earlier`` must not be columns of ``rows``.
    """
    before = (Window.unboundedPreceding, -1)
    part = F.coalesce(F.shiftright(F.col(order).cast("long"), SLICE_BITS), F.lit(-1 << 63))
    rows = rows.withColumns({"part": part, "value": value})
    offsets = (rows.groupBy(group, "part").agg(F.sum("value").alias("total"))
               .withColumn("offset", F.sum("total").over(
                   Window.partitionBy(group).orderBy("part").rowsBetween(*before)))
               .where("offset is not null").drop("total"))
    inside = F.sum("value").over(
        Window.partitionBy(group, "part").orderBy(F.col(order).asc_nulls_first(), *ties)
        .rowsBetween(*before))
    zero = F.lit(0)
    return (rows.withColumn("earlier", F.coalesce(inside, zero))
            .join(offsets, [group, "part"], "left")
            .withColumn("earlier", F.col("earlier") + F.coalesce("offset", zero))
            .drop("part", "value", "offset"))


def _digests(turns: Column) -> tuple[Column, Column]:
    """Two independent 64-bit digests of an array of turns, which hold their places."""
    return F.xxhash64(turns), F.xxhash64(F.lit(1), turns)


def turn_blocks(turns: DataFrame) -> DataFrame:
    """Blocks of every conversation, with the digests of all turns before and up to them.

    The digest of a prefix joins those of its blocks by exclusive or, so that the blocks of
    one conversation need not be visited one after the other.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(role, text).alias("first"),
        F.xxhash64(F.lit(1), role, text).alias("second"), F.length(text).alias("chars"))
    placed = with_earlier_total(hashed, "conv_id", "turn", F.lit(1), "first", "second")
    blocks = (placed.groupBy("conv_id", F.floor(F.col("earlier") / BLOCK).alias("block"))
              .agg(F.array_sort(F.collect_list(
                  F.struct(F.col("earlier").alias("place"), "first", "second", "chars")))
                  .alias("turns")))
    own = dict(zip(KEY, _digests(F.col("turns"))))
    order = Window.partitionBy("conv_id").orderBy("block")
    for name, digest in own.items():
        blocks = blocks.withColumn(name, digest)
    for name, parent in zip(KEY, PARENT):
        earlier = F.bit_xor(name).over(order.rowsBetween(Window.unboundedPreceding, -1))
        blocks = blocks.withColumn(parent, F.coalesce(earlier, F.lit(0).cast("long")))
    return blocks.withColumns(
        {"is_last": F.lead("block").over(order).isNull()}
        | {name: F.col(name).bitwiseXOR(F.col(parent)) for name, parent in zip(KEY, PARENT)})


def distinct_blocks(blocks: DataFrame) -> DataFrame:
    """Each different block after each different prefix, once.

    ``n`` conversations hold it, ``conv`` is the smallest of them, and ``diverges`` tells
    whether other blocks follow the same prefix.
    """
    found = blocks.groupBy("block", *PARENT, *KEY).agg(
        F.count("*").alias("n"), F.min("conv_id").alias("conv"), F.first("turns").alias("turns"))
    siblings = (found.where("block > 0").groupBy(*PARENT).agg(F.count("*").alias("siblings"))
                .where("siblings > 1"))
    # Nearly all conversations differ in their first block, so those are not looked up.
    later = found.where("block > 0").join(siblings, PARENT, "left")
    return (found.where("block = 0").withColumn("diverges", F.lit(True))
            .unionByName(later.withColumn("diverges", F.col("siblings").isNotNull())
                         .drop("siblings")))


def turn_nodes(blocks: DataFrame, **figures: Column) -> DataFrame:
    """Nodes for the turns inside distinct blocks, with aggregated ``figures``.

    Turns are compared with those of other blocks only where blocks diverge.
    """
    def step(i: Column) -> Column:
        key, parent = (_digests(F.slice("turns", F.lit(1), size)) for size in (i, i - 1))
        return F.struct(
            *[F.col(before).bitwiseXOR(digest).alias(name)
              for name, before, digest in zip(KEY, PARENT, key)],
            *[F.when(i == 1, F.col(name)).otherwise(F.col(name).bitwiseXOR(digest)).alias(name)
              for name, digest in zip(PARENT, parent)],
            (F.element_at("turns", i)["place"] + 1).cast("long").alias("depth"),
            F.element_at("turns", i)["chars"].cast("long").alias("chars"))

    steps = F.transform(F.sequence(F.lit(1), F.size("turns")), step)
    names = [name for name in blocks.columns if name not in {*KEY, *PARENT, "turns", "block"}]
    turns = blocks.select(*names, F.explode(steps).alias("step")).select(*names, "step.*")
    compared = (turns.where("diverges").groupBy(*KEY)
                .agg(*[F.first(name).alias(name) for name in (*PARENT, "depth", "chars")],
                     *[figure.alias(name) for name, figure in figures.items()]))
    return turns.where("not diverges").select(compared.columns).union(compared)


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ascending ids that end at each node.

    Ids are joined range by range in parallel; one pass over the sorted ranges then feeds
    the digest, so that even a node with very many ids never lies in memory whole.
    """
    ranges = (ends.groupBy(*KEY, F.floor(F.col("conv_id") / ID_RANGE).alias("part"))
              .agg(F.concat_ws(",", F.array_sort(F.collect_list("conv_id")).cast("array<string>"))
                   .alias("ids")))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state, done = None, None, []
        for batch in batches:
            for a, b, ids in zip(batch["a"], batch["b"], batch["ids"]):
                if (a, b) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (a, b), sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*KEY, "ends_sha256"])
            done = []
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=[*KEY, "ends_sha256"])

    return (ranges.repartition(*KEY).sortWithinPartitions(*KEY, "part").select(*KEY, "ids")
            .mapInPandas(digest, "a long, b long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the prefix trie of conversations.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns are ordered by ``turn``, NULL first, equal ones by a digest of their content; NULL
    roles and texts count as empty, and rows without a ``conv_id`` are left out.
    ``conversations`` may name further ids (``conv_id``) that have no turns. Repeated rows
    are repeated turns. Without any conversation there are no nodes.

    Returns per node, from the root without turns on: ``conv_id``, the smallest
    conversation that starts with it; ``depth``, its turns; ``parent_conv_id`` (root: NULL);
    ``n_convs``, conversations that start with it; ``n_children``; ``n_leaves``, nodes
    without children at or below it; ``saved_tokens``, characters that need not be
    repeated at or below it, (n_convs - 1) times those of each node's last text; and
    ``ends_sha256``, digest of the ascending, comma-joined ids that end with it.
    """
    spark = turns.sparkSession
    folder = new_work_folder(spark, "trie")

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    blocks = kept(turn_blocks(turns), "blocks")
    ends = blocks.where("is_last").select("conv_id", *KEY)
    if conversations is not None:
        zero = F.lit(0).cast("long")
        ends = ends.union(conversations.select(F.col("conv_id").cast("long")).distinct()
                          .where("conv_id is not null").join(ends, "conv_id", "left_anti")
                          .select("conv_id", zero.alias("a"), zero.alias("b")))
        ends = kept(ends, "ends")
    distinct = kept(distinct_blocks(blocks), "distinct")
    nothing = F.lit(None).cast("long")
    root = ends.agg(F.count("*").alias("n"), F.min("conv_id").alias("conv")).where("n > 0").select(
        F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"),
        nothing.alias("parent_a"), nothing.alias("parent_b"), F.lit(0).cast("long").alias("depth"),
        F.lit(0).cast("long").alias("chars"), "n", "conv")
    nodes = kept(turn_nodes(distinct, n=F.sum("n"), conv=F.min("conv")).select(root.columns)
                 .union(root), "nodes")
    children = kept(nodes.where("depth > 0").groupBy(*[F.col(p).alias(k) for p, k in
                                                       zip(PARENT, KEY)])
                    .agg(F.count("*").alias("n_children")), "children")

    # Every node belongs to its smallest conversation. What lies below a node is then what
    # belongs to the conversations that start with it, less what its own one has above it.
    own = F.col("chars") * (F.col("n") - 1)
    shares = (nodes.where("n > 1").select("conv", own.alias("saved"), F.lit(0).alias("leaves"))
              .union(nodes.join(children, KEY, "left_anti")
                     .select("conv", F.lit(0), F.lit(1)))
              .groupBy(F.col("conv").alias("conv_id"))
              .agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves")))
    shares = kept(shares, "shares")
    place = ["block", *PARENT, *KEY]
    below = (blocks.select("conv_id", *place).join(shares, "conv_id").groupBy(*place)
             .agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves")))
    totals = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("saved", "leaves")]
    below = (turn_nodes(distinct.drop("n", "conv").join(below, place),
                        saved=F.sum("saved"), leaves=F.sum("leaves"))
             .select(*KEY, "saved", "leaves")
             .union(shares.agg(*totals).select(F.lit(0), F.lit(0), "saved", "leaves")))
    above = with_earlier_total(nodes.where("n > 1").select(*KEY, "conv", "depth", "chars", "n"),
                               "conv", "depth", own).select(*KEY, F.col("earlier").alias("above"))

    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
                           F.col("conv").alias("parent_conv_id"))
    first = root.first()
    top = F.lit(first["conv"] if first else None).cast("long")
    # All first turns have the same parent, so it is not looked up for them.
    nodes = (nodes.where("depth < 2").withColumn("parent_conv_id", F.when(F.col("depth") == 1, top))
             .unionByName(nodes.where("depth > 1").join(parents, PARENT)))
    count = F.lit(0).cast("long")
    return (nodes.join(children, KEY, "left").join(below, KEY, "left").join(above, KEY, "left")
            .join(_end_digests(ends), KEY, "left")
            .select(F.col("conv").alias("conv_id"), "depth", "parent_conv_id",
                    F.col("n").alias("n_convs"),
                    F.coalesce("n_children", count).alias("n_children"),
                    F.coalesce("leaves", count).alias("n_leaves"),
                    F.when(F.col("n") > 1, F.col("saved") - F.col("above")).otherwise(count)
                    .alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256))
                    .alias("ends_sha256")))
