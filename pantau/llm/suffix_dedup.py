"""Removes passages that repeat across documents, by merging sorted suffixes.

A byte is removed if a string of 50 bytes that covers it also starts in a document
with a smaller id. Sorting every suffix of a corpus would move it many times over,
so the work goes in four steps over chunks of whole texts:

1. Each 50-byte string is represented by the smallest hash among its 16-byte
   substrings, so equal strings share an anchor. Chunks send the anchors' hashes.
2. Anchors found in one document only are dropped: no string there can repeat.
3. For the others, chunks sort the suffixes that start at anchors. Of equal ones only
   the smallest id's go on; the rest repeat it and are marked at once. Chunks front-code
   the suffixes (each keeps only what differs from the one before) and exchange these runs. A
   loser tree merges the runs and never compares a prefix again that it knows.
4. Lengths of common prefixes tell which strings are equal; all but those of the
   smallest id are cut out of the texts.

Exact copies of a text are set aside first, so a large group of them costs one text.
Texts and runs travel compressed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantau.llm.common import read_table

LENGTH = 50
GRAM = 16
SLIDE = LENGTH - GRAM
WIDTH = LENGTH + SLIDE
#: Bytes of text per chunk, about; one chunk is in a task's memory at a time.
CHUNK_BYTES = 8 << 20
BLOCK = 1 << 20
LAST_ID = (1 << 63) - 1
MIX = 0x9E3779B97F4A7C15
#: Columns of a front-coded run that are compressed.
CODED = ["known", "fresh", "ids", "places"]


def pack_all(values: pd.Series) -> pd.Series:
    """Compressed byte strings; equal ones stay equal, and NULL stays NULL."""
    compress = zstandard.ZstdCompressor().compress
    return values.map(compress, na_action="ignore")


def unpack_all(values: pd.Series) -> pd.Series:
    """What ``pack_all`` was given."""
    decompress = zstandard.ZstdDecompressor().decompress
    return values.map(decompress, na_action="ignore")


def pack(data: Column) -> Column:
    """``pack_all`` of a binary column."""
    return F.pandas_udf(pack_all, "binary")(data)


def unpack_text(data: Column) -> Column:
    """Text of a packed column, without the characters of which a part is missing."""
    def decode(values: pd.Series) -> pd.Series:
        return unpack_all(values).map(lambda v: v.decode("utf-8", "ignore"), na_action="ignore")

    return F.pandas_udf(decode, "string")(data)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """64-bit hash of every 16-byte substring, by doubling the length four times."""
    h, factor = data.astype(np.uint64) + np.uint64(1), MIX
    for step in (1, 2, 4, 8):
        h = h[:-step] * np.uint64(factor) + h[step:]
        h ^= h >> np.uint64(29)
        factor = factor * MIX % (1 << 64) | 1
    return h


@dataclass
class Anchors:
    """Anchors of a chunk's texts, in order of text and place.

    ``text`` is the text's number, ``at`` the anchor's place, ``first`` and ``last``
    the places of the first and last 50-byte string that it represents.
    """

    text: np.ndarray
    at: np.ndarray
    first: np.ndarray
    last: np.ndarray
    hashes: np.ndarray


def find_anchors(texts: list[bytes]) -> Anchors:
    """Anchors of all texts; those under 50 bytes have none."""
    parts = []
    for number, text in enumerate(texts):
        whole = np.frombuffer(text, np.uint8)
        for start in range(0, len(whole) - LENGTH + 1, BLOCK):
            hashes = gram_hashes(whole[start:start + BLOCK + LENGTH - 1])
            # The place in the low bits makes the leftmost of equal hashes the smallest.
            least = hashes >> np.uint64(21) << np.uint64(21) | np.arange(len(hashes),
                                                                         dtype=np.uint64)
            for step in (1, 2, 4, 8, 16):
                least = np.minimum(least[:-step], least[step:])
            least = np.minimum(least[:-3], least[3:])
            edges = np.flatnonzero(least[1:] != least[:-1]) + 1
            first = np.concatenate(([0], edges))
            at = (least[first] & np.uint64((1 << 21) - 1)).astype(np.int64)
            last = np.append(edges, len(least)) - 1
            parts.append((np.full(len(at), number), at + start, first + start, last + start,
                          hashes[at]))
    if not parts:
        return Anchors(*[np.zeros(0, np.int64)] * 4, np.zeros(0, np.uint64))
    return Anchors(*(np.concatenate(column) for column in zip(*parts)))


def hash_keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket in the high and 32 bits of the hash in the low half."""
    return ((hashes >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32)
            | hashes & np.uint64(0xFFFFFFFF))


def _slices(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each bucket of sorted keys and where it lies."""
    bucket = (keys >> np.uint64(32)).astype(np.int64)
    edges = np.flatnonzero(np.diff(bucket, prepend=-1))
    for start, end in zip(edges.tolist(), [*edges[1:].tolist(), len(keys)]):
        yield int(bucket[start]), slice(start, end)


def send_hashes(chunk: int, texts: list[bytes], buckets: int) -> pd.DataFrame:
    """A chunk's distinct anchor hashes per bucket, and which lie in several of its texts."""
    anchors = find_anchors(texts)
    keys = hash_keys(anchors.hashes, buckets)
    order = np.argsort(keys, kind="stable")
    keys, text = keys[order], anchors.text[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] + np.uint64(1)))
    last = np.append(first[1:], len(keys)) - 1
    several, keys = text[first] != text[last], keys[first]
    return pd.DataFrame(
        [(bucket, chunk, keys[part].astype("<u4").tobytes(), np.packbits(several[part]).tobytes())
         for bucket, part in _slices(keys)], columns=["bucket", "chunk", "hashes", "several"])


def mark_repeated(rows: pd.DataFrame) -> pd.DataFrame:
    """For one bucket: which of each chunk's hashes lie in more than one text."""
    hashes = [np.frombuffer(h, "<u4") for h in rows["hashes"]]
    several = [np.unpackbits(np.frombuffer(s, np.uint8), count=len(h)).astype(bool)
               for s, h in zip(rows["several"], hashes)]
    values, group, count = np.unique(np.concatenate(hashes), return_inverse=True,
                                     return_counts=True)
    repeated = count > 1
    repeated[group[np.concatenate(several)]] = True
    marks = np.split(repeated[group], np.cumsum([len(h) for h in hashes])[:-1])
    return pd.DataFrame({"chunk": rows["chunk"], "bucket": rows["bucket"],
                         "marks": [np.packbits(m).tobytes() for m in marks]})


def send_runs(chunk: int, ids: np.ndarray, texts: list[bytes], marks: dict[int, bytes],
              buckets: int) -> pd.DataFrame:
    """Front-coded sorted runs, one per bucket, of the suffixes at repeated anchors.

    A suffix holds the 50 bytes from the anchor on, then the 34 before it backwards;
    bytes outside the strings that the anchor represents are zero. Suffixes that a text
    with a smaller id in the chunk holds as well are not sent: the strings they stand for
    are repeats, and their ``spans`` come in a row of the chunk's own bucket, numbered
    from ``buckets`` on. So a passage in many texts costs each chunk one suffix an anchor.
    """
    anchors = find_anchors(texts)
    keys = hash_keys(anchors.hashes, buckets)
    distinct, group = np.unique(keys, return_inverse=True)
    repeated = np.zeros(len(distinct), bool)
    for bucket, part in _slices(distinct):
        repeated[part] = np.unpackbits(np.frombuffer(marks[bucket], np.uint8),
                                       count=part.stop - part.start).astype(bool)
    chosen = np.flatnonzero(repeated[group])
    pad = bytes(LENGTH)
    data = np.frombuffer(pad + pad.join(texts) + pad, np.uint8)
    starts = np.cumsum([LENGTH, *[len(t) + LENGTH for t in texts[:-1]]])
    places = np.concatenate((np.arange(LENGTH), -1 - np.arange(SLIDE)))
    bucket = (keys[chosen] >> np.uint64(32)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    chosen, bucket = chosen[order], bucket[order]
    rows, late = [], []
    edges = np.flatnonzero(np.diff(bucket, prepend=-1))
    for start, end in zip(edges.tolist(), [*edges[1:].tolist(), len(bucket)]):
        part = chosen[start:end]
        at = starts[anchors.text[part]] + anchors.at[part]
        back = np.stack((anchors.at[part] - anchors.first[part],
                         anchors.at[part] - anchors.last[part]))
        suffixes = np.ascontiguousarray(data[at[:, None] + places])
        suffixes[:, :LENGTH][np.arange(LENGTH) >= LENGTH - back[1][:, None]] = 0
        suffixes[:, LENGTH:][np.arange(SLIDE) >= back[0][:, None]] = 0
        # Stable sorts keep equal suffixes in the order of the texts, which is that of ids.
        order = np.lexsort(back)
        order = order[np.argsort(suffixes[order].view(f"S{WIDTH}").ravel(), kind="stable")]
        part, suffixes, back = part[order], suffixes[order], back[:, order]
        known = np.zeros(len(part), np.uint8)
        differ = suffixes[1:] != suffixes[:-1]
        known[1:] = np.where(differ.any(axis=1), differ.argmax(axis=1), WIDTH)
        fresh = (known < WIDTH) | (np.diff(back, axis=1, prepend=-1) != 0).any(axis=0)
        owner = ids[anchors.text[part]]
        sent = owner == owner[fresh][np.cumsum(fresh) - 1]
        late.append(part[~sent])
        # What is left out equals the suffix before it, so the known lengths still hold.
        part, suffixes, back, known = part[sent], suffixes[sent], back[:, sent], known[sent]
        fresh = np.arange(WIDTH) >= known[:, None]
        rows.append((int(bucket[start]), chunk, known.tobytes(), suffixes[fresh].tobytes(),
                     ids[anchors.text[part]].astype("<i8").tobytes(),
                     np.stack((anchors.text[part], anchors.at[part])).astype("<i4").tobytes(),
                     back.astype(np.uint8).tobytes(), None))
    if any(len(part) for part in late):
        repeats = np.sort(np.concatenate(late))
        text, first = anchors.text[repeats], anchors.first[repeats]
        end = anchors.last[repeats] + LENGTH
        new = np.flatnonzero(np.concatenate(([True], (text[1:] != text[:-1])
                                             | (first[1:] > end[:-1]))))
        spans = np.stack((text[new], first[new], end[np.append(new[1:], len(end)) - 1]))
        rows.append((buckets + chunk, chunk, *[None] * 5, spans.astype("<i4").tobytes()))
    return pd.DataFrame(rows, columns=["bucket", "chunk", "known", "fresh", "ids", "places",
                                       "back", "spans"])


def read_run(known: bytes, fresh: bytes) -> Iterator[tuple[int, bytes]]:
    """Suffixes of a front-coded run, each with the length it shares with the one before."""
    suffix, start = b"", 0
    for shared in known:
        end = start + WIDTH - shared
        suffix = suffix[:shared] + fresh[start:end]
        start = end
        yield shared, suffix


def shared_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which ``known`` bytes are sure."""
    a, b = a[known:], b[known:]
    if a == b:
        return known + len(a)
    differ = int.from_bytes(a, "big") ^ int.from_bytes(b, "big")
    return known + len(a) - (differ.bit_length() + 7) // 8


def merge_runs(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int]]:
    """Merge sorted runs: the run that comes next, and what it shares with the last output.

    A loser tree: every inner node keeps the loser of its match, with the length of the
    prefix that it shares with the winner. All contenders are no smaller than the last
    output, so of two, the one sharing more with it is smaller; only where both share
    the same length are further bytes read. An ended run shares -1 and loses.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    current = [next(run, (-1, b"")) for run in runs] + [(-1, b"")] * (size - len(runs))
    current = [(min(shared, 0), suffix) for shared, suffix in current]
    suffixes = [suffix for _, suffix in current]
    losers: list[tuple[int, int]] = [(0, -1)] * size
    winners = [(i, shared) for i, (shared, _) in enumerate(current)]

    def play(a: int, shared_a: int, b: int, shared_b: int) -> tuple[int, int, int, int]:
        """Winner with its length, then loser with its own."""
        if shared_a != shared_b:
            return (a, shared_a, b, shared_b) if shared_a > shared_b else (b, shared_b, a, shared_a)
        if shared_a < 0:
            return a, -1, b, -1
        x, y = suffixes[a], suffixes[b]
        both = shared_prefix(x, y, shared_a)
        return (a, shared_a, b, both) if x <= y else (b, shared_b, a, both)

    level = size
    while level > 1:
        level //= 2
        matches = [play(*winners[2 * i], *winners[2 * i + 1]) for i in range(level)]
        losers[level:2 * level] = [m[2:] for m in matches]
        winners = [m[:2] for m in matches]
    run, shared = winners[0]
    while shared >= 0:
        yield run, shared
        shared, suffixes[run] = next(runs[run], (-1, b""))
        node = (size + run) // 2
        while node:
            other, length = losers[node]
            if shared == length and shared >= 0:
                run, shared, *loser = play(run, shared, other, length)
                losers[node] = tuple(loser)
            elif shared < length:
                losers[node] = (run, shared)
                run, shared = other, length
            node //= 2


def find_repeats(rows: pd.DataFrame) -> pd.DataFrame:
    """For one bucket: the passages of each chunk that start in a text with a smaller id.

    In merged order, suffixes that share at least ``d`` bytes form groups. A 50-byte
    string that starts ``k`` bytes before its anchor equals another if both share the
    first 50 - k bytes of their suffixes and the ``k`` bytes before the anchor.
    """
    rows = rows.reset_index(drop=True)
    merged = np.fromiter((x for pair in merge_runs([read_run(k, f) for k, f in zip(
        rows["known"], rows["fresh"])]) for x in pair), np.int64).reshape(-1, 2)
    run, shared = merged[:, 0], merged[:, 1]
    sizes = np.array([len(k) for k in rows["known"]])
    row = np.argsort(np.argsort(run, kind="stable"))  # place in the runs, one after another
    ids = np.concatenate([np.frombuffer(i, "<i8") for i in rows["ids"]])[row]
    text, at = np.concatenate([np.frombuffer(p, "<i4").reshape(2, -1) for p in rows["places"]],
                              axis=1)[:, row].astype(np.int64)
    most, least = np.concatenate([np.frombuffer(b, np.uint8).reshape(2, -1)
                                  for b in rows["back"]], axis=1)[:, row].astype(np.int64)
    before = np.concatenate([_contexts(k, f) for k, f in zip(rows["known"], rows["fresh"])])[row]
    keys, owners, backs = [], [], []
    context = np.zeros(len(run), np.uint64)
    for back in range(SLIDE + 1):
        if back:
            context = (context ^ (before[:, back - 1] + np.uint64(1))) * np.uint64(MIX)
            context ^= context >> np.uint64(32)
        owned = np.flatnonzero((least <= back) & (back <= most))
        group = np.cumsum(shared < LENGTH - back).astype(np.uint64)
        key = (group * np.uint64(64) + np.uint64(back)) * np.uint64(0xC2B2AE3D27D4EB4F)
        keys.append((key ^ context)[owned])
        owners.append(owned)
        backs.append(np.full(len(owned), back))
    key, owner, back = (np.concatenate(x) for x in (keys, owners, backs))
    order = np.argsort(key)
    key, owner, back = key[order], owner[order], back[order]
    first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    smallest = np.repeat(np.minimum.reduceat(ids[owner], first), np.diff(np.append(first, len(key))))
    late = ids[owner] > smallest
    owner, back = owner[late], back[late]
    chunk, text, start = run[owner], text[owner], at[owner] - back
    order = np.lexsort((start, text, chunk))
    chunk, text, start = chunk[order], text[order], start[order]
    fresh = np.flatnonzero(np.concatenate(([True], (chunk[1:] != chunk[:-1]) | (
        text[1:] != text[:-1]) | (start[1:] != start[:-1] + 1)))) if len(chunk) else chunk
    end = start[np.append(fresh[1:], len(start)) - 1] + LENGTH if len(chunk) else start
    spans = np.stack((text[fresh], start[fresh], end))
    found = []
    for i in range(len(sizes)):
        own = spans[:, chunk[fresh] == i]
        if own.size:
            found.append((rows["chunk"][i], own.astype("<i4").tobytes()))
    return pd.DataFrame(found, columns=["chunk", "spans"])


def _contexts(known: bytes, fresh: bytes) -> np.ndarray:
    """The 34 bytes before the anchor of each suffix of a run, backwards."""
    whole = np.frombuffer(b"".join(suffix for _, suffix in read_run(known, fresh)), np.uint8)
    return whole.reshape(-1, WIDTH)[:, LENGTH:].astype(np.uint64)


def cut_texts(texts: list[bytes], spans: list[bytes]) -> tuple[list[bytes], list[int]]:
    """Texts without their spans, and the number of separate runs removed from each."""
    kept, removed = list(texts), [0] * len(texts)
    if not spans:
        return kept, removed
    text, start, end = np.concatenate([np.frombuffer(s, "<i4").reshape(3, -1) for s in spans],
                                      axis=1).astype(np.int64)
    order = np.argsort(text, kind="stable")
    text, start, end = text[order], start[order], end[order]
    first = np.flatnonzero(np.diff(text, prepend=-1))
    for a, b in zip(first.tolist(), [*first[1:].tolist(), len(text)]):
        number = int(text[a])
        data = np.frombuffer(texts[number], np.uint8)
        depth = np.zeros(len(data) + 1, np.int32)
        np.add.at(depth, start[a:b], 1)
        np.add.at(depth, end[a:b], -1)
        gone = np.cumsum(depth[:-1]) > 0
        kept[number] = data[~gone].tobytes()
        removed[number] = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
    return kept, removed


def remove_repeats(docs: DataFrame, carried: Column | None = None,
                   **measures: Callable[[Column], Column]) -> DataFrame:
    """Texts of ``docs`` (``doc_id``, ``text``) without passages seen under a smaller id.

    Returns ``doc_id``, ``digest`` (MD5 of the text, which tells rows with one id apart),
    ``n_bytes``, ``n_spans`` (maximal removed runs) and, for each of ``measures``, its
    value for the remaining bytes; texts are not moved again for measures such as a
    length. ``carried``, a value of each row, is returned under that name. A NULL text is
    read as empty. A NULL id counts as the largest of all. Rows with equal ids never remove
    anything from each other.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"),
                       data.alias("data"),
                       (F.lit(None) if carried is None else carried).alias("carried"))
    total = rows.agg(F.coalesce(F.sum(F.length("data").cast("long")), F.lit(0))).first()[0]
    chunks = int(total // CHUNK_BYTES) + 1
    texts = (rows.where(F.length("data") >= LENGTH).select("id", pack(F.col("data")).alias("data"))
             .groupBy("data").agg(F.min("id").alias("id"))
             .select(F.pmod(F.xxhash64("data"), F.lit(chunks)).alias("chunk"), "id", "data"))

    def ordered(chunk: pd.DataFrame) -> tuple[np.ndarray, list[bytes]]:
        pairs = sorted(zip(chunk["id"], unpack_all(chunk["data"])))
        return np.array([i for i, _ in pairs], np.int64), [t for _, t in pairs]

    def hashes(chunk: pd.DataFrame) -> pd.DataFrame:
        return send_hashes(chunk["chunk"].iloc[0], ordered(chunk)[1], chunks)

    def runs(chunk: pd.DataFrame, marks: pd.DataFrame) -> pd.DataFrame:
        sent = send_runs(chunk["chunk"].iloc[0], *ordered(chunk),
                         dict(zip(marks["bucket"], marks["marks"])), chunks)
        return sent.assign(**{c: pack_all(sent[c]) for c in CODED})

    def merge(bucket: pd.DataFrame) -> pd.DataFrame:
        if bucket["bucket"].iloc[0] >= chunks:
            return bucket[["chunk", "spans"]]
        return find_repeats(bucket.assign(**{c: unpack_all(bucket[c]) for c in CODED}))

    def cut(chunk: pd.DataFrame, spans: pd.DataFrame) -> pd.DataFrame:
        ids, whole = ordered(chunk)
        kept, removed = cut_texts(whole, list(spans["spans"]))
        digests = [hashlib.md5(text).hexdigest() for text in whole]
        return pd.DataFrame({"id": ids, "digest": digests, "kept": kept, "n_spans": removed})

    sent = texts.groupBy("chunk").applyInPandas(
        hashes, "bucket long, chunk long, hashes binary, several binary")
    marked = sent.groupBy("bucket").applyInPandas(
        mark_repeated, "chunk long, bucket long, marks binary")
    suffixes = texts.groupBy("chunk").cogroup(marked.groupBy("chunk")).applyInPandas(
        runs, "bucket long, chunk long, known binary, fresh binary, ids binary, places binary, "
              "back binary, spans binary")
    spans = suffixes.groupBy("bucket").applyInPandas(merge, "chunk long, spans binary")
    cleaned = (texts.groupBy("chunk").cogroup(spans.groupBy("chunk"))
               .applyInPandas(cut, "id long, digest string, kept binary, n_spans long")
               .select("id", "digest", "n_spans",
                       *[measure(F.col("kept")).alias(name) for name, measure in measures.items()]))

    # Other rows are too short to change, or exact copies, of which nothing stays.
    short = F.length("data") < LENGTH
    rest = F.when(short, F.col("data")).otherwise(F.lit("").cast("binary"))
    each = rows.select("doc_id", "id", "carried", F.md5("data").alias("digest"),
                       F.length("data").cast("long").alias("n_bytes"),
                       F.when(short, 0).otherwise(1).cast("long").alias("rest_n_spans"),
                       *[measure(rest).alias(f"rest_{name}") for name, measure in measures.items()])
    return each.join(cleaned, ["id", "digest"], "left").select(
        "doc_id", "digest", "n_bytes", *["carried"] * (carried is not None),
        *[F.when(F.col("n_spans").isNull(), F.col(f"rest_{name}")).otherwise(F.col(name))
          .alias(name) for name in ("n_spans", *measures)])


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Bytes, removed bytes and runs, and the digest of what is left, for every document."""
    cleaned = remove_repeats(read_table(spark, root, "documents"),
                             n_kept=F.length, kept_sha256=lambda kept: F.sha2(kept, 256))
    return cleaned.select("doc_id", "n_bytes", (F.col("n_bytes") - F.col("n_kept"))
                          .alias("n_removed"), "n_spans", "kept_sha256")


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Rows of ``docs``, with all columns, whose ``text`` has lost its repeated passages.

    Characters cut in half are dropped with their passage; texts left empty stay.
    """
    rest = F.struct(F.col("text").isNull().alias("no_text"),
                    F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))
    cleaned = remove_repeats(docs, carried=rest, kept=pack)
    text = F.when(~F.col("carried.no_text"), unpack_text(F.col("kept")))
    return cleaned.select(*[text.alias(c) if c == "text" else F.col("carried.row")[c].alias(c)
                            for c in docs.columns])
