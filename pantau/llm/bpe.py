"""Byte-pair encoding and decoding of whole texts.

The vocabulary tells where a text may be cut: two neighbouring bytes that occur
side by side in no vocabulary token can never be merged, so a boundary between
them is certain. Texts are cut there, every fragment is encoded on its own, and
the results are put together. Fragments repeat often, so each task keeps the ids
of those it has seen and merges all new ones side by side in arrays.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantau.llm.common import read_table
from pantau.llm.lookup import Lookup

#: How byte-level tokenizers divide a text into words before merging.
WORD_PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
VOCABULARY = "byte_bpe_50k.json"
#: Bytes of fragments and ids that a task remembers before it starts afresh, and the
#: memory that an entry takes besides.
REMEMBERED, ENTRY = 48 << 20, 200
#: Characters of text that are encoded at a time.
BLOCK = 1 << 20
#: Texts of an Arrow batch that ``encode_column`` turns into ids at a time.
AT_ONCE = 256
#: Bytes from which on a piece is merged on its own.
LONG = 200


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes, in rising
    order, are written as the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def load_vocabulary(path: str) -> dict:
    """Bytes of each token id, merges as (left, right, made) by rank, special tokens."""
    with open(path, encoding="utf-8") as file:
        data = json.load(file)
    model, letters = data["model"], byte_letters()
    special = data.get("added_tokens", [])
    if (model["type"] != "BPE" or data.get("normalizer") or model.get("ignore_merges")
            or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in special)):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    ids = model["vocab"]
    tokens = {i: bytes(letters[c] for c in token) for token, i in ids.items()}
    pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
    return {"tokens": tokens, "pairs": [(ids[a], ids[b], ids[a + b]) for a, b in pairs],
            "special": {t["content"]: t["id"] for t in special}}


class Encoder:
    """Encodes texts to packed ids (little-endian, 32 bits each) and back."""

    def __init__(self, vocabulary: dict, remembered: int = REMEMBERED):
        self.remembered = remembered
        tokens, self.special = vocabulary["tokens"], vocabulary["special"]
        left, right, self.made = np.array(vocabulary["pairs"], np.uint64).reshape(-1, 3).T
        self.pairs = Lookup(left << np.uint64(32) | right)
        self.ranks = {(a, b): i for i, (a, b, _) in enumerate(vocabulary["pairs"])}
        self.single = np.zeros(256, np.uint64)
        self.inside = np.zeros((256, 256), bool)
        for i, token in tokens.items():
            if len(token) == 1:
                self.single[token[0]] = i
            self.inside[list(token[:-1]), list(token[1:])] = True
        # Bytes after which a space is no certain cut, as some token holds the two together.
        self.sticky = bytes(b for b in np.flatnonzero(self.inside[:, 0x20]).tolist() if b != 0x20)
        self.words = regex.compile(WORD_PATTERN)
        self.marks = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.known: dict[bytes, bytes] = {}
        self.held = 0
        self.spelled = tokens | {i: t.encode() for t, i in self.special.items()}

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Packed ids of each text, about a million characters at a time; NULL: empty."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(self._cut(text or ""))
            size += len(text or "")
            if size >= BLOCK:
                yield from self._encode(waiting)
                waiting, size = [], 0
        yield from self._encode(waiting)

    def encode(self, text: str | None) -> bytes:
        """Packed ids of one text."""
        return next(self.encode_all([text]))

    def decode(self, ids: bytes | None) -> str:
        """Text of packed ids; broken characters become U+FFFD."""
        spelled = self.spelled
        numbers = np.frombuffer(ids or b"", dtype="<u4").tolist()
        return b"".join([spelled[i] for i in numbers]).decode("utf-8", "replace")

    def _encode(self, cut: list[list[bytes]]) -> Iterator[bytes]:
        if self.held > self.remembered:
            self.known.clear()
            self.held = 0
        new = set().union(*cut) - self.known.keys()
        if new:
            self._learn(sorted(new))
        for fragments in cut:
            yield b"".join(map(self.known.__getitem__, fragments))

    def _cut(self, text: str) -> list[bytes]:
        """Fragments of a text, with each special token as one of them."""
        found, start = [], 0
        for mark in self.marks.finditer(text):
            special = mark.group().encode()
            self.known.setdefault(b"\xff" + special, self._pack([self.special[mark.group()]]))
            found += [*self._fragments(text[start:mark.start()].encode("utf-8", "replace")),
                      b"\xff" + special]
            start = mark.end()
        return found + self._fragments(text[start:].encode("utf-8", "replace"))

    def _fragments(self, text: bytes) -> list[bytes]:
        """Cut a text before each space that no token can hold after the byte before it."""
        if b"  " in text or text[-1:] == b" ":
            parts = re.findall(rb" *[^ ]+| +", text)
        else:
            first, *rest = text.split(b" ")
            parts = [first] * bool(first) + [b" " + word for word in rest]
        if not any(bytes([b, 0x20]) in text for b in self.sticky):
            return parts
        out = [[parts[0]]]
        for part in parts[1:]:
            if out[-1][-1][-1] in self.sticky:
                out[-1].append(part)
            else:
                out.append([part])
        return [b"".join(group) for group in out]

    @staticmethod
    def _pack(ids) -> bytes:
        return np.asarray(ids, dtype="<u4").tobytes()

    def _learn(self, fragments: list[bytes]) -> None:
        """Cut fragments into words and at byte pairs that no token holds; merge each piece."""
        special = [f for f in fragments if f[:1] == b"\xff"]
        for f in special:
            self.known[f] = self._pack([self.special[f[1:].decode()]])
        fragments = [f for f in fragments if f[:1] != b"\xff"]
        if not fragments:
            return
        # Line ends keep fragments apart, so one search finds the words of all.
        joined = b"\n".join(fragments)
        data = np.frombuffer(joined, np.uint8)
        sizes = np.fromiter(map(len, fragments), np.int64, len(fragments))
        ends = np.cumsum(sizes + 1) - 1
        letters = np.flatnonzero((data & 0xC0) != 0x80)
        words = np.cumsum(np.fromiter(map(len, self.words.findall(joined.decode())), np.int64))
        first = np.ones(len(data), bool)
        first[1:] = ~self.inside[data[:-1], data[1:]]
        first[letters[words[:-1]]] = True
        first[ends[:-1] + 1] = True
        text = np.ones(len(data), bool)
        text[ends[:-1]] = False
        data, first = data[text], first[text]
        owner = np.repeat(np.arange(len(fragments)), sizes)
        ids, at = self._merge(self.single[data], np.cumsum(first) - 1)
        ends = np.cumsum(np.bincount(owner[at], minlength=len(fragments))) * 4
        packed, start = self._pack(ids), 0
        self.held += ENTRY * len(fragments) + len(joined) + len(packed)
        for fragment, end in zip(fragments, ends.tolist()):
            self.known[fragment] = packed[start:end]
            start = end

    def _merge(self, ids: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the lowest-ranked pair of every piece, again and again, until none is left.

        Returns the ids and the position at which each one started.
        """
        at, none = np.arange(len(ids)), len(self.made)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        long = np.bincount(piece)[piece] > LONG
        if long.any():
            edges = np.flatnonzero(np.diff(piece[long])) + 1
            for part, place in zip(np.split(ids[long], edges), np.split(at[long], edges)):
                done.append(self._merge_long(part.tolist(), place))
            ids, piece, at = ids[~long], piece[~long], at[~long]
        while len(ids):
            rank = self.pairs.find(ids[:-1] << np.uint64(32) | ids[1:])
            rank = np.append(np.where((rank >= 0) & (piece[:-1] == piece[1:]), rank, none), none)
            starts = np.flatnonzero(np.concatenate(([True], piece[1:] != piece[:-1])))
            sizes = np.diff(np.append(starts, len(ids)))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            ended = lowest == none
            hit = np.flatnonzero((rank == lowest) & ~ended)
            hit = hit[np.concatenate(([True], piece[hit[1:]] != piece[hit[:-1]]))] if len(
                hit) else hit
            done.append((ids[ended], at[ended]))
            ids[hit] = self.made[rank[hit]]
            stay = ~ended
            stay[hit + 1] = False
            ids, piece, at = ids[stay], piece[stay], at[stay]
        ids, at = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(at)
        return ids[order], at[order]

    def _merge_long(self, ids: list[int], at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same merges from a queue, so that a very long piece takes near linear time."""
        ranks = self.ranks
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        queue = [(ranks[p], i, p) for i, p in enumerate(zip(ids, ids[1:])) if p in ranks]
        heapq.heapify(queue)
        while queue:
            rank, i, pair = heapq.heappop(queue)
            j = after[i]
            if j < 0 or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j], after[i], after[j] = int(self.made[rank]), -1, after[j], -1
            if after[i] >= 0:
                before[after[i]] = i
            for a in (before[i], i):
                if a >= 0 and after[a] >= 0 and (p := (ids[a], ids[after[a]])) in ranks:
                    heapq.heappush(queue, (ranks[p], a, p))
        left = [i for i, token in enumerate(ids) if token >= 0]
        return np.array([ids[i] for i in left], np.uint64), at[left]


def vocabulary_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_column(text: Column, spark: SparkSession, path: str | None = None) -> Column:
    """Token ids of ``text`` as packed little-endian 32-bit integers (binary).

    ``path`` names the vocabulary file on the submitting machine; by default it lies
    in the folder that TOKENIZER_DIR names.
    """
    shared = spark.sparkContext.broadcast(load_vocabulary(vocabulary_path(path)))

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value)
        for batch in batches:
            # Only a few texts at a time become Python objects, so that workers stay small.
            for start in range(0, len(batch), AT_ONCE):
                texts = batch.slice(start, AT_ONCE).to_pylist()
                yield pa.array(encoder.encode_all(texts), pa.binary())

    return encode(text)


def decode_column(ids: Column, spark: SparkSession, path: str | None = None) -> Column:
    """Text of packed token ids, the inverse of ``encode_column``."""
    shared = spark.sparkContext.broadcast(load_vocabulary(vocabulary_path(path)))

    @F.pandas_udf("string")
    def decode(packed: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(shared.value)
        for series in packed:
            yield pd.Series([encoder.decode(i) for i in series], dtype=object)

    return decode(ids)


def round_trip_digests(text: Column, spark: SparkSession, path: str | None = None) -> Column:
    """Encode ``text`` and decode the ids again in one pass, with one encoder per task.

    A struct of ``n_tokens``, ``ids_sha256`` (of the packed ids) and ``decoded_sha256``
    (of the decoded text in UTF-8). NULL counts as an empty text, which has no ids.
    """
    shared = spark.sparkContext.broadcast(load_vocabulary(vocabulary_path(path)))

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(shared.value)
        for series in texts:
            rows = [(len(ids) // 4, sha256(ids).hexdigest(),
                     sha256(encoder.decode(ids).encode()).hexdigest())
                    for ids in encoder.encode_all(series)]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document.

    One row per document, also for NULL and empty texts, which have no tokens.
    """
    documents = read_table(spark, root, "documents")
    return documents.select(
        "doc_id", round_trip_digests(F.col("text"), spark).alias("d")).select("doc_id", "d.*")
