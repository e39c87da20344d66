"""SentencePiece encoding and decoding of whole texts for merge-type vocabularies.

A text starts as single characters. An agenda holds every pair of neighbouring
symbols that together spell a vocabulary piece, best score first and leftmost among
equals; the head is merged and the pairs that arise join the agenda, until it is
empty. Characters without a piece are written as bytes. No piece holds a space after
another character, and few mix letters with punctuation, so texts are cut into words
there, and each task keeps the ids of the words it has seen. The sentencepiece library can check every Arrow batch.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterable, Iterator
from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from pantau.llm.common import read_table
from pantau.llm.lookup import Lookup

MODEL = "piece_bpe_32k.model"
#: The character that stands for a space in pieces.
SPACE = "▁"
#: Bytes of words and ids that a task remembers before it starts afresh, and the
#: memory that an entry takes besides.
REMEMBERED, ENTRY = 96 << 20, 200
#: Characters from which on a word is merged on its own.
LONG = 200
#: Characters of text that are encoded at a time.
BLOCK = 1 << 18


def _one_by_one(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("pantau-one-by-one", _one_by_one)


def load_model(path: str) -> dict:
    """Pieces, scores and special ids of a model file, and the file itself for the library.

    Raises ValueError for models that are not plain merges with byte fallback: other
    model types, normalisation rules, user-defined or unused pieces.
    """
    with open(path, "rb") as file:
        data = file.read()
    model = sentencepiece_model_pb2.ModelProto.FromString(data)
    kind, trainer, rules = type(model.pieces[0]), model.trainer_spec, model.normalizer_spec
    if (trainer.model_type != trainer.BPE or not trainer.byte_fallback
            or trainer.treat_whitespace_as_suffix or rules.precompiled_charsmap
            or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
            or not rules.escape_whitespaces or model.denormalizer_spec.precompiled_charsmap
            or any(p.type in (kind.USER_DEFINED, kind.UNUSED) for p in model.pieces)):
        raise ValueError(f"{path} is not a plain merge-type model with byte fallback")
    ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kind.NORMAL}
    order = {score: -score for score in {model.pieces[i].score for i in ids.values()}}
    spelled = [p.piece.replace(SPACE, " ").encode() if p.type == kind.NORMAL
               else bytes([int(p.piece[3:5], 16)]) if p.type == kind.BYTE
               else trainer.unk_surface.encode() if p.type == kind.UNKNOWN else b""
               for p in model.pieces]
    return {"ids": ids, "cost": {piece: order[model.pieces[i].score] for piece, i in ids.items()},
            "bytes": {p.piece[3:5]: i for i, p in enumerate(model.pieces) if p.type == kind.BYTE},
            "spelled": spelled, "begin": trainer.bos_id, "end": trainer.eos_id, "file": data}


def keeps_bytes(text: str) -> bool:
    """Whether pieces spell ``text`` byte by byte; only the mark for a space gets lost."""
    return SPACE not in text


def word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Cuts text, with SPACE for spaces, only where no piece holds the characters on both sides.

    These cuts lie before spaces, and between letters and marks: a full stop, all that
    stands next to it or to another mark in some piece, and ASCII characters that stand
    next to none, such as digits.
    """
    near: dict[str, set[str]] = {chr(i): set() for i in range(128)}
    for piece in pieces:
        if SPACE in (body := piece.lstrip(SPACE)):
            return re.compile(r"(?s).+")
        for a, b in zip(body, body[1:]):
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    waiting = [".", *(c for c, others in near.items() if not others)]
    marks = set(waiting)
    while waiting:
        new = near[waiting.pop()] - marks
        marks |= new
        waiting += new
    some = re.escape("".join(sorted(marks)))
    return re.compile(f"{SPACE}*(?:[{some}]+|[^{SPACE}{some}]+)|{SPACE}+")


class PieceEncoder:
    """Encodes texts to packed ids (little-endian, 32 bits each) and back."""

    def __init__(self, model: dict, remembered: int = REMEMBERED):
        self.remembered = remembered
        pieces, cost, self.spelled = model["ids"], model["cost"], model["spelled"]
        self.ids, self.cost, self.size = pieces, cost, len(self.spelled)
        self.single = [model["bytes"][f"{b:02X}"] for b in range(256)]
        self.edges = tuple(np.array([model[k]], "<u4").tobytes() for k in ("begin", "end"))
        # Symbols are numbered like pieces; characters that are no piece follow after those.
        self.symbols = np.arange(0x110000, dtype=np.int32) + np.int32(self.size)
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        number = {c: int(self.symbols[ord(c)]) for c in set("".join(pieces))} | pieces
        pairs = [(number[piece[:k]], number[piece[k:]], i, cost[piece])
                 for piece, i in pieces.items() for k in range(1, len(piece))
                 if piece[:k] in number and piece[k:] in number]
        left, right, made, costs = (np.array(column) for column in zip(*pairs))
        self.pairs = Lookup(left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64))
        self.made, self.costs = made, np.append(costs.astype(float), np.inf)
        self.leading = {i for piece, i in pieces.items() if piece[0] == SPACE}
        self.words = word_pattern(pieces)
        self.known: dict[str, bytes] = {}
        self.held = 0

    def encode_all(self, texts: Iterable[str | None], edges: bool = False) -> Iterator[bytes]:
        """Packed ids of each text, between the begin and end ids if ``edges``; NULL: empty."""
        for block in blocks(texts):
            cut = [self.words.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in block]
            if self.held > self.remembered:
                self.known.clear()
                self.held = 0
            self._learn([word for word in set().union(*cut) if word not in self.known])
            for words in cut:
                ids = b"".join(map(self.known.__getitem__, words))
                yield ids.join(self.edges) if edges else ids

    def decode(self, ids: bytes | None) -> str:
        """Text of the packed ids of a text, without the space that encoding adds in front.

        Every byte that is part of no character becomes U+FFFD.
        """
        numbers = np.frombuffer(ids or b"", dtype="<u4").tolist()
        text = b"".join(map(self.spelled.__getitem__, numbers))
        if text[:1] == b" " and next(i for i in numbers if self.spelled[i]) in self.leading:
            text = text[1:]
        return text.decode("utf-8", "pantau-one-by-one")

    def _learn(self, words: list[str]) -> None:
        """Merge new words and remember their packed ids."""
        short = [word for word in words if len(word) <= LONG]
        for word in words:
            if len(word) > LONG:
                symbols = [self.ids.get(s) or self.symbols[ord(s)] for s in self.merge(word)]
                self._keep([word], np.array(symbols), np.zeros(len(symbols), np.int64))
        if short:
            letters = np.frombuffer("".join(short).encode("utf-32-le"), np.uint32)
            owner = np.repeat(np.arange(len(short)), np.fromiter(map(len, short), np.int64))
            self._keep(short, *self._merge_all(self.symbols[letters], owner))

    def _keep(self, words: list[str], symbols: np.ndarray, owner: np.ndarray) -> None:
        """Write characters without a piece as bytes and store the ids of every word."""
        odd = np.flatnonzero(symbols >= self.size)
        letters = symbols[odd] - self.size
        width = np.ones(len(symbols), np.int64)
        width[odd] += (letters > 0x7F).astype(int) + (letters > 0x7FF) + (letters > 0xFFFF)
        at = np.cumsum(width) - width
        ids = np.zeros(int(width.sum()), "<u4")
        ids[at] = np.minimum(symbols, self.size)
        for letter in np.unique(letters).tolist():
            for k, byte in enumerate(chr(letter).encode()):
                ids[at[odd[letters == letter]] + k] = self.single[byte]
        ends = 4 * np.cumsum(np.bincount(owner, width, len(words)).astype(np.int64))
        packed, ends = ids.tobytes(), ends.tolist()
        self.known.update(zip(words, map(packed.__getitem__, map(slice, [0, *ends], ends))))
        self.held += ENTRY * len(words) + 2 * sum(map(len, words)) + len(packed)

    def _rows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.find(left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64))

    def _merge_all(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols that are left once the agendas of all words are empty, and their words.

        Agendas advance side by side: each step merges the best pair of every word and
        looks up only the pairs that arise. ``pair`` holds the agendas: at each symbol,
        the row of the piece that it spells with the next one, or -1.
        """
        place, done = np.arange(len(symbols)), []
        pair = np.append(np.where(word[:-1] == word[1:], self._rows(symbols[:-1], symbols[1:]),
                                  -1), -1)
        while len(symbols):
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            sizes = np.diff(np.append(starts, len(symbols)))
            cost = self.costs[pair]
            best = np.minimum.reduceat(cost, starts)
            ended = np.repeat(best == np.inf, sizes)
            done.append((place[ended], symbols[ended], word[ended]))
            head = np.flatnonzero((cost == np.repeat(best, sizes)) & ~ended)
            head = head[np.flatnonzero(np.diff(word[head], prepend=-1))]
            symbols[head] = self.made[pair[head]]
            stay = ~ended
            stay[head + 1] = False
            new = np.cumsum(stay)[head] - 1
            # The pair after a merged symbol is the one that its right half had.
            place, symbols, word = place[stay], symbols[stay], word[stay]
            pair = pair[stay]
            for at in (new, new[new > 0] - 1):
                inner = at[(at + 1 < len(word))]
                pair[at] = -1
                inner = inner[word[inner] == word[inner + 1]]
                pair[inner] = self._rows(symbols[inner], symbols[inner + 1])
        place, symbols, word = (np.concatenate(column) for column in zip(*done))
        order = np.argsort(place)
        return symbols[order], word[order]

    def merge(self, word: str) -> list[str]:
        """Symbols of one long word, with a heap as its agenda so that time stays near linear."""
        cost, symbols, end = self.cost, list(word), len(word)
        agenda = [(cost[pair], i, 2) for i in range(end - 1) if (pair := word[i:i + 2]) in cost]
        heapify(agenda)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        while agenda:
            _, i, size = heappop(agenda)
            j = after[i]
            # Pairs whose symbols have since been merged with others are out of date.
            if j == end or not symbols[i] or len(symbols[i]) + len(symbols[j]) != size:
                continue
            symbols[i] += symbols[j]
            symbols[j] = ""
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (pair := symbols[i] + symbols[k]) in cost:
                    heappush(agenda, (cost[pair], i, len(pair)))
            if (h := before[i]) >= 0 and (pair := symbols[h] + symbols[i]) in cost:
                heappush(agenda, (cost[pair], h, len(pair)))
        return [symbol for symbol in symbols if symbol]


def blocks(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """The texts in order, NULL as empty, in lists of about BLOCK characters."""
    waiting, size = [], 0
    for text in texts:
        waiting.append(text or "")
        size += len(waiting[-1])
        if size >= BLOCK:
            yield waiting
            waiting, size = [], 0
    yield waiting


def model_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def encode_column(text: Column, spark: SparkSession, path: str | None = None) -> Column:
    """Ids of ``text`` with begin and end ids, packed as little-endian 32-bit integers.

    NULL and empty texts have only the begin and end ids. ``path`` names the model file
    on the submitting machine; by default it lies in the folder that TOKENIZER_DIR names.
    """
    shared = spark.sparkContext.broadcast(load_model(model_path(path)))

    @F.pandas_udf("binary")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = PieceEncoder(shared.value)
        for series in texts:
            yield pd.Series(list(encoder.encode_all(series, edges=True)), dtype=object)

    return encode(text)


def decode_column(ids: Column, spark: SparkSession, path: str | None = None) -> Column:
    """Text of packed ids, the inverse of ``encode_column``; NULL gives an empty text."""
    shared = spark.sparkContext.broadcast(load_model(model_path(path)))

    @F.pandas_udf("string")
    def decode(packed: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = PieceEncoder(shared.value)
        for series in packed:
            yield pd.Series([encoder.decode(i) for i in series], dtype=object)

    return decode(ids)


def checked_digests(text: Column, spark: SparkSession, path: str | None = None) -> Column:
    """Encode and decode ``text`` in one pass and check the ids against the library.

    A struct of ``n_tokens`` (begin and end ids included), ``ids_sha256``,
    ``decoded_sha256`` and ``as_library``, whether the sentencepiece library gives the
    same ids. NULL counts as an empty text.
    """
    shared = spark.sparkContext.broadcast(load_model(model_path(path)))

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string, as_library boolean")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = PieceEncoder(shared.value)
        library = sentencepiece.SentencePieceProcessor(
            model_proto=shared.value["file"], add_bos=True, add_eos=True)
        for series in batches:
            rows = []
            for texts in blocks(series):
                for ids, expected in zip(encoder.encode_all(texts, edges=True),
                                         library.encode(texts, num_threads=1)):
                    rows.append((len(ids) // 4, sha256(ids).hexdigest(),
                                 sha256(encoder.decode(ids).encode()).hexdigest(),
                                 ids == np.array(expected, "<u4").tobytes()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256",
                                              "as_library"])

    return digest(text)


def piece_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document.

    One row per document, also for NULL and empty texts: ``doc_id`` and the fields of
    ``checked_digests``.
    """
    documents = read_table(spark, root, "documents")
    return documents.select(
        "doc_id", checked_digests(F.col("text"), spark).alias("d")).select("doc_id", "d.*")
