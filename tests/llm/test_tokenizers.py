"""Tokenizer jobs compared with the public libraries and with a plain alignment."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from pantau.llm import alignment, bpe, pieces

SCHEMA = "doc_id long, text string, row long, links string, ids string"
#: Made-up texts: odd spaces, several scripts, special tokens as plain text, long words.
TEXTS = ["The river carried the mill's paper, twice.", "", None, " ", "  two  spaces ", "a▁b",
         " <|endoftext|> x<s></s> <0x41>", "é漢字\n\n  x\t😀 and 1234567", "ab" * 5000,
         "The river carried the mill's paper, twice.", "the " * 300, "ends\r\n", "\0"]


@pytest.fixture(scope="module")
def rows():
    return [(None if i == 4 else i // 2, t, 1, "clash", "clash") for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def library():
    folder = os.environ["TOKENIZER_DIR"]
    return (Tokenizer.from_file(f"{folder}/{bpe.VOCABULARY}"),
            sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{pieces.MODEL}"))


def digest(ids) -> str:
    return sha256(np.array(ids, "<u4").tobytes()).hexdigest()


def as_set(frame) -> list:
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def test_byte_level_digests(spark, rows, library):
    docs = spark.createDataFrame(rows, SCHEMA)
    expected = []
    for i, text, *_ in rows:
        ids = library[0].encode(text or "", add_special_tokens=False).ids
        back = library[0].decode(ids, skip_special_tokens=False)
        expected.append((i, len(ids), digest(ids), sha256(back.encode()).hexdigest()))
    got = docs.select("doc_id", bpe.round_trip_digests(docs.text, spark).alias("d"))
    assert as_set(got.select("doc_id", "d.*")) == sorted(expected, key=repr)


def test_byte_level_results_do_not_depend_on_what_is_remembered(library, monkeypatch):
    monkeypatch.setattr(bpe, "BLOCK", 20)
    encoder = bpe.Encoder(bpe.load_vocabulary(bpe.vocabulary_path(None)), remembered=0)
    for ids, text in zip(encoder.encode_all(TEXTS), TEXTS, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library[0].encode(
            text or "", add_special_tokens=False).ids


def test_piece_digests(spark, rows, library):
    docs = spark.createDataFrame(rows, SCHEMA)
    expected = []
    for i, text, *_ in rows:
        ids = library[1].encode(text or "", add_bos=True, add_eos=True)
        back = library[1].decode(ids)
        expected.append((i, len(ids), digest(ids), sha256(back.encode()).hexdigest(), True))
    got = docs.select("doc_id", pieces.checked_digests(docs.text, spark).alias("d"))
    assert as_set(got.select("doc_id", "d.*")) == sorted(expected, key=repr)
    both = docs.select("text", pieces.encode_column(docs.text, spark).alias("packed"))
    back = both.select("text", pieces.decode_column(both.packed, spark).alias("back"))
    assert all(r["back"] == (r["text"] or "").replace("▁", " ") for r in back.collect())


def test_pieces_of_random_texts(library, monkeypatch):
    remembered = 1000
    monkeypatch.setattr(pieces, "LONG", 12)
    pick = np.random.default_rng(5)
    parts = np.array([*" ▁\n\tabcdeinghort019.,'é漢😀ß", "the ", "  ", "<s>", "ing", "tion"], object)
    texts = ["".join(pick.choice(parts, pick.integers(0, 60))) for _ in range(3000)]
    encoder = pieces.PieceEncoder(pieces.load_model(pieces.model_path(None)), remembered)
    for ids, text in zip(encoder.encode_all(texts), texts, strict=True):
        expected = library[1].encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert encoder.decode(ids) == library[1].decode(expected)


def spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = np.cumsum([len(t) for t in tokens]).tolist()
    return list(zip([0, *ends], ends))


def plain_alignment(rows, library) -> list[tuple]:
    """The same figures by comparing every A token with every B token of a text."""
    first, second = library
    first.encode_special_tokens = True
    letters = bpe.byte_letters()
    found, counts = [], Counter()
    for i, text, *_ in rows:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text or "")
        left = [bytes(letters[c] for c in first.id_to_token(t)) for t in a]
        right = [bytes([int(second.id_to_piece(t)[3:5], 16)]) if second.is_byte(t)
                 else second.id_to_piece(t).replace("▁", " ").encode() for t in b]
        if not text or not b"".join(left) == b"".join(right) == (" " + text).encode():
            found.append((i, 0, 0, 0, [], ""))
            continue
        left, right = spans(left), spans(right)
        groups, start = [], 0
        for cut in sorted({e for _, e in left} & {e for _, e in right}):
            groups.append("|".join(",".join(str(t) for t, (s, _) in zip(ids, side)
                                            if start <= s < cut)
                                   for ids, side in ((a, left), (b, right))))
            start = cut
        links = [(x, y) for x, (s, e) in zip(a, left) for y, (u, v) in zip(b, right)
                 if s < v and u < e]
        counts.update(links)
        found.append((i, len(a), len(b), len(groups), links,
                      sha256(";".join(groups).encode()).hexdigest()))
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    return sorted(((i, a, b, g, len(links), sum(counts[x] == most[x[1]] for x in links),
                    sum(counts[x] for x in links), h) for i, a, b, g, links, h in found), key=repr)


@pytest.mark.parametrize("common", [0, 20, 500_000])
def test_alignment_equals_a_plain_comparison(spark, rows, library, monkeypatch, common):
    monkeypatch.setattr(alignment, "COMMON_PAIRS", common)
    short = [row for row in rows if len(row[1] or "") < 5000]
    got = alignment.align_documents(spark.createDataFrame(short, SCHEMA))
    assert as_set(got) == plain_alignment(short, library)


def test_alignment_of_a_text_with_a_million_spaces(library):
    aligner = alignment.Aligner(bpe.load_vocabulary(bpe.vocabulary_path(None)),
                                pieces.load_model(pieces.model_path(None)))
    text = " " * 1_200_000 + "end"
    a, b, *_ = aligner.tokens([text])
    assert b.tolist() == library[1].encode(text)
    assert aligner.widths[0][a].sum() == aligner.widths[1][b].sum() == len(text) + 1


def test_alignment_without_tokens(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert alignment.align_documents(nothing).count() == 0
    blank = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert as_set(alignment.align_documents(blank)) == [(1, 0, 0, 0, 0, 0, 0, ""),
                                                        (2, 0, 0, 0, 0, 0, 0, "")]


def test_words_are_remembered_without_their_punctuation():
    encoder = pieces.PieceEncoder(pieces.load_model(pieces.model_path(None)))
    list(encoder.encode_all(["alpha, alpha. alpha\nalpha 7"]))
    assert set(encoder.known) == {"▁alpha", ",", ".", "\n", "alpha", "▁7"}


def test_pieces_that_mix_letters_and_marks_stay_whole():
    words = pieces.word_pattern(["▁a", "a.", "b,", ",."])
    assert words.findall("▁a.b,▁▁7é") == ["▁a.b,", "▁▁7", "é"]
    assert pieces.word_pattern(["a▁b"]).findall("▁a▁b") == ["▁a▁b"]


def test_every_text_of_a_large_batch_is_encoded(spark):
    texts = [None if i % 7 == 0 else "" if i % 7 == 1 else f"text {i}" for i in range(600)]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").coalesce(1)
    encoder = bpe.Encoder(bpe.load_vocabulary(bpe.vocabulary_path(None)))
    got = rows.select("i", bpe.encode_column(rows["text"], spark)).collect()
    assert {i: bytes(ids) for i, ids in got} == dict(enumerate(encoder.encode_all(texts)))
