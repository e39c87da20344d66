"""Counts behind the quality rules, compared with plain Python over whole texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from pantau.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (doc_id, len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(repeated), failed)


def test_counts_of_random_and_odd_texts(spark):
    draw = random.Random(3)
    parts = ["a", "b", "ñu", "#", "<b>", "𝒳", " ", " x", "word"]
    gaps = [" ", " ", " ", "\n", "  ", "\t", "\r\n", "\x0b", "\n\n"]

    def text(words: int, variety: int) -> str:
        return "".join(draw.choice(parts) + (str(draw.randrange(variety)) if variety > 1 else "")
                       + draw.choice(gaps) for _ in range(words))

    rows = [(i, text(draw.randint(0, 150), draw.choice([1, 3, 20, 500]))) for i in range(150)]
    rows += [(900, None), (901, ""), (902, " \n\t"), (903, "same line\n" * 60), (904, "a " * 60),
             (905, text(20000, 900)), (906, "x" * 5000), (907, "a b c a b c"), (908, "a a a a")]
    got = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept").collect()
    assert sorted(tuple(r)[:-1] for r in got) == sorted(expected(*r) for r in rows)
    assert not any(r["kept"] and r["base_failed"] for r in got)
