"""Corpus jobs on small rows, compared with plain versions of what they compute."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from pantau.llm import (bpe, decontamination, html_text, language, quality_classifier,
                        quality_rules, simhash, suffix_dedup, toxicity, url_lists)

SCHEMA = "doc_id long, text string, hash string, id string"


def prose(seed: int, words: int = 120) -> str:
    pick = random.Random(seed)
    parts = ["the", "of", "and", "river", "stone", "mill", "garden", "letter", "winter", "road",
             "morning", "carried", "answered", "quiet", "table", "window", "paper", "silver"]
    return " ".join(pick.choice(parts) + pick.choice(["", "s", "er"]) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def odd_rows():
    """Copies, near copies, a shared passage, empty, NULL, repeated and very long texts."""
    base, passage = prose(1), prose(2, 60)
    rows = [(1, base), (2, base), (3, base[:-1] + "!"), (4, ""), (5, None), (6, "  "), (7, "word"),
            (8, prose(3) + " " + passage), (9, passage + " " + prose(4)), (9, passage), (9, passage),
            (None, prose(5)), (10, "ñandú " * 40), (11, prose(6, 9000)), (12, "x" * 3000)]
    return [(i, t, "clash", "clash") for i, t in rows]


@pytest.fixture(scope="module")
def docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_fingerprints_and_groups(docs, odd_rows, nothing):
    got = simhash.near_duplicate_groups(docs).collect()
    prints = []
    for i, text, *_ in odd_rows:
        words = (text or "").lower().split()
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 4]), 42)
                  for k in range(max(1, len(words) - 3))] if words else []
        prints.append((i, sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b
                              for b in range(64))))
    group = list(range(len(prints)))
    for _ in prints:
        for a, (_, x) in enumerate(prints):
            for b, (_, y) in enumerate(prints):
                if (x ^ y).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    expected = [(i, x, min((j for g, (j, _) in zip(group, prints) if g == own and j is not None),
                           default=None)) for own, (i, x) in zip(group, prints)]
    key = repr
    assert sorted(((r["doc_id"], r["fp"] % 2**64, r["component_id"]) for r in got), key=key) == \
        sorted(expected, key=key)
    assert simhash.drop_near_duplicates(docs).count() == len(set(group))
    assert simhash.drop_near_duplicates(nothing).count() == 0


def test_passages_seen_under_a_smaller_id_are_cut(docs, odd_rows, nothing, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "CHUNK_BYTES", 20_000)
    texts = [(float("inf") if i is None else i, (t or "").encode()) for i, t, *_ in odd_rows]
    first = {}
    for i, t in texts:
        for p in range(len(t) - 49):
            first[t[p:p + 50]] = min(i, first.get(t[p:p + 50], i))
    expected = []
    for i, t in texts:
        gone = np.zeros(len(t), bool)
        for p in range(len(t) - 49):
            if first[t[p:p + 50]] < i:
                gone[p:p + 50] = True
        expected.append((i, len(t), bytes(b for b, g in zip(t, gone) if not g)))
    got = suffix_dedup.remove_repeats(docs, kept=lambda kept: kept).collect()
    assert sorted((float("inf") if r["doc_id"] is None else r["doc_id"], r["n_bytes"],
                   bytes(r["kept"])) for r in got) == sorted(expected)
    assert suffix_dedup.drop_repeated_passages(docs).columns == docs.columns
    assert suffix_dedup.remove_repeats(nothing).count() == 0


def test_passages_equal_a_search_for_every_string(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "CHUNK_BYTES", 6_000)
    draw = random.Random(7)
    shared = [prose(s, 30) for s in range(3)] + ["-" * 90, "ab" * 60, "\0" * 70]
    rows = []
    for i in range(90):
        parts = [prose(100 + i, 12), draw.choice(shared), prose(300 + i, 6), draw.choice(shared)]
        rows.append((draw.choice([i, i, 5]), "".join(parts[:draw.randint(1, 4)])))
    first: dict[str, int] = {}
    for i, text in rows:
        for at in range(len(text) - 49):
            first[text[at:at + 50]] = min(i, first.get(text[at:at + 50], i))
    expected = []
    for i, text in rows:
        gone = [False] * len(text)
        for at in range(len(text) - 49):
            if first[text[at:at + 50]] < i:
                gone[at:at + 50] = [True] * 50
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        expected.append((i, len(text), runs, "".join(c for c, g in zip(text, gone) if not g)))
    got = suffix_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"),
                                      kept=lambda kept: kept).collect()
    assert sorted((r["doc_id"], r["n_bytes"], r["n_spans"], r["kept"].decode())
                  for r in got) == sorted(expected)


def test_a_chunk_sends_a_common_passage_once():
    def sent(copies: int) -> int:
        texts = [f"{i:050d}{passage}{i:050d}".encode() for i in range(copies)]
        hashes = suffix_dedup.send_hashes(0, texts, 1)
        marks = suffix_dedup.mark_repeated(hashes)
        runs = suffix_dedup.send_runs(0, np.arange(copies), texts,
                                      dict(zip(marks["bucket"], marks["marks"])), 1)
        return sum(len(known) for known in runs["known"] if known)

    passage = prose(1, 2000)
    # A further copy adds the few suffixes at its edges, whose surroundings are its own.
    assert sent(200) - sent(2) < 5 * 198 < 2 * sent(2)


def test_runs_merge_in_order_with_their_shared_lengths():
    pick = random.Random(0)
    runs = [sorted(bytes(pick.choices(b"ab", k=6)) for _ in range(pick.randint(0, 9)))
            for _ in range(7)]

    def coded(run):
        return ((0 if i == 0 else len(os.path.commonprefix([run[i - 1], s])), s)
                for i, s in enumerate(run))

    places, out = [0] * len(runs), []
    for run, shared in suffix_dedup.merge_runs([coded(r) for r in runs]):
        out.append((runs[run][places[run]], shared))
        places[run] += 1
    texts = [s for s, _ in out]
    assert texts == sorted(s for r in runs for s in r)
    assert [n for _, n in out[1:]] == [len(os.path.commonprefix([a, b]))
                                       for a, b in zip(texts, texts[1:])]


def test_encoding_equals_the_library_and_decodes_back(spark, docs, odd_rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    library, own = Tokenizer.from_file(path), bpe.Encoder(bpe.load_vocabulary(path))
    pick = random.Random(1)
    parts = ["à ", " \xa0 \xa0", " ", "  ", "\n", "\n\n", "\t", "the", "'s", "é", "漢字", "🙂", "12",
             "...", "<|endoftext|>", "stone" * 60, "A", "\x00"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(3000)]
    texts += [t or "" for _, t, *_ in odd_rows]
    for text, packed in zip(texts, own.encode_all(texts)):
        assert np.frombuffer(packed, "<u4").tolist() == library.encode(
            text, add_special_tokens=False).ids
        assert own.decode(packed) == text
    digests = docs.select(bpe.encode_column(docs["text"], spark).alias("ids"), "text").collect()
    assert all(own.decode(r["ids"]) == (r["text"] or "") for r in digests)


def test_main_text_leaves_out_what_surrounds_the_article():
    page = """<html><head><title>T</title></head><body><nav><a href=x>Home</a></nav>
    <div class="cookie notice">We use this for all that you do on the site and more.</div>
    <article><h1>A &amp; B</h1><p>This is   the story<br>of a man who was in the house and it is long.
    <p>Short.<script>var t="</p>";</script><aside>Read more of this in the other part</aside>
    <div id="comments"><p>This is what I think of it and it was not for me at all.</p></div>
    </article><footer>&copy; all of the rights are with us</footer>"""
    assert html_text.main_text(page) == (
        "A & B\n\nThis is the story of a man who was in the house and it is long.\n\nShort.")
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p") == ""


@pytest.mark.parametrize("wrapper, inner", [("div class='sidebar layout'", "main"), *((w, i) for w in (
    "div class='has-sidebar'", "div id='no-sidebar'", "div class='with-comments'",
    "div class='elementor-widget-wrap'", "form action='page.aspx'") for i in ("article", "main", "div"))])
def test_main_text_survives_wrappers(wrapper, inner):
    story = "This is the story of a man who was in the house and it is long."
    page = f"""<body><{wrapper}><nav><a href=x>Home</a></nav><{inner}><p>{story}</p></{inner}>
    <div class="related"><article><p>This is what the others have read and it is not new.</p>
    </article></div><div id="comments"><p>This is what I think of it and it was not for me.</p></div>
    </{wrapper.split()[0]}></body>"""
    assert html_text.main_text(page) == story


@pytest.mark.parametrize("page", [
    "<p class='notice'>Old notice<div>{}</div>", "<ul><li class='ad'>Buy this now<li>{}</ul>",
    "<table><tr><td class='promo'>Offer<td>{}</table>", "<dl><dt class='ad'>Offer<dd>{}</dl>"])
def test_unclosed_tags_end_where_the_next_one_starts(page):
    sentence = "The river carried the old mill away, and nobody in the village was surprised by it."
    assert html_text.main_text(f"<article>{page.format(sentence)}</article>") == sentence


def test_columns_of_any_name_pass_the_stages_that_drop_documents(spark):
    names = ["kept_id", "kept_fp", "copies", "stays", "leaked_key", "n", "row"]
    rows = [(i, prose(i), *names) for i in (1, 2, 3)] + [(2, prose(9), *names), (4, prose(1), *names)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *names])
    items = spark.createDataFrame([(1, prose(3))], "item_id long, text string")
    kept = decontamination.drop_contaminated(simhash.drop_near_duplicates(docs), items)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == sorted(rows[:2] + rows[3:4])


def test_context_trees_cost_what_the_definition_says():
    keys = np.concatenate(list(language.gram_keys("abracadabra")))
    grams, n = np.unique(keys, return_counts=True)
    trees = language.ContextTrees(grams, n[:, None].astype(float))

    def bits(gram: bytes) -> float:
        seen = [int(k).to_bytes(4, "big")[4 - len(gram):] for k in keys]
        follow = [s[-1] for s in seen if s[:-1] == gram[:-1]]
        total, kinds = len(follow), len(set(follow))
        if gram[-1] in follow:
            return float(np.log2((total + kinds) / follow.count(gram[-1])))
        escape = np.log2((total + kinds) / kinds) if total else 0.0
        return float(escape + (bits(gram[1:]) if len(gram) > 1 else 8.0))

    text = "abrazad cab"
    expected = sum(bits(int(k).to_bytes(4, "big")) for k in next(language.gram_keys(text)))
    assert trees.bits(text)[0] == pytest.approx(expected)


def test_languages_of_letters_only(spark):
    rows = [("de", "der die und das ist nicht ein haus"), ("en", "the and of that is not a house")]
    model = language.learn_languages(spark.createDataFrame(rows * 5, "lang string, text string"))
    texts = spark.createDataFrame([("the house is not that",), ("das haus ist nicht",), ("12 .",),
                                   ("",), (None,)], "text string")
    found = texts.select(language.identify(texts["text"], model, spark).alias("f")).collect()
    assert [r["f"]["lang"] for r in found] == ["en", "de", "und", "und", "und"]


def test_toxic_words_are_learnt_and_odd_texts_scored(spark, docs):
    # The insult is made up for the test.
    rows = [(prose(i) + (" you grobnik " if i % 3 == 0 else ""), int(i % 3 == 0))
            for i in range(600)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, label int"))
    mark = np.zeros(toxicity.BUCKETS, np.int64)
    right = sum((model.score(prose(i) + (" grobnik!" if i % 2 else ""), mark) >= 0.5) == i % 2
                for i in range(1000, 1100))
    assert right >= 95
    scores = docs.select(toxicity.toxicity_score(docs["text"], model, spark).alias("s")).collect()
    assert all(0 <= r["s"] <= 1 for r in scores)


def test_reparameterised_questions_are_found(spark, docs, nothing):
    item = "If old Anna walks 12 km in 3 hours how far does she get with Peter in one day"
    again = "Now if old Maria walks 15 km in 4 hours how far does she get with Paul in one day"
    bench = spark.createDataFrame([(1, item), (2, None), (3, "two words")],
                                  "item_id long, text string")
    texts = spark.createDataFrame([(1, again), (2, prose(1)), (3, item)], "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in
             decontamination.leaked_items(texts, bench).collect()}
    assert found == {(1, 1), (3, 1)}
    assert decontamination.drop_contaminated(docs, bench).count() == docs.count()
    assert decontamination.leaked_items(nothing, bench).count() == 0


def test_copies_are_found_where_windows_repeat(spark):
    # The questions are made up for the test.
    series = "What is the next number in the sequence 2 4 6 8 10 12 14 16?"
    asked = "A train with 12 cars and 12 doors meets a train with 30 cars, how many cars are there"
    again = asked.replace("12", "7").replace("30", "9")
    mixed = asked.replace("12 doors", "5 doors").replace("30", "12")
    bench = spark.createDataFrame([(1, series), (2, asked), (3, "3 5 7 11 13 17 19")],
                                  "item_id long, text string")
    texts = spark.createDataFrame(
        [(1, series), (2, f"{prose(1)} {asked}. {prose(2)} {again}. {mixed}"),
         (3, "so 4 5 6 7 8 9 10 11 12 13"), (4, "so 3 5 7 11 13 17 19 23")],
        "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in
             decontamination.leaked_items(texts, bench).collect()}
    assert found == {(1, 1), (2, 2), (4, 3)}


def test_copies_in_capitals_are_found(spark):
    # The questions are made up for the test.
    item = "what did the old miller carry over 5 km to the river on that winter morning"
    loud = "WHICH STONE LIES UNDER THE GARDEN WALL BESIDE THE SILVER GATE"
    bench = spark.createDataFrame([(1, item), (2, loud)], "item_id long, text string")
    texts = spark.createDataFrame(
        [(1, "so " + item.upper()), (2, "so " + item.title()), (3, loud.lower()),
         (4, "so " + prose(1).upper())], "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in
             decontamination.leaked_items(texts, bench).collect()}
    assert found == {(1, 1), (2, 1), (3, 2)}


def test_names_that_start_sentences_may_change(spark):
    # The questions are made up for the test.
    item = "Tom has 3 apples. Mary gives Tom 2 more apples. How many apples does Tom have now?"
    again = "Ben has 7 apples. Lucy gives Ben 4 more apples. How many apples does Ben have now?"
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    texts = spark.createDataFrame([(1, again), (2, prose(1))], "doc_id long, text string")
    found = decontamination.leaked_items(texts, bench).collect()
    assert [(r["doc_id"], r["similarity"], r["consistency"]) for r in found] == [(1, 1.0, 1.0)]


def test_short_items_are_found_where_all_their_words_stand_together(spark):
    texts = spark.createDataFrame([
        (1, "They asked: name the Capital, and left."), (2, "Name a capital of the north"),
        (3, "name the capital"), (4, None), (5, ""), (6, "the capital name")],
        "doc_id long, text string")
    items = spark.createDataFrame([(1, "Name the capital!"), (2, None), (3, " ?")],
                                  "item_id long, text string")
    found = decontamination.leaked_items(texts, items).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1.0, 1.0), (3, 1, 1.0, 1.0)]


def test_leaks_without_an_id_are_dropped(spark):
    item = "what did the old miller carry over 5 km to the river on that winter morning"
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    table = spark.createDataFrame([(None, item), (None, prose(1)), (2, prose(2))],
                                  "doc_id long, text string")
    kept = decontamination.drop_contaminated(table, bench).collect()
    assert {r["text"] for r in kept} == {prose(1), prose(2)} and len(kept) == 2


def test_entries_count_only_while_they_are_listed(spark):
    events = spark.createDataFrame(
        [("Bad.example", "2026-01-10", True), ("bad.example", "2026-02-10", False),
         ("ok.example/ads", "2026-01-01", True), (None, "2026-01-01", True)],
        "entry string, listed_at string, added boolean").selectExpr(
            "entry", "timestamp(listed_at) AS listed_at", "added")
    pages = [(1, "http://www.bad.example:80/x?q", "2026-01-10"), (2, "http://bad.example", "2026-02-10"),
             (3, "https://ok.example/ads/1", "2026-03-01"), (4, "https://ok.example/adsense", "2026-03-01"),
             (5, None, "2026-03-01"), (6, "http://notbad.example", "2026-01-11"), (7, "http://bad.example", None),
             (None, "http://bad.example/y", "2026-01-11"), (None, "http://fine.example", "2026-01-11")]
    captures = spark.createDataFrame(pages, "page_id long, url string, at string").selectExpr(
        "page_id", "url", "timestamp(at) AS fetched_at")
    got = url_lists.judge_captures(captures, events).collect()
    assert {r["page_id"] for r in got if r["blocked"]} == {1, 3, None} and len(got) == 9
    assert sum(r["blocked"] for r in got) == 3


def test_quality_jobs_keep_prose_and_drop_junk(spark, docs, nothing):
    good = [(i, prose(i), "", "") for i in range(300)]
    junk = [(1000 + i, " ".join(w + "###" for w in prose(i).split()), "", "") for i in range(40)]
    junk += [(2000 + i, "BUY NOW!! " * 60, "", "") for i in range(20)]
    table = spark.createDataFrame(good + junk, SCHEMA)
    kept = {r["doc_id"] for r in quality_rules.judge(table).where("kept").collect()}
    assert kept == set(range(300))
    kept = {r["doc_id"] for r in quality_classifier.drop_low_quality(table).collect()}
    assert kept == set(range(300))
    assert quality_rules.judge(docs).count() == docs.count()
    assert quality_rules.judge(nothing).count() == 0
    assert quality_classifier.drop_low_quality(nothing).count() == 0


def test_rules_are_judged_on_all_documents(spark, monkeypatch):
    table = spark.createDataFrame([(i, prose(i)) for i in range(300)], "doc_id long, text string")
    seen, estimate = [], quality_classifier.estimate
    monkeypatch.setattr(quality_classifier, "estimate", lambda counts, rules: (
        seen.append(sum(counts.values())) or estimate(counts, rules)))
    quality_classifier.fit_quality(table, size=50)
    assert seen == [300]
