"""The conversation trie compared with one built turn by turn in plain Python."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from pantau.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, a long, n string, value string"


def plain_trie(turns: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends, children = defaultdict(set), defaultdict(list), defaultdict(int)
    leaves, saved = defaultdict(int), defaultdict(int)
    for conv, said in turns.items():
        ends[tuple(said)].append(conv)
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].add(conv)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node in members:
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
    return sorted(((min(m), len(node), min(members[node[:-1]]) if node else None, len(m),
                    children[node], leaves[node], saved[node],
                    sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
                   for node, m in members.items()), key=repr)


@pytest.fixture()
def small_steps(monkeypatch):
    """Short blocks, slices and id ranges, so that few rows fill many of them."""
    monkeypatch.setattr(conversation_trie, "BLOCK", 3)
    monkeypatch.setattr(conversation_trie, "SLICE_BITS", 2)
    monkeypatch.setattr(conversation_trie, "ID_RANGE", 4)


def test_nodes_of_branching_conversations(spark, small_steps):
    # Made-up chat turns: few different ones, so that conversations share and leave prefixes.
    pick = random.Random(7)
    turns = {-5: [("user", "hi")]}
    for conv in range(150):
        start = turns[pick.choice(list(turns))]
        turns[conv] = (start[:pick.randint(0, len(start))]
                       + [(pick.choice(["user", "bot"]), pick.choice(["yes", "no, thanks", ""]))
                          for _ in range(pick.choice([0, 0, 1, 2, 9]))])
    rows = [(conv, None if i == 0 else 3 * i, role or None, text or None, 1, "clash", "clash")
            for conv, said in turns.items() for i, (role, text) in enumerate(said)]
    pick.shuffle(rows)
    rows.append((None, 1, "user", "in no conversation", 1, "", ""))
    ids = spark.createDataFrame([(conv,) for conv in [*turns, 3, None]], "conv_id long")
    got = conversation_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()
    assert sorted(map(tuple, got), key=repr) == plain_trie(turns)


def test_repeated_rows_are_repeated_turns(spark):
    rows = [(1, 0, "user", "hi", 1, "", "")] * 2 + [(2, 0, "user", "hi", 1, "", "")]
    got = conversation_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    hi = ("user", "hi")
    assert sorted(map(tuple, got), key=repr) == plain_trie({1: [hi, hi], 2: [hi]})


def test_no_conversations_no_nodes(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert conversation_trie.prefix_trie(nothing).count() == 0
    assert conversation_trie.prefix_trie(nothing, nothing).count() == 0
    silent = spark.createDataFrame([(4,), (7,)], "conv_id long")
    got = conversation_trie.prefix_trie(nothing, silent).collect()
    assert list(map(tuple, got)) == plain_trie({4: [], 7: []})
