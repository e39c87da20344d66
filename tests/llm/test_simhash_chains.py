"""Links between fingerprints for every length of the looked-up chain."""

from __future__ import annotations

import random

import pytest

from pantau.llm import simhash
from pantau.llm.components import connected_components


def near_prints(count: int, distance: int) -> list[int]:
    """Random fingerprints, each with neighbours at and just beyond the distance."""
    draw = random.Random(distance)
    prints = {0, -1, 1 << 62}
    for _ in range(count):
        base = draw.getrandbits(64)
        for changed in (0, 1, distance, distance, distance + 1):
            flips = sum(1 << bit for bit in draw.sample(range(64), changed))
            value = base ^ flips
            prints.add(value - (1 << 64) if value >> 63 else value)
    return sorted(prints)


@pytest.mark.parametrize("distance,length", [(1, 2), (1, 4), (2, 2), (2, 4), (3, 3), (4, 2), (4, 3),
                                             (4, 4), (7, 4)])
def test_groups_equal_a_comparison_of_all_pairs(spark, distance, length):
    prints = near_prints(120, distance)
    group = {p: p for p in prints}

    def top(p: int) -> int:
        while group[p] != p:
            p = group[p]
        return p

    for i, a in enumerate(prints):
        for b in prints[i + 1:]:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= distance:
                a_top, b_top = sorted((top(a), top(b)))
                group[b_top] = a_top
    frame = spark.createDataFrame([(p,) for p in prints], "fp long")
    found = connected_components(simhash.linked_pairs(frame, distance, length)).collect()
    parent = {r["node"]: r["component"] for r in found}
    expected = {p: top(p) for p in prints}
    sizes = list(expected.values())
    assert {p: parent.get(p, p) for p in prints} == expected
    assert max(map(sizes.count, sizes)) > 1
