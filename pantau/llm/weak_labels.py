"""Probabilities of a hidden yes-or-no label from rules that vote or abstain.

Nobody labels the rows. Expectation-maximisation estimates, from how often the
rules agree, how often each rule votes either way on good and on bad rows; a row's
votes then give the probability that it is good. Only the number of rows per
combination of votes is needed, at most three to the power of the number of rules.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD, BAD, ABSTAIN = 1, -1, 0


@dataclass(frozen=True)
class VoteModel:
    """Share of good rows, and log-odds that each rule's vote adds."""

    share: float
    odds: tuple[dict[int, float], ...]

    def probability(self, votes: list[Column]) -> Column:
        """Probability that a row is good, given its votes."""
        total = F.lit(math.log(self.share / (1 - self.share)))
        for vote, odds in zip(votes, self.odds, strict=True):
            total = total + F.when(vote == GOOD, odds[GOOD]).when(
                vote == BAD, odds[BAD]).otherwise(odds[ABSTAIN])
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def count_votes(rows: DataFrame, votes: list[Column]) -> dict[tuple[int, ...], int]:
    """Number of rows per combination of votes."""
    names = [f"vote_{i}" for i in range(len(votes))]
    counted = rows.select(*[v.cast("int").alias(n) for v, n in zip(votes, names)]
                          ).groupBy(*names).count().collect()
    return {tuple(r[:-1]): r[-1] for r in counted}


#: What a rule is believed to do on good and on bad rows before votes are seen.
BELIEF = {True: {GOOD: 0.6, BAD: 0.01, ABSTAIN: 0.39}, False: {GOOD: 0.3, BAD: 0.4, ABSTAIN: 0.3}}


def estimate(counts: dict[tuple[int, ...], int], rules: int, share: float = 0.8,
             trust: float = 0.02, rounds: int = 60) -> VoteModel:
    """Fit a VoteModel to vote counts by expectation-maximisation.

    It starts with ``share`` good rows and BELIEF for every rule. Both stay in the
    estimate with the weight of ``trust`` of all rows (one at least): they settle
    which side is called good, and what a rule that never votes is worth.
    """
    weight = max(1.0, trust * sum(counts.values()))
    base = {True: weight * share, False: weight * (1 - share)}
    chance = [BELIEF] * rules
    for _ in range(rounds):
        mass = dict(base)
        seen = [{good: {v: base[good] * p for v, p in BELIEF[good].items()} for good in base}
                for _ in range(rules)]
        for votes, n in counts.items():
            odds = math.log(share / (1 - share)) + sum(
                math.log(c[True][v] / c[False][v]) for c, v in zip(chance, votes))
            good_part = n / (1 + math.exp(min(700.0, -odds)))
            for good, part in ((True, good_part), (False, n - good_part)):
                mass[good] += part
                for rule, vote in zip(seen, votes):
                    rule[good][vote] += part
        share = mass[True] / (mass[True] + mass[False])
        chance = [{good: {v: n / mass[good] for v, n in rule[good].items()} for good in base}
                  for rule in seen]
    return VoteModel(share, tuple(
        {v: math.log(c[True][v] / c[False][v]) for v in (GOOD, BAD, ABSTAIN)} for c in chance))
