"""Property tests: random small inputs against brute-force Python versions."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pantau.functions.scalar import percent_share
from pantau.operators.merge import update_matched, upsert
from pantau.plans.breakdown import breakdowns
from pantau.sources.tables import Facts
from tests.helpers import fact_frame, rows_of

SLOW = settings(max_examples=8, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])

_fact_row = st.fixed_dictionaries({
    "jk": st.sampled_from([None, "", "L", "P", "p "]),
    "tahun": st.sampled_from([None, 2024, 2025]),
    "debitur": st.one_of(st.none(), st.integers(-5, 40)),
    "penyaluran": st.one_of(st.none(), st.integers(-500, 5000).map(lambda c: Decimal(c) / 100)),
})


def _python_shares(history, current, year):
    """The dashboard's counting rule, written out directly."""
    def keep(r):
        return year == "all" or r["tahun"] == year

    def sums(rows):
        values = [v for v in rows if v is not None]
        return sum(values) if values else None

    partials = set()
    totals = set()
    for table in (history, current):
        rows = [r for r in table if keep(r)]
        groups = defaultdict(list)
        for r in rows:
            groups[r["jk"]].append(r)
        for key, members in groups.items():
            partials.add((key, sums([m["debitur"] for m in members]),
                          sums([m["penyaluran"] for m in members])))
        if rows:
            totals.add((sums([r["debitur"] for r in rows]), sums([r["penyaluran"] for r in rows])))
    total = sums([d for d, _ in totals])
    result = {}
    by_key = defaultdict(list)
    for key, d, p in partials:
        by_key[key].append((d, p))
    for key, pairs in by_key.items():
        d = sums([x for x, _ in pairs])
        p = sums([y for _, y in pairs])
        share = None
        if d is not None and total not in (None, 0):
            share = int((Decimal(100 * d) / Decimal(total)).to_integral_value(ROUND_HALF_UP))
        result[key] = (d, p, share)
    return result


@SLOW
@given(history=st.lists(_fact_row, max_size=8), current=st.lists(_fact_row, max_size=8),
       year=st.sampled_from(["all", 2024, 2025]))
def test_breakdown_matches_python(spark, history, current, year):
    facts = Facts(fact_frame(spark, history), fact_frame(spark, current))
    got = {r["nama"]: (r["ttldebitur"], r["ttlpenyaluran"], r["persentase"])
           for r in breakdowns(facts, ["jk"], year).collect()}
    expected = _python_shares(history, current, year)
    assert set(got) == set(expected)
    for key, (d, p, share) in expected.items():
        assert got[key][0] == d and got[key][2] == share
        assert (got[key][1] is None and p is None) or got[key][1] == p


@settings(max_examples=20, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=st.lists(st.tuples(st.integers(-10**15, 10**15), st.integers(-10**15, 10**15)),
                      min_size=1, max_size=20))
def test_percent_share_matches_decimal(spark, pairs):
    df = spark.createDataFrame(pairs, "a bigint, t bigint")
    got = [r["p"] for r in df.select(percent_share(F.col("a"), F.col("t")).alias("p")).collect()]
    expected = []
    for a, t in pairs:
        if t == 0:
            expected.append(None)
            continue
        q = (Decimal(100 * a) / Decimal(t)).copy_abs()
        rounded = int(q.to_integral_value(ROUND_HALF_UP)) * (1 if a * t >= 0 else -1)
        expected.append(rounded if -2**31 <= rounded < 2**31 else None)
    assert got == expected


_keyed = st.lists(st.tuples(st.sampled_from([None, "", "a", "b", "c"]), st.integers(0, 9)),
                  max_size=6)


@SLOW
@given(target=_keyed, updates=_keyed.map(lambda rows: list({r[0]: r for r in rows}.values())))
def test_merges_keep_rows_and_are_idempotent(spark, target, updates):
    t = spark.createDataFrame(target, "k string, v int")
    u = spark.createDataFrame(updates, "k string, v int")
    once = update_matched(t, u, ["k"])
    assert once.count() == len(target)
    assert rows_of(update_matched(once, u, ["k"])) == rows_of(once)
    merged = upsert(t, u, ["k"])
    assert rows_of(upsert(merged, u, ["k"])) == rows_of(merged)
    keys = {k for k, _ in target} | {k for k, _ in updates}
    assert {r["k"] for r in merged.collect()} == keys
