"""One spelling per category, compared with counts of the rows in plain Python."""

from __future__ import annotations

from collections import Counter

import pytest

from pantau.plans import quality
from pantau.schemas import FACT_COLUMNS
from pantau.sources.tables import Facts, load_facts
from tests.helpers import fact_frame


def unified(facts: Facts) -> Counter:
    """The expected rows, each with its table."""
    rows = [(src, row.asDict()) for src, df in facts.sources()
            for row in df.select(*FACT_COLUMNS).collect()]
    for c in quality.VARIANT_COLUMNS:
        counts = Counter(row[c] for _, row in rows if row[c] is not None)
        usual: dict[str, str] = {}
        for value in sorted(counts, key=lambda v: (-counts[v], v)):
            usual.setdefault(value.strip().lower(), value)
        for _, row in rows:
            if row[c] is not None:
                row[c] = usual[row[c].strip().lower()]
    return Counter((src, *row.values()) for src, row in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_variants_get_the_usual_spelling(spark, data_dir, folder):
    facts = load_facts(spark, f"{data_dir}/{folder}")
    got = quality.unify_category_spelling_plan(facts)
    assert got.columns == ["src", *FACT_COLUMNS]
    assert Counter(map(tuple, got.collect())) == unified(facts)


def test_ties_edges_and_a_second_run(spark):
    history = fact_frame(spark, [{"provinsi": p} for p in ("Bali ", "bali", "", None, "Aceh", "ACEH")])
    current = fact_frame(spark, [{"provinsi": p} for p in ("Bali ", " ", "")])
    once = quality.unify_category_spelling_plan(Facts(history, current))
    assert Counter(r["provinsi"] for r in once.collect()) == {
        "Bali ": 3, "": 3, None: 1, "ACEH": 2}
    again = quality.unify_category_spelling_plan(Facts(
        *[once.where(f"src = '{src}'").drop("src") for src in ("history", "current")]))
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, once.collect()))
