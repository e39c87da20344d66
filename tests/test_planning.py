"""Likely names of unmapped provinces, the borrower forecast and the replay of nightly runs,
each against a plain Python version or the years that followed."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pantau.plans import feed, quality, trends
from pantau.sources.tables import Facts, load_facts, scan_table
from tests.helpers import fact_frame


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def nearest(value: str, names: set[str], most: int) -> tuple:
    found = min(((edit_distance(value.strip().lower(), n.strip().lower()), n) for n in names),
                default=(most + 1, None))
    return (value, found[1], found[0]) if found[0] <= most else (value, None, None)


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_closest_names_equal_a_comparison_with_every_name(spark, most):
    # Made-up spellings: short, empty, repeated, accented and beyond the basic plane.
    names = {"Aceh", "Bali", "Bari", "Jambi", "Riau", "Kepulauan Riau", "", "B", "Ab", "Pápua",
             "Papua Barat", "𝒳yz𝒳"}
    values = ["aceh ", "Bal", "Bai", "BALI", "Jmabi", "Kepulauan  Riu", "Kep. Riau", "", " ", "A", "ba",
              "Papua", "papua barat daya", "xyz𝒳", " Riau\t", "uaiR", "Kepulauan Riauan"]
    got = quality.closest_names(
        spark.createDataFrame([(v,) for v in values], "value string"),
        spark.createDataFrame([(n,) for n in [*names, "Bali", None]], "name string"), most)
    assert Counter(map(tuple, got.collect())) == Counter(nearest(v, names, most) for v in values)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unmapped_provinces_get_their_nearest_name(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    names = {r["name"] for r in scan_table(spark, root, "province_coordinates").collect()} - {None}
    values = {r["provinsi"] for f in load_facts(spark, root).frames()
              for r in f.select("provinsi").distinct().collect()} - names - {None}
    got = quality.match_unmapped_provinces(spark, root).collect()
    assert values and Counter(map(tuple, got)) == Counter(nearest(v, names, 2) for v in values)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_forecast_beats_repeating_the_last_year(spark, data_dir, folder):
    facts = load_facts(spark, f"{data_dir}/{folder}")
    rows = facts.history.unionByName(facts.current)
    actual = defaultdict(int)
    for r in rows.groupBy("tahun", "bulan", "provinsi").agg(F.sum("debitur").alias("n")).collect():
        actual[r["tahun"], r["bulan"], r["provinsi"]] = r["n"] or 0
    for year in (2024, 2025):
        got = trends.forecast_borrowers_plan(facts, year).collect()
        provinces = {p for y, _, p in actual if y is not None and y < year}
        assert Counter((r["bulan"], r["provinsi"]) for r in got) == Counter(
            (m, p) for m in range(1, 13) for p in provinces)
        error = sum(abs(r["debitur"] - actual[year, r["bulan"], r["provinsi"]]) for r in got)
        plain = sum(abs(actual[year - 1, r["bulan"], r["provinsi"]]
                        - actual[year, r["bulan"], r["provinsi"]]) for r in got)
        assert error <= 0.9 * plain


def test_forecast_carries_a_straight_line_on(spark):
    history = [{"tahun": 2020 + i, "bulan": m, "provinsi": p, "debitur": (i + 1) * n}
               for i in range(3) for m, p, n in ((1, "Aceh", 10), (2, "Aceh", 10), (1, None, 5),
                                                 (2, None, 5))]
    # Rows of the year itself, without a month or without a year change nothing.
    current = [{"tahun": 2023, "bulan": 1, "provinsi": "Bali", "debitur": 9},
               {"tahun": 2020, "provinsi": "Riau", "debitur": 9}, {"provinsi": "Jambi", "debitur": 9}]
    facts = Facts(fact_frame(spark, history), fact_frame(spark, current))
    got = {(r["provinsi"], r["bulan"]): r["debitur"]
           for r in trends.forecast_borrowers_plan(facts, 2023).collect()}
    assert len(got) == 36
    assert {k: round(v, 6) for k, v in got.items() if v} == {
        ("Aceh", 1): 40, ("Aceh", 2): 40, (None, 1): 20, (None, 2): 20}
    empty = Facts(fact_frame(spark, []), fact_frame(spark, []))
    assert trends.forecast_borrowers_plan(empty, 2023).collect() == []


def total(values):
    known = [v for v in values if v is not None]
    return sum(known) if known else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replayed_runs_equal_runs_one_after_another(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    lines = defaultdict(list)
    for r in feed.conform_feed_records(spark, root).select("fetch_id", "page_no", "line_no", "debitur",
                                                           "penyaluran").distinct().collect():
        lines[r["fetch_id"]].append((r["debitur"], r["penyaluran"]))
    fetches = scan_table(spark, root, "feed_fetches").distinct().collect()
    history = scan_table(spark, root, "disbursements_history").select("debitur", "penyaluran").collect()
    old = tuple(total(column) for column in zip(*history))
    balances = scan_table(spark, root, "outstanding_balances").select("periode", *trends.BALANCES).collect()
    loaded, expected = None, Counter()
    for cod in sorted({f["cod"] for f in fetches}):
        tried = max((f for f in fetches if f["cod"] == cod and f["req_year"] == cod.year),
                    key=lambda f: (f["requested_at"], f["fetch_id"]), default=None)
        if tried and tried["reply"] is None and lines[tried["fetch_id"]]:
            loaded = tried["fetch_id"]
        sums = (None, None)
        if loaded is not None:
            now = tuple(total(column) for column in zip(*lines[loaded]))
            sums = now if now == old else tuple(map(total, zip(old, now)))
        known = [b for b in balances if b["periode"] is None or b["periode"] <= cod]
        expected[cod, loaded, *sums, *(total(b[c] for b in known) for c in trends.BALANCES)] += 1
    assert Counter(map(tuple, trends.replay_run_dates(spark, root).collect())) == expected
