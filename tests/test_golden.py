"""Hand-computed results on a five-row fixture, and the edge cases around them."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pantau.operators.join import DuplicateKeyError
from pantau.plans.breakdown import breakdowns, breakdowns_by_year
from pantau.plans.dashboard import (lifetime_totals_plan, outstanding_totals_plan,
                                    period_totals_plan, province_map_plan, target_progress_plan)
from pantau.plans.quality import partial_collisions_plan
from pantau.schemas import COORDINATE_SCHEMA, OUTSTANDING_SCHEMA
from pantau.sources.tables import Facts
from tests.helpers import fact_frame, golden_facts, golden_rows


def _chart(df):
    return {r["nama"]: (r["ttldebitur"], int(r["ttlpenyaluran"]), r["persentase"])
            for r in df.collect()}


@pytest.fixture(scope="module")
def facts(spark):
    return golden_facts(spark)


@pytest.mark.parametrize("dimension,year,expected", [
    ("jk", "all", {"L": (20, 4000, 20), "P": (60, 4500, 60)}),
    ("jk", 2023, {"L": (20, 4000, 29), "P": (50, 3500, 71)}),
    ("jk", "2022", {"L": (20, 4000, 67), "P": (10, 1000, 33)}),
    ("usia", "all", {"old": (50, 7000, 50), "young": (50, 5500, 50)}),
    ("tenor", "all", {"long": (70, 7500, 70), "short": (30, 5000, 30)}),
    ("jenisakad", "all", {"conv": (70, 9500, 70), "sharia": (30, 3000, 30)}),
    ("skema", "all", {"group": (70, 11000, 70), "solo": (30, 1500, 30)}),
    ("pembiayaan", "all", {"large": (70, 7500, 70), "small": (30, 5000, 30)}),
])
def test_breakdown_golden(facts, dimension, year, expected):
    df = breakdowns(facts, [dimension], year)
    assert _chart(df) == expected
    assert {r["tahun"] for r in df.collect()} == {str(year)}
    assert {r["type"] for r in df.collect()} == {dimension}


def test_identical_partials_count_once(facts):
    # Bali gives (L, 20, 4000) in both tables; the union keeps one, so shares add to 80.
    shares = _chart(breakdowns(facts, ["jk"], "all"))
    assert sum(v[2] for v in shares.values()) == 80


def test_same_table_twice_collapses_totals(spark):
    history, _ = golden_rows()
    twice = Facts(fact_frame(spark, history), fact_frame(spark, history))
    row = lifetime_totals_plan(twice).first()
    assert (row["total_debitur"], row["total_penyaluran"]) == (60, Decimal("8000.00"))


def test_period_totals_golden(facts):
    for year, expected in [(2023, (70, 7500)), (2022, (30, 5000)), ("all", (100, 12500))]:
        row = period_totals_plan(facts, year).first()
        assert (row["ttldebitur"], int(row["ttlpenyaluran"])) == expected
    row = period_totals_plan(facts, 1990).first()
    assert (row["ttldebitur"], row["ttlpenyaluran"]) == (None, None)


def test_no_dedupe_adds_everything(facts):
    row = period_totals_plan(facts, 2023, dedupe_partials=False).first()
    assert row["ttldebitur"] == 70


def test_target_progress_uses_history_only(facts):
    row = target_progress_plan(facts.history, "2023-06-01").first()
    assert (row["ttldebitur"], int(row["ttlpenyaluran"])) == (30, 3000)
    row = target_progress_plan(facts.history, "2024-01-01").first()
    assert (row["ttldebitur"], row["ttlpenyaluran"]) == (None, None)


def test_outstanding_totals_mapping(spark):
    rows = [(None, None, None, 5, Decimal(100), Decimal(300), Decimal(70)),
            (None, None, None, 7, None, Decimal(200), Decimal(20))]
    row = outstanding_totals_plan(spark.createDataFrame(rows, OUTSTANDING_SCHEMA)).first()
    assert row.asDict() == {"total_debitur_aktif": 12, "total_penyaluran_osl": Decimal("100.00"),
                            "total_pembiayaan": Decimal("500.00"),
                            "total_pengembalian": Decimal("90.00")}


def _coordinates(spark, extra=()):
    rows = [("Aceh", 4.7, 96.7), ("Bali", -8.4, 115.2), ("Riau", 0.3, 101.7), *extra]
    return spark.createDataFrame(rows, COORDINATE_SCHEMA)


def test_province_map_golden(spark, facts):
    got = {r["nama"]: (r["debitur"], int(r["penyaluran"]), r["latitude"])
           for r in province_map_plan(facts, _coordinates(spark)).collect()}
    assert got == {"Aceh": (40, 4000, 4.7), "Bali": (20, 4000, -8.4), "Papua": (20, 500, None)}


def test_province_map_rejects_repeated_coordinate_names(spark, facts):
    with pytest.raises(DuplicateKeyError):
        province_map_plan(facts, _coordinates(spark, [("Aceh", 1.0, 2.0)])).collect()


def test_zero_borrowers_give_null_shares(spark):
    zero = fact_frame(spark, [{"jk": "L", "debitur": 0, "tahun": 2020}])
    rows = breakdowns(Facts(zero, zero.limit(0)), ["jk"], "all").collect()
    assert [(r["nama"], r["ttldebitur"], r["persentase"]) for r in rows] == [("L", 0, None)]


def test_year_without_rows_gives_no_chart_rows(facts):
    assert breakdowns(facts, ["jk"], 1990).count() == 0


def test_null_and_empty_are_separate_categories(spark):
    rows = [{"jk": None, "debitur": 1}, {"jk": "", "debitur": 2}, {"jk": "Bali", "debitur": 3},
            {"jk": "BALI", "debitur": 4}, {"jk": "O'Neil", "debitur": 5}]
    df = breakdowns(Facts(fact_frame(spark, rows), fact_frame(spark, [])), ["jk"], "all")
    got = {r["nama"]: r["ttldebitur"] for r in df.collect()}
    assert got == {None: 1, "": 2, "Bali": 3, "BALI": 4, "O'Neil": 5}


def test_bad_year_parameter_fails(facts):
    with pytest.raises(ValueError):
        breakdowns(facts, ["jk"], "2023' OR '1'='1")


def test_all_years_plan_equals_one_year_plans(facts):
    every = breakdowns_by_year(facts, ["jk", "usia"])
    for year in ["all", "2022", "2023"]:
        one = breakdowns(facts, ["jk", "usia"], year)
        assert sorted(map(tuple, every.where(F.col("tahun") == year).collect()), key=str) == \
            sorted(map(tuple, one.collect()), key=str)


def test_single_scan_equals_per_dimension_plans(facts):
    together = breakdowns(facts, ["jk", "usia", "tenor"], "all")
    for d in ["jk", "usia", "tenor"]:
        alone = breakdowns(facts, [d], "all")
        assert sorted(map(tuple, together.where(F.col("type") == d).collect()), key=str) == \
            sorted(map(tuple, alone.collect()), key=str)


def test_partial_collisions_golden(facts):
    got = {(r["type"], r["nama"]) for r in partial_collisions_plan(facts, "all").collect()}
    assert ("jk", "L") in got and ("provinsi", "Bali") in got
    both_empty = partial_collisions_plan(facts, 1990).collect()
    assert [(r["type"], r["ttldebitur"]) for r in both_empty] == [("total", None)]


def test_category_variants_fold_unicode_space_and_case(spark):
    from pantau.plans.quality import category_variants_plan
    values = ["Bali", "\u00a0bali ", "BALI\t", "Jawa", "Ñandú", "ñANDÚ"]
    rows = [{"jk": v} for v in values] + [{"jk": "Bali"}]
    got = sorted(tuple(r) for r in category_variants_plan(
        Facts(fact_frame(spark, rows), fact_frame(spark, []))).collect())
    assert got == [("jk", "bali", "BALI\t", 1), ("jk", "bali", "Bali", 2),
                   ("jk", "bali", "\u00a0bali ", 1), ("jk", "ñandú", "Ñandú", 1),
                   ("jk", "ñandú", "ñANDÚ", 1)]
