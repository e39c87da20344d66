"""Physical-plan properties that keep the reports cheap at scale."""

from __future__ import annotations

import contextlib
import io
import re

from pantau.plans import charts, dashboard
from pantau.plans.breakdown import breakdowns
from pantau.sources.tables import load_facts
from tests.helpers import rows_of


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def _scans(plan: str) -> list[str]:
    return re.findall(r"Scan parquet [^\n]*", plan)


def test_all_charts_scan_each_fact_table_once(spark, sf001):
    plan = plan_text(charts.chart_breakdowns(spark, sf001))
    header = plan.split("\n\n")[0]
    assert len(_scans(header)) == 2
    assert "Expand" in plan


def test_year_filter_and_column_pruning_reach_the_scan(spark, sf001):
    plan = plan_text(breakdowns(load_facts(spark, sf001), ["jk"], 2026))
    assert "PushedFilters: [IsNotNull(tahun), EqualTo(tahun,2026)]" in plan
    schemas = set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan))
    assert schemas == {"struct<debitur:bigint,jk:string,penyaluran:decimal(20,2),tahun:int>"}


def test_reports_stay_in_the_jvm(spark, sf001):
    for df in (charts.chart_breakdowns(spark, sf001), dashboard.lender_portfolio(spark, sf001)):
        plan = plan_text(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_coordinates_are_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan_text(dashboard.province_map(spark, sf001))


def test_no_report_pairs_rows_or_calls_python(spark, sf001, monkeypatch):
    from pantau.functions.scalar import AS_OF_ENV
    from pantau.jobs.dashboard import headline_update
    from pantau.plans import feed, quality
    from pantau.plans.dashboard import lifetime_totals_plan
    from pantau.sources.tables import scan_table
    monkeypatch.setenv(AS_OF_ENV, "2026-12-31")
    reports = [charts.chart_breakdowns, charts.chart_backfill_all_years, charts.share_by_regency,
               dashboard.period_totals, dashboard.lender_portfolio, dashboard.monthly_trend,
               quality.category_variants, quality.partial_collisions,
               quality.chart_unmatched_categories, quality.overlap_months,
               feed.conform_feed_records, feed.validate_feed, feed.feed_fetch_choice]
    facts = load_facts(spark, sf001)
    frames = [r(spark, sf001) for r in reports] + [headline_update(
        scan_table(spark, sf001, "dashboard_totals"), lifetime_totals_plan(facts),
        scan_table(spark, sf001, "outstanding_balances"), "all", "2026-12-31")]
    for df in frames:
        plan = plan_text(df)
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                    "ArrowEvalPython"):
            assert bad not in plan, bad


def test_broadcast_needs_a_measured_size_bound(spark):
    from pantau.operators.join import broadcast_if_small, data_size
    small = spark.createDataFrame([("ab", 1.0), (None, 2.0)], "name string, x double")
    assert data_size(small) == (2, 2 + 16 + 16)

    def hinted(df):
        return "broadcast" in df._jdf.queryExecution().logical().toString().lower()
    assert hinted(broadcast_if_small(small))
    assert not hinted(broadcast_if_small(small, max_bytes=10))
    assert not hinted(broadcast_if_small(small, max_rows=1))


def test_only_repeated_rows_are_grouped_whole(spark, sf001, monkeypatch):
    from pantau.plans import quality
    report = quality.duplicate_fact_rows(spark, sf001)
    assert "BroadcastHashJoin LeftSemi" in plan_text(report)
    # With more repeats than may be broadcast all rows are grouped, with the same result.
    monkeypatch.setattr(quality, "MAX_REPEATED_HASHES", 0)
    grouped = quality.duplicate_fact_rows(spark, sf001)
    assert "BroadcastHashJoin" not in plan_text(grouped)
    assert rows_of(report) == rows_of(grouped)


def test_rows_with_one_hash_are_told_apart(spark):
    from pantau.plans import quality
    # NULLs do not change a hash, so the first two rows share theirs.
    rows = spark.createDataFrame([("a", None), (None, "a"), ("b", None), ("b", None), (None, None),
                                  (None, None), (None, None)], "x string, y string")
    assert rows_of(quality.duplicate_rows_plan(rows, ["x", "y"])) == {
        ("b", None, 2): 1, (None, None, 3): 1}
