"""Every report and job against its plain-SQL statement, run by DuckDB over the
same Parquet tables (sample data and the copy with nulls and repeated keys)."""

from __future__ import annotations

import os

import pytest

from pantau.functions.scalar import AS_OF_ENV
from pantau.jobs import charts as chart_jobs
from pantau.jobs import dashboard as dashboard_jobs
from pantau.jobs import flags as flag_jobs
from pantau.jobs import history as history_jobs
from pantau.operators.join import DuplicateKeyError
from pantau.plans import charts, dashboard, feed, quality, trends
from tests.helpers import assert_matches_sql

REPORTS = [
    (charts.share_by_gender, charts.SHARE_BY_GENDER_SQL),
    (charts.share_by_age, charts.SHARE_BY_AGE_SQL),
    (charts.share_by_tenor, charts.SHARE_BY_TENOR_SQL),
    (charts.share_by_contract, charts.SHARE_BY_CONTRACT_SQL),
    (charts.share_by_scheme, charts.SHARE_BY_SCHEME_SQL),
    (charts.share_by_financing, charts.SHARE_BY_FINANCING_SQL),
    (charts.share_by_province, charts.SHARE_BY_PROVINCE_SQL),
    (charts.share_by_lender, charts.SHARE_BY_LENDER_SQL),
    (charts.share_by_sector, charts.SHARE_BY_SECTOR_SQL),
    (charts.share_by_sector_group, charts.SHARE_BY_SECTOR_GROUP_SQL),
    (charts.share_by_linkage, charts.SHARE_BY_LINKAGE_SQL),
    (charts.share_by_regency, charts.SHARE_BY_REGENCY_SQL),
    (charts.share_by_month, charts.SHARE_BY_MONTH_SQL),
    (charts.chart_breakdowns, charts.CHART_BREAKDOWNS_SQL),
    (charts.chart_backfill_all_years, charts.CHART_BACKFILL_ALL_YEARS_SQL),
    (charts.chart_share_gap, charts.CHART_SHARE_GAP_SQL),
    (feed.feed_completeness, feed.FEED_COMPLETENESS_SQL),
    (dashboard.period_totals, dashboard.PERIOD_TOTALS_SQL),
    (dashboard.period_totals_all_rows, dashboard.PERIOD_TOTALS_ALL_ROWS_SQL),
    (dashboard.lifetime_totals, dashboard.LIFETIME_TOTALS_SQL),
    (dashboard.outstanding_totals, dashboard.OUTSTANDING_TOTALS_SQL),
    (dashboard.target_progress, dashboard.TARGET_PROGRESS_SQL),
    (dashboard.target_progress_all_sources, dashboard.TARGET_PROGRESS_ALL_SOURCES_SQL),
    (dashboard.province_map, dashboard.PROVINCE_MAP_SQL),
    (dashboard.province_map_by_year, dashboard.PROVINCE_MAP_BY_YEAR_SQL),
    (dashboard.outstanding_by_lender, dashboard.OUTSTANDING_BY_LENDER_SQL),
    (dashboard.lender_portfolio, dashboard.LENDER_PORTFOLIO_SQL),
    (dashboard.monthly_trend, dashboard.MONTHLY_TREND_SQL),
    (dashboard.outstanding_by_province, dashboard.OUTSTANDING_BY_PROVINCE_SQL),
    (trends.balances_by_run_date, trends.BALANCES_BY_RUN_DATE_SQL),
    (trends.rolling_year_by_province, trends.ROLLING_YEAR_BY_PROVINCE_SQL),
    (trends.drilldown_totals, trends.DRILLDOWN_TOTALS_SQL),
    (trends.loan_size_spread, trends.LOAN_SIZE_SPREAD_SQL),
    (quality.category_variants, quality.CATEGORY_VARIANTS_SQL),
    (quality.fact_null_profile, quality.FACT_NULL_PROFILE_SQL),
    (quality.yearly_totals_by_source, quality.YEARLY_TOTALS_BY_SOURCE_SQL),
    (quality.current_off_year_rows, quality.CURRENT_OFF_YEAR_ROWS_SQL),
    (quality.overlap_months, quality.OVERLAP_MONTHS_SQL),
    (quality.duplicate_fact_rows, quality.DUPLICATE_FACT_ROWS_SQL),
    (quality.partial_collisions, quality.PARTIAL_COLLISIONS_SQL),
    (quality.unmapped_provinces, quality.UNMAPPED_PROVINCES_SQL),
    (quality.stale_map_rows, quality.STALE_MAP_ROWS_SQL),
    (quality.chart_unmatched_categories, quality.CHART_UNMATCHED_CATEGORIES_SQL),
]

JOBS = [
    (chart_jobs.run_refresh_charts, chart_jobs.REFRESH_CHARTS_SQL),
    (chart_jobs.run_refresh_charts_all_years, chart_jobs.REFRESH_CHARTS_ALL_YEARS_SQL),
    (chart_jobs.run_refresh_charts_with_inserts, chart_jobs.REFRESH_CHARTS_WITH_INSERTS_SQL),
    (chart_jobs.run_upsert_financing_chart, chart_jobs.UPSERT_FINANCING_CHART_SQL),
    (chart_jobs.run_seed_chart_rows, chart_jobs.SEED_CHART_ROWS_SQL),
    (dashboard_jobs.run_refresh_dashboard, dashboard_jobs.REFRESH_DASHBOARD_SQL),
    (dashboard_jobs.run_update_target_progress, dashboard_jobs.UPDATE_TARGET_PROGRESS_SQL),
    (dashboard_jobs.run_upsert_province_map, dashboard_jobs.UPSERT_PROVINCE_MAP_SQL),
    (history_jobs.run_archive_current_year, history_jobs.ARCHIVE_CURRENT_YEAR_SQL),
    (flag_jobs.run_reset_job_flags, flag_jobs.RESET_JOB_FLAGS_SQL),
    (flag_jobs.run_dispatch_job, flag_jobs.DISPATCH_JOB_SQL),
]

# Reports that must fail on a coordinate table with a repeated name.
NEEDS_UNIQUE_COORDINATES = {"province_map", "province_map_by_year", "run_refresh_dashboard",
                            "outstanding_by_province",
                            "run_upsert_province_map", "run_dispatch_job"}


@pytest.fixture(autouse=True)
def pinned_clock(monkeypatch):
    monkeypatch.setenv(AS_OF_ENV, "2026-12-31 00:00:00")


def _ids(cases):
    return [f.__name__ for f, _ in cases]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("report,sql", REPORTS, ids=_ids(REPORTS))
def test_report_matches_sql(spark, data_dir, folder, report, sql):
    root = f"{data_dir}/{folder}"
    if folder == "odd" and report.__name__ in NEEDS_UNIQUE_COORDINATES:
        with pytest.raises(DuplicateKeyError):
            report(spark, root).collect()
        return
    assert_matches_sql(report(spark, root), root, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=_ids(JOBS))
def test_job_matches_sql(spark, data_dir, work, folder, job, sql):
    root = f"{data_dir}/{folder}"
    if folder == "odd" and job.__name__ in NEEDS_UNIQUE_COORDINATES:
        with pytest.raises(DuplicateKeyError):
            job(spark, root, warehouse=work).collect()
        return
    assert_matches_sql(job(spark, root, warehouse=work), root, sql)


def test_clock_is_pinned_for_this_module():
    assert os.environ[AS_OF_ENV].startswith("2026-12-31")
