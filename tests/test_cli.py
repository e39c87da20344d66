"""The scheduler entry point drives the jobs through the store."""

from __future__ import annotations

import pytest

from pantau.cli import main, parse_args
from pantau.jobs.common import store_over


def test_dispatch_then_busy_flag_skips(spark, sf001, work, capsys):
    assert main(["dispatch", "dashboard", "--root", sf001, "--warehouse", work,
                 "--as-of", "2026-12-31"], spark) == 0
    assert "dashboard: ran" in capsys.readouterr().out
    store = store_over(spark, sf001, work)
    assert store.latest_version("dashboard_totals") == 1
    assert main(["dispatch", "dashboard_chart", "--root", sf001, "--warehouse", work], spark) == 0
    assert "skipped" in capsys.readouterr().out
    assert main(["reset-flags", "--root", sf001, "--warehouse", work], spark) == 0
    assert {r["status"] for r in store.read("job_flags").collect()} == {"0"}


def test_bad_arguments_are_rejected():
    with pytest.raises(SystemExit):
        parse_args(["run", "--root", "r", "--warehouse", "w"])
    with pytest.raises(ValueError):
        parse_args(["run", "dashboard", "--root", "r", "--warehouse", "w", "--year", "20x"])
