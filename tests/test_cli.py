"""The command line runs jobs and the nightly refresh."""

from __future__ import annotations

import pytest

from orderlake.__main__ import find_job, main


def test_job_writes_its_result(spark, sf001, tmp_path):
    out = str(tmp_path / "daily")
    assert main(["job", "mart_sales_daily", sf001, "--output", out], spark=spark) == 0
    assert spark.read.parquet(out).count() > 0


def test_nightly_reports_issues_with_exit_code(spark, sf001, capsys):
    code = main(["nightly", sf001, "--as-of", "2024-01-31 00:00:00"], spark=spark)
    assert code == 1
    assert "freshness" in capsys.readouterr().out


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
