"""The command-line runner writes a job's result as parquet."""

from __future__ import annotations

from shopstar.__main__ import available_jobs, main
from shopstar.session import run_dir


def test_cli_runs_a_job(spark, sf001):
    assert "revenue_yoy" in available_jobs() and "_publish" not in available_jobs()
    out = f"{run_dir(spark, 'cli-test')}/revenue_yoy"
    main(["revenue_yoy", sf001, out])
    written = spark.read.parquet(out)
    assert written.columns == ["year", "total_revenue", "previous_year_revenue", "yoy_change", "yoy_percentage_change"]
    assert written.count() > 0
