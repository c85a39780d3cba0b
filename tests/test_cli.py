"""The command-line runner lists the jobs and runs one."""

import os

from retailstar.__main__ import job_names, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert listed == job_names() and "monthly_growth" in listed


def test_runs_a_job_to_parquet(spark, small_dir, scratch):
    out = os.path.join(scratch, "kpi")
    assert main(["kpi_summary", small_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 1
