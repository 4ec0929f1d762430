"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

import glob
import os

from shoplens.__main__ import available_jobs, main


def test_every_job_is_listed_with_a_description(capsys):
    assert main(["--list"]) == 0
    listed = dict(line.split(": ", 1) for line in capsys.readouterr().out.strip().splitlines())
    assert set(listed) == set(available_jobs())
    assert "monthly_revenue_growth" in listed and all(listed.values())


def test_runs_a_job_into_csv(spark, data_root, scratch, capsys):
    out = os.path.join(scratch, "growth")
    assert main(["monthly_revenue_growth", os.path.join(data_root, "sf0.001"), "--out", out, "--format", "csv"]) == 0
    assert "rows written" in capsys.readouterr().out
    text = "".join(open(f).read() for f in glob.glob(f"{out}/part-*.csv"))
    assert text.startswith("month,revenue,prev_month_revenue,mom_growth_pct")
