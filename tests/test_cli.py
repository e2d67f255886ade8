"""The command-line runner lists the jobs and writes a job's result."""

import os
import tempfile

from transit_analytics.__main__ import jobs, main

from .compare import data_dir


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(jobs()) and any(line.startswith("live_board ") for line in listed)


def test_runs_a_job_into_a_new_folder(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="transit-cli-test-"), "primary")
    assert main(["primary_bus", data_dir("sf0.001"), out, "--now", "400"]) == 0
    assert spark.read.parquet(out).columns == ["route_no", "registration", "tier"]
