"""The command-line entry point runs a job by name."""

from __future__ import annotations

import os

import pytest

from qualitymart.__main__ import main


def test_runs_a_job_and_writes_its_result(spark, sf001, scratch):
    out = os.path.join(scratch, "spikes")
    assert main(["check_volume_spike", sf001, "--param", "factor=2", "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["received_date", "n", "prev_n"]


def test_unknown_job_is_an_error(sf001):
    with pytest.raises(SystemExit):
        main(["no_such_job", sf001])
