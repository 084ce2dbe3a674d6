"""The command line lists jobs and runs one over a table folder."""

from __future__ import annotations

import os

from farebox.__main__ import main
from tests.conftest import data_dir


def test_list(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "daily_summary " in out and "download_manifest" in out


def test_run_and_save(spark, scratch_dir, capsys):
    assert main(["weekday_profile_report", data_dir("sf0.001"), "--rows", "3"]) == 0
    assert "sort_dow" in capsys.readouterr().out
    out = os.path.join(scratch_dir, "profile")
    assert main(["weekday_average_trips", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
