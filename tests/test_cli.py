"""The command-line runner lists and runs jobs."""

from __future__ import annotations

from tests.conftest import data_dir
from vitrine.__main__ import jobs, main


def test_runs_a_job(spark, capsys):
    main(["daily_latest_item", data_dir("sf0.001"), "--rows", "3"])
    out = capsys.readouterr().out
    assert "pos" in out and "only showing top 3 rows" in out
