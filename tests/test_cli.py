"""The command line runs a named query."""

from __future__ import annotations

from quarry import __main__ as cli
from quarry.scratch import fresh_path


def test_list_and_unknown(capsys):
    assert cli.main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "trips_by_zone" in names and "rideshare_groups_stream" in names and len(names) > 80
    assert cli.main(["no_such_query", "/nowhere"]) == 2


def test_run_to_folder(spark, small):
    out = fresh_path(spark, "cli")
    assert cli.main(["trips_by_borough", small, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 7
