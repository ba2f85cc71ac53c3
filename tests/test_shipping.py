"""Python functions reach the workers with the task, whatever their working directory."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

REPO = Path(__file__).resolve().parents[1]

SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession
from quarry.plans import trip_functions
from quarry.tables import read_table
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
trips = read_table(spark, {base!r}, "taxi_trips")
print("rows", len(trip_functions.zone_fare_median(trips).collect()), len(trip_functions.clean_batches(trips).collect()))
spark.stop()
"""


def test_worker_functions_run_from_another_directory(tmp_path, small):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run(
        [sys.executable, "-c", SCRIPT.format(repo=str(REPO), base=small)],
        cwd=tmp_path,
        env=env,
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert "rows" in done.stdout
