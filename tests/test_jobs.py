"""The spark-submit jobs: argument checks, outputs, and reruns."""

from __future__ import annotations

import uuid

import pytest

from quarry.jobs import films_export, rideshare_scaled, trip_streams
from quarry.scratch import fresh_path
from quarry.streaming.trips import read_pickup_counts
from quarry.tables import  read_table, table_path
from tests.oracle import duck_rows

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


@pytest.mark.parametrize(
    "main,args",
    [(films_export.main, ["one"]), (films_export.main, ["a", "b", "c"]), (rideshare_scaled.main, ["a", "b"])],
)
def test_jobs_refuse_wrong_argument_count(main, args, capsys):
    assert main(args) == 2
    assert "usage" in capsys.readouterr().err


def test_films_export_job(spark, small):
    source = fresh_path(spark, "films-in")
    read_table(spark, small, "movies").write.json(source)
    out = fresh_path(spark, "films-out")
    assert films_export.main([source, out]) == 0
    assert films_export.main([source, out]) == 0
    got = spark.read.json(out)
    _, expected = duck_rows(
        "SELECT count(*) FROM movies WHERE major_genre = 'Comedy' AND imdb_rating > 6.5", small
    )
    assert got.count() == expected[0][0] and got.columns == ["rating", "release", "title"]


def test_rideshare_scaled_job(spark, small):
    zones = fresh_path(spark, "zones-csv")
    read_table(spark, small, "taxi_zones").write.option("header", True).csv(zones)
    out = fresh_path(spark, "yearly")
    assert rideshare_scaled.main([table_path(small, "taxi_history"), zones, out]) == 0
    total = spark.read.option("header", True).schema("total double").csv(out).collect()
    _, rows = duck_rows(
        """SELECT count(*), (SELECT avg(total_amount) FROM taxi_history)
           FROM taxi_history h JOIN taxi_zones z ON h.pickup_taxizone_id = z.location_id""",
        small,
    )
    n, fare = rows[0]
    assert len(total) == 1
    assert total[0].total == pytest.approx(n * 289623 / 331893 * (0.009 * fare - 0.005), rel=1e-9)


def test_trip_streams_job_catches_up_twice(spark, small):
    trips = read_table(spark, small, "taxi_trips")
    landing = fresh_path(spark, "landing")
    out = fresh_path(spark, "streams")
    first, second = trips.randomSplit([1.0, 1.0], seed=3)
    first.coalesce(1).write.parquet(landing)
    trip_streams.main([landing, table_path(small, "taxi_zones"), out, "--once"])
    second.coalesce(1).write.mode("append").parquet(landing)
    assert trip_streams.main([landing, table_path(small, "taxi_zones"), out, "--once"]) == 0
    _, expected = duck_rows(
        """SELECT count(*) FROM taxi_trips t JOIN taxi_zones z ON t.pu_location_id = z.location_id""", small
    )
    assert read_pickup_counts(spark, f"{out}/counts").agg({"total_trips": "sum"}).first()[0] == expected[0][0]
    _, shareable = duck_rows(
        """SELECT count(*) FROM taxi_trips t JOIN taxi_zones z ON t.pu_location_id = z.location_id
           WHERE t.passenger_count < 3""",
        small,
    )
    groups = spark.read.parquet(f"{out}/groups")
    assert groups.agg({"total_trips": "sum"}).first()[0] == shareable[0][0]
    assert groups.count() == groups.select("pu_location_id", "approximate_datetime").distinct().count()
