"""Jobs that keep a store up to date: what they return, what they write, and what a rerun replaces."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.jobs import staff_snapshot, trips_archive, trips_intake
from quarry.queries import storage as q
from quarry.scratch import fresh_path
from quarry.sources.layout import replace_part
from quarry.tables import read_table
from tests.oracle import assert_matches_sql

CASES = [(q.trips_intake_job, q.INTAKE_SQL), (q.trips_archive_job, q.ARCHIVE_SQL), (q.staff_snapshot_job, q.SNAPSHOT_SQL)]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_matches_sql_also_on_a_rerun(spark, request, which, query, sql):
    base, out = request.getfixturevalue(which), fresh_path(spark, "job")
    for _ in range(2 if which == "odd" else 1):
        assert_matches_sql(query(spark, base, out), sql, base)


def test_intake_keeps_every_trip_once_and_names_all_reasons(spark, odd, tmp_path):
    trips = read_table(spark, odd, "taxi_trips")
    twice, out = str(tmp_path / "twice"), fresh_path(spark, "intake")
    trips.unionByName(trips).write.parquet(twice)
    got = {r.pickup_day: r for r in trips_intake.run(spark, twice, out).collect()}
    for row in trips_intake.run(spark, f"{odd}/taxi_trips.parquet", fresh_path(spark, "intake")).collect():
        again = got.pop(row.pickup_day)
        assert (again.received, again.stored, again.quarantined) == (2 * row.received, row.stored, row.quarantined)
    assert not got
    stored, quarantine = spark.read.parquet(f"{out}/trips"), spark.read.parquet(f"{out}/quarantine")
    both = stored.select(trips.columns).unionByName(quarantine.select(trips.columns))
    assert both.exceptAll(trips.distinct()).isEmpty() and trips.distinct().exceptAll(both).isEmpty()
    assert quarantine.where("array_contains(reasons, 'no distance') <> (trip_distance <= 0) OR array_contains(reasons, 'negative total') <> (total_amount < 0)").isEmpty()


def test_archive_has_one_wording_for_payments(spark, odd):
    out = fresh_path(spark, "archive")
    trips_archive.run(spark, f"{odd}/taxi_history.parquet", f"{odd}/taxi_trips.parquet", out)
    words = {r[0] for r in spark.read.parquet(out).select("payment").distinct().collect()}
    assert words <= {None, "Credit card", "Cash", "No charge", "Dispute", "Unknown"}


def test_months_without_pickups_do_not_shift_the_comparison(spark):
    months = [dt.date(2015, 2, 1), dt.date(2016, 2, 1), dt.date(2016, 3, 1), dt.date(2017, 3, 1), dt.date(2017, 3, 1)]
    archive = spark.createDataFrame([(m, None) for m in months], "pickup_month date, total_amount double")
    got = {r.pickup_month: (r.trips, r.total_amount, r.trips_year_before) for r in trips_archive.monthly_demand(archive).collect()}
    assert got == {months[0]: (1, None, None), months[1]: (1, None, 1), months[2]: (1, None, None), months[3]: (2, None, 1)}


def test_snapshot_of_one_date_leaves_others_alone(spark, odd):
    out, days = fresh_path(spark, "snapshots"), [dt.date(1995, 5, 5), dt.date(2000, 1, 1)]
    first = [staff_snapshot.run(spark, odd, out, day).count() for day in days]
    assert first[1] == staff_snapshot.run(spark, odd, out, days[1]).count()
    stored = {r.snapshot_date: r["count"] for r in spark.read.parquet(out).groupBy("snapshot_date").count().collect()}
    assert stored == dict(zip(days, first))


def test_an_empty_part_replaces_an_earlier_one(spark):
    out, rows = fresh_path(spark, "parts"), spark.createDataFrame([("a", 1), ("a", 2)], "k string, n int")
    assert replace_part(rows, out, "k", "a").count() == 2
    replace_part(rows.withColumn("k", F.lit("b")), out, "k", "b")
    assert replace_part(rows.limit(0), out, "k", "a").count() == 0
    assert spark.read.schema(rows.schema).parquet(out).count() == 2


@pytest.mark.parametrize("job,args", [(trips_intake, 2), (trips_archive, 3), (staff_snapshot, 3)])
def test_jobs_explain_their_arguments(job, args, capsys):
    assert job.main(["x"] * (args + 1)) == 2 and "usage" in capsys.readouterr().err
