"""Late batches are published only if they pass, and a stopped run goes on where it was."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cabstar import publishing
from cabstar.operators.extract import stage_trips
from cabstar.operators.star import keyed_dimension, wide_from_staged
from cabstar.plans.quality import quality_report, quality_reports_by
from cabstar.publishing import AuditedPublication
from cabstar.schema import RAW_SCHEMA
from tests.helpers import raw_frame, raw_trip

GOOD = [raw_trip(trip_distance=float(i)) for i in range(1, 9)]
# Made-up trips that break every rule at once.
BAD = [raw_trip(trip_distance=-float(i), fare_amount=-5.0, total_amount=-5.0) for i in range(1, 9)]


def _late(spark, batches):
    """Made-up late rows from trips by the month of 2024 they arrived in."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMA) + ", arrived_at timestamp_ntz"
    return spark.createDataFrame([(*trip, dt.datetime(2024, month, 5)) for month, trips in batches for trip in trips], schema)


@pytest.fixture()
def staged_path(spark, scratch):
    stage_trips(raw_frame(spark, GOOD[:2])).write.parquet(f"{scratch}/staged")
    return f"{scratch}/staged"


def test_failing_batches_are_held_until_a_passing_one_sends_them_again(spark, scratch, staged_path):
    late = _late(spark, [(1, GOOD[:4]), (2, [*BAD, GOOD[4]]), (3, GOOD[:3] * 2), (4, [*BAD[:3], GOOD[5]]), (6, [BAD[0], *GOOD, *GOOD])])
    publication = AuditedPublication(spark, staged_path, f"{scratch}/audit")
    rows = [tuple(row) for row in publication.run(late).collect()]
    assert [(row[0].month, *row[1:3], row[4], row[5]) for row in rows] == [
        (1, 4, 2, "PASS", 4), (2, 9, 9, "FAIL", 4), (3, 6, 0, None, 4), (4, 4, 4, "FAIL", 4), (6, 17, 5, "WARNING", 9)]
    published = publication.published()
    assert published.count() == published.select("trip_id").distinct().count() == 9
    assert published.where("trip_distance < 0").count() == 1
    held = publication.held().groupBy(F.month("batch_month")).count().collect()
    assert sorted(map(tuple, held)) == [(2, 9), (4, 4)]
    assert spark.read.json(f"{scratch}/audit/quality").count() == 4
    assert [tuple(row) for row in AuditedPublication(spark, staged_path, f"{scratch}/audit").run(late).collect()] == rows


def test_a_stopped_run_shows_nothing_unchecked_and_goes_on(spark, scratch, staged_path, monkeypatch):
    late = _late(spark, [(1, GOOD[:4]), (2, BAD), (3, GOOD)])
    publication = AuditedPublication(spark, staged_path, f"{scratch}/stopped")
    note, calls = AuditedPublication._note, []

    def stop_at_second(self, verdicts):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        note(self, verdicts)

    monkeypatch.setattr(publishing.AuditedPublication, "_note", stop_at_second)
    with pytest.raises(RuntimeError):
        publication.run(late)
    assert (publication.published().count(), publication.held().count()) == (4, 8)
    rows = publication.run(late).collect()
    assert rows == AuditedPublication(spark, staged_path, f"{scratch}/whole").run(late).collect()
    assert (publication.published().count(), rows[-1].published_trips) == (8, 8)
    assert AuditedPublication(spark, staged_path, f"{scratch}/none").run(late.limit(0)).isEmpty()


def test_reports_by_group_equal_those_of_single_stars(spark):
    groups = {"a": GOOD, "b": [*GOOD, *BAD, raw_trip(tpep_pickup_datetime="junk", total_amount=None)]}
    trips = {name: stage_trips(raw_frame(spark, rows)) for name, rows in groups.items()}
    both = trips["a"].withColumn("k", F.lit("a")).union(trips["b"].withColumn("k", F.lit("b")))
    now = dt.datetime(2024, 1, 1)
    found = {row.k: row for row in quality_reports_by(both, "k", now).collect()}
    for name, some in trips.items():
        alone = quality_report(spark, some, keyed_dimension(some, "datetime_dim"), wide_from_staged(some), fail_on_fail=False, now=now)
        assert tuple(found[name])[1:] == tuple(alone.report.first())
