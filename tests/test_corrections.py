"""Versions of one trip: which counts, and what late records were."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from cabstar.operators.quantiles import exact_percentiles_by
from cabstar.plans.corrections import current_trips, late_arrivals, trip_versions
from cabstar.schema import RAW_SCHEMA
from tests.helpers import raw_frame, raw_trip


def _late(spark, rows):
    """Made-up late rows: a trip and the day of January 2024 it arrived."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMA) + ", arrived_at timestamp_ntz"
    return spark.createDataFrame([(*trip, dt.datetime(2024, 1, day)) for trip, day in rows], schema)


def test_an_old_version_sent_again_changes_nothing(spark):
    first, corrected = raw_trip(), raw_trip(fare_amount=12.0, total_amount=15.3)
    new, larger = raw_trip(vendorid=2, total_amount=None), raw_trip(vendorid=2, total_amount=9.0)
    raw = raw_frame(spark, [first, first])
    late = _late(spark, [(corrected, 10), (corrected, 12), (first, 20), (new, 11), (larger, 11), (new, 15)])
    for again in (late, late.orderBy(F.desc("arrived_at")).unionByName(late)):
        rows = {r.vendorid: (r.total_amount, r.versions, r.corrected_at) for r in current_trips(trip_versions(raw, again)).collect()}
        assert rows == {1: (15.3, 2, dt.datetime(2024, 1, 10)), 2: (9.0, 2, dt.datetime(2024, 1, 11))}
    profile = late_arrivals(raw, late).first()
    assert (profile.late_records, profile.new_trips, profile.corrections, profile.resends) == (6, 1, 2, 3)
    assert profile.min_delay_hours == 158 and profile.median_delay_hours == (182 + 206) / 2
    assert late_arrivals(raw, late.limit(0)).isEmpty()


def test_percentiles_of_groups_equal_a_direct_calculation(spark):
    rng = np.random.default_rng(9)
    # One group holds most rows, another a single one, and one has no key.
    values = {"a": rng.integers(0, 40, 5000) / 4, "b": [3.5], None: rng.normal(size=7)}
    rows = [(key, float(v)) for key, some in values.items() for v in some] + [("empty", None), ("b", None)]
    found = exact_percentiles_by(spark.createDataFrame(rows, "k string, x double"), ["k"], "x", [0.0, 0.25, 0.5, 0.99])
    result = {row.k: row["values"] for row in found.collect()}
    assert result.keys() == values.keys()
    for key, some in values.items():
        assert np.allclose(result[key], np.quantile(some, [0.0, 0.25, 0.5, 0.99]))
