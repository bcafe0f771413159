"""Updating a star in place: stable keys, no row twice, the same tables as a rebuild."""

import pytest
from pyspark.sql import functions as F

from cabstar.operators import star_update
from cabstar.operators.extract import stage_trips
from cabstar.operators.star import DIMENSIONS
from cabstar.operators.star_update import UpdatedStar
from cabstar.pipeline import etl_pipeline
from cabstar.schema import DIMENSION_COLUMNS
from tests.helpers import as_multiset, raw_frame, raw_trip

FIRST = [raw_trip(), raw_trip(passenger_count=None, total_amount=20.0), raw_trip(pickup_latitude=None, total_amount=23.0)]
LATE = [raw_trip(total_amount=50.0), raw_trip(passenger_count=None, total_amount=51.0), raw_trip(pickup_latitude=None, total_amount=52.0),
        raw_trip(passenger_count=7, ratecodeid=99, tpep_dropoff_datetime="NaT", total_amount=53.0)]
LATER = [raw_trip(passenger_count=7, payment_type=4, total_amount=60.0), raw_trip(passenger_count=8, total_amount=61.0)]


def _staged(spark, rows, first_id):
    return stage_trips(raw_frame(spark, rows)).withColumn("trip_id", F.col("trip_id") + first_id)


def _rows(frame, *free):
    return as_multiset(frame.drop(*free).collect())


def test_updates_equal_a_rebuild_and_keep_all_keys(spark, scratch, monkeypatch):
    star = etl_pipeline(spark, raw_frame(spark, FIRST), f"{scratch}/a", "t_update").star
    updated = UpdatedStar(star, f"{scratch}/updates")
    before = {name: updated.table(name).collect() for name in [*DIMENSION_COLUMNS, "fact_table"]}
    # Trip ids of separate batches never meet.
    late, later = _staged(spark, LATE, 1 << 50), _staged(spark, LATER, 1 << 51)

    # The first attempt stops before its last table.
    with monkeypatch.context() as patch:
        patch.setattr(star_update, "fact_from_keyed", lambda keyed: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            updated.add_trips(late, 1)
    assert updated.through == 0 and updated.row_counts().agg(F.sum("rows_added")).first()[0] == 0
    updated.add_trips(late, 1)
    updated.add_trips(later, 2)
    assert updated.through == 2

    rebuilt = etl_pipeline(spark, raw_frame(spark, FIRST + LATE + LATER), f"{scratch}/b", "t_rebuilt").star
    counts = {r.table_name: tuple(r)[1:] for r in updated.row_counts().collect()}
    for dim in DIMENSIONS:
        table = updated.table(dim.name)
        assert _rows(table, dim.key) == _rows(rebuilt.table(dim.name), dim.key)
        assert table.select(dim.key).distinct().count() == table.count() == counts[dim.name][2]
    assert counts["passenger_count_dim"] == (2, 2, 4) and counts["fact_table"] == (3, 6, 9)
    assert _rows(updated.wide(), "trip_id") == _rows(rebuilt.wide(), "trip_id")
    for name, rows in before.items():
        assert set(rows) <= set(updated.table(name).collect())
    # Every foreign key of the fact table leads to the trip's own values.
    joined = updated.table("fact_table")
    for dim in DIMENSIONS:
        joined = joined.join(updated.table(dim.name), dim.key, "left")
    shared = [c for c in updated.wide().columns if c != "trip_id"]
    assert as_multiset(joined.select(shared).collect()) == as_multiset(rebuilt.wide().select(shared).collect())

    updated.register("t_updated_views")
    assert spark.newSession().table("t_updated_views.fact_table").count() == 9
