"""Staging and the star schema: repeats, keys, NULL keys, the wide rows."""

from pyspark.sql import functions as F

from cabstar.operators import extract
from cabstar.operators import star as S
from cabstar.pipeline import etl_pipeline
from cabstar.schema import DIMENSION_COLUMNS, FACT_COLUMNS, STAGED_COLUMNS, WIDE_COLUMNS
from tests.helpers import raw_frame, raw_trip


def _build(spark, scratch, rows, database):
    return etl_pipeline(spark, raw_frame(spark, rows), scratch, database)


def test_exact_repeats_merge_and_tip_changes_do_not(spark, scratch):
    rows = [raw_trip(), raw_trip(), raw_trip(tip_amount=3.0, total_amount=14.3)]
    result = _build(spark, scratch, rows, "t_repeats")
    assert result.extract.raw_rows == 3
    assert result.extract.staged_rows == 2
    assert result.extract.duplicates_removed == 1
    staged = result.star.staged()
    assert staged.columns == STAGED_COLUMNS
    assert staged.select("trip_id").distinct().count() == 2


def test_rows_differing_only_in_unparseable_times_merge(spark, scratch):
    rows = [raw_trip(tpep_pickup_datetime="24:00"), raw_trip(tpep_pickup_datetime="NaT")]
    result = _build(spark, scratch, rows, "t_times")
    staged = result.star.staged()
    assert staged.count() == 1
    assert staged.first().tpep_pickup_datetime is None


def test_star_keys_and_null_keys(spark, scratch):
    rows = [
        raw_trip(),
        raw_trip(passenger_count=None, total_amount=20.0),
        raw_trip(payment_type=5, total_amount=21.0),
        raw_trip(payment_type=9, total_amount=22.0),
        raw_trip(pickup_latitude=None, total_amount=23.0),
        raw_trip(tpep_dropoff_datetime="not recorded", total_amount=24.0),
    ]
    result = _build(spark, scratch, rows, "t_keys")
    star = result.star
    fact = star.fact()
    assert fact.columns == FACT_COLUMNS
    assert fact.count() == 6
    for name, cols in DIMENSION_COLUMNS.items():
        dim = star.table(name)
        assert dim.columns == cols
        key = cols[0]
        assert dim.select(key).distinct().count() == dim.count()
        assert dim.where(F.col(key).isNull()).count() == 0
    pay = star.table("payment_type_dim")
    assert pay.count() == 3  # codes 1, 5 and 9
    assert sorted(r.payment_type_name for r in pay.collect()) == ["Credit card", "Unknown", "Unknown"]
    pc = star.table("passenger_count_dim")
    assert pc.where(F.col("passenger_count").isNull()).count() == 1
    null_pc = fact.where(F.col("total_amount") == 20.0).first()
    assert null_pc.passenger_count_id is None
    no_lat = fact.where(F.col("total_amount") == 23.0).first()
    assert no_lat.pickup_location_id is None
    no_time = fact.where(F.col("total_amount") == 24.0).first()
    assert no_time.datetime_id is None
    # every non-NULL foreign key resolves to exactly one dimension row
    for dim in S.DIMENSIONS:
        table = star.table(dim.name).select(dim.key)
        keys = fact.where(F.col(dim.key).isNotNull()).select(dim.key)
        assert keys.join(table, dim.key, "left_anti").count() == 0


def test_wide_rows_blank_a_whole_key_when_part_is_missing(spark, scratch):
    rows = [raw_trip(pickup_latitude=None, total_amount=23.0),
            raw_trip(tpep_dropoff_datetime="NaT", total_amount=24.0),
            raw_trip(ratecodeid=None, payment_type=None, total_amount=25.0)]
    star = _build(spark, scratch, rows, "t_wide").star
    wide = {r.total_amount: r for r in star.wide().collect()}
    assert star.wide().columns == WIDE_COLUMNS
    assert wide[23.0].pickup_longitude is None and wide[23.0].pickup_latitude is None
    assert wide[24.0].tpep_pickup_datetime is None and wide[24.0].tpep_dropoff_datetime is None
    assert wide[25.0].rate_code_name is None and wide[25.0].payment_type_name is None
    # the same rows straight from the staged trips
    direct = S.wide_from_staged(star.staged())
    cols = [c for c in WIDE_COLUMNS]
    assert sorted(map(tuple, direct.select(cols).collect()), key=str) == \
        sorted(map(tuple, star.wide().select(cols).collect()), key=str)


def test_datetime_dim_calendar_parts(spark, scratch):
    rows = [raw_trip(tpep_pickup_datetime="2024-01-07 23:59:59",
                     tpep_dropoff_datetime="2024-01-08 00:10:00")]
    star = _build(spark, scratch, rows, "t_cal").star
    d = star.table("datetime_dim").first()
    assert (d.pick_hour, d.pick_day, d.pick_month, d.pick_year, d.pick_weekday) == (23, 7, 1, 2024, 1)
    assert (d.drop_hour, d.drop_day, d.drop_weekday) == (0, 8, 2)


def test_rerun_overwrites_instead_of_appending(spark, scratch):
    rows = [raw_trip(), raw_trip(total_amount=30.0)]
    first = _build(spark, scratch, rows, "t_rerun").row_counts().collect()
    second = _build(spark, scratch, rows, "t_rerun").row_counts().collect()
    assert sorted(first) == sorted(second)
    assert dict((r.table_name, r.row_count) for r in second)["fact_table"] == 2


def test_extra_dimensions(spark, scratch):
    rows = [raw_trip(trip_distance=d, total_amount=10.0 + i)
            for i, d in enumerate([0.0, 0.99, 1.0, 4.0, 19.99, 20.0, 250.0, -1.0, None])]
    rows.append(raw_trip(tpep_pickup_datetime="junk", total_amount=99.0))
    staged = _build(spark, scratch, rows, "t_extra").star.staged()
    buckets = {r.label: (r.lower, r.upper) for r in S.distance_bucket_dim(staged).collect()}
    assert buckets == {"0-1": (0.0, 1.0), "1-3": (1.0, 3.0), "3-5": (3.0, 5.0),
                       "10-20": (10.0, 20.0), "20+": (20.0, None)}
    hours = S.pickup_hour_dim(staged).collect()
    assert sorted((r.pick_hour for r in hours), key=lambda h: -1 if h is None else h) == [None, 10]
    assert len({r.pickup_hour_id for r in hours}) == 2


def test_staging_plan_is_one_shuffle_without_python(spark):
    raw = raw_frame(spark, [raw_trip()])
    plan = extract.stage_trips(raw)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_a_failed_stage_stops_the_run(spark, scratch):
    import os

    import pytest

    from cabstar.pipeline import StageFailed
    broken = raw_frame(spark, [raw_trip()]).drop("total_amount")
    with pytest.raises(StageFailed) as failure:
        etl_pipeline(spark, broken, scratch, "t_broken")
    assert failure.value.stage == "extract"
    assert not os.path.exists(f"{scratch}/star")


def test_prepared_star_is_reused_and_rebuilt_when_the_input_changes(spark, scratch):
    from cabstar.pipeline import forget_prepared_stars, prepare_star
    raw_dir = f"{scratch}/raw"
    raw_frame(spark, [raw_trip(), raw_trip(total_amount=30.0)]).write.parquet(raw_dir)
    first = prepare_star(spark, raw_dir, database="t_prepared")
    forget_prepared_stars()
    again = prepare_star(spark, raw_dir, database="t_prepared")
    assert again.layout.root == first.layout.root
    raw_frame(spark, [raw_trip(total_amount=40.0)]).write.mode("append").parquet(raw_dir)
    changed = prepare_star(spark, raw_dir, database="t_prepared")
    assert changed.layout.root != first.layout.root
    assert changed.fact().count() == 3
    assert spark.read.parquet(first.layout.table("fact_table")).count() == 2
    assert spark.table("t_prepared.fact_table").count() == 3


def test_keys_hold_under_any_partitioning(spark, data_root, scratch):
    import os

    from cabstar.plans.quality import star_key_integrity
    from cabstar.sources.files import read_table
    raw = read_table(spark, os.path.join(data_root, "odd"), "taxi_trips")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    counts = []
    try:
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            star = etl_pipeline(spark, raw.repartition(int(parts)), f"{scratch}/{parts}",
                                f"t_parts_{parts}").star
            dims = {d.name: star.table(d.name) for d in S.DIMENSIONS}
            keys = {d.name: d.key for d in S.DIMENSIONS}
            for row in star_key_integrity(star.fact(), dims, keys).collect():
                assert row.rows == row.distinct_keys and row.null_keys == 0
                assert row.dangling_keys == 0
            counts.append(sorted((n, star.table(n).count()) for n in DIMENSION_COLUMNS))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert counts[0] == counts[1]


def test_an_empty_input_builds_an_empty_star(spark, scratch):
    from cabstar.plans import analytics, reports
    from cabstar.schema import RAW_SCHEMA
    result = etl_pipeline(spark, spark.createDataFrame([], RAW_SCHEMA), scratch, "t_empty")
    assert result.extract.raw_rows == 0 and result.extract.staged_rows == 0
    assert {r.row_count for r in result.row_counts().collect()} == {0}
    wide = result.star.wide()
    assert reports.revenue_by_payment_type(wide).count() == 0
    assert analytics.revenue_statistics(wide).first().median_revenue is None


def test_whole_trips_are_not_shuffled_to_large_dimensions(spark, scratch, monkeypatch):
    # No dimension is small enough to be sent to every task, as with many millions of trips.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    plans = []
    key_trips = S.key_trips

    def noted(staged, dims):
        keyed = key_trips(staged, dims)
        plans.append(keyed._jdf.queryExecution().executedPlan().toString())
        return keyed

    monkeypatch.setattr(S, "key_trips", noted)
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        star = _build(spark, scratch, [raw_trip(), raw_trip(pickup_latitude=None)], "t_unshuffled").star
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert star.fact().count() == 2
    assert len(plans) == 1 and "Exchange" not in plans[0]


def test_dimension_rows_that_share_a_value_key_get_keys_of_their_own(spark, scratch, monkeypatch):
    monkeypatch.setattr(S, "value_key", lambda columns: F.xxhash64(*columns).bitwiseAND(F.lit(3)))
    rows = [raw_trip(trip_distance=float(i), passenger_count=i % 7, pickup_latitude=40 + i / 100, total_amount=float(i),
                     tpep_pickup_datetime=f"2024-01-03 10:{i:02d}:00") for i in range(40)]
    rows += [raw_trip(trip_distance=None, pickup_latitude=None), raw_trip(trip_distance=-0.0, total_amount=1.5)]
    star = _build(spark, scratch, rows, "t_shared").star
    joined = star.fact()
    for dim in S.DIMENSIONS:
        table = star.table(dim.name)
        assert table.select(dim.key).distinct().count() == table.count() == star.staged().select(*dim.natural_key).distinct().count()
        joined = joined.join(table, dim.key, "left")
    # Following every foreign key leads back to the trip's own values.
    assert sorted(map(str, joined.select(WIDE_COLUMNS).collect())) == \
        sorted(map(str, S.wide_from_staged(star.staged()).collect()))
