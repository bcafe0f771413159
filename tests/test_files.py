"""File sources and sinks: CSV with and without a schema, partitioned Parquet."""

import os

from cabstar.operators.partitioned import rows_per_partition, write_trips_by_month
from cabstar.schema import CSV_HEADER, RAW_SCHEMA
from cabstar.sources.files import csv_scan, json_report_sink, parquet_sink
from tests.helpers import raw_frame, raw_trip


def _write_csv(folder, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "trips.csv"), "w") as out:
        out.write("\n".join(lines) + "\n")


def test_csv_scan_infers_or_applies_types(spark, scratch):
    # Made-up trip lines in the raw CSV layout.
    lines = [CSV_HEADER,
             "2,2015-01-01 16:22:06,2015-01-01 17:31:12,1,7.34,-73.96,40.78,1,N,-73.96,40.72,2,41.5,1,0.5,0,0,0.3,43.3",
             "1,2015-01-02 10:00:00,2015-01-02 10:05:00,2,0.5,-73.9,40.7,1,Y,-73.9,40.7,1,5,0,0.5,1,0,0.3,6.8"]
    _write_csv(f"{scratch}/csv", lines)
    inferred = csv_scan(spark, f"{scratch}/csv")
    types = dict(inferred.dtypes)
    assert types["VendorID"] == "int" and types["trip_distance"] == "double"
    assert types["store_and_fwd_flag"] == "string"
    typed = csv_scan(spark, f"{scratch}/csv", RAW_SCHEMA)
    assert typed.schema == RAW_SCHEMA and typed.count() == 2


def test_partitioned_write_replaces_earlier_months(spark, scratch):
    from cabstar.operators.extract import stage_trips
    first = stage_trips(raw_frame(spark, [raw_trip(tpep_pickup_datetime="2015-01-05 10:00:00"),
                                          raw_trip(tpep_pickup_datetime="junk")]))
    write_trips_by_month(first, f"{scratch}/by_month")
    second = stage_trips(raw_frame(spark, [raw_trip(tpep_pickup_datetime="2016-02-05 10:00:00")]))
    write_trips_by_month(second, f"{scratch}/by_month")
    rows = rows_per_partition(spark, f"{scratch}/by_month").collect()
    assert [(r.pick_year, r.pick_month, r.trips) for r in rows] == [(2016, 2, 1)]


def test_partitioned_write_keeps_null_months_and_all_columns(spark, scratch):
    from cabstar.operators.extract import stage_trips
    staged = stage_trips(raw_frame(spark, [raw_trip(tpep_pickup_datetime="1970-01-01 00:00:01"),
                                           raw_trip(tpep_pickup_datetime="NaT", total_amount=1.0)]))
    write_trips_by_month(staged, f"{scratch}/by_month")
    counts = {(r.pick_year, r.pick_month): r.trips
              for r in rows_per_partition(spark, f"{scratch}/by_month").collect()}
    assert counts == {(1970, 1): 1, (None, None): 1}
    month = spark.read.parquet(f"{scratch}/by_month").where("pick_year = 1970 AND pick_month = 1")
    assert sorted(month.drop("pick_year", "pick_month").collect()) == \
        sorted(staged.where("year(tpep_pickup_datetime) = 1970").collect())


def test_json_report_sink(spark, scratch):
    report = spark.createDataFrame([("PASS", 99.5)], "status string, overall_score double")
    path = json_report_sink(report, scratch, "quality-report-20240101-000000")
    assert spark.read.json(path).first().status == "PASS"
    parquet_sink(report, f"{scratch}/p")
    parquet_sink(report, f"{scratch}/p")
    assert spark.read.parquet(f"{scratch}/p").count() == 1
