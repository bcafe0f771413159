"""Quality scores, thresholds and the report."""

import json
import os

import pytest
from pyspark.sql import functions as F

from cabstar.plans import quality
from tests.wide_rows import wide


def _check(df):
    row = df.first()
    return row.score, row.status, row.details


def test_completeness_counts_null_cells(spark):
    rows = [{"trip_id": i} for i in range(20)]
    trips = wide(spark, [dict(r) for r in rows])
    one_total = trips.withColumn("total_amount", F.when(F.col("trip_id") == 1, None)
                                 .otherwise(F.col("total_amount")))
    score, status, details = _check(quality.completeness(
        one_total, ["trip_id", "total_amount", "fare_amount"], "fact_table_nulls"))
    assert (score, status) == (95.0, "PASS") and details["null_cells"] == "1"
    both = one_total.withColumn("fare_amount", F.when(F.col("trip_id") == 1, None)
                                .otherwise(F.col("fare_amount")))
    score, status, _ = _check(quality.completeness(
        both, ["trip_id", "total_amount", "fare_amount"], "fact_table_nulls"))
    assert (score, status) == (90.0, "FAIL")


def test_uniqueness(spark):
    df = spark.range(100).select(F.when(F.col("id") == 99, 0).otherwise(F.col("id")).alias("trip_id"))
    score, status, details = _check(quality.uniqueness(df))
    assert (score, status, details["duplicates"]) == (99.0, "FAIL", "1")


def test_validation_counts_each_broken_rule(spark):
    rows = [{} for _ in range(98)] + [{"total_amount": -1.0, "fare_amount": -1.0},
                                       {"total_amount": 1000.0}]
    score, status, details = _check(quality.validation(wide(spark, rows), quality.revenue_rules(),
                                                       "revenue_validation"))
    assert (score, status) == (98.0, "FAIL")
    assert details["negative_total"] == "1" and details["total_over_1000"] == "0"


def test_empty_tables(spark):
    empty = wide(spark, []).limit(0)
    assert _check(quality.completeness(empty, ["trip_id"], "x"))[0] == 0.0
    assert _check(quality.uniqueness(empty))[0] == 100.0
    assert _check(quality.validation(empty, quality.distance_rules(), "d"))[0] == 0.0


@pytest.mark.parametrize("scores,expected", [([95.0], "PASS"), ([94.99], "WARNING"),
                                            ([80.0], "WARNING"), ([79.99], "FAIL")])
def test_overall_status(spark, scores, expected):
    checks = spark.createDataFrame([(s,) for s in scores], "score double")
    assert quality.overall_score(checks).first().status == expected


def test_no_checks_is_a_failure(spark):
    checks = spark.createDataFrame([], "score double")
    assert quality.overall_score(checks).first().status == "FAIL"


def test_report_is_saved_and_failure_raises(spark, scratch):
    good = wide(spark, [{"trip_id": i} for i in range(10)])
    dt = good.select(F.col("trip_id").alias("datetime_id"), "tpep_pickup_datetime")
    report = quality.quality_report(spark, good, dt, good, report_dir=scratch)
    assert report.status == "PASS"
    assert os.path.basename(report.path).startswith("quality-report-")
    written = [f for f in os.listdir(report.path) if f.endswith(".json")]
    body = json.loads(open(os.path.join(report.path, written[0])).readline())
    assert [c["check"] for c in body["checks"]] == ["fact_table_nulls", "datetime_dim_nulls",
                                                   "duplicate_detection", "revenue_validation",
                                                   "distance_validation"]
    bad = wide(spark, [{"trip_id": 1, "total_amount": None, "fare_amount": None}])
    bad_dt = bad.select(F.lit(None).cast("long").alias("datetime_id"), "tpep_pickup_datetime")
    with pytest.raises(quality.QualityCheckFailed):
        quality.quality_report(spark, bad, bad_dt, bad, report_dir=scratch)


def test_type_validity_counts_each_bad_text(spark):
    # Made-up raw time texts.
    df = spark.createDataFrame([("2015-01-01 00:00:00", "junk"), ("NaT", "24:00"), (None, None)],
                               "tpep_pickup_datetime string, tpep_dropoff_datetime string")
    score, status, details = _check(quality.type_validity(df))
    assert details == {"total_rows": "3", "invalid_pickup": "1", "invalid_dropoff": "2"}
    assert score == 0.0 and status == "FAIL"
