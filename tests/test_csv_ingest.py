"""CSV line ingest: typed rows, skipped lines and quarantine reasons."""

import pytest

from cabstar import jobs
from cabstar.pipeline import StageFailed, csv_to_star
from cabstar.schema import CSV_HEADER
from cabstar.sources.csv_lines import ingest_csv_lines

GOOD = "2,2015-01-01 16:22:06,2015-01-01 17:31:12,1,7.34,-73.96,40.78,1,N,-73.96,40.72,2,41.5,1,0.5,0,0,0.3,43.3"


def test_ingest_rules(spark):
    # Made-up CSV lines with the usual kinds of dirt.
    lines = [
        ("a.csv", 1, "\ufeff" + CSV_HEADER),
        ("a.csv", 2, GOOD),
        ("a.csv", 3, GOOD + "\r"),
        ("a.csv", 4, ""),
        ("a.csv", 5, CSV_HEADER),
        ("a.csv", 6, GOOD.replace(",N,", ',"N",')),
        ("a.csv", 7, GOOD.replace(",7.34,", ",N/A,")),
        ("a.csv", 8, GOOD.replace(",41.5,", ",$12.50,")),
        ("a.csv", 9, GOOD + ",extra"),
        ("a.csv", 10, "1,2,3"),
        ("a.csv", 11, GOOD.replace("2,2015", "1e400,2015", 1)),
        ("a.csv", 12, GOOD.replace(",41.5,", ",,")),
        ("b.csv", 1, "   "),
        ("b.csv", 2, GOOD.replace(",1,N,", ",99999999999,N,")),
        ("b.csv", 3, GOOD.replace(",41.5,", ",-.5,")),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    result = ingest_csv_lines(df)
    rows = {(r.file_name, r.line_no): r for r in result.rows.collect()}
    bad = {(r.file_name, r.line_no): r.reason for r in result.quarantine.collect()}
    assert sorted(rows) == [("a.csv", 2), ("a.csv", 3), ("a.csv", 6), ("a.csv", 12), ("b.csv", 3)]
    assert rows[("a.csv", 3)].total_amount == 43.3
    assert rows[("a.csv", 6)].store_and_fwd_flag == "N"
    assert rows[("a.csv", 12)].fare_amount is None
    assert rows[("b.csv", 3)].fare_amount == -0.5
    assert rows[("a.csv", 2)].tpep_pickup_datetime == "2015-01-01 16:22:06"
    assert sorted(bad) == [("a.csv", 7), ("a.csv", 8), ("a.csv", 9), ("a.csv", 10), ("a.csv", 11),
                           ("b.csv", 2)]
    assert bad[("a.csv", 9)] == "expected 19 fields, found 20"
    assert bad[("a.csv", 7)].startswith("not a valid double in trip_distance")
    assert bad[("b.csv", 2)].startswith("not a valid int in ratecodeid")
    # every non-blank, non-header line is accounted for once
    assert len(rows) + len(bad) == 11


def test_csv_files_read_as_numbered_lines(spark, scratch):
    import os
    from cabstar.sources.csv_lines import read_csv_lines
    os.makedirs(f"{scratch}/files")
    # Made-up CSV files: one ends with a newline, one with CRLF and no final newline.
    with open(f"{scratch}/files/a.csv", "w", newline="") as out:
        out.write(CSV_HEADER + "\n" + GOOD + "\n\n" + GOOD + "\n")
    with open(f"{scratch}/files/b.csv", "w", newline="") as out:
        out.write(CSV_HEADER + "\r\n" + GOOD + "\r\n1,2")
    lines = read_csv_lines(spark, f"{scratch}/files")
    got = sorted((r.file_name, r.line_no) for r in lines.collect())
    assert got == [("a.csv", 1), ("a.csv", 2), ("a.csv", 3), ("a.csv", 4),
                   ("b.csv", 1), ("b.csv", 2), ("b.csv", 3)]
    result = ingest_csv_lines(lines)
    assert sorted((r.file_name, r.line_no) for r in result.rows.collect()) == \
        [("a.csv", 2), ("a.csv", 4), ("b.csv", 2)]
    assert [(r.file_name, r.line_no) for r in result.quarantine.collect()] == [("b.csv", 3)]


def test_run_from_csv_lines_accounts_for_every_line(spark, scratch):
    other = GOOD.replace(",43.3", ",44.3")
    # Made-up lines: one repeated in another file, two malformed.
    lines = [("a.csv", 1, CSV_HEADER), ("a.csv", 2, GOOD), ("a.csv", 3, other), ("a.csv", 4, "1,2"), ("a.csv", 5, ""),
             ("b.csv", 1, CSV_HEADER), ("b.csv", 2, GOOD), ("b.csv", 3, GOOD + "\r"), ("b.csv", 4, GOOD + ",x")]
    frame = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    expected = {"data_lines": 6, "quarantined": 2, "typed": 4, "repeated": 2, "staged": 2, "fact_table": 2, "datetime_dim": 1,
                "passenger_count_dim": 1, "trip_distance_dim": 1, "rate_code_dim": 1, "pickup_location_dim": 1,
                "dropoff_location_dim": 1, "payment_type_dim": 1}
    first = csv_to_star(spark, frame, f"{scratch}/run", "t_csv_run")
    again = csv_to_star(spark, frame.orderBy("line"), f"{scratch}/run", "t_csv_run")
    assert dict(first.collect()) == dict(again.collect()) == expected
    assert spark.table("t_csv_run.fact_table").count() == 2
    reasons = spark.read.parquet(f"{scratch}/run/quarantine").select("file_name", "line_no", "reason").collect()
    assert {(r.file_name, r.line_no) for r in reasons} == {("a.csv", 4), ("b.csv", 4)} and all(r.reason for r in reasons)
    assert dict(csv_to_star(spark, frame.limit(0), f"{scratch}/none", "t_csv_none").collect()) == dict.fromkeys(expected, 0)


def test_a_failed_stage_stops_the_run(spark, scratch):
    broken = spark.range(3).selectExpr("'a.csv' AS file_name", "id AS line_no", "raise_error('unreadable') AS line")
    with pytest.raises(StageFailed, match="ingest"):
        csv_to_star(spark, broken, f"{scratch}/run", "t_csv_broken")
    assert not spark.catalog.databaseExists("t_csv_broken")


def test_results_stay_readable_after_later_jobs(spark, scratch):
    frame = spark.createDataFrame([("a.csv", 1, GOOD), ("a.csv", 2, "1,2")], "file_name string, line_no long, line string")
    frame.write.parquet(f"{scratch}/trip_csv_lines.parquet")
    typed = jobs.trip_csv_ingest(spark, scratch)
    assert jobs.trip_csv_quarantine(spark, scratch).count() == 1
    frame.limit(0).write.mode("append").parquet(f"{scratch}/trip_csv_lines.parquet")
    jobs.trip_csv_ingest(spark, scratch)
    assert typed.first().total_amount == 43.3
