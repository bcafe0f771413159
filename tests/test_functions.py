"""Exact rounding, strict time parsing and labels."""

import datetime

from pyspark.sql import functions as F
from cabstar.functions.labels import payment_type_name, rate_code_name, weekday_name
from cabstar.functions.numeric import (money_mean, money_sum, percent,
                                       round_half_away_ratio, round_value)
from cabstar.functions.timeparse import is_invalid_time_text, parse_trip_time


def test_ratio_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (5, 1000), (-5, 1000), (2, 3), (1, 0), (None, 2)],
                               "n long, d long")
    got = [r[0] for r in df.select(round_half_away_ratio(F.col("n"), F.col("d"))).collect()]
    # 0.125 -> 0.13, -0.125 -> -0.13, 0.005 -> 0.01, -0.005 -> -0.01, 2/3 -> 0.67
    assert got == [0.13, -0.13, 0.01, -0.01, 0.67, None, None]


def test_money_mean_is_exact_on_cents(spark):
    # 1.00 and 1.01 average to 1.005, which a double would round down
    df = spark.createDataFrame([(1.00,), (1.01,), (None,)], "x double")
    row = df.agg(money_sum("x").alias("s"), F.count("x").alias("n")) \
        .select(money_mean(F.col("s"), F.col("n")).alias("m")).first()
    assert row.m == 1.01


def test_round_value_uses_the_printed_decimal(spark):
    df = spark.createDataFrame([(1.005,), (-1.005,), (2.675,)], "x double")
    assert [r[0] for r in df.select(round_value("x")).collect()] == [1.01, -1.01, 2.68]


def test_percent_of_counts(spark):
    df = spark.createDataFrame([(2, 3), (1, 6), (0, 0)], "a long, b long")
    assert [r[0] for r in df.select(percent(F.col("a"), F.col("b"))).collect()] == [66.67, 16.67, None]


def test_time_parsing_accepts_only_real_times_in_the_exact_form(spark):
    # Made-up time texts covering valid and invalid shapes.
    texts = ["2016-02-29 23:13:40", "2015-02-29 08:15:00", "2016-13-01 00:00:00",
             "0000-00-00 00:00:00", "24:00", "not recorded", "NaT", "2015/07/04 1:05 PM",
             "2015-01-01 24:00:00", "2015-01-01 10:00:60", " 2015-01-01 01:00:00", "2015-01-01 01:00:00 ",
             "2015-1-01 01:00:00", "2015-01-01T01:00:00", "2015-01-01 01:00:00\n", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(parse_trip_time("t").alias("p"), is_invalid_time_text("t").alias("bad")).collect()
    assert rows[0].p == datetime.datetime(2016, 2, 29, 23, 13, 40)
    assert all(r.p is None for r in rows[1:])
    assert [r.bad for r in rows] == [False] + [True] * 14 + [False]


def test_labels(spark):
    df = spark.createDataFrame([(c,) for c in [1, 2, 3, 4, 5, 6, 0, 9, 99, None]], "c int")
    pay = [r[0] for r in df.select(payment_type_name("c")).collect()]
    rate = [r[0] for r in df.select(rate_code_name("c")).collect()]
    assert pay == ["Credit card", "Cash", "No charge", "Dispute", "Unknown", "Voided trip",
                   "Unknown", "Unknown", "Unknown", "Unknown"]
    assert rate == ["Standard rate", "JFK", "Newark", "Nassau or Westchester", "Negotiated fare",
                    "Group ride", "Unknown", "Unknown", "Unknown", "Unknown"]
    days = spark.range(1, 8).select(weekday_name(F.col("id").cast("int"))).collect()
    assert [r[0] for r in days] == ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday",
                                    "Friday", "Saturday"]
