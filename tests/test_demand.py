"""The hourly forecast and the alerts keep to what was known at the time."""

import datetime as dt

from pyspark.sql import functions as F

from cabstar import jobs
from cabstar.operators.extract import stage_trips
from cabstar.plans.alerts import alerts, kpi_anomalies
from cabstar.plans.demand import hourly_demand
from tests.helpers import raw_frame, raw_trip

FIRST_DAY = dt.date(2016, 12, 4)


def test_forecast_beats_the_same_hour_four_weeks_earlier(spark, data_root):
    for size in ("sf0.001", "sf0.01", "sf0.1"):
        rows = jobs.hourly_demand_forecast(spark, f"{data_root}/{size}").collect()
        assert len({row.hour_start for row in rows}) == len(rows) == 672
        assert rows[0].hour_start == dt.datetime(2016, 12, 4) and min(row.predicted_trips for row in rows) >= 0

        def squared_error(name):
            return sum((row[name] - row.actual_trips) ** 2 for row in rows)
        assert squared_error("predicted_trips") <= squared_error("baseline_trips"), size


def test_later_trips_change_no_prediction(spark, data_root):
    staged = jobs.trip_extract(spark, f"{data_root}/sf0.001")
    before = staged.where(F.col("tpep_pickup_datetime") < "2016-12-04")
    whole, known = (hourly_demand(trips, FIRST_DAY).select("hour_start", "predicted_trips").collect() for trips in (staged, before))
    assert whole == known
    nothing = hourly_demand(staged.limit(0), FIRST_DAY).agg(F.count("*"), F.sum("predicted_trips"), F.sum("actual_trips")).first()
    assert tuple(nothing) == (672, 0, 0)
    made_up = stage_trips(raw_frame(spark, [raw_trip(tpep_pickup_datetime="1970-01-01 00:00:00"), raw_trip(tpep_pickup_datetime="2016-11-06 05:59:59"),
                                            raw_trip(tpep_pickup_datetime="2016-12-04 05:00:00")]))
    hour = hourly_demand(made_up, FIRST_DAY).where("baseline_trips > 0 OR actual_trips > 0").collect()
    assert [tuple(row) for row in hour] == [(dt.datetime(2016, 12, 4, 5), 1, 1, 1 / 8)]


def test_only_earlier_days_judge_a_day(spark):
    def day(i):
        return dt.date(2016, 1, 1) + dt.timedelta(days=i)
    # Made-up KPIs: steady but for one very busy day, and days without a tip percentage.
    rows = [(day(i), 100 + i % 2 if i != 40 else 900, 10.0, 5.0, None if i < 45 else 3.0) for i in range(80)]
    daily = spark.createDataFrame(rows, "metric_date date, total_trips long, total_revenue double, avg_trip_value double, tip_percentage double")
    found = kpi_anomalies(daily)
    assert found.count() == 320
    assert [(r.metric_date, r.kpi, r.outlier_type) for r in alerts(found).collect()] == [(day(40), "total_trips", "High Outlier")]
    kinds = {(r.metric_date, r.kpi): r.outlier_type for r in found.collect()}
    assert kinds[day(29), "total_trips"] is None and kinds[day(30), "total_trips"] == "Normal"
    assert kinds[day(44), "tip_percentage"] is None and kinds[day(46), "tip_percentage"] is None and kinds[day(47), "tip_percentage"] == "Normal"
    assert kpi_anomalies(daily.where(F.col("metric_date") <= day(50))).collect() == found.where(F.col("metric_date") <= day(50)).collect()
