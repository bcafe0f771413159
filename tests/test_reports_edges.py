"""Reports on small hand-made inputs: thresholds, ties, gaps, NULLs, empty input."""

import datetime

from cabstar.plans import analytics, dashboards, metrics, reports
from tests.wide_rows import wide


def day(d):
    return datetime.datetime(2024, 1, d, 12, 0)


def test_quartiles_interpolate(spark):
    trips = wide(spark, [{"total_amount": v} for v in (1.0, 2.0, 4.0)])
    row = analytics.revenue_statistics(trips).first()
    assert (row.q1_revenue, row.median_revenue, row.q3_revenue) == (1.5, 2.0, 3.0)
    assert row.total_trips == 3 and row.total_revenue == 7.0 and row.mean_revenue == 2.33
    pct = {r.percentile: r.value for r in analytics.revenue_percentiles(trips).collect()}
    assert pct["P25"] == 1.5 and pct["P50 (Median)"] == 2.0
    assert list(pct) == ["P10", "P25", "P50 (Median)", "P75", "P90", "P95", "P99"]


def test_statistics_of_one_value_has_no_deviation(spark):
    row = analytics.revenue_statistics(wide(spark, [{"total_amount": 5.0}])).first()
    assert row.std_dev_revenue is None and row.median_revenue == 5.0


def test_approx_percentiles_stay_within_rank_error(spark):
    values = [float(v) for v in range(1, 1001)]
    trips = wide(spark, [{"total_amount": v} for v in values])
    got = {r.percentile: r.value for r in analytics.approx_revenue_percentiles(trips).collect()}
    n = len(values)
    for label, p in analytics.PERCENTILES:
        v = got[label]
        assert v in values
        assert sum(x <= v for x in values) >= (p - 0.01) * n
        assert sum(x < v for x in values) <= (p + 0.01) * n
    ordered = [got[label] for label, _ in analytics.PERCENTILES]
    assert ordered == sorted(ordered)


def test_moving_average_and_growth_count_rows_not_days(spark):
    trips = wide(spark, [{"tpep_pickup_datetime": day(1), "total_amount": 100.0},
                         {"tpep_pickup_datetime": day(5), "total_amount": 150.0}])
    rows = analytics.daily_moving_average(trips).collect()
    assert rows[1].moving_avg_7days == 125.0 and rows[1].moving_avg_30days == 125.0
    growth = metrics.revenue_growth(trips).collect()
    assert growth[0].date == datetime.date(2024, 1, 5)
    assert growth[0].day_over_day_growth_pct == 50.0 and growth[0].week_over_week_growth_pct is None


def test_growth_is_null_after_a_zero_week(spark):
    trips = wide(spark, [{"tpep_pickup_datetime": day(1), "total_amount": 0.0},
                         {"tpep_pickup_datetime": day(9), "total_amount": 10.0}])
    rows = analytics.weekly_growth(trips).collect()
    assert rows[1].prev_week_revenue == 0.0 and rows[1].wow_growth_pct is None
    perf = metrics.weekly_performance(trips).collect()
    assert perf[0].week_start == datetime.datetime(2024, 1, 8)
    assert perf[0].trips_wow_change_pct == 0.0 and perf[0].revenue_wow_change_pct is None


def test_segments(spark):
    trips = wide(spark, [{"total_amount": v} for v in (19.99, 20.0, 50.0, None, -5.0)])
    seg = {r.revenue_segment: r for r in analytics.revenue_segments(trips).collect()}
    assert seg["Low Value (< $20)"].trip_count == 3
    assert seg["Medium Value ($20-$50)"].trip_count == 1
    assert seg["High Value (>= $50)"].trip_count == 1
    assert seg["Low Value (< $20)"].segment_revenue == 14.99
    assert seg["Low Value (< $20)"].avg_revenue == 7.5  # (19.99 - 5) / 2 = 7.495
    assert sum(r.pct_of_trips for r in seg.values()) == 100.0


def test_three_tip_measures_stay_distinct(spark):
    trips = wide(spark, [{"fare_amount": 10.0, "tip_amount": 2.0},
                         {"fare_amount": 30.0, "tip_amount": 3.0},
                         {"fare_amount": 0.0, "tip_amount": 0.0}])
    assert analytics.payment_comparison(trips).first().avg_tip_percentage == 15.0
    assert metrics.daily_kpis(trips).first().tip_percentage == 12.5
    assert metrics.tip_efficiency(trips).first().tip_rate_pct == 66.67
    kpis = {r.kpi_name: r.kpi_value for r in metrics.kpi_dashboard(trips).collect()}
    assert kpis["Tip Rate"] == 66.67 and kpis["Average Tip Percentage"] == 15.0
    summary = {r.metric: r.value for r in analytics.kpi_summary(trips).collect()}
    assert summary["Average Tip Percentage"] == "15.00%"
    assert summary["Total Trips"] == "3"


def test_rank_keeps_ties(spark):
    names = ["a", "b", "c", "d", "e", "f", "g"]
    revenues = [60.0, 50.0, 40.0, 30.0, 20.0, 20.0, 10.0]
    trips = wide(spark, [{"rate_code_name": n, "total_amount": v} for n, v in zip(names, revenues)])
    rows = analytics.top_rate_codes(trips).collect()
    assert len(rows) == 6
    assert [r.revenue_rank for r in rows] == [1, 2, 3, 4, 5, 5]


def test_unknown_codes_merge_into_one_label(spark):
    trips = wide(spark, [{"payment_type": 5, "payment_type_name": "Unknown"},
                         {"payment_type": 9, "payment_type_name": "Unknown"},
                         {"payment_type": None, "payment_type_name": None}])
    rows = reports.revenue_by_payment_type(trips).collect()
    assert [(r.payment_type_name, r.total_trips) for r in rows] == [("Unknown", 2)]


def test_null_passenger_count_is_left_out(spark):
    trips = wide(spark, [{"passenger_count": None}, {"passenger_count": 0}, {"passenger_count": 2}])
    assert [r.passenger_count for r in reports.passenger_trip_stats(trips).collect()] == [0, 2]
    shares = [r.trip_share_pct for r in metrics.passenger_analysis(trips).collect()]
    assert shares == [50.0, 50.0]


def test_kpi_text_is_plain_decimal(spark):
    trips = wide(spark, [{"total_amount": 12345678.9, "tip_amount": -0.5}])
    summary = {r.metric: r.value for r in analytics.kpi_summary(trips).collect()}
    assert summary["Total Revenue"] == "12345678.90"
    assert summary["Total Tips"] == "-0.50"


def test_outliers_keep_the_highest_and_break_ties_by_id(spark):
    rows = [{"total_amount": 10.0} for _ in range(40)] + \
           [{"total_amount": 1000.0}, {"total_amount": 1000.0}, {"total_amount": -900.0}]
    trips = wide(spark, rows)
    out = analytics.revenue_outliers(trips, k=3.0, n=2).collect()
    assert [(r.trip_id, r.outlier_type) for r in out] == [(41, "High Outlier"), (42, "High Outlier")]
    every = analytics.revenue_outliers(trips).collect()
    assert {r.outlier_type for r in every} == {"High Outlier", "Low Outlier"}


def test_trip_volume_peak_prefers_the_earliest_hour(spark):
    trips = wide(spark, [{"tpep_pickup_datetime": datetime.datetime(2024, 1, 3, h, 0)}
                         for h in (5, 5, 9, 9, 12)])
    rows = {r.metric: r for r in metrics.trip_volume_metrics(trips).collect()}
    assert rows["Peak Hour"].value == 2.0 and rows["Peak Hour"].detail == 5
    assert rows["Average Trips per Hour"].value == 1.67


def test_reports_over_no_trips(spark):
    empty = wide(spark, []).limit(0)
    assert reports.trip_count(empty).first().total_trips == 0
    row = reports.revenue_summary(empty).first()
    assert row.trips == 0 and row.total_revenue is None and row.avg_revenue is None
    assert dashboards.distance_histogram(empty).count() == 0
    assert analytics.correlations(empty).first().distance_revenue_correlation is None
    assert dashboards.headline_kpis(empty).first().avg_fare is None


def test_correlation_of_a_constant_is_null(spark):
    trips = wide(spark, [{"trip_distance": float(i), "total_amount": 5.0, "tip_amount": float(i)}
                         for i in range(5)])
    row = analytics.correlations(trips).first()
    assert row.distance_revenue_correlation is None
    assert row.distance_tip_correlation == 1.0
