"""Physical plans: pruned scans, pushed filters, no Python, bounded windows."""

import datetime
import os

from cabstar import jobs
from cabstar.plans import analytics, dashboards, metrics, reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_read_only_their_columns_and_run_no_python(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    wide = jobs.wide_trips(spark, folder)
    plan = _plan(reports.revenue_by_payment_type(wide))
    assert "ReadSchema: struct<total_amount:double,payment_type_name:string>" in \
        reports.revenue_by_payment_type(wide)._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    for build in (reports.revenue_by_month, analytics.daily_moving_average, metrics.daily_kpis,
                  analytics.revenue_statistics, dashboards.distance_histogram,
                  analytics.revenue_outliers, metrics.kpi_dashboard):
        plan = _plan(build(wide))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_dashboard_filter_reaches_the_scan(spark, data_root):
    wide = jobs.wide_trips(spark, os.path.join(data_root, "sf0.001"))
    df = dashboards.filter_trips(wide, passenger_min=2, date_from=datetime.date(2015, 6, 1))
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters: [" in text and "GreaterThanOrEqual(passenger_count,2)" in text


def test_outliers_use_a_top_n_not_a_full_sort(spark, data_root):
    wide = jobs.wide_trips(spark, os.path.join(data_root, "sf0.001"))
    assert "TakeOrderedAndProject" in _plan(analytics.revenue_outliers(wide))


def test_windows_run_over_grouped_rows(spark, data_root):
    wide = jobs.wide_trips(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(analytics.daily_moving_average(wide))
    # the single-partition window sits above the daily aggregation
    assert plan.index("Window") < plan.index("HashAggregate")


def test_trips_with_incomplete_keys_are_spread_in_shuffle_joins(spark, data_root):
    from cabstar.operators import star as S
    star = jobs.trip_star(spark, os.path.join(data_root, "sf0.001"))
    dims = {d.name: star.table(d.name) for d in S.DIMENSIONS}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = _plan(S.key_trips(star.staged(), dims))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("SortMergeJoin") == 7
    assert "ELSE trip_id" in plan
