"""Lasting KPI views: the same rows as the reports, from any session, also after a rebuild."""

from cabstar import jobs
from cabstar.plans.metrics import daily_kpis, hourly_kpis
from tests.helpers import as_multiset, raw_frame, raw_trip


def test_views_follow_a_rebuilt_star(spark, scratch):
    raw_path = f"{scratch}/taxi_trips.parquet"
    first = [raw_trip(), raw_trip(total_amount=-20.055, tip_amount=None), raw_trip(tpep_pickup_datetime="NaT"),
             raw_trip(fare_amount=0.0, tpep_pickup_datetime="2024-01-02 09:00:00", trip_distance=None)]
    raw_frame(spark, first).write.parquet(raw_path)
    published = {r.view_name: (r.row_count, r.column_count) for r in jobs.kpi_view_publish(spark, scratch).collect()}
    assert published == {"tbl_analytics": (4, 22), "vw_daily_kpis": (2, 10), "vw_hourly_kpis": (2, 6)}
    assert jobs.kpi_view_publish(spark, scratch).count() == 3
    star = jobs.trip_star(spark, scratch)
    database = f"{star.database}_views"
    assert {r.tableName for r in spark.sql(f"SHOW TABLES IN {database}").collect()} == set(published)
    assert jobs.list_star_tables(spark, scratch).count() == 8

    def check(wide):
        reader = spark.newSession()
        for name, expected in (("tbl_analytics", wide), ("vw_daily_kpis", daily_kpis(wide)), ("vw_hourly_kpis", hourly_kpis(wide))):
            view = reader.table(f"{database}.{name}")
            assert view.dtypes == expected.dtypes
            assert as_multiset(view.collect()) == as_multiset(expected.collect())

    check(star.wide())
    more = [*first, raw_trip(tpep_pickup_datetime="2024-01-05 23:00:00", total_amount=99.0)]
    raw_frame(spark, more).write.mode("overwrite").parquet(raw_path)
    rebuilt = jobs.trip_star(spark, scratch)
    assert rebuilt.layout.root != star.layout.root and rebuilt.wide().count() == 5
    check(rebuilt.wide())
