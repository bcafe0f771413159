"""Business metrics: KPI views and revenue, volume, distance and tip reports.

Every function takes the wide trip rows. Reports that need a distance take it
from the wide rows, which carry the trip-distance dimension's value (a left
join), so trips without a distance still count where the report says so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstar.functions import reference_sql as R
from cabstar.functions.calendar import day_of, week_start
from cabstar.functions.numeric import (money_mean, money_percent, money_sum, money_value,
                                       percent, round_half_away_ratio, round_value)
from cabstar.plans.analytics import MEAN_TIP_PERCENTAGE_SQL_EXPR, mean_tip_percentage, whole_frame
from cabstar.plans.reports import ONE, timed_trips

DAILY_KPIS_VIEW = "vw_daily_kpis"
HOURLY_KPIS_VIEW = "vw_hourly_kpis"


def daily_kpi_sums(trips: DataFrame) -> DataFrame:
    """Per pickup date, the additive parts of the daily KPIs.

    Kept separate from the rounding so incremental jobs can merge partial sums.
    """
    return timed_trips(trips).groupBy(day_of("tpep_pickup_datetime").alias("metric_date")).agg(
        F.count(ONE).alias("total_trips"),
        F.count_distinct("vendorid").alias("active_vendors"),
        money_sum("total_amount").alias("rev"), F.count("total_amount").alias("n_rev"),
        money_sum("tip_amount").alias("tips"), F.count("tip_amount").alias("n_tip"),
        money_sum("trip_distance").alias("dist"), F.count("trip_distance").alias("n_dist"),
        money_sum("fare_amount").alias("fares"))


def daily_kpis_from_sums(sums: DataFrame) -> DataFrame:
    return sums.select(
        "metric_date", "total_trips", "active_vendors",
        money_value(F.col("rev")).alias("total_revenue"),
        money_mean(F.col("rev"), F.col("n_rev")).alias("avg_trip_value"),
        money_value(F.col("tips")).alias("total_tips"),
        money_mean(F.col("tips"), F.col("n_tip")).alias("avg_tip"),
        money_value(F.col("dist")).alias("total_distance"),
        money_mean(F.col("dist"), F.col("n_dist")).alias("avg_distance"),
        money_percent(F.col("tips"), F.col("fares")).alias("tip_percentage"))


def daily_kpis(trips: DataFrame) -> DataFrame:
    """Daily KPIs per pickup date: trips, vendors, revenue, tips, distance, tip %.

    The tip percentage is a ratio of sums (all tips over all fares of the day).
    """
    return daily_kpis_from_sums(daily_kpi_sums(trips)).orderBy("metric_date")


def publish_daily_kpis(trips: DataFrame, name: str = DAILY_KPIS_VIEW) -> DataFrame:
    """Publish the daily KPIs as a view named ``vw_daily_kpis``."""
    view = daily_kpis(trips)
    view.createOrReplaceTempView(name)
    return view.sparkSession.table(name)


DAILY_KPIS_BODY_SQL = f""",
g AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS metric_date, count(*) AS total_trips,
         count(DISTINCT vendorid) AS active_vendors,
         {R.money_sum('total_amount')} AS rev, count(total_amount) AS n_rev,
         {R.money_sum('tip_amount')} AS tips, count(tip_amount) AS n_tip,
         {R.money_sum('trip_distance')} AS dist, count(trip_distance) AS n_dist,
         {R.money_sum('fare_amount')} AS fares
  FROM wide WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1)
SELECT metric_date, CAST(total_trips AS BIGINT) AS total_trips,
       CAST(active_vendors AS BIGINT) AS active_vendors,
       CAST(rev AS DOUBLE) AS total_revenue, {R.ratio('rev * 100', 'n_rev * 100')} AS avg_trip_value,
       CAST(tips AS DOUBLE) AS total_tips, {R.ratio('tips * 100', 'n_tip * 100')} AS avg_tip,
       CAST(dist AS DOUBLE) AS total_distance, {R.ratio('dist * 100', 'n_dist * 100')} AS avg_distance,
       {R.money_percent('tips', 'fares')} AS tip_percentage
FROM g ORDER BY metric_date
"""
DAILY_KPIS_SQL = R.WIDE_TRIPS_CTE + DAILY_KPIS_BODY_SQL


def hourly_kpis(trips: DataFrame) -> DataFrame:
    """Hourly KPIs per pickup hour of day: trips, revenue, mean value, tips, mean distance."""
    g = timed_trips(trips).groupBy(F.hour("tpep_pickup_datetime").alias("pick_hour")).agg(
        F.count(ONE).alias("trips"),
        money_sum("total_amount").alias("rev"), F.count("total_amount").alias("n_rev"),
        money_sum("tip_amount").alias("tips"),
        money_sum("trip_distance").alias("dist"), F.count("trip_distance").alias("n_dist"))
    return g.select(
        "pick_hour", "trips", money_value(F.col("rev")).alias("revenue"),
        money_mean(F.col("rev"), F.col("n_rev")).alias("avg_fare"),
        money_value(F.col("tips")).alias("tips"),
        money_mean(F.col("dist"), F.col("n_dist")).alias("avg_distance"),
    ).orderBy("pick_hour")


def publish_hourly_kpis(trips: DataFrame, name: str = HOURLY_KPIS_VIEW) -> DataFrame:
    """Publish the hourly KPIs as a view named ``vw_hourly_kpis``."""
    view = hourly_kpis(trips)
    view.createOrReplaceTempView(name)
    return view.sparkSession.table(name)


HOURLY_KPIS_SQL = R.WIDE_TRIPS_CTE + f""",
g AS (
  SELECT CAST(hour(tpep_pickup_datetime) AS INT) AS pick_hour, count(*) AS trips,
         {R.money_sum('total_amount')} AS rev, count(total_amount) AS n_rev,
         {R.money_sum('tip_amount')} AS tips,
         {R.money_sum('trip_distance')} AS dist, count(trip_distance) AS n_dist
  FROM wide WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1)
SELECT pick_hour, CAST(trips AS BIGINT) AS trips, CAST(rev AS DOUBLE) AS revenue,
       {R.ratio('rev * 100', 'n_rev * 100')} AS avg_fare, CAST(tips AS DOUBLE) AS tips,
       {R.ratio('dist * 100', 'n_dist * 100')} AS avg_distance
FROM g ORDER BY pick_hour
"""

HIGHER_IS_BETTER = "Higher is better"


def kpi_dashboard(trips: DataFrame) -> DataFrame:
    """Seven headline KPIs with value, unit and direction, from one scan."""
    g = trips.agg(
        money_sum("total_amount").alias("rev"), F.count("total_amount").alias("n_rev"),
        F.count(ONE).alias("trips"),
        money_sum("trip_distance").alias("dist"), F.count("trip_distance").alias("n_dist"),
        money_sum("tip_amount").alias("tips"),
        mean_tip_percentage().alias("tip_pct"),
        F.count_if(F.col("tip_amount") > 0).alias("tipped"))
    rows = [
        ("Total Revenue", money_value(F.col("rev")), "USD"),
        ("Total Trips", F.col("trips").cast("double"), "Trips"),
        ("Average Trip Value", money_mean(F.col("rev"), F.col("n_rev")), "USD"),
        ("Average Trip Distance", money_mean(F.col("dist"), F.col("n_dist")), "Miles"),
        ("Total Tips", money_value(F.col("tips")), "USD"),
        ("Average Tip Percentage", F.col("tip_pct"), "%"),
        ("Tip Rate", percent(F.col("tipped"), F.col("trips")), "%"),
    ]
    return g.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("kpi_name"), value.cast("double").alias("kpi_value"),
                 F.lit(unit).alias("unit"), F.lit(HIGHER_IS_BETTER).alias("direction"))
        for name, value, unit in rows])))


KPI_DASHBOARD_SQL = R.WIDE_TRIPS_CTE + f""",
g AS (
  SELECT {R.money_sum('total_amount')} AS rev, count(total_amount) AS n_rev, count(*) AS trips,
         {R.money_sum('trip_distance')} AS dist, count(trip_distance) AS n_dist,
         {R.money_sum('tip_amount')} AS tips, {MEAN_TIP_PERCENTAGE_SQL_EXPR} AS tip_pct,
         count(*) FILTER (WHERE tip_amount > 0) AS tipped
  FROM wide)
SELECT 'Total Revenue' AS kpi_name, CAST(rev AS DOUBLE) AS kpi_value, 'USD' AS unit,
       '{HIGHER_IS_BETTER}' AS direction FROM g
UNION ALL SELECT 'Total Trips', CAST(trips AS DOUBLE), 'Trips', '{HIGHER_IS_BETTER}' FROM g
UNION ALL SELECT 'Average Trip Value', {R.ratio('rev * 100', 'n_rev * 100')}, 'USD',
                 '{HIGHER_IS_BETTER}' FROM g
UNION ALL SELECT 'Average Trip Distance', {R.ratio('dist * 100', 'n_dist * 100')}, 'Miles',
                 '{HIGHER_IS_BETTER}' FROM g
UNION ALL SELECT 'Total Tips', CAST(tips AS DOUBLE), 'USD', '{HIGHER_IS_BETTER}' FROM g
UNION ALL SELECT 'Average Tip Percentage', tip_pct, '%', '{HIGHER_IS_BETTER}' FROM g
UNION ALL SELECT 'Tip Rate', {R.percent('tipped', 'trips')}, '%', '{HIGHER_IS_BETTER}' FROM g
"""


def revenue_growth(trips: DataFrame, n: int = 30) -> DataFrame:
    """The latest ``n`` days of revenue with day-over-day and week-over-week growth.

    Lags count date rows, not calendar days, and are taken over every date
    before the latest ``n`` are kept.
    """
    daily = timed_trips(trips).groupBy(day_of("tpep_pickup_datetime").alias("date")).agg(
        money_sum("total_amount").alias("rev"))
    order = Window.orderBy("date")
    prev1 = F.lag("rev", 1).over(order)
    prev7 = F.lag("rev", 7).over(order)
    out = daily.select(
        "date", money_value(F.col("rev")).alias("revenue"),
        money_value(prev1).alias("prev_day_revenue"),
        money_percent(F.col("rev") - prev1, prev1).alias("day_over_day_growth_pct"),
        money_percent(F.col("rev") - prev7, prev7).alias("week_over_week_growth_pct"))
    return out.orderBy(F.col("date").desc()).limit(n)


REVENUE_GROWTH_SQL = R.WIDE_TRIPS_CTE + f""",
daily AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS date, {R.money_sum('total_amount')} AS rev
  FROM wide WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1),
lagged AS (
  SELECT *, lag(rev, 1) OVER (ORDER BY date) AS p1, lag(rev, 7) OVER (ORDER BY date) AS p7
  FROM daily)
SELECT date, CAST(rev AS DOUBLE) AS revenue, CAST(p1 AS DOUBLE) AS prev_day_revenue,
       {R.money_percent('(rev - p1)', 'p1')} AS day_over_day_growth_pct,
       {R.money_percent('(rev - p7)', 'p7')} AS week_over_week_growth_pct
FROM lagged ORDER BY date DESC LIMIT 30
"""


def payment_revenue_share(trips: DataFrame) -> DataFrame:
    """Trips, revenue, mean value and share of revenue per payment label."""
    t = trips.where(F.col("payment_type_name").isNotNull())
    g = t.groupBy("payment_type_name").agg(
        F.count(ONE).alias("trips"), money_sum("total_amount").alias("rev"),
        F.count("total_amount").alias("n"))
    return g.select(
        "payment_type_name", "trips", money_value(F.col("rev")).alias("total_revenue"),
        money_mean(F.col("rev"), F.col("n")).alias("avg_revenue"),
        money_percent(F.col("rev"), F.sum("rev").over(whole_frame())).alias("revenue_share_pct"),
    ).orderBy(F.col("total_revenue").desc_nulls_last(), "payment_type_name")


PAYMENT_REVENUE_SHARE_SQL = R.WIDE_TRIPS_CTE + f""",
g AS (
  SELECT payment_type_name, count(*) AS trips, {R.money_sum('total_amount')} AS rev,
         count(total_amount) AS n
  FROM wide WHERE payment_type_name IS NOT NULL GROUP BY 1)
SELECT payment_type_name, CAST(trips AS BIGINT) AS trips, CAST(rev AS DOUBLE) AS total_revenue,
       {R.ratio('rev * 100', 'n * 100')} AS avg_revenue,
       {R.money_percent('rev', 'sum(rev) OVER ()')} AS revenue_share_pct
FROM g ORDER BY total_revenue DESC NULLS LAST, payment_type_name
"""


def trip_volume_metrics(trips: DataFrame) -> DataFrame:
    """The busiest pickup hour with its trips, and the mean trips per hour present."""
    hourly = timed_trips(trips).groupBy(F.hour("tpep_pickup_datetime").alias("h")) \
        .agg(F.count(ONE).alias("c"))
    # max over (count, -hour) picks the largest count and, on ties, the earliest hour
    g = hourly.agg(F.max(F.struct(F.col("c"), (-F.col("h")).alias("neg_h"))).alias("peak"),
                   F.sum("c").alias("total"), F.count(ONE).alias("hours"))
    return g.select(F.inline(F.array(
        F.struct(F.lit("Peak Hour").alias("metric"),
                 F.col("peak.c").cast("double").alias("value"),
                 (-F.col("peak.neg_h")).cast("int").alias("detail")),
        F.struct(F.lit("Average Trips per Hour").alias("metric"),
                 round_half_away_ratio(F.col("total"), F.col("hours")).alias("value"),
                 F.lit(None).cast("int").alias("detail")))))


TRIP_VOLUME_METRICS_SQL = R.WIDE_TRIPS_CTE + f""",
h AS (
  SELECT CAST(hour(tpep_pickup_datetime) AS INT) AS h, count(*) AS c
  FROM wide WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1)
SELECT 'Peak Hour' AS metric, CAST(c AS DOUBLE) AS value, h AS detail
  FROM (SELECT * FROM h ORDER BY c DESC, h LIMIT 1)
UNION ALL
SELECT 'Average Trips per Hour', {R.ratio('sum(c)', 'count(*)')}, CAST(NULL AS INT) FROM h
"""


def distance_metrics(trips: DataFrame) -> DataFrame:
    """Mean, total and longest trip distance in miles."""
    t = trips.where(F.col("trip_distance").isNotNull())
    g = t.agg(money_sum("trip_distance").alias("dist"), F.count("trip_distance").alias("n"),
              F.max("trip_distance").alias("longest"))
    rows = [
        ("Average Trip Distance", money_mean(F.col("dist"), F.col("n"))),
        ("Total Distance Traveled", money_value(F.col("dist"))),
        ("Longest Trip", F.col("longest")),
    ]
    return g.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("metric"), value.cast("double").alias("value"),
                 F.lit("Miles").alias("unit")) for name, value in rows])))


DISTANCE_METRICS_SQL = R.WIDE_TRIPS_CTE + f""",
g AS (
  SELECT {R.money_sum('trip_distance')} AS dist, count(trip_distance) AS n,
         max(trip_distance) AS longest
  FROM wide WHERE trip_distance IS NOT NULL)
SELECT 'Average Trip Distance' AS metric, {R.ratio('dist * 100', 'n * 100')} AS value,
       'Miles' AS unit FROM g
UNION ALL SELECT 'Total Distance Traveled', CAST(dist AS DOUBLE), 'Miles' FROM g
UNION ALL SELECT 'Longest Trip', longest, 'Miles' FROM g
"""


def passenger_analysis(trips: DataFrame) -> DataFrame:
    """Trips, revenue, mean value and share of trips per passenger count."""
    t = trips.where(F.col("passenger_count").isNotNull())
    g = t.groupBy("passenger_count").agg(
        F.count(ONE).alias("trips"), money_sum("total_amount").alias("rev"),
        F.count("total_amount").alias("n"))
    return g.select(
        "passenger_count", "trips", money_value(F.col("rev")).alias("revenue"),
        money_mean(F.col("rev"), F.col("n")).alias("avg_fare"),
        percent(F.col("trips"), F.sum("trips").over(whole_frame())).alias("trip_share_pct"),
    ).orderBy("passenger_count")


PASSENGER_ANALYSIS_SQL = R.WIDE_TRIPS_CTE + f""",
g AS (
  SELECT passenger_count, count(*) AS trips, {R.money_sum('total_amount')} AS rev,
         count(total_amount) AS n
  FROM wide WHERE passenger_count IS NOT NULL GROUP BY 1)
SELECT passenger_count, CAST(trips AS BIGINT) AS trips, CAST(rev AS DOUBLE) AS revenue,
       {R.ratio('rev * 100', 'n * 100')} AS avg_fare,
       {R.percent('trips', 'sum(trips) OVER ()')} AS trip_share_pct
FROM g ORDER BY passenger_count
"""


def monthly_performance(trips: DataFrame) -> DataFrame:
    """Trips, revenue, mean value, tips and mean distance per pickup year and month."""
    g = timed_trips(trips).groupBy(
        F.year("tpep_pickup_datetime").alias("pick_year"),
        F.month("tpep_pickup_datetime").alias("pick_month")).agg(
        F.count(ONE).alias("trips"),
        money_sum("total_amount").alias("rev"), F.count("total_amount").alias("n_rev"),
        money_sum("tip_amount").alias("tips"),
        money_sum("trip_distance").alias("dist"), F.count("trip_distance").alias("n_dist"))
    return g.select(
        "pick_year", "pick_month", "trips", money_value(F.col("rev")).alias("revenue"),
        money_mean(F.col("rev"), F.col("n_rev")).alias("avg_trip_value"),
        money_value(F.col("tips")).alias("total_tips"),
        money_mean(F.col("dist"), F.col("n_dist")).alias("avg_distance"),
    ).orderBy("pick_year", "pick_month")


MONTHLY_PERFORMANCE_SQL = R.WIDE_TRIPS_CTE + f""",
g AS (
  SELECT CAST(year(tpep_pickup_datetime) AS INT) AS pick_year,
         CAST(month(tpep_pickup_datetime) AS INT) AS pick_month, count(*) AS trips,
         {R.money_sum('total_amount')} AS rev, count(total_amount) AS n_rev,
         {R.money_sum('tip_amount')} AS tips,
         {R.money_sum('trip_distance')} AS dist, count(trip_distance) AS n_dist
  FROM wide WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2)
SELECT pick_year, pick_month, CAST(trips AS BIGINT) AS trips, CAST(rev AS DOUBLE) AS revenue,
       {R.ratio('rev * 100', 'n_rev * 100')} AS avg_trip_value, CAST(tips AS DOUBLE) AS total_tips,
       {R.ratio('dist * 100', 'n_dist * 100')} AS avg_distance
FROM g ORDER BY pick_year, pick_month
"""


def weekly_performance(trips: DataFrame) -> DataFrame:
    """Weekly trips and revenue against the preceding week row, latest week first."""
    weekly = timed_trips(trips).groupBy(week_start("tpep_pickup_datetime").alias("week_start")) \
        .agg(F.count(ONE).alias("trips"), money_sum("total_amount").alias("rev"))
    order = Window.orderBy("week_start")
    prev_trips = F.lag("trips").over(order)
    prev_rev = F.lag("rev").over(order)
    out = weekly.select(
        "week_start", "trips", money_value(F.col("rev")).alias("revenue"),
        prev_trips.alias("prev_week_trips"), money_value(prev_rev).alias("prev_week_revenue"),
        percent(F.col("trips") - prev_trips, prev_trips).alias("trips_wow_change_pct"),
        money_percent(F.col("rev") - prev_rev, prev_rev).alias("revenue_wow_change_pct"))
    return out.orderBy(F.col("week_start").desc())


WEEKLY_PERFORMANCE_SQL = R.WIDE_TRIPS_CTE + f""",
weekly AS (
  SELECT date_trunc('week', tpep_pickup_datetime) AS week_start, count(*) AS trips,
         {R.money_sum('total_amount')} AS rev
  FROM wide WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1),
lagged AS (
  SELECT *, lag(trips) OVER (ORDER BY week_start) AS pt, lag(rev) OVER (ORDER BY week_start) AS pr
  FROM weekly)
SELECT CAST(week_start AS TIMESTAMP) AS week_start, CAST(trips AS BIGINT) AS trips,
       CAST(rev AS DOUBLE) AS revenue, CAST(pt AS BIGINT) AS prev_week_trips,
       CAST(pr AS DOUBLE) AS prev_week_revenue,
       {R.percent('(trips - pt)', 'pt')} AS trips_wow_change_pct,
       {R.money_percent('(rev - pr)', 'pr')} AS revenue_wow_change_pct
FROM lagged ORDER BY week_start DESC
"""


def revenue_per_mile(trips: DataFrame) -> DataFrame:
    """Revenue per mile as a ratio of sums, and as a mean of per-trip ratios."""
    t = trips.where(F.col("trip_distance").isNotNull())
    g = t.agg(money_sum("total_amount").alias("rev"), money_sum("trip_distance").alias("dist"),
              F.avg(F.try_divide(F.col("total_amount"), F.col("trip_distance"))).alias("mean_ratio"))
    return g.select(
        round_half_away_ratio((F.col("rev") * 100).cast("decimal(38,0)"),
                              (F.col("dist") * 100).cast("decimal(38,0)")).alias("revenue_per_mile"),
        round_value("mean_ratio").alias("avg_revenue_per_mile"))


REVENUE_PER_MILE_SQL = R.WIDE_TRIPS_CTE + f""",
g AS (
  SELECT {R.money_sum('total_amount')} AS rev, {R.money_sum('trip_distance')} AS dist,
         avg(CASE WHEN trip_distance <> 0 THEN total_amount / trip_distance END) AS mean_ratio
  FROM wide WHERE trip_distance IS NOT NULL)
SELECT {R.ratio('rev * 100', 'dist * 100')} AS revenue_per_mile,
       {R.round_value('mean_ratio')} AS avg_revenue_per_mile
FROM g
"""


def tip_efficiency(trips: DataFrame) -> DataFrame:
    """Trips, total and mean tip, and share of trips tipped per payment label."""
    t = trips.where(F.col("payment_type_name").isNotNull())
    g = t.groupBy("payment_type_name").agg(
        F.count(ONE).alias("trips"), money_sum("tip_amount").alias("tips"),
        F.count("tip_amount").alias("n_tip"),
        F.count_if(F.col("tip_amount") > 0).alias("tipped"))
    return g.select(
        "payment_type_name", "trips", money_value(F.col("tips")).alias("total_tips"),
        money_mean(F.col("tips"), F.col("n_tip")).alias("avg_tip"),
        percent(F.col("tipped"), F.col("trips")).alias("tip_rate_pct"),
    ).orderBy(F.col("total_tips").desc_nulls_last(), "payment_type_name")


TIP_EFFICIENCY_SQL = R.WIDE_TRIPS_CTE + f""",
g AS (
  SELECT payment_type_name, count(*) AS trips, {R.money_sum('tip_amount')} AS tips,
         count(tip_amount) AS n_tip, count(*) FILTER (WHERE tip_amount > 0) AS tipped
  FROM wide WHERE payment_type_name IS NOT NULL GROUP BY 1)
SELECT payment_type_name, CAST(trips AS BIGINT) AS trips, CAST(tips AS DOUBLE) AS total_tips,
       {R.ratio('tips * 100', 'n_tip * 100')} AS avg_tip,
       {R.percent('tipped', 'trips')} AS tip_rate_pct
FROM g ORDER BY total_tips DESC NULLS LAST, payment_type_name
"""


def vendor_activity(wide: DataFrame) -> DataFrame:
    """Per vendor and pickup date: trips, revenue, the share stored before sending, and days since the vendor's last date.

    A NULL vendor is one like any other. A gap in ``days_since_previous`` shows a vendor that stopped sending.
    """
    stored = F.count_if(F.col("store_and_fwd_flag").rlike(r"^\s*[Yy]\s*$"))
    trips = F.count(F.lit(1))
    daily = wide.where("tpep_pickup_datetime IS NOT NULL").groupBy("vendorid", day_of("tpep_pickup_datetime").alias("metric_date")).agg(
        trips.alias("trips"), money_value(money_sum("total_amount")).alias("revenue"), percent(stored, trips).alias("stored_share_pct"))
    previous = F.lag("metric_date").over(Window.partitionBy("vendorid").orderBy("metric_date"))
    return daily.withColumn("days_since_previous", F.date_diff("metric_date", previous))


VENDOR_ACTIVITY_SQL = R.WIDE_TRIPS_CTE + f"""
SELECT vendorid, CAST(tpep_pickup_datetime AS DATE) AS metric_date, count(*) AS trips, {R.as_double(R.money_sum('total_amount'))} AS revenue,
       {R.percent("count(*) FILTER (upper(trim(store_and_fwd_flag)) = 'Y')", 'count(*)')} AS stored_share_pct,
       date_diff('day', lag(CAST(tpep_pickup_datetime AS DATE)) OVER (PARTITION BY vendorid ORDER BY CAST(tpep_pickup_datetime AS DATE)),
                 CAST(tpep_pickup_datetime AS DATE)) AS days_since_previous
FROM wide WHERE tpep_pickup_datetime IS NOT NULL GROUP BY vendorid, CAST(tpep_pickup_datetime AS DATE)
"""
