"""Verification and basic revenue reports.

Report functions take the wide trip rows (one per trip, see
:meth:`cabstar.operators.star.TripStar.wide`). A report that the star answers
with an inner join to a dimension keeps only the trips whose key for that
dimension is not NULL; on the wide rows that is a NULL test on the
dimension's columns, which the wide rows already carry.

Money is summed exactly and means are rounded half away from zero on the cent
amounts (see :mod:`cabstar.functions.numeric`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.functions import reference_sql as R
from cabstar.functions.numeric import money_mean, money_sum, money_value
from cabstar.schema import RAW_COLUMNS, STAR_TABLES

ONE = "*"  # count(ONE) counts every row, NULLs included


def timed_trips(trips: DataFrame) -> DataFrame:
    """Trips whose pickup and drop-off times both parsed (a time-pair key)."""
    return trips.where(F.col("tpep_pickup_datetime").isNotNull())


def trip_count(trips: DataFrame) -> DataFrame:
    """total_trips: the number of trips, NULL keys and amounts included."""
    return trips.agg(F.count(ONE).alias("total_trips"))


TRIP_COUNT_SQL = R.WIDE_TRIPS_CTE + """
SELECT CAST(count(*) AS BIGINT) AS total_trips FROM wide
"""


def table_row_counts(spark: SparkSession, database: str,
                     names: list[str] | None = None) -> DataFrame:
    """Row count of each registered star table, read through the catalog."""
    parts = [spark.table(f"`{database}`.`{name}`").agg(F.count(ONE).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name in (names or STAR_TABLES)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


TABLE_ROW_COUNTS_SQL = R.WIDE_TRIPS_CTE + """
SELECT 'datetime_dim' AS table_name, CAST(count(*) AS BIGINT) AS row_count
  FROM (SELECT DISTINCT tpep_pickup_datetime, tpep_dropoff_datetime FROM staged)
UNION ALL SELECT 'passenger_count_dim', count(*) FROM (SELECT DISTINCT passenger_count FROM staged)
UNION ALL SELECT 'trip_distance_dim', count(*) FROM (SELECT DISTINCT trip_distance FROM staged)
UNION ALL SELECT 'rate_code_dim', count(*) FROM (SELECT DISTINCT ratecodeid FROM staged)
UNION ALL SELECT 'pickup_location_dim', count(*)
  FROM (SELECT DISTINCT pickup_latitude, pickup_longitude FROM staged)
UNION ALL SELECT 'dropoff_location_dim', count(*)
  FROM (SELECT DISTINCT dropoff_latitude, dropoff_longitude FROM staged)
UNION ALL SELECT 'payment_type_dim', count(*) FROM (SELECT DISTINCT payment_type FROM staged)
UNION ALL SELECT 'fact_table', count(*) FROM staged
"""


# Row counts of the star of the raw trips, and of the star of raw and late trips together.
_ALL_TRIPS = " UNION ALL ".join(f"SELECT {', '.join(RAW_COLUMNS)} FROM {table}" for table in ("taxi_trips", "late_trips"))
STAR_UPDATE_SQL = f"""
WITH b AS ({TABLE_ROW_COUNTS_SQL}), a AS ({TABLE_ROW_COUNTS_SQL.replace('FROM taxi_trips', f'FROM ({_ALL_TRIPS})')})
SELECT table_name, b.row_count AS rows_before, a.row_count - b.row_count AS rows_added, a.row_count AS rows_after
FROM b JOIN a USING (table_name)
"""


def revenue_by_month(trips: DataFrame) -> DataFrame:
    """Trips and revenue per pickup year and month, in calendar order."""
    t = timed_trips(trips).select(
        F.year("tpep_pickup_datetime").alias("pick_year"),
        F.month("tpep_pickup_datetime").alias("pick_month"), "total_amount")
    g = t.groupBy("pick_year", "pick_month").agg(
        F.count(ONE).alias("trips"), money_sum("total_amount").alias("rev"))
    return g.select("pick_year", "pick_month", "trips",
                    money_value(F.col("rev")).alias("revenue")) \
        .orderBy("pick_year", "pick_month")


REVENUE_BY_MONTH_SQL = R.WIDE_TRIPS_CTE + f"""
SELECT CAST(year(tpep_pickup_datetime) AS INT) AS pick_year,
       CAST(month(tpep_pickup_datetime) AS INT) AS pick_month,
       CAST(count(*) AS BIGINT) AS trips,
       {R.as_double(R.money_sum('total_amount'))} AS revenue
FROM wide WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""


def revenue_by_payment_type(trips: DataFrame) -> DataFrame:
    """Trips, revenue and mean trip value per payment label, highest revenue first.

    Grouped by label, so every code outside the known list merges into one
    Unknown row. Trips with no payment code are left out.
    """
    t = trips.where(F.col("payment_type_name").isNotNull())
    g = t.groupBy("payment_type_name").agg(
        F.count(ONE).alias("total_trips"),
        money_sum("total_amount").alias("rev"),
        F.count("total_amount").alias("n"))
    return g.select(
        "payment_type_name", "total_trips",
        money_value(F.col("rev")).alias("total_revenue"),
        money_mean(F.col("rev"), F.col("n")).alias("avg_fare"),
    ).orderBy(F.col("total_revenue").desc_nulls_last(), "payment_type_name")


REVENUE_BY_PAYMENT_TYPE_SQL = R.WIDE_TRIPS_CTE + f"""
SELECT payment_type_name,
       CAST(count(*) AS BIGINT) AS total_trips,
       {R.as_double(R.money_sum('total_amount'))} AS total_revenue,
       {R.money_mean('total_amount')} AS avg_fare
FROM wide WHERE payment_type_name IS NOT NULL
GROUP BY payment_type_name
ORDER BY total_revenue DESC NULLS LAST, payment_type_name
"""


def revenue_by_hour(trips: DataFrame) -> DataFrame:
    """Trips and revenue per pickup hour of day."""
    t = timed_trips(trips).select(F.hour("tpep_pickup_datetime").alias("pick_hour"),
                                  "total_amount")
    g = t.groupBy("pick_hour").agg(F.count(ONE).alias("trips"),
                                   money_sum("total_amount").alias("rev"))
    return g.select("pick_hour", "trips", money_value(F.col("rev")).alias("revenue")) \
        .orderBy("pick_hour")


REVENUE_BY_HOUR_SQL = R.WIDE_TRIPS_CTE + f"""
SELECT CAST(hour(tpep_pickup_datetime) AS INT) AS pick_hour,
       CAST(count(*) AS BIGINT) AS trips,
       {R.as_double(R.money_sum('total_amount'))} AS revenue
FROM wide WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY 1 ORDER BY 1
"""


def passenger_trip_stats(trips: DataFrame) -> DataFrame:
    """Trips, mean distance, mean trip value and mean tip per passenger count.

    Only trips with both a passenger count and a distance take part.
    """
    t = trips.where(F.col("passenger_count").isNotNull() & F.col("trip_distance").isNotNull())
    g = t.groupBy("passenger_count").agg(
        F.count(ONE).alias("trips"),
        money_sum("trip_distance").alias("dist"), F.count("trip_distance").alias("n_dist"),
        money_sum("total_amount").alias("rev"), F.count("total_amount").alias("n_rev"),
        money_sum("tip_amount").alias("tip"), F.count("tip_amount").alias("n_tip"))
    return g.select(
        "passenger_count", "trips",
        money_mean(F.col("dist"), F.col("n_dist")).alias("avg_distance"),
        money_mean(F.col("rev"), F.col("n_rev")).alias("avg_fare"),
        money_mean(F.col("tip"), F.col("n_tip")).alias("avg_tip"),
    ).orderBy("passenger_count")


PASSENGER_TRIP_STATS_SQL = R.WIDE_TRIPS_CTE + f"""
SELECT passenger_count, CAST(count(*) AS BIGINT) AS trips,
       {R.money_mean('trip_distance')} AS avg_distance,
       {R.money_mean('total_amount')} AS avg_fare,
       {R.money_mean('tip_amount')} AS avg_tip
FROM wide WHERE passenger_count IS NOT NULL AND trip_distance IS NOT NULL
GROUP BY passenger_count ORDER BY passenger_count
"""


def trip_hour_payment_sql(database: str) -> str:
    """SQL text listing each trip's pickup hour, payment label and total.

    Inner joins of the fact table to the datetime and payment dimensions, so
    trips without both times or without a payment code are left out.
    """
    return f"""
SELECT f.trip_id, d.pick_hour, p.payment_type_name, f.total_amount
FROM `{database}`.fact_table f
JOIN `{database}`.datetime_dim d ON f.datetime_id = d.datetime_id
JOIN `{database}`.payment_type_dim p ON f.payment_type_id = p.payment_type_id
"""


# The ad-hoc listing without its free trip_id: trips with both times and a payment code.
TRIP_HOUR_PAYMENT_SQL = R.WIDE_TRIPS_CTE + """
SELECT CAST(hour(tpep_pickup_datetime) AS INT) AS pick_hour, payment_type_name, total_amount
FROM wide WHERE tpep_pickup_datetime IS NOT NULL AND payment_type_name IS NOT NULL
"""


def preview_table(df: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest ``key``, in key order, so it repeats.

    Planned as a per-partition top-n and a final merge of n rows per task, not
    as a full sort.
    """
    return df.orderBy(F.col(key).asc()).limit(n)


def revenue_summary(trips: DataFrame) -> DataFrame:
    """Trip count and the unrounded sum, mean, min and max of trip value."""
    g = trips.agg(F.count(ONE).alias("trips"), money_sum("total_amount").alias("rev"),
                  F.count("total_amount").alias("n"),
                  F.min("total_amount").alias("min_revenue"),
                  F.max("total_amount").alias("max_revenue"))
    return g.select(
        "trips", money_value(F.col("rev")).alias("total_revenue"),
        F.try_divide(money_value(F.col("rev")), F.col("n")).alias("avg_revenue"),
        "min_revenue", "max_revenue")


REVENUE_SUMMARY_SQL = R.WIDE_TRIPS_CTE + f"""
SELECT CAST(count(*) AS BIGINT) AS trips,
       {R.as_double(R.money_sum('total_amount'))} AS total_revenue,
       {R.as_double(R.money_sum('total_amount'))} / count(total_amount) AS avg_revenue,
       min(total_amount) AS min_revenue, max(total_amount) AS max_revenue
FROM wide
"""
