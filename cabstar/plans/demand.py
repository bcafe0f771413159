"""Where and when passengers ask for rides: flows between areas and an hourly forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstar.functions import reference_sql as R
from cabstar.functions.calendar import hour_start
from cabstar.functions.numeric import money_sum, money_value, round_value
from cabstar.operators.quantiles import exact_percentiles_by

AREA_COLUMNS = ["pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon"]
POINTS = ["pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"]


def area_flows(trips: DataFrame, places: int = 2) -> DataFrame:
    """Trips, revenue and median duration and distance per pair of pickup and drop-off area.

    An area is a point rounded to ``places`` decimals, about a kilometre at 2. Trips without a
    signal at either end (NULL, or latitude and longitude 0) are left out. One pair may hold a large
    share of all trips: sums are combined before the shuffle, and medians are found by rank over
    the whole cluster.
    """
    def usable(lat: str, lon: str) -> Column:
        return F.col(lat).isNotNull() & F.col(lon).isNotNull() & ~((F.col(lat) == 0) & (F.col(lon) == 0))

    duration = F.timestamp_diff("SECOND", F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"))
    located = trips.where(usable(*POINTS[:2]) & usable(*POINTS[2:])).select(
        *(round_value(point, places).alias(area) for point, area in zip(POINTS, AREA_COLUMNS)),
        "total_amount", "trip_distance", duration.alias("duration"))
    flows = located.groupBy(*AREA_COLUMNS).agg(F.count(F.lit(1)).alias("trips"), money_value(money_sum("total_amount")).alias("revenue"))
    for column, name in (("duration", "median_duration"), ("trip_distance", "median_distance")):
        middle = exact_percentiles_by(located, AREA_COLUMNS, column, [0.5])
        flows = flows.join(middle.select(*AREA_COLUMNS, F.col("values")[0].alias(name)), AREA_COLUMNS, "left")
    return flows


AREA_FLOWS_SQL = R.WIDE_TRIPS_CTE + f"""
SELECT {', '.join(f'{R.round_value(point)} AS {area}' for point, area in zip(POINTS, AREA_COLUMNS))},
       count(*) AS trips, {R.as_double(R.money_sum('total_amount'))} AS revenue,
       quantile_cont(CAST(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS DOUBLE), 0.5) AS median_duration,
       quantile_cont(trip_distance, 0.5) AS median_distance
FROM wide WHERE pickup_latitude IS NOT NULL AND dropoff_latitude IS NOT NULL AND NOT (pickup_latitude = 0 AND pickup_longitude = 0)
  AND NOT (dropoff_latitude = 0 AND dropoff_longitude = 0)
GROUP BY 1, 2, 3, 4
"""


def hourly_demand(staged: DataFrame, first_day: dt.date, days: int = 28, level_weeks: int = 8, season_weeks: int = 52) -> DataFrame:
    """Forecast pickups for every hour of ``days`` days from ``first_day``, beside what happened.

    The forecast is the weekly number of trips of the last ``level_weeks`` weeks, spread over the
    hours of the week as the trips of the last ``season_weeks`` weeks were. The long season
    keeps the shape steady where an hour has few trips, the short level follows growth. Only trips
    before ``first_day`` are learned from, and only inside these weeks, so stray dates have no say.

    Returns hour_start, actual_trips, baseline_trips (the same hour 28 days earlier) and predicted_trips.
    """
    first = F.lit(first_day.isoformat()).cast("timestamp_ntz")

    def weeks_before(weeks: int) -> Column:
        return F.lit((first_day - dt.timedelta(weeks=weeks)).isoformat()).cast("timestamp_ntz")

    def hour_of_week(hour: str) -> Column:
        return F.dayofweek(hour) * 24 + F.hour(hour)

    end = F.lit((first_day + dt.timedelta(days=days)).isoformat()).cast("timestamp_ntz")
    pickup = F.col("tpep_pickup_datetime")
    # At most one row per hour from here on.
    hours = staged.where((pickup >= weeks_before(max(season_weeks, level_weeks, 4))) & (pickup < end)).groupBy(
        hour_start(pickup).alias("hour")).agg(F.count(F.lit(1)).alias("trips"))
    past = hours.where(F.col("hour") < first)
    season = past.where(F.col("hour") >= weeks_before(season_weeks)).groupBy(hour_of_week("hour").alias("slot")).agg(F.sum("trips").alias("slot_trips"))
    totals = past.agg(F.sum(F.when(F.col("hour") >= weeks_before(season_weeks), F.col("trips"))).alias("season"),
                      (F.sum(F.when(F.col("hour") >= weeks_before(level_weeks), F.col("trips"))) / level_weeks).alias("weekly"))
    share = totals.select(F.try_divide("weekly", "season")).scalar()

    calendar = staged.sparkSession.range(days * 24).select(
        (first + F.make_dt_interval(hours=F.col("id").cast("int"))).alias("hour_start"))
    earlier = hours.select((F.col("hour") + F.expr("INTERVAL 28 DAYS")).alias("hour_start"), F.col("trips").alias("baseline_trips"))
    return (calendar.join(hours.select(F.col("hour").alias("hour_start"), F.col("trips").alias("actual_trips")), "hour_start", "left")
            .join(earlier, "hour_start", "left").withColumn("slot", hour_of_week("hour_start")).join(season, "slot", "left")
            .select("hour_start", F.coalesce("actual_trips", F.lit(0)).alias("actual_trips"),
                    F.coalesce("baseline_trips", F.lit(0)).alias("baseline_trips"),
                    F.coalesce(F.col("slot_trips") * share, F.lit(0.0)).alias("predicted_trips")).orderBy("hour_start"))
