"""How many vehicles are needed at once, and where they should wait."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstar.functions import reference_sql as R
from cabstar.functions.calendar import hour_start
from cabstar.functions.numeric import round_value
from cabstar.plans.demand import POINTS
from cabstar.schema import TIME_COLUMNS
from cabstar.session import ensure_checkpoint_dir

START, END = TIME_COLUMNS


def vehicles_in_use(staged: DataFrame, longest_hours: int = 24) -> DataFrame:
    """Per clock hour, the most journeys under way at one moment, the first such moment, and the time spent.

    Trips equal in both times and both points are one journey. A journey lasts from its pickup until just before its
    drop-off; trips without a duration, or longer than ``longest_hours``, are meter faults and left out.

    A journey is cut at every full hour, so each hour is counted by itself. Changes are summed per second
    before an hour's rows meet, which leaves at most 3,600 of them however many trips there are.
    """
    hour, start, end = F.col("hour_start"), F.col(START), F.col(END)
    one_hour = F.make_dt_interval(hours=F.lit(1))
    journeys = staged.where((end > start) & (end <= start + F.make_dt_interval(hours=F.lit(longest_hours)))).select(
        *TIME_COLUMNS, *POINTS).distinct()
    hours = F.sequence(hour_start(START), end - F.make_dt_interval(secs=F.lit(1)), one_hour)

    def second_of_hour(moment: Column) -> Column:
        return F.minute(moment) * 60 + F.second(moment)

    begins = F.when(start > hour, second_of_hour(start)).otherwise(0)
    ends = F.when(end < hour + one_hour, second_of_hour(end))
    changes = journeys.select(START, END, F.explode(hours).alias("hour_start")).select("hour_start", F.inline(F.array(
        F.struct(begins.alias("second"), F.lit(1).alias("change")), F.struct(ends.alias("second"), F.lit(-1).alias("change")))))
    by_second = changes.where("second IS NOT NULL").groupBy("hour_start", "second").agg(F.sum("change").alias("change"))
    under_way = F.expr("sum(change) OVER (PARTITION BY hour_start ORDER BY second)")
    peak = F.max(F.struct(F.col("vehicles"), -F.col("second")))
    # Whoever boards is there for the rest of the hour, less the rest after getting off.
    return (by_second.withColumn("vehicles", under_way).groupBy("hour_start")
            .agg(peak.alias("peak"), F.sum(F.col("change") * (3600 - F.col("second"))).alias("seconds"))
            .select("hour_start", F.col("peak.vehicles").alias("peak_vehicles"),
                    (hour + F.make_dt_interval(secs=-F.col("peak.col2"))).alias("peak_at"),
                    (F.col("seconds") / 3600).alias("vehicle_hours")))


# Counts the journeys under way at every pickup and every full hour.
VEHICLES_IN_USE_SQL = R.WIDE_TRIPS_CTE + f""",
j AS (SELECT DISTINCT {START} AS s, {END} AS e, {', '.join(POINTS)} FROM staged WHERE {END} > {START} AND {END} <= {START} + INTERVAL 24 HOUR),
h AS (SELECT DISTINCT unnest(generate_series(date_trunc('hour', s), e - INTERVAL 1 SECOND, INTERVAL 1 HOUR)) AS hour FROM j),
m AS (SELECT hour, hour AS moment FROM h UNION SELECT date_trunc('hour', s), s FROM j),
n AS (SELECT hour, moment, count(*) AS vehicles FROM m JOIN j ON s <= moment AND moment < e GROUP BY 1, 2),
p AS (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY vehicles DESC, moment) AS place FROM n),
t AS (SELECT hour, sum(epoch(least(e, hour + INTERVAL 1 HOUR)) - epoch(greatest(s, hour))) / 3600 AS hours
      FROM h JOIN j ON s < hour + INTERVAL 1 HOUR AND hour < e GROUP BY 1)
SELECT hour AS hour_start, vehicles AS peak_vehicles, moment AS peak_at, hours AS vehicle_hours FROM p JOIN t USING (hour) WHERE place = 1
"""


# Kilometres per degree of latitude and longitude, as around New York.
DEGREE_KM = np.array([111.2, 84.2])


def _nearest_place_sums(points: DataFrame, places: np.ndarray) -> pd.DataFrame:
    """Trips, mean point and mean distance of the ``points`` nearest to each of the ``places``, by place number.

    Tasks send one row per place and batch of points, so only sums leave them.
    """
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = batch[["latitude", "longitude"]].to_numpy()
            # Differences are taken before they are squared, which keeps short distances exact.
            squares = sum(((at[:, i, None] - places[None, :, i]) * DEGREE_KM[i]) ** 2 for i in (0, 1))
            nearest = squares.argmin(axis=1)
            trips = batch["trips"].to_numpy()
            km = np.sqrt(squares[np.arange(len(at)), nearest])
            yield pd.DataFrame({"place": nearest, "trips": trips, "latitude": at[:, 0] * trips, "longitude": at[:, 1] * trips,
                                "km": km * trips}).groupby("place", as_index=False).sum()

    totals = points.mapInPandas(sums, "place long, trips long, latitude double, longitude double, km double").groupBy("place").agg(
        *(F.sum(c).alias(c) for c in ("trips", "latitude", "longitude", "km")))
    found = pd.DataFrame(totals.collect(), columns=totals.columns).set_index("place").sort_index()
    return found.assign(**{c: found[c] / found["trips"] for c in ("latitude", "longitude", "km")})


def taxi_stands(staged: DataFrame, stands: int = 100, tolerance_km: float = 0.1) -> DataFrame:
    """At most ``stands`` waiting places, each with the ``trips`` picked up nearest to it and their ``mean_km``.

    Places start at the mean points of the busiest areas (points rounded to 2 decimals) and move to the middle
    of the pickups nearest to them until none is more than ``tolerance_km`` away from it. These steps
    run over pickups summed up per 3 decimals, about a hundred metres, a table that grows with the
    served area and not with the trips. All single pickups then decide, and go on moving places if
    any is still too far off. Pickups without a signal or off the globe are left out.
    """
    latitude, longitude = F.col("pickup_latitude"), F.col("pickup_longitude")
    points = staged.where((F.abs(latitude) <= 90) & (F.abs(longitude) <= 180) & ~((latitude == 0) & (longitude == 0))).select(
        latitude.alias("latitude"), longitude.alias("longitude"), F.lit(1).cast("long").alias("trips"))

    def summed(table: DataFrame, places: int) -> DataFrame:
        weight = F.sum("trips")
        return table.groupBy(*(round_value(c, places).alias(f"cell_{c}") for c in ("latitude", "longitude"))).agg(
            *((F.sum(F.col(c) * F.col("trips")) / weight).alias(c) for c in ("latitude", "longitude")), weight.alias("trips"))

    few = points.select("latitude", "longitude").distinct().limit(stands + 1).collect()
    if len(few) <= stands:
        places = np.array(few, dtype=float).reshape(-1, 2)
    else:
        ensure_checkpoint_dir(staged.sparkSession)
        cells = summed(points, 3).select("latitude", "longitude", "trips").checkpoint()
        busiest = summed(cells, 2).orderBy(F.desc("trips"), "cell_latitude", "cell_longitude").limit(stands)
        places = np.array(busiest.select("latitude", "longitude").collect())
        places = _settled(cells, places, tolerance_km / 4)[0]
        places, found = _settled(points, places, tolerance_km)
        return _as_stands(staged, places, found)
    return _as_stands(staged, places, _nearest_place_sums(points, places))


def _settled(points: DataFrame, places: np.ndarray, tolerance_km: float) -> tuple[np.ndarray, pd.DataFrame]:
    """Move ``places`` to the middle of their points until all are within ``tolerance_km`` of it."""
    while True:
        found = _nearest_place_sums(points, places)
        places = places[found.index]
        middle = found[["latitude", "longitude"]].to_numpy()
        if np.sqrt((((middle - places) * DEGREE_KM) ** 2).sum(axis=1)).max() <= tolerance_km:
            return places, found
        places = middle


def _as_stands(staged: DataFrame, places: np.ndarray, found: pd.DataFrame) -> DataFrame:
    rows = [(float(lat), float(lon), int(row.trips), float(row.km)) for (lat, lon), row in zip(places, found.itertuples())]
    return staged.sparkSession.createDataFrame(rows, "latitude double, longitude double, trips long, mean_km double")
