"""Dashboard datasets: KPI cards, trends, histograms, maps, filters.

Each function returns the table behind one dashboard visual or control, over
the wide trip rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstar.functions import reference_sql as R
from cabstar.functions.calendar import day_of, hour_start
from cabstar.functions.numeric import money_mean, money_sum, money_value, percent
from cabstar.plans.reports import ONE, timed_trips


def headline_kpis(trips: DataFrame) -> DataFrame:
    """KPI cards: total revenue, total trips and mean trip value."""
    g = trips.agg(money_sum("total_amount").alias("rev"), F.count(ONE).alias("total_trips"),
                  F.count("total_amount").alias("n"))
    return g.select(money_value(F.col("rev")).alias("total_revenue"), "total_trips",
                    money_mean(F.col("rev"), F.col("n")).alias("avg_fare"))


HEADLINE_KPIS_SQL = R.WIDE_TRIPS_CTE + f"""
SELECT {R.as_double(R.money_sum('total_amount'))} AS total_revenue,
       CAST(count(*) AS BIGINT) AS total_trips, {R.money_mean('total_amount')} AS avg_fare
FROM wide
"""


def hourly_trip_series(trips: DataFrame) -> DataFrame:
    """Trips per clock hour on a time axis; hours without trips are absent."""
    g = timed_trips(trips).groupBy(hour_start("tpep_pickup_datetime").alias("hour_start")) \
        .agg(F.count(ONE).alias("trips"))
    return g.orderBy("hour_start")


HOURLY_TRIP_SERIES_SQL = R.WIDE_TRIPS_CTE + """
SELECT date_trunc('hour', tpep_pickup_datetime) AS hour_start, CAST(count(*) AS BIGINT) AS trips
FROM wide WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def distance_histogram(trips: DataFrame, bins: int = 10) -> DataFrame:
    """Trips per equal-width distance bin from the smallest to the largest distance.

    Bin i covers [mn + (i-1)w, mn + iw); the largest distance falls in the
    last bin, and every trip falls in bin 1 when all distances are equal. The
    edges come from a scalar subquery; each trip is placed by arithmetic and
    then nudged so that it satisfies the edge comparisons exactly.
    """
    d = F.col("trip_distance")
    present = trips.where(d.isNotNull())
    stats = present.agg(F.min(d).alias("mn"), F.max(d).alias("mx"))
    edges = stats.select(F.struct("mn", ((F.col("mx") - F.col("mn")) / bins).alias("w"))).scalar()
    # Bound once as a column, so the edges are computed by one subquery.
    present = present.select("trip_distance", edges.alias("edges"))
    mn, w = F.col("edges.mn"), F.col("edges.w")

    def lower(i):
        return mn + (i - 1) * w

    guess = F.least(F.greatest(F.floor((d - mn) / w).cast("int") + 1, F.lit(1)), F.lit(bins))
    down = F.when((guess > 1) & (d < lower(guess)), guess - 1).otherwise(guess)
    up = F.when((down < bins) & (d >= lower(down + 1)), down + 1).otherwise(down)
    bin_of = F.when(w > 0, up).otherwise(F.lit(1))
    counts = present.groupBy(bin_of.alias("bin")).agg(F.count(ONE).alias("trips"))
    frame = stats.where(F.col("mn").isNotNull()).select(
        "mn", ((F.col("mx") - F.col("mn")) / bins).alias("w"),
        F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    shaped = frame.select(
        "bin", (F.col("mn") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        (F.col("mn") + F.col("bin") * F.col("w")).alias("upper"))
    return shaped.join(counts, "bin", "left").select(
        F.col("bin").cast("int"), "lower", "upper",
        F.coalesce(F.col("trips"), F.lit(0)).cast("bigint").alias("trips")).orderBy("bin")


DISTANCE_HISTOGRAM_SQL = R.WIDE_TRIPS_CTE + """,
s AS (SELECT min(trip_distance) AS mn, (max(trip_distance) - min(trip_distance)) / 10 AS w
      FROM wide WHERE trip_distance IS NOT NULL),
b AS (SELECT CAST(i AS INT) AS bin, mn + (i - 1) * w AS lower, mn + i * w AS upper
      FROM s, range(1, 11) t(i) WHERE mn IS NOT NULL),
c AS (SELECT CASE WHEN s.w > 0 THEN
               (SELECT max(b.bin) FROM b WHERE trip_distance >= b.lower) ELSE 1 END AS bin
      FROM wide, s WHERE trip_distance IS NOT NULL)
SELECT b.bin, b.lower, b.upper, CAST(count(c.bin) AS BIGINT) AS trips
FROM b LEFT JOIN c ON b.bin = c.bin GROUP BY 1, 2, 3 ORDER BY 1
"""


def revenue_by_rate_code(trips: DataFrame) -> DataFrame:
    """Revenue per rate-code label, unranked; trips without a code form a NULL row."""
    g = trips.groupBy("rate_code_name").agg(money_sum("total_amount").alias("rev"))
    return g.select("rate_code_name", money_value(F.col("rev")).alias("revenue"))


REVENUE_BY_RATE_CODE_SQL = R.WIDE_TRIPS_CTE + f"""
SELECT rate_code_name, {R.as_double(R.money_sum('total_amount'))} AS revenue
FROM wide GROUP BY 1
"""


def pickup_revenue_points(trips: DataFrame) -> DataFrame:
    """Revenue per exact pickup point (NULL and 0/0 points included).

    A point that holds a large share of all trips (an airport rank) is folded
    by the map-side partial aggregation before any shuffle.
    """
    g = trips.groupBy("pickup_latitude", "pickup_longitude").agg(
        money_sum("total_amount").alias("rev"))
    return g.select("pickup_latitude", "pickup_longitude",
                    money_value(F.col("rev")).alias("revenue"))


PICKUP_REVENUE_POINTS_SQL = R.WIDE_TRIPS_CTE + f"""
SELECT pickup_latitude, pickup_longitude, {R.as_double(R.money_sum('total_amount'))} AS revenue
FROM wide GROUP BY 1, 2
"""


def dropoff_trip_points(trips: DataFrame) -> DataFrame:
    """Trips per exact drop-off point (NULL and 0/0 points included)."""
    return trips.groupBy("dropoff_latitude", "dropoff_longitude").agg(
        F.count(ONE).alias("trips"))


DROPOFF_TRIP_POINTS_SQL = R.WIDE_TRIPS_CTE + """
SELECT dropoff_latitude, dropoff_longitude, CAST(count(*) AS BIGINT) AS trips
FROM wide GROUP BY 1, 2
"""


def filter_trips(trips: DataFrame, date_from: date | None = None, date_to: date | None = None,
                 payment_types: Sequence[str] | None = None,
                 rate_codes: Sequence[str] | None = None,
                 passenger_min: int | None = None,
                 passenger_max: int | None = None) -> DataFrame:
    """Trips meeting every filter that is set, combined with AND.

    Dates are inclusive pickup dates, labels compare exactly, the passenger
    range is inclusive. An unset bound or list restricts nothing; a NULL value
    fails any condition set on it. The conditions are plain column predicates,
    so Parquet min/max statistics can skip row groups.
    """
    cond = F.lit(True)
    pickup = F.col("tpep_pickup_datetime")
    # Date bounds as timestamp ranges on the column itself, so that Parquet
    # row-group statistics can skip data outside them.
    if date_from is not None:
        cond = cond & (pickup >= F.lit(date_from).cast("timestamp_ntz"))
    if date_to is not None:
        cond = cond & (pickup < F.date_add(F.lit(date_to), 1).cast("timestamp_ntz"))
    if payment_types is not None:
        cond = cond & F.col("payment_type_name").isin(list(payment_types))
    if rate_codes is not None:
        cond = cond & F.col("rate_code_name").isin(list(rate_codes))
    if passenger_min is not None:
        cond = cond & (F.col("passenger_count") >= passenger_min)
    if passenger_max is not None:
        cond = cond & (F.col("passenger_count") <= passenger_max)
    return trips.where(cond)


def trip_calculated_fields(trips: DataFrame) -> DataFrame:
    """Per trip: tip as a percentage of fare (unrounded) and duration in seconds."""
    return trips.select(
        "trip_id",
        (F.try_divide(F.col("tip_amount"), F.col("fare_amount")) * F.lit(100)).alias("tip_percentage"),
        F.timestamp_diff("SECOND", F.col("tpep_pickup_datetime"),
                         F.col("tpep_dropoff_datetime")).alias("trip_duration"))


DISPUTE_LABEL = "Dispute"


def dispute_rate(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Share of trips labelled Dispute, overall or per group of ``by`` columns."""
    g = trips.groupBy(*by).agg(
        F.count(ONE).alias("trips"),
        F.count_if(F.col("payment_type_name") == DISPUTE_LABEL).alias("disputes"))
    return g.select(*by, "trips", "disputes",
                    percent(F.col("disputes"), F.col("trips")).alias("dispute_rate_pct"))


DISPUTE_RATE_SQL = R.WIDE_TRIPS_CTE + f"""
SELECT CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE payment_type_name = '{DISPUTE_LABEL}') AS BIGINT) AS disputes,
       {R.percent("count(*) FILTER (WHERE payment_type_name = 'Dispute')", 'count(*)')}
         AS dispute_rate_pct
FROM wide
"""

# No trimmed label is a space, so this stands for "all labels" only.
ANY_LABEL = " "


def _plain_label(label: F.Column) -> F.Column:
    """The label in lower case without white space around it."""
    return F.lower(F.regexp_replace(label, r"^\s+|\s+$", ""))


def _label_keys(col: str) -> F.Column:
    """Each trip cell's normalised label plus the wildcard matching 'keep all'."""
    return F.array(_plain_label(F.col(col)), F.lit(ANY_LABEL))


def _filter_label_keys(col: str) -> F.Column:
    """A filter's normalised labels, or the wildcard when its list is NULL or empty."""
    labels = F.array_distinct(F.transform(F.col(col), _plain_label))
    return F.when(F.coalesce(F.size(F.col(col)), F.lit(0)) > 0, labels) \
        .otherwise(F.array(F.lit(ANY_LABEL)))


def saved_filter_kpis(trips: DataFrame, filters: DataFrame) -> DataFrame:
    """Apply every saved filter to the trips and compute its KPI cards.

    Labels compare after trimming and ignoring case. Rather than pairing each
    trip with each filter, the trips are first folded into a small cube keyed
    by pickup date, both labels and passenger count (sizes add up exactly).
    Cube cells and filters then meet in an equi-join on the two labels, where
    a filter without a label list matches through a wildcard key, and the date
    and passenger ranges apply to the joined pairs. Every filter gets a row,
    with 0 trips when nothing is kept.
    """
    cube = trips.groupBy(
        day_of("tpep_pickup_datetime").alias("pickup_date"), "payment_type_name",
        "rate_code_name", "passenger_count").agg(
        F.count(ONE).alias("trips"), money_sum("total_amount").alias("rev"),
        F.count("total_amount").alias("n"))
    cells = cube.select(
        "pickup_date", "passenger_count", "trips", "rev", "n", "rate_code_name",
        F.explode(_label_keys("payment_type_name")).alias("pay_key")) \
        .select("pickup_date", "passenger_count", "trips", "rev", "n", "pay_key",
                F.explode(_label_keys("rate_code_name")).alias("rate_key"))
    rules = filters.select(
        "filter_id", "date_from", "date_to", "passenger_min", "passenger_max",
        F.explode(_filter_label_keys("payment_type_names")).alias("pay_key")) \
        .join(filters.select("filter_id",
                             F.explode(_filter_label_keys("rate_code_names")).alias("rate_key")),
              "filter_id")
    in_range = (
        (F.col("date_from").isNull() | (F.col("pickup_date") >= F.col("date_from")))
        & (F.col("date_to").isNull() | (F.col("pickup_date") <= F.col("date_to")))
        & (F.col("passenger_min").isNull() | (F.col("passenger_count") >= F.col("passenger_min")))
        & (F.col("passenger_max").isNull() | (F.col("passenger_count") <= F.col("passenger_max"))))
    matched = rules.join(cells, ["pay_key", "rate_key"]).where(F.coalesce(in_range, F.lit(False)))
    per_filter = matched.groupBy("filter_id").agg(
        F.sum("trips").alias("total_trips"), F.sum("rev").alias("rev"), F.sum("n").alias("n"))
    return filters.select("filter_id", "filter_name").join(per_filter, "filter_id", "left") \
        .select("filter_id", "filter_name",
                F.coalesce(F.col("total_trips"), F.lit(0)).cast("bigint").alias("total_trips"),
                money_value(F.col("rev")).alias("total_revenue"),
                money_mean(F.col("rev"), F.col("n")).alias("avg_fare"))


SAVED_FILTER_KPIS_SQL = R.WIDE_TRIPS_CTE + f""",
f AS (
  SELECT filter_id, filter_name, date_from, date_to, passenger_min, passenger_max,
         CASE WHEN len(payment_type_names) > 0
              THEN list_transform(payment_type_names, lambda x: lower(trim(x))) END AS pays,
         CASE WHEN len(rate_code_names) > 0
              THEN list_transform(rate_code_names, lambda x: lower(trim(x))) END AS rates
  FROM saved_filters),
kept AS (
  SELECT f.filter_id, w.total_amount
  FROM f JOIN wide w ON
       (f.date_from IS NULL OR CAST(w.tpep_pickup_datetime AS DATE) >= f.date_from)
   AND (f.date_to IS NULL OR CAST(w.tpep_pickup_datetime AS DATE) <= f.date_to)
   AND (f.passenger_min IS NULL OR w.passenger_count >= f.passenger_min)
   AND (f.passenger_max IS NULL OR w.passenger_count <= f.passenger_max)
   AND (f.pays IS NULL OR list_contains(f.pays, lower(trim(w.payment_type_name))))
   AND (f.rates IS NULL OR list_contains(f.rates, lower(trim(w.rate_code_name)))))
SELECT f.filter_id, f.filter_name, CAST(count(k.filter_id) AS BIGINT) AS total_trips,
       {R.as_double(R.money_sum('k.total_amount'))} AS total_revenue,
       {R.money_mean('k.total_amount')} AS avg_fare
FROM f LEFT JOIN kept k ON f.filter_id = k.filter_id
GROUP BY f.filter_id, f.filter_name
"""
