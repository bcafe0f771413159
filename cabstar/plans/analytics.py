"""Advanced analytics: statistics, percentiles, trends, outliers, segments.

Every function takes the wide trip rows. Windows only ever run over grouped
results (days, weeks, labels), never over trips, so an unpartitioned window
sees at most a few thousand rows. Statistics that need a global figure first
(outlier bounds, histogram edges) read it through a scalar subquery, which
Spark computes once and feeds to the scan as a constant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstar.functions import reference_sql as R
from cabstar.functions.calendar import day_of, month_start, week_start
from cabstar.functions.labels import weekday_name
from cabstar.functions.numeric import (money_mean, money_percent, money_sum, money_value,
                                       percent, round_value)
from cabstar.operators.quantiles import exact_percentiles
from cabstar.plans.reports import ONE, timed_trips

# Percentile rows reported for trip value: (label, fraction).
PERCENTILES = [
    ("P10", 0.10),
    ("P25", 0.25),
    ("P50 (Median)", 0.50),
    ("P75", 0.75),
    ("P90", 0.90),
    ("P95", 0.95),
    ("P99", 0.99),
]



def whole_frame() -> Window:
    """A window over all rows of a (small, already grouped) result."""
    return Window.partitionBy()


def revenue_statistics(trips: DataFrame) -> DataFrame:
    """Count, sum, mean, sample deviation, extremes, median and quartiles of trip value.

    The quartiles come from :func:`cabstar.operators.quantiles.exact_percentiles`,
    which ranks the distinct values across the cluster, through a scalar
    subquery.
    """
    q = exact_percentiles(trips, "total_amount", [0.5, 0.25, 0.75]).scalar()
    g = trips.agg(
        F.count(ONE).alias("total_trips"),
        money_sum("total_amount").alias("rev"), F.count("total_amount").alias("n"),
        F.stddev_samp("total_amount").alias("sd"),
        F.min("total_amount").alias("mn"), F.max("total_amount").alias("mx"))
    return g.withColumn("q", q).select(
        "total_trips",
        money_value(F.col("rev")).alias("total_revenue"),
        money_mean(F.col("rev"), F.col("n")).alias("mean_revenue"),
        round_value("sd").alias("std_dev_revenue"),
        round_value("mn").alias("min_revenue"),
        round_value("mx").alias("max_revenue"),
        round_value(F.col("q")[0]).alias("median_revenue"),
        round_value(F.col("q")[1]).alias("q1_revenue"),
        round_value(F.col("q")[2]).alias("q3_revenue"))


REVENUE_STATISTICS_SQL = R.WIDE_TRIPS_CTE + f"""
SELECT CAST(count(*) AS BIGINT) AS total_trips,
       {R.as_double(R.money_sum('total_amount'))} AS total_revenue,
       {R.money_mean('total_amount')} AS mean_revenue,
       {R.round_value('stddev_samp(total_amount)')} AS std_dev_revenue,
       {R.round_value('min(total_amount)')} AS min_revenue,
       {R.round_value('max(total_amount)')} AS max_revenue,
       {R.round_value('quantile_cont(total_amount, 0.5)')} AS median_revenue,
       {R.round_value('quantile_cont(total_amount, 0.25)')} AS q1_revenue,
       {R.round_value('quantile_cont(total_amount, 0.75)')} AS q3_revenue
FROM wide
"""


def _percentile_rows(values: F.Column) -> F.Column:
    return F.inline(F.array(*[
        F.struct(F.lit(label).alias("percentile"), values[i].alias("value"))
        for i, (label, _) in enumerate(PERCENTILES)]))


def revenue_percentiles(trips: DataFrame) -> DataFrame:
    """Exact continuous percentiles P10..P99 of trip value, one row each."""
    fractions = [p for _, p in PERCENTILES]
    g = exact_percentiles(trips, "total_amount", fractions)
    return g.select(_percentile_rows(F.col("values")))


REVENUE_PERCENTILES_SQL = R.WIDE_TRIPS_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{label}' AS percentile, quantile_cont(total_amount, {p}) AS value FROM wide"
    for label, p in PERCENTILES) + "\n"


def approx_revenue_percentiles(trips: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Approximate percentiles P10..P99 of trip value within ``rank_error``.

    Uses a mergeable quantile sketch whose memory does not grow with the data.
    Spark's accuracy parameter bounds the rank error by 1 / accuracy; it is set
    a hundred times tighter than asked, which costs little and leaves margin.
    Each value returned is one of the trip values.
    """
    accuracy = max(100, int(round(100.0 / rank_error)))
    fractions = [p for _, p in PERCENTILES]
    g = trips.agg(F.percentile_approx("total_amount", fractions, accuracy).alias("v"))
    return g.select(_percentile_rows(F.col("v")))


def daily_moving_average(trips: DataFrame, windows: tuple[int, int] = (7, 30)) -> DataFrame:
    """Daily trips and revenue with trailing moving averages of daily revenue.

    The windows count rows (dates present), not calendar days.
    """
    daily = timed_trips(trips).groupBy(day_of("tpep_pickup_datetime").alias("trip_date")).agg(
        F.count(ONE).alias("trips"), money_sum("total_amount").alias("rev"))
    order = Window.orderBy("trip_date")
    cols = ["trip_date", "trips", money_value(F.col("rev")).alias("daily_revenue")]
    for size, name in zip(windows, ("moving_avg_7days", "moving_avg_30days")):
        frame = order.rowsBetween(-(size - 1), 0)
        cols.append(money_mean(F.sum("rev").over(frame), F.count("rev").over(frame)).alias(name))
    return daily.select(*cols).orderBy("trip_date")


def _trailing_mean_sql(size: int) -> str:
    frame = f"OVER (ORDER BY trip_date ROWS BETWEEN {size - 1} PRECEDING AND CURRENT ROW)"
    return R.ratio(f"(sum(rev) {frame}) * 100", f"(count(rev) {frame}) * 100")


DAILY_MOVING_AVERAGE_SQL = R.WIDE_TRIPS_CTE + f""",
daily AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, count(*) AS trips,
         {R.money_sum('total_amount')} AS rev
  FROM wide WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1)
SELECT trip_date, CAST(trips AS BIGINT) AS trips, CAST(rev AS DOUBLE) AS daily_revenue,
       {_trailing_mean_sql(7)} AS moving_avg_7days,
       {_trailing_mean_sql(30)} AS moving_avg_30days
FROM daily ORDER BY trip_date
"""


def weekly_growth(trips: DataFrame) -> DataFrame:
    """Weekly trips and revenue against the preceding week row, with growth %."""
    weekly = timed_trips(trips).groupBy(week_start("tpep_pickup_datetime").alias("week_start")) \
        .agg(F.count(ONE).alias("trips"), money_sum("total_amount").alias("rev"))
    prev = F.lag("rev").over(Window.orderBy("week_start"))
    return weekly.select(
        "week_start", "trips", money_value(F.col("rev")).alias("weekly_revenue"),
        money_value(prev).alias("prev_week_revenue"),
        money_percent(F.col("rev") - prev, prev).alias("wow_growth_pct"),
    ).orderBy("week_start")


WEEKLY_GROWTH_SQL = R.WIDE_TRIPS_CTE + f""",
weekly AS (
  SELECT date_trunc('week', tpep_pickup_datetime) AS week_start, count(*) AS trips,
         {R.money_sum('total_amount')} AS rev
  FROM wide WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1),
lagged AS (SELECT *, lag(rev) OVER (ORDER BY week_start) AS prev FROM weekly)
SELECT CAST(week_start AS TIMESTAMP) AS week_start, CAST(trips AS BIGINT) AS trips,
       CAST(rev AS DOUBLE) AS weekly_revenue, CAST(prev AS DOUBLE) AS prev_week_revenue,
       {R.money_percent('(rev - prev)', 'prev')} AS wow_growth_pct
FROM lagged ORDER BY week_start
"""


def payment_cohorts(trips: DataFrame) -> DataFrame:
    """Trips and revenue per payment label and pickup month.

    Trips are counted by trip_id; the id is unique per trip, so this equals a
    distinct count without the extra shuffle a distinct count would need.
    """
    t = timed_trips(trips).where(F.col("payment_type_name").isNotNull())
    g = t.groupBy("payment_type_name", month_start("tpep_pickup_datetime").alias("cohort_month")) \
        .agg(F.count("trip_id").alias("trips"), money_sum("total_amount").alias("rev"))
    return g.select("payment_type_name", "cohort_month", "trips",
                    money_value(F.col("rev")).alias("cohort_revenue")) \
        .orderBy("cohort_month", "payment_type_name")


PAYMENT_COHORTS_SQL = R.WIDE_TRIPS_CTE + f"""
SELECT payment_type_name, date_trunc('month', tpep_pickup_datetime) AS cohort_month,
       CAST(count(*) AS BIGINT) AS trips,
       {R.as_double(R.money_sum('total_amount'))} AS cohort_revenue
FROM wide WHERE tpep_pickup_datetime IS NOT NULL AND payment_type_name IS NOT NULL
GROUP BY 1, 2 ORDER BY 2, 1
"""


def _pearson(y: str, x: str) -> F.Column:
    """Pearson coefficient over rows where both are non-NULL; NULL for fewer
    than two rows or a constant variable."""
    return F.try_divide(F.regr_sxy(F.col(y), F.col(x)),
                        F.sqrt(F.regr_sxx(F.col(y), F.col(x)) * F.regr_syy(F.col(y), F.col(x))))


def correlations(trips: DataFrame) -> DataFrame:
    """Pearson correlations of distance with value, passengers with value and
    distance with tip, to four places."""
    t = trips.where(F.col("trip_distance").isNotNull() & F.col("passenger_count").isNotNull())
    return t.agg(
        round_value(_pearson("total_amount", "trip_distance"), 4).alias("distance_revenue_correlation"),
        round_value(_pearson("total_amount", "passenger_count"), 4).alias("passenger_revenue_correlation"),
        round_value(_pearson("tip_amount", "trip_distance"), 4).alias("distance_tip_correlation"))


def _pearson_sql(y: str, x: str) -> str:
    return (f"CASE WHEN regr_sxx({y}, {x}) * regr_syy({y}, {x}) > 0 THEN "
            f"regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END")


REVENUE_CORRELATIONS_SQL = R.WIDE_TRIPS_CTE + f"""
SELECT {R.round_value(_pearson_sql('total_amount', 'trip_distance'), 4)} AS distance_revenue_correlation,
       {R.round_value(_pearson_sql('total_amount', 'passenger_count'), 4)} AS passenger_revenue_correlation,
       {R.round_value(_pearson_sql('tip_amount', 'trip_distance'), 4)} AS distance_tip_correlation
FROM wide WHERE trip_distance IS NOT NULL AND passenger_count IS NOT NULL
"""


def revenue_outliers(trips: DataFrame, k: float = 3.0, n: int = 50) -> DataFrame:
    """Trips whose value lies strictly beyond mean ± k sample deviations.

    The bounds come from a scalar subquery over the same trips. The top ``n``
    by value (ties by trip_id) are kept with a per-task top-n and a merge, so
    no task sorts the outliers as a whole.
    """
    stats = trips.agg(F.avg("total_amount").alias("m"), F.stddev_samp("total_amount").alias("s"))
    bounds = stats.select(F.struct((F.col("m") + F.lit(k) * F.col("s")).alias("hi"),
                                   (F.col("m") - F.lit(k) * F.col("s")).alias("lo"))).scalar()
    # Bound once as a column, so the statistics are computed by one subquery.
    with_bounds = trips.select("trip_id", "tpep_pickup_datetime", "trip_distance",
                               "total_amount", bounds.alias("bounds"))
    total = F.col("total_amount")
    kind = F.when(total > F.col("bounds.hi"), F.lit("High Outlier")) \
        .when(total < F.col("bounds.lo"), F.lit("Low Outlier"))
    out = with_bounds.select("trip_id", "tpep_pickup_datetime", "trip_distance", "total_amount",
                             kind.alias("outlier_type")).where(F.col("outlier_type").isNotNull())
    return out.orderBy(F.col("total_amount").desc(), F.col("trip_id").asc()).limit(n)


SEGMENT_HIGH = "High Value (>= $50)"
SEGMENT_MEDIUM = "Medium Value ($20-$50)"
SEGMENT_LOW = "Low Value (< $20)"


def revenue_segments(trips: DataFrame, bounds: tuple[float, float] = (20.0, 50.0)) -> DataFrame:
    """Trips, revenue, mean value and share of trips per value segment."""
    low, high = bounds
    total = F.col("total_amount")
    segment = F.when(total >= high, SEGMENT_HIGH).when(total >= low, SEGMENT_MEDIUM) \
        .otherwise(SEGMENT_LOW)
    g = trips.groupBy(segment.alias("revenue_segment")).agg(
        F.count(ONE).alias("trip_count"), money_sum("total_amount").alias("rev"),
        F.count("total_amount").alias("n"))
    return g.select(
        "revenue_segment", "trip_count",
        money_value(F.col("rev")).alias("segment_revenue"),
        money_mean(F.col("rev"), F.col("n")).alias("avg_revenue"),
        percent(F.col("trip_count"), F.sum("trip_count").over(whole_frame())).alias("pct_of_trips"),
    ).orderBy(F.col("segment_revenue").desc_nulls_last(), "revenue_segment")


REVENUE_SEGMENTS_SQL = R.WIDE_TRIPS_CTE + f""",
seg AS (
  SELECT CASE WHEN total_amount >= 50 THEN '{SEGMENT_HIGH}'
              WHEN total_amount >= 20 THEN '{SEGMENT_MEDIUM}'
              ELSE '{SEGMENT_LOW}' END AS revenue_segment, total_amount
  FROM wide),
g AS (
  SELECT revenue_segment, count(*) AS trip_count, {R.money_sum('total_amount')} AS rev,
         count(total_amount) AS n
  FROM seg GROUP BY 1)
SELECT revenue_segment, CAST(trip_count AS BIGINT) AS trip_count,
       CAST(rev AS DOUBLE) AS segment_revenue,
       {R.ratio('rev * 100', 'n * 100')} AS avg_revenue,
       {R.percent('trip_count', 'sum(trip_count) OVER ()')} AS pct_of_trips
FROM g ORDER BY segment_revenue DESC NULLS LAST, revenue_segment
"""


def mean_tip_percentage(fare: str = "fare_amount", tip: str = "tip_amount") -> F.Column:
    """100 × the mean of tip / fare over trips with both set and a non-zero fare."""
    return round_value(F.avg(F.try_divide(F.col(tip), F.col(fare))) * F.lit(100))


MEAN_TIP_PERCENTAGE_SQL_EXPR = R.round_value(
    "avg(CASE WHEN fare_amount <> 0 THEN tip_amount / fare_amount END) * 100")


def payment_comparison(trips: DataFrame) -> DataFrame:
    """Payment labels by trips, revenue, mean value, mean tip, mean tip % and share."""
    t = trips.where(F.col("payment_type_name").isNotNull())
    g = t.groupBy("payment_type_name").agg(
        F.count(ONE).alias("trips"),
        money_sum("total_amount").alias("rev"), F.count("total_amount").alias("n"),
        money_sum("tip_amount").alias("tip"), F.count("tip_amount").alias("n_tip"),
        mean_tip_percentage().alias("avg_tip_percentage"))
    return g.select(
        "payment_type_name", "trips",
        money_value(F.col("rev")).alias("total_revenue"),
        money_mean(F.col("rev"), F.col("n")).alias("avg_revenue"),
        money_mean(F.col("tip"), F.col("n_tip")).alias("avg_tip"),
        "avg_tip_percentage",
        percent(F.col("trips"), F.sum("trips").over(whole_frame())).alias("market_share_pct"),
    ).orderBy(F.col("total_revenue").desc_nulls_last(), "payment_type_name")


PAYMENT_COMPARISON_SQL = R.WIDE_TRIPS_CTE + f""",
g AS (
  SELECT payment_type_name, count(*) AS trips,
         {R.money_sum('total_amount')} AS rev, count(total_amount) AS n,
         {R.money_sum('tip_amount')} AS tip, count(tip_amount) AS n_tip,
         {MEAN_TIP_PERCENTAGE_SQL_EXPR} AS avg_tip_percentage
  FROM wide WHERE payment_type_name IS NOT NULL GROUP BY 1)
SELECT payment_type_name, CAST(trips AS BIGINT) AS trips, CAST(rev AS DOUBLE) AS total_revenue,
       {R.ratio('rev * 100', 'n * 100')} AS avg_revenue,
       {R.ratio('tip * 100', 'n_tip * 100')} AS avg_tip,
       avg_tip_percentage,
       {R.percent('trips', 'sum(trips) OVER ()')} AS market_share_pct
FROM g ORDER BY total_revenue DESC NULLS LAST, payment_type_name
"""


def _plain2(value: F.Column) -> F.Column:
    """A number as plain text with exactly two decimals (no exponent, no grouping)."""
    return value.cast("decimal(38,2)").cast("string")


def kpi_summary(trips: DataFrame) -> DataFrame:
    """Five headline figures as text rows (metric, value)."""
    g = trips.agg(
        money_sum("total_amount").alias("rev"), F.count("total_amount").alias("n"),
        F.count(ONE).alias("trips"), money_sum("tip_amount").alias("tips"),
        mean_tip_percentage().alias("tip_pct"))
    rows = [
        ("Total Revenue", _plain2(F.col("rev"))),
        ("Total Trips", F.col("trips").cast("string")),
        ("Average Trip Value", _plain2(money_mean(F.col("rev"), F.col("n")))),
        ("Total Tips", _plain2(F.col("tips"))),
        ("Average Tip Percentage", F.concat(_plain2(F.col("tip_pct")), F.lit("%"))),
    ]
    return g.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("metric"), value.alias("value")) for name, value in rows])))


def _plain2_sql(expr: str) -> str:
    return f"CAST(CAST({expr} AS DECIMAL(38,2)) AS VARCHAR)"


KPI_SUMMARY_SQL = R.WIDE_TRIPS_CTE + f""",
g AS (
  SELECT {R.money_sum('total_amount')} AS rev, count(total_amount) AS n, count(*) AS trips,
         {R.money_sum('tip_amount')} AS tips, {MEAN_TIP_PERCENTAGE_SQL_EXPR} AS tip_pct
  FROM wide)
SELECT 'Total Revenue' AS metric, {_plain2_sql('rev')} AS value FROM g
UNION ALL SELECT 'Total Trips', CAST(trips AS VARCHAR) FROM g
UNION ALL SELECT 'Average Trip Value', {_plain2_sql(R.ratio('rev * 100', 'n * 100'))} FROM g
UNION ALL SELECT 'Total Tips', {_plain2_sql('tips')} FROM g
UNION ALL SELECT 'Average Tip Percentage', {_plain2_sql('tip_pct')} || '%' FROM g
"""


def _hourly(trips: DataFrame) -> DataFrame:
    return timed_trips(trips).groupBy(F.hour("tpep_pickup_datetime").alias("pick_hour"))


def peak_hours(trips: DataFrame) -> DataFrame:
    """Trips, revenue, mean value and share of trips per pickup hour, busiest first."""
    g = _hourly(trips).agg(F.count(ONE).alias("trips"), money_sum("total_amount").alias("rev"),
                           F.count("total_amount").alias("n"))
    return g.select(
        "pick_hour", "trips", money_value(F.col("rev")).alias("revenue"),
        money_mean(F.col("rev"), F.col("n")).alias("avg_fare"),
        percent(F.col("trips"), F.sum("trips").over(whole_frame())).alias("pct_of_total_trips"),
    ).orderBy(F.col("trips").desc(), F.col("pick_hour").asc())


PEAK_HOURS_SQL = R.WIDE_TRIPS_CTE + f""",
g AS (
  SELECT CAST(hour(tpep_pickup_datetime) AS INT) AS pick_hour, count(*) AS trips,
         {R.money_sum('total_amount')} AS rev, count(total_amount) AS n
  FROM wide WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1)
SELECT pick_hour, CAST(trips AS BIGINT) AS trips, CAST(rev AS DOUBLE) AS revenue,
       {R.ratio('rev * 100', 'n * 100')} AS avg_fare,
       {R.percent('trips', 'sum(trips) OVER ()')} AS pct_of_total_trips
FROM g ORDER BY trips DESC, pick_hour
"""


def weekday_patterns(trips: DataFrame) -> DataFrame:
    """Trips, revenue and mean value per pickup weekday, Sunday to Saturday."""
    g = timed_trips(trips).groupBy(F.dayofweek("tpep_pickup_datetime").alias("dow")).agg(
        F.count(ONE).alias("trips"), money_sum("total_amount").alias("rev"),
        F.count("total_amount").alias("n"))
    return g.orderBy("dow").select(
        weekday_name("dow").alias("day_of_week"), "trips",
        money_value(F.col("rev")).alias("revenue"),
        money_mean(F.col("rev"), F.col("n")).alias("avg_fare"))


WEEKDAY_PATTERNS_SQL = R.WIDE_TRIPS_CTE + f""",
g AS (
  SELECT dayofweek(tpep_pickup_datetime) + 1 AS dow, count(*) AS trips,
         {R.money_sum('total_amount')} AS rev, count(total_amount) AS n
  FROM wide WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1)
SELECT {R.weekday_label('dow')} AS day_of_week, CAST(trips AS BIGINT) AS trips,
       CAST(rev AS DOUBLE) AS revenue, {R.ratio('rev * 100', 'n * 100')} AS avg_fare
FROM g ORDER BY dow
"""


def top_rate_codes(trips: DataFrame, n: int = 5) -> DataFrame:
    """Rate-code labels ranked by revenue; ties share a rank, so more than n
    rows can come back."""
    t = trips.where(F.col("rate_code_name").isNotNull())
    g = t.groupBy("rate_code_name").agg(F.count(ONE).alias("trips"),
                                        money_sum("total_amount").alias("rev"))
    ranked = g.withColumn("revenue_rank",
                          F.rank().over(Window.orderBy(F.col("rev").desc_nulls_last())))
    return ranked.where(F.col("revenue_rank") <= n).select(
        "rate_code_name", "trips", money_value(F.col("rev")).alias("revenue"),
        F.col("revenue_rank").cast("int").alias("revenue_rank"),
    ).orderBy("revenue_rank", "rate_code_name")


TOP_RATE_CODES_SQL = R.WIDE_TRIPS_CTE + f""",
g AS (
  SELECT rate_code_name, count(*) AS trips, {R.money_sum('total_amount')} AS rev
  FROM wide WHERE rate_code_name IS NOT NULL GROUP BY 1),
r AS (SELECT *, rank() OVER (ORDER BY rev DESC NULLS LAST) AS revenue_rank FROM g)
SELECT rate_code_name, CAST(trips AS BIGINT) AS trips, CAST(rev AS DOUBLE) AS revenue,
       CAST(revenue_rank AS INT) AS revenue_rank
FROM r WHERE revenue_rank <= 5 ORDER BY revenue_rank, rate_code_name
"""
