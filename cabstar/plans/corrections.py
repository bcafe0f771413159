"""Late records set against the trips they repeat, correct or add.

Rows equal in all 19 trip columns are one version of a trip. Versions that differ only in fare
and total belong to one trip: a correction re-issues it with other amounts. NULL equals NULL
throughout. Both steps are aggregations that combine repeats before any shuffle, so a
record sent very often costs no more than one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstar.functions import reference_sql as R
from cabstar.functions.numeric import as_money, to_double
from cabstar.operators.extract import parse_timestamps, typed_columns, typed_raw
from cabstar.operators.quantiles import exact_percentiles_by
from cabstar.schema import RAW_COLUMNS

CORRECTED_COLUMNS = ["fare_amount", "total_amount"]
TRIP_COLUMNS = [c for c in RAW_COLUMNS if c not in CORRECTED_COLUMNS]


def trip_versions(raw: DataFrame, late: DataFrame) -> DataFrame:
    """The distinct parsed rows of both inputs.

    ``first_load`` tells whether ``raw`` holds the version, and ``arrived_at`` when it was first
    received among the late rows (NULL if never).
    """
    first = typed_raw(raw).withColumns({"first_load": F.lit(True), "arrived_at": F.lit(None).cast("timestamp_ntz")})
    rest = late.select(*typed_columns(), F.lit(False).alias("first_load"), F.col("arrived_at").cast("timestamp_ntz").alias("arrived_at"))
    return parse_timestamps(first.unionByName(rest)).groupBy(*RAW_COLUMNS).agg(
        F.max("first_load").alias("first_load"), F.min("arrived_at").alias("arrived_at"))


def current_trips(versions: DataFrame) -> DataFrame:
    """One row per trip: the version first received last, how many ``versions`` there are, and ``corrected_at``.

    A version counts from its first arrival, so one that is sent again after its correction changes
    nothing. Versions of the first load come before all late ones. Ties go to the larger total
    and then to the larger fare.
    """
    received = F.when(~F.col("first_load"), F.col("arrived_at"))
    # Compared field by field; NULL is smallest.
    last = F.max(F.struct((~F.col("first_load")).alias("late"), received.alias("corrected_at"), "total_amount", "fare_amount"))
    trips = versions.groupBy(*TRIP_COLUMNS).agg(last.alias("last"), F.count(F.lit(1)).alias("versions"))
    return trips.select(*(F.col(f"last.{c}") if c in CORRECTED_COLUMNS else c for c in RAW_COLUMNS), "versions", "last.corrected_at")


def restated_revenue(versions: DataFrame) -> DataFrame:
    """What each pickup month's trips and revenue were known to be at later month ends.

    One row per pickup month and ``closing_month``: the pickup month itself, and each later month in which a
    version of one of its trips was first received. ``change`` is the revenue minus that of the row before.
    Trips without a pickup time are left out.

    Each trip adds its change in value to the months it changed in, so a month's totals are running
    sums over a few rows and no trip is read once per closing month.
    """
    pickup_month = F.trunc(F.to_date("tpep_pickup_datetime"), "month")
    received = F.when(~F.col("first_load"), F.col("arrived_at"))
    # The latest of both; a month that is NULL does not count.
    closing_month = F.greatest(pickup_month, F.trunc(F.to_date(received), "month"))
    last = F.max(F.struct(~F.col("first_load"), received, "total_amount", "fare_amount"))
    states = versions.where("tpep_pickup_datetime IS NOT NULL").groupBy(*TRIP_COLUMNS, closing_month.alias("closing_month")).agg(
        last["total_amount"].alias("total_amount"))
    earlier = Window.partitionBy(*TRIP_COLUMNS).orderBy("closing_month")
    amount = as_money("total_amount")
    before = F.lag(F.struct(amount.alias("amount"))).over(earlier)
    changes = states.select(
        pickup_month.alias("pickup_month"), "closing_month", before.isNull().cast("int").alias("trips"),
        (amount.isNotNull().cast("int") - F.coalesce(before["amount"].isNotNull(), F.lit(False)).cast("int")).alias("amounts"),
        (F.coalesce(amount, F.lit(0)) - F.coalesce(before["amount"], F.lit(0))).alias("revenue"))
    sums = ["trips", "amounts", "revenue"]
    monthly = changes.groupBy("pickup_month", "closing_month").agg(*(F.sum(c).alias(c) for c in sums))

    # A few rows per pickup month from here on. A month whose trips all came later starts with none.
    rows = Window.partitionBy("pickup_month").orderBy("closing_month")
    late_start = F.lag("closing_month").over(rows).isNull() & (F.col("closing_month") > F.col("pickup_month"))
    row = F.struct("closing_month", *sums)
    nothing = F.struct(F.col("pickup_month").alias("closing_month"), *((F.col(c) * 0).alias(c) for c in sums))
    complete = monthly.withColumn("rows", F.when(late_start, F.array(nothing, row)).otherwise(F.array(row))).select(
        "pickup_month", F.inline("rows"))
    so_far = rows.rowsBetween(Window.unboundedPreceding, 0)
    known = complete.select("pickup_month", "closing_month", F.sum("trips").over(so_far).alias("trips"), F.when(
        F.sum("amounts").over(so_far) > 0, F.sum("revenue").over(so_far)).alias("revenue"))
    return known.select("pickup_month", "closing_month", "trips", to_double(F.col("revenue")).alias("revenue"),
                        to_double(F.col("revenue") - F.lag("revenue").over(rows)).alias("change"))


def _hours_between(start: str, end: str) -> Column:
    return F.expr(f"CAST(CAST({end} - {start} AS INTERVAL SECOND) AS DECIMAL(18,6))").cast("double") / 3600


def late_arrivals(raw: DataFrame, late: DataFrame) -> DataFrame:
    """Per pickup month of the late rows: what they were, and how many hours they took to arrive.

    ``new_trips`` are trips the first load lacks, ``corrections`` further versions of trips, and
    ``resends`` all other late rows. Delays run from pickup to arrival over all late rows.
    """
    month = F.trunc(F.to_date("tpep_pickup_datetime"), "month").alias("pickup_month")
    trips = trip_versions(raw, late).groupBy(*TRIP_COLUMNS).agg(
        F.max("first_load").alias("known"), F.count_if(~F.col("first_load")).alias("late_versions"))
    kinds = trips.groupBy(month).agg(F.count_if(~F.col("known")).alias("new_trips"), F.sum("late_versions").alias("late_versions"))

    pickup = parse_timestamps(late.select("tpep_pickup_datetime", F.col("arrived_at").cast("timestamp_ntz").alias("arrived_at")),
                              ["tpep_pickup_datetime"])
    delays = pickup.select(month, _hours_between("tpep_pickup_datetime", "arrived_at").alias("delay"))
    rows = delays.groupBy("pickup_month").agg(F.count(F.lit(1)).alias("late_records"), F.min("delay").alias("min_delay_hours"),
                                              F.max("delay").alias("max_delay_hours"))
    middle = exact_percentiles_by(delays, ["pickup_month"], "delay", [0.5, 0.9, 0.99])

    def by_month(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        renamed = right.withColumnRenamed("pickup_month", "other_month")
        return left.join(renamed, left["pickup_month"].eqNullSafe(renamed["other_month"]), how).drop("other_month")

    new, versions = F.col("new_trips"), F.col("late_versions")
    value = F.col("values")
    return by_month(by_month(rows, kinds, "inner"), middle, "left").select(
        "pickup_month", "late_records", "new_trips", (versions - new).alias("corrections"),
        (F.col("late_records") - versions).alias("resends"), "min_delay_hours", value[0].alias("median_delay_hours"),
        value[1].alias("p90_delay_hours"), value[2].alias("p99_delay_hours"), "max_delay_hours").orderBy("pickup_month")


_RAW, _TRIP = ", ".join(RAW_COLUMNS), ", ".join(TRIP_COLUMNS)
_VERSIONS = R.wide_trips_cte(f"(SELECT {_RAW}, NULL::TIMESTAMP AS arrived_at, 1 AS first_load FROM taxi_trips "
                             f"UNION ALL SELECT {_RAW}, arrived_at, 0 FROM late_trips)")
# The common table expression ``parsed`` with the two further columns.
_PARSED = _VERSIONS.split("),\nstaged")[0].replace("SELECT\n", "SELECT arrived_at, first_load,\n", 1) + ")"

CURRENT_TRIPS_SQL = _PARSED + f""",
v AS (SELECT {_RAW}, max(first_load) AS first_load, min(arrived_at) AS arrived_at FROM parsed GROUP BY {_RAW}),
r AS (SELECT *, count(*) OVER (PARTITION BY {_TRIP}) AS versions,
             row_number() OVER (PARTITION BY {_TRIP} ORDER BY first_load, arrived_at DESC NULLS LAST,
                                total_amount DESC NULLS LAST, fare_amount DESC NULLS LAST) AS place FROM
      (SELECT * REPLACE (CASE WHEN first_load = 0 THEN arrived_at END AS arrived_at) FROM v))
SELECT {_RAW}, versions, arrived_at AS corrected_at FROM r WHERE place = 1
"""

LATE_ARRIVALS_SQL = _PARSED + f""",
l AS (SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS m, count(*) AS n,
             list(epoch_us(arrived_at) - epoch_us(tpep_pickup_datetime)) AS d FROM parsed WHERE first_load = 0 GROUP BY 1),
t AS (SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS m, * FROM
      (SELECT DISTINCT {_RAW} FROM parsed WHERE first_load = 0 EXCEPT SELECT {_RAW} FROM parsed WHERE first_load = 1)),
n AS (SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS m, * FROM
      (SELECT DISTINCT {_TRIP} FROM parsed WHERE first_load = 0 EXCEPT SELECT {_TRIP} FROM parsed WHERE first_load = 1)),
c AS (SELECT m, n, d, (SELECT count(*) FROM n WHERE n.m IS NOT DISTINCT FROM l.m) AS new_trips,
             (SELECT count(*) FROM t WHERE t.m IS NOT DISTINCT FROM l.m) AS versions FROM l)
SELECT m AS pickup_month, n AS late_records, new_trips, versions - new_trips AS corrections, n - versions AS resends,
       list_min(d) / 3.6e9 AS min_delay_hours, list_aggregate(d, 'quantile_cont', 0.5) / 3.6e9 AS median_delay_hours,
       list_aggregate(d, 'quantile_cont', 0.9) / 3.6e9 AS p90_delay_hours,
       list_aggregate(d, 'quantile_cont', 0.99) / 3.6e9 AS p99_delay_hours, list_max(d) / 3.6e9 AS max_delay_hours FROM c
"""

# Picks each trip's version anew for every closing month.
RESTATED_REVENUE_SQL = _PARSED + f""",
v AS (SELECT {_RAW}, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month, max(first_load) AS first_load,
             CASE WHEN max(first_load) = 0 THEN min(arrived_at) END AS received
      FROM parsed WHERE tpep_pickup_datetime IS NOT NULL GROUP BY {_RAW}),
c AS (SELECT pickup_month, pickup_month AS closing_month FROM v UNION
      SELECT pickup_month, CAST(date_trunc('month', received) AS DATE) FROM v WHERE received >= pickup_month + INTERVAL 1 MONTH),
k AS (SELECT c.closing_month, v.*, row_number() OVER (
               PARTITION BY c.closing_month, {', '.join('v.' + c for c in TRIP_COLUMNS)}
               ORDER BY first_load, received DESC NULLS LAST, total_amount DESC NULLS LAST, fare_amount DESC NULLS LAST) AS place
      FROM c JOIN v ON v.pickup_month = c.pickup_month AND (received IS NULL OR received < c.closing_month + INTERVAL 1 MONTH)),
t AS (SELECT c.pickup_month, c.closing_month, count(k.place) AS trips, {R.money_sum('k.total_amount')} AS revenue
      FROM c LEFT JOIN k ON k.pickup_month = c.pickup_month AND k.closing_month = c.closing_month AND k.place = 1 GROUP BY 1, 2)
SELECT pickup_month, closing_month, trips, {R.as_double('revenue')} AS revenue,
       {R.as_double('revenue - lag(revenue) OVER (PARTITION BY pickup_month ORDER BY closing_month)')} AS change FROM t
"""
