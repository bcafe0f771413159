"""The quality checks scored per pickup month, so that a drop can be traced to its month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstar.functions import reference_sql as R
from cabstar.functions.numeric import percent, round_value
from cabstar.functions.timeparse import is_invalid_time_text
from cabstar.operators.extract import parse_timestamps, typed_raw
from cabstar.plans.quality import FAIL, PASS, distance_rules, revenue_rules
from cabstar.schema import RAW_COLUMNS, TIME_COLUMNS

# Check, type, and the least score to pass in percent; the uniqueness check must pass strictly above it.
CHECKS = [("fact_table_nulls", "completeness", 95), ("datetime_dim_nulls", "completeness", 95),
          ("duplicate_detection", "uniqueness", 99), ("revenue_validation", "validation", 99),
          ("distance_validation", "validation", 99), ("type_validation", "validation", 99)]


def _violations(rules: dict[str, Column]) -> Column:
    return sum((F.count_if(F.coalesce(rule, F.lit(False))) for rule in rules.values()), F.lit(0))


def quality_by_month(raw: DataFrame) -> DataFrame:
    """One row per pickup month (NULL without one) and check, with its score and the change since the month before.

    ``checked_rows`` are raw rows for type_validation and duplicate_detection, distinct time pairs for
    datetime_dim_nulls, and distinct parsed rows for the others. Repeated rows are folded first, so one
    shuffle of distinct rows serves all checks.
    """
    month = F.trunc(F.to_date("tpep_pickup_datetime"), "month").alias("month")
    typed = typed_raw(raw)
    invalid = sum((is_invalid_time_text(c).cast("int") for c in TIME_COLUMNS), F.lit(0))
    distinct = parse_timestamps(typed.withColumn("invalid", invalid)).groupBy(*RAW_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.sum("invalid").alias("invalid"))
    rows = distinct.groupBy(month).agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("trips"), F.sum("invalid").alias("invalid"),
        (F.count_if(F.col("total_amount").isNull()) + F.count_if(F.col("fare_amount").isNull())).alias("nulls"),
        _violations(revenue_rules()).alias("revenue"), _violations(distance_rules()).alias("distance"))
    pairs = parse_timestamps(typed.select(*TIME_COLUMNS)).distinct().groupBy(month.alias("pair_month")).agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("tpep_pickup_datetime").isNull()).alias("no_pickup"))
    counted = {"fact_table_nulls": ("trips", "nulls"), "datetime_dim_nulls": ("pairs", "no_pickup"),
               "duplicate_detection": ("rows", F.col("rows") - F.col("trips")), "revenue_validation": ("trips", "revenue"),
               "distance_validation": ("trips", "distance"), "type_validation": ("rows", "invalid")}
    checks = F.inline(F.array(*[F.struct(
        F.lit(name).alias("check"), F.lit(kind).alias("type"), F.col(counted[name][0]).alias("checked_rows"),
        (F.col(counted[name][1]) if isinstance(counted[name][1], str) else counted[name][1]).cast("long").alias("problems"),
        F.lit(least).alias("least")) for name, kind, least in CHECKS]))
    both = rows.join(pairs, F.col("month").eqNullSafe(F.col("pair_month")))
    good = (F.col("checked_rows") - F.col("problems")) * 100
    limit = F.col("least") * F.col("checked_rows")
    passed = F.when(F.col("type") == "uniqueness", good > limit).otherwise(good >= limit)
    scored = both.select("month", checks).withColumns({
        "score": percent(F.col("checked_rows") - F.col("problems"), F.col("checked_rows")), "status": F.when(passed, PASS).otherwise(FAIL)})
    # A few rows per month.
    before = F.lag("score").over(Window.partitionBy("check", F.col("month").isNull()).orderBy("month"))
    return scored.select("month", "check", "type", "checked_rows", "problems", "score", "status",
                         round_value(F.col("score") - before).alias("score_change")).orderBy("month", "check")


def _quality_by_month_sql() -> str:
    month = "CAST(date_trunc('month', tpep_pickup_datetime) AS DATE)"
    invalid = " + ".join(f"CAST({c} IS NOT NULL AND ({R.parse_time(c)}) IS NULL AS INT)" for c in TIME_COLUMNS)

    def times(rules: str) -> str:
        return " + ".join(f"count(*) FILTER ({rule})" for rule in rules.split(", "))

    parts = {
        "fact_table_nulls": f"SELECT {month} AS month, count(*) AS n, {times('total_amount IS NULL, fare_amount IS NULL')} AS p FROM staged GROUP BY 1",
        "datetime_dim_nulls": f"SELECT {month} AS month, count(*) AS n, count(*) - count(tpep_pickup_datetime) AS p "
                              f"FROM (SELECT DISTINCT {', '.join(TIME_COLUMNS)} FROM staged) GROUP BY 1",
        "duplicate_detection": f"SELECT r.month, r.n, r.n - s.n AS p FROM (SELECT {month} AS month, count(*) AS n FROM parsed GROUP BY 1) r "
                               f"JOIN (SELECT {month} AS month, count(*) AS n FROM staged GROUP BY 1) s ON r.month IS NOT DISTINCT FROM s.month",
        "revenue_validation": f"SELECT {month} AS month, count(*) AS n, {times('total_amount < 0, total_amount > 1000, fare_amount < 0')} AS p FROM staged GROUP BY 1",
        "distance_validation": f"SELECT {month} AS month, count(*) AS n, {times('trip_distance < 0, trip_distance > 100')} AS p FROM staged GROUP BY 1",
        "type_validation": f"SELECT CAST(date_trunc('month', {R.parse_time('tpep_pickup_datetime')}) AS DATE) AS month, count(*) AS n, "
                           f"CAST(sum({invalid}) AS BIGINT) AS p FROM taxi_trips GROUP BY 1"}
    rows = " UNION ALL ".join(f"SELECT '{name}' AS \"check\", '{kind}' AS type, {least} AS least, month, n, p FROM ({parts[name]})"
                              for name, kind, least in CHECKS)
    return R.WIDE_TRIPS_CTE + f""", c AS ({rows}), s AS (
SELECT month, "check", type, n AS checked_rows, p AS problems, {R.percent('n - p', 'n')} AS score,
       CASE WHEN (n - p) * 100 > least * n OR (type <> 'uniqueness' AND (n - p) * 100 = least * n) THEN 'PASS' ELSE 'FAIL' END AS status FROM c)
SELECT *, {R.round_value('score - lag(score) OVER (PARTITION BY "check", month IS NULL ORDER BY month)')} AS score_change FROM s
"""


QUALITY_BY_MONTH_SQL = _quality_by_month_sql()
