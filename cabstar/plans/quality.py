"""Data-quality checks, the overall score and the JSON quality report.

Each check is one aggregation pass that yields a single row: ``check``,
``type``, ``status`` (PASS or FAIL), ``score`` and ``details`` (counts as
text). Scores follow the formulas of the report exactly: completeness and
validation subtract NULL *cells* and *violations*, not rows, so one row can
count more than once and a score can fall below zero.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabstar.functions import reference_sql as R
from cabstar.functions.numeric import money_mean, money_sum, money_value, round_value
from cabstar.functions.timeparse import is_invalid_time_text
from cabstar.operators.keys import with_row_key
from cabstar.operators.star import DIMENSIONS
from cabstar.schema import TIME_COLUMNS
from cabstar.sources.files import json_report_sink

CHECK_SCHEMA = T.StructType([
    T.StructField("check", T.StringType(), False),
    T.StructField("type", T.StringType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("score", T.DoubleType(), True),
    T.StructField("details", T.MapType(T.StringType(), T.StringType()), True),
])

PROFILE_SCHEMA = T.StructType([
    T.StructField("total_trips", T.LongType(), True),
    T.StructField("total_revenue", T.DoubleType(), True),
    T.StructField("avg_revenue", T.DoubleType(), True),
    T.StructField("min_revenue", T.DoubleType(), True),
    T.StructField("max_revenue", T.DoubleType(), True),
    T.StructField("avg_distance", T.DoubleType(), True),
    T.StructField("avg_tip", T.DoubleType(), True),
])

REPORT_SCHEMA = T.StructType([
    T.StructField("timestamp", T.StringType(), False),
    T.StructField("checks", T.ArrayType(CHECK_SCHEMA), False),
    T.StructField("overall_score", T.DoubleType(), True),
    T.StructField("status", T.StringType(), False),
    T.StructField("profile", PROFILE_SCHEMA, True),
])

PASS, FAIL, WARNING = "PASS", "FAIL", "WARNING"


class QualityCheckFailed(RuntimeError):
    """The quality report's overall status is FAIL."""


def _check_struct(name: str, kind: str, score: Column, passed: Column,
                  details: dict[str, Column]) -> Column:
    detail_map = F.create_map(*[x for k, v in details.items()
                                for x in (F.lit(k), v.cast("string"))])
    return F.struct(F.lit(name).alias("check"), F.lit(kind).alias("type"),
                    F.when(passed, PASS).otherwise(FAIL).alias("status"),
                    score.cast("double").alias("score"), detail_map.alias("details"))


def _share_score(rows: Column, bad: Column) -> Column:
    """100 × (rows − bad) / rows, or 0 for an empty table."""
    return F.when(rows > 0, (rows - bad) * F.lit(100.0) / rows).otherwise(F.lit(0.0))


@dataclass
class Check:
    """One scored check: the aggregates it needs, and how those aggregates
    become its result row. Several checks over the same table share one scan."""

    name: str
    aggregates: list[Column]
    row: Callable[[], Column]


def completeness_check(cols: Sequence[str], name: str, min_score: float = 95.0) -> Check:
    """Completeness: rows minus NULL cells in ``cols``, as a share of rows."""
    p = f"{name}__"
    aggs = [F.count(F.lit(1)).alias(p + "rows")] + \
        [F.count_if(F.col(c).isNull()).alias(f"{p}null_{i}") for i, c in enumerate(cols)]

    def row() -> Column:
        rows = F.col(p + "rows")
        nulls = sum((F.col(f"{p}null_{i}") for i in range(len(cols))), F.lit(0))
        score = _share_score(rows, nulls)
        details = {"total_rows": rows, "null_cells": nulls}
        details.update({f"null_{c}": F.col(f"{p}null_{i}") for i, c in enumerate(cols)})
        return _check_struct(name, "completeness", score, score >= min_score, details)
    return Check(name, aggs, row)


def uniqueness_check(key: str = "trip_id", name: str = "duplicate_detection",
                     max_pct: float = 1.0) -> Check:
    """Uniqueness: 100 − duplicate %, duplicates being rows minus distinct keys.

    Passes strictly below ``max_pct`` duplicates; an empty table scores 100.
    """
    p = f"{name}__"
    aggs = [F.count(F.lit(1)).alias(p + "rows"), F.count_distinct(F.col(key)).alias(p + "distinct")]

    def row() -> Column:
        rows, distinct = F.col(p + "rows"), F.col(p + "distinct")
        dup = rows - distinct
        dup_pct = F.when(rows > 0, dup * F.lit(100.0) / rows).otherwise(F.lit(0.0))
        return _check_struct(name, "uniqueness", F.lit(100.0) - dup_pct, dup_pct < max_pct,
                             {"total_rows": rows, "distinct_keys": distinct, "duplicates": dup})
    return Check(name, aggs, row)


def validation_check(rules: dict[str, Column], name: str, min_score: float = 99.0,
                     kind: str = "validation") -> Check:
    """Validation: rows minus rule violations, as a share of rows.

    Each violated rule counts once per row; NULL violates nothing.
    """
    p = f"{name}__"
    aggs = [F.count(F.lit(1)).alias(p + "rows")] + \
        [F.count_if(F.coalesce(rule, F.lit(False))).alias(f"{p}rule_{i}")
         for i, rule in enumerate(rules.values())]

    def row() -> Column:
        rows = F.col(p + "rows")
        bad = sum((F.col(f"{p}rule_{i}") for i in range(len(rules))), F.lit(0))
        score = _share_score(rows, bad)
        details = {"total_rows": rows, "violations": bad}
        details.update({label: F.col(f"{p}rule_{i}") for i, label in enumerate(rules)})
        return _check_struct(name, kind, score, score >= min_score, details)
    return Check(name, aggs, row)


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Every check over ``df`` in one aggregation; one result row per check."""
    g = df.agg(*[a for c in checks for a in c.aggregates])
    return g.select(F.inline(F.array(*[c.row() for c in checks])))


def completeness(df: DataFrame, cols: Sequence[str], name: str,
                 min_score: float = 95.0) -> DataFrame:
    return run_checks(df, [completeness_check(cols, name, min_score)])


def uniqueness(df: DataFrame, key: str = "trip_id", name: str = "duplicate_detection",
               max_pct: float = 1.0) -> DataFrame:
    return run_checks(df, [uniqueness_check(key, name, max_pct)])


def validation(df: DataFrame, rules: dict[str, Column], name: str,
               min_score: float = 99.0) -> DataFrame:
    return run_checks(df, [validation_check(rules, name, min_score)])


def revenue_rules() -> dict[str, Column]:
    total, fare = F.col("total_amount"), F.col("fare_amount")
    return {"negative_total": total < 0, "total_over_1000": total > 1000, "negative_fare": fare < 0}


def distance_rules() -> dict[str, Column]:
    d = F.col("trip_distance")
    return {"negative_distance": d < 0, "distance_over_100": d > 100}


def type_validity(raw: DataFrame, min_score: float = 99.0) -> DataFrame:
    """Raw pickup and drop-off texts that do not parse, scored like a validation.

    NULL is never invalid; a row with both texts invalid counts twice.
    """
    g = raw.agg(F.count(F.lit(1)).alias("rows"),
                F.count_if(is_invalid_time_text("tpep_pickup_datetime")).alias("bad_pickup"),
                F.count_if(is_invalid_time_text("tpep_dropoff_datetime")).alias("bad_dropoff"))
    score = _share_score(F.col("rows"), F.col("bad_pickup") + F.col("bad_dropoff"))
    row = _check_struct("type_validation", "validation", score, score >= min_score,
                        {"total_rows": F.col("rows"), "invalid_pickup": F.col("bad_pickup"),
                         "invalid_dropoff": F.col("bad_dropoff")})
    return g.select(row.alias("r")).select("r.*")


def _profile_aggregates() -> list[Column]:
    return [F.count(F.lit(1)).alias("p__trips"),
            money_sum("total_amount").alias("p__rev"), F.count("total_amount").alias("p__n"),
            F.min("total_amount").alias("p__mn"), F.max("total_amount").alias("p__mx"),
            money_sum("trip_distance").alias("p__dist"), F.count("trip_distance").alias("p__n_dist"),
            money_sum("tip_amount").alias("p__tip"), F.count("tip_amount").alias("p__n_tip")]


def _profile_columns() -> list[Column]:
    return [F.col("p__trips").alias("total_trips"),
            money_value(F.col("p__rev")).alias("total_revenue"),
            money_mean(F.col("p__rev"), F.col("p__n")).alias("avg_revenue"),
            round_value("p__mn").alias("min_revenue"), round_value("p__mx").alias("max_revenue"),
            money_mean(F.col("p__dist"), F.col("p__n_dist")).alias("avg_distance"),
            money_mean(F.col("p__tip"), F.col("p__n_tip")).alias("avg_tip")]


def profile(wide: DataFrame) -> DataFrame:
    """Unscored revenue profile: trips, and rounded sum, mean, min, max of
    trip value, mean distance and mean tip."""
    return wide.agg(*_profile_aggregates()).select(_profile_columns())


def overall_status(score: Column) -> Column:
    return F.when(score >= 95, PASS).when(score >= 80, WARNING).otherwise(FAIL)


def overall_score(checks: DataFrame) -> DataFrame:
    """Unweighted mean of the check scores, rounded to 2, and its status.

    With no checks the score is NULL and the status FAIL.
    """
    g = checks.agg(round_value(F.avg("score")).alias("overall_score"))
    return g.select("overall_score",
                    F.coalesce(overall_status(F.col("overall_score")), F.lit(FAIL)).alias("status"))


CHECK_ORDER = ["fact_table_nulls", "datetime_dim_nulls", "duplicate_detection",
               "revenue_validation", "distance_validation"]


def _star_check_specs() -> tuple[list[Check], list[Check], list[Check], list[Check]]:
    """The checks grouped by the pass that computes them.

    The distinct-key count gets a pass of its own: only trip_id is shuffled
    there, while the other fact checks fold in map-side partial aggregation
    without any shuffle. Sharing one aggregation would shuffle every trip id
    together with all the other partial counters.
    """
    fact_checks = [completeness_check(["trip_id", "total_amount", "fare_amount"], "fact_table_nulls"),
                   validation_check(revenue_rules(), "revenue_validation")]
    key_checks = [uniqueness_check("trip_id")]
    dt_checks = [completeness_check(["datetime_id", "tpep_pickup_datetime"], "datetime_dim_nulls")]
    wide_checks = [validation_check(distance_rules(), "distance_validation")]
    return fact_checks, key_checks, dt_checks, wide_checks


def _ordered(checks: DataFrame) -> DataFrame:
    order = F.create_map(*[x for i, n in enumerate(CHECK_ORDER) for x in (F.lit(n), F.lit(i))])
    return checks.withColumn("pos", F.element_at(order, F.col("check")))


@dataclass
class QualityReport:
    report: DataFrame
    status: str
    path: str | None


def quality_report(spark: SparkSession, fact: DataFrame, datetime_dim: DataFrame,
                   wide: DataFrame, report_dir: str | None = None,
                   fail_on_fail: bool = True, now: datetime | None = None) -> QualityReport:
    """Run the checks, score them, profile revenue and assemble one report row.

    The report is saved as JSON under ``report_dir`` (folder name
    ``quality-report-yyyyMMdd-HHmmss``) when a folder is given. A check that
    cannot run raises rather than being left out. With ``fail_on_fail`` an
    overall FAIL raises :class:`QualityCheckFailed` after the report is saved.
    """
    now = now or datetime.now(timezone.utc)
    fact_checks, key_checks, dt_checks, wide_checks = _star_check_specs()
    # One pass per group of checks; the one-row aggregates are cached so the
    # checks, the score and the profile all read them without scanning again.
    fact_g = fact.agg(*[a for c in fact_checks for a in c.aggregates]).cache()
    key_g = fact.agg(*[a for c in key_checks for a in c.aggregates]).cache()
    dt_g = datetime_dim.agg(*[a for c in dt_checks for a in c.aggregates]).cache()
    wide_g = wide.agg(*[a for c in wide_checks for a in c.aggregates],
                      *_profile_aggregates()).cache()
    try:
        def rows(g: DataFrame, checks: list[Check]) -> DataFrame:
            return g.select(F.inline(F.array(*[c.row() for c in checks])))

        checks = _ordered(rows(fact_g, fact_checks).unionByName(rows(key_g, key_checks))
                          .unionByName(rows(dt_g, dt_checks)).unionByName(rows(wide_g, wide_checks)))
        check_rows = [r.asDict(recursive=True) for r in
                      checks.orderBy("pos").select(*CHECK_SCHEMA.fieldNames()).collect()]
        score_row = overall_score(checks).first()
        profile_row = wide_g.select(_profile_columns()).first()
    finally:
        for g in (fact_g, key_g, dt_g, wide_g):
            g.unpersist()
    row = {"timestamp": now.isoformat(), "checks": check_rows,
           "overall_score": score_row["overall_score"], "status": score_row["status"],
           "profile": profile_row.asDict()}
    result = spark.createDataFrame([row], REPORT_SCHEMA)
    path = None
    if report_dir:
        path = json_report_sink(result, report_dir,
                                f"quality-report-{now.strftime('%Y%m%d-%H%M%S')}")
    if fail_on_fail and row["status"] == FAIL:
        raise QualityCheckFailed(f"quality status FAIL (score {row['overall_score']})")
    return QualityReport(result, row["status"], path)


def quality_reports_by(trips: DataFrame, key: str, now: datetime | None = None) -> DataFrame:
    """One report row per group of staged ``trips`` with the same ``key``, a column that is never NULL.

    Each group is scored as :func:`quality_report` scores the star that its trips alone would make. All groups
    share the same aggregations; nothing is saved, and a FAIL raises no error.
    """
    fact_checks, key_checks, dt_checks, wide_checks = _star_check_specs()
    times = with_row_key(trips.select(key, *TIME_COLUMNS).distinct(), "datetime_id")
    passes = [(trips, [a for c in fact_checks + wide_checks for a in c.aggregates] + _profile_aggregates()),
              (trips, [a for c in key_checks for a in c.aggregates]), (times, [a for c in dt_checks for a in c.aggregates])]
    groups = None
    for table, aggregates in passes:
        one = table.groupBy(key).agg(*aggregates)
        groups = one if groups is None else groups.join(one, key)
    by_name = {c.name: c.row() for c in fact_checks + key_checks + dt_checks + wide_checks}
    scored = groups.withColumn("checks", F.array(*(by_name[name] for name in CHECK_ORDER)))
    score = round_value(sum((F.col("checks")[i]["score"] for i in range(len(CHECK_ORDER))), F.lit(0.0)) / len(CHECK_ORDER))
    stamp = F.lit((now or datetime.now(timezone.utc)).isoformat()).alias("timestamp")
    return scored.withColumn("overall_score", score).select(
        key, stamp, "checks", "overall_score", overall_status(F.col("overall_score")).alias("status"),
        F.struct(*_profile_columns()).alias("profile"))


TYPE_VALIDITY_CHECK_SQL = f"""
WITH g AS (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE tpep_pickup_datetime IS NOT NULL
                          AND ({R.parse_time('tpep_pickup_datetime')}) IS NULL) AS bad_pickup,
         count(*) FILTER (WHERE tpep_dropoff_datetime IS NOT NULL
                          AND ({R.parse_time('tpep_dropoff_datetime')}) IS NULL) AS bad_dropoff
  FROM taxi_trips),
s AS (
  SELECT *, CASE WHEN rows > 0 THEN (rows - bad_pickup - bad_dropoff) * 100.0 / rows
                 ELSE 0.0 END AS score
  FROM g)
SELECT 'type_validation' AS "check", 'validation' AS type,
       CASE WHEN score >= 99 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(score AS DOUBLE) AS score,
       MAP {{'total_rows': CAST(rows AS VARCHAR), 'invalid_pickup': CAST(bad_pickup AS VARCHAR),
            'invalid_dropoff': CAST(bad_dropoff AS VARCHAR)}} AS details
FROM s
"""


def star_key_integrity(fact: DataFrame, dims: dict[str, DataFrame],
                       keys: dict[str, str]) -> DataFrame:
    """Key checks of a star, one row per dimension.

    rows and distinct_keys of the dimension (equal when keys are unique),
    null_keys (should be 0), fact_rows_with_key (fact rows whose foreign key
    is set) and dangling_keys (set foreign keys with no dimension row; should
    be 0). Dangling keys are found with an anti-join on the key alone.
    """
    parts = []
    for name, dim in dims.items():
        key = keys[name]
        stats = dim.agg(F.count(F.lit(1)).alias("rows"),
                        F.count_distinct(F.col(key)).alias("distinct_keys"),
                        F.count_if(F.col(key).isNull()).alias("null_keys"))
        set_keys = fact.select(F.col(key).alias("fk")).where(F.col("fk").isNotNull())
        dangling = set_keys.join(dim.select(F.col(key).alias("fk")), "fk", "left_anti") \
            .agg(F.count(F.lit(1))).scalar()
        with_key = set_keys.agg(F.count(F.lit(1))).scalar()
        parts.append(stats.select(F.lit(name).alias("table_name"), "rows", "distinct_keys",
                                  "null_keys", with_key.alias("fact_rows_with_key"),
                                  dangling.alias("dangling_keys")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _key_integrity_sql() -> str:
    parts = []
    for d in DIMENSIONS:
        cols = ", ".join(d.natural_key)
        set_cond = " AND ".join(f"{c} IS NOT NULL" for c in d.natural_key)
        parts.append(
            f"SELECT '{d.name}' AS table_name, "
            f"(SELECT count(*) FROM (SELECT DISTINCT {cols} FROM staged)) AS rows, "
            f"(SELECT count(*) FROM (SELECT DISTINCT {cols} FROM staged)) AS distinct_keys, "
            f"CAST(0 AS BIGINT) AS null_keys, "
            f"(SELECT count(*) FROM staged WHERE {set_cond}) AS fact_rows_with_key, "
            f"CAST(0 AS BIGINT) AS dangling_keys")
    return R.WIDE_TRIPS_CTE + "\nUNION ALL\n".join(parts) + "\n"


# Expected key checks: keys unique and set, every set foreign key resolving.
STAR_KEY_INTEGRITY_SQL = _key_integrity_sql()
