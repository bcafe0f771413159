"""Alerts for days whose KPIs are unusually high or low."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstar.plans.metrics import DAILY_KPIS_SQL

WATCHED_KPIS = ["total_trips", "total_revenue", "avg_trip_value", "tip_percentage"]
HIGH, LOW, NORMAL = "High Outlier", "Low Outlier", "Normal"


def kpi_anomalies(daily: DataFrame, days: int = 30, k: float = 3.0) -> DataFrame:
    """Each day's KPIs beside the mean and sample deviation of the ``days`` dates before it.

    The day itself is left out, so an unusual day cannot hide in its own average, and later days never
    change earlier rows. A day with fewer dates before it, or without a value or deviation, is
    not judged. One row per metric_date and kpi. The window runs over days, never over trips.
    """
    earlier = Window.orderBy("metric_date").rowsBetween(-days, -1)
    judged = daily.select("metric_date", (F.count(F.lit(1)).over(earlier) == days).alias("enough"), *[
        F.struct(F.lit(kpi).alias("kpi"), F.col(kpi).cast("double").alias("value"),
                 F.avg(F.col(kpi).cast("double")).over(earlier).alias("mean"),
                 F.stddev_samp(F.col(kpi).cast("double")).over(earlier).alias("spread")).alias(kpi) for kpi in WATCHED_KPIS])
    rows = judged.select("metric_date", "enough", F.inline(F.array(*WATCHED_KPIS)))
    value, expected, deviation = F.col("value"), F.col("expected"), F.col("deviation")
    kind = F.when(value > expected + k * deviation, HIGH).when(value < expected - k * deviation, LOW).when(
        value.isNotNull() & deviation.isNotNull(), NORMAL)
    return rows.select("metric_date", "kpi", "value", F.when(F.col("enough"), F.col("mean")).alias("expected"),
                       F.when(F.col("enough"), F.col("spread")).alias("deviation")).withColumn("outlier_type", kind).orderBy(
        "metric_date", "kpi")


def alerts(anomalies: DataFrame) -> DataFrame:
    """The unusual days only."""
    return anomalies.where(F.col("outlier_type").isin(HIGH, LOW))


def _anomalies_sql() -> str:
    parts = " UNION ALL ".join(
        f"SELECT metric_date, '{kpi}' AS kpi, CAST({kpi} AS DOUBLE) AS value, avg({kpi}) OVER w AS m, "
        f"stddev_samp({kpi}) OVER w AS s, count(*) OVER w AS n FROM d "
        "WINDOW w AS (ORDER BY metric_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)" for kpi in WATCHED_KPIS)
    return f"""
WITH d AS ({DAILY_KPIS_SQL}), a AS ({parts}),
e AS (SELECT metric_date, kpi, value, CASE WHEN n = 30 THEN m END AS expected, CASE WHEN n = 30 THEN s END AS deviation FROM a)
SELECT *, CASE WHEN value IS NULL OR deviation IS NULL THEN NULL WHEN value > expected + 3 * deviation THEN '{HIGH}'
               WHEN value < expected - 3 * deviation THEN '{LOW}' ELSE '{NORMAL}' END AS outlier_type FROM e
"""


KPI_ANOMALIES_SQL = _anomalies_sql()
