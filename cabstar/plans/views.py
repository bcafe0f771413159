"""KPI views that outlive the session: catalog views for later sessions and BI tools.

The views read the joined trips registered with each star build. A rebuilt star registers its
own trips under the same name, so the views show them without being published again. They
live in a database of their own, apart from the star tables.

Views in the catalog are stored as SQL text. Their columns and rounding are those of the
functions of the same names in :mod:`cabstar.plans.metrics`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.functions import reference_sql as R
from cabstar.plans.metrics import DAILY_KPIS_VIEW, HOURLY_KPIS_VIEW
from cabstar.schema import WIDE_COLUMNS
from cabstar.sources.catalog import create_database, quoted

WIDE_VIEW = "tbl_analytics"


def _sum(column: str) -> str:
    return f"sum(CAST({column} AS DECIMAL(18,2)))"


def _ratio(part: str, whole: str) -> str:
    """``part / whole`` of whole numbers, rounded half away from zero to 2 places by exact steps."""
    n, d = f"(CAST({part} AS DECIMAL(38,0)) * 100)", f"CAST({whole} AS DECIMAL(38,0))"
    return (f"CASE WHEN {d} <> 0 THEN CAST(sign({n}) * sign({d}) AS INT) * "
            f"CAST((2 * abs({n}) + abs({d})) div (2 * abs({d})) AS DOUBLE) / 100 END")


def _mean(total: str, count: str) -> str:
    return _ratio(f"{total} * 100", f"{count} * 100")


def view_definitions(trips: str) -> dict[str, str]:
    """The SQL of each view over the table ``trips`` of joined trips."""
    return {
        WIDE_VIEW: f"SELECT {', '.join(WIDE_COLUMNS)} FROM {trips}",
        DAILY_KPIS_VIEW: f"""
WITH days AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS metric_date, count(*) AS total_trips, count(DISTINCT vendorid) AS active_vendors,
         {_sum('total_amount')} AS revenue, count(total_amount) AS with_revenue, {_sum('tip_amount')} AS tips,
         count(tip_amount) AS with_tip, {_sum('trip_distance')} AS distance, count(trip_distance) AS with_distance,
         {_sum('fare_amount')} AS fares
  FROM {trips} WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1)
SELECT metric_date, total_trips, active_vendors, CAST(revenue AS DOUBLE) AS total_revenue,
       {_mean('revenue', 'with_revenue')} AS avg_trip_value, CAST(tips AS DOUBLE) AS total_tips, {_mean('tips', 'with_tip')} AS avg_tip,
       CAST(distance AS DOUBLE) AS total_distance, {_mean('distance', 'with_distance')} AS avg_distance,
       {_ratio('tips * 10000', 'fares * 100')} AS tip_percentage
FROM days""",
        HOURLY_KPIS_VIEW: f"""
WITH hours AS (
  SELECT hour(tpep_pickup_datetime) AS pick_hour, count(*) AS trips, {_sum('total_amount')} AS revenue,
         count(total_amount) AS with_revenue, {_sum('tip_amount')} AS tips, {_sum('trip_distance')} AS distance,
         count(trip_distance) AS with_distance
  FROM {trips} WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1)
SELECT pick_hour, trips, CAST(revenue AS DOUBLE) AS revenue, {_mean('revenue', 'with_revenue')} AS avg_fare,
       CAST(tips AS DOUBLE) AS tips, {_mean('distance', 'with_distance')} AS avg_distance
FROM hours""",
    }


def publish_views(spark: SparkSession, trips: str, database: str, location: str | None = None) -> DataFrame:
    """Create or replace the three views in ``database`` and read them back from a second session.

    Returns view_name, row_count and column_count. Publishing again leaves the same three views.
    """
    create_database(spark, database, location)
    definitions = view_definitions(trips)
    for name, text in definitions.items():
        spark.sql(f"CREATE OR REPLACE VIEW {quoted(database)}.{quoted(name)} AS {text}")
    reader = spark.newSession()
    rows = []
    for name in definitions:
        view = reader.table(f"{quoted(database)}.{quoted(name)}")
        rows.append((name, view.agg(F.count(F.lit(1))).first()[0], len(view.columns)))
    return spark.createDataFrame(rows, "view_name string, row_count bigint, column_count int")


# The views' row and column counts.
VIEW_COUNTS_SQL = R.WIDE_TRIPS_CTE + """
SELECT * FROM (
  SELECT 'tbl_analytics' AS view_name, count(*) AS row_count, CAST(22 AS INT) AS column_count FROM wide
  UNION ALL
  SELECT 'vw_daily_kpis', count(DISTINCT CAST(tpep_pickup_datetime AS DATE)), 10 FROM wide
  UNION ALL
  SELECT 'vw_hourly_kpis', count(DISTINCT hour(tpep_pickup_datetime)), 6 FROM wide)
"""
