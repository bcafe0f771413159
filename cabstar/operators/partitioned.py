"""Staged trips written partitioned by pickup year and month.

Readers that filter on a month then list and read only that month's folder.
Trips with no parsed pickup go to the partition whose year and month are NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.functions import reference_sql as R
from cabstar.sources.files import parquet_sink

PARTITION_COLUMNS = ["pick_year", "pick_month"]


def with_pickup_month(staged: DataFrame) -> DataFrame:
    return staged.withColumns({"pick_year": F.year("tpep_pickup_datetime"),
                               "pick_month": F.month("tpep_pickup_datetime")})


def write_trips_by_month(staged: DataFrame, path: str) -> None:
    """Write staged trips under ``path/pick_year=Y/pick_month=M/``, replacing
    earlier output.

    A rebalance on the partition columns clusters each month into few tasks,
    so a task writes a handful of files rather than one per month it happens
    to hold; adaptive execution splits a month that is much larger than the
    rest across several tasks instead of sending it all to one.
    """
    keyed = with_pickup_month(staged)
    parquet_sink(keyed.hint("rebalance", *PARTITION_COLUMNS), path,
                 partition_by=PARTITION_COLUMNS)


def read_trips_by_month(spark: SparkSession, path: str) -> DataFrame:
    """The partitioned trips with the partition columns typed as int."""
    return (spark.read.parquet(path)
            .withColumn("pick_year", F.col("pick_year").cast("int"))
            .withColumn("pick_month", F.col("pick_month").cast("int")))


def rows_per_partition(spark: SparkSession, path: str) -> DataFrame:
    """pick_year, pick_month and trips for each partition read back.

    Only partition values and row counts are needed, so the scan reads no
    column data beyond the Parquet footers.
    """
    trips = read_trips_by_month(spark, path)
    return trips.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("trips")) \
        .orderBy(*PARTITION_COLUMNS)


ROWS_PER_PARTITION_SQL = R.WIDE_TRIPS_CTE + """
SELECT CAST(year(tpep_pickup_datetime) AS INT) AS pick_year,
       CAST(month(tpep_pickup_datetime) AS INT) AS pick_month, CAST(count(*) AS BIGINT) AS trips
FROM staged GROUP BY 1, 2 ORDER BY 1, 2
"""
