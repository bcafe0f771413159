"""File sources and sinks: CSV and Parquet in, Parquet, CSV and JSON out.

Paths are any URI Spark can read (local, HDFS, object stores). Writers overwrite
by default so that re-running a job replaces its output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    """Location of a named Parquet table inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def csv_scan(spark: SparkSession, path: str | Sequence[str],
             schema: StructType | str | None = None) -> DataFrame:
    """Read CSV files with a header line.

    With a schema, columns are typed by it; without one, Spark infers each
    column's type from its values (one extra pass over the files).
    """
    reader = spark.read.option("header", True).option("recursiveFileLookup", True)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def parquet_scan(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    """Read a Parquet table folder."""
    return spark.read.option("mergeSchema", merge_schema).parquet(path)


def parquet_sink(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                 mode: str = "overwrite") -> None:
    """Write ``df`` as Snappy Parquet, replacing earlier output by default."""
    writer = df.write.mode(mode).option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def star_sink(tables: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Write each named table to ``root/<name>/``; returns the written paths."""
    paths = {}
    for name, df in tables.items():
        paths[name] = f"{root.rstrip('/')}/{name}"
        parquet_sink(df, paths[name])
    return paths


def csv_export(df: DataFrame, path: str) -> None:
    """Export a result as CSV with a header line and no index column.

    Numbers are written in plain notation; text holding a comma or quote is
    quoted. Earlier output is replaced.
    """
    (df.write.mode("overwrite")
       .option("header", True)
       .option("quoteAll", False)
       .option("escape", '"')
       .csv(path))


def csv_read_back(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by :func:`csv_export` with the given column types."""
    return (spark.read.option("header", True).option("escape", '"')
            .schema(schema).csv(path))


def json_report_sink(report: DataFrame, folder: str, name: str) -> str:
    """Write a report as JSON to ``folder/name``; returns the written path."""
    path = f"{folder.rstrip('/')}/{name}"
    report.coalesce(1).write.mode("overwrite").json(path)
    return path
