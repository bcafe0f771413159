"""Catalog: register written tables, discover folders, list, describe, query.

Tables are registered as external Parquet tables over folders that already
hold data; registering never rewrites or deletes the files. Registering again
refreshes the table's file listing and leaves the data alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabstar.session import has_data_files, list_subfolders

REGISTRATION_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("row_count", T.LongType(), True),
    T.StructField("column_count", T.IntegerType(), True),
    T.StructField("error", T.StringType(), True),
])

COLUMN_LISTING_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("column_name", T.StringType(), False),
    T.StructField("data_type", T.StringType(), False),
    T.StructField("ordinal", T.IntegerType(), False),
])


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` if it is missing, storing its metadata at ``location``."""
    stmt = f"CREATE DATABASE IF NOT EXISTS {quoted(database)}"
    if location:
        stmt += f" LOCATION '{location}'"
    spark.sql(stmt)


def register_table(spark: SparkSession, database: str, name: str, path: str,
                   merge_schema: bool = False) -> None:
    """Register the Parquet folder ``path`` as ``database.name``.

    A table already registered over the same folder is refreshed; one over a
    different folder is replaced by a registration over ``path``. Files are
    never touched.
    """
    full = f"{quoted(database)}.{quoted(name)}"
    if spark.catalog.tableExists(f"{database}.{name}"):
        current = spark.sql(f"DESCRIBE TABLE EXTENDED {full}") \
            .where(F.col("col_name") == "Location").select("data_type").first()
        same = current is not None and current[0].rstrip("/").endswith(path.rstrip("/").split(":", 1)[-1])
        if same:
            spark.catalog.refreshTable(f"{database}.{name}")
            return
        spark.sql(f"DROP TABLE {full}")
    options = {"mergeSchema": "true"} if merge_schema else {}
    spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet", **options)


def register_all(spark: SparkSession, database: str, paths: dict[str, str],
                 location: str | None = None) -> dict[str, str | None]:
    """Register each named folder as a table in ``database`` (created if
    missing). Returns each table's error text, or None when it registered; a
    failing table does not stop the others."""
    create_database(spark, database, location)
    errors: dict[str, str | None] = {}
    for name, path in paths.items():
        try:
            register_table(spark, database, name, path)
            errors[name] = None
        except Exception as exc:  # reported per table, the load goes on
            errors[name] = f"{type(exc).__name__}: {exc}"[:2000]
    return errors


def registration_report(spark: SparkSession, database: str,
                        errors: dict[str, str | None]) -> DataFrame:
    """table_name, row_count, column_count and error for each table, in order.

    One union of per-table counts; Parquet answers a count from file footers,
    so no column data is read.
    """
    parts = []
    for name, error in errors.items():
        if error is None:
            table = spark.table(f"{quoted(database)}.{quoted(name)}")
            part = table.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count",
                F.lit(len(table.columns)).alias("column_count"),
                F.lit(None).cast("string").alias("error"))
        else:
            part = spark.createDataFrame([(name, None, None, error)], REGISTRATION_SCHEMA)
        parts.append(part.select(
            F.col("table_name"), F.col("row_count").cast("bigint"),
            F.col("column_count").cast("int"), F.col("error")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def register_tables(spark: SparkSession, database: str, paths: dict[str, str],
                    location: str | None = None) -> DataFrame:
    """Register each named folder as a table; report rows and columns per table.

    One failing table does not stop the others: its row carries NULL counts and
    the error text.
    """
    return registration_report(spark, database, register_all(spark, database, paths, location))


def discover_tables(spark: SparkSession, root: str, database: str,
                    location: str | None = None) -> DataFrame:
    """One table per sub-folder of ``root`` holding Parquet files.

    Each table is registered under the folder's name with the schema read from
    its files, merged by name across files. Running it again re-reads the
    schemas, so a folder whose files changed gets its new schema. Returns one
    row per table and column with the SQL type name and 1-based position.
    """
    create_database(spark, database, location)
    rows = []
    for name in list_subfolders(spark, root):
        folder = f"{root.rstrip('/')}/{name}"
        if not has_data_files(spark, folder):
            continue
        schema = spark.read.option("mergeSchema", "true").parquet(folder).schema
        full = f"{quoted(database)}.{quoted(name)}"
        if spark.catalog.tableExists(f"{database}.{name}"):
            spark.sql(f"DROP TABLE {full}")
        spark.catalog.createTable(f"{database}.{name}", path=folder, source="parquet",
                                  schema=schema)
        rows.extend((name, f.name, f.dataType.simpleString(), i + 1)
                    for i, f in enumerate(schema.fields))
    return spark.createDataFrame(rows, COLUMN_LISTING_SCHEMA)


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """Names (lower case) of the tables in ``database``; temporary views excluded."""
    shown = spark.sql(f"SHOW TABLES IN {quoted(database)}")
    return shown.where(~F.col("isTemporary")).select(F.lower("tableName").alias("table_name"))


def describe_tables(spark: SparkSession, database: str, names: Sequence[str]) -> DataFrame:
    """Column name, SQL type and 1-based position of each named table."""
    rows = []
    for name in names:
        schema = spark.table(f"{quoted(database)}.{quoted(name)}").schema
        rows.extend((name, f.name, f.dataType.simpleString(), i + 1)
                    for i, f in enumerate(schema.fields))
    return spark.createDataFrame(rows, COLUMN_LISTING_SCHEMA)


def sql_query(spark: SparkSession, text: str) -> DataFrame:
    """Run ad-hoc SQL against the catalog."""
    return spark.sql(text)
