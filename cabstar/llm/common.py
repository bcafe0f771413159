"""Helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstar.session import hadoop_fs, shared_dir

# A word is a run of anything but space, tab, newline, vertical tab, form feed
# and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared working folder and return the stored table.

    Used where several steps read the same intermediate rows: they are computed
    once, their values stay fixed, and a lost executor costs only a re-read. The
    folder is removed when the Spark application ends.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/text-tables/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    fs, folder = hadoop_fs(spark, path)
    fs.deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def with_matches(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on ``keys``, where NULL equals NULL; the keys appear once."""
    renamed = right.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    condition = F.lit(True)
    for key in keys:
        condition = condition & left[key].eqNullSafe(renamed[f"_right_{key}"])
    return left.join(renamed, condition, "left").drop(*(f"_right_{key}" for key in keys))


def running_totals(rows: DataFrame, groups: Sequence[str], bucket: str, order: Sequence[str],
                   amount: Column, before: str, total: str) -> DataFrame:
    """Add, per row, the sum of ``amount`` over the group's earlier rows and over all its rows.

    Rows of a group are ordered by ``bucket`` and then by ``order``. A group may
    hold any share of all rows: sums per bucket are taken first (and combined
    before the shuffle), and only rows of one bucket meet in a window, so no task
    needs a whole group. ``rows`` is read twice and should be a stored table.
    """
    keys = [*groups, bucket]
    amounts = rows.withColumn("_amount", amount)
    sums = amounts.groupBy(*keys).agg(F.sum("_amount").alias("_sum"))
    by_bucket = Window.partitionBy(*groups).orderBy(bucket)
    starts = sums.select(
        *keys,
        F.coalesce(F.sum("_sum").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_start"),
        F.sum("_sum").over(Window.partitionBy(*groups)).alias(total))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (with_matches(amounts, starts, keys)
            .withColumn(before, F.col("_start") + F.coalesce(F.sum("_amount").over(within), F.lit(0)))
            .drop("_start", "_amount"))
