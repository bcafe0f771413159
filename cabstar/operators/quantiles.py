"""Exact continuous percentiles computed across the cluster.

A percentile aggregate that keeps a value→count map per task must merge every
task's map in one final task: with many tasks and many distinct values that
merge becomes a single-task bottleneck. Here the work stays distributed:

1. count the rows per distinct value (map-side partial aggregation, then a
   shuffle that spreads the values over many reducers);
2. range-partition the distinct values and sort them within each partition;
   the result is checkpointed to the shared checkpoint folder so that its
   partition numbers are fixed for the next two steps;
3. a value's 0-based rank range is the running sum of counts within its
   partition plus the total of all earlier partitions (one row per partition,
   so that table is bounded by the partition count and is broadcast);
4. each percentile p sits at position p·(n−1) between the ranks floor and
   ceil of it; the values holding those ranks are picked with conditional
   maxima in one partial aggregation and interpolated linearly.

No step gathers the values, or even the distinct values, in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstar.session import ensure_checkpoint_dir


def _rank_ranges(values: DataFrame) -> DataFrame:
    """value, first_rank, last_rank (0-based, inclusive) for each distinct value."""
    ensure_checkpoint_dir(values.sparkSession)
    counts = values.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    ordered = counts.repartitionByRange("v").sortWithinPartitions("v").checkpoint(eager=True)
    with_part = ordered.withColumn("part", F.spark_partition_id())
    totals = with_part.groupBy("part").agg(F.sum("c").alias("part_rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("part_rows").over(before), F.lit(0))
                            .alias("offset"))
    running = Window.partitionBy("part").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    local = with_part.withColumn("through", F.sum("c").over(running))
    ranged = local.join(F.broadcast(offsets), "part")
    last = F.col("offset") + F.col("through") - F.lit(1)
    return ranged.select("v", (last - F.col("c") + F.lit(1)).alias("first_rank"),
                         last.alias("last_rank"))


def exact_percentiles(df: DataFrame, column: str | Column, fractions: Sequence[float]) -> DataFrame:
    """One row with ``values``: the continuous percentiles of the non-NULL
    values of ``column`` at ``fractions`` (NULLs when there is no value).

    Percentile p lies at 0-based position p·(n−1) of the sorted values and is
    interpolated linearly between its neighbours; repeated values count each
    time.
    """
    col = F.col(column) if isinstance(column, str) else column
    values = df.select(col.cast("double").alias("v")).where(F.col("v").isNotNull())
    ranges = _rank_ranges(values)
    n = values.agg(F.count(F.lit(1))).scalar()

    def holder(rank: Column) -> Column:
        inside = (F.col("first_rank") <= rank) & (rank <= F.col("last_rank"))
        return F.max(F.when(inside, F.col("v")))

    picks, results = [], []
    for i, p in enumerate(fractions):
        position = F.lit(float(p)) * (n - F.lit(1)).cast("double")
        lower, upper = F.floor(position), F.ceil(position)
        picks += [holder(lower).alias(f"lo_{i}"), holder(upper).alias(f"hi_{i}")]
        lo_v, hi_v = F.col(f"lo_{i}"), F.col(f"hi_{i}")
        results.append(F.when(lower == upper, lo_v)
                       .otherwise((upper - position) * lo_v + (position - lower) * hi_v))
    return ranges.agg(*picks).select(F.array(*results).alias("values"))


def exact_percentiles_by(df: DataFrame, keys: Sequence[str], column: str, fractions: Sequence[float]) -> DataFrame:
    """``keys`` and ``values``: the continuous percentiles of every group (NULL keys form one).

    Works like :func:`exact_percentiles` with the distinct values ordered by group first, so one
    group may hold most of the rows. Only ranges of values are in one task. Groups without a value are left out.
    """
    ensure_checkpoint_dir(df.sparkSession)
    group = F.struct(*keys).alias("g")
    counts = df.where(F.col(column).isNotNull()).groupBy(group, F.col(column).cast("double").alias("v")).agg(
        F.count(F.lit(1)).alias("c"))
    ordered = counts.repartitionByRange("g", "v").sortWithinPartitions("g", "v").checkpoint(eager=True)
    with_part = ordered.withColumn("part", F.spark_partition_id())
    # A group spans neighbouring partitions, so there are few more of these rows than groups.
    totals = with_part.groupBy("g", "part").agg(F.sum("c").alias("rows"))
    by_group = Window.partitionBy("g")
    before = by_group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("g", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"), F.sum("rows").over(by_group).alias("n"))
    running = Window.partitionBy("part", "g").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    last = F.col("offset") + F.col("through") - 1
    ranged = with_part.withColumn("through", F.sum("c").over(running)).join(offsets, ["g", "part"]).select(
        "g", "v", "n", (last - F.col("c") + 1).alias("first_rank"), last.alias("last_rank"))
    picks, results = [], []
    for i, p in enumerate(fractions):
        position = F.lit(float(p)) * (F.col("n") - 1)
        for name, rank in ((f"lo_{i}", F.floor(position)), (f"hi_{i}", F.ceil(position))):
            picks.append(F.max(F.when((F.col("first_rank") <= rank) & (rank <= F.col("last_rank")), F.col("v"))).alias(name))
        low, high = F.col(f"lo_{i}"), F.col(f"hi_{i}")
        results.append(low + (high - low) * (position - F.floor(position)))
    return ranged.groupBy("g", "n").agg(*picks).select("g.*", F.array(*results).alias("values"))
