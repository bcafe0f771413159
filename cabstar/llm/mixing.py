"""Mix sources to target weights by systematic sampling.

Every document of a source is expected ``target / source size`` times in the mix.
Running down the source, the expected copies are summed from one random offset,
and a document is emitted once for each whole number its stretch of the sum
crosses. Rows run in order of size, so each source's words come out close to its
target and not only its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstar.llm.common import WORD_PATTERN, running_totals, saved, with_matches
from cabstar.sources.files import read_table


def source_targets(sizes: DataFrame, weights: Sequence[int], most: int) -> DataFrame:
    """Target words per source: shares by weight, none above ``most`` times its size.

    ``sizes`` has one row per source (``source``, ``source_size``). Sources take the
    weights in turn, ordered by code point with NULL last. What a full source cannot
    take is shared among the others by weight until none is above its limit, which
    means target = min(limit, level * weight) for one common level. With sources
    sorted by limit / weight, the level follows from running sums.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    limited = (sizes
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
               .withColumn("limit", F.col("source_size") * most)
               .withColumn("fills_at", F.col("limit") / F.col("weight")))
    by_level = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("limit").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - full) / open_weight
    return (limited.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything))
            .select("source", "source_size",
                    F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def crossings(place: Column, expected: Column, offset: Column) -> Column:
    """Whole numbers crossed by the stretch of expected copies at ``place``."""
    return F.floor((place + 1) * expected + offset) - F.floor(place * expected + offset)


def mix_copies(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), most: int = 3, seed: int = 0,
               id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """How many times the mix takes each document.

    Returns ``doc_id``, ``source``, ``size`` (words of the text), ``source_size``,
    ``target`` (words wanted from the source) and ``copies`` (0 to ``most``). Reruns
    agree. A NULL source is a source of its own and comes last; a NULL text has size
    0; repeated rows are sampled one by one; a source without words has target 0 and
    gives no copies; an empty table gives no rows. Other columns are ignored.
    """
    # Sizes within a sixteenth of a doubling share a band; hashes divide large bands.
    band = F.floor(F.log2(F.col("size") + 1) * 16) * 64
    rows = saved(docs
                 .select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                         F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"))
                 .withColumn("shuffled", F.xxhash64(F.lit(seed), "doc_id"))
                 .withColumn("bucket", band + F.pmod("shuffled", F.lit(64))), "mix-rows")
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    placed = running_totals(rows, ["source"], "bucket", ["size", "shuffled", "doc_id"], F.lit(1), "place", "source_rows")
    joined = with_matches(placed, targets, ["source"])
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    # A multiple of 1/1024 adds to whole expectations without rounding.
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1024)) / 1024
    return joined.select("doc_id", "source", "size", "source_size", "target",
                         crossings(F.col("place"), expected, offset).alias("copies"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words a mix of all documents takes from each of them."""
    copies = mix_copies(read_table(spark, data_dir, "documents"))
    return copies.select("doc_id", "size", "source_size", "target",
                         (F.col("copies") * F.col("size")).alias("taken"), "copies", "source")
