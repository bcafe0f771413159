"""Cut documents into shards that all carry the same mixture of sources.

Rows are shuffled by a seeded hash within each source and given their fractional
rank there (0 to 1). Sorted by that fraction, every stretch of the order holds
the sources in the proportions of the whole, so cutting it into equal stretches
gives shards of equal row counts and equal mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.llm.common import running_totals, saved
from cabstar.sources.files import read_table

# Sub-ranges of a source, and of the whole order, that one task sorts.
BUCKET_BITS = 12


def interleave(docs: DataFrame, shards: int, seed: int = 0, id_col: str = "doc_id",
               source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Assign every row to a shard and a position in it.

    Returns ``doc_id``, ``source``, ``size`` (UTF-8 bytes of the text plus one),
    ``text_crc32``, ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0).
    Shards differ by one row at most. The same ids and seed always give the same
    order. A NULL source is a source of its own, a NULL text counts as empty,
    repeated rows each get a place, and an empty table gives no rows. Other
    columns of ``docs`` are ignored; join on the id to carry them along.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    key = F.xxhash64(F.lit(seed), F.col(id_col))
    rows = saved(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"),
        key.alias("shuffled"), F.shiftrightunsigned(key, 64 - BUCKET_BITS).alias("bucket")), "shard-rows")
    order = ["shuffled", "doc_id", "text_crc32", "size"]
    ranked = running_totals(rows, ["source"], "bucket", order, F.lit(1), "rank", "source_rows")
    fraction = (2 * F.col("rank") + 1) / (2 * F.col("source_rows"))
    placed = saved(ranked.withColumn("fraction", fraction).withColumn(
        "bucket", F.floor(F.col("fraction") * (1 << BUCKET_BITS))), "shard-order")
    cut = running_totals(placed, [], "bucket", ["fraction", *order], F.lit(1), "place", "all_rows")
    shard = F.expr(f"place * {shards} div all_rows")
    start = F.expr(f"(shard * all_rows + {shards - 1}) div {shards}")
    return (cut.withColumn("shard", shard).withColumn("slot", F.col("place") - start)
            .select("doc_id", "source", "size", "text_crc32", F.col("shard").cast("int"), "slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of equal row counts."""
    placed = interleave(read_table(spark, data_dir, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source")
