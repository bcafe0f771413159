"""Turn raw documents into a training corpus, stage by stage.

Every stage is a function of (spark, docs, data_dir). Its result is stored, and the next
stage reads it. All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.llm.common import saved
from cabstar.llm.host_quality import judge_documents
from cabstar.llm.line_dedup import without_repeated_passages
from cabstar.llm.mixing import mix_copies
from cabstar.llm.near_copies import near_copy_classes
from cabstar.llm.pieces import default_model, encode_texts
from cabstar.sources.files import read_table


def free_name(docs: DataFrame, name: str) -> str:
    """A name for a further column that none of ``docs`` has."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def row_key() -> Column:
    """Equal for rows of equal id and text only; ids may be missing or repeated."""
    return F.struct("doc_id", F.md5("text").alias("digest"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, by their text or by their host.

    NULL and empty texts fail; repeated rows are judged alike; rows without a source only by their text.
    """
    row = free_name(docs, "_row")
    # A verdict follows from text and host, so one failing copy cannot be saved by another row's id.
    keyed = docs.withColumn(row, F.md5(F.concat_ws("\n", F.to_json(F.struct("doc_id", "source")), "text")))
    kept = judge_documents(keyed, id_col=row).where("kept").select(F.col("doc_id").alias(row))
    return keyed.join(kept, row, "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut later copies of passages; documents left without text, NULL included, go.

    Repeated rows count as one document and stay repeated.
    """
    cut = without_repeated_passages(docs).where(F.col("text").rlike(r"\S"))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every class of near copies, and one row of it.

    Empty texts are copies of each other; a NULL text is a copy of the other NULL texts of its id.
    """
    row = free_name(docs, "_row")
    keyed = docs.withColumn(row, row_key())
    first = near_copy_classes(keyed, id_col=row).where("doc_id = class_id").select(F.col("doc_id").alias(row))
    return keyed.join(first, row, "left_semi").dropDuplicates([row]).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source meets its target weight.

    Rows without a source form one of their own; NULL and empty texts have no size and go.
    """
    row, copy, copies = (free_name(docs, name) for name in ("_row", "_copy", "_copies"))
    keyed = docs.withColumn(row, row_key())
    # Repeated rows are sampled one by one; their copies add up.
    drawn = mix_copies(keyed, id_col=row).groupBy(F.col("doc_id").alias(row)).agg(F.sum("copies").alias(copies))
    taken = keyed.dropDuplicates([row]).join(drawn.where(F.col(copies) > 0), row)
    return taken.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts into vocabulary pieces; a NULL text has none."""
    return encode_texts(docs, default_model())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", cut_repeated_passages),
    ("near copies", keep_one_of_each_class),
    ("source mix", mix_sources),
    ("piece encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
