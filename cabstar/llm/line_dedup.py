"""Delete later copies of passages: runs of lines that occur more than once.

The lines of all documents are numbered, equal lines alike, and the suffixes of these
number sequences are ranked by prefix doubling: the ranks for 2, 4, 8, ... lines follow
from those for half as many. Suffixes of equal rank share their first lines, which is
an interval of the suffix array with that common prefix. Positions whose lines occur
once only drop out, so the rounds get smaller quickly.

A run counts as a passage from ``least_words`` words on. As every numbered line has a
word, the shortest runs of that size have at most ``least_words`` lines, so the number
of rounds is fixed. Every longer repeated run is covered by such short ones: one that
starts, and one that ends, at each of its lines.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstar.llm.common import WORD_PATTERN, running_totals, saved
from cabstar.sources.files import read_table

_DOC = ["doc_a", "doc_b"]
_BUCKETS = 1024


def _document_keys(id_col: str, text_col: str) -> list:
    """128 bits that tell documents apart, also those with equal or missing ids."""
    return [F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias(name) for seed, name in enumerate(_DOC)]


def numbered_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per line that has a word: document, place among such lines, line number, key and words."""
    lines = F.transform(F.split(text_col, "\n"), lambda line, i: F.struct(i.alias("line_no"), line.alias("line")))
    worded = F.filter(lines, lambda x: x["line"].rlike(WORD_PATTERN))
    return (docs.select(F.col(id_col).alias("doc_id"), *_document_keys(id_col, text_col), F.posexplode(worded).alias("seq", "l"))
            .select("doc_id", *_DOC, "seq", "l.line_no", F.xxhash64("l.line").alias("line_a"),
                    F.xxhash64(F.lit(1), "l.line").alias("line_b"),
                    F.regexp_count("l.line", F.lit(WORD_PATTERN)).cast("long").alias("words"))
            .dropDuplicates([*_DOC, "seq"]))


def suffix_ranks(lines: DataFrame, most_lines: int) -> list[DataFrame]:
    """Ranks of the suffixes by their first 1, 2, 4, ... lines, up to ``most_lines``.

    Table k has the rank of every position whose first 2^k lines occur elsewhere too. A
    rank is the number of ranked suffixes that sort before.
    """
    alike = saved(lines.groupBy("line_a", "line_b").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1")
                  .withColumn("bucket", F.pmod("line_a", F.lit(_BUCKETS))), "equal-lines")
    first = running_totals(alike, [], "bucket", ["line_a", "line_b"], F.col("uses"), "rank", "ranked")
    levels = [saved(lines.join(first, ["line_a", "line_b"]).select(*_DOC, "seq", "rank", "ranked"), "suffix-ranks")]
    step = 1
    while 2 * step <= most_lines:
        ahead = levels[-1].select(*_DOC, (F.col("seq") - step).alias("seq"), F.col("rank").alias("next"))
        both = saved(levels[-1].join(ahead, [*_DOC, "seq"]), "suffix-pairs")
        pairs = saved(both.groupBy("rank", "next").agg(F.count(F.lit(1)).alias("uses"), F.first("ranked").alias("ranked"))
                      .where("uses > 1").withColumn("bucket", F.expr(f"next * {_BUCKETS} div ranked")), "equal-pairs")
        finer = running_totals(pairs, ["rank"], "bucket", ["next"], F.col("uses"), "smaller", "alike")
        levels.append(saved(both.join(finer.select("rank", "next", "smaller"), ["rank", "next"]).select(
            *_DOC, "seq", (F.col("rank") + F.col("smaller")).alias("rank"), "ranked"), "suffix-ranks"))
        step *= 2
    return levels


def shortest_passages(lines: DataFrame, least_words: int) -> DataFrame:
    """For each line, the shortest run of ``least_words`` words that starts with it, and that ends with it."""
    by_line = Window.partitionBy(*_DOC).orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    placed = lines.withColumn("until", F.sum("words").over(by_line)).withColumn("since", F.col("until") - F.col("words"))
    onward = Window.partitionBy(*_DOC).orderBy("since").rangeBetween(0, least_words - 1)
    back = Window.partitionBy(*_DOC).orderBy("until").rangeBetween(1 - least_words, 0)
    runs = placed.select("doc_id", *_DOC, "seq", *(F.struct(F.count(F.lit(1)).over(w).alias("lines"),
                                                            F.sum("words").over(w).alias("words")).alias(name)
                                                   for w, name in ((onward, "onward"), (back, "back"))))
    started = runs.where(F.col("onward.words") >= least_words).select("doc_id", *_DOC, "seq", F.col("onward.lines").alias("lines"))
    ended = runs.where(F.col("back.words") >= least_words).select(
        "doc_id", *_DOC, (F.col("seq") - F.col("back.lines") + 1).alias("seq"), F.col("back.lines").alias("lines"))
    return started.union(ended).distinct()


def later_copies(docs: DataFrame, least_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The lines to delete, per document: arrays ``first_lines`` and ``last_lines`` of (overlapping) runs."""
    lines = saved(numbered_lines(docs, id_col, text_col), "lines")
    levels = suffix_ranks(lines, least_words)
    ranks = levels[0].select(*_DOC, "seq", "rank", F.lit(0).alias("level"))
    for level, table in enumerate(levels[1:], 1):
        ranks = ranks.union(table.select(*_DOC, "seq", "rank", F.lit(level).alias("level")))
    # Two runs of n lines are equal if their first and their last 2^k lines are, for 2^k <= n < 2^(k+1).
    level = F.floor(F.log2("lines")).cast("int")
    runs = shortest_passages(lines, least_words).withColumn("level", level)
    heads = runs.join(ranks.withColumnRenamed("rank", "head"), [*_DOC, "seq", "level"])
    tails = heads.withColumn("start", F.col("seq")).withColumn(
        "seq", F.expr("seq + lines - shiftleft(1, level)")).join(ranks.withColumnRenamed("rank", "tail"), [*_DOC, "seq", "level"])
    place = F.struct("doc_id", *_DOC, "start")
    found = saved(tails.select("doc_id", *_DOC, "start", "lines", "head", "tail"), "repeated-runs")
    # Stored, so that the join can split a passage that very many documents share.
    originals = saved(found.groupBy("lines", "head", "tail").agg(F.min(place).alias("original")), "first-runs")
    copies = found.join(originals, ["lines", "head", "tail"]).where(place > F.col("original"))
    numbers = lines.select(*_DOC, "seq", "line_no")
    first = numbers.withColumnsRenamed({"seq": "start", "line_no": "first_line"})
    last = numbers.withColumnsRenamed({"seq": "end", "line_no": "last_line"})
    return (copies.select(*_DOC, "start", (F.col("start") + F.col("lines") - 1).cast("int").alias("end")).distinct()
            .join(first, [*_DOC, "start"]).join(last, [*_DOC, "end"])
            .groupBy(*_DOC).agg(F.collect_list(F.struct("first_line", "last_line")).alias("runs"))
            .select(*_DOC, F.col("runs.first_line").alias("first_lines"), F.col("runs.last_line").alias("last_lines")))


def kept_lines(text: str, first_lines, last_lines) -> str:
    """The text without the lines of the given runs."""
    lines = text.split("\n")
    change = np.zeros(len(lines) + 1, dtype=np.int64)
    np.add.at(change, np.asarray(first_lines), 1)
    np.add.at(change, np.asarray(last_lines) + 1, -1)
    return "\n".join(line for line, inside in zip(lines, np.cumsum(change)) if not inside)


def without_repeated_passages(docs: DataFrame, least_words: int = 50, id_col: str = "doc_id",
                              text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, with later copies of repeated passages cut from the text.

    A passage is a run of whole lines with ``least_words`` words or more; lines without a
    word are passed over. Its first occurrence, by id and then place, stays. A document
    that only repeats earlier ones ends up with an empty text. NULL texts stay NULL.
    Rows that are equal in id and text count as one document and get the same text;
    an empty table stays empty. Other columns pass through, whatever their names.
    """
    copies = later_copies(docs, least_words, id_col, text_col).withColumnsRenamed(
        {name: f"_cut_{name}" for name in [*_DOC, "first_lines", "last_lines"]})

    @F.pandas_udf("string")
    def cut(text: pd.Series, first_lines: pd.Series, last_lines: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else kept_lines(t, a, b) for t, a, b in zip(text, first_lines, last_lines)],
                         dtype=object)

    keys = _document_keys(id_col, text_col)
    joined = docs.join(copies, (keys[0] == copies["_cut_doc_a"]) & (keys[1] == copies["_cut_doc_b"]), "left")
    affected = F.col("_cut_doc_a").isNotNull()
    # Only affected texts go to Python.
    shorter = cut(F.when(affected, F.col(text_col)), "_cut_first_lines", "_cut_last_lines")
    return joined.withColumn(text_col, F.when(affected, shorter).otherwise(F.col(text_col))).select(*docs.columns)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without later copies of passages of 50 words or more."""
    return without_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
