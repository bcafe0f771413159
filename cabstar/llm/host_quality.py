"""Document quality rules with verdicts on whole hosts.

Each document is measured by a few counts of its words and lines and judged by
rules on them. The share of a host's documents that fail is then shrunk towards
the share usual among hosts, by a beta prior fitted to all hosts, so that a host
with few documents is not condemned by one of them. Documents of a host whose
shrunk share stays too high are rejected with it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.llm.common import WORD_PATTERN, saved, with_matches
from cabstar.sources.files import read_table

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_WORD = re.compile(WORD_PATTERN)
_SYMBOL = re.compile(r"[#*$%&|<>]+")


def repeated_words(words: list[str]) -> int:
    """Words inside any three-word window that occurs twice or more, all occurrences included."""
    if len(words) < 4:
        return 0
    numbers: dict[str, int] = {}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in words], dtype=np.int64)
    pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1]
    _, window, uses = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    repeated = uses[window] > 1
    covered = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        covered[shift:shift + len(repeated)] |= repeated
    return int(covered.sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The counts of :data:`COUNTS` for one text; all 0 for NULL or empty."""
    words = _WORD.findall(text or "")
    if not words:
        return 0, 0, 0, 0, 0
    lines = [line for line in text.split("\n") if _WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(map(len, _SYMBOL.findall(text))),
            len(lines) - len(set(lines)), repeated_words(words))


def _measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = np.array([text_counts(text) for text in batch["text"]], dtype=np.int64).reshape(-1, len(COUNTS))
        yield batch[["doc_id", "host"]].assign(**{name: counts[:, i] for i, name in enumerate(COUNTS)})


def host_failure_rates(measured: DataFrame) -> DataFrame:
    """Failing documents per host, and their share shrunk by an empirical beta prior.

    The prior's mean is the failing share of all documents with a host. Its strength follows from
    how much more the shares of the hosts differ than chance alone would make them, given
    how many documents each host has. If they differ no more than that, all hosts get the mean.
    """
    hosts = measured.where("host IS NOT NULL").groupBy("host").agg(
        F.count(F.lit(1)).alias("documents"), F.count_if("failed").alias("failures"))
    n, failures = F.col("documents").cast("double"), F.col("failures").cast("double")
    sums = hosts.agg(F.count(F.lit(1)).alias("hosts"), F.sum(n).alias("n"), F.sum(n * n).alias("n2"), F.sum(failures).alias("x"),
                     F.sum(failures * failures / n).alias("x2")).first()
    mean = sums["x"] / sums["n"] if sums["hosts"] else 0.0
    by_chance = mean * (1 - mean)
    # Of the squared differences from the mean, weighted by documents, chance explains one part per
    # host but one; ``alike`` is the correlation of documents of one host that explains the rest.
    spare = sums["n"] - sums["n2"] / sums["n"] - (sums["hosts"] - 1) if sums["hosts"] else 0.0
    alike = 0.0
    if by_chance > 0 and spare > 0:
        alike = ((sums["x2"] - sums["n"] * mean ** 2) / by_chance - (sums["hosts"] - 1)) / spare
    if alike <= 0:
        return hosts.withColumn("failure_rate", F.lit(mean))
    # Never less than one document's worth of belief.
    strength = max(1 / alike - 1, 1.0)
    return hosts.withColumn("failure_rate", (F.col("failures") + mean * strength) / (F.col("documents") + strength))


def judge_documents(docs: DataFrame, least_words: int = 50, most_repeated: float = 0.5, most_symbols: float = 0.1,
                    most_host_failures: float = 0.5, id_col: str = "doc_id", text_col: str = "text",
                    host_col: str = "source") -> DataFrame:
    """Judge every document by its own text and by its host.

    Returns ``doc_id``, ``host``, the counts of :data:`COUNTS`, ``base_failed`` (fewer than
    ``least_words`` words, or more than ``most_repeated`` of them in repeated three-word
    windows), ``failed`` (that, or more than ``most_symbols`` markup symbols per word
    character), ``failure_rate`` of the host and ``kept``. A document is kept if it passes
    the base rules and its host's shrunk share of failed documents is at most
    ``most_host_failures``. Documents without a host are judged by their text alone; a NULL
    or empty text has no words and fails; repeated rows are judged alike; an empty table
    gives no rows. A very long text is measured whole. A document that only has many symbols is
    kept, but counts against its host. Other columns of ``docs`` are ignored.
    """
    schema = docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).alias("host")).schema
    for name in COUNTS:
        schema = schema.add(name, "long")
    measured = docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"),
                           F.col(text_col).alias("text")).mapInPandas(_measure, schema)
    base_failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    judged = saved(measured.withColumn("base_failed", base_failed).withColumn(
        "failed", F.col("base_failed") | (F.col("n_symbols") > most_symbols * F.col("word_chars"))), "measured-documents")
    # Stored, so that the documents of a large host can be split over several tasks of the join.
    rates = saved(host_failure_rates(judged).select("host", "failure_rate"), "host-rates")
    host_passes = F.coalesce(F.col("failure_rate") <= most_host_failures, F.lit(True))
    return with_matches(judged, rates, ["host"]).withColumn("kept", ~F.col("base_failed") & host_passes)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdicts of all documents."""
    judged = judge_documents(read_table(spark, data_dir, "documents"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "failure_rate")
