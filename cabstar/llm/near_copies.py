"""Find documents that are near copies of each other in the order of their words.

Each text becomes its sequence of five-word shingles, repeats told apart by number.
Per random ordering, the few smallest shingles are kept in the order of the text and
hashed (order MinHash), so texts that share a hash are likely to agree in wording and
in order. Such candidates are checked by aligning the two sequences inside a band, and
linked texts form classes.

A bucket of candidates may be large. It is first compared with its most typical member,
the one that shares most of its hashes with others, as the source of many edited copies
does, and then with the most typical text that is still alone. That joins most of it. Texts
of a bucket that are then still in different classes are compared if they share one of
their rarest shingles, as all similar texts do, so no link within a bucket is lost.

Texts of few shingles often share no hash, however similar they are. They are all compared by
their rarest shingles, so every link of a short text is found. Longer texts have to share a
bucket, which two that are just similar enough miss about once in a thousand times.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstar.llm.common import saved
from cabstar.sources.files import read_table

SHINGLE_WORDS = 5
# At a similarity of 0.8, long texts share a given hash with probability 0.8^7, and at least one
# of the 32 with 0.9995; texts of 50 shingles do with 0.9988. Texts that only share a passage
# seldom do.
ORDERINGS = 32
SMALLEST = 7
# Texts of fewer shingles do not depend on shared hashes.
SHORT = 50
# Short texts also meet by their smallest shingle in some orderings. That joins most of a crowd
# of short copies before its texts are compared by rare shingles.
SHORT_ORDERINGS = 8
_WORD = re.compile(r"\w+")
_ODD = np.random.default_rng(20).integers(1 << 62, size=ORDERINGS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def shingles(text: str) -> np.ndarray:
    """Hashes of the text's shingles in order; the second occurrence of one differs from the first.

    A text of fewer words than a shingle is one shingle; one without words has none.
    """
    words = _WORD.findall(text.lower())
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashed = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    width = min(SHINGLE_WORDS, len(words))
    rolled = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        rolled = _mixed(rolled + hashed[i:i + len(rolled)])
    order = np.argsort(rolled, kind="stable")
    ranked = rolled[order]
    new = np.append(True, ranked[1:] != ranked[:-1])
    if not new.all():
        place = np.arange(len(ranked))
        occurrence = place - np.maximum.accumulate(np.where(new, place, 0))
        rolled[order] = np.where(occurrence > 0, _mixed(ranked + occurrence.astype(np.uint64)), ranked)
    return rolled


def order_sketches(sequence: np.ndarray, short: bool = False) -> np.ndarray:
    """One hash per ordering, of its smallest shingles in the order of the text.

    A short text's smallest shingles in the first orderings follow.
    """
    kept = min(SMALLEST, len(sequence))
    ranked = _mixed(sequence[None, :] * _ODD[:, None])
    smallest = np.argpartition(ranked, kept - 1, axis=1)[:, :kept]
    in_order = sequence[np.sort(smallest, axis=1)]
    sketch = np.zeros(ORDERINGS, dtype=np.uint64)
    for i in range(kept):
        sketch = _mixed(sketch + in_order[:, i])
    if short:
        sketch = np.append(sketch, sequence[ranked[:SHORT_ORDERINGS].argmin(axis=1)])
    return sketch.view(np.int64)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Shingles aligned in order, as a share of all shingles of both; 0 if surely below ``least``.

    An alignment that reaches ``least`` leaves so few shingles over that no aligned pair lies
    further apart than the band, so the band changes no result.
    """
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    total = len(a) + len(b)
    band = total * (1 - least) / (1 + least) + 1e-6
    near = np.abs(in_a - in_b) <= band
    if near.sum() < least * (total - near.sum()) or not total:
        return 0.0
    places = in_b[near][np.argsort(in_a[near])]
    aligned = len(places)
    if (np.diff(places) < 0).any():
        ends: list[int] = []
        for place in places.tolist():
            at = bisect_left(ends, place)
            ends[at:at + 1] = [place]
        aligned = len(ends)
    return aligned / (total - aligned)


def sketched_texts(texts: DataFrame, short: float) -> DataFrame:
    """``node``, ``length`` in shingles and ``sketches`` of the texts with words; up to ``short`` shingles are a short text."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            nodes, lengths, found = [], [], []
            for node, text in zip(batch["node"], batch["text"]):
                sequence = shingles(text)
                if len(sequence):
                    nodes.append(node)
                    lengths.append(len(sequence))
                    found.append(order_sketches(sequence, len(sequence) <= short))
            if nodes:
                yield pd.DataFrame({"node": nodes, "length": lengths, "sketches": found})

    return texts.mapInPandas(sketch, "node binary, length long, sketches array<long>")


def linked_pairs(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose texts are similar enough."""

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Many pairs share their first text.
            sequences = {node: shingles(text) for node, text in zip(batch["a"], batch["text_a"])}
            linked = [aligned_similarity(sequences[a], shingles(text), least) >= least
                      for a, text in zip(batch["a"], batch["text_b"])]
            yield batch.loc[linked, ["a", "b"]]

    first = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(second, "b").join(first, "a").select("a", "b", "text_a", "text_b").mapInPandas(
        verify, "a binary, b binary")


def _shingle_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sequences = [shingles(text).view(np.int64) for text in batch["text"]]
        lengths = np.array([len(sequence) for sequence in sequences], dtype=np.int64)
        texts = batch[["node", "root"]].assign(length=lengths)
        yield texts.loc[texts.index.repeat(lengths)].assign(shingle=np.concatenate([np.zeros(0, np.int64), *sequences]))


def pairs_by_rare_shingles(texts: DataFrame, least: float) -> DataFrame:
    """The pairs (``a``, ``b``) of texts with different roots that may be similar enough.

    Two similar texts have at least ``least / (1 + least)`` of their shingles in common. If
    both list their shingles from the rarest on, the first common one stands so early in both
    lists that as many can follow it. Only these beginnings of the lists are joined. How long
    they are depends on the other text's length, so texts meet by bands of length.
    """
    share, band_width = least / (1 + least), math.log(1.05)

    def band(length: Column) -> Column:
        return F.floor(F.log(length) / band_width)

    def last_place(length: Column, other_length: Column) -> Column:
        return length + 1 - F.ceil(share * (length + other_length) - 1e-6)

    rows = saved(texts.select("node", "root", "text").mapInPandas(
        _shingle_rows, "node binary, root binary, length long, shingle long"), "shingles")
    by_root = rows.groupBy("shingle", "root").agg(F.count(F.lit(1)).alias("uses"))
    uses = by_root.groupBy("shingle").agg(F.sum("uses").alias("uses"), F.max_by("root", "uses").alias("main_root"),
                                          F.count(F.lit(1)).alias("roots"))
    rarest_first = Window.partitionBy("node").orderBy("uses", "shingle")
    length = F.col("length")
    early = saved(rows.join(uses, "shingle").withColumn("place", F.row_number().over(rarest_first))
                  .where((F.col("place") <= last_place(length, least * length)) & (F.col("roots") > 1))
                  .withColumn("band", band(length))
                  .withColumn("other_band", F.explode(F.sequence(band(least * length), band(length / least))))
                  .where(F.col("place") <= last_place(length, F.exp(F.col("other_band") * band_width)))
                  .select("shingle", "band", "other_band", "node", "root", "main_root", "length", "place"), "rare-shingles")
    # Of two texts with different roots, one at least is not of the shingle's main root.
    one = early.where("root <> main_root").alias("one")
    other = early.alias("other")
    enough = (F.col("one.place") <= last_place(F.col("one.length"), F.col("other.length"))) & (
        F.col("other.place") <= last_place(F.col("other.length"), F.col("one.length")))
    met = one.join(other, (F.col("one.shingle") == F.col("other.shingle")) & (F.col("one.band") == F.col("other.other_band"))
                   & (F.col("one.other_band") == F.col("other.band")) & (F.col("one.root") != F.col("other.root")) & enough)
    return met.select(F.least("one.node", "other.node").alias("a"), F.greatest("one.node", "other.node").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is linked to over any number of links.

    Every round takes the smallest root among neighbours and then that root's own root,
    until nothing changes.
    """
    edges = saved(links.union(links.select("b", "a")).distinct(), "links")
    roots = saved(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")), "roots")
    while True:
        offered = edges.join(roots, edges["b"] == roots["node"]).groupBy(F.col("a").alias("node")).agg(F.min("root").alias("offer"))
        nearer = roots.join(offered, "node").select("node", F.col("root").alias("old"), F.least("root", "offer").alias("via"))
        jump = roots.select(F.col("node").alias("via"), F.col("root").alias("beyond"))
        step = saved(nearer.join(jump, "via").select("node", "old", F.least("via", "beyond").alias("root")), "roots")
        roots = step.select("node", "root")
        if step.where("old <> root").isEmpty():
            return roots


def near_copy_classes(docs: DataFrame, least: float = 0.8, short: float = SHORT, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id among a document's exact and near copies.

    Two texts are linked if at least ``least`` of their shingles align, and classes follow
    links. Texts of up to ``short`` shingles are compared exactly; longer ones have to share a hash of
    their sketches. ``short=math.inf`` compares all texts exactly, at a higher cost for long ones.
    Equal texts are copies even if empty; a text without words has no other
    copies; a NULL text is a class of its own. Repeated rows are copies of each other.
    An empty table gives no rows, and other columns of ``docs`` are ignored.
    """
    keyed = docs.select(F.col(id_col).alias("doc_id"), F.unhex(F.md5(F.col(text_col))).alias("node"), F.col(text_col).alias("text"))
    copies = saved(keyed.select("doc_id", "node"), "text-keys")
    # A text is sketched wherever it occurs; copies then drop out by their key.
    # Short texts and the longer ones that can match them.
    short = short / least
    sketched = sketched_texts(keyed.where("text IS NOT NULL").select("node", "text"), short)
    buckets = saved(sketched.select("node", "length", F.posexplode("sketches").alias("ordering", "sketch")).distinct(), "sketches")
    short_texts = saved(buckets.where((F.col("ordering") == 0) & (F.col("length") <= short)).select("node"), "short-texts")
    shared = buckets.groupBy("ordering", "sketch").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    buckets = saved(buckets.join(shared, ["ordering", "sketch"]), "shared-sketches")
    typical = buckets.groupBy("node").agg(F.sum("texts").alias("company"))
    buckets = saved(buckets.drop("texts").join(typical, "node"), "buckets")
    candidates = buckets.select("node").union(short_texts).distinct()
    texts = saved(keyed.join(candidates, "node", "left_semi").groupBy("node").agg(F.first("text").alias("text")), "candidate-texts")

    roots, links, tried = None, None, None
    for last in (False, False, True):
        held = buckets.withColumn("root", F.lit(None).cast("binary")) if roots is None else buckets.join(roots, "node", "left")
        # The most typical text, in the second round of those not linked yet.
        member = F.struct(F.col("root").isNull().alias("alone"), "company", "node", "length", F.coalesce("root", "node").alias("root"))
        held = held.withColumn("member", member).select("ordering", "sketch", "member")
        mixed = held.groupBy("ordering", "sketch").agg(
            F.min("member.root").alias("low"), F.max("member.root").alias("high"), F.max("member").alias("other")).where("low <> high")
        open_rows = held.join(mixed.drop("low", "high"), ["ordering", "sketch"])
        if last:
            rest = short_texts.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"))
            rest = rest.union(open_rows.select("member.node", "member.root")).distinct()
            pairs = pairs_by_rare_shingles(rest.join(texts, "node"), least)
        else:
            # Texts whose lengths differ too much cannot align well enough.
            comparable = F.least("member.length", "other.length") >= least * F.greatest("member.length", "other.length")
            pairs = open_rows.where((F.col("member.root") != F.col("other.root")) & comparable).select(
                F.least("member.node", "other.node").alias("a"), F.greatest("member.node", "other.node").alias("b")).distinct()
        pairs = saved(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"), "pairs")
        tried = pairs if tried is None else tried.union(pairs)
        found = saved(linked_pairs(pairs, texts, least), "near-pairs")
        links = found if links is None else links.union(found)
        roots = components(links)

    named = copies.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    # Stored, so that the join can split a very large class.
    firsts = saved(named.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("class_id")), "first-copies")
    return named.join(firsts, "root", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of exact and near copies among all documents."""
    return near_copy_classes(read_table(spark, data_dir, "documents"))
