"""Find the collocations of each language: phrases whose words keep company beyond chance.

Only phrases that occur often matter, but most word sequences of a corpus occur once. So
hashed sequences are first summed up by Misra-Gries summaries, one per range of hashes. A
summary of more counters than the occurrences in its range divided by the least count keeps
every frequent sequence, and a few times more counters keep out most of the others. Three
rounds (words, pairs, longer sequences) each consider only sequences whose parts survived so far.

The survivors are marked in a bit map of fixed size, which every task gets. A further pass
counts the marked sequences exactly, by their words. A bit shared by chance, or a rare
sequence that survived, only adds rows that this count drops.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstar.llm.common import saved
from cabstar.sources.files import read_table

LONGEST = 5
UNKNOWN_LANGUAGE = "und"
# Bits that mark surviving sequences (16 MB), whatever the size of the corpus.
MAP_BITS = 27
# Text handled at once in a task, and the words of it hashed at once.
CHUNK_CHARS = 4_000_000
WORDS_AT_ONCE = 100_000
# Hashes, and phrases, that a task adds up before it sends them on.
HELD_HASHES = 4_000_000
HELD_PHRASES = 500_000
# Characters of text behind each range of hashes, and the most ranges, as powers of two.
RANGE_CHARS = 26
MOST_RANGES = 16
# How much more counters a summary has than it needs to keep every frequent sequence.
SPARE = 8

_MIX = np.uint64(0x9E3779B97F4A7C15)
# What each byte is: 0 part of a word, 1 a blank between words, 2 the end of a piece.
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[list(b" \t")] = 1
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


_BYTE_VALUES = _mixed(np.arange(1, 257, dtype=np.uint64) * _MIX)


class Words:
    """The words of a lower-cased text: where they lie, and the number of their piece."""

    def __init__(self, text: bytes):
        self.text = np.frombuffer(text, dtype=np.uint8)
        kind = _KIND[self.text]
        edges = np.flatnonzero(np.diff(kind == 0, prepend=False, append=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.piece = np.searchsorted(np.flatnonzero(kind == 2), self.starts)

    def __len__(self) -> int:
        return len(self.starts)

    def _letters(self, first: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of some words from ``first`` on: where each begins among their letters, and each letter's word and place."""
        lengths = (self.ends - self.starts)[first:first + WORDS_AT_ONCE]
        begins = np.cumsum(lengths) - lengths
        word = np.repeat(np.arange(len(lengths)), lengths)
        return begins, word, np.arange(len(word)) - begins[word]

    def hashes(self) -> np.ndarray:
        hashed = np.zeros(len(self), dtype=np.uint64)
        for first in range(0, len(self), WORDS_AT_ONCE):
            begins, word, place = self._letters(first)
            powers = np.cumprod(np.full(int(place.max()) + 1, _MIX))
            values = _BYTE_VALUES[self.text[self.starts[first:][word] + place]] * powers[place]
            hashed[first:first + len(begins)] = np.add.reduceat(values, begins)
        return _mixed(hashed)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """A number per word, equal for equal words only."""
        _, example, number = np.unique(hashes, return_index=True, return_inverse=True)
        alike = bool(((self.ends - self.starts) == (self.ends - self.starts)[example][number]).all())
        for first in range(0, len(self) if alike else 0, WORDS_AT_ONCE):
            _, word, place = self._letters(first)
            other = self.starts[example][number[first:first + WORDS_AT_ONCE]]
            alike &= bool((self.text[self.starts[first:][word] + place] == self.text[other[word] + place]).all())
        if alike:
            return number
        # Two words share a hash, which next to never happens.
        seen: dict[bytes, int] = {}
        return np.array([seen.setdefault(self.spelled(i, 1), len(seen)) for i in range(len(self))])

    def spelled(self, first: int, count: int) -> bytes:
        return b" ".join(self.text[s:e].tobytes() for s, e in
                         zip(self.starts[first:first + count], self.ends[first:first + count]))


def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, Words]]:
    """The words of some texts of one language at a time; only A-Z are lower-cased."""
    for batch in batches:
        for language, texts in batch.groupby("lang")["text"]:
            held, size = [], 0
            for text in texts:
                held.append(text)
                size += len(text)
                if size >= CHUNK_CHARS:
                    yield language, Words("\n".join(held).encode().lower())
                    held, size = [], 0
            if held:
                yield language, Words("\n".join(held).encode().lower())


def is_marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes >> np.uint64(64 - MAP_BITS)
    return (marks[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def sequences(language: str, words: Words, hashes: np.ndarray, longest: int,
              marks: np.ndarray, checked: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length: the first words of the sequences within a piece, and their hashes.

    Up to the length ``checked``, only marked sequences are returned; a longer one is
    returned if both sequences of one word less inside it were.
    """
    salt = pd.util.hash_array(np.array([language], dtype=object), categorize=False)
    rolled = _mixed(hashes ^ salt)
    single = rolled
    kept = np.ones(len(words), dtype=bool)
    for length in range(1, longest + 1):
        if length > 1:
            rolled = _mixed(rolled[:-1] * _MIX + single[length - 1:])
            kept = kept[:-1] & kept[1:] & (words.piece[length - 1:] == words.piece[:len(words) - length + 1])
        at = np.flatnonzero(kept)
        if length <= checked:
            at = at[is_marked(marks, rolled[at])]
            kept = np.zeros(len(kept), dtype=bool)
            kept[at] = True
        if not len(at):
            return
        yield length, at, rolled[at]


class FrequentHashes:
    """A Misra-Gries summary: counts of hashes, none too low by more than ``lost``.

    With more counters than the occurrences to come divided by ``least``, ``lost`` stays below
    ``least``, so every hash that occurs ``least`` times or more survives. With ``SPARE`` times as
    many, only hashes that come near to ``least`` survive beside them. Summaries merge by adding
    one's counts to the other.
    """

    def __init__(self, occurrences: int, least: int):
        self.counters, self.least, self.lost = SPARE * occurrences // least + 1, least, 0
        self.hashes, self.counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting_size = 0

    def add(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((hashes, counts))
        self.waiting_size += len(hashes)
        if self.waiting_size > self.counters + 100_000:
            self.merge()

    def merge(self) -> None:
        hashes = np.concatenate([self.hashes, *(h for h, _ in self.waiting)])
        counts = np.concatenate([self.counts, *(c for _, c in self.waiting)])
        self.waiting, self.waiting_size = [], 0
        self.hashes, place = np.unique(hashes, return_inverse=True)
        self.counts = np.zeros(len(self.hashes), dtype=np.int64)
        np.add.at(self.counts, place, counts)
        if len(self.hashes) > self.counters:
            excess = int(np.partition(self.counts, -self.counters - 1)[-self.counters - 1])
            self.lost += excess
            left = self.counts > excess
            self.hashes, self.counts = self.hashes[left], self.counts[left] - excess

    def survivors(self) -> np.ndarray:
        """Every hash that may have occurred ``least`` times."""
        self.merge()
        return self.hashes[self.counts + self.lost >= self.least]


def frequent_marks(texts: DataFrame, least: int, marks: np.ndarray, shortest: int, longest: int, range_bits: int) -> np.ndarray:
    """Add to the bit map ``marks`` all sequences of the given lengths that may occur ``least`` times.

    Shorter ones are marked already. Every task sends its counts by range of hashes; a range's
    occurrences come first, so that its summary has enough counters from the start. Each range
    owns a part of the bit map.
    """
    known = texts.sparkSession.sparkContext.broadcast(marks)

    def by_range(found: list[np.ndarray]) -> Iterator[pd.DataFrame]:
        hashes, counts = np.unique(np.concatenate(found), return_counts=True)
        limits = np.arange(1, 1 << range_bits, dtype=np.uint64) << np.uint64(64 - range_bits)
        cuts = np.concatenate([[0], np.searchsorted(hashes, limits), [len(hashes)]])
        filled = np.flatnonzero(np.diff(cuts))
        parts = [slice(cuts[i], cuts[i + 1]) for i in filled]
        yield pd.DataFrame({"range": filled, "occurrences": [int(counts[part].sum()) for part in parts],
                            "hashes": None, "counts": None})
        yield pd.DataFrame({"range": filled, "occurrences": 0, "hashes": [hashes[part].tobytes() for part in parts],
                            "counts": [counts[part].astype(np.uint32).tobytes() for part in parts]})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[np.ndarray] = []
        for language, words in chunks(batches):
            if len(words):
                held += [rolled for length, _, rolled in sequences(
                    language, words, words.hashes(), longest, known.value, shortest - 1) if length >= shortest]
            if sum(map(len, held)) > HELD_HASHES:
                yield from by_range(held)
                held = []
        if held:
            yield from by_range(held)

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, occurrences, summary = None, 0, None

        def marked() -> pd.DataFrame:
            part = np.zeros(1 << (MAP_BITS - range_bits), dtype=bool)
            bits = summary.survivors() >> np.uint64(64 - MAP_BITS)
            part[(bits & np.uint64(len(part) - 1)).astype(np.int64)] = True
            return pd.DataFrame({"range": [current], "marks": [np.packbits(part, bitorder="little").tobytes()]})

        for batch in batches:
            for row in batch.itertuples():
                if row.range != current:
                    if summary:
                        yield marked()
                    current, occurrences, summary = row.range, 0, None
                if row.hashes is None:
                    occurrences += row.occurrences
                else:
                    summary = summary or FrequentHashes(occurrences, least)
                    summary.add(np.frombuffer(row.hashes, np.uint64), np.frombuffer(row.counts, np.uint32).astype(np.int64))
        if summary:
            yield marked()

    counted = texts.mapInPandas(count, "range int, occurrences long, hashes binary, counts binary")
    dealt = counted.repartition("range").sortWithinPartitions("range", F.col("hashes").isNotNull())
    marks, width = marks.copy(), len(marks) >> range_bits
    # The parts together are the bit map, whose size is fixed.
    for row in dealt.mapInPandas(summarise, "range int, marks binary").collect():
        marks[row["range"] * width:(row["range"] + 1) * width] |= np.frombuffer(row["marks"], np.uint8)
    known.unpersist()
    return marks


def phrase_counts(texts: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase``, ``length`` in words and ``n`` of all sequences of up to five words that occur
    ``least`` times or more; the empty phrase counts all words of the language."""
    characters = texts.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0
    range_bits = min(max(3, (characters >> RANGE_CHARS).bit_length()), MOST_RANGES)
    marks = np.zeros(1 << (MAP_BITS - 3), dtype=np.uint8)
    for shortest, longest in ((1, 1), (2, 2), (3, LONGEST)):
        marks = frequent_marks(texts, least, marks, shortest, longest, range_bits)
    known = texts.sparkSession.sparkContext.broadcast(marks)

    def by_range(held: Counter) -> pd.DataFrame:
        counts = pd.DataFrame(held.keys(), columns=["lang", "phrases"]).assign(counts=list(held.values()))
        hashes = pd.util.hash_array(counts["phrases"].to_numpy(object), categorize=False)
        counts["range"] = (hashes >> np.uint64(64 - range_bits)).astype(np.int64)
        return counts.groupby(["range", "lang"], as_index=False).agg(list)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter = Counter()
        for language, words in chunks(batches):
            if not len(words):
                continue
            held[language, ""] += len(words)
            hashes = words.hashes()
            single = numbers = words.numbers(hashes)
            for length, at, _ in sequences(language, words, hashes, LONGEST, known.value, LONGEST):
                # A sequence is told by the number of its beginning and by its last word.
                numbers = numbers[at] * np.int64(len(words)) + single[at + length - 1]
                _, example, number, n = np.unique(numbers, return_index=True, return_inverse=True, return_counts=True)
                for first, uses in zip(at[example].tolist(), n.tolist()):
                    held[language, words.spelled(first, length).decode()] += uses
                numbers = np.zeros(len(words), dtype=np.int64)
                numbers[at] = number
            if len(held) > HELD_PHRASES:
                yield by_range(held)
                held.clear()
        if held:
            yield by_range(held)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, totals = None, Counter()

        def frequent() -> pd.DataFrame:
            kept = [(lang, phrase, phrase.count(" ") + 1 if phrase else 0, n) for (lang, phrase), n in totals.items()
                    if n >= least or not phrase]
            return pd.DataFrame(kept, columns=["lang", "phrase", "length", "n"])

        for batch in batches:
            for row in batch.itertuples():
                if row.range != current:
                    yield frequent()
                    current, totals = row.range, Counter()
                for phrase, n in zip(row.phrases, row.counts.tolist()):
                    totals[row.lang, phrase] += n
        yield frequent()

    # A range holds few phrases, since the bit map let only frequent ones through.
    counted = texts.mapInPandas(count, "range int, lang string, phrases array<string>, counts array<long>")
    return counted.repartition("range").sortWithinPartitions("range").mapInPandas(
        add_up, "lang string, phrase string, length int, n long")


def _part(first: Column | int, count: Column | int) -> Column:
    return F.array_join(F.slice("words", first, count), " ")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """The ``top`` best-scoring phrases of two to five words of every language.

    Texts are cut into pieces at ``.,;:!?`` and line ends, and those into words at spaces and
    tabs; A-Z are lower-cased. A phrase has to occur ``least`` times. Its score compares how
    often it occurs with what its two parts would give by chance: floor(1000 * a * n / (l * r))
    for ``a`` occurrences of the phrase, ``l`` and ``r`` of the parts and ``n`` words, at the cut
    where that is lowest. A phrase is dropped if a longer one contains it every time. Returns
    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``; ties go to the more
    frequent phrase and then to the first by its bytes.

    A NULL language is ``und``; NULL and empty texts have no words; repeated rows count each time;
    an empty table gives no rows; other columns are ignored. A very long text is handled whole and
    takes some five times its size in memory.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
                        F.col(text_col).alias("text")).where("text IS NOT NULL")
    # Stored, so that the joins below read two tables and a part common to many phrases can be split.
    counts = saved(phrase_counts(texts, least), "phrase-counts")
    phrases = counts.where("length > 1").select("lang", "phrase", "length", F.col("n").alias("a"),
                                                F.split("phrase", " ", -1).alias("words"))

    inner = phrases.where("length > 2").select(
        "lang", "a", "words", F.explode(F.sequence(F.lit(2), F.col("length") - 1)).alias("size"), "length").select(
        "lang", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)).alias("first")).select(
        "lang", _part(F.col("first"), F.col("size")).alias("phrase"), F.col("a").alias("longer"))
    covered = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    free = phrases.join(covered, ["lang", "phrase"], "left").where("longer IS NULL OR longer < a").drop("longer")

    parts = counts.where("length > 0").select("lang", F.col("phrase").alias("part"), F.col("n").alias("uses"))
    # Stored by itself, so that its size decides how it is joined.
    totals = saved(counts.where("length = 0").select("lang", "n"), "language-words")
    cuts = free.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1))).select(
        "lang", "phrase", "a", "k", _part(1, F.col("k")).alias("left"), _part(F.col("k") + 1, F.col("length")).alias("right"))
    known = (cuts.join(parts.withColumnsRenamed({"part": "left", "uses": "l"}), ["lang", "left"])
             .join(parts.withColumnsRenamed({"part": "right", "uses": "r"}), ["lang", "right"]).join(totals, "lang"))
    exact = {name: F.col(name).cast("decimal(19,0)") for name in "alrn"}
    above, below = exact["a"] * exact["n"] * F.lit(1000), exact["l"] * exact["r"]
    scored = known.withColumn("score", ((above - above % below) / below).cast("long"))
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))
    ranked = saved(lowest.select("lang", "phrase", "cut.*"), "phrase-scores")

    # Only the best of each group of phrases stay, in ever fewer groups, so that no task ranks them all.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    groups = ranked.count() // (20 * top)
    while groups:
        group = F.pmod(F.xxhash64("phrase"), F.lit(groups + 1))
        place = F.row_number().over(Window.partitionBy("lang", group).orderBy(*order))
        ranked = ranked.withColumn("place", place).where(F.col("place") <= top).drop("place")
        groups //= 10
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    return ranked.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collocations of all documents, by language."""
    return collocations(read_table(spark, data_dir, "documents"))
