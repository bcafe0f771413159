"""Collocations against a direct count of all phrases."""

import re
from collections import Counter

import numpy as np
import pytest

from cabstar.llm import phrases
from cabstar.llm.phrases import FrequentHashes, Words, collocations

SCHEMA = "doc_id long, text string, lang string, phrase int"


def direct(rows, least, top):
    """All sequences counted in memory, with the same cuts and order."""
    uses, totals = Counter(), Counter()
    for _, text, lang, _ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            uses.update((lang or "und", tuple(words[i:i + n])) for n in range(1, 6) for i in range(len(words) - n + 1))
    often = {key: a for key, a in uses.items() if len(key[1]) > 1 and a >= least}
    covered = {(lang, words[i:i + n]) for (lang, words), a in often.items() for n in range(2, len(words))
               for i in range(len(words) - n + 1) if a >= often[lang, words[i:i + n]]}
    found = {}
    for (lang, words), a in often.items():
        if (lang, words) not in covered:
            cuts = [(1000 * a * totals[lang] // (uses[lang, words[:k]] * uses[lang, words[k:]]), k,
                     uses[lang, words[:k]], uses[lang, words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
            for lang, ranked in found.items()
            for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1)}


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(7)
    vocabulary = ["The", "cat", "sat", "on", "mat\xa0", "é", "É", "straße", "b", " ", "x" * 300, "漢字"]
    marks = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "\x0b"]
    texts = ["".join(rng.choice(vocabulary, p=[.3, .2, .1, .1, .05, .05, .05, .05, .04, .03, .02, .01]) + rng.choice(marks)
                     for _ in range(rng.integers(1, 80))) for _ in range(150)]
    made_up = [(i, text, [None, "en", "de"][i % 3], 0) for i, text in enumerate(texts)]
    return made_up + made_up[:40] + [(None, None, "en", 0), (900, "", None, 0), (901, " .,\n", "fr", 0)]


def test_phrases_equal_a_direct_count(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    for least, top in ((4, 2000), (12, 7)):
        found = set(map(tuple, collocations(docs, least=least, top=top).collect()))
        assert found == direct(rows, least, top) and found


def test_words_with_equal_hashes_are_told_apart(monkeypatch):
    words = Words(b"one two one three two")
    assert len(set(words.numbers(words.hashes()))) == 3
    assert list(words.numbers(np.zeros(5, dtype=np.uint64))) == [0, 1, 0, 2, 1]
    monkeypatch.setattr(phrases, "WORDS_AT_ONCE", 2)
    assert list(words.hashes()) == list(Words(b"one two one three two").hashes())
    assert list(words.numbers(np.array([7, 8, 7, 8, 8], dtype=np.uint64))) == [0, 1, 0, 2, 1]


def test_summaries_keep_every_frequent_hash():
    rng = np.random.default_rng(3)
    stream = np.concatenate([rng.integers(0, 1 << 40, 300_000), np.repeat(np.arange(50), 100), np.full(5000, 77)]).astype(np.uint64)
    rng.shuffle(stream)
    summary = FrequentHashes(len(stream), 100)
    for part in np.array_split(stream, 9):
        summary.add(*np.unique(part, return_counts=True))
        summary.merge()
        assert len(summary.hashes) <= summary.counters
    assert {*range(50), 77} <= set(summary.survivors().tolist()) and len(summary.survivors()) < 60


def test_empty_table_and_very_long_text(spark, rows):
    assert collocations(spark.createDataFrame([], SCHEMA)).isEmpty()
    long_text = " ".join(text for _, text, _, _ in rows if text) * 60
    found = set(map(tuple, collocations(spark.createDataFrame([(1, long_text, "en", 0)], SCHEMA), least=200).collect()))
    assert found == direct([(1, long_text, "en", 0)], 200, 2000)
