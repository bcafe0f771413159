"""Classes of near copies against a comparison of all pairs."""

import math
import random
from itertools import combinations

from cabstar.llm.near_copies import aligned_similarity, near_copy_classes, shingles


def expected(docs, least):
    """Class of each document, from all pairs."""
    classes = {doc_id: doc_id for doc_id, _ in docs}
    sequences = {doc_id: shingles(text) for doc_id, text in docs}
    for (a, text_a), (b, text_b) in combinations(docs, 2):
        if text_a == text_b or aligned_similarity(sequences[a], sequences[b], least) >= least:
            low, high = sorted((classes[a], classes[b]))
            classes = {doc_id: low if c == high else c for doc_id, c in classes.items()}
    return classes


def edited(rng, words, edits):
    """Replace, drop or repeat some words."""
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at:at + 1] = rng.choice([["new" + str(rng.random())], [], [words[at]] * 2])
    return " ".join(words)


def test_matches_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    # Made-up texts: two originals that share half their words, with copies that have up to
    # nine edits, so that many are near some copies and too far from others.
    first = [f"w{rng.randrange(5000)}" for _ in range(150)]
    second = first[:75] + [f"w{rng.randrange(5000)}" for _ in range(75)]
    texts = [edited(rng, rng.choice([first, second]), rng.randrange(10)) for _ in range(150)]
    docs = list(enumerate(texts + texts[:5] + [f"only {i}" for i in range(5)]))
    found = near_copy_classes(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == expected(docs, 0.8)


def test_short_texts_that_differ_by_one_word(spark):
    # Made-up texts of 6 to 20 words, each followed by its copy with a word more at the end or start.
    texts = []
    for length in range(6, 21):
        for side in ("end", "start"):
            words = [f"{side}{length}w{i}" for i in range(length)]
            texts += [words, [*words, "more"] if side == "end" else ["more", *words]]
    docs = [(i, " ".join(words)) for i, words in enumerate(texts)]
    found = near_copy_classes(spark.createDataFrame(docs, "doc_id long, text string"))
    # From 8 words on, at least 4 of 5 shingles are common.
    assert {r.doc_id: r.class_id for r in found.collect()} == {
        i: i - 1 if i % 2 and len(texts[i]) > 8 else i for i in range(len(texts))}


def test_crowds_of_short_texts_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    # Made-up texts of 8 to 70 words with up to three edits.
    originals = [[f"w{rng.randrange(5000)}" for _ in range(length)] for length in (8, 12, 20, 35, 50, 70)]
    docs = list(enumerate(edited(rng, rng.choice(originals), rng.randrange(4)) for _ in range(200)))
    found = near_copy_classes(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == expected(docs, 0.8)


def test_long_texts_near_the_threshold(spark):
    rng = random.Random(5)
    # Made-up texts of 100 to 250 words, each with a copy of a similarity around 0.8.
    docs = []
    for _ in range(120):
        words = [f"w{rng.randrange(9000)}" for _ in range(rng.randrange(100, 250))]
        docs += [" ".join(words), edited(rng, words, len(words) // 45)]
    docs = list(enumerate(docs))
    frame, truth = spark.createDataFrame(docs, "doc_id long, text string"), expected(docs, 0.8)
    links = {doc_id for doc_id, class_id in truth.items() if class_id != doc_id}
    exact = {r.doc_id: r.class_id for r in near_copy_classes(frame, short=math.inf).collect()}
    assert exact == truth and 20 < len(links) < 120
    hashed = {r.doc_id for r in near_copy_classes(frame).where("doc_id <> class_id").collect()}
    assert hashed <= links and len(hashed) >= 0.98 * len(links)


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, 1), (2, None, 2), (3, "", 3), (4, "", 4), (5, "...", 5), (6, "one", 6), (6, "one", 6), (7, "One!", 7)],
        "doc_id long, text string, node int")
    assert sorted(map(tuple, near_copy_classes(docs).collect())) == [
        (1, 1), (2, 2), (3, 3), (4, 3), (5, 5), (6, 6), (6, 6), (7, 6)]
    assert near_copy_classes(docs.limit(0)).count() == 0
