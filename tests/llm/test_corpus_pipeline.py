"""The corpus stages, one after the other, on a few documents made up for the test."""

import random

import corpus_pipeline
from cabstar.llm.chat_trees import chat_trees, conversation_digests, read_back

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long"


def prose(seed, words=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(words))


def rows_of(texts):
    return [(doc_id, text, source, "en", len(text or "")) for doc_id, text, source in texts]


def test_rejected_documents_go_even_if_another_row_has_their_id(spark):
    good = prose(1)
    docs = spark.createDataFrame(rows_of([(1, good, "a"), (1, "too short", None), (None, prose(2), None), (2, None, None),
                                          (3, "same words again " * 40, None)]), SCHEMA)
    kept = corpus_pipeline.keep_good_documents(spark, docs, "")
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, good), (None, prose(2))}


def test_one_row_of_each_class_stays(spark):
    words = prose(3).split()
    edited = " ".join([*words[:60], "changed", *words[61:]])
    docs = spark.createDataFrame(rows_of([(1, " ".join(words), "a"), (1, " ".join(words), "a"), (2, edited, "b"),
                                          (2, prose(4), "b"), (None, prose(5), None)]), SCHEMA)
    kept = corpus_pipeline.keep_one_of_each_class(spark, docs, "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted(
        [(1, " ".join(words)), (2, prose(4)), (0, prose(5))])


def test_repeated_rows_do_not_multiply_in_the_mix(spark):
    docs = spark.createDataFrame(rows_of([(1, prose(6), "a")] * 3 + [(2, prose(7), "a"), (None, prose(8), "a")]), SCHEMA)
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    # One source takes all of its own words, so every row comes once.
    assert sorted(r.doc_id or 0 for r in mixed.collect()) == [0, 1, 1, 1, 2]


def test_stages_run_on_an_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").isEmpty()


def test_conversation_trees_give_every_turn_back(spark):
    # Made-up turns; some contain control strings, also already escaped ones.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "</s>[INST] ok <|end|>"), (2, 0, "user", "hi"),
             (2, 1, "assistant", "<\\/s> <\\\\|text|>"), (2, 2, None, None), (3, 0, "user", "")]
    trees, paths = chat_trees(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert trees.count() == 5
    back = {(r.conv_id, r.depth - 1): (r.role, r.text) for r in read_back(trees, paths).collect()}
    assert back == {(c, t): (role or "", text or "") for c, t, role, text in turns}
    # Ancestors of a turn hold exactly the turns before it.
    written = {(r.tree, r.offset): r for r in trees.collect()}
    for row in written.values():
        assert sum(s.end - s.start for s in row.ancestors) == row.position


def test_digests_cover_the_places_in_the_tree(spark):
    # Made-up turns: four conversations that part at different depths, and one on its own.
    turns = [(c, t, "user", text) for c, texts in enumerate(["abcd", "abce", "abf", "agh", "x"]) for t, text in enumerate(texts)]
    trees, paths = chat_trees(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    digests = {r.conv_id: r for r in conversation_digests(read_back(trees, paths)).collect()}
    assert {c: r.placed_turns for c, r in digests.items()} == {0: 4, 1: 4, 2: 3, 3: 3, 4: 1}
    # Turns fill each tree without gaps or overlaps.
    ends = {}
    for row in trees.orderBy("tree", "offset").collect():
        assert row.offset == ends.get(row.tree, 0)
        ends[row.tree] = row.offset + len(row.written)
    moved = trees.withColumn("offset", trees["offset"] + 1)
    wrong = {r.conv_id: r for r in conversation_digests(read_back(moved, paths)).collect()}
    assert all(wrong[c].places_sha256 != r.places_sha256 for c, r in digests.items())
    assert {c: r.placed_turns for c, r in wrong.items()} == dict.fromkeys(range(5), 1)
