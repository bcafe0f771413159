"""Passage removal against a direct search over all runs of lines."""

import random

from cabstar.llm.line_dedup import without_repeated_passages


def expected(docs, least_words):
    """Delete each line inside a run of enough words that begins at an earlier place too."""
    lines = {doc_id: text.split("\n") for doc_id, text in docs}
    worded = {d: [i for i, line in enumerate(ls) if line.split()] for d, ls in lines.items()}
    seen, cut = set(), set()
    for d in sorted(lines):
        for a in range(len(worded[d])):
            for b in range(a, len(worded[d])):
                run = tuple(lines[d][i] for i in worded[d][a:b + 1])
                if sum(len(line.split()) for line in run) >= least_words:
                    if run in seen:
                        cut.update((d, i) for i in range(worded[d][a], worded[d][b] + 1))
                    seen.add(run)
    return {d: "\n".join(line for i, line in enumerate(ls) if (d, i) not in cut) for d, ls in lines.items()}


def test_matches_a_direct_search(spark):
    rng = random.Random(5)
    # Made-up lines of one to four words, so that runs repeat often; some lines are blank.
    pool = ["a", "b c", "d e f", "g h i k", "", " "]
    docs = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randint(1, 14)))) for i in range(25)]
    result = without_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string"), least_words=7)
    assert {r.doc_id: r.text for r in result.collect()} == expected(docs, 7)


def test_odd_rows_and_clashing_columns(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame(
        [(1, passage, 1, 1), (1, passage, 1, 1), (2, f"own\n{passage}\nend", 2, 2), (3, None, 3, 3), (4, "", 4, 4),
         (None, passage, 5, 5)], "doc_id long, text string, seq int, rank int")
    rows = sorted(map(tuple, without_repeated_passages(docs).collect()), key=lambda r: r[2])
    # NULL sorts first, so the row without an id holds the first occurrence.
    assert rows == [(1, "", 1, 1), (1, "", 1, 1), (2, "own\nend", 2, 2), (3, None, 3, 3), (4, "", 4, 4), (None, passage, 5, 5)]
    assert without_repeated_passages(docs.limit(0)).count() == 0
