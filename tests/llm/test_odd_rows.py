"""Rows with NULLs, empty texts and repeats, and empty tables, for the text operators."""

from pyspark.sql import functions as F

from cabstar.llm.host_quality import judge_documents
from cabstar.llm.language import identify_languages
from cabstar.llm.mixing import mix_copies
from cabstar.llm.near_copies import aligned_similarity, shingles
from cabstar.llm.pieces import default_model, encode_texts
from cabstar.llm.sharding import interleave

# Made-up documents, with a column named like one that the operators add.
ROWS = [(1, "uno dos tres", "es", "a", 9), (1, "uno dos tres", "es", "a", 9), (2, None, None, None, 9),
        (3, "", "en", "b", 9), (None, "one ▁ two\n  three", "en", None, 9)]
SCHEMA = "doc_id long, text string, lang string, source string, size int"


def test_every_row_gets_a_defined_result(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    placed = interleave(docs, shards=2).collect()
    assert sorted((r.shard, r.slot) for r in placed) == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1)]
    assert {r.doc_id: r["size"] for r in mix_copies(docs).collect()} == {1: 3, 2: 0, 3: 0, None: 4}
    assert not any(r.kept for r in judge_documents(docs).collect())
    assert {r.doc_id: r.restored for r in encode_texts(docs, default_model()).collect()} == {
        1: True, 2: None, 3: True, None: True}
    found = {r.doc_id: r.lang_pred for r in identify_languages(docs, F.lit(True)).collect()}
    assert found[1] == "es" and found[2] == found[3] == "und"


def test_alignment_follows_the_order_of_the_words():
    words = [f"w{i}" for i in range(200)]
    whole, edited = shingles(" ".join(words)), shingles(" ".join(words[:90] + ["new"] + words[91:]))
    turned = shingles(" ".join(words[100:] + words[:100]))
    assert aligned_similarity(whole, edited, 0.8) == 191 / 201
    assert aligned_similarity(whole, turned, 0.8) == 0.0
