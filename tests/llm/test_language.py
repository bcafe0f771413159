"""Cross-parsing against a naive search, and accuracy on texts that were held out."""

import random

import numpy as np
from pyspark.sql import functions as F

from cabstar.llm import language
from cabstar.llm.language import document_languages, fit_languages, identify_languages, predict


def naive(text, learned):
    count, at = 0, 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at:end + 1] in learned:
            end += 1
        count, at = count + 1, end
    return count


def test_phrases_equal_a_naive_search(monkeypatch):
    rng = random.Random(3)
    learned = {"a": ["".join(rng.choices("ab c", k=300))], "b": ["".join(rng.choices("abé ", k=200)), "É!b--a"]}
    texts = ["".join(rng.choices("abÉcz .7", k=rng.randint(1, 90))) for _ in range(60)] + ["a" * 700]
    model = fit_languages(learned)
    running = {name: " " + " ".join(language._letters(text) for text in some) + " " for name, some in learned.items()}
    assert "b  a" not in running["b"] and "b a" in running["b"]
    for stretch in (16, 512):
        monkeypatch.setattr(language, "STRETCH", stretch)
        languages, scores = predict(texts, model)
        for text, found, score in zip(texts, languages, scores):
            clean = f" {language._letters(text)} ".replace("  ", " ")
            bits = {name: np.log2(len(known)) * sum(naive(clean[i:i + stretch], known) for i in range(0, len(clean), stretch))
                    for name, known in running.items()}
            if clean.strip():
                low, high = sorted(bits.values())
                assert found == min(bits, key=bits.get) and abs(score - (1 - low / high)) < 1e-9
            else:
                assert (found, score) == ("und", 0.0)


def test_texts_without_letters_and_repeated_ids(spark):
    rows = [(1, "½ ² ① 12!", None), (2, "", "en"), (3, None, "en"), (4, "the cat", None), (5, "le chat", None)]
    # One id repeated often must not bring more rows than the limit.
    rows += [(7, f"the cat and the dog {i}", "en") for i in range(300)] + [(8, "le chat et le chien", "fr")] * 50
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sample = language.sample_labelled(docs, F.lit(True), 5, 100, "doc_id", "text", "lang")
    assert {name: len(texts) for name, texts in sample.items()} == {"en": 5, "fr": 5}
    found = {r.doc_id: r.lang_pred for r in identify_languages(docs, F.lit(True)).collect()}
    assert [found[i] for i in (1, 2, 3, 4, 5)] == ["und", "und", "und", "en", "fr"]
    assert identify_languages(docs.limit(0), F.lit(True)).isEmpty()
    assert {r.lang_pred for r in identify_languages(docs, F.lit(False)).collect()} == {"und"}


def test_held_out_texts_are_told(spark, data_root):
    folder = f"{data_root}/sf0.01"
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    held_out = document_languages(spark, folder).where("held_out").join(truth, "doc_id").where("lang IS NOT NULL")
    right, total = held_out.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert total > 150 and right / total >= 0.97
