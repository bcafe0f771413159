"""Tell the language of texts by how well each language's own text explains them.

For each language a suffix automaton of labelled running text is built. A text is then parsed
into the longest phrases that occur in that language's text (cross-parsing). A language whose
words, endings and word order it shares needs few phrases. Their number times the bits that
point at one of them estimates the cross-entropy, and the language with the lowest estimate wins.

The automata are kept as one table of moves, and many stretches of text are parsed side by side.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstar.sources.files import read_table

UNDETERMINED = "und"
# Texts are parsed in stretches of this many characters; a phrase ends where a stretch does.
STRETCH = 512
# Characters parsed at once in a task.
AT_ONCE = 2_000_000
# The most frequent letters get a number of their own; any other letter occurs in no phrase.
LETTERS = 250
END, OTHER_LETTER, GAP = 0, 1, 2


class SuffixAutomaton:
    """Accepts exactly the substrings of a text; ``moves[state][character]`` is the next state."""

    def __init__(self, text: str):
        self.moves: list[dict[str, int]] = [{}]
        links, lengths, last = [-1], [0], 0
        for character in text:
            new, state = len(self.moves), last
            self.moves.append({})
            links.append(0)
            lengths.append(lengths[last] + 1)
            while state >= 0 and character not in self.moves[state]:
                self.moves[state][character] = new
                state = links[state]
            if state >= 0:
                after = self.moves[state][character]
                if lengths[after] == lengths[state] + 1:
                    links[new] = after
                else:
                    copy = len(self.moves)
                    self.moves.append(dict(self.moves[after]))
                    links.append(links[after])
                    lengths.append(lengths[state] + 1)
                    while state >= 0 and self.moves[state].get(character) == after:
                        self.moves[state][character] = copy
                        state = links[state]
                    links[after] = links[new] = copy
            last = new


@dataclass
class LanguageModel:
    """The automata of all languages as one table of moves, and what each character counts as.

    State 0 stands for no move. Each language's automaton begins at its root.
    """

    languages: list[str]
    symbols: np.ndarray
    moves: np.ndarray
    roots: np.ndarray
    bits: np.ndarray


def _letters(text: str) -> str:
    """Lower-case letters of a text, with one space for whatever lies between."""
    return " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split())


def fit_languages(samples: dict[str, list[str]]) -> LanguageModel:
    """Build the automata from whole labelled texts."""
    texts = {language: f" {' '.join(map(_letters, samples[language]))} " for language in sorted(samples)}
    texts = {language: text for language, text in texts.items() if text.strip()}
    frequent = [c for c, _ in Counter("".join(texts.values())).most_common() if c != " "][:LETTERS]
    numbers = {" ": GAP} | {c: GAP + 1 + i for i, c in enumerate(frequent)}
    symbols = np.array([numbers.get(c.lower()[0], OTHER_LETTER) if c.isalpha() else GAP for c in map(chr, range(0x110000))], dtype=np.uint8)
    tables, roots, states = [np.zeros((1, len(numbers) + 2), dtype=np.int32)], [], 1
    for text in texts.values():
        automaton = SuffixAutomaton(text)
        table = np.zeros((len(automaton.moves), len(numbers) + 2), dtype=np.int32)
        for state, moves in enumerate(automaton.moves):
            for character, after in moves.items():
                if character in numbers:
                    table[state, numbers[character]] = states + after
        roots.append(states)
        states += len(table)
        tables.append(table)
    return LanguageModel(list(texts), symbols, np.concatenate(tables), np.array(roots, dtype=np.int64),
                         np.log2([len(text) for text in texts.values()]))


def count_phrases(stretches: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Phrases per language and stretch; a row of ``stretches`` holds one character of each stretch.

    The parse takes the longest phrase at every step; a letter that does not occur is one phrase.
    """
    moves, width = model.moves.ravel(), model.moves.shape[1]
    roots = np.repeat(model.roots[:, None], stretches.shape[1], axis=1)
    states, phrases = roots, np.zeros(roots.shape, dtype=np.int64)
    for symbols in stretches:
        after = moves[states * width + symbols]
        ended = after == 0
        afresh = moves[roots * width + symbols]
        phrases += ended & (states != roots)
        phrases += ended & (afresh == 0) & (symbols != END)
        states = np.where(ended, np.where(afresh == 0, roots, afresh), after)
    return phrases + (states != roots)


def predict(texts: list[str | None], model: LanguageModel) -> tuple[list[str], list[float]]:
    """The language of each text, and how far the runner-up lies behind (0 to 1)."""
    found = [model.symbols[np.frombuffer((text or "").encode("utf-32-le"), dtype=np.uint32)] for text in texts]
    # One gap for all that lies between two words, and one at both ends.
    found = [np.concatenate([[GAP], some, [GAP]]).astype(np.uint8) for some in found]
    found = [some[np.append(True, (some[1:] != GAP) | (some[:-1] != GAP))] for some in found]
    counts = np.array([-(-len(some) // STRETCH) for some in found])
    stretches = np.full((counts.sum(), STRETCH), END, dtype=np.uint8)
    firsts = np.cumsum(counts) - counts
    for first, count, some in zip(firsts, counts, found):
        stretches[first:first + count].reshape(-1)[:len(some)] = some
    phrases = np.add.reduceat(count_phrases(np.ascontiguousarray(stretches.T), model), firsts, axis=1)
    entropy = phrases * model.bits[:, None]
    best = entropy.argmin(axis=0)
    lowest = entropy.min(axis=0)
    if len(model.languages) > 1:
        scores = 1 - lowest / np.partition(entropy, 1, axis=0)[1]
    else:
        scores = np.ones(len(texts))
    with_letters = [len(some) > 1 for some in found]
    return ([model.languages[i] if known else UNDETERMINED for i, known in zip(best, with_letters)],
            [float(score) if known else 0.0 for score, known in zip(scores, with_letters)])


def sample_labelled(docs: DataFrame, learn_from: Column, per_language: int, usual_length: int, id_col: str, text_col: str,
                    lang_col: str) -> dict[str, list[str]]:
    """Texts of at most ``per_language`` labelled rows per language, chosen by a hash of the id.

    Longer texts than usual are chosen only if there are too few others.
    """
    labelled = docs.where(learn_from & F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    order = [F.length(text_col) > usual_length, F.xxhash64(id_col), F.xxhash64(text_col)]
    # Each task passes on its first rows only.
    chosen = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.row_number().over(
        Window.partitionBy(lang_col).orderBy(*order)).alias("place")).where(F.col("place") <= per_language)
    samples: dict[str, list[str]] = {}
    for row in sorted(chosen.collect()):
        samples.setdefault(row.lang, []).append(row.text)
    return samples


def identify_languages(docs: DataFrame, learn_from: Column, per_language: int = 12, usual_length: int = 3000,
                       id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Predict the language of every whole text.

    The automata learn from the whole texts of at most ``per_language`` rows per language, among those where
    ``learn_from`` holds and the language is set, preferably of up to ``usual_length`` characters. Returns ``doc_id``, ``lang_pred`` and
    ``score`` (0: two languages fit equally well). A text that is NULL or has no letter is
    ``und`` with score 0, as is every text when there is nothing to learn from. Ties go
    to the first language by name. Repeated rows get the same answer, an empty table gives
    no rows, a very long text is parsed whole, and other columns of ``docs`` are ignored.
    """
    model = fit_languages(sample_labelled(docs, learn_from, per_language, usual_length, id_col, text_col, lang_col))
    # Bounded by the number of languages and rows learned from.
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            part = batch["text"].str.len().fillna(0).cumsum() // AT_ONCE
            for _, some in batch.groupby(part):
                if shared.value.languages:
                    languages, scores = predict(some["text"].tolist(), shared.value)
                else:
                    languages, scores = UNDETERMINED, 0.0
                yield some[["doc_id"]].assign(lang_pred=languages, score=scores)

    schema = docs.select(F.col(id_col).alias("doc_id")).schema.add("lang_pred", "string").add("score", "double")
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(label, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all documents; a quarter of them, by a checksum of the id, is never learned from."""
    def held_out(doc_id: str) -> Column:
        return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))

    docs = read_table(spark, data_dir, "documents")
    predicted = identify_languages(docs, ~held_out("doc_id"))
    return predicted.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
