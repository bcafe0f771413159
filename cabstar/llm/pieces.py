"""Encode text into vocabulary pieces and back, losing nothing.

A text is cut into the pieces whose log scores have the largest sum (a unigram
model), found by dynamic programming over a double-array trie. Vocabularies write a
space as the marker U+2581; a marker character in a text, like any character outside
the vocabulary, falls back to byte pieces. No piece goes on past a space, so each word
is solved once and remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabstar.sources.files import read_table

MARKER = "▁"
# Solved words that a Python worker keeps; beyond it the memory starts afresh.
REMEMBERED_WORDS = 400_000
# Words solved in one go; their tables then fit the processor's cache.
SOLVED_TOGETHER = 2_000
_WORDS = re.compile(" +[^ ]*")


@dataclass
class Vocabulary:
    """Pieces with log scores. ``byte_ids`` are the pieces of the 256 single bytes."""

    pieces: list[str]
    scores: list[float]
    usable: list[bool]
    byte_ids: list[int]


def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file with byte pieces.

    Unigram models give their own log scores. Merge-based models hold ranks instead
    (scores 0, -1, -2, ...); a piece of rank r then gets the log probability of
    Zipf's law, -log(r + 1) less a constant.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i) for i in ids]
    scores = [model.get_score(i) for i in ids]
    ordinary = [score for score, other in zip(scores, special) if not other]
    if all(score == round(score) for score in ordinary):
        ranks = {i: rank for rank, i in enumerate(sorted((i for i in ids if not special[i]), key=lambda i: (-scores[i], i)))}
        total = float(np.log(np.sum(1 / np.arange(1, len(ranks) + 1))))
        scores = [-float(np.log(ranks[i] + 1)) - total if i in ranks else 0.0 for i in ids]
    byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    if not all(model.is_byte(i) for i in byte_ids):
        raise ValueError(f"{path} has no byte pieces, so some texts could not be encoded")
    return Vocabulary([model.id_to_piece(i) for i in ids], scores, [not other for other in special], byte_ids)


class DoubleArrayTrie:
    """Maps UTF-8 keys to numbers in three flat arrays.

    The child of node n by byte b is ``base[n] + b``, if ``check`` there names n.
    """

    def __init__(self, keys: dict[bytes, int]):
        children: list[dict[int, int]] = [{}]
        values = [-1]
        for key, value in keys.items():
            node = 0
            for byte in key:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    values.append(-1)
                node = children[node][byte]
            values[node] = value
        size = 2 * len(children) + 512
        self.base, self.check, self.value = [0] * size, [-1] * size, [-1] * size
        self.check[0] = 0
        queue = [(0, 0)]
        # Where the last node with as many children went: earlier slots are mostly taken.
        tried: dict[int, int] = {}
        for node, slot in queue:
            self.value[slot] = values[node]
            if not children[node]:
                continue
            base = tried.get(len(children[node]), 1)
            while True:
                if base + 256 >= len(self.check):
                    for array, empty in ((self.base, 0), (self.check, -1), (self.value, -1)):
                        array.extend([empty] * len(array))
                if all(self.check[base + byte] < 0 for byte in children[node]):
                    break
                base += 1
            tried[len(children[node])] = base
            self.base[slot] = base
            for byte, child in children[node].items():
                self.check[base + byte] = slot
                queue.append((child, base + byte))


class PieceCodec:
    """Encodes and decodes texts; made once per task of a Python worker."""

    def __init__(self, vocabulary: Vocabulary, trie: DoubleArrayTrie):
        self.base, self.check, self.value = (
            np.array(array, dtype=np.int32) for array in (trie.base, trie.check, trie.value))
        self.scores = np.array(vocabulary.scores)
        self.byte_ids = np.array(vocabulary.byte_ids, dtype=np.int32)
        # An unknown character costs more than the worst piece, as in SentencePiece.
        self.unknown = min((s for s, ok in zip(vocabulary.scores, vocabulary.usable) if ok), default=0.0) - 10.0
        self.bytes = [piece.replace(MARKER, " ").encode() for piece in vocabulary.pieces]
        self.longest = max(4, *(len(piece) for piece, ok in zip(self.bytes, vocabulary.usable) if ok))
        for value, piece in enumerate(vocabulary.byte_ids):
            self.bytes[piece] = bytes([value])
        self.known: dict[str, bytes] = {}

    def solve(self, words: list[str]) -> list[bytes]:
        """The best pieces of each word, as 32-bit numbers; ties go to the longer first piece.

        All words are solved together. They lie in one byte array, each closed by a byte
        that UTF-8 never uses. First every position looks up the pieces that start there;
        then the words are worked through from their ends, step d settling the d-th byte
        from the end of every word that is long enough.
        """
        text = np.frombuffer(b"\xff".join(word.encode() for word in words) + b"\xff", dtype=np.uint8)
        ends = np.flatnonzero(text == 0xFF)
        lengths = np.diff(ends, prepend=-1) - 1
        width = np.select([text < 0x80, text < 0xC0, text < 0xE0, text < 0xF0], [1, 0, 2, 3], 4)

        # Column k holds the piece of length longest - k, so that the first best is the longest.
        score = np.full((len(text), self.longest), -np.inf, dtype=np.float32)
        piece = np.full((len(text), self.longest), -1, dtype=np.int32)
        starts = np.flatnonzero((width > 0) & (text != 0xFF))
        score[starts, self.longest - width[starts]] = self.unknown
        node = np.zeros(len(starts), dtype=np.int32)
        for length in range(1, self.longest + 1):
            child = self.base[node] + text[starts + length - 1]
            alive = self.check[child] == node
            starts, node = starts[alive], child[alive]
            found = self.value[node]
            ends_here = found >= 0
            score[starts[ends_here], self.longest - length] = self.scores[found[ends_here]]
            piece[starts[ends_here], self.longest - length] = found[ends_here]

        best = np.zeros(len(text) + self.longest)
        choice = np.zeros(len(text), dtype=np.int64)
        reach = np.arange(self.longest, 0, -1)
        longest_first = np.argsort(-lengths, kind="stable")
        ends_by_length, falling = ends[longest_first], -lengths[longest_first]
        for distance in range(1, int(lengths.max(initial=0)) + 1):
            starts = ends_by_length[:np.searchsorted(falling, -distance, side="right")] - distance
            totals = score[starts] + best[starts[:, None] + reach]
            choice[starts] = picked = totals.argmax(axis=1)
            best[starts] = totals[np.arange(len(starts)), picked]

        every = np.arange(len(text))
        chosen = piece[every, choice]
        # Bytes of unknown characters each become a piece of their own.
        after = every + np.where(chosen >= 0, self.longest - choice, 1)
        chosen = np.where(chosen >= 0, chosen, self.byte_ids[text])
        used = np.zeros(len(text), dtype=bool)
        at = (ends - lengths)[lengths > 0]
        while len(at):
            used[at] = True
            at = after[at]
            at = at[text[at] != 0xFF]
        ids = chosen[used].astype(np.int32).tobytes()
        bounds = [0, *(4 * np.cumsum(used)[ends]).tolist()]
        return [ids[start:end] for start, end in zip(bounds, bounds[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Piece ids of each text as 32-bit numbers; every text is given a space to start with."""
        split = [_WORDS.findall(f" {text}") if text else [] for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = list({word for words in split for word in words}.difference(self.known))
        for first in range(0, len(new), SOLVED_TOGETHER):
            some = new[first:first + SOLVED_TOGETHER]
            self.known.update(zip(some, self.solve(some)))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: list[int]) -> str:
        """The text behind piece ids, without the marker it starts with."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")[1:]


def in_slices(texts: Iterable[str], most_chars: int = 1 << 20) -> Iterator[list[str]]:
    """Consecutive texts in lists of about ``most_chars`` characters, one text at least."""
    held, chars = [], 0
    for text in texts:
        held.append(text)
        chars += len(text)
        if chars >= most_chars:
            yield held
            held, chars = [], 0
    if held:
        yield held


def vocabulary_trie(vocabulary: Vocabulary) -> DoubleArrayTrie:
    usable = {p.replace(MARKER, " ").encode(): i for i, (p, ok) in enumerate(zip(vocabulary.pieces, vocabulary.usable)) if ok and p}
    if any(b" " in piece.lstrip(b" ") for piece in usable):
        raise ValueError("a piece goes on past a space, so words cannot be encoded one by one")
    return DoubleArrayTrie(usable)


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text: ``doc_id``, ``piece_ids``, ``n_pieces`` and ``restored``.

    ``restored`` tells whether decoding the ids gave the text back, which is checked for
    every row. A NULL text has NULL ids and an empty one none; repeated rows are encoded
    alike; an empty table gives no rows; other columns of ``docs`` are ignored.
    """
    vocabulary = load_vocabulary(model_path)
    # Bounded by the vocabulary, whatever the size of the corpus.
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, vocabulary_trie(vocabulary)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(*shared.value)
        for batch in batches:
            texts = batch.column(1)
            ids, ends, restored = [], [0], []
            for held in in_slices(scalar.as_py() or "" for scalar in texts):
                for text, encoded in zip(held, codec.encode(held)):
                    ids.append(encoded)
                    ends.append(ends[-1] + len(encoded) // 4)
                    restored.append(codec.decode(np.frombuffer(encoded, np.int32).tolist()) == text)
            offsets = pa.array(ends, pa.int32(), mask=np.append(np.asarray(texts.is_null()), False))
            pieces = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(ids), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pieces, pa.array(restored, pa.bool_(), mask=np.asarray(texts.is_null()))],
                                             ["doc_id", "piece_ids", "restored"])

    schema = docs.select(F.col(id_col).alias("doc_id")).schema.add("piece_ids", T.ArrayType(T.IntegerType())).add("restored", "boolean")
    encoded = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(encode, schema)
    return encoded.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), "restored")


def default_model() -> str:
    """The merge-based vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of all documents."""
    return encode_texts(read_table(spark, data_dir, "documents"), default_model())
