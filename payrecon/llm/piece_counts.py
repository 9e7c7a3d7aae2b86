"""Count the pieces of a unigram tokenizer without building them.

An Aho-Corasick automaton lists the vocabulary pieces that end at each character of a
word. Dynamic programming carries the best score up to each character and the number of
pieces that reach it, and nothing else. Ties are settled as the unigram model of the
``tokenizers`` library does: the earliest start, so the longest last piece, stays.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from payrecon.llm.words import WordEncoder, batches_of_texts, split_at_spaces
from payrecon.llm.workers import ship_package
from payrecon.sources.tables import read_table

WORD_START = "▁"
UNKNOWN_PENALTY = 10.0  # below the lowest score of the vocabulary


class PieceCounter:
    """Numbers of pieces of single words under a unigram vocabulary of (piece, score)."""

    def __init__(self, vocabulary: Iterable[tuple[str, float]]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        lowest, self.characters, self.bytes = math.inf, set(), set()
        for piece, score in vocabulary:
            lowest = min(lowest, score)
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
            if len(piece) == 1:
                self.characters.add(piece)
            if len(piece) == 6 and piece.startswith("<0x"):
                self.bytes.add(int(piece[3:5], 16))
        self.automaton.make_automaton()
        self.unknown = lowest - UNKNOWN_PENALTY

    def count(self, word: str) -> int:
        """Pieces of ``word`` with the word mark before it.

        A character outside the vocabulary is spelled in bytes where the vocabulary has
        them all; other unknown characters in a row make one piece.
        """
        word = WORD_START + word
        ending: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, match in self.automaton.iter(word):
            ending[end].append(match)
        best = [0.0] + [-math.inf] * len(word)
        pieces, was_unknown = [0] * (len(word) + 1), [False] * (len(word) + 1)
        for end, character in enumerate(word):
            known = character in self.characters
            # Longest match first: of equal scores the earliest start stays.
            for size, score in sorted(ending[end], reverse=True):
                if (total := best[end + 1 - size] + score) > best[end + 1]:
                    best[end + 1], pieces[end + 1] = total, pieces[end + 1 - size] + 1
            if not known and (total := best[end] + self.unknown) > best[end + 1]:
                spelled = character.encode()
                in_bytes = self.bytes.issuperset(spelled)
                best[end + 1], was_unknown[end + 1] = total, not in_bytes
                pieces[end + 1] = pieces[end] + (len(spelled) if in_bytes else not was_unknown[end])
        return pieces[-1]


def count_pieces(docs: DataFrame, vocabulary: list[tuple[str, float]], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``n_pieces`` of every whole text; words are runs without white space.

    A null, empty or blank text has no pieces. Rows with null or repeated ids stay as they are.
    ``vocabulary`` goes to every task and has the size of a tokenizer file.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(shared.value)
        encoder = WordEncoder(split_at_spaces, lambda words: ([counter.count(w)] for w in words))
        for batch, texts in batches_of_texts(batches, "_text"):
            counts, bounds = encoder.encode(texts)
            total = np.r_[0, np.cumsum(counts)][bounds]
            yield pa.record_batch([batch.column("_id"), pa.array(np.diff(total), pa.int64())], ["_id", "n_pieces"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(docs[id_col].alias("_id"), docs[text_col].alias("_text"))
            .mapInArrow(run, f"_id {kind}, n_pieces long").withColumnRenamed("_id", id_col))


def ranked_vocabulary(path: str) -> list[tuple[str, float]]:
    """The pieces of a ``sentencepiece`` file, scored as if their frequencies fell with their rank (Zipf's law)."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), -math.log(i + 1)) for i in range(model.get_piece_size())
            if not model.is_control(i) and not model.is_unknown(i)]


def document_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of unigram pieces of every document."""
    vocabulary = ranked_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_pieces(read_table(spark, folder, "documents"), vocabulary)
