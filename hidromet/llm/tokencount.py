"""Count the pieces a unigram tokenizer cuts a text into, without making them.

An Aho-Corasick automaton lists the vocabulary pieces that end at each
character.  The Viterbi pass over them keeps only the best score and the number
of pieces so far.  Of equal scores the longest last piece wins, which is what a
tokenizer that keeps the first of equal paths from the left does.  A character
that is no piece itself is unknown, at a score of 10 below the lowest, and
neighbouring unknowns count as one piece.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CACHED_WORDS = 1_000_000
UNKNOWN_PENALTY = 10.0
WORD_START = "▁"


class PieceCounter:
    """Counts for texts whose words start with the word-start mark and are cut one by one."""

    def __init__(self, vocabulary: Sequence[tuple[str, float]]) -> None:
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min((s for _, s in vocabulary), default=0.0) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        n = len(word)
        matches: list[list[tuple[int, float]]] = [[] for _ in range(n)]
        if len(self.automaton):
            for last, match in self.automaton.iter(word):
                matches[last].append(match)
        best, pieces, open_end = [0.0] * (n + 1), [0] * (n + 1), [False] * (n + 1)
        for end in range(1, n + 1):
            top, count, unknown, single = None, 0, False, False
            for length, score in sorted(matches[end - 1], reverse=True):
                single = single or length == 1
                total = score + best[end - length]
                if top is None or total > top:
                    top, count = total, pieces[end - length] + 1
            if not single and (top is None or self.unknown + best[end - 1] > top):
                top, unknown = self.unknown + best[end - 1], True
                count = pieces[end - 1] + (not open_end[end - 1])
            best[end], pieces[end], open_end[end] = top, count, unknown
        return pieces[n]

    def count(self, text: str) -> int:
        """Pieces of a whole text; an empty one has none."""
        if not text:
            return 0
        words = text.replace(WORD_START, " ").split(" ")
        if not words[0] and len(words) > 1:
            del words[0]
        known = self.known
        if len(known) > CACHED_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self.count_word(WORD_START + word)
        return sum(map(known.__getitem__, words))


@lru_cache(maxsize=1)
def _counter(vocabulary: tuple[tuple[str, float], ...]) -> PieceCounter:
    """One counter per process, so that its words stay known from task to task."""
    return PieceCounter(vocabulary)


def _count(batches: Iterator[pa.RecordBatch], vocabulary) -> Iterator[pa.RecordBatch]:
    counter = _counter(vocabulary.value)
    for batch in batches:
        counts = [counter.count(t.as_py() or "") for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(counts, pa.int64())], ["id", "n_tokens"])


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document, the number of unigram pieces in its text.

    A null or empty text has none.  Repeated rows are counted each, other
    columns are not read.  ``vocabulary`` lists pieces with their scores; it is
    a tokenizer's vocabulary, so its size doesn't follow the documents.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))
    columns = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
    kind = columns.schema["id"].dataType.simpleString()
    return columns.mapInArrow(partial(_count, vocabulary=shared), f"id {kind}, n_tokens long").withColumnRenamed("id", doc_id)


def scored_pieces(model_file: str) -> list[tuple[str, float]]:
    """The ordinary pieces of a SentencePiece model file with their scores."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.fspath(model_file))
    ids = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return [(model.id_to_piece(i), model.get_score(i)) for i in ids]
