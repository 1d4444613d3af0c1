"""Token counts of texts under greedy longest-match (word-piece) tokenisation.

A word is what stands between ASCII blanks, read with one space before it.
From its start the longest vocabulary piece is taken, then the longest piece
of the rest, and so on. Pieces that begin with a space only open words, the
others continue them. The counts come from an automaton over the vocabulary's
trie; no piece is ever built.
"""

from __future__ import annotations

import base64
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoalgen.llm.automata import longest_match_automaton, packed_runs
from shoalgen.llm.textscan import NOT_BLANK, extend, slices, spread, words


class PieceVocabulary:
    """The pieces, and their automaton once a worker needs it."""

    def __init__(self, pieces: list[bytes]):
        self.pieces = [p for p in pieces if p and b" " not in p[1:]]

    @classmethod
    def from_ranks(cls, path: str) -> PieceVocabulary:
        """Reads a rank file: a base64 piece and its rank on each line."""
        with open(path, "rb") as lines:
            return cls([base64.b64decode(line.split()[0]) for line in lines if line.strip()])

    @cached_property
    def automaton(self):
        return longest_match_automaton(self.pieces)

    def __getstate__(self):
        return {"pieces": self.pieces}

    def counts(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Words and pieces of each text."""
        automaton, left = self.automaton
        n_words, n_pieces = [], []
        for _, data, offsets in slices(column):
            starts, ends, bounds = words(data, offsets, NOT_BLANK)
            lengths = ends - starts + 1
            at, place = spread(starts - 1, lengths)
            stream = np.where(place == 0, np.uint8(32), data[at])
            begin = np.cumsum(lengths) - lengths
            rows = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
            first = packed_runs(begin, rows)
            runs = begin[first]
            total, state = automaton.run(stream, runs, np.diff(np.append(runs, len(stream))))
            n_words.append(np.diff(bounds))
            n_pieces.append(np.bincount(rows[first], total + left[state], len(offsets) - 1).astype(np.int64))
        return np.concatenate(n_words), np.concatenate(n_pieces)


def count_pieces(docs: DataFrame, vocabulary: PieceVocabulary, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_words``, ``n_pieces`` (greedy longest-match pieces of the
    whole text) and ``n_bytes``.

    Null and empty texts, and texts of blanks only, have no words and no pieces;
    bytes outside every longer piece count as pieces of one byte. Columns of
    these names in ``docs`` give way.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batch: pa.RecordBatch) -> list[pa.Array]:
        n_words, n_pieces = shared.value.counts(batch.column("text"))
        return [pa.array(n_words, pa.int64()), pa.array(n_pieces, pa.int64())]

    fields = [T.StructField("n_words", T.LongType()), T.StructField("n_pieces", T.LongType())]
    columns = docs.columns if keep is None else keep
    sized = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    return extend(sized, fields, count, ["text"], [*[c for c in columns if c.lower() != "n_bytes"], "n_bytes"])
