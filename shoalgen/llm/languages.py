"""Language identification by cross-parsing.

For each language a suffix automaton of labelled text is built. A text is
parsed, from left to right, into the longest phrases that occur in a
language's sample; text of that language needs few of them. The language with
the fewest phrases, each weighted by the bits that point into its sample, wins.

Texts are lower-cased; everything but letters reads as one space. A phrase
ends with its run of words, about 256 bytes, so runs are parsed side by side.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoalgen.llm.automata import factor_automaton, packed_runs
from shoalgen.llm.textscan import extend, slices, spread, words

UNKNOWN = "und"
SAMPLE_ROWS = 64
SAMPLE_BYTES = 32_000
ROW_CHARS = 2_000

_LETTERS = np.array([65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])


def _plain(column: pa.Array):
    """Slices of lower-case text with one space before each word: row of the
    slice, bytes, word starts, word rows, rows."""
    for row, data, offsets in slices(pc.utf8_lower(column)):
        starts, ends, bounds = words(data, offsets, _LETTERS)
        lengths = ends - starts + 1
        at, place = spread(starts - 1, lengths)
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
        yield np.where(place == 0, np.uint8(32), data[at]), np.cumsum(lengths) - lengths, rows, len(offsets) - 1


class LanguageModel:
    """Automata of bounded samples, a few megabytes for each language at most."""

    def __init__(self, samples: dict[str, bytes]):
        self.samples = dict(sorted(samples.items()))
        seen = np.unique(np.frombuffer(b"".join(samples.values()), np.uint8))
        classes = np.zeros(256, np.int64)
        classes[seen] = np.arange(1, len(seen) + 1)
        self.parsers = [(factor_automaton(text, classes), np.log2(len(text) + 1)) for text in self.samples.values()]

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """For each text the language and a score: by what share of the
        runner-up's cost the winner is cheaper."""
        costs = []
        for data, begin, rows, n in _plain(column):
            first = packed_runs(begin, rows)
            runs = begin[first]
            lengths = np.diff(np.append(runs, len(data)))
            cost = np.zeros((len(self.parsers), n))
            for k, (parser, bits) in enumerate(self.parsers):
                total, state = parser.run(data, runs, lengths)
                cost[k] = np.bincount(rows[first], (total + (state > 0)) * bits, n)
            costs.append(cost)
        cost = np.concatenate(costs, axis=1)
        lettered = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        names = list(self.samples)
        if not names:
            return [UNKNOWN] * len(column), np.zeros(len(column))
        best = np.argmin(cost, axis=0)
        ranked = np.sort(cost, axis=0)
        rival = ranked[1] if len(names) > 1 else ranked[0] * 2
        score = np.where(lettered & (rival > 0), 1 - ranked[0] / np.maximum(rival, 1e-9), 0.0)
        return [names[b] if known else UNKNOWN for b, known in zip(best.tolist(), lettered.tolist())], score


def fit_languages(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, sample_bytes: int = SAMPLE_BYTES) -> LanguageModel:
    """A model of the languages in ``labelled`` (text, lang).

    The sample is bounded: for each language the ``sample_rows`` distinct texts with
    the smallest hashes, at most ``ROW_CHARS`` characters of each, cut at
    ``sample_bytes`` in all. Rows without text or label teach nothing.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    order = Window.partitionBy("lang").orderBy("rank")
    picked = (known.select("lang", F.xxhash64("text").alias("rank")).distinct()
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= sample_rows)
              .select("lang", "rank"))
    rows = (known.select("lang", F.xxhash64("text").alias("rank"), F.substring("text", 1, ROW_CHARS).alias("text"))
            .join(F.broadcast(picked), ["lang", "rank"]).dropDuplicates(["lang", "rank"]).orderBy("lang", "rank").collect())
    texts = defaultdict(list)
    for row in rows:
        texts[row["lang"]].append(row["text"])
    samples = {}
    for language, own in texts.items():
        plain = b"".join(data.tobytes() for data, *_ in _plain(pa.array(own, pa.string())))
        if plain:
            samples[language] = plain[:sample_bytes]
    return LanguageModel(samples)


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from the text alone.

    A null text and a text without any letter give ``und`` and 0, as does every
    text if the model knows no language. Ties go to the first language by name.
    Columns of these names in ``docs`` give way.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batch: pa.RecordBatch) -> list[pa.Array]:
        names, score = shared.value.predict(batch.column("text"))
        return [pa.array(names, pa.string()), pa.array(score, pa.float64())]

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return extend(docs, fields, predict, ["text"], keep)
