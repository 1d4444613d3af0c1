"""Text quality from a sparse ensemble of rules.

Every text gets a row of statistics. Shallow trees, grown by Spark over all
labelled rows, propose conjunctions of bounds on them ("many symbols and few
distinct words"); a logistic model with a lasso penalty keeps the few that
tell good texts from bad. What remains is a short list of readable rules that
scores any table as plain column expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoalgen.llm.textscan import NOT_BLANK, extend, run_hashes, sequence_hashes, slices, words
from shoalgen.session import materialize


def _bytes(test: str) -> np.ndarray:
    return np.array([chr(b) in test for b in range(256)])


# statistic -> the bytes whose share of all non-blank bytes it is
SHARES = {
    "share_symbols": _bytes("#*$%&|<>{}[]\\^~=_@/+"),
    "share_stops": _bytes(".,;:?"),
    "share_exclamations": _bytes("!"),
    "share_capitals": _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "share_digits": _bytes("0123456789"),
}
LETTERS = np.array([chr(b).isascii() and chr(b).isalpha() or b > 127 for b in range(256)])
STATISTICS = ["log_words", "word_bytes", *SHARES, "share_bare_words", "share_new_words", "share_new_triples", "words_per_line"]
# a word or triple counts as new unless it is among so many before it, so long texts are measured like short ones
NEAR = 64


def _new(row: np.ndarray, values: np.ndarray, rows: int) -> np.ndarray:
    """How many of each row's values are not among the NEAR values before them."""
    order = np.lexsort((values, row))
    new = np.ones(len(row), bool)
    new[1:] = (row[order][1:] != row[order][:-1]) | (values[order][1:] != values[order][:-1]) | (np.diff(order) > NEAR)
    return np.bincount(row[order][new], minlength=rows)


def _measure(batch: pa.RecordBatch) -> list[pa.Array]:
    parts = []
    for _, data, offsets in slices(batch.column("text")):
        rows = len(offsets) - 1

        def running(table: np.ndarray) -> np.ndarray:
            return np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])

        def count(table: np.ndarray) -> np.ndarray:
            return np.diff(running(table)[offsets])

        starts, ends, first = words(data, offsets, NOT_BLANK)
        n_words, row = np.diff(first), np.repeat(np.arange(rows), np.diff(first))
        hashes = run_hashes(data, starts, ends)
        triples = sequence_hashes(hashes, 3)
        inside = row[:len(triples)] == row[2:2 + len(triples)]
        letters = running(LETTERS)
        bare = np.bincount(row[letters[starts] == letters[ends]], minlength=rows)
        solid, n_triples = count(NOT_BLANK), np.maximum(n_words - 2, 0)
        parts.append(np.column_stack([
            np.log1p(n_words), solid / np.maximum(n_words, 1),
            *[count(table) / np.maximum(solid, 1) for table in SHARES.values()],
            bare / np.maximum(n_words, 1),
            _new(row, hashes, rows) / np.maximum(n_words, 1),
            _new(row[:len(triples)][inside], triples[inside], rows) / np.maximum(n_triples, 1),
            n_words / (count(np.arange(256) == 10) + 1)]))
    return [pa.array(column) for column in np.concatenate(parts).T]


def text_statistics(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the STATISTICS of its whole ``text``, all doubles.

    A null text reads as an empty one, whose statistics are all 0. An input
    column named like a statistic gives way to it.
    """
    return extend(docs, [T.StructField(name, T.DoubleType()) for name in STATISTICS], _measure, ["text"], keep)


@dataclass(frozen=True)
class Rule:
    """Holds where every statistic lies in its bounds: over the lower, up to the upper."""

    bounds: tuple[tuple[str, float, float], ...]
    weight: float = 0.0

    def column(self) -> Column:
        tests = [F.col(name) > low for name, low, _ in self.bounds if low > -math.inf]
        tests += [F.col(name) <= high for name, _, high in self.bounds if high < math.inf]
        return reduce(Column.__and__, tests)

    def __str__(self) -> str:
        return f"{self.weight:+.3f} if " + " and ".join(f"{low:.4g} < {name} <= {high:.4g}" for name, low, high in self.bounds)


@dataclass(frozen=True)
class RuleEnsemble:
    """Rules whose weights add up, with ``base``, to the log odds of a good text."""

    base: float
    rules: tuple[Rule, ...]

    def score(self) -> Column:
        """The chance (0 to 1) that a row of statistics belongs to a good text."""
        total = reduce(Column.__add__, [F.when(r.column(), r.weight).otherwise(0.0) for r in self.rules], F.lit(self.base))
        return 1 / (1 + F.exp(-total))


def _paths(node, bounds: dict[str, tuple[float, float]]) -> set[tuple]:
    """The bounds on the way to every node below the root of a fitted tree."""
    found = {tuple((name, *bounds[name]) for name in sorted(bounds))} if bounds else set()
    if node.subtreeDepth() > 0:
        name, cut = STATISTICS[node.split().featureIndex()], node.split().threshold()
        low, high = bounds.get(name, (-math.inf, math.inf))
        found |= _paths(node.leftChild(), bounds | {name: (low, min(high, cut))})
        found |= _paths(node.rightChild(), bounds | {name: (max(low, cut), high)})
    return found


def fit_rules(measured: DataFrame, label: str = "label", trees: int = 20, depth: int = 3, penalty: float = 0.002) -> RuleEnsemble:
    """The ensemble that all rows of ``measured`` (STATISTICS and a 0/1 ``label``) teach.

    Both the trees and the lasso run over every labelled row on the executors;
    only trees and weights reach the driver, and their number is set by
    ``trees`` and ``depth``. Rows with a null label teach nothing. Without any
    labelled row every text scores 0.5; where all labels agree, or no rule
    helps, every text scores the share of good ones.
    """
    rows = materialize(measured.where(F.col(label).isNotNull()).select(F.col(label).cast("double").alias("label"), *STATISTICS), "labelled")
    n, good = rows.agg(F.count("*"), F.sum("label")).first()
    if not n:
        return RuleEnsemble(0.0, ())
    flat = RuleEnsemble(math.log((good + 0.5) / (n - good + 0.5)), ())
    if good in (0, n):
        return flat
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, bootstrap=False, featureSubsetStrategy="onethird", seed=7,
                                    minInstancesPerNode=5, maxBins=64)
    forest = forest.fit(VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(rows))
    rules = [Rule(bounds) for bounds in sorted(set().union(*[_paths(tree._call_java("rootNode"), {}) for tree in forest.trees]))]
    if not rules:
        return flat
    holds = rows.select("label", F.array([r.column().cast("double") for r in rules]).alias("holds"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False)
    fitted = lasso.fit(holds.select("label", array_to_vector("holds").alias("features")))
    weighted = [Rule(r.bounds, float(w)) for r, w in zip(rules, fitted.coefficients.toArray()) if w]
    return RuleEnsemble(float(fitted.intercept), tuple(weighted))


def score_quality(measured: DataFrame, ensemble: RuleEnsemble, name: str = "score") -> DataFrame:
    """``measured`` with the ensemble's score of each row under ``name``, computed by column expressions alone."""
    return measured.withColumn(name, ensemble.score())
