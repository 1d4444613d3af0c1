"""Short codes for vectors: every part of a vector is replaced by the number
of its nearest codebook entry.

Components become integers first, so sums, means and ties come out the same
on every cluster. The nearest entry is found in a tree over the codebook
(a geometric near-neighbour access tree): each node keeps a few split points
and, for every split point and child, the range of distances between them. A
query's distance to the split points then rules out whole children.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoalgen.llm.textscan import extend

SCALE = 256
# integer components beyond this could overflow a sum of squares
LARGEST = 1 << 28
SPLITS = 6
# components looked at together
BLOCK = 1 << 20


def _squares(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact squared distances, queries x points."""
    total = np.zeros((len(queries), len(points)), np.int64)
    for axis in range(queries.shape[1]):
        total += (queries[:, axis, None] - points[None, :, axis]) ** 2
    return total


@dataclass
class _Node:
    entries: np.ndarray             # numbers of the split points, or of all entries of a leaf
    points: np.ndarray
    nearest: np.ndarray | None      # split point x child: least and greatest distance to the child's entries
    farthest: np.ndarray | None
    children: list[_Node | None]


class EntryTree:
    """Finds the nearest of a codebook's entries, the first of equally near ones."""

    def __init__(self, entries: np.ndarray):
        self.root = self._grow(np.asarray(entries, np.int64), np.arange(len(entries)))

    def _grow(self, points: np.ndarray, numbers: np.ndarray) -> _Node:
        if len(numbers) <= SPLITS + 1:
            return _Node(numbers, points, None, None, [])
        chosen, apart = [0], _squares(points, points[:1])[:, 0]
        while len(chosen) < SPLITS and apart.max() > 0:         # far from those chosen so far
            chosen.append(int(apart.argmax()))
            apart = np.minimum(apart, _squares(points, points[chosen[-1:]])[:, 0])
        if len(chosen) == 1:                                    # all entries are equal: the first stands for them
            return _Node(numbers[:1], points[:1], None, None, [])
        far = _squares(points, points[chosen])
        home = far.argmin(axis=1)
        home[chosen] = -1                                       # split points are compared at this node
        roots = np.sqrt(far.astype(np.float64))
        near, wide, children = np.full((len(chosen),) * 2, np.inf), np.full((len(chosen),) * 2, -np.inf), []
        for child in range(len(chosen)):
            members = home == child
            if members.any():
                near[:, child], wide[:, child] = roots[members].min(axis=0), roots[members].max(axis=0)
            children.append(self._grow(points[members], numbers[members]) if members.any() else None)
        return _Node(numbers[chosen], points[chosen], near, wide, children)

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each query's nearest entry, and the squared distance."""
        best = np.full(len(queries), np.iinfo(np.int64).max)
        number = np.full(len(queries), np.iinfo(np.int64).max)
        self._search(self.root, queries, np.arange(len(queries)), best, number)
        return number, best

    def _search(self, node: _Node, queries: np.ndarray, rows: np.ndarray, best: np.ndarray, number: np.ndarray) -> None:
        squares = _squares(queries[rows], node.points)
        for column, entry in enumerate(node.entries):
            better = (squares[:, column] < best[rows]) | ((squares[:, column] == best[rows]) & (entry < number[rows]))
            best[rows[better]], number[rows[better]] = squares[better, column], entry
        if not node.children:
            return
        roots = np.sqrt(squares.astype(np.float64))
        for child, below in enumerate(node.children):
            if below is None:
                continue
            # Out only if strictly farther than the best so far: the margin covers rounding, and ties stay in.
            reach = np.sqrt(best[rows].astype(np.float64))
            slack = (roots.max(axis=1) + reach) * 1e-12 + 1e-9
            gap = np.maximum(node.nearest[:, child] - roots, roots - node.farthest[:, child]).max(axis=1)
            open_rows = gap <= reach + slack
            if open_rows.any():
                self._search(below, queries, rows[open_rows], best, number)


@dataclass(frozen=True)
class Codebooks:
    """For each part of a vector a table of integer entries (parts x entries x components)."""

    entries: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components as decimal numbers, comma-joined."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def usable_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector is neither null nor empty and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where((F.size(vector) > 0) & finite)


def _integer_parts(column: pa.Array, width: int, parts: int) -> Iterator[list[np.ndarray]]:
    """The column's vectors as integers, cut into parts; some thousand components of rows at a time."""
    step = max(1, BLOCK // width)
    for start in range(0, len(column), step):
        block = column.slice(start, step)
        if pc.min_max(pc.list_value_length(block)).as_py() != {"min": width, "max": width}:
            raise ValueError(f"all vectors must have {width} components, as the first has")
        values = np.floor(pc.list_flatten(block).to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
        if np.abs(values).max() > LARGEST:
            raise ValueError(f"vector components must lie within {LARGEST // SCALE} of zero")
        yield np.split(values.astype(np.int64).reshape(-1, width), parts, axis=1)


def fit_codebooks(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", parts: int = 16,
                  entries: int = 64, rounds: int = 2) -> Codebooks | None:
    """Codebooks for the ``parts`` equal pieces of all usable vectors, or None without any.

    The ``entries`` vectors with the smallest ``key`` (ties: smallest vector)
    start the codebooks. In each round every vector gives its parts to their
    nearest entries, and each entry moves to the mean of its parts, rounded
    down; an entry without parts stays. Tasks add up their parts by entry, so
    only ``parts x entries`` sums for each task are shuffled, whatever the number of vectors.

    All vectors need the same length, a multiple of ``parts``; else this raises an error.
    """
    usable = usable_vectors(vectors, vector)
    first = usable.select(key, vector).orderBy(key, vector).limit(entries).collect()
    if not first:
        return None
    width = len(first[0][vector])
    if not width or width % parts:
        raise ValueError(f"vectors of length {width} cannot be cut into {parts} equal parts")
    start = np.floor(np.array([row[vector] for row in first], np.float64) * SCALE).astype(np.int64)
    books = np.stack(np.split(start, parts, axis=1))
    count, size = books.shape[1:]

    for _ in range(rounds):
        def add_up(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            trees = [EntryTree(book) for book in books]
            sums = np.zeros((parts, count, size + 1), np.int64)
            for batch in batches:
                for block in _integer_parts(batch.column(0), width, parts):
                    for position, (part, tree) in enumerate(zip(block, trees)):
                        number, _ = tree.find(part)
                        np.add.at(sums[position], number, np.column_stack([part, np.ones(len(part), np.int64)]))
            cells = np.flatnonzero(sums[:, :, size])
            yield pa.RecordBatch.from_arrays(
                [pa.array(cells), pa.array(list(sums.reshape(-1, size + 1)[cells]), pa.list_(pa.int64()))], names=["cell", "sums"])

        partial = usable.select(vector).mapInArrow(add_up, "cell long, sums array<long>")
        total = partial.groupBy("cell").agg(*[F.sum(F.col("sums")[k].cast("decimal(38,0)")).alias(f"s{k}") for k in range(size + 1)])
        books = books.copy()
        for row in total.collect():                             # at most parts x entries rows
            cell, *sums, n = row
            books[cell // count, cell % count] = [int(s) // int(n) for s in sums]
    return Codebooks(books)


def encode_vectors(vectors: DataFrame, codebooks: Codebooks | None, vector: str = "embedding", keep: list[str] | None = None) -> DataFrame:
    """All usable rows with ``code``, the nearest entry of each part, and
    ``code_error``, the squared distance between the integer vector and its code.

    Rows without a usable vector are left out. ``keep`` names the columns to
    carry along (all by default); one named like a new column gives way to it.
    """
    def encode(batch: pa.RecordBatch) -> list[pa.Array]:
        parts, _, size = codebooks.entries.shape
        trees, codes, errors = [EntryTree(book) for book in codebooks.entries], [], []
        for block in _integer_parts(batch.column(vector), parts * size, parts):
            found = [tree.find(part) for part, tree in zip(block, trees)]
            codes.append(np.column_stack([number for number, _ in found]))
            errors.append(sum(squares for _, squares in found))
        return [_lists(np.concatenate(codes).astype(np.int32)), pa.array(np.concatenate(errors))]

    fields = [T.StructField("code", T.ArrayType(T.IntegerType())), T.StructField("code_error", T.LongType())]
    return extend(usable_vectors(vectors, vector), fields, encode, [vector], keep)


def decode_vectors(coded: DataFrame, codebooks: Codebooks, name: str = "decoded", keep: list[str] | None = None) -> DataFrame:
    """``coded`` with the vector that each ``code`` stands for under ``name``."""
    def decode(batch: pa.RecordBatch) -> list[pa.Array]:
        parts = len(codebooks.entries)
        codes = pc.list_flatten(batch.column("code")).to_numpy().reshape(-1, parts)
        return [_lists(codebooks.entries[np.arange(parts), codes].reshape(len(codes), -1) / SCALE)]

    return extend(coded, [T.StructField(name, T.ArrayType(T.DoubleType()))], decode, ["code"], keep)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))
