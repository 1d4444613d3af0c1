"""Vectorised scanning of text columns inside Arrow batches.

Texts stay what Arrow delivers: one run of UTF-8 bytes with row offsets.
The helpers cut a batch into slices of bounded size, find words, and hash
words and word sequences with a fixed number of array passes, so no Python
code runs per character or per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 1 << 20

# ASCII blanks: space, tab, line feed, vertical tab, form feed, carriage return
BLANKS = b" \t\n\x0b\x0c\r"
NOT_BLANK = np.array([b not in BLANKS for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)

_random = np.random.default_rng(20240131)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES[LOWER]
_PLACES = _random.integers(1, 2**63, 1 << 16, dtype=np.uint64) | np.uint64(1)
_STEPS = _random.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def extend(docs: DataFrame, fields: list[T.StructField],
           function: Callable[[pa.RecordBatch], list[pa.Array]],
           needs: list[str], keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the columns ``fields``, which ``function`` computes from
    each Arrow batch.

    ``keep`` names the input columns to carry along (all by default). An
    input column whose name equals a new one, in any case, gives way to it.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    inputs = kept + [c for c in needs if c not in kept]
    names = kept + [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                carried = [batch.column(i) for i in range(len(kept))]
                yield pa.RecordBatch.from_arrays(carried + function(batch), names=names)

    schema = T.StructType([docs.schema[c] for c in kept] + fields)
    return docs.select([F.col(f"`{c}`") for c in inputs]).mapInArrow(run, schema)


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The column's texts in runs of about ``size`` bytes, always whole rows:
    (first row, bytes, row offsets). Nulls read as empty texts."""
    column = pc.fill_null(column.cast(pa.large_string()).cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of the bytes marked in the table ``inside``, never across
    rows: starts, ends, and for each row the index of its first run (one more
    entry closes the last row)."""
    inside = inside[data]
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    first = edges[edges < len(data)]
    begins[first] = inside[first]
    last = edges[edges > 0] - 1
    closes[last] = inside[last]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def spread(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of the given runs one after another, and each one's place in its run."""
    place = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return place + np.repeat(starts, lengths), place


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """A 64-bit hash of each (non-empty) run of bytes; ``fold`` reads A-Z as a-z."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    at, place = spread(starts, lengths)
    factor = _PLACES[place & 0xFFFF]
    if lengths.max() > 1 << 16:
        factor = factor + ((place >> 16).astype(np.uint64) * _MIX << np.uint64(1))
    values = (_FOLDED_VALUES if fold else _BYTE_VALUES)[data[at]] * factor
    return mix(np.add.reduceat(values, np.cumsum(lengths) - lengths) + lengths.astype(np.uint64) * _MIX)


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` consecutive entries; one per starting entry that has as many."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:count] * _STEPS[0]
    for k in range(1, length):
        total += hashes[k:k + count] * _STEPS[k % 64] + np.uint64(k // 64)
    return mix(total)
