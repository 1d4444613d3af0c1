"""Benchmark decontamination: find, report and remove test passages in a corpus.

Texts are lower-cased (A-Z) and cut into words of letters, digits and
non-ASCII characters. Every ten consecutive words of a benchmark item are one
window; an item of one to nine words is one window as a whole. The windows'
hashes go to every executor; document windows that hit one are confirmed word
by word.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoalgen.llm.textscan import LOWER, extend, run_hashes, sequence_hashes, slices, words
from shoalgen.session import materialize

WINDOW = 10
# Benchmark text that is broadcast at once; a larger benchmark is scanned in several passes.
PASS_BYTES = 2 << 20
WORD_BYTES = np.array([48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])
_BITS = 20

_SPANS = T.ArrayType(T.StructType([T.StructField("first", T.IntegerType()), T.StructField("last", T.IntegerType())]))


def _texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, at: int, length: int) -> bytes:
    return b" ".join(data[starts[k]:ends[k]].tobytes() for k in range(at, at + length))


class _Windows:
    """The windows of some items, by their number of words."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        found: dict[int, dict[int, dict[bytes, set[str]]]] = defaultdict(lambda: defaultdict(dict))
        names = [name for name, _ in items]
        for row, data, offsets in slices(pa.array([text for _, text in items], pa.string())):
            starts, ends, bounds = words(data, offsets, WORD_BYTES)
            hashes, data = run_hashes(data, starts, ends), LOWER[data]
            for k, (low, high) in enumerate(zip(bounds[:-1], bounds[1:])):
                length = min(window, int(high - low))
                if length:
                    for i, value in enumerate(sequence_hashes(hashes[low:high], length)):
                        text = _texts(data, starts, ends, low + i, length)
                        found[length][int(value)].setdefault(text, set()).add(names[row + k])
        self.by_length = {}
        for length, entries in found.items():
            known = np.sort(np.fromiter(entries, np.uint64, len(entries)))
            likely = np.zeros(1 << _BITS, bool)
            likely[known >> np.uint64(64 - _BITS)] = True
            self.by_length[length] = known, likely, dict(entries)


def _scan(windows: _Windows, batch: pa.RecordBatch, clean: bool) -> list[pa.Array]:
    column = batch.column("text")
    again = "hit_words" in batch.schema.names
    earlier = [batch.column(c).to_pylist() for c in ("hit_words", "benchmark_items")] if again else None
    n_words, n_hit, spans, items, texts = [], [], [], [], []
    for row, data, offsets in slices(column):
        starts, ends, bounds = words(data, offsets, WORD_BYTES)
        hashes, lowered = run_hashes(data, starts, ends), None
        hit, met = np.zeros(len(starts) + 1, np.int32), defaultdict(set)
        for length, (known, likely, entries) in windows.by_length.items():
            values = sequence_hashes(hashes, length)
            at = np.flatnonzero(likely[values >> np.uint64(64 - _BITS)])
            at = at[np.isin(values[at], known)]
            owner = np.searchsorted(bounds, at, side="right") - 1
            fits = at + length <= bounds[owner + 1]
            for i, k in zip(at[fits].tolist(), owner[fits].tolist()):
                lowered = LOWER[data] if lowered is None else lowered
                if names := entries[int(values[i])].get(_texts(lowered, starts, ends, i, length)):
                    hit[i] += 1
                    hit[i + length] -= 1
                    met[k] |= names
        marked = np.cumsum(hit)[:-1] > 0
        for k, (low, high) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            here, names = marked[low:high], met.get(k, set())
            if again:
                here = here.copy()
                for span in earlier[0][row + k]:
                    here[span["first"]:span["last"] + 1] = True
                names = names | set(earlier[1][row + k])
            count = int(here.sum())
            n_words.append(high - low)
            n_hit.append(count)
            items.append(sorted(names))
            runs = []
            if count:
                turns = np.flatnonzero(np.diff(np.concatenate(([False], here, [False])).astype(np.int8)))
                runs = [(int(a), int(b) - 1) for a, b in zip(turns[::2], turns[1::2])]
            spans.append([{"first": a, "last": b} for a, b in runs])
            if clean:
                if not runs:
                    texts.append(None)
                    continue
                kept, at = [], offsets[k]
                for a, b in runs:
                    kept.append(data[at:starts[low + a]].tobytes())
                    at = ends[low + b]
                kept.append(data[at:offsets[k + 1]].tobytes())
                texts.append(b"".join(kept).decode())
    made = [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()),
            pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
            pa.array(items, pa.list_(pa.string()))]
    return made + ([pa.array(texts, pa.string())] if clean else [])


def mark_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                        clean: bool = True, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with what they share with ``benchmark`` (item_id, text).

    Adds ``n_words``; ``n_hit``, the words inside any benchmark window;
    ``hit_words``, their spans as word numbers (first, last); and
    ``benchmark_items``, the sorted ids whose windows occur. With ``clean``,
    ``clean_text`` is the text without the hit words and what stands between
    them, or null where nothing was hit. Columns of these names in ``docs``
    give way. Null and empty texts have no words and no hits; an item without
    words has no window, an item without an id is reported as an empty id, and
    an empty benchmark hits nothing.

    The benchmark is broadcast in parts of at most ``PASS_BYTES`` of text, one
    pass over the documents for each; the passes' spans are united.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    size = items.select(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // PASS_BYTES + 1
    fields = [T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
              T.StructField("hit_words", _SPANS), T.StructField("benchmark_items", T.ArrayType(T.StringType()))]
    marks = {f.name for f in fields} | {"clean_text"}
    columns = [c for c in (docs.columns if keep is None else keep) if c.lower() not in marks]
    out = docs.select([F.col(f"`{c}`") for c in dict.fromkeys([*columns, "text"])])
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k)
        shared = spark.sparkContext.broadcast(_Windows([tuple(r) for r in part.collect()], window))
        final = k == passes - 1
        cleaned = [T.StructField("clean_text", T.StringType())] if clean and final else []
        out = extend(out, fields + cleaned,
                     lambda batch, shared=shared, cleans=bool(cleaned): _scan(shared.value, batch, cleans),
                     needs=["text"] + (["hit_words", "benchmark_items"] if k else []),
                     keep=columns if final else [*dict.fromkeys([*columns, "text"])])
        if not final:
            out = materialize(out, "benchmark-pass")
    return out


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, most: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages.

    Hit spans are cut out of the text; a document with more than ``most`` of
    its words inside benchmark windows goes as a whole. Untouched documents
    come back as they are. ``n_chars``, if there is one, follows the new text.
    """
    marked = mark_benchmark_text(docs, benchmark)
    text = F.coalesce("clean_text", "text")
    columns = [text.alias(c) if c == "text" else F.when(F.col("clean_text").isNull(), F.col(c)).otherwise(
        F.char_length(text).cast(docs.schema[c].dataType)).alias(c) if c == "n_chars" else F.col(f"`{c}`")
        for c in docs.columns if c in marked.columns]
    return marked.where(F.col("n_hit") <= most * F.col("n_words")).select(columns)
