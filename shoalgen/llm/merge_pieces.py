"""SentencePiece encoding with merge-type (BPE) models, and decoding.

Encoding works on prefixes. The last piece of a prefix's encoding is unique: of
the pieces that end there, it is the one that may follow the last piece of the
prefix before it. An automaton finds the pieces that end at each byte, a pair
test decides which may follow, and the ids are read backwards from the end.
All distinct words of a slice advance together, a byte at a time.

A text is first cut where no piece can reach across, so words repeat and are
encoded once. Characters without a piece become byte pieces.
"""

from __future__ import annotations

import heapq
from collections import deque
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shoalgen.llm.textscan import extend, run_hashes, slices, spread

GROUP_BYTES = 8 << 20
_NEVER = np.int32(2**31 - 1)
_START, _NONE = -2, -1
_CACHE_BITS = 21
_MARK = "▁"


def _merges(symbols: list[str], ids: dict[str, int], rank: np.ndarray):
    """Merges neighbours whose union is a piece, best rank first, then leftmost.
    Yields (rank, first symbol, last symbol) after each merge; returns the rest."""
    parts: list[str | None] = list(symbols)
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    heap: list[tuple[int, int, str]] = []

    def offer(a: int, b: int) -> None:
        if a >= 0 and b < len(parts) and (both := parts[a] + parts[b]) in ids:
            heapq.heappush(heap, (int(rank[ids[both]]), a, both))

    for i in range(len(parts) - 1):
        offer(i, i + 1)
    steps, last = [], len(parts) - 1
    while heap:
        value, a, both = heapq.heappop(heap)
        b = after[a]
        if parts[a] is None or b >= len(parts) or parts[a] + parts[b] != both:
            continue
        parts[a], parts[b] = both, None
        after[a] = after[b]
        if after[b] < len(parts):
            before[after[b]] = a
        last = a if b == last else last
        offer(before[a], a)
        offer(a, after[a])
        steps.append((value, parts[0], parts[last]))
    return steps, [p for p in parts if p is not None]


class MergeVocabulary:
    """A model file's pieces; the tables are built once in each worker."""

    def __init__(self, model: bytes):
        self.model = model

    @classmethod
    def from_file(cls, path: str) -> MergeVocabulary:
        with open(path, "rb") as file:
            return cls(file.read())

    def __getstate__(self):
        return {"model": self.model}

    @cached_property
    def processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def tables(self) -> _Tables:
        return _Tables(self.processor)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the column's texts one after another, and each text's offset among them."""
        tables = self.tables
        column = pc.replace_substring(pc.fill_null(column, ""), _MARK, " ")
        ids, counts = [], []
        for _, data, offsets in slices(column, GROUP_BYTES):
            lengths = np.diff(offsets)
            lengths = np.where(lengths > 0, lengths + 1, 0)
            full = lengths[lengths > 0]
            first = np.cumsum(full) - full
            stream = np.full(int(full.sum()), 32, np.uint8)
            inner = np.ones(len(stream), bool)
            inner[first] = False
            stream[inner] = data
            starts = tables.cuts(stream, first)
            rows = np.searchsorted(starts, np.append(np.cumsum(lengths) - lengths, len(stream)))
            got, bounds, which = tables.encode_runs(stream, starts)
            sizes = np.diff(bounds)[which]
            at, _ = spread(bounds[which], sizes)
            ids.append(got[at])
            counts.append(np.diff(np.concatenate(([0], np.cumsum(sizes)))[rows]))
        return np.concatenate(ids), np.concatenate(([0], np.cumsum(np.concatenate(counts))))

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.processor.decode(ids)


class _Tables:
    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        size = model.vocab_size()
        normal = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        text = {i: model.id_to_piece(i).replace(_MARK, " ") for i in normal}
        if any(" " in piece.lstrip(" ") for piece in text.values()):
            raise ValueError("pieces that hold a space after other characters are not supported")
        self.ids = {piece: i for i, piece in text.items()}
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.size = size
        scores = np.array([model.get_score(i) for i in range(size)])
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        self.width = np.zeros(size + 5, np.int32)
        self.width[size:] = np.arange(5)
        self._derive({i: piece for i, piece in text.items() if piece == " " or piece.strip(" ")})
        self.seen_pairs = np.full(1 << _CACHE_BITS, -1, np.int64)

    def _derive(self, text: dict[int, str]) -> None:
        """How each piece comes about by itself; pieces that never do are left out."""
        longest = max(map(len, text.values()))
        self.step_rank = np.full((self.size, longest + 1), _NEVER, np.int32)
        self.first = np.zeros((self.size, longest + 1), np.int32)
        self.last = np.zeros((self.size, longest + 1), np.int32)
        valid = {}
        for i, piece in text.items():
            steps, rest = _merges(list(piece), self.ids, self.rank) if len(piece) > 1 else ([], [piece])
            if len(rest) > 1 or any(c not in self.ids for c in piece):
                continue
            valid[i] = piece.encode()
            self.first[i, 0], self.last[i, 0] = self.ids[piece[0]], self.ids[piece[-1]]
            for k, (value, left, right) in enumerate(steps):
                self.step_rank[i, k] = value
                self.first[i, k + 1], self.last[i, k + 1] = self.ids[left], self.ids[right]
        joined = {}
        for piece, i in self.ids.items():
            for k in range(1, len(piece)):
                a, b = self.ids.get(piece[:k]), self.ids.get(piece[k:])
                if a is not None and b is not None:
                    joined[a * self.size + b] = self.rank[i]
        keys = np.fromiter(joined, np.int64, len(joined))
        order = np.argsort(keys)
        self.join_keys = np.append(keys[order], 2**62)
        self.join_rank = np.append(np.fromiter(joined.values(), np.int32, len(joined))[order], _NEVER)
        for i, piece in valid.items():
            self.width[i] = len(piece)
        self._automaton(valid)
        # byte pairs that stand side by side in some piece; continuation bytes always belong to the byte before
        self.inner_pairs = np.zeros((256, 256), bool)
        self.inner_pairs[:, 0x80:0xC0] = True
        for piece in self.ids:
            raw = np.frombuffer(piece.encode(), np.uint8)
            self.inner_pairs[raw[:-1], raw[1:]] = True
        self.inner_pairs = self.inner_pairs.reshape(-1)

    def _automaton(self, pieces: dict[int, bytes]) -> None:
        """Piece matching: next states, and for each state the longest piece that
        ends there; ``shorter`` leads from a piece to the next shorter one."""
        children: list[dict[int, int]] = [{}]
        own = [_NONE]
        for i, piece in pieces.items():
            node = 0
            for b in piece:
                if b not in children[node]:
                    children[node][b] = len(children)
                    children.append({})
                    own.append(_NONE)
                node = children[node][b]
            own[node] = i
        self.next = np.zeros((len(children), 256), np.int32)
        self.ends = np.full(len(children), _NONE, np.int32)
        self.shorter = np.full(self.size + 1, _NONE, np.int32)
        waiting = deque([(0, 0)])
        while waiting:
            node, back = waiting.popleft()
            row = self.next[node]
            if node:
                row[:] = self.next[back]
                self.ends[node] = self.ends[back]
                if own[node] != _NONE:
                    self.shorter[own[node]] = self.ends[back]
                    self.ends[node] = own[node]
            for b, child in children[node].items():
                waiting.append((child, int(row[b]) if node else 0))
                row[b] = child
        self.next = self.next.reshape(-1)

    def cuts(self, stream: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Where runs start that no piece can reach into from before."""
        cut = np.ones(len(stream), bool)
        if len(stream):
            cut[1:] = ~self.inner_pairs[stream[:-1].astype(np.int32) << 8 | stream[1:]]
            cut[first] = True
        return np.flatnonzero(cut)

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether two pieces side by side stay as they are: no merge across
        their border comes before the merges that complete them."""
        key = left.astype(np.int64) * self.size + right
        slot = (key * 0x9E3779B97F4A7C1 >> 20) & ((1 << _CACHE_BITS) - 1)
        known = self.seen_pairs[slot]
        new = np.flatnonzero(known >> 1 != key)
        if len(new):
            pairs, back = np.unique(key[new], return_inverse=True)
            answer = self._tested(pairs // self.size, pairs % self.size)[back]
            known[new] = key[new] << 1 | answer
            self.seen_pairs[slot[new]] = known[new]
        return (known & 1).astype(bool)

    def _tested(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        stays = np.ones(len(left), bool)
        open_, i, k = np.arange(len(left)), np.zeros(len(left), np.int64), np.zeros(len(left), np.int64)
        while len(open_):
            a, b = left[open_], right[open_]
            key = self.last[a, i].astype(np.int64) * self.size + self.first[b, k]
            at = np.searchsorted(self.join_keys, key)
            across = np.where(self.join_keys[at] == key, self.join_rank[at], _NEVER)
            here, there = self.step_rank[a, i], self.step_rank[b, k]
            # of equal merges the leftmost comes first
            broken = (across != _NEVER) & (across < here) & (across <= there)
            stays[open_[broken]] = False
            more = ~broken & (np.minimum(here, there) != _NEVER)
            ahead = here <= there
            open_, i, k = open_[more], (i + ahead)[more], (k + ~ahead)[more]
        return stays

    def encode_runs(self, stream: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the distinct runs, their offsets, and for each run its distinct one."""
        ends = np.append(starts[1:], len(stream))
        hashes = np.concatenate([run_hashes(stream, starts[k:k + 200_000], ends[k:k + 200_000], fold=False)
                                 for k in range(0, max(len(starts), 1), 200_000)])
        _, one, which = np.unique(hashes, return_index=True, return_inverse=True)
        starts, ends = starts[one], ends[one]
        spaced = np.flatnonzero((ends - starts > 1) & (stream[starts] == 32) & (stream[np.minimum(starts + 1, len(stream) - 1)] == 32))
        skipped = np.zeros(len(starts), np.int64)
        for k in spaced.tolist():
            run = stream[starts[k]:ends[k]]
            skipped[k] = (int(np.argmax(run != 32)) or len(run)) - 1
        ids, bounds = self._encode(stream, starts + skipped, ends)
        if len(spaced):
            ids, bounds = self._with_spaces(ids, bounds, dict(zip(spaced.tolist(), skipped[spaced].tolist())))
        return ids, bounds, which

    def _with_spaces(self, ids: np.ndarray, bounds: np.ndarray, skipped: dict[int, int]):
        """Puts further leading spaces before runs encoded with one. Space pieces
        merge last of all, so they join the first space only if nothing else did."""
        parts, at = [], 0
        sizes = np.diff(bounds)
        for k, spaces in skipped.items():
            low, high = int(bounds[k]), int(bounds[k + 1])
            alone = ids[low] == self.ids[" "]
            head = np.array(self._spaces(spaces + bool(alone)), np.int32)
            parts += [ids[at:low], head]
            at = low + bool(alone)
            sizes[k] = len(head) + high - at
        parts.append(ids[at:])
        return np.concatenate(parts), np.concatenate(([0], np.cumsum(sizes)))

    @lru_cache(maxsize=4096)
    def _spaces(self, count: int) -> list[int]:
        return [self.ids[p] for p in _merges([" "] * count, self.ids, self.rank)[1]]

    def _encode(self, stream: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(starts - ends, kind="stable")
        begin, length = starts[order], (ends - starts)[order]
        # entry j of a run's own part holds the last piece of its first j bytes
        base = np.cumsum(length + 1) - length - 1
        last = np.full(int((length + 1).sum()), _NONE, np.int32)
        last[base] = _START
        state = np.zeros(len(begin), np.int32)
        longest = int(length[0]) if len(length) else 0
        active = len(length) - np.searchsorted(length[::-1], np.arange(longest), side="right")
        for j, n in enumerate(active.tolist(), 1):
            state = self.next[state[:n] << 8 | stream[begin[:n] + (j - 1)]]
            piece = self.ends[state]
            open_ = np.flatnonzero(piece >= 0)
            piece = piece[open_]
            found = np.full(n, _NONE, np.int32)
            while len(open_):
                before = last[base[open_] + j - self.width[piece]]
                fits = (before == _START) | (before >= self.size)
                ask = np.flatnonzero((before >= 0) & ~fits)
                fits[ask] = self.may_follow(before[ask], piece[ask])
                found[open_[fits]] = piece[fits]
                piece = self.shorter[piece[~fits]]
                open_ = open_[~fits][piece >= 0]
                piece = piece[piece >= 0]
            if len(lost := np.flatnonzero(found == _NONE)):
                at = begin[lost] + j
                whole = (j == length[lost]) | (stream[np.minimum(at, len(stream) - 1)] & 0xC0 != 0x80)
                lost, at = lost[whole], at[whole]
                size = np.ones(len(lost), np.int32)
                for _ in range(3):
                    size += (size > 0) & (stream[at - size] & 0xC0 == 0x80)
                found[lost] = self.size + size
            last[base[:n] + j] = found
        return self._recover(stream, begin, length, base, last, order)

    def _recover(self, stream, begin, length, base, last, order) -> tuple[np.ndarray, np.ndarray]:
        """Reads the ids backwards; a character without a piece gives one id for each byte."""
        rows, pieces, places = [], [], []
        open_, at = np.flatnonzero(length > 0), length[length > 0]
        while len(open_):
            piece = last[base[open_] + at]
            rows.append(open_)
            pieces.append(piece)
            places.append(at)
            at = at - self.width[piece]
            open_, at = open_[at > 0], at[at > 0]
        if not rows:
            return np.zeros(0, np.int32), np.zeros(len(order) + 1, np.int64)
        rows, pieces, places = np.concatenate(rows), np.concatenate(pieces), np.concatenate(places)
        odd = np.flatnonzero(pieces >= self.size)
        if len(odd):
            size = pieces[odd] - self.size
            end = places[odd]
            row, (back, _) = np.repeat(rows[odd], size), spread(end - size + 1, size)
            keep = pieces < self.size
            raw = self.bytes[stream[begin[row] + back - 1]]
            rows, pieces, places = (np.concatenate((x[keep], y)) for x, y in ((rows, row), (pieces, raw), (places, back)))
        own = order[rows]
        sort = np.lexsort((places, own))
        return pieces[sort].astype(np.int32), np.concatenate(([0], np.cumsum(np.bincount(own, minlength=len(order)))))


def encode_texts(docs: DataFrame, vocabulary: MergeVocabulary, decode: bool = True, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``ids``, the whole text's SentencePiece ids (no begin or end
    ids, no sampling), and with ``decode`` also ``decoded``, their text again.

    A null text reads as an empty one, which has no ids and decodes to an empty
    text. Columns of these names in ``docs`` give way.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batch: pa.RecordBatch) -> list[pa.Array]:
        ids, bounds = shared.value.encode(batch.column("text"))
        out = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))]
        if decode:
            texts = []
            for k in range(0, len(bounds) - 1, 256):
                part = bounds[k:k + 257]
                flat = ids[part[0]:part[-1]].tolist()
                cut = (part - part[0]).tolist()
                texts += shared.value.decode([flat[a:b] for a, b in zip(cut[:-1], cut[1:])])
            out.append(pa.array(texts, pa.string()))
        return out

    fields = [T.StructField("ids", T.ArrayType(T.IntegerType()))] + [T.StructField("decoded", T.StringType())] * decode
    return extend(docs, fields, encode, ["text"], keep)
