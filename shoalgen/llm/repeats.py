"""Repeated passages across documents, found with sorted suffixes.

A byte goes if a string of 50 bytes around it also starts in a document with a
smaller id. Sorting the suffixes at all positions of a corpus would move every
byte dozens of times, so positions are thinned first:

1. Among the 16-byte strings in each 50-byte window, the one with the smallest
   hash is the window's anchor. Equal windows have equal anchors, and about 18
   windows in a row share one. Only anchors seen in two documents matter.
2. The stretches of text around such anchors meet by anchor. There the suffixes
   at their windows are sorted, deep-shallow: a multikey sort orders them to a
   shallow depth of two eight-byte symbols, and blind tries order what is still
   tied. Suffixes that agree for 50 bytes form a class, whose smallest document
   goes back to where the stretches came from.
3. Each document drops the windows whose class has a smaller document.

Of documents with equal texts only the first takes part; the others lose all of
theirs. Stretches are sent once for each block of documents. An anchor found in very
many blocks could still bring too many of them together (the end of a common
passage is followed by something else each time), so its windows travel one by
one, each to the place its own hash gives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoalgen.llm.textscan import mix, run_hashes, slices, spread
from shoalgen.session import materialize

LENGTH = 50
ANCHOR = 16
BLOCKS_PER_PARTITION = 2
COMMON_BLOCKS = 1024

_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _symbols(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one big-endian number; ``data`` needs seven bytes of padding."""
    return np.ndarray((len(data) - 7,), ">u8", data, strides=(1,)).astype(np.uint64)


def _runs(data: np.ndarray, offsets: np.ndarray, length: int):
    """Runs of windows with a common anchor: row, first and last window, anchor hash."""
    rows = np.flatnonzero(np.diff(offsets) >= length)
    none = np.zeros(0, np.int64)
    if not len(rows):
        return none, none, none, np.zeros(0, np.uint64)
    word = _symbols(np.concatenate([data, np.zeros(7, np.uint8)]))
    hashes = mix(word[:-8] * _M1 + word[8:] * _M2)
    place = np.arange(len(hashes), dtype=np.uint64)
    least, width, span = (hashes & ~np.uint64(0xFFFFFFFF)) | place, 1, length - ANCHOR + 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:len(least) - (span - width)], least[span - width:])
    count = np.diff(offsets)[rows] - length + 1
    windows, _ = spread(offsets[rows], count)
    owner = np.repeat(rows, count)
    anchor = (least[windows] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(anchor)) - 1
    return owner[first], windows[first], windows[last], hashes[anchor[first]]


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((mix(hashes) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _packed(keys: np.ndarray, *columns: np.ndarray):
    """Rows of equal key together: the keys, and each column cut into their lists."""
    order = np.argsort(keys, kind="stable")
    own, first = np.unique(keys[order], return_index=True)
    cuts = pa.array(np.append(first, len(keys)), pa.int32())
    return pa.array(own, pa.int64()), [pa.ListArray.from_arrays(cuts, pa.array(c[order])) for c in columns]


def _flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists, and the row of each."""
    lists = column.combine_chunks()
    lists = lists if isinstance(lists, pa.Array) else pa.concat_arrays(lists.chunks)
    return np.asarray(lists.flatten()), np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths()))


def _anchors(length: int, buckets: int):
    """The anchors of a batch with the blocks that hold them; documents of one
    block are told apart by a number, so a second one can be noticed."""
    def scan(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, blocks = batch.column("doc_id").to_numpy(), batch.column("block").to_numpy()
            found = []
            for row, data, offsets in slices(batch.column("text")):
                rows, _, _, hashes = _runs(data, offsets, length)
                found.append(np.rec.fromarrays([hashes, blocks[rows + row], ids[rows + row]], names="h,block,id"))
            found = np.concatenate(found)
            order = np.lexsort((found["id"], found["block"], found["h"]))
            h, block, id_ = found["h"][order], found["block"][order], found["id"][order]
            same = np.concatenate(([False], (h[1:] == h[:-1]) & (block[1:] == block[:-1])))
            other = same & np.concatenate(([False], id_[1:] != id_[:-1]))
            first = np.flatnonzero(~same)
            # a block that holds an anchor in two documents counts twice
            twice = np.add.reduceat(other, first) > 0 if len(first) else other
            h, block = np.append(h[first], h[first][twice]), np.append(block[first], block[first][twice])
            # blocks in order are long runs of one number, which the shuffle packs to almost nothing
            order = np.argsort(block, kind="stable")
            h, block = h[order], block[order]
            keys, lists = _packed(_bucket(h, buckets), h.view(np.int64), block.astype(np.int32))
            yield pa.RecordBatch.from_arrays([keys, *lists], names=["bucket", "anchors", "blocks"])
    return scan


def _shared(table: pa.Table) -> pa.Table:
    """For each block its anchors that another document has too; common ones are marked."""
    (h, _), (block, _) = _flat(table.column("anchors")), _flat(table.column("blocks"))
    order = np.lexsort((block, h))
    h, block = h[order], block[order]
    first = np.flatnonzero(np.concatenate(([True], h[1:] != h[:-1]))) if len(h) else np.zeros(0, np.int64)
    count = np.repeat(*(lambda n: (n, n))(np.diff(np.append(first, len(h)))))
    new = np.concatenate(([True], (h[1:] != h[:-1]) | (block[1:] != block[:-1])))[:len(h)]
    blocks = np.repeat(np.add.reduceat(new.astype(np.int64), first), np.diff(np.append(first, len(h)))) if len(h) else count
    keep = new & (count > 1)
    keys, lists = _packed(block[keep].astype(np.int64), h[keep], (blocks > COMMON_BLOCKS)[keep])
    return pa.table([keys, *lists], names=["block", "anchors", "common"])


def _stretches(texts: pa.Table, notes: pa.Table, length: int):
    """Per slice of a block: first row, bytes, offsets, the stretches to look at
    (row, first and last window, key, what they meet by), and the block's later copies."""
    shared, copies = (notes.filter(pc.is_valid(notes.column(c))) for c in ("anchors", "copies"))
    (anchors, _), (common, _) = _flat(shared.column("anchors")), _flat(shared.column("common"))
    copy = np.isin(texts.column("doc_id").to_numpy(), _flat(copies.column("copies"))[0])
    anchors = anchors.view(np.uint64)
    order = np.argsort(anchors)
    anchors, common = anchors[order], common[order]
    text = texts.column("text").combine_chunks()
    for row, data, offsets in slices(text if isinstance(text, pa.Array) else pa.concat_arrays(text.chunks)):
        rows, first, last, h = _runs(data, offsets, length)
        new = ~copy[rows + row]
        rows, first, last, h = rows[new], first[new], last[new], h[new]
        if len(anchors) and len(h):
            at = np.minimum(np.searchsorted(anchors, h), len(anchors) - 1)
            known = anchors[at] == h
            single = known & common[at]
            whole = known & ~single
            each, _ = spread(first[single], (last - first + 1)[single])
            own = np.repeat(rows[single], (last - first + 1)[single])
            sent = np.concatenate([h[whole], np.zeros(len(each), np.uint64)])
            rows, first, last = np.append(rows[whole], own), np.append(first[whole], each), np.append(last[whole], each)
            keys = run_hashes(data, first, last + length, fold=False)
            yield row, data, offsets, rows, first, last, keys, np.where(sent > 0, sent, keys), copy
        else:
            none = np.zeros(0, np.int64)
            yield row, data, offsets, none, none, none, none.view(np.uint64), none.view(np.uint64), copy


def _send(length: int, buckets: int):
    """Distinct stretches of a block, each with its smallest document."""
    def send(key, texts: pa.Table, shared: pa.Table) -> pa.Table:
        ids = texts.column("doc_id").to_numpy()
        keys, docs, sizes, parts, to = [], [], [], [], []
        for row, data, _, rows, first, last, key_, sent, _ in _stretches(texts, shared, length):
            own = ids[rows + row]
            order = np.lexsort((own, key_))
            one = order[np.concatenate(([True], key_[order][1:] != key_[order][:-1]))[:len(order)]]
            keys.append(key_[one])
            docs.append(own[one])
            sizes.append((last - first)[one] + length)
            to.append(sent[one])
            parts += [data[a:b].tobytes() for a, b in zip(first[one].tolist(), (last[one] + length).tolist())]
        keys, docs, sizes, to = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (keys, docs, sizes, to))
        order = np.lexsort((docs, keys))
        one = order[np.concatenate(([True], keys[order][1:] != keys[order][:-1]))[:len(order)]]
        bucket = _bucket(to[one].astype(np.uint64), buckets)
        one, bucket = (x[np.argsort(bucket, kind="stable")] for x in (one, bucket))
        own, first = np.unique(bucket, return_index=True)
        cuts = np.append(first, len(bucket)).tolist()
        text = pa.array([pa.compress(b"".join([parts[i] for i in one[a:b].tolist()]), "zstd", asbytes=True)
                         for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())
        _, lists = _packed(bucket, keys[one].view(np.int64), docs[one].astype(np.int64), sizes[one].astype(np.int32))
        block = key[0].as_py() if len(key) else 0
        return pa.table([pa.array(own, pa.int64()), pa.array([block] * len(own), pa.int64()), *lists, text],
                        names=["bucket", "block", "keys", "docs", "sizes", "stretches"])
    return send


def blind_trie_classes(strings: list[bytes]) -> list[int]:
    """Numbers equal strings of one length alike. The trie keeps only the places
    where strings branch: a string goes down by those bytes alone, is compared
    once with the string it arrives at, and branches off where they differ."""
    root: list = [None, 0]
    labels, leaves = [], []
    for s in strings:
        node = root[0]
        if node is None:
            root[0] = 0
            leaves.append(s)
            labels.append(0)
            continue
        while not isinstance(node, int):
            node = node[1].get(s[node[0]], node[2])
        other = leaves[node]
        if other == s:
            labels.append(node)
            continue
        depth = next(k for k, (a, b) in enumerate(zip(s, other)) if a != b)
        holder, slot, node = root, 0, root[0]
        while not isinstance(node, int) and node[0] < depth:
            holder, slot, node = node[1], s[node[0]], node[1][s[node[0]]]
        leaf = len(leaves)
        leaves.append(s)
        labels.append(leaf)
        if not isinstance(node, int) and node[0] == depth:
            node[1][s[depth]] = leaf
        else:
            # the last entry is any leaf below, for strings that have no branch of their own
            holder[slot] = (depth, {other[depth]: node, s[depth]: leaf}, leaf)
    return labels


def suffix_classes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Numbers the strings of ``length`` bytes at ``starts``: equal strings, equal numbers."""
    word = _symbols(np.concatenate([data, np.zeros(7, np.uint8)]))
    order = np.lexsort((word[starts + 8], word[starts]))
    at = starts[order]
    tied = np.concatenate(([False], (word[at[1:]] == word[at[:-1]]) & (word[at[1:] + 8] == word[at[:-1] + 8])))[:len(at)]
    equal = tied.copy()
    for k in [*range(16, length - 8, 8), length - 8]:
        equal[1:] &= word[at[1:] + k] == word[at[:-1] + k]
    group = np.cumsum(~tied) - 1
    label = np.cumsum(~equal) - 1
    mixed = np.bincount(group, tied & ~equal) > 0 if len(at) else np.zeros(0, bool)
    edges = np.searchsorted(group, np.flatnonzero(mixed)), np.searchsorted(group, np.flatnonzero(mixed), side="right")
    raw = data.tobytes()
    for a, b in zip(edges[0].tolist(), edges[1].tolist()):
        label[a:b] = label[a] + np.array(blind_trie_classes([raw[i + 16:i + length] for i in at[a:b].tolist()]))
    out = np.empty_like(label)
    out[order] = label
    return out


def _meet(length: int):
    """For every stretch the smallest document of each of its windows, told to its block."""
    def meet(table: pa.Table) -> pa.Table:
        (keys, row), (docs, _), (sizes, _) = (_flat(table.column(c)) for c in ("keys", "docs", "sizes"))
        blocks = table.column("block").to_numpy()[row]
        lengths = np.bincount(row, sizes, minlength=len(table)).astype(np.int64).tolist()
        data = np.frombuffer(b"".join(pa.decompress(s, n, "zstd", asbytes=True)
                                      for s, n in zip(table.column("stretches").to_pylist(), lengths)), np.uint8)
        count = sizes.astype(np.int64) - length + 1
        starts, place = spread(np.cumsum(sizes, dtype=np.int64) - sizes, count)
        owner = np.repeat(np.arange(len(keys)), count)
        label = suffix_classes(data, starts, length)
        least = np.full(int(label.max(initial=-1)) + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, label, docs[owner])
        least = least[label]
        # neighbouring windows with the same smallest document are told once
        turn = np.concatenate(([True], (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])))[:len(least)]
        to, lists = _packed(blocks[owner[turn]], keys[owner[turn]], place[turn].astype(np.int32), least[turn])
        return pa.table([to, *lists], names=["block", "keys", "firsts", "docs"])
    return meet


def _cut(length: int):
    """Removes from a block's documents the windows that a smaller document has."""
    def cut(texts: pa.Table, told: pa.Table) -> pa.Table:
        answers = told.filter(pc.is_valid(told.column("keys")))
        (keys, _), (firsts, _), (least, _) = (_flat(answers.column(c)) for c in ("keys", "firsts", "docs"))
        keys = keys.view(np.uint64)
        order = np.lexsort((firsts, keys))
        keys, firsts, least = keys[order], firsts[order].astype(np.int64), least[order]
        ids = texts.column("doc_id").to_numpy()
        spans, kept = [], []
        for row, data, offsets, rows, first, last, key, _, copy in _stretches(texts, told, length):
            low, high = np.searchsorted(keys, key), np.searchsorted(keys, key, side="right")
            at, place = spread(low, high - low)
            run = np.repeat(np.arange(len(key)), high - low)
            begin = first[run] + firsts[at]
            final = place == (high - low)[run] - 1
            end = np.where(final, last[run], first[run] + firsts[np.minimum(at + 1, len(firsts) - 1)] - 1) + length
            gone = least[at] < ids[rows[run] + row]
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, begin[gone], 1)
            np.add.at(change, end[gone], -1)
            covered = np.cumsum(change[:-1]) > 0
            for k, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                own = covered[a:b] | copy[row + k]
                turns = np.flatnonzero(np.diff(np.concatenate(([False], own, [False])).astype(np.int8)))
                spans.append([{"start": x, "end": y} for x, y in turns.reshape(-1, 2).tolist()])
                kept.append(data[a:b][~own].tobytes() if len(turns) else data[a:b].tobytes())
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.table([texts.column("doc_id"), pa.array(spans, pa.list_(span)), pa.array(kept, pa.binary())],
                        names=["doc_id", "removed", "kept"])
    return cut


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): ``doc_id``, ``removed`` (maximal spans
    of bytes, end exclusive) and ``kept`` (the other bytes).

    A byte is removed if some ``length`` bytes around it also start in a document
    with a smaller doc_id. Matches lie within documents and are judged on the
    input. Null texts read as empty; texts under ``length`` bytes stay whole. Rows
    that repeat a doc_id do not remove one another. Rows without a doc_id are
    compared as if it were the largest number.
    """
    spark = docs.sparkSession
    buckets = BLOCKS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    texts = docs.select(doc_id.alias("doc_id"), "text", F.pmod(F.xxhash64(doc_id), F.lit(buckets)).cast("long").alias("block"))
    anchors = texts.mapInArrow(_anchors(length, buckets), "bucket long, anchors array<long>, blocks array<int>")
    shared = anchors.groupBy("bucket").applyInArrow(_shared, "block long, anchors array<long>, common array<boolean>")
    digests = docs.where(F.octet_length("text") >= length).select(doc_id.alias("doc_id"), F.md5("text").alias("digest"))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copies = digests.join(first, "digest").where("doc_id > first").distinct().groupBy(
        F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("long").alias("block")).agg(F.collect_list("doc_id").alias("copies"))
    notes = materialize(shared.unionByName(copies, allowMissingColumns=True), "notes")
    here = texts.groupBy("block")
    sent = here.cogroup(notes.groupBy("block")).applyInArrow(
        _send(length, buckets), "bucket long, block long, keys array<long>, docs array<long>, sizes array<int>, stretches binary")
    answers = sent.groupBy("bucket").applyInArrow(_meet(length), "block long, keys array<long>, firsts array<int>, docs array<long>")
    told = notes.unionByName(answers, allowMissingColumns=True)
    out = here.cogroup(told.groupBy("block")).applyInArrow(
        _cut(length), "doc_id long, removed array<struct<start:long,end:long>>, kept binary")
    return out.withColumn("doc_id", F.nullif("doc_id", F.lit(2**63 - 1)))
