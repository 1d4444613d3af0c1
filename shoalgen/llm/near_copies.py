"""Near-duplicate documents: an LSH forest finds them, full shingle sets decide.

A document is the set of its five-word shingles; documents are linked if the
sets' Jaccard similarity reaches a threshold, and groups are the components of
these links.

1. Documents with equal sets are one class with one representative.
2. Representatives are sorted by several MinHash signatures. Neighbours in an
   order share the longest signature prefixes; those whose sketches look alike
   are loosely linked. Crowded regions are thus told apart at greater depth.
3. Each loose cluster meets in one task, with full sets, where every link is
   found exactly. A cluster too large for that meets in blocks of several of
   the sorted orders first, which joins most of its copies.
4. What is still apart in a large cluster is compared exactly: linked sets share
   one of their rarest shingles, so a join on those finds every candidate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoalgen.llm.links import components
from shoalgen.llm.textscan import NOT_BLANK, extend, mix, run_hashes, sequence_hashes, slices, words
from shoalgen.session import materialize

SHINGLE = 5
SIMILARITY_PERCENT = 85
TREES, DEPTH, SKETCH = 8, 8, 96
NEIGHBOURS = 6
# Sketches of linked documents agree in fewer places than this once in 50,000 pairs.
LOOSE = 0.70
# Documents and shingles that meet in one task; orders that split larger clusters.
MEETING_DOCUMENTS, MEETING_SHINGLES = 1_000, 4_000_000
SPLIT_TREES = 4
# One document in so many of a meeting's shows which shingles are common in a cluster.
SAMPLED = 10

_FACTORS = np.random.default_rng(7).integers(0, 2**31, SKETCH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text. A text of fewer words than
    a shingle is one shingle, a text without words has none."""
    for _, data, offsets in slices(column):
        starts, ends, bounds = words(data, offsets, NOT_BLANK)
        hashes = run_hashes(data, starts, ends)
        every = sequence_hashes(hashes, SHINGLE)
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield np.unique(every[low:high - SHINGLE + 1] if high - low >= SHINGLE else sequence_hashes(hashes[low:high], high - low) if high > low else every[:0])


def _sketch(batch: pa.RecordBatch) -> list[pa.Array]:
    """Set size, a 128-bit digest of the set, the paths in the trees and a sketch of a byte for each hash function."""
    sizes, digests, paths, sketches = [], [], [], []
    for own in shingle_sets(batch.column("text")):
        sizes.append(len(own))
        digests.append(np.array([own.sum(dtype=np.uint64), mix(own).sum(dtype=np.uint64)]).tobytes())
        if len(own):
            short = (own >> np.uint64(32)).astype(np.uint32)
            # a few thousand shingles at a time bound the table of hash values
            least = np.min([(short[k:k + 4096, None] * _FACTORS).min(axis=0) for k in range(0, len(short), 4096)], axis=0)
        else:
            least = np.zeros(SKETCH, np.uint32)
        least = mix(least.astype(np.uint64))
        paths.append((least[:TREES * DEPTH] >> np.uint64(48)).astype(">u2").tobytes())
        sketches.append((least & np.uint64(255)).astype(np.uint8).tobytes())
    return [pa.array(sizes, pa.int64()), *(pa.array(x, pa.binary()) for x in (digests, paths, sketches))]


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Loose links between close rows of a sorted partition, and each row's block of the order."""
    ids, trees, firsts = np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int64)
    sketches, seen = np.zeros((0, SKETCH), np.uint8), 0
    for batch in batches:
        if not batch.num_rows:
            continue
        old = len(ids)
        ids = np.concatenate([ids, batch.column("id").to_numpy()])
        trees = np.concatenate([trees, batch.column("tree").to_numpy()])
        flat = lambda name: np.frombuffer(b"".join(batch.column(name).to_pylist()), np.uint8).reshape(batch.num_rows, -1)
        firsts = np.concatenate([firsts, flat("path")[:, :2].astype(np.int64) @ [256, 1]])
        sketches = np.concatenate([sketches, flat("sketch")])
        links = [[] for _ in range(batch.num_rows)]
        for lag in range(1, NEIGHBOURS + 1):
            b = np.arange(max(old, lag), len(ids))
            b = b[(trees[b] == trees[b - lag]) & (firsts[b] == firsts[b - lag])]
            b = b[(sketches[b] == sketches[b - lag]).mean(axis=1) >= LOOSE]
            for i, other in zip(b.tolist(), ids[b - lag].tolist()):
                links[i - old].append(other)
        place = (seen + np.arange(batch.num_rows)) // MEETING_DOCUMENTS
        seen += batch.num_rows
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("tree"), pa.array(place, pa.int64()),
                                          pa.array(links, pa.list_(pa.int64()))], names=["id", "tree", "block", "near"])
        ids, trees, firsts, sketches = (x[-NEIGHBOURS:] for x in (ids, trees, firsts, sketches))


def _exact_links(table: pa.Table, percent: int) -> pa.Table:
    """Links that join what is linked in one meeting: each document is compared
    with all others through the shingles' postings, and a spanning tree stays."""
    ids = table.column("id").to_numpy()
    sets = table.column("shingles").combine_chunks()
    bounds = np.asarray(sets.offsets)
    values = np.unique(np.asarray(sets.values)[bounds[0]:bounds[-1]], return_inverse=True)[1]
    bounds = bounds - bounds[0]
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(ids)), sizes)
    order = np.argsort(values, kind="stable")
    posted, first = owner[order], np.searchsorted(values[order], np.arange(values.max(initial=-1) + 2))
    parent, tree = np.full(len(ids), -1), []
    for root in range(len(ids)):
        if parent[root] >= 0:
            continue
        parent[root], waiting = root, [root]
        while waiting:
            x = waiting.pop()
            own = values[bounds[x]:bounds[x + 1]]
            both = np.bincount(np.concatenate([posted[first[v]:first[v + 1]] for v in own.tolist()]), minlength=len(ids))
            linked = np.flatnonzero((100 * both >= percent * (sizes + sizes[x] - both)) & (parent < 0))
            parent[linked] = root
            waiting += linked.tolist()
            tree += [(x, y) for y in linked.tolist()]
    a, b = np.array(tree, np.int64).reshape(-1, 2).T
    return pa.table({"a": pa.array(ids[a], pa.int64()), "b": pa.array(ids[b], pa.int64())})


def _rarest(table: pa.Table, percent: int) -> pa.Table:
    """The rarest shingles of each member, of which linked sets share at least one.

    Rows that are no members are a sample of the cluster. It only sets the order
    of the shingles, which is the same in all parts of a cluster.
    """
    member = table.column("member").to_numpy(zero_copy_only=False)
    sets = table.column("shingles").combine_chunks()
    values, bounds = np.asarray(sets.values), np.asarray(sets.offsets)
    sample = [values[bounds[i]:bounds[i + 1]] for i in np.flatnonzero(~member)]
    common, counts = np.unique(np.concatenate([values[:0], *sample]), return_counts=True)
    common, counts = np.append(common, np.int64(2**63 - 1)), np.append(counts, 0)
    rows, places, shingles = [], [], []
    for i in np.flatnonzero(member):
        own = values[bounds[i]:bounds[i + 1]]
        at = np.searchsorted(common, own)
        order = np.lexsort((own, np.where(common[at] == own, counts[at], 0)))
        first = own[order[:len(own) + 1 + (-percent * len(own)) // 100]]
        rows.append(np.full(len(first), i))
        places.append(np.arange(len(first)))
        shingles.append(first)
    rows, places, shingles = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (rows, places, shingles))
    kept = table.select(["component", "id", "owner", "n"]).take(pa.array(rows))
    return kept.append_column("place", pa.array(places)).append_column("shingle", pa.array(shingles))


def _links_across(sets: DataFrame, percent: int) -> DataFrame:
    """Every link (a, b) between documents of one cluster (``component``) whose
    ``owner`` differs. ``sets`` has also id, n, shingles, and parts, the number
    of tasks that the cluster needs."""
    own = F.array(F.struct(F.pmod(F.xxhash64("id"), "parts").alias("part"), F.lit(True).alias("member")))
    everywhere = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda p: F.struct(p.alias("part"), F.lit(False).alias("member")))
    sampled = F.pmod(F.xxhash64(F.lit(1), "id"), SAMPLED * F.col("parts")) == 0
    rows = sets.select("component", "id", "owner", "n", "shingles", F.inline(F.when(sampled, F.concat(own, everywhere)).otherwise(own)))
    rare = materialize(rows.groupBy("component", "part").applyInArrow(
        lambda table: _rarest(table, percent), "component long, id long, owner long, n long, place long, shingle long"), "rare-shingles")

    # a shingle that many share is dealt over several tasks
    key = ["component", "shingle"]
    shared = rare.groupBy(*key).agg(F.min("owner").alias("low"), F.max("owner").alias("high"), F.ceil(F.count("*") / MEETING_DOCUMENTS).alias("salts"))
    rare = rare.join(shared.where("low < high").select(*key, "salts"), key)
    # with x the smaller set, both hold at least 2p / (100 + p) of x
    x = rare.where((F.col("n") - F.col("place")) * (100 + percent) >= 2 * percent * F.col("n")).select(
        *key, F.pmod(F.xxhash64("id"), "salts").alias("salt"), *[F.col(c).alias(f"x_{c}") for c in ("id", "owner", "n", "place")])
    y = rare.select(*key, F.explode(F.sequence(F.lit(0).cast("long"), F.col("salts") - 1)).alias("salt"), "id", "owner", "n", "place")
    # what follows the first common shingle bounds what two sets can share
    enough = F.least(F.col("n") - F.col("place"), F.col("x_n") - F.col("x_place")) * (100 + percent) >= percent * (F.col("n") + F.col("x_n"))
    pairs = x.join(y, [*key, "salt"]).where((F.col("owner") != F.col("x_owner")) & (F.col("x_n") <= F.col("n")) & enough).select(
        F.col("x_id").alias("a"), F.col("id").alias("b")).distinct()

    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"{name}_set"))
    both = F.size(F.array_intersect("a_set", "b_set"))
    linked = 100 * both >= percent * (F.size("a_set") + F.size("b_set") - both)
    return pairs.join(side("a"), "a").join(side("b"), "b").where(linked).select("a", "b")


def group_near_copies(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest doc_id of its group) and ``kept`` (whether that
    is its own).

    Null and empty texts and texts of blanks have no shingles and are linked with
    nothing. Rows that repeat a doc_id share its group. Rows without a doc_id take
    no part: their component is null and they are kept.
    """
    fields = [T.StructField("n_shingles", T.LongType())] + [T.StructField(c, T.BinaryType()) for c in ("digest", "paths", "sketch")]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = materialize(extend(texts, fields, _sketch, ["text"], ["doc_id"]), "sketches")
    classes = materialize(known.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("paths").alias("paths"), F.first("sketch").alias("sketch")), "classes")

    paths = [F.struct(F.lit(t).alias("tree"), F.substring("paths", 2 * DEPTH * t + 1, 2 * DEPTH).alias("path")) for t in range(TREES)]
    rows = classes.select("id", "sketch", F.inline(F.array(*paths)))
    sorted_ = rows.repartitionByRange("tree", "path", "id").sortWithinPartitions("tree", "path", "id")
    forest = sorted_.mapInArrow(_neighbours, "id long, tree int, block long, near array<long>").withColumn(
        "part", F.spark_partition_id())
    forest = materialize(forest, "forest")
    clusters = components(forest.select(F.col("id").alias("a"), F.explode("near").alias("b")))

    clusters = materialize(clusters.join(classes.select("id", "n"), "id"), "clusters")
    sizes = clusters.groupBy("component").agg(F.ceil(F.greatest(F.count("*") / MEETING_DOCUMENTS, F.sum("n") / MEETING_SHINGLES)).alias("parts"))
    clusters = clusters.join(sizes, "component").select("id", "component", "n", "parts")
    small = clusters.where("parts = 1").select("id", F.xxhash64(F.lit(-1), "component").alias("meeting"))
    large = (clusters.where("parts > 1").join(forest.where(F.col("tree") < SPLIT_TREES), "id")
             .select("id", F.xxhash64("tree", "part", "block", "component").alias("meeting")))
    meetings = small.union(large).groupBy("id").agg(F.collect_list("meeting").alias("meetings"))

    def sets(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([own.view(np.int64) for own in shingle_sets(batch.column("text"))], pa.list_(pa.int64()))]

    # one of the rows that may repeat a representative's id and text stands for all
    def with_sets(chosen: DataFrame) -> DataFrame:
        members = texts.join(chosen, texts["doc_id"] == chosen["id"]).select(*chosen.columns, "text")
        return extend(members, [T.StructField("shingles", T.ArrayType(T.LongType()))], sets, ["text"], chosen.columns)

    members = with_sets(meetings)
    met = members.select("id", "shingles", F.explode("meetings").alias("meeting"))
    links = met.groupBy("meeting").applyInArrow(lambda table: _exact_links(table, percent), "a long, b long")
    groups = components(links)

    owned = clusters.where("parts > 1").join(groups.select("id", F.col("component").alias("owner")), "id", "left").withColumn(
        "owner", F.coalesce("owner", "id"))
    apart = owned.groupBy("component").agg(F.min("owner").alias("low"), F.max("owner").alias("high")).where("low < high")
    apart = materialize(owned.join(apart.select("component"), "component"), "apart")
    if not apart.isEmpty():
        across = _links_across(materialize(with_sets(apart).withColumn("n", F.size("shingles").cast("long")), "apart-sets"), percent)
        groups = components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(across))

    placed = known.join(classes.select("digest", "id"), "digest", "left").join(groups, "id", "left")
    linked = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    component = F.when(linked, F.coalesce("component", "id")).otherwise(F.col("doc_id"))
    return placed.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def drop_near_copies(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest doc_id."""
    gone = group_near_copies(docs, percent).where("NOT kept").select(F.col("doc_id").alias("_gone"))
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")
