"""CIGAR walk: one row per aligned read base, and depth capping.

The walk is two generators over built-in arrays: the CIGAR's
match operations (with their read and reference offsets precomputed by
``aggregate``), then the bases inside each operation.  No Python runs, so
the explode fuses with the filters before it and the partial aggregation
after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoalgen.functions.columns import cigar_ops, reference_span, with_offsets
from shoalgen.session import materialize
from shoalgen.sources.alignments import FLAG_REVERSE, has_flag
from shoalgen.sources.genome import TILE, tile_of

# Tiles are dealt to so many times spark.sql.shuffle.partitions: a read is a few dozen rows later.
TILE_PARTITIONS = 2
MATCH_OPS = ["M", "=", "X"]
NEEDED = ["sample", "read_id", "flag", "contig", "start", "mapq", "cigar", "seq", "qual"]


def matched_stretches(aln: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of each read and its ``start``, once for every M, = or X operation ``_op``."""
    d = aln.select(*dict.fromkeys(["start", *columns]), cigar_ops("cigar").alias("_ops")).withColumn("_ops", with_offsets("_ops"))
    return d.withColumn("_op", F.explode(F.filter(
        "_ops", lambda o: o["op"].isin(MATCH_OPS) & (o["n"] > 0)))).drop("_ops")


def aligned_bases(aln: DataFrame, keep: list[str] | None = None,
                  drop_n: bool = True) -> DataFrame:
    """One row per read base on an M, = or X operation.

    Columns: ``sample, read_id, flag, contig, pos, offset, cycle, base, bq,
    mapq`` plus any ``keep`` columns of ``aln``.  ``offset`` indexes ``seq``
    from 0; ``cycle`` counts from the read's 5' end (from the right for
    reverse reads).  N bases are dropped unless ``drop_n`` is false.
    """
    keep = keep or []
    d = matched_stretches(aln, NEEDED + keep)
    # The letters of an operation are cut out first, so the rows that multiply are narrow.
    letters = [F.split(F.substring(name, F.col("_op.qoff") + 1, F.col("_op.n")), "") for name in ("seq", "qual")]
    first = (F.col("start") + F.col("_op.roff")).cast("long")
    d = d.select(
        *dict.fromkeys(["sample", "read_id", "flag", "contig"] + keep), "mapq", first.alias("_pos"), F.col("_op.qoff").alias("_from"),
        F.length("seq").alias("_len"), F.posexplode(F.arrays_zip(letters[0].alias("b"), letters[1].alias("q"))).alias("_k", "_x"))
    offset = (F.col("_from") + F.col("_k")).cast("int")
    d = d.select(
        *dict.fromkeys(["sample", "read_id", "flag", "contig"] + keep),
        (F.col("_pos") + F.col("_k")).alias("pos"), offset.alias("offset"),
        F.when(has_flag(FLAG_REVERSE), F.col("_len") - 1 - offset).otherwise(offset).cast("int").alias("cycle"),
        F.coalesce("_x.b", F.lit("")).alias("base"), (F.coalesce(F.ascii("_x.q"), F.lit(0)) - 33).cast("int").alias("bq"), "mapq")
    if drop_n:
        d = d.where(F.upper("base") != "N")
    return d


def by_tile(aln: DataFrame, tile: int = TILE) -> DataFrame:
    """Mapped reads brought together by the stretch of genome they cover, ``tile``;
    a read over several of them is there once for each.

    A read is much smaller than the rows of its bases. What is grouped by contig
    and tile (and more) afterwards needs no other shuffle.
    """
    first = tile_of(F.col("start"), tile)
    last = F.greatest(first, tile_of(F.col("start") + reference_span("cigar") - 1, tile))
    partitions = TILE_PARTITIONS * int(aln.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # a read without a position stays, with a null tile
    return aln.withColumn("tile", F.explode_outer(F.sequence(first, last, F.lit(tile).cast("long")))).repartition(partitions, "contig", "tile")


def within_tile(bases: DataFrame, tile: int = TILE) -> DataFrame:
    """Bases of :func:`by_tile`'s reads, each in its own tile only."""
    return bases.where(F.col("tile").eqNullSafe(tile_of(F.col("pos"), tile)))


def cap_depth(bases: DataFrame, max_depth: int = 250, drop: bool = True) -> DataFrame:
    """Keep at most ``max_depth`` bases per ``(contig, pos, sample)``; with ``drop``
    false all stay, and ``kept`` tells them apart.

    ``bases`` come by tile (see :func:`by_tile`). They are ranked by the MD5 of
    ``read_id``, then ``flag``, then ``offset``, so the choice is deterministic. Only
    tiles with a cell above the cap are ranked, where they lie.
    """
    cell = ["contig", "tile", "pos", "sample"]
    deep = bases.groupBy(*cell).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > max_depth)
    deep = materialize(deep.select(F.struct("contig", "tile").alias("_deep")).distinct(), "deep-tiles")
    here = F.struct("contig", "tile").eqNullSafe(F.col("_deep"))
    shallow = bases.join(deep, here, "left_anti").withColumn("kept", F.lit(True))
    w = Window.partitionBy(*cell).orderBy(F.md5("read_id"), "flag", "offset")
    ranked = bases.join(deep, here, "left_semi").withColumn("kept", F.row_number().over(w) <= max_depth)
    found = shallow.unionByName(ranked)
    return found.where("kept").drop("kept") if drop else found
