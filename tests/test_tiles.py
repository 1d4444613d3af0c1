"""Bases are grouped by genome tile: made-up reads over a tile's edge and at one deep place."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoalgen.operators import bases as B
from shoalgen.operators import pileup as P

ALIGNMENTS = "sample string, read_id string, flag int, contig string, start long, mapq int, cigar string, seq string, qual string"


def _reads(spark, n: int):
    return spark.createDataFrame([("s", f"r{i}", 0, "c", 999, 60, "4M", "ACGT", "IIII") for i in range(n)], ALIGNMENTS)


def test_only_reads_are_shuffled_for_a_pileup(spark, capsys):
    counts = P.allele_pileup(P.calling_bases(_reads(spark, 3)))
    counts.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert sorted((r.pos, r.allele, r.n_fwd) for r in counts.collect()) == [(999, "A", 3), (1000, "C", 3), (1001, "G", 3), (1002, "T", 3)]


def test_depth_is_capped_on_both_sides_of_a_tile_edge(spark):
    bases = P.calling_bases(_reads(spark, 8))
    capped = B.cap_depth(bases, 5).groupBy("pos").agg(F.collect_set("read_id").alias("ids")).collect()
    first = {r.read_id for r in _reads(spark, 8).orderBy(F.md5("read_id")).limit(5).collect()}
    assert {r.pos: set(r.ids) for r in capped} == {pos: first for pos in range(999, 1003)}
    marked = B.cap_depth(bases, 5, drop=False)
    assert marked.count() == 32 and marked.where("kept").count() == 20
