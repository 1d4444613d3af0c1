"""Counts at positions that may vary equal the plain counts there, and hold no other position."""

from __future__ import annotations

from shoalgen.operators import pileup as P

READS = "sample string, read_id string, flag int, contig string, start long, mapq int, cigar string, seq string, qual string"


def _read(sample, name, start, cigar, seq, qual=None, contig="c1", mapq=60, flag=0):
    return sample, name, flag, contig, start, mapq, cigar, seq, qual or "I" * len(seq)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_stored_counts_are_not_broadcast(spark):
    counts = spark.createDataFrame([("c1", 1, "a", "C", 30, 2)], "contig string, pos long, sample string, allele string, q int, cnt long")
    sites = spark.createDataFrame([("c1", 1, ["A", "C"])], "contig string, pos long, alleles array<string>").limit(1)
    assert "BroadcastHashJoin" not in _plan(P.genotype_likelihoods(counts, sites))


def test_confidence_groups_bases_where_their_tile_lies(spark):
    aln = spark.createDataFrame([_read("a", "r", 1, "4M", "ACGT")], READS)
    genome = spark.createDataFrame([("c1", 1, 0, "ACGT")], "contig string, start long, contig_idx int, seq string")
    plan = _plan(P.covered_confidence(P.quality_counts(P.calling_bases(aln), keep_tile=True), genome).select("gq"))
    grouped = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "allele" in line]
    assert not grouped
    row = P.covered_confidence(P.quality_counts(P.calling_bases(aln), keep_tile=True), genome).where("pos = 1").first()
    assert (row.dp, row.gq) == (1, 3)
