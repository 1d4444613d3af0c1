"""Hand-worked cases for the core formulas: CIGAR walk, likelihoods, the
site model, strand bias, allele re-indexing and normalisation.  They guard
against one mistake made in both the code and an SQL statement of it."""

from __future__ import annotations

import pytest

from shoalgen.operators import bases, pileup

ALN_SCHEMA = ("sample string, read_id string, flag int, contig string, start long, "
              "mapq int, cigar string, seq string, qual string")


def _aln(spark, rows):
    return spark.createDataFrame(rows, ALN_SCHEMA)


def test_cigar_walk_positions(spark):
    q = "IIIII"
    d = _aln(spark, [("s", "m4", 0, "t1", 1, 60, "4M", "ACGT", q[:4]),
                     ("s", "clip", 0, "t1", 3, 60, "2S3M", "TTGTA", q),
                     ("s", "ins", 0, "t1", 1, 60, "2M1I2M", "ACTGT", q),
                     ("s", "del", 0, "t1", 1, 60, "2M1D2M", "ACTA", q[:4])])
    got = {}
    for r in bases.aligned_bases(d).collect():
        got.setdefault(r.read_id, []).append(r.pos)
    assert sorted(got["m4"]) == [1, 2, 3, 4]
    assert sorted(got["clip"]) == [3, 4, 5]
    assert sorted(got["ins"]) == [1, 2, 3, 4]
    assert sorted(got["del"]) == [1, 2, 4, 5]


def test_cycle_counts_from_five_prime_end(spark):
    d = _aln(spark, [("s", "r", 16, "t1", 1, 60, "3M", "ACG", "III")])
    rows = sorted(bases.aligned_bases(d).collect(), key=lambda r: r.pos)
    assert [r.cycle for r in rows] == [2, 1, 0]
    assert [r.bq for r in rows] == [40, 40, 40]


def _qcounts(spark, cells):
    """``cells``: sample -> bases string, all at quality 30 and mapq 60."""
    rows = []
    for sample, seq in cells.items():
        for allele in sorted(set(seq)):
            rows.append(("t", 1, sample, allele, 30, seq.count(allele)))
    return spark.createDataFrame(rows, "contig string, pos long, sample string, allele string, q int, cnt long")


def _sites(spark, alleles):
    return spark.createDataFrame([("t", 1, alleles)], "contig string, pos long, alleles array<string>")


@pytest.mark.parametrize("seq, alleles, pl, gq", [
    ("AAAA", ["A", "G"], [0, 12, 139], 12),
    ("AAGG", ["A", "G"], [57, 0, 57], 57),
    ("GGGG", ["A", "G"], [139, 12, 0], 12),
    ("CCGG", ["A", "C", "G"], [127, 64, 57, 64, 0, 57], 57),
])
def test_diploid_likelihoods(spark, seq, alleles, pl, gq):
    r = pileup.genotype_likelihoods(_qcounts(spark, {"s": seq}), _sites(spark, alleles)).first()
    assert r.pl == pl
    assert r.gq == gq
    assert r.dp == len(seq)


@pytest.mark.parametrize("seq, alleles, pl", [
    ("AAAA", ["A", "G"], [0, 139]),
    ("AAGG", ["A", "G"], [0, 0]),
    ("GGGG", ["A", "G"], [139, 0]),
    ("CCGG", ["A", "C", "G"], [70, 0, 0]),
])
def test_haploid_likelihoods(spark, seq, alleles, pl):
    r = pileup.genotype_likelihoods(_qcounts(spark, {"s": seq}), _sites(spark, alleles), ploidy=1).first()
    assert r.pl == pl


def _genome(spark, contig, seq):
    tiles = spark.createDataFrame([(contig, 1, 0, seq)], "contig string, start long, contig_idx int, seq string")
    lengths = spark.createDataFrame([(contig, 0, len(seq))], "contig string, contig_idx int, length long")
    return tiles, lengths
