"""Gapped alignment, mate pairing, indel sites, genotypes inside deletions,
consensus sequences, call accuracy and sample swaps. All rows are made up."""

from __future__ import annotations

import random

import pytest
from shoalgen.operators.consensus import consensus, fasta_records

ALN = "sample string, read_id string, flag int, contig string, start long, end long, mapq int, cigar string, seq string, qual string"


def _genome(spark, seq):
    tiles = spark.createDataFrame([("c", k + 1, seq[k:k + 1000]) for k in range(0, len(seq), 1000)], "contig string, start long, seq string")
    return tiles, spark.createDataFrame([("c", 0, len(seq))], "contig string, contig_idx int, length long")


def _best_score(read, genome):
    """Highest score of any way to go on from an anchor, cell by cell."""
    low, n, m = -10**9, len(read), len(genome)
    match, ins, dele = ([[low] * (m + 1) for _ in range(n + 1)] for _ in range(3))
    match[0][0], best = 0, low
    for i in range(n + 1):
        for j in range(m + 1):
            if i and j:
                before = max(match[i - 1][j - 1], ins[i - 1][j - 1], dele[i - 1][j - 1])
                match[i][j] = before + (1 if read[i - 1] == genome[j - 1] != "N" else -4)
            if i:
                ins[i][j] = max(match[i - 1][j] - 7, dele[i - 1][j] - 7, ins[i - 1][j] - 1)
            if j:
                dele[i][j] = max(match[i][j - 1] - 7, ins[i][j - 1] - 7, dele[i][j - 1] - 1)
            best = max(best, match[i][j] - (5 if i < n else 0))
    return best


@pytest.fixture(scope="module")
def repeat(spark):
    """A genome with a run of A from 21 to 25, and reads that lost one A at different places."""
    genome = "CGTACGGTCATGCATTGCCG" + "AAAAA" + "TGCCGTATCGGATTACGCTA"
    lost = genome[:20] + genome[21:]

    def read(name, sample, cigar, seq):
        return (sample, name, 0, "c", 1, 45, 60, cigar, seq, "I" * len(seq))

    rows = [read("a", "s", "20M1D24M", lost), read("b", "s", "22M1D22M", lost), read("b", "s", "22M1D22M", lost),
            read("c", "s", "45M", genome), read("d", "t", "45M", genome), read("e", "t", "45M", genome[:21] + "C" + genome[22:])]
    return (spark.createDataFrame(rows, ALN), *_genome(spark, genome))


def test_consensus(spark):
    assert consensus("ACGT", [(1, 2)], [(3, 1, "GA")]) == "ACGAN"
    assert consensus("ACGTACGT", [(1, 8)], [(2, 3, "C"), (3, 1, "T"), (5, 1, "G"), (8, 2, "T")]) == "ACGCGT"
    assert consensus("ACGT", [], []) == "NNNN"
    rows = spark.createDataFrame([("s", "c", "ACGTACG")], "sample string, contig string, seq string")
    assert fasta_records(rows, 3).first().value == ">s c\nACG\nTAC\nG"
