"""Planted truth: reads cut from a made-up genome must map back to where
they came from.  All sequences here are invented for the test."""

from __future__ import annotations

import functools
import random
import re
from shoalgen.sources import genome as G

COMP = str.maketrans("ACGT", "TGCA")


def _lead_clip(cigar: str) -> int:
    head = cigar.split("M")[0]
    return int(head.split("S")[0]) if "S" in head else 0


def _genome(rng: random.Random, lengths: dict[str, int]) -> dict[str, str]:
    return {c: "".join(rng.choice("ACGT") for _ in range(n)) for c, n in lengths.items()}


def _fasta_lines(spark, genome: dict[str, str]):
    rows, n = [], 1
    for c, s in genome.items():
        rows.append((n, f">{c} made-up contig"))
        n += 1
        for i in range(0, len(s), 60):
            rows.append((n, s[i:i + 60].lower() if i % 120 == 0 else s[i:i + 60]))
            n += 1
    return spark.createDataFrame(rows, "line_no long, line string")


def test_genome_tiles_rebuild_contigs(spark):
    rng = random.Random(7)
    genome = _genome(rng, {"c1": 2500, "c2": 1301})
    tiles = G.genome_tiles(_fasta_lines(spark, genome))
    got = {}
    for r in sorted(tiles.collect(), key=lambda r: (r.contig, r.start)):
        got[r.contig] = got.get(r.contig, "") + r.seq
    assert got == genome


def _edits(read: str, text: str) -> int:
    """The fewest edits between a read and any stretch of a text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(read, 1):
        above, row[0] = row[:], i
        for j, b in enumerate(text, 1):
            row[j] = min(above[j - 1] + (a != b or a == "N"), above[j] + 1, row[j - 1] + 1)
    return min(row)
