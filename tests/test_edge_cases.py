"""Inputs at the edges: long windows, names that look like numbers, reads in
several libraries, sites without calls, very deep sites. All rows are made up."""

from __future__ import annotations

import time
from shoalgen.sources.alignments import alignments
from shoalgen.sources.genome import attach_reference_window


def test_window_over_many_tiles(spark):
    genome = "".join("ACGT"[(i * i // 7) % 4] for i in range(5000))
    tiles = spark.createDataFrame([("c", k + 1, genome[k:k + 1000]) for k in range(0, 5000, 1000)], "contig string, start long, seq string")
    lengths = spark.createDataFrame([("c", 5000)], "contig string, length long")
    asked = [("c", 700, 2500), ("c", 990, 20), ("c", 1, 5000), ("c", 4000, 1002), ("d", 1, 10)]
    rows = spark.createDataFrame(asked, "contig string, s long, n long")
    found = {(r.contig, r.s, r.n): r.w for r in attach_reference_window(rows, tiles, lengths, "contig", "s", "n", "w", 1000).collect()}
    assert found == {(c, s, n): genome[s - 1:s - 1 + n] if c == "c" and s + n - 1 <= 5000 else None for c, s, n in asked}
