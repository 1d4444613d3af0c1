"""Kinship of samples whose genotypes are known."""

from __future__ import annotations

import random

from shoalgen.operators.kinship import kinship, packed_genotypes

GENOTYPES = "file_path string, contig string, pos long, ref string, alt string, sample string, gt array<int>"


def test_a_copy_has_kinship_one_half(spark):
    r = random.Random(3)
    rows = []
    for pos in range(1, 400):
        own = r.choice([[0, 0], [0, 1], [1, 1], None])
        other = r.choice([[0, 0], [1, 0], [1, 1], [1]])
        rows += [("f", "c", pos * 700, "A", "G", "x", own), ("g", "c", pos * 700, "A", "G", "copy", own), ("f", "c", pos * 700, "A", "G", "y", other)]
    rows += [("f", "c", 7, "A", "T", "far", [0, 0]), ("g", "c", 7, "A", "T", "apart", [1, 1]), ("g", "c", 7, "A", "C", "x", [1, 1])]
    found = {(p.sample_a, p.sample_b): p for p in kinship(packed_genotypes(spark.createDataFrame(rows, GENOTYPES))).collect()}
    assert set(found) == {("x", "copy"), ("x", "y"), ("y", "copy"), ("far", "apart")}
    assert found["x", "copy"].kinship == 0.5 and found["x", "copy"].n_opposite == 0
    assert found["far", "apart"].kinship is None and found["far", "apart"].n_opposite == 1
    pair = {s: {p: g for *_, p, _, _, name, g in rows if name == s and g and len(g) == 2} for s in ("copy", "y")}
    both = pair["copy"].keys() & pair["y"].keys()
    assert found["y", "copy"].n_sites == len(both)
    assert found["y", "copy"].n_opposite == sum(abs(sum(pair["copy"][p]) - sum(pair["y"][p])) == 2 for p in both)
    assert kinship(packed_genotypes(spark.createDataFrame([], GENOTYPES))).count() == 0
