"""The comparison of two call sets against one made row by row."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shoalgen.operators.callset_comparison import allele_change
from shoalgen.plans import cohort_jobs, variant_jobs


def change(ref, allele):
    ref, allele = ref.upper(), allele.upper()
    while min(len(ref), len(allele)) > 1 and ref[-1] == allele[-1]:
        ref, allele = ref[:-1], allele[:-1]
    return f"{ref}>{allele}"


def test_shared_last_bases_are_dropped(spark):
    pairs = [("A", "G"), ("AT", "GT"), ("ATT", "AT"), ("gatt", "GTT"), ("AA", "AAAA"), ("A", "<NON_REF>"), ("ACG", "ACG"), ("TCA", "GGA")]
    rows = spark.createDataFrame(pairs, "ref string, alt string").select("ref", "alt", allele_change(F.col("ref"), F.col("alt")).alias("c"))
    assert {(r.ref, r.alt): r.c for r in rows.collect()} == {p: change(*p) for p in pairs}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_callsets_compare_as_row_by_row(spark, request, folder):
    data = request.getfixturevalue(folder)
    records = defaultdict(list)
    for r in cohort_jobs.gvcf_ingest(spark, data).collect():
        records[r["sample"]].append(r)
    want = Counter()
    for v in variant_jobs.vcf_ingest(spark, data).collect():
        if v["sample"] not in records:
            continue
        here = [r for r in records[v["sample"]] if r.contig == v.contig and r.start <= v.pos <= r.end
                and r.gt is not None and ((r.min_dp if r.is_block else r.dp) or 0) > 0]
        for k, alt in enumerate(v.alts, 1):
            if re.fullmatch("[ACGTacgt]+", alt):
                kind = "snp" if len(v.ref) == len(alt) == 1 else "indel" if len(v.ref) != len(alt) else "other"
                copies = [sum(a > 0 and r.start == v.pos and change(r.alleles[0], r.alleles[a]) == change(v.ref, alt) for a in r.gt) for r in here]
                want[v.file_path, v["sample"], kind, None if v.gt is None else v.gt.count(k), max(copies, default=None)] += 1
    found = {tuple(r)[:5]: r.n_alleles for r in variant_jobs.callset_concordance(spark, data).collect()}
    assert want and found == want
