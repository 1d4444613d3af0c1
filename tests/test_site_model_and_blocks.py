"""Sites with many alleles, samples without data, reference blocks over uncovered
stretches, and the tables that alignment jobs write. All rows are made up."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F
from shoalgen.plans import jobs
from shoalgen.sources.alignments import alignments, rejected_alignments, valid_alignments
from shoalgen.sources.genome import known_stretches

SITE = ["contig", "pos"]
LIKELIHOODS = "contig string, pos long, sample string, alleles array<string>, pl array<int>, ad array<int>, dp int"


def _likelihoods(sample, alleles, genotype, depth=20):
    """A sample that clearly has one genotype."""
    pairs = [(j, k) for k in range(len(alleles)) for j in range(k + 1)]
    reads = [genotype.count(a) * depth // 2 for a in range(len(alleles))]
    return ("c", 1, sample, alleles, [0 if g == genotype else 200 for g in pairs], reads, depth)


def test_known_stretches(spark):
    tiles = spark.createDataFrame([("c", 1, "NNACN"), ("c", 6, "GGGGG"), ("c", 11, "NN")], "contig string, start long, seq string")
    assert sorted(tuple(r) for r in known_stretches(tiles).collect()) == [("c", 3, 4), ("c", 6, 10)]


def test_every_record_is_valid_or_rejected(spark, odd):
    records = alignments(spark.read.parquet(f"{odd}/bam_records.parquet"))
    shorter = records.limit(3).withColumn("qual", F.expr("substr(qual, 2)"))
    without = records.limit(2).withColumn("qual", F.lit(None).cast("string"))
    every = records.unionByName(shorter).unionByName(without)
    assert valid_alignments(every).count() + rejected_alignments(every).count() == every.count()
    assert rejected_alignments(every).count() >= 5


def test_alignment_jobs_write_their_tables(spark, sf0001):
    folder = spark.conf.get("spark.checkpoint.dir")
    before = set(os.listdir(folder))
    jobs.bam_ingest(spark, sf0001)
    jobs.unmapped_split(spark, sf0001)
    winners = jobs.duplicate_marking(spark, sf0001)
    written = {name.rsplit("-", 1)[0]: spark.read.parquet(f"{folder}/{name}") for name in set(os.listdir(folder)) - before}
    total = spark.read.parquet(f"{sf0001}/bam_records.parquet").count()
    assert written["alignments"].count() + written["rejected-alignments"].count() == total
    assert written["mapped-alignments"].where("flag & 4 = 0").count() + written["unmapped-alignments"].where("flag & 4 <> 0").count() == total
    assert written["deduplicated-alignments"].where("flag & (4 | 256 | 2048) = 0").count() == winners.count()
