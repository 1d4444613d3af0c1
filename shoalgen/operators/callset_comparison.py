"""Cohort genotypes against the samples' own gVCFs, allele by allele."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoalgen.operators.combine import covering_records
from shoalgen.session import materialize

PLACE = ["contig", "pos", "sample"]


def allele_change(ref: Column, allele: Column) -> Column:
    """``ref>allele`` in capitals, without the last bases that both share; one base
    of each always stays."""
    ref, allele = F.upper(ref), F.upper(allele)
    most = F.least(F.length(ref), F.length(allele)) - 1
    shared = F.when(most < 1, 0).otherwise(F.aggregate(F.sequence(F.lit(1), F.greatest(most, F.lit(1))), F.lit(0), lambda n, k: F.when(
        (n == k - 1) & (F.substr(ref, F.length(ref) - k + 1, F.lit(1)) == F.substr(allele, F.length(allele) - k + 1, F.lit(1))), k).otherwise(n)))
    return F.concat(F.substr(ref, F.lit(1), F.length(ref) - shared), F.lit(">"), F.substr(allele, F.lit(1), F.length(allele) - shared))


def cohort_alleles(genotypes: DataFrame) -> DataFrame:
    """Each alternate of plain bases of each VCF line and sample, with its ``change``,
    ``kind`` (snp, indel or other) and ``vcf_copies``, null without a genotype."""
    d = genotypes.select("file_path", *PLACE, "ref", "gt", F.posexplode("alts").alias("_i", "_alt"))
    one_base = (F.length("ref") == 1) & (F.length("_alt") == 1)
    kind = F.when(one_base, "snp").when(F.length("ref") != F.length("_alt"), "indel").otherwise("other")
    return d.where(F.col("_alt").rlike("^[ACGTacgt]+$")).select(
        "file_path", *PLACE, allele_change(F.col("ref"), F.col("_alt")).alias("change"), kind.alias("kind"),
        F.when(F.col("gt").isNotNull(), F.size(F.filter("gt", lambda a: a == F.col("_i") + 1))).alias("vcf_copies"))


def compare_callsets(genotypes: DataFrame, records: DataFrame) -> DataFrame:
    """How often the two call sets agree: ``file_path, sample, kind, vcf_copies,
    gvcf_copies, n_alleles`` for every pair of copy numbers that occurs.

    ``genotypes`` come from cohort VCFs, ``records`` from gVCFs; samples that only one
    of them names are left out. Of several records at a place the highest count holds.
    Records without a genotype or without depth say nothing, and where no other
    covers the place ``gvcf_copies`` is null.
    """
    depth = F.when(F.col("is_block"), F.col("min_dp")).otherwise(F.col("dp"))
    telling = records.where(F.col("gt").isNotNull() & (depth > 0)).select("sample", "contig", "start", "end", "is_block", "alleles", "gt")
    alleles = cohort_alleles(genotypes.join(records.select("sample").distinct(), "sample", "left_semi"))
    covering = covering_records(genotypes.select("contig", "pos").distinct(), telling)
    changes = F.transform(F.filter("gt", lambda a: a > 0), lambda a: allele_change(F.get("alleles", F.lit(0)), F.get("alleles", a)))
    covering = materialize(covering.select(*PLACE, F.when(F.col("start") == F.col("pos"), changes).alias("changes")), "covering-records")

    counted = F.transform(F.array_distinct("changes"), lambda c: F.struct(c.alias("change"), F.size(F.filter("changes", lambda o: o == c)).alias("copies")))
    held = covering.select(*PLACE, F.inline(counted)).groupBy(*PLACE, "change").agg(F.max("copies").alias("_copies"))
    covered = covering.select(*PLACE).distinct().withColumn("_covered", F.lit(True))
    d = alleles.join(covered, PLACE, "left").join(held, [*PLACE, "change"], "left")
    copies = F.when(F.col("_covered"), F.coalesce("_copies", F.lit(0))).alias("gvcf_copies")
    return d.select("file_path", "sample", "kind", "vcf_copies", copies).groupBy(
        "file_path", "sample", "kind", "vcf_copies", "gvcf_copies").agg(F.count(F.lit(1)).alias("n_alleles"))
