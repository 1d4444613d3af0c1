"""Jobs over a cohort VCF (``vcf_lines`` + ``vcf_headers``): genotype
parsing, annotations recomputed from the genotypes, and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoalgen.operators import annotate as AN
from shoalgen.operators import callset_comparison as CS
from shoalgen.operators import concordance as CC
from shoalgen.operators import kinship as KN
from shoalgen.operators import stats as ST
from shoalgen.operators import normalize as NZ
from shoalgen.operators.pileup import allele_pileup, calling_bases
from shoalgen.session import materialize, new_output_dir, read_table
from shoalgen.sources import alignments as A
from shoalgen.sources import genome as G
from shoalgen.sources import gvcf as GV
from shoalgen.sources import sheets as SH
from shoalgen.sources import vcf as V
from shoalgen.sources import vcf_writer as VW

KEY = ["file_path", "line_no"]


def _genotypes(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.vcf_genotypes(read_table(spark, data_dir, "vcf_lines"),
                           read_table(spark, data_dir, "vcf_headers"))


def _counts(g: DataFrame) -> DataFrame:
    return AN.allele_counts(g, KEY, ["contig", "pos", "ref", "alt"])


def vcf_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One genotype row per VCF line and sample."""
    return _genotypes(spark, data_dir).select(
        "file_path", "contig", "pos", "ref", "alts", "qual", "filter", "info", "sample", "gt", "dp", "gq")


def allele_count_annotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """AC, AN, AF and DP recomputed from the genotypes."""
    return _counts(_genotypes(spark, data_dir)).drop("line_no")


def quality_by_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """QUAL over the allele depth of variant-carrying samples."""
    return AN.quality_by_depth(_genotypes(spark, data_dir), KEY,
                               ["contig", "pos", "ref"]).drop("line_no")


def heterozygosity_annotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """InbreedingCoeff and ExcessHet of biallelic sites."""
    g = _genotypes(spark, data_dir).where(F.size("alts") == 1)
    return AN.heterozygosity(g, KEY, ["contig", "pos", "ref"]).drop("line_no")


def variant_site_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines where some called genotype carries an alternate allele."""
    g = _genotypes(spark, data_dir)
    keep = g.where(F.col("gt").isNotNull() & F.exists("gt", lambda a: a > 0)).select(*KEY).distinct()
    return read_table(spark, data_dir, "vcf_lines").join(keep, KEY, "left_semi").select(
        "file_path", F.col("chrom").alias("contig"), "pos", "ref", "alt", "qual", "filter")


def variant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variant class counts and Ts/Tv overall and per sample."""
    g = _genotypes(spark, data_dir)
    return ST.variant_summary(g, _counts(g))


def variant_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms over the cohort's sites and genotypes."""
    g = _genotypes(spark, data_dir)
    return ST.variant_distributions(g, _counts(g))


def reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genome bases under each site's REF, with a mismatch flag."""
    lines = read_table(spark, data_dir, "fasta_lines")
    return reference_check_of(read_table(spark, data_dir, "vcf_lines"),
                              G.stored_tiles(lines), G.stored_lengths(lines))


def reference_check_of(vcf_lines: DataFrame, tiles: DataFrame, lengths: DataFrame) -> DataFrame:
    return NZ.reference_check(vcf_lines.select(
        "file_path", F.col("chrom").alias("contig"), "pos", "ref"), tiles, lengths)


def variant_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed, left-aligned alleles of single-alternate lines."""
    lines = read_table(spark, data_dir, "fasta_lines")
    v = read_table(spark, data_dir, "vcf_lines").select(
        "file_path", F.col("chrom").alias("contig"), "pos", "ref", "alt")
    return NZ.normalize_variants(v, G.stored_tiles(lines), G.stored_lengths(lines))


def rank_sum_annotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-sum tests of alt against ref bases at the cohort's SNP sites."""
    v = read_table(spark, data_dir, "vcf_lines")
    sites = v.where(~F.col("alt").contains(",") & (F.length("alt") == 1) & (F.length("ref") == 1)).select(
        F.col("chrom").alias("contig"), "pos", F.upper("ref").alias("_r"), F.upper("alt").alias("_a")
    ).dropDuplicates(["contig", "pos", "_r", "_a"])
    b = calling_bases(A.alignments(read_table(spark, data_dir, "bam_records")), keep=["seq"])
    b = b.join(sites, ["contig", "pos"]).where(F.col("allele").isin(F.col("_r"), F.col("_a")))
    b = b.withColumn("is_alt", F.col("allele") == F.col("_a"))
    r = AN.rank_sums(AN.rank_sum_values(b, ["contig", "pos", "_r", "_a", "sample"]), ["contig", "pos", "_r", "_a"])
    return r.groupBy("contig", "pos").agg(
        F.first("bq").alias("base_q_rank_sum"), F.first("mq").alias("mq_rank_sum"),
        F.first("rp").alias("read_pos_rank_sum"))


def annotated_cohort_vcf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every VCF line with the whole standard annotation group, recomputed; the
    files are written again with it, compressed."""
    lines, headers = read_table(spark, data_dir, "vcf_lines"), read_table(spark, data_dir, "vcf_headers")
    records = GV.raw_annotations(GV.parse_gvcf(read_table(spark, data_dir, "gvcf_records"),
                                             SH.accepted_samples(read_table(spark, data_dir, "sample_sheet"))))
    found = AN.site_annotations(V.vcf_genotypes(lines, headers), records)
    sites = lines.select(*KEY, F.col("chrom").alias("contig"), "pos", "ref", "alt")
    annotated = materialize(sites.join(found, KEY, "left").select(
        *sites.columns, "ac", "an", "af", "dp", "qd", "mq", "fs", "sor", "inbreeding", "excess_het", *GV.RANK_SUMS), "annotated-sites")
    VW.write_annotated(VW.annotated_lines(lines, headers, annotated), new_output_dir(spark, "annotated-vcf"))
    return annotated


def sample_swap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each sample's reads fit the genotypes of every sample in its VCF.
    Samples that fit only other names best are written to a table of suspects."""
    pileup = allele_pileup(calling_bases(A.alignments(A.min_raw_mapq(read_table(spark, data_dir, "bam_records"), 20))))
    agreement = materialize(CC.sample_agreement(pileup, _genotypes(spark, data_dir)), "sample-agreement")
    CC.suspects(agreement).write.parquet(new_output_dir(spark, "suspect-samples"))
    return agreement


def sample_relatedness(spark: SparkSession, data_dir: str, spec_path: str = "/cohort/intervals/nuclear.list") -> DataFrame:
    """Relatives and samples sequenced twice: the kinship of every two samples of all
    cohort VCFs, from single-base sites on one interval list's contigs."""
    contigs = SH.interval_lists(read_table(spark, data_dir, "interval_specs"), G.stored_lengths(read_table(spark, data_dir, "fasta_lines")))
    lines = KN.single_base_lines(read_table(spark, data_dir, "vcf_lines"), contigs.where((F.col("spec_path") == spec_path) & F.col("known")))
    genotypes = V.vcf_genotypes(lines, read_table(spark, data_dir, "vcf_headers"))
    return KN.kinship(materialize(KN.packed_genotypes(genotypes), "packed-genotypes"))


def callset_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genotypes of the cohort VCFs against those in the samples' own gVCFs."""
    records = GV.parse_gvcf(read_table(spark, data_dir, "gvcf_records"), SH.accepted_samples(read_table(spark, data_dir, "sample_sheet")))
    return CS.compare_callsets(_genotypes(spark, data_dir), records)
