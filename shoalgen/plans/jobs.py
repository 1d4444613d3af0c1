"""Runnable jobs: each takes ``(spark, data_dir)``, reads the input tables
kept as ``<data_dir>/<table>.parquet`` and returns its result DataFrame.

Jobs that publish tables write them below the shared folder named by
``spark.checkpoint.dir`` (see :mod:`shoalgen.session`) and return what
they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoalgen.operators import bases as B
from shoalgen.operators import filters as FL
from shoalgen.operators import pileup as P
from shoalgen.operators import sorting as SO
from shoalgen.operators import stats as ST
from shoalgen.plans import pileup_calling as PC
from shoalgen.session import materialize, read_table
from shoalgen.sources import alignments as A
from shoalgen.sources import genome as G


def _aln(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.alignments(read_table(spark, data_dir, "bam_records"))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fasta_lines")


# --- pileup calling -------------------------------------------------------

def aligned_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per aligned base of usable reads."""
    return B.aligned_bases(FL.usable_reads(_aln(spark, data_dir)))


def allele_pileup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allele counts per site, sample and strand after the 20/20 filters."""
    recs = A.min_raw_mapq(read_table(spark, data_dir, "bam_records"), 20)
    return P.allele_pileup(P.calling_bases(A.alignments(recs)))


def genotype_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diploid PL, AD, DP and GQ per SNP site and sample."""
    return PC.pileup_likelihoods(read_table(spark, data_dir, "bam_records"), _lines(spark, data_dir))


def multiallelic_calling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alleles, QUAL and genotypes of every SNP site of the listed files."""
    recs = A.records_of_lists(read_table(spark, data_dir, "bam_paths"),
                              read_table(spark, data_dir, "bam_records"))
    return PC.multiallelic_calls(PC.pileup_likelihoods(recs, _lines(spark, data_dir)), A.alignments(recs).select("sample"))


def pileup_cohort_calling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variant sites and genotypes of the listed alignment files."""
    return PC.pileup_cohort_calls(read_table(spark, data_dir, "bam_paths"),
                                  read_table(spark, data_dir, "bam_records"),
                                  _lines(spark, data_dir))


def depth_capping(spark: SparkSession, data_dir: str, max_depth: int = 250) -> DataFrame:
    """Depth per cell before and after capping at ``max_depth`` bases."""
    capped = B.cap_depth(P.calling_bases(_aln(spark, data_dir)), max_depth, drop=False)
    return capped.groupBy("contig", "pos", "sample").agg(
        F.count(F.lit(1)).alias("depth_before"), F.count_if("kept").alias("depth_after"))


def reference_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hom-ref confidence for every genome position and sample."""
    aln = _aln(spark, data_dir)
    tiles = G.stored_tiles(_lines(spark, data_dir))
    qc = P.quality_counts(P.calling_bases(aln), keep_tile=True)
    return P.reference_confidence(qc, tiles, aln.select("sample").distinct())


# --- filters --------------------------------------------------------------

def usable_read_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads kept for calling, unchanged."""
    return FL.usable_reads(_aln(spark, data_dir)).select(
        "sample", "read_id", "flag", "contig", "start", "mapq", "cigar")


def mapping_quality_filter(spark: SparkSession, data_dir: str, min_mapq: int = 20) -> DataFrame:
    """Reads and bases kept by the mapping-quality filter, per sample and contig."""
    kept = FL.min_mapping_quality(_aln(spark, data_dir), min_mapq)
    return kept.groupBy("sample", "contig").agg(
        F.count(F.lit(1)).alias("n_reads"), F.sum(F.length("seq")).cast("long").alias("n_bases"))


def base_quality_filter(spark: SparkSession, data_dir: str, min_bq: int = 20) -> DataFrame:
    """Bases kept and dropped by the base-quality filter, per sample and contig."""
    b = B.aligned_bases(FL.usable_reads(_aln(spark, data_dir)))
    return b.groupBy("sample", "contig").agg(
        F.count_if(F.col("bq") >= min_bq).alias("n_bases"),
        F.count_if(F.col("bq") < min_bq).alias("n_dropped"))


def unmapped_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes mapped and unmapped records to a table each; returns the records per
    sample that each table holds."""
    aln = _aln(spark, data_dir)
    unmapped = A.has_flag(A.FLAG_UNMAPPED)
    parts = [materialize(aln.where(~unmapped), "mapped-alignments").select("sample", F.lit(True).alias("mapped")),
             materialize(aln.where(unmapped), "unmapped-alignments").select("sample", F.lit(False).alias("mapped"))]
    return parts[0].union(parts[1]).groupBy("sample", "mapped").agg(F.count(F.lit(1)).alias("n_records"))


# --- sources ----------------------------------------------------------------

def fasta_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genome tiles of 1000 bases."""
    return G.stored_tiles(_lines(spark, data_dir))


def contig_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contig names, order, lengths and MD5 from the genome."""
    return G.contig_dictionary(_lines(spark, data_dir))


def bam_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes typed alignment records as a table and returns it. Records whose bases
    and qualities differ in length go to a table of rejects, with the reason."""
    aln = _aln(spark, data_dir)
    materialize(A.rejected_alignments(aln), "rejected-alignments")
    return materialize(A.valid_alignments(aln), "alignments")


def bam_list_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed alignment files with their record counts."""
    return A.resolve_path_list(read_table(spark, data_dir, "bam_paths"),
                               read_table(spark, data_dir, "bam_records"))


# --- alignment statistics ------------------------------------------------------

def duplicate_marking(spark: SparkSession, data_dir: str, remove: bool = True) -> DataFrame:
    """Writes the alignments without PCR copies, or with copies flagged if ``remove``
    is false; returns the winner of every group of copies with the group's size."""
    aln = _aln(spark, data_dir)
    groups = materialize(ST.duplicate_groups(aln), "duplicate-groups")
    materialize(ST.mark_duplicates(aln, remove, groups), "deduplicated-alignments")
    return groups.drop("reverse")


def mapping_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sample read counts and endogenous share."""
    return ST.mapping_stats(_aln(spark, data_dir))


def read_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read-length histogram of primary mapped reads per sample."""
    return ST.read_length_distribution(_aln(spark, data_dir))


def coverage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth, breadth, GC and mapq per sample and genome contig."""
    aln = _aln(spark, data_dir)
    return ST.coverage_stats(aln, G.stored_lengths(_lines(spark, data_dir)), aln.select("sample"))


def binned_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean depth per sample in 1 kb genome bins."""
    return ST.binned_coverage(_aln(spark, data_dir), G.stored_lengths(_lines(spark, data_dir)))


def damage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """C-to-T and G-to-A rates by offset from the read ends."""
    return ST.damage_profile(_aln(spark, data_dir), G.stored_tiles(_lines(spark, data_dir)))


def coordinate_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record ranked in genome coordinate order, unmapped last."""
    aln = _aln(spark, data_dir)
    return sort_alignments(aln, G.stored_lengths(_lines(spark, data_dir))).select(
        "rank", "read_id", "flag", "contig", "start")


def sort_alignments(aln: DataFrame, lengths: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Add ``rank``: genome contig order (unknown contigs after known ones,
    by name), then start, read_id and flag; unmapped rows last by read_id."""
    d = SO.contig_order_key("contig", lengths)(aln)
    d = d.withColumn("_cn", F.when(F.col("_known") == 1, F.col("contig")))
    order = ["_known", "_cidx", "_cn", "start", "read_id", "flag"]
    return SO.global_rank(d, order, "rank", group=group).drop("_known", "_cidx", "_cn")


def contig_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contigs named by VCF headers, gVCFs or alignments that the genome
    lacks, or whose declared length differs."""
    lengths = G.stored_lengths(_lines(spark, data_dir)).select("contig", F.col("length").alias("_gl"))
    hdr = read_table(spark, data_dir, "vcf_headers").where(F.col("line").startswith("##contig=<"))
    hdr = hdr.select(F.lit("vcf_header").alias("source"),
                     F.regexp_extract("line", r"[<,]ID=([^,>]+)", 1).alias("contig"),
                     F.expr(r"try_cast(regexp_extract(line, '[<,]length=([0-9]+)', 1) as bigint)").alias("declared_length"))
    # of several declared lengths, one that differs from the genome's counts
    differs = F.when(F.col("declared_length") != F.col("_gl"), F.col("declared_length"))
    hdr = hdr.join(lengths, "contig", "left").groupBy("source", "contig").agg(
        F.coalesce(F.min(differs), F.min("declared_length")).alias("declared_length"), F.count(F.lit(1)).alias("n_records"))
    gv = read_table(spark, data_dir, "gvcf_records").groupBy(F.col("chrom").alias("contig")).agg(
        F.count(F.lit(1)).alias("n_records")).select(
        F.lit("gvcf").alias("source"), "contig", F.lit(None).cast("long").alias("declared_length"), "n_records")
    bam = read_table(spark, data_dir, "bam_records").where(F.col("rname").isNotNull()).groupBy(
        F.col("rname").alias("contig")).agg(F.count(F.lit(1)).alias("n_records")).select(
        F.lit("bam").alias("source"), "contig", F.lit(None).cast("long").alias("declared_length"), "n_records")
    d = hdr.unionByName(gv).unionByName(bam).join(lengths, "contig", "left")
    problem = (F.when(F.col("_gl").isNull(), "unknown")
               .when((F.col("source") == "vcf_header") & F.col("declared_length").isNotNull()
                     & (F.col("declared_length") != F.col("_gl")), "length"))
    return d.withColumn("problem", problem).where(F.col("problem").isNotNull()).select(
        "source", "contig", "problem", "declared_length", "n_records")
