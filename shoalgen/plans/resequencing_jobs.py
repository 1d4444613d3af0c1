"""Jobs over a deeper resequencing run (``reseq_bam_records`` and
``reseq_fastq_records``), where indels matter: gapped mapping of single and
paired reads, joint indel calls, and genotypes at sites inside deletions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoalgen.operators import calling
from shoalgen.operators import fragments as FR
from shoalgen.operators import gapped as GP
from shoalgen.operators import indels as IN
from shoalgen.plans.mapping_jobs import saved_genome_index
from shoalgen.session import materialize, new_output_dir, read_table
from shoalgen.sources import alignments as A
from shoalgen.sources import genome as G
from shoalgen.sources import reads as R
from shoalgen.sources import vcf_writer as VW

SITE = ["contig", "pos"]


def _aln(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.alignments(read_table(spark, data_dir, "reseq_bam_records"))


def spanning_deletion_genotypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sample's genotype at SNP sites that lie inside a deletion."""
    return IN.spanning_deletion_genotypes(_aln(spark, data_dir), G.stored_tiles(read_table(spark, data_dir, "fasta_lines")))


def pileup_indel_calling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insertions and deletions called across all samples, with the SNP alleles at
    the same anchor. Sites where a genotype holds an alternate are written as a
    compressed VCF."""
    lines = read_table(spark, data_dir, "fasta_lines")
    tiles, lengths = G.stored_tiles(lines), G.stored_lengths(lines)
    aln = _aln(spark, data_dir)
    lik = materialize(IN.indel_likelihoods(aln, tiles, lengths), "indel-likelihoods")
    sites, calls = calling.call_sites(lik, SITE)
    calls = materialize(calls.join(sites.select(*SITE, "alts", "qual"), SITE), "indel-calls")

    variant = calls.where(F.exists("gt", lambda a: a > 0)).select(*SITE).distinct()
    written = sites.join(variant, SITE, "left_semi").join(calls.groupBy(*SITE).agg(F.sum("dp").alias("dp")), SITE)
    written = written.select(*SITE, F.col("alleles")[0].alias("ref"), "alts", "qual",
                             F.create_map(F.lit("DP"), F.col("dp").cast("string")).alias("info"))
    VW.write_vcf(VW.vcf_lines(written, calls, aln.select("sample"), lengths), new_output_dir(spark, "indel-vcf"), "gzip")

    # genotypes count a site's chosen alternates; the result counts all its alleles
    gt = F.transform("gt", lambda a: F.when(a == 0, 0).otherwise(F.array_position("alleles", F.col("alts")[a - 1]) - 1).cast("int"))
    return lik.join(calls.select(*SITE, "sample", "gt", "alts", "qual"), [*SITE, "sample"]).select(
        *SITE, "sample", "alleles", "ad", "dp", "pl", "gq", gt.alias("gt"), "qual")


def _mapped_reads(spark: SparkSession, data_dir: str, min_score: int, min_len: int) -> DataFrame:
    lines = read_table(spark, data_dir, "fasta_lines")
    reads = R.min_read_length(R.valid_reads(R.parse_fastq(read_table(spark, data_dir, "reseq_fastq_records"))), min_len)
    return GP.map_gapped(reads, saved_genome_index(spark, data_dir, GP.K), G.stored_tiles(lines), G.stored_lengths(lines), min_score)


def gapped_local_mapping(spark: SparkSession, data_dir: str, min_score: int = 25, min_len: int = 25) -> DataFrame:
    """Each read's best local alignment, with insertions and deletions."""
    return _mapped_reads(spark, data_dir, min_score, min_len).select(
        "file_path", "record_no", "sample", "read_id", "mate", "contig", "pos", "strand", "cigar", "score")


def paired_read_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapped reads as alignment records that know their mates, also written in a
    folder for each sample."""
    mapped = materialize(gapped_local_mapping(spark, data_dir), "gapped-alignments")
    records = materialize(GP.pair_alignments(mapped), "paired-alignments")
    (records.withColumn("of_sample", F.col("sample")).repartitionByRange("sample", "contig", "start")
     .sortWithinPartitions("sample", "contig", "start").write.partitionBy("of_sample").parquet(new_output_dir(spark, "sample-alignments")))
    return records


def fragment_pileup(spark: SparkSession, data_dir: str, min_score: int = 25, min_len: int = 25) -> DataFrame:
    """Allele counts for each molecule: paired reads are mapped, copies of whole
    fragments removed, and overlapping mates counted once. The remaining alignments
    are also written in a folder for each sample, mates side by side."""
    mapped = materialize(_mapped_reads(spark, data_dir, min_score, min_len), "mapped-reads")
    reads = materialize(FR.distinct_fragments(FR.fragment_reads(mapped, GP.pair_alignments(mapped))), "distinct-fragments")
    place = ["of_sample", "fragment", "mate"]
    (reads.drop("both_from", "both_to").withColumn("of_sample", F.col("sample")).repartitionByRange("of_sample", "fragment")
     .sortWithinPartitions(*place).write.partitionBy("of_sample").parquet(new_output_dir(spark, "sample-fragments")))
    return FR.fragment_counts(reads)
