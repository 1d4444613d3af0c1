"""Kinship of samples from shared genotypes.

Sites are numbered and each sample's genotypes packed 64 to a word, so two samples
are compared by counting the bits of a few numbers instead of joining every site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SITE = ["contig", "pos", "ref", "alt"]
SAMPLE = ["file_path", "sample"]
WORD = ["contig", "_bin", "_word"]
BIN = 100_000


def single_base_lines(lines: DataFrame, contigs: DataFrame) -> DataFrame:
    """VCF lines on ``contigs`` with one base for another (A, C, G, T, upper-cased).
    Of lines that a file repeats, the first."""
    bases = ["A", "C", "G", "T"]
    d = lines.withColumn("ref", F.upper("ref")).withColumn("alt", F.upper("alt")).where(F.col("ref").isin(bases) & F.col("alt").isin(bases))
    d = d.join(contigs.select(F.col("contig").alias("chrom")).distinct(), "chrom", "left_semi")
    first = d.groupBy("file_path", "chrom", "pos", "ref", "alt").agg(F.min("line_no").alias("line_no"))
    return d.join(first.select("file_path", "line_no"), ["file_path", "line_no"], "left_semi")


def packed_genotypes(genotypes: DataFrame) -> DataFrame:
    """Genotypes of two alleles (0 or 1) as words of 64 sites for each sample: which
    sites it has a genotype for, and where that is 0/0, 0/1 and 1/1.

    Sites are numbered within stretches of the genome, so no window holds more than
    a stretch's sites.
    """
    known = genotypes.where((F.size("gt") == 2) & F.col("sample").isNotNull())
    order = Window.partitionBy("contig", "_bin").orderBy("pos", "ref", "alt")
    number = F.row_number().over(order) - 1
    sites = known.select(*SITE).distinct().withColumn("_bin", F.expr(f"pos div {BIN}")).withColumn("_n", number)
    sites = sites.select(*SITE, "_bin", F.shiftright("_n", 6).alias("_word"), F.expr("shiftleft(1L, _n & 63)").alias("_bit"))
    copies = F.aggregate("gt", F.lit(0), lambda n, a: n + F.when(a == 1, 1).otherwise(0))
    d = known.select(*SITE, *SAMPLE, copies.alias("_copies")).join(sites, SITE)

    def where(on: F.Column) -> F.Column:
        return F.bit_or(F.when(on, F.col("_bit")).otherwise(F.lit(0).cast("long")))

    return d.groupBy(*WORD, *SAMPLE).agg(where(F.lit(True)).alias("seen"), where(F.col("_copies") == 0).alias("none"),
                                         where(F.col("_copies") == 1).alias("one"), where(F.col("_copies") == 2).alias("both"))


def kinship(packed: DataFrame) -> DataFrame:
    """One row for every two samples with a site in common: sites compared, sites where
    either and where both are heterozygous, opposite homozygotes, and the kinship
    ``(n_het_both - 2 n_opposite) / (n_het_a + n_het_b)``, null if neither is ever
    heterozygous. The smaller file path, then name, comes first."""
    a, b = (packed.select(*WORD, *[F.col(c).alias(f"{c}_{side}") for c in packed.columns if c not in WORD]) for side in "ab")
    pairs = a.join(b, WORD).where(F.struct("file_path_a", "sample_a") < F.struct("file_path_b", "sample_b"))

    def shared(one: str, other: str) -> F.Column:
        return F.bit_count(F.col(one).bitwiseAND(F.col(other)))

    counts = pairs.groupBy("file_path_a", "sample_a", "file_path_b", "sample_b").agg(
        F.sum(shared("seen_a", "seen_b")).alias("n_sites"), F.sum(shared("one_a", "seen_b")).alias("n_het_a"),
        F.sum(shared("seen_a", "one_b")).alias("n_het_b"), F.sum(shared("one_a", "one_b")).alias("n_het_both"),
        F.sum(shared("none_a", "both_b") + shared("both_a", "none_b")).alias("n_opposite"))
    het = F.col("n_het_a") + F.col("n_het_b")
    return counts.where(F.col("n_sites") > 0).withColumn(
        "kinship", F.when(het > 0, (F.col("n_het_both") - 2 * F.col("n_opposite")) / F.nullif(het, F.lit(0))))
