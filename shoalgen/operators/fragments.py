"""Allele counts for each molecule instead of each read.

A fragment is a pair whose mates are both mapped, or any other mapped read by
itself. Copies of a whole fragment, made when the library was amplified, are one
molecule, and so is a base that both mates show where they overlap.

Groups of copies may be huge: only each read's two ends and a score are grouped,
and the copy to keep is a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoalgen.functions.columns import leading_clip, reference_span, reverse_complement, trailing_clip
from shoalgen.operators.bases import aligned_bases

SITE = ["contig", "pos", "sample"]


def fragment_reads(mapped: DataFrame, records: DataFrame) -> DataFrame:
    """Mapped reads in the direction of the genome, each with its ``fragment``.

    ``mapped`` are reads with their best alignment, ``records`` the paired alignment
    records of the same reads. Unmapped reads are left out.
    """
    flags = records.where(F.col("contig").isNotNull()).select(
        "file_path", "record_no", "flag", "start", F.col("mate_contig").isNotNull().alias("_paired"))
    back = F.col("strand") == "-"
    alone = ~F.col("_paired")
    fragment = F.struct("sample", "read_id", F.when(alone, F.col("file_path")).alias("file_path"),
                        F.when(alone, F.col("record_no")).alias("record_no"))
    return mapped.join(flags, ["file_path", "record_no"]).select(
        "file_path", "record_no", "sample", "read_id", "mate", "flag", "contig", "start",
        (F.col("start") + reference_span("cigar") - 1).cast("long").alias("end"), "strand", "cigar",
        F.when(back, reverse_complement("seq")).otherwise(F.col("seq")).alias("seq"),
        F.when(back, F.reverse("qual")).otherwise(F.col("qual")).alias("qual"), fragment.alias("fragment"))


def distinct_fragments(reads: DataFrame, min_bq: int = 15) -> DataFrame:
    """Reads of one fragment from each group of copies, with the stretch that both
    mates cover (``both_from`` to ``both_to``, null without one).

    Copies are fragments of one sample with equally many reads and equal contigs,
    strands and unclipped 5' ends, whichever mate is which. The highest sum of base
    qualities of at least ``min_bq`` stays; ties go to the smallest read_id, then
    file_path, then record_no.
    """
    five_prime = F.when(F.col("strand") == "-", F.col("end") + trailing_clip("cigar")).otherwise(F.col("start") - leading_clip("cigar"))
    score = F.aggregate(F.transform(F.split("qual", ""), lambda c: F.coalesce(F.ascii(c), F.lit(0)) - 33), F.lit(0),
                        lambda total, q: total + F.when(q >= min_bq, q).otherwise(0))
    ends = reads.select("fragment", "contig", "start", "end", F.struct("file_path", "record_no").alias("_first"), score.alias("_score"),
                        F.struct("contig", "strand", five_prime.cast("long").alias("five_prime")).alias("_end"))
    whole = ends.groupBy("fragment").agg(
        F.array_sort(F.collect_list("_end")).alias("_ends"), F.sum("_score").alias("_score"), F.min("_first").alias("_first"),
        F.when((F.count(F.lit(1)) == 2) & (F.min("contig") == F.max("contig")) & (F.max("start") <= F.min("end")),
               F.struct(F.max("start").alias("both_from"), F.min("end").alias("both_to"))).alias("_both"))
    order = F.struct(-F.col("_score"), F.col("fragment.read_id"), F.col("_first"))
    kept = whole.groupBy(F.col("fragment.sample").alias("_sample"), "_ends").agg(
        F.min_by(F.struct("fragment", "_both"), order).alias("_kept"))
    return reads.join(kept.select("_kept.fragment", "_kept._both"), "fragment").select(*reads.columns, "_both.*")


def fragment_counts(reads: DataFrame, min_bq: int = 20) -> DataFrame:
    """How many fragments show each allele at each position: ``contig, pos, sample,
    allele, n_fragments``.

    Where both mates show a base, the one of higher quality counts, mate 1's on ties,
    and only if its quality is at least ``min_bq``. Only such overlaps are grouped by
    fragment; all other bases are summed before they are shuffled.
    """
    bases = aligned_bases(reads.withColumn("mapq", F.lit(0)), keep=["fragment", "mate", "both_from", "both_to"])
    bases = bases.select(*SITE, F.upper("base").alias("allele"), "bq", "fragment", "mate",
                         F.coalesce(F.col("pos").between(F.col("both_from"), F.col("both_to")), F.lit(False)).alias("_shared"))
    best = F.max_by(F.struct("allele", "bq"), F.struct(F.col("bq"), -F.col("mate")))
    shared = bases.where("_shared").groupBy(*SITE, "fragment").agg(best.alias("_b")).select(*SITE, "_b.*")
    single = bases.where(~F.col("_shared")).select(*SITE, "allele", "bq")
    return (single.unionByName(shared).where((F.col("bq") >= min_bq) & F.col("allele").isin("A", "C", "G", "T"))
            .groupBy(*SITE, "allele").agg(F.count(F.lit(1)).alias("n_fragments")))
