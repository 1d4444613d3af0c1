"""Alignment records (decoded BAM rows) to the ``alignments`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoalgen.functions.columns import reference_span, sample_from_file, strip_ws, tag_map

FLAG_PAIRED = 1
FLAG_PROPER = 2
FLAG_UNMAPPED = 4
FLAG_REVERSE = 16
FLAG_SECONDARY = 256
FLAG_QCFAIL = 512
FLAG_DUPLICATE = 1024
FLAG_SUPPLEMENTARY = 2048


def has_flag(bit: int, flag: str = "flag") -> F.Column:
    return F.col(flag).bitwiseAND(bit) != 0


def alignment_sample() -> F.Column:
    """Read-group sample, else the file's base name before the first dot."""
    return F.coalesce(F.col("sample"), sample_from_file("file_path"))


def alignments(records: DataFrame) -> DataFrame:
    """Typed alignments: one row per record, repeated rows kept.

    ``end`` is the last reference base the CIGAR covers; unmapped rows
    get null coordinates and mapq 0.
    """
    unm = has_flag(FLAG_UNMAPPED)
    return records.select(
        alignment_sample().alias("sample"),
        F.col("library"),
        F.col("qname").alias("read_id"),
        F.col("flag"),
        F.when(~unm, F.col("rname")).alias("contig"),
        F.when(~unm, F.col("pos")).alias("start"),
        F.when(~unm, F.col("pos") + reference_span("cigar") - 1).cast("long").alias("end"),
        F.when(unm, F.lit(0)).otherwise(F.col("mapq")).alias("mapq"),
        F.when(~unm, F.col("cigar")).alias("cigar"),
        "seq", "qual", "file_path",
        tag_map("tags").alias("tags"),
    )


def min_raw_mapq(records: DataFrame, min_mapq: int) -> DataFrame:
    """Records with a stored mapq of at least ``min_mapq``, filtered on the
    raw column so the predicate reaches the Parquet reader.  Only used
    before filters that drop unmapped rows anyway (their mapq counts as 0)."""
    return records.where(F.col("mapq") >= min_mapq) if min_mapq > 0 else records


def valid_alignments(aln: DataFrame) -> DataFrame:
    """Rows whose bases and qualities have equal length, or are both missing."""
    return aln.where(F.length("seq").eqNullSafe(F.length("qual")))


def rejected_alignments(aln: DataFrame) -> DataFrame:
    """Rows that cannot be used, with the reason."""
    return aln.where(~F.length("seq").eqNullSafe(F.length("qual"))).withColumn(
        "reason", F.lit("seq_qual_length"))


def listed_paths(path_lists: DataFrame) -> DataFrame:
    """Distinct trimmed paths per list; empty lines skipped."""
    return path_lists.select(
        "list_path", strip_ws("line").alias("file_path")
    ).where(F.col("file_path") != "").distinct()


def resolve_path_list(path_lists: DataFrame, records: DataFrame) -> DataFrame:
    """Listed files with their record counts; ``found`` is false when a
    listed file has no records."""
    counts = records.groupBy("file_path").agg(F.count(F.lit(1)).alias("n_records"))
    return listed_paths(path_lists).join(counts, "file_path", "left").select(
        "list_path", "file_path",
        F.coalesce("n_records", F.lit(0)).cast("long").alias("n_records"),
        F.col("n_records").isNotNull().alias("found"))


def records_of_lists(path_lists: DataFrame, records: DataFrame) -> DataFrame:
    """Records of the files named by the lists (a file listed twice counts once)."""
    paths = listed_paths(path_lists).select("file_path").distinct()
    return records.join(paths, "file_path", "left_semi")
