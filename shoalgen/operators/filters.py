"""Read, base and site filters.  All are plain predicates that Spark can
push into the Parquet scan or fuse into the next stage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoalgen.sources.alignments import (
    FLAG_DUPLICATE, FLAG_PAIRED, FLAG_PROPER, FLAG_QCFAIL, FLAG_SECONDARY,
    FLAG_SUPPLEMENTARY, FLAG_UNMAPPED, has_flag,
)

UNUSABLE_MASK = FLAG_UNMAPPED | FLAG_SECONDARY | FLAG_QCFAIL | FLAG_DUPLICATE  # 0x704


def usable_reads(aln: DataFrame) -> DataFrame:
    """Drop unmapped, secondary, QC-failed and duplicate reads, and paired
    reads that are not in a proper pair."""
    return aln.where(
        (F.col("flag").bitwiseAND(UNUSABLE_MASK) == 0)
        & (~has_flag(FLAG_PAIRED) | has_flag(FLAG_PROPER)))


def min_mapping_quality(aln: DataFrame, min_mapq: int = 20) -> DataFrame:
    """Keep mapped reads with mapq of at least ``min_mapq``."""
    return aln.where(~has_flag(FLAG_UNMAPPED) & (F.col("mapq") >= min_mapq))


def min_base_quality(bases: DataFrame, min_bq: int = 20) -> DataFrame:
    """Keep single bases with quality of at least ``min_bq``."""
    return bases.where(F.col("bq") >= min_bq)


def primary(aln: DataFrame) -> DataFrame:
    """Rows that are neither secondary nor supplementary."""
    return aln.where(F.col("flag").bitwiseAND(FLAG_SECONDARY | FLAG_SUPPLEMENTARY) == 0)
