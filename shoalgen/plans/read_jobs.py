"""Jobs over raw FASTQ records: ingest with quarantine, the length filter,
mate pairing and a per-sample tally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoalgen.session import new_output_dir, read_table
from shoalgen.sources import reads as R


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.parse_fastq(read_table(spark, data_dir, "fastq_records"))


def write_reads(parsed: DataFrame, path: str) -> None:
    """Store valid reads (partitioned by sample) and quarantined records in
    new folders below ``path``."""
    R.valid_reads(parsed).write.mode("errorifexists").partitionBy("sample").parquet(f"{path}/reads")
    R.quarantined(parsed).write.mode("errorifexists").parquet(f"{path}/quarantine")


def fastq_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid reads, written as Parquet and read back; invalid records go to
    a quarantine table with their reason."""
    path = new_output_dir(spark, "reads")
    parsed = _parsed(spark, data_dir)
    write_reads(parsed, path)
    # the schema keeps sample names like 007 as text
    return spark.read.schema(R.valid_reads(parsed).schema).parquet(f"{path}/reads").select(*R.READ_COLS)


def read_length_filter(spark: SparkSession, data_dir: str, min_len: int = 25) -> DataFrame:
    """Valid reads of at least ``min_len`` bases, unchanged."""
    kept = R.min_read_length(R.valid_reads(_parsed(spark, data_dir)), min_len)
    return kept.select("file_path", "record_no", "sample", "read_id", "mate", "seq", "qual")


def mate_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which mates exist for each paired-end read."""
    return R.pair_mates(R.valid_reads(_parsed(spark, data_dir)))


def raw_read_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sample tally of raw records."""
    return R.raw_read_summary(_parsed(spark, data_dir))
