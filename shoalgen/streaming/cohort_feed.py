"""Grow a cohort as sample maps arrive.

A folder receives sample-map files (name, tab, gVCF path per line) over
time.  A Structured Streaming query reads new files; each micro-batch
parses its lines (accepting or rejecting each as :func:`sample_map_lines`
does), loads those samples' gVCF records, restricts them to the intervals
stored at import and appends them as the next cohort batch.  Samples that
are already in the cohort are not added again: they are written to a
``rejected`` table with the batch id instead of failing the stream.  The
stream's checkpoint makes a restarted query resume after the last
committed micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoalgen.operators.combine import restrict_to_intervals
from shoalgen.sources import cohort_store as CS
from shoalgen.sources.gvcf import parse_gvcf, raw_annotations
from shoalgen.sources.sheets import sample_map_lines


def sheet_stream(spark: SparkSession, sheet_dir: str) -> DataFrame:
    """New sample-map lines as a stream: ``sheet_path, line``."""
    return (spark.readStream.schema("value string").option("wholetext", "true").text(sheet_dir)
            .select(F.col("_metadata.file_path").alias("sheet_path"), F.col("value").alias("text")))


def _lines(files: DataFrame) -> DataFrame:
    """Whole files to numbered lines (one small file per row)."""
    d = files.select("sheet_path", F.posexplode(F.split("text", "\n")).alias("i", "line"))
    return d.select("sheet_path", (F.col("i") + 1).cast("int").alias("line_no"),
                    F.regexp_replace("line", "\r$", "").alias("line"))


def add_batch(spark: SparkSession, files: DataFrame, gvcf_records: DataFrame, cohort_path: str,
              batch_id: int) -> None:
    """Add one micro-batch of sample-map files to the cohort."""
    lines = sample_map_lines(_lines(files))
    accepted = lines.where("accepted").select("sample", "path")
    known = CS.manifest(spark, cohort_path).select("sample")
    clash = accepted.join(known, "sample", "left_semi")
    if clash.limit(1).count() > 0:
        clash.withColumn("stream_batch", F.lit(batch_id)).write.mode("append").parquet(
            f"{cohort_path}/rejected")
    fresh = accepted.join(known, "sample", "left_anti")
    # A name listed in two files of one micro-batch keeps its first path.
    w = Window.partitionBy("sample").orderBy("path")
    fresh = fresh.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")
    if fresh.limit(1).count() == 0:
        return
    rows = raw_annotations(parse_gvcf(gvcf_records, fresh))
    rows = restrict_to_intervals(rows, CS.stored_intervals(spark, cohort_path))
    CS.update_cohort(spark, rows, cohort_path)


def grow_cohort(spark: SparkSession, sheet_dir: str, gvcf_records: DataFrame, cohort_path: str,
                checkpoint: str, once: bool = False) -> StreamingQuery:
    """Start the query that feeds new sample maps into the cohort.

    With ``once`` the query processes the files present now and stops
    (``availableNow``); otherwise it keeps watching the folder.
    """
    w = sheet_stream(spark, sheet_dir).writeStream.option("checkpointLocation", checkpoint)
    w = w.foreachBatch(lambda df, bid: add_batch(spark, df, gvcf_records, cohort_path, bid))
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="1 minute")
    return w.start()
