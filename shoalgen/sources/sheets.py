"""Small text inputs: sample maps (name, tab, path) and interval lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoalgen.functions.columns import strip_ws


def sample_map_lines(sheet: DataFrame) -> DataFrame:
    """Every non-empty sample-map line, accepted or rejected with a reason.

    A line splits at its first tab into name and path.  Reasons, first that
    applies: ``no_tab``; ``whitespace`` (name starts or ends with white
    space); ``repeated`` (name already accepted earlier in the same sheet).
    """
    d = sheet.where(F.col("line") != "").select(
        "sheet_path", "line_no",
        F.when(F.instr("line", "\t") > 0, F.substring_index("line", "\t", 1)).alias("sample"),
        F.when(F.instr("line", "\t") > 0,
               F.expr("substr(line, instr(line, '\t') + 1)")).alias("path"))
    reason0 = (F.when(F.col("sample").isNull(), F.lit("no_tab"))
               .when(F.col("sample").rlike(r"^\s|\s$"), F.lit("whitespace")))
    d = d.withColumn("_r0", reason0)
    w = Window.partitionBy("sheet_path", "sample", F.col("_r0").isNull()).orderBy("line_no")
    d = d.withColumn("_k", F.row_number().over(w))
    reason = F.coalesce(F.col("_r0"), F.when(F.col("_k") > 1, F.lit("repeated")))
    return d.select("sheet_path", "line_no", "sample", "path",
                    reason.isNull().alias("accepted"), reason.alias("reason"))


def accepted_samples(sheet: DataFrame, sheet_pattern: str | None = None) -> DataFrame:
    """``sheet_path, sample, path`` of accepted lines, optionally only of
    sheets whose path matches the regular expression ``sheet_pattern``."""
    d = sample_map_lines(sheet).where("accepted")
    if sheet_pattern:
        d = d.where(F.col("sheet_path").rlike(sheet_pattern))
    return d.select("sheet_path", "sample", "path")


def interval_lists(specs: DataFrame, lengths: DataFrame) -> DataFrame:
    """Whole-contig intervals per list, checked against the genome.

    Names are trimmed; empty lines are skipped and a name listed twice
    counts once.  Unknown names get null bounds and ``known = false``.
    """
    names = specs.select("spec_path", strip_ws("line").alias("contig")).where(
        F.col("contig") != "").distinct()
    ln = lengths.select("contig", "length")
    d = names.join(ln, "contig", "left")
    return d.select(
        "spec_path", "contig",
        F.when(F.col("length").isNotNull(), F.lit(1).cast("long")).alias("start"),
        F.col("length").cast("long").alias("end"),
        F.col("length").isNotNull().alias("known"))
