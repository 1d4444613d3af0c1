"""Per-sample gVCF data lines to typed variant records and reference blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoalgen.functions.columns import format_value, genotype, int_list, key_values

NON_REF = "<NON_REF>"


def parse_gvcf(records: DataFrame, samples: DataFrame) -> DataFrame:
    """Typed gVCF rows named by the sample map.

    ``samples`` holds ``sample, path`` (accepted sample-map lines); records
    of unlisted files are dropped and a file listed under two names yields
    rows for each.  Copies of a line count once.
    """
    recs = records.dropDuplicates(["file_path", "line_no"])
    smp = samples.select("sample", F.col("path").alias("file_path")).distinct()
    d = recs.join(smp, "file_path")
    d = d.withColumn("_k", F.split("format", ":")).withColumn("_v", F.split("sample_values", ":"))
    d = d.withColumn("_info", key_values("info"))
    end = F.coalesce(F.col("_info")["END"].try_cast("long"),
                     F.col("pos") + F.length("ref") - 1)

    def fv(key: str) -> F.Column:
        return format_value("_k", "_v", key)

    return d.select(
        "sample", F.col("chrom").alias("contig"), F.col("pos").alias("start"),
        end.alias("end"),
        F.concat(F.array("ref"), F.split("alt", ",")).alias("alleles"),
        genotype(fv("GT")).alias("gt"),
        int_list(fv("AD")).alias("ad"),
        fv("DP").try_cast("int").alias("dp"),
        fv("GQ").try_cast("int").alias("gq"),
        fv("MIN_DP").try_cast("int").alias("min_dp"),
        int_list(fv("PL")).alias("pl"),
        int_list(fv("SB")).alias("sb"),
        "qual",
        (F.col("alt") == NON_REF).alias("is_block"),
        "_info", "file_path", "line_no")


def gvcf_columns(d: DataFrame) -> DataFrame:
    """The public columns of :func:`parse_gvcf`."""
    return d.select("sample", "contig", "start", "end", "alleles", "gt", "ad", "dp", "gq",
                    "min_dp", "pl", "sb", "qual", "is_block")


# INFO keys of the tests of alternate against reference bases
RANK_SUMS = {"base_q_rank_sum": "BaseQRankSum", "mq_rank_sum": "MQRankSum", "read_pos_rank_sum": "ReadPosRankSum"}


def raw_annotations(d: DataFrame) -> DataFrame:
    """Add ``sum_mq2`` and ``mq_depth`` from INFO ``RAW_MQandDP``, and the RANK_SUMS."""
    d = d.withColumns({name: F.col("_info")[key].try_cast("double") for name, key in RANK_SUMS.items()})
    f = F.split(F.col("_info")["RAW_MQandDP"], ",")
    return d.withColumn("sum_mq2", F.try_element_at(f, F.lit(1)).try_cast("double")).withColumn(
        "mq_depth", F.try_element_at(f, F.lit(2)).try_cast("long"))
