"""Coordinate order and global ranks without a single-partition sort.

``global_rank`` range-partitions by the sort key (equal keys always land
in one partition), ranks inside each partition, and adds the row counts of
the partitions before it; the count table has one row per partition (and
group), so it is the only thing combined across partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoalgen.session import materialize


def contig_order_key(contig: str = "contig", lengths: DataFrame | None = None):
    """Return a function adding ``_known, _cidx`` sort columns (genome order,
    unknown contigs after known ones, unmapped last)."""
    def add(df: DataFrame) -> DataFrame:
        c = lengths.select(F.col("contig").alias("_lc"), F.col("contig_idx").alias("_cidx"))
        d = df.join(c, df[contig] == c["_lc"], "left").drop("_lc")
        return d.withColumn("_known", F.when(F.col(contig).isNull(), 2)
                            .when(F.col("_cidx").isNotNull(), 0).otherwise(1))
    return add


def global_rank(df: DataFrame, order: list[Column | str], out: str = "rank",
                group: list[str] | None = None, partitions: int | None = None,
                dense_ties: bool = True) -> DataFrame:
    """Add a 1-based rank in ``order`` (within ``group``); rows equal on every
    order column share a rank and the next rank skips, as in SQL ``RANK``."""
    group = group or []
    keys = [F.col(c) if isinstance(c, str) else c for c in [*group, *order]]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    d = df.repartitionByRange(n, *keys).withColumn("_pid", F.spark_partition_id())
    # The window is keyed by the partition id, so it keeps the range layout.
    w = Window.partitionBy("_pid", *group).orderBy(*order)
    d = d.withColumn("_local", F.rank().over(w) if dense_ties else F.row_number().over(w))
    # Range bounds come from sampling, so a second execution could place
    # rows differently: store the partition ids and local ranks once and
    # take the partition counts from the stored rows.
    d = materialize(d, "ranked")
    counts = d.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_n"))
    cw = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_off", F.coalesce(F.sum("_n").over(cw), F.lit(0))).drop("_n")
    d = d.join(F.broadcast(counts), ["_pid", *group])
    return d.withColumn(out, (F.col("_off") + F.col("_local")).cast("long")).drop("_pid", "_local", "_off")
