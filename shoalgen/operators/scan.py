"""Ordered running aggregates without a single-partition window.

A file read line by line (FASTA, interval lists) needs running values in
line order: the byte or base offset of each line and the header that
opened its section.  A window ordered over the whole table would pull every
row into one task.  Here rows are cut into fixed blocks of the order key;
block totals are small (rows / block_size) and scanned on their own, then
each block is scanned locally and offset by its block's prefix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_scan(df: DataFrame, order: str, sums: dict[str, str] | None = None,
                 maxes: dict[str, str] | None = None, by: list[str] | None = None,
                 block_size: int = 8192) -> DataFrame:
    """Add running aggregates ordered by ``order`` (within groups ``by``).

    ``sums`` maps an output name to a column whose *exclusive* running sum
    (rows strictly before) is wanted; ``maxes`` maps an output name to a
    column whose *inclusive* running maximum is wanted (nulls ignored).
    """
    sums = sums or {}
    maxes = maxes or {}
    by = by or []
    blk = "_scan_blk"
    d = df.withColumn(blk, F.floor(F.col(order) / F.lit(block_size)))
    totals = d.groupBy(*by, blk).agg(
        *[F.sum(c).alias(f"_bs_{o}") for o, c in sums.items()],
        *[F.max(c).alias(f"_bm_{o}") for o, c in maxes.items()])
    bw = Window.partitionBy(*by).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        *by, blk,
        *[F.coalesce(F.sum(f"_bs_{o}").over(bw), F.lit(0)).alias(f"_ps_{o}") for o in sums],
        *[F.max(f"_bm_{o}").over(bw).alias(f"_pm_{o}") for o in maxes])
    w_ex = Window.partitionBy(*by, blk).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    w_in = Window.partitionBy(*by, blk).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.select("*",
                 *[F.coalesce(F.sum(c).over(w_ex), F.lit(0)).alias(f"_ls_{o}") for o, c in sums.items()],
                 *[F.max(c).over(w_in).alias(f"_lm_{o}") for o, c in maxes.items()])
    d = d.join(totals, on=[*by, blk], how="left")
    out = d.select(
        *[c for c in df.columns],
        *[(F.col(f"_ps_{o}") + F.col(f"_ls_{o}")).alias(o) for o in sums],
        *[F.greatest(F.col(f"_pm_{o}"), F.col(f"_lm_{o}")).alias(o) for o in maxes])
    return out


def blocked_lag(df: DataFrame, by: list[str], order: list[str], block: F.Column,
                values: dict[str, str]) -> DataFrame:
    """Add the previous row's values (in ``order`` within groups ``by``)
    without a window over a whole group.

    ``block`` is a coarse, order-preserving function of the order key (for
    example ``floor(pos / 65536)``).  Rows are lagged inside their block;
    the first row of a block takes the last row of the nearest earlier
    block from a table with one row per block.  ``values`` maps output names
    to the columns whose previous value is wanted.
    """
    d = df.withColumn("_lag_blk", block)
    w = Window.partitionBy(*by, "_lag_blk").orderBy(*order)
    d = d.withColumn("_lag_first", F.row_number().over(w) == 1)
    for out, col in values.items():
        d = d.withColumn(out, F.lag(col).over(w))
    last = d.groupBy(*by, "_lag_blk").agg(
        F.max_by(F.struct(*[F.col(c).alias(o) for o, c in values.items()]),
                 F.struct(*order)).alias("_lag_last"))
    bw = Window.partitionBy(*by).orderBy("_lag_blk")
    last = last.select(*by, "_lag_blk", F.lag("_lag_last").over(bw).alias("_lag_prev"))
    d = d.join(last, [*by, "_lag_blk"], "left")
    for out in values:
        d = d.withColumn(out, F.when(F.col("_lag_first"), F.col(f"_lag_prev.{out}")).otherwise(F.col(out)))
    return d.drop("_lag_blk", "_lag_first", "_lag_prev")
