"""Balanced shards by sampled splitters.

Records are ordered by a key. A sample of keys, drawn in proportion to the
records' sizes, gives quantile boundaries that cut the order into ranges of
about equal size; ranges that come out overfull (one key can hold a third of
all records) are divided again. Running totals over the ranges then place
every record on the scale from 0 to the total size, which is cut into equal
shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoalgen.llm.textscan import extend
from shoalgen.session import materialize

RANGES_PER_SHARD = 16
RANGE_ROWS = 1_000_000
SAMPLES_PER_RANGE = 50
# Records of one key stay in one shard if together they are at most this share of it.
KEPT_TOGETHER = 0.05


def _splitters(records: DataFrame, total: int, ranges: int) -> np.ndarray:
    """Quantile boundaries of a sample that holds each record once for every
    ``total / samples`` units of its size, on average. The sample's size depends
    on ``ranges`` alone."""
    step = max(total / (ranges * SAMPLES_PER_RANGE), 1e-9)
    chance = F.pmod(F.xxhash64("_order", "_key"), F.lit(1 << 30)) / float(1 << 30)
    drawn = (records.select("_key", F.floor(F.col("_size") / step + chance).alias("times"))
             .where("times > 0").groupBy("_key").agg(F.sum("times").alias("times")).orderBy("_key").collect())
    if not drawn:
        return np.zeros(0, np.int64)
    keys = np.array([r["_key"] for r in drawn], np.int64)
    mass = np.cumsum([r["times"] for r in drawn])
    return np.unique(keys[np.searchsorted(mass, np.arange(1, ranges) * mass[-1] / ranges, side="right").clip(max=len(keys) - 1)])


def assign_shards(records: DataFrame, shards: int, size: Column, key: Column, order: Column) -> DataFrame:
    """``records`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, their place in it.

    Shards are near equal in the sum of ``size`` (a non-negative number). Records
    of equal ``key`` (a long) lie together, and in one shard unless they are more
    than ``KEPT_TOGETHER`` of one; ``order`` (a long, ideally unique) orders them.
    Slots run from 0 without gaps. Null sizes count as 0, null keys and orders as
    one value each. Repeated records are placed one by one. No records give no
    rows, and columns named ``shard`` or ``slot`` give way.

    Every column of ``records`` is written to the shared folder once; pass only
    those that the shards need.
    """
    columns = [c for c in records.columns if c.lower() not in ("shard", "slot")]
    placed = records.select(*[F.col(f"`{c}`") for c in columns], F.coalesce(size, F.lit(0)).cast("long").alias("_size"),
                            F.coalesce(key, F.lit(0)).cast("long").alias("_key"),
                            F.coalesce(order, F.lit(0)).cast("long").alias("_order"))
    placed = materialize(placed, "shard-records")
    rows, total = placed.select(F.count("*"), F.coalesce(F.sum("_size"), F.lit(0))).first()
    ranges = max(RANGES_PER_SHARD * shards, -(-rows // RANGE_ROWS))
    splitters = _splitters(placed, total, ranges)

    def range_of(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(np.searchsorted(splitters, batch.column("_key").to_numpy(), side="right"), pa.int32())]

    placed = extend(placed, [T.StructField("_range", T.IntegerType())], range_of, ["_key"])
    # An overfull range is divided into parts of the usual size: by key, but a key too large to stay together by its records' order.
    full = placed.groupBy("_range").agg(F.greatest(
        F.sum("_size") * ranges / max(total, 1), F.count("*") * ranges / max(rows, 1)).alias("_fill"))
    parts = full.select("_range", F.when(F.col("_fill") > 2, F.ceil("_fill")).otherwise(1).alias("_parts"))
    placed = placed.join(F.broadcast(parts), "_range")
    large = placed.where("_parts > 1").groupBy("_key").agg(F.sum("_size").alias("_all"), F.count("*").alias("_n")).where(
        (F.col("_all") > KEPT_TOGETHER * total / shards) | (F.col("_n") > RANGE_ROWS)).select("_key", F.lit(True).alias("_large"))
    placed = placed.join(F.broadcast(large), "_key", "left").withColumn(
        "_part", F.pmod(F.xxhash64(F.when(F.col("_large"), F.col("_order")).otherwise(F.col("_key"))), F.col("_parts")))
    place = ["_range", "_part"]
    before = Window.orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(*place).agg(F.sum("_size").alias("_sum"), F.count("*").alias("_count")).select(
        *place, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_at"),
        F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_rows"))
    own = Window.partitionBy(*place).orderBy("_key", "_order")
    same = Window.partitionBy(*place, "_key")
    placed = (placed.join(F.broadcast(starts), place)
              .withColumn("_row", F.row_number().over(own) + F.col("_rows"))
              .withColumn("_to", F.sum("_size").over(own.rowsBetween(Window.unboundedPreceding, 0)) + F.col("_at"))
              .withColumn("_from", F.min(F.col("_to") - F.col("_size")).over(same))
              .withColumn("_both", F.sum("_size").over(same)))
    middle = F.when(F.col("_both") <= KEPT_TOGETHER * total / shards, F.col("_from") + F.col("_both") / 2).otherwise(
        F.col("_to") - F.col("_size") / 2)
    placed = materialize(placed.select(*[F.col(f"`{c}`") for c in columns], "_row", F.least(
        F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int").alias("shard")), "shard-places")
    first = placed.groupBy("shard").agg(F.min("_row").alias("_first"))
    return placed.join(F.broadcast(first), "shard").select(
        *[F.col(f"`{c}`") for c in columns], "shard", (F.col("_row") - F.col("_first")).cast("long").alias("slot"))


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """``docs`` (doc_id, text) in shards of near equal size, 16 bytes for each
    document and its text in UTF-8. Equal texts lie together."""
    return assign_shards(docs, shards, size=F.coalesce(F.octet_length("text"), F.lit(0)) + 16,
                         key=F.xxhash64("text"), order=F.col("doc_id"))
