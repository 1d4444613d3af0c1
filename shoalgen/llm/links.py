"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoalgen.session import materialize


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: (id, component) from
    ``links`` (a, b), both longs.

    Rounds of two steps turn every component into a star around its smallest
    id: first each node hands its larger neighbours to the smallest id near it,
    then its smaller neighbours. Neighbourhoods are only reduced to their
    minimum, by aggregation, so no task holds one; the number of rounds grows
    with the logarithm of a component's size. Links of an id to itself and null
    ids are ignored, no links give no rows.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = materialize(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        near = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.where("b > a").join(near, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = edges.groupBy("a").agg(F.min("b").alias("m"))
        moved = edges.join(low, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = materialize(moved.union(low).distinct(), "links")
