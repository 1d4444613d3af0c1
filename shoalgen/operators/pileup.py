"""Pileups and genotype likelihoods from aligned bases.

Per-base rows are reduced as early as possible: reads meet by the tile of the
genome that they cover, and there their bases collapse to ``(site, sample,
allele, quality)`` counts. Every likelihood is computed from those counts, so
shuffles carry reads and counts, not bases.  Costs are integers
(``floor(-10000 * log10 P + 0.5)``), so sums do not depend on the order in
which partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoalgen.functions.columns import genotype_pairs
from shoalgen.operators.dims import value_list
from shoalgen.operators.bases import NEEDED, aligned_bases, by_tile, within_tile
from shoalgen.operators.filters import min_base_quality, min_mapping_quality, usable_reads
from shoalgen.sources.alignments import FLAG_REVERSE, has_flag
from shoalgen.sources.genome import attach_reference_base

SITE = ["contig", "pos"]
CELL = ["contig", "pos", "sample"]

# Error probability of a base, from the smaller of base and mapping quality.
ERR = "least(0.75D, power(10D, -{q} / 10D))"


def base_cost(p: str) -> str:
    """SQL for the integer cost of one base with probability ``p``."""
    return f"cast(floor(-10000D * log10({p}) + 0.5D) as bigint)"


def fit_costs() -> dict[str, F.Column]:
    """The costs of a base of error rate ``q`` under a genotype that has it twice, once or not at all."""
    e = ERR.format(q="q")
    chances = {"match": f"1D - {e}", "half": f"(1D - {e} + {e} / 3D) / 2D", "miss": f"{e} / 3D"}
    return {name: F.expr(base_cost(chance)) for name, chance in chances.items()}


def calling_bases(aln: DataFrame, min_mapq: int = 20, min_bq: int = 20,
                  keep: list[str] | None = None) -> DataFrame:
    """Bases used for calling: usable reads with mapq >= ``min_mapq`` and
    bases with quality >= ``min_bq``; ``allele`` is the upper-case base. Bases
    of one ``tile`` of the genome lie together."""
    reads = by_tile(min_mapping_quality(usable_reads(aln), min_mapq).select(*dict.fromkeys([*NEEDED, *(keep or [])])))
    bases = within_tile(aligned_bases(reads, keep=["tile", *(keep or [])]))
    return min_base_quality(bases, min_bq).withColumn("allele", F.upper("base"))


def allele_pileup(bases: DataFrame) -> DataFrame:
    """Allele counts per site, sample and strand with quality sums."""
    rev = has_flag(FLAG_REVERSE)
    return bases.groupBy("tile", *CELL, "allele").agg(
        F.sum(F.when(~rev, 1).otherwise(0)).cast("long").alias("n_fwd"),
        F.sum(F.when(rev, 1).otherwise(0)).cast("long").alias("n_rev"),
        F.sum("bq").cast("long").alias("sum_bq"),
        F.sum(F.col("mapq") * F.col("mapq")).cast("long").alias("sum_mq2")).drop("tile")


def quality_counts(bases: DataFrame, keep_tile: bool = False) -> DataFrame:
    """Bases collapsed to ``(contig, pos, sample, allele, q, cnt)`` with
    ``q = min(bq, mapq)``, the only inputs the likelihoods need.

    With ``keep_tile`` they keep their ``tile``, so that what groups them by it
    needs no other shuffle."""
    counts = bases.groupBy("tile", *CELL, "allele", F.least("bq", "mapq").alias("q")).agg(F.count(F.lit(1)).alias("cnt"))
    return counts if keep_tile else counts.drop("tile")


def snp_sites(qcounts: DataFrame, tiles: DataFrame) -> DataFrame:
    """Positions with a non-N reference base where some sample shows another
    base; ``alleles`` is the reference then observed alternates, sorted."""
    obs = qcounts.groupBy(*SITE).agg(F.collect_set("allele").alias("_seen"))
    obs = attach_reference_base(obs, tiles, out="ref")
    obs = obs.where(F.col("ref").isNotNull() & (F.col("ref") != "N")
                    & F.exists("_seen", lambda a: a != F.col("ref")))
    return obs.select(*SITE, "ref", F.concat(
        F.array("ref"), F.array_sort(F.filter("_seen", lambda a: a != F.col("ref")))
    ).alias("alleles"))


def genotype_likelihoods(qcounts: DataFrame, sites: DataFrame, ploidy: int = 2,
                         key: list[str] | None = None) -> DataFrame:
    """PL, AD, DP and GQ per site and sample.

    ``P(b | a)`` is ``1 - e`` on a match, else ``e / 3``; a genotype's
    probability is the mean over its alleles.  PL is
    ``(cost - min cost + 500) div 1000``; GQ is the second-smallest PL,
    capped at 99.  Genotypes ``j <= k`` are ordered by ``k(k+1)/2 + j``
    (diploid) or by allele (haploid).  ``sites`` is keyed by ``key``
    (default ``contig, pos``; add ``sample`` for per-sample allele lists).
    """
    key = key or SITE
    # Stored counts are packed well, and Spark may take them for small enough to broadcast: the hint keeps them out of the driver.
    d = qcounts.join(sites.select(*key, "alleles").hint("merge"), key)
    n = F.size("alleles")
    genos = genotype_pairs(n) if ploidy == 2 else F.transform(
        F.sequence(F.lit(0), n - 1), lambda k: F.struct(k.alias("j"), k.alias("k")))
    # One group per (site, sample) holds one entry per distinct (allele, q):
    # at most a few hundred, whatever the depth. An entry fits a genotype in one of three ways.
    d = d.select(*CELL, "alleles", F.struct("allele", "cnt", *[(F.col("cnt") * c).alias(name) for name, c in fit_costs().items()]).alias("_o"))
    g = d.groupBy(*CELL).agg(F.first("alleles").alias("alleles"), F.collect_list("_o").alias("_o")).withColumn("_g", genos)
    g = g.select(*CELL, "alleles", F.expr("""transform(_g, g -> aggregate(_o, 0L, (c, o) -> c +
            if(o.allele = alleles[g.j], if(o.allele = alleles[g.k], o.match, o.half), if(o.allele = alleles[g.k], o.half, o.miss))))""").alias("_cost"),
        F.expr("transform(alleles, a -> aggregate(_o, 0L, (n, o) -> n + if(o.allele = a, o.cnt, 0L)))").alias("_ad"))
    pl = F.expr("transform(_cost, c -> cast((c - array_min(_cost) + 500) div 1000 as int))")
    g = g.select(*CELL, "alleles", pl.alias("pl"),
                 F.transform("_ad", lambda x: x.cast("int")).alias("ad"))
    return g.select(
        *CELL, "alleles", "pl", "ad",
        F.aggregate("ad", F.lit(0), lambda acc, x: acc + x).alias("dp"),
        F.least(F.lit(99), F.try_element_at(F.array_sort("pl"), F.lit(2))).alias("gq"))


def _allele_costs(qcounts: DataFrame) -> DataFrame:
    """What :func:`_confidence` needs of each covered cell, but for the genome's base."""
    fit = fit_costs()
    # Per allele, the cost of its bases as a match, as a mismatch and under
    # the het genotype (the same whichever allele is the reference), so the
    # reference base is needed only once per cell, from the position grid.
    cell = [*CELL, "tile"] if "tile" in qcounts.columns else CELL
    per = qcounts.groupBy(*cell, "allele").agg(
        F.sum(F.col("cnt") * fit["match"]).alias("m"), F.sum(F.col("cnt") * fit["miss"]).alias("x"),
        F.sum(F.col("cnt") * fit["half"]).alias("h"),
        F.sum("cnt").alias("n"))
    # At most one entry per observed allele (A, C, G, T) per cell.
    return per.groupBy(*cell).agg(F.collect_list(F.struct("allele", "m", "x")).alias("_a"),
                                  F.sum("h").alias("c1"), F.sum("n").alias("dp")).drop("tile")


def covered_confidence(qcounts: DataFrame, tiles: DataFrame) -> DataFrame:
    """The rows of :func:`reference_confidence` that have bases."""
    d = attach_reference_base(_allele_costs(qcounts), tiles, out="b")
    return _confidence(d.where(F.col("b") != "N"))


def reference_confidence(qcounts: DataFrame, tiles: DataFrame, samples: DataFrame) -> DataFrame:
    """Hom-ref confidence per genome position and sample, zero depth included.

    Two alleles: the reference R and any non-reference X.  Genotypes RR,
    RX, XX get PLs as in :func:`genotype_likelihoods`; GQ is ``pl[1]``
    capped at 99 when RR is the unique best, else 0.  Positions without
    bases get ``dp 0, pl [0, 0, 0], gq 0``.

    The result has one row per position and sample by definition; the
    sample list is a small, size-checked dimension attached to every
    position and exploded (see :mod:`shoalgen.operators.dims`).
    """
    positions = tiles.select("contig", "start", F.posexplode(F.split("seq", "")).alias("i", "b"))
    positions = positions.where(F.col("b") != "N").select(
        "contig", (F.col("start") + F.col("i")).alias("pos"), "b")
    grid = positions.withColumn("sample", F.explode(value_list(samples, "sample")))
    return _confidence(grid.join(_allele_costs(qcounts), CELL, "left"))


def _confidence(d: DataFrame) -> DataFrame:
    d = d.withColumn("c0", F.expr("aggregate(_a, 0L, (s, a) -> s + if(a.allele = b, a.m, a.x))")).withColumn(
        "c2", F.expr("aggregate(_a, 0L, (s, a) -> s + if(a.allele = b, a.x, a.m))"))
    d = d.select(*CELL, F.coalesce("dp", F.lit(0)).cast("int").alias("dp"),
                 F.when(F.col("_a").isNull(), F.array(F.lit(0), F.lit(0), F.lit(0)))
                  .otherwise(F.expr("transform(array(c0, c1, c2), x -> cast((x - least(c0, c1, c2) + 500) div 1000 as int))"))
                  .alias("pl"))
    gq = F.when((F.col("pl")[0] == 0) & (F.least(F.col("pl")[1], F.col("pl")[2]) > 0),
                F.least(F.col("pl")[1], F.lit(99))).otherwise(F.lit(0))
    return d.select(*CELL, "dp", gq.cast("int").alias("gq"), "pl")
