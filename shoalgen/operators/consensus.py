"""Consensus sequences from per-sample gVCF records.

A result row is a sample's whole contig, so records are gathered per sample
and contig, at most a few for each base, and applied in order in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoalgen.operators.combine import restrict_to_intervals
from shoalgen.sources.gvcf import NON_REF

SCHEMA = "sample string, contig string, length long, n_missing long, seq string"


def consensus(genome: str, blocks: list, variants: list) -> str:
    """``genome`` with the variants ``(start, n, allele)`` put in, in their order,
    and N where neither they nor a block ``(start, end)`` reach.

    A variant that overlaps an earlier one, or leaves the contig, is skipped.
    """
    bases = ["N"] * len(genome)
    for start, end in blocks:
        low, high = max(start, 1) - 1, min(end, len(genome))
        bases[low:high] = genome[low:high]
    reached = 0
    for start, n, allele in variants:
        if start > reached and start + n - 1 <= len(genome):
            bases[start - 1:start - 1 + n] = [allele] + [""] * (n - 1)
            reached = start + n - 1
    return "".join(bases)


def _rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        seqs = [consensus(genome, [(b["start"], b["end"]) for b in blocks], [(v["start"], v["n"], v["allele"]) for v in variants])
                for genome, blocks, variants in zip(frame["genome"], frame["blocks"], frame["variants"])]
        yield pd.DataFrame({"sample": frame["sample"], "contig": frame["contig"], "length": [len(s) for s in seqs],
                            "n_missing": [s.count("N") for s in seqs], "seq": seqs})


def consensus_sequences(records: DataFrame, samples: DataFrame, contigs: DataFrame, tiles: DataFrame) -> DataFrame:
    """``sample, contig, length, n_missing, seq`` for each of ``samples`` and ``contigs``.

    A variant record with reads puts in its deepest allele (the first on ties);
    positions outside such records and outside blocks with reads become N.
    """
    contigs = contigs.select("contig", "start", "end").distinct()
    genome = tiles.join(contigs.select("contig"), "contig", "left_semi").groupBy("contig").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("start", "seq"))), lambda t: t["seq"]), "").alias("genome"))
    # the deepest allele that is bases: a copy lost to a deletion and 'any other' are not
    depth = F.transform("alleles", lambda a, i: F.struct(
        F.coalesce(F.try_element_at("ad", i + 1), F.lit(0)).alias("depth"), (-i).alias("order"), F.upper(a).alias("allele")))
    deepest = F.array_max(F.filter(depth, lambda a: ~a["allele"].isin(NON_REF, "*")))["allele"]
    block = F.col("is_block") & (F.col("min_dp") > 0)
    variant = ~F.col("is_block") & (F.col("dp") > 0)
    near = restrict_to_intervals(records.where(block | variant), contigs)
    near = near.groupBy("sample", "contig").agg(
        F.collect_list(F.when(block, F.struct("start", "end"))).alias("blocks"),
        F.array_sort(F.collect_list(F.when(variant, F.struct(
            "start", "alleles", F.length(F.col("alleles")[0]).alias("n"), deepest.alias("allele"))))).alias("variants"))
    # every sample has a row on every contig: the interval list's contigs ride along as one array
    grid = samples.select("sample").distinct().withColumn(
        "contig", F.explode(contigs.select(F.collect_set("contig")).scalar()))
    rows = grid.join(near, ["sample", "contig"], "left").join(genome, "contig").select(
        "sample", "contig", "genome", F.coalesce("blocks", F.array()).alias("blocks"),
        F.coalesce("variants", F.array()).alias("variants"))
    return rows.mapInPandas(_rows, SCHEMA)


def fasta_records(sequences: DataFrame, width: int = 60) -> DataFrame:
    """One ``value`` per sequence: a header line, then its bases in lines of ``width``."""
    lines = F.regexp_replace("seq", f"(.{{{width}}})(?=.)", "$1\n")
    return sequences.select(F.concat(F.lit(">"), "sample", F.lit(" "), "contig", F.lit("\n"), lines).alias("value"))
