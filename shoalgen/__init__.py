"""shoalgen: cohort variant analytics on Spark.

Turns sequencing reads and alignments of a cohort into pileups, genotype
likelihoods, per-sample gVCF-style records, a Parquet cohort store and
joint-called variants, with the quality-control statistics that go with
them.  Every operator takes and returns Spark DataFrames, so the work is
partitioned, shuffled and optimised by Spark itself.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
