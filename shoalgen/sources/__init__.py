"""Readers and writers: genome, reads, alignments, sample maps, interval
lists, gVCF and VCF records, and the Parquet cohort store."""
