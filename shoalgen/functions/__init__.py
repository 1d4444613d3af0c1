"""Column expressions shared by the operators (all JVM-side built-ins)."""

from shoalgen.functions.columns import (
    cigar_ops, file_base_name, genotype_pairs, leading_clip, phred,
    reference_span, reverse_complement, sample_from_file, tag_map,
    trailing_clip, with_offsets,
)

__all__ = [
    "cigar_ops", "file_base_name", "genotype_pairs", "leading_clip", "phred",
    "reference_span", "reverse_complement", "sample_from_file", "tag_map",
    "trailing_clip", "with_offsets",
]
