"""DataFrame operators: filters, CIGAR walks, pileups, likelihoods, calling,
cohort combination, annotations and statistics."""
