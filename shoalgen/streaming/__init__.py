"""Incremental jobs: a cohort grows as sample maps arrive."""
