"""Whole jobs that chain the operators, each runnable from a data folder."""
