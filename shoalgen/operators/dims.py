"""Small dimension lists attached to fact rows.

Some results are dense by definition: one row per genome position and
sample, per site and sample, or per sample and contig.  The sample list is
a dimension whose size is checked first; it is then attached as a scalar
subquery (computed once, shipped to every task like a broadcast) and
exploded, so no nested-loop join is planned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LIST = 1_000_000


class DimensionTooLarge(ValueError):
    """Raised when a list meant to be attached to every row is not small."""


def value_list(df: DataFrame, col: str, max_items: int = MAX_LIST) -> Column:
    """Sorted distinct values of ``col`` as one array column (a scalar
    subquery), after checking there are at most ``max_items`` of them."""
    n = df.select(col).distinct().count()
    if n > max_items:
        raise DimensionTooLarge(f"{n} distinct {col} values; at most {max_items} can be attached")
    return df.select(F.array_sort(F.collect_set(col))).scalar()
