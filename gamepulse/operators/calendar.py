"""Calendar operators: per-key day spines and interval explosion.

Dates are generated per row with ``sequence``; there is never a cross join with a calendar table,
so the work is proportional to the days actually covered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def day_sequence(start: Column, end: Column) -> Column:
    """All days from ``start`` to ``end`` inclusive; empty when start is after end or either is null."""
    return F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))
