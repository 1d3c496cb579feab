"""Forward fill: carry each column's last non-null value forward, every column on its own."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def forward_fill(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                 cols: Sequence[str]) -> DataFrame:
    """Replace each of ``cols`` by its latest non-null value at or before the row."""
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    for c in cols:
        df = df.withColumn(c, F.last(c, ignorenulls=True).over(w))
    return df
