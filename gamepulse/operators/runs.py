"""Islands: maximal runs of consecutive calendar days per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def tag_day_runs(df: DataFrame, keys: Sequence[str], day: str, out: str = "run_id") -> DataFrame:
    """Add a run identifier shared by consecutive days of one key (day minus its row number).

    Input rows must be unique per (keys, day).
    """
    w = Window.partitionBy(*keys).orderBy(day)
    return df.withColumn(out, F.date_sub(F.col(day), F.row_number().over(w).cast("int")))
