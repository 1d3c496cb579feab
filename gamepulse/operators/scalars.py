"""Global values (a latest month, a total count) used on every row.

A global value is a scalar subquery (``DataFrame.scalar()``): Spark computes it once, before the
main query, and uses the value like a literal, so no join is needed to attach it. An empty input
gives null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def scalar(frame: DataFrame, column: str | Column | None = None) -> Column:
    """The single value of ``column`` in ``frame`` (at most one row), as a column expression."""
    if column is not None:
        frame = frame.select(F.col(column) if isinstance(column, str) else column)
    return frame.scalar()


def single_row(spark: SparkSession, **values: Column) -> DataFrame:
    """Exactly one row whose columns are the given (scalar) values."""
    return spark.range(1).select(*[v.alias(name) for name, v in values.items()])
