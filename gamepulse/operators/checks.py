"""Data checks. Each returns the violating rows, so a suite can count them and keep them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, column: str, where: Column | None = None) -> DataFrame:
    rows = df if where is None else df.where(where)
    return rows.where(F.col(column).isNull())


def check_unique(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Key values occurring more than once; a single-column key ignores nulls."""
    rows = df.where(F.col(columns[0]).isNotNull()) if len(columns) == 1 else df
    return rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct non-null values outside the accepted set."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values))).select(column).distinct()


def check_range(df: DataFrame, column: str, low=None, high=None) -> DataFrame:
    """Rows outside inclusive bounds (either optional); nulls pass."""
    bad = F.lit(False)
    if low is not None:
        bad = bad | (F.col(column) < low)
    if high is not None:
        bad = bad | (F.col(column) > high)
    return df.where(F.coalesce(bad, F.lit(False)))


def check_relationship(child: DataFrame, parent: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Child rows whose non-null key has no parent row."""
    filled = F.lit(True)
    for k in keys:
        filled = filled & F.col(k).isNotNull()
    return child.where(filled).join(parent.select(*keys).distinct(), list(keys), "left_anti")


def check_predicate(df: DataFrame, condition: Column) -> DataFrame:
    """Rows violating ``condition`` (a null result counts as a violation)."""
    return df.where(~F.coalesce(condition, F.lit(False)))
