"""One row per natural key under an explicit order: the basis of idempotent reruns.

Two forms are offered. :func:`best_per_key` is an aggregate (``max`` of a struct), so Spark combines
duplicates map-side before the shuffle; it needs every ranking column to be "larger wins, null
loses", which covers descending orders and ascending numeric orders (negate them). Re-landed files
make duplicates common, so the big staging tables use this form. :func:`latest_per_key` is the
general window form (``row_number() == 1``) for orders that mix directions on text.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Rows of one reading-sized table that a task sorts at a time.
ROWS_PER_TASK = 500_000


def spread(df: DataFrame, keys: Sequence[str], rows: int, in_order: bool = False) -> DataFrame:
    """Deal about ``rows`` rows over tasks by their keys, so that no task's memory grows with the table.

    Adaptive execution sizes tasks by compressed bytes, and readings compress to a few bytes each. With
    ``in_order`` each task gets a range of the keys instead of keys from everywhere.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))
    return df.repartitionByRange(tasks, *keys) if in_order else df.repartition(tasks, *keys)


def best_per_key(df: DataFrame, keys: Sequence[str], rank: Sequence[Column | str],
                 keep: Sequence[str]) -> DataFrame:
    """Keep, per ``keys``, the row whose ``rank`` tuple is greatest (a null ranks lowest).

    Rows still tied are decided by the kept columns themselves, so the result is deterministic.
    A kept column that ranks as it is can be given by name, and is then carried only once.
    """
    ranked = F.struct(*[(F.col(r) if isinstance(r, str) else r).alias(f"r{i}") for i, r in enumerate(rank)])
    carried = {r: f"winner.rank.r{i}" for i, r in enumerate(rank) if isinstance(r, str)}
    payload = F.struct(*[F.col(c) for c in keep if c not in carried])
    winner = F.max(F.struct(ranked.alias("rank"), payload.alias("row"))).alias("winner")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(carried.get(c, f"winner.row.{c}")).alias(c) for c in keep])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per ``keys`` under ``order`` (sort expressions with explicit null order)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def upsert(current: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The next version of a keyed table: rows of ``updates`` replace rows of ``current`` with the same
    key (last write wins) and add new keys. Replaying the same updates adds no rows.

    ``updates`` must hold one row per key. The result is a new DataFrame to be written as a new
    version; the table being read is never overwritten in place.
    """
    kept = current.join(updates.select(*keys).distinct(), list(keys), "left_anti")
    return kept.unionByName(updates.select(*current.columns))
