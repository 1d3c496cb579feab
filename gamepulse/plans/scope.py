"""Scope: which games the warehouse tracks, and which of them are active."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_RELEASE_CONTEXT = "original_launch"
# Flag texts (trimmed, lower-cased) that mean "active"; a null or empty flag also means active.
ACTIVE_FLAGS = ["true", "1", "yes"]


def active_flag(col: str = "is_active"):
    flag = F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))
    return F.coalesce(flag.isin(ACTIVE_FLAGS) | (flag == ""), F.lit(True))


def active_games(tracked_games: DataFrame, requested: Sequence[int] | None = None) -> DataFrame:
    """The curated scope list with a boolean active flag; inactive games stay (history is kept).

    With ``requested`` ids, only those are kept and the job fails when any of them is unknown or
    inactive. The check runs as a Spark aggregate: its result is one row of counts, and the
    offending ids are reported only up to a small sample.
    """
    games = tracked_games.select(
        "steam_app_id",
        F.trim("game_name").alias("game_name"),
        active_flag().alias("is_active"),
        F.coalesce(F.col("release_context"), F.lit(DEFAULT_RELEASE_CONTEXT)).alias("release_context"),
    )
    if requested is None:
        return games
    spark = tracked_games.sparkSession
    wanted = spark.createDataFrame([(int(i),) for i in requested], "steam_app_id bigint").distinct()
    checked = wanted.join(games, "steam_app_id", "left")
    bad = checked.where(F.col("is_active").isNull() | ~F.col("is_active"))
    sample = [r.steam_app_id for r in bad.select("steam_app_id").limit(20).collect()]
    if sample:
        raise ValueError(f"requested games are unknown or inactive: {sorted(sample)}")
    return games.join(wanted, "steam_app_id", "left_semi")
