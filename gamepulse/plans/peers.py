"""Retention after launch compared with games of the same genres.

Many games carry the same set of genres, and few sets exist. So games are never compared in pairs: an
index from genre to sets says which sets have a genre in common, and each set gets the retention of all
games that qualify. One median per set, with and without each of its own games, answers for all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.operators.ranks import exact_median, medians_without


def genre_sets(dim: DataFrame) -> DataFrame:
    """(steam_app_id, genres): each game's distinct genres in order; none is an empty list."""
    trimmed = F.transform(F.split("genres", ","), lambda genre: F.trim(genre))
    known = F.array_sort(F.array_distinct(F.filter(trimmed, lambda genre: genre != "")))
    return dim.select("steam_app_id", F.coalesce(known, F.array().cast("array<string>")).alias("genres"))


def peer_retention(curve: DataFrame, dim: DataFrame) -> DataFrame:
    """Each game's retention per month after launch, against the median of its settled peers in the same month.

    Peers are the other games with at least one genre in common. Games without genres have none.
    """
    games = genre_sets(dim)
    rows = curve.where(F.col("retention").isNotNull()).join(games, "steam_app_id").select(
        "steam_app_id", "month_index", "retention", "is_settled", "genres")
    carried = games.select("genres").distinct().select("genres", F.explode("genres").alias("genre"))
    related = carried.join(carried.withColumnRenamed("genres", "of_set"), "genre").select("of_set", "genres").distinct()
    peers = rows.where("is_settled").join(related, "genres").select("of_set", "month_index", "steam_app_id", "retention")

    groups = ["of_set", "month_index"]
    whole = peers.groupBy(*groups).agg(F.count("*").alias("n")).join(exact_median(peers, groups, "retention", "of_all"), groups)
    others = medians_without(peers, groups, "steam_app_id", "retention").select(
        *groups, "steam_app_id", F.lit(True).alias("among_them"), F.col("value_without").alias("of_others"))
    compared = (rows.withColumnRenamed("genres", "of_set").join(whole, groups, "left")
                .join(others, [*groups, "steam_app_id"], "left"))
    median = F.when(F.col("among_them"), F.col("of_others")).otherwise(F.col("of_all"))
    return compared.withColumn("peer_median", median).select(
        "steam_app_id", "month_index", "retention",
        (F.coalesce("n", F.lit(0)) - F.coalesce(F.col("among_them").cast("int"), F.lit(0))).cast("bigint").alias("peer_count"),
        "peer_median", (F.col("retention") / F.nullif("peer_median", F.lit(0.0))).alias("vs_peers"))
