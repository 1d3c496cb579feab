"""Star schema: the game dimension and the facts keyed to it.

Every fact keeps only in-scope games (an inner match on the dimension) and carries MD5 surrogate
keys built from the natural key as text. Facts are aggregated or deduplicated before they meet the
dimension, so the dimension join sees as few rows as possible; it is a plain equi-join that adaptive
execution turns into a broadcast when the measured dimension is small, and into a skew-split
sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions import day_text, instant_text, md5_key
from gamepulse.plans.scope import active_games


def dim_game(tracked_games: DataFrame, details: DataFrame, review_summary: DataFrame) -> DataFrame:
    """One row per tracked game (active or not) that has a staged details row."""
    scope = active_games(tracked_games).select(
        "steam_app_id", "is_active", "release_context",
    ).join(tracked_games.select("steam_app_id", F.col("game_name").alias("_tracked_name")), "steam_app_id")
    d = details.alias("d")
    joined = scope.join(d, "steam_app_id", "inner").join(
        review_summary.select("steam_app_id", "total_reviews", "total_positive", "positive_pct"),
        "steam_app_id", "left",
    )
    return joined.select(
        md5_key("steam_app_id").alias("game_key"),
        "steam_app_id",
        F.coalesce(F.col("d.name"), F.col("_tracked_name")).alias("name"),
        "app_type", "is_free",
        F.try_to_date("release_date_raw", "d MMM, yyyy").alias("release_date"),
        "release_date_raw", "coming_soon", "metacritic_score", "genres", "developers", "publishers",
        "total_reviews", "total_positive", "positive_pct", "release_context", "is_active",
    )


def _keys(dim: DataFrame) -> DataFrame:
    return dim.select("steam_app_id", "game_key")


def fact_player_readings(readings: DataFrame, dim: DataFrame) -> DataFrame:
    """Staged readings of in-scope games keyed by (game, instant)."""
    return readings.join(_keys(dim), "steam_app_id").select(
        md5_key("steam_app_id", instant_text("recorded_at")).alias("reading_key"),
        "game_key", "steam_app_id", "recorded_at", "player_count", "data_resolution",
    )


def fact_price_events(events: DataFrame, dim: DataFrame) -> DataFrame:
    """Price changes on every shop for in-scope games, with the sale flag."""
    return events.join(_keys(dim), "steam_app_id").select(
        md5_key("itad_game_id", "shop_id", instant_text("event_at")).alias("price_event_key"),
        "game_key", "steam_app_id", "itad_game_id", "shop_id", "shop_name", "event_at", "price",
        "regular_price", "cut", "currency",
        F.coalesce(F.col("cut") > 0, F.lit(False)).alias("is_on_sale"),
    )


def fact_user_reviews(reviews: DataFrame, dim: DataFrame) -> DataFrame:
    return reviews.join(_keys(dim), "steam_app_id").select(
        md5_key("steam_app_id", "recommendation_id").alias("review_key"),
        "game_key", "steam_app_id", "recommendation_id", "language", "review_created_at",
        "review_updated_at", "voted_up", "votes_up", "weighted_vote_score", "playtime_at_review",
        "playtime_forever",
    )


def fact_critic_reviews(reviews: DataFrame, dim: DataFrame) -> DataFrame:
    return reviews.join(_keys(dim), "steam_app_id").select(
        md5_key("review_id", "steam_app_id").alias("critic_review_key"),
        "game_key", "review_id", "steam_app_id", "published_at", "np_score", "score", "score_base",
        "outlet_name", "platform",
    )
