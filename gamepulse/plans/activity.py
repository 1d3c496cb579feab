"""Player activity: daily statistics from readings, and one monthly row per game from two sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions import day_text, md5_key
from gamepulse.operators.dedup import best_per_key
from gamepulse.plans.staging import FIVE_MIN, HOURLY, MONTHLY

# Readings a full day holds at each resolution.
EXPECTED_READINGS = {FIVE_MIN: 288, HOURLY: 24}
COMPLETE_SHARE = (8, 10)  # a day is complete at 80% of its expected readings


def daily_activity(readings: DataFrame, dim: DataFrame) -> DataFrame:
    """Mean, max, min and count of readings per (game, UTC day, resolution), with completeness.

    Readings are aggregated before the scope join (288 readings become one row), and Spark combines
    partial aggregates map-side, so even the busiest game's readings never meet in one task.
    """
    daily = readings.groupBy(
        "steam_app_id", F.to_date("recorded_at").alias("activity_date"), "data_resolution",
    ).agg(
        F.avg("player_count").alias("avg_players"),
        F.max("player_count").alias("max_players"),
        F.min("player_count").alias("min_players"),
        F.count(F.lit(1)).alias("reading_count"),
    )
    expected = F.lit(None).cast("int")
    for resolution, n in EXPECTED_READINGS.items():
        expected = F.when(F.col("data_resolution") == resolution, F.lit(n)).otherwise(expected)
    daily = daily.withColumn("expected_readings", expected)
    ratio = F.col("reading_count").cast("decimal(20,0)") / F.col("expected_readings").cast("decimal(20,0)")
    num, den = COMPLETE_SHARE
    return daily.join(dim.select("steam_app_id", "game_key"), "steam_app_id").select(
        md5_key("steam_app_id", day_text("activity_date")).alias("daily_key"),
        "game_key", "steam_app_id", "activity_date", "data_resolution", "avg_players", "max_players",
        "min_players", "reading_count", "expected_readings",
        F.round(ratio, 4).cast("double").alias("completeness_ratio"),
        (F.col("reading_count") * den >= F.col("expected_readings") * num).alias("is_complete"),
    )


def complete_fine_days(daily: DataFrame) -> DataFrame:
    """Complete 5-minute days: the activity series that the discount and anomaly reports use."""
    return daily.where((F.col("data_resolution") == FIVE_MIN) & F.col("is_complete")).select(
        "steam_app_id", "activity_date", "avg_players")


def monthly_activity(scrape: DataFrame, archive: DataFrame, dim: DataFrame) -> DataFrame:
    """One row per (game, month), taken whole from the best source: the scrape beats the archive.

    The winner's row is kept even when its values are null; among archive rows the smallest
    average wins, nulls last.
    """
    cols = ["steam_app_id", "activity_month", "avg_players", "peak_players", "gain", "gain_percent"]
    candidates = scrape.where(F.col("activity_month").isNotNull()).select(
        *cols, F.lit("scrape").alias("source"), F.lit(1).alias("_priority"),
    ).unionByName(archive.select(*cols, F.lit("archive").alias("source"), F.lit(0).alias("_priority")))
    in_scope = candidates.join(dim.select("steam_app_id"), "steam_app_id", "left_semi")
    best = best_per_key(
        in_scope, ["steam_app_id", "activity_month"],
        rank=[F.col("_priority"), -F.col("avg_players")],
        keep=["avg_players", "peak_players", "gain", "gain_percent", "source"],
    )
    return best.join(dim.select("steam_app_id", "game_key"), "steam_app_id").select(
        md5_key("steam_app_id", day_text("activity_month")).alias("monthly_key"),
        "game_key", "steam_app_id", "activity_month", "avg_players", "peak_players", "gain",
        "gain_percent", "source", F.lit(MONTHLY).alias("data_resolution"),
    )


def monthly_source_agreement(daily: DataFrame, scrape: DataFrame, archive: DataFrame, dim: DataFrame) -> DataFrame:
    """Monthly averages of one game as its own readings, the scraped table and the archive give them.

    Only months with at least two averages are compared. ``spread`` is the largest over the smallest;
    sources that measure the same thing stay close to 1. Of repeated months the smallest average counts.
    """
    keys = ["steam_app_id", "activity_month"]
    complete = daily.where("is_complete").withColumn("activity_month", F.trunc("activity_date", "month").cast("date"))
    own = complete.groupBy(*keys).agg(*[
        column for label, resolution in (("five_minute", FIVE_MIN), ("hourly", HOURLY)) for column in (
            F.avg(F.when(F.col("data_resolution") == resolution, F.col("avg_players"))).alias(f"{label}_avg"),
            F.count_if(F.col("data_resolution") == resolution).alias(f"{label}_days"))])
    published = (scrape.select(*keys, F.col("avg_players").alias("scrape_avg"))
                 .unionByName(archive.select(*keys, F.col("avg_players").alias("archive_avg")), allowMissingColumns=True)
                 .where(F.col("activity_month").isNotNull())
                 .groupBy(*keys).agg(F.min("scrape_avg").alias("scrape_avg"), F.min("archive_avg").alias("archive_avg")))
    both = own.join(published, keys, "full_outer").join(dim.select("steam_app_id"), "steam_app_id", "left_semi")
    averages = ["five_minute_avg", "hourly_avg", "scrape_avg", "archive_avg"]
    known = F.array_compact(F.array(*averages))
    return both.where(F.size(known) >= 2).select(
        *keys, "five_minute_avg", F.coalesce("five_minute_days", F.lit(0)).alias("five_minute_days"),
        "hourly_avg", F.coalesce("hourly_days", F.lit(0)).alias("hourly_days"), "scrape_avg", "archive_avg",
        F.try_divide(F.greatest(*averages), F.least(*averages)).alias("spread"))
