"""Unusual days: a trailing 28-day log z-score per game, market-wide co-movement and context.

The trailing baseline is a range-frame window over each game's daily series (28 calendar days,
today excluded). A game's daily series is bounded by the calendar, not by its reading volume, so
a window partitioned by game stays small even for the busiest game.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.operators.calendar import day_sequence

BASELINE_DAYS, MIN_BASELINE_DAYS, Z_LIMIT = 28, 21, 3.0
MARKET_WIDE_AT = 3
NEAR_RELEASE_DAYS = 7


def scorable_days(fine_days: DataFrame) -> DataFrame:
    """Complete 5-minute days with a positive level, with the natural log of the level."""
    return fine_days.where(F.col("avg_players") > 0).withColumn("ln_level", F.log("avg_players"))


def _classify(df: DataFrame) -> DataFrame:
    scored = F.col("baseline_days") >= MIN_BASELINE_DAYS
    m, s = F.col("_m"), F.col("_s")
    z = F.when(scored & (s > 0), (F.col("ln_level") - m) / s)
    return df.withColumn("z_score", z).select(
        "steam_app_id", "activity_date", "avg_players", F.col("baseline_days").cast("int").alias("baseline_days"),
        F.when(scored, F.exp(m)).alias("baseline_players"),
        F.when(scored, F.exp(m - Z_LIMIT * s)).alias("band_low"),
        F.when(scored, F.exp(m + Z_LIMIT * s)).alias("band_high"),
        "z_score",
        F.when(scored, "scored").otherwise("insufficient_baseline").alias("score_status"),
        F.coalesce(F.abs("z_score") >= Z_LIMIT, F.lit(False)).alias("is_anomaly"),
        F.when(F.col("z_score") > 0, "spike").when(F.col("z_score") < 0, "drop").alias("direction"),
    )


def anomaly_scores(fine_days: DataFrame) -> DataFrame:
    """Score each complete 5-minute day against the same game's prior 28 calendar days."""
    days = scorable_days(fine_days)
    w = (Window.partitionBy("steam_app_id").orderBy(F.unix_date("activity_date"))
         .rangeBetween(-BASELINE_DAYS, -1))
    trailing = days.select(
        "*",
        F.count("ln_level").over(w).alias("baseline_days"),
        F.avg("ln_level").over(w).alias("_m"),
        F.stddev_samp("ln_level").over(w).alias("_s"),
    )
    return _classify(trailing)


def _robust_scores(pdf: pd.DataFrame) -> pd.DataFrame:
    """Score one game's days in date order, leaving flagged days out of later baselines."""
    pdf = pdf.sort_values("activity_date").reset_index(drop=True)
    day = pdf["activity_date"].map(lambda d: d.toordinal()).to_numpy()
    ln = pdf["ln_level"].to_numpy(dtype=float)
    n = len(pdf)
    flagged = np.zeros(n, dtype=bool)
    count = np.zeros(n, dtype=np.int64)
    mean = np.full(n, np.nan)
    std = np.full(n, np.nan)
    lo = 0
    for i in range(n):
        while day[lo] < day[i] - BASELINE_DAYS:
            lo += 1
        base = ln[lo:i][~flagged[lo:i]]
        count[i] = len(base)
        if len(base):
            apart = base - base[0]  # exactly zero on a flat baseline
            mean[i] = base[0] + apart.mean()
        if len(base) > 1:
            std[i] = apart.std(ddof=1)
        if count[i] >= MIN_BASELINE_DAYS and std[i] > 0:
            flagged[i] = abs((ln[i] - mean[i]) / std[i]) >= Z_LIMIT
    pdf["baseline_days"] = count
    pdf["_m"] = mean
    pdf["_s"] = std
    return pdf


def robust_anomaly_scores(fine_days: DataFrame) -> DataFrame:
    """Anomaly scores whose baselines leave out days this rule already flagged.

    Whether a day enters later baselines depends on its own score, so each game's days are decided
    in date order. That recursion has no window-function form; it runs per game with
    ``applyInPandas`` over the game's daily series (bounded by the calendar, a few thousand rows).
    """
    days = scorable_days(fine_days).select("steam_app_id", "activity_date", "avg_players", "ln_level")
    schema = ("steam_app_id long, activity_date date, avg_players double, ln_level double, "
              "baseline_days long, _m double, _s double")
    scored = days.groupBy("steam_app_id").applyInPandas(_robust_scores, schema)
    out = _classify(scored)
    return out.select("steam_app_id", "activity_date", "avg_players", "baseline_days", "baseline_players",
                      "z_score", "score_status", "is_anomaly", "direction")


def market_anomalies(scores: DataFrame, episodes: DataFrame, dim: DataFrame) -> DataFrame:
    """Anomaly report: co-movement across games, the covering discount episode and release proximity."""
    # At most two rows per calendar day (spike, drop): bounded by the date range, safe to broadcast.
    per_day = scores.where("is_anomaly").groupBy("activity_date", "direction").agg(
        F.count(F.lit(1)).alias("_day_count"))
    with_count = scores.join(F.broadcast(per_day), ["activity_date", "direction"], "left")
    market_count = F.when(F.col("is_anomaly"), F.col("_day_count"))
    sale_days = episodes.select(
        "steam_app_id", F.col("episode_start"), F.col("max_cut").alias("episode_max_cut"),
        F.explode(day_sequence(F.col("episode_start"), F.col("episode_end"))).alias("activity_date"),
    )
    release = dim.select("steam_app_id", "release_date")
    joined = with_count.join(sale_days, ["steam_app_id", "activity_date"], "left").join(
        release, "steam_app_id", "left")
    return joined.select(
        "steam_app_id", "activity_date", "avg_players", "baseline_players", "z_score", "score_status",
        "is_anomaly", "direction", market_count.alias("market_count"),
        (F.col("is_anomaly") & F.coalesce(market_count >= MARKET_WIDE_AT, F.lit(False))).alias("is_market_wide"),
        "episode_start", "episode_max_cut",
        (F.abs(F.datediff("activity_date", "release_date")) <= NEAR_RELEASE_DAYS).alias("near_release"),
    )
