"""Life after launch: launch status, retention against the launch peak, recovery and typical curves.

Month indices count calendar months from the release month (index 0), never day spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions import calendar_months_between
from gamepulse.operators.ranks import exact_median
from gamepulse.operators.scalars import scalar

LAUNCH_MONTHS = 3
PRE_RELEASE_SHARE = 0.10
# Pattern thresholds on month-12 retention: below 0.30 front-loaded, below 0.60 gradual decline,
# up to 1.0 sustained, above that growing.
FRONT_LOADED, GRADUAL, SUSTAINED = 0.30, 0.60, 1.0
DEEP_DROP, RECOVERED = 0.5, 0.75
CURVE_HORIZON = 24
PLATEAU_MONTHS = (4, 18)


def observed_months(monthly: DataFrame) -> DataFrame:
    return monthly.where(F.col("avg_players").isNotNull()).select("steam_app_id", "activity_month", "avg_players")


def launch_status(dim: DataFrame, monthly: DataFrame) -> DataFrame:
    """Whether each game's launch month is covered by its monthly activity (first match wins)."""
    spans = observed_months(monthly).groupBy("steam_app_id").agg(
        F.min("activity_month").alias("first_month"), F.max("activity_month").alias("last_month"))
    g = dim.select("steam_app_id", F.trunc("release_date", "month").alias("release_month")).join(
        spans, "steam_app_id", "left")
    status = (
        F.when(F.col("first_month").isNull(), "no_monthly_data")
        .when(F.col("release_month").isNull(), "no_release_date")
        .when(F.col("release_month") > F.col("last_month"), "released_after_coverage")
        .when(F.col("first_month") > F.add_months("release_month", 1), "launch_not_observed")
        .otherwise("launch_observed")
    )
    return g.select("steam_app_id", "release_month", "first_month", "last_month", status.alias("launch_status"))


def indexed_months(status: DataFrame, monthly: DataFrame) -> DataFrame:
    """Monthly rows of observed launches with their month index from the release month."""
    observed = status.where(F.col("launch_status") == "launch_observed").select("steam_app_id", "release_month")
    return observed_months(monthly).join(observed, "steam_app_id").withColumn(
        "month_index", calendar_months_between("activity_month", "release_month").cast("int"))


def lifecycle_metrics(dim: DataFrame, status: DataFrame, monthly: DataFrame) -> DataFrame:
    """Launch peak, retention at months 6, 12, 24 and latest, launch type and lifecycle pattern."""
    idx = indexed_months(status, monthly)
    i, v = F.col("month_index"), F.col("avg_players")
    in_launch = (i >= 0) & (i <= LAUNCH_MONTHS)

    def at(n):
        return F.max(F.when(i == n, v))

    per_game = idx.groupBy("steam_app_id").agg(
        F.max(F.when(in_launch, v)).alias("launch_peak"),
        F.max(F.when(in_launch, F.struct(v.alias("v"), (-i).alias("neg_i")))).alias("_peak_at"),
        F.max(F.when(i >= 0, v)).alias("all_time_peak"),
        F.max_by(v, F.col("activity_month")).alias("latest_players"),
        at(6).alias("_m6"), at(12).alias("_m12"), at(24).alias("_m24"),
        F.max(F.when(i < 0, v)).alias("_pre_peak"),
    )
    peak = F.col("launch_peak")

    def share(c):
        return F.when(peak != 0, F.col(c) / peak)

    metrics = per_game.select(
        "steam_app_id", "launch_peak", (-F.col("_peak_at.neg_i")).cast("int").alias("launch_peak_index"),
        "all_time_peak", "latest_players",
        share("_m6").alias("retention_m6"), share("_m12").alias("retention_m12"),
        share("_m24").alias("retention_m24"), share("latest_players").alias("retention_latest"),
        F.when(F.col("_pre_peak").isNull() | (F.col("_pre_peak") < PRE_RELEASE_SHARE * peak), "fresh_launch")
        .otherwise("pre_release_base").alias("launch_type"),
        F.when(F.col("_m12").isNull(), "insufficient_history")
        .when(share("_m12") < FRONT_LOADED, "front_loaded")
        .when(share("_m12") < GRADUAL, "gradual_decline")
        .when(share("_m12") <= SUSTAINED, "sustained")
        .otherwise("growing").alias("lifecycle_pattern"),
    )
    base = dim.select("steam_app_id", "release_context").join(status.select("steam_app_id", "launch_status"),
                                                              "steam_app_id")
    return base.join(metrics, "steam_app_id", "left").select(
        "steam_app_id", "launch_status", "release_context", "launch_peak", "launch_peak_index", "all_time_peak",
        "latest_players", "retention_m6", "retention_m12", "retention_m24", "retention_latest", "launch_type",
        "lifecycle_pattern",
    )


def lifecycle_recovery(metrics: DataFrame, status: DataFrame, monthly: DataFrame) -> DataFrame:
    """Post-peak low point and comeback measures for observed launches.

    Rolling means and prior lows run over rows of the series, not calendar months, so they span
    missing months.
    """
    observed = metrics.where(F.col("launch_status") == "launch_observed").select(
        "steam_app_id", "launch_peak", "launch_peak_index")
    series = indexed_months(status, monthly).join(observed, "steam_app_id").where(
        F.col("month_index") > F.col("launch_peak_index"))
    w = Window.partitionBy("steam_app_id").orderBy("month_index")
    series = series.select(
        "*",
        F.avg("avg_players").over(w.rowsBetween(-2, 0)).alias("rolling_mean"),
        F.min("avg_players").over(w.rowsBetween(Window.unboundedPreceding, -3)).alias("prior_low"),
    )
    deep = F.col("prior_low") <= DEEP_DROP * F.col("launch_peak")
    recovered = deep & (F.col("rolling_mean") >= RECOVERED * F.col("launch_peak"))
    per_game = series.groupBy("steam_app_id").agg(
        F.min(F.struct("avg_players", "activity_month")).alias("_low"),
        F.bool_or(F.coalesce(deep, F.lit(False))).alias("had_deep_drop"),
        F.max(F.when(deep & (F.col("prior_low") != 0), F.col("rolling_mean") / F.col("prior_low"))).alias(
            "recovery_ratio"),
        F.min(F.when(recovered, F.struct("month_index", "activity_month"))).alias("_rec"),
        F.bool_or((F.col("month_index") > 12) & (F.col("avg_players") > F.col("launch_peak"))).alias(
            "above_peak_after_m12"),
    )
    return observed.select("steam_app_id").join(per_game, "steam_app_id", "left").select(
        "steam_app_id", F.col("_low.avg_players").alias("lowest_players"),
        F.col("_low.activity_month").alias("lowest_month"),
        F.coalesce("had_deep_drop", F.lit(False)).alias("had_deep_drop"), "recovery_ratio",
        F.col("_rec.activity_month").alias("recovery_month"),
        F.col("_rec.month_index").alias("recovery_month_index"),
        F.coalesce("above_peak_after_m12", F.lit(False)).alias("above_peak_after_m12"),
    )


def lifecycle_curve(metrics: DataFrame, status: DataFrame, monthly: DataFrame) -> DataFrame:
    """Level over launch peak for months 0-24 of each observed launch; no gap filling."""
    observed = metrics.where(F.col("launch_status") == "launch_observed").select(
        "steam_app_id", "launch_peak", "lifecycle_pattern")
    rows = indexed_months(status, monthly).join(observed, "steam_app_id").where(
        F.col("month_index").between(0, CURVE_HORIZON))
    return rows.select(
        "steam_app_id", "month_index", "activity_month", "avg_players",
        F.when(F.col("launch_peak") != 0, F.col("avg_players") / F.col("launch_peak")).alias("retention"),
        (F.col("lifecycle_pattern") != "insufficient_history").alias("is_settled"),
    )


def typical_lifecycle_curve(curve: DataFrame, approximate: bool = False) -> DataFrame:
    """Median retention per month across settled games, the plateau (median of months 4-18 medians)
    and the number of settled games. Medians are exact unless ``approximate``."""
    settled = curve.where(F.col("is_settled") & F.col("retention").isNotNull())
    counts = settled.groupBy("month_index").agg(F.count(F.lit(1)).alias("game_count"))
    if approximate:
        medians = settled.groupBy("month_index").agg(
            F.percentile_approx("retention", 0.5, 10_000).cast("double").alias("median_retention"))
    else:
        medians = exact_median(settled, ["month_index"], "retention", "median_retention")
    per_month = counts.join(medians, "month_index")
    lo, hi = PLATEAU_MONTHS
    in_plateau = per_month.where(F.col("month_index").between(lo, hi))
    if approximate:
        plateau = in_plateau.agg(F.percentile_approx("median_retention", 0.5, 10_000).cast("double")
                                 .alias("plateau"))
    else:
        plateau = exact_median(in_plateau, [], "median_retention", "plateau")
    totals = settled.agg(F.count_distinct("steam_app_id"))
    return per_month.select("month_index", "median_retention", "game_count",
                            scalar(plateau, "plateau").alias("plateau"), scalar(totals).alias("total_games"))
