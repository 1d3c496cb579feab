"""Discount effect: an event study of player activity before, during and after each discount.

Each episode's window (14 days before through 28 days after) is expanded into its days and matched
to the game's complete 5-minute days with an equi-join on (game, day). That replaces an interval
join, which Spark would run as a nested loop over all episode-day pairs of a game.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.operators.calendar import day_sequence
from gamepulse.operators.ranks import exact_median

BEFORE_DAYS, EARLY_DAYS, AFTER_DAYS = 14, 7, 28
MIN_BASELINE_DAYS, MIN_DURING_SHARE, MIN_LATE_DAYS = 12, 0.8, 15
NO_LIFT_BELOW, RETURN_BAND = 0.05, 0.10

# Phase names of the lift table, and of the daily index.
PHASES = ["baseline", "during", "early_after", "late_after"]
INDEX_PHASES = {"baseline": "before", "during": "during", "early_after": "first_week_after",
                "late_after": "weeks_2_4_after"}


def _phase(day, start, end):
    return (F.when(day < start, "baseline").when(day <= end, "during")
            .when(day <= F.date_add(end, EARLY_DAYS), "early_after").otherwise("late_after"))


def episode_window_days(episodes: DataFrame) -> DataFrame:
    """Every day of each episode's window, with its phase."""
    window = day_sequence(F.date_sub("episode_start", BEFORE_DAYS), F.date_add("episode_end", AFTER_DAYS))
    days = episodes.select("steam_app_id", "episode_start", "episode_end", F.explode(window).alias("activity_date"))
    return days.withColumn("phase", _phase(F.col("activity_date"), F.col("episode_start"), F.col("episode_end")))


def _on_days(window_days: DataFrame, fine_days: DataFrame) -> DataFrame:
    """Days of episode windows with the activity of their game.

    Both sides are sorted and merged. Spark knows the size of the episodes, not of the many days they expand to,
    and would otherwise send all of those days to every executor.
    """
    return window_days.hint("merge").join(fine_days, ["steam_app_id", "activity_date"], "inner")


def _lift(x: str, base: str = "baseline_mean"):
    return F.when(F.col(base) != 0, F.col(x) / F.col(base) - 1)


def discount_lift(episodes: DataFrame, fine_days: DataFrame) -> DataFrame:
    """Mean daily players and day counts per phase of every episode, and lifts against the baseline."""
    matched = _on_days(episode_window_days(episodes), fine_days)
    aggs = []
    for p in PHASES:
        in_phase = F.col("phase") == p
        aggs += [F.avg(F.when(in_phase, F.col("avg_players"))).alias(f"{p}_mean"),
                 F.count_if(in_phase).cast("int").alias(f"{p}_days")]
    per_episode = matched.groupBy("steam_app_id", "episode_start").agg(*aggs)
    lifts = episodes.join(per_episode, ["steam_app_id", "episode_start"], "left")
    return lifts.select(
        "steam_app_id", "episode_start", "episode_end", "sale_days", "max_cut",
        "baseline_mean", F.coalesce("baseline_days", F.lit(0)).alias("baseline_days"),
        "during_mean", F.coalesce("during_days", F.lit(0)).alias("during_days"),
        "early_after_mean", F.coalesce("early_after_days", F.lit(0)).alias("early_after_days"),
        "late_after_mean", F.coalesce("late_after_days", F.lit(0)).alias("late_after_days"),
        _lift("during_mean").alias("lift_during"),
        _lift("early_after_mean").alias("lift_early_after"),
        _lift("late_after_mean").alias("lift_late_after"),
        "prev_episode_end", "next_episode_start",
    )


def discount_effect(lifts: DataFrame) -> DataFrame:
    """Validity status, confounding flag and outcome class of every episode (first match wins)."""
    any_day = F.col("baseline_days") + F.col("during_days") + F.col("early_after_days") + F.col("late_after_days")
    status = (
        F.when(any_day == 0, "no_activity_data")
        .when(F.col("prev_episode_end") >= F.date_sub("episode_start", BEFORE_DAYS), "baseline_contaminated")
        .when(F.col("baseline_days") < MIN_BASELINE_DAYS, "insufficient_baseline")
        .when(F.col("during_days") < F.col("sale_days") * MIN_DURING_SHARE, "insufficient_during")
        .when(F.col("late_after_days") < MIN_LATE_DAYS, "insufficient_post")
        .otherwise("valid")
    )
    outcome = (
        F.when(F.col("episode_status") != "valid", F.lit(None).cast("string"))
        .when(F.col("lift_during") < NO_LIFT_BELOW, "no_lift")
        .when(F.abs("lift_late_after") <= RETURN_BAND, "returned_to_baseline")
        .when(F.col("lift_late_after") > RETURN_BAND, "elevated_after")
        .otherwise("below_baseline_after")
    )
    confounded = F.coalesce(F.col("next_episode_start") <= F.date_add("episode_end", AFTER_DAYS), F.lit(False))
    return lifts.withColumn("episode_status", status).withColumn("outcome", outcome).select(
        "steam_app_id", "episode_start", "episode_end", "max_cut", "lift_during", "lift_early_after",
        "lift_late_after", confounded.alias("is_confounded"), "episode_status", "outcome",
    )


def discount_report(lifts: DataFrame) -> DataFrame:
    """The lift table with status and outcome columns: the joined form that later reports read."""
    effect = discount_effect(lifts).select("steam_app_id", "episode_start", "is_confounded", "episode_status",
                                           "outcome")
    return lifts.join(effect, ["steam_app_id", "episode_start"])


def discount_daily_index(report: DataFrame, fine_days: DataFrame) -> DataFrame:
    """Day-by-day level against the baseline around each valid episode (confounded or not)."""
    valid = report.where(F.col("episode_status") == "valid").select(
        "steam_app_id", "episode_start", "episode_end", "baseline_mean")
    days = episode_window_days(valid).join(valid.select("steam_app_id", "episode_start", "baseline_mean"),
                                           ["steam_app_id", "episode_start"])
    matched = _on_days(days, fine_days)
    phase = F.col("phase")
    for name, label in INDEX_PHASES.items():
        phase = F.when(F.col("phase") == name, label).otherwise(phase)
    return matched.select(
        "steam_app_id", "episode_start", "activity_date",
        F.datediff("activity_date", "episode_start").alias("day_offset"),
        phase.alias("phase"), "avg_players", "baseline_mean",
        F.when(F.col("baseline_mean") != 0, F.col("avg_players") / F.col("baseline_mean")).alias("level_index"),
    )


def clean_episodes(report: DataFrame) -> DataFrame:
    return report.where((F.col("episode_status") == "valid") & ~F.col("is_confounded"))


TYPICAL_PHASES = [(1, "before", None), (2, "during", "lift_during"),
                  (3, "first_week_after", "lift_early_after"), (4, "weeks_2_4_after", "lift_late_after")]


def _group_tags():
    cut = F.col("max_cut")
    return F.filter(
        F.array(F.lit("all"), F.when(cut >= 75, F.lit("75_or_more")), F.when(cut < 50, F.lit("under_50"))),
        lambda t: t.isNotNull(),
    )


def _phase_rows():
    return F.explode(F.array(*[
        F.struct(F.lit(order).alias("phase_order"), F.lit(name).alias("phase"),
                 (F.lit(0.0) if col is None else F.col(col)).alias("lift"))
        for order, name, col in TYPICAL_PHASES
    ]))


def discount_typical_lift(report: DataFrame, approximate: bool = False) -> DataFrame:
    """Median and mean lift per phase for clean episodes, overall and for deep and shallow discounts.

    Medians are exact by default (computed without gathering a group in one task); with
    ``approximate`` they come from a mergeable quantile sketch instead.
    """
    tagged = clean_episodes(report).select("steam_app_id", "episode_start", "lift_during", "lift_early_after",
                                           "lift_late_after", F.explode(_group_tags()).alias("discount_group"))
    counts = tagged.groupBy("discount_group").agg(
        F.count(F.lit(1)).alias("episode_count"), F.count_distinct("steam_app_id").alias("game_count"))
    long = tagged.select("discount_group", _phase_rows().alias("p")).select(
        "discount_group", "p.phase_order", "p.phase", "p.lift")
    if approximate:
        medians = long.groupBy("discount_group", "phase").agg(
            F.percentile_approx("lift", 0.5, 10_000).cast("double").alias("median_lift"))
    else:
        medians = exact_median(long, ["discount_group", "phase"], "lift", "median_lift")
    means = long.groupBy("discount_group", "phase").agg(F.avg("lift").alias("mean_lift"))
    phases = F.explode(F.array(*[F.struct(F.lit(o).alias("phase_order"), F.lit(n).alias("phase"))
                                 for o, n, _ in TYPICAL_PHASES]))
    grid = counts.select("*", phases.alias("p")).select(
        "discount_group", "episode_count", "game_count", "p.phase_order", "p.phase")
    return grid.join(medians, ["discount_group", "phase"], "left").join(
        means, ["discount_group", "phase"], "left").select(
        "discount_group", F.col("phase_order").cast("int").alias("phase_order"), "phase", "median_lift",
        "mean_lift", "episode_count", "game_count")


# Depth buckets of the by-depth table: (bucket, order, label). Labels are display text.
DEPTH_BUCKETS = [("under_50", 1, "< 50% off"), ("50_to_74", 2, "50–74% off"), ("75_or_more", 3, "≥ 75% off")]
FEW_CASES_BELOW = 10


def depth_bucket(cut):
    return F.when(cut < 50, "under_50").when(cut < 75, "50_to_74").otherwise("75_or_more")


def discount_lift_by_depth(report: DataFrame) -> DataFrame:
    """Lift during discounts by depth bucket for clean episodes; all three buckets are always present."""
    spark = report.sparkSession
    buckets = spark.createDataFrame(DEPTH_BUCKETS, "depth_bucket string, bucket_order int, depth_label string")
    clean = clean_episodes(report).select("steam_app_id", "lift_during",
                                          depth_bucket(F.col("max_cut")).alias("depth_bucket"))
    stats = clean.groupBy("depth_bucket").agg(
        F.count("lift_during").alias("episode_count"),
        F.count_distinct("steam_app_id").alias("game_count"),
        F.avg("lift_during").alias("mean_lift_during"),
    )
    medians = exact_median(clean, ["depth_bucket"], "lift_during", "median_lift_during")
    out = buckets.join(stats, "depth_bucket", "left").join(medians, "depth_bucket", "left")
    count = F.coalesce(F.col("episode_count"), F.lit(0)).cast("bigint")
    return out.select(
        "depth_bucket", "bucket_order", "depth_label", count.alias("episode_count"),
        F.coalesce(F.col("game_count"), F.lit(0)).cast("bigint").alias("game_count"),
        "median_lift_during", "mean_lift_during", (count < FEW_CASES_BELOW).alias("few_cases"),
    ).orderBy("bucket_order")
