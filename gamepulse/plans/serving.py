"""Serving queries: leaderboards, summaries and coverage views over the warehouse tables.

They answer the questions a dashboard asks, as DataFrames over all games. Top-n lists use
``orderBy().limit()``, which Spark runs as a per-partition top-n followed by a small merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.operators.calendar import day_sequence
from gamepulse.operators.ranks import exact_median, medians_without, middle_items
from gamepulse.operators.scalars import scalar, single_row
from gamepulse.plans.activity import complete_fine_days
from gamepulse.plans.discounts import NO_LIFT_BELOW, clean_episodes
from gamepulse.plans.lifecycle import observed_months
from gamepulse.plans.staging import FIVE_MIN, HOURLY


def _names(dim: DataFrame) -> DataFrame:
    return dim.select("steam_app_id", "name")


def _round1(c):
    return F.round(c, 1)


# ---- leaderboards ---------------------------------------------------------------------------

def busiest_latest_month(monthly: DataFrame, dim: DataFrame, n: int = 10) -> DataFrame:
    rows = monthly.where(F.col("activity_month") == scalar(monthly.agg(F.max("activity_month"))))
    return rows.join(_names(dim), "steam_app_id").select(
        "steam_app_id", "name", "activity_month", "avg_players",
    ).orderBy(F.col("avg_players").desc_nulls_last(), "steam_app_id").limit(n)


def on_sale_latest_day(prices: DataFrame, dim: DataFrame) -> DataFrame:
    latest = scalar(prices.agg(F.max("price_date")))
    rows = prices.where((F.col("price_date") == latest) & F.col("is_on_sale"))
    return rows.join(_names(dim), "steam_app_id").select(
        "steam_app_id", "name", "price", "regular_price", "cut",
    ).orderBy(F.col("cut").desc_nulls_last(), "steam_app_id")


def largest_lifts(report: DataFrame, dim: DataFrame, n: int = 10) -> DataFrame:
    valid = report.where(F.col("episode_status") == "valid")
    return valid.join(_names(dim), "steam_app_id", "left").orderBy(
        F.col("lift_during").desc_nulls_last(), "steam_app_id", "episode_start",
    ).limit(n).select("steam_app_id", "name", "episode_start", "max_cut",
                      _round1(F.col("lift_during") * 100).alias("lift_during_pct"))


def largest_anomalies(market: DataFrame, dim: DataFrame, n: int = 10) -> DataFrame:
    own = market.where(F.col("is_anomaly") & ~F.col("is_market_wide"))
    return own.join(_names(dim), "steam_app_id", "left").orderBy(
        F.abs("z_score").desc_nulls_last(), "activity_date", "steam_app_id",
    ).limit(n).select("activity_date", "steam_app_id", "name", "direction",
                      _round1(F.col("z_score")).alias("z_rounded"), "avg_players")


def review_positivity(reviews: DataFrame, dim: DataFrame) -> DataFrame:
    """Positive share of user reviews per game name (games sharing a name count together)."""
    joined = reviews.select("steam_app_id", "voted_up").join(_names(dim), "steam_app_id")
    return joined.groupBy("name").agg(
        F.count(F.lit(1)).alias("reviews"),
        _round1(F.avg(F.col("voted_up").cast("int")) * 100).alias("positive_pct"),
    ).orderBy(F.col("positive_pct").asc_nulls_last(), "name")


# ---- discount summaries ---------------------------------------------------------------------

def game_lift_summary(report: DataFrame) -> DataFrame:
    """Per game: measured and lifting episodes, median lift and the lower-median episode."""
    valid = report.where(F.col("episode_status") == "valid")
    counts = valid.groupBy("steam_app_id").agg(
        F.count(F.lit(1)).alias("measured"),
        F.count_if(F.col("lift_during") >= NO_LIFT_BELOW).alias("bumped"),
    )
    medians = exact_median(valid, ["steam_app_id"], "lift_during", "median_lift")
    # A game's episodes are bounded by its calendar, so ordering them per game is small.
    w = Window.partitionBy("steam_app_id").orderBy(F.col("lift_during").asc_nulls_last(), "episode_start")
    n = F.count(F.lit(1)).over(Window.partitionBy("steam_app_id"))
    middle = valid.select("*", (F.row_number().over(w) - 1).alias("_pos"), n.alias("_n")).where(
        F.col("_pos") == F.floor((F.col("_n") - 1) / 2)).select(
        "steam_app_id", F.col("episode_start").alias("middle_start"), F.col("lift_during").alias("middle_lift"),
        F.col("baseline_mean").alias("middle_baseline"), F.col("during_mean").alias("middle_during"))
    return counts.join(medians, "steam_app_id", "left").join(middle, "steam_app_id", "left").select(
        "steam_app_id", "measured", "bumped", "median_lift", "middle_start", "middle_lift", "middle_baseline",
        "middle_during")


def depth_verdict(by_depth: DataFrame, margin: float = 0.10) -> DataFrame:
    """Whether the deepest discounts lift players more than the best shallower bucket, by ``margin``."""
    med = F.col("median_lift_during")
    one = by_depth.agg(
        F.max(F.when(F.col("depth_bucket") == "75_or_more", med)).alias("deep_median"),
        F.max(F.when(F.col("depth_bucket").isin("under_50", "50_to_74"), med)).alias("best_other_median"),
    )
    return one.select("deep_median", "best_other_median",
                      (F.col("deep_median") - F.col("best_other_median") > margin).alias("deeper_helps"))


def baseline_spread(metrics: DataFrame, report: DataFrame, trend: DataFrame) -> DataFrame:
    """Lowest, median and highest baseline behind each indexed chart, with the items holding them."""
    items = (
        metrics.select(F.lit("launch_peak").alias("family"), "steam_app_id",
                       F.lit(None).cast("date").alias("episode_start"), F.col("launch_peak").alias("value"))
        .unionByName(clean_episodes(report).select(
            F.lit("discount_baseline").alias("family"), "steam_app_id", "episode_start",
            F.col("baseline_mean").alias("value")))
        .unionByName(trend.select(F.lit("health_start").alias("family"), "steam_app_id",
                                  F.lit(None).cast("date").alias("episode_start"),
                                  F.col("start_level").alias("value")))
    ).where(F.col("value").isNotNull())
    ends = items.groupBy("family").agg(
        F.min(F.struct("value", "steam_app_id", "episode_start")).alias("lo"),
        F.max(F.struct(F.col("value"), (-F.col("steam_app_id")).alias("neg_id"),
                       (-F.unix_date("episode_start")).alias("neg_start"))).alias("hi"),
    )
    mids = middle_items(items, ["family"], "value", ["steam_app_id", "episode_start"])
    out = ends.join(mids, "family").select(
        "family",
        F.col("lo.value").alias("lowest_value"), F.col("lo.steam_app_id").alias("lowest_app_id"),
        F.col("lo.episode_start").alias("lowest_start"),
        ((F.col("lower.value") + F.col("upper.value")) / 2).alias("median_value"),
        F.col("hi.value").alias("highest_value"), (-F.col("hi.neg_id")).alias("highest_app_id"),
        F.date_from_unix_date(-F.col("hi.neg_start")).alias("highest_start"),
        F.col("lower.steam_app_id").alias("middle_app_id"), F.col("lower.episode_start").alias("middle_start"),
    )
    return out


def surge_days(market: DataFrame) -> DataFrame:
    """Scored days of games that were ever on sale: the day's discount bucket and whether the game surged
    on its own."""
    with_sales = market.where(F.col("episode_start").isNotNull()).select("steam_app_id").distinct()
    scored = market.where(F.col("score_status") == "scored").join(with_sales, "steam_app_id", "left_semi")
    cut = F.coalesce(F.col("episode_max_cut"), F.lit(-1))
    bucket = F.when(cut <= 0, "none").when(cut <= 49, "under_50").otherwise("50_or_more")
    surge = F.col("is_anomaly") & (F.col("direction") == "spike") & ~F.col("is_market_wide")
    return scored.select("steam_app_id", bucket.alias("bucket"), surge.alias("surge"))


def surge_rate_by_depth(market: DataFrame) -> DataFrame:
    """Rate of own surges on days without discount, with a shallow and with a deep discount."""
    per_bucket = surge_days(market).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("days"), F.count_if("surge").alias("surges"),
    ).withColumn("rate", F.col("surges") / F.col("days"))
    ratio = per_bucket.agg(F.try_divide(
        F.max(F.when(F.col("bucket") == "50_or_more", F.col("rate"))),
        F.max(F.when(F.col("bucket") == "none", F.col("rate")))).alias("deep_vs_none"))
    return per_bucket.select("bucket", "days", "surges", "rate", scalar(ratio, "deep_vs_none").alias("deep_vs_none"))


def headline_sensitivity(report: DataFrame, market: DataFrame) -> DataFrame:
    """How far each pooled headline figure hangs on one game: the figure with and without that game.

    Only the game's rows are left out; whether a day is unusual or market-wide stays as it is.
    """
    figures = F.explode(F.array(*[F.struct(F.lit(name).alias("figure"), F.col(name).alias("lift"))
                                  for name in ("lift_during", "lift_late_after")]))
    lifts = medians_without(clean_episodes(report).select("steam_app_id", figures.alias("f"))
                            .select("f.figure", "steam_app_id", "f.lift"), ["figure"], "steam_app_id", "lift")

    # The surge ratio is made of four counts, so a game is left out by subtracting its own.
    deep, none = F.col("bucket") == "50_or_more", F.col("bucket") == "none"
    parts = {"deep_surges": deep & F.col("surge"), "deep_days": deep, "none_surges": none & F.col("surge"),
             "none_days": none}
    per_game = surge_days(market).groupBy("steam_app_id").agg(
        F.count(F.lit(1)).alias("observations"), *[F.count_if(part).alias(name) for name, part in parts.items()])
    totals = per_game.agg(F.struct(*[F.sum(name).alias(name) for name in parts]).alias("total"))

    def ratio(count) -> Column:
        return F.try_divide(F.try_divide(count("deep_surges"), count("deep_days")),
                            F.try_divide(count("none_surges"), count("none_days")))

    surges = per_game.withColumn("total", scalar(totals, "total")).select(
        F.lit("surge_ratio").alias("figure"), "steam_app_id", "observations",
        ratio(lambda name: F.col(f"total.{name}")).alias("value_all"),
        ratio(lambda name: F.col(f"total.{name}") - F.col(name)).alias("value_without"))
    return lifts.unionByName(surges)


def anomaly_summary(market: DataFrame) -> DataFrame:
    flagged = market.where("is_anomaly")
    wide = F.col("is_market_wide")
    return flagged.agg(
        F.count_if((F.col("direction") == "spike") & ~wide).alias("surges"),
        F.count_if((F.col("direction") == "drop") & ~wide).alias("drops"),
        F.count_if(wide).alias("market_wide_rows"),
        F.count_distinct(F.when(wide, F.col("activity_date"))).alias("market_wide_days"),
        F.count_distinct("steam_app_id").alias("flagged_games"),
    )


def game_anomaly_summary(market: DataFrame) -> DataFrame:
    flagged = market.where("is_anomaly")
    own = ~F.col("is_market_wide")
    size = F.abs(F.log(F.col("avg_players") / F.col("baseline_players")))
    per_game = flagged.groupBy("steam_app_id").agg(
        F.count(F.lit(1)).alias("flagged_days"),
        F.count_if(F.col("episode_start").isNotNull()).alias("during_sale"),
        F.max(F.when(own, F.struct(size.alias("size"), (-F.unix_date("activity_date")).alias("neg_day"),
                                   (F.col("avg_players") / F.col("baseline_players")).alias("ratio"))))
        .alias("_big"),
    )
    return per_game.select(
        "steam_app_id", "flagged_days", "during_sale",
        F.date_from_unix_date(-F.col("_big.neg_day")).alias("biggest_date"),
        F.col("_big.ratio").alias("biggest_ratio"),
    )


def label_known_events(market: DataFrame, events: Sequence[tuple] = (), days: int = 3) -> DataFrame:
    """Attach the first listed known event within ``days`` of each anomalous day.

    ``events`` is an ordered list of (steam_app_id or None, event_date, label); a null id matches every
    game. Each event is expanded into the days it covers, so matching is an equi-join on the day (and
    the game for game-specific events) instead of a range join.
    """
    spark = market.sparkSession
    flagged = market.where("is_anomaly").select("steam_app_id", "activity_date", "direction", "is_market_wide")
    listed = spark.createDataFrame(
        [(i, e[0], e[1], e[2]) for i, e in enumerate(events)],
        "event_order int, event_app_id bigint, event_date date, label string")
    covered = listed.select("event_order", "event_app_id", "label", F.explode(day_sequence(
        F.date_sub("event_date", days), F.date_add("event_date", days))).alias("activity_date"))
    specific = flagged.join(
        covered.where(F.col("event_app_id").isNotNull()).withColumnRenamed("event_app_id", "steam_app_id"),
        ["steam_app_id", "activity_date"])
    wildcard = flagged.join(covered.where(F.col("event_app_id").isNull()).drop("event_app_id"), "activity_date")
    cols = ["steam_app_id", "activity_date", "event_order", "label"]
    first = specific.select(*cols).unionByName(wildcard.select(*cols)).groupBy("steam_app_id", "activity_date").agg(
        F.min_by("label", "event_order").alias("event_label"))
    return flagged.join(first, ["steam_app_id", "activity_date"], "left").select(
        "steam_app_id", "activity_date", "direction", "is_market_wide",
        F.coalesce("event_label", F.lit("")).alias("event_label"))


# ---- per-game views -------------------------------------------------------------------------

def game_profile(dim: DataFrame, metrics: DataFrame, health: DataFrame, monthly: DataFrame,
                 reviews: DataFrame) -> DataFrame:
    months = observed_months(monthly).groupBy("steam_app_id").agg(
        F.max(F.struct(F.col("avg_players"), (-F.unix_date("activity_month")).alias("neg_m"))).alias("_busy"),
        F.max_by(F.struct("activity_month", "avg_players"), "activity_month").alias("_last"),
    ).select(
        "steam_app_id", F.date_from_unix_date(-F.col("_busy.neg_m")).alias("busiest_month"),
        F.col("_busy.avg_players").alias("busiest_avg"), F.col("_last.activity_month").alias("latest_month"),
        F.col("_last.avg_players").alias("latest_avg"))
    revs = reviews.groupBy("steam_app_id").agg(
        F.count(F.lit(1)).alias("review_count"), F.avg(F.col("voted_up").cast("int")).alias("positive_share"))
    out = _names(dim).join(metrics.select("steam_app_id", "lifecycle_pattern"), "steam_app_id", "left").join(
        health.select("steam_app_id", "health_class"), "steam_app_id", "left").join(
        months, "steam_app_id", "left").join(revs, "steam_app_id", "left")
    return out.select(
        "steam_app_id", "name", "lifecycle_pattern", "health_class", "busiest_month", "busiest_avg",
        "latest_month", "latest_avg",
        F.when(F.col("busiest_avg") != 0, F.col("latest_avg") / F.col("busiest_avg")).alias("latest_vs_busiest"),
        F.coalesce("review_count", F.lit(0)).alias("review_count"), "positive_share")


def discount_starts(price_events: DataFrame, min_events: int = 3, shop: int = 61) -> DataFrame:
    """Off-to-on sale changes on the main shop's events (the first event counts when on sale)."""
    ev = price_events.where(F.col("shop_id") == shop)
    # One game's price changes, ordered in time: bounded by its own event history.
    w = Window.partitionBy("steam_app_id").orderBy("event_at", "itad_game_id")
    starts = ev.withColumn("_start", F.col("is_on_sale") & ~F.lag("is_on_sale", 1, False).over(w))
    return starts.groupBy("steam_app_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_if("_start").alias("starts"), F.max("cut").alias("deepest_cut"),
    ).where(F.col("events") >= min_events)


# Playtime buckets in minutes when the review was written: (upper bound exclusive, name, order).
PLAYTIME_BUCKETS = [(120, "under_2h", 1), (600, "2_10h", 2), (3000, "10_50h", 3), (12000, "50_200h", 4)]
TOP_PLAYTIME_BUCKET = ("200h_plus", 5)
SENTIMENT_MARGIN = 0.05


def sentiment_by_playtime(reviews: DataFrame, min_reviews: int = 20) -> DataFrame:
    p = F.col("playtime_at_review")
    name, order = F.lit(TOP_PLAYTIME_BUCKET[0]), F.lit(TOP_PLAYTIME_BUCKET[1])
    for bound, b_name, b_order in reversed(PLAYTIME_BUCKETS):
        name = F.when(p < bound, b_name).otherwise(name)
        order = F.when(p < bound, b_order).otherwise(order)
    buckets = reviews.groupBy("steam_app_id", name.alias("bucket"), order.alias("bucket_order")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg(F.col("voted_up").cast("int")).alias("positive"),
    ).where(F.col("reviews") >= min_reviews)
    ends = buckets.groupBy("steam_app_id").agg(
        F.max_by("positive", "bucket_order").alias("_hi"), F.min_by("positive", "bucket_order").alias("_lo"))
    diff = F.col("_hi") - F.col("_lo")
    trend = F.when(diff > SENTIMENT_MARGIN, "more").when(diff < -SENTIMENT_MARGIN, "less").otherwise("about_as")
    return buckets.join(ends, "steam_app_id").select(
        "steam_app_id", "bucket", F.col("bucket_order").cast("int").alias("bucket_order"), "reviews", "positive",
        trend.alias("trend"))


def on_sale_comparison(prices: DataFrame, daily: DataFrame, dim: DataFrame) -> DataFrame:
    days = complete_fine_days(daily).join(
        prices.select("steam_app_id", F.col("price_date").alias("activity_date"), "is_on_sale"),
        ["steam_app_id", "activity_date"])
    per = days.groupBy("steam_app_id", "is_on_sale").agg(
        F.round(F.avg("avg_players"), 0).alias("avg_players"), F.count(F.lit(1)).alias("days"))
    return per.join(_names(dim), "steam_app_id", "left").select(
        "steam_app_id", "name", "is_on_sale", "avg_players", "days")


# ---- live feed ------------------------------------------------------------------------------

def live_snapshot(readings: DataFrame, monthly: DataFrame, dim: DataFrame) -> DataFrame:
    """Per game from the hourly feed: latest reading, 24-hour peak, 7-day mean, change vs latest month.

    The peak and the mean only read the feed's last week.
    """
    feed = readings.where(F.col("data_resolution") == HOURLY).select("steam_app_id", "recorded_at", "player_count")
    newest = scalar(feed.agg(F.max("recorded_at")))
    week = feed.where(F.col("recorded_at") > newest - F.expr("INTERVAL 7 DAYS"))
    last_day = F.col("recorded_at") > newest - F.expr("INTERVAL 1 DAY")
    recent = week.withColumn("of_last_day", F.when(last_day, F.col("player_count"))).groupBy("steam_app_id").agg(
        F.max("of_last_day").alias("peak_24h"), F.avg("player_count").alias("avg_7d"))
    latest = feed.groupBy("steam_app_id").agg(F.max(F.struct("recorded_at", "player_count")).alias("latest"))
    months = monthly.select("steam_app_id", "activity_month", F.col("avg_players").alias("last_month_avg")).where(
        F.col("activity_month") == scalar(monthly.agg(F.max("activity_month")))).drop("activity_month")
    games = latest.join(_names(dim), "steam_app_id")
    for more in (recent, months):
        games = games.join(more, "steam_app_id", "left")
    return games.select(
        "steam_app_id", "name", F.col("latest.player_count").alias("now_players"), F.col("latest.recorded_at").alias("now_at"),
        "peak_24h", "avg_7d", scalar(monthly.agg(F.max("activity_month"))).alias("last_month"), "last_month_avg",
        (F.col("avg_7d") / F.nullif("last_month_avg", F.lit(0.0)) - 1).alias("vs_last_month"))


def top_movers(snapshot: DataFrame, dim: DataFrame, n: int = 6) -> DataFrame:
    moving = snapshot.where(F.col("vs_last_month").isNotNull())
    top = moving.orderBy(F.col("vs_last_month").desc(), "steam_app_id").limit(n)
    bottom = moving.orderBy(F.col("vs_last_month").asc(), "steam_app_id").limit(n)
    picked = top.unionByName(bottom).dropDuplicates(["steam_app_id"])
    total = scalar(snapshot.agg(F.sum("now_players")))
    release = dim.select("steam_app_id", F.trunc("release_date", "month").alias("_release_month"))
    return picked.join(release, "steam_app_id", "left").withColumn("total_now_players", total).select(
        "steam_app_id", "name", "vs_last_month",
        F.when(F.col("vs_last_month") >= 0, "Up").otherwise("Down").alias("direction"),
        F.coalesce(F.col("_release_month") == F.col("last_month"), F.lit(False)).alias("launched_in_comparison_month"),
        "total_now_players")


GAP_HOURS = 3


def _extent(rows: DataFrame, column: str) -> Column:
    """First and last value of a column, from one scan."""
    return scalar(rows.agg(F.struct(F.min(column).alias("first"), F.max(column).alias("last"))))


def feed_coverage(monthly: DataFrame, daily: DataFrame, readings: DataFrame) -> DataFrame:
    """Date range of each activity source and the longest hole in the hourly feed.

    The feed's clock hours are one list of numbers, as long as the calendar, however many games there are.
    """
    feed = readings.where(F.col("data_resolution") == HOURLY)
    hour = F.floor(F.unix_seconds("recorded_at") / 3600)
    hours = feed.select(hour.alias("hour")).distinct().agg(F.array_sort(F.collect_list("hour")).alias("hours"))
    holes = F.filter(F.transform("hours", lambda now, at: F.struct(
        (F.get("hours", at + 1) - now).alias("length"), (-now).alias("before"))), lambda hole: hole["length"] > GAP_HOURS)
    longest = scalar(hours.select(F.array_max(holes)))
    extents = {"monthly": _extent(monthly, "activity_month"),
               "fine": _extent(daily.where(F.col("data_resolution") == FIVE_MIN), "activity_date"),
               "live": _extent(feed, "recorded_at")}
    return single_row(
        monthly.sparkSession,
        **{f"{name}_{end}": extent[end] for name, extent in extents.items() for end in ("first", "last")},
        live_gap_start=F.timestamp_seconds(-longest["before"] * 3600),
        live_gap_end=F.timestamp_seconds((longest["length"] - longest["before"]) * 3600),
    )


def reading_gaps(readings: DataFrame) -> DataFrame:
    """Every gap of more than three hours between successive hourly readings of a game."""
    hourly = readings.where(F.col("data_resolution") == HOURLY)
    # A game's hourly readings: at most one per poll, bounded by the calendar.
    prev = F.lag("recorded_at").over(Window.partitionBy("steam_app_id").orderBy("recorded_at"))
    pairs = hourly.select("steam_app_id", prev.alias("gap_start"), F.col("recorded_at").alias("gap_end"))
    hours = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / 3_600_000_000
    return pairs.where(hours > GAP_HOURS).select("steam_app_id", "gap_start", "gap_end", hours.alias("gap_hours"))


def missing_activity_days(daily: DataFrame) -> DataFrame:
    """Calendar days strictly between each game's first and last 5-minute day that have no row."""
    fine = daily.where(F.col("data_resolution") == FIVE_MIN).select("steam_app_id", "activity_date")
    span = fine.groupBy("steam_app_id").agg(F.min("activity_date").alias("_a"), F.max("activity_date").alias("_b"))
    every = span.select("steam_app_id", F.explode(day_sequence(F.date_add("_a", 1), F.date_sub("_b", 1)))
                        .alias("activity_date"))
    return every.join(fine, ["steam_app_id", "activity_date"], "left_anti").withColumnRenamed(
        "activity_date", "missing_date")


# ---- warehouse-wide -------------------------------------------------------------------------

def warehouse_counts(dim: DataFrame, monthly: DataFrame, readings: DataFrame, daily: DataFrame,
                     price_events: DataFrame, prices: DataFrame, reviews: DataFrame) -> DataFrame:
    """Headline totals and the names of games without months or prices, from one pass over each table."""
    games = dim.select("steam_app_id", "name", "is_free")
    for table, flag in ((observed_months(monthly), "has_months"), (prices, "has_prices")):
        games = games.join(table.select("steam_app_id", F.lit(True).alias(flag)).distinct(), "steam_app_id", "left")

    def lacking(flag: str) -> Column:
        return F.array_sort(F.collect_list(F.when(F.col(flag).isNull(), F.col("name"))))

    of_games = scalar(games.agg(F.struct(
        F.count("*").alias("n"), F.count_if("is_free").alias("free"), lacking("has_months").alias("without_months"),
        lacking("has_prices").alias("without_prices"))))
    # Fine readings are counted by day already.
    counted = readings.where(F.col("data_resolution") != FIVE_MIN).agg(F.count("*").alias("n")).unionByName(
        daily.where(F.col("data_resolution") == FIVE_MIN).agg(F.sum("reading_count").alias("n")))
    changes = scalar(price_events.groupBy("shop_id").count().agg(
        F.struct(F.coalesce(F.sum("count"), F.lit(0)).alias("n"), F.count("shop_id").alias("shops"))))
    return single_row(
        dim.sparkSession, games=of_games["n"], free_games=of_games["free"],
        first_month=scalar(monthly.agg(F.min("activity_month"))), readings=scalar(counted.agg(F.sum("n").cast("bigint"))),
        price_changes=changes["n"], shops=changes["shops"], reviews=scalar(reviews.agg(F.count("*"))),
        games_without_monthly=of_games["without_months"], games_without_prices=of_games["without_prices"])


def genre_frequency(dim: DataFrame, n: int = 10) -> DataFrame:
    genres = dim.select(F.explode(F.split("genres", ",")).alias("g")).select(F.trim("g").alias("genre")).where(
        F.col("genre") != "")
    return genres.groupBy("genre").agg(F.count(F.lit(1)).alias("game_count")).orderBy(
        F.col("game_count").desc(), "genre").limit(n)


# Fixed class domains per family, in display order.
CLASS_DOMAINS = {
    "lifecycle_pattern": ["front_loaded", "gradual_decline", "sustained", "growing", "insufficient_history"],
    "health": ["declining", "growing", "stable", "volatile", "too_new"],
    "episode_outcome": ["no_lift", "returned_to_baseline", "elevated_after", "below_baseline_after"],
}
TOO_NEW = ["too_recent", "insufficient_history", "no_monthly_data"]


def class_distribution(metrics: DataFrame, health: DataFrame, report: DataFrame) -> DataFrame:
    spark = metrics.sparkSession
    domain = spark.createDataFrame(
        [(f, c, i) for f, classes in CLASS_DOMAINS.items() for i, c in enumerate(classes)],
        "family string, class string, class_order int")
    health_class = F.when(F.col("health_class").isin(TOO_NEW), "too_new").otherwise(F.col("health_class"))
    members = (
        metrics.where(F.col("lifecycle_pattern").isNotNull()).select(
            F.lit("lifecycle_pattern").alias("family"), F.col("lifecycle_pattern").alias("class"))
        .unionByName(health.select(F.lit("health").alias("family"), health_class.alias("class")))
        .unionByName(clean_episodes(report).select(F.lit("episode_outcome").alias("family"),
                                                   F.col("outcome").alias("class")))
    )
    counts = members.groupBy("family", "class").agg(F.count(F.lit(1)).alias("_n"))
    totals = members.groupBy("family").agg(F.count(F.lit(1)).alias("_total"))
    out = domain.join(counts, ["family", "class"], "left").join(totals, "family", "left")
    count = F.coalesce("_n", F.lit(0)).cast("bigint")
    return out.select("family", "class", count.alias("count"),
                      F.when(F.col("_total") > 0, count / F.col("_total")).alias("share"))


def comebacks(recovery: DataFrame, metrics: DataFrame) -> DataFrame:
    back = recovery.where(F.col("recovery_month").isNotNull()).join(
        metrics.select("steam_app_id", "launch_peak", "latest_players"), "steam_app_id")
    latest_vs = F.try_divide("latest_players", "launch_peak")  # null for a launch without players
    points = back.select(
        "steam_app_id", "launch_peak", (latest_vs >= 1).alias("now_at_or_above_peak"),
        F.explode(F.array(
            F.struct(F.lit("lowest").alias("point"), F.col("lowest_players").alias("players")),
            F.struct(F.lit("latest").alias("point"), F.col("latest_players").alias("players")))).alias("p"))
    count = scalar(back.agg(F.count_if(latest_vs >= 1)))
    return points.select(
        "steam_app_id", "p.point", "p.players", F.try_divide("p.players", "launch_peak").alias("vs_peak"),
        "now_at_or_above_peak", count.alias("comeback_count_at_peak"))


CHANGE_CAP = 1.5


def indexed_trend(trend: DataFrame, monthly: DataFrame) -> DataFrame:
    games = trend.where(F.col("start_level") > 0)
    rows = monthly.select("steam_app_id", "activity_month", "avg_players").join(games, "steam_app_id").where(
        F.col("activity_month").between(F.col("window_start"), F.col("window_end")))
    last = F.max("activity_month").over(Window.partitionBy("steam_app_id"))
    return rows.select(
        "steam_app_id", "activity_month", "avg_players",
        (F.col("avg_players") / F.col("start_level")).alias("vs_start"),
        (F.col("activity_month") == last).alias("is_last_point"),
        (F.col("current_level") - F.col("start_level")).alias("change_players"),
        F.when(F.col("change_pct").isNotNull(), F.least(F.col("change_pct"), F.lit(CHANGE_CAP)))
        .alias("change_capped"))
