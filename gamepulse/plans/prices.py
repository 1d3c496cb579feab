"""Daily prices on the main shop and the discount episodes derived from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions import day_text, md5_key
from gamepulse.operators.calendar import day_sequence
from gamepulse.operators.fill import forward_fill
from gamepulse.operators.dedup import best_per_key, spread
from gamepulse.operators.runs import tag_day_runs

MAIN_SHOP = 61
DEFAULT_AS_OF = dt.date(2026, 10, 31)
# Freshness classes of a non-zero price by days since its last change.
RECENT_DAYS, AGING_DAYS = 120, 400


def _as_of(as_of) -> Column:
    return F.lit(as_of).cast("date")


def daily_prices(events: DataFrame, dim: DataFrame, as_of=DEFAULT_AS_OF, shop: int = MAIN_SHOP,
                 rows: int | None = None) -> DataFrame:
    """One row per game and day from its first price event through ``as_of``.

    The last event of each UTC day counts (a sale that starts and ends within a day leaves no trace).
    Each of price, regular price, cut and currency carries its own last non-null value forward. The
    fill runs over event days only; each event day is then expanded into the days it stays in force,
    so no calendar is joined to the events. With ``rows``, the number of events, games are dealt over
    enough tasks for the days that their few events expand to.
    """
    day_events = events.where(F.col("shop_id") == shop).withColumn("event_day", F.to_date("event_at"))
    day_events = day_events.where(F.col("event_day") <= _as_of(as_of)).join(
        dim.select("steam_app_id"), "steam_app_id", "left_semi")
    if rows is not None:
        day_events = spread(day_events, ["steam_app_id"], rows)
    last_of_day = best_per_key(
        day_events, ["steam_app_id", "event_day"],
        rank=[F.col("event_at"), F.col("itad_game_id")],
        keep=["price", "regular_price", "cut", "currency"],
    )
    filled = forward_fill(last_of_day, ["steam_app_id"], ["event_day"],
                          ["price", "regular_price", "cut", "currency"])
    nxt = F.lead("event_day").over(Window.partitionBy("steam_app_id").orderBy("event_day"))
    in_force = filled.withColumn(
        "valid_to", F.coalesce(F.date_sub(nxt, 1), _as_of(as_of)),
    ).where(F.col("price").isNotNull())
    days = in_force.select(
        "*", F.explode(day_sequence(F.col("event_day"), F.col("valid_to"))).alias("price_date"),
    )
    since = F.datediff("price_date", "event_day")
    freshness = (F.when(F.col("price") == 0, "free").when(since <= RECENT_DAYS, "recent")
                 .when(since <= AGING_DAYS, "aging").otherwise("long_static"))
    return days.join(dim.select("steam_app_id", "game_key"), "steam_app_id").select(
        md5_key("steam_app_id", day_text("price_date")).alias("daily_price_key"),
        "game_key", "steam_app_id", "price_date", "price", "regular_price", "cut", "currency",
        F.coalesce(F.col("cut") > 0, F.lit(False)).alias("is_on_sale"),
        since.cast("int").alias("days_since_change"),
        freshness.alias("price_freshness"),
    )


def discount_episodes(prices: DataFrame, rows: int | None = None) -> DataFrame:
    """Maximal runs of consecutive on-sale days per game; a change of depth does not split a run.

    With ``rows``, the number of on-sale days, games are dealt over enough tasks: the days pack to a few bytes
    each, but are sorted several times.
    """
    sale_days = prices.where("is_on_sale").select("steam_app_id", "game_key", "price_date", "cut")
    if rows is not None:
        sale_days = spread(sale_days, ["steam_app_id"], rows)
    runs = tag_day_runs(sale_days, ["steam_app_id"], "price_date").groupBy(
        "steam_app_id", "game_key", "run_id",
    ).agg(
        F.min("price_date").alias("episode_start"),
        F.max("price_date").alias("episode_end"),
        F.count(F.lit(1)).cast("int").alias("sale_days"),
        F.max("cut").alias("max_cut"),
        F.avg("cut").alias("avg_cut"),
    )
    w = Window.partitionBy("steam_app_id").orderBy("episode_start")
    return runs.select(
        md5_key("steam_app_id", day_text("episode_start")).alias("episode_key"),
        "game_key", "steam_app_id", "episode_start", "episode_end", "sale_days", "max_cut", "avg_cut",
        F.lag("episode_end").over(w).alias("prev_episode_end"),
        F.lead("episode_start").over(w).alias("next_episode_start"),
    )


def lowest_price_daily(events: DataFrame, dim: DataFrame, as_of=DEFAULT_AS_OF, main_shop: int = MAIN_SHOP) -> DataFrame:
    """Each game's lowest price over all shops per day, who offers it, and the lowest price so far.

    A shop's price is that of its latest event up to the end of the day and holds through ``as_of``.
    Events without a price say nothing; of events at the same instant the lowest price counts. What is
    gathered per game and day is one entry per shop.
    """
    priced = events.where(F.col("price").isNotNull()).withColumn("event_day", F.to_date("event_at"))
    priced = priced.where(F.col("event_day") <= _as_of(as_of)).join(
        dim.select("steam_app_id"), "steam_app_id", "left_semi")
    last_of_day = best_per_key(priced, ["steam_app_id", "shop_id", "event_day"],
                               rank=[F.col("event_at"), -F.col("price")], keep=["price"])
    nxt = F.lead("event_day").over(Window.partitionBy("steam_app_id", "shop_id").orderBy("event_day"))
    valid_to = F.coalesce(F.date_sub(nxt, 1), _as_of(as_of))
    days = last_of_day.withColumn("valid_to", valid_to).select(
        "steam_app_id", "shop_id", "price",
        F.explode(day_sequence(F.col("event_day"), F.col("valid_to"))).alias("price_date"))
    per_day = days.groupBy("steam_app_id", "price_date").agg(
        F.min("price").alias("lowest_price"), F.count(F.lit(1)).alias("shop_count"),
        F.max(F.when(F.col("shop_id") == main_shop, F.col("price"))).alias("main_price"),
        F.sort_array(F.collect_list(F.struct("shop_id", "price"))).alias("_offers"))
    cheapest = F.filter("_offers", lambda offer: offer["price"] == F.col("lowest_price"))
    so_far = Window.partitionBy("steam_app_id").orderBy("price_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(
        "steam_app_id", "price_date", "lowest_price", F.transform(cheapest, lambda o: o["shop_id"]).alias("shops_at_lowest"),
        "shop_count", "main_price", F.min("lowest_price").over(so_far).alias("record_low"))
