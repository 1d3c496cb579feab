"""What became of every raw record: kept in the warehouse, or left out, and why.

Each source's records go through the same choices as in staging, but none is dropped: a record carries
its own reason to be left out and its rank among the records of its key. The outcomes follow from both.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions import parse_instant, parse_plain_number
from gamepulse.plans.staging import HOURLY
from gamepulse.sources import schemas
from gamepulse.sources.raw import RawTables

OUTCOMES = ["out_of_scope", "rejected", "kept", "superseded"]
SOURCES = ["readings", "price_events", "user_reviews", "critic_reviews", "app_details", "monthly_scrape", "monthly_archive"]


def _judged(records: DataFrame, source: str, keys: Sequence[str], order: Sequence[Column], valid: Column,
            passes: Column | None = None) -> DataFrame:
    """(source, game, outcome, record): ``outcome`` still without regard to the scope.

    Of the valid records of a key, the first in ``order`` is chosen, and kept if it also ``passes``.
    """
    fields = F.to_json(F.struct(*[F.col(name) for name in records.columns]))
    first = F.row_number().over(Window.partitionBy(*keys, "_valid").orderBy(*order)) == 1
    outcome = (F.when(~F.col("_valid"), "rejected").when(~F.col("_first"), "superseded")
               .when(F.coalesce(passes, F.lit(False)) if passes is not None else F.lit(True), "kept").otherwise("rejected"))
    return (records.withColumn("_record", fields).withColumn("_valid", F.coalesce(valid, F.lit(False)))
            .withColumn("_first", first)
            .select(F.lit(source).alias("source"), F.col("game"), outcome.alias("outcome"), F.col("_record").alias("record")))


def _down(*names: str) -> list[Column]:
    return [F.col(name).desc_nulls_last() for name in names]


def _readings(raw: RawTables) -> DataFrame:
    live = raw.live_readings.select(F.col("appid").alias("game"), "recorded_at", "player_count", F.lit(HOURLY).alias("resolution"),
                                    "source_file")
    archive = raw.backfill_readings.select(
        F.trim("steam_app_id").try_cast("bigint").alias("game"), "recorded_at",
        F.round("player_count", 0).cast("bigint").alias("player_count"), F.col("data_resolution").alias("resolution"), "source_file")
    hourly_first = (F.col("resolution") == HOURLY).desc_nulls_last()
    return _judged(live.unionByName(archive), "readings", ["game", "recorded_at"], [hourly_first, *_down("source_file", "player_count")],
                   F.col("player_count").isNotNull())


def _price_events(raw: RawTables) -> DataFrame:
    found = raw.price_history.select(parse_instant("fetched_at_utc").alias("fetched_at"), "source_file",
                                     F.explode(F.from_json("records", schemas.PRICE_RECORDS)).alias("r"))
    records = found.select(
        F.col("r.steam_app_id").cast("bigint").alias("game"), "r.itad_game_id", F.col("r.shop.id").alias("shop_id"),
        parse_instant("r.timestamp").alias("event_at"), "fetched_at", F.col("r.deal.cut").alias("cut"),
        F.col("r.deal.price.amount").alias("price"), "source_file")
    nothing = (F.col("price") == 0) & (F.col("cut") == 0)
    real_first = F.when(nothing.isNull(), 0).when(nothing, 1).otherwise(2).desc()
    keys = ["itad_game_id", "shop_id", "event_at"]
    return _judged(records, "price_events", keys,
                   [*_down("fetched_at"), real_first, *_down("cut"), F.col("price").asc_nulls_last(), *_down("game")],
                   reduce(Column.__and__, [F.col(key).isNotNull() for key in keys]))


def _user_reviews(raw: RawTables) -> DataFrame:
    found = raw.user_reviews.select(F.col("steam_app_id").alias("game"), parse_instant("fetched_at").alias("fetched_at"), "source_file",
                                    F.explode(F.from_json("reviews", schemas.USER_REVIEWS_ARRAY)).alias("r"))
    records = found.select("game", "r.recommendationid", "fetched_at", "r.timestamp_updated", "r.playtime_forever", "r.votes_up",
                           "source_file")
    return _judged(records, "user_reviews", ["game", "recommendationid"],
                   _down("fetched_at", "timestamp_updated", "playtime_forever", "votes_up"), F.col("recommendationid").isNotNull())


def _critic_reviews(raw: RawTables, language: str = "en-us") -> DataFrame:
    found = raw.critic_reviews.select(F.col("steam_app_id").alias("game"), parse_instant("fetched_at_utc").alias("fetched_at"),
                                      F.explode(F.from_json("reviews", schemas.CRITIC_REVIEWS_ARRAY)).alias("r"))
    records = found.select("game", F.col("r._id").alias("review_id"), "fetched_at", "r.language", "r.npScore")
    return _judged(records, "critic_reviews", ["review_id"], _down("fetched_at", "npScore", "game"), F.lit(True),
                   (F.col("language") == language) & F.col("npScore").isNotNull())


def _app_details(raw: RawTables) -> DataFrame:
    records = raw.app_details.select(F.col("steam_app_id").alias("game"), parse_instant("fetched_at_utc").alias("fetched_at"),
                                     "source_file", F.col("data").isNotNull().alias("succeeded"))
    return _judged(records, "app_details", ["game"], _down("fetched_at", "source_file"), F.col("succeeded"))


def _months(raw: RawTables) -> DataFrame:
    """Rows of both monthly sources compete for a game's month; the scrape wins."""
    month = F.to_date(F.try_to_timestamp("month_label", F.lit("MMMM yyyy")))
    scrape = raw.monthly_scrape.select(
        F.lit("monthly_scrape").alias("table"), F.col("steam_app_id").alias("game"), F.col("month_label").alias("label"),
        F.when(F.col("month_label") != "Last 30 Days", month).alias("month"), "fetched_at_utc", F.col("avg_players").alias("players"))
    archive = raw.monthly_archive.select(
        F.lit("monthly_archive").alias("table"), F.col("steam_appid").try_cast("bigint").alias("game"), F.col("month").alias("label"),
        F.to_date(F.try_to_timestamp("month", F.lit("MMM-yy"))).alias("month"),
        F.lit(None).cast("timestamp").alias("fetched_at_utc"), F.col("avg_players").alias("players"))
    order = [F.col("table").desc(), *_down("fetched_at_utc"),
             F.when(F.col("table") == "monthly_archive", parse_plain_number("players")).asc_nulls_last(), F.col("players").asc_nulls_last()]
    judged = _judged(scrape.unionByName(archive), "monthly", ["game", "month"], order, F.col("month").isNotNull())
    return judged.withColumn("source", F.get_json_object("record", "$.table"))


def record_outcomes(raw: RawTables, dim: DataFrame) -> DataFrame:
    """(source, outcome, game, record) for every raw record; ``record`` holds what identifies and ranks it, as JSON."""
    parts = [part(raw) for part in (_readings, _price_events, _user_reviews, _critic_reviews, _app_details, _months)]
    scope = dim.select(F.col("steam_app_id").alias("game"), F.lit(True).alias("_in_scope"))
    return reduce(DataFrame.unionByName, parts).join(scope, "game", "left").select(
        "source", F.when(F.col("_in_scope"), F.col("outcome")).otherwise("out_of_scope").alias("outcome"), "game", "record")


def raw_record_audit(raw: RawTables, dim: DataFrame, folder: str) -> DataFrame:
    """How many records of each source had which outcome; zeros included.

    All records are written once, by outcome, to a new folder in ``folder``. Those left out are there
    with their contents, for example under ``outcome=rejected``; those kept are only counted.
    """
    target = f"{folder.rstrip('/')}/record-outcomes-{uuid.uuid4().hex[:12]}"
    left_out = F.col("outcome") != "kept"
    record_outcomes(raw, dim).withColumns({name: F.when(left_out, F.col(name)) for name in ("game", "record")}).write.partitionBy(
        "outcome").parquet(target)
    spark = dim.sparkSession
    written = spark.read.schema("source string, game bigint, record string, outcome string").parquet(target)
    every = spark.createDataFrame([(source, outcome) for source in SOURCES for outcome in OUTCOMES], "source string, outcome string")
    return every.join(written.groupBy("source", "outcome").agg(F.count("*").alias("records")), ["source", "outcome"], "left").fillna(
        0, ["records"])
