"""Staging: type, clean and deduplicate each raw input.

Every staging model is idempotent: landing a file again, re-fetching a document or reordering input
changes nothing, because each keeps one row per natural key under an explicit, total order.
Documents are deduplicated before their large JSON payloads are parsed wherever the key allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions import parse_instant, parse_plain_number
from gamepulse.operators.dedup import best_per_key, latest_per_key, spread
from gamepulse.sources import schemas

HOURLY, FIVE_MIN, MONTHLY = "hourly", "5min", "monthly"


def stage_player_readings(live: DataFrame, backfill: DataFrame, rows: int | None = None) -> DataFrame:
    """One reading per (game, instant) from hourly polls and the 5-minute archive.

    Null counts are dropped; archive ids are trimmed text cast to BIGINT (unparseable ids dropped) and
    archive counts rounded half away from zero. An hourly reading beats a 5-minute one, then the
    greatest source file wins. With ``rows``, the number of raw rows, they are dealt over enough tasks, in
    order: a game's days then lie together in the written table, and are summed up in little memory.
    """
    hourly = live.where(F.col("player_count").isNotNull()).select(
        F.col("appid").alias("steam_app_id"), "recorded_at", "player_count",
        F.lit(HOURLY).alias("data_resolution"), "source_file",
    )
    archive = backfill.select(
        F.trim("steam_app_id").try_cast("bigint").alias("steam_app_id"), "recorded_at",
        F.round("player_count", 0).cast("bigint").alias("player_count"),
        "data_resolution", "source_file",
    ).where(F.col("steam_app_id").isNotNull() & F.col("player_count").isNotNull())
    readings = hourly.unionByName(archive)
    return best_readings(readings if rows is None else spread(
        readings, ["steam_app_id", "recorded_at"], rows, in_order=True))


def best_readings(readings: DataFrame) -> DataFrame:
    """One reading per game and instant; also of readings that were staged at different times."""
    return best_per_key(
        readings, ["steam_app_id", "recorded_at"],
        rank=[(F.col("data_resolution") == HOURLY).cast("int"), "source_file"],
        keep=["player_count", "data_resolution", "source_file"],
    )


def stage_price_events(price_history: DataFrame) -> DataFrame:
    """One price change per (ITAD id, shop, instant) from price-history documents.

    Each fetch repeats the whole history, so the newest fetch wins; within a fetch a real deal beats a
    'price 0, cut 0' twin, then the deepest cut, then the lowest price.
    """
    records = price_history.select(
        parse_instant("fetched_at_utc").alias("fetched_at"),
        F.explode(F.from_json("records", schemas.PRICE_RECORDS)).alias("r"),
    )
    events = records.select(
        F.col("r.steam_app_id").alias("steam_app_id"),
        F.col("r.itad_game_id").alias("itad_game_id"),
        F.col("r.shop.id").alias("shop_id"),
        F.col("r.shop.name").alias("shop_name"),
        F.col("r.deal.price.amount").alias("price"),
        F.col("r.deal.regular.amount").alias("regular_price"),
        F.col("r.deal.price.amountInt").alias("price_cents"),
        F.col("r.deal.cut").alias("cut"),
        F.col("r.deal.price.currency").alias("currency"),
        parse_instant("r.timestamp").alias("event_at"),
        "fetched_at",
    ).where(F.col("event_at").isNotNull() & F.col("itad_game_id").isNotNull() & F.col("shop_id").isNotNull())
    return best_price_events(events)


def best_price_events(events: DataFrame) -> DataFrame:
    """One change per price id, shop and instant; also of events that were staged at different times."""
    zero_twin = (F.col("price") == 0) & (F.col("cut") == 0)
    twin_rank = F.when(zero_twin.isNull(), 0).when(zero_twin, 1).otherwise(2)
    return best_per_key(
        events, ["itad_game_id", "shop_id", "event_at"],
        rank=[F.col("fetched_at"), twin_rank, F.col("cut"), -F.col("price")],
        keep=["steam_app_id", "shop_name", "price", "regular_price", "price_cents", "cut", "currency",
              "fetched_at"],
    ).select("steam_app_id", "itad_game_id", "shop_id", "shop_name", "price", "regular_price",
             "price_cents", "cut", "currency", "event_at", "fetched_at")


def _joined_or_null(arr):
    return F.when(F.size(arr) > 0, F.array_join(arr, ", "))


def stage_app_details(app_details: DataFrame) -> DataFrame:
    """The newest successful store-page document per game, flattened.

    Failed fetches (null payload) are dropped before choosing; only the chosen document is parsed.
    """
    newest = best_per_key(
        app_details.where(F.col("data").isNotNull()).withColumn("fetched_at", parse_instant("fetched_at_utc")),
        ["steam_app_id"], rank=[F.col("fetched_at"), F.col("source_file")], keep=["fetched_at", "data"],
    )
    d = F.from_json("data", schemas.APP_DETAILS_DATA)
    return newest.select("steam_app_id", "fetched_at", d.alias("d")).select(
        "steam_app_id",
        F.col("d.name").alias("name"),
        F.col("d.type").alias("app_type"),
        F.col("d.is_free").alias("is_free"),
        F.col("d.short_description").alias("short_description"),
        F.col("d.header_image").alias("header_image_url"),
        F.col("d.release_date.date").alias("release_date_raw"),
        F.col("d.release_date.coming_soon").alias("coming_soon"),
        F.col("d.metacritic.score").try_cast("int").alias("metacritic_score"),
        F.col("d.platforms.windows").alias("platform_windows"),
        F.col("d.platforms.mac").alias("platform_mac"),
        F.col("d.platforms.linux").alias("platform_linux"),
        F.col("d.recommendations.total").try_cast("int").alias("total_recommendations"),
        _joined_or_null(F.col("d.developers")).alias("developers"),
        _joined_or_null(F.col("d.publishers")).alias("publishers"),
        _joined_or_null(F.transform(F.col("d.genres"), lambda g: g["description"])).alias("genres"),
        "fetched_at",
    )


def stage_user_reviews(user_reviews: DataFrame) -> DataFrame:
    """One current row per (game, review) from fetched review pages; review text is not carried."""
    elements = user_reviews.select(
        "steam_app_id", parse_instant("fetched_at").alias("fetched_at"),
        F.explode(F.from_json("reviews", schemas.USER_REVIEWS_ARRAY)).alias("r"),
    ).where(F.col("r.recommendationid").isNotNull())
    rows = elements.select(
        "steam_app_id",
        F.col("r.recommendationid").alias("recommendation_id"),
        F.col("r.language").alias("language"),
        F.timestamp_seconds("r.timestamp_created").alias("review_created_at"),
        F.timestamp_seconds("r.timestamp_updated").alias("review_updated_at"),
        F.col("r.voted_up").alias("voted_up"),
        F.col("r.votes_up").alias("votes_up"),
        F.col("r.weighted_vote_score").try_cast("double").alias("weighted_vote_score"),
        F.col("r.steam_purchase").alias("steam_purchase"),
        F.col("r.received_for_free").alias("received_for_free"),
        F.col("r.written_during_early_access").alias("written_during_early_access"),
        F.col("r.playtime_at_review").alias("playtime_at_review"),
        F.col("r.playtime_forever").alias("playtime_forever"),
        "fetched_at",
    )
    return best_user_reviews(rows)


def best_user_reviews(reviews: DataFrame) -> DataFrame:
    """One version per game and review; also of reviews that were staged at different times."""
    return best_per_key(
        reviews, ["steam_app_id", "recommendation_id"],
        rank=[F.col("fetched_at"), F.col("review_updated_at"), F.col("playtime_forever"), F.col("votes_up"),
              F.col("weighted_vote_score"), -F.unix_micros("review_created_at"), -F.col("playtime_at_review")],
        keep=["language", "review_created_at", "review_updated_at", "voted_up", "votes_up", "weighted_vote_score",
              "steam_purchase", "received_for_free", "written_during_early_access", "playtime_at_review",
              "playtime_forever", "fetched_at"])


def stage_review_summary(user_reviews: DataFrame) -> DataFrame:
    """Newest lifetime review totals per game with the positive share in percent (2 decimals)."""
    newest = best_per_key(
        user_reviews.where(F.col("query_summary").isNotNull())
        .withColumn("fetched_at", parse_instant("fetched_at")),
        ["steam_app_id"], rank=[F.col("fetched_at"), F.col("source_file")],
        keep=["fetched_at", "query_summary"],
    )
    s = F.from_json("query_summary", schemas.REVIEW_SUMMARY)
    out = newest.select("steam_app_id", "fetched_at", s.alias("s")).select(
        "steam_app_id",
        F.col("s.total_positive").alias("total_positive"),
        F.col("s.total_negative").alias("total_negative"),
        F.col("s.total_reviews").alias("total_reviews"),
        F.col("s.review_score").alias("review_score"),
        F.col("s.review_score_desc").alias("review_score_desc"),
        "fetched_at",
    )
    share = F.try_divide(F.col("total_positive").cast("decimal(20,0)") * 100,
                         F.col("total_reviews").cast("decimal(20,0)"))
    pct = F.when(F.col("total_reviews") != 0, F.round(share, 2).cast("double"))
    return out.withColumn("positive_pct", pct).select(
        "steam_app_id", "total_positive", "total_negative", "total_reviews", "review_score",
        "review_score_desc", "positive_pct", "fetched_at")


def stage_critic_reviews(critic_reviews: DataFrame, language: str = "en-us") -> DataFrame:
    """Latest version of each critic review first, then only scored reviews in ``language``.

    The order matters: a review whose newest version lost its score is dropped even if an older
    version had one.
    """
    rows = critic_reviews.select(
        "steam_app_id", "opencritic_id", parse_instant("fetched_at_utc").alias("fetched_at"),
        F.explode(F.from_json("reviews", schemas.CRITIC_REVIEWS_ARRAY)).alias("r"),
    ).select(
        F.col("r._id").alias("review_id"),
        "steam_app_id", "opencritic_id",
        parse_instant("r.publishedDate").alias("published_at"),
        F.col("r.language").alias("language"),
        F.col("r.npScore").alias("np_score"),
        F.col("r.score").alias("score"),
        F.col("r.ScoreFormat.base").alias("score_base"),
        F.col("r.medianAtTimeOfReview").alias("median_at_review"),
        F.col("r.Outlet.id").alias("outlet_id"),
        F.col("r.Outlet.name").alias("outlet_name"),
        F.get(F.col("r.Platforms"), 0)["name"].alias("platform"),
        "fetched_at",
    )
    keep = ["steam_app_id", "opencritic_id", "published_at", "language", "np_score", "score",
            "score_base", "median_at_review", "outlet_id", "outlet_name", "platform", "fetched_at"]
    latest = best_per_key(rows, ["review_id"], rank=[F.col("fetched_at"), F.col("np_score")], keep=keep)
    return latest.where((F.col("language") == language) & F.col("np_score").isNotNull())


def stage_monthly_scrape(monthly_scrape: DataFrame) -> DataFrame:
    """Parse scraped monthly cells; newest fetch per (game, month). Bad labels keep a null month."""
    parsed = monthly_scrape.where(F.col("month_label") != "Last 30 Days").select(
        "steam_app_id", "month_label",
        F.to_date(F.try_to_timestamp("month_label", F.lit("MMMM yyyy"))).alias("activity_month"),
        parse_plain_number("avg_players").alias("avg_players"),
        parse_plain_number("gain").alias("gain"),
        parse_plain_number(F.regexp_replace("gain_pct", "%", "")).alias("gain_percent"),
        parse_plain_number("peak_players").alias("peak_players"),
        "fetched_at_utc",
        F.col("avg_players").alias("_avg_text"),
    )
    best = latest_per_key(
        parsed, ["steam_app_id", "activity_month"],
        [F.col("fetched_at_utc").desc_nulls_last(), F.col("month_label").asc_nulls_last(),
         F.col("_avg_text").asc_nulls_last()],
    )
    return best.select("steam_app_id", "month_label", "activity_month", "avg_players", "gain",
                       "gain_percent", "peak_players", "fetched_at_utc")


def stage_monthly_archive(monthly_archive: DataFrame) -> DataFrame:
    """Type the older monthly archive; no deduplication. A bad month label fails the job."""
    return monthly_archive.where(F.col("steam_appid").isNotNull()).select(
        F.col("steam_appid").cast("bigint").alias("steam_app_id"),
        F.col("name").alias("steamcharts_name"),
        F.to_date("month", "MMM-yy").alias("activity_month"),
        parse_plain_number("avg_players").alias("avg_players"),
        parse_plain_number("peak_players").alias("peak_players"),
        parse_plain_number("gain").alias("gain"),
        parse_plain_number("gain_percent").alias("gain_percent"),
        F.col("gain").eqNullSafe("-").alias("is_first_tracked_month"),
    )


# Monitored (source, stage) pairs of the collector log and their component names.
LOG_COMPONENTS = [
    ("steam", "raw", "hourly_player_counts"),
    ("itad", "price_history", "prices"),
    ("steam_appdetails", "ingestion", "app_details"),
    ("steam_reviews", "fetch_reviews", "reviews"),
    ("steamcharts", "extract_monthly", "steamcharts_monthly"),
]

# Daily flow stages and the component each one feeds.
STAGE_COMPONENTS = [
    ("ingest_prices", "prices"),
    ("ingest_app_details", "app_details"),
    ("ingest_reviews", "reviews"),
    ("ingest_steamcharts", "steamcharts_monthly"),
    ("dbt_build", "dbt_build"),
]

FAILURE_STATUSES = ["failed", "failure", "error"]


def stage_ingestion_log(log: DataFrame) -> DataFrame:
    """Type collector request rows and map monitored (source, stage) pairs to components."""
    component = F.lit(None).cast("string")
    for source, stage, name in reversed(LOG_COMPONENTS):
        component = F.when((F.col("source") == source) & (F.col("stage") == stage), name).otherwise(component)
    status = F.col("status")
    return log.select(
        F.col("run_id").alias("log_id"),
        F.col("run_timestamp").alias("logged_at"),
        F.to_date("run_timestamp").alias("logged_date_utc"),
        "source", "stage", component.alias("component"),
        F.col("game_id").try_cast("bigint").alias("steam_app_id"),
        "status",
        F.when(status.isNotNull(), status == "success").alias("is_success"),
        F.when(status.isNotNull(), status.isin(FAILURE_STATUSES)).alias("is_failure"),
        "http_status", "error_message", "rows_affected",
    )


def stage_flow_runs(stage_runs: DataFrame) -> DataFrame:
    """Type daily flow stage rows, map stages to components and compute whole-second durations."""
    component = F.lit(None).cast("string")
    for stage, name in reversed(STAGE_COMPONENTS):
        component = F.when(F.col("stage") == stage, name).otherwise(component)
    duration = (F.unix_seconds(F.date_trunc("second", "finished_at"))
                - F.unix_seconds(F.date_trunc("second", "started_at")))
    return stage_runs.select(
        "run_id", "flow_name", "stage", component.alias("component"), "status", "started_at",
        "finished_at", duration.cast("bigint").alias("duration_s"), "records_in", "records_out",
        "error_message",
    )


def load_node_results(build_results: DataFrame, not_before=None) -> DataFrame:
    """One row per (build invocation, node) from build result documents; the latest write wins.

    Replaying documents, in any order or number, yields the same rows.
    """
    docs = build_results.select(
        "run_id",
        F.from_json("metadata", schemas.BUILD_METADATA).alias("m"),
        F.from_json("results", schemas.NODE_RESULTS).alias("results"),
    )
    if not_before is not None:
        started = F.coalesce(parse_instant("m.invocation_started_at"), parse_instant("m.generated_at"))
        docs = docs.where(started >= F.lit(not_before).cast("timestamp"))
    nodes = docs.select(
        F.col("m.invocation_id").alias("invocation_id"), "run_id",
        parse_instant("m.generated_at").alias("generated_at"),
        F.explode("results").alias("r"),
    ).select(
        "invocation_id",
        F.col("r.unique_id").alias("unique_id"),
        "run_id",
        F.substring_index(F.col("r.unique_id"), ".", 1).alias("resource_type"),
        F.col("r.status").alias("status"),
        F.col("r.execution_time").alias("execution_time_s"),
        F.col("r.adapter_response.rows_affected").alias("rows_affected"),
        F.col("r.failures").alias("failures"),
        F.col("r.message").alias("message"),
        "generated_at",
    )
    keep = ["run_id", "resource_type", "status", "execution_time_s", "rows_affected", "failures",
            "message", "generated_at"]
    latest = best_per_key(nodes, ["invocation_id", "unique_id"], rank=[F.col("generated_at")], keep=keep)
    return latest.withColumn("is_error", F.col("status").isin("error", "fail"))


def stage_id_mapping(snapshots: DataFrame, overrides: DataFrame, source: str = "itad") -> DataFrame:
    """Identifier mappings per (game, source): stored lookups with errors dropped **first**, then the
    newest per game; manual overrides (source lower-cased, an empty id is null) win per (game, source).

    ``snapshots``: resolved_at_utc text and ``mappings`` (JSON text of an array of steam_app_id,
    itad_game_id, status). ``overrides``: steam_app_id, source, source_game_id, status.
    """
    lookups = snapshots.select(
        parse_instant("resolved_at_utc").alias("resolved_at"),
        F.explode(F.from_json("mappings", schemas.ID_MAPPINGS)).alias("m"),
    ).select(F.col("m.steam_app_id").alias("steam_app_id"), F.lit(source).alias("source"),
             F.col("m.itad_game_id").alias("source_game_id"), F.col("m.status").alias("status"), "resolved_at")
    newest = best_per_key(lookups.where(F.col("status") != "error"), ["steam_app_id", "source"],
                          rank=[F.col("resolved_at"), F.col("source_game_id")],
                          keep=["source_game_id", "status", "resolved_at"])
    manual = overrides.select(
        "steam_app_id", F.lower(F.trim("source")).alias("source"),
        F.when(F.trim("source_game_id") != "", F.col("source_game_id")).alias("source_game_id"),
        "status", F.lit(None).cast("timestamp").alias("resolved_at"))
    manual = best_per_key(manual, ["steam_app_id", "source"], rank=[F.col("status"), F.col("source_game_id")],
                          keep=["source_game_id", "status", "resolved_at"])
    candidates = newest.withColumn("is_override", F.lit(False)).unionByName(
        manual.withColumn("is_override", F.lit(True)))
    return best_per_key(candidates, ["steam_app_id", "source"], rank=[F.col("is_override")],
                        keep=["source_game_id", "status", "resolved_at", "is_override"])


def stage_catalog(catalog: DataFrame) -> DataFrame:
    """The store catalogue (id, name): rows with a null id or a null or blank name are dropped."""
    return catalog.select(F.col("appid").cast("bigint").alias("steam_app_id"), F.col("name")).where(
        F.col("steam_app_id").isNotNull() & F.col("name").isNotNull() & (F.trim("name") != ""))
