"""Explicit schemas of every raw input and of the JSON payloads inside them.

Raw inputs are never read with schema inference: inference over many documents is slow, can run out
of memory, and loses the UTC offsets of timestamp text. Payload fields whose text is not reliably
typed (scores such as 'tbd', vote weights, timestamps with offsets) are read as strings and cast
leniently during staging.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MONEY = DecimalType(10, 2)
SCORE = DecimalType(18, 3)

# ---- landed tables -------------------------------------------------------------------------

TRACKED_GAMES = _struct(
    ("steam_app_id", LongType()), ("game_name", StringType()), ("is_active", StringType()),
    ("release_context", StringType()), ("context_note", StringType()),
)

LIVE_READINGS = _struct(
    ("appid", LongType()), ("game_name", StringType()), ("player_count", LongType()),
    ("recorded_at", TimestampType()), ("source_file", StringType()),
)

BACKFILL_READINGS = _struct(
    ("steam_app_id", StringType()), ("recorded_at", TimestampType()), ("player_count", DoubleType()),
    ("data_resolution", StringType()), ("ingested_at", TimestampType()), ("source_file", StringType()),
)

PRICE_HISTORY = _struct(
    ("source_file", StringType()), ("fetched_at_utc", StringType()), ("record_count", IntegerType()),
    ("records", StringType()),
)

APP_DETAILS = _struct(
    ("steam_app_id", LongType()), ("fetched_at_utc", StringType()), ("source_file", StringType()),
    ("data", StringType()),
)

USER_REVIEWS = _struct(
    ("steam_app_id", LongType()), ("fetched_at", StringType()), ("source_file", StringType()),
    ("query_summary", StringType()), ("reviews", StringType()),
)

CRITIC_REVIEWS = _struct(
    ("steam_app_id", LongType()), ("opencritic_id", StringType()), ("fetched_at_utc", StringType()),
    ("reviews", StringType()),
)

MONTHLY_SCRAPE = _struct(
    ("steam_app_id", LongType()), ("month_label", StringType()), ("avg_players", StringType()),
    ("gain", StringType()), ("gain_pct", StringType()), ("peak_players", StringType()),
    ("fetched_at_utc", TimestampType()),
)

MONTHLY_ARCHIVE = _struct(
    ("month", StringType()), ("avg_players", StringType()), ("gain", StringType()),
    ("gain_percent", StringType()), ("peak_players", StringType()), ("name", StringType()),
    ("steam_appid", StringType()),
)

INGESTION_LOG = _struct(
    ("run_id", StringType()), ("run_timestamp", TimestampType()), ("source", StringType()),
    ("stage", StringType()), ("game_id", StringType()), ("status", StringType()),
    ("http_status", IntegerType()), ("error_message", StringType()), ("rows_affected", IntegerType()),
)

STAGE_RUNS = _struct(
    ("run_id", StringType()), ("flow_name", StringType()), ("stage", StringType()),
    ("status", StringType()), ("started_at", TimestampType()), ("finished_at", TimestampType()),
    ("records_in", IntegerType()), ("records_out", IntegerType()), ("error_message", StringType()),
)

BUILD_RESULTS = _struct(
    ("run_id", StringType()), ("metadata", StringType()), ("results", StringType()),
)

RAW_TABLES: dict[str, StructType] = {
    "tracked_games": TRACKED_GAMES,
    "live_readings": LIVE_READINGS,
    "backfill_readings": BACKFILL_READINGS,
    "price_history": PRICE_HISTORY,
    "app_details": APP_DETAILS,
    "user_reviews": USER_REVIEWS,
    "critic_reviews": CRITIC_REVIEWS,
    "monthly_scrape": MONTHLY_SCRAPE,
    "monthly_archive": MONTHLY_ARCHIVE,
    "ingestion_log": INGESTION_LOG,
    "stage_runs": STAGE_RUNS,
    "build_results": BUILD_RESULTS,
}

# ---- JSON payloads -------------------------------------------------------------------------

PRICE_RECORD = _struct(
    ("steam_app_id", LongType()),
    ("itad_game_id", StringType()),
    ("timestamp", StringType()),
    ("shop", _struct(("id", IntegerType()), ("name", StringType()))),
    ("deal", _struct(
        ("cut", IntegerType()),
        ("price", _struct(("amount", MONEY), ("amountInt", IntegerType()), ("currency", StringType()))),
        ("regular", _struct(("amount", MONEY), ("amountInt", IntegerType()))),
    )),
)
PRICE_RECORDS = ArrayType(PRICE_RECORD)

APP_DETAILS_DATA = _struct(
    ("name", StringType()),
    ("type", StringType()),
    ("is_free", BooleanType()),
    ("short_description", StringType()),
    ("header_image", StringType()),
    ("release_date", _struct(("date", StringType()), ("coming_soon", BooleanType()))),
    ("metacritic", _struct(("score", StringType()))),
    ("platforms", _struct(("windows", BooleanType()), ("mac", BooleanType()), ("linux", BooleanType()))),
    ("recommendations", _struct(("total", StringType()))),
    ("developers", ArrayType(StringType())),
    ("publishers", ArrayType(StringType())),
    ("genres", ArrayType(_struct(("description", StringType())))),
)

REVIEW_SUMMARY = _struct(
    ("total_positive", IntegerType()), ("total_negative", IntegerType()),
    ("total_reviews", IntegerType()), ("review_score", IntegerType()),
    ("review_score_desc", StringType()),
)

USER_REVIEW = _struct(
    ("recommendationid", StringType()),
    ("language", StringType()),
    ("review", StringType()),
    ("timestamp_created", LongType()),
    ("timestamp_updated", LongType()),
    ("voted_up", BooleanType()),
    ("votes_up", IntegerType()),
    ("votes_funny", IntegerType()),
    ("weighted_vote_score", StringType()),
    ("comment_count", IntegerType()),
    ("steam_purchase", BooleanType()),
    ("received_for_free", BooleanType()),
    ("written_during_early_access", BooleanType()),
    ("playtime_at_review", IntegerType()),
    ("playtime_forever", IntegerType()),
)
USER_REVIEWS_ARRAY = ArrayType(USER_REVIEW)

CRITIC_REVIEW = _struct(
    ("_id", StringType()),
    ("game", _struct(("id", IntegerType()))),
    ("publishedDate", StringType()),
    ("language", StringType()),
    ("npScore", SCORE),
    ("score", SCORE),
    ("ScoreFormat", _struct(("base", SCORE))),
    ("medianAtTimeOfReview", SCORE),
    ("Outlet", _struct(("id", IntegerType()), ("name", StringType()))),
    ("Platforms", ArrayType(_struct(("name", StringType())))),
)
CRITIC_REVIEWS_ARRAY = ArrayType(CRITIC_REVIEW)

BUILD_METADATA = _struct(
    ("invocation_id", StringType()), ("generated_at", StringType()),
    ("invocation_started_at", StringType()),
)

NODE_RESULT = _struct(
    ("unique_id", StringType()), ("status", StringType()), ("execution_time", DoubleType()),
    ("failures", IntegerType()), ("message", StringType()),
    ("adapter_response", _struct(("rows_affected", IntegerType()))),
)
NODE_RESULTS = ArrayType(NODE_RESULT)


_SIMPLE_TYPES = {"bigint": LongType, "long": LongType, "int": IntegerType, "string": StringType,
                 "double": DoubleType, "boolean": BooleanType, "timestamp": TimestampType}


def flat_schema(ddl: str) -> StructType:
    """A flat schema from 'name type, ...' text, usable before any session exists."""
    from pyspark.sql.types import DateType

    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        dtype = DateType() if type_name == "date" else _SIMPLE_TYPES[type_name]()
        fields.append(StructField(name, dtype, True))
    return StructType(fields)

ID_MAPPINGS = ArrayType(_struct(("steam_app_id", LongType()), ("itad_game_id", StringType()),
                                ("status", StringType())))
