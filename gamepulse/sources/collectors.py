"""Collector outputs re-aimed as Spark jobs over stored responses and files.

Live HTTP polling is not part of this library; what the collectors did with a response is: unwrap
stored API bodies, parse stored chart pages, assemble stored review pages, clean backfill CSV
exports, decide which backfills to load, resolve source identifiers, and land the results as raw
files under source and fetch date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, MapType, StringType, StructField, StructType

from gamepulse.operators.dedup import best_per_key
from gamepulse.plans.staging import FIVE_MIN
from gamepulse.sources import schemas

# ---- landing -------------------------------------------------------------------------------


def land_raw(df: DataFrame, root: str, source: str, fetched_at: str, fmt: str = "parquet",
             entity: str = "steam_app_id") -> str:
    """Append collector output under ``<root>/<source>/fetch_date=<UTC day>/``.

    ``parquet`` lands the rows as they are; ``json`` lands one envelope per entity and fetch holding
    the fetch time, source, record count and the records. Returns the landing folder.
    """
    target = f"{root.rstrip('/')}/{source}"
    day = F.to_date(F.col(fetched_at))
    if fmt == "parquet":
        df.withColumn("fetch_date", day).write.mode("append").partitionBy("fetch_date").parquet(target)
        return target
    record_cols = [c for c in df.columns if c not in (entity, fetched_at)]
    envelopes = df.groupBy(entity, fetched_at).agg(F.collect_list(F.struct(*record_cols)).alias("records"))
    envelopes.select(
        entity, F.date_format(fetched_at, "yyyy-MM-dd'T'HH:mm:ssXXX").alias("fetched_at_utc"),
        F.lit(source).alias("source"), F.size("records").alias("record_count"), "records", day.alias("fetch_date"),
    ).write.mode("append").partitionBy("fetch_date").json(target)
    return target


# ---- backfill exports ----------------------------------------------------------------------

# The archive's one known bad reading: a zero at this minute (UTC) in every export.
BAD_BACKFILL_MINUTE = "2017-12-14 01:05"


def read_backfill_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the CSV exports under ``path`` as two text cells, header lines included."""
    return (spark.read.schema("c0 string, c1 string").option("header", "false")
            .option("recursiveFileLookup", "true").csv(path)
            .withColumn("source_file", F.col("_metadata.file_path")))


def clean_backfill(lines: DataFrame, bad_minute: str = BAD_BACKFILL_MINUTE,
                   ingested_at: dt.datetime | None = None) -> DataFrame:
    """Turn per-game CSV export lines into landed 5-minute backfill rows.

    The game comes from the file name (``<id>.csv``); each file's header (trimmed, lower-cased, in
    either column order) says which cell holds the time and which the count. Times are minutes in UTC.
    A row is dropped as the known bad reading only when it is at ``bad_minute`` and zero; rows with a
    missing time or count are dropped.
    """
    def norm(c: str) -> Column:
        return F.lower(F.trim(F.col(c)))

    names = ["time", "playercount"]
    is_header = norm("c0").isin(names) & norm("c1").isin(names)
    headers = lines.where(is_header).groupBy("source_file").agg(F.max(norm("c0") == "time").alias("time_first"))
    data = lines.where(~is_header).join(headers, "source_file")
    time_text = F.trim(F.when(F.col("time_first"), F.col("c0")).otherwise(F.col("c1")))
    count = F.trim(F.when(F.col("time_first"), F.col("c1")).otherwise(F.col("c0"))).try_cast("double")
    rows = data.select(
        F.regexp_extract("source_file", r"(\d+)\.csv$", 1).alias("steam_app_id"),
        time_text.alias("_time"),
        F.try_to_timestamp(time_text, F.lit("yyyy-MM-dd HH:mm")).alias("recorded_at"),
        count.alias("player_count"), "source_file",
    )
    bad = (F.col("_time") == bad_minute) & (F.col("player_count") == 0)
    kept = rows.where(~F.coalesce(bad, F.lit(False))).where(
        F.col("recorded_at").isNotNull() & F.col("player_count").isNotNull() & (F.col("steam_app_id") != ""))
    stamp = F.lit(ingested_at).cast("timestamp") if ingested_at else F.current_timestamp()
    return kept.select("steam_app_id", "recorded_at", "player_count", F.lit(FIVE_MIN).alias("data_resolution"),
                       stamp.alias("ingested_at"), "source_file")


def plan_backfill(active: DataFrame, landed: DataFrame, available: DataFrame) -> DataFrame:
    """Per active game: 'skipped' when its backfill is already landed, else 'no_coverage' when no export
    file exists for it, else 'load'; with the number of games sharing each outcome."""
    games = active.where("is_active").select("steam_app_id")
    plan = (games.join(landed.select("steam_app_id").distinct().withColumn("_landed", F.lit(True)), "steam_app_id",
                       "left")
            .join(available.select("steam_app_id").distinct().withColumn("_file", F.lit(True)), "steam_app_id",
                  "left"))
    outcome = (F.when(F.col("_landed"), "skipped").when(F.col("_file").isNull(), "no_coverage").otherwise("load"))
    plan = plan.select("steam_app_id", outcome.alias("outcome"))
    # At most three outcomes: the per-outcome counts are a tiny table joined back by broadcast.
    counts = plan.groupBy("outcome").agg(F.count(F.lit(1)).alias("games_with_outcome"))
    return plan.join(F.broadcast(counts), "outcome").select("steam_app_id", "outcome", "games_with_outcome")


# ---- stored chart pages --------------------------------------------------------------------

# The five headers a monthly chart page's table must carry, in order.
MONTHLY_TABLE_HEADERS = ["Month", "Avg. Players", "Gain", "% Gain", "Peak Players"]
MONTHLY_CELL_COLUMNS = ["month_label", "avg_players", "gain", "gain_pct", "peak_players"]
CHALLENGE_TEXT = "Just a moment"


def _strip_tags(c: Column) -> Column:
    text = F.regexp_replace(c, r"(?s)<[^>]*>", "")
    for entity, char in [("&amp;", "&"), ("&lt;", "<"), ("&gt;", ">"), ("&nbsp;", " "), ("&#39;", "'"),
                         ("&quot;", '"')]:
        text = F.replace(text, F.lit(entity), F.lit(char))
    return F.trim(text)


def extract_html_tables(pages: DataFrame, headers: Sequence[str] = tuple(MONTHLY_TABLE_HEADERS),
                        columns: Sequence[str] = tuple(MONTHLY_CELL_COLUMNS)) -> DataFrame:
    """Cells of the one expected table of each stored page, or the page's failure.

    ``pages`` holds steam_app_id, fetched_at_utc, http_status and html. A page must hold exactly one
    table whose headers are ``headers``; a bad page fails alone (status 'failed' with the reason).
    Status 403 or challenge text marks 'blocked', 404 'not_found'. Successful pages yield one row per
    table row with text cells.
    """
    tables = F.regexp_extract_all("html", F.lit(r"(?is)<table\b.*?</table>"), 0)
    found = pages.withColumn("_tables", tables)
    first = F.get(F.col("_tables"), 0)
    head = F.transform(F.regexp_extract_all(first, F.lit(r"(?is)<th\b[^>]*>(.*?)</th>"), 1), _strip_tags)
    expected = F.array(*[F.lit(h) for h in headers])
    status = (F.when((F.col("http_status") == 403) | F.col("html").contains(CHALLENGE_TEXT), "blocked")
              .when(F.col("http_status") == 404, "not_found")
              .when(F.size("_tables") != 1, "failed").when(head != expected, "failed").otherwise("success"))
    error = F.when(status == "failed", F.when(F.size("_tables") != 1, "table_count").otherwise("table_header"))
    judged = found.select("*", status.alias("page_status"), error.alias("error"), first.alias("_table"))
    body_rows = F.regexp_extract_all("_table", F.lit(r"(?is)<tr\b[^>]*>(.*?)</tr>"), 1)
    ok = judged.where(F.col("page_status") == "success").select(
        "steam_app_id", "fetched_at_utc", "page_status", "error", F.posexplode(body_rows).alias("row_no", "_row"))
    cells = F.transform(F.regexp_extract_all("_row", F.lit(r"(?is)<td\b[^>]*>(.*?)</td>"), 1), _strip_tags)
    ok = ok.withColumn("_cells", cells).where(F.size("_cells") == len(columns))
    ok = ok.select("steam_app_id", "fetched_at_utc", "page_status", "error", "row_no",
                   *[F.col("_cells")[i].alias(c) for i, c in enumerate(columns)])
    bad = judged.where(F.col("page_status") != "success").select(
        "steam_app_id", "fetched_at_utc", "page_status", "error", F.lit(None).cast("int").alias("row_no"),
        *[F.lit(None).cast("string").alias(c) for c in columns])
    return ok.unionByName(bad)


# ---- stored API responses ------------------------------------------------------------------

DETAILS_ENVELOPE = MapType(StringType(), StructType([StructField("success", BooleanType()),
                                                     StructField("data", StringType())]))
COUNT_BODY = StructType([StructField("response", StructType([StructField("player_count", LongType()),
                                                               StructField("result", LongType())]))])
PRICE_BODY = ArrayType(StringType())
# The collector log's (source, stage) names for each response kind.
RESPONSE_LOG_NAMES = {"details": ("steam_appdetails", "ingestion"), "counts": ("steam", "raw"),
                      "prices": ("itad", "price_history")}


def unwrap_responses(responses: DataFrame, kind: str) -> DataFrame:
    """Landed records and one log row per stored response.

    ``responses`` holds steam_app_id, fetched_at_utc, http_status, body (and ``itad_game_id`` for
    prices). Details: the entry under the game's id, 'skipped' unless it reports success. Counts: the
    nested player count, which may be null. Prices: each record stamped with both ids. A body that
    does not parse, or a non-200 status, is 'failed'.
    """
    source, stage = RESPONSE_LOG_NAMES[kind]
    ok_http = F.col("http_status") == 200
    if kind == "details":
        entry = F.try_element_at(F.from_json("body", DETAILS_ENVELOPE), F.col("steam_app_id").cast("string"))
        parsed = responses.withColumn("_entry", entry)
        good = F.coalesce(F.col("_entry.success"), F.lit(False))
        record = F.when(good, F.col("_entry.data"))
        status = F.when(~ok_http, "failed").when(good, "success").otherwise("skipped")
        rows = F.when(good, 1).otherwise(0)
    elif kind == "counts":
        parsed = responses.withColumn("_body", F.from_json("body", COUNT_BODY))
        good = F.col("_body.response").isNotNull()  # a body that is no JSON has none
        record = F.when(good, F.to_json(F.struct(F.col("steam_app_id").alias("appid"),
                                                 F.col("_body.response.player_count").alias("player_count"),
                                                 F.col("fetched_at_utc").alias("recorded_at"))))
        status = F.when(~ok_http | ~good, "failed").otherwise("success")
        rows = F.when(good & ok_http, 1).otherwise(0)
    elif kind == "prices":
        parsed = responses.withColumn("_records", F.from_json("body", PRICE_BODY))
        stamped = F.transform("_records", lambda r: F.to_json(F.struct(
            F.col("steam_app_id").alias("steam_app_id"), F.col("itad_game_id").alias("itad_game_id"),
            F.get_json_object(r, "$.timestamp").alias("timestamp"),
            F.from_json(F.get_json_object(r, "$.shop"), "id int, name string").alias("shop"),
            F.from_json(F.get_json_object(r, "$.deal"), schemas.PRICE_RECORD["deal"].dataType).alias("deal"))))
        good = F.col("_records").isNotNull()
        record = F.when(good, F.concat(F.lit("["), F.array_join(stamped, ","), F.lit("]")))
        status = F.when(~ok_http | ~good, "failed").otherwise("success")
        rows = F.when(good & ok_http, F.size("_records")).otherwise(0)
    else:
        raise ValueError(f"unknown response kind {kind!r}")
    return parsed.select(
        F.lit(kind).alias("kind"), "steam_app_id", "fetched_at_utc", F.when(ok_http, record).alias("record"),
        F.lit(source).alias("source"), F.lit(stage).alias("stage"),
        F.col("steam_app_id").cast("string").alias("game_id"), status.alias("status"), "http_status",
        F.when(status == "failed", F.concat(F.lit("http "), F.col("http_status").cast("string"))).alias(
            "error_message"),
        rows.cast("int").alias("rows_affected"),
    )


# ---- stored review pages -------------------------------------------------------------------

REVIEW_PAGE = StructType([
    StructField("success", LongType()),
    StructField("query_summary", StringType()),
    StructField("cursor", StringType()),
    StructField("reviews", ArrayType(StringType())),
])
MAX_REVIEWS_PER_GAME = 1000


def assemble_review_pages(pages: DataFrame, cap: int = MAX_REVIEWS_PER_GAME) -> DataFrame:
    """One review document per game and fetch from stored response pages.

    ``pages`` holds steam_app_id, fetched_at, page_no and body. Reviews are flattened in page order,
    the author's playtimes are lifted to the review, the first ``cap`` reviews are kept and the first
    page's summary is used. An empty or unsuccessful first page makes the fetch a failure (no
    reviews, no summary) rather than a game with zero reviews.
    """
    parsed = pages.withColumn("_b", F.from_json("body", REVIEW_PAGE)).withColumn(
        "_n", F.coalesce(F.size("_b.reviews"), F.lit(0)))
    fetch = ["steam_app_id", "fetched_at"]
    # Pages of one fetch: a running count gives each page's offset (a handful of pages per fetch).
    w = Window.partitionBy(*fetch).orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    parsed = parsed.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    first_ok = (F.coalesce(F.col("_b.success"), F.lit(0)) == 1) & (F.col("_n") > 0)
    first = parsed.groupBy(*fetch).agg(F.min_by(
        F.struct(first_ok.alias("ok"), F.col("_b.query_summary").alias("summary")), "page_no").alias("_first"))
    reviews = parsed.where(F.col("_offset") < cap).select(
        *fetch, "_offset", F.posexplode("_b.reviews").alias("_pos", "_r"))
    reviews = reviews.where(F.col("_offset") + F.col("_pos") < cap)
    author = F.from_json(F.get_json_object("_r", "$.author"), "playtime_at_review int, playtime_forever int")
    lifted = reviews.select(*fetch, (F.col("_offset") + F.col("_pos")).alias("position"), F.to_json(F.struct(
        F.get_json_object("_r", "$.recommendationid").alias("recommendationid"),
        F.get_json_object("_r", "$.language").alias("language"),
        F.get_json_object("_r", "$.timestamp_created").cast("long").alias("timestamp_created"),
        F.get_json_object("_r", "$.timestamp_updated").cast("long").alias("timestamp_updated"),
        F.get_json_object("_r", "$.voted_up").cast("boolean").alias("voted_up"),
        F.get_json_object("_r", "$.votes_up").cast("int").alias("votes_up"),
        F.get_json_object("_r", "$.weighted_vote_score").alias("weighted_vote_score"),
        F.get_json_object("_r", "$.steam_purchase").cast("boolean").alias("steam_purchase"),
        F.get_json_object("_r", "$.received_for_free").cast("boolean").alias("received_for_free"),
        F.get_json_object("_r", "$.written_during_early_access").cast("boolean").alias("written_during_early_access"),
        author["playtime_at_review"].alias("playtime_at_review"),
        author["playtime_forever"].alias("playtime_forever"))).alias("review"))
    docs = lifted.groupBy(*fetch).agg(F.sort_array(F.collect_list(F.struct("position", "review"))).alias("_rs"))
    out = first.join(docs, fetch, "left")
    ok = F.col("_first.ok")
    return out.select(
        *fetch, F.when(ok, "success").otherwise("failed").alias("status"),
        F.when(ok, F.col("_first.summary")).alias("query_summary"),
        F.when(ok, F.concat(F.lit("["), F.array_join(F.transform("_rs", lambda x: x["review"]), ","),
                            F.lit("]"))).alias("reviews"),
        F.when(ok, F.size("_rs")).otherwise(0).alias("review_count"),
    )


# ---- identifier resolution -----------------------------------------------------------------

MATCHED_OVERRIDE_STATUSES = ["matched_manual", "matched_imported"]


def resolve_ids(active: DataFrame, overrides: DataFrame, lookups: DataFrame, source: str = "itad") -> DataFrame:
    """Each active game's identifier in ``source``: a manual override wins (its id counts only when its
    status is a matched one), else the stored lookup ('matched_auto', 'not_found' or 'error'); with
    the number of games per status.

    ``overrides``: steam_app_id, source, source_game_id, status. ``lookups``: steam_app_id,
    source_game_id (null when not found), status.
    """
    games = active.where("is_active").select("steam_app_id")
    ov = overrides.where(F.lower(F.trim("source")) == source).select(
        "steam_app_id", F.col("source_game_id").alias("_ov_id"), F.col("status").alias("_ov_status"))
    ov = best_per_key(ov, ["steam_app_id"], [F.col("_ov_status"), F.col("_ov_id")], ["_ov_id", "_ov_status"])
    lk = lookups.select("steam_app_id", F.col("source_game_id").alias("_lk_id"), F.col("status").alias("_lk_status"))
    joined = games.join(ov, "steam_app_id", "left").join(lk, "steam_app_id", "left")
    has_override = F.col("_ov_status").isNotNull()
    resolved = joined.select(
        "steam_app_id",
        F.when(has_override, F.when(F.col("_ov_status").isin(MATCHED_OVERRIDE_STATUSES), F.col("_ov_id")))
        .otherwise(F.when(F.col("_lk_status") == "matched_auto", F.col("_lk_id"))).alias("source_game_id"),
        F.when(has_override, F.col("_ov_status")).otherwise(F.coalesce("_lk_status", F.lit("not_found")))
        .alias("status"),
        has_override.alias("from_override"),
    )
    counts = resolved.groupBy("status").agg(F.count(F.lit(1)).alias("games_with_status"))
    # One row per distinct status: a tiny table joined back by broadcast.
    return resolved.join(counts, "status").select(
        "steam_app_id", "source_game_id", "status", "from_override", "games_with_status")
