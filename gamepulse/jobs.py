"""One job per report: ``job(spark, root)`` builds the warehouse over the raw folder ``root`` and
returns that report as a DataFrame (lazily; nothing is collected).

These are the entry points a scheduler or notebook calls. Defaults follow the warehouse: the
evaluation instant is 2026-11-01 00:00 UTC, which the raw data ends before.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gamepulse.plans import activity, build, monitoring, part_fingerprints, peers, provenance, quality, refresh, serving
from gamepulse.plans.scope import active_games as _active_games
from gamepulse.plans.warehouse import Warehouse
from gamepulse.session import new_work_folder, output_root
from gamepulse.streaming import jobs as streams


def _w(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse.shared(spark, root)


# ---- staging ---------------------------------------------------------------------------------
def active_games(spark: SparkSession, root: str, requested: Sequence[int] | None = None) -> DataFrame:
    return _active_games(_w(spark, root).raw.tracked_games, requested)


def stage_player_readings(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).stage_player_readings


def stage_price_events(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).stage_price_events


def stage_app_details(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).stage_app_details


def stage_user_reviews(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).stage_user_reviews


def stage_review_summary(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).stage_review_summary


def stage_critic_reviews(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).stage_critic_reviews


def stage_monthly_scrape(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).stage_monthly_scrape


def stage_monthly_archive(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).stage_monthly_archive


def stage_ingestion_log(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).stage_ingestion_log


def stage_flow_runs(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).stage_flow_runs


def load_node_results(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).node_results


# ---- marts -----------------------------------------------------------------------------------
def dim_game(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).dim_game


def fact_player_readings(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).fact_player_readings


def fact_price_events(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).fact_price_events


def fact_user_reviews(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).fact_user_reviews


def fact_critic_reviews(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).fact_critic_reviews


def daily_activity(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).daily_activity


def monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).monthly_activity


def daily_prices(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).daily_prices


def lowest_price_daily(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).lowest_price_daily


def monthly_source_agreement(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return activity.monthly_source_agreement(w.daily_activity, w.stage_monthly_scrape, w.stage_monthly_archive,
                                             w.dim_game)


def discount_episodes(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).discount_episodes


# ---- discount effect -------------------------------------------------------------------------
def discount_lift(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).discount_lift


def discount_effect(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).discount_effect


def discount_daily_index(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).discount_daily_index


def discount_typical_lift(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).discount_typical_lift


def approx_typical_lift(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).approx_typical_lift


def discount_lift_by_depth(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).discount_lift_by_depth


# ---- unusual days ----------------------------------------------------------------------------
def anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).anomaly_scores


def robust_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).robust_anomaly_scores


def market_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).market_anomalies


# ---- life after launch and health ------------------------------------------------------------
def launch_status(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).launch_status


def lifecycle_metrics(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).lifecycle_metrics


def lifecycle_recovery(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).lifecycle_recovery


def lifecycle_curve(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).lifecycle_curve


def typical_lifecycle_curve(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).typical_lifecycle_curve


def approx_typical_lifecycle_curve(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).approx_typical_lifecycle_curve


def activity_trend(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).activity_trend


def activity_health(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).activity_health


# ---- serving ---------------------------------------------------------------------------------
def busiest_latest_month(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return serving.busiest_latest_month(w.monthly_activity, w.dim_game)


def on_sale_latest_day(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return serving.on_sale_latest_day(w.daily_prices, w.dim_game)


def largest_lifts(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return serving.largest_lifts(w.discount_report, w.dim_game)


def largest_anomalies(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return serving.largest_anomalies(w.market_anomalies, w.dim_game)


def review_positivity(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return serving.review_positivity(w.fact_user_reviews, w.dim_game)


def game_lift_summary(spark: SparkSession, root: str) -> DataFrame:
    return serving.game_lift_summary(_w(spark, root).discount_report)


def depth_verdict(spark: SparkSession, root: str) -> DataFrame:
    return serving.depth_verdict(_w(spark, root).discount_lift_by_depth)


def baseline_spread(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return serving.baseline_spread(w.lifecycle_metrics, w.discount_report, w.activity_trend)


def surge_rate_by_depth(spark: SparkSession, root: str) -> DataFrame:
    return serving.surge_rate_by_depth(_w(spark, root).market_anomalies)


def headline_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return serving.headline_sensitivity(w.discount_report, w.market_anomalies)


def anomaly_summary(spark: SparkSession, root: str) -> DataFrame:
    return serving.anomaly_summary(_w(spark, root).market_anomalies)


def game_anomaly_summary(spark: SparkSession, root: str) -> DataFrame:
    return serving.game_anomaly_summary(_w(spark, root).market_anomalies)


def label_known_events(spark: SparkSession, root: str, events=()) -> DataFrame:
    return serving.label_known_events(_w(spark, root).market_anomalies, events)


def game_profile(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return serving.game_profile(w.dim_game, w.lifecycle_metrics, w.activity_health, w.monthly_activity,
                                w.fact_user_reviews)


def discount_starts(spark: SparkSession, root: str) -> DataFrame:
    return serving.discount_starts(_w(spark, root).fact_price_events)


def sentiment_by_playtime(spark: SparkSession, root: str) -> DataFrame:
    return serving.sentiment_by_playtime(_w(spark, root).fact_user_reviews)


def on_sale_comparison(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return serving.on_sale_comparison(w.daily_prices, w.daily_activity, w.dim_game)


def live_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).live_snapshot


def top_movers(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return serving.top_movers(w.live_snapshot, w.dim_game)


def feed_coverage(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return serving.feed_coverage(w.monthly_activity, w.daily_activity, w.fact_player_readings)


def reading_gaps(spark: SparkSession, root: str) -> DataFrame:
    return serving.reading_gaps(_w(spark, root).fact_player_readings)


def missing_activity_days(spark: SparkSession, root: str) -> DataFrame:
    return serving.missing_activity_days(_w(spark, root).daily_activity)


def warehouse_counts(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return serving.warehouse_counts(w.dim_game, w.monthly_activity, w.fact_player_readings, w.daily_activity,
                                    w.fact_price_events, w.daily_prices, w.fact_user_reviews)


def genre_frequency(spark: SparkSession, root: str) -> DataFrame:
    return serving.genre_frequency(_w(spark, root).dim_game)


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return serving.class_distribution(w.lifecycle_metrics, w.activity_health, w.discount_report)


def comebacks(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return serving.comebacks(w.lifecycle_recovery, w.lifecycle_metrics)


def indexed_trend(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return serving.indexed_trend(w.activity_trend, w.monthly_activity)


# ---- monitoring ------------------------------------------------------------------------------
def source_latest_data(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return monitoring.source_latest_data(w.stage_player_readings, w.stage_ingestion_log, w.stage_app_details,
                                         w.stage_user_reviews, w.stage_monthly_scrape)


def ingestion_completeness(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).ingestion_completeness


def component_health(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return monitoring.component_health(w.stage_ingestion_log, w.stage_flow_runs, w.node_results, w.as_of)


def build_history(spark: SparkSession, root: str) -> DataFrame:
    return _w(spark, root).build_history


def daily_run_matrix(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.daily_run_matrix(_w(spark, root).ingestion_completeness)


def worst_hourly_day(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return monitoring.worst_hourly_day(w.ingestion_completeness, w.as_of)


def recent_stage_runs(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.recent_stage_runs(_w(spark, root).stage_flow_runs)


def recent_builds(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.recent_builds(_w(spark, root).build_history)


def last_day_problems(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.last_day_problems(_w(spark, root).stage_ingestion_log)


def game_coverage(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return monitoring.game_coverage(
        w.raw.tracked_games, w.dim_game, w.stage_player_readings, w.stage_price_events, w.daily_prices,
        w.stage_user_reviews, w.stage_critic_reviews, w.monthly_activity, w.launch_status, w.activity_health,
        w.discount_report, w.anomaly_scores)


def freshness_gate(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return monitoring.freshness_gate(w.raw.live_readings, w.raw.stage_runs, w.as_of)


# ---- quality ---------------------------------------------------------------------------------
def data_test_suite(spark: SparkSession, root: str) -> DataFrame:
    """Run the declared tests; violating rows of each rule are written under a fresh folder."""
    return quality.run_checks(_w(spark, root).tables(), quality.default_rules(),
                              violations_to=_fresh_folder(spark, "test-violations"))


def table_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return build.fingerprint_tables(w, cutoff=w.as_of)


def fingerprint_diff(spark: SparkSession, root: str, since: dt.datetime = dt.datetime(2026, 10, 29),
                     renames: dict[str, str] | None = None) -> DataFrame:
    """What the rows that landed from ``since`` on changed: a build without them compared with one of
    everything. Both fingerprint runs are stored, so later ones can be compared with them too.

    The monitoring tables report on every run anew and are fingerprinted for the later build only.
    """
    now = _w(spark, root)
    earlier = Warehouse(spark, root, now.as_of, materialize=True, landed_before=since)
    runs = []
    for w, names in ((earlier, build.COMPARED_TABLES), (now, build.COMPARED_TABLES + build.MONITORING_TABLES)):
        run = build.fingerprint_tables(w, names)
        folder = f"{output_root(spark)}/fingerprints/{uuid.uuid4().hex}"
        run.write.parquet(folder)
        runs.append(spark.read.parquet(folder))
    return quality.diff_fingerprints(*runs, renames)


def duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    r = _w(spark, root).raw
    return quality.duplicate_audit(r.live_readings, r.backfill_readings, r.price_history, r.user_reviews,
                                   r.monthly_scrape, r.app_details)


def day_boundary_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return quality.day_boundary_sensitivity(w.market_anomalies, w.stage_player_readings)


# ---- builds ----------------------------------------------------------------------------------
def full_refresh_build(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild every warehouse table from the raw folder into the session's shared output folder."""
    return build.full_refresh_build(spark, root)


def publish_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return build.publish_snapshot(spark, root)


# ---- streaming -------------------------------------------------------------------------------
def _fresh_folder(spark: SparkSession, name: str) -> str:
    """A fresh state folder (checkpoint and change logs) for one streaming run."""
    try:
        return new_work_folder(spark, f"stream-{name}")
    except RuntimeError:
        return f"{output_root(spark)}/stream-{name}"


def stream_player_readings(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Run the readings stream over the files under ``root`` until caught up; return the staged readings."""
    job = streams.ReadingsJob(spark, state or _fresh_folder(spark, "readings"))
    job.run(root)
    return job.result()


def stream_daily_activity(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    readings = streams.ReadingsJob(spark, state or _fresh_folder(spark, "daily"))
    daily = streams.DailyActivityJob(readings, _w(spark, root).dim_game)
    readings.run(root)
    return daily.result().select("steam_app_id", "activity_date", "data_resolution", "avg_players", "max_players",
                                 "min_players", "reading_count", "completeness_ratio", "is_complete")


def stream_anomaly_scores(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    readings = streams.ReadingsJob(spark, state or _fresh_folder(spark, "anomalies"))
    scores = streams.AnomalyScoresJob(streams.DailyActivityJob(readings, _w(spark, root).dim_game))
    readings.run(root)
    return scores.result().select("steam_app_id", "activity_date", "avg_players", "baseline_days", "z_score",
                                  "score_status", "is_anomaly", "direction")


def stream_ingestion_completeness(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    job = streams.CompletenessJob(spark, state or _fresh_folder(spark, "completeness"),
                                  _w(spark, root).raw.tracked_games)
    job.run(root)
    return job.result()


def stream_discount_episodes(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    w = _w(spark, root)
    job = streams.EpisodesJob(spark, state or _fresh_folder(spark, "episodes"), w.dim_game, w.as_of_day)
    job.run(root)
    return job.result()


# ---- updates and provenance --------------------------------------------------------------------
def incremental_refresh(spark: SparkSession, root: str, since: dt.datetime = refresh.DEFAULT_SINCE,
                        refresh_id: str | None = None) -> DataFrame:
    """Bring a warehouse of what had landed before ``since`` up to date; returns what changed per table."""
    return refresh.incremental_refresh(spark, root, _fresh_folder(spark, "refresh") if refresh_id is None else None, since,
                                       refresh_id=refresh_id)


def locate_changes(spark: SparkSession, root: str, since: dt.datetime = refresh.DEFAULT_SINCE) -> DataFrame:
    """In which tables, games and months the files that landed from ``since`` on changed the warehouse."""
    folder = _fresh_folder(spark, "changes")
    before, after, _ = refresh.refreshed_builds(spark, root, folder, f"{folder}/build_results", since)
    return part_fingerprints.changed_parts(*map(part_fingerprints.stored_fingerprints, (before, after)))


def raw_record_audit(spark: SparkSession, root: str) -> DataFrame:
    """How many raw records of each source were kept, and why the others were not."""
    w = _w(spark, root)
    return provenance.raw_record_audit(w.raw, w.dim_game, output_root(spark))


def peer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Each game's retention after launch against that of games of the same genres."""
    w = _w(spark, root)
    return peers.peer_retention(w.lifecycle_curve, w.dim_game)


# ---- landing ---------------------------------------------------------------------------------
def land_raw_files(spark: SparkSession, root: str) -> DataFrame:
    """Land hourly polls as Parquet rows and price records as per-game JSON envelopes under a fresh
    folder, by source and UTC fetch date; returns what landed per source and day."""
    from pyspark.sql import functions as F

    from gamepulse.sources import collectors, schemas

    w = _w(spark, root)
    target = _fresh_folder(spark, "landing")
    polls = w.raw.live_readings.select("appid", "game_name", "player_count", "recorded_at")
    parquet_dir = collectors.land_raw(polls, target, "steam/player_counts", "recorded_at", "parquet", "appid")
    records = w.raw.price_history.select(
        F.try_to_timestamp("fetched_at_utc").alias("fetched_at"),
        F.explode(F.from_json("records", schemas.PRICE_RECORDS)).alias("r")).select("fetched_at", "r.*")
    json_dir = collectors.land_raw(records, target, "itad/price_history", "fetched_at", "json")
    rows = spark.read.parquet(parquet_dir).groupBy("fetch_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("appid").alias("games"))
    docs = spark.read.schema("steam_app_id bigint, record_count int, fetch_date date").json(json_dir).groupBy(
        "fetch_date").agg(F.sum("record_count").alias("rows"), F.count_distinct("steam_app_id").alias("games"))
    return rows.select(F.lit("steam/player_counts").alias("source"), "*").unionByName(
        docs.select(F.lit("itad/price_history").alias("source"), "*"))
