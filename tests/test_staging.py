import json

from helpers import D, T, price_doc, price_record, rows

from gamepulse.plans import staging
from gamepulse.sources import schemas


def test_hourly_reading_beats_archive_and_greater_file_wins(spark):
    live = spark.createDataFrame([
        (1, "A", 10, T(2025, 7, 1, 0, 0), "raw/a.parquet"),
        (1, "A", None, T(2025, 7, 1, 1, 0), "raw/a.parquet"),
    ], schemas.LIVE_READINGS)
    backfill = spark.createDataFrame([
        (" 1", T(2025, 7, 1, 0, 0), 20.0, "5min", T(2025, 7, 2), "b1"),
        ("1", T(2025, 7, 1, 0, 5), 2.5, "5min", T(2025, 7, 2), "b1"),
        ("1", T(2025, 7, 1, 0, 5), 7.0, "5min", T(2025, 7, 3), "b2"),
        ("x1", T(2025, 7, 1, 0, 10), 3.0, "5min", T(2025, 7, 2), "b1"),
    ], schemas.BACKFILL_READINGS)
    out = rows(staging.stage_player_readings(live, backfill), "recorded_at")
    assert [(r["recorded_at"], r["player_count"], r["data_resolution"]) for r in out] == [
        (T(2025, 7, 1, 0, 0), 10, "hourly"), (T(2025, 7, 1, 0, 5), 7, "5min")]


def test_archive_counts_round_half_away_from_zero(spark):
    live = spark.createDataFrame([], schemas.LIVE_READINGS)
    backfill = spark.createDataFrame([("1", T(2025, 7, 1, 0, 5), 2.5, "5min", T(2025, 7, 2), "b1")],
                                     schemas.BACKFILL_READINGS)
    assert rows(staging.stage_player_readings(live, backfill))[0]["player_count"] == 3


def test_price_events_prefer_real_deal_then_newer_fetch(spark):
    same_fetch = price_doc("2026-10-01T06:00:00+00:00", [
        price_record("2020-01-01T10:00:00+02:00", 0, 0.0),
        price_record("2020-01-01T10:00:00+02:00", 50, 9.99),
        price_record("2020-01-01T10:00:00+02:00", 75, 4.99),
        price_record("2020-01-02T00:00:00+00:00", 10, 17.99),
    ], "a.json")
    newer = price_doc("2026-10-02T06:00:00+00:00", [price_record("2020-01-02T00:00:00+00:00", 0, 0.0)], "b.json")
    ph = spark.createDataFrame([same_fetch, newer], schemas.PRICE_HISTORY)
    out = rows(staging.stage_price_events(ph), "event_at")
    assert [(r["event_at"], float(r["price"]), r["cut"]) for r in out] == [
        (T(2020, 1, 1, 8, 0), 4.99, 75), (T(2020, 1, 2, 0, 0), 0.0, 0)]


def test_details_newest_successful_fetch(spark):
    data = {"name": "G", "type": "game", "is_free": False, "release_date": {"date": "5 Dec, 2020",
            "coming_soon": False}, "metacritic": {"score": "tbd"}, "recommendations": {"total": 12},
            "developers": ["A", "B"], "publishers": [], "genres": [{"description": "Action"},
                                                                   {"description": "Indie"}]}
    df = spark.createDataFrame([
        (1, "2026-10-01T00:00:00+00:00", "a.json", json.dumps(data)),
        (1, "2026-10-05T00:00:00+00:00", "b.json", None),
    ], schemas.APP_DETAILS)
    (r,) = rows(staging.stage_app_details(df))
    assert r["fetched_at"] == T(2026, 10, 1)
    assert (r["metacritic_score"], r["total_recommendations"]) == (None, 12)
    assert (r["developers"], r["publishers"], r["genres"]) == ("A, B", None, "Action, Indie")


def test_critic_review_newest_version_decides_before_filters(spark):
    old = [{"_id": "r1", "language": "en-us", "npScore": 80, "Platforms": [{"name": "PC"}]},
           {"_id": "r2", "language": "en-us", "npScore": 70, "Platforms": []}]
    new = [{"_id": "r1", "language": "en-us", "npScore": None, "Platforms": [{"name": "PC"}]}]
    df = spark.createDataFrame([
        (1, "9", "2026-01-01T00:00:00+00:00", json.dumps(old)),
        (1, "9", "2026-02-01T00:00:00+00:00", json.dumps(new)),
    ], schemas.CRITIC_REVIEWS)
    out = rows(staging.stage_critic_reviews(df))
    assert [(r["review_id"], r["platform"]) for r in out] == [("r2", None)]


def test_monthly_scrape_cells(spark):
    df = spark.createDataFrame([
        (1, "Last 30 Days", "5", "-", "-", "9", T(2026, 9, 1)),
        (1, "n/a", "5", "-", "-", "9", T(2026, 9, 1)),
        (1, "August 2026", "12,345.6", "-", "+1.5%", "9", T(2026, 9, 1)),
        (1, "August 2026", "7", "+2", "-3.10%", "9", T(2026, 8, 1)),
    ], schemas.MONTHLY_SCRAPE)
    out = rows(staging.stage_monthly_scrape(df), "month_label")
    assert [(r["month_label"], r["activity_month"], r["avg_players"], r["gain"], r["gain_percent"]) for r in out] == [
        ("August 2026", D(2026, 8, 1), None, None, 1.5), ("n/a", None, 5.0, None, None)]


def test_monthly_archive_keeps_repeats(spark):
    df = spark.createDataFrame([
        ("Sep-25", "10.5", "-", "-", "20", "G", "1"), ("Sep-25", "10.5", "-", "-", "20", "G", "1"),
        ("Oct-25", "11", "0.5", "4.7", "21", "G", None),
    ], schemas.MONTHLY_ARCHIVE)
    out = rows(staging.stage_monthly_archive(df))
    assert len(out) == 2
    assert out[0]["activity_month"] == D(2025, 9, 1) and out[0]["is_first_tracked_month"] is True


def test_ingestion_log_components_and_flags(spark):
    df = spark.createDataFrame([
        ("a", T(2026, 10, 1, 5), "steam", "raw", "12", "success", 200, None, 1),
        ("b", T(2026, 10, 1, 6), "itad", "price_history", "n/a", "failure", 500, "x", 0),
        ("c", T(2026, 10, 1, 7), "Steam", "raw", "1", None, None, None, None),
    ], schemas.INGESTION_LOG)
    out = rows(staging.stage_ingestion_log(df), "log_id")
    assert [(r["component"], r["steam_app_id"], r["is_success"], r["is_failure"]) for r in out] == [
        ("hourly_player_counts", 12, True, False), ("prices", None, False, True), (None, 1, None, None)]


def test_flow_run_durations_use_whole_seconds(spark):
    df = spark.createDataFrame([
        ("r", "daily_refresh", "ingest_prices", "success", T(2026, 1, 1, 0, 0, 0, 900000),
         T(2026, 1, 1, 0, 0, 2, 100000), 1, 1, None),
        ("r", "daily_refresh", "resolve_ids", "running", T(2026, 1, 1), None, 1, None, None),
    ], schemas.STAGE_RUNS)
    out = rows(staging.stage_flow_runs(df), "stage")
    assert [(r["component"], r["duration_s"]) for r in out] == [("prices", 2), (None, None)]


def test_node_results_replay_adds_no_rows(spark):
    meta = json.dumps({"invocation_id": "i1", "generated_at": "2026-01-01T00:00:00Z",
                       "invocation_started_at": "2025-12-31T23:59:00Z"})
    newer = json.dumps({"invocation_id": "i1", "generated_at": "2026-01-01T00:05:00Z",
                        "invocation_started_at": "2025-12-31T23:59:00Z"})
    res = json.dumps([{"unique_id": "model.w.a", "status": "error", "execution_time": 1.0},
                      {"unique_id": "test.w.b", "status": "pass", "execution_time": 0.5}])
    res2 = json.dumps([{"unique_id": "model.w.a", "status": "success", "execution_time": 2.0}])
    df = spark.createDataFrame([("r1", meta, res), ("r1", meta, res), ("r1", newer, res2)], schemas.BUILD_RESULTS)
    out = rows(staging.load_node_results(df), "unique_id")
    assert [(r["unique_id"], r["resource_type"], r["status"], r["is_error"]) for r in out] == [
        ("model.w.a", "model", "success", False), ("test.w.b", "test", "pass", False)]
