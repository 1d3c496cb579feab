"""Reports checked against brute force computed in Python, exact round trips,
or the batch model they must equal."""

import math
import statistics

import pytest
from pyspark.sql import functions as F

from gamepulse import jobs
from gamepulse.plans.build import LAYERS, open_current_build


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def medium(data_dir):
    return f"{data_dir}/sf0.01"


def _within_rank(value, values, tolerance_share=0.01):
    ordered = sorted(values)
    n = len(ordered)
    tol = max(1, math.ceil(tolerance_share * n))
    middle = (n - 1) / 2
    ranks = [i for i, v in enumerate(ordered) if v == value]
    return any(abs(r - middle) <= tol for r in ranks)


def test_approximate_curve_medians_are_near_the_middle(spark, medium):
    curve = jobs.lifecycle_curve(spark, medium).where(F.col("is_settled") & F.col("retention").isNotNull())
    by_month = {}
    for r in curve.collect():
        by_month.setdefault(r["month_index"], []).append(r["retention"])
    approx = {r["month_index"]: r for r in jobs.approx_typical_lifecycle_curve(spark, medium).collect()}
    exact = {r["month_index"]: r for r in jobs.typical_lifecycle_curve(spark, medium).collect()}
    assert set(approx) == set(exact) == set(by_month)
    for m, values in by_month.items():
        assert _within_rank(approx[m]["median_retention"], values)
        assert exact[m]["median_retention"] == pytest.approx(statistics.median(values))
        assert approx[m]["game_count"] == exact[m]["game_count"] == len(values)


def test_streams_equal_their_batch_models(spark, small):
    pairs = [(jobs.stream_player_readings, jobs.stage_player_readings),
             (jobs.stream_daily_activity, jobs.daily_activity),
             (jobs.stream_anomaly_scores, jobs.anomaly_scores),
             (jobs.stream_ingestion_completeness, jobs.ingestion_completeness),
             (jobs.stream_discount_episodes, jobs.discount_episodes)]
    for stream, batch in pairs:
        s = stream(spark, small)
        b = batch(spark, small).select(*s.columns)
        assert s.exceptAll(b).count() == 0 and b.exceptAll(s).count() == 0, stream.__name__


def test_build_rows_equal_the_queries(spark, small):
    built = {r["table_name"]: (r["layer"], r["rows"]) for r in jobs.full_refresh_build(spark, small).collect()}
    assert set(built) == {name for _, names in LAYERS for name in names}
    for name, (layer, n) in built.items():
        assert getattr(jobs, name)(spark, small).count() == n, name
    assert set(open_current_build(spark)) == set(built)
    assert spark.sql("SELECT count(*) FROM activity_health").first()[0] == built["activity_health"][1]


def test_snapshot_keeps_private_and_bulky_rows_out(spark, small):
    out = {r["table_name"]: r["rows"] for r in jobs.publish_snapshot(spark, small).collect()}
    readings = jobs.fact_player_readings(spark, small)
    assert out["fact_player_readings"] == readings.where(F.col("data_resolution") != "5min").count()
    assert out["fact_user_reviews"] == jobs.fact_user_reviews(spark, small).count()
    assert len(out) == 18


def test_landing_round_trip(spark, small):
    from gamepulse.sources.raw import RawTables

    landed = {(r["source"], r["fetch_date"]): r["rows"] for r in jobs.land_raw_files(spark, small).collect()}
    live = RawTables(spark, small).live_readings.groupBy(F.to_date("recorded_at").alias("d")).count().collect()
    for r in live:
        assert landed[("steam/player_counts", r["d"])] == r["count"]


def test_day_boundary_bands_by_brute_force(spark, medium):
    flagged = jobs.market_anomalies(spark, medium).where("is_anomaly").toPandas()
    readings = jobs.stage_player_readings(spark, medium).where(F.col("data_resolution") == "5min").select(
        "steam_app_id", F.to_date(F.from_utc_timestamp("recorded_at", "Europe/Berlin")).alias("d"),
        "player_count").toPandas()
    local = readings.groupby(["steam_app_id", "d"])["player_count"].mean().to_dict()
    bands = {"under_2pct": 0, "2_to_10pct": 0, "over_10pct": 0}
    for _, r in flagged.iterrows():
        mean = local.get((r["steam_app_id"], r["activity_date"]))
        if mean is None:
            continue
        shift = abs(mean / r["avg_players"] - 1)
        bands["under_2pct" if shift < 0.02 else "2_to_10pct" if shift <= 0.10 else "over_10pct"] += 1
    got = {r["band"]: r["flagged_days"] for r in jobs.day_boundary_sensitivity(spark, medium).collect()}
    assert got == bands


def test_class_distribution_and_profile_by_brute_force(spark, medium):
    metrics = jobs.lifecycle_metrics(spark, medium).toPandas()
    dist = {(r["family"], r["class"]): r["count"] for r in jobs.class_distribution(spark, medium).collect()}
    patterns = metrics["lifecycle_pattern"].dropna().value_counts().to_dict()
    for cls in ["front_loaded", "gradual_decline", "sustained", "growing", "insufficient_history"]:
        assert dist[("lifecycle_pattern", cls)] == patterns.get(cls, 0)
    monthly = jobs.monthly_activity(spark, medium).where(F.col("avg_players").isNotNull()).toPandas()
    for r in jobs.game_profile(spark, medium).collect():
        rows = monthly[monthly.steam_app_id == r["steam_app_id"]]
        if rows.empty:
            assert r["busiest_month"] is None
            continue
        top = rows.sort_values(["avg_players", "activity_month"], ascending=[False, True]).iloc[0]
        assert (r["busiest_month"], r["busiest_avg"]) == (top["activity_month"], top["avg_players"])
        last = rows.sort_values("activity_month").iloc[-1]
        assert (r["latest_month"], r["latest_avg"]) == (last["activity_month"], last["avg_players"])


def test_warehouse_counts_by_brute_force(spark, medium):
    (c,) = jobs.warehouse_counts(spark, medium).collect()
    dim = jobs.dim_game(spark, medium).toPandas()
    monthly = jobs.monthly_activity(spark, medium).where(F.col("avg_players").isNotNull()).toPandas()
    assert c["games"] == len(dim)
    lacking = sorted(dim[~dim.steam_app_id.isin(monthly.steam_app_id)]["name"].tolist())
    assert c["games_without_monthly"] == lacking
    assert c["price_changes"] == jobs.fact_price_events(spark, medium).count()


def test_baseline_spread_by_brute_force(spark, medium):
    starts = jobs.activity_trend(spark, medium).where(F.col("start_level").isNotNull()).toPandas()
    (row,) = [r for r in jobs.baseline_spread(spark, medium).collect() if r["family"] == "health_start"]
    items = sorted(zip(starts.start_level, starts.steam_app_id))
    assert (row["lowest_value"], row["lowest_app_id"]) == items[0]
    assert row["median_value"] == pytest.approx(statistics.median(starts.start_level))
    assert row["middle_app_id"] == items[(len(items) - 1) // 2][1]


def test_approximate_lift_medians_are_near_the_middle(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    effect = jobs.discount_lift(spark, root).join(
        jobs.discount_effect(spark, root).select("steam_app_id", "episode_start", "episode_status", "is_confounded"),
        ["steam_app_id", "episode_start"]).where((F.col("episode_status") == "valid") & ~F.col("is_confounded"))
    clean = effect.collect()
    groups = {"all": clean, "75_or_more": [r for r in clean if r["max_cut"] >= 75],
              "under_50": [r for r in clean if r["max_cut"] < 50]}
    columns = {"during": "lift_during", "first_week_after": "lift_early_after", "weeks_2_4_after": "lift_late_after"}
    approx = jobs.approx_typical_lift(spark, root).collect()
    exact = {(r["discount_group"], r["phase"]): r for r in jobs.discount_typical_lift(spark, root).collect()}
    assert approx and {(r["discount_group"], r["phase"]) for r in approx} == set(exact)
    for r in approx:
        members = groups[r["discount_group"]]
        assert r["episode_count"] == len(members) == exact[(r["discount_group"], r["phase"])]["episode_count"]
        if r["phase"] == "before":
            assert r["median_lift"] == 0.0
            continue
        values = [m[columns[r["phase"]]] for m in members if m[columns[r["phase"]]] is not None]
        assert _within_rank(r["median_lift"], values)
        assert exact[(r["discount_group"], r["phase"])]["median_lift"] == pytest.approx(statistics.median(values))
