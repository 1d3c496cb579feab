import datetime as dt
import math

import pytest
from helpers import D, rows

from gamepulse.plans import anomalies, discounts, lifecycle

FINE = "steam_app_id long, activity_date date, avg_players double"
EPISODES = ("steam_app_id long, game_key string, episode_start date, episode_end date, sale_days int, max_cut int, "
            "prev_episode_end date, next_episode_start date")


def _days(start, values, app=1):
    return [(app, start + dt.timedelta(days=i), v) for i, v in enumerate(values) if v is not None]


def _episode(spark, start, end, prev=None, nxt=None, cut=50):
    return spark.createDataFrame([(1, "k", start, end, (end - start).days + 1, cut, prev, nxt)], EPISODES)


def test_lift_and_outcome_example(spark):
    start, end = D(2021, 3, 15), D(2021, 3, 21)
    fine = spark.createDataFrame(_days(start - dt.timedelta(days=14), [100.0] * 14 + [150.0] * 7 + [130.0] * 7
                                       + [120.0] * 21), FINE)
    lifts = discounts.discount_lift(_episode(spark, start, end), fine)
    (e,) = rows(discounts.discount_effect(lifts))
    assert e["lift_during"] == pytest.approx(0.5) and e["lift_late_after"] == pytest.approx(0.2)
    assert (e["episode_status"], e["outcome"], e["is_confounded"]) == ("valid", "elevated_after", False)


def test_eleven_baseline_days_are_insufficient(spark):
    start, end = D(2021, 3, 15), D(2021, 3, 21)
    values = [None, None, None] + [100.0] * 11 + [150.0] * 7 + [120.0] * 28
    fine = spark.createDataFrame(_days(start - dt.timedelta(days=14), values), FINE)
    (e,) = rows(discounts.discount_effect(discounts.discount_lift(_episode(spark, start, end), fine)))
    assert e["episode_status"] == "insufficient_baseline"


def test_status_ladder_order(spark):
    start, end = D(2021, 3, 15), D(2021, 3, 21)
    empty = spark.createDataFrame([], FINE)
    ep = _episode(spark, start, end, prev=D(2021, 3, 5), nxt=D(2021, 4, 1))
    (e,) = rows(discounts.discount_effect(discounts.discount_lift(ep, empty)))
    assert (e["episode_status"], e["is_confounded"], e["outcome"]) == ("no_activity_data", True, None)
    fine = spark.createDataFrame(_days(start - dt.timedelta(days=14), [100.0] * 49), FINE)
    (e,) = rows(discounts.discount_effect(discounts.discount_lift(ep, fine)))
    assert e["episode_status"] == "baseline_contaminated"


def test_daily_index_reproduces_lift(spark):
    start, end = D(2021, 3, 15), D(2021, 3, 21)
    values = [100.0 + i for i in range(14)] + [150.0, 160.0, 140.0, 155.0, 170.0, 165.0, 150.0] + [120.0] * 28
    fine = spark.createDataFrame(_days(start - dt.timedelta(days=14), values), FINE)
    report = discounts.discount_report(discounts.discount_lift(_episode(spark, start, end), fine))
    idx = rows(discounts.discount_daily_index(report, fine))
    during = [r["level_index"] for r in idx if r["phase"] == "during"]
    (e,) = rows(report)
    assert sum(during) / len(during) == pytest.approx(1 + e["lift_during"])
    assert {r["phase"] for r in idx} == {"before", "during", "first_week_after", "weeks_2_4_after"}


def test_by_depth_keeps_empty_buckets(spark):
    start, end = D(2021, 3, 15), D(2021, 3, 21)
    fine = spark.createDataFrame(_days(start - dt.timedelta(days=14), [100.0] * 14 + [150.0] * 7 + [120.0] * 28),
                                 FINE)
    report = discounts.discount_report(discounts.discount_lift(_episode(spark, start, end, cut=40), fine))
    out = rows(discounts.discount_lift_by_depth(report), "bucket_order")
    assert [(r["depth_bucket"], r["episode_count"], r["few_cases"]) for r in out] == [
        ("under_50", 1, True), ("50_to_74", 0, True), ("75_or_more", 0, True)]
    assert out[2]["median_lift_during"] is None
    typical = rows(discounts.discount_typical_lift(report), "discount_group", "phase_order")
    assert [(r["discount_group"], r["phase"]) for r in typical][:4] == [
        ("all", "before"), ("all", "during"), ("all", "first_week_after"), ("all", "weeks_2_4_after")]
    assert {r["discount_group"] for r in typical} == {"all", "under_50"}


def test_anomaly_example(spark):
    start = D(2022, 1, 1)
    values = [100.0 if i % 2 == 0 else 121.0 for i in range(28)] + [200.0]
    fine = spark.createDataFrame(_days(start, values), FINE)
    last = rows(anomalies.anomaly_scores(fine), "activity_date")[-1]
    assert last["baseline_players"] == pytest.approx(110.0)
    assert last["z_score"] == pytest.approx(6.1595, abs=1e-4)
    assert (last["band_low"], last["band_high"]) == (pytest.approx(82.212, abs=1e-3), pytest.approx(147.180, abs=1e-3))
    assert (last["is_anomaly"], last["direction"], last["score_status"]) == (True, "spike", "scored")


def test_flat_baseline_is_scored_without_z(spark):
    fine = spark.createDataFrame(_days(D(2022, 1, 1), [50.0] * 30), FINE)
    last = rows(anomalies.anomaly_scores(fine), "activity_date")[-1]
    assert (last["score_status"], last["z_score"], last["is_anomaly"]) == ("scored", None, False)


def test_market_wide_needs_three_same_direction(spark):
    day = D(2022, 2, 1)
    cols = ("steam_app_id long, activity_date date, avg_players double, baseline_players double, z_score double, "
            "score_status string, is_anomaly boolean, direction string")
    scores = spark.createDataFrame([(1, day, 1.0, 1.0, 4.0, "scored", True, "spike"),
                                    (2, day, 1.0, 1.0, 3.5, "scored", True, "spike"),
                                    (3, day, 1.0, 1.0, -3.5, "scored", True, "drop")], cols)
    eps = spark.createDataFrame([], EPISODES)
    dim = spark.createDataFrame([], "steam_app_id long, release_date date")
    out = rows(anomalies.market_anomalies(scores, eps, dim), "steam_app_id")
    assert [r["is_market_wide"] for r in out] == [False, False, False]
    more = scores.unionByName(spark.createDataFrame([(4, day, 1.0, 1.0, 5.0, "scored", True, "spike")], cols))
    out = rows(anomalies.market_anomalies(more, eps, dim), "steam_app_id")
    assert [(r["market_count"], r["is_market_wide"]) for r in out] == [(3, True), (3, True), (1, False), (3, True)]


def test_robust_scores_equal_plain_scores_without_flags(spark):
    values = [100.0 + (i % 5) for i in range(60)]
    fine = spark.createDataFrame(_days(D(2022, 1, 1), values), FINE)
    plain = rows(anomalies.anomaly_scores(fine), "activity_date")
    robust = rows(anomalies.robust_anomaly_scores(fine), "activity_date")
    assert [(r["baseline_days"], r["z_score"]) for r in robust] == [
        (p["baseline_days"], pytest.approx(p["z_score"]) if p["z_score"] is not None else None) for p in plain]


def test_robust_scores_leave_flagged_days_out(spark):
    values = [100.0 if i % 2 == 0 else 121.0 for i in range(28)] + [400.0, 400.0]
    fine = spark.createDataFrame(_days(D(2022, 1, 1), values), FINE)
    plain = rows(anomalies.anomaly_scores(fine), "activity_date")[-1]
    robust = rows(anomalies.robust_anomaly_scores(fine), "activity_date")[-1]
    assert robust["is_anomaly"] and robust["baseline_days"] == 27
    assert plain["baseline_days"] == 28


MONTHLY = "steam_app_id long, activity_month date, avg_players double"
DIM = "steam_app_id long, release_date date, release_context string"


def _months(start_year, start_month, values, app=1):
    out = []
    for i, v in enumerate(values):
        y, m = divmod(start_month - 1 + i, 12)
        out.append((app, D(start_year + y, m + 1, 1), v))
    return out


@pytest.mark.parametrize("m12,pattern", [(299, "front_loaded"), (300, "gradual_decline"), (600, "sustained"),
                                         (1000, "sustained"), (1001, "growing")])
def test_lifecycle_patterns(spark, m12, pattern):
    values = [1000.0] + [500.0] * 11 + [float(m12)]
    monthly = spark.createDataFrame(_months(2020, 1, values), MONTHLY)
    dim = spark.createDataFrame([(1, D(2020, 1, 15), "original_launch")], DIM)
    status = lifecycle.launch_status(dim, monthly)
    (m,) = rows(lifecycle.lifecycle_metrics(dim, status, monthly))
    assert (m["launch_status"], m["lifecycle_pattern"], m["launch_peak"]) == ("launch_observed", pattern, 1000.0)


def test_launch_status_ladder(spark):
    monthly = spark.createDataFrame(_months(2020, 3, [5.0, 6.0]) + _months(2020, 1, [1.0], app=2)
                                    + _months(2019, 1, [1.0], app=3), MONTHLY)
    dim = spark.createDataFrame([(1, D(2020, 1, 31), None), (2, None, None), (3, D(2020, 1, 1), None),
                                 (4, D(2020, 1, 1), None)], DIM)
    out = {r["steam_app_id"]: r["launch_status"] for r in rows(lifecycle.launch_status(dim, monthly))}
    assert out == {1: "launch_not_observed", 2: "no_release_date", 3: "released_after_coverage",
                   4: "no_monthly_data"}


def test_recovery_example(spark):
    monthly = spark.createDataFrame(_months(2020, 1, [1000.0, 400.0, 800.0, 800.0, 800.0]), MONTHLY)
    dim = spark.createDataFrame([(1, D(2020, 1, 1), None)], DIM)
    status = lifecycle.launch_status(dim, monthly)
    metrics = lifecycle.lifecycle_metrics(dim, status, monthly)
    (r,) = rows(lifecycle.lifecycle_recovery(metrics, status, monthly))
    assert (r["recovery_month_index"], r["recovery_ratio"], r["had_deep_drop"]) == (4, 2.0, True)
    assert (r["lowest_players"], r["lowest_month"]) == (400.0, D(2020, 2, 1))
