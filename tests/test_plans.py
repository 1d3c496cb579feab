"""Plan shape guards: no pair-generating joins, and scans read only what they need."""

import pytest

from gamepulse import jobs

REPORTS = ["stage_player_readings", "daily_activity", "daily_prices", "discount_effect", "discount_daily_index",
           "discount_typical_lift", "market_anomalies", "typical_lifecycle_curve", "activity_health",
           "live_snapshot", "top_movers", "warehouse_counts", "feed_coverage", "ingestion_completeness",
           "component_health", "freshness_gate", "label_known_events", "baseline_spread"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_pair_generating_joins(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_raw_scans_prune_columns_and_push_filters(spark, data_dir):
    from gamepulse.plans import staging
    from gamepulse.sources.raw import RawTables

    raw = RawTables(spark, f"{data_dir}/sf0.001")
    plan = _plan(staging.stage_player_readings(raw.live_readings, raw.backfill_readings))
    assert "PushedFilters: [IsNotNull(player_count)]" in plan
    assert "game_name" not in plan and "ingested_at" not in plan
