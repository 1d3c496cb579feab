"""Properties: input order does not matter, replays change nothing, and reports agree with each other."""

import random

from helpers import T, rows
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gamepulse import jobs
from gamepulse.operators.dedup import best_per_key, upsert
from gamepulse.plans import staging
from gamepulse.sources import schemas

reading = st.tuples(st.integers(1, 3), st.integers(0, 5), st.one_of(st.none(), st.integers(0, 50)),
                    st.sampled_from(["a", "b", "c"]))


@settings(max_examples=15, deadline=None)
@given(st.lists(reading, min_size=1, max_size=30), st.randoms())
def test_staged_readings_ignore_input_order_and_repeats(spark, data, rnd):
    def as_live(items):
        return spark.createDataFrame([(g, "G", c, T(2025, 1, 1, h), f) for g, h, c, f in items], schemas.LIVE_READINGS)

    empty = spark.createDataFrame([], schemas.BACKFILL_READINGS)
    base = rows(staging.stage_player_readings(as_live(data), empty), "steam_app_id", "recorded_at")
    shuffled = list(data) + rnd.sample(data, k=min(3, len(data)))
    rnd.shuffle(shuffled)
    again = rows(staging.stage_player_readings(as_live(shuffled), empty), "steam_app_id", "recorded_at")
    assert again == base


def test_best_per_key_matches_sorting(spark):
    rnd = random.Random(5)
    data = [(rnd.randint(0, 20), rnd.choice([None, rnd.randint(0, 9)]), rnd.choice("xyz")) for _ in range(400)]
    df = spark.createDataFrame(data, "k int, r int, v string")
    got = {r["k"]: (r["r"], r["v"]) for r in rows(best_per_key(df, ["k"], [F.col("r"), F.col("v")], ["r", "v"]))}
    for k in {d[0] for d in data}:
        cands = [(r, v) for kk, r, v in data if kk == k]
        best = max(cands, key=lambda c: (c[0] is not None, c[0] if c[0] is not None else 0, c[1]))
        assert got[k] == best


def test_upsert_replaces_and_replays_add_nothing(spark):
    cur = spark.createDataFrame([("r1", "a", 1), ("r1", "b", 2)], "run string, stage string, n int")
    upd = spark.createDataFrame([("r1", "b", 5), ("r2", "a", 7)], "run string, stage string, n int")
    once = upsert(cur, upd, ["run", "stage"])
    twice = upsert(once, upd, ["run", "stage"])
    assert rows(once, "run", "stage") == rows(twice, "run", "stage") == [
        {"run": "r1", "stage": "a", "n": 1}, {"run": "r1", "stage": "b", "n": 5}, {"run": "r2", "stage": "a", "n": 7}]


def test_bands_reproduce_flags(spark, data_dir):
    scores = jobs.anomaly_scores(spark, f"{data_dir}/sf0.01").where(
        (F.col("score_status") == "scored") & F.col("z_score").isNotNull())
    margin = 1e-9
    outside = (F.col("avg_players") <= F.col("band_low") * (1 + margin)) | (
        F.col("avg_players") >= F.col("band_high") * (1 - margin))
    inside = (F.col("avg_players") >= F.col("band_low") * (1 + margin)) & (
        F.col("avg_players") <= F.col("band_high") * (1 - margin))
    assert scores.where(F.col("is_anomaly") & ~outside).count() == 0
    assert scores.where(~F.col("is_anomaly") & ~inside & (F.abs(F.abs("z_score") - 3) > 1e-6)).count() == 0


def test_daily_index_reproduces_lifts(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    idx = jobs.discount_daily_index(spark, root).where(F.col("phase") == "during").groupBy(
        "steam_app_id", "episode_start").agg(F.avg("level_index").alias("mean_index"))
    lifts = jobs.discount_effect(spark, root).select("steam_app_id", "episode_start", "lift_during")
    joined = idx.join(lifts, ["steam_app_id", "episode_start"])
    assert joined.count() > 0
    assert joined.where(F.abs(F.col("mean_index") - (1 + F.col("lift_during"))) > 1e-9).count() == 0


def test_catalog_drops_blank_names(spark):
    cat = spark.createDataFrame([(1, "A"), (None, "B"), (3, " "), (4, None)], "appid long, name string")
    assert [r["steam_app_id"] for r in rows(staging.stage_catalog(cat))] == [1]
