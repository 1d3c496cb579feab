"""Incremental refreshes against full builds, and what becomes of raw records and peers."""

import datetime as dt
from collections import Counter
from statistics import median

import pytest
from pyspark.sql import functions as F

from gamepulse.plans import peers, provenance, refresh
from gamepulse.plans.warehouse import Warehouse
from gamepulse.session import new_work_folder
from gamepulse.sources.raw import RawTables, land_arrivals


def differences(spark, old, new, names=refresh.REFRESHED_TABLES):
    counts = {name: refresh.table_changes(old(name), new(name), refresh.TABLE_KEYS[name]).first() for name in names}
    return {name: tuple(row)[:3] for name, row in counts.items() if any(tuple(row)[:3])}


def test_refresh_resumes_after_a_stop_and_equals_a_full_build(spark, data_dir, monkeypatch):
    root, target = f"{data_dir}/sf0.001", new_work_folder(spark, "refresh")

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as stopped:
        stopped.setattr(refresh, "table_changes", stop)
        with pytest.raises(InterruptedError):
            refresh.incremental_refresh(spark, root, target, refresh_id="r1")
    changes = refresh.incremental_refresh(spark, root, target, refresh_id="r1").collect()
    assert {row["table_name"] for row in changes} == set(refresh.REFRESHED_TABLES)
    assert sum(row["rows_added"] for row in changes) > 0
    full = Warehouse.shared(spark, root)
    assert not differences(spark, lambda name: getattr(full, name), spark.table)
    assert spark.table("build_history").where("invocation_id = 'r1'").first()["models_ok"] == len(refresh.REFRESHED_TABLES)


def test_landing_the_same_files_again_changes_no_row(spark, data_dir):
    root, folder = f"{data_dir}/sf0.001", new_work_folder(spark, "again")
    before = Warehouse.shared(spark, root)
    land_arrivals(RawTables(spark, root), dt.datetime(2026, 10, 1), f"{folder}/landed")
    after = refresh.RefreshedWarehouse(before, f"{folder}/landed", f"{folder}/after", f"{folder}/build_results")
    assert after.raw.arrived("live_readings").count() > 0
    assert not differences(spark, lambda name: getattr(before, name), lambda name: getattr(after, name))


def test_table_changes_count_rows_by_key(spark):
    columns = "id int, name string, value double"
    old = spark.createDataFrame([(1, "a", 1.0), (2, None, 2.0), (3, "c", None), (4, "d", 4.0)], columns)
    new = spark.createDataFrame([(1, "a", 1.0 + 1e-12), (2, None, 2.1), (3, "c", None), (5, "e", 5.0)], columns)
    assert tuple(refresh.table_changes(old, new, ["id"]).first()) == (1, 1, 1, 4)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_outcomes_of_raw_records_add_up(spark, data_dir, scale):
    w = Warehouse.shared(spark, f"{data_dir}/{scale}")
    found = {(row["source"], row["outcome"]): row["records"] for row in
             provenance.raw_record_audit(w.raw, w.dim_game, new_work_folder(spark, "audit")).collect()}
    assert set(found) == {(source, outcome) for source in provenance.SOURCES for outcome in provenance.OUTCOMES}
    totals = Counter()
    for (source, _), records in found.items():
        totals[source] += records
    assert totals["readings"] == w.raw.live_readings.count() + w.raw.backfill_readings.count()
    assert totals["monthly_archive"] == w.raw.monthly_archive.count()
    assert totals["price_events"] == w.raw.price_history.agg(F.sum("record_count")).first()[0]
    supplied = {"readings": w.fact_player_readings, "price_events": w.fact_price_events, "user_reviews": w.fact_user_reviews,
                "critic_reviews": w.fact_critic_reviews, "app_details": w.dim_game,
                "monthly_scrape": w.monthly_activity.where("source = 'scrape'"),
                "monthly_archive": w.monthly_activity.where("source = 'archive'")}
    assert {source: found[source, "kept"] for source in supplied} == {source: table.count() for source, table in supplied.items()}


def test_peers_share_a_genre_and_leave_out_the_game_itself(spark):
    genres = {1: "Action, Indie", 2: " Indie ,,Action", 3: "Action", 4: "Action,Puzzle", 5: None, 6: "Racing", 7: "Action", 8: "action"}
    dim = spark.createDataFrame(list(genres.items()), "steam_app_id long, genres string")
    retention = {1: 0.6, 2: 0.2, 3: 0.4, 4: 0.9, 5: 0.5, 6: 0.3, 7: 0.7, 8: 0.1}
    rows = [(game, month, value / (month + 1), game != 7) for game, value in retention.items() for month in (0, 1)
            if (game, month) != (3, 1)]
    curve = spark.createDataFrame(rows, "steam_app_id long, month_index int, retention double, is_settled boolean")
    sets = {game: {part.strip() for part in (text or "").split(",")} - {""} for game, text in genres.items()}
    found = {(row["steam_app_id"], row["month_index"]): row for row in peers.peer_retention(curve, dim).collect()}
    assert len(found) == len(rows)
    for game, month, value, _ in rows:
        others = [own for other, at, own, settled in rows if at == month and settled and other != game and sets[other] & sets[game]]
        row, middle = found[game, month], median(others) if others else None
        assert (row["retention"], row["peer_count"]) == (value, len(others))
        assert row["peer_median"] == pytest.approx(middle) and row["vs_peers"] == (pytest.approx(value / middle) if middle else None)


def test_compared_rows_are_shuffled_without_their_texts(spark):
    schema = "id long, a int, b int, text string, score double"
    old = spark.createDataFrame([(1, None, 5, "x", 1.0), (2, 1, 1, "same", 2.0), (3, 1, 1, None, 3.0), (4, 1, 1, "gone", 4.0)], schema)
    new = spark.createDataFrame([(1, 5, None, "x", 1.0), (2, 1, 1, "same", 2.0 + 1e-12), (3, 1, 1, "", 3.0), (5, 1, 1, "new", None)], schema)
    changes = refresh.table_changes(old, new, ["id"])
    assert tuple(changes.first()) == (1, 1, 2, 4)
    side = next(line for line in changes._jdf.queryExecution().optimizedPlan().toString().splitlines() if "xxhash64" in line)
    assert "struct(score, score" in side
