"""Reports that compare shops, sources, games and builds, on small cases worked out by hand."""

import random
from decimal import Decimal
from statistics import median

from pyspark.sql import functions as F

from helpers import D, T, rows

from gamepulse import jobs
from gamepulse.operators.ranks import medians_without
from gamepulse.plans import activity, prices, quality, serving


def games(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "steam_app_id bigint")


def test_lowest_price_over_shops(spark):
    events = spark.createDataFrame([
        (1, 61, "a", T(2026, 10, 1, 8), Decimal("20.00")),
        (1, 16, "a", T(2026, 10, 3, 8), Decimal("15.00")),
        (1, 16, "b", T(2026, 10, 3, 8), Decimal("16.00")),   # same instant: the lower price counts
        (1, 61, "a", T(2026, 10, 4, 8), None),               # no price: says nothing
        (1, 16, "a", T(2026, 10, 5, 1), Decimal("30.00")),
        (1, 16, "a", T(2026, 10, 5, 2), Decimal("20.00")),   # later on the same day
        (1, 61, "a", T(2026, 10, 9), Decimal("1.00")),       # after the last day
        (2, 61, "c", T(2026, 10, 1), Decimal("5.00")),       # not in scope
    ], "steam_app_id bigint, shop_id int, itad_game_id string, event_at timestamp, price decimal(10,2)")
    found = rows(prices.lowest_price_daily(events, games(spark, 1), D(2026, 10, 5)), "price_date")
    assert [(r["price_date"].day, int(r["lowest_price"]), r["shops_at_lowest"], r["shop_count"],
             int(r["main_price"]), int(r["record_low"])) for r in found] == [
        (1, 20, [61], 1, 20, 20), (2, 20, [61], 1, 20, 20), (3, 15, [16], 2, 20, 15), (4, 15, [16], 2, 20, 15),
        (5, 20, [16, 61], 2, 20, 15)]


def test_monthly_source_agreement(spark):
    daily = spark.createDataFrame([
        (1, D(2025, 1, 1), "5min", 90.0, True), (1, D(2025, 1, 2), "5min", 110.0, True),
        (1, D(2025, 1, 3), "5min", 900.0, False), (2, D(2025, 1, 1), "hourly", 7.0, True),
        (3, D(2025, 1, 1), "hourly", 7.0, True),
    ], "steam_app_id bigint, activity_date date, data_resolution string, avg_players double, is_complete boolean")
    months = "steam_app_id bigint, activity_month date, avg_players double"
    scrape = spark.createDataFrame([(1, D(2025, 1, 1), 110.0), (1, None, 5.0), (2, D(2025, 1, 1), 0.0),
                                    (9, D(2025, 1, 1), 1.0)], months)
    archive = spark.createDataFrame([(1, D(2025, 1, 1), 125.0), (1, D(2025, 1, 1), 130.0), (1, None, 5.0),
                                     (9, D(2025, 1, 1), 1.0)], months)
    found = rows(activity.monthly_source_agreement(daily, scrape, archive, games(spark, 1, 2, 3)), "steam_app_id")
    assert [tuple(r.values()) for r in found] == [
        (1, D(2025, 1, 1), 100.0, 2, None, 0, 110.0, 125.0, 1.25),
        (2, D(2025, 1, 1), None, 0, 7.0, 1, 0.0, None, None)]


def test_medians_without_one_owner_match_brute_force(spark):
    rng = random.Random(5)
    data = [("many", rng.randrange(400), float(rng.randrange(1000))) for _ in range(3000)]
    data += [("ties", rng.randrange(9), 1.0) for _ in range(500)] + [("ties", 3, None), ("ties", 3, 0.0)]
    data += [("uneven", 1, float(i)) for i in range(60)] + [("uneven", 2, 7.0), ("uneven", 3, 99.0)]
    data += [("alone", 1, 4.0), ("alone", 1, 8.0), (None, 1, 2.0), (None, 2, 3.0)]
    df = spark.createDataFrame(data, "g string, owner int, v double")
    found = {(r.g, r.owner): (r.observations, r.value_all, r.value_without)
             for r in medians_without(df, ["g"], "owner", "v").collect()}
    known = [row for row in data if row[2] is not None]
    wanted = {}
    for g, owner in {(g, owner) for g, owner, _ in known}:
        everything = [v for h, _, v in known if h == g]
        others = [v for h, o, v in known if h == g and o != owner]
        wanted[g, owner] = (len(everything) - len(others), median(everything), median(others) if others else None)
    assert found == wanted


def test_headline_sensitivity(spark):
    report = spark.createDataFrame([
        (1, "valid", False, 0.1, None), (1, "valid", False, 0.3, 0.0), (2, "valid", False, 0.5, None),
        (3, "valid", True, 9.0, 9.0), (3, "no_baseline", False, 9.0, 9.0),
    ], "steam_app_id bigint, episode_status string, is_confounded boolean, lift_during double, lift_late_after double")
    day = ("scored", True, "spike", False)
    calm = ("scored", False, None, False)
    sale = D(2025, 1, 1)
    market = spark.createDataFrame(
        [(1, sale, 75, *day), (1, sale, 75, *calm), (1, None, None, *day), (1, None, None, *calm),
         (2, sale, 50, *calm), (2, None, None, *calm), (2, None, None, *calm), (3, None, None, *day)],
        "steam_app_id bigint, episode_start date, episode_max_cut int, score_status string, is_anomaly boolean, "
        "direction string, is_market_wide boolean")
    found = {(r.figure, r.steam_app_id): (r.observations, r.value_all, r.value_without)
             for r in serving.headline_sensitivity(report, market).collect()}
    assert found.pop(("surge_ratio", 1)) == (4, (1 / 3) / (1 / 4), None)
    assert found.pop(("surge_ratio", 2)) == (3, (1 / 3) / (1 / 4), (1 / 2) / (1 / 2))
    assert found == {("lift_during", 1): (2, 0.3, 0.5), ("lift_during", 2): (1, 0.3, 0.2),
                     ("lift_late_after", 1): (1, 0.0, None)}


def test_fingerprint_diff_finds_each_kind_of_change(spark):
    run = "table_name string, rows bigint, fingerprint string"
    before = spark.createDataFrame([("same", 1, "5"), ("old_name", 2, "6"), ("gone", 3, "7"), ("grown", 4, "8"),
                                    ("edited", 5, "9")], run)
    after = spark.createDataFrame([("same", 1, "5"), ("new_name", 2, "6"), ("fresh", 0, "0"), ("grown", 5, "8"),
                                   ("edited", 5, "1")], run)
    found = quality.diff_fingerprints(before, after, {"old_name": "new_name"})
    assert {tuple(r) for r in found.collect()} == {
        ("gone", "removed", 3, None), ("fresh", "added", None, 0), ("grown", "rows", 4, 5),
        ("edited", "content", 5, 5)}
    swapped = quality.diff_fingerprints(after, before, {"new_name": "old_name"})
    assert {r.table_name: r.change for r in swapped.collect()} == {
        "gone": "added", "fresh": "removed", "grown": "rows", "edited": "content"}


def test_fingerprint_diff_of_two_builds(spark, data_dir):
    found = {r.table_name: r for r in jobs.fingerprint_diff(spark, f"{data_dir}/sf0.001").collect()}
    assert {name for name, r in found.items() if r.change == "added"} == {
        "ingestion_completeness", "stage_ingestion_log", "stage_flow_runs"}
    assert found["stage_player_readings"].rows_before < found["stage_player_readings"].rows_after
    assert "stage_monthly_archive" not in found


def test_new_reports_over_landed_data(spark, data_dir):
    folder = f"{data_dir}/odd"
    lowest = jobs.lowest_price_daily(spark, folder)
    main = jobs.daily_prices(spark, folder).select("steam_app_id", "price_date")
    assert main.join(lowest, ["steam_app_id", "price_date"], "left_anti").count() == 0
    assert lowest.where((F.col("record_low") > F.col("lowest_price")) | (F.size("shops_at_lowest") == 0)).count() == 0
    assert jobs.monthly_source_agreement(spark, folder).where("spread < 1").count() == 0
    jobs.headline_sensitivity(spark, folder).collect()
