from decimal import Decimal

from helpers import D, T, rows

from gamepulse.plans import activity, prices


def _dim(spark, ids=(1,)):
    return spark.createDataFrame([(i, f"k{i}", None) for i in ids], "steam_app_id long, game_key string, release_date date")


def _readings(spark, n, resolution, day=D(2025, 1, 1)):
    step = 5 if resolution == "5min" else 60
    base = T(day.year, day.month, day.day)
    import datetime as dt
    data = [(1, base + dt.timedelta(minutes=step * i), 10, resolution, "f") for i in range(n)]
    return spark.createDataFrame(data, "steam_app_id long, recorded_at timestamp, player_count long, "
                                       "data_resolution string, source_file string")


def test_completeness_thresholds(spark):
    cases = {(230, "5min"): False, (231, "5min"): True, (19, "hourly"): False, (20, "hourly"): True}
    for (n, res), complete in cases.items():
        (r,) = rows(activity.daily_activity(_readings(spark, n, res), _dim(spark)))
        assert r["is_complete"] is complete, (n, res)
        assert r["reading_count"] == n
    (r,) = rows(activity.daily_activity(_readings(spark, 231, "5min"), _dim(spark)))
    assert r["completeness_ratio"] == 0.8021 and r["expected_readings"] == 288


def test_monthly_scrape_beats_archive_even_with_nulls(spark):
    cols = "steam_app_id long, activity_month date, avg_players double, peak_players double, gain double, " \
           "gain_percent double"
    scrape = spark.createDataFrame([(1, D(2020, 1, 1), None, None, None, None)], cols)
    archive = spark.createDataFrame([(1, D(2020, 1, 1), 5.0, 6.0, None, None), (1, D(2020, 2, 1), 9.0, 1.0, 1.0, 1.0),
                                     (1, D(2020, 2, 1), 8.0, 1.0, 1.0, 1.0), (1, D(2020, 2, 1), None, 1.0, 1.0, 1.0)],
                                    cols)
    out = rows(activity.monthly_activity(scrape, archive, _dim(spark)), "activity_month")
    assert [(r["source"], r["avg_players"]) for r in out] == [("scrape", None), ("archive", 8.0)]


def _events(spark, data):
    return spark.createDataFrame(
        [(1, "i", 61, "S", Decimal(str(p)), Decimal("20.00"), None, c, cur, t, T(2026, 1, 1)) for t, p, c, cur in data],
        "steam_app_id long, itad_game_id string, shop_id int, shop_name string, price decimal(10,2), "
        "regular_price decimal(10,2), price_cents int, cut int, currency string, event_at timestamp, "
        "fetched_at timestamp")


def test_freshness_classes(spark):
    ev = _events(spark, [(T(2020, 1, 1, 12), 9.99, 0, "EUR")])
    as_of = D(2021, 2, 10)
    out = {r["price_date"]: r["price_freshness"] for r in rows(prices.daily_prices(ev, _dim(spark), as_of))}
    import datetime as dt
    start = D(2020, 1, 1)
    assert [out[start + dt.timedelta(days=n)] for n in (120, 121, 400, 401)] == [
        "recent", "aging", "aging", "long_static"]


def test_last_event_of_day_and_columnwise_fill(spark):
    ev = _events(spark, [
        (T(2020, 1, 1, 8), 10.0, 0, "EUR"),
        (T(2020, 1, 2, 8), 5.0, 50, "EUR"),
        (T(2020, 1, 2, 20), 10.0, 0, "EUR"),     # a sale that ends on its first day leaves no trace
        (T(2020, 1, 4, 8), 8.0, None, None),
    ])
    out = rows(prices.daily_prices(ev, _dim(spark), D(2020, 1, 5)), "price_date")
    assert [(r["price_date"], float(r["price"]), r["cut"], r["currency"], r["is_on_sale"], r["days_since_change"])
            for r in out] == [
        (D(2020, 1, 1), 10.0, 0, "EUR", False, 0), (D(2020, 1, 2), 10.0, 0, "EUR", False, 0),
        (D(2020, 1, 3), 10.0, 0, "EUR", False, 1), (D(2020, 1, 4), 8.0, 0, "EUR", False, 0),
        (D(2020, 1, 5), 8.0, 0, "EUR", False, 1)]


def test_episodes_from_daily_cuts(spark):
    cuts = [0, 50, 75, 0, 20]
    daily = spark.createDataFrame(
        [(1, "k1", D(2020, 1, 1 + i), c, c > 0) for i, c in enumerate(cuts)],
        "steam_app_id long, game_key string, price_date date, cut int, is_on_sale boolean")
    out = rows(prices.discount_episodes(daily), "episode_start")
    assert [(r["episode_start"], r["episode_end"], r["sale_days"], r["max_cut"], r["avg_cut"], r["prev_episode_end"],
             r["next_episode_start"]) for r in out] == [
        (D(2020, 1, 2), D(2020, 1, 3), 2, 75, 62.5, None, D(2020, 1, 5)),
        (D(2020, 1, 5), D(2020, 1, 5), 1, 20, 20.0, D(2020, 1, 3), None)]
