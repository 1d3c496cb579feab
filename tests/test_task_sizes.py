"""Tables that compress well must still be worked on by many tasks. All rows are made up for the tests."""

from pyspark.sql import functions as F

from gamepulse.operators import dedup
from gamepulse.plans import discounts, prices, quality
from gamepulse.plans.refresh import RefreshedWarehouse
from gamepulse.plans.warehouse import Warehouse
from gamepulse.sources import schemas
from gamepulse.sources.raw import RawTables


def table(spark, name, rows):
    """Rows with a raw table's columns; those not given are null."""
    fields = schemas.RAW_TABLES[name].fields
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields])


def tasks_of(df):
    return df.select(F.spark_partition_id().alias("task")).distinct().count()


def test_readings_are_dealt_over_tasks_by_their_number(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(dedup, "ROWS_PER_TASK", 100)
    at = F.timestamp_seconds(F.lit(1_790_000_000) + F.col("id") * 300)
    live = spark.range(1000).select(F.lit(1).alias("appid"), at.alias("recorded_at"), F.lit(5).alias("player_count"), F.lit("a").alias("source_file"))
    old = spark.range(4000).select(F.lit("1").alias("steam_app_id"), at.alias("recorded_at"), F.lit(7).alias("player_count"),
                                   F.lit("5min").alias("data_resolution"), F.lit("b").alias("source_file"))
    table(spark, "live_readings", live).write.parquet(f"{tmp_path}/live_readings.parquet")
    table(spark, "backfill_readings", old).write.parquet(f"{tmp_path}/backfill_readings.parquet")
    staged = Warehouse(spark, str(tmp_path), materialize=True).stage_player_readings
    assert {tuple(row) for row in staged.groupBy("data_resolution", "player_count", "source_file").count().collect()} == {
        ("hourly", 5, "a", 1000), ("5min", 7, "b", 3000)}
    assert staged.select(F.input_file_name()).distinct().count() > 40


def test_price_histories_of_one_file_are_parsed_by_several_tasks(spark, tmp_path):
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(1000)), lambda i: F.sha2(F.concat_ws("-", "id", i), 256)), "")
    documents = spark.range(96).select(F.col("id").cast("string").alias("source_file"), text.alias("records"))
    table(spark, "price_history", documents).coalesce(1).write.parquet(f"{tmp_path}/price_history.parquet")
    assert tasks_of(RawTables(spark, str(tmp_path)).price_history) > 1


def test_copies_conflict_if_any_value_differs_or_is_missing(spark):
    rows = spark.createDataFrame([(1, 5.0), (1, 5.0), (2, 5.0), (2, 6.0), (3, None), (3, 5.0), (4, None), (4, None), (5, 1.0)],
                                 "id long, value double")
    found = quality.audit_keys(rows, "made up", ["id"], F.col("value"))
    assert tuple(found.first()) == ("made up", 9, 5, 4, 2)
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_days_of_episode_windows_are_not_sent_to_every_executor(spark):
    episodes = spark.sql("SELECT id AS steam_app_id, DATE'2026-03-01' AS episode_start, DATE'2026-03-02' AS episode_end, 2 AS sale_days, "
                         "50 AS max_cut, CAST(NULL AS DATE) AS prev_episode_end, CAST(NULL AS DATE) AS next_episode_start FROM range(3)")
    days = spark.sql("SELECT id AS steam_app_id, d AS activity_date, IF(d >= DATE'2026-03-01', 20.0D, 10.0D) AS avg_players FROM range(2) "
                     "LATERAL VIEW explode(sequence(DATE'2026-02-01', DATE'2026-03-31')) AS d")
    lifts = discounts.discount_lift(episodes, days)
    assert {tuple(row) for row in lifts.select("steam_app_id", "baseline_days", "during_days", "late_after_days", "lift_during").collect()} == {
        (0, 14, 2, 21, 1.0), (1, 14, 2, 21, 1.0), (2, 0, 0, 0, None)}
    plan = lifts._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=merge" in plan


def test_readings_are_dealt_into_folders_without_a_sort(spark, tmp_path):
    spark.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    warehouse = Warehouse(spark, str(tmp_path), store=f"{tmp_path}/store")
    readings = spark.range(0, 40_000, 1, 1).select("id", F.when(F.col("id") % 2 == 0, "hourly").otherwise("5min").alias("data_resolution"))
    kept = warehouse._keep("readings", readings, by="data_resolution")
    assert {tuple(row) for row in kept.groupBy("data_resolution").count().collect()} == {("hourly", 20_000), ("5min", 20_000)}
    # Spark sorts each task's rows unless a task may have a file open for every resolution.
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) >= 2


def test_days_of_prices_are_written_by_several_tasks(spark):
    games = spark.range(64).select(F.col("id").alias("steam_app_id"), F.lit("key").alias("game_key"))
    events = games.select(
        "steam_app_id", F.lit(61).alias("shop_id"), F.lit("a").alias("itad_game_id"), F.lit("EUR").alias("currency"),
        F.lit(5.0).alias("price"), F.lit(5.0).alias("regular_price"), F.lit(0).alias("cut"),
        F.timestamp_seconds(F.lit(1_790_000_000)).alias("event_at"))
    days = prices.daily_prices(events, games, rows=64)
    assert days.groupBy("steam_app_id").count().select("count").distinct().count() == 1
    assert tasks_of(days) > 1


def test_rows_are_hashed_without_writing_them_as_text(spark):
    rows = spark.createDataFrame([(1, None, "a", [1, None]), (None, 1, "a", [1, None]), (1, None, "a", [None, 1])],
                                 "x long, y long, name string, list array<int>")
    hashed = rows.select(quality.row_hash(rows, rows.columns).alias("hash"))
    assert all(row.hash >= 0 for row in hashed.collect()) and hashed.distinct().count() == 3
    flat = rows.select(quality.row_hash(rows, ["x", "y", "name"]))._jdf.queryExecution().optimizedPlan().toString()
    assert "json" not in flat.lower()


def test_a_refresh_carries_readings_of_other_days_over_without_a_shuffle(spark, tmp_path, monkeypatch):
    def live(first, last, players):
        at = F.timestamp_seconds(F.lit(1_790_000_000) + F.col("id") * 300)
        return table(spark, "live_readings", spark.range(first, last).select(
            F.lit(1).alias("appid"), at.alias("recorded_at"), F.lit(players).alias("player_count"), F.lit(f"{players}").alias("source_file")))

    live(0, 50_000, 5).write.parquet(f"{tmp_path}/live_readings.parquet")
    table(spark, "backfill_readings", spark.range(0)).write.parquet(f"{tmp_path}/backfill_readings.parquet")
    live(49_990, 50_010, 7).write.parquet(f"{tmp_path}/landed/live_readings/attempt-1")
    before = Warehouse(spark, str(tmp_path), store=f"{tmp_path}/before")
    after = RefreshedWarehouse(before, f"{tmp_path}/landed", f"{tmp_path}/after", f"{tmp_path}/results")
    before.stage_player_readings  # written before the limit below
    plans, keep = {}, Warehouse._keep

    def noted(warehouse, name, df, by=None):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return keep(warehouse, name, df, by)

    monkeypatch.setattr(Warehouse, "_keep", noted)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")  # far less than the readings take
    try:
        counts = after.stage_player_readings.groupBy("player_count").count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert {tuple(row) for row in counts} == {(5, 49_990), (7, 20)}
    assert "BroadcastHashJoin" in plans["stage_player_readings"] and "SortMergeJoin" not in plans["stage_player_readings"]


def test_readings_of_a_day_lie_together(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(dedup, "ROWS_PER_TASK", 1000)
    hours = spark.range(9600).select(
        (F.col("id") % 40).alias("appid"), F.timestamp_seconds(F.lit(1_790_035_200) + F.floor(F.col("id") / 40) * 3600).alias("recorded_at"),
        F.lit(5).alias("player_count"), F.lit("a").alias("source_file"))
    table(spark, "live_readings", hours).write.parquet(f"{tmp_path}/live_readings.parquet")
    table(spark, "backfill_readings", spark.range(0)).write.parquet(f"{tmp_path}/backfill_readings.parquet")
    staged = Warehouse(spark, str(tmp_path), materialize=True).stage_player_readings
    days = staged.select("steam_app_id", F.to_date("recorded_at").alias("day"), F.input_file_name().alias("file"))
    files = days.select("file").distinct().count()
    assert files > 1 and days.count() == 9600
    assert days.distinct().count() < days.select("steam_app_id", "day").distinct().count() + files


def test_discount_episodes_are_found_by_several_tasks(spark):
    days = spark.sql("SELECT id AS steam_app_id, 'key' AS game_key, d AS price_date, 20 AS cut, true AS is_on_sale FROM range(64) "
                     "LATERAL VIEW explode(sequence(DATE'2026-02-01', DATE'2026-02-10')) AS d")
    episodes = prices.discount_episodes(days, rows=640)
    assert {row["sale_days"] for row in episodes.collect()} == {10} and episodes.count() == 64
    assert tasks_of(episodes) > 1
