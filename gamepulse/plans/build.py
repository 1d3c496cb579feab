"""Full warehouse builds and published snapshots.

A build rebuilds every table from the raw folders into ``<root>/builds/<build_id>/<layer>/<table>``.
Each table is written once to a fresh attempt folder; upstream tables are read back from their
written copies, so each layer is computed once and a lost executor recomputes from the last written
table. Re-running a build with the same ``build_id`` reuses finished tables and rewrites the rest,
which leaves the same tables as one clean run. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.plans import quality
from gamepulse.plans.warehouse import DEFAULT_AS_OF, Warehouse
from gamepulse.session import completed_subfolders, output_root

# Warehouse tables by layer, in build order.
LAYERS: list[tuple[str, list[str]]] = [
    ("staging", ["stage_player_readings", "stage_price_events", "stage_app_details", "stage_user_reviews",
                 "stage_review_summary", "stage_critic_reviews", "stage_monthly_scrape", "stage_monthly_archive",
                 "stage_ingestion_log", "stage_flow_runs"]),
    ("intermediate", ["active_games", "discount_lift", "activity_trend", "anomaly_scores"]),
    ("marts", ["dim_game", "fact_player_readings", "daily_activity", "monthly_activity", "daily_prices",
               "discount_episodes", "fact_price_events", "fact_user_reviews", "fact_critic_reviews"]),
    ("reporting", ["discount_effect", "discount_daily_index", "discount_typical_lift", "discount_lift_by_depth",
                   "market_anomalies", "launch_status", "lifecycle_metrics", "lifecycle_recovery",
                   "lifecycle_curve", "typical_lifecycle_curve", "activity_health"]),
    ("observability", ["ingestion_completeness", "build_history"]),
]
BUILD_ORDER = ["staging", "marts", "intermediate", "reporting", "observability"]
# Internal models written beside the tables they feed (not part of the build's table list).
SUPPORT = {"node_results": "observability", "discount_lift_full": "intermediate",
           "discount_report": "reporting", "live_snapshot": "reporting"}


def layer_of() -> dict[str, str]:
    out = {name: layer for layer, names in LAYERS for name in names}
    out.update(SUPPORT)
    return out


def full_refresh_build(spark: SparkSession, raw_root: str, root: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF,
                       with_observability: bool = True, build_id: str | None = None, threads: int = 4) -> DataFrame:
    """Rebuild the warehouse; returns one row per written table: layer, table_name, rows.

    Layers are built in order; the tables of one layer are built by ``threads`` concurrent Spark jobs
    (a table shared by several of them is written once). After the tables, the data test suite runs over
    them and its results are written; the build's node results (one per table and per test) are written
    as this build's records. Last, the build becomes the current one, whose tables SQL finds by name.
    """
    root = (root or output_root(spark)).rstrip("/")
    build_id = build_id or f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    store = f"{root}/builds/{build_id}"
    w = Warehouse(spark, raw_root, as_of, store=store, layers=layer_of())
    started = dt.datetime.now(dt.timezone.utc)
    written: list[tuple[str, str, int]] = []
    nodes: list[tuple] = []
    def build_table(layer: str, name: str) -> tuple[str, str, int, float]:
        t0 = time.perf_counter()
        df = getattr(w, name)
        if name not in w.locations:
            df = w._keep(name, df)
        return layer, name, df.count(), time.perf_counter() - t0

    # Build order follows dependencies: intermediate tables read the marts they are derived from.
    order = sorted(LAYERS, key=lambda item: BUILD_ORDER.index(item[0]))
    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        for layer, names in order:
            if layer == "observability" and not with_observability:
                continue
            for layer_name, name, n, seconds in pool.map(lambda t, lay=layer: build_table(lay, t), names):
                written.append((layer_name, name, n))
                nodes.append((f"model.warehouse.{name}", "success", seconds, n))
    tables = {name: spark.read.parquet(w.locations[name]) for _, name, _ in written}
    checks = quality.run_checks(tables, [r for r in quality.default_rules() if r.table in tables])
    check_path = f"{store}/observability/data_test_results"
    checks.write.mode("errorifexists").parquet(f"{check_path}/attempt-{uuid.uuid4().hex[:12]}")
    for r in checks.collect():
        status = "pass" if r.status == "pass" else ("warn" if r.status == "warn" else "fail")
        nodes.append((f"test.warehouse.{r.rule_id}", status, 0.0, int(r.failures)))
    record_node_results(spark, root, build_id, started, nodes)
    publish_build(spark, root, build_id, [(layer, name, w.locations[name]) for layer, name, _ in written])
    open_current_build(spark, root)
    return spark.createDataFrame(written, "layer string, table_name string, rows bigint")


def publish_build(spark: SparkSession, root: str, build_id: str, tables: list[tuple[str, str, str]]) -> None:
    """Make a finished build the current one: a list of its (layer, table_name, path), written as one file.

    Readers see the old build's tables or the new one's, never some of each.
    """
    now = dt.datetime.now(dt.timezone.utc)
    spark.createDataFrame(tables, "layer string, table_name string, path string").coalesce(1).write.parquet(
        f"{root}/current/{now:%Y%m%dT%H%M%S%f}-{build_id}")


def open_current_build(spark: SparkSession, root: str | None = None) -> list[str]:
    """Register every table of the current build as a temporary view; returns the names.

    After it, ``spark.sql("SELECT * FROM activity_health")`` reads the newest finished build under ``root``.
    """
    published = completed_subfolders(spark, f"{(root or output_root(spark)).rstrip('/')}/current")
    if not published:
        raise FileNotFoundError("no finished build to open; run full_refresh_build first")
    tables = spark.read.parquet(published[-1]).collect()
    for table in tables:
        spark.read.parquet(table.path).createOrReplaceTempView(table.table_name)
    return sorted(table.table_name for table in tables)


def record_node_results(spark: SparkSession, root: str, build_id: str, started: dt.datetime,
                        nodes: list[tuple]) -> None:
    """Write this build's node results as one results document, in the shape builds record them."""
    generated = dt.datetime.now(dt.timezone.utc)
    doc = (None, json.dumps({"invocation_id": build_id, "generated_at": generated.strftime("%Y-%m-%dT%H:%M:%SZ"),
                             "invocation_started_at": started.strftime("%Y-%m-%dT%H:%M:%SZ")}),
           json.dumps([{"unique_id": u, "status": s, "execution_time": round(t, 4),
                        "failures": n if u.startswith("test.") else None, "message": None,
                        "adapter_response": {"rows_affected": n if u.startswith("model.") else None}}
                       for u, s, t, n in nodes]))
    df = spark.createDataFrame([doc], "run_id string, metadata string, results string")
    df.write.parquet(f"{root}/build_results/{build_id}/attempt-{uuid.uuid4().hex[:12]}")


# Tables a snapshot publishes, with the row and column rules that keep private or bulky data out.
SNAPSHOT_TABLES = [
    "dim_game", "fact_player_readings", "daily_activity", "monthly_activity", "fact_price_events", "daily_prices",
    "discount_episodes", "fact_user_reviews", "activity_health", "discount_lift_by_depth", "discount_effect",
    "discount_daily_index", "discount_typical_lift", "lifecycle_metrics", "lifecycle_curve",
    "typical_lifecycle_curve", "market_anomalies", "ingestion_completeness",
]
SNAPSHOT_VERSION = "1"

# Tables that fingerprint runs of two builds compare, and those that only describe the latest runs.
MONITORING_TABLES = ["ingestion_completeness", "stage_ingestion_log", "stage_flow_runs"]
BUILT_TABLES = [name for _, names in LAYERS for name in names]
COMPARED_TABLES = [name for name in [*SNAPSHOT_TABLES, "fact_critic_reviews", *dict(LAYERS)["staging"]]
                   if name not in MONITORING_TABLES]


def _snapshot_view(w: Warehouse, name: str) -> DataFrame:
    df = getattr(w, name)
    if name == "fact_player_readings":
        return df.where(F.col("data_resolution") != "5min")
    if name == "fact_user_reviews":
        return df.select("game_key", "steam_app_id", "voted_up", "playtime_at_review")
    return df


def publish_snapshot(spark: SparkSession, raw_root: str, root: str | None = None,
                     as_of: dt.datetime = DEFAULT_AS_OF, warehouse: Warehouse | None = None) -> DataFrame:
    """Export the allow-listed tables under a fresh folder with a manifest; returns (table_name, rows)."""
    root = (root or output_root(spark)).rstrip("/")
    out = f"{root}/snapshots/{as_of:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    w = warehouse or Warehouse.shared(spark, raw_root, as_of)
    counts = []
    for name in SNAPSHOT_TABLES:
        path = f"{out}/{name}"
        _snapshot_view(w, name).write.parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    period = w.fact_player_readings.agg(F.min("recorded_at").alias("collection_start"),
                                        F.max("recorded_at").alias("collection_end"))
    manifest = period.select(
        F.lit(as_of).cast("timestamp").alias("snapshot_at"), "collection_start", "collection_end",
        F.lit(SNAPSHOT_VERSION).alias("version"),
        F.lit(json.dumps(dict(counts))).alias("row_counts"))
    manifest.coalesce(1).write.json(f"{out}/_manifest")
    return spark.createDataFrame(counts, "table_name string, rows bigint")


# The column that says when a row happened, for tables whose newest rows a comparison may leave out.
TIME_COLUMNS = {
    "stage_player_readings": "recorded_at", "fact_player_readings": "recorded_at", "daily_activity": "activity_date",
    "monthly_activity": "activity_month", "daily_prices": "price_date", "discount_episodes": "episode_start",
    "stage_price_events": "event_at", "fact_price_events": "event_at", "fact_user_reviews": "review_created_at",
    "fact_critic_reviews": "published_at",
}


def fingerprint_tables(w: Warehouse, names: Sequence[str] = BUILT_TABLES, cutoff: dt.datetime | None = None,
                       exclude_ids: Sequence[int] = ()) -> DataFrame:
    """Row count and content hash of the named tables of a warehouse, by default of every built one."""
    return quality.table_fingerprint(
        {name: getattr(w, name) for name in names},
        [quality.FingerprintSpec(name, TIME_COLUMNS.get(name)) for name in names], cutoff, exclude_ids)
