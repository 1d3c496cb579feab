"""Updates of the warehouse from newly landed files, without a full rebuild.

The large tables change only where new files have something to say. Staging ranks the versions of a row
by columns that it keeps, so the new files' rows compete with the old table's rows of the same keys, and
nothing else is parsed or compared again. The changed keys then name the readings and days to compute
anew; all other rows are carried over. Reports over days and months are small, and are computed in full
from the updated tables.

A refresh writes a new version of every table. Finished tables are reused when a stopped refresh is run
again under its name, and all tables become current together at the end.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.operators.dedup import upsert
from gamepulse.plans import activity, marts, monitoring, staging
from gamepulse.plans.build import SNAPSHOT_TABLES, layer_of, open_current_build, publish_build, record_node_results
from gamepulse.plans.warehouse import DEFAULT_AS_OF, Warehouse
from gamepulse.session import finished_writes, output_root
from gamepulse.sources import schemas
from gamepulse.sources.raw import RawTables, land_arrivals

DEFAULT_SINCE = dt.datetime(2026, 10, 29)
#: Every refresh writes each table anew. Hashed keys are most of the large ones, and only this codec packs them.
COMPRESSION = "zstd"
REFRESHED_TABLES = [*SNAPSHOT_TABLES, "fact_critic_reviews"]
#: What tells the rows of each table apart.
TABLE_KEYS = {
    "dim_game": ["steam_app_id"], "fact_player_readings": ["steam_app_id", "recorded_at"],
    "daily_activity": ["steam_app_id", "activity_date", "data_resolution"],
    "monthly_activity": ["steam_app_id", "activity_month"], "fact_price_events": ["itad_game_id", "shop_id", "event_at"],
    "daily_prices": ["steam_app_id", "price_date"], "discount_episodes": ["steam_app_id", "episode_start"],
    "fact_user_reviews": ["steam_app_id", "recommendation_id"], "activity_health": ["steam_app_id"],
    "discount_lift_by_depth": ["depth_bucket"], "discount_effect": ["steam_app_id", "episode_start"],
    "discount_daily_index": ["steam_app_id", "episode_start", "activity_date"],
    "discount_typical_lift": ["discount_group", "phase"], "lifecycle_metrics": ["steam_app_id"],
    "lifecycle_curve": ["steam_app_id", "month_index"], "typical_lifecycle_curve": ["month_index"],
    "market_anomalies": ["steam_app_id", "activity_date"], "ingestion_completeness": ["component", "activity_date"],
    "fact_critic_reviews": ["review_id"],
}


class RefreshedWarehouse(Warehouse):
    """The warehouse over old and new files, with its large tables updated from ``before``."""

    def __init__(self, before: Warehouse, arrivals: str, store: str, results: str):
        super().__init__(before.spark, before.raw.root, before.as_of, store=store, layers=layer_of(),
                         landed_before=before.raw.landed_before, compression=COMPRESSION)
        self.raw = RawTables(before.spark, before.raw.root, before.raw.landed_before, arrivals)
        self.before, self.results = before, results

    def _merged(self, name: str, new: DataFrame, keys: Sequence[str], best: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """The old table with the new rows, which compete with old ones of the same keys."""
        new = self._keep(f"{name}_arrived", new)
        old = getattr(self.before, name)
        rivals = old.join(new.select(*keys), list(keys), "left_semi")
        return self._keep(name, upsert(old, best(rivals.unionByName(new.select(*old.columns))), keys))

    @cached_property
    def _changed_days(self) -> DataFrame:
        """Games and UTC days with newly staged readings. Written, so that joins know how short the list is."""
        new = self._keep("stage_player_readings_arrived", staging.stage_player_readings(
            self.raw.arrived("live_readings"), self.raw.arrived("backfill_readings")))
        return self._keep("changed_days", new.select("steam_app_id", F.to_date("recorded_at").alias("_day")).distinct())

    def _on_changed_days(self, rows: DataFrame, day: Column, how: str = "left_semi") -> DataFrame:
        """The rows of games' days with newly staged readings, or with ``left_anti`` all others."""
        return rows.withColumn("_day", day).join(self._changed_days, ["steam_app_id", "_day"], how).select(*rows.columns)

    @cached_property
    def stage_player_readings(self) -> DataFrame:
        """New readings compete with the old ones of their days; those of other days are carried over unshuffled."""
        old, day = self.before.stage_player_readings, F.to_date("recorded_at")
        self._changed_days  # writes what arrived
        new = self.spark.read.parquet(self.locations["stage_player_readings_arrived"])
        rivals = self._on_changed_days(old, day).unionByName(new)
        return self._keep("stage_player_readings", self._on_changed_days(old, day, "left_anti").unionByName(
            staging.best_readings(rivals)))

    @cached_property
    def stage_price_events(self) -> DataFrame:
        new = staging.stage_price_events(self.raw.arrived("price_history"))
        return self._merged("stage_price_events", new, ["itad_game_id", "shop_id", "event_at"], staging.best_price_events)

    @cached_property
    def stage_user_reviews(self) -> DataFrame:
        new = staging.stage_user_reviews(self.raw.arrived("user_reviews"))
        return self._merged("stage_user_reviews", new, ["steam_app_id", "recommendation_id"], staging.best_user_reviews)

    @cached_property
    def stage_ingestion_log(self) -> DataFrame:
        new = staging.stage_ingestion_log(self.raw.arrived("ingestion_log"))
        return self._merged("stage_ingestion_log", new, ["log_id"], lambda rows: rows.dropDuplicates(["log_id"]))

    @cached_property
    def _rescoped(self) -> DataFrame:
        """Games that came into the dimension or left it."""
        old, new = (table.select("steam_app_id") for table in (self.before.dim_game, self.dim_game))
        return self._keep("rescoped_games", old.exceptAll(new).unionByName(new.exceptAll(old)))

    def _updated(self, name: str, compute: Callable[[DataFrame, DataFrame], DataFrame], day: Column) -> DataFrame:
        """The old table with the rows of changed days and of rescoped games computed anew; ``day`` is that of an old row."""
        readings, stamp = self.stage_player_readings, F.to_date("recorded_at")
        rescoped = readings.join(self._rescoped, "steam_app_id", "left_semi")
        touched = self._on_changed_days(readings, stamp).unionByName(self._on_changed_days(rescoped, stamp, "left_anti"))
        new = compute(touched, self.dim_game)
        kept = self._on_changed_days(getattr(self.before, name), day, "left_anti").join(
            self._rescoped, "steam_app_id", "left_anti")
        return self._keep(name, kept.select(*new.columns).unionByName(new))

    @cached_property
    def fact_player_readings(self) -> DataFrame:
        return self._updated("fact_player_readings", marts.fact_player_readings, F.to_date("recorded_at"))

    @cached_property
    def daily_activity(self) -> DataFrame:
        return self._updated("daily_activity", activity.daily_activity, F.col("activity_date"))

    @cached_property
    def node_results(self) -> DataFrame:
        """Results of logged builds and of those under this warehouse's own root."""
        own = finished_writes(self.spark, f"{self.results}/*/*")
        documents = self.raw.build_results
        if own:
            documents = documents.unionByName(self.spark.read.schema(schemas.RAW_TABLES["build_results"]).parquet(*own))
        return self._keep("node_results", staging.load_node_results(documents))


def table_changes(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: how many rows were added, removed and changed, and how many there are now.

    Missing values are equal to each other, and numbers that differ by less than a billionth are equal. All other
    values of a row are compared by one 64-bit hash, so that long texts and keys need not be shuffled.
    """
    rounded = [name for name, kind in new.dtypes if kind in ("double", "float") and name not in keys]
    # The hash passes over missing values; which ones are missing is therefore hashed too.
    exact = [part for name in new.columns if name not in [*keys, *rounded] for part in (F.col(name), F.col(name).isNull())]
    values = [*rounded, "exact"]

    def equal(name: str) -> Column:
        left, right = F.col(f"old.{name}"), F.col(f"new.{name}")
        same = left.eqNullSafe(right)
        if name in rounded:
            same = same | F.coalesce(F.abs(left - right) <= 1e-9 * F.greatest(F.abs(left), F.abs(right)), F.lit(False))
        return same

    hashed = F.xxhash64(*exact) if exact else F.lit(0)
    sides = [table.select(F.struct(*keys).alias("key"), F.struct(*rounded, hashed.alias("exact")).alias(side))
             for side, table in (("old", old), ("new", new))]
    sides = [side.select("*", F.lit(True).alias(f"in_{name}")) for side, name in zip(sides, ("old", "new"), strict=True)]
    same = F.lit(True)
    for name in values:
        same = same & equal(name)
    both = sides[0].join(sides[1], sides[0]["key"].eqNullSafe(sides[1]["key"]), "full_outer")
    in_old, in_new = F.col("in_old").isNotNull(), F.col("in_new").isNotNull()
    return both.agg(F.count_if(in_new & ~in_old).alias("rows_added"), F.count_if(in_old & ~in_new).alias("rows_removed"),
                    F.count_if(in_old & in_new & ~same).alias("rows_changed"), F.count_if(in_new).alias("rows_after"))


def _build(warehouse: Warehouse, threads: int) -> list[tuple[str, float]]:
    """Write all tables; returns their names and seconds."""
    def one(name: str) -> tuple[str, float]:
        begun = time.perf_counter()
        table = getattr(warehouse, name)
        if name not in warehouse.locations:
            warehouse._keep(name, table)
        return name, time.perf_counter() - begun

    with ThreadPoolExecutor(max_workers=threads) as pool:
        return list(pool.map(one, REFRESHED_TABLES))


def refreshed_builds(spark: SparkSession, raw_root: str, folder: str, results: str, since: dt.datetime = DEFAULT_SINCE,
                     as_of: dt.datetime = DEFAULT_AS_OF, threads: int = 4
                     ) -> tuple[Warehouse, RefreshedWarehouse, dict[str, float]]:
    """The build of what had landed before ``since``, the one updated from later files, and its seconds by table."""
    before = Warehouse(spark, raw_root, as_of, store=f"{folder}/before", layers=layer_of(), landed_before=since,
                       compression=COMPRESSION)
    _build(before, threads)
    land_arrivals(RawTables(spark, raw_root), since, f"{folder}/landed")
    after = RefreshedWarehouse(before, f"{folder}/landed", f"{folder}/after", results)
    return before, after, dict(_build(after, threads))


def incremental_refresh(spark: SparkSession, raw_root: str, root: str | None = None, since: dt.datetime = DEFAULT_SINCE,
                        as_of: dt.datetime = DEFAULT_AS_OF, refresh_id: str | None = None, threads: int = 4) -> DataFrame:
    """Bring a warehouse of what had landed before ``since`` up to date; returns what changed in each table.

    The rows that landed later are first landed as new files under ``<root>/refreshes/<refresh_id>/landed``.
    At the end all updated tables become the current version, which SQL finds by name, and the refresh is in
    the build history. Running it again with the same ``refresh_id`` goes on where a stopped run ended.
    """
    root = (root or output_root(spark)).rstrip("/")
    started = dt.datetime.now(dt.timezone.utc)
    refresh_id = refresh_id or f"{started:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    folder, results = f"{root}/refreshes/{refresh_id}", f"{root}/build_results"
    before, after, seconds = refreshed_builds(spark, raw_root, folder, results, since, as_of, threads)
    tables = {name: (spark.read.parquet(before.locations[name]), spark.read.parquet(after.locations[name]))
              for name in REFRESHED_TABLES}
    changes = None
    for name, (old, new) in tables.items():
        row = table_changes(old, new, TABLE_KEYS[name]).select(F.lit(name).alias("table_name"), "*")
        changes = row if changes is None else changes.unionByName(row)
    changes = after._keep("table_changes", changes)
    record_node_results(spark, root, refresh_id, started, [
        (f"model.warehouse.{row['table_name']}", "success", seconds[row["table_name"]], row["rows_after"]) for row in changes.collect()])
    history = monitoring.build_history(after.node_results, after.stage_flow_runs)
    after._keep("build_history", history)
    publish_build(spark, root, refresh_id, [(layer_of().get(name, "observability"), name, after.locations[name])
                                            for name in [*REFRESHED_TABLES, "build_history"]])
    open_current_build(spark, root)
    return changes
