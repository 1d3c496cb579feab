"""The warehouse as a lazily built graph of models over one folder of raw inputs.

Each property is one model; it is defined once from its upstream models and cached on the object,
so every report built from the same :class:`Warehouse` shares one logical plan per model and Spark
can reuse exchanges between them. With ``materialize`` off nothing here runs a Spark job: the
objects only declare plans. With it on, the models that many reports share are written once as
Parquet tables under a fresh folder in the cluster's shared checkpoint folder and read back, the way
a warehouse build writes one table per layer. That cuts long lineages (a lost executor recomputes
from the written table, not from the raw files) and stops a report that reads a model several
times from recomputing it each time. :meth:`Warehouse.shared` keeps one materialised warehouse per
session and raw folder.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gamepulse.plans import (
    activity,
    anomalies,
    discounts,
    health,
    lifecycle,
    marts,
    monitoring,
    prices,
    serving,
    staging,
)
from gamepulse.plans.scope import active_games
from gamepulse.session import completed_subfolders, folder_state, new_work_folder, shared_folder_or_none
from gamepulse.sources.raw import RawTables

DEFAULT_AS_OF = dt.datetime(2026, 11, 1, 0, 0, 0)
OPEN_FILES_PER_TASK = 8

_SHARED: dict[tuple, Warehouse] = {}


class Warehouse:
    """All models over the raw inputs under ``root``.

    ``as_of`` is the evaluation instant (the data ends before it); the last complete day is the day
    before it, which bounds daily price spines and open discount runs.
    """

    def __init__(self, spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                 materialize: bool = False, store: str | None = None, layers: dict[str, str] | None = None,
                 landed_before: dt.datetime | None = None, compression: str | None = None):
        self.spark = spark
        # Every instant in the data is UTC and days are UTC days: pin the session zone.
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        # A table dealt into folders by a column with few values is written with one open file for each, so no
        # task has to sort its rows first. Readings pack so well that one task may read many millions.
        spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES_PER_TASK)
        self.raw = RawTables(spark, root, landed_before)
        self.as_of = as_of
        self.as_of_day = (as_of - dt.timedelta(microseconds=1)).date()
        self.materialize = materialize or store is not None
        self._store: str | None = store
        self._layers = layers or {}
        self._compression = compression
        self.locations: dict[str, str] = {}
        self._locks: dict[str, threading.Lock] = {}
        self._guard = threading.Lock()

    @classmethod
    def shared(cls, spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> Warehouse:
        """One materialised warehouse per session, ``as_of`` and state of the raw folder's files."""
        key = (spark.sparkContext.applicationId, root.rstrip("/"), as_of, folder_state(spark, root))
        if key not in _SHARED:
            _SHARED[key] = cls(spark, root, as_of, materialize=True)
        return _SHARED[key]

    def _keep(self, name: str, df: DataFrame, by: str | None = None) -> DataFrame:
        """Materialise a shared model: a written table when a shared folder is configured, else a cache.

        ``by`` names a column with few values; a filter on it then reads only the files of those values.
        """
        if not self.materialize:
            return df
        if self._store is None:
            if shared_folder_or_none(self.spark) is None:
                return df.persist()
            self._store = new_work_folder(self.spark, "warehouse")
        layer = self._layers.get(name)
        table_dir = f"{self._store}/{layer}/{name}" if layer else f"{self._store}/{name}"
        with self._guard:
            lock = self._locks.setdefault(name, threading.Lock())
        # One writer per table, also when several reports (threads) need it at once. Each write goes to
        # a fresh attempt folder; only a finished one (with its success marker) is ever read, so a run
        # that stopped midway leaves nothing a restart could mistake for a table.
        with lock:
            finished = completed_subfolders(self.spark, table_dir)
            if finished:
                path = finished[0]
            else:
                path = f"{table_dir}/attempt-{uuid.uuid4().hex[:12]}"
                (df.write.partitionBy(by) if by else df.write).parquet(path, compression=self._compression)
            self.locations[name] = path
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    # ---- staging ---------------------------------------------------------------------------
    @cached_property
    def stage_player_readings(self) -> DataFrame:
        live, backfill = self.raw.live_readings, self.raw.backfill_readings
        rows = live.count() + backfill.count() if self.materialize else None
        return self._keep("stage_player_readings", staging.stage_player_readings(live, backfill, rows))

    @cached_property
    def stage_price_events(self) -> DataFrame:
        return self._keep("stage_price_events", staging.stage_price_events(self.raw.price_history))

    @cached_property
    def stage_app_details(self) -> DataFrame:
        return self._keep("stage_app_details", staging.stage_app_details(self.raw.app_details))

    @cached_property
    def stage_user_reviews(self) -> DataFrame:
        return self._keep("stage_user_reviews", staging.stage_user_reviews(self.raw.user_reviews))

    @cached_property
    def stage_review_summary(self) -> DataFrame:
        return self._keep("stage_review_summary", staging.stage_review_summary(self.raw.user_reviews))

    @cached_property
    def stage_critic_reviews(self) -> DataFrame:
        return staging.stage_critic_reviews(self.raw.critic_reviews)

    @cached_property
    def stage_monthly_scrape(self) -> DataFrame:
        return self._keep("stage_monthly_scrape", staging.stage_monthly_scrape(self.raw.monthly_scrape))

    @cached_property
    def stage_monthly_archive(self) -> DataFrame:
        return self._keep("stage_monthly_archive", staging.stage_monthly_archive(self.raw.monthly_archive))

    @cached_property
    def stage_ingestion_log(self) -> DataFrame:
        return self._keep("stage_ingestion_log", staging.stage_ingestion_log(self.raw.ingestion_log))

    @cached_property
    def stage_flow_runs(self) -> DataFrame:
        return self._keep("stage_flow_runs", staging.stage_flow_runs(self.raw.stage_runs))

    @cached_property
    def node_results(self) -> DataFrame:
        return self._keep("node_results", staging.load_node_results(self.raw.build_results))

    @cached_property
    def active_games(self) -> DataFrame:
        return self._keep("active_games", active_games(self.raw.tracked_games))

    # ---- marts -----------------------------------------------------------------------------
    @cached_property
    def dim_game(self) -> DataFrame:
        return self._keep(
            "dim_game",
            marts.dim_game(self.raw.tracked_games, self.stage_app_details, self.stage_review_summary),
        )

    @cached_property
    def fact_player_readings(self) -> DataFrame:
        return self._keep(
            "fact_player_readings",
            marts.fact_player_readings(self.stage_player_readings, self.dim_game), by="data_resolution",
        )

    @cached_property
    def fact_price_events(self) -> DataFrame:
        return self._keep(
            "fact_price_events",
            marts.fact_price_events(self.stage_price_events, self.dim_game),
        )

    @cached_property
    def fact_user_reviews(self) -> DataFrame:
        return self._keep(
            "fact_user_reviews",
            marts.fact_user_reviews(self.stage_user_reviews, self.dim_game),
        )

    @cached_property
    def fact_critic_reviews(self) -> DataFrame:
        return marts.fact_critic_reviews(self.stage_critic_reviews, self.dim_game)

    @cached_property
    def daily_activity(self) -> DataFrame:
        return self._keep(
            "daily_activity",
            activity.daily_activity(self.stage_player_readings, self.dim_game),
        )

    @cached_property
    def fine_days(self) -> DataFrame:
        return activity.complete_fine_days(self.daily_activity)

    @cached_property
    def monthly_activity(self) -> DataFrame:
        return self._keep(
            "monthly_activity",
            activity.monthly_activity(self.stage_monthly_scrape, self.stage_monthly_archive, self.dim_game),
        )

    @cached_property
    def daily_prices(self) -> DataFrame:
        rows = self.stage_price_events.count() if self.materialize else None
        return self._keep(
            "daily_prices",
            prices.daily_prices(self.stage_price_events, self.dim_game, self.as_of_day, rows=rows),
        )

    @cached_property
    def lowest_price_daily(self) -> DataFrame:
        return prices.lowest_price_daily(self.stage_price_events, self.dim_game, self.as_of_day)

    @cached_property
    def discount_episodes(self) -> DataFrame:
        rows = self.daily_prices.where("is_on_sale").count() if self.materialize else None
        return self._keep("discount_episodes", prices.discount_episodes(self.daily_prices, rows))

    # ---- discount effect -------------------------------------------------------------------
    @cached_property
    def discount_lift_full(self) -> DataFrame:
        return self._keep(
            "discount_lift_full",
            discounts.discount_lift(self.discount_episodes, self.fine_days),
        )

    @cached_property
    def discount_report(self) -> DataFrame:
        return self._keep("discount_report", discounts.discount_report(self.discount_lift_full))

    @cached_property
    def discount_lift(self) -> DataFrame:
        return self.discount_lift_full.drop("prev_episode_end", "next_episode_start")

    @cached_property
    def discount_effect(self) -> DataFrame:
        return discounts.discount_effect(self.discount_lift_full)

    @cached_property
    def discount_daily_index(self) -> DataFrame:
        return discounts.discount_daily_index(self.discount_report, self.fine_days)

    @cached_property
    def discount_typical_lift(self) -> DataFrame:
        return discounts.discount_typical_lift(self.discount_report)

    @cached_property
    def discount_lift_by_depth(self) -> DataFrame:
        return discounts.discount_lift_by_depth(self.discount_report)

    # ---- unusual days ----------------------------------------------------------------------
    @cached_property
    def anomaly_scores(self) -> DataFrame:
        return self._keep("anomaly_scores", anomalies.anomaly_scores(self.fine_days))

    @cached_property
    def robust_anomaly_scores(self) -> DataFrame:
        return anomalies.robust_anomaly_scores(self.fine_days)

    @cached_property
    def market_anomalies(self) -> DataFrame:
        return self._keep(
            "market_anomalies",
            anomalies.market_anomalies(self.anomaly_scores, self.discount_episodes, self.dim_game),
        )

    # ---- life after launch -----------------------------------------------------------------
    @cached_property
    def launch_status(self) -> DataFrame:
        return self._keep("launch_status", lifecycle.launch_status(self.dim_game, self.monthly_activity))

    @cached_property
    def lifecycle_metrics(self) -> DataFrame:
        return self._keep(
            "lifecycle_metrics",
            lifecycle.lifecycle_metrics(self.dim_game, self.launch_status, self.monthly_activity),
        )

    @cached_property
    def lifecycle_recovery(self) -> DataFrame:
        return self._keep(
            "lifecycle_recovery",
            lifecycle.lifecycle_recovery(self.lifecycle_metrics, self.launch_status, self.monthly_activity),
        )

    @cached_property
    def lifecycle_curve(self) -> DataFrame:
        return self._keep(
            "lifecycle_curve",
            lifecycle.lifecycle_curve(self.lifecycle_metrics, self.launch_status, self.monthly_activity),
        )

    @cached_property
    def typical_lifecycle_curve(self) -> DataFrame:
        return lifecycle.typical_lifecycle_curve(self.lifecycle_curve)

    @cached_property
    def approx_typical_lifecycle_curve(self) -> DataFrame:
        return lifecycle.typical_lifecycle_curve(self.lifecycle_curve, approximate=True)

    # ---- activity health -------------------------------------------------------------------
    @cached_property
    def activity_trend(self) -> DataFrame:
        return self._keep("activity_trend", health.activity_trend(self.monthly_activity))

    @cached_property
    def activity_health(self) -> DataFrame:
        return self._keep(
            "activity_health",
            health.activity_health(self.dim_game, self.monthly_activity, self.activity_trend),
        )

    @cached_property
    def approx_typical_lift(self) -> DataFrame:
        return discounts.discount_typical_lift(self.discount_report, approximate=True)

    # ---- serving ---------------------------------------------------------------------------
    @cached_property
    def live_snapshot(self) -> DataFrame:
        return self._keep(
            "live_snapshot",
            serving.live_snapshot(self.fact_player_readings, self.monthly_activity, self.dim_game),
        )

    # ---- monitoring ------------------------------------------------------------------------
    @cached_property
    def ingestion_completeness(self) -> DataFrame:
        return self._keep(
            "ingestion_completeness",
            monitoring.ingestion_completeness(self.stage_ingestion_log, self.active_games, self.as_of_day),
        )

    @cached_property
    def build_history(self) -> DataFrame:
        return self._keep("build_history", monitoring.build_history(self.node_results, self.stage_flow_runs))

    # ---- quality ---------------------------------------------------------------------------
    def tables(self) -> dict[str, DataFrame]:
        """The built tables by name, as the data test suite reads them."""
        names = ["dim_game", "fact_player_readings", "daily_activity", "monthly_activity", "daily_prices",
                 "discount_episodes", "fact_price_events", "fact_user_reviews", "fact_critic_reviews",
                 "discount_effect", "activity_health", "anomaly_scores"]
        return {n: getattr(self, n) for n in names}
