"""Data quality: a declared test suite, table fingerprints, duplicate audits and a day-boundary check."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, MapType, StructType

from gamepulse.operators import checks
from gamepulse.operators.dedup import spread
from gamepulse.plans.staging import FIVE_MIN
from gamepulse.sources import schemas


@dataclass(frozen=True)
class Rule:
    """One declared data test over a named table.

    ``kind`` is not_null, unique, accepted_values, range, relationship or predicate. ``argument`` is
    the kind's parameter: a row condition for not_null (optional), the value list, a (low, high)
    pair, a (parent table, parent columns) pair, or the condition rows must satisfy.
    """

    rule_id: str
    table: str
    kind: str
    columns: tuple[str, ...] = ()
    argument: object = None
    severity: str = "error"


def violations(tables: Mapping[str, DataFrame], rule: Rule) -> DataFrame:
    df = tables[rule.table]
    cols = list(rule.columns)
    if rule.kind == "not_null":
        return checks.check_not_null(df, cols[0], rule.argument)
    if rule.kind == "unique":
        return checks.check_unique(df, cols)
    if rule.kind == "accepted_values":
        return checks.check_accepted_values(df, cols[0], rule.argument)
    if rule.kind == "range":
        low, high = rule.argument
        return checks.check_range(df, cols[0], low, high)
    if rule.kind == "relationship":
        parent, parent_cols = rule.argument
        renamed = tables[parent].select(*[F.col(p).alias(c) for p, c in zip(parent_cols, cols)])
        return checks.check_relationship(df, renamed, cols)
    if rule.kind == "predicate":
        return checks.check_predicate(df, rule.argument)
    raise ValueError(f"unknown rule kind {rule.kind!r}")


def run_checks(tables: Mapping[str, DataFrame], rules: Sequence[Rule],
               violations_to: str | None = None) -> DataFrame:
    """One row per rule: failure count and status ('pass', or the rule's severity). Tables are only read.

    With ``violations_to`` the violating rows of every failing rule are also written, as a side output,
    to ``<violations_to>/<rule_id>`` (a new folder, never one that exists); a passing rule has none.
    """
    results = [
        violations(tables, r).agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(r.rule_id).alias("rule_id"), F.lit(r.table).alias("table_name"), F.lit(r.kind).alias("kind"),
            F.lit(r.severity).alias("severity"), "failures")
        for r in rules
    ]
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    out = out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise(F.col("severity")))
    if violations_to:
        # One pass counts every rule; the violating rows are then written for the failing rules only.
        summary = out.persist()
        failing = {row.rule_id for row in summary.where(F.col("failures") > 0).select("rule_id").collect()}
        for r in rules:
            if r.rule_id in failing:
                violations(tables, r).write.parquet(f"{violations_to.rstrip('/')}/{r.rule_id}")
        return summary
    return out


def _health_ladder_holds() -> Column:
    t, r2 = F.col("trend_monthly"), F.col("r2")
    c = F.col("health_class")
    return (
        F.when(c == "declining", (t <= -0.03) & (r2 >= 0.5))
        .when(c == "growing", (t >= 0.03) & (r2 >= 0.5))
        .when(c == "stable", F.abs(t) < 0.03)
        .when(c == "insufficient_history", F.coalesce("months_in_window", F.lit(0)) < 9)  # null: no month in the window
        .otherwise(F.lit(True))
    )


def default_rules() -> list[Rule]:
    """The warehouse's declared tests: keys, closed value sets, ranges, relationships and rule ladders."""
    status_values = ["no_activity_data", "baseline_contaminated", "insufficient_baseline", "insufficient_during",
                     "insufficient_post", "valid"]
    return [
        Rule("dim_game_key_unique", "dim_game", "unique", ("steam_app_id",)),
        Rule("dim_game_key_not_null", "dim_game", "not_null", ("game_key",)),
        Rule("readings_key_unique", "fact_player_readings", "unique", ("steam_app_id", "recorded_at")),
        Rule("readings_resolution", "fact_player_readings", "accepted_values", ("data_resolution",),
             ["hourly", "5min"]),
        Rule("readings_game", "fact_player_readings", "relationship", ("game_key",), ("dim_game", ("game_key",))),
        Rule("daily_key_unique", "daily_activity", "unique", ("steam_app_id", "activity_date", "data_resolution")),
        Rule("daily_day_key_unique", "daily_activity", "unique", ("daily_key",), severity="warn"),
        Rule("daily_ratio_range", "daily_activity", "range", ("completeness_ratio",), (0, None)),
        Rule("monthly_key_unique", "monthly_activity", "unique", ("steam_app_id", "activity_month")),
        Rule("monthly_source", "monthly_activity", "accepted_values", ("source",), ["scrape", "archive"]),
        Rule("prices_key_unique", "daily_prices", "unique", ("steam_app_id", "price_date")),
        Rule("prices_cut_range", "daily_prices", "range", ("cut",), (0, 100)),
        Rule("prices_price_not_null", "daily_prices", "not_null", ("price",)),
        Rule("episodes_key_unique", "discount_episodes", "unique", ("steam_app_id", "episode_start")),
        Rule("episodes_game", "discount_episodes", "relationship", ("game_key",), ("dim_game", ("game_key",))),
        Rule("effect_status", "discount_effect", "accepted_values", ("episode_status",), status_values),
        Rule("effect_outcome_only_valid", "discount_effect", "predicate", (),
             F.col("outcome").isNull() | (F.col("episode_status") == "valid")),
        Rule("health_class_values", "activity_health", "accepted_values", ("health_class",),
             ["no_monthly_data", "too_recent", "insufficient_history", "declining", "growing", "stable",
              "volatile"]),
        Rule("health_ladder", "activity_health", "predicate", (), _health_ladder_holds()),
        Rule("price_events_key_unique", "fact_price_events", "unique", ("itad_game_id", "shop_id", "event_at")),
        Rule("reviews_key_unique", "fact_user_reviews", "unique", ("steam_app_id", "recommendation_id")),
        Rule("critic_key_unique", "fact_critic_reviews", "unique", ("review_id",)),
        Rule("anomaly_status_values", "anomaly_scores", "accepted_values", ("score_status",),
             ["scored", "insufficient_baseline"]),
    ]


# ---- fingerprints ---------------------------------------------------------------------------

@dataclass(frozen=True)
class FingerprintSpec:
    table: str
    time_column: str | None = None
    drop: tuple[str, ...] = field(default_factory=tuple)


def row_hash(df: DataFrame, columns: Sequence[str]) -> Column:
    """Unsigned 64-bit hash of a row's values as DECIMAL(20,0).

    The columns' names and which values are missing are hashed too, so moving a null to another column changes
    the hash. Floating values are rounded to 6 decimals first; nested ones are hashed as JSON that keeps nulls.
    """
    parts = [F.lit(",".join(columns))]
    for c in columns:
        dtype = df.schema[c].dataType
        value = F.col(c)
        if isinstance(dtype, (DoubleType, FloatType)):
            value = F.round(value, 6)
        elif isinstance(dtype, (ArrayType, MapType, StructType)):
            value = F.to_json(F.struct(value), {"ignoreNullFields": "false"})
        parts += [value, F.col(c).isNull()]
    signed = F.xxhash64(*parts)
    return (signed.cast("decimal(20,0)") + F.when(signed < 0, F.lit(str(2 ** 64)).cast("decimal(20,0)")).otherwise(F.lit(0))
            ).cast("decimal(20,0)")


def table_fingerprint(tables: Mapping[str, DataFrame], specs: Sequence[FingerprintSpec],
                      cutoff: dt.datetime | None = dt.datetime(2026, 11, 1),
                      exclude_ids: Sequence[int] = ()) -> DataFrame:
    """Order-free, duplicate-sensitive row count and content hash per table; without ``cutoff``, of all rows."""
    out = None
    for spec in specs:
        df = tables[spec.table]
        if spec.time_column and cutoff is not None:
            tcol = F.col(spec.time_column)
            limit = F.lit(cutoff).cast("timestamp")
            is_date = df.schema[spec.time_column].dataType.typeName() == "date"
            df = df.where(tcol < (limit.cast("date") if is_date else limit))
        if exclude_ids and "steam_app_id" in df.columns:
            df = df.where(~F.col("steam_app_id").isin(list(exclude_ids)) | F.col("steam_app_id").isNull())
        cols = [c for c in df.columns if c not in spec.drop]
        fp = df.agg(F.count(F.lit(1)).alias("rows"),
                    F.sum(row_hash(df, cols)).cast("decimal(38,0)").alias("_sum")).select(
            F.lit(spec.table).alias("table_name"), "rows",
            F.coalesce(F.col("_sum").cast("string"), F.lit("0")).alias("fingerprint"))
        out = fp if out is None else out.unionByName(fp)
    return out


def diff_fingerprints(before: DataFrame, after: DataFrame, renames: Mapping[str, str] | None = None) -> DataFrame:
    """Tables added, removed, or changed in row count or content between two fingerprint runs."""
    new_name = F.col("table_name")
    for old, new in (renames or {}).items():
        new_name = F.when(F.col("table_name") == old, new).otherwise(new_name)
    joined = before.withColumn("table_name", new_name).alias("b").join(after.alias("a"), "table_name", "full_outer")
    change = (F.when(F.col("b.rows").isNull(), "added").when(F.col("a.rows").isNull(), "removed")
              .when(F.col("b.rows") != F.col("a.rows"), "rows")
              .when(F.col("b.fingerprint") != F.col("a.fingerprint"), "content"))
    return joined.select("table_name", change.alias("change"), F.col("b.rows").alias("rows_before"),
                         F.col("a.rows").alias("rows_after")).where(F.col("change").isNotNull())


# ---- duplicate audit ------------------------------------------------------------------------

def audit_keys(df: DataFrame, name: str, keys: Sequence[str], compared: Column) -> DataFrame:
    """Rows, distinct keys, repeated keys and keys whose copies hold conflicting values."""
    per_key = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"), F.count(compared).alias("_filled"),
        F.min(compared).alias("_least"), F.max(compared).alias("_most"))
    # A missing value differs from any other.
    conflicting = (F.col("_filled") > 0) & ((F.col("_filled") < F.col("_rows")) | (F.col("_least") != F.col("_most")))
    return per_key.agg(
        F.sum("_rows").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("_rows") > 1).alias("repeated_keys"),
        F.count_if(conflicting).alias("conflicting_keys"),
    ).select(F.lit(name).alias("audit"), "rows", "distinct_keys", "repeated_keys", "conflicting_keys")


def duplicate_audit(live: DataFrame, backfill: DataFrame, price_history: DataFrame, user_reviews: DataFrame,
                    monthly_scrape: DataFrame, app_details: DataFrame) -> DataFrame:
    readings = live.select(
        F.col("appid").alias("id"), "recorded_at", F.col("player_count").cast("double").alias("player_count")
    ).unionByName(backfill.select(F.col("steam_app_id").try_cast("bigint").alias("id"), "recorded_at",
                                  "player_count"))
    readings = spread(readings, ["id", "recorded_at"], live.count() + backfill.count())
    records = price_history.select(F.explode(F.from_json("records", schemas.PRICE_RECORDS)).alias("r")).select(
        F.col("r.itad_game_id").alias("itad_game_id"), F.col("r.shop.id").alias("shop_id"),
        F.try_to_timestamp(F.col("r.timestamp")).alias("event_at"), F.col("r.deal").alias("deal"))
    reviews = user_reviews.select("steam_app_id", F.explode(F.from_json("reviews", schemas.USER_REVIEWS_ARRAY))
                                  .alias("r")).select("steam_app_id", F.col("r.recommendationid").alias("rid"), "r")
    audits = [
        audit_keys(readings, "readings", ["id", "recorded_at"], F.col("player_count")),
        audit_keys(records, "price_events", ["itad_game_id", "shop_id", "event_at"], F.col("deal")),
        audit_keys(reviews, "user_reviews", ["steam_app_id", "rid"], F.col("r")),
        audit_keys(monthly_scrape, "monthly_scrape", ["steam_app_id", "month_label"],
                   F.struct("avg_players", "gain", "gain_pct", "peak_players")),
        audit_keys(app_details, "app_details", ["steam_app_id"], F.col("data")),
    ]
    out = audits[0]
    for a in audits[1:]:
        out = out.unionByName(a)
    return out


# ---- day boundaries -------------------------------------------------------------------------

SHIFT_BANDS = [("under_2pct", 1), ("2_to_10pct", 2), ("over_10pct", 3)]


def day_boundary_sensitivity(market: DataFrame, readings: DataFrame, zone: str = "Europe/Berlin") -> DataFrame:
    """How far flagged days' means move when the day is taken in ``zone`` instead of UTC."""
    flagged = market.where("is_anomaly").select("steam_app_id", "activity_date", "avg_players")
    local = readings.where(F.col("data_resolution") == FIVE_MIN).groupBy(
        "steam_app_id", F.to_date(F.from_utc_timestamp("recorded_at", zone)).alias("activity_date")).agg(
        F.avg("player_count").alias("local_mean"))
    shift = F.abs(F.col("local_mean") / F.col("avg_players") - 1)
    band = F.when(shift < 0.02, "under_2pct").when(shift <= 0.10, "2_to_10pct").when(shift > 0.10, "over_10pct")
    counted = flagged.join(local, ["steam_app_id", "activity_date"]).groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("flagged_days"))
    spark = market.sparkSession
    bands = spark.createDataFrame(SHIFT_BANDS, "band string, band_order int")
    return bands.join(counted, "band", "left").select(
        "band", F.coalesce("flagged_days", F.lit(0)).cast("bigint").alias("flagged_days"), "band_order"
    ).orderBy("band_order").drop("band_order")



def compare_fingerprints(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every fingerprinted table side by side: row counts before and after, and whether the content
    hash is unchanged."""
    joined = before.alias("b").join(after.alias("a"), "table_name", "full_outer")
    return joined.select(
        "table_name", F.col("b.rows").alias("rows_before"), F.col("a.rows").alias("rows_after"),
        (F.col("b.rows").eqNullSafe(F.col("a.rows"))
         & F.col("b.fingerprint").eqNullSafe(F.col("a.fingerprint"))).alias("unchanged"))
