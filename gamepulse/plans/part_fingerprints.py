"""Where two builds differ: fingerprints of every game's months in every table.

A part is all rows of a table with the same game and month. Each build keeps the row count and a content hash
of all its parts beside its tables, so two builds are compared without reading their tables again. After a
refresh, the rows of the large tables are hashed again only in parts that new files can have changed; the other
parts keep the fingerprint of the build before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.plans.quality import row_hash
from gamepulse.plans.refresh import REFRESHED_TABLES, TABLE_KEYS, RefreshedWarehouse
from gamepulse.plans.warehouse import Warehouse

PART = ["steam_app_id", "month"]
#: Large tables whose rows change only with newly staged rows of the same keys, or with the games in scope.
STAGED_FROM = {"fact_player_readings": "stage_player_readings", "fact_price_events": "stage_price_events",
               "fact_user_reviews": "stage_user_reviews"}


def month_of(table: DataFrame) -> Column:
    """First day of the month of a row's first date or timestamp; null where the table has neither."""
    times = [name for name, kind in table.dtypes if kind in ("date", "timestamp")]
    return F.trunc(F.to_date(times[0]), "month") if times else F.lit(None).cast("date")


def part_fingerprints(table: DataFrame) -> DataFrame:
    """Row count and content hash of each part. Row order doesn't matter, repeated rows do.

    Floating values count to 6 decimals. Rows without a game or a time form parts of their own.
    """
    hashed = table.select("steam_app_id", month_of(table).alias("month"), row_hash(table, sorted(table.columns)).alias("hash"))
    return hashed.groupBy(*PART).agg(F.count(F.lit(1)).alias("rows"), F.sum("hash").cast("string").alias("fingerprint"))


def _among(table: DataFrame, rows: DataFrame, keys: list[str], how: str = "left_semi") -> DataFrame:
    """The rows of ``table`` whose keys are among those of ``rows`` (or are not); nulls equal each other."""
    known = rows.select(*[F.col(key).alias(f"_{key}") for key in keys]).distinct()
    same = F.lit(True)
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"_{key}"))
    return table.join(known, same, how)


def renewed_fingerprints(stored: DataFrame, table: DataFrame, touched: DataFrame) -> DataFrame:
    """Stored fingerprints of a table's parts, with those of the ``touched`` parts taken from its present rows."""
    month = month_of(table)
    present = _among(table.withColumn("month", month), touched, PART).drop("month")
    return _among(stored, touched, PART, "left_anti").unionByName(part_fingerprints(present))


def touched_parts(after: RefreshedWarehouse, name: str) -> DataFrame:
    """Parts of a large table that hold, or held, rows with newly staged keys or of games that changed scope."""
    getattr(after, STAGED_FROM[name])  # writes what arrived
    arrived = after.spark.read.parquet(after.locations[f"{STAGED_FROM[name]}_arrived"])
    tables = [getattr(after.before, name), getattr(after, name)]
    found = [_among(table, after._rescoped, ["steam_app_id"]) for table in tables]
    # The key of a reading is its game and time, which tell the part; no table has to be searched for it.
    found += [arrived] if name == "fact_player_readings" else [_among(table, arrived, TABLE_KEYS[name]) for table in tables]
    parts = reduce(DataFrame.unionByName, [rows.select("steam_app_id", month_of(rows).alias("month")) for rows in found])
    # Written, so that Spark knows how short the list is before it joins a large table with it.
    return after._keep(f"{name}_touched_parts", parts.distinct())


def stored_fingerprints(build: Warehouse) -> DataFrame:
    """Fingerprints of all parts of a build's tables, written beside them when first needed."""
    stored = stored_fingerprints(build.before) if isinstance(build, RefreshedWarehouse) else None
    found = None
    for name in REFRESHED_TABLES:
        table = getattr(build, name)
        if "steam_app_id" not in table.columns:
            continue
        if stored is not None and name in STAGED_FROM:
            parts = renewed_fingerprints(stored.where(F.col("table_name") == name).drop("table_name"), table,
                                         touched_parts(build, name))
        else:
            parts = part_fingerprints(table)
        parts = parts.select(F.lit(name).alias("table_name"), *PART, "rows", "fingerprint")
        found = parts if found is None else found.unionByName(parts)
    return build._keep("part_fingerprints", found)


def changed_parts(before: DataFrame, after: DataFrame) -> DataFrame:
    """The parts whose rows differ between two builds' fingerprints, with their row counts in each."""
    sides = before.withColumn("is_new", F.lit(False)).unionByName(after.withColumn("is_new", F.lit(True)))

    def one(value: str, is_new: bool) -> Column:
        return F.max(F.when(F.col("is_new") == is_new, F.col(value)))

    return (sides.groupBy("table_name", *PART)
            .agg(F.coalesce(one("rows", False), F.lit(0)).alias("rows_before"),
                 F.coalesce(one("rows", True), F.lit(0)).alias("rows_after"),
                 one("fingerprint", False).eqNullSafe(one("fingerprint", True)).alias("same"))
            .where(~F.col("same") | (F.col("rows_before") != F.col("rows_after"))).drop("same"))
