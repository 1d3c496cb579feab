"""Exact order statistics without gathering a whole group into one task.

A group's exact median needs its middle values. Gathering every value of a group (``percentile``,
or a window over the group) puts the whole group into one task's memory, which fails when one group
holds most rows. Here a mergeable quantile sketch (``percentile_approx``, combined map-side) first
brackets the middle ranks in a narrow value band; a second pass counts the values below the band and
gathers only the values inside it, from which the exact order statistic is read. The band holds about
``4 / accuracy`` of the group, so the gathered part stays small however large the group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.operators.scalars import scalar

ACCURACY = 10_000
# Half-width of the bracketing band in quantile units: a few times the sketch's rank error.
_BAND = 3.0 / ACCURACY


def join_groups(df: DataFrame, per_group: DataFrame, groups: Sequence[str], how: str = "inner") -> DataFrame:
    """Join values computed per group to the group's rows; null keys are a group like any other."""
    right = per_group.withColumnsRenamed({c: f"_of_{c}" for c in groups})
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in groups]
    return df.join(right, same, how).drop(*[f"_of_{c}" for c in groups])


def _brackets(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    return df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(value, [max(0.0, 0.5 - _BAND), min(1.0, 0.5 + _BAND)], ACCURACY)
        .alias("_bounds"),
    )


def middle_items(df: DataFrame, groups: Sequence[str], value: str, ties: Sequence[str] = (),
                 payload: Sequence[str] = ()) -> DataFrame:
    """Per group: ``n`` and the items at the lower and upper middle positions.

    Items are ordered by ``value`` then ``ties`` ascending. The lower middle item sits at position
    ``(n - 1) // 2`` and the upper at ``n // 2`` (0-based). Rows with a null value are ignored.
    Returns ``groups``, ``n``, ``lower`` and ``upper`` (structs of value, ties and payload).
    """
    data = df.where(F.col(value).isNotNull())
    bounds = _brackets(data, groups, value)
    if groups:
        joined = join_groups(data, bounds, groups)
    else:
        joined = data.withColumns({"_n": scalar(bounds, "_n"), "_bounds": scalar(bounds, "_bounds")})
    lo, hi = F.col("_bounds")[0], F.col("_bounds")[1]
    item = F.struct(*[F.col(c) for c in [value, *ties, *payload]])
    in_band = (F.col(value) >= lo) & (F.col(value) <= hi)
    # Equal items are counted before the band is gathered: a value shared by a whole group is one entry.
    counted = joined.groupBy(*groups, F.when(in_band, item).alias("item")).agg(
        F.first("_n").alias("_n"), F.count_if(F.col(value) < lo).alias("_below"), F.count(F.lit(1)).alias("times"))
    banded = counted.groupBy(*groups).agg(
        F.first("_n").alias("n"), F.sum("_below").alias("_below"),
        F.array_sort(F.collect_list(F.when(F.col("item").isNotNull(), F.struct("item", "times")))).alias("_band"))
    item_type = counted.schema["item"].dataType

    def pick(pos: Column) -> Column:
        # The sketch guarantees the middle ranks fall inside the band; should it ever not, fail the
        # job rather than return a wrong or missing median.
        start = F.struct((F.col("_below") - 1).alias("last"), F.lit(None).cast(item_type).alias("item"))
        item = F.aggregate("_band", start, lambda seen, entry: F.struct(
            (seen["last"] + entry["times"]).alias("last"),
            F.when((seen["last"] < pos) & (pos <= seen["last"] + entry["times"]), entry["item"])
            .otherwise(seen["item"]).alias("item")))["item"]
        return F.when(item.isNull() & (F.col("n") > 0),
                      F.raise_error(F.lit("exact median: middle rank outside the bracketing band"))).otherwise(item)

    out = banded.select(
        *groups, "n",
        pick(F.floor((F.col("n") - 1) / 2)).alias("lower"),
        pick(F.floor(F.col("n") / 2)).alias("upper"),
    )
    return out if groups else out.where(F.col("n") > 0)


def exact_median(df: DataFrame, groups: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """Exact interpolated median per group (mean of the two middle values for an even count)."""
    mids = middle_items(df, groups, value)
    median = (F.col(f"lower.{value}") + F.col(f"upper.{value}")) / 2
    return mids.select(*groups, median.cast("double").alias(out))


# Sketch quantiles that cut a group from its middle outwards.
_MIDDLE_CUTS = sorted(0.5 + side * width for side in (-1, 1) for width in (_BAND, 0.003, 0.03, 0.3))


def medians_without(df: DataFrame, groups: Sequence[str], owner: str, value: str) -> DataFrame:
    """Per group and owner: ``observations``, the group's median ``value_all`` and ``value_without``, its
    median without the owner's rows (null if none is left). Rows with a null value are ignored.

    Leaving out k rows moves the median by at most k places. So the places around a group's middle, as
    many as its largest owner has rows, answer for every owner. One owner's rows must fit in memory.
    """
    data = df.where(F.col(value).isNotNull()).select(*groups, owner, value)
    own = data.groupBy(*groups, owner).agg(F.sort_array(F.collect_list(value)).alias("_own"))
    sizes = own.groupBy(*groups).agg(F.sum(F.size("_own")).alias("_n"), F.max(F.size("_own")).alias("_most"))
    sizes = sizes.select(*groups, "_n", F.floor((F.col("_n") - F.col("_most") - 1) / 2).alias("_from"),
                         F.floor((F.col("_n") + F.col("_most")) / 2).alias("_to"))

    # Slots of values between the cuts; only those that hold one of the wanted places are looked at closely.
    cuts = data.groupBy(*groups).agg(F.percentile_approx(value, _MIDDLE_CUTS, ACCURACY).alias("_cuts"))
    slotted = join_groups(data, cuts, groups).withColumn(
        "_slot", F.size(F.filter("_cuts", lambda cut: cut < F.col(value)))).drop("_cuts")
    in_order = Window.partitionBy(*groups).orderBy("_slot")
    slots = slotted.groupBy(*groups, "_slot").agg(F.count(F.lit(1)).alias("_rows"))
    slots = join_groups(slots.withColumn("_end", F.sum("_rows").over(in_order)), sizes, groups)
    slots = slots.where((F.col("_end") > F.col("_from")) & (F.col("_end") - F.col("_rows") <= F.col("_to")))
    near = join_groups(slotted, slots, [*groups, "_slot"]).groupBy(*groups, "_slot", value).agg(
        F.count(F.lit(1)).alias("_times"), *[F.first(c).alias(c) for c in ("_n", "_from", "_to", "_end", "_rows")])
    until = (F.col("_end") - F.col("_rows")
             + F.sum("_times").over(Window.partitionBy(*groups, "_slot").orderBy(value)))
    copies = F.least(until, F.col("_to") + 1) - F.greatest(until - F.col("_times"), F.col("_from"))
    middle = near.withColumn("_copies", copies.cast("int")).where("_copies > 0").groupBy(*groups).agg(
        F.first("_n").alias("_n"), F.greatest(F.first("_from"), F.lit(0)).alias("_from"),
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct(value, "_copies"))),
                              lambda entry: F.array_repeat(entry[value], entry["_copies"]))).alias("_middle"))

    def median(left: Column, removed: Column) -> Column:
        def at(place: Column) -> Column:
            # Every removed value up to the one found so far moves the place on by one.
            start = (F.floor(place) - F.col("_from")).cast("int")
            moved = F.aggregate(removed, start, lambda pos, gone: pos + (
                gone <= F.get("_middle", pos)).cast("int"))
            return F.get("_middle", moved)
        return F.when(left > 0, (at((left - 1) / 2) + at(left / 2)) / 2).cast("double")

    nothing = F.slice("_own", 1, 0)
    return join_groups(own, middle, groups).select(
        *groups, owner, F.size("_own").cast("bigint").alias("observations"),
        median(F.col("_n"), nothing).alias("value_all"),
        median(F.col("_n") - F.size("_own"), F.col("_own")).alias("value_without"))


RANK_BUCKETS = 256


def rank_desc(df: DataFrame, groups: Sequence[str], value: str, out: str = "rank") -> DataFrame:
    """``rank()`` (with gaps) by ``value`` descending, nulls last, within ``groups``.

    A window partitioned by ``groups`` alone would sort a whole group in one task. Instead each
    group's values are cut into about ``RANK_BUCKETS`` value ranges by sketch quantiles; a row's rank
    is the count of rows in higher ranges plus its rank inside its own range, so each window only
    sorts one range. Equal values always share a range, so ties keep equal ranks.
    """
    keys = list(groups)
    probs = [i / RANK_BUCKETS for i in range(1, RANK_BUCKETS)]
    cuts = df.groupBy(*keys).agg(F.percentile_approx(value, probs, ACCURACY).alias("_cuts"))
    data = join_groups(df, cuts, keys, "left") if keys else df.withColumn("_cuts", scalar(cuts, "_cuts"))
    v = F.col(value)
    bucket = F.when(v.isNull(), F.lit(RANK_BUCKETS)).otherwise(
        F.size(F.filter(F.col("_cuts"), lambda c: c > v)))
    tagged = data.withColumn("_bucket", bucket).drop("_cuts")
    sizes = tagged.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = (Window.partitionBy(*keys).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(*keys, "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    local = F.rank().over(Window.partitionBy(*keys, "_bucket").orderBy(v.desc_nulls_last()))
    ranked = join_groups(tagged.withColumn("_local", local), offsets, [*keys, "_bucket"])
    ranked = ranked.withColumn(out, (F.col("_offset") + F.col("_local")).cast("int"))
    return ranked.drop("_bucket", "_local", "_offset")
