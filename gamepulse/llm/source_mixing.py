"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words from its weight, at most a few times what it has. Within a
source, documents expect copies in proportion to the logarithm of their length, so longer ones are
preferred mildly. Certain whole copies are allocated first. The fraction that is left is an inclusion
probability: documents are ranked by their random odds divided by their inclusion odds, and the first
ones are taken until the source's target is full.

No source is ever ordered in one task. Ranks are first summed in narrow bins; only the bin in which
the target is reached is looked at row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gamepulse.llm.common import WORD_PATTERN, unused_name, written

#: Rank bins per source: the bin that needs an order holds about this part of a source's rows.
BINS = 1 << 14


def shared_out(rows: DataFrame, within: Sequence[str], weight: Column, most: Column, total: Column
               ) -> DataFrame:
    """Add ``share``: ``total`` shared by ``weight``, where no row gets more than ``most``.

    What a full row can't take goes to the others by weight. So every row gets the smaller of ``most``
    and weight times one level. Rows fill up in the order of most / weight, which gives the level from
    running sums.
    """
    fill = rows.withColumns({"_weight": weight.cast("double"), "_most": most.cast("double")})
    fill = fill.withColumn("_full", F.col("_most") / F.col("_weight"))
    all_rows = W.partitionBy(*within)
    earlier = all_rows.orderBy("_full").rangeBetween(W.unboundedPreceding, W.currentRow)
    # The level at which the rows up to this one are full, if the others share the rest.
    left = F.sum("_weight").over(all_rows) - F.sum("_weight").over(earlier)
    fill = fill.withColumn("_needed", F.sum("_most").over(earlier) + left * F.col("_full"))
    open_row = F.col("_needed") >= total.cast("double") * (1 - 1e-12)
    fill = fill.withColumns({
        "_taken": F.coalesce(F.sum(F.when(~open_row, F.col("_most"))).over(all_rows), F.lit(0.0)),
        "_open": F.sum(F.when(open_row, F.col("_weight"))).over(all_rows)})
    level = (total.cast("double") - F.col("_taken")) / F.col("_open")
    return (fill.withColumn("share", F.when(open_row, F.least(level * F.col("_weight"), F.col("_most")))
                            .otherwise(F.col("_most")))
            .drop("_weight", "_most", "_full", "_needed", "_taken", "_open"))


def uniform(*columns: Column, seed: int) -> Column:
    """A number strictly between 0 and 1 from the hash of the columns."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12)
    return (bits.cast("double") + 0.5) / float(1 << 52)


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most_copies: float = 3.0
                   ) -> DataFrame:
    """``target`` words for each source of (source, source_size).

    Sources in code-point order, the missing one last, take the weights in turn. They share the total
    of all sizes. One row per source passes here, whatever the number of documents.
    """
    everything = W.partitionBy(F.lit(0))
    turn = (F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    rows = sizes.withColumns({"_turn": turn, "_total": F.sum("source_size").over(everything)})
    weight = F.element_at(F.array(*[F.lit(float(value)) for value in weights]), (F.col("_turn") + 1).cast("int"))
    return (shared_out(rows.withColumn("_one", F.lit(0)), ["_one"], weight,
                       most_copies * F.col("source_size"), F.col("_total"))
            .select("source", "source_size", F.coalesce("share", F.lit(0.0)).alias("target")))


def planned_copies(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_copies: int = 3,
                   seed: int = 11) -> DataFrame:
    """How often the mix takes each row of (doc_id, size, source): adds source_size, target, copies.

    Sizes are zero or more. Reruns agree. Rows with the same doc_id are told apart by ``seal``, a hash
    of their text, and are one another's copies if that is equal too: then any of them may be taken.
    Rows of size zero are never taken; a source without words has target 0. Without rows, the result
    is empty.
    """
    length_class = F.when(F.col("size") > 0, F.floor(F.log2(F.col("size").cast("double")))).otherwise(-1)
    rows = docs.withColumn("length_class", length_class.cast("int"))
    classes = written(rows.groupBy("source", "length_class").agg(F.sum("size").alias("class_size")),
                      "mix-classes")
    targets = source_targets(classes.groupBy("source").agg(F.sum("class_size").alias("source_size")), weights,
                             most_copies)
    expected = (classes.join(targets.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of")))
                .drop("_of"))
    expected = shared_out(expected.filter("class_size > 0"), ["source"],
                          (F.col("length_class") + 1) * F.col("class_size"),
                          most_copies * F.col("class_size"), F.col("target"))
    expected = written(expected.select(F.col("source").alias("_of"), F.col("length_class").alias("_class"),
                                       (F.col("share") / F.col("class_size")).alias("expected")), "mix-copies")
    targets = written(targets.withColumnRenamed("source", "_source"), "mix-targets")

    chance = F.col("expected") - F.col("whole")
    draw = uniform(F.col("doc_id"), F.col("seal"), seed=seed)
    # Pareto rank q = random odds / inclusion odds, from 0 to infinity; q / (1 + q) has the same order.
    odds = draw / (1 - draw) * (1 - chance) / chance
    ranked = (rows.join(expected, F.col("source").eqNullSafe(F.col("_of"))
                        & (F.col("length_class") == F.col("_class")), "left").drop("_of", "_class")
              .join(targets, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
              .withColumn("whole", F.coalesce(F.floor(F.col("expected") + 1e-9), F.lit(0)).cast("int"))
              .withColumn("rank", F.when(chance > 1e-9, odds / (1 + odds)))
              .withColumn("bin", F.floor(F.col("rank") * BINS).cast("int")))
    ranked = written(ranked, "mix-ranks")

    # What the whole copies leave of the target, and the bin in which that is used up.
    whole = ranked.groupBy("source").agg(
        F.first("target").alias("_target"), F.sum(F.col("whole") * F.col("size")).alias("_whole"))
    by_source = W.partitionBy("source").orderBy("bin")
    bins = (ranked.filter("rank is not null").groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
            .withColumn("until", F.sum("bin_size").over(by_source)))
    cut = (bins.join(whole.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of")))
           .withColumn("room", F.col("_target") - F.col("_whole"))
           .filter("until >= room").groupBy("source")
           .agg(F.min_by(F.struct("bin", (F.col("room") - F.col("until") + F.col("bin_size")).alias("room")),
                         "bin").alias("cut"))
           .select(F.col("source").alias("_of"), "cut"))
    cut = written(cut, "mix-cuts")

    decided = ranked.join(cut, F.col("source").eqNullSafe(F.col("_of")), "left").drop("_of")
    at_cut = F.col("bin") == F.col("cut.bin")
    clear = decided.filter(F.coalesce(~at_cut, F.lit(True))).withColumn(
        "extra", F.coalesce((F.col("cut").isNull() | (F.col("bin") < F.col("cut.bin"))) & F.col("rank").isNotNull(),
                            F.lit(False)).cast("int"))
    in_order = W.partitionBy("source").orderBy("rank", "doc_id", "seal").rowsBetween(W.unboundedPreceding, 0)
    # A document over the edge is taken if that ends nearer to the target.
    edge = decided.filter(at_cut).withColumn(
        "extra", (F.sum("size").over(in_order) - F.col("size") / 2 <= F.col("cut.room")).cast("int"))
    copies = F.when(F.col("size") > 0, F.col("whole") + F.col("extra")).otherwise(0)
    return clear.unionByName(edge).select(
        *docs.columns, F.coalesce("source_size", F.lit(0)).alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"), copies.alias("copies"))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def measured(docs: DataFrame) -> DataFrame:
    """The columns that mixing needs, without the texts."""
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                       F.xxhash64("text").alias("seal"))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its columns unchanged.

    Rows repeated in ``docs`` are all taken as often as the one of them that is taken most.
    """
    plan = planned_copies(measured(docs), **options).filter("copies > 0")
    plan = plan.groupBy("doc_id", "seal").agg(F.max("copies").alias("copies"))
    id_name, seal, copies = (unused_name(docs, name) for name in ("_planned_id", "_seal", "_copies"))
    plan = plan.select(F.col("doc_id").alias(id_name), F.col("seal").alias(seal), F.col("copies").alias(copies))
    return (docs.join(plan, docs["doc_id"].eqNullSafe(plan[id_name]) & (F.xxhash64(docs["text"]) == plan[seal]))
            .withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies).cast("int"))))
            .select(*docs.columns))
