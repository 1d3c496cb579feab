"""Near-duplicate documents by weighted MinHash signatures made from hashed darts.

A text is the multiset of its runs of five words. Every run is a region as wide as its count, at which
darts arrive over time; when and where they land depends on the run alone, through its hash. Each dart
belongs to one coordinate of the signature, and the earliest dart of each coordinate that lands within
the text's regions is kept. Two texts agree in a coordinate with the probability of their weighted
Jaccard similarity. Long texts see few darts per run, so a signature costs about as many steps as the
text has words, whatever the number of coordinates.

Signatures are cut into bands; texts that agree in a band are candidates. A bucket of candidates is
never turned into all its pairs: every member is compared with the bucket's first, and what that
connects is one group. Only members outside a bucket's largest group are compared with the others, so
no link between groups is lost. The signatures settle clear cases, the texts themselves the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.common import chunks, mixed, unused_name, window_hashes, word_hashes, written
from gamepulse.llm.components import components

RUN = 5
SIMILAR = 0.8
BANDS, ROWS = 40, 6
COORDINATES = BANDS * ROWS
#: Four standard errors of a similarity of 0.8 as the signature estimates it.
MARGIN = 4 * (SIMILAR * (1 - SIMILAR) / COORDINATES) ** 0.5
#: Members of a bucket that are compared in one task.
BLOCK = 2_000
STEP = np.uint64(0x9E3779B97F4A7C15)
SKETCH = "struct<seal:bigint,bands:array<bigint>,marks:binary>"


def runs(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of words and their counts; a text of fewer than five words is one run."""
    if not len(hashes):
        return hashes, np.empty(0, np.int64)
    return np.unique(window_hashes(hashes, min(RUN, len(hashes))), return_counts=True)


def unit(numbers: np.ndarray) -> np.ndarray:
    """Hashes as numbers strictly between 0 and 1."""
    return ((numbers >> np.uint64(11)).astype(float) + 0.5) / float(1 << 53)


def dart_signatures(owners: np.ndarray, elements: np.ndarray, weights: np.ndarray, texts: int,
                    size: int = COORDINATES) -> np.ndarray:
    """The earliest dart (its hash) per text and coordinate; all zero for texts without elements.

    An element's width is cut into [0, 1), [1, 2), [2, 4), ..., so that elements of different weights
    share the darts of the width that they share.
    """
    earliest = np.full(texts * size, np.inf)
    darts = np.zeros(texts * size, np.uint64)
    levels = np.ceil(np.log2(np.maximum(weights, 1))).astype(np.int64) + 1
    row = np.repeat(np.arange(len(elements)), levels)
    level = np.arange(len(row)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.maximum(low, 1.0)
    text, weight = owners[row], weights[row]
    dart = mixed(elements[row] + level.astype(np.uint64) * STEP)
    time = -np.log(unit(dart)) / width
    total = np.bincount(owners, weights, texts)
    until = size * (np.log(size) + 3) / np.maximum(total, 1)  # fills all coordinates, most likely
    while True:
        flying = np.flatnonzero(time <= until[text])
        while len(flying):
            place = mixed(dart[flying] ^ STEP)
            inside = low[flying] + width[flying] * unit(mixed(place)) < weight[flying]
            landed = flying[inside]
            coordinate = text[landed] * size + (place[inside] % np.uint64(size)).astype(np.int64)
            np.minimum.at(earliest, coordinate, time[landed])
            first = time[landed] == earliest[coordinate]
            darts[coordinate[first]] = place[inside][first]
            dart[flying] = mixed(dart[flying] + STEP)
            time[flying] -= np.log(unit(dart[flying])) / width[flying]
            flying = flying[time[flying] <= until[text[flying]]]
        short = np.isinf(earliest.reshape(texts, size)).any(1) & (total > 0)
        if not short.any():
            return darts.reshape(texts, size)
        until[short] *= 2


def _elements(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, hash and count of the distinct runs of all texts."""
    hashes, sizes = word_hashes(texts)
    found = [runs(own) for own in np.split(hashes, np.cumsum(sizes)[:-1])]
    owners = np.repeat(np.arange(len(texts)), [len(own) for own, _ in found])
    return owners, np.concatenate([own for own, _ in found]), np.concatenate([counts for _, counts in found])


def sketches(texts: pa.Array) -> pa.Array:
    """Seal (equal for texts with the same runs), band hashes and coordinates' marks of each text.

    Texts without words have neither: they resemble nothing.
    """
    values = [text or "" for text in texts.to_pylist()]
    rows: list[dict | None] = [None] * len(values)
    for group in chunks(values):
        owners, elements, counts = _elements([values[at] for at in group])
        darts = dart_signatures(owners, elements, counts, len(group))
        seals = np.zeros(len(group), np.uint64)
        np.add.at(seals, owners, mixed(elements ^ mixed(counts.astype(np.uint64))))
        bands = np.zeros((len(group), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for column in range(ROWS):
            bands = mixed(bands * STEP + darts[:, column::ROWS])
        marks = darts.astype(np.uint16)
        has_words = np.bincount(owners, minlength=len(group)) > 0
        for at, place in enumerate(group):
            if has_words[at]:
                rows[place] = {"seal": seals[at].astype(np.int64), "bands": bands[at].astype(np.int64),
                               "marks": marks[at].tobytes()}
    return pa.array(rows, pa.struct([("seal", pa.int64()), ("bands", pa.list_(pa.int64())), ("marks", pa.binary())]))


def agreement(left: pa.Array, right: pa.Array) -> pa.Array:
    """The part of the coordinates in which two signatures agree: an estimate of the similarity."""
    pairs = zip(left.to_pylist(), right.to_pylist(), strict=True)
    return pa.array([float(np.mean(np.frombuffer(a, np.uint16) == np.frombuffer(b, np.uint16))) for a, b in pairs],
                    pa.float64())


def similarity(left: str, right: str) -> float:
    """The weighted Jaccard similarity of two texts' runs."""
    return shared_part(*(runs(word_hashes([text])[0]) for text in (left, right)))


def shared_part(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> float:
    """The weighted Jaccard similarity of two multisets: distinct elements and their counts."""
    (a, n), (b, m) = left, right
    _, at, to = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    shared = np.minimum(n[at], m[to]).sum()
    return float(shared / max(n.sum() + m.sum() - shared, 1))


def similarities(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array([similarity(a, b) for a, b in zip(left.to_pylist(), right.to_pylist(), strict=True)],
                    pa.float64())


def _similar(pairs: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the distinct pairs (a, b) whose texts are similar enough."""
    def both(rows: DataFrame, table: DataFrame, value: str) -> DataFrame:
        for side in ("a", "b"):
            rows = rows.join(table.select(F.col("node").alias(side), F.col(value).alias(f"{value}_{side}")), side)
        return rows

    estimate = F.arrow_udf(agreement, "double")
    exact = F.arrow_udf(similarities, "double")
    rated = written(both(pairs, nodes, "marks").select("a", "b", estimate("marks_a", "marks_b").alias("near"))
                    .filter(F.col("near") >= SIMILAR - MARGIN), "dedup-rated")
    unclear = both(rated.filter(F.col("near") < SIMILAR + MARGIN), texts, "text")
    return rated.filter(F.col("near") >= SIMILAR + MARGIN).select("a", "b").unionByName(
        unclear.filter(exact("text_a", "text_b") >= SIMILAR).select("a", "b"))


def links_between(left: pa.Table, right: pa.Table) -> pa.Table:
    """Pairs (a, b) of similar texts, one from each side, of different parts and one bucket.

    Texts that share several buckets are compared in the one of their first common band.
    """
    found: list[tuple[int, int]] = []
    if left.num_rows and right.num_rows:
        sides = []
        for table in (left, right):
            marks = np.frombuffer(b"".join(table["marks"].to_pylist()), np.uint16).reshape(-1, COORDINATES)
            sides.append((table["node"].to_numpy(), table["part"].to_numpy(), marks, table["runs"], table["counts"]))
        (nodes, parts, marks, own_runs, own_counts), (others, other_parts, other_marks, runs_of, counts_of) = sides
        band = left["band"][0].as_py()
        for at, node in enumerate(nodes):
            same = other_marks == marks[at]
            near = np.flatnonzero((same.mean(1) >= SIMILAR - MARGIN) & (other_parts != parts[at]))
            bands = same[near].reshape(len(near), BANDS, ROWS).all(2)
            near = near[(bands.argmax(1) == band) | ~bands.any(1)]
            if len(near):
                own = own_runs[at].values.to_numpy(), own_counts[at].values.to_numpy()
                found += [(node, others[to]) for to in near.tolist()
                          if shared_part(own, (runs_of[to].values.to_numpy(), counts_of[to].values.to_numpy())) >= SIMILAR]
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def _links_across(placed: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Similar pairs (a, b) that share a bucket but not yet a part.

    Members outside a bucket's largest part meet all its members, in blocks of bounded size. Only true
    links leave a block, so their number does not grow with the square of a bucket.
    """
    largest = (placed.groupBy("bucket", "part").count().groupBy("bucket")
               .agg(F.max_by("part", F.struct("count", "part")).alias("largest"), F.sum("count").alias("n"),
                    F.count("*").alias("parts")).filter("parts > 1").drop("parts"))
    mixed_buckets = written(placed.join(largest, "bucket").withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int")),
                            "dedup-mixed")

    def run_counts(values: pa.Array) -> pa.Array:
        found = [runs(word_hashes([text or ""])[0]) for text in values.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([own.view(np.int64) for own, _ in found], pa.list_(pa.int64())),
                                           pa.array([counts for _, counts in found], pa.list_(pa.int64()))],
                                          ["runs", "counts"])

    count = F.arrow_udf(run_counts, "struct<runs:array<bigint>,counts:array<bigint>>")
    profiles = written(mixed_buckets.select("node").distinct().join(nodes.select("node", "marks"), "node")
                       .join(texts, "node").dropDuplicates(["node"]).withColumn("found", count("text"))
                       .select("node", "marks", "found.*"), "dedup-profiles")
    members = mixed_buckets.join(profiles, "node")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    columns = ["bucket", "band", "node", "part", "marks", "runs", "counts"]
    left = members.filter("part != largest").select(*columns, block.alias("i"), every.alias("j"))
    right = members.select(*[F.col(name).alias(name) for name in columns], block.alias("j"), every.alias("i"))
    keys = ["bucket", "i", "j"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(links_between, "a bigint, b bigint").distinct()


def duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, group_id) for every row of ``docs``; group_id is the least doc_id of the row's group.

    Groups are the connected components of the texts with a similarity of 0.8 or more. Texts without
    words, and missing ones, are alone. Rows that repeat a doc_id with another text may be in several
    groups. Rows without a doc_id have no group. An empty table gives an empty result.
    """
    sketch = F.arrow_udf(sketches, SKETCH)
    rows = written(docs.select(F.col(doc_id).alias("doc_id"), sketch(F.col(text)).alias("sketch"))
                   .select("doc_id", "sketch.*"), "dedup-sketches")
    # Equal texts are one node, named by its least doc_id; copies meet before the shuffle.
    nodes = written(rows.filter("seal is not null and doc_id is not null").groupBy("seal")
                    .agg(F.min(F.struct("doc_id", "bands", "marks")).alias("first"))
                    .select("seal", F.col("first.doc_id").alias("node"), "first.bands", "first.marks"), "dedup-nodes")
    texts = docs.select(F.col(doc_id).alias("node"), F.col(text).alias("text"))

    in_buckets = nodes.select("node", F.posexplode("bands").alias("band", "bucket"))
    heads = in_buckets.groupBy("bucket").agg(F.min("node").alias("head"), F.count("*").alias("n")).filter("n > 1")
    shared = written(in_buckets.join(heads.drop("n"), "bucket"), "dedup-buckets")
    to_heads = shared.filter("node != head").select(F.col("head").alias("a"), F.col("node").alias("b")).distinct()
    links = written(_similar(to_heads, nodes, texts), "dedup-links")

    placed = written(shared.join(components(links), "node", "left")
                     .withColumn("part", F.coalesce("component", "node")).drop("component"), "dedup-parts")
    groups = components(links.unionByName(_links_across(placed, nodes, texts)))
    return (rows.select("doc_id", "seal").join(nodes.select("seal", "node"), "seal", "left")
            .join(groups, "node", "left")
            .select("doc_id", F.coalesce("component", "node", "doc_id").alias("group_id")))


def keep_one_each(docs: DataFrame) -> DataFrame:
    """One document of each group, the one with the least doc_id; columns unchanged.

    Rows are told apart by doc_id and text together. So texts that share a doc_id are compared like any others, and
    so are rows without one, which are kept if no copy has a doc_id. Of equal rows one stays.
    """
    key = unused_name(docs, "_key")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    groups = duplicate_groups(keyed, key).select(F.col("doc_id").alias("_member"), "group_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col(key).alias("key")))
    kept = (keyed.select("doc_id", key).join(groups, F.col(key) == F.col("_member")).groupBy("group_id")
            .agg(first.alias("first")).select(F.col("first.key").alias(key)))
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).drop(key)
