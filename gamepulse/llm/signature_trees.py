"""Texts with nearly the same word sequences, joined with signature trees.

A text is the set of its runs of three words, its shingles. Two texts are linked if they share at least
90 % of all shingles that either has.

Linked texts differ in few shingles, at most a nineteenth of what both have together. So if a hash deals
the shingles into one part more than that number, at least one part is the same in both. Texts that agree
in a part are brought together; whatever else is linked to them is there too. Each such family is
searched with a signature tree. Its leaves are the texts, each with its size and a bitmap of its shingles;
a node above holds the bits of all texts below it, the range of their sizes and the least overlap that
any of them needs. The tree is traversed against itself: a pair of nodes is left out if their bitmaps
can't overlap enough, if their sizes are too far apart, or if everything below them is connected already.
Pairs of texts that remain are compared shingle by shingle. No link is missed, and a family of n copies
costs about n comparisons, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.common import chunks, mixed, window_hashes, word_hashes, written
from gamepulse.llm.components import components

SHINGLE = 3
#: Linked sets share this many hundredths of their union.
SIMILAR = 90
#: Texts that are searched in one tree, and shingles that they have together.
BLOCK, SHINGLES = 2_000, 4_000_000
#: Members of families, some 50 bytes each, that are broadcast rather than joined by a shuffle of all texts.
FEW_MEMBERS = 500_000
#: Children of a node, and node pairs that are expanded at once.
FAN, STEP = 8, 256
#: Ways to deal shingles into parts that are tried while too many parts stay empty.
DEALS = 4
SKETCH = "struct<size:bigint,seal:bigint,parts:array<bigint>>"
LINKS = "a bigint, b bigint"


def _size_classes() -> np.ndarray:
    """Lower bounds of the size classes; sets that differ by a tenth are in one class or in neighbouring ones."""
    bounds = [1, 10]
    while bounds[-1] < 1 << 40:
        bounds.append(bounds[-1] * 13 // 10)
    return np.array(bounds)


CLASSES = _size_classes()


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """The distinct shingles of each text, as sorted hashes; A to Z count as small letters."""
    hashes, sizes = word_hashes([text.encode().lower().decode() for text in texts])
    return [np.unique(window_hashes(own, min(SHINGLE, len(own)))) if len(own) else own
            for own in np.split(hashes, np.cumsum(sizes)[:-1])]


def dealt_parts(sets: list[np.ndarray]) -> list[np.ndarray]:
    """Hashes of the parts of each set, of which two linked sets always share one.

    A set that fills no more parts than linked sets may differ in is dealt anew; if that fails again and
    again, it is brought together with all such sets of its size.
    """
    sizes = np.array([len(own) for own in sets])
    elements = np.concatenate(sets)
    begins = np.cumsum(sizes) - sizes
    own_class = np.searchsorted(CLASSES, sizes, "right") - 1
    near_next = np.flatnonzero((sizes > 0) & (100 * sizes >= SIMILAR * CLASSES[own_class + 1]))
    owner = np.concatenate([np.flatnonzero(sizes), near_next])
    level = np.concatenate([own_class[sizes > 0], own_class[near_next] + 1])
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for deal in range(DEALS):
        differing = 2 * (CLASSES[level + 1] - 1) * (100 - SIMILAR) // (100 + SIMILAR)
        parts = differing + 1 + differing // 16
        ends = np.cumsum(parts)
        count = sizes[owner]
        row = np.repeat(np.arange(len(owner)), count)
        values = elements[np.arange(len(row)) + np.repeat(begins[owner] - np.cumsum(count) + count, count)]
        place = (mixed(values + np.uint64(deal + 1)) % parts[row].astype(np.uint64)).astype(np.int64) + (ends - parts)[row]
        sums = np.zeros(parts.sum(), np.uint64)
        np.add.at(sums, place, mixed(values))
        filled = np.bincount(place, minlength=len(sums)) > 0
        part_row = np.repeat(np.arange(len(owner)), parts)
        number = np.arange(len(sums)) - (ends - parts)[part_row]
        keys = mixed(sums ^ mixed((level[part_row] * DEALS + deal << 32 | number).astype(np.uint64)))
        found.append((owner[part_row[filled]], keys[filled]))
        few = np.bincount(part_row[filled], minlength=len(owner)) <= differing
        owner, level = owner[few], level[few]
    found.append((owner, mixed(level.astype(np.uint64))))
    owners, keys = (np.concatenate(part) for part in zip(*found, strict=True))
    order = np.argsort(owners, kind="stable")
    return np.split(keys[order], np.cumsum(np.bincount(owners, minlength=len(sets)))[:-1])


def seal_of(shingles: np.ndarray) -> int | None:
    """One number for a whole set; none for the empty set."""
    return int(mixed(shingles).sum(dtype=np.uint64).astype(np.int64)) if len(shingles) else None


def sketches(texts: pa.Array) -> pa.Array:
    """Size, seal (equal for equal sets) and parts of each text; texts without words have size 0 alone."""
    values = [text or "" for text in texts.to_pylist()]
    rows: list[dict | None] = [None] * len(values)
    for group in chunks(values):
        sets = shingle_sets([values[at] for at in group])
        for at, own, parts in zip(group, sets, dealt_parts(sets), strict=True):
            rows[at] = {"size": len(own), "seal": seal_of(own), "parts": parts.view(np.int64) if len(own) else None}
    return pa.array(rows, pa.struct([("size", pa.int64()), ("seal", pa.int64()), ("parts", pa.list_(pa.int64()))]))


def are_linked(left: np.ndarray, right: np.ndarray) -> bool:
    """Whether two sorted sets share enough of their union."""
    both = np.concatenate([left, right])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= SIMILAR * (len(both) - shared)


class SignatureTree:
    """A tree over sets: every node has a bitmap, a range of sizes and the least overlap needed below it."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        sizes = np.array([len(own) for own in sets])
        width = 1 << int(np.clip(4 * np.median(sizes), 256, 1 << 16) - 1).bit_length()
        bits = np.zeros((len(sets), width), bool)
        bits[np.repeat(np.arange(len(sets)), sizes), (np.concatenate(sets) % np.uint64(width)).astype(np.int64)] = True
        maps = np.packbits(bits, axis=1).view(np.uint64)
        needed = bits.sum(1) - sizes * (100 - SIMILAR) // 100
        #: From the leaves up: bitmaps, least and greatest sizes, least overlaps.
        self.levels = [(maps, sizes, sizes, needed)]
        while len(maps) > FAN:
            starts = np.arange(0, len(maps), FAN)
            maps, low, high, needed = self.levels[-1]
            maps = np.bitwise_or.reduceat(maps, starts)
            self.levels.append((maps, np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts),
                                np.minimum.reduceat(needed, starts)))
            maps = self.levels[-1][0]

    def possible(self, level: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the sets below two nodes can be linked, by their sizes and their greatest possible overlap."""
        maps, low, high, needed = self.levels[level]
        fits = (100 * high[left] >= SIMILAR * low[right]) & (100 * high[right] >= SIMILAR * low[left])
        at = np.flatnonzero(fits)
        overlap = np.bitwise_count(maps[left[at]] & maps[right[at]]).sum(1, dtype=np.int64)
        fits[at] = overlap >= np.maximum(needed[left[at]], needed[right[at]])
        return fits

    def links(self, labels: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs of linked sets that connect those of different labels, without any that add nothing.

        ``labels`` says what is connected already, and is kept up to date.
        """
        top = len(self.levels) - 1
        nodes = np.arange(len(self.levels[top][0]))
        left, right = (side.ravel() for side in np.meshgrid(nodes, nodes))
        open_pairs = [(top, left[left <= right], right[left <= right])]
        while open_pairs:
            level, left, right = open_pairs.pop()
            if len(left) > STEP:
                open_pairs.append((level, left[STEP:], right[STEP:]))
                left, right = left[:STEP], right[:STEP]
            starts = np.arange(0, len(labels), FAN ** level)
            low, high = np.minimum.reduceat(labels, starts), np.maximum.reduceat(labels, starts)
            apart = (low[left] != high[right]) | (low[right] != high[left])
            left, right = left[apart], right[apart]
            near = self.possible(level, left, right)
            left, right = left[near], right[near]
            if level:
                size, steps = len(self.levels[level - 1][0]), np.arange(FAN * FAN)
                left = (left[:, None] * FAN + steps // FAN).ravel()
                right = (right[:, None] * FAN + steps % FAN).ravel()
                inside = (left < size) & (right < size) & (left <= right)
                if inside.any():
                    open_pairs.append((level - 1, left[inside], right[inside]))
                continue
            for a, b in zip(left.tolist(), right.tolist(), strict=True):
                if labels[a] != labels[b] and are_linked(self.sets[a], self.sets[b]):
                    labels[labels == labels[b]] = labels[a]
                    yield a, b


def links_in_block(block: pa.Table) -> pa.Table:
    """Links (a, b) between texts of different parts; alike texts lie side by side in the tree."""
    nodes, parts, shingles = block["node"].to_numpy(), block["part"].to_numpy(), block["shingles"].combine_chunks()
    ends = shingles.offsets.to_numpy()
    values = shingles.values.to_numpy().view(np.uint64)
    sets = [values[begin:end] for begin, end in zip(ends[:-1], ends[1:], strict=True)]
    order = np.lexsort(([len(own) for own in sets], [own[0] for own in sets], block["family"].to_numpy()))
    found = [(nodes[order[a]], nodes[order[b]])
             for a, b in SignatureTree([sets[at] for at in order]).links(np.unique(parts[order], return_inverse=True)[1])]
    return pa.table({name: pa.array([pair[at] for pair in found], pa.int64()) for at, name in enumerate("ab")})


def _family_links(members: DataFrame) -> DataFrame:
    """Links that connect each family's members: (family, node, size, shingles).

    Small families share a tree. Large ones are cut into blocks that each hold the family's first text too.
    What that leaves outside a family's largest part then meets all its members, again in blocks.
    """
    def blocks(rows: str, size: str):
        return F.greatest(F.ceil(F.col(rows) / BLOCK), F.ceil(F.col(size) / SHINGLES)).cast("int")

    def every(count: str):
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    def dealt(count: str):
        return F.pmod(F.xxhash64("node"), F.col(count)).cast("int")

    sizes = (members.groupBy("family").agg(F.count("*").alias("n"), F.sum("size").alias("total"))
             .select("family", blocks("n", "total").alias("blocks")))
    placed = members.join(sizes, "family")
    texts, total = members.agg(F.count("*"), F.sum("size")).first()
    trees = 1 + 2 * max(texts // BLOCK, (total or 0) // SHINGLES)
    columns = ["family", "node", "part", "shingles"]
    small = placed.filter("blocks = 1").select(
        F.lit(None).cast("bigint").alias("of"), F.pmod(F.xxhash64("family"), F.lit(trees)).cast("int").alias("block"),
        "family", "node", F.col("node").alias("part"), "shingles")
    large = placed.filter("blocks > 1").withColumn("part", F.col("node"))
    first = large.filter("node = family").withColumn("block", every("blocks"))
    rest = large.filter("node != family").withColumn("block", dealt("blocks"))
    cut = first.unionByName(rest).select(F.col("family").alias("of"), "block", *columns)
    links = written(small.unionByName(cut).groupBy("of", "block").applyInArrow(links_in_block, LINKS), "links")

    if not sizes.filter("blocks > 1").limit(1).count():
        return links
    known = written(large.drop("part").join(components(links), "node", "left")
                    .withColumn("part", F.coalesce("component", "node")).drop("component"), "parts")
    outside = (known.groupBy("family", "part").agg(F.count("*").alias("n"), F.sum("size").alias("total"))
               .groupBy("family").agg(F.max_by("part", F.struct("n", "part")).alias("largest"),
                                      (F.sum("n") - F.max("n")).alias("n"), F.sum("total").alias("total"))
               .filter("n > 0").select("family", "largest", blocks("n", "total").alias("others")))
    known = known.join(outside, "family")
    left = known.filter("part != largest").withColumn("i", dealt("others")).withColumn("j", every("blocks"))
    right = known.withColumn("j", dealt("blocks")).withColumn("i", every("others"))
    across = (left.unionByName(right).select("i", "j", *columns).groupBy("family", "i", "j")
              .applyInArrow(links_in_block, LINKS))
    return links.unionByName(written(across, "links"))


def joined_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row: the size of its set, and the least doc_id that links lead to.

    A text of one or two words is one shingle. Texts without words, and missing ones, have none and are linked
    with nothing. Repeated rows are linked. Rows without a doc_id connect texts like any others, but name no
    component. An empty table gives an empty result. A tree holds one text at least, whatever its length.
    """
    docs = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    rows = written(docs.select("doc_id", F.arrow_udf(sketches, SKETCH)("text").alias("sketch")).select("doc_id", "sketch.*"),
                   "shingles")
    # Equal sets are one node, named by their seal; copies meet before the shuffle.
    nodes = written(rows.filter("seal is not null").groupBy(F.col("seal").alias("node"))
                    .agg(F.min(F.struct("doc_id", "parts")).alias("first")).select("node", "first.*"), "nodes")
    in_parts = nodes.select("node", F.explode("parts").alias("part"))
    heads = in_parts.groupBy("part").agg(F.min("node").alias("head"), F.count("*").alias("n")).filter("n > 1")
    meetings = in_parts.join(heads.drop("n"), "part").filter("node != head").select(
        F.col("head").alias("a"), F.col("node").alias("b")).distinct()
    families = written(components(meetings).select("node", F.col("component").alias("family"))
                       .join(nodes.select("node", "doc_id"), "node"), "families")

    def sets(texts: pa.Array) -> pa.Array:
        values = [text or "" for text in texts.to_pylist()]
        rows: list[dict | None] = [None] * len(values)
        for group in chunks(values):
            for at, own in zip(group, shingle_sets([values[at] for at in group]), strict=True):
                rows[at] = {"node": seal_of(own), "shingles": own.view(np.int64)}
        return pa.array(rows, pa.struct([("node", pa.int64()), ("shingles", pa.list_(pa.int64()))]))

    # Not deterministic for Spark: otherwise it would look for missing nodes before the join, in the texts of all documents.
    read_set = F.arrow_udf(sets, "struct<node:bigint,shingles:array<bigint>>").asNondeterministic()
    # Few members are sent to the texts; many would be too large for that, and the texts go to them.
    sent = F.broadcast if families.count() <= FEW_MEMBERS else lambda table: table
    of_families = docs.join(sent(families.select(F.col("doc_id").alias("of"))), F.col("doc_id").eqNullSafe(F.col("of")),
                            "left_semi")
    read = of_families.select(read_set("text").alias("set"))
    members = written(read.select("set.*").join(sent(families.drop("doc_id")), "node").dropDuplicates(["node"])
                      .select("family", "node", F.size("shingles").cast("bigint").alias("size"), "shingles"), "members")
    groups = components(_family_links(members)).withColumnRenamed("node", "seal")
    placed = written(rows.select("doc_id", "size", "seal").join(groups, "seal", "left")
                     .select("doc_id", "size", F.coalesce("component", "seal").alias("component")), "placed")
    names = (placed.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("least"), F.count("*").alias("n"))
             .filter("n > 1").drop("n"))
    return placed.join(names, "component", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id"))
