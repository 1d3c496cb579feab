"""Nearest neighbours by inner product, with randomly rotated one-bit codes.

Every vector is rotated by one random rotation and kept as the signs of its coordinates, one bit each,
with two correction scalars: its length, and how well the signs match its direction. From the bits
alone, the inner product with a query can be estimated, with an error bound that shrinks with the
dimension. In each block of candidates, the best estimates are made exact first. A vector whose upper
bound stays below the k-th best of these is out; the others are ranked by their exact inner products.

Queries and candidates meet in blocks of bounded size, and each block returns at most k rows a query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

QUERY_BLOCK, CANDIDATE_BLOCK = 4_000, 20_000
#: Queries whose inner products with a block are estimated at once.
TOGETHER = 64
#: Candidates that are made exact first, for each one wanted.
FIRST = 10
#: Width of the error bounds in standard errors of the estimate.
BOUND = 3.0
CODE = "struct<bits:binary,length:double,match:double>"
FOUND = "query_id bigint, vec_id bigint, score double"


def rotation(size: int, seed: int = 5) -> np.ndarray:
    """A random rotation of ``size`` dimensions, the same in every task."""
    square, upper = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return square * np.sign(np.diag(upper))


def matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of equal size as the rows of a matrix."""
    joined = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return joined.flatten().to_numpy(zero_copy_only=False).reshape(len(joined), -1).astype(float)


def encoded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sign bits of the rotated vectors, their lengths, and the cosines between signs and vectors."""
    turned = vectors @ rotation(vectors.shape[1]).T
    length = np.linalg.norm(vectors, axis=1)
    match = np.abs(turned).sum(1) / (length * vectors.shape[1] ** 0.5)
    return np.packbits(turned > 0, axis=1), length, match


def codes(vectors: pa.Array) -> pa.Array:
    """The index entries of vectors of any sizes."""
    rows: list[dict | None] = [None] * len(vectors)
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        for place, bits, length, match in zip(at, *encoded(matrix(vectors.take(pa.array(at)))), strict=True):
            rows[place] = {"bits": bits.tobytes(), "length": length, "match": match}
    return pa.array(rows, pa.struct([("bits", pa.binary()), ("length", pa.float64()), ("match", pa.float64())]))


def best_in_block(queries: pa.Table, block: pa.Table, k: int) -> pa.Table:
    """The k nearest candidates of the block for each query, by exact inner product."""
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if queries.num_rows and block.num_rows:
        asked, vectors = matrix(queries["vector"]), matrix(block["vector"])
        asked_ids, ids = queries["query_id"].to_numpy(), block["vec_id"].to_numpy()
        size = vectors.shape[1]
        packed = np.frombuffer(b"".join(block["code"].combine_chunks().field("bits").to_pylist()), np.uint8)
        signs = np.unpackbits(packed.reshape(len(ids), -1), axis=1, count=size).astype(np.float32) * 2 - 1
        length, match = (block["code"].combine_chunks().field(name).to_numpy() for name in ("length", "match"))
        signs *= (length / (match * size ** 0.5)).astype(np.float32)[:, None]
        error = (BOUND * length * np.sqrt(np.maximum(1 / match ** 2 - 1, 0) / max(size - 1, 1))).astype(np.float32)
        turned = (asked @ rotation(size).T).astype(np.float32)
        for start in range(0, len(asked), TOGETHER):
            for at, estimate in enumerate(turned[start:start + TOGETHER] @ signs.T, start):
                query = asked[at]
                spread = error * np.float32(np.linalg.norm(query) * (1 + 1e-6)) + 1e-6 * np.abs(estimate)
                estimate[ids == asked_ids[at]] = -np.inf
                first = np.argpartition(estimate, -FIRST * k)[-FIRST * k:] if len(ids) > FIRST * k else np.arange(len(ids))
                # The k-th best exact score of some candidates is at most that of all.
                known = np.einsum("ij,j->i", vectors[first], query)[estimate[first] > -np.inf]
                worst = np.partition(known, -k)[-k] if len(known) >= k else -np.inf
                near = np.flatnonzero((estimate + spread >= worst) & (ids != asked_ids[at]))
                scores = np.einsum("ij,j->i", vectors[near], query)
                best = np.lexsort((ids[near], -scores))[:k]
                found.append((np.full(len(best), asked_ids[at]), ids[near][best], scores[best]))
    columns = [np.concatenate(part) for part in zip(*found, strict=True)] if found else [
        np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: neither missing nor zero, and every component is finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding"
            ) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest other rows of each row for which ``is_query`` holds.

    Ties go to the smaller vec_id. Vectors that are missing, zero or not finite take no part, and
    vectors of another size are no candidates. Without queries or candidates the result is empty.
    """
    code = F.arrow_udf(codes, CODE)
    rows = vectors.filter(usable(F.col(vector)) & F.col(vec_id).isNotNull()).select(
        F.col(vec_id).cast("bigint").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"),
        F.size(vector).alias("dimensions"), F.coalesce(is_query, F.lit(False)).alias("asked"))
    total, queries = rows.agg(F.count("*"), F.count_if("asked")).first()
    query_blocks, candidate_blocks = -(-queries // QUERY_BLOCK) or 1, -(-total // CANDIDATE_BLOCK) or 1

    def block(blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    asked = (rows.filter("asked").withColumn("query_block", block(query_blocks))
             .select(F.col("vec_id").alias("query_id"), "vector", "dimensions", "query_block",
                     every(candidate_blocks).alias("candidate_block")))
    index = (rows.withColumn("code", code("vector")).withColumn("candidate_block", block(candidate_blocks))
             .select("vec_id", "vector", "code", "dimensions", "candidate_block",
                     every(query_blocks).alias("query_block")))
    keys = ["dimensions", "query_block", "candidate_block"]
    found = asked.groupBy(*keys).cogroup(index.groupBy(*keys)).applyInArrow(
        lambda left, right: best_in_block(left, right, k), FOUND)
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
