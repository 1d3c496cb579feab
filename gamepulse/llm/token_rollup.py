"""Token totals that follow a changing corpus.

A corpus is counted once. After that, each batch of changes adds signed amounts to the totals by source,
language and tokenizer version: plus for documents that come, minus for those that go, and both for a
revised count. A batch is summed before it is stored and is committed once, under its own name; a batch
that is sent again changes nothing, so a job that broke off can simply be run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.session import completed_subfolders

KEYS = ["source", "lang", "tokenizer"]
AMOUNTS = ["documents", "tokens"]
SCHEMA = "source string, lang string, tokenizer string, documents bigint, tokens bigint"


def inserted(counts: DataFrame) -> DataFrame:
    """Signed amounts for documents that come: ``counts`` holds KEYS and n_tokens, a row per document."""
    return counts.select(*KEYS, F.lit(1).cast("bigint").alias("documents"),
                         F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("tokens"))


def deleted(counts: DataFrame) -> DataFrame:
    """Signed amounts for documents that go, with the counts they came with."""
    return inserted(counts).select(*KEYS, *[(-F.col(name)).alias(name) for name in AMOUNTS])


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Signed amounts for documents whose count, or place in the totals, changes."""
    return deleted(before).unionByName(inserted(after))


class TokenTotals:
    """Totals kept as one small table per committed batch, in a folder that all executors reach.

    Missing sources, languages and tokenizer versions are groups of their own. A missing count is 0.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _finished(self, batch: str) -> list[str]:
        return completed_subfolders(self.spark, f"{self.folder}/{batch}")

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch of signed amounts; false, and no change, if it had been committed before.

        An attempt counts from the moment it is complete. Should two attempts of a batch complete, the
        totals read one of them.
        """
        if self._finished(batch):
            return False
        (changes.groupBy(*KEYS).agg(*[F.sum(name).cast("bigint").alias(name) for name in AMOUNTS])
         .write.parquet(f"{self.folder}/{batch}/attempt-{uuid.uuid4().hex[:12]}"))
        return True

    def totals(self, batches: list[str]) -> DataFrame:
        """The totals after ``batches``, in any order; groups that no document is left in are gone."""
        paths = [self._finished(batch)[:1] for batch in dict.fromkeys(batches)]
        missing = [batch for batch, path in zip(dict.fromkeys(batches), paths, strict=True) if not path]
        if missing:
            raise ValueError(f"not committed: {missing}")
        if not paths:
            return self.spark.createDataFrame([], SCHEMA)
        return (self.spark.read.schema(SCHEMA).parquet(*[path for found in paths for path in found])
                .groupBy(*KEYS).agg(*[F.sum(name).alias(name) for name in AMOUNTS])
                .filter("documents != 0 or tokens != 0"))
