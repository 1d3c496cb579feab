"""From raw documents to a tokenised training mix, in five stages.

Each stage works on all documents that the one before kept. Its result is written as Parquet in the
cluster's shared folder and read back, so a lost executor costs part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm import byte_bpe, dart_minhash, language_spans, quality_outliers, source_mixing
from gamepulse.llm.common import bound_batches, written


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the fixed rules and are usual for their language and source."""
    bound_batches(spark)
    return quality_outliers.keep_usual(docs)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written mostly in one of the known languages."""
    bound_batches(spark)
    return language_spans.keep_identified(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    bound_batches(spark)
    return dart_minhash.keep_one_each(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as a mix of the sources by their weights takes it."""
    return source_mixing.mixed(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    bound_batches(spark)
    encode = byte_bpe.encoder(spark, byte_bpe.read_ranks())
    return (docs.select("doc_id", "lang", "source", encode(F.col("text")).alias("ids"))
            .withColumn("n_tokens", F.size("ids").cast("bigint")))


STAGES = [
    ("quality rules", quality_rules),
    ("language ID", language_id),
    ("MinHash near-dedup", near_dedup),
    ("mixing sources to target weights", source_mix),
    ("byte-level BPE encoding and decoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "corpus")
    return docs
