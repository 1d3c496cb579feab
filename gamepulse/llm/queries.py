"""The corpus operators applied to whole tables: functions of a session and the tables' folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm import (byte_bpe, dart_minhash, language_spans, page_wrappers, periodic_runs, quality_outliers,
                           signature_trees, source_mixing, toxicity, vector_search)

#: Labelled documents are dealt into this many folds by a checksum of doc_id; fold 1 is held out.
FOLDS = 3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % FOLDS == 1


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document and whether it is fit for training."""
    judged = quality_outliers.flag_outliers(_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", "source"))
    return judged.select("doc_id", *[f"quality.{name}" for name in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")])


def token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: number of tokens, digest of the ids and of the bytes."""
    ranks = byte_bpe.read_ranks(tokenizers)
    ids = _table(spark, folder, "documents").select(
        "doc_id", byte_bpe.encoder(spark, ranks)(F.col("text")).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                      F.sha2(byte_bpe.ids_text(F.col("ids")), 256).alias("ids_sha256"),
                      F.sha2(byte_bpe.decoded(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    plan = source_mixing.planned_copies(source_mixing.measured(_table(spark, folder, "documents")))
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("copies") * F.col("size")).cast("bigint").alias("taken"), "source")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from a model that never saw the held-out third."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    identify = language_spans.identifier(spark, language_spans.learn(docs.filter(~_held_out(F.col("doc_id")))))
    found = docs.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), identify(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.coalesce("found.lang", F.lit("und")).alias("lang_pred"),
                        F.col("found.score").alias("score"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return dart_minhash.duplicate_groups(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, from a classifier that never saw the held-out third's labels."""
    docs, held_out = _table(spark, folder, "documents").select("doc_id", "text"), _held_out(F.col("doc_id"))
    classifier = toxicity.learn(docs, _table(spark, folder, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"),
                         toxicity.scorer(spark, classifier)(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every vector whose id is divisible by 20."""
    return vector_search.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    texts = page_wrappers.extract(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def run_digests(docs: DataFrame) -> DataFrame:
    """How many periodic runs each document has, its strongest one, and digests of all runs and of the text without them."""
    found = docs.select("doc_id", periodic_runs.find_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    best = found.withColumn("best", periodic_runs.strongest(F.col("runs")))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return best.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def linked_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The component of texts with nearly the same word sequences that each document belongs to."""
    return signature_trees.joined_texts(_table(spark, folder, "documents"))
