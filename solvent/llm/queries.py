"""Corpus reports: one function of (spark, folder) for each operator over its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solvent.llm.byte_tokens import decode_ids, encode_texts, read_ranks
from solvent.llm.language_id import language_detector
from solvent.llm.near_duplicates import near_duplicates
from solvent.llm.piece_tokens import piece_ids, piece_text, read_model
from solvent.llm.quality_classifier import quality_scorer
from solvent.llm.quality_rules import COUNTS, judge_quality
from solvent.llm.repeated_passages import remove_repeated_passages
from solvent.llm.sampling import fold
from solvent.llm.shards import assign_shards
from solvent.llm.source_mix import mix_sources
from solvent.llm.top_products import top_products
from solvent.llm.toxicity import toxicity_scorer
from solvent.llm.whitening import whiten


def _documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", *columns)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, how many an earlier passage already had, and a digest of the rest."""
    cut = remove_repeated_passages(_documents(spark, folder))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of each document, at 85 percent common shingles."""
    return near_duplicates(_documents(spark, folder), percent=85)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document and whether the weighed quality rules keep it."""
    return judge_quality(_documents(spark, folder)).select("doc_id", *(f"quality.{c}" for c in (*COUNTS, "good", "base_failed", "kept")))


def _labels(spark: SparkSession, folder: str, column: str, folds: int, held_out: int) -> DataFrame:
    """Labelled rows outside the held-out fold."""
    return spark.read.parquet(f"{folder}/labels.parquet").where(fold("doc_id", folds) != held_out).select("doc_id", F.col(column).alias("label"))


def _scored(docs: DataFrame, score: Column, folds: int, held_out: int) -> DataFrame:
    scored = docs.select("doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality, learnt from four fifths of the labels."""
    docs = _documents(spark, folder)
    return _scored(docs, quality_scorer(docs, _labels(spark, folder, "quality", 5, 0)), 5, 0)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic, learnt from three quarters of the labels."""
    docs = _documents(spark, folder)
    return _scored(docs, toxicity_scorer(docs, _labels(spark, folder, "toxic", 4, 2)), 4, 2)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learnt from two thirds of the documents that name theirs."""
    docs = _documents(spark, folder, "lang")
    held_out = fold("doc_id", 3) == 1
    found = language_detector(docs, docs.where(~held_out).select("doc_id", F.col("lang").alias("label")))
    rows = docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
    return rows.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.ambiguous")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, its source's size and target, and how many of its words the mixture takes."""
    sizes, spans = mix_sources(_documents(spark, folder, "source"))
    taken = spans.groupBy("row").agg(F.sum("words").alias("taken"))
    columns = [F.col("key").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")]
    return sizes.join(taken, "row", "left").select(*columns)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document, with row counts at most one apart and equal texts together."""
    placed = assign_shards(_documents(spark, folder), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    return top_products(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's token ids, and a digest of the text they decode to."""
    model = read_model()
    coded = _documents(spark, folder).select("doc_id", piece_ids(F.col("text"), model).alias("ids"))
    digest = F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), digest.alias("ids_sha256"), F.sha2(piece_text(F.col("ids"), model), 256).alias("decoded_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on the principal components of all distinct ones, one row for each component."""
    white = whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
    each = white.select("vec_id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("place", "whitened"))
    return each.select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", F.col("deviation").cast("long"), "whitened", F.get("explained", F.col("place")).alias("explained"), "identity_error"
    )


def byte_encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's byte-level token ids, and a digest of the bytes they decode to."""
    ranks = read_ranks()
    coded = encode_texts(_documents(spark, folder), ranks, into="ids")
    digest = F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), digest.alias("ids_sha256"), F.sha2(decode_ids(F.col("ids"), ranks), 256).alias("decoded_sha256"))
