"""Corpus jobs of (spark, base_dir): each reads its whole table and applies one operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenline.llm import (decontamination, extraction, mixing, nearcopies, passages, scoring, search, sharding, tokencounts,
                           toxicity, urlfilter, vectors, whitening)
from lumenline.sources.tables import table_path


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    mixed = mixing.mix_sources(_table(spark, base_dir, "documents"), weights=(5, 2, 1), share=1.5, most=2.0)
    return mixed.select("doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
                        F.col("_target").alias("target"), (F.col("_size") * F.col("_copies")).alias("taken"), "source")


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, equal texts together where they fit."""
    placed = sharding.assign_shards(_table(spark, base_dir, "documents"), 40)
    return placed.select("doc_id", F.col("_size").alias("size"), F.col("_text_crc32").alias("text_crc32"),
                         F.lit("bytes").alias("law"), F.col("_shard").alias("shard"), F.col("_slot").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near copies among all documents: three-word shingles, similarity 0.85."""
    return nearcopies.near_copies(_table(spark, base_dir, "documents"), words_per_shingle=3, similarity=0.85)


def scored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probability of every document under a model learnt from six sevenths of them."""
    held_out = F.crc32(F.col("id").cast("string").cast("binary")) % 7 == 2
    return scoring.backoff_scores(_table(spark, base_dir, "documents"), held_out)


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur elsewhere."""
    return passages.without_repeats(_table(spark, base_dir, "documents"), length=35, digest=True)


# Host, path and verdict of the rules that pages are judged by.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's URL is allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = urlfilter.judge_urls(_table(spark, base_dir, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", F.col("_host").alias("host"), F.col("_path").alias("path"),
                         F.col("_rule").alias("rule"), F.col("_verdict").alias("verdict"))


def _third(column: str):
    return F.crc32(F.col(column).cast("string").cast("binary")) % 3


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from two thirds of the labels."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    model = toxicity.train_on(docs, _table(spark, base_dir, "labels"), _third("doc_id") != 1)
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", F.coalesce(_third("doc_id") == 1, F.lit(False)).alias("held_out"),
                         F.col("_score").alias("score"), (F.col("_score") >= 0.7).cast("int").alias("predicted"))


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return vectors.linked_vectors(_table(spark, base_dir, "embeddings"), similarity=0.95)


def extracted_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    found = extraction.extract_text(_table(spark, base_dir, "pages").select("page_id", "url", "html"), extraction.trained_labeller())
    return found.select("page_id", "url", F.col("_text").alias("text"), F.length("_text").cast("long").alias("n_chars"))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return decontamination.leaked_items(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def counted_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many tokens every document has under the tokenizer byte_bpe_50k.json in the folder ``TOKENIZER_DIR`` names."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = tokencounts.token_counts(_table(spark, base_dir, "documents"), tokenizer)
    return counted.select("doc_id", F.col("_n_bytes").alias("n_bytes"), F.col("_n_tokens").alias("n_tokens"),
                          (F.col("_n_tokens") > 1024).alias("over_limit"))


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding; a deviation beyond 64 bits is null."""
    white = whitening.whiten(_table(spark, base_dir, "embeddings"), components=8)
    return white.select("vec_id", F.col("_component").alias("component"), F.col("_n").alias("n"),
                        F.expr("try_cast(_deviation AS long)").alias("deviation"), F.col("_whitened").alias("whitened"),
                        F.col("_explained").alias("explained"), F.col("_identity_error").alias("identity_error"))


def documents_for_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    found = search.ranked_search(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"), k=10)
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
