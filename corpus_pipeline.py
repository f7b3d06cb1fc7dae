"""Prepare the documents table for training: drop toxic, near-duplicate and contaminated documents, mix sources, shard.

Each stage takes (spark, docs, sf_dir) and works on all rows that the stage before it kept. ``run`` writes every
stage's rows as Parquet in the shared checkpoint folder and reads them again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenline.llm import decontamination, mixing, nearcopies, sharding, toxicity
from lumenline.llm.placing import looked_up
from lumenline.session import work_dir
from lumenline.sources.tables import table_path

TOXIC_FROM = 0.7
SHARDS = 40


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below ``TOXIC_FROM``; the scores are learnt from all labels of ``docs``."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    model = toxicity.train_on(docs, labels, F.lit(True))
    return toxicity.score_toxicity(docs, model).where(F.col("_score") < TOXIC_FROM).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles, similarity 0.8. Null ids stay."""
    found = nearcopies.near_copies(docs, words_per_shingle=5, similarity=0.8).where("NOT kept").select(
        F.col("doc_id").alias("_gone")).distinct().checkpoint()
    return docs.join(looked_up(found), F.col("doc_id") == F.col("_gone"), "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontamination.leaked_items(docs, spark.read.parquet(table_path(sf_dir, "benchmark"))).select(
        F.col("doc_id").alias("_gone")).distinct().checkpoint()
    return docs.join(looked_up(found), F.col("doc_id") == F.col("_gone"), "left_anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as a mix of the sources with weights 5, 2, 1 takes it."""
    return mixing.repeated(mixing.mix_sources(docs)).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix with a shard from 0 to ``SHARDS`` - 1 and a place in it for every row."""
    return sharding.assign_shards(docs, SHARDS).select(*docs.columns, F.col("_shard").alias("shard"), F.col("_slot").alias("slot"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
