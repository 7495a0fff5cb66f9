"""Prepare a text corpus for training: clean, deduplicate, decontaminate, mix and shard documents.

    from corpus_pipeline import run
    run(spark, "/data/corpus")        # reads documents, labels and benchmark from that folder

Every stage takes the documents that the stage before kept, and returns documents with the same
columns; the last one adds ``size``, ``shard`` and ``slot``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.llm.decontamination import mark_contamination
from linkpulse.llm.jobs import TOXIC_FROM, read, shard_documents, toxic_documents
from linkpulse.llm.mixing import mix_sources, word_count
from linkpulse.llm.near_duplicates import near_duplicate_groups
from linkpulse.llm.sharding import byte_size
from linkpulse.llm.storage import stored


def beside(docs: DataFrame) -> DataFrame:
    """What the text operators need of each document, and in ``doc`` the whole row, which their new columns cannot touch."""
    return docs.select("doc_id", "text", F.struct("*").alias("doc"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the toxicity models do not reject."""
    return toxic_documents(beside(docs), read(spark, tables, "labels")).where(F.col("score") < TOXIC_FROM).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id."""
    copies = near_duplicate_groups(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(stored(copies, "pipeline-copies"), "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that do not consist of benchmark text to a twentieth or more."""
    return mark_contamination(beside(docs), read(spark, tables, "benchmark")).where("not contaminated").select("doc.*")


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in the proportions of the mix; one that is taken twice appears twice."""
    sized = docs.select("doc_id", "source", F.struct("*").alias("doc"), word_count(F.col("text")).alias("size"))
    mixed = mix_sources(sized, weights=(5, 2, 1), share=1.5, most=2)
    return mixed.select("doc", F.explode(F.array_repeat("doc_id", F.col("copies").cast("int")))).select("doc.*")


def shard(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with their shard and their place in it."""
    return shard_documents(docs.withColumn("size", byte_size(F.col("text"))))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read back before the next stage."""
    docs = read(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
