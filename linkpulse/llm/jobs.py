"""The operators over a folder of tables, with production parameters.

Every function takes ``(spark, tables_dir)`` and returns one row per document,
page or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.llm.boilerplate import drop_site_boilerplate
from linkpulse.llm.byte_pairs import decode, encode
from linkpulse.llm.decontamination import mark_contamination
from linkpulse.llm.lexical_search import search_documents
from linkpulse.llm.mixing import mix_sources, word_count
from linkpulse.llm.near_duplicates import near_duplicate_groups
from linkpulse.llm.quality import score_quality
from linkpulse.llm.sharding import byte_size, shard_by_metadata
from linkpulse.llm.storage import stored
from linkpulse.llm.toxicity import score_toxicity
from linkpulse.llm.vector_links import link_vectors
from linkpulse.llm.warc import archive_pages, read_archives
from linkpulse.session import RECOMMENDED_CONF

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
SHARDS = 8
TOXIC_FROM = 0.7
GOOD_FROM = 0.3


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """A table of the folder.  Sessions that set no limit to the bytes of a Python batch get the recommended one."""
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, RECOMMENDED_CONF[BATCH_BYTES])
    return spark.read.parquet(f"{tables}/{name}.parquet")


def fold(parts: int) -> Column:
    """Fixed assignment of documents to ``parts`` folds, for labels held out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def toxic_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with ``score`` and ``held_out``; labels of fold 1 of 3 are never learned from."""
    held_out = fold(3) == 1
    return score_toxicity(docs, labels.where(~held_out)).withColumn("held_out", held_out)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document, and whether it is toxic enough to reject."""
    scored = toxic_documents(read(spark, tables, "documents").select("doc_id", "text"), read(spark, tables, "labels"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def contamination_report(spark: SparkSession, tables: str) -> DataFrame:
    """How much benchmark text each document holds, from which items, and whether that is too much."""
    marked = mark_contamination(read(spark, tables, "documents").select("doc_id", "text"), read(spark, tables, "benchmark"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document.

    Sources weigh 5, 2 and 1 in turn, and no document is taken more than twice.
    """
    sized = stored(read(spark, tables, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixing-sizes")
    mixed = mix_sources(sized, weights=(5, 2, 1), share=1.5, most=2)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def shard_documents(docs: DataFrame) -> DataFrame:
    """Eight shards of equal bytes from documents with ``size``, by length, source and language."""
    total = docs.agg(F.sum("size")).first()[0] or 0
    dimensions = {"length": F.log1p("n_chars"), "source": F.crc32("source"), "lang": F.crc32("lang")}
    return shard_by_metadata(docs, dimensions, target_bytes=max(1, -(-total // SHARDS)))


def balanced_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and place in it of every document; the shards' bytes are nearly equal."""
    sized = read(spark, tables, "documents").select(
        "doc_id", "source", "lang", "n_chars", byte_size(F.col("text")).alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"))
    return shard_documents(stored(sized, "sharding-sizes")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate group of every document: 85 % of their runs of four words in common, over any chain of links."""
    return near_duplicate_groups(read(spark, tables, "documents"), shingle=4, percent=85)


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document; labels of fold 0 of 5 are never learned from."""
    held_out = fold(5) == 0
    scored = score_quality(read(spark, tables, "documents").select("doc_id", "text"), read(spark, tables, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def site_text(spark: SparkSession, tables: str) -> DataFrame:
    """The text of every page without the lines that its site repeats."""
    cleaned = drop_site_boilerplate(read(spark, tables, "pages"))
    return cleaned.select("page_id", "host", (F.size("lines") + F.col("n_dropped")).alias("n_lines"), "n_dropped", F.array_join("lines", "\n").alias("text"))


def vector_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate group of every embedding, and whether it is the one of its group to keep."""
    return link_vectors(read(spark, tables, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to WARC archives and return what the archives hold for each."""
    page = lambda name: F.substring_index(name, ":", -1).cast("long")
    return read_archives(archive_pages(read(spark, tables, "pages"))).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def item_search(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    found = search_documents(read(spark, tables, "documents").select("doc_id", "text"), read(spark, tables, "benchmark"))
    return found.select("item_id", "rank", "doc_id", "score")


def token_counts(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every document under a byte-pair vocabulary, with digests of the ids and of the text decoded from them."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens = read(spark, tables, "documents").select("doc_id", encode(F.col("text"), tokenizer).alias("ids"))
    return tokens.withColumn("decoded", decode(F.col("ids"), tokenizer)).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
