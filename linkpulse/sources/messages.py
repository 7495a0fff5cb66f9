"""Click message sources: the Parquet archive, a file stream and a Kafka topic.

All three give the same columns (``MESSAGE_SCHEMA``): the broker position
``(topic_partition, topic_offset)``, the producer time ``event_ts``, the
message key and the raw payload text.  Nothing is parsed, filtered or
deduplicated here; payloads stay exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.schemas import MESSAGE_SCHEMA

MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]


POSITION_COLUMNS = ["topic_partition", "topic_offset"]
#: Bytes of message files in a micro-batch, about a million messages.
BATCH_BYTES = 128 << 20


def read_message_archive(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Read archived click messages (Parquet) with the declared message schema.

    A scan cannot split below a row group.  For an archive of few large row groups, ``partitions``
    spreads the messages by broker position before they are parsed.
    """
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(path)
    return messages.repartition(partitions, *POSITION_COLUMNS) if partitions else messages


def read_message_stream(spark: SparkSession, path: str,
                        max_files_per_trigger: int | None = None,
                        max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Stream click messages from Parquet files arriving in ``path``.

    Each new file becomes part of a micro-batch; the schema is declared, so
    the stream never infers or evolves it.  A backlog is read in batches of
    ``max_bytes_per_trigger``, or of ``max_files_per_trigger`` files when that
    is given: the tasks that keep state are fixed in number, so their memory
    follows the batch.  A file is never split between batches.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger is not None:
        return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)
    return reader.option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(path)


def read_message_text_files(spark: SparkSession, path: str, ingest_time=None) -> DataFrame:
    """Read newline-delimited payload text files as messages.

    Plain text has no broker position, so the file name stands in for the
    partition and the line number for the offset is unavailable; this reader
    therefore assigns ``topic_partition = -1`` and a per-file monotonically
    increasing ``topic_offset``.  It is meant for replaying hand-made samples,
    not for exactly-once ingestion (use the Parquet archive or Kafka for that).
    """
    raw = spark.read.text(path)
    ts = ingest_time if ingest_time is not None else F.current_timestamp()
    return raw.select(
        F.lit(-1).cast("int").alias("topic_partition"),
        F.monotonically_increasing_id().alias("topic_offset"),
        F.date_trunc("millisecond", ts).alias("event_ts"),
        F.lit(None).cast("string").alias("msg_key"),
        F.col("value"),
    )


def kafka_message_stream(spark: SparkSession, bootstrap_servers: str,
                         topic: str = "click_events",
                         starting_offsets: str = "latest",
                         group_id_prefix: str | None = None,
                         extra_options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to the click topic with Spark's Kafka source.

    Requires the ``spark-sql-kafka`` package on the classpath.  Values are
    decoded as UTF-8 with invalid byte sequences replaced, so a bad payload
    becomes a rejected message instead of a failed task.  The broker timestamp
    becomes ``event_ts``.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if group_id_prefix:
        reader = reader.option("groupIdPrefix", group_id_prefix)
    for key, value in (extra_options or {}).items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select(
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("offset").cast("long").alias("topic_offset"),
        F.col("timestamp").alias("event_ts"),
        F.make_valid_utf8(F.col("key").cast("string")).alias("msg_key"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("value"),
    )
