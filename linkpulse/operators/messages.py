"""Message-level operators: decode, accept, reject, and deduplicate broker positions.

A broker position ``(topic_partition, topic_offset)`` is one message.  A
redelivered message is stored again as an identical row, so every copy of a
position decodes the same way; operators therefore decode first (a narrow,
per-row step) and deduplicate afterwards, so only the projected columns of
the decoded rows are shuffled, never the raw payload of accepted messages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.functions.decode import (
    creator_from_parts,
    creator_parts,
    decode_reason,
    decoded_fields,
    number_text,
    parse_payload,
)
from linkpulse.schemas import MESSAGE_FIELDS

POSITION = ["topic_partition", "topic_offset"]
# Rows that one task counts at a time; small rows take many times their shuffled size in hash tables.
ROWS_PER_TASK = 100_000


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``reason`` (null when accepted) and the eight decoded fields to every stored row.

    Keeps all rows, copies included.  The payload is parsed once into text
    fields and once for its names; both parses stay JVM-side.

    The two parse results come out of a one-row ``inline`` generator.  A
    filter on ``reason`` can then not be pushed below the parse (the
    optimizer would otherwise copy the parse expressions into the filter and
    parse every payload twice).  The two readings of ``short_created_by``
    come out of a second one-row generator for the same reason: the reason
    and the typed field both use them, and each regular expression then runs
    once per row.
    """
    value = F.col("value")
    staged = messages.select(
        *messages.columns,
        F.inline(F.array(F.struct(parse_payload(value).alias("_parsed"),
                                  F.json_object_keys(value).alias("_names")))),
    )
    short_id, creator_text = (number_text(value, name, F.col("_parsed").getField(name)) for name in ("short_id", "short_created_by"))
    plain, number = creator_parts(creator_text)
    staged = staged.select("*", F.inline(F.array(F.struct(
        short_id.alias("_short_id"), plain.alias("_plain"), number.alias("_number")))))
    parsed, creator = F.col("_parsed"), creator_from_parts(F.col("_plain"), F.col("_number"))
    reason = decode_reason(value, parsed, F.col("_names"), creator)
    fields = decoded_fields(parsed, F.col("_short_id"), creator)
    return staged.select(*messages.columns, reason.alias("reason"), *fields)


def at_ingest_time(messages: DataFrame, ingest: DataFrame, time_col: str = "event_ts") -> DataFrame:
    """The messages that a live job processed, with the time at which it did (``ingest_ts``) as ``time_col``.

    Repeated rows of ``ingest`` count once; a message without a row there was never processed and is left out.
    """
    times = ingest.select(*POSITION, "ingest_ts").distinct()
    return messages.join(times, POSITION).withColumn(time_col, F.col("ingest_ts")).select(*messages.columns)


def times_of(batch: DataFrame, ingest: DataFrame, rows: int) -> DataFrame:
    """The rows of ``ingest`` in the stretch of offsets that ``batch``, of about ``rows`` rows, covers in each topic partition.

    Only these are moved, dealt by position, so a batch does not shuffle the times of the whole archive.
    """
    spans = batch.groupBy("topic_partition").agg(F.min("topic_offset").alias("_first"), F.max("topic_offset").alias("_last"))
    near = ingest.join(F.broadcast(spans), "topic_partition").where(F.col("topic_offset").between(F.col("_first"), F.col("_last")))
    return dealt_by(near.select(*POSITION, "ingest_ts"), POSITION, rows)


def dealt_by(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """``df``, of about ``rows`` rows, hash-partitioned on ``keys`` so that the rows of a task do not grow with the table.

    The planner sizes partitions by their shuffled bytes, which is only kept for tables that give no task too many rows.
    """
    tasks = -(-rows // ROWS_PER_TASK)
    return df.repartition(tasks, *keys) if tasks > df.sparkSession.sparkContext.defaultParallelism else df.repartition(*keys)


def distinct_positions(df: DataFrame, cluster_by: Sequence[str] = (), rows: int = 0) -> DataFrame:
    """One row per broker position.

    Copies of a position are identical stored rows, so every column derived
    from them is identical too: ``distinct()`` over the projected columns
    (which include the position) keeps one row per position.  It plans as a
    hash aggregate with no aggregation buffers, with map-side partial
    deduplication.

    ``cluster_by`` names columns that are functions of the message (for
    example ``short_id`` and ``window_start``).  When given, the rows are
    hash-partitioned on them and deduplicated within that partitioning, so a
    following aggregation on the same columns needs no second shuffle.  With
    ``rows``, the number of stored rows, large tables get more partitions.
    """
    missing = [c for c in POSITION if c not in df.columns]
    if missing:
        raise ValueError(f"distinct_positions needs the position columns, missing {missing}")
    if cluster_by:
        df = dealt_by(df, cluster_by, rows)
    return df.distinct()


def accepted_rows(messages: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Stored rows of accepted messages, copies of a position still included.

    Use this when a derived column (a window, a day) should join the
    deduplication key; finish with ``distinct_positions``.
    """
    decoded = decode_messages(messages).where(F.col("reason").isNull())
    wanted = list(columns) if columns is not None else ["event_ts", "msg_key", *MESSAGE_FIELDS]
    return decoded.select(*POSITION, *[c for c in wanted if c not in POSITION])


def accepted_messages(messages: DataFrame, columns: Sequence[str] | None = None,
                      cluster_by: Sequence[str] = ()) -> DataFrame:
    """Accepted messages, one row per distinct position.

    Columns: the position, ``event_ts``, ``msg_key`` and the eight decoded
    fields (or just ``columns`` plus the position when given).
    """
    return distinct_positions(accepted_rows(messages, columns), cluster_by)


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Rejected messages with their reason, one row per distinct position.

    ``value`` is the payload exactly as read.  Rejected and accepted positions
    never overlap, and together they are all distinct positions.
    """
    decoded = decode_messages(messages).where(F.col("reason").isNotNull())
    return distinct_positions(
        decoded.select(*POSITION, "event_ts", "value", "reason"))


def validation_summary(messages: DataFrame) -> DataFrame:
    """Messages and stored rows per decode outcome (``accepted`` or a rejection reason).

    Two-level aggregation: first per position (copies collapse, map-side
    partial aggregation keeps the shuffle small), then per outcome.
    """
    decoded = decode_messages(messages).select(
        *POSITION, F.coalesce(F.col("reason"), F.lit("accepted")).alias("outcome"))
    per_position = decoded.groupBy(*POSITION, "outcome").agg(F.count(F.lit(1)).alias("rows"))
    return (per_position.groupBy("outcome")
            .agg(F.count(F.lit(1)).alias("messages"), F.sum("rows").alias("stored_rows")))
