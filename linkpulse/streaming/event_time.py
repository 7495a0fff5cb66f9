"""Event-time windows: 10 s tumbling windows on ``event_ts`` with a watermark, append mode.

Two stateful steps follow each other: redelivered copies are removed by position and window, then the rest is counted.
Both forget a window when the watermark passes its end; the state holds positions of open windows only,
one row each, and one count per link and window.

Messages whose window the watermark has passed are dropped (Spark counts them in ``numRowsDroppedByWatermark``); a window is emitted
once.  The watermark only moves with data, so the newest windows stay open while the source is idle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkpulse.operators.messages import POSITION, decode_messages


def event_time_window_counts(messages: DataFrame, watermark: str = "5 seconds",
                             window: str = "10 seconds") -> DataFrame:
    """Accepted clicks per link and event-time window, for append-mode output."""
    accepted = (decode_messages(messages).where(F.col("reason").isNull())
                .select(*POSITION, "event_ts", "short_id"))
    placed = accepted.withWatermark("event_ts", watermark).select(*POSITION, "short_id", F.window("event_ts", window).alias("w"))
    counted = placed.dropDuplicates([*POSITION, "w"]).groupBy("short_id", "w").agg(F.count("*").alias("count"))
    return counted.select("short_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count")


def start_event_time_windows(messages: DataFrame, out_path: str, checkpoint: str,
                             trigger: dict | None = None, watermark: str = "5 seconds") -> StreamingQuery:
    """Write closed event-time windows to Parquet as they close."""
    return (event_time_window_counts(messages, watermark).writeStream
            .format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"}))
            .start(out_path))
