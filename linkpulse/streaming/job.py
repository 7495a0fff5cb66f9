"""The continuous click job: log every click, count windows, keep running totals.

Two streaming queries in a row:

    messages --first_seen--> decode --> messages/kind=../day=..   click log and rejected messages
    click log --count per link, window, dimension and key--> counts/batch_id=N

The first query appends to Parquet by day, so a day of the click log is read without the others; a message counts
once however often it is delivered.  The second reads that log and writes, per batch, the counts of the batch's own
clicks by cell.  Both progress logs lie in the checkpoint folder; a replayed batch replaces
its own rows.  The work of a batch follows the batch, not the age of the stream.

Totals are an aggregate over the counts of each cell, on top of the totals that the job started from.  Fragments of
a window thus add up before the null-referer and latest-window rules apply, and totals never
depend on how the stream is cut into micro-batches or how late a click comes.

Click time is the message's ``event_ts`` by default (replayable).  With ``click_time="processing"`` each click has
the time at which its micro-batch was processed, truncated to milliseconds; with a 10 second trigger each
micro-batch then forms one window.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from linkpulse.functions.time import utc_day, window_start
from linkpulse.operators.clicks import CLICK_LOG_COLUMNS
from linkpulse.operators.messages import POSITION, at_ingest_time, dealt_by, times_of
from linkpulse.operators.totals import totals_from_cells, totals_to_json
from linkpulse.operators.windows import WINDOW_KEYS, cells_from_clicks, window_histograms
from linkpulse.plans.batch import (
    QUARANTINE_COLUMNS,
    TOTALS_COLUMNS,
    classified_rows,
    read_click_log,
    read_quarantine,
    rejection_error,
    take_over_totals,
)
from linkpulse.schemas import CLICK_HISTORY_SCHEMA, MESSAGE_SCHEMA, TOTALS_SCHEMA
from linkpulse.sinks.tables import COMPRESSION, read_table, write_batch, write_table
from linkpulse.streaming.first_seen import first_seen

CLICK_TIMES = ("event", "processing")
CELL_KEYS = ["short_id", "window_start", "dim", "key"]
LIVE_TRIGGER = {"processingTime": "10 seconds"}
# What the first query writes, and the second reads as a stream.
LOG_SCHEMA = T.StructType([*MESSAGE_SCHEMA.fields[:2], *CLICK_HISTORY_SCHEMA.fields, MESSAGE_SCHEMA["event_ts"], MESSAGE_SCHEMA["value"],
                           T.StructField("reason", T.StringType()), T.StructField("kind", T.StringType()), T.StructField("day", T.DateType())])


class ClickStreamJob:
    """The streaming click job writing below ``out_root``.

    ``totals_text`` is an existing totals table (maps as JSON text) to go on from; it is parsed once, when
    the job is prepared.  With ``stop_at_rejected`` a message that fails decoding stops the job before its batch is written.
    Each task writes its own rows, so a large micro-batch is never gathered in one task per day, and a small one gives a file for each
    topic partition.  With ``files_per_day``, rows are gathered into that many files at most for a day and kind.

    ``write_clicks(clicks, batch_id)`` and ``write_totals(totals, batch_id)`` bring a batch to other stores:
    its click-log rows, and one row per link it touched, with the link's new totals and maps as JSON text (see
    ``sinks.jdbc_upsert``).  A batch that is replayed calls them again with the same rows, so they must replace rows by key.
    New totals are worked out from all cells of the touched links, so ``write_totals`` makes a batch read the cells table.
    ``ingest`` holds recorded processing times (``topic_partition``, ``topic_offset``, ``ingest_ts``).  With it, clicks are counted
    at these times, and those without one are not counted; the click log keeps every click with its own time.
    ``on_stage(stage, batch_id)`` is called when a batch of counts has written its ``"cells"`` and its ``"totals"``.
    """

    def __init__(self, spark: SparkSession, out_root: str, totals_text: DataFrame | None = None,
                 click_time: str = "event",
                 on_stage: Callable[[str, int], None] | None = None,
                 write_clicks: Callable[[DataFrame, int], None] | None = None,
                 write_totals: Callable[[DataFrame, int], None] | None = None,
                 stop_at_rejected: bool = False, files_per_day: int | None = None,
                 ingest: DataFrame | None = None) -> None:
        if click_time not in CLICK_TIMES:
            raise ValueError(f"click_time must be one of {CLICK_TIMES}")
        self.spark = spark
        self.root = out_root.rstrip("/")
        self.totals_text = totals_text
        self.click_time = click_time
        self.on_stage = on_stage or (lambda stage, batch_id: None)
        self.write_clicks = write_clicks
        self.write_totals = write_totals
        self.stop_at_rejected = stop_at_rejected
        self.files_per_day = files_per_day
        self.ingest = ingest
        self.log_root, self.cells_root, self.base_root = (f"{self.root}/{name}" for name in ("messages", "counts", "first_totals"))

    # ------------------------------------------------------------ streaming
    def prepare(self) -> None:
        """Write the totals to go on from (parsed from the existing table, or empty), once.

        A job that starts again below the same folder goes on from what it wrote the first time: the
        existing table may have been updated from this job's own totals since.
        """
        try:
            self.spark.read.parquet(self.base_root)
        except AnalysisException:
            base = self.spark.createDataFrame([], TOTALS_SCHEMA) if self.totals_text is None else take_over_totals(self.totals_text, self.root)
            write_table(base, self.base_root)

    def logged_rows(self, messages: DataFrame) -> DataFrame:
        """Click-log and quarantine rows of a message stream, each position once."""
        processed = F.date_trunc("millisecond", F.current_timestamp()) if self.click_time == "processing" else None
        rows = classified_rows(first_seen(messages.select(*POSITION, "event_ts", "value")), click_time=processed)
        if self.stop_at_rejected:
            rows = rows.withColumn("reason", F.when(F.col("reason").isNotNull(), rejection_error().cast("string")))
        rows = rows.withColumn("day", utc_day(F.coalesce("timestamp", "event_ts"))).select(*LOG_SCHEMA.names)
        if self.files_per_day is None:
            return rows
        return rows.repartition("kind", "day", F.pmod("topic_offset", F.lit(self.files_per_day)))

    def queries(self, messages: DataFrame, checkpoint: str, trigger: dict):
        """The job's queries in the order in which rows pass through them, each started when it is asked for."""
        log = self.logged_rows(messages).writeStream.format("parquet").partitionBy("kind", "day").option("compression", COMPRESSION).option("path", self.log_root)
        yield log.option("checkpointLocation", f"{checkpoint}/log").trigger(**trigger).start()
        clicks = self.spark.readStream.schema(LOG_SCHEMA).parquet(self.log_root).where("kind = 'click'")
        position = POSITION if self.ingest else []
        counts = clicks.select(*position, "short_id", "timestamp", "country", "referer").writeStream.foreachBatch(self.write_cells)
        yield counts.option("checkpointLocation", f"{checkpoint}/counts").trigger(**trigger).start()
        if self.write_clicks:
            copies = clicks.select(*CLICK_LOG_COLUMNS).writeStream.foreachBatch(self.write_clicks)
            yield copies.option("checkpointLocation", f"{checkpoint}/clicks").trigger(**trigger).start()

    def start(self, messages: DataFrame, checkpoint: str, trigger: dict | None = None) -> list[StreamingQuery]:
        """Start all queries; they run until they are stopped."""
        self.prepare()
        return list(self.queries(messages, checkpoint, trigger or LIVE_TRIGGER))

    def run_available(self, messages: DataFrame, checkpoint: str) -> None:
        """Process all messages there are, then return."""
        self.prepare()
        for query in self.queries(messages, checkpoint, {"availableNow": True}):
            query.awaitTermination()

    def write_cells(self, clicks: DataFrame, batch_id: int) -> None:
        """Count the clicks of a batch by cell and write the counts; safe to run again for the same batch."""
        rows = clicks.count()
        if self.ingest:
            clicks = at_ingest_time(clicks, times_of(clicks, self.ingest, rows), "timestamp")
        placed = clicks.withColumn("window_start", window_start(F.col("timestamp"))).drop("timestamp", *POSITION)
        write_batch(cells_from_clicks(dealt_by(placed, WINDOW_KEYS, rows)), self.cells_root, batch_id)
        self.on_stage("cells", batch_id)
        if self.write_totals:
            written = self.spark.read.parquet(self.cells_root).where(F.col("batch_id") == batch_id)
            self.write_totals(totals_to_json(self.totals(written.select("short_id").distinct())), batch_id)
        self.on_stage("totals", batch_id)

    # --------------------------------------------------------------- reads
    def click_log(self) -> DataFrame:
        """Every logged click, in click-log column order."""
        return read_click_log(self.spark, self.log_root)

    def quarantine(self) -> DataFrame:
        """The rejected messages with their reason."""
        return read_quarantine(self.spark, self.log_root).select(*QUARANTINE_COLUMNS)

    def cells(self, links: DataFrame | None = None) -> DataFrame:
        """The count of each cell over all batches, of all links or of ``links`` (column ``short_id``)."""
        cells = self.spark.read.parquet(self.cells_root)
        cells = cells.join(links, "short_id", "left_semi") if links else dealt_by(cells, WINDOW_KEYS, cells.count())
        return cells.groupBy(*CELL_KEYS).agg(F.sum("n").alias("n"))

    def window_aggregates(self) -> DataFrame:
        """Window aggregates over all clicks so far."""
        return window_histograms(self.cells())

    def totals(self, links: DataFrame | None = None) -> DataFrame:
        """The running totals of all links, or of ``links``."""
        base = read_table(self.spark, self.base_root, TOTALS_COLUMNS)
        return totals_from_cells(self.cells(links), previous=base.join(links, "short_id", "left_semi") if links else base)

    def state_size(self) -> DataFrame:
        """Per link, the map keys of the totals that the job started from and the cells counted since."""
        base = read_table(self.spark, self.base_root, TOTALS_COLUMNS).select(
            "short_id", (F.size("countries") + F.size("referers")).cast("long").alias("folded"), F.lit(0).alias("open"))
        cells = self.cells().select("short_id", F.lit(0).cast("long").alias("folded"), F.lit(1).alias("open"))
        return base.unionByName(cells).groupBy("short_id").agg(F.sum("folded").alias("folded_keys"), F.sum("open").alias("open_cells"))
