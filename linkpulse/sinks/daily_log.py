"""A click log by day that a stream keeps adding to, without its days falling into ever more files.

    recent/batch_id=N/day=..    the clicks of a micro-batch, replaced if the batch is replayed
    merged/upto=N/day=..        a day's clicks of all batches up to N
    index/upto=N                the days that merge N has written, stored last

Every ``merge_every`` batches, the days with recent clicks are written anew.  Readers take each day's newest merge and
the batches since, so a day is read from its own files, and their number follows its clicks.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkpulse.operators.clicks import CLICK_LOG_COLUMNS
from linkpulse.schemas import CLICK_HISTORY_SCHEMA, MESSAGE_SCHEMA
from linkpulse.sinks.tables import batch_path, write_click_log, write_table

LOG_FIELDS = [*MESSAGE_SCHEMA.fields[:2], *CLICK_HISTORY_SCHEMA.fields, T.StructField("day", T.DateType())]
INDEX_SCHEMA = "day date, upto long"


class DailyClickLog:
    """The click log below ``root``.  ``append`` can be a streaming job's ``write_clicks``."""

    def __init__(self, spark: SparkSession, root: str, merge_every: int = 50) -> None:
        self.spark, self.root, self.merge_every = spark, root.rstrip("/"), merge_every

    def start_from(self, clicks: DataFrame) -> None:
        """Begin with stored clicks (columns of the click history), one per id; does nothing if the log has begun."""
        try:
            self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.root}/index")
        except AnalysisException:
            positions = {f.name: F.lit(None).cast(f.dataType) for f in LOG_FIELDS[:2]}
            stored = clicks.distinct().withColumns(positions).select(*CLICK_LOG_COLUMNS)
            write_click_log(stored.limit(0), batch_path(f"{self.root}/recent", -1))
            path = self._merged_path(-1)
            write_click_log(stored, path)
            self._write_index(self.spark.read.schema(T.StructType(LOG_FIELDS)).parquet(path).select("day").distinct(), -1)

    def append(self, clicks: DataFrame, batch_id: int) -> None:
        """Add one micro-batch of clicks; the same batch again replaces itself.  Its days are gathered when they are merged."""
        write_click_log(clicks.select(*CLICK_LOG_COLUMNS), batch_path(f"{self.root}/recent", batch_id), gather=False)
        if (batch_id + 1) % self.merge_every == 0:
            recent = self._rows("recent", "batch_id").where(F.col("batch_id").between(batch_id + 1 - self.merge_every, batch_id))
            touched = recent.select("day").where("day is not null").distinct().collect()
            # Days given as values let the scan skip the folders of all others.
            clicks = self.read(before=batch_id).where(F.col("day").isin([r.day for r in touched]))
            write_click_log(clicks.select(*CLICK_LOG_COLUMNS), self._merged_path(batch_id))
            self._write_index(self.spark.createDataFrame(touched, "day date"), batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """All clicks with their ``day``; filter on it to read single days.  ``before`` leaves out merges from that batch on."""
        merges = self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.root}/index")
        newest = (merges if before is None else merges.where(F.col("upto") < before)).where("day is not null").groupBy("day").agg(F.max("upto")).collect()
        # One entry for each day.  Only folder names are compared with it, so files that a newer merge replaces are not opened.
        upto = F.create_map(*[F.lit(value) for row in newest for value in row]).cast("map<date,bigint>")[F.col("day")]
        merged = self._rows("merged", "upto").where(F.col("upto") == upto)
        recent = self._rows("recent", "batch_id").where(F.col("batch_id") > F.coalesce(upto, F.lit(-1)))
        columns = [f.name for f in LOG_FIELDS]
        return merged.select(*columns).unionByName(recent.select(*columns))

    def _rows(self, part: str, version: str) -> DataFrame:
        return self.spark.read.schema(T.StructType([*LOG_FIELDS, T.StructField(version, T.LongType())])).parquet(f"{self.root}/{part}")

    def _merged_path(self, upto: int) -> str:
        return f"{self.root}/merged/upto={upto}"

    def _write_index(self, days: DataFrame, upto: int) -> None:
        write_table(days.coalesce(1), f"{self.root}/index/upto={upto}")
