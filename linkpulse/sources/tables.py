"""Readers for stored tables: the click log, the totals table and stand-in events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linkpulse.schemas import CLICK_HISTORY_SCHEMA, EVENTS_SCHEMA, TOTALS_TEXT_SCHEMA


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with a declared schema (no inference)."""
    return spark.read.schema(schema).parquet(path)


def read_click_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored click log: one row per enriched click (repeats possible)."""
    return read_table(spark, path, CLICK_HISTORY_SCHEMA)


def read_totals_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The per-link totals table as a relational store holds it (maps as JSON text)."""
    return read_table(spark, path, TOTALS_TEXT_SCHEMA)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Generic events, used to build synthetic stand-in clicks."""
    return read_table(spark, path, EVENTS_SCHEMA)
