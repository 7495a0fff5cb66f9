"""Idempotent writers for the click log, quarantine, cells and totals tables."""

from linkpulse.sinks.tables import (
    batch_path,
    jdbc_upsert,
    merge_upsert_sql,
    postgres_upsert_sql,
    postgres_writer,
    read_table,
    read_upserted,
    replace_upsert,
    upsert_batch,
    version_path,
    write_batch,
    write_click_log,
    write_table,
)

__all__ = [
    "batch_path",
    "jdbc_upsert",
    "merge_upsert_sql",
    "postgres_upsert_sql",
    "postgres_writer",
    "read_table",
    "read_upserted",
    "replace_upsert",
    "upsert_batch",
    "version_path",
    "write_batch",
    "write_click_log",
    "write_table",
]
