"""Readers for the click stream and the stored tables, always with declared schemas."""

from linkpulse.sources.messages import (
    kafka_message_stream,
    read_message_archive,
    read_message_stream,
    read_message_text_files,
)
from linkpulse.sources.tables import (
    read_click_history,
    read_events,
    read_table,
    read_totals_snapshot,
)

__all__ = [
    "kafka_message_stream",
    "read_message_archive",
    "read_message_stream",
    "read_message_text_files",
    "read_click_history",
    "read_events",
    "read_table",
    "read_totals_snapshot",
]
