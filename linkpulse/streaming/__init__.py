"""Structured Streaming jobs: the click job (event or processing time) and event-time windows."""

from linkpulse.streaming.event_time import event_time_window_counts, start_event_time_windows
from linkpulse.streaming.job import ClickStreamJob

__all__ = ["ClickStreamJob", "event_time_window_counts", "start_event_time_windows"]
