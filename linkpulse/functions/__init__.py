"""Column expressions: decoding, click ids, UTC time buckets, JSON count maps, referer hosts."""

from linkpulse.functions.decode import REASONS, creator_as_int, parse_payload
from linkpulse.functions.ids import CLICK_ID_NAMESPACE, click_id_from_position
from linkpulse.functions.json_maps import (
    empty_count_map,
    entries_to_map,
    map_to_json,
    parse_count_map,
)
from linkpulse.functions.referer import referer_host
from linkpulse.functions.time import WINDOW_SECONDS, hour_start, utc_day, window_start

__all__ = [
    "REASONS",
    "creator_as_int",
    "parse_payload",
    "CLICK_ID_NAMESPACE",
    "click_id_from_position",
    "empty_count_map",
    "entries_to_map",
    "map_to_json",
    "parse_count_map",
    "referer_host",
    "WINDOW_SECONDS",
    "hour_start",
    "utc_day",
    "window_start",
]
