"""Count maps as JSON text and back.

Maps are rendered as compact JSON objects with keys in ascending code-point
order (Spark compares strings by UTF-8 bytes, which is code-point order),
non-ASCII characters left unescaped and ``{}`` for an empty map -- the form a
relational totals table stores.  Parsing validates that the text is a JSON
object whose values are all integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkpulse.schemas import COUNT_MAP

def empty_count_map() -> Column:
    """An empty ``MAP<STRING,BIGINT>`` literal."""
    return F.create_map().cast(COUNT_MAP)


def entries_to_map(entries: Column) -> Column:
    """Build a count map from an array of ``struct(key, n)`` with unique keys, sorted by key."""
    return F.map_from_entries(F.array_sort(entries))


def map_to_json(m: Column) -> Column:
    """Render a count map as compact JSON text, keys in code-point order, ``{}`` when empty."""
    ordered = F.map_from_entries(F.array_sort(F.map_entries(m)))
    return F.coalesce(F.to_json(ordered), F.lit("{}"))


def parse_count_map(text: Column) -> Column:
    """Parse JSON object text into ``MAP<STRING,BIGINT>``; null when the text is not valid.

    Valid means: a JSON object whose values are all JSON integers (no nulls,
    fractions or strings).  Keys are JSON-unescaped and otherwise kept exactly.
    """
    parsed = F.from_json(text, COUNT_MAP, {"mode": "PERMISSIVE", "allowSingleQuotes": "false",
                                           "allowNonNumericNumbers": "false"})
    trimmed = F.ltrim(text)
    is_object = trimmed.startswith("{")
    has_null = F.exists(F.map_values(parsed), lambda v: v.isNull())
    return F.when(is_object & parsed.isNotNull() & ~has_null, parsed)
