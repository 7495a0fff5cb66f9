"""Click ids that survive replays: derived from the broker position, never the payload.

The id is a name-based UUID (RFC 4122 version 3, MD5) of the text
``"<topic>:<partition>:<offset>"`` in a fixed namespace.  The same position
always gets the same id, in batch and in streaming, before and after a
restart; identical payloads at different positions get different ids.  The
value equals ``uuid.uuid3(CLICK_ID_NAMESPACE, name)`` from Python's standard
library, so any system can recompute it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# Namespace of click ids: uuid5(NAMESPACE_URL, "linkpulse/click-id").
CLICK_ID_NAMESPACE = uuid.UUID("baf8f1cf-9fa9-5b15-b18e-a3b878342fef")

DEFAULT_TOPIC = "click_events"


def position_name(partition: Column, offset: Column, topic: str = DEFAULT_TOPIC) -> Column:
    """The text naming a broker position: ``topic:partition:offset``."""
    return F.concat_ws(":", F.lit(topic), partition.cast("string"), offset.cast("string"))


def click_id_from_position(partition: Column, offset: Column,
                           topic: str = DEFAULT_TOPIC) -> Column:
    """Lower-case UUID text (8-4-4-4-12) for a broker position."""
    digest = F.md5(F.concat(F.unhex(F.lit(CLICK_ID_NAMESPACE.hex)),
                            F.encode(position_name(partition, offset, topic), "UTF-8")))
    variant = F.lower(F.hex(
        F.conv(F.substring(digest, 17, 1), 16, 10).cast("int").bitwiseAND(3).bitwiseOR(8)))
    return F.concat(
        F.substring(digest, 1, 8), F.lit("-"),
        F.substring(digest, 9, 4), F.lit("-"),
        F.lit("3"), F.substring(digest, 14, 3), F.lit("-"),
        variant, F.substring(digest, 18, 3), F.lit("-"),
        F.substring(digest, 21, 12),
    )
