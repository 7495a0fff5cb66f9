"""Let each broker position pass once, with one bit of state per position.

The state holds a bitmap for each block of neighbouring offsets, so its rows follow
the number of blocks; a copy is recognised however late it comes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: Offsets of a partition that share a bitmap of an eighth as many bytes.
BLOCK = 1 << 15


def first_seen(messages: DataFrame, block: int = BLOCK) -> DataFrame:
    """The rows of a stream whose ``(topic_partition, topic_offset)`` did not occur before, in any micro-batch."""
    columns = messages.columns

    def keep(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = np.unpackbits(np.frombuffer(state.get[0], np.uint8)) if state.exists else np.zeros(block, np.uint8)
        for batch in batches:
            bit = batch["topic_offset"].to_numpy() % block
            new = (seen[bit] == 0) & ~pd.Series(bit).duplicated().to_numpy()
            seen[bit] = 1
            yield batch.loc[new, columns]
        state.update((np.packbits(seen).tobytes(),))

    blocks = messages.withColumn("offset_block", F.floor(F.col("topic_offset") / block))
    return blocks.groupBy("topic_partition", "offset_block").applyInPandasWithState(
        keep, messages.schema, "seen binary", "append", GroupStateTimeout.NoTimeout)
