"""Streams without landing repeats.

A topic's rows may land more than once, also in a later batch or after a restart.  Streaming state keeps a bit for every
offset seen, in one bitmap per partition and range of offsets.  State so grows by a bit per record, whatever gaps the
offsets have, and a task holds one range, not a partition's history.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillstream.session import ship_with_tasks

#: Offsets per bitmap.
RANGE = 1 << 15


def _unseen(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    bits = np.unpackbits(np.frombuffer(state.get[0], np.uint8)) if state.exists else np.zeros(RANGE, np.uint8)
    for rows in batches:
        rows = rows.drop_duplicates("offset")
        place = rows["offset"].to_numpy() % RANGE
        new = bits[place] == 0
        bits[place] = 1
        yield rows[new & rows["usable"].fillna(False).to_numpy(bool)].drop(columns=["usable", "_range"])
    state.update((np.packbits(bits).tobytes(),))


def without_repeats(records: DataFrame) -> DataFrame:
    """The usable records of a stream, each (partition, offset) once.

    ``records`` needs ``partition``, ``offset`` and the boolean ``usable``; other columns pass through (VARIANT columns
    must be dropped first).
    """
    fields = [f for f in records.schema.fields if f.name != "usable"]
    ranged = records.withColumn("_range", F.floor(F.col("offset") / RANGE))
    return ranged.groupBy("partition", "_range").applyInPandasWithState(
        _unseen, T.StructType(fields), "bits binary", "append", GroupStateTimeout.NoTimeout)


# Python workers run this module's functions without the package installed.
ship_with_tasks(__name__)
