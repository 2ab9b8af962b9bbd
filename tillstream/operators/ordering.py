"""Running maxima in offset order, computed without one task per partition.

Lateness asks, for each record, for the greatest timestamp among records of the
same Kafka partition with a lower offset.  A window function partitioned by the
Kafka partition alone would put a whole partition's history in one task, so
offsets are cut into fixed-size chunks:

1. the maximum per (partition, chunk) is a small table;
2. a window over that small table gives the maximum of all earlier chunks;
3. a window partitioned by (partition, chunk) gives the running maximum
   inside the chunk, which is combined with step 2.

Each task then holds at most one chunk, whatever the partition's length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DEFAULT_CHUNK = 1 << 20


def prior_max(
    records: DataFrame,
    value_col: str,
    *,
    group_cols: Sequence[str] = ("partition",),
    order_col: str = "offset",
    out_col: str = "prior_max",
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Adds ``out_col``: the greatest ``value_col`` among rows of the same group
    with a lower ``order_col`` (null for the first row).  Rows must be distinct
    in (group, order)."""
    groups = list(group_cols)
    chunked = records.withColumn("_chunk", F.floor(F.col(order_col) / F.lit(chunk)))
    per_chunk = chunked.groupBy(*groups, "_chunk").agg(F.max(value_col).alias("_chunk_max"))
    earlier = Window.partitionBy(*groups).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = per_chunk.select(*groups, "_chunk", F.max("_chunk_max").over(earlier).alias("_before"))
    inside = Window.partitionBy(*groups, "_chunk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    joined = chunked.join(before, [*groups, "_chunk"], "left")
    return joined.withColumn(out_col, F.greatest(F.max(value_col).over(inside), F.col("_before"))).drop(
        "_chunk", "_before")


def previous_value(
    rows: DataFrame,
    value_col: str,
    *,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    chunk_col: str,
    out_col: str = "previous",
) -> DataFrame:
    """Adds ``out_col``: ``value_col`` of the row just before in ``order_cols``
    within the group (null for the first).

    ``chunk_col`` must be non-decreasing along the order (for example the day
    of a timestamp that leads the order).  The last row of every chunk forms a
    small table whose own lag gives the value before each chunk's first row,
    so a window task holds one chunk, never a whole group's history.
    """
    groups, order = list(group_cols), list(order_cols)
    last = rows.groupBy(*groups, chunk_col).agg(
        F.max_by(F.col(value_col), F.struct(*order)).alias("_last"))
    before = last.select(*groups, chunk_col, F.lag("_last").over(
        Window.partitionBy(*groups).orderBy(chunk_col)).alias("_before"))
    inside = Window.partitionBy(*groups, chunk_col).orderBy(*order)
    joined = rows.join(before, [*groups, chunk_col], "left")
    return joined.withColumn(out_col, F.coalesce(F.lag(value_col).over(inside), F.col("_before"))).drop("_before")
