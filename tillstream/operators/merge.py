"""Keyed merges of summary rows, expressed as DataFrame joins.

``merge_summary`` is the upsert the summary tables need: new rows replace
every saved row with the same key, keeping the smallest replaced id, and rows
without a match get fresh ids above all existing ones.  Running it again with
the same new rows changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(rows: DataFrame, key: Sequence[str], order_col: str = "id") -> DataFrame:
    """The row with the greatest ``order_col`` per key.  Null keys compare
    equal, as grouping treats them."""
    cols = rows.columns
    best = rows.groupBy(*key).agg(F.max_by(F.struct(*cols), F.col(order_col)).alias("_row"))
    return best.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def merge_summary(saved: DataFrame, new_rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """The whole table after merging ``new_rows`` into ``saved`` on ``key``.

    ``new_rows`` holds one row per key without ``id``; matched keys keep the
    smallest id among the saved rows they replace.  New ids are distinct and
    above the saved maximum; they come from ``monotonically_increasing_id``,
    so no task has to number all rows.
    """
    key = list(key)
    columns = saved.columns
    matched_ids = saved.groupBy(*key).agg(F.min("id").alias("id"))
    # Exact key equality; null keys never match a freshly computed row.
    cond = [new_rows[k] == matched_ids[k] for k in key]
    joined = new_rows.join(matched_ids, cond, "left").select(
        *[new_rows[c] for c in new_rows.columns], matched_ids["id"].alias("_kept_id"))
    max_id = saved.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    fresh = joined.withColumn(
        "id", F.coalesce(F.col("_kept_id"), max_id + 1 + F.monotonically_increasing_id()))
    replaced = fresh.withColumn("timestamp", F.col("window_start")).select(*columns)
    untouched = saved.join(new_rows.select(*key), key, "left_anti").select(*columns)
    return untouched.unionByName(replaced)
