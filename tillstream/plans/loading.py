"""Moves saved summary rows into new tables, under the constraints and defaults that these declare."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillstream.operators import windows as W
from tillstream.plans.saved import SAVED_UNION_COLUMNS
from tillstream.session import join_path
from tillstream.sinks import files
from tillstream.sources import tables

#: Longest text per column, in characters.
LENGTHS = {"product_category": 100, "payment_method": 100, "product_brand": 100, "hour_bucket": 50}
#: Columns that an omitted value leaves at the time of loading.
DEFAULT_NOW = ("window_start", "window_end")


def refusal(columns: list[str]) -> Column:
    """The first constraint that a row breaks, or null."""
    return F.coalesce(*[F.when(F.length(c) > most, F.lit(f"{c} is longer than {most} characters")) for c, most in LENGTHS.items() if c in columns])


def with_defaults(rows: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Omitted window bounds become ``load_time``, the same instant in all rows."""
    return rows.withColumns({c: F.coalesce(c, F.lit(load_time).cast("timestamp")) for c in DEFAULT_NOW})


def load_saved_summaries(spark: SparkSession, tables_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    """The saved rows that the new tables accept, in one layout."""
    now = load_time or dt.datetime.now(dt.timezone.utc)
    saved = {name: tables.saved_summary(spark, tables_dir, name) for name in W.SUMMARY_TABLES}
    return reduce(DataFrame.unionByName, [W.to_union_layout(with_defaults(rows.filter(refusal(rows.columns).isNull()), now), name, SAVED_UNION_COLUMNS)
                                          for name, rows in saved.items()])


def load_tables(spark: SparkSession, tables_dir: str, out_dir: str, load_time: dt.datetime | None = None) -> dict[str, str]:
    """Writes the three tables, and refused rows with their reason beside them.  A repeated run writes the same version.

    Merges into these tables (``operators.merge``) give new rows ids above every loaded one.
    """
    now, paths = load_time or dt.datetime.now(dt.timezone.utc), {}
    for name in W.SUMMARY_TABLES:
        rows = tables.saved_summary(spark, tables_dir, name)
        judged = rows.withColumn("reason", refusal(rows.columns))
        paths[name] = files.write_version(with_defaults(judged.filter("reason is null").drop("reason"), now), join_path(out_dir, name), 0)
        paths[f"{name}_refused"] = files.write_version(judged.filter("reason is not null"), join_path(out_dir, f"{name}_refused"), 0)
    return paths
