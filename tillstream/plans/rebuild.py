"""Rebuilds a time range of the saved summary tables from the topic."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillstream.operators import records as R
from tillstream.operators import windows as W
from tillstream.plans.saved import SAVED_UNION_COLUMNS
from tillstream.session import join_path, work_folder
from tillstream.sinks import files
from tillstream.sources import tables


def rebuilt(saved: DataFrame, fresh: DataFrame, since: Column, until: Column) -> DataFrame:
    """``saved`` with the rows of ``fresh`` in place of its own, for windows that start from ``since`` to before ``until``.

    All other rows stay as they are, those without a window start included.  New rows get ids above all saved ones.
    """
    inside = (F.col("window_start") >= since) & (F.col("window_start") < until)
    others = saved.filter(~F.coalesce(inside, F.lit(False)))
    above = saved.agg(F.coalesce(F.max("id"), F.lit(0))).scalar() + 1
    new = fresh.filter(inside).withColumn("id", above + F.monotonically_increasing_id())
    return others.unionByName(new.select(*saved.columns))


def rebuild_tables(spark: SparkSession, saved: dict[str, DataFrame], topic: DataFrame, out_dir: str,
                   since: dt.datetime | None = None, until: dt.datetime | None = None) -> dict[str, str]:
    """Publishes each rebuilt table in one step, as the next version below ``out_dir``, and returns the versions' paths.

    By default the range is all hours that the topic has records for.
    """
    fine = files.kept(W.fine_grain_candidates(R.usable_records(topic)), "sums")
    hour = fine.agg(F.date_trunc("hour", F.min("window_start")).alias("first"), (F.date_trunc("hour", F.max("window_start")) + F.expr("INTERVAL 1 HOUR")).alias("end"))
    start = F.lit(since).cast("timestamp") if since else hour.select("first").scalar()
    end = F.lit(until).cast("timestamp") if until else hour.select("end").scalar()
    paths = {}
    for name, rows in saved.items():
        root = join_path(out_dir, name)
        fresh = W.summary_rows(W.roll_up(fine, name), name)
        paths[name] = files.write_version(rebuilt(rows, fresh, start, end), root, files.next_version(spark, root))
    return paths


def rebuild_saved_summaries(spark: SparkSession, tables_dir: str, since: dt.datetime | None = None, until: dt.datetime | None = None) -> DataFrame:
    """The three saved tables after the rebuild, in one layout: masked and repeated rows of the range are gone."""
    saved = {name: tables.saved_summary(spark, tables_dir, name) for name in W.SUMMARY_TABLES}
    paths = rebuild_tables(spark, saved, tables.topic_records(spark, tables_dir), work_folder(spark, "rebuilt"), since, until)
    return reduce(DataFrame.unionByName, [W.to_union_layout(spark.read.schema(saved[name].schema).parquet(path), name, SAVED_UNION_COLUMNS) for name, path in paths.items()])
