"""Brings the summary tables up to date after an outage, from a consumer group's committed offsets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillstream.operators import merge
from tillstream.operators import offsets as O
from tillstream.operators import records as R
from tillstream.operators import windows as W
from tillstream.functions import timefmt
from tillstream.plans.saved import window_key
from tillstream.session import join_path
from tillstream.sinks import files
from tillstream.sources import tables


def missed_summaries(topic: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """The rows of the three summary tables that a record unread by ``group`` belongs to, computed from all records.

    Only the part of the topic from the first unread record's window on is decoded.  Partitions without a commit have no
    unread records.
    """
    starts = F.broadcast(O.group_starts(commits, group))  # a row per partition
    unread = topic.select("partition", "offset", "timestamp").join(starts, "partition").filter("offset >= start")
    since = unread.agg(F.min("timestamp").alias("first")).select(timefmt.bucket_start(F.col("first"), W.WINDOW_SECONDS)).first()[0]
    # Without unread records nothing is at or after the null.
    recent = topic.filter(F.col("timestamp") >= F.lit(since).cast("timestamp"))
    records = R.usable_records(recent).join(starts, "partition", "left")
    missed = F.bool_or(F.coalesce(F.col("offset") >= F.col("start"), F.lit(False)))
    fine = W.windowed_revenue(records, W.label_columns(W.ALL_LABELS), measures={"missed": missed})
    return reduce(DataFrame.unionByName, [
        W.to_union_layout(W.summary_rows(W.roll_up(fine, name, F.bool_or("missed").alias("missed")).filter("missed"), name), name)
        for name in W.SUMMARY_TABLES])


def catch_up_summaries(spark: SparkSession, tables_dir: str, group: str = "sales-aggregation") -> DataFrame:
    """Summary rows to replace after an outage of ``group``."""
    return missed_summaries(tables.topic_records(spark, tables_dir), tables.consumer_commits(spark, tables_dir), group)


def catch_up(spark: SparkSession, tables_dir: str, out_dir: str, group: str = "sales-aggregation") -> int:
    """Replaces these rows in the summary tables under ``out_dir`` and then commits the offsets read.

    The first run starts from the saved tables and commits in ``tables_dir``, each later one from what the last complete
    run wrote.  The commits are written last, so a run repeated after a failure starts from the same offsets and tables
    and writes the same version again.  Returns the version.
    """
    topic = tables.topic_records(spark, tables_dir)
    commit_dir = join_path(out_dir, "consumer_commits")
    version = files.next_version(spark, commit_dir)
    before = files.latest_version_path(spark, commit_dir)
    commits = spark.read.parquet(before) if before else tables.consumer_commits(spark, tables_dir)
    ends = O.partition_ends(topic)
    rows = missed_summaries(topic, commits, group)
    for name in W.SUMMARY_TABLES:
        root, saved = join_path(out_dir, name), tables.saved_summary(spark, tables_dir, name)
        newest = files.latest_version_path(spark, root, before=version)
        current = spark.read.schema(saved.schema).parquet(newest) if newest else saved
        columns = [c for c in saved.columns if c != "id"]
        new = rows.filter(F.col("table_name") == name).select(columns)
        files.write_version(merge.merge_summary(current, new, window_key(name)), root, version)
    read = ends.select(F.lit(group).alias("group_id"), "topic", "partition", F.col("end_offset").alias("committed_offset"),
                       F.current_timestamp().alias("committed_at"), F.lit(None).cast("string").alias("metadata"))
    files.write_version(commits.unionByName(read), commit_dir, version)
    return version
