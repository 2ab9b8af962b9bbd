"""Consumer-group offsets: the compacted commit log, lag and resumption."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tillstream.operators import ordering

COMMIT_KEY = ("group_id", "topic", "partition")


def latest_commits(commits: DataFrame) -> DataFrame:
    """The most recent commit per (group, topic, partition).

    Ties on ``committed_at`` go to the greater offset, then the greater
    metadata (null lowest).  ``max`` over a struct gives exactly that order and
    combines map-side, so a busy partition is no hot spot.
    """
    best = commits.groupBy(*COMMIT_KEY).agg(
        F.max(F.struct("committed_at", "committed_offset", "metadata")).alias("c"))
    return best.select(*COMMIT_KEY, "c.committed_offset", "c.committed_at", "c.metadata")


def commit_regressions(commits: DataFrame) -> DataFrame:
    """Commits whose offset is lower than the commit just before them.

    The previous commit comes from ``ordering.previous_value`` over daily
    chunks, so a long-lived partition's commit history is never one task.
    """
    distinct = commits.dropDuplicates().withColumn("_day", F.to_date("committed_at"))
    prev = ordering.previous_value(
        distinct, "committed_offset", group_cols=COMMIT_KEY, order_cols=("committed_at", "committed_offset"),
        chunk_col="_day", out_col="previous_offset")
    return prev.filter(F.col("committed_offset") < F.col("previous_offset")).select(
        *COMMIT_KEY, "committed_at", "committed_offset", "previous_offset",
        (F.col("previous_offset") - F.col("committed_offset")).alias("replayed"))


def partition_ends(topic: DataFrame) -> DataFrame:
    """Per topic partition, the offset after its last record."""
    return topic.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def consumer_lag(commits: DataFrame, topic: DataFrame, topic_name: str = "transactions") -> DataFrame:
    """Records left to read per group and partition of the topic.

    Groups with a commit for the topic meet every partition the topic holds
    through an equi-join on the topic name; both sides are small aggregates.
    """
    on_topic = commits.filter(F.col("topic") == topic_name)
    groups = on_topic.select("group_id", "topic").distinct()
    ends = partition_ends(topic.filter(F.col("topic") == topic_name))
    latest = latest_commits(on_topic).select("group_id", "topic", "partition", "committed_offset")
    # One row per topic partition: a size bound that does not grow with records.
    pairs = groups.join(F.broadcast(ends), "topic")
    out = pairs.join(latest, ["group_id", "topic", "partition"], "left")
    return out.select("group_id", "partition", "end_offset", "committed_offset",
                      (F.col("end_offset") - F.col("committed_offset")).alias("lag"))


def group_starts(commits: DataFrame, group: str, topic_name: str = "transactions") -> DataFrame:
    """Per partition that ``group`` has committed, the offset it reads on from (partition, start)."""
    latest = latest_commits(commits.filter((F.col("group_id") == group) & (F.col("topic") == topic_name)))
    return latest.select("partition", F.col("committed_offset").alias("start"))


def resume_records(topic: DataFrame, commits: DataFrame, group: str, topic_name: str = "transactions") -> DataFrame:
    """Distinct records at or after the group's last committed offset.

    Partitions without a commit start at the end of the log and give nothing,
    as a consumer with ``auto.offset.reset=latest`` does.  The commit side has
    one row per partition, a bound that does not grow with the records, so it
    is broadcast; a shuffle join on the partition would put each Kafka
    partition's records in one task.
    """
    records = topic.dropDuplicates(["partition", "offset"])
    joined = records.join(F.broadcast(group_starts(commits, group, topic_name)), "partition")
    return joined.filter(F.col("offset") >= F.col("start")).select("partition", "offset", "timestamp", "value")


def kafka_starting_offsets(commits: DataFrame, group: str, topic_name: str = "transactions") -> str:
    """Kafka ``startingOffsets`` JSON resuming ``group`` from its last commits.

    The commit log is compacted to one row per partition first, so only that
    small result reaches the driver.  Partitions without a commit are left out
    and start at the end of the log (-1, "latest").
    """
    import json

    latest = latest_commits(commits.filter((F.col("group_id") == group) & (F.col("topic") == topic_name)))
    offsets = {str(r["partition"]): int(r["committed_offset"]) for r in
               latest.select("partition", "committed_offset").collect()}
    return json.dumps({topic_name: offsets})
