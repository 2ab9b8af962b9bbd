"""Consumer-group offset jobs over the commit log and the landed topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import offsets as O
from tillstream.sources import tables


def latest_committed_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offset each group resumes from per partition (the compacted log)."""
    return O.latest_commits(tables.consumer_commits(spark, tables_dir))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records remaining per group and partition."""
    return O.consumer_lag(tables.consumer_commits(spark, tables_dir), tables.topic_records(spark, tables_dir))


def commit_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits that moved a group's offset backwards."""
    return O.commit_regressions(tables.consumer_commits(spark, tables_dir))


def resume_from_committed_offsets(spark: SparkSession, tables_dir: str,
                                  group: str = "sales-aggregation") -> DataFrame:
    """The records a group reads again after a restart."""
    return O.resume_records(tables.topic_records(spark, tables_dir),
                            tables.consumer_commits(spark, tables_dir), group)


# DuckDB statements of the offset jobs, used to test the Spark plans.
LATEST_COMMITTED_OFFSETS_SQL = """
SELECT group_id, topic, partition, committed_offset, CAST(committed_at AS TIMESTAMP) AS committed_at, metadata
FROM (SELECT *, row_number() OVER (PARTITION BY group_id, topic, partition
        ORDER BY committed_at DESC, committed_offset DESC, metadata DESC NULLS LAST) AS rn
      FROM consumer_commits) WHERE rn = 1
"""

COMMIT_REGRESSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM consumer_commits), o AS (
  SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, partition
    ORDER BY committed_at, committed_offset) AS previous_offset FROM d)
SELECT group_id, topic, partition, CAST(committed_at AS TIMESTAMP) AS committed_at, committed_offset,
  previous_offset, previous_offset - committed_offset AS replayed
FROM o WHERE committed_offset < previous_offset
"""

CONSUMER_LAG_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY group_id, topic, partition
      ORDER BY committed_at DESC, committed_offset DESC, metadata DESC NULLS LAST) AS rn
    FROM consumer_commits WHERE topic = 'transactions') WHERE rn = 1
), groups AS (SELECT DISTINCT group_id FROM consumer_commits WHERE topic = 'transactions'),
ends AS (SELECT partition, max("offset") + 1 AS end_offset FROM topic_records
         WHERE topic = 'transactions' GROUP BY 1)
SELECT g.group_id, e.partition, e.end_offset, l.committed_offset, e.end_offset - l.committed_offset AS lag
FROM groups g CROSS JOIN ends e
LEFT JOIN latest l ON l.group_id = g.group_id AND l.partition = e.partition
"""

RESUME_FROM_COMMITTED_OFFSETS_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY group_id, topic, partition
      ORDER BY committed_at DESC, committed_offset DESC, metadata DESC NULLS LAST) AS rn
    FROM consumer_commits WHERE group_id = 'sales-aggregation' AND topic = 'transactions') WHERE rn = 1
), records AS (SELECT DISTINCT partition, "offset", "timestamp", value FROM topic_records)
SELECT r.partition, r."offset", CAST(r."timestamp" AS TIMESTAMP) AS "timestamp", r.value
FROM records r JOIN latest l ON r.partition = l.partition AND r."offset" >= l.committed_offset
"""
