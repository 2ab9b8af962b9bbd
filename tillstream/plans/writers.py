"""Jobs that write their results: landing, quarantine, backfills, documents,
late records, saved-table maintenance and the ingest service.

File tables are written so that a rerun replaces what it recomputes instead of
adding rows: landed records and summaries are partitioned by hour and written
with dynamic partition overwrite; whole-table rewrites are published as new
versions (see ``sinks.files``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators import records as R
from tillstream.operators import windows as W
from tillstream.plans import ingest as ingest_plans
from tillstream.plans import lateness, outputs, records, saved, summaries
from tillstream.session import join_path
from tillstream.sinks import files, search
from tillstream.sources import tables


def _hourly_overwrite(df: DataFrame, path: str, time_col: str) -> None:
    """Writes ``df`` partitioned by the hour of ``time_col``, replacing only the
    hours it holds."""
    (df.withColumn("hour", F.date_format(F.col(time_col), "yyyy-MM-dd-HH"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("hour").parquet(path))


def land_topic(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Lands the topic as a typed purchase table partitioned by event hour, with
    unusable records in their own folder.  Rerunning replaces the same hours."""
    topic = tables.topic_records(spark, tables_dir)
    landed = join_path(out_dir, "transactions")
    quarantine = join_path(out_dir, "quarantine")
    _hourly_overwrite(records.landed_rows(topic), landed, "event_time")
    _hourly_overwrite(R.quarantined_records(topic), quarantine, "timestamp")
    return {"transactions": landed, "quarantine": quarantine}


def backfill(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Recomputes the three summary tables from the whole topic, replacing the
    recomputed hours, and writes the rows the conform rules left out."""
    recs = summaries.usable(spark, tables_dir)
    fine = W.fine_grain_candidates(recs)
    paths = {}
    for name in W.SUMMARY_TABLES:
        paths[name] = join_path(out_dir, name)
        _hourly_overwrite(W.summary_rows(W.roll_up(fine, name), name), paths[name], "window_start")
    rejects = reduce(DataFrame.unionByName,
                     [W.summary_reject_rows(W.roll_up(fine, n), n) for n in W.SUMMARY_TABLES])
    paths["summary_rejects"] = join_path(out_dir, "summary_rejects")
    _hourly_overwrite(rejects, paths["summary_rejects"], "window_start")
    return paths


def write_search_documents(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Summary and transaction documents as JSON lines for transactions-*."""
    return {
        "summaries": search.write_documents(outputs.search_documents_summaries(spark, tables_dir), out_dir,
                                            "summaries"),
        "transactions": search.write_documents(records.search_documents_transactions(spark, tables_dir),
                                               out_dir, "purchases"),
    }


def write_late_records(spark: SparkSession, tables_dir: str, out_dir: str, grace_seconds: int = 0) -> str:
    path = join_path(out_dir, "late_records")
    _hourly_overwrite(lateness.late_records(spark, tables_dir, grace_seconds), path, "timestamp")
    return path


def validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The output check; raises when an output holds no data."""
    return outputs.assert_outputs_have_data(outputs.validate_outputs(spark, tables_dir))


def rewrite_saved_summaries(spark: SparkSession, tables_dir: str, out_dir: str, version: int) -> dict[str, str]:
    """Publishes each saved table without repeated writes as a new version."""
    return {name: files.write_version(saved.deduped_saved(spark, tables_dir, name),
                                      join_path(out_dir, name), version)
            for name in saved.SAVED_LABELS}


def upsert_saved_summaries(spark: SparkSession, tables_dir: str, out_dir: str, version: int) -> dict[str, str]:
    """Merges fresh summaries into the saved tables and publishes the result.

    The merged table is written as a new version in one step; running it again
    with the same input gives the same table (see ``operators.merge``).
    """
    return {name: files.write_version(saved.upsert_summary(spark, tables_dir, name),
                                      join_path(out_dir, name), version)
            for name in saved.SAVED_LABELS}


def run_ingest(spark: SparkSession, tables_dir: str, out_dir: str, batch: int) -> dict[str, str]:
    """The ingest service over one batch of its request log: health checks are skipped, each transaction
    request's outcome is logged and accepted purchases are added to the topic folder, which
    ``sources.streams.topic_stream`` reads.

    ``batch`` numbers the batch.  Running a batch again replaces its own output and no other's.
    """
    requests = tables.ingest_requests(spark, tables_dir)
    outcome_path, topic_path = join_path(out_dir, "ingest_outcomes"), join_path(out_dir, "topic")
    files.write_batch(ingest_plans.outcomes(requests), outcome_path, batch)
    files.write_batch(ingest_plans.topic_layout(ingest_plans.published_requests(requests)), topic_path, batch)
    return {"ingest_outcomes": outcome_path, "topic": topic_path}


def publish_to_kafka(published: DataFrame, bootstrap_servers: str, topic: str = "transactions") -> None:
    """Appends topic-layout rows (null key) to a Kafka topic in one batch write."""
    (published.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())

