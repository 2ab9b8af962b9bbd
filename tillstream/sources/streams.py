"""Streaming readers.

Offline, a topic or request log is a folder of Parquet files in the landed
layout; on a cluster the same jobs read Kafka.  Both give the Kafka record
columns, so everything downstream is shared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.session import use_job_settings
from tillstream.sources.schemas import INGEST_REQUESTS, TOPIC_RECORDS

# Micro-batch bounds.  Per-partition arrival state sees one partition's rows of
# a batch at once, so a backlog must arrive in bounded batches, not in one.
DEFAULT_MAX_FILES_PER_TRIGGER = 1000
DEFAULT_MAX_OFFSETS_PER_TRIGGER = 20_000_000


def _file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    use_job_settings(spark)
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files_per_trigger or DEFAULT_MAX_FILES_PER_TRIGGER)
    if path.endswith(".parquet") and os.path.isfile(path):
        # A single landed file: stream its folder, filtered to that file.
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.option("recursiveFileLookup", "true").parquet(path)


def topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed transactions topic (a Parquet file or folder) as a stream."""
    return _file_stream(spark, path, TOPIC_RECORDS, max_files_per_trigger)


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str = "transactions",
                       starting_offsets: str = "latest", **options) -> DataFrame:
    """The live topic.  ``startingOffsets=latest`` matches a consumer group
    without stored offsets; committed offsets come from the checkpoint."""
    use_job_settings(spark)
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("maxOffsetsPerTrigger", DEFAULT_MAX_OFFSETS_PER_TRIGGER))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select(*[F.col(f.name).cast(f.dataType) for f in TOPIC_RECORDS.fields])


def request_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ingest service's request log as a stream."""
    return _file_stream(spark, path, INGEST_REQUESTS, max_files_per_trigger)
