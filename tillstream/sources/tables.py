"""Batch readers.  Each table is a Parquet file or folder named after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.session import join_path, use_job_settings
from tillstream.sources.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return join_path(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads one landed table with its declared schema."""
    use_job_settings(spark)
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_records")


def ingest_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ingest_requests")


def consumer_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "consumer_commits")


def saved_summary(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Reads ``saved_<table_name>``, e.g. ``saved_brand_summary``."""
    return read_table(spark, tables_dir, f"saved_{table_name}")
