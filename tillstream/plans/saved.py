"""Jobs over the summary tables an earlier run saved: repeated-write removal,
hourly roll-up, comparison with a recomputation and idempotent upserts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators import merge
from tillstream.operators import windows as W
from tillstream.plans import summaries
from tillstream.sources import tables

SAVED_LABELS = {
    "category_payment_summary": ("product_category", "payment_method"),
    "brand_summary": ("product_brand",),
    "category_hour_summary": ("product_category",),
}
SAVED_UNION_COLUMNS = ("table_name", "id", "product_category", "payment_method", "product_brand",
                       "hour_bucket", "total_revenue", "window_start", "window_end", "timestamp")


def window_key(table_name: str) -> list[str]:
    return ["window_start", "window_end", *SAVED_LABELS[table_name]]


def deduped_saved(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """A saved table with only the latest write (greatest id) per window and labels."""
    saved = tables.saved_summary(spark, tables_dir, table_name)
    return merge.latest_per_key(saved, window_key(table_name))


def dedupe_saved_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three saved tables without repeated writes, in one layout."""
    parts = [W.to_union_layout(deduped_saved(spark, tables_dir, name), name, SAVED_UNION_COLUMNS)
             for name in SAVED_LABELS]
    return reduce(DataFrame.unionByName, parts)


def hourly_rollup_saved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly revenue per category from the deduplicated 5-second table."""
    kept = deduped_saved(spark, tables_dir, "category_hour_summary")
    return kept.groupBy("product_category", "hour_bucket").agg(
        F.sum("total_revenue").cast("decimal(25,2)").alias("total_revenue"),
        F.count(F.lit(1)).alias("window_count"))


def compare_saved_brand_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved brand rows against a recomputation, for the windows both cover."""
    recs = summaries.usable(spark, tables_dir)
    span = recs.agg(F.min("event_time").alias("lo"), F.max("event_time").alias("hi"))
    lo, hi = span.select("lo").scalar(), span.select("hi").scalar()
    saved = deduped_saved(spark, tables_dir, "brand_summary").select(
        "window_start", "product_brand", F.col("total_revenue").alias("saved_revenue"))
    fresh = summaries.summary_table(recs, "brand_summary").select(
        "window_start", "product_brand", F.col("total_revenue").alias("recomputed_revenue"))
    both = saved.filter(F.col("window_start").between(lo, hi)).join(
        fresh.filter(F.col("window_start").between(lo, hi)), ["window_start", "product_brand"], "full_outer")
    status = (F.when(F.col("saved_revenue").isNull(), F.lit("only_recomputed"))
              .when(F.col("recomputed_revenue").isNull(), F.lit("only_saved"))
              .when(F.col("saved_revenue") == F.col("recomputed_revenue"), F.lit("match"))
              .otherwise(F.lit("differs")))
    return both.select("window_start", "product_brand", "saved_revenue", "recomputed_revenue",
                       status.alias("status"))


def upsert_summary(spark: SparkSession, tables_dir: str, table_name: str,
                   new_rows: DataFrame | None = None) -> DataFrame:
    """The saved table after merging freshly computed rows into it."""
    saved = tables.saved_summary(spark, tables_dir, table_name)
    if new_rows is None:
        new_rows = summaries.summary_table(summaries.usable(spark, tables_dir), table_name)
    return merge.merge_summary(saved, new_rows, window_key(table_name))


def upsert_brand_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved brand table after merging fresh brand windows; reruns change nothing."""
    return upsert_summary(spark, tables_dir, "brand_summary")


def upsert_category_payment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved category-payment table after merging fresh windows; reruns change nothing."""
    return upsert_summary(spark, tables_dir, "category_payment_summary")


def upsert_category_hour_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved category-hour table after merging fresh windows; reruns change nothing."""
    return upsert_summary(spark, tables_dir, "category_hour_summary")


# DuckDB statements of the saved-table jobs, used to test the Spark plans.
HOURLY_ROLLUP_SAVED_SQL = """
WITH kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY window_start, window_end, product_category
      ORDER BY id DESC) AS rn FROM saved_category_hour_summary) WHERE rn = 1)
SELECT product_category, hour_bucket, CAST(sum(total_revenue) AS DECIMAL(25,2)) AS total_revenue,
  count(*) AS window_count FROM kept GROUP BY 1, 2
"""

DEDUPE_SAVED_SUMMARIES_SQL = """
SELECT 'category_payment_summary' AS table_name, id, product_category, payment_method,
  NULL AS product_brand, NULL AS hour_bucket, total_revenue, CAST(window_start AS TIMESTAMP),
  CAST(window_end AS TIMESTAMP), CAST("timestamp" AS TIMESTAMP)
FROM (SELECT *, row_number() OVER (PARTITION BY window_start, window_end, product_category, payment_method
  ORDER BY id DESC) AS rn FROM saved_category_payment_summary) WHERE rn = 1
UNION ALL
SELECT 'brand_summary', id, NULL, NULL, product_brand, NULL, total_revenue, CAST(window_start AS TIMESTAMP),
  CAST(window_end AS TIMESTAMP), CAST("timestamp" AS TIMESTAMP)
FROM (SELECT *, row_number() OVER (PARTITION BY window_start, window_end, product_brand
  ORDER BY id DESC) AS rn FROM saved_brand_summary) WHERE rn = 1
UNION ALL
SELECT 'category_hour_summary', id, product_category, NULL, NULL, hour_bucket, total_revenue,
  CAST(window_start AS TIMESTAMP), CAST(window_end AS TIMESTAMP), CAST("timestamp" AS TIMESTAMP)
FROM (SELECT *, row_number() OVER (PARTITION BY window_start, window_end, product_category
  ORDER BY id DESC) AS rn FROM saved_category_hour_summary) WHERE rn = 1
"""
