"""Closed-window revenue summaries computed in batch over the whole topic.

Windows are epoch-aligned tumbling buckets on the record timestamp.  Labels are
exact strings (absent or non-string labels group as 'unknown'), amounts are
summed exactly and rounded once, and rows that would break the summary tables'
column types are left out (see ``summary_rejects``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions import json_fields as J
from tillstream.functions import money, timefmt
from tillstream.operators import records as R
from tillstream.operators import windows as W
from tillstream.sources import tables


def usable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.usable_records(tables.topic_records(spark, tables_dir))


def summary_table(records: DataFrame, table_name: str) -> DataFrame:
    return W.summary_rows(W.summary_candidates(records, table_name), table_name)


def category_payment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per 5-second window, product category and payment method."""
    return summary_table(usable(spark, tables_dir), "category_payment_summary")


def brand_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per 5-second window and product brand."""
    return summary_table(usable(spark, tables_dir), "brand_summary")


def category_hour_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per 5-second window and category, tagged with its hour."""
    return summary_table(usable(spark, tables_dir), "category_hour_summary")


def category_payment_summary_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category-payment table as a job writes it when it groups by category
    alone and reads its labels from the window result, where they are absent:
    grouped by window and category, both labels then 'unknown'."""
    cands = W.windowed_revenue(usable(spark, tables_dir), W.label_columns(["product_category"]))
    rows = cands.filter(money.fits_summary_revenue(F.col("raw_revenue"))).select(
        F.lit(J.UNKNOWN).alias("product_category"),
        F.lit(J.UNKNOWN).alias("payment_method"),
        money.summary_revenue(F.col("raw_revenue")).alias("total_revenue"),
        "window_start", "window_end", F.col("window_start").alias("timestamp"))
    return rows


def brand_summary_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Real brand groups whose label is then written as 'unknown'."""
    cands = W.summary_candidates(usable(spark, tables_dir), "brand_summary")
    return W.as_written(W.summary_rows(cands, "brand_summary", check_labels=False), "brand_summary")


def minute_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per 1-minute window and category (the documented window length)."""
    cands = W.summary_candidates(usable(spark, tables_dir), "category_hour_summary",
                                 seconds=60)
    return W.summary_rows(cands, "category_hour_summary").drop("hour_bucket")


def hourly_rows(candidates: DataFrame) -> DataFrame:
    """Conformed one-hour rows with their hour text."""
    return candidates.filter(W.conform_ok(["product_category"])).select(
        "product_category",
        timefmt.hour_text(F.col("window_start")).alias("hour_bucket"),
        money.summary_revenue(F.col("raw_revenue")).alias("total_revenue"),
        "window_start", "window_end")


def category_hourly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True hourly revenue per category, rounded once per hour."""
    return hourly_rows(W.summary_candidates(usable(spark, tables_dir), "category_hour_summary", seconds=3600))


def windowed_revenue_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and record count per 1-minute window and product id."""
    out = W.windowed_revenue(usable(spark, tables_dir), ["product_id"], seconds=60,
                             measures={"record_count": F.count(F.lit(1))})
    return out.select("product_id", "window_start", "window_end",
                      money.revenue(F.col("raw_revenue")).alias("total_revenue"), "record_count")


def windowed_revenue_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and purchase count per customer per UTC hour."""
    out = W.windowed_revenue(usable(spark, tables_dir), ["customer_id"], seconds=3600,
                             measures={"record_count": F.count(F.lit(1))})
    return out.select("customer_id", F.col("window_start").alias("hour_start"),
                      money.revenue(F.col("raw_revenue")).alias("total_revenue"), "record_count")


def category_summary_by_transaction_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill variant windowed on the stamped transaction_date text."""
    recs = usable(spark, tables_dir).withColumn(
        "stamped_time", timefmt.parse_iso_utc(F.col("transaction_date")))
    cands = W.windowed_revenue(recs, W.label_columns(["product_category"]), time_col="stamped_time")
    return cands.filter(W.conform_ok(["product_category"])).select(
        "product_category", money.summary_revenue(F.col("raw_revenue")).alias("total_revenue"),
        "window_start", "window_end")


def windowed_custom_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Several measures per 5-second window and category: the generic job with
    caller-defined aggregate Columns."""
    amount = F.coalesce(F.col("total_amount"), F.lit(0.0))
    out = W.windowed_revenue(
        usable(spark, tables_dir), W.label_columns(["product_category"]),
        measures={
            "record_count": F.count(F.lit(1)),
            "min_amount": F.min(amount),
            "max_amount": F.max(amount),
            "distinct_customers": F.count_distinct(F.col("customer_id")),
        })
    return out.select("window_start", "product_category", "record_count",
                      money.revenue(F.col("raw_revenue")).alias("total_revenue"),
                      "min_amount", "max_amount", "distinct_customers")


def summary_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of the three summaries whose revenue or labels do not fit the
    tables' column types, with reasons."""
    fine = W.fine_grain_candidates(usable(spark, tables_dir))
    parts = [W.summary_reject_rows(W.roll_up(fine, name), name) for name in W.SUMMARY_TABLES]
    return reduce(DataFrame.unionByName, parts)


def all_summaries(records: DataFrame) -> DataFrame:
    """The three summary tables in one layout, rolled up from one fine-grain
    aggregate so the topic is decoded and shuffled once."""
    return summaries_from_fine(W.fine_grain_candidates(records))


def summaries_from_fine(fine: DataFrame) -> DataFrame:
    parts = [W.to_union_layout(W.summary_rows(W.roll_up(fine, name), name), name)
             for name in W.SUMMARY_TABLES]
    return reduce(DataFrame.unionByName, parts)


def backfill_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch recomputation of all three summary tables, last windows included."""
    return all_summaries(usable(spark, tables_dir))


def summary_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stable id string per summary row: a hash of table, window and labels,
    independent of input order, partitioning and cluster size."""
    rows = backfill_summaries(spark, tables_dir)
    key = F.to_json(F.struct("table_name", F.unix_micros("window_start").alias("s"),
                             F.unix_micros("window_end").alias("e"),
                             *W.ALL_LABELS))
    return rows.select("table_name", F.sha2(key, 256).alias("id"), "window_start", *W.ALL_LABELS)


# DuckDB statements of the summaries over the same tables, used as tests.
BRAND_SUMMARY_SQL = R.USABLE_RECORDS_SQL + """
, grouped AS (
  SELECT make_timestamp((epoch_us(event_time) // 5000000) * 5000000) AS window_start,
    brand_label AS product_brand, round(sum(amount6), 2) AS rev
  FROM usable GROUP BY 1, 2
)
SELECT product_brand, CAST(rev AS DECIMAL(15,2)) AS total_revenue, window_start,
  window_start + INTERVAL 5 SECOND AS window_end, window_start AS "timestamp"
FROM grouped WHERE abs(rev) <= 9999999999999.99 AND length(product_brand) <= 100
"""

CATEGORY_PAYMENT_SUMMARY_SQL = R.USABLE_RECORDS_SQL + """
, grouped AS (
  SELECT make_timestamp((epoch_us(event_time) // 5000000) * 5000000) AS window_start,
    category_label AS product_category, payment_label AS payment_method,
    round(sum(amount6), 2) AS rev
  FROM usable GROUP BY 1, 2, 3
)
SELECT product_category, payment_method, CAST(rev AS DECIMAL(15,2)) AS total_revenue, window_start,
  window_start + INTERVAL 5 SECOND AS window_end, window_start AS "timestamp"
FROM grouped WHERE abs(rev) <= 9999999999999.99
  AND length(product_category) <= 100 AND length(payment_method) <= 100
"""

CATEGORY_HOUR_SUMMARY_SQL = R.USABLE_RECORDS_SQL + """
, grouped AS (
  SELECT make_timestamp((epoch_us(event_time) // 5000000) * 5000000) AS window_start,
    category_label AS product_category, round(sum(amount6), 2) AS rev
  FROM usable GROUP BY 1, 2
)
SELECT product_category, strftime(date_trunc('hour', window_start), '%Y-%m-%d %H:%M:%S') AS hour_bucket,
  CAST(rev AS DECIMAL(15,2)) AS total_revenue, window_start,
  window_start + INTERVAL 5 SECOND AS window_end, window_start AS "timestamp"
FROM grouped WHERE abs(rev) <= 9999999999999.99 AND length(product_category) <= 100
"""

MINUTE_SUMMARY_SQL = R.USABLE_RECORDS_SQL + """
, grouped AS (
  SELECT make_timestamp((epoch_us(event_time) // 60000000) * 60000000) AS window_start,
    category_label AS product_category, round(sum(amount6), 2) AS rev
  FROM usable GROUP BY 1, 2
)
SELECT product_category, CAST(rev AS DECIMAL(15,2)) AS total_revenue, window_start,
  window_start + INTERVAL 1 MINUTE AS window_end, window_start AS "timestamp"
FROM grouped WHERE abs(rev) <= 9999999999999.99 AND length(product_category) <= 100
"""

CATEGORY_HOURLY_REVENUE_SQL = R.USABLE_RECORDS_SQL + """
, grouped AS (
  SELECT date_trunc('hour', event_time) AS window_start,
    category_label AS product_category, round(sum(amount6), 2) AS rev
  FROM usable GROUP BY 1, 2
)
SELECT product_category, strftime(window_start, '%Y-%m-%d %H:%M:%S') AS hour_bucket,
  CAST(rev AS DECIMAL(15,2)) AS total_revenue, window_start,
  window_start + INTERVAL 1 HOUR AS window_end
FROM grouped WHERE abs(rev) <= 9999999999999.99 AND length(product_category) <= 100
"""

BRAND_SUMMARY_AS_WRITTEN_SQL = R.USABLE_RECORDS_SQL + """
, grouped AS (
  SELECT make_timestamp((epoch_us(event_time) // 5000000) * 5000000) AS window_start,
    brand_label, round(sum(amount6), 2) AS rev
  FROM usable GROUP BY 1, 2
)
SELECT 'unknown' AS product_brand, CAST(rev AS DECIMAL(15,2)) AS total_revenue, window_start,
  window_start + INTERVAL 5 SECOND AS window_end, window_start AS "timestamp"
FROM grouped WHERE abs(rev) <= 9999999999999.99
"""

CATEGORY_PAYMENT_SUMMARY_AS_WRITTEN_SQL = R.USABLE_RECORDS_SQL + """
, grouped AS (
  SELECT make_timestamp((epoch_us(event_time) // 5000000) * 5000000) AS window_start,
    category_label, round(sum(amount6), 2) AS rev
  FROM usable GROUP BY 1, 2
)
SELECT 'unknown' AS product_category, 'unknown' AS payment_method, CAST(rev AS DECIMAL(15,2)) AS total_revenue,
  window_start, window_start + INTERVAL 5 SECOND AS window_end, window_start AS "timestamp"
FROM grouped WHERE abs(rev) <= 9999999999999.99
"""

WINDOWED_REVENUE_BY_CUSTOMER_SQL = R.USABLE_RECORDS_SQL + """
, ids AS (
  SELECT u.*, CASE WHEN json_type(d.doc, '$.customer_id') IN ('BIGINT', 'UBIGINT')
      THEN CAST(json_extract_string(d.doc, '$.customer_id') AS BIGINT) END AS customer_id
  FROM usable u JOIN docs d USING (partition, "offset")
)
SELECT customer_id, date_trunc('hour', event_time) AS hour_start,
  CAST(round(sum(amount6), 2) AS DECIMAL(24,2)) AS total_revenue, count(*) AS record_count
FROM ids GROUP BY 1, 2
"""

WINDOWED_REVENUE_BY_PRODUCT_SQL = R.USABLE_RECORDS_SQL + """
, ids AS (
  SELECT u.*, CASE WHEN json_type(d.doc, '$.product_id') IN ('BIGINT', 'UBIGINT')
      THEN CAST(json_extract_string(d.doc, '$.product_id') AS BIGINT) END AS product_id
  FROM usable u JOIN docs d USING (partition, "offset")
), grouped AS (
  SELECT product_id, make_timestamp((epoch_us(event_time) // 60000000) * 60000000) AS window_start,
    round(sum(amount6), 2) AS rev, count(*) AS record_count
  FROM ids GROUP BY 1, 2
)
SELECT product_id, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
  CAST(rev AS DECIMAL(24,2)) AS total_revenue, record_count FROM grouped
"""

CATEGORY_SUMMARY_BY_TRANSACTION_DATE_SQL = R.USABLE_RECORDS_SQL + """
, stamped AS (
  SELECT u.*, CASE WHEN json_type(d.doc, '$.transaction_date') = 'VARCHAR'
      AND regexp_full_match(json_extract_string(d.doc, '$.transaction_date'),
                            '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?Z')
      THEN try_cast(replace(json_extract_string(d.doc, '$.transaction_date'), 'Z', '') AS TIMESTAMP) END
      AS stamped_time
  FROM usable u JOIN docs d USING (partition, "offset")
), grouped AS (
  SELECT make_timestamp((epoch_us(stamped_time) // 5000000) * 5000000) AS window_start,
    category_label AS product_category, round(sum(amount6), 2) AS rev
  FROM stamped WHERE stamped_time IS NOT NULL GROUP BY 1, 2
)
SELECT product_category, CAST(rev AS DECIMAL(15,2)) AS total_revenue, window_start,
  window_start + INTERVAL 5 SECOND AS window_end
FROM grouped WHERE abs(rev) <= 9999999999999.99 AND length(product_category) <= 100
"""

WINDOWED_CUSTOM_MEASURES_SQL = R.USABLE_RECORDS_SQL + """
, ids AS (
  SELECT u.*, CASE WHEN json_type(d.doc, '$.customer_id') IN ('BIGINT', 'UBIGINT')
      THEN CAST(json_extract_string(d.doc, '$.customer_id') AS BIGINT) END AS customer_id,
    CASE WHEN u.amount_type IS NULL OR u.amount_type = 'NULL' THEN 0.0 ELSE CAST(u.amount_text AS DOUBLE) END
      AS amount
  FROM usable u JOIN docs d USING (partition, "offset")
)
SELECT make_timestamp((epoch_us(event_time) // 5000000) * 5000000) AS window_start,
  category_label AS product_category, count(*) AS record_count,
  CAST(round(sum(amount6), 2) AS DECIMAL(24,2)) AS total_revenue, min(amount) AS min_amount,
  max(amount) AS max_amount, count(DISTINCT customer_id) AS distinct_customers
FROM ids GROUP BY 1, 2
"""

SUMMARY_REJECTS_SQL = R.USABLE_RECORDS_SQL + """
, windowed AS (
  SELECT *, make_timestamp((epoch_us(event_time) // 5000000) * 5000000) AS window_start FROM usable
), candidates AS (
  SELECT 'category_payment_summary' AS table_name, window_start, category_label AS product_category,
    payment_label AS payment_method, CAST(NULL AS VARCHAR) AS product_brand, sum(amount6) AS raw_revenue,
    length(category_label) > 100 OR length(payment_label) > 100 AS too_long
  FROM windowed GROUP BY window_start, category_label, payment_label
  UNION ALL
  SELECT 'brand_summary', window_start, NULL, NULL, brand_label, sum(amount6), length(brand_label) > 100
  FROM windowed GROUP BY window_start, brand_label
  UNION ALL
  SELECT 'category_hour_summary', window_start, category_label, NULL, NULL, sum(amount6),
    length(category_label) > 100
  FROM windowed GROUP BY window_start, category_label
), judged AS (
  SELECT *, list_filter([CASE WHEN abs(round(raw_revenue, 2)) > 9999999999999.99 THEN 'revenue_out_of_range' END,
                         CASE WHEN too_long THEN 'label_too_long' END], lambda x: x IS NOT NULL) AS reasons
  FROM candidates
)
SELECT table_name, window_start, product_category, payment_method, product_brand,
  CAST(raw_revenue AS DECIMAL(38,6)) AS raw_revenue, reasons
FROM judged WHERE len(reasons) > 0
"""
