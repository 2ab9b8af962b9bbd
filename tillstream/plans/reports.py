"""Dashboard panels and data-quality reports over the landed topic."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.functions import json_fields as J
from tillstream.functions import money, timefmt
from tillstream.operators import records as R
from tillstream.operators import windows as W
from tillstream.session import ship_with_tasks
from tillstream.sources import tables


def _usable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.usable_records(tables.topic_records(spark, tables_dir))


def _revenue_by(records: DataFrame, label: str, count_name: str = "transaction_count") -> DataFrame:
    return records.groupBy(J.label_or_unknown(F.col(label)).alias(label)).agg(
        money.revenue(money.exact_sum(F.col("amount6"))).alias("total_revenue"),
        F.count(F.lit(1)).alias(count_name))


def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total revenue and sales per product category over the whole topic."""
    return _revenue_by(_usable(spark, tables_dir), "product_category")


def sales_by_payment_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and number of sales per payment method."""
    return _revenue_by(_usable(spark, tables_dir), "payment_method")


def currency_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and record count per currency code; the summaries add every
    currency together, so this shows what they mix."""
    return _revenue_by(_usable(spark, tables_dir), "currency", "record_count")


def sales_over_time(spark: SparkSession, tables_dir: str, bucket: str = "1 hour") -> DataFrame:
    """Revenue and number of sales per epoch-aligned time bucket."""
    seconds = timefmt.duration_seconds(bucket)
    out = W.windowed_revenue(_usable(spark, tables_dir), [], seconds=seconds,
                             measures={"transaction_count": F.count(F.lit(1))})
    return out.select(F.col("window_start").alias("bucket_start"), F.col("window_end").alias("bucket_end"),
                      money.revenue(F.col("raw_revenue")).alias("total_revenue"), "transaction_count")


def dashboard_unique_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers per hour and category (HyperLogLog++,
    1% relative standard deviation; sketches merge map-side)."""
    recs = _usable(spark, tables_dir)
    return recs.groupBy(
        timefmt.bucket_start(F.col("event_time"), 3600).alias("hour_start"),
        J.label_or_unknown(F.col("product_category")).alias("product_category"),
    ).agg(F.approx_count_distinct("customer_id", 0.01).alias("unique_customers"))


def dashboard_order_value_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p95 and p99 of purchase amounts per hour
    (Greenwald-Khanna sketches with rank error about 1/10000)."""
    recs = _usable(spark, tables_dir).filter(F.col("amount_kind") == "number")
    q = F.percentile_approx("total_amount", [0.5, 0.95, 0.99], 10000)
    out = recs.groupBy(timefmt.bucket_start(F.col("event_time"), 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("amount_count"), q.alias("q"))
    return out.select("hour_start", "amount_count", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                      F.col("q")[2].alias("p99"))


@F.pandas_udf(T.StringType())
def normalize_label(raw: pd.Series) -> pd.Series:
    """NFC, trimmed, inner white space collapsed to one space, lower-cased."""
    def one(text):
        if text is None:
            return None
        return " ".join(unicodedata.normalize("NFC", text).split()).lower()
    return raw.map(one)


def label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw label spellings that split summary groups, with a normalized form.

    Records are counted per raw value first; the Python normalizer then runs
    once per distinct spelling, not once per record.
    """
    recs = _usable(spark, tables_dir)
    stacked = recs.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("field"), F.col(name).alias("raw_value")) for name in J.LABEL_FIELDS
    ])).alias("s")).select("s.*")
    counted = stacked.groupBy("field", "raw_value").agg(F.count(F.lit(1)).alias("record_count"))
    normalized = counted.withColumn("normalized", normalize_label(F.col("raw_value")))
    variants = normalized.groupBy("field", "normalized").agg(F.count(F.lit(1)).alias("variant_count"))
    return normalized.join(variants, ["field", "normalized"], "left").select(
        "field", "raw_value", "normalized", "record_count",
        F.when(F.col("normalized").isNull(), F.lit(1)).otherwise(F.col("variant_count"))
        .cast("bigint").alias("variant_count"))


def _decoded_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = R.distinct_records(R.decode_records(tables.topic_records(spark, tables_dir)))
    return decoded.filter(F.col("decode_ok"))


def extra_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level fields beyond the twelve purchase fields, with their JSON types."""
    objs = _decoded_objects(spark, tables_dir)
    members = F.map_filter(F.col("doc").try_cast("map<string,variant>"),
                           lambda k, v: ~F.array_contains(F.array(*[F.lit(n) for n in J.PURCHASE_FIELDS]), k))
    exploded = objs.select(F.explode(members).alias("field_name", "v"))
    typed = exploded.select("field_name", J.json_type(F.col("v")).alias("json_type"))
    return typed.groupBy("field_name").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.array_sort(F.collect_set("json_type")).alias("json_types"))


def _wrong_type(name: str) -> F.Column:
    kind = F.col(f"{name}_type")
    if name in J.TEXT_FIELDS:
        return ~kind.isin("absent", "null", "string")
    if name in J.INTEGRAL_FIELDS:
        return ~kind.isin("absent", "null") & F.col(name).isNull()
    return ~kind.isin("absent", "null") & ~((kind == "number") & J.is_finite(F.col(name)))


def missing_field_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per purchase field: records lacking it, holding null, or a wrong type.

    One pass computes all 36 counts; the result is then unpivoted to a row per
    field.
    """
    objs = _decoded_objects(spark, tables_dir)
    aggs = [F.count(F.lit(1)).alias("total_records")]
    for name in J.PURCHASE_FIELDS:
        kind = F.col(f"{name}_type")
        aggs += [F.count_if(kind == "absent").alias(f"{name}__absent"),
                 F.count_if(kind == "null").alias(f"{name}__null"),
                 F.count_if(_wrong_type(name)).alias(f"{name}__wrong")]
    counts = objs.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("field"), F.col(f"{name}__absent").alias("absent_count"),
                 F.col(f"{name}__null").alias("null_count"), F.col(f"{name}__wrong").alias("wrong_type_count"))
        for name in J.PURCHASE_FIELDS]))
    return counts.select(rows.alias("r"), "total_records").select("r.*", "total_records")


REVENUE_BY_CATEGORY_SQL = R.USABLE_RECORDS_SQL + """
SELECT category_label AS product_category, CAST(round(sum(amount6), 2) AS DECIMAL(24,2)) AS total_revenue,
  count(*) AS transaction_count FROM usable GROUP BY 1
"""

SALES_BY_PAYMENT_METHOD_SQL = R.USABLE_RECORDS_SQL + """
SELECT payment_label AS payment_method, CAST(round(sum(amount6), 2) AS DECIMAL(24,2)) AS total_revenue,
  count(*) AS transaction_count FROM usable GROUP BY 1
"""

CURRENCY_BREAKDOWN_SQL = R.USABLE_RECORDS_SQL + """
SELECT coalesce(currency, 'unknown') AS currency, CAST(round(sum(amount6), 2) AS DECIMAL(24,2)) AS total_revenue,
  count(*) AS record_count FROM usable GROUP BY 1
"""

SALES_OVER_TIME_SQL = R.USABLE_RECORDS_SQL + """
SELECT date_trunc('hour', event_time) AS bucket_start, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS bucket_end,
  CAST(round(sum(amount6), 2) AS DECIMAL(24,2)) AS total_revenue, count(*) AS transaction_count
FROM usable GROUP BY 1, 2
"""


# Python workers run this module's functions without the package installed.
ship_with_tasks(__name__)


# DuckDB statements of the field reports, used to test the Spark plans.
_OBJECTS_SQL = """
WITH distinct_records AS (
  SELECT DISTINCT partition, "offset", value FROM topic_records
), texts AS (
  SELECT partition, "offset", try(decode(value)) AS txt FROM distinct_records
), docs AS (
  SELECT partition, "offset", txt::JSON AS doc FROM texts
  WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
)
"""

EXTRA_FIELD_INVENTORY_SQL = _OBJECTS_SQL + """
, members AS (
  SELECT partition, "offset", unnest(json_keys(doc)) AS field_name, doc FROM docs
), typed AS (
  SELECT field_name, CASE json_type(doc, '$."' || field_name || '"')
      WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
      WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type
  FROM members
  WHERE field_name NOT IN ('transaction_id', 'product_id', 'product_name', 'product_category', 'product_price',
    'product_quantity', 'product_brand', 'total_amount', 'currency', 'customer_id', 'transaction_date',
    'payment_method')
)
SELECT field_name, count(*) AS record_count, list_sort(list_distinct(list(json_type))) AS json_types
FROM typed GROUP BY 1
"""

MISSING_FIELD_REPORT_SQL = _OBJECTS_SQL + """
, fields AS (
  SELECT * FROM (VALUES ('transaction_id', 'text'), ('product_id', 'integral'), ('product_name', 'text'),
    ('product_category', 'text'), ('product_price', 'finite'), ('product_quantity', 'integral'),
    ('product_brand', 'text'), ('total_amount', 'finite'), ('currency', 'text'), ('customer_id', 'integral'),
    ('transaction_date', 'text'), ('payment_method', 'text')) AS f(field, expected)
), cells AS (
  SELECT f.field, f.expected, json_type(d.doc, '$.' || f.field) AS t,
    json_extract_string(d.doc, '$.' || f.field) AS v
  FROM docs d CROSS JOIN fields f
)
SELECT field, count(*) FILTER (WHERE t IS NULL) AS absent_count, count(*) FILTER (WHERE t = 'NULL') AS null_count,
  count(*) FILTER (WHERE t IS NOT NULL AND t <> 'NULL' AND NOT (
    (expected = 'text' AND t = 'VARCHAR')
    OR (expected = 'integral' AND t IN ('BIGINT', 'UBIGINT'))
    OR (expected = 'finite' AND t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(TRY_CAST(v AS DOUBLE))))
  ) AS wrong_type_count,
  count(*) AS total_records
FROM cells GROUP BY 1
"""

# White space as Python's str.split() sees it, used by the label normalizer.
_WHITE_SPACE = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

LABEL_VARIANTS_SQL = R.USABLE_RECORDS_SQL + """
, stacked AS (
  SELECT 'product_category' AS field, product_category AS raw_value FROM usable
  UNION ALL SELECT 'product_brand', product_brand FROM usable
  UNION ALL SELECT 'payment_method', payment_method FROM usable
), counted AS (
  SELECT field, raw_value, count(*) AS record_count FROM stacked GROUP BY 1, 2
), normalized AS (
  SELECT *, lower(regexp_replace(regexp_replace(nfc_normalize(raw_value), '^{ws}+|{ws}+$', '', 'g'),
    '{ws}+', ' ', 'g')) AS normalized FROM counted
)
SELECT field, raw_value, normalized, record_count,
  CASE WHEN normalized IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY field, normalized) END AS variant_count
FROM normalized
""".replace("{ws}", _WHITE_SPACE)
