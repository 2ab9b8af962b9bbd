"""Late records and the landed topic's offset audit.

A record is late when its window, plus any grace, ended at or before the
greatest timestamp already seen in its Kafka partition (usable records with a
lower offset): a zero-grace stream has closed that window by then.  The running
maximum comes from ``operators.ordering.prior_max``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions import money, timefmt
from tillstream.operators import ordering
from tillstream.operators import records as R
from tillstream.sources import tables


def flag_late(records: DataFrame, *, window_seconds: int = 5, grace_seconds: int = 0) -> DataFrame:
    """Adds ``watermark`` (the partition's prior maximum timestamp),
    ``window_start`` and ``late``."""
    marked = ordering.prior_max(records, "event_time", out_col="watermark")
    start = timefmt.bucket_start(F.col("event_time"), window_seconds)
    closes_at = timefmt.plus_seconds(start, window_seconds + grace_seconds)
    return marked.withColumns({
        "window_start": start,
        "late": F.coalesce(closes_at <= F.col("watermark"), F.lit(False)),
    })


def late_rows(topic: DataFrame, grace_seconds: int = 0) -> DataFrame:
    recs = R.usable_records(topic).select("partition", "offset", "event_time", "amount6", "total_amount")
    flagged = flag_late(recs, grace_seconds=grace_seconds)
    return flagged.filter("late").select(
        "partition", "offset", F.col("event_time").alias("timestamp"), "window_start", "watermark",
        timefmt.millis_between(F.col("watermark"), F.col("event_time")).alias("lateness_ms"),
        F.coalesce(F.col("total_amount"), F.lit(0.0)).alias("total_amount"), "amount6")


def late_records(spark: SparkSession, tables_dir: str, grace_seconds: int = 0) -> DataFrame:
    """Records a zero-grace streaming run drops as late, for audit."""
    return late_rows(tables.topic_records(spark, tables_dir), grace_seconds).drop("amount6")


def late_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly count, revenue and worst lateness of records dropped as late."""
    late = late_rows(tables.topic_records(spark, tables_dir))
    return late.groupBy(timefmt.bucket_start(F.col("timestamp"), 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("late_count"),
        money.revenue(money.exact_sum(F.col("amount6"))).alias("late_revenue"),
        F.max("lateness_ms").alias("max_lateness_ms"))


def topic_offset_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: landed rows, offset gaps, repeats and out-of-order records."""
    landed = tables.topic_records(spark, tables_dir).select("partition", "offset", "timestamp")
    per_offset = landed.groupBy("partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"), F.first("timestamp").alias("event_time"))
    ordered = ordering.prior_max(per_offset, "event_time", out_col="before")
    stats = ordered.groupBy("partition").agg(
        F.sum("copies").alias("landed_rows"),
        F.count(F.lit(1)).alias("distinct_offsets"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("event_time").alias("min_timestamp"),
        F.max("event_time").alias("max_timestamp"),
        F.count_if(F.col("event_time") < F.col("before")).alias("out_of_order"))
    return stats.select(
        "partition", "landed_rows", "distinct_offsets", "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias("missing_offsets"),
        (F.col("landed_rows") - F.col("distinct_offsets")).alias("repeated_rows"),
        "min_timestamp", "max_timestamp", "out_of_order")


# DuckDB statement of the offset audit, used to test the Spark plan.
TOPIC_OFFSET_AUDIT_SQL = """
WITH per_offset AS (
  SELECT partition, "offset", count(*) AS copies, min(CAST("timestamp" AS TIMESTAMP)) AS ts
  FROM topic_records GROUP BY 1, 2
), ordered AS (
  SELECT *, max(ts) OVER (PARTITION BY partition ORDER BY "offset"
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM per_offset
)
SELECT partition, sum(copies)::BIGINT AS landed_rows, count(*) AS distinct_offsets,
  min("offset") AS min_offset, max("offset") AS max_offset,
  max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
  sum(copies)::BIGINT - count(*) AS repeated_rows,
  min(ts) AS min_timestamp, max(ts) AS max_timestamp,
  count(*) FILTER (WHERE ts < before) AS out_of_order
FROM ordered GROUP BY 1
"""

# DuckDB statement of the late records at zero grace.
LATE_RECORDS_SQL = R.USABLE_RECORDS_SQL + """
, marked AS (
  SELECT *, max(event_time) OVER (PARTITION BY partition ORDER BY "offset"
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark,
    make_timestamp((epoch_us(event_time) // 5000000) * 5000000) AS window_start
  FROM usable
)
SELECT partition, "offset", event_time AS "timestamp", window_start, watermark,
  (epoch_ms(watermark) - epoch_ms(event_time)) AS lateness_ms,
  CAST(CASE WHEN amount_type IS NULL OR amount_type = 'NULL' THEN 0 ELSE CAST(amount_text AS DOUBLE) END AS DOUBLE) AS total_amount
FROM marked WHERE window_start + INTERVAL 5 SECOND <= watermark
"""

LATE_DATA_REPORT_SQL = R.USABLE_RECORDS_SQL + """
, marked AS (
  SELECT *, max(event_time) OVER (PARTITION BY partition ORDER BY "offset"
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
  FROM usable
), late AS (
  SELECT * FROM marked
  WHERE make_timestamp((epoch_us(event_time) // 5000000) * 5000000 + 5000000) <= watermark
)
SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS late_count,
  CAST(round(sum(amount6), 2) AS DECIMAL(24,2)) AS late_revenue,
  max(epoch_ms(watermark) - epoch_ms(event_time)) AS max_lateness_ms
FROM late GROUP BY 1
"""
