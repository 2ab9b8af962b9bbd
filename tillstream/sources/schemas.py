"""Declared schemas of the tables the jobs read.  Nothing is inferred."""

from pyspark.sql import types as T

# The transactions topic as landed: Kafka's own record columns.
TOPIC_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# HTTP requests received by the ingest service.
INGEST_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("method", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
])

# Offsets committed by consumer groups.
CONSUMER_COMMITS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("metadata", T.StringType()),
])

_REVENUE = T.DecimalType(15, 2)


def _saved(labels):
    return T.StructType(
        [T.StructField("id", T.LongType())]
        + [T.StructField(name, T.StringType()) for name in labels]
        + [
            T.StructField("total_revenue", _REVENUE),
            T.StructField("window_start", T.TimestampType()),
            T.StructField("window_end", T.TimestampType()),
            T.StructField("timestamp", T.TimestampType()),
        ]
    )


# Summary tables as an earlier run saved them.
SAVED_CATEGORY_PAYMENT_SUMMARY = _saved(["product_category", "payment_method"])
SAVED_BRAND_SUMMARY = _saved(["product_brand"])
SAVED_CATEGORY_HOUR_SUMMARY = _saved(["product_category", "hour_bucket"])

TABLE_SCHEMAS = {
    "topic_records": TOPIC_RECORDS,
    "ingest_requests": INGEST_REQUESTS,
    "consumer_commits": CONSUMER_COMMITS,
    "saved_category_payment_summary": SAVED_CATEGORY_PAYMENT_SUMMARY,
    "saved_brand_summary": SAVED_BRAND_SUMMARY,
    "saved_category_hour_summary": SAVED_CATEGORY_HOUR_SUMMARY,
}
