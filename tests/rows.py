"""Builders for small topic and request tables used by the tests."""

import datetime as dt
import json

from pyspark.sql import types as T

from tillstream.sources.schemas import INGEST_REQUESTS, TOPIC_RECORDS

BASE = dt.datetime(2024, 1, 1)


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def purchase(tx_id="t1", category="Books", brand="Sony", payment="Pix", amount=10.0, **extra) -> dict:
    body = {"transaction_id": tx_id, "product_id": 1234, "product_name": "Product_1",
            "product_category": category, "product_price": 10.0, "product_quantity": 1,
            "product_brand": brand, "total_amount": amount, "currency": "BRL", "customer_id": 10001,
            "transaction_date": "2024-01-01T00:00:00Z", "payment_method": payment}
    body.update(extra)
    return {k: v for k, v in body.items() if v is not ...}


def encode(value) -> bytes | None:
    if value is None:
        return None
    if isinstance(value, bytes):
        return value
    if isinstance(value, str):
        return value.encode("utf-8")
    return json.dumps(value).encode("utf-8")


def topic_df(spark, rows):
    """rows: (partition, offset, seconds, value) with value a dict, text, bytes or None."""
    data = [(None, encode(v), "transactions", p, o, at(s), 0) for p, o, s, v in rows]
    return spark.createDataFrame(data, TOPIC_RECORDS)


def requests_df(spark, rows):
    """rows: (request_id, seconds, method, path, content_type, body)."""
    return spark.createDataFrame([(r, at(s), m, p, c, b) for r, s, m, p, c, b in rows], INGEST_REQUESTS)


def as_dicts(df):
    return [r.asDict() for r in df.collect()]


DECIMAL_2 = T.DecimalType(15, 2)
