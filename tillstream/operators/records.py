"""Decoding topic records into typed purchases.

``decode_records`` works row by row and never shuffles.  ``distinct_records``
removes landing repeats (rows sharing partition and offset) with one hash
aggregate on (partition, offset); Catalyst prunes every decoded column a job
does not use before that shuffle, so the exchange carries narrow rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions import json_fields as J

# Why a record cannot be summed, checked in this order.
QUARANTINE_REASONS = (
    "null_value", "not_utf8", "not_json", "not_object", "amount_not_numeric", "amount_not_finite",
)

USABLE_AMOUNT_KINDS = ("absent", "null", "number")


def _type_sql(n: str) -> str:
    m, sch = f"_m_{n}", f"_s_{n}"
    return (f"CASE WHEN {m} IS NULL THEN 'absent' WHEN {sch} = 'VOID' THEN 'null' "
            f"WHEN {sch} = 'STRING' THEN 'string' WHEN {sch} = 'BOOLEAN' THEN 'boolean' "
            f"WHEN startswith({sch}, 'ARRAY') THEN 'array' WHEN startswith({sch}, 'OBJECT') THEN 'object' "
            f"ELSE 'number' END AS {n}_type")


def _finite_sql(d: str) -> str:
    return f"(NOT isnan({d}) AND abs({d}) != double('Infinity'))"


def decode_records(topic: DataFrame) -> DataFrame:
    """Adds typed purchase columns to every landed row.

    Added columns: ``event_time`` (the record timestamp), ``decode_status``
    (``ok`` or the first of null_value, not_utf8, not_json, not_object),
    ``decode_ok``, ``doc`` (the object as VARIANT), ``<field>_type`` for each
    purchase field, the typed fields themselves (text fields when strings,
    integral fields when whole numbers, numbers when numbers), ``amount_kind``,
    ``amount6`` (the amount as decimal(38,6), 0 when absent or null) and
    ``usable``.

    VARIANT expressions run interpreted, without common-subexpression
    elimination, so every intermediate value (parse, member, type, number) is
    its own projection stage and is computed once per row.  The stages are SQL
    text, which keeps plan construction to one call per stage.
    """
    fields = J.PURCHASE_FIELDS
    numeric = J.INTEGRAL_FIELDS + J.NUMBER_FIELDS
    ok = "decode_status = 'ok'"
    staged = topic.selectExpr("*", "timestamp AS event_time", "CAST(value AS STRING) AS _text")
    staged = staged.selectExpr("*", "is_valid_utf8(_text) AS _utf8")
    staged = staged.selectExpr("*", f"from_json(CASE WHEN _utf8 THEN concat('[', _text, ',{J.END}]') END, 'variant', map('allowSingleQuotes', 'false')) AS _list")
    staged = staged.selectExpr("*", f"CASE WHEN try_variant_get(_list, '$[1]', 'bigint') = {J.END} THEN try_variant_get(_list, '$[0]', 'variant') END AS _parsed")
    staged = staged.selectExpr("*", (
        "CASE WHEN value IS NULL THEN 'null_value' WHEN NOT _utf8 THEN 'not_utf8' "
        "WHEN _parsed IS NULL THEN 'not_json' "
        "WHEN NOT startswith(TRIM(LEADING ' \\t\\r\\n' FROM _text), '{') THEN 'not_object' "
        "ELSE 'ok' END AS decode_status"))
    staged = staged.selectExpr("*", f"CASE WHEN {ok} THEN _parsed END AS doc")
    staged = staged.selectExpr("*", *[f"try_variant_get(doc, '$[\\'{n}\\']', 'variant') AS _m_{n}" for n in fields])
    staged = staged.selectExpr("*", *[f"schema_of_variant(_m_{n}) AS _s_{n}" for n in fields])
    staged = staged.selectExpr("*", *[_type_sql(n) for n in fields])
    values = [f"CASE WHEN {n}_type = 'string' THEN try_variant_get(_m_{n}, '$', 'string') END AS {n}"
              for n in J.TEXT_FIELDS]
    values += [f"CASE WHEN {n}_type = 'number' THEN try_variant_get(_m_{n}, '$', 'double') END AS _d_{n}"
               for n in numeric]
    values.append(
        f"CASE WHEN {ok} THEN CASE WHEN total_amount_type IN ('absent', 'null') THEN CAST(0 AS DECIMAL(38,6)) "
        "WHEN total_amount_type = 'number' THEN try_variant_get(_m_total_amount, '$', 'decimal(38,6)') END "
        "END AS amount6")
    staged = staged.selectExpr("*", *values)
    typed = [f"CASE WHEN {_finite_sql(f'_d_{n}')} AND _d_{n} = floor(_d_{n}) AND abs(_d_{n}) <= 9223372036854775808D "
             f"THEN try_variant_get(_m_{n}, '$', 'bigint') END AS {n}" for n in J.INTEGRAL_FIELDS]
    typed += [f"_d_{n} AS {n}" for n in J.NUMBER_FIELDS]
    typed.append(
        f"CASE WHEN {ok} THEN CASE WHEN total_amount_type = 'absent' THEN 'absent' "
        "WHEN total_amount_type = 'null' THEN 'null' "
        f"WHEN total_amount_type = 'number' AND {_finite_sql('_d_total_amount')} THEN 'number' "
        "WHEN total_amount_type = 'number' THEN 'non_finite' "
        "WHEN total_amount_type = 'string' THEN 'text' ELSE 'other' END END AS amount_kind")
    staged = staged.selectExpr("*", *typed)
    helpers = ["_text", "_utf8", "_list", "_parsed"] + [f"_{p}_{n}" for p in "ms" for n in fields] \
        + [f"_d_{n}" for n in numeric]
    keep = [c for c in staged.columns if c not in helpers and c != "product_quantity"]
    return staged.selectExpr(
        *keep, "try_cast(product_quantity AS INT) AS product_quantity",
        f"{ok} AS decode_ok",
        f"{ok} AND amount_kind IN ('absent', 'null', 'number') AS usable")


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (partition, offset); landing repeats are whole copies.

    Repeats are rare, so rows are dealt out first and sorted once, not also in the tasks that read them.
    """
    return records.repartition("partition", "offset").dropDuplicates(["partition", "offset"])


def usable_records(topic: DataFrame) -> DataFrame:
    """Records the summaries count: each distinct (partition, offset) once,
    an object whose total_amount is a finite number, absent or null."""
    return distinct_records(decode_records(topic)).filter(F.col("usable"))


def quarantine_reason() -> Column:
    """The first reason a decoded record is unusable, or null when usable."""
    return (
        F.when(F.col("decode_status") != "ok", F.col("decode_status"))
        .when(F.col("amount_kind").isin("text", "other"), F.lit("amount_not_numeric"))
        .when(F.col("amount_kind") == "non_finite", F.lit("amount_not_finite"))
    )


def quarantined_records(topic: DataFrame) -> DataFrame:
    """Distinct records the summaries cannot use, with their original bytes."""
    decoded = distinct_records(decode_records(topic))
    return (decoded.withColumn("reason", quarantine_reason())
            .filter(F.col("reason").isNotNull())
            .select("partition", "offset", "timestamp", "value", "reason"))


def extra_fields(doc: Column, text: Column) -> Column:
    """Top-level members of ``doc``, which was parsed from ``text``, beyond the purchase fields, as name -> JSON text.

    Most documents have none, so only those that do are searched for strings to mark.
    """
    def extras(members: Column) -> Column:
        return F.map_filter(members.try_cast("map<string,variant>"), lambda k, v: ~k.isin(*J.PURCHASE_FIELDS))

    as_text = F.transform_values(extras(J.with_marks(text, doc)), lambda k, v: J.without_marks(F.to_json(v)))
    return F.when(F.size(extras(doc)) > 0, as_text)


def with_defaults(records: DataFrame) -> DataFrame:
    """Aggregation defaults: absent or non-string labels become 'unknown',
    absent or null amounts count as 0.0."""
    return records.withColumns({
        **{name: J.label_or_unknown(F.col(name)) for name in J.LABEL_FIELDS},
        "total_amount": F.coalesce(F.col("total_amount"), F.lit(0.0)),
    })


# DuckDB statement of the usable records, used to test the Spark plans.  It
# opens a WITH clause; queries continue it with ", <name> AS (...) SELECT ...".
USABLE_RECORDS_SQL = """
WITH distinct_records AS (
  SELECT DISTINCT partition, "offset", "timestamp", value FROM topic_records
), texts AS (
  SELECT partition, "offset", "timestamp", try(decode(value)) AS txt FROM distinct_records
), docs AS (
  SELECT partition, "offset", "timestamp", txt::JSON AS doc FROM texts
  WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
), typed AS (
  SELECT partition, "offset", CAST("timestamp" AS TIMESTAMP) AS event_time,
    json_type(doc, '$.total_amount') AS amount_type,
    json_extract_string(doc, '$.total_amount') AS amount_text,
    CASE WHEN json_type(doc, '$.product_category') = 'VARCHAR'
      THEN json_extract_string(doc, '$.product_category') END AS product_category,
    CASE WHEN json_type(doc, '$.product_brand') = 'VARCHAR'
      THEN json_extract_string(doc, '$.product_brand') END AS product_brand,
    CASE WHEN json_type(doc, '$.payment_method') = 'VARCHAR'
      THEN json_extract_string(doc, '$.payment_method') END AS payment_method,
    CASE WHEN json_type(doc, '$.currency') = 'VARCHAR'
      THEN json_extract_string(doc, '$.currency') END AS currency,
    CASE WHEN json_type(doc, '$.transaction_id') = 'VARCHAR'
      THEN json_extract_string(doc, '$.transaction_id') END AS transaction_id
  FROM docs
), usable AS (
  SELECT *,
    CASE WHEN amount_type IS NULL OR amount_type = 'NULL' THEN CAST(0 AS DECIMAL(38,6))
      ELSE CAST(amount_text AS DECIMAL(38,6)) END AS amount6,
    coalesce(product_category, 'unknown') AS category_label,
    coalesce(product_brand, 'unknown') AS brand_label,
    coalesce(payment_method, 'unknown') AS payment_label
  FROM typed
  WHERE amount_type IS NULL OR amount_type = 'NULL'
    OR (amount_type IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
        AND isfinite(CAST(amount_text AS DOUBLE)))
)
"""
