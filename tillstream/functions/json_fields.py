"""Typed access to the fields of a JSON purchase.

Values are parsed into Spark's VARIANT type, which keeps the JSON type of every
member, so a string ``"9.5"`` and a number ``9.5`` stay distinguishable.  The
lenient ``from_json(..., 'variant')`` parser is used because producers may
write the bare tokens ``NaN`` and ``Infinity``; those become non-finite doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The twelve purchase fields, in the order producers send them.
PURCHASE_FIELDS = (
    "transaction_id", "product_id", "product_name", "product_category",
    "product_price", "product_quantity", "product_brand", "total_amount",
    "currency", "customer_id", "transaction_date", "payment_method",
)
TEXT_FIELDS = (
    "transaction_id", "product_name", "product_category", "product_brand",
    "currency", "transaction_date", "payment_method",
)
INTEGRAL_FIELDS = ("product_id", "product_quantity", "customer_id")
NUMBER_FIELDS = ("product_price", "total_amount")
LABEL_FIELDS = ("product_category", "product_brand", "payment_method")

UNKNOWN = "unknown"

NON_FINITE = "-?Infinity|NaN"
#: A private-use character that sets strings apart from numbers while a document is rewritten.
MARK = "\ue000"
#: The parser stops after the first value of a text.  Texts are parsed as the first item of a list that ends in this
#: number, which is only found in its place if nothing else follows the value.
END = 7310579286041


def parse_json(text: Column) -> Column:
    """JSON text to VARIANT; null when the text is not one JSON value."""
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(f",{END}]")), "variant", {"allowSingleQuotes": "false"})
    return F.when(F.try_variant_get(parsed, "$[1]", "bigint") == END, F.try_variant_get(parsed, "$[0]", "variant"))


def with_marks(text: Column, doc: Column) -> Column:
    """``doc`` with marks on its strings that read like non-finite numbers.

    VARIANT writes such numbers as quoted strings.  With the marks ``without_marks`` can tell them from real strings.
    """
    quoted = rf'"({NON_FINITE})"'
    return F.when(text.rlike(quoted), parse_json(F.regexp_replace(text, rf"(?<!\\){quoted}", f'"{MARK}$1"'))).otherwise(doc)


def without_marks(text: Column) -> Column:
    """JSON text of a document from ``with_marks``, its non-finite numbers as bare tokens."""
    numbers = F.regexp_replace(text, rf'(?<=^|[:\[,])"({NON_FINITE})"(?=$|[,\]}}])', "$1")
    return F.regexp_replace(numbers, f'"{MARK}({NON_FINITE})"', '"$1"')


def member(doc: Column, name: str) -> Column:
    """A top-level member of an object as VARIANT; SQL null when absent."""
    return F.try_variant_get(doc, f"$['{name}']", "variant")


def json_type(x: Column) -> Column:
    """JSON type of a VARIANT: absent, null, string, number, boolean, array or object."""
    return type_from_schema(x, F.schema_of_variant(x))


def type_from_schema(x: Column, schema: Column) -> Column:
    """JSON type from a VARIANT and its ``schema_of_variant`` text."""
    return (
        F.when(x.isNull(), F.lit("absent"))
        .when(schema == "VOID", F.lit("null"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .otherwise(F.lit("number"))
    )


def as_text(x: Column, kind: Column) -> Column:
    return F.when(kind == "string", F.try_variant_get(x, "$", "string"))


def as_double(x: Column, kind: Column) -> Column:
    return F.when(kind == "number", F.try_variant_get(x, "$", "double"))


def is_finite(d: Column) -> Column:
    return ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))


def label_or_unknown(text: Column) -> Column:
    """A label as aggregated: the exact string, or 'unknown' when not a string."""
    return F.coalesce(text, F.lit(UNKNOWN))
