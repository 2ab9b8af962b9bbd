"""Synthetic purchases with independent uniform draws, repeatable from a seed.

Every value is a hash of (seed, row number, field), so the rows do not depend
on partitioning or cluster size, and ``spark.range`` spreads the work over all
executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.sources import tables

# Value lists of the load generator's purchases.
CATEGORIES = ["Electronics", "Books", "Clothing", "Home", "Toys"]
BRANDS = ["Samsung", "Apple", "Nike", "Sony", "Adidas"]
PAYMENT_METHODS = ["Credit Card", "Debit Card", "PayPal", "Pix"]

_FIELD_SALT = {"product_id": 1, "product_name": 2, "category": 3, "price": 4, "quantity": 5, "brand": 6,
               "customer": 7, "payment": 8, "uuid_hi": 9, "uuid_mask": 10}


def _draw(seed: int, field: str, low: int, high: int) -> Column:
    """Uniform integer in [low, high] from a 64-bit hash."""
    h = F.xxhash64(F.lit(seed), F.col("id"), F.lit(_FIELD_SALT[field]))
    return (F.pmod(h, F.lit(high - low + 1)) + F.lit(low)).cast("bigint")


def _pick(seed: int, field: str, values: list[str]) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), _draw(seed, field, 1, len(values)).cast("int"))


def _hex(value: Column, digits: int) -> Column:
    return F.lpad(F.lower(F.hex(value)), digits, "0")


def uuid4(seed: int) -> Column:
    """A version-4 UUID text unique per row number.

    The first 60 random bits are a hash; the last 62 bits are the row number
    XOR a seed-derived mask, a bijection, so distinct rows get distinct ids.
    """
    hi = F.xxhash64(F.lit(seed), F.col("id"), F.lit(_FIELD_SALT["uuid_hi"]))
    mask = F.xxhash64(F.lit(seed), F.lit(-1), F.lit(_FIELD_SALT["uuid_mask"])).bitwiseAND(F.lit((1 << 62) - 1))
    low = F.col("id").bitwiseXOR(mask)
    a = _hex(F.shiftrightunsigned(hi, 32), 8)
    b = _hex(F.shiftrightunsigned(hi, 16).bitwiseAND(F.lit(0xFFFF)), 4)
    c = F.concat(F.lit("4"), _hex(F.shiftrightunsigned(hi, 4).bitwiseAND(F.lit(0xFFF)), 3))
    d = _hex(F.shiftrightunsigned(low, 48).bitwiseAND(F.lit(0x3FFF)).bitwiseOR(F.lit(0x8000)), 4)
    e = _hex(low.bitwiseAND(F.lit((1 << 48) - 1)), 12)
    return F.concat_ws("-", a, b, c, d, e)


def generate_purchases(spark: SparkSession, n: int, seed: int = 42, partitions: int | None = None) -> DataFrame:
    """``n`` synthetic purchases with the load generator's ranges."""
    return purchases(spark.range(0, n, 1, partitions) if partitions else spark.range(0, n), seed)


def purchase_stream(spark: SparkSession, rows_per_second: int, seed: int = 42) -> DataFrame:
    """Synthetic purchases as an endless stream.  Its row number n is row n of the table with the same seed."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return purchases(rate.select(F.col("value").alias("id")), seed)


def purchases(ids: DataFrame, seed: int) -> DataFrame:
    """A purchase per ``id``, drawn from hashes of the id, so that rows don't depend on partitions or batches."""
    cents = _draw(seed, "price", 1000, 50000)
    qty = _draw(seed, "quantity", 1, 5).cast("int")
    price = (cents / F.lit(100.0)).cast("double")
    return ids.select(
        uuid4(seed).alias("transaction_id"),
        _draw(seed, "product_id", 1000, 9999).alias("product_id"),
        F.concat(F.lit("Product_"), _draw(seed, "product_name", 1, 100).cast("string")).alias("product_name"),
        _pick(seed, "category", CATEGORIES).alias("product_category"),
        price.alias("product_price"),
        qty.alias("product_quantity"),
        _pick(seed, "brand", BRANDS).alias("product_brand"),
        (price * qty).alias("total_amount"),
        F.lit("BRL").alias("currency"),
        _draw(seed, "customer", 10000, 99999).alias("customer_id"),
        F.lit("now").alias("transaction_date"),
        _pick(seed, "payment", PAYMENT_METHODS).alias("payment_method"),
    )


def generate_transactions(spark: SparkSession, tables_dir: str, n: int | None = None, seed: int = 42) -> DataFrame:
    """As many synthetic purchases as the landed topic has rows (or ``n``)."""
    if n is None:
        n = tables.read_table(spark, tables_dir, "topic_records").count()
    return generate_purchases(spark, n, seed)
