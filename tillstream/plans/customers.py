"""Scores of customers and the catalogue of products, from the cleaned purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tillstream.functions import json_fields as J
from tillstream.functions import money
from tillstream.plans.analysis import cleaned
from tillstream.sinks import files
from tillstream.sources import tables

#: Scores go from 1 to this.
BEST = 5
MEASURES = {"recency_score": "last_purchase", "frequency_score": "purchases", "revenue_score": "total_revenue"}


def score(rows: DataFrame, value: str) -> Column:
    """A row's score: 1 plus the fifths of all rows that have a lower ``value``.

    The distinct values are sorted in ranges, so that no task counts them all.  What remains is the least value of each
    score, and rows are compared with these.
    """
    counts = rows.groupBy(value).agg(F.count("*").alias("rows")).repartitionByRange(value)
    # Kept, as a repeated task could deal the ranges differently.
    counts = files.kept(counts.withColumn("range", F.spark_partition_id()), "ranges")
    ranges = counts.groupBy("range").agg(F.sum("rows").alias("size"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # a row per range
    ranges = ranges.withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0))).drop("size")
    inside = Window.partitionBy("range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    lower = counts.withColumn("inside", F.coalesce(F.sum("rows").over(inside), F.lit(0))).join(F.broadcast(ranges), "range")
    lower = lower.select(value, (F.col("before") + F.col("inside")).alias("lower"))
    total = counts.agg(F.sum("rows")).scalar()
    least = lower.withColumn("total", total).agg(F.struct(*(
        F.min(F.when(BEST * F.col("lower") >= s * F.col("total"), F.col(value))).alias(f"s{s}") for s in range(1, BEST)))).scalar()
    return sum((F.coalesce(F.col(value) >= least[f"s{s}"], F.lit(False)).cast("int") for s in range(1, BEST)), F.lit(1))


def scored(purchases: DataFrame) -> DataFrame:
    """How recently, how often and for how much each customer bought, each with a score from 1 to 5.

    Customers with equal values have equal scores.  Those whose revenue is too large to hold are left out.
    """
    customers = purchases.filter("customer_id is not null").groupBy("customer_id").agg(
        F.count("*").alias("purchases"), F.max("event_time").alias("last_purchase"), money.revenue(money.exact_sum(F.col("amount6"))).alias("total_revenue"))
    customers = files.kept(customers.filter("total_revenue is not null"), "customers")
    return customers.select("*", *(score(customers, value).alias(name) for name, value in MEASURES.items()))


def customer_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer scored for campaigns and loyalty offers."""
    return scored(cleaned(tables.topic_records(spark, tables_dir), ("customer_id", "event_time", "amount6")))


def catalogued(purchases: DataFrame) -> DataFrame:
    """A row per product with its most frequent name, category, brand and price, each chosen on its own.

    Unknown labels and prices that aren't finite have no say.  Among equally frequent values the first text by code
    points and the highest price win.
    """
    sold = purchases.filter("product_id is not null")
    labels = [F.struct(F.lit(n).alias("field"), (F.col(n) if n == "product_name" else F.nullif(F.col(n), F.lit(J.UNKNOWN))).alias("text"), F.lit(None).cast("double").alias("price"))
              for n in ("product_name", "product_category", "product_brand")]
    price = F.when(~F.isnan("product_price") & (F.abs("product_price") < float("inf")), F.col("product_price"))
    values = F.array(*labels, F.struct(F.lit("usual_price").alias("field"), F.lit(None).cast("string").alias("text"), price.alias("price")))
    each = sold.select("product_id", "event_time", F.explode(values).alias("value")).select("product_id", "event_time", "value.*")
    # Counted before they meet, so that a product with many purchases is a few rows.
    counted = each.groupBy("product_id", "field", "text", "price").agg(
        F.count("*").alias("times"), F.min("event_time").alias("first_sold"), F.max("event_time").alias("last_sold"))

    def usual(field: str, value: str, order: Column) -> Column:
        has_say = (F.col("field") == field) & F.col(value).isNotNull()
        return F.min_by(value, F.when(has_say, F.struct(-F.col("times"), order))).alias(field)

    return counted.groupBy("product_id").agg(
        *(usual(n, "text", F.col("text")) for n in ("product_name", "product_category", "product_brand")), usual("usual_price", "price", -F.col("price")),
        F.sum(F.when(F.col("field") == "usual_price", F.col("times"))).alias("purchases"), F.min("first_sold").alias("first_sold"), F.max("last_sold").alias("last_sold"))


def product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the product table, to join reports with, and returns it."""
    columns = ("product_id", "product_name", "product_category", "product_brand", "product_price", "event_time")
    return files.kept(catalogued(cleaned(tables.topic_records(spark, tables_dir), columns)), "product-catalog")
