"""Tables for analysts: cleaned purchases, and the figures behind a dashboard that can be filtered."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tillstream.functions import json_fields as J
from tillstream.functions import money, timefmt
from tillstream.operators import records as R
from tillstream.plans.reports import normalize_label
from tillstream.sinks import files
from tillstream.sources import tables

CLEAN_COLUMNS = ("partition", "offset", "event_time", *(n for n in J.PURCHASE_FIELDS if n != "transaction_date"))
DIMENSIONS = ("hour_start", "product_category", "product_brand", "payment_method")
#: Every subset of the four dimensions is the beginning of one of these orders.
ORDERS = ((0, 1, 2, 3), (1, 2, 3, 0), (2, 3, 0, 1), (3, 0, 1, 2), (0, 2, 1, 3), (1, 3, 0, 2))


def one_per_transaction(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of the earliest usable record of each transaction id, and of all usable records without one.

    Landing repeats have the same id, so one grouping removes them as well.
    """
    row, place = F.struct(*columns), F.struct("event_time", "partition", "offset")
    own_place = F.when(F.col("transaction_id").isNull(), F.struct("partition", "offset"))
    first = records.groupBy("transaction_id", own_place.alias("own_place")).agg(F.min_by(row, F.when(F.col("usable"), place)).alias("row"))
    return first.filter("row is not null").select("row.*")


def preferred_spellings(records: DataFrame, labels: Sequence[str]) -> DataFrame:
    """For each label spelling that isn't the preferred one of its normalized form: field, spelling and preferred.

    Preferred is the most frequent spelling, among equals the first by code points.
    """
    stacked = records.select(F.explode(F.array(*[F.struct(F.lit(n).alias("field"), F.col(n).alias("spelling")) for n in labels])).alias("label"))
    counted = stacked.select("label.*").filter("spelling is not null").groupBy("field", "spelling").agg(F.count("*").alias("times"))
    counted = counted.withColumn("form", normalize_label(F.col("spelling")))
    best = counted.groupBy("field", "form").agg(F.min_by("spelling", F.struct(-F.col("times"), "spelling")).alias("preferred"))
    return counted.join(best, ["field", "form"]).filter("spelling <> preferred").select("field", "spelling", "preferred")


def cleaned(topic: DataFrame, columns: Sequence[str] = (*CLEAN_COLUMNS, "amount6")) -> DataFrame:
    """``columns`` of each purchase once, with one spelling per label; labels that aren't strings become 'unknown'.

    With labels, the purchases are read twice, to choose the spellings and to apply them, and so are written first.
    The written table of spellings tells Spark its size, and a small one doesn't make it shuffle the purchases.
    """
    records = one_per_transaction(R.decode_records(topic), columns)
    labels = [name for name in J.LABEL_FIELDS if name in columns]
    if not labels:
        return records
    records = files.kept(records, "purchases")
    spellings = files.kept(preferred_spellings(records, labels), "spellings")
    for name in labels:
        mine = spellings.filter(F.col("field") == name).select(F.col("spelling").alias(name), "preferred")
        records = records.join(mine, name, "left").withColumn(name, F.coalesce("preferred", name, F.lit(J.UNKNOWN))).drop("preferred")
    return records.select(*columns)


def clean_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned purchase table; amounts are as they were sent."""
    return cleaned(tables.topic_records(spark, tables_dir)).select(*CLEAN_COLUMNS)


def cube(purchases: DataFrame) -> DataFrame:
    """Revenue, purchases and distinct customers for every combination of the dimensions, with all subtotals.

    Everything rolls up from the finest groups.  Customers don't add up, so for each subset of the dimensions only the
    first of a customer's rows with the same values in it is counted.  These are found by sorting each customer's rows,
    which are together in a task, and not by a shuffle for each subset.
    """
    rows = purchases.withColumn("hour_start", timefmt.bucket_start(F.col("event_time"), 3600))
    fine = rows.groupBy(*DIMENSIONS).agg(money.exact_sum(F.col("amount6")).alias("revenue"), F.count("*").alias("purchases"))
    buyers = rows.filter("customer_id is not null").select(*DIMENSIONS, "customer_id").distinct().repartition("customer_id")
    firsts = {}
    for order in ORDERS:
        for n in range(len(order) + 1):
            subset = sum(1 << len(order) - 1 - i for i in order[n:])  # as grouping_id counts
            if subset not in firsts:
                names = [DIMENSIONS[i] for i in order]
                same = Window.partitionBy("customer_id", *names[:n]).orderBy(*(names[n:] or ["customer_id"]))
                firsts[subset] = f"first_{subset}"
                buyers = buyers.withColumn(firsts[subset], (F.row_number().over(same) == 1).cast("int"))
    names = [firsts[subset] for subset in sorted(firsts)]
    counts = buyers.groupBy(*DIMENSIONS).agg(*(F.sum(name).alias(name) for name in names))
    total = fine.join(counts, list(DIMENSIONS), "left").cube(*DIMENSIONS).agg(
        F.grouping_id().alias("subset"), money.exact_sum(F.col("revenue")).alias("revenue"), F.sum("purchases").alias("transaction_count"),
        F.array(*(F.coalesce(F.sum(name), F.lit(0)) for name in names)).alias("customers"))
    return total.select(*DIMENSIONS, money.revenue(F.col("revenue")).alias("total_revenue"), "transaction_count", F.expr("customers[int(subset)]").alias("customers"))


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures for every filter of a sales dashboard, from the cleaned purchases."""
    return cube(cleaned(tables.topic_records(spark, tables_dir), ("event_time", *J.LABEL_FIELDS, "customer_id", "amount6")))
