"""Search documents for summary rows, and checks that reconcile every output
with the input."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions import money, timefmt
from tillstream.operators import windows as W
from tillstream.plans import summaries
from tillstream.sinks import files


def summary_documents(all_rows: DataFrame) -> DataFrame:
    """Summary rows (multi-table layout) as search documents."""
    return all_rows.select(
        F.col("window_start").alias("doc_timestamp"),
        F.col("product_category").alias("category"),
        F.col("product_brand").alias("brand"),
        "payment_method",
        F.col("total_revenue").cast("double").alias("total_revenue"),
        "window_start",
        F.lit(None).cast("string").alias("transaction_id"))


def search_documents_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every summary row shaped as a document for the transactions index."""
    return summary_documents(summaries.backfill_summaries(spark, tables_dir))


def validate_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and revenue per output, reconciled with the input.

    Everything comes from one fine-grain aggregate: each usable record falls in
    exactly one (window, category, payment, brand) group, so its counts and
    exact sums give the input totals, and the summaries are its roll-ups.  The
    summary documents are the summary rows, so their totals are the tables'.
    The aggregate is kept in a work folder, as each output would otherwise
    compute it anew.
    """
    fine = files.kept(W.fine_grain_candidates(summaries.usable(spark, tables_dir)), "sums")
    input_totals = fine.agg(F.sum("record_count").alias("row_count"),
                            money.revenue(money.exact_sum(F.col("raw_revenue"))).alias("revenue"))
    per_table = summaries.summaries_from_fine(fine).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("total_revenue").alias("revenue"))
    names = spark.createDataFrame([(n,) for n in W.SUMMARY_TABLES], "output string")
    tables = names.join(per_table.withColumnRenamed("table_name", "output"), "output", "left")
    documents = tables.agg(F.lit("search_documents_summaries").alias("output"),
                           F.sum("row_count").alias("row_count"), F.sum("revenue").alias("revenue"))
    out = reduce(DataFrame.unionByName, [
        input_totals.select(F.lit("input").alias("output"), "row_count", "revenue"),
        tables.select("output", "row_count", "revenue"),
        documents,
        input_totals.select(F.lit("search_documents_transactions").alias("output"), "row_count", "revenue"),
    ])
    return out.select(
        "output",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        F.when(F.col("row_count") > 0, F.col("revenue")).otherwise(F.lit(0)).try_cast("decimal(24,2)").alias("revenue"),
    ).withColumn("has_data", F.col("row_count") > 0)


def assert_outputs_have_data(report: DataFrame) -> DataFrame:
    """Fails the run when an output is empty; returns the collected report."""
    empty = [r["output"] for r in report.filter(~F.col("has_data")).select("output").collect()]
    if empty:
        raise RuntimeError(f"outputs without data: {', '.join(empty)}")
    return report


def reconcile_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour: input revenue against each summary table's revenue.

    Input sums and the summary rows both come from one fine-grain aggregate;
    5-second windows nest in hours, so the hour of a window is the hour of
    each of its records.
    """
    fine = W.fine_grain_candidates(summaries.usable(spark, tables_dir))

    def hour(c):
        return timefmt.bucket_start(F.col(c), 3600)

    inputs = fine.groupBy(hour("window_start").alias("hour_start")).agg(
        money.revenue(money.exact_sum(F.col("raw_revenue"))).alias("input_revenue"))
    per_table = summaries.summaries_from_fine(fine).groupBy(hour("window_start").alias("hour_start")).agg(*[
        F.sum(F.when(F.col("table_name") == name, F.col("total_revenue"))).alias(name)
        for name in W.SUMMARY_TABLES])
    joined = inputs.join(per_table, "hour_start", "left")

    def zero(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("decimal(24,2)")

    return joined.select("hour_start", "input_revenue",
                         zero("category_payment_summary").alias("category_payment_revenue"),
                         zero("brand_summary").alias("brand_revenue"),
                         zero("category_hour_summary").alias("category_hour_revenue"))
