"""Streaming jobs as runnable entry points.

Each job reads the landed topic (or request log) in ``tables_dir`` as a
stream, runs until everything available is processed (``availableNow``) with
its checkpoint in a fresh folder under ``spark.checkpoint.dir``, and returns
its final result read back from the sink.  The same functions run against a
live topic by passing ``topic=kafka_topic_stream(...)`` to the runners.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream import files_layout as layout
from tillstream.functions import json_fields as J
from tillstream.functions import money, timefmt
from tillstream.operators import merge
from tillstream.operators import records as R
from tillstream.operators import windows as W
from tillstream.plans import best_sellers as sellers
from tillstream.plans import ingest as ingest_plans
from tillstream.plans import records as record_plans
from tillstream.plans import saved as saved_plans
from tillstream.plans import summaries as summary_plans
from tillstream.session import join_path, work_folder
from tillstream.sinks import files, search
from tillstream.sources import streams, tables
from tillstream.streaming import application
from tillstream.streaming import summaries as S
from tillstream.streaming.arrival import without_repeats


def _topic_path(tables_dir: str) -> str:
    return tables.table_path(tables_dir, "topic_records")


def _whole_topic(spark: SparkSession, tables_dir: str, purpose: str, outputs: dict[str, S.Output], **options) -> S.SummaryStream:
    """Streams the landed topic into ``outputs`` and takes its end for the end of the input."""
    run = S.run_summary_stream(spark, _topic_path(tables_dir), work_folder(spark, purpose), outputs, **options)
    run.complete()
    return run


def _one_table(spark: SparkSession, tables_dir: str, purpose: str, name: str, output: S.Output | None = None, **options) -> DataFrame:
    return _whole_topic(spark, tables_dir, purpose, {name: output or S.summary_output(name)}, **options).read(name)


def stream_sales_aggregation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One streaming read of the topic feeding the three summary tables."""
    return S.read_tables(_whole_topic(spark, tables_dir, "sales-aggregation", S.SUMMARY_OUTPUTS))


def stream_brand_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed 5-second brand windows from the topic stream, zero grace, each once."""
    return _one_table(spark, tables_dir, "brand-summary", "brand_summary")


def stream_category_payment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed 5-second category and payment windows from the topic stream, each once."""
    return _one_table(spark, tables_dir, "category-payment-summary", "category_payment_summary")


def stream_category_hour_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed 5-second category windows with their hour tag from the topic stream."""
    return _one_table(spark, tables_dir, "category-hour-summary", "category_hour_summary")


def stream_brand_summary_with_grace(spark: SparkSession, tables_dir: str, grace_seconds: int = 30) -> DataFrame:
    """Records up to ``grace_seconds`` after their window's end still count."""
    return _one_table(spark, tables_dir, "brand-summary-grace", "brand_summary", grace_seconds=grace_seconds)


def stream_brand_summary_per_key_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only a later record of the same brand closes that brand's window;
    lateness is judged per brand and partition."""
    return _one_table(spark, tables_dir, "brand-summary-per-key", "brand_summary", close_by=("product_brand",))


def minute_rows(closed: DataFrame) -> DataFrame:
    """Revenue per category from the sums of 1-minute windows."""
    return W.summary_rows(W.roll_up(closed, "category_hour_summary"), "category_hour_summary").drop("hour_bucket")


def stream_minute_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1-minute revenue per category; lateness judged on 1-minute windows."""
    return _one_table(spark, tables_dir, "minute-summary", "minute_summary", minute_rows, window_seconds=60)


def stream_category_hourly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly revenue per category; lateness judged on 5-second windows."""
    return _one_table(spark, tables_dir, "category-hourly", "category_hourly_revenue",
                      lambda closed: summary_plans.hourly_rows(W.roll_up(closed, "category_hour_summary")),
                      window_seconds=3600, lateness_window_seconds=5)


def stream_brand_summary_global_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spark's own watermark: one stream-wide event-time watermark with zero
    delay, advanced between micro-batches; closed windows appended once to a
    Parquet file sink (exactly once through its metadata log)."""
    work = work_folder(spark, "brand-summary-watermark")
    topic = streams.topic_stream(spark, _topic_path(tables_dir))
    recs = R.decode_records(topic).select(
        "partition", "offset", "event_time", "usable", "amount6",
        J.label_or_unknown(F.col("product_brand")).alias("product_brand"))
    watermarked = recs.withWatermark("event_time", "0 seconds").dropDuplicatesWithinWatermark(
        ["partition", "offset"]).filter("usable")
    agg = watermarked.groupBy(F.window("event_time", "5 seconds"), "product_brand").agg(
        money.exact_sum(F.col("amount6")).alias("raw_revenue"))
    out = agg.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                     "product_brand", "raw_revenue")
    sink = join_path(work, "brand_summary")
    query = (out.writeStream.outputMode("append").format("parquet")
             .option("checkpointLocation", join_path(work, "checkpoint"))
             .trigger(availableNow=True).start(sink))
    query.awaitTermination()
    written = spark.read.schema(out.schema).parquet(sink)
    return W.summary_rows(written, "brand_summary")


def _ordered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable, non-repeated records of the topic stream, without lateness."""
    topic = streams.topic_stream(spark, _topic_path(tables_dir))
    decoded = R.decode_records(topic).select(
        "partition", "offset", "event_time", "usable", "amount_kind", "total_amount", "transaction_id",
        *W.ALL_LABELS)
    return without_repeats(decoded)


def stream_search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each purchase as a search document, appended as JSON lines once."""
    work = work_folder(spark, "search-documents")
    docs = search.index_layout(record_plans.transaction_documents(_ordered_records(spark, tables_dir)))
    sink = join_path(work, "transactions-stream")
    query = (docs.writeStream.outputMode("append").format("json")
             .option("checkpointLocation", join_path(work, "checkpoint"))
             .trigger(availableNow=True).start(sink))
    query.awaitTermination()
    return spark.read.schema(docs.schema).json(sink).withColumnRenamed("@timestamp", "doc_timestamp")


DEDUPE_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("batch_id", T.IntegerType()),
])


def _earliest_per_id(rows: DataFrame) -> DataFrame:
    with_id = rows.filter(F.col("transaction_id").isNotNull())
    best = with_id.groupBy("transaction_id").agg(
        F.min(F.struct("timestamp", "partition", "offset", "total_amount")).alias("b"))
    kept = best.select("transaction_id", "b.partition", "b.offset", "b.timestamp", "b.total_amount")
    return kept.unionByName(rows.filter(F.col("transaction_id").isNull()).select(*kept.columns))


def stream_dedupe_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction id passes once: the earliest copy, whatever the batches.

    Each micro-batch writes its earliest copy per id to a per-batch log; the
    result keeps the earliest over all batches, which does not depend on where
    batches are cut.
    """
    work = work_folder(spark, "dedupe-transactions")
    rows = _ordered_records(spark, tables_dir).select(
        "transaction_id", "partition", "offset", F.col("event_time").alias("timestamp"),
        F.when(F.col("amount_kind") == "number", F.col("total_amount")).alias("total_amount"))
    log = join_path(work, "candidates")

    def write(batch: DataFrame, batch_id: int) -> None:
        files.write_batch(_earliest_per_id(batch), log, batch_id)

    query = (rows.writeStream.foreachBatch(write)
             .option("checkpointLocation", join_path(work, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return _earliest_per_id(files.read_log(spark, log, DEDUPE_SCHEMA).drop("batch_id"))


def stream_upsert_summaries(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None,
                            merge_every: int = 100) -> DataFrame:
    """Merges the closed windows into the saved tables while the stream runs.

    Each micro-batch stages the windows it closed.  Every ``merge_every`` batches, and at the end, what was staged since
    the last merge goes into each table in one step, as a new version.  A batch delivered twice replaces what it staged,
    and a repeated merge writes the same version from the same inputs.
    """
    work = work_folder(spark, "upsert-summaries")
    saved = {name: tables.saved_summary(spark, tables_dir, name) for name in W.SUMMARY_TABLES}

    def merge_staged(batch_id: int) -> None:
        for name in W.SUMMARY_TABLES:
            root = join_path(work, "merged", name)
            newest = files.latest_version_path(spark, root, before=batch_id)
            merged = int(newest.rsplit("=", 1)[1]) if newest else -1
            table = spark.read.schema(saved[name].schema).parquet(newest) if newest else saved[name]
            staged = run.read_log(name).filter(F.col("batch_id").between(merged + 1, batch_id)).drop("batch_id")
            files.write_version(merge.merge_summary(table, staged, saved_plans.window_key(name)), root, batch_id)

    def after_batch(batch_id: int) -> None:
        if batch_id % merge_every == merge_every - 1:
            merge_staged(batch_id)

    run = S.SummaryStream(spark, work, partitions=S.topic_partitions(spark, _topic_path(tables_dir)), after_batch=after_batch)
    run.start(streams.topic_stream(spark, _topic_path(tables_dir), max_files_per_trigger)).awaitTermination()
    merge_staged(run.complete())
    return reduce(DataFrame.unionByName, [
        W.to_union_layout(spark.read.parquet(files.latest_version_path(spark, join_path(work, "merged", name))), name, saved_plans.SAVED_UNION_COLUMNS)
        for name in W.SUMMARY_TABLES])


def stream_ingest_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingest service run continuously over the request log: every request is answered, accepted purchases are published."""
    work = work_folder(spark, "ingest")
    application.answer_requests(streams.request_stream(spark, tables.table_path(tables_dir, "ingest_requests")), work).awaitTermination()
    application.publish_answers(spark, work).awaitTermination()
    answers = spark.read.schema(application.ANSWERS).parquet(join_path(work, "answers"))
    return answers.filter("published").select(
        "request_id", "transaction_id", ingest_plans.stamp_text(F.col("received_at")).alias("transaction_date"), "value")


def stream_requests_to_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From purchase requests through the topic to the three summary tables."""
    requests = streams.request_stream(spark, tables.table_path(tables_dir, "ingest_requests"))
    run = application.run_whole_log(spark, requests, work_folder(spark, "application"))
    run.complete()
    return S.read_tables(run)


ALERTS = "window_start timestamp, product_category string, total_revenue decimal(15,2), baseline_mean double, baseline_stddev double"


def revenue_peaks(minutes: DataFrame, factor: float) -> DataFrame:
    """The rows of ``minutes`` (window_start, product_category, total_revenue, fresh) that are ``fresh`` and earn more
    than the mean of the hour before plus ``factor`` standard deviations.

    Minutes without a row count as 0, but half of the hour must have rows.  Sums are exact, so the deviation is too.
    """
    hour = Window.partitionBy("product_category").orderBy("minute").rangeBetween(-60, -1)
    revenue = F.col("total_revenue")
    sums = minutes.withColumn("minute", F.floor(F.unix_seconds("window_start") / 60)).withColumns({
        "known": F.count("*").over(hour), "sum": F.sum(revenue).over(hour), "squares": F.sum(revenue * revenue).over(hour)})
    measured = sums.withColumns({"baseline_mean": F.col("sum").cast("double") / 60,
                                 "baseline_stddev": F.sqrt((60 * F.col("squares") - F.col("sum") * F.col("sum")).cast("double")) / 60})
    peak = revenue.cast("double") > F.col("baseline_mean") + factor * F.col("baseline_stddev")
    return measured.filter(F.col("fresh") & (F.col("known") >= 30) & peak).select("window_start", "product_category", "total_revenue", "baseline_mean", "baseline_stddev")


def stream_revenue_alerts(spark: SparkSession, tables_dir: str, factor: float = 3.0, max_files_per_trigger: int | None = None) -> DataFrame:
    """Minutes in which a category earns far more than in the hour before, reported as they close.

    Each batch compares the minutes it closed with the last hour of closed minutes, which the batch before left.
    """
    work, path = work_folder(spark, "revenue-alerts"), _topic_path(tables_dir)
    recent, alerts = join_path(work, "recent"), join_path(work, "alerts")

    def after_batch(batch_id: int) -> None:
        fresh = run.read_log("minute_summary").filter(F.col("batch_id") == batch_id)
        minutes = fresh.select("window_start", "product_category", "total_revenue", F.lit(True).alias("fresh"))
        if batch_id:
            minutes = minutes.unionByName(spark.read.schema(minutes.schema).parquet(files.version_path(recent, batch_id - 1)))
        files.write_batch(revenue_peaks(minutes, factor), alerts, batch_id)
        last = minutes.agg(F.max("window_start").alias("last"))
        hour = minutes.join(F.broadcast(last), F.col("window_start") > timefmt.plus_seconds(F.col("last"), -3600))
        files.write_version(hour.drop("last").withColumn("fresh", F.lit(False)), recent, batch_id)

    run = S.SummaryStream(spark, work, {"minute_summary": minute_rows}, partitions=S.topic_partitions(spark, path), window_seconds=60, after_batch=after_batch)
    run.start(streams.topic_stream(spark, path, max_files_per_trigger)).awaitTermination()
    run.complete()
    return files.read_log(spark, alerts, ALERTS + ", batch_id int").drop("batch_id")


def stream_best_sellers(spark: SparkSession, tables_dir: str, k: int = 10, **options) -> DataFrame:
    """The ``k`` products that earn most per category and hour, each list written once, when its hour closes."""
    groups = S.FoldedGroups(sellers.SALES, sellers.KEYS, sellers.with_category)
    return _one_table(spark, tables_dir, "best-sellers", "best_sellers", lambda closed: sellers.ranked(closed, k), window_seconds=3600, groups=groups, **options)


def stream_late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The late side output of the aggregation stream: records it did not count
    because their 5-second window had already closed in their partition."""
    run = S.run_summary_stream(spark, _topic_path(tables_dir), work_folder(spark, "late-records"), {})
    late_root = layout.late_dir(run.work_dir)
    late = spark.read.option("basePath", late_root).parquet(late_root)
    return late.select(
        "partition", "offset", F.col("event_time").alias("timestamp"),
        timefmt.bucket_start(F.col("event_time"), 5).alias("window_start"), "watermark",
        timefmt.millis_between(F.col("watermark"), F.col("event_time")).alias("lateness_ms"),
        "total_amount")


def stream_summary_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed streamed groups the summary tables' conform rules leave out."""
    def rejects(closed: DataFrame) -> DataFrame:
        return reduce(DataFrame.unionByName, [W.summary_reject_rows(W.roll_up(closed, name), name) for name in W.SUMMARY_TABLES])

    return _one_table(spark, tables_dir, "summary-rejects", "summary_rejects", rejects)
