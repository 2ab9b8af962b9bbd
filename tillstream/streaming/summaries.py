"""The aggregation application: summary tables of closed windows from the topic stream.

Every micro-batch

1. drops landing repeats (see ``arrival``) and flags late records: those whose window, plus grace, had ended at the
   greatest timestamp of an earlier record of their partition.  Running maxima are taken over ranges of offsets and
   joined with the greatest timestamps of earlier batches, so no task holds a partition;
2. adds the on-time records to the sums of the open windows;
3. closes the windows that no on-time record can reach any more: every partition has a record at or after their end.
   They are appended to the tables once and leave the open sums.

A partition that lags behind so holds its windows back, also across a stop.  ``complete`` releases the rest once no
further input will come.

Each batch reads the state that the batch before it wrote and writes its own output to folders named after it, so a
batch that is repeated after a failure replaces its own rows and no others.  Since lateness and closing depend on
offsets and timestamps only, the tables are the same however the stream is cut into batches.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillstream import files_layout as layout
from tillstream.functions import json_fields as J
from tillstream.functions import money
from tillstream.functions import timefmt
from tillstream.operators import folds, ordering
from tillstream.operators import records as R
from tillstream.operators import windows as W
from tillstream.operators.tap import tap
from tillstream.session import join_path
from tillstream.sinks import files
from tillstream.sources import streams
from tillstream.sources.schemas import TOPIC_RECORDS
from tillstream.streaming.arrival import without_repeats

OPEN_SCHEMA = "window_start timestamp, " + ", ".join(f"{n} string" for n in W.ALL_LABELS) + ", raw_revenue decimal(38,6), record_count long"

#: Rows of one output table, made from the sums of closed windows.
Output = Callable[[DataFrame], DataFrame]


def summary_output(name: str) -> Output:
    """A summary table's rows from fine-grained sums."""
    return lambda closed: W.summary_rows(W.roll_up(closed, name), name)


SUMMARY_OUTPUTS: dict[str, Output] = {name: summary_output(name) for name in W.SUMMARY_TABLES}


def labelled_stream(topic: DataFrame) -> DataFrame:
    """Decoded topic rows with defaulted labels, ready for ``without_repeats``."""
    decoded = R.decode_records(topic)
    return decoded.select(
        "partition", "offset", "event_time", "usable", "amount6",
        F.coalesce(F.col("total_amount"), F.lit(0.0)).alias("total_amount"),
        *[J.label_or_unknown(F.col(n)).alias(n) for n in W.ALL_LABELS])


class LabelRevenue:
    """Revenue and number of records per window and combination of labels, which all summary tables roll up from."""

    schema = OPEN_SCHEMA

    def records(self, topic: DataFrame) -> DataFrame:
        return labelled_stream(topic)

    def sums(self, records: DataFrame, seconds: int) -> DataFrame:
        return W.windowed_revenue(records, list(W.ALL_LABELS), seconds=seconds, measures={"record_count": F.count(F.lit(1))}).drop("window_end")

    def merged(self, sums: DataFrame) -> DataFrame:
        return sums.groupBy("window_start", *W.ALL_LABELS).agg(
            money.exact_sum(F.col("raw_revenue")).alias("raw_revenue"), F.sum("record_count").alias("record_count"))


class FoldedGroups:
    """A caller's fold per window and group, in column ``state``.

    ``keys`` are the grouping columns with their types.  ``prepare`` turns decoded records into rows that hold them.
    """

    def __init__(self, fold: folds.Fold, keys: Mapping[str, str], prepare: Callable[[DataFrame], DataFrame] = lambda decoded: decoded):
        self.fold, self.keys, self.prepare = fold, ["window_start", *keys], prepare
        self.schema = ", ".join(["window_start timestamp", *(f"`{k}` {kind}" for k, kind in keys.items()), f"state {fold.state_type}"])

    def records(self, topic: DataFrame) -> DataFrame:
        return self.prepare(R.decode_records(topic)).select(
            *dict.fromkeys(["partition", "offset", "event_time", "usable", *self.keys[1:], *self.fold.columns]))

    def sums(self, records: DataFrame, seconds: int) -> DataFrame:
        return folds.partial_states(records.withColumn("window_start", timefmt.bucket_start(F.col("event_time"), seconds)), self.keys, self.fold)

    def merged(self, sums: DataFrame) -> DataFrame:
        return folds.merged_states(sums, self.keys, self.fold)


def log_rows(table: str, batch_id: int, rows: int, revenue) -> None:
    """Reports what a table received."""
    logging.getLogger(__name__).info("%s: %d rows with a revenue of %s in batch %d", table, rows, revenue, batch_id)


class SummaryStream:
    """One run of the aggregation, kept in ``work_dir``: checkpoint, state, late records and tables.

    ``outputs`` names the tables to write.  ``partitions`` is the number of partitions the topic has; windows wait until
    each of them has reached their end.  With ``close_by`` (labels), lateness and closing only compare records with the
    same labels.  ``groups`` says what is kept of open windows.  ``report`` learns the table, batch, rows and revenue of every write, from the job that writes them.
    ``deliver(table, rows)`` may pass the rows on, for example to a database; a repeated batch passes them on again.
    ``after_batch(batch_id)`` runs when a batch's tables are written.
    """

    def __init__(self, spark: SparkSession, work_dir: str, outputs: Mapping[str, Output] = SUMMARY_OUTPUTS, *, partitions: int,
                 window_seconds: int = 5, lateness_window_seconds: int | None = None, grace_seconds: int = 0, close_by: Sequence[str] = (),
                 report: Callable[[str, int, int, object], None] = log_rows, after_batch: Callable[[int], None] | None = None,
                 deliver: Callable[[str, DataFrame], None] | None = None, groups: LabelRevenue | FoldedGroups = LabelRevenue()):
        self.spark, self.work_dir, self.outputs, self.partitions = spark, work_dir, dict(outputs), partitions
        self.window_seconds, self.grace_seconds = window_seconds, grace_seconds
        self.lateness_seconds = lateness_window_seconds or window_seconds
        self.close_by, self.report, self.after_batch, self.deliver, self.groups = list(close_by), report, after_batch, deliver, groups

    def start(self, topic: DataFrame, **trigger) -> StreamingQuery:
        """Starts the stream; by default it stops when everything available is processed.

        ``trigger`` is passed on to Spark, for example ``processingTime="10 seconds"`` for a run that goes on.
        """
        if files.latest_version_path(self.spark, self._folder("complete")):
            raise ValueError(f"the input of {self.work_dir} was declared complete; a further run needs a new folder")
        return (without_repeats(self.groups.records(topic)).writeStream.foreachBatch(self._write_batch)
                .option("checkpointLocation", self._folder("checkpoint")).trigger(**(trigger or {"availableNow": True})).start())

    def complete(self) -> int:
        """Writes the windows held back for lagging partitions, as no further input will come.

        Windows whose end no record has reached stay open.  Repeating it changes nothing.  Returns the number that it
        used as its batch id.
        """
        newest = files.latest_version_path(self.spark, self._folder("open"))
        if newest is None:
            return 0
        last = int(newest.rsplit("=", 1)[1])
        reached = self._state("reached", last + 1, None)
        ends = reached.groupBy(*self.close_by).agg(F.max("reached").alias("frontier"))
        self._append(self._closed(self._state("open", last + 1, self.groups.schema), ends).filter("closed"), last + 1)
        if self.after_batch:
            self.after_batch(last + 1)
        files.write_version(reached, self._folder("complete"), last + 1)
        return last + 1

    def read_log(self, table: str) -> DataFrame:
        """Everything written to a table so far, with the ``batch_id`` that wrote it."""
        columns = self.outputs[table](self._closed(self.spark.createDataFrame([], self.groups.schema), None)).schema
        return files.read_log(self.spark, layout.table_dir(self.work_dir, table), T.StructType([*columns, T.StructField("batch_id", T.IntegerType())]))

    def read(self, table: str) -> DataFrame:
        """Everything written to a table so far."""
        return self.read_log(table).drop("batch_id")

    def _folder(self, name: str) -> str:
        return join_path(self.work_dir, name)

    def _state(self, name: str, batch_id: int, schema: str | None) -> DataFrame:
        """What the batch before ``batch_id`` left."""
        if not batch_id:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(files.version_path(self._folder(name), batch_id - 1))

    def _marked(self, batch: DataFrame, reached: DataFrame) -> DataFrame:
        """Adds ``watermark``, the greatest timestamp before each record, and whether the record is ``late``."""
        keys = [*self.close_by, "partition"]
        # Without labels this side has a row per partition.  A shuffle by partition would put each in one task.
        before = reached if self.close_by else F.broadcast(reached)
        marked = ordering.prior_max(batch, "event_time", group_cols=keys, out_col="_earlier").join(before, keys, "left")
        ends = timefmt.plus_seconds(timefmt.bucket_start(F.col("event_time"), self.lateness_seconds), self.lateness_seconds + self.grace_seconds)
        return marked.withColumn("watermark", F.greatest("_earlier", "reached")).drop("_earlier", "reached").withColumn(
            "late", F.coalesce(ends <= F.col("watermark"), F.lit(False)))

    def _closed(self, sums: DataFrame, ends: DataFrame | None) -> DataFrame:
        """Adds ``window_end`` and whether ``frontier`` in ``ends`` closes the window."""
        sums = sums.withColumn("window_end", timefmt.plus_seconds(F.col("window_start"), self.window_seconds))
        if ends is None:
            return sums
        if self.close_by:
            sums = sums.join(ends, self.close_by, "left")
        else:
            sums = sums.withColumn("frontier", F.lit(ends.first()["frontier"]).cast("timestamp"))
        until = timefmt.plus_seconds(F.col("window_end"), self.grace_seconds)
        return sums.withColumn("closed", F.coalesce(until <= F.col("frontier"), F.lit(False))).drop("frontier")

    def _append(self, closed: DataFrame, batch_id: int) -> None:
        for name, output in self.outputs.items():
            rows, seen = tap(output(closed), f"{name}-{batch_id}")
            files.write_batch(rows, layout.table_dir(self.work_dir, name), batch_id)
            self.report(name, batch_id, seen.get["rows"], seen.get.get("revenue"))
            if self.deliver:
                self.deliver(name, output(closed))

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        keys = [*self.close_by, "partition"]
        reached = self._state("reached", batch_id, ", ".join([*(f"{c} string" for c in self.close_by), "partition int, reached timestamp"]))
        batch = batch.persist()
        marked = self._marked(batch, reached).persist()
        try:
            new = marked.groupBy(*keys).agg(F.max("event_time").alias("reached"))
            now = reached.unionByName(new).groupBy(*keys).agg(F.max("reached").alias("reached"))
            files.write_version(now, self._folder("reached"), batch_id)
            files.write_batch(marked.filter("late"), layout.late_dir(self.work_dir), batch_id)
            sums = self.groups.sums(marked.filter("not late"), self.window_seconds)
            total = self.groups.merged(self._state("open", batch_id, self.groups.schema).unionByName(sums))
            # The least of the partitions' greatest timestamps; null while a partition is missing.
            frontier = F.when(F.count("*") >= self.partitions, F.min("reached")).alias("frontier")
            ends = self._state("reached", batch_id + 1, None).groupBy(*self.close_by).agg(frontier)
            total = self._closed(total, ends).persist()
            self._append(total.filter("closed"), batch_id)
            files.write_version(total.filter("not closed").drop("closed", "window_end"), self._folder("open"), batch_id)
            total.unpersist()
        finally:
            marked.unpersist()
            batch.unpersist()
        if self.after_batch:
            self.after_batch(batch_id)


def topic_partitions(spark: SparkSession, topic_path: str) -> int:
    """How many partitions a landed topic has."""
    return spark.read.schema(TOPIC_RECORDS).option("recursiveFileLookup", "true").parquet(topic_path).select("partition").distinct().count()


def run_summary_stream(spark: SparkSession, topic_path: str, work_dir: str, outputs: Mapping[str, Output] = SUMMARY_OUTPUTS, *,
                       max_files_per_trigger: int | None = None, **options) -> SummaryStream:
    """Runs the aggregation over a landed topic until everything available is processed, and stops.

    The input isn't taken for complete: call ``complete`` on the returned run if it is.  Running it again with the same
    ``work_dir`` goes on with what has landed since.
    """
    partitions = options.pop("partitions", None) or topic_partitions(spark, topic_path)
    run = SummaryStream(spark, work_dir, outputs, partitions=partitions, **options)
    run.start(streams.topic_stream(spark, topic_path, max_files_per_trigger)).awaitTermination()
    return run


def read_tables(run: SummaryStream) -> DataFrame:
    """The summary tables of a run in the multi-table layout."""
    return reduce(DataFrame.unionByName, [W.to_union_layout(run.read(name), name) for name in W.SUMMARY_TABLES])


def _closed_window_sql(label_sql: str, label_cols: str, *, window_us: int, lateness_us: int,
                       grace_us: int, order_by: str, close_by: str) -> str:
    """DuckDB statement of a stream's final rows before the conform rules."""
    return R.USABLE_RECORDS_SQL + f"""
, labelled AS (
  SELECT * EXCLUDE (product_category, product_brand, payment_method), {label_sql} FROM usable
), marked AS (
  SELECT *, max(event_time) OVER (PARTITION BY {order_by} ORDER BY "offset"
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
  FROM labelled
), on_time AS (
  SELECT * FROM marked WHERE watermark IS NULL OR
    make_timestamp((epoch_us(event_time) // {lateness_us}) * {lateness_us} + {lateness_us} + {grace_us})
      > watermark
), horizon AS (
  SELECT {close_by} max(event_time) AS h FROM usable {"GROUP BY " + close_by.rstrip(", ") if close_by else ""}
), grouped AS (
  SELECT make_timestamp((epoch_us(event_time) // {window_us}) * {window_us}) AS window_start,
    {label_cols}, round(sum(amount6), 2) AS rev
  FROM on_time GROUP BY ALL
)
SELECT g.* FROM grouped g {"JOIN horizon USING (" + close_by.rstrip(", ") + ")" if close_by else ", horizon"}
WHERE g.window_start + INTERVAL {(window_us + grace_us) // 1_000_000} SECOND <= horizon.h
"""


# DuckDB statements of the streamed brand summaries, used to test the stream.
STREAM_BRAND_SUMMARY_SQL = """
SELECT product_brand, CAST(rev AS DECIMAL(15,2)) AS total_revenue, window_start,
  window_start + INTERVAL 5 SECOND AS window_end, window_start AS "timestamp"
FROM ({}) WHERE abs(rev) <= 9999999999999.99 AND length(product_brand) <= 100
""".format(_closed_window_sql("brand_label AS product_brand", "product_brand", window_us=5_000_000,
                              lateness_us=5_000_000, grace_us=0, order_by="partition", close_by=""))

STREAM_BRAND_SUMMARY_WITH_GRACE_SQL = """
SELECT product_brand, CAST(rev AS DECIMAL(15,2)) AS total_revenue, window_start,
  window_start + INTERVAL 5 SECOND AS window_end, window_start AS "timestamp"
FROM ({}) WHERE abs(rev) <= 9999999999999.99 AND length(product_brand) <= 100
""".format(_closed_window_sql("brand_label AS product_brand", "product_brand", window_us=5_000_000,
                              lateness_us=5_000_000, grace_us=30_000_000, order_by="partition", close_by=""))

STREAM_BRAND_SUMMARY_PER_KEY_CLOSE_SQL = """
SELECT product_brand, CAST(rev AS DECIMAL(15,2)) AS total_revenue, window_start,
  window_start + INTERVAL 5 SECOND AS window_end, window_start AS "timestamp"
FROM ({}) WHERE abs(rev) <= 9999999999999.99 AND length(product_brand) <= 100
""".format(_closed_window_sql("brand_label AS product_brand", "product_brand", window_us=5_000_000,
                              lateness_us=5_000_000, grace_us=0, order_by="product_brand, partition",
                              close_by="brand_label AS product_brand, ").replace(
    "SELECT brand_label AS product_brand,  max(event_time) AS h FROM usable GROUP BY brand_label AS product_brand",
    "SELECT brand_label AS product_brand, max(event_time) AS h FROM usable GROUP BY brand_label").replace(
    "JOIN horizon USING (brand_label AS product_brand)", "JOIN horizon USING (product_brand)"))

STREAM_CATEGORY_PAYMENT_SUMMARY_SQL = """
SELECT product_category, payment_method, CAST(rev AS DECIMAL(15,2)) AS total_revenue, window_start,
  window_start + INTERVAL 5 SECOND AS window_end, window_start AS "timestamp"
FROM ({}) WHERE abs(rev) <= 9999999999999.99 AND length(product_category) <= 100
  AND length(payment_method) <= 100
""".format(_closed_window_sql("category_label AS product_category, payment_label AS payment_method",
                              "product_category, payment_method", window_us=5_000_000,
                              lateness_us=5_000_000, grace_us=0, order_by="partition", close_by=""))

STREAM_MINUTE_SUMMARY_SQL = """
SELECT product_category, CAST(rev AS DECIMAL(15,2)) AS total_revenue, window_start,
  window_start + INTERVAL 1 MINUTE AS window_end, window_start AS "timestamp"
FROM ({}) WHERE abs(rev) <= 9999999999999.99 AND length(product_category) <= 100
""".format(_closed_window_sql("category_label AS product_category", "product_category", window_us=60_000_000,
                              lateness_us=60_000_000, grace_us=0, order_by="partition", close_by=""))

STREAM_CATEGORY_HOURLY_REVENUE_SQL = """
SELECT product_category, strftime(window_start, '%Y-%m-%d %H:%M:%S') AS hour_bucket,
  CAST(rev AS DECIMAL(15,2)) AS total_revenue, window_start, window_start + INTERVAL 1 HOUR AS window_end
FROM ({}) WHERE abs(rev) <= 9999999999999.99 AND length(product_category) <= 100
""".format(_closed_window_sql("category_label AS product_category", "product_category", window_us=3_600_000_000,
                              lateness_us=5_000_000, grace_us=0, order_by="partition", close_by=""))

STREAM_BEST_SELLERS_SQL = """
SELECT window_start AS hour_start, product_category, row_number() OVER best AS rank, product_id, sales, total_revenue
FROM (SELECT *, CAST(rev AS DECIMAL(24,2)) AS total_revenue FROM ({})) WHERE product_id IS NOT NULL
WINDOW best AS (PARTITION BY window_start, product_category ORDER BY total_revenue DESC, product_id)
QUALIFY rank <= 10
""".format(_closed_window_sql(
    """category_label AS product_category, (SELECT CASE WHEN json_type(doc, '$.product_id') IN ('BIGINT', 'UBIGINT')
      THEN CAST(doc->>'$.product_id' AS BIGINT) END FROM docs WHERE docs.partition = usable.partition AND docs."offset" = usable."offset") AS product_id""",
    "product_category, product_id, count(*) AS sales", window_us=3_600_000_000, lateness_us=3_600_000_000, grace_us=0, order_by="partition", close_by=""))
