"""Streams: per-partition lateness, closing, batch cuts, restarts and replays."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import tmp_folder
from rows import purchase, topic_df
from tillstream.streaming import summaries as S


def land(spark, folder, batches):
    """Writes each batch of topic rows as its own file, in arrival order."""
    for i, rows in enumerate(batches):
        path = os.path.join(folder, f"part-{i:03d}")
        topic_df(spark, rows).coalesce(1).write.parquet(path)
        for root, _, names in os.walk(path):
            for name in names:
                os.utime(os.path.join(root, name), (1_000_000 + i, 1_000_000 + i))


def rows_of(run, table="brand_summary"):
    return sorted((r["window_start"].second, r["product_brand"], str(r["total_revenue"])) for r in run.read(table).collect())


# Made-up late-data case: three micro-batches over two partitions.
LATE_BATCHES = [
    [(0, 0, 1, purchase(brand="A", amount=10.0)), (1, 0, 2, purchase(brand="B", amount=20.0)),
     (0, 1, 5, purchase(brand="A", amount=1.0))],
    [(0, 2, 3, purchase(brand="A", amount=100.0))],
    [(1, 1, 4, purchase(brand="B", amount=1000.0)), (0, 3, 11, purchase(brand="A", amount=2.0))],
]


def open_records(spark, work):
    newest = sorted(os.listdir(os.path.join(work, "open")))[-1]
    opened = spark.read.parquet(os.path.join(work, "open", newest))
    reached = opened.sparkSession.read.parquet(os.path.join(work, "reached", newest)).agg(F.max("reached")).first()[0]
    return opened.filter(F.col("window_start") + F.expr("INTERVAL 5 SECONDS") > reached).agg(F.sum("record_count")).first()[0] or 0


BRAND = {"brand_summary": S.summary_output("brand_summary")}


def finished(spark, src, work=None, **options):
    run = S.run_summary_stream(spark, src, work or tmp_folder(), BRAND, max_files_per_trigger=1, **options)
    run.complete()
    return run


def test_lateness_is_judged_per_partition(spark):
    src = tmp_folder()
    land(spark, src, LATE_BATCHES)
    run = finished(spark, src)
    # A@3 is late (partition 0 already reached 5); B@4 is on time in partition 1.
    # The window [10, 15) stays open: nothing reached 15.
    assert rows_of(run) == [(0, "A", "10.00"), (0, "B", "1020.00"), (5, "A", "1.00")]
    late = spark.read.parquet(os.path.join(run.work_dir, "late")).select("offset", "partition").collect()
    assert [(r["partition"], r["offset"]) for r in late] == [(0, 2)]


def test_batch_cuts_do_not_change_the_result(spark):
    src_a, src_b = tmp_folder(), tmp_folder()
    land(spark, src_a, LATE_BATCHES)
    land(spark, src_b, [[r for batch in LATE_BATCHES for r in batch]])
    assert rows_of(finished(spark, src_a)) == rows_of(finished(spark, src_b))


def test_per_key_closing(spark):
    src = tmp_folder()
    land(spark, src, LATE_BATCHES)
    # Only A reached the end of [0, 5) and [5, 10); B's window stays open.
    assert rows_of(finished(spark, src, close_by=("product_brand",))) == [(0, "A", "10.00"), (5, "A", "1.00")]


def test_windows_wait_for_a_lagging_partition_across_a_stop(spark):
    src, work = tmp_folder(), tmp_folder()
    land(spark, src, [[(0, 0, 1, purchase(brand="A", amount=10.0)), (0, 1, 20, purchase(brand="A", amount=1.0)),
                       (1, 0, 2, purchase(brand="B", amount=5.0))]])
    run = S.run_summary_stream(spark, src, work, BRAND)
    assert rows_of(run) == []
    extra = tmp_folder()
    # More lands after the stop: partition 1 catches up, and a row that was processed before lands again.
    land(spark, extra, [[(1, 1, 3, purchase(brand="A", amount=100.0)), (0, 0, 1, purchase(brand="A", amount=10.0))],
                        [(1, 2, 7, purchase(brand="B", amount=2.0))]])
    for i in range(2):
        os.rename(os.path.join(extra, f"part-{i:03d}"), os.path.join(src, f"part-90{i}"))
    run = S.run_summary_stream(spark, src, work, BRAND, max_files_per_trigger=1)
    assert rows_of(run) == [(0, "A", "110.00"), (0, "B", "5.00")]
    written = {r["batch_id"] for r in run.read_log("brand_summary").collect()}
    assert written == {2}
    run.complete()
    run.complete()
    assert rows_of(run) == [(0, "A", "110.00"), (0, "B", "5.00"), (5, "B", "2.00")]
    with pytest.raises(ValueError):
        S.run_summary_stream(spark, src, work, BRAND)


def test_a_batch_that_fails_between_two_writes_is_repeated_whole(spark):
    src, work = tmp_folder(), tmp_folder()
    land(spark, src, LATE_BATCHES)
    steps = []

    def failing(table, batch_id, rows, revenue):
        steps.append((table, batch_id, rows))
        if len(steps) == 5:
            raise RuntimeError("made-up failure")

    with pytest.raises(Exception, match="made-up failure"):
        S.run_summary_stream(spark, src, work, max_files_per_trigger=1, report=failing)
    run = S.run_summary_stream(spark, src, work, max_files_per_trigger=1)
    run.complete()
    assert rows_of(run) == [(0, "A", "10.00"), (0, "B", "1020.00"), (5, "A", "1.00")]


def test_every_written_row_is_reported_with_its_table(spark):
    src, seen = tmp_folder(), []
    land(spark, src, LATE_BATCHES)
    run = S.run_summary_stream(spark, src, tmp_folder(), report=lambda *what: seen.append(what))
    run.complete()
    for table in S.SUMMARY_OUTPUTS:
        assert sum(rows for name, _, rows, _ in seen if name == table) == run.read(table).count() > 0
        assert sum(revenue or 0 for name, _, _, revenue in seen if name == table) == 1031


def test_state_takes_a_bit_per_offset(spark):
    from tillstream.streaming import arrival

    # Offsets dealt over three partitions are never adjacent.
    src, work = tmp_folder(), tmp_folder()
    land(spark, src, [[(i % 3, i, i // 10, purchase(brand="A", amount=1.0)) for i in range(part * 300, part * 300 + 300)] for part in range(2)])
    run = S.run_summary_stream(spark, src, work, BRAND, max_files_per_trigger=1)
    run.complete()
    state = spark.read.format("statestore").load(os.path.join(work, "checkpoint"))
    sizes = [len(bytes(r[0])) for r in state.select("value.groupState.bits").collect()]
    assert sizes == [arrival.RANGE // 8] * 3
    assert sum(float(r[2]) for r in rows_of(run)) == 550


def test_grace_keeps_more_and_never_less(spark):
    src = tmp_folder()
    land(spark, src, LATE_BATCHES + [[(0, 4, 60, purchase(brand="A", amount=7.0))]])
    zero, graced = ({(s, b): v for s, b, v in rows_of(finished(spark, src, grace_seconds=g))} for g in (0, 30))
    assert graced[(0, "A")] == "110.00" and zero[(0, "A")] == "10.00"
    assert zero.keys() <= graced.keys()


def test_replayed_batch_overwrites_itself(spark):
    from tillstream.sinks import files
    root = tmp_folder()
    df = spark.range(3).withColumn("x", F.lit(1))
    files.write_batch(df, root, 7)
    files.write_batch(df, root, 7)
    assert files.read_log(spark, root).count() == 3


def test_upsert_stream_merges_batch_by_batch(spark, sf001):
    from decimal import Decimal

    from tillstream.plans import saved as saved_plans
    from tillstream.sources.schemas import SAVED_BRAND_SUMMARY
    from tillstream.streaming import jobs

    tables_dir = tmp_folder()
    land(spark, os.path.join(tables_dir, "topic_records.parquet"), LATE_BATCHES)
    for name in ("category_payment_summary", "category_hour_summary"):
        spark.read.parquet(os.path.join(sf001, f"saved_{name}.parquet")).write.parquet(
            os.path.join(tables_dir, f"saved_{name}.parquet"))
    # A made-up saved brand table: one stale row for A's first window, written twice.
    from rows import at
    stale = [(7, "A", Decimal("9.00"), at(0), at(5), None), (8, "A", Decimal("9.50"), at(0), at(5), None)]
    spark.createDataFrame(stale, SAVED_BRAND_SUMMARY).write.parquet(
        os.path.join(tables_dir, "saved_brand_summary.parquet"))
    out = jobs.stream_upsert_summaries(spark, tables_dir, max_files_per_trigger=1)
    brand = sorted((r["product_brand"], r["window_start"].second, str(r["total_revenue"]), r["id"])
                   for r in out.filter("table_name = 'brand_summary'").collect())
    assert [b[:3] for b in brand] == [("A", 0, "10.00"), ("A", 5, "1.00"), ("B", 0, "1020.00")]
    assert brand[0][3] == 7 and len({b[3] for b in brand}) == 3 and min(b[3] for b in brand[1:]) > 8
    assert saved_plans.SAVED_UNION_COLUMNS == tuple(out.columns)


def test_files_out_of_offset_order_lose_no_record(spark):
    src, work = tmp_folder(), tmp_folder()
    rows = [(0, i, 1 + i // 4, purchase(brand="A", amount=1.0)) for i in range(12)]
    # Every batch leaves gaps that later ones fill; the last repeats a record.
    land(spark, src, [rows[1::3], rows[2::3], rows[0::3], rows[4:5]])
    run = finished(spark, src, work)
    late = spark.read.parquet(os.path.join(work, "late")).count()
    assert sum(float(r[2]) for r in rows_of(run)) + late + open_records(spark, work) == 12
