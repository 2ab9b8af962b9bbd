"""Catching up after an outage: only what was missed is recomputed, and a repeated run changes nothing."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import tmp_folder
from rows import at, purchase, topic_df
from tillstream.plans import catch_up, summaries
from tillstream.sinks import files
from tillstream.sources.schemas import CONSUMER_COMMITS

GROUP = "sales-aggregation"


def rows(df):
    return sorted(map(str, df.collect()))


def committed(spark, offsets):
    return spark.createDataFrame([(GROUP, "transactions", p, o, at(0), None) for p, o in offsets], CONSUMER_COMMITS)


def test_everything_committed_or_nothing(spark, sf001):
    topic = spark.read.parquet(os.path.join(sf001, "topic_records.parquet"))
    partitions = [(p, end) for p, end in topic.groupBy("partition").agg(F.max("offset") + 1).collect()]
    assert catch_up.missed_summaries(topic, committed(spark, partitions), GROUP).count() == 0
    all_missed = catch_up.missed_summaries(topic, committed(spark, [(p, 0) for p, _ in partitions]), GROUP)
    assert rows(all_missed) == rows(summaries.backfill_summaries(spark, sf001).select(all_missed.columns))


TOPIC = [(0, 0, 1, purchase(brand="A", amount=1.0)), (0, 1, 2, purchase(brand="A", amount=2.0)), (0, 2, 3, purchase(brand="B", amount=4.0)),
         (0, 3, 11, purchase(brand="A", amount=8.0)), (0, 3, 11, purchase(brand="A", amount=8.0)), (0, 4, 22, "not JSON"),
         (1, 0, 12, purchase(brand="C", amount=16.0)), (2, 0, 4, purchase(brand="A", amount=32.0)), (2, 1, 40, purchase(brand="A", amount=64.0))]


def brands(df):
    return sorted((r["product_brand"], r["window_start"].second, str(r["total_revenue"])) for r in df.filter("product_brand is not null").collect())


def test_rows_cover_records_read_before_the_stop(spark):
    # Partition 1 has no commit, so its records aren't unread.
    missed = catch_up.missed_summaries(topic_df(spark, TOPIC), committed(spark, [(0, 1), (2, 1)]), GROUP)
    assert brands(missed) == [("A", 0, "35.00"), ("A", 10, "8.00"), ("A", 40, "64.00"), ("B", 0, "4.00")]


@pytest.fixture
def outage(spark):
    folder = tmp_folder()
    topic_df(spark, TOPIC).write.parquet(os.path.join(folder, "topic_records.parquet"))
    committed(spark, [(0, 1), (2, 1)]).write.parquet(os.path.join(folder, "consumer_commits.parquet"))
    stale = {"brand_summary": ("id long, product_brand string", (5, "A")), "category_payment_summary": ("id long, product_category string, payment_method string", (5, "X", "Y")),
             "category_hour_summary": ("id long, product_category string, hour_bucket string", (5, "X", "h"))}
    for name, (labels, values) in stale.items():
        spark.createDataFrame([(*values, Decimal("1.00"), at(0), at(5), None)], f"{labels}, total_revenue decimal(15,2), window_start timestamp, window_end timestamp, timestamp timestamp").write.parquet(os.path.join(folder, f"saved_{name}.parquet"))
    return folder


def test_offsets_are_committed_after_the_tables(spark, outage, monkeypatch):
    out = tmp_folder()
    write = files.write_version

    def failing(df, root, version):
        if root.endswith("consumer_commits"):
            raise RuntimeError("made-up failure")
        return write(df, root, version)

    monkeypatch.setattr(files, "write_version", failing)
    with pytest.raises(RuntimeError):
        catch_up.catch_up(spark, outage, out)
    monkeypatch.undo()
    want = [("A", 0, "35.00"), ("A", 10, "8.00"), ("A", 40, "64.00"), ("B", 0, "4.00")]
    for version in range(3):
        assert catch_up.catch_up(spark, outage, out) == version
        table = spark.read.parquet(files.latest_version_path(spark, os.path.join(out, "brand_summary")))
        assert brands(table) == want and table.filter("id = 5").first()["total_revenue"] == 35
