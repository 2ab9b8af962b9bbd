"""Laws the jobs must keep, checked on the landed tables against brute force."""

import math

from pyspark.sql import functions as F

from conftest import norm
from tillstream.operators import records as R
from tillstream.plans import reports
from tillstream.sources import tables


def test_usable_plus_quarantined_is_every_distinct_record(spark, sf01):
    topic = tables.topic_records(spark, sf01)
    usable = R.usable_records(topic).select("partition", "offset")
    bad = R.quarantined_records(topic).select("partition", "offset")
    assert usable.join(bad, ["partition", "offset"]).count() == 0
    assert usable.count() + bad.count() == topic.dropDuplicates(["partition", "offset"]).count()


def test_unique_customers_within_five_percent(spark, sf01):
    approx = {(r["hour_start"], r["product_category"]): r["unique_customers"]
              for r in reports.dashboard_unique_customers(spark, sf01).collect()}
    recs = R.usable_records(tables.topic_records(spark, sf01))
    exact = {(r["h"], r["c"]): r["n"] for r in recs.groupBy(
        F.date_trunc("hour", "event_time").alias("h"),
        F.coalesce("product_category", F.lit("unknown")).alias("c")).agg(
        F.count_distinct("customer_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= (1 if n < 20 else 0.05 * n), key


def test_percentiles_within_rank_bounds(spark, sf01):
    got = {r["hour_start"]: r for r in reports.dashboard_order_value_percentiles(spark, sf01).collect()}
    recs = R.usable_records(tables.topic_records(spark, sf01)).filter(F.col("amount_kind") == "number")
    values = {}
    for r in recs.select(F.date_trunc("hour", "event_time").alias("h"), "total_amount").collect():
        values.setdefault(r["h"], []).append(r["total_amount"])
    assert set(got) == set(values)
    for hour, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[hour]["amount_count"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert xs[lo - 1] <= got[hour][col] <= xs[hi - 1], (hour, q)


def test_stream_late_side_output_equals_batch_late_records(spark, sf001):
    from tillstream.plans import lateness
    from tillstream.streaming import jobs

    assert norm(jobs.stream_late_records(spark, sf001).collect()) == \
        norm(lateness.late_records(spark, sf001).collect())


def test_stream_rejects_and_rows_cover_closed_groups(spark, sf001):
    from tillstream.streaming import jobs

    rejects = jobs.stream_summary_rejects(spark, sf001)
    assert set(rejects.columns) >= {"table_name", "window_start", "raw_revenue", "reasons"}
    assert rejects.filter(F.size("reasons") == 0).count() == 0
