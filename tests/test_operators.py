"""Running maxima, merges, offsets and the generator against brute force."""

import random
import uuid
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import norm
from rows import at
from tillstream.operators import merge, offsets, ordering
from tillstream.plans import generate


def test_chunked_prior_max_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(p, o, rng.randint(0, 1000)) for p in range(3) for o in range(200)]
    df = spark.createDataFrame(rows, "partition int, offset long, v long")
    got = {(r["partition"], r["offset"]): r["prior_max"]
           for r in ordering.prior_max(df, "v", chunk=16).collect()}
    for p in range(3):
        best = None
        for o in range(200):
            assert got[(p, o)] == best
            v = rows[p * 200 + o][2]
            best = v if best is None else max(best, v)


SAVED = T.StructType([T.StructField("id", T.LongType()), T.StructField("product_brand", T.StringType()),
                      T.StructField("total_revenue", T.DecimalType(15, 2)),
                      T.StructField("window_start", T.TimestampType()),
                      T.StructField("window_end", T.TimestampType()),
                      T.StructField("timestamp", T.TimestampType())])


def test_merge_replaces_keeps_smallest_id_and_is_idempotent(spark):
    saved = spark.createDataFrame([
        (1, "A", Decimal("1.00"), at(0), at(5), None),
        (2, "A", Decimal("2.00"), at(0), at(5), None),
        (3, "B", Decimal("3.00"), at(0), at(5), None),
        (9, "C", Decimal("9.00"), None, None, None),
    ], SAVED)
    new = spark.createDataFrame([("A", Decimal("5.00"), at(0), at(5)), ("D", Decimal("4.00"), at(5), at(10))],
                                "product_brand string, total_revenue decimal(15,2), window_start timestamp, "
                                "window_end timestamp")
    key = ["window_start", "window_end", "product_brand"]
    once = merge.merge_summary(saved, new, key)
    rows = {(r["product_brand"], r["id"]): r for r in once.collect()}
    assert set(rows) == {("A", 1), ("B", 3), ("C", 9), ("D", rows and max(i for b, i in rows if b == "D"))}
    assert rows[("A", 1)]["total_revenue"] == Decimal("5.00") and rows[("A", 1)]["timestamp"] == at(0)
    assert [i for b, i in rows if b == "D"][0] > 9
    table = spark.createDataFrame(once.collect(), SAVED)
    twice = merge.merge_summary(table, new, key)
    assert norm(twice.collect()) == norm(table.collect())


def test_latest_commit_and_regressions(spark):
    commits = spark.createDataFrame([
        ("g", "transactions", 0, 10, at(1), None),
        ("g", "transactions", 0, 30, at(2), None),
        ("g", "transactions", 0, 20, at(3), None),
        ("g", "transactions", 0, 20, at(3), None),
        ("g", "transactions", 1, 5, at(1), "a"),
        ("g", "transactions", 1, 5, at(1), None),
    ], "group_id string, topic string, partition int, committed_offset long, committed_at timestamp, "
       "metadata string")
    latest = {r["partition"]: (r["committed_offset"], r["metadata"])
              for r in offsets.latest_commits(commits).collect()}
    assert latest == {0: (20, None), 1: (5, "a")}
    regress = offsets.commit_regressions(commits).collect()
    assert [(r["previous_offset"], r["committed_offset"], r["replayed"]) for r in regress] == [(30, 20, 10)]


def test_generator_ranges_uniformity_and_repeatability(spark):
    df = generate.generate_purchases(spark, 200_000, seed=7)
    rows = df.collect()
    ids = [r["transaction_id"] for r in rows]
    assert len(set(ids)) == len(ids)
    assert all(uuid.UUID(i).version == 4 for i in ids[:1000])
    assert all(1000 <= r["product_id"] <= 9999 and 10000 <= r["customer_id"] <= 99999 for r in rows)
    assert all(10.0 <= r["product_price"] <= 500.0 and 1 <= r["product_quantity"] <= 5 for r in rows)
    cats = Counter(r["product_category"] for r in rows)
    assert set(cats) == set(generate.CATEGORIES)
    assert all(abs(n / len(rows) - 0.2) < 0.005 for n in cats.values())
    again = generate.generate_purchases(spark, 200_000, seed=7, partitions=13)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))
    assert df.agg(F.max(F.abs(F.col("total_amount") - F.col("product_price") * F.col("product_quantity")))).first()[0] == 0


def test_chunked_previous_value_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [(g, d, rng.randint(0, 10_000), rng.randint(0, 99)) for g in range(3) for d in range(6)
            for _ in range(rng.randint(0, 12))]
    df = spark.createDataFrame(rows, "g int, day int, t int, v int").dropDuplicates(["g", "day", "t", "v"])
    got = ordering.previous_value(df, "v", group_cols=["g"], order_cols=["day", "t", "v"], chunk_col="day")
    result = {(r["g"], r["day"], r["t"], r["v"]): r["previous"] for r in got.collect()}
    for g in range(3):
        ordered = sorted(k for k in result if k[0] == g)
        for i, k in enumerate(ordered):
            assert result[k] == (ordered[i - 1][3] if i else None)


def test_tap_observes_without_changing_rows(spark):
    from tillstream.operators.tap import tap

    df = spark.createDataFrame([(Decimal("1.50"),), (Decimal("2.25"),)], "total_revenue decimal(15,2)")
    tapped, seen = tap(df, "brand_summary")
    tapped.write.format("noop").mode("overwrite").save()
    assert seen.get == {"rows": 2, "revenue": Decimal("3.75")}


def test_windowed_revenue_extra_columns(spark):
    from tillstream.functions import timefmt
    from tillstream.operators import windows

    df = spark.createDataFrame([(at(1), "A", Decimal("1.000000"))], "event_time timestamp, k string, amount6 decimal(38,6)")
    out = windows.windowed_revenue(df, ["k"], extra={"hour_bucket": timefmt.hour_text(F.col("window_start"))}).first()
    assert out["hour_bucket"] == "2024-01-01 00:00:00" and out["raw_revenue"] == Decimal("1.000000")
