"""Customer scores, the product catalogue and rebuilt summary tables, against plain versions."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from conftest import tmp_folder
from tillstream.plans import analysis, customers, rebuild, summaries
from tillstream.sinks import files
from tillstream.sources import tables


@pytest.fixture(scope="module")
def purchases(spark, sf001):
    return files.kept(analysis.cleaned(tables.topic_records(spark, sf001)), "test-purchases")


def test_scores_equal_brute_force(purchases):
    found = customers.scored(purchases).collect()
    groups = defaultdict(list)
    for r in purchases.collect():
        groups[r["customer_id"]].append(r)
    groups.pop(None, None)
    assert {r["customer_id"]: (r["purchases"], r["last_purchase"]) for r in found} == {c: (len(rows), max(r["event_time"] for r in rows)) for c, rows in groups.items()}
    for name, value in customers.MEASURES.items():
        values = [r[value] for r in found]
        assert all(r[name] == 1 + 5 * sum(v < r[value] for v in values) // len(values) for r in found)
    assert len({r["revenue_score"] for r in found}) == 5


def test_catalogue_equals_brute_force(purchases):
    found = {r["product_id"]: r for r in customers.catalogued(purchases).collect()}
    groups = defaultdict(list)
    for r in purchases.collect():
        groups[r["product_id"]].append(r)
    groups.pop(None, None)
    assert found.keys() == groups.keys()
    for product, rows in groups.items():
        def usual(column, order):
            counts = Counter(r[column] for r in rows if r[column] is not None and (column == "product_name" or r[column] != "unknown") and abs(r[column] if column == "product_price" else 0) < float("inf"))
            return min(counts, key=lambda v: (-counts[v], order(v)), default=None)
        want = (*(usual(c, str.encode) for c in ("product_name", "product_category", "product_brand")), usual("product_price", lambda p: -p), len(rows),
                min(r["event_time"] for r in rows), max(r["event_time"] for r in rows))
        assert tuple(found[product])[1:] == want


def test_rebuilt_tables(spark, sf001):
    saved = {"brand_summary": tables.saved_summary(spark, sf001, "brand_summary")}
    topic, out = tables.topic_records(spark, sf001), tmp_folder()
    without_ids = lambda path: sorted(map(str, spark.read.parquet(path).drop("id").collect()))
    since, middle, until = (dt.datetime(2024, 11, 29, h) for h in (0, 1, 3))
    whole = rebuild.rebuild_tables(spark, saved, topic, out, since, until)["brand_summary"]
    inside = f"window_start >= '{since}' and window_start < '{until}'"
    fresh = summaries.brand_summary(spark, sf001).filter(inside)
    kept = saved["brand_summary"].filter(f"not coalesce({inside}, false)")
    assert without_ids(whole) == sorted(map(str, kept.drop("id").unionByName(fresh).collect())) and fresh.count() and kept.count()
    rows = spark.read.parquet(whole)
    assert rows.select("id").distinct().count() == rows.count() and os.path.basename(whole).endswith("0")
    # In two steps, and once more: the same rows.
    first = rebuild.rebuild_tables(spark, saved, topic, tmp_folder(), since, middle)["brand_summary"]
    second = rebuild.rebuild_tables(spark, {"brand_summary": spark.read.parquet(first)}, topic, tmp_folder(), middle, until)["brand_summary"]
    again = rebuild.rebuild_tables(spark, {"brand_summary": rows}, topic, out, since, until)["brand_summary"]
    assert without_ids(whole) == without_ids(second) == without_ids(again) and again != whole
