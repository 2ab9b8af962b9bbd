"""Cleaned purchases, the sales cube, loading of saved tables and the purchase stream, against plain versions."""

import datetime as dt
import itertools
import os
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal

from conftest import tmp_folder
from rows import at, purchase, topic_df
from tillstream.plans import analysis, generate, loading
from tillstream.sources.schemas import SAVED_BRAND_SUMMARY

# Made-up purchases: three spellings of a category, a re-sent record, a landing repeat and labels that aren't strings.
RECORDS = [(0, 0, 1, purchase("a", category="Books", brand="Velmóra", amount=1.005, customer_id=1)), (0, 1, 2, purchase("b", category=" books", amount=2.0, customer_id=2)),
           (0, 2, 3, purchase("c", category="Books", brand="Velmóra", amount=4.0, customer_id=1)), (0, 3, 1, purchase("a", category="Books", brand="Velmóra", amount=1.005, customer_id=1)),
           (1, 0, 4000, purchase(..., category=None, amount=8.0, customer_id=None)), (1, 0, 4000, purchase(..., category=None, amount=8.0, customer_id=None)),
           (1, 1, 4001, purchase("d", category=7, payment="PIX", amount=None, customer_id=2)), (1, 2, 5, "no purchase")]


def form(text):
    return " ".join(unicodedata.normalize("NFC", text).split()).lower()


def test_purchases_are_cleaned(spark):
    found = {(r["partition"], r["offset"]): r for r in analysis.cleaned(topic_df(spark, RECORDS)).collect()}
    assert sorted(found) == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1)]
    assert [found[k]["product_category"] for k in sorted(found)] == ["Books"] * 3 + ["unknown"] * 2
    # Equally frequent spellings: the one with the smaller code points wins.
    assert found[0, 0]["product_brand"] == found[0, 2]["product_brand"] == "Velmóra"
    assert {found[k]["payment_method"] for k in found} == {"Pix"}


def test_cube_equals_brute_force(spark, sf001):
    rows = analysis.cleaned(spark.read.parquet(os.path.join(sf001, "topic_records.parquet"))).collect()
    forms = defaultdict(Counter)
    for r in rows:
        forms[form(r["product_category"])][r["product_category"]] += 1
    assert all(len(spellings) == 1 for name, spellings in forms.items() if name != "unknown")
    want = defaultdict(lambda: [Decimal(0), 0, set()])
    for r in rows:
        values = (r["event_time"].replace(minute=0, second=0, microsecond=0), r["product_category"], r["product_brand"], r["payment_method"])
        for kept in itertools.product((True, False), repeat=4):
            group = want[tuple(v if k else None for v, k in zip(values, kept))]
            group[0] += r["amount6"]
            group[1] += 1
            group[2] |= {r["customer_id"]} - {None}
    found = {tuple(r)[:4]: tuple(r)[4:] for r in analysis.sales_cube(spark, sf001).collect()}
    assert found.keys() == want.keys()
    for key, (revenue, count, customers) in want.items():
        assert found[key][1:] == (count, len(customers)) and abs(found[key][0] - revenue) <= Decimal("0.005")


def test_saved_rows_are_loaded_or_refused(spark, sf001):
    folder, out, now = tmp_folder(), tmp_folder(), dt.datetime(2024, 5, 6, 7, 8, 9)
    for name in ("category_payment_summary", "category_hour_summary"):
        spark.read.parquet(os.path.join(sf001, f"saved_{name}.parquet")).write.parquet(os.path.join(folder, f"saved_{name}.parquet"))
    rows = [(1, "A", Decimal(1), at(0), at(5), None), (2, "é" * 101, Decimal(1), at(0), at(5), None), (3, "é" * 100, Decimal(1), None, None, None), (4, "", Decimal(1), at(0), None, at(0))]
    spark.createDataFrame(rows, SAVED_BRAND_SUMMARY).write.parquet(os.path.join(folder, "saved_brand_summary.parquet"))
    loaded = {r["id"]: r for r in loading.load_saved_summaries(spark, folder, now).filter("table_name = 'brand_summary'").collect()}
    assert sorted(loaded) == [1, 3, 4]
    assert (loaded[3]["window_start"], loaded[3]["window_end"], loaded[3]["timestamp"]) == (now, now, None) and loaded[4]["window_end"] == now
    paths = loading.load_tables(spark, folder, out, now)
    refused = spark.read.parquet(paths["brand_summary_refused"]).collect()
    assert [(r["id"], r["reason"]) for r in refused] == [(2, "product_brand is longer than 100 characters")]
    assert spark.read.parquet(paths["brand_summary"]).count() == 3


def test_stream_rows_equal_table_rows(spark):
    query = generate.purchase_stream(spark, 200, seed=3).writeStream.format("memory").queryName("generated").start()
    try:
        while spark.table("generated").count() < 100:
            query.processAllAvailable()
    finally:
        query.stop()
    found = {str(r) for r in spark.table("generated").collect()}
    assert found == {str(r) for r in generate.generate_purchases(spark, len(found), seed=3).collect()}


def test_sums_too_large_for_their_type_are_null(spark):
    from tillstream.plans import lateness, outputs, reports

    # Made-up amounts beyond what any column holds.
    for amounts in ([1e23], [1e33, 5.0], [6e31, 6e31]):
        folder = tmp_folder()
        rows = [(0, i, i, purchase(f"t{i}", amount=a)) for i, a in enumerate(amounts)] + [(0, 9, 9, purchase("x", category="Toys", amount=5.0))]
        topic_df(spark, rows).write.parquet(os.path.join(folder, "topic_records.parquet"))
        panel = {r["product_category"]: r["total_revenue"] for r in reports.revenue_by_category(spark, folder).collect()}
        assert panel == {"Books": None, "Toys": 5}
        for job in (reports.sales_by_payment_method, reports.currency_breakdown, reports.sales_over_time, outputs.reconcile_revenue, outputs.validate_outputs, lateness.late_data_report):
            job(spark, folder).collect()
        assert outputs.validate_outputs(spark, folder).filter("output = 'input'").first()["revenue"] is None
