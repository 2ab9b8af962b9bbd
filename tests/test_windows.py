"""Window edges, money rounding, defaults and the as-written label masking."""

from decimal import Decimal

from rows import purchase, topic_df
from tillstream.operators import records as R
from tillstream.operators import windows as W
from tillstream.plans import summaries as S

# Made-up purchases around an hour boundary; t4 has no amount and t5 is sent twice.
EDGE_ROWS = [
    (0, 0, 3590.000, purchase("t1", "Books", "Sony", "Pix", 10.00)),
    (0, 1, 3594.999, purchase("t2", "Books", "Nike", "PayPal", 20.50)),
    (0, 2, 3595.000, purchase("t3", "Books", "Sony", "Pix", 1.005)),
    (0, 3, 3599.999, {k: v for k, v in purchase("t4", "Toys", "Sony", "Pix").items() if k != "total_amount"}),
    (0, 4, 3600.000, purchase("t5", "Toys", "Apple", "Debit Card", 299.96999999999997)),
    (0, 5, 3601.000, purchase("t5", "Toys", "Apple", "Debit Card", 299.96999999999997)),
]


def rows_of(df, *cols):
    return sorted(tuple(str(r[c]) for c in cols) for r in df.collect())


def test_summaries_at_window_edges(spark):
    recs = R.usable_records(topic_df(spark, EDGE_ROWS))
    brand = S.summary_table(recs, "brand_summary")
    assert rows_of(brand, "window_start", "product_brand", "total_revenue") == [
        ("2024-01-01 00:59:50", "Nike", "20.50"), ("2024-01-01 00:59:50", "Sony", "10.00"),
        ("2024-01-01 00:59:55", "Sony", "1.01"), ("2024-01-01 01:00:00", "Apple", "599.94")]
    hour = S.summary_table(recs, "category_hour_summary")
    assert rows_of(hour, "window_start", "product_category", "hour_bucket", "total_revenue") == [
        ("2024-01-01 00:59:50", "Books", "2024-01-01 00:00:00", "30.50"),
        ("2024-01-01 00:59:55", "Books", "2024-01-01 00:00:00", "1.01"),
        ("2024-01-01 00:59:55", "Toys", "2024-01-01 00:00:00", "0.00"),
        ("2024-01-01 01:00:00", "Toys", "2024-01-01 01:00:00", "599.94")]
    cp = S.summary_table(recs, "category_payment_summary")
    assert len(cp.collect()) == 5
    first = brand.orderBy("window_start").first()
    assert first["timestamp"] == first["window_start"]
    assert (first["window_end"] - first["window_start"]).total_seconds() == 5


def test_as_written_masks_after_grouping(spark):
    recs = R.usable_records(topic_df(spark, EDGE_ROWS))
    masked = W.as_written(W.summary_rows(W.summary_candidates(recs, "brand_summary"), "brand_summary",
                                         check_labels=False), "brand_summary")
    assert sorted(str(r["total_revenue"]) for r in masked.collect()) == ["1.01", "10.00", "20.50", "599.94"]
    assert {r["product_brand"] for r in masked.collect()} == {"unknown"}


def test_conform_rules_reject_long_labels_and_huge_revenue(spark):
    rows = [(0, 0, 1, purchase(brand="B" * 101, amount=1.0)), (0, 1, 1, purchase(brand="Big", amount=1e13)),
            (0, 2, 1, purchase(brand="ok", amount=2.0))]
    recs = R.usable_records(topic_df(spark, rows))
    cands = W.summary_candidates(recs, "brand_summary")
    kept = W.summary_rows(cands, "brand_summary")
    rejected = W.summary_reject_rows(cands, "brand_summary")
    assert [r["product_brand"] for r in kept.collect()] == ["ok"]
    reasons = {r["product_brand"][:3]: r["reasons"] for r in rejected.collect()}
    assert reasons == {"BBB": ["label_too_long"], "Big": ["revenue_out_of_range"]}
    assert kept.count() + rejected.count() == cands.count()


def test_whole_cent_amounts_add_up(spark):
    rows = [(p, o, o * 1.7, purchase(brand=f"b{o % 3}", amount=(o % 7) + 0.25)) for p in range(2) for o in range(40)]
    recs = R.usable_records(topic_df(spark, rows))
    total = sum(Decimal(str(r["total_revenue"])) for r in S.summary_table(recs, "brand_summary").collect())
    assert total == sum(Decimal(str((o % 7) + 0.25)) for _ in range(2) for o in range(40))


def test_result_does_not_depend_on_partitioning(spark):
    rows = [(o % 3, o, o * 0.9, purchase(brand=f"b{o % 4}", amount=o * 1.11)) for o in range(60)]
    topic = topic_df(spark, rows)
    a = rows_of(S.summary_table(R.usable_records(topic), "brand_summary"), "window_start", "product_brand",
                "total_revenue")
    b = rows_of(S.summary_table(R.usable_records(topic.repartition(7).orderBy("value")), "brand_summary"),
                "window_start", "product_brand", "total_revenue")
    assert a == b
