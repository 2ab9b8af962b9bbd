"""Decoding, quarantine and defaults on hand-made records, odd ones included."""

import pytest
from decimal import Decimal

from pyspark.sql import functions as F

from rows import purchase, topic_df
from tillstream.operators import records as R


def decoded(spark, rows):
    df = R.distinct_records(R.decode_records(topic_df(spark, rows)))
    return {r["offset"]: r for r in df.collect()}


def test_status_and_amount_kinds(spark):
    rows = [
        (0, 0, 1, purchase(amount=12.5)),
        (0, 1, 1, None),
        (0, 2, 1, b"\xff\xfe{}"),
        (0, 3, 1, "{bad"),
        (0, 4, 1, "[1]"),
        (0, 5, 1, purchase(amount="9.5")),
        (0, 6, 1, '{"transaction_id": "n", "total_amount": NaN}'),
        (0, 7, 1, purchase(amount=None)),
        (0, 8, 1, {k: v for k, v in purchase().items() if k != "total_amount"}),
        (0, 9, 1, purchase(amount=True)),
        (0, 10, 1, '{"total_amount": Infinity}'),
        (0, 11, 1, "  {}  "),
    ]
    d = decoded(spark, rows)
    assert [d[i]["decode_status"] for i in range(5)] == ["ok", "null_value", "not_utf8", "not_json", "not_object"]
    kinds = {i: d[i]["amount_kind"] for i in (0, 5, 6, 7, 8, 9, 10, 11)}
    assert kinds == {0: "number", 5: "text", 6: "non_finite", 7: "null", 8: "absent", 9: "other",
                     10: "non_finite", 11: "absent"}
    assert d[0]["amount6"] == Decimal("12.500000")
    assert d[7]["amount6"] == Decimal("0") and d[8]["amount6"] == Decimal("0")
    assert [i for i in sorted(d) if d[i]["usable"]] == [0, 7, 8, 11]


def test_quarantine_reasons_partition_the_records(spark):
    rows = [(0, 0, 1, purchase()), (0, 1, 1, None), (0, 2, 1, b"\xc3\x28"), (0, 3, 1, "ping"),
            (0, 4, 1, "7"), (0, 5, 1, purchase(amount="x")), (0, 6, 1, purchase(amount=[1])),
            (0, 7, 1, '{"total_amount": -Infinity}'), (0, 7, 1, '{"total_amount": -Infinity}')]
    topic = topic_df(spark, rows)
    bad = {r["offset"]: r["reason"] for r in R.quarantined_records(topic).collect()}
    assert bad == {1: "null_value", 2: "not_utf8", 3: "not_json", 4: "not_object",
                   5: "amount_not_numeric", 6: "amount_not_numeric", 7: "amount_not_finite"}
    usable = R.usable_records(topic).select("offset").collect()
    assert [r["offset"] for r in usable] == [0]


def test_labels_types_and_defaults(spark):
    rows = [(0, 0, 1, purchase(brand=None, category=7, payment="  Pix\t")),
            (0, 1, 1, {"total_amount": 3, "product_id": 6075.0, "customer_id": 1.5,
                       "product_quantity": 2, "product_price": 2.675})]
    recs = R.with_defaults(R.usable_records(topic_df(spark, rows))).orderBy("offset").collect()
    assert (recs[0]["product_brand"], recs[0]["product_category"], recs[0]["payment_method"]) == \
        ("unknown", "unknown", "  Pix\t")
    assert recs[1]["product_id"] == 6075 and recs[1]["customer_id"] is None
    assert recs[1]["product_quantity"] == 2 and recs[1]["total_amount"] == 3.0


def test_landing_repeats_count_once_and_resends_twice(spark):
    same = purchase(tx_id="dup", amount=5.0)
    rows = [(0, 0, 1, same), (0, 0, 1, same), (1, 0, 1, same)]
    recs = R.usable_records(topic_df(spark, rows))
    assert recs.count() == 2
    assert recs.agg(F.sum("amount6")).first()[0] == Decimal("10.000000")


def test_extra_fields_keep_their_json(spark):
    rows = [(0, 0, 1, purchase(shipping={"city": "Natal", "days": 2}, tags=["a"], coupon=None))]
    extras = R.usable_records(topic_df(spark, rows)).select(R.extra_fields(F.col("doc"), F.col("value").cast("string")).alias("x")).first()["x"]
    assert extras == {"shipping": '{"city":"Natal","days":2}', "tags": '["a"]', "coupon": "null"}


def test_only_documents_with_extra_fields_are_searched_for_marks(spark):
    column = R.extra_fields(F.col("doc"), F.col("value").cast("string"))
    assert "rlike" not in str(column).partition(" THEN ")[0] and "rlike" in str(column)
    # Made-up records without extra fields, and one whose extra field is an empty text.
    rows = [(0, 0, 1, "{}"), (0, 1, 1, None), (0, 2, 1, "[1]"), (0, 3, 1, purchase(brand="NaN")), (0, 4, 1, '{"":"NaN"}')]
    found = R.decode_records(topic_df(spark, rows)).select("offset", column.alias("x")).collect()
    assert {r["offset"]: r["x"] for r in found} == {0: None, 1: None, 2: None, 3: None, 4: {"": '"NaN"'}}


def test_unusual_json_and_large_numbers(spark):
    from rows import topic_df
    from tillstream.operators import records as R
    from tillstream.operators import windows as W

    # Made-up purchases: a repeated key, single quotes, a large id, and amounts beyond the decimal type.
    texts = ['{"total_amount": 1, "total_amount": 2}', "{'total_amount': 1}", '{"customer_id": 9210000000000000000}',
             '{"product_brand": "big", "total_amount": 1e33}', '{"product_brand": "big", "total_amount": 5.0}',
             '{"product_brand": "sum", "total_amount": 6e31}', '{"product_brand": "sum", "total_amount": 6e31}']
    topic = topic_df(spark, [(0, i, 1, text) for i, text in enumerate(texts)])
    found = {r["offset"]: r for r in R.decode_records(topic).select("offset", "decode_status", "total_amount", "customer_id").collect()}
    assert (found[0]["decode_status"], found[0]["total_amount"]) == ("ok", 2.0)
    assert found[1]["decode_status"] == "not_json" and found[2]["customer_id"] == 9210000000000000000
    rows = W.summary_rows(W.summary_candidates(R.usable_records(topic), "brand_summary"), "brand_summary").collect()
    assert [(r["product_brand"], str(r["total_revenue"])) for r in rows] == [("unknown", "2.00")]


@pytest.mark.parametrize("text, parses", [
    ('{"total_amount":1} x', False), ('{"total_amount":1}]', False), ('{"total_amount":1},{}', False), ('{"total_amount":1}}', False),
    (' {"total_amount":1}\n ', True), ('{"total_amount":[1, {"a": "]"}]}', True)])
def test_nothing_may_follow_the_object(spark, text, parses):
    decoded = R.decode_records(topic_df(spark, [(0, 0, 1, text)])).select("decode_status").first()[0]
    assert decoded == ("ok" if parses else "not_json")
