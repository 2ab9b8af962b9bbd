"""Caller-defined folds over tables and streams, and the best-seller lists built on them."""

import os
from collections import defaultdict

import duckdb

from conftest import tmp_folder
from rows import purchase, topic_df
from test_streaming import land
from tillstream.operators import folds
from tillstream.operators import records as R
from tillstream.streaming import jobs
from tillstream.streaming import summaries as S

# The two largest amounts of a group: no built-in aggregate gives them.
TOP_TWO = folds.Fold("array<double>", ("total_amount",), list, lambda state, r: sorted([*state, r.total_amount or 0.0])[-2:], lambda a, b: sorted([*a, *b])[-2:])


def test_a_fold_gives_the_same_over_a_table_and_a_stream(spark, monkeypatch):
    monkeypatch.setattr(folds, "MOST_GROUPS", 1)
    rows = [(i % 2, i // 2, i, purchase(f"t{i}", brand="AB"[i % 3 > 0], amount=float(i * 7 % 10))) for i in range(40)]
    rows.append((0, 30, 41, purchase("n", brand=None, amount=None)))
    want = defaultdict(list)
    for _, _, second, body in rows:
        want[second // 20, body["product_brand"]].append(body["total_amount"] or 0.0)
    want = {key: sorted(amounts)[-2:] for key, amounts in want.items()}

    records = R.usable_records(topic_df(spark, rows)).selectExpr("*", "timestamp_seconds(floor(unix_seconds(event_time) / 20) * 20) AS window_start")
    table = folds.folded(records, ["window_start", "product_brand"], TOP_TWO).collect()
    assert {(r["window_start"].second // 20, r["product_brand"]): r["state"] for r in table} == want
    for cut in (3, 41):
        source = tmp_folder()
        land(spark, source, [rows[i:i + cut] for i in range(0, len(rows), cut)])
        run = S.run_summary_stream(spark, source, tmp_folder(), {"top": lambda closed: closed.select("window_start", "product_brand", "state")},
                                   max_files_per_trigger=5, window_seconds=20, groups=S.FoldedGroups(TOP_TWO, {"product_brand": "string"}))
        run.complete()
        found = {(r["window_start"].second // 20, r["product_brand"]): r["state"] for r in run.read("top").collect()}
        assert found == {key: state for key, state in want.items() if key[0] < 2}


def test_streamed_best_sellers_equal_plain_sql(spark, sf001):
    found = sorted(tuple(r) for r in jobs.stream_best_sellers(spark, sf001).collect())
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    con.sql(f"CREATE VIEW topic_records AS SELECT * FROM '{sf001}/topic_records.parquet'")
    want = sorted(con.sql(S.STREAM_BEST_SELLERS_SQL).fetchall())
    assert len(found) > 20 and [tuple(map(str, r)) for r in found] == [tuple(map(str, r)) for r in want]
