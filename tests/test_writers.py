"""Written outputs: reruns replace instead of adding rows."""

import json
import os

from conftest import tmp_folder
from rows import purchase, requests_df
from tillstream.plans import writers


def test_land_and_backfill_reruns_add_nothing(spark, sf001):
    out = tmp_folder()
    paths = writers.land_topic(spark, sf001, out)
    first = spark.read.parquet(paths["transactions"]).count()
    writers.land_topic(spark, sf001, out)
    assert spark.read.parquet(paths["transactions"]).count() == first > 0
    assert spark.read.parquet(paths["quarantine"]).count() > 0
    summary_paths = writers.backfill(spark, sf001, out)
    counts = {n: spark.read.parquet(p).count() for n, p in summary_paths.items()}
    writers.backfill(spark, sf001, out)
    assert {n: spark.read.parquet(p).count() for n, p in summary_paths.items()} == counts


def test_documents_and_ingest_outputs(spark, sf001):
    out = tmp_folder()
    docs = writers.write_search_documents(spark, sf001, out)
    assert all(os.path.basename(p).startswith("transactions-") for p in docs.values())
    assert "@timestamp" in spark.read.json(docs["transactions"]).columns
    ingest = writers.run_ingest(spark, sf001, out, batch=0)
    topic = spark.read.parquet(ingest["topic"])
    assert topic.filter("key is not null").count() == 0 and topic.count() > 0


def test_command_line_aggregate_publishes_tables(spark, sf001):
    from tillstream import app
    from tillstream.files_layout import table_dir
    from tillstream.operators.windows import SUMMARY_TABLES

    work = tmp_folder()
    app.main(["aggregate", "--topic-path", os.path.join(sf001, "topic_records.parquet"), "--work", work, "--complete"])
    for name in SUMMARY_TABLES:
        assert spark.read.parquet(table_dir(work, name)).count() > 0


def test_log_ingested_in_parts_is_streamed_once(spark):
    from tillstream.streaming import summaries as S

    # Made-up requests; two of them are logged in both parts, and the first part is run again.
    rows = [(i, i * 0.5, "POST", "/transaction", "application/json", json.dumps(purchase(f"t{i}", amount=2.0 ** i)))
            for i in range(12)]
    out = tmp_folder()
    for batch, part in ((0, rows[:7]), (1, rows[5:]), (0, rows[:7])):
        log = tmp_folder()
        requests_df(spark, part).write.parquet(os.path.join(log, "ingest_requests.parquet"))
        topic = writers.run_ingest(spark, log, out, batch)["topic"]
    assert spark.read.parquet(topic).count() == 7 + 7
    run = S.run_summary_stream(spark, topic, tmp_folder(), window_seconds=1)
    run.complete()
    # The last two requests share the window that stays open.
    assert run.read("brand_summary").agg({"total_revenue": "sum"}).first()[0] == 2 ** 10 - 1


def test_published_tables_keep_their_earlier_versions(spark):
    from tillstream.sinks import files

    root = tmp_folder()
    for expected in range(3):
        assert files.next_version(spark, root) == expected
        files.write_version(spark.range(expected + 1), root, expected)
    assert spark.read.parquet(files.latest_version_path(spark, root)).count() == 3
