"""Command-line entry point: ``python -m tillstream.app <job> [options]``.

Connection settings are arguments, never read from the environment:

    python -m tillstream.app aggregate --topic-path /data/topic --work /shared/agg --complete
    python -m tillstream.app aggregate --bootstrap-servers kafka:9092 --partitions 3 --work /shared/agg \\
        --every "10 seconds" --stop-file /shared/agg/stop \\
        --jdbc-url jdbc:postgresql://db:5432/ecommerce --jdbc-user u --jdbc-password p
    python -m tillstream.app backfill --tables /data --out /shared/summaries
    python -m tillstream.app land --tables /data --out /shared/landed
    python -m tillstream.app ingest --tables /data --out /shared/ingest --batch 1
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tillstream.plans import writers
from tillstream.session import use_job_settings
from tillstream.sinks import jdbc
from tillstream.sources import streams
from tillstream.streaming import application
from tillstream.streaming import summaries as S


def _aggregate(spark: SparkSession, args) -> None:
    """Runs the aggregation.  With ``--every`` it goes on until the stop file appears; otherwise it ends with what is there."""
    partitions = args.partitions or S.topic_partitions(spark, args.topic_path)
    run = S.SummaryStream(spark, args.work, partitions=partitions, grace_seconds=args.grace, deliver=_deliver(args))
    if args.bootstrap_servers:
        topic = streams.kafka_topic_stream(spark, args.bootstrap_servers, args.topic)
    else:
        topic = streams.topic_stream(spark, args.topic_path)
    if args.every:
        application.await_stop(spark, [run.start(topic, processingTime=args.every)], args.stop_file)
        return
    run.start(topic).awaitTermination()
    if args.complete:
        run.complete()


def _deliver(args):
    """Merges each batch's rows into the database, if one is given; a repeated batch changes nothing."""
    if not args.jdbc_url:
        return None
    props = {"user": args.jdbc_user or "", "password": args.jdbc_password or "", "driver": args.jdbc_driver}
    return lambda name, rows: jdbc.merge_into_table(rows, name, args.jdbc_url, props)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tillstream")
    sub = parser.add_subparsers(dest="job", required=True)
    agg = sub.add_parser("aggregate", help="closed-window summaries from the topic stream")
    agg.add_argument("--topic-path", help="landed topic folder (Parquet, Kafka record columns)")
    agg.add_argument("--bootstrap-servers", help="read the live topic instead")
    agg.add_argument("--topic", default="transactions")
    agg.add_argument("--work", required=True, help="shared folder for checkpoint and partial sums")
    agg.add_argument("--partitions", type=int, help="partitions of the topic; counted if it is a folder")
    agg.add_argument("--every", help="keep running, with a batch this often, e.g. '10 seconds'")
    agg.add_argument("--stop-file", help="stop once this file exists")
    agg.add_argument("--complete", action="store_true", help="no further input will come: write what waits for lagging partitions")
    agg.add_argument("--grace", type=int, default=0, help="seconds a window stays open after its end")
    agg.add_argument("--jdbc-url")
    agg.add_argument("--jdbc-user")
    agg.add_argument("--jdbc-password")
    agg.add_argument("--jdbc-driver", default="org.postgresql.Driver")
    for name in ("backfill", "land", "ingest", "documents"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True, help="folder of landed tables (<name>.parquet)")
        p.add_argument("--out", required=True)
        if name == "ingest":
            p.add_argument("--batch", type=int, required=True, help="number of this part of the request log")
    args = parser.parse_args(argv)
    spark = use_job_settings(SparkSession.builder.appName(f"tillstream-{args.job}").getOrCreate())
    if args.job == "aggregate":
        _aggregate(spark, args)
    elif args.job == "backfill":
        writers.backfill(spark, args.tables, args.out)
    elif args.job == "land":
        writers.land_topic(spark, args.tables, args.out)
    elif args.job == "ingest":
        writers.run_ingest(spark, args.tables, args.out, args.batch)
    elif args.job == "documents":
        writers.write_search_documents(spark, args.tables, args.out)


if __name__ == "__main__":
    main()
