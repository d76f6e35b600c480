"""Publish uploads to a message broker, or land a topic from one, until stopped.

    python -m basketlens.broker publish UPLOADS --servers HOST:PORT
    python -m basketlens.broker land OUTPUT CHECKPOINT --servers HOST:PORT

UPLOADS is a folder of ``.xlsx`` workbooks. The session needs the
spark-sql-kafka connector. A landing that is started again with the same
CHECKPOINT goes on where it stopped. With ``--watch CHECKPOINT``, publishing
goes on too: every workbook is published once, as it is uploaded.
"""

from __future__ import annotations

import argparse

from basketlens.plans.ingest_jobs import land_topic, publish_new_workbooks, publish_uploads
from basketlens.sources.messages import TRANSACTIONS_TOPIC
from basketlens.sources.topics import KafkaTopic
from basketlens.sources.workbooks import stream_workbooks
from basketlens.streaming.landing import LANDING_TRIGGER


def arguments(argv: list[str] | None = None) -> argparse.Namespace:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument("--servers", required=True, help="bootstrap servers, comma-separated")
    shared.add_argument("--topic", default=TRANSACTIONS_TOPIC)
    parser = argparse.ArgumentParser(prog="basketlens.broker", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    publish = commands.add_parser("publish", parents=[shared], help="publish the complete rows of every workbook")
    publish.add_argument("uploads")
    publish.add_argument("--watch", metavar="CHECKPOINT", help="go on with new uploads until stopped")
    land = commands.add_parser("land", parents=[shared], help="land the topic as JSON lines")
    land.add_argument("output")
    land.add_argument("checkpoint")
    land.add_argument("--trigger", default=LANDING_TRIGGER, help="time between micro-batches")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = arguments(argv)
    from pyspark.sql import SparkSession

    from basketlens.session import apply_defaults

    spark = SparkSession.builder.appName(f"basketlens-{args.command}").getOrCreate()
    apply_defaults(spark)
    topic = KafkaTopic(args.servers, args.topic)
    if args.command == "publish" and args.watch:
        publish_new_workbooks(stream_workbooks(spark, args.uploads), topic, args.watch, trigger=LANDING_TRIGGER).awaitTermination()
    elif args.command == "publish":
        publish_uploads(spark, args.uploads, topic)
    else:
        land_topic(spark, topic, args.output, args.checkpoint, args.trigger).awaitTermination()


if __name__ == "__main__":
    main()
