"""Ingest topics into silver tables until stopped or failed.

    spark-submit orderlake/apps/ingest.py --topics orders order_items order_payments
        --log LOG --silver SILVER --checkpoints CHECKPOINTS

``--brokers HOST:PORT,...`` in place of ``--log`` subscribes to Kafka.  When one topic's stream
fails, all stop and the application ends with an error.  Creating the file that
``--stop-file`` names ends it in good order, once all messages that are there are stored.
"""

from __future__ import annotations

import argparse
import time

from pyspark.sql import SparkSession

from orderlake.contracts import BY_TOPIC
from orderlake.session import build_session
from orderlake.sources import storage
from orderlake.streaming import ingest


def arguments(args: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--topics", nargs="+", choices=sorted(BY_TOPIC), required=True)
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--log", help="folder with a folder topic=<topic> of message envelopes for each topic")
    source.add_argument("--brokers", help="Kafka bootstrap servers")
    parser.add_argument("--silver", required=True, help="folder of the silver tables, one for each topic")
    parser.add_argument("--checkpoints", required=True)
    parser.add_argument("--stop-file")
    return parser.parse_args(args)


def run(spark: SparkSession, options: argparse.Namespace, poll_seconds: float = 1.0) -> None:
    kafka = {"kafka.bootstrap.servers": options.brokers} if options.brokers else None
    queries = ingest.start_topics(lambda c: ingest.topic_stream(spark, c.topic, options.log, kafka),
                                  [BY_TOPIC[t] for t in options.topics], options.silver, options.checkpoints)
    while all(q.isActive for q in queries.values()):
        if options.stop_file and storage.exists(spark, options.stop_file):
            ingest.stop_when_consumed(queries)
            return
        time.sleep(poll_seconds)
    ingest.run_together(spark, list(queries.values()))


if __name__ == "__main__":
    run(build_session("orderlake-ingest"), arguments())
