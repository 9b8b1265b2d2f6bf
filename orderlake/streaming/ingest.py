"""Structured Streaming ingestion: topics to append-only silver Parquet.

One named query per topic subscribes to its topic alone, cleans the messages and
appends them to ``<silver>/<topic>`` with its own checkpoint.  The file sink's
commit log and the source offsets in the checkpoint give exactly-once output
across restarts.  The source is a Kafka subscription when broker options are
given, otherwise a folder of message envelopes (key, value, partition, offset,
timestamp) stored as Parquet under ``topic=<topic>``, which is how a broker log
is replayed without a broker.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from orderlake.contracts import TopicContract
from orderlake.operators.cleaning import clean_messages
from orderlake.sources import storage

MESSAGE_SCHEMA = StructType([
    StructField("key", BinaryType(), True),
    StructField("value", BinaryType(), True),
    StructField("topic", StringType(), True),
    StructField("partition", IntegerType(), True),
    StructField("offset", LongType(), True),
    StructField("timestamp", TimestampType(), True),
])


def message_stream(spark: SparkSession, source: str | None = None, glob: str | None = None,
                   kafka_options: dict[str, str] | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The message log as a stream, from the earliest offset.

    With ``kafka_options`` (``kafka.bootstrap.servers``, ``subscribe`` and any
    ``minPartitions`` / ``maxOffsetsPerTrigger``) the Kafka source is used;
    otherwise ``source`` is a folder of envelope Parquet files, optionally
    filtered by ``glob``.
    """
    if kafka_options:
        opts = {"startingOffsets": "earliest", **kafka_options}
        return (spark.readStream.format("kafka").options(**opts).load()
                .select("key", "value", "topic", "partition", "offset", "timestamp"))
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def topic_stream(spark: SparkSession, topic: str, log: str | None = None,
                 kafka_options: dict[str, str] | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """One topic's messages as a stream, from the earliest offset.

    Either a subscription to the broker of ``kafka_options``, or the growing folder
    ``<log>/topic=<topic>``, whose new files are picked up as they appear.
    """
    if kafka_options:
        return message_stream(spark, kafka_options={**kafka_options, "subscribe": topic})
    # The folder names the topic, so its files need no such column.
    fields = StructType([f for f in MESSAGE_SCHEMA if f.name != "topic"])
    reader = spark.readStream.schema(fields)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return (reader.parquet(os.path.join(log, f"topic={topic}"))
            .withColumn("topic", F.lit(topic)).select(*MESSAGE_SCHEMA.names))


def guard_checkpoint(spark: SparkSession, output: str, checkpoint: str) -> None:
    """Refuse a new checkpoint over an output folder a stream already wrote.

    A fresh checkpoint would restart batch numbering while the sink's log
    already holds those numbers, silently skipping new data.
    """
    written = storage.has_children(spark, os.path.join(output, "_spark_metadata"))
    resumed = storage.has_children(spark, os.path.join(checkpoint, "offsets"))
    if written and not resumed:
        raise RuntimeError(
            f"output {output} was written by another checkpoint; "
            f"refusing to start a new checkpoint at {checkpoint}")


def start_silver_stream(cleaned: DataFrame, output: str, checkpoint: str, name: str,
                        available_now: bool = True) -> StreamingQuery:
    """Append a cleaned stream to a Parquet folder as a named, checkpointed query."""
    guard_checkpoint(cleaned.sparkSession, output, checkpoint)
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).queryName(name))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(output)


def start_topic_ingest(messages: DataFrame, contract: TopicContract, silver_root: str,
                       checkpoint_root: str, available_now: bool = True,
                       name_suffix: str = "") -> StreamingQuery:
    """Start the cleaning stream of one topic into ``<silver_root>/<topic>``."""
    return start_silver_stream(clean_messages(messages, contract),
                               os.path.join(silver_root, contract.topic),
                               os.path.join(checkpoint_root, contract.topic),
                               f"ingest_{contract.topic}{name_suffix}", available_now)


class GroupFailed(RuntimeError):
    """A query of a group failed and the others were stopped.

    ``ends`` says for each query, by name, whether it 'failed' or was 'stopped'.
    """

    def __init__(self, message: str, ends: dict[str, str]):
        super().__init__(message)
        self.ends = ends


def run_together(spark: SparkSession, queries: list[StreamingQuery],
                 poll_seconds: float = 0.5) -> None:
    """Wait for a group of queries; when any fails, stop the others and raise.

    Only the group's own queries are watched, so other streams running in the
    same session neither end the wait nor count as failures.
    """
    while True:
        failed = [q for q in queries if not q.isActive and q.exception() is not None]
        if failed:
            for q in queries:
                if q.isActive:
                    q.stop()
            raise GroupFailed(f"streaming query {failed[0].name} failed; "
                              f"the other queries were stopped: {failed[0].exception()}",
                              {q.name: "failed" if q in failed else "stopped" for q in queries})
        active = [q for q in queries if q.isActive]
        if not active:
            return
        for q in active:
            try:
                q.awaitTermination(poll_seconds)
            except StreamingQueryException:
                break


Subscribe = Callable[[TopicContract], DataFrame]


def start_topics(subscribe: Subscribe, contracts: Iterable[TopicContract], silver_root: str,
                 checkpoint_root: str, available_now: bool = False,
                 name_suffix: str = "") -> dict[str, StreamingQuery]:
    """Start one cleaning query per topic, each on a subscription of its own.

    Returns the queries by topic.  When one cannot start, those already started are
    stopped.
    """
    queries: dict[str, StreamingQuery] = {}
    try:
        for contract in contracts:
            queries[contract.topic] = start_topic_ingest(
                subscribe(contract), contract, silver_root, checkpoint_root, available_now,
                name_suffix)
    except Exception:
        stop_all(queries)
        raise
    return queries


def stop_all(queries: dict[str, StreamingQuery]) -> None:
    for query in queries.values():
        query.stop()


def stop_when_consumed(queries: dict[str, StreamingQuery]) -> None:
    """Stop waiting queries once each has written all messages that are there now."""
    for query in queries.values():
        query.processAllAvailable()
    stop_all(queries)


def ingest_topics(spark: SparkSession, subscribe: Subscribe, contracts: Iterable[TopicContract],
                  silver_root: str, checkpoint_root: str, available_now: bool = True,
                  name_suffix: str = "") -> None:
    """Run one cleaning query per topic, all at once, as a group.

    Returns when the source is drained, or with ``available_now=False`` when all queries
    have been stopped.  When one fails, or cannot start, the others are stopped.
    """
    queries = start_topics(subscribe, contracts, silver_root, checkpoint_root, available_now,
                           name_suffix)
    run_together(spark, list(queries.values()))


def read_silver(spark: SparkSession, silver_root: str, contract: TopicContract) -> DataFrame:
    """A silver folder read back in batch (through the sink's commit log)."""
    path = os.path.join(silver_root, contract.topic)
    if not storage.exists(spark, path):
        return spark.createDataFrame([], clean_messages_schema(spark, contract))
    return spark.read.parquet(path)


def clean_messages_schema(spark: SparkSession, contract: TopicContract) -> StructType:
    empty = spark.createDataFrame([], MESSAGE_SCHEMA)
    return clean_messages(empty, contract).schema


def rows_written(spark: SparkSession, silver_root: str,
                 contracts: Iterable[TopicContract]) -> DataFrame:
    """(topic, rows_written) for each topic's silver folder."""
    parts = [read_silver(spark, silver_root, c)
             .agg(F.count(F.lit(1)).alias("rows_written"))
             .select(F.lit(c.topic).alias("topic"), "rows_written")
             for c in contracts]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
