"""Stateful streaming over the message log.

Each job is one streaming query whose ``foreachBatch`` step merges the batch
into checkpointed state (see :mod:`orderlake.streaming.ledger`).  Work per batch
is proportional to the batch plus the state it must consult, and a restart from
the checkpoint replays at most the last batch, which overwrites its own output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

from orderlake.contracts import CANCELED, TopicContract
from orderlake.operators.cleaning import clean_messages
from orderlake.streaming.ledger import (BucketedTable, DayLedger, Ledger, VersionedTable,
                                       position_struct)

POSITION = ("timestamp", "partition", "offset")


def positioned_schema(spark: SparkSession, contract: TopicContract) -> StructType:
    from orderlake.streaming.ingest import MESSAGE_SCHEMA
    empty = spark.createDataFrame([], MESSAGE_SCHEMA)
    return clean_messages(empty, contract, keep=POSITION).schema


def positioned_rows(messages: DataFrame, contract: TopicContract) -> DataFrame:
    """Cleaned rows of one topic with their message position."""
    return clean_messages(messages, contract, keep=POSITION)


def run_batches(stream: DataFrame, handler, checkpoint: str, name: str,
                available_now: bool = True, output_mode: str = "append"):
    """Run ``handler(batch_df, batch_id)`` for each micro-batch of ``stream``.

    The batch is kept while the handler runs, so several actions parse it once.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    writer = (stream.writeStream.foreachBatch(handle).outputMode(output_mode)
              .option("checkpointLocation", checkpoint).queryName(name))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def first_per_key(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The row that comes first in message order for each key."""
    best = F.min_by(F.struct(*[F.col(c) for c in columns]), position_struct())
    return rows.groupBy(key).agg(best.alias("_row")).select("_row.*")


def last_per_key(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The row that comes last in message order for each key, with its position."""
    best = F.max_by(F.struct(*[F.col(c) for c in columns + list(POSITION)]), position_struct())
    return rows.groupBy(key).agg(best.alias("_row")).select("_row.*")


def deduplicate_stream(messages: DataFrame, contract: TopicContract, key: str,
                       silver: str, checkpoint: str, name: str) -> DataFrame:
    """Append each key's first message (in message order) to ``silver``; read it back.

    The state store keeps the first row so far of each key and nothing else.  A micro-batch
    appends the keys it has touched.  When an earlier message arrives late, its row is
    appended as a correction, and the reader takes the first of a key's rows.
    """
    spark = messages.sparkSession
    columns = list(contract.columns)
    out = Ledger(spark, silver, positioned_schema(spark, contract))
    row = F.struct(*columns, *POSITION)
    firsts = (positioned_rows(messages, contract).groupBy(F.col(key).alias("_key"))
              .agg(F.min_by(row, position_struct()).alias("_row")).select("_row.*"))
    run_batches(firsts, out.write, checkpoint, name, output_mode="update")
    return first_per_key(out.read(), key, columns)


def merge_stream(messages: DataFrame, contract: TopicContract, table: BucketedTable, merge,
                 checkpoint: str, name: str) -> None:
    """Merge each micro-batch into the buckets of ``table`` that hold its keys.

    ``merge(stored, new)`` gives the whole new content of those buckets.  A batch can be
    merged twice when a run ends between the merge and the checkpoint.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        if table.finish_swap(batch_id):
            return
        touched = sorted(r[0] for r in batch.select(table.bucket_of(table.key)).distinct().collect())
        if touched:
            table.replace_buckets(merge(table.read(touched), batch), touched, batch_id)

    run_batches(positioned_rows(messages, contract), handle, checkpoint, name)


def upsert_stream(messages: DataFrame, contract: TopicContract, key: str, table_root: str,
                  checkpoint: str, name: str, base: DataFrame | None = None,
                  buckets: int = 64) -> BucketedTable:
    """Merge a topic into a table keyed by ``key``: the latest message wins.

    Rows carry their message position, so a message replayed or arriving in a
    later batch never replaces a newer one.  ``base`` rows (no position) lose
    to any message for their key and are kept unchanged otherwise.  The table
    is bucketed by key and each micro-batch rewrites only the buckets its keys
    fall in.
    """
    spark = messages.sparkSession
    columns = list(contract.columns)
    schema = positioned_schema(spark, contract)
    table_schema = StructType([schema[c] for c in columns + list(POSITION)])
    table = BucketedTable(spark, table_root, table_schema, key, buckets)
    if base is not None and not table.finish_swap(-1) and not table.exists():
        initial = base.select(*columns, *[F.lit(None).cast(table_schema[c].dataType).alias(c)
                                          for c in POSITION])
        table.replace_buckets(initial, list(range(buckets)), -1)

    def merge(stored: DataFrame, new: DataFrame) -> DataFrame:
        latest = last_per_key(new, key, columns)
        untouched = stored.join(latest.select(key), key, "left_anti")
        contested = stored.join(latest.select(key), key, "left_semi").where(
            F.col("offset").isNotNull())
        return untouched.unionByName(last_per_key(contested.unionByName(latest), key, columns))

    merge_stream(messages, contract, table, merge, checkpoint, name)
    return table


HISTORY_FIELDS = (StructField("version", IntegerType()), StructField("opens", BooleanType()),
                  StructField("valid_to", TimestampType()))


def with_versions(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Positioned rows with the version they belong to.

    Consecutive equal rows of a key are one version; ``opens`` marks its first row and
    ``valid_to`` is when the next version opens.
    """
    in_order = Window.partitionBy(key).orderBy(*POSITION)
    backwards = (Window.partitionBy(key).orderBy(*[F.desc(c) for c in POSITION])
                 .rowsBetween(Window.unboundedPreceding, -1))
    record = F.struct(*columns)
    return (rows.withColumn("opens", ~record.eqNullSafe(F.lag(record).over(in_order)))
            .withColumn("version", F.count_if("opens").over(in_order).cast("int"))
            .withColumn("valid_to", F.last(F.when(F.col("opens"), F.col("timestamp")), True).over(backwards)))


def history_stream(messages: DataFrame, contract: TopicContract, key: str, table_root: str,
                   checkpoint: str, name: str, buckets: int = 64) -> DataFrame:
    """Keep every version of a topic's records with the time it was valid; read it back.

    The table holds each message's row, because a late message can split a version or join
    two.  A micro-batch derives the versions of its own keys anew and rewrites only their
    buckets.
    """
    spark = messages.sparkSession
    columns = list(contract.columns)
    schema = positioned_schema(spark, contract)
    stored_schema = StructType([schema[c] for c in columns + list(POSITION)] + list(HISTORY_FIELDS))
    table = BucketedTable(spark, table_root, stored_schema, key, buckets)

    def merge(stored: DataFrame, new: DataFrame) -> DataFrame:
        keys = new.select(key).distinct()
        known = stored.join(keys, key, "left_semi").select(*columns, *POSITION)
        rows = known.unionByName(new.select(*columns, *POSITION)).dropDuplicates(["partition", "offset"])
        return (stored.join(keys, key, "left_anti")
                .unionByName(with_versions(rows, key, columns)))

    merge_stream(messages, contract, table, merge, checkpoint, name)
    return (table.read().where("opens")
            .select(*columns, "version", F.col("timestamp").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


HOUR_STATE = StructType([
    StructField("window_start", TimestampType()),
    StructField("order_id", StringType()),
    StructField("rows", LongType()),
    StructField("canceled", LongType()),
    StructField("month", DateType()),
])


def hourly_order_volume(messages: DataFrame, contract: TopicContract, state_root: str,
                        result_root: str, checkpoint: str, name: str) -> VersionedTable:
    """Orders per one-hour event-time window, exact however late orders arrive.

    Each batch appends its per-(window, order) counts to a ledger partitioned by
    window month; the windows the batch touched are re-derived from their
    months' partitions only and merged into the previous version of the window
    table, so late rows correct their own window without a scan of the whole
    history.
    """
    spark = messages.sparkSession
    state = DayLedger(spark, state_root, HOUR_STATE, day="month")
    result_schema = StructType([
        StructField("window_start", TimestampType()), StructField("window_end", TimestampType()),
        StructField("order_messages", LongType()), StructField("distinct_orders", LongType()),
        StructField("canceled_orders", LongType())])
    result = VersionedTable(spark, result_root, result_schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("order_purchase_timestamp").isNotNull())
        window = F.date_trunc("hour", "order_purchase_timestamp")
        delta = (rows.groupBy(window.alias("window_start"), "order_id")
                 .agg(F.count(F.lit(1)).alias("rows"),
                      F.count_if(F.col("order_status") == F.lit(CANCELED)).alias("canceled"))
                 .withColumn("month", F.to_date(F.date_trunc("month", "window_start"))))
        state.write(delta, batch_id)
        months = [r["month"] for r in delta.select("month").distinct().collect()]
        touched = state.read(months, batch_id).join(
            delta.select("window_start").distinct(), "window_start", "left_semi")
        fresh = (touched.groupBy("window_start", "order_id")
                 .agg(F.sum("rows").alias("rows"), F.sum("canceled").alias("canceled"))
                 .groupBy("window_start")
                 .agg(F.sum("rows").cast("long").alias("order_messages"),
                      F.count(F.lit(1)).alias("distinct_orders"),
                      F.sum("canceled").cast("long").alias("canceled_orders"))
                 .withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 HOUR")))
        kept = result.read(before=batch_id).join(fresh.select("window_start"), "window_start",
                                                 "left_anti")
        result.write(kept.unionByName(fresh.select(*result_schema.fieldNames())), batch_id)

    run_batches(positioned_rows(messages, contract), handle, checkpoint, name)
    return result


def watermarked_hourly_windows(orders: DataFrame) -> DataFrame:
    """Final hourly counts in append mode: a window is emitted once the watermark
    (latest purchase time minus the topic's delay) passes its end, and orders
    arriving after their window closed are dropped by the state store."""
    window = F.window("order_purchase_timestamp", "1 hour")
    return (orders.where(F.col("order_purchase_timestamp").isNotNull())
            .groupBy(window.alias("w"))
            .agg(F.count(F.lit(1)).alias("order_messages"),
                 F.count_if(F.col("order_status") == F.lit(CANCELED)).alias("canceled_orders"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "order_messages", "canceled_orders"))


# Misra-Gries summary of seller line counts, mergeable across micro-batches.
HEAVY_STATE = StructType([StructField("seller_id", StringType()),
                          StructField("count", LongType())])
TOTAL_STATE = StructType([StructField("lines", LongType())])


def heavy_hitters(messages: DataFrame, contract: TopicContract, key: str, state_root: str,
                  checkpoint: str, name: str, counters: int = 2000) -> tuple:
    """Keep at most ``counters`` approximate counts of ``key`` across batches.

    Each batch is counted exactly (a distributed aggregate), merged with the
    stored summary, and reduced back to ``counters`` entries by subtracting the
    (counters+1)-th largest count (the mergeable Misra-Gries rule).  Every
    estimate undercounts by at most N / (counters + 1).
    """
    spark = messages.sparkSession
    summary = VersionedTable(spark, os.path.join(state_root, "summary"), HEAVY_STATE)
    total = VersionedTable(spark, os.path.join(state_root, "lines"), TOTAL_STATE)

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(F.col(key).alias("seller_id")).agg(
            F.count(F.lit(1)).alias("count"))
        lines = total.read(before=batch_id).unionByName(counts.select(F.col("count").alias("lines")))
        total.write(lines.agg(F.coalesce(F.sum("lines"), F.lit(0)).alias("lines")), batch_id)
        merged = (summary.read(before=batch_id).unionByName(counts)
                  .groupBy("seller_id").agg(F.sum("count").cast("long").alias("count")))
        cut = (merged.orderBy(F.col("count").desc()).limit(counters + 1)
               .agg(F.count(F.lit(1)).alias("n"), F.min("count").alias("c")).first())
        floor = int(cut["c"]) if cut["n"] > counters else 0
        reduced = (merged.withColumn("count", F.col("count") - F.lit(floor))
                   .where(F.col("count") > 0))
        summary.write(reduced, batch_id)

    run_batches(positioned_rows(messages, contract), handle, checkpoint, name)
    return summary, total


def report_heavy_hitters(summary: DataFrame, lines: DataFrame, threshold: float,
                         counters: int) -> DataFrame:
    """Sellers whose estimate clears ``threshold`` of all lines minus the error bound."""
    n = lines.agg(F.coalesce(F.sum("lines"), F.lit(0))).first()[0]
    cutoff = n * threshold - n / (counters + 1)
    return (summary.where(F.col("count") >= F.lit(cutoff))
            .select("seller_id", F.col("count").alias("estimated_lines"),
                    (F.col("count") / F.lit(max(n, 1)) * 100).cast(DoubleType())
                    .alias("share_percentage")))
