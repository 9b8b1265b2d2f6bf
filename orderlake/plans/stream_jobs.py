"""Streaming jobs over the message log of a table folder.

The log (``topic_messages``) is read as a file stream of message envelopes, so
each job runs the same code it would run against a Kafka subscription.  Every
run writes under a fresh folder below the session's checkpoint root and returns
what it wrote, read back in batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderlake.contracts import (ALL_CONTRACTS, BY_TOPIC, CUSTOMERS, EVENT_CONTRACTS, ORDER_ITEMS,
                                 ORDERS, PRODUCTS, REFERENCE_CONTRACTS, SELLERS, TopicContract)
from orderlake.operators import payloads, recounts
from orderlake.operators.cleaning import clean_messages
from orderlake.plans.silver import silver_table
from orderlake.session import new_run_dir, use_utc
from orderlake.sources import sinks, storage
from orderlake.sources.tables import MESSAGE_LOG, read_messages, table_path
from orderlake.streaming import incremental, ingest, stateful


def message_source(spark: SparkSession, folder: str, **options) -> DataFrame:
    """The folder's message log as a stream of envelopes.

    The log is either one Parquet file (streamed through its folder with a
    file-name filter, since a file stream reads folders) or a folder of them.
    """
    use_utc(spark)
    path = table_path(spark, folder, MESSAGE_LOG)
    if storage.is_file(spark, path):
        parent, name = path.rsplit("/", 1)
        return ingest.message_stream(spark, parent, glob=name, **options)
    return ingest.message_stream(spark, path, **options)


def ingest_message_log(spark: SparkSession, folder: str, run: str,
                       contracts: tuple[TopicContract, ...] = ALL_CONTRACTS) -> str:
    """Stream the folder's whole log into silver tables under ``run``; their folder."""
    silver = os.path.join(run, "silver")
    ingest.ingest_topics(spark, lambda _: message_source(spark, folder), contracts, silver,
                         os.path.join(run, "checkpoints"), name_suffix=f"_{os.path.basename(run)}")
    return silver


def _ingest(spark: SparkSession, folder: str, topics: tuple[str, ...], name: str):
    contracts = tuple(BY_TOPIC[t] for t in topics)
    return ingest_message_log(spark, folder, new_run_dir(spark, name), contracts), contracts


def _clean_topic_messages(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    silver, contracts = _ingest(spark, folder, (topic,), f"clean_{topic}_messages")
    return ingest.read_silver(spark, silver, contracts[0])


def clean_order_messages(spark: SparkSession, folder: str) -> DataFrame:
    return _clean_topic_messages(spark, folder, "orders")


def clean_item_messages(spark: SparkSession, folder: str) -> DataFrame:
    return _clean_topic_messages(spark, folder, "order_items")


def clean_payment_messages(spark: SparkSession, folder: str) -> DataFrame:
    return _clean_topic_messages(spark, folder, "order_payments")


def clean_customer_messages(spark: SparkSession, folder: str) -> DataFrame:
    return _clean_topic_messages(spark, folder, "customers")


def clean_product_messages(spark: SparkSession, folder: str) -> DataFrame:
    return _clean_topic_messages(spark, folder, "products")


def clean_seller_messages(spark: SparkSession, folder: str) -> DataFrame:
    return _clean_topic_messages(spark, folder, "sellers")


def ingest_order_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, lines and payments streamed together into three silver tables."""
    silver, contracts = _ingest(spark, folder, tuple(c.topic for c in EVENT_CONTRACTS),
                                "ingest_order_topics")
    return ingest.rows_written(spark, silver, contracts)


def ingest_reference_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, products and sellers streamed together into three silver tables."""
    silver, contracts = _ingest(spark, folder, tuple(c.topic for c in REFERENCE_CONTRACTS),
                                "ingest_reference_topics")
    return ingest.rows_written(spark, silver, contracts)


def quarantine_rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every message cleaning drops, appended with its reason to a quarantine folder."""
    run = new_run_dir(spark, "quarantine")
    out, ck = os.path.join(run, "quarantine"), os.path.join(run, "checkpoints", "quarantine")
    query = ingest.start_silver_stream(payloads.quarantine(message_source(spark, folder)),
                                       out, ck, f"quarantine_{os.path.basename(run)}")
    query.awaitTermination()
    return spark.read.parquet(out)


# Batch diagnostics of the message log.
def parse_topic_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.parse_topic_payloads(read_messages(spark, folder))


def payload_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.payload_schema_drift(read_messages(spark, folder))


def republished_message_report(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.republished_message_report(read_messages(spark, folder))


def topic_partition_summary(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.topic_partition_summary(read_messages(spark, folder))


def orders_behind_watermark(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.orders_behind_watermark(read_messages(spark, folder))


def revenue_double_counting_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return recounts.revenue_double_counting_by_state(read_messages(spark, folder))


def message_rows_of_topic(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """Batch view of one topic's cleaned messages (for checks against streams)."""
    return clean_messages(read_messages(spark, folder), BY_TOPIC[topic])


# Stateful streaming jobs.
def _run(spark: SparkSession, name: str) -> tuple[str, str]:
    run = new_run_dir(spark, name)
    return run, f"{name}_{os.path.basename(run)}"


def deduplicate_order_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each order id once in silver: its first message in log order."""
    run, name = _run(spark, "dedup_orders")
    return stateful.deduplicate_stream(message_source(spark, folder), ORDERS, "order_id",
                                       os.path.join(run, "silver", "orders"),
                                       os.path.join(run, "checkpoints", "orders"), name)


def customer_address_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each customer's record with the time span it was valid."""
    run, name = _run(spark, "customer_history")
    return stateful.history_stream(message_source(spark, folder), CUSTOMERS, "customer_id",
                                   os.path.join(run, "history"),
                                   os.path.join(run, "checkpoints", "customers"), name)


def _upsert(spark: SparkSession, folder: str, contract, key: str,
            base: DataFrame | None) -> DataFrame:
    run, name = _run(spark, f"upsert_{contract.topic}")
    table = stateful.upsert_stream(message_source(spark, folder), contract, key,
                                   os.path.join(run, "table"),
                                   os.path.join(run, "checkpoints", contract.topic), name, base)
    return table.read().select(*contract.columns)


def upsert_customer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return _upsert(spark, folder, CUSTOMERS, "customer_id", None)


def upsert_product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    base = silver_table(spark, folder, "products").dropDuplicates()
    return _upsert(spark, folder, PRODUCTS, "product_id", base)


def upsert_seller_registry(spark: SparkSession, folder: str) -> DataFrame:
    return _upsert(spark, folder, SELLERS, "seller_id", silver_table(spark, folder, "sellers"))


def hourly_order_volume_stream(spark: SparkSession, folder: str) -> DataFrame:
    run, name = _run(spark, "hourly_orders")
    table = stateful.hourly_order_volume(message_source(spark, folder), ORDERS,
                                         os.path.join(run, "state"),
                                         os.path.join(run, "windows"),
                                         os.path.join(run, "checkpoints", "orders"), name)
    return table.read()


def watermarked_order_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly order counts emitted once final under the 1-hour watermark."""
    run, name = _run(spark, "watermarked_windows")
    orders = clean_messages(message_source(spark, folder), ORDERS)
    out = os.path.join(run, "windows")
    query = (stateful.watermarked_hourly_windows(orders).writeStream.format("parquet")
             .outputMode("append").option("checkpointLocation",
                                          os.path.join(run, "checkpoints", "windows"))
             .queryName(name).trigger(availableNow=True).start(out))
    query.awaitTermination()
    return spark.read.parquet(out)


def stream_delivery_sla_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """The delivery KPI kept current over the live order and customer messages.

    Orders and customers are joined stream to stream (state kept in the
    checkpoint), each micro-batch's new pairs are folded into per-state
    partials, and the gold table is rewritten from the partials.
    """
    run, name = _run(spark, "stream_delivery_kpi")
    partials = stateful.Ledger(spark, os.path.join(run, "state", "partials"),
                               incremental.SLA_PARTIAL_SCHEMA)
    gold = os.path.join(run, "gold", "kpi_delivery_sla_by_state")
    pairs = incremental.delivery_pair_stream(
        clean_messages(message_source(spark, folder), ORDERS),
        clean_messages(message_source(spark, folder), CUSTOMERS))

    def handle(batch: DataFrame, batch_id: int) -> None:
        partials.write(incremental.delivery_partials(batch), batch_id)
        sinks.write_parquet(incremental.delivery_kpi_from_partials(partials.read()), gold)

    stateful.run_batches(pairs, handle, os.path.join(run, "checkpoints", "kpi"), name)
    return spark.read.parquet(gold)


def stream_revenue_by_state_category(spark: SparkSession, folder: str) -> DataFrame:
    """The revenue KPI kept current over the live feed, with the product catalog.

    Lines, orders and customers are joined stream to stream, so a line whose
    order or customer arrives in a later micro-batch pairs when it arrives; the
    new pairs are folded into order-grain partials and the gold table is
    rewritten from them.
    """
    run, name = _run(spark, "stream_revenue_kpi")
    partials = stateful.Ledger(spark, os.path.join(run, "state", "partials"),
                               incremental.CATEGORY_PARTIAL_SCHEMA)
    gold = os.path.join(run, "gold", "kpi_revenue_by_state_category")
    pairs = incremental.revenue_pair_stream(
        clean_messages(message_source(spark, folder), ORDER_ITEMS),
        clean_messages(message_source(spark, folder), ORDERS),
        clean_messages(message_source(spark, folder), CUSTOMERS),
        silver_table(spark, folder, "products"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        partials.write(incremental.revenue_partials(batch), batch_id)
        sinks.write_parquet(incremental.revenue_kpi_from_partials(partials.read()), gold)

    stateful.run_batches(pairs, handle, os.path.join(run, "checkpoints", "kpi"), name)
    return spark.read.parquet(gold)


HEAVY_COUNTERS = 2000
HEAVY_SHARE = 0.01


def heavy_sellers_in_line_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers holding at least 1% of streamed lines, from a bounded summary."""
    run, name = _run(spark, "heavy_sellers")
    summary, lines = stateful.heavy_hitters(message_source(spark, folder), ORDER_ITEMS,
                                            "seller_id", os.path.join(run, "state"),
                                            os.path.join(run, "checkpoints", "lines"), name,
                                            HEAVY_COUNTERS)
    return stateful.report_heavy_hitters(summary.read(), lines.read(), HEAVY_SHARE,
                                         HEAVY_COUNTERS)
