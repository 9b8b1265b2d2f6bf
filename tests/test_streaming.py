"""Streaming jobs equal their batch definitions and survive restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from orderlake.contracts import ORDERS, PRODUCTS
from orderlake.plans import jobs, stream_jobs
from orderlake.sources.tables import read_messages
from orderlake.streaming import ingest


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_cleaning_equals_batch(spark, sf01):
    _same(stream_jobs.clean_order_messages(spark, sf01),
          stream_jobs.message_rows_of_topic(spark, sf01, "orders"))


def test_restart_writes_each_message_once_and_guard_refuses_new_checkpoint(spark, sf01):
    run = tempfile.mkdtemp(prefix="resume-", dir="/tmp")
    landing, silver = os.path.join(run, "log"), os.path.join(run, "silver")
    log = read_messages(spark, sf01)
    cut = log.agg(F.percentile(F.unix_micros("timestamp"), 0.5)).first()[0]
    early = F.unix_micros("timestamp") <= F.lit(cut)
    log.where(early).write.parquet(os.path.join(landing, "part=1"))

    def run_once(checkpoints):
        stream = (spark.readStream.schema(ingest.MESSAGE_SCHEMA)
                  .option("recursiveFileLookup", "true").parquet(landing))
        ingest.ingest_topics(spark, lambda _: stream, [ORDERS], silver, checkpoints,
                             name_suffix=f"_{os.path.basename(run)}")

    run_once(os.path.join(run, "ck"))
    log.where(~early).write.parquet(os.path.join(landing, "part=2"))
    run_once(os.path.join(run, "ck"))
    run_once(os.path.join(run, "ck"))
    _same(ingest.read_silver(spark, silver, ORDERS),
          stream_jobs.message_rows_of_topic(spark, sf01, "orders"))
    with pytest.raises(RuntimeError):
        run_once(os.path.join(run, "fresh"))


def test_deduplicated_orders_are_first_in_log_order(spark, sf01):
    got = stream_jobs.deduplicate_order_messages(spark, sf01)
    rows = stream_jobs.message_rows_of_topic(spark, sf01, "orders")
    assert got.count() == rows.select("order_id").distinct().count()
    assert got.exceptAll(rows).count() == 0


def test_upserted_products_follow_latest_message(spark, sf01):
    got = stream_jobs.upsert_product_catalog(spark, sf01)
    log = read_messages(spark, sf01)
    updates = stream_jobs.clean_messages(log, PRODUCTS, keep=("timestamp", "partition",
                                                               "offset")).collect()
    latest = {}
    for r in sorted(updates, key=lambda r: (r.timestamp, r.partition, r.offset)):
        latest[r.product_id] = r
    by_id = {}
    for r in got.collect():
        by_id.setdefault(r.product_id, []).append(r)
    for pid, r in latest.items():
        assert len(by_id[pid]) == 1
        assert by_id[pid][0].product_category_name == r.product_category_name
    base_ids = {r.product_id for r in jobs.clean_products(spark, sf01).collect()}
    assert set(by_id) == base_ids | set(latest)


def test_hourly_windows_match_batch_counts(spark, sf01):
    got = stream_jobs.hourly_order_volume_stream(spark, sf01)
    rows = stream_jobs.message_rows_of_topic(spark, sf01, "orders").where(
        F.col("order_purchase_timestamp").isNotNull())
    want = (rows.groupBy(F.date_trunc("hour", "order_purchase_timestamp").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("order_messages"),
                 F.count_distinct("order_id").alias("distinct_orders"),
                 F.count_if(F.col("order_status") == "canceled").alias("canceled_orders")))
    _same(got.select("window_start", "order_messages", "distinct_orders", "canceled_orders"),
          want)


def test_heavy_sellers_within_bounds(spark, sf01):
    got = {r.seller_id: r.estimated_lines
           for r in stream_jobs.heavy_sellers_in_line_stream(spark, sf01).collect()}
    lines = stream_jobs.message_rows_of_topic(spark, sf01, "order_items")
    n = lines.count()
    exact = {r.seller_id: r["count"] for r in lines.groupBy("seller_id").count().collect()}
    for seller, c in exact.items():
        if c >= 0.01 * n:
            assert seller in got
        if c < 0.009 * n:
            assert seller not in got
    for seller, e in got.items():
        assert abs(e - exact[seller]) <= 0.001 * n


def _latest_by(rows, key):
    latest = {}
    for r in sorted(rows, key=lambda r: (r.timestamp, r.partition, r.offset)):
        latest[getattr(r, key)] = r
    return latest


def test_customer_dimension_keeps_latest_version(spark, sf01):
    from orderlake.contracts import CUSTOMERS
    got = {r.customer_id: tuple(r) for r in stream_jobs.upsert_customer_dimension(spark, sf01)
           .collect()}
    log = read_messages(spark, sf01)
    rows = stream_jobs.clean_messages(log, CUSTOMERS, keep=("timestamp", "partition",
                                                             "offset")).collect()
    want = {k: tuple(getattr(r, c) for c in CUSTOMERS.columns)
            for k, r in _latest_by(rows, "customer_id").items()}
    assert got == want


def test_seller_registry_merges_base_and_updates(spark, sf01):
    from orderlake.contracts import SELLERS
    got = {r.seller_id: tuple(r) for r in stream_jobs.upsert_seller_registry(spark, sf01)
           .collect()}
    log = read_messages(spark, sf01)
    rows = stream_jobs.clean_messages(log, SELLERS, keep=("timestamp", "partition",
                                                           "offset")).collect()
    want = {r.seller_id: tuple(r) for r in jobs.clean_sellers(spark, sf01).collect()}
    for k, r in _latest_by(rows, "seller_id").items():
        want[k] = tuple(getattr(r, c) for c in SELLERS.columns)
    assert got == want


def test_watermarked_windows_never_exceed_full_counts(spark, sf01):
    got = stream_jobs.watermarked_order_windows(spark, sf01).collect()
    rows = stream_jobs.message_rows_of_topic(spark, sf01, "orders").where(
        F.col("order_purchase_timestamp").isNotNull())
    full = {r.w: r.n for r in rows.groupBy(F.date_trunc("hour", "order_purchase_timestamp")
                                           .alias("w")).agg(F.count(F.lit(1)).alias("n"))
            .collect()}
    assert got
    for r in got:
        assert r.window_end > r.window_start
        assert 0 < r.order_messages <= full[r.window_start]


def test_quarantine_reasons_on_made_up_messages(spark):
    from orderlake.operators import payloads
    from orderlake.streaming.ingest import MESSAGE_SCHEMA
    # made-up messages for the test
    rows = [(None, None, "orders", 0, 0, None),
            (None, b"", "orders", 0, 1, None),
            (None, b"[1, 2]", "orders", 0, 2, None),
            (None, b'{"order_id": "a"', "orders", 0, 3, None),
            (None, b'{"Order_Id": "a", "customer_id": "c"}', "orders", 0, 4, None),
            (None, b'{"order_id": "a", "customer_id": "c"}', "orders", 0, 5, None),
            (None, b'{"x": 1}', "coupons", 0, 6, None)]
    log = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    got = {r.offset: r.reason for r in payloads.quarantine(log).collect()}
    assert got == {0: "null_value", 1: "null_value", 2: "unparseable", 3: "unparseable",
                   4: "missing_required", 6: "unknown_topic"}


def test_one_failing_query_stops_the_group(spark):
    run = tempfile.mkdtemp(prefix="group-", dir="/tmp")

    def fail(batch, batch_id):
        if batch_id >= 1:
            raise ValueError("made-up failure for the test")

    rate = spark.readStream.format("rate").option("rowsPerSecond", 5).load()
    failing = (rate.writeStream.foreachBatch(fail)
               .option("checkpointLocation", os.path.join(run, "a")).queryName("failing_a")
               .trigger(processingTime="200 milliseconds").start())
    steady = (rate.writeStream.format("noop")
              .option("checkpointLocation", os.path.join(run, "b")).queryName("steady_b")
              .trigger(processingTime="200 milliseconds").start())
    with pytest.raises(RuntimeError):
        ingest.run_together(spark, [failing, steady])
    assert not steady.isActive and not failing.isActive
