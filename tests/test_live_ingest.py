"""Ingestion from a growing log, gold from what it stored, and both as applications."""

import os

import pytest
from pyspark.sql import functions as F

from orderlake.contracts import ALL_CONTRACTS, ORDER_PAYMENTS
from orderlake.operators.cleaning import clean_messages
from orderlake.sources.tables import read_messages
from orderlake.streaming import ingest


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _deliver(messages, log):
    messages.write.mode("append").partitionBy("topic").parquet(log)


def _assert_silver_equals_batch(spark, silver, messages):
    for contract in ALL_CONTRACTS:
        _same(ingest.read_silver(spark, silver, contract), clean_messages(messages, contract))


@pytest.mark.parametrize("failing_part", [0, 1])
def test_group_resumes_without_loss_wherever_a_stream_failed(spark, sf001, tmp_path, failing_part):
    log, silver, checkpoints = (str(tmp_path / n) for n in ("log", "silver", "checkpoints"))
    messages = read_messages(spark, sf001)
    part = F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(3))
    for contract in ALL_CONTRACTS:
        os.makedirs(f"{log}/topic={contract.topic}")

    def start(run):
        return ingest.start_topics(lambda c: ingest.topic_stream(spark, c.topic, log), ALL_CONTRACTS, silver, checkpoints,
                                   name_suffix=f"_{run}_{failing_part}_{os.path.basename(tmp_path)}")

    queries = start("first")
    for i in range(failing_part):
        _deliver(messages.where(part == i), log)
        for query in queries.values():
            query.processAllAvailable()
    # Made up for the test: a payment file that broke off on its way.
    damaged = tmp_path / "log" / f"topic={ORDER_PAYMENTS.topic}" / "late.parquet"
    damaged.write_bytes(b"PAR1")
    with pytest.raises(ingest.GroupFailed, match=ORDER_PAYMENTS.topic) as failure:
        ingest.run_together(spark, list(queries.values()))
    assert not any(q.isActive for q in queries.values())
    assert {topic: failure.value.ends[q.name] for topic, q in queries.items()} == {
        c.topic: "failed" if c is ORDER_PAYMENTS else "stopped" for c in ALL_CONTRACTS}

    # The whole file takes the place of the broken one; it repeats no other message.
    whole = messages.where((part == 2) & (F.col("topic") == ORDER_PAYMENTS.topic))
    whole.drop("topic").coalesce(1).write.parquet(str(tmp_path / "whole"))
    os.replace(next((tmp_path / "whole").glob("part-*.parquet")), damaged)
    queries = start("second")
    _deliver(messages.where((part >= failing_part) & ~((part == 2) & (F.col("topic") == ORDER_PAYMENTS.topic))), log)
    ingest.stop_when_consumed(queries)
    _assert_silver_equals_batch(spark, silver, messages)
