"""Streams that fail half way: groups stop together, interrupted merges are completed."""

import pytest

from orderlake.contracts import ORDER_ITEMS, ORDERS
from orderlake.streaming.ingest import MESSAGE_SCHEMA, ingest_topics, message_stream
from orderlake.streaming.ledger import BucketedTable


def test_a_topic_that_cannot_start_stops_the_others(spark, tmp_path):
    log = str(tmp_path / "log")
    spark.createDataFrame([(None, b"{}", ORDERS.topic, 0, 0, None)], MESSAGE_SCHEMA).write.parquet(log)
    # An output that another checkpoint has written, which the second topic refuses.
    sink_log = tmp_path / "silver" / ORDER_ITEMS.topic / "_spark_metadata"
    sink_log.mkdir(parents=True)
    (sink_log / "0").write_text("v1")
    before = {q.id for q in spark.streams.active}
    with pytest.raises(RuntimeError, match="another checkpoint"):
        ingest_topics(spark, lambda _: message_stream(spark, log), [ORDERS, ORDER_ITEMS], str(tmp_path / "silver"),
                      str(tmp_path / "checkpoints"), available_now=False, name_suffix="_refused")
    assert {q.id for q in spark.streams.active} <= before


def test_replay_finishes_an_interrupted_swap(spark, tmp_path, monkeypatch):
    def rows(value):
        return spark.createDataFrame([(f"k{i}", value) for i in range(40)], "key string, value string")

    table = BucketedTable(spark, str(tmp_path / "table"), rows("a").schema, "key", buckets=4)
    table.replace_buckets(rows("old"), list(range(4)), 0)
    assert not table.finish_swap(0)

    def lost(staged):
        raise RuntimeError("executor lost")

    with monkeypatch.context() as patch:
        patch.setattr(table, "_swap_in", lost)
        with pytest.raises(RuntimeError, match="lost"):
            table.replace_buckets(rows("new"), list(range(4)), 1)
    assert {r["value"] for r in table.read().collect()} == {"old"}
    assert table.finish_swap(1) and not table.finish_swap(1)
    assert sorted(table.read().collect()) == sorted(rows("new").collect())
