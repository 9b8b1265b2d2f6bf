"""Stateful streams over several micro-batches that hold late, repeated and out-of-order messages."""

import json
import os
import random
from datetime import datetime, timedelta, timezone
from itertools import groupby

import pytest

from orderlake.contracts import CUSTOMERS, ORDER_ITEMS, ORDERS
from orderlake.sources import storage
from orderlake.streaming import ingest, stateful
from orderlake.streaming.ingest import MESSAGE_SCHEMA

START = datetime(2018, 1, 1, tzinfo=timezone.utc)


def made_up_messages(topic, fields, seed, n=240):
    """(position, record) of ``n`` messages; some records repeat, positions are dealt at random."""
    rng = random.Random(seed)
    return [((START + timedelta(seconds=rng.randrange(40)), rng.randrange(2), i),
             {name: f"{name[:8]}{rng.randrange(size)}" for name, size in fields.items()}) for i in range(n)]


def stream_of(spark, folder, topic, messages, batches=4):
    """The messages in random order, one file and so one micro-batch at a time."""
    rng = random.Random(1)
    order = rng.sample(messages, len(messages))
    for i in range(batches):
        rows = [(None, json.dumps(record).encode(), topic, partition, offset, at)
                for (at, partition, offset), record in order[i::batches]]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return ingest.message_stream(spark, folder, max_files_per_trigger=1)


@pytest.fixture
def places(tmp_path):
    return lambda name: str(tmp_path / name)


def test_first_message_counts_though_it_arrives_late(spark, places):
    messages = made_up_messages("orders", {"order_id": 30, "customer_id": 99}, 1)
    got = stateful.deduplicate_stream(stream_of(spark, places("log"), "orders", messages), ORDERS, "order_id",
                                      places("silver"), places("checkpoint"), f"dedup_{places('x')}")
    want = {}
    for _, record in sorted(messages, key=lambda m: m[0]):
        want.setdefault(record["order_id"], record["customer_id"])
    assert sorted((r.order_id, r.customer_id) for r in got.collect()) == sorted(want.items())
    assert len(storage.list_names(spark, places("silver"))) >= 3


def plain_history(messages, fields):
    rows = []
    by_id = sorted(messages, key=lambda m: (m[1]["customer_id"], m[0]))
    for _, group in groupby(by_id, key=lambda m: m[1]["customer_id"]):
        versions = [next(same) for _, same in groupby(group, key=lambda m: tuple(m[1].get(f) for f in fields))]
        for i, (position, record) in enumerate(versions):
            until = versions[i + 1][0][0] if i + 1 < len(versions) else None
            rows.append((*[record.get(f) for f in fields], i + 1, position[0], until, until is None))
    return rows


@pytest.mark.parametrize("batches", [1, 4])
def test_history_is_the_same_however_messages_arrive(spark, places, batches):
    messages = made_up_messages("customers", {"customer_id": 12, "customer_city": 2}, 2)
    # One address, another and the first again are three versions.
    messages += [((START + timedelta(seconds=s), 0, 900 + s), {"customer_id": "moved", "customer_city": city})
                 for s, city in enumerate("AABBA")]
    got = stateful.history_stream(stream_of(spark, places("log"), "customers", messages, batches), CUSTOMERS, "customer_id",
                                  places("table"), places("checkpoint"), f"history_{places('x')}", buckets=4)
    rows = [(*r[:-3], *[t and t.replace(tzinfo=timezone.utc) for t in r[-3:-1]], r[-1]) for r in got.collect()]
    want = plain_history(messages, CUSTOMERS.columns)
    assert sorted(rows, key=str) == sorted(want, key=str)
    assert sum(r[0] == "moved" for r in rows) == 3
    # Nothing is left of the copies that merges have staged.
    assert storage.list_names(spark, os.path.join(places("table"), "_staging")) == []


def test_a_batch_merged_twice_changes_nothing(spark, places):
    messages = made_up_messages("customers", {"customer_id": 5, "customer_city": 3}, 3, n=60)
    stream = stream_of(spark, places("log"), "customers", messages)
    first, again = (stateful.history_stream(stream, CUSTOMERS, "customer_id", places("table"), places(f"checkpoint{i}"),
                                            f"again{i}_{places('x')}", buckets=4).collect() for i in range(2))
    assert sorted(first) == sorted(again)


def test_the_latest_message_wins_in_any_order(spark, places):
    messages = made_up_messages("customers", {"customer_id": 30, "customer_city": 50}, 4)
    table = stateful.upsert_stream(stream_of(spark, places("log"), "customers", messages), CUSTOMERS, "customer_id",
                                   places("table"), places("checkpoint"), f"upsert_{places('x')}", buckets=4)
    want = {r["customer_id"]: r["customer_city"] for _, r in sorted(messages, key=lambda m: m[0])}
    assert {r.customer_id: r.customer_city for r in table.read().collect()} == want


def test_the_summary_of_heavy_keys_stays_small(spark, places):
    fields = {"order_id": 90, "product_id": 9, "seller_id": 40}
    messages = made_up_messages("order_items", fields, 5)
    messages += [((START, 0, 1000 + i), {"order_id": "o", "product_id": "p", "seller_id": "hot"}) for i in range(100)]
    summary, lines = stateful.heavy_hitters(stream_of(spark, places("log"), "order_items", messages, 6), ORDER_ITEMS,
                                            "seller_id", places("state"), places("checkpoint"), f"heavy_{places('x')}", counters=10)
    counts = {r.seller_id: r["count"] for r in summary.read().collect()}
    assert len(counts) <= 10 and 100 - len(messages) / 11 <= counts["hot"] <= 100
    assert [r.lines for r in lines.read().collect()] == [len(messages)]
    assert all(len(storage.list_names(spark, os.path.join(places("state"), part))) <= 2 for part in ("summary", "lines"))
