"""Message-log parsing, quarantine and diagnostics."""

from pyspark.sql import functions as F

from orderlake.contracts import ALL_CONTRACTS
from orderlake.operators import payloads
from orderlake.operators.cleaning import clean_messages
from orderlake.sources.tables import read_messages
from orderlake.streaming.ingest import MESSAGE_SCHEMA


def _log(spark, values, topic="order_items"):
    rows = [(None, v.encode() if v is not None else None, topic, 0, i, None)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_parse_keeps_number_literals_and_case(spark):
    # made-up payloads for the test
    log = _log(spark, ['{"order_id": "a", "price": 12.50, "Seller_Id": "x", "freight_value": '
                       '{"n": 1}}', '[{"order_id": "b"}]', '{"order_id": "c"', ""])
    rows = {(r.offset, r.field): r.text for r in payloads.parse_topic_payloads(log).collect()}
    assert rows[(0, "price")] == "12.50"
    assert rows[(0, "seller_id")] is None
    assert rows[(0, "freight_value")] == '{"n":1}'
    assert all(rows[(i, "order_id")] is None for i in (1, 2, 3))
    assert len(rows) == 4 * 7


def test_one_whole_object_is_a_payload(spark):
    # made-up and deliberately corrupted payloads for the test
    log = _log(spark, ['\n {"order_id": "a"} \n', '{"order_id": "a"} junk', '{"order_id": "a"}] junk',
                       '{"order_id": "a"}, {"order_id": "b"}', '{"order_id": "a", "order_id": "b"}',
                       '{"freight_value": {"price": 1, "b": 1.50, "a": "2"}, "price": 2.0}',
                       '{"order_id": 01}', "{'order_id': 'a'}", '{"order_id": "a: 5, \\"6\\"", "price": -1e5}', "null", "7",
                       '{"order_id": "a', '{1: 2}', None])
    rows = {(r.offset, r.field): r.text for r in payloads.parse_topic_payloads(log).collect()}
    ids = [rows[(i, "order_id")] for i in range(14)]
    assert ids == ["a", None, None, None, "b", None, None, None, 'a: 5, "6"', None, None, None, None, None]
    assert (rows[(5, "price")], rows[(8, "price")]) == ("2.0", "-1e5")
    assert rows[(5, "freight_value")] == '{"price":1,"b":1.50,"a":"2"}'
    reasons = {r.offset: r.reason for r in payloads.quarantine(log).collect()}
    assert {i for i, r in reasons.items() if r == "unparseable"} == {1, 2, 3, 6, 7, 9, 10, 11, 12}


def test_payloads_are_parsed_once_behind_the_key_filter(spark):
    plan = clean_messages(_log(spark, ["{}"]), ALL_CONTRACTS[0])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_quarantine_and_cleaning_account_for_every_message(spark, sf01):
    log = read_messages(spark, sf01)
    cleaned = sum(clean_messages(log, c).count() for c in ALL_CONTRACTS)
    quarantined = payloads.quarantine(log)
    assert cleaned + quarantined.count() == log.count()
    reasons = {r.reason for r in quarantined.select("reason").distinct().collect()}
    assert reasons <= {"null_value", "unparseable", "missing_required", "unknown_topic"}


def test_schema_drift_reports_wrong_case_fields(spark, sf01):
    drift = payloads.payload_schema_drift(read_messages(spark, sf01))
    fields = {(r.topic, r.field) for r in drift.collect()}
    known = {(c.topic, f) for c in ALL_CONTRACTS for f in c.columns}
    assert fields and not (fields & known)


def test_orders_behind_watermark_matches_brute_force(spark, sf01):
    log = read_messages(spark, sf01)
    late = {(r.partition, r.offset): r.lateness_seconds
            for r in payloads.orders_behind_watermark(log).collect()}
    cands = (payloads.order_candidates(log)
             .where(F.col("order_purchase_timestamp").isNotNull())
             .select("timestamp", "partition", "offset", "order_purchase_timestamp")
             .orderBy("timestamp", "partition", "offset").collect())
    best, want = None, {}
    for r in cands:
        t = r.order_purchase_timestamp
        if best is not None and (best - t).total_seconds() > 3600:
            want[(r.partition, r.offset)] = int((best - t).total_seconds())
        best = t if best is None or t > best else best
    assert late == want
