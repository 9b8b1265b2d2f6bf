"""Cleaning: raw text rows or topic messages to typed silver rows.

The order of steps follows the ingestion contract: decode the payload, parse it
against the topic's fixed schema, drop rows missing a required key, cast, and
declare the event-time watermark where the topic has one.  Every function takes
and returns a DataFrame and works on batch and streaming input alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from orderlake.contracts import (ALL_CONTRACTS, CUSTOMERS, ORDER_ITEMS, ORDER_PAYMENTS, ORDERS,
                                 PRODUCTS, SELLERS, TopicContract)
from orderlake.functions import sql_rules
from orderlake.functions.casts import lenient_double, lenient_int, lenient_timestamp
from orderlake.operators.payloads import topic_rows


def require_keys(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Drop a row when any required column is NULL; a blank "" stays."""
    return rows.dropna(how="any", subset=list(columns))


def cast_columns(rows: DataFrame, contract: TopicContract) -> DataFrame:
    """Cast timestamps, ints and doubles in place with the lenient rules."""
    casts: dict[str, Column] = {}
    for c in contract.timestamps:
        casts[c] = lenient_timestamp(c)
    for c in contract.ints:
        casts[c] = lenient_int(c)
    for c in contract.doubles:
        casts[c] = lenient_double(c)
    return rows.withColumns(casts) if casts else rows


def with_watermark(rows: DataFrame, contract: TopicContract) -> DataFrame:
    """Declare the topic's event-time watermark on a stream (no-op in batch)."""
    if rows.isStreaming and contract.watermark_column:
        return rows.withWatermark(contract.watermark_column, contract.watermark_delay)
    return rows


def clean_rows(raw: DataFrame, contract: TopicContract) -> DataFrame:
    """Text rows of a raw table to typed silver rows."""
    rows = raw.select(*contract.columns)
    return with_watermark(cast_columns(require_keys(rows, contract.required), contract),
                          contract)


def clean_messages(messages: DataFrame, contract: TopicContract,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Messages of one topic to typed silver rows (decode, parse, require, cast).

    ``keep`` names envelope columns (partition, offset, timestamp) to carry
    along, for jobs that need the message order.
    """
    rows = topic_rows(messages, contract, keep)
    return with_watermark(cast_columns(require_keys(rows, contract.required), contract),
                          contract)


def clean_orders(raw: DataFrame) -> DataFrame:
    return clean_rows(raw, ORDERS)


def clean_order_items(raw: DataFrame) -> DataFrame:
    return clean_rows(raw, ORDER_ITEMS)


def clean_order_payments(raw: DataFrame) -> DataFrame:
    return clean_rows(raw, ORDER_PAYMENTS)


def clean_customers(raw: DataFrame) -> DataFrame:
    return clean_rows(raw, CUSTOMERS)


def clean_products(raw: DataFrame) -> DataFrame:
    return clean_rows(raw, PRODUCTS)


def clean_sellers(raw: DataFrame) -> DataFrame:
    return clean_rows(raw, SELLERS)


# Reference SQL (DuckDB) for the cleaning rules, used by tests to check the
# DataFrame code: each raw table is a view under its own name and the CTEs give
# the cleaned tables as clean_<topic>.
CLEAN_TABLES_SQL = sql_rules.CLEAN_TABLES_SQL
sql_clean = sql_rules.sql_clean


def clean_table_sql(topic: str) -> str:
    """Reference SQL returning one cleaned table."""
    return f"{CLEAN_TABLES_SQL}\nSELECT * FROM clean_{topic}"
