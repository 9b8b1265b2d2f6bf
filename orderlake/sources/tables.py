"""Readers for the raw export tables and the message log.

A table folder holds one Parquet dataset per raw table, named after the table
(``shop_orders``, ``order_items``, ...).  Any Hadoop URI works.  Reads are plain
``spark.read.parquet`` so filters and column pruning reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.session import use_utc
from orderlake.sources import storage

RAW_TABLES = ("shop_orders", "order_items", "order_payments", "customers",
              "products", "sellers")
MESSAGE_LOG = "topic_messages"


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Path of one table inside a table folder: ``<folder>/<name>.parquet`` (a file
    or a folder), else ``<folder>/<name>``; checked on the folder's file system."""
    base = folder.rstrip("/")
    direct = f"{base}/{name}.parquet"
    if storage.exists(spark, direct):
        return direct
    return f"{base}/{name}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table; the session is pinned to UTC first."""
    use_utc(spark)
    return spark.read.parquet(table_path(spark, folder, name))


def read_raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All six raw export tables, keyed by table name."""
    return {name: read_table(spark, folder, name) for name in RAW_TABLES}


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The message log: key, value, topic, partition, offset, timestamp."""
    return read_table(spark, folder, MESSAGE_LOG)
