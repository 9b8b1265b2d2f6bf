"""Erasure of persons from the stored silver tables, with all that hangs on them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.sources import storage

# A table's rows go before the rows that lead to them, so a run that breaks off leaves the
# links that the next run needs.
ORDER = ("order_items", "order_payments", "orders", "customers")


def _linked(keys: DataFrame, key: str) -> DataFrame:
    """Distinct keys that link; a blank or null one links nothing."""
    return keys.select(key).where(F.col(key) != "").distinct()


class StoredTable:
    """A Parquet folder whose rows are replaced as a whole, in two steps that can be resumed.

    The kept rows are first written to ``<folder>.kept`` and then take the place of the
    table.  Where a run broke off between the two, ``finish`` completes the second.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.kept = f"{self.folder}.kept"
        self.done = os.path.join(self.kept, "_replaced")
        if storage.has_children(spark, os.path.join(self.folder, "_spark_metadata")):
            raise ValueError(f"{folder} belongs to a stream; compact it into a table of its own first")

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.folder)

    def finish(self) -> None:
        if storage.exists(self.spark, os.path.join(self.kept, "_SUCCESS")) and not storage.exists(self.spark, self.done):
            self._replace()

    def keep(self, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(self.kept)
        self._replace()

    def _replace(self) -> None:
        self.spark.read.parquet(self.kept).write.mode("overwrite").parquet(self.folder)
        storage.mark(self.spark, self.done)


def erase_persons(spark: SparkSession, folders: dict[str, str], persons: DataFrame) -> DataFrame:
    """Remove persons with their customer records, orders, lines and payments.

    ``folders`` has the silver tables orders, customers, order_items and order_payments;
    ``persons`` a column customer_unique_id.  Returns (table, rows_before, rows_erased,
    rows_after) as counted in this run.  No stream may write to the tables meanwhile.  A run
    that breaks off can be repeated and ends in the same tables; without rows to erase, a
    table stays as it is.
    """
    tables = {name: StoredTable(spark, folders[name]) for name in ORDER}
    for table in tables.values():
        table.finish()
    gone = tables["customers"].read().join(_linked(persons, "customer_unique_id"), "customer_unique_id", "left_semi")
    customers = storage.stored(_linked(gone, "customer_id"), "erased-customers")
    orders = storage.stored(_linked(tables["orders"].read().join(customers, "customer_id", "left_semi"), "order_id"),
                            "erased-orders")
    keys = {"order_items": (orders, "order_id"), "order_payments": (orders, "order_id"),
            "orders": (customers, "customer_id"),
            "customers": (storage.stored(_linked(persons, "customer_unique_id"), "erased-persons"), "customer_unique_id")}
    counts = []
    for name in ORDER:
        table, (erased, key) = tables[name], keys[name]
        rows = table.read()
        before = rows.count()
        removed = rows.join(erased, key, "left_semi").count()
        if removed:
            table.keep(rows.join(erased, key, "left_anti").select(*rows.columns))
        counts.append((name, before, removed, table.read().count()))
    return spark.createDataFrame(counts, "table string, rows_before long, rows_erased long, rows_after long")


def store_tables(tables: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Write silver tables under ``root``; their folders by name."""
    folders = {name: os.path.join(root, name) for name in tables}
    for name, table in tables.items():
        table.write.parquet(folders[name])
    return folders
