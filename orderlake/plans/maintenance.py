"""Table maintenance: month-partitioned orders and compaction of silver folders."""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans.silver import silver_table
from orderlake.session import new_run_dir
from orderlake.sources import storage

# Target size of one compacted Parquet file.
COMPACT_FILE_BYTES = 256 * 1024 * 1024


def write_orders_by_purchase_month(orders: DataFrame, path: str) -> None:
    """Replace ``path`` with the orders partitioned by purchase month ('yyyy-MM', UTC).

    Orders without a purchase time go to the default (NULL) partition.  Jobs
    that filter on purchase_month then read only the months they need.  Large months
    are written by several tasks.
    """
    month = F.date_format("order_purchase_timestamp", "yyyy-MM")
    (orders.withColumn("purchase_month", month)
     .hint("rebalance", F.col("purchase_month"))
     .write.mode("overwrite").partitionBy("purchase_month").parquet(path))


def partition_orders_by_purchase_month(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_dir(spark, "orders_by_month")
    path = os.path.join(run, "orders_by_month")
    write_orders_by_purchase_month(silver_table(spark, folder, "orders"), path)
    return (spark.read.parquet(path).groupBy("purchase_month")
            .agg(F.count(F.lit(1)).alias("rows")))


def compact(spark: SparkSession, source: str, target: str,
            file_bytes: int = COMPACT_FILE_BYTES) -> DataFrame:
    """Rewrite a Parquet folder into files of about ``file_bytes`` in a new folder.

    The source folder (and a streaming sink's commit log in it) is only read;
    reading through the log means uncommitted files are not copied.  Each task reads
    whole neighbouring files as they are stored, so no row is shuffled.
    """
    files = max(1, math.ceil(storage.total_bytes(spark, source) / file_bytes))
    spark.read.parquet(source).coalesce(files).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def compaction_report(spark: SparkSession, tables: dict[str, tuple[str, str]]) -> DataFrame:
    """(table_name, rows_before, rows_after) for source and compacted folders."""
    parts = []
    for name, (source, target) in tables.items():
        before = spark.read.parquet(source).agg(F.count(F.lit(1)).alias("rows_before"))
        after = spark.read.parquet(target).agg(F.count(F.lit(1)).alias("rows_after"))
        parts.append(before.select(F.lit(name).alias("table_name"), "rows_before")
                     .join(after.select(F.lit(name).alias("table_name"), "rows_after"),
                           "table_name"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _reference_sql():
    from orderlake.functions.sql_rules import CLEAN_TABLES_SQL
    from orderlake.contracts import ALL_CONTRACTS
    months = f"""{CLEAN_TABLES_SQL}
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month, count(*) AS rows
FROM clean_orders GROUP BY 1"""
    compacted = f"{CLEAN_TABLES_SQL}\n" + "\nUNION ALL\n".join(
        f"SELECT '{c.table}' AS table_name, count(*) AS rows_before, count(*) AS rows_after "
        f"FROM clean_{c.topic}" for c in ALL_CONTRACTS)
    return months, compacted


# Reference SQL (DuckDB): rows per purchase-month partition, and the row counts a
# compaction must keep.
ORDERS_BY_PURCHASE_MONTH_SQL, COMPACTION_COUNTS_SQL = _reference_sql()
