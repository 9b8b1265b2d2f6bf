"""Headed UTF-8 CSV exports read as text rows, and folders of them routed to topics."""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.sources import storage

log = logging.getLogger(__name__)

EXPECTED_EXPORTS = 6


def _running(lines: DataFrame, amount: Column, name: str) -> DataFrame:
    """Adds the sum of ``amount`` over a file's lines up to and including each.

    Every block of a file adds up its own lines; a running sum over the blocks, which are
    few, says how each begins.
    """
    counted = lines.withColumn("_amount", amount)
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    begins = (counted.groupBy("file", "block").agg(F.sum("_amount").alias("_before"))
              .withColumn("_before", F.coalesce(F.sum("_before").over(earlier), F.lit(0))))
    within = Window.partitionBy("file", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return (counted.join(begins, ["file", "block"])
            .withColumn(name, F.col("_before") + F.sum("_amount").over(within)).drop("_amount", "_before"))


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files as text: file, record (from 1, the header) and value.

    A line break belongs to a cell when an odd number of quotes stands before it in the
    file.  So each file is read as lines by many tasks, and only lines that such a break has
    torn apart are brought together again.
    """
    meta = F.col("_metadata")
    # The id rises along each block, as a task reads its blocks one after another.
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(meta["file_path"].alias("file"), meta["file_block_start"].alias("block"),
                     F.monotonically_increasing_id().alias("at"), "value"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = _running(lines.withColumn("quotes", quotes), F.col("quotes"), "quotes_so_far")
    starts = (F.col("quotes_so_far") - F.col("quotes")) % 2 == 0
    lines = _running(lines.withColumn("starts", starts), F.col("starts").cast("long"), "record")
    whole = F.col("starts") & (F.col("quotes") % 2 == 0)
    torn = (lines.where(~whole).groupBy("file", "record")
            .agg(F.array_sort(F.collect_list(F.struct("block", "at", "value"))).alias("lines"))
            .select("file", "record", F.array_join("lines.value", "\n").alias("value")))
    return lines.where(whole).select("file", "record", "value").unionByName(torn)


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every column as text; blank and missing cells become "".

    Doubled quotes inside quoted fields are unescaped, quoted line breaks and surrounding
    spaces are kept.  Large files are read by many tasks.
    """
    options = {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    header = spark.read.options(**{**options, "multiLine": "false"}).option("header", True).csv(path)
    schema = ", ".join("`" + c.replace("`", "``") + "` string" for c in header.columns)
    record = F.regexp_replace("value", "\r$", "")
    return (csv_records(spark, path).where((F.col("record") > 1) & (record != ""))
            .select(F.from_csv(record, schema, options).alias("cells"))
            .select("cells.*").fillna(""))


def export_files(spark: SparkSession, folder: str) -> list[str]:
    """CSV files of an export folder in file-name order; fails when the folder is missing."""
    if not storage.exists(spark, folder):
        raise FileNotFoundError(f"export folder {folder} does not exist")
    names = [n for n in storage.list_names(spark, folder) if n.lower().endswith(".csv")]
    if len(names) != EXPECTED_EXPORTS:
        log.warning("export folder %s holds %d CSV files, expected %d", folder, len(names),
                    EXPECTED_EXPORTS)
    return names


def route_export_folder(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Rows of each CSV file keyed by the topic named by its file stem, in name order."""
    return {os.path.splitext(name)[0]: read_export_csv(spark, os.path.join(folder, name))
            for name in export_files(spark, folder)}


def routed_counts(routed: dict[str, DataFrame]) -> DataFrame:
    """(topic, messages) for routed export files."""
    parts = [df.agg(F.count(F.lit(1)).alias("messages"))
             .select(F.lit(topic).alias("topic"), "messages") for topic, df in routed.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
