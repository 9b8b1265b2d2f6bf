"""Exactly-once state for ``foreachBatch`` jobs.

A ledger is a Parquet folder with one sub-folder per micro-batch
(``batch_id=<n>``).  A batch always overwrites its own sub-folder, so a batch
replayed after a failure replaces its partial output instead of adding to it,
and work for batch ``n`` reads only sub-folders below ``n``.  Versioned tables
keep one full copy per batch (``version=<n>``) for state that is replaced rather
than appended.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.sources import storage

BATCH = "batch_id"
VERSION = "version"


class Ledger:
    """Append-only state written one micro-batch at a time."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark, self.root, self.schema = spark, root, schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(
            os.path.join(self.root, f"{BATCH}={batch_id}"))

    def _batches(self) -> list[int]:
        names = storage.list_names(self.spark, self.root)
        return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith(f"{BATCH}="))

    def read(self, before: int | None = None) -> DataFrame:
        """Rows of all batches, or of the batches numbered below ``before``."""
        batches = [b for b in self._batches() if before is None or b < before]
        if not batches:
            return self.spark.createDataFrame([], self.schema)
        paths = [os.path.join(self.root, f"{BATCH}={b}") for b in batches]
        return self.spark.read.schema(self.schema).parquet(*paths)


class DayLedger:
    """A ledger partitioned by a date column, then by micro-batch
    (``<day>=<d>/batch_id=<n>``).

    A batch replaces only its own (date, batch) partitions (dynamic partition
    overwrite), and a reader asks for the dates it needs, so Spark prunes every
    other date's files instead of scanning the whole history.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, day: str = "day"):
        self.spark, self.root, self.schema, self.day = spark, root, schema, day

    def write(self, df: DataFrame, batch_id: int) -> None:
        (df.select(*self.schema.fieldNames()).withColumn(BATCH, F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.day, BATCH).parquet(self.root))

    def read(self, days: list, through: int) -> DataFrame:
        """Rows of the given days written by batches up to ``through``."""
        if not days or not storage.exists(self.spark, self.root):
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.parquet(self.root)
        return (rows.where(F.col(self.day).isin(*days) & (F.col(BATCH) <= F.lit(through)))
                .select(*self.schema.fieldNames()))


class VersionedTable:
    """State replaced as a whole at each micro-batch, one version per batch.

    A batch needs the version before it, and its replay does too.  Older versions that this
    object has written are deleted.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType,
                 initial: DataFrame | None = None):
        self.spark, self.root, self.schema, self.initial = spark, root, schema, initial
        self._written: list[str] = []

    def _versions(self) -> list[int]:
        names = storage.list_names(self.spark, self.root)
        return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith(f"{VERSION}="))

    def read(self, before: int | None = None) -> DataFrame:
        """The latest version written by a batch below ``before`` (or the latest)."""
        versions = [v for v in self._versions() if before is None or v < before]
        if not versions:
            if self.initial is not None:
                return self.initial.select(*self.schema.fieldNames())
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            os.path.join(self.root, f"{VERSION}={versions[-1]}"))

    def write(self, df: DataFrame, batch_id: int) -> None:
        path = os.path.join(self.root, f"{VERSION}={batch_id}")
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(path)
        if path not in self._written:
            self._written.append(path)
        while len(self._written) > 2:
            storage.remove_own(self.spark, self._written.pop(0))


class BucketedTable:
    """A keyed table stored in hash buckets of its key (``bucket=<b>``).

    A merge rewrites only the buckets that hold the keys it changes: the merged
    buckets are staged under ``_staging/batch_id=<n>`` and then swapped in with a
    dynamic partition overwrite.  After that the staged copy is deleted.  A
    batch that failed during the swap has left some buckets half replaced; its replay
    calls ``finish_swap``, which takes all of them from the complete staged copy instead
    of merging again.
    """

    BUCKET = "bucket"

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str,
                 buckets: int = 64):
        self.spark, self.root, self.schema, self.key, self.buckets = (
            spark, root, schema, key, buckets)
        self.table = os.path.join(root, "table")

    def bucket_of(self, column: str) -> F.Column:
        return F.pmod(F.xxhash64(F.col(column)), F.lit(self.buckets)).cast("int")

    def exists(self) -> bool:
        return storage.exists(self.spark, self.table)

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.parquet(self.table)
        if buckets is not None:
            rows = rows.where(F.col(self.BUCKET).isin(*buckets))
        return rows.select(*self.schema.fieldNames())

    def replace_buckets(self, rows: DataFrame, buckets: list[int], batch_id: int) -> None:
        """Make ``rows`` the whole content of ``buckets``."""
        staged = os.path.join(self.root, "_staging", f"{BATCH}={batch_id}")
        (rows.select(*self.schema.fieldNames()).withColumn(self.BUCKET, self.bucket_of(self.key))
         .write.mode("overwrite").parquet(staged))
        present = {r[0] for r in self.spark.read.parquet(staged).select(self.BUCKET).distinct().collect()}
        emptied = [b for b in buckets if b not in present]
        if emptied and self.exists():
            raise RuntimeError(f"merge would empty buckets {emptied[:5]}")
        self._swap_in(staged)
        storage.remove_own(self.spark, staged)

    def _swap_in(self, staged: str) -> None:
        (self.spark.read.parquet(staged).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(self.BUCKET).parquet(self.table))

    def finish_swap(self, batch_id: int) -> bool:
        """Complete the swap of a batch that was staged whole but not swapped in; False if none."""
        staged = os.path.join(self.root, "_staging", f"{BATCH}={batch_id}")
        if (not storage.exists(self.spark, os.path.join(staged, "_SUCCESS"))
                or storage.exists(self.spark, os.path.join(staged, "_swapped"))):
            return False
        self._swap_in(staged)
        # An earlier run may have staged it, so it is marked and not deleted.
        storage.mark(self.spark, os.path.join(staged, "_swapped"))
        return True


def position_struct() -> F.Column:
    return F.struct(F.col("timestamp").alias("t"), F.col("partition").alias("p"),
                    F.col("offset").alias("o"))
