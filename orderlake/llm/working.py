"""Working tables: results that later steps read more than once."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame

from orderlake.session import new_run_dir

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark) -> None:
    """Send texts to Python in batches of about 4 MB, unless the session has a size of its own.

    Spark's default of 64 MB is held several times over by each Python worker.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "4m")


@contextmanager
def shuffles_freed_after_write(spark):
    """Within the block Spark deletes a query's shuffle files as soon as it has ended."""
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLES)
        else:
            spark.conf.set(_FREE_SHUFFLES, before)


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, stored under ``spark.checkpoint.dir`` and read back.

    The lineage ends at the stored table, so a lost executor costs a new read and not a
    new run of every earlier step.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, name)}/rows"
    with shuffles_freed_after_write(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
