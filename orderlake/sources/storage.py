"""Small file-system helpers that work on any Hadoop URI."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written under the checkpoint folder once and read back."""
    path = f"{new_run_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, p = _fs_path(spark, path)
    fs.create(p, True).close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder; only for working folders that the caller itself has made in this run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def has_children(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and len(fs.listStatus(p)) > 0


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder, sorted."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def total_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of all data files under a folder (hidden and log files excluded)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return 0
    total = 0
    files = fs.listFiles(p, True)
    while files.hasNext():
        status = files.next()
        name = str(status.getPath().getName())
        if not name.startswith(("_", ".")):
            total += int(status.getLen())
    return total


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())
