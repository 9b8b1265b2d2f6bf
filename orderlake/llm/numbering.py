"""Places in a total order, without a window over all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from orderlake.llm.working import written

# monotonically_increasing_id puts the partition above these bits and the row below them.
_ROW_BITS = 33


def numbered(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Adds ``place``: 0, 1, 2, ... in the given order.

    Spark sorts the rows by range, so a value that fills a third of the table is spread over
    many tasks as long as ``order`` goes on to tell its rows apart.  The sorted rows are
    stored, and a running count over partitions, not rows, says where each begins.
    """
    ranged = written(rows.sort(*order).withColumn("place", F.monotonically_increasing_id()), "sorted")
    part = F.shiftright("place", _ROW_BITS)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = (ranged.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
              .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin")))
    # One row for each partition of the sort.
    return (ranged.withColumn("part", part).join(F.broadcast(begins), "part")
            .withColumn("place", F.col("begin") + F.col("place").bitwiseAND((1 << _ROW_BITS) - 1))
            .drop("part", "begin"))
