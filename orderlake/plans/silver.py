"""Silver tables as cleaned DataFrames over a folder of raw export tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.contracts import BY_TOPIC
from orderlake.operators.cleaning import clean_rows
from orderlake.sources.tables import read_table


def silver_tables(spark: SparkSession, folder: str,
                  topics: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
    """Cleaned tables keyed by topic name ('orders', 'order_items', ...)."""
    wanted = topics or tuple(BY_TOPIC)
    return {t: clean_rows(read_table(spark, folder, BY_TOPIC[t].table), BY_TOPIC[t])
            for t in wanted}


def silver_table(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    return silver_tables(spark, folder, (topic,))[topic]
