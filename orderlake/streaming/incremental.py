"""Incremental maintenance of the revenue and delivery KPIs.

Streams use Structured Streaming's stream-stream joins (see the functions at
the end of this module).  Batches of new silver rows, which arrive as tables
rather than as a stream, are folded in with delta joins: when lines, orders and
customers gain rows (dL, dO, dC), the new line pairs are

    dL x (O + dO) x (C + dC)  +  L x [dO x (C + dC) + O x dC]

so no pair is counted twice and none is missed, whichever batch each side
arrives in.  The pairs are folded into additive partial aggregates kept in a
ledger; the gold table is finished from those partials (joined with the
product catalog as it stands), never from the raw history.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DecimalType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

from orderlake.contracts import CANCELED, DELIVERED
from orderlake.functions.exact import (VALUE_SCALE, as_decimal, percent_half_up, ratio_half_up,
                                       special)
from orderlake.operators.enrich import default_category, delivery_durations
from orderlake.streaming.ledger import Ledger

SUM_TYPE = DecimalType(38, VALUE_SCALE)
MEASURES = ("price", "freight_value", "gross")

LINE_SCHEMA = StructType([StructField("order_id", StringType()),
                          StructField("product_id", StringType()),
                          StructField("price", DoubleType()),
                          StructField("freight_value", DoubleType())])
ORDER_SCHEMA = StructType([StructField("order_id", StringType()),
                           StructField("customer_id", StringType())])
CUSTOMER_SCHEMA = StructType([StructField("customer_id", StringType()),
                              StructField("customer_state", StringType())])
PARTIAL_SCHEMA = StructType(
    [StructField("customer_state", StringType()), StructField("product_id", StringType()),
     StructField("order_id", StringType()), StructField("items", LongType())]
    + [f for m in MEASURES for f in (StructField(f"{m}_sum", SUM_TYPE),
                                     StructField(f"{m}_special", LongType()),
                                     StructField(f"{m}_double", DoubleType()),
                                     StructField(f"{m}_values", LongType()))])


def _measure(m: str) -> Column:
    if m == "gross":
        return F.col("price") + F.col("freight_value")
    return F.col(m)


def partial_aggregates() -> list[Column]:
    """Additive partials of the revenue measures: exact sum, count of NaN or
    infinite values, double sum and count of non-NULL values."""
    aggs = [F.count(F.lit(1)).alias("items")]
    for m in MEASURES:
        x = _measure(m)
        aggs += [F.sum(as_decimal(x)).cast(SUM_TYPE).alias(f"{m}_sum"),
                 F.count_if(special(x)).alias(f"{m}_special"),
                 F.sum(x).alias(f"{m}_double"),
                 F.count(x).alias(f"{m}_values")]
    return aggs


def merge_partials() -> list[Column]:
    aggs = [F.sum("items").cast("long").alias("items")]
    for m in MEASURES:
        aggs += [F.sum(f"{m}_sum").cast(SUM_TYPE).alias(f"{m}_sum"),
                 F.sum(f"{m}_special").cast("long").alias(f"{m}_special"),
                 F.sum(f"{m}_double").alias(f"{m}_double"),
                 F.sum(f"{m}_values").cast("long").alias(f"{m}_values")]
    return aggs


def finish_sum(m: str, places: int = 2) -> Column:
    """Half-up sum from partials: NULL without values, IEEE result with NaN."""
    return (F.when(F.col(f"{m}_values") == 0, F.lit(None).cast("double"))
            .when(F.col(f"{m}_special") > 0, F.col(f"{m}_double"))
            .otherwise(F.round(F.col(f"{m}_sum"), places).cast("double")))


class RevenueKpiState:
    """Checkpointed state of the revenue KPI: silver ledgers plus pair partials."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.lines = Ledger(spark, os.path.join(root, "lines"), LINE_SCHEMA)
        self.orders = Ledger(spark, os.path.join(root, "orders"), ORDER_SCHEMA)
        self.customers = Ledger(spark, os.path.join(root, "customers"), CUSTOMER_SCHEMA)
        self.partials = Ledger(spark, os.path.join(root, "partials"), PARTIAL_SCHEMA)

    def fold(self, lines: DataFrame, orders: DataFrame, customers: DataFrame,
             batch_id: int) -> None:
        """Fold one batch of new silver rows in (idempotent per ``batch_id``)."""
        d_lines = lines.select(*LINE_SCHEMA.fieldNames())
        d_orders = (orders.where(F.col("order_status") != F.lit(CANCELED))
                    .select(*ORDER_SCHEMA.fieldNames()))
        d_customers = customers.select(*CUSTOMER_SCHEMA.fieldNames())
        old_lines = self.lines.read(before=batch_id)
        old_orders = self.orders.read(before=batch_id)
        old_customers = self.customers.read(before=batch_id)
        all_orders = old_orders.unionByName(d_orders)
        all_customers = old_customers.unionByName(d_customers)
        new_order_states = (d_orders.join(all_customers, "customer_id")
                            .unionByName(old_orders.join(d_customers, "customer_id")))
        all_order_states = all_orders.join(all_customers, "customer_id")
        new_pairs = (d_lines.join(all_order_states, "order_id")
                     .unionByName(old_lines.join(new_order_states, "order_id")))
        partial = (new_pairs.groupBy("customer_state", "product_id", "order_id")
                   .agg(*partial_aggregates()))
        self.partials.write(partial, batch_id)
        self.lines.write(d_lines, batch_id)
        self.orders.write(d_orders, batch_id)
        self.customers.write(d_customers, batch_id)

    def kpi(self, products: DataFrame) -> DataFrame:
        """The revenue KPI from all partials and the product catalog."""
        per_line_group = (self.partials.read()
                          .groupBy("customer_state", "product_id", "order_id")
                          .agg(*merge_partials()))
        catalog = products.select("product_id", "product_category_name")
        with_category = (per_line_group.join(catalog, "product_id", "left")
                         .withColumn("category", default_category()))
        per_group = (with_category.groupBy("customer_state", "category")
                     .agg(*merge_partials(), F.count_distinct("order_id").alias("total_orders")))
        return (per_group.select(
            "customer_state", "category", F.col("items").alias("total_items_sold"),
            "total_orders", finish_sum("price").alias("total_item_revenue"),
            finish_sum("freight_value").alias("total_freight_value"),
            finish_sum("gross").alias("total_gross_revenue"))
            .orderBy(F.col("total_gross_revenue").desc_nulls_last(),
                     F.col("customer_state").asc_nulls_last(),
                     F.col("category").asc_nulls_last()))


DELIVERY_SCHEMA = StructType([StructField("customer_id", StringType()),
                              StructField("actual_delivery_days", IntegerType()),
                              StructField("estimated_delivery_days", IntegerType()),
                              StructField("delay_days", IntegerType()),
                              StructField("is_delayed", IntegerType())])
SLA_PARTIAL_SCHEMA = StructType([StructField("customer_state", StringType()),
                                 StructField("total", LongType()),
                                 StructField("actual_sum", LongType()),
                                 StructField("actual_n", LongType()),
                                 StructField("estimated_sum", LongType()),
                                 StructField("estimated_n", LongType()),
                                 StructField("delay_sum", LongType()),
                                 StructField("delayed", LongType())])


class DeliveryKpiState:
    """Checkpointed state of the delivery KPI: delivered orders, customers, partials."""

    def __init__(self, spark: SparkSession, root: str):
        self.deliveries = Ledger(spark, os.path.join(root, "deliveries"), DELIVERY_SCHEMA)
        self.customers = Ledger(spark, os.path.join(root, "customers"), CUSTOMER_SCHEMA)
        self.partials = Ledger(spark, os.path.join(root, "partials"), SLA_PARTIAL_SCHEMA)

    def fold(self, orders: DataFrame, customers: DataFrame, batch_id: int) -> None:
        d_del = delivery_durations(orders.where(F.col("order_status") == F.lit(DELIVERED))) \
            .select(*DELIVERY_SCHEMA.fieldNames())
        d_cust = customers.select(*CUSTOMER_SCHEMA.fieldNames())
        old_del = self.deliveries.read(before=batch_id)
        old_cust = self.customers.read(before=batch_id)
        new_pairs = (d_del.join(old_cust.unionByName(d_cust), "customer_id")
                     .unionByName(old_del.join(d_cust, "customer_id")))
        partial = new_pairs.groupBy("customer_state").agg(
            F.count(F.lit(1)).alias("total"),
            F.sum("actual_delivery_days").cast("long").alias("actual_sum"),
            F.count("actual_delivery_days").alias("actual_n"),
            F.sum("estimated_delivery_days").cast("long").alias("estimated_sum"),
            F.count("estimated_delivery_days").alias("estimated_n"),
            F.sum("delay_days").cast("long").alias("delay_sum"),
            F.sum("is_delayed").cast("long").alias("delayed"))
        self.partials.write(partial, batch_id)
        self.deliveries.write(d_del, batch_id)
        self.customers.write(d_cust, batch_id)

    def kpi(self) -> DataFrame:
        s = self.partials.read().groupBy("customer_state").agg(
            *[F.sum(c).cast("long").alias(c) for c in SLA_PARTIAL_SCHEMA.fieldNames()[1:]])
        total, delayed = F.col("total"), F.col("delayed")
        return (s.select(
            "customer_state", total.alias("total_delivered_orders"),
            ratio_half_up(F.col("actual_sum"), F.col("actual_n"), 1)
            .alias("avg_actual_delivery_days"),
            ratio_half_up(F.col("estimated_sum"), F.col("estimated_n"), 1)
            .alias("avg_estimated_delivery_days"),
            ratio_half_up(F.col("delay_sum"), total, 1).alias("avg_delay_days"),
            delayed.alias("delayed_orders_count"),
            percent_half_up(delayed, total).alias("delay_rate_percentage"),
            percent_half_up(total - delayed, total).alias("on_time_sla_percentage"))
            .orderBy(F.col("total_delivered_orders").desc(),
                     F.col("customer_state").asc_nulls_last()))


# Streamed KPIs: Structured Streaming's stream-stream inner joins keep each side
# in the checkpointed state store, keyed by the join column, and emit exactly the
# new pairs of each micro-batch; foreachBatch folds those pairs into partials.
def delivery_pair_stream(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """New (delivered order, customer) pairs of each micro-batch."""
    deliveries = delivery_durations(orders.where(F.col("order_status") == F.lit(DELIVERED))) \
        .select(*DELIVERY_SCHEMA.fieldNames())
    states = customers.select(F.col("customer_id").alias("_customer_id"), "customer_state")
    return (deliveries.join(states, deliveries["customer_id"] == states["_customer_id"])
            .drop("_customer_id"))


def delivery_partials(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("total"),
        F.sum("actual_delivery_days").cast("long").alias("actual_sum"),
        F.count("actual_delivery_days").alias("actual_n"),
        F.sum("estimated_delivery_days").cast("long").alias("estimated_sum"),
        F.count("estimated_delivery_days").alias("estimated_n"),
        F.sum("delay_days").cast("long").alias("delay_sum"),
        F.sum("is_delayed").cast("long").alias("delayed"))


def delivery_kpi_from_partials(partials: DataFrame) -> DataFrame:
    s = partials.groupBy("customer_state").agg(
        *[F.sum(c).cast("long").alias(c) for c in SLA_PARTIAL_SCHEMA.fieldNames()[1:]])
    total, delayed = F.col("total"), F.col("delayed")
    return (s.select(
        "customer_state", total.alias("total_delivered_orders"),
        ratio_half_up(F.col("actual_sum"), F.col("actual_n"), 1)
        .alias("avg_actual_delivery_days"),
        ratio_half_up(F.col("estimated_sum"), F.col("estimated_n"), 1)
        .alias("avg_estimated_delivery_days"),
        ratio_half_up(F.col("delay_sum"), total, 1).alias("avg_delay_days"),
        delayed.alias("delayed_orders_count"),
        percent_half_up(delayed, total).alias("delay_rate_percentage"),
        percent_half_up(total - delayed, total).alias("on_time_sla_percentage"))
        .orderBy(F.col("total_delivered_orders").desc(),
                 F.col("customer_state").asc_nulls_last()))


CATEGORY_PARTIAL_SCHEMA = StructType(
    [StructField("customer_state", StringType()), StructField("category", StringType()),
     StructField("order_id", StringType())] + PARTIAL_SCHEMA.fields[3:])


def revenue_pair_stream(lines: DataFrame, orders: DataFrame, customers: DataFrame,
                        products: DataFrame) -> DataFrame:
    """New (line, kept order, customer) pairs of each micro-batch, with the
    category from the static product catalog (left join: unknown products stay)."""
    kept = (orders.where(F.col("order_status") != F.lit(CANCELED))
            .select(F.col("order_id").alias("_order_id"), "customer_id"))
    states = customers.select(F.col("customer_id").alias("_customer_id"), "customer_state")
    pairs = (lines.select(*LINE_SCHEMA.fieldNames())
             .join(kept, F.col("order_id") == F.col("_order_id"))
             .join(states, F.col("customer_id") == F.col("_customer_id")))
    catalog = products.select("product_id", "product_category_name")
    return (pairs.join(catalog, "product_id", "left")
            .select("customer_state", default_category().alias("category"), "order_id",
                    "price", "freight_value"))


def revenue_partials(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("customer_state", "category", "order_id").agg(*partial_aggregates())


def revenue_kpi_from_partials(partials: DataFrame) -> DataFrame:
    per_order = (partials.groupBy("customer_state", "category", "order_id")
                 .agg(*merge_partials()))
    per_group = (per_order.groupBy("customer_state", "category")
                 .agg(*merge_partials(), F.count(F.lit(1)).alias("total_orders")))
    return (per_group.select(
        "customer_state", "category", F.col("items").alias("total_items_sold"),
        "total_orders", finish_sum("price").alias("total_item_revenue"),
        finish_sum("freight_value").alias("total_freight_value"),
        finish_sum("gross").alias("total_gross_revenue"))
        .orderBy(F.col("total_gross_revenue").desc_nulls_last(),
                 F.col("customer_state").asc_nulls_last(),
                 F.col("category").asc_nulls_last()))
