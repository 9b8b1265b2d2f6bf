"""Where fulfilment falls behind: the daily backlog, slow categories, and who caused delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.contracts import CANCELED, DELIVERED
from orderlake.functions.exact import (int_mean_half_up, percent_half_up, sql_int_mean_half_up,
                                       sql_percent_half_up)
from orderlake.functions.sql_rules import CLEAN_TABLES_SQL
from orderlake.operators.enrich import (default_category, delivered_order_durations, delivered_orders,
                                        exclude_canceled)


def daily_open_order_backlog(orders: DataFrame) -> DataFrame:
    """Per calendar day: orders placed, delivered, still open and already overdue at its end.

    Every order changes the counts on a few dates: it opens when placed, becomes overdue the
    day after its estimate, and leaves both counts when delivered.  Running sums over these
    changes give each day's state, so orders are never joined to the days they were open.
    """
    status, delivered_at = F.col("order_status"), F.col("order_delivered_customer_date")
    known_end = (status != DELIVERED) | delivered_at.isNotNull()
    dates = (exclude_canceled(orders.dropDuplicates()).where(F.col("order_purchase_timestamp").isNotNull() & known_end)
             .select(F.to_date("order_purchase_timestamp").alias("placed"), F.to_date(delivered_at).alias("delivered"),
                     F.date_add(F.to_date("order_estimated_delivery_date"), 1).alias("late")))
    placed, delivered = F.col("placed"), F.col("delivered")
    # A delivery dated before the purchase closes the order on the day it was placed.
    closed = F.greatest(placed, delivered)
    overdue = F.when(F.col("late").isNotNull(), F.greatest(placed, "late"))
    was_overdue = overdue < closed

    def change(date, placed=0, delivered=0, opened=0, overdue=0):
        counts = {"placed": placed, "delivered": delivered, "open": opened, "overdue": overdue}
        return F.struct(date.alias("date"), *[F.lit(n).alias(c) for c, n in counts.items()])

    changes = dates.select(F.inline(F.array(
        change(placed, placed=1, opened=1), change(delivered, delivered=1),
        change(F.when(delivered.isNotNull(), closed), opened=-1),
        change(F.when(delivered.isNull() | was_overdue, overdue), overdue=1),
        change(F.when(delivered.isNotNull() & was_overdue, closed), overdue=-1))))
    by_date = changes.where(F.col("date").isNotNull()).groupBy("date").agg(
        *[F.sum(c).alias(c) for c in ("placed", "delivered", "open", "overdue")])
    calendar = (dates.agg(F.min("placed").alias("first"), F.max("placed").alias("last")).where(F.col("first").isNotNull())
                .select(F.explode(F.sequence("first", "last")).alias("date")))
    # One row per day of the calendar.
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return (calendar.join(by_date, "date", "left").na.fill(0)
            .select("date", "placed", "delivered", F.sum("open").over(so_far).alias("open_orders"),
                    F.sum("overdue").over(so_far).alias("overdue_orders")))


def category_delivery_delay(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per product category: delivered lines, mean delay against the estimate, late share."""
    deliveries = delivered_order_durations(orders).select("order_id", "delay_days").dropDuplicates()
    lines = items.select("order_id", "order_item_id", "product_id", "seller_id").dropDuplicates()
    categories = products.select("product_id", "product_category_name").dropDuplicates()
    total, late = F.count(F.lit(1)), F.count_if(F.col("delay_days") > 0)
    return (lines.join(deliveries, "order_id").join(categories, "product_id", "left")
            .groupBy(default_category().alias("category"))
            .agg(total.alias("delivered_lines"), int_mean_half_up("delay_days", 1).alias("avg_delay_days"),
                 percent_half_up(late, total).alias("late_percentage")))


def late_delivery_causes(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state, late deliveries by cause.

    'seller' when the carrier got the order after the shipping limit of one of its lines,
    'unknown' without a hand-over time or a limit, else 'carrier'.
    """
    late = (delivered_orders(orders.dropDuplicates())
            .withColumn("days", F.datediff("order_delivered_customer_date", "order_estimated_delivery_date"))
            .where(F.col("days") > 0))
    limits = items.groupBy("order_id").agg(F.min("shipping_limit_date").alias("limit"))
    states = customers.select("customer_id", "customer_state").dropDuplicates()
    handed_over = F.col("order_delivered_carrier_date")
    cause = (F.when(handed_over.isNull() | F.col("limit").isNull(), "unknown")
             .when(handed_over > F.col("limit"), "seller").otherwise("carrier"))
    by_cause = (late.join(limits, "order_id", "left").join(states, "customer_id")
                .groupBy("customer_state", cause.alias("cause"))
                .agg(F.count(F.lit(1)).alias("late_orders"), int_mean_half_up("days", 1).alias("avg_delay_days")))
    of_state = F.sum("late_orders").over(Window.partitionBy("customer_state"))
    return (by_cause.withColumn("total", of_state)
            .select("customer_state", "cause", "late_orders",
                    percent_half_up(F.col("late_orders"), F.col("total")).alias("share_percentage"), "avg_delay_days"))


# Reference SQL (DuckDB) over the cleaned tables.
DAILY_OPEN_ORDER_BACKLOG_SQL = f"""{CLEAN_TABLES_SQL},
o AS (SELECT order_purchase_timestamp::DATE AS p, order_delivered_customer_date::DATE AS d,
             order_estimated_delivery_date::DATE AS e
      FROM (SELECT DISTINCT * FROM clean_orders)
      WHERE order_purchase_timestamp IS NOT NULL AND order_status <> '{CANCELED}'
        AND NOT (order_status = '{DELIVERED}' AND order_delivered_customer_date IS NULL)),
days AS (SELECT unnest(generate_series((SELECT min(p) FROM o), (SELECT max(p) FROM o), INTERVAL 1 DAY))::DATE AS t)
SELECT t AS date, count(*) FILTER (WHERE p = t) AS placed, count(*) FILTER (WHERE d = t) AS delivered,
       count(*) FILTER (WHERE p <= t AND (d IS NULL OR d > t)) AS open_orders,
       count(*) FILTER (WHERE p <= t AND (d IS NULL OR d > t) AND e < t) AS overdue_orders
FROM days CROSS JOIN o GROUP BY 1"""

CATEGORY_DELIVERY_DELAY_SQL = f"""{CLEAN_TABLES_SQL},
d AS (SELECT DISTINCT order_id, date_diff('day', order_estimated_delivery_date::DATE, order_delivered_customer_date::DATE) AS days
      FROM clean_orders WHERE order_status = '{DELIVERED}' AND order_delivered_customer_date IS NOT NULL
        AND order_estimated_delivery_date IS NOT NULL),
i AS (SELECT DISTINCT order_id, order_item_id, product_id, seller_id FROM clean_order_items),
p AS (SELECT DISTINCT product_id, product_category_name FROM clean_products)
SELECT coalesce(product_category_name, 'unspecified') AS category, count(*) AS delivered_lines,
       {sql_int_mean_half_up('days', 1)} AS avg_delay_days,
       {sql_percent_half_up('count(*) FILTER (WHERE days > 0)', 'count(*)')} AS late_percentage
FROM i JOIN d USING (order_id) LEFT JOIN p USING (product_id) GROUP BY 1"""

LATE_DELIVERY_CAUSES_SQL = f"""{CLEAN_TABLES_SQL},
o AS (SELECT *, date_diff('day', order_estimated_delivery_date::DATE, order_delivered_customer_date::DATE) AS days
      FROM (SELECT DISTINCT * FROM clean_orders) WHERE order_status = '{DELIVERED}'),
c AS (SELECT DISTINCT customer_id, customer_state FROM clean_customers),
x AS (SELECT c.customer_state, o.days, CASE
        WHEN order_delivered_carrier_date IS NULL
          OR NOT EXISTS (FROM clean_order_items i WHERE i.order_id = o.order_id AND shipping_limit_date IS NOT NULL) THEN 'unknown'
        WHEN EXISTS (FROM clean_order_items i WHERE i.order_id = o.order_id AND o.order_delivered_carrier_date > shipping_limit_date)
          THEN 'seller' ELSE 'carrier' END AS cause
      FROM o JOIN c USING (customer_id) WHERE o.days > 0),
g AS (SELECT customer_state, cause, count(*) AS n, {sql_int_mean_half_up('days', 1)} AS mean FROM x GROUP BY 1, 2),
s AS (SELECT customer_state AS state, count(*) AS total FROM x GROUP BY 1)
SELECT customer_state, cause, n AS late_orders, {sql_percent_half_up('n', 'total')} AS share_percentage, mean AS avg_delay_days
FROM g JOIN s ON customer_state IS NOT DISTINCT FROM state"""
