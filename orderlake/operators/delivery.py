"""Delivery analytics over delivered orders and their calendar-day durations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.exact import int_mean_half_up, percent_half_up
from orderlake.operators.enrich import delivered_order_durations, delivery_durations


def delivery_sla_by_route(orders: DataFrame, items: DataFrame, customers: DataFrame,
                          sellers: DataFrame) -> DataFrame:
    """Delay per route from seller state to customer state."""
    deliveries = delivered_order_durations(orders).dropDuplicates()
    routes = items.select("order_id", "seller_id").dropDuplicates()
    seller_states = sellers.select("seller_id", "seller_state")
    customer_states = customers.select("customer_id", "customer_state").dropDuplicates()
    shipments = (deliveries.join(routes, "order_id")
                 .join(seller_states, "seller_id", "left")
                 .join(customer_states, "customer_id"))
    total = F.count(F.lit(1))
    late = F.count_if(F.col("is_delayed") == 1)
    return (shipments.groupBy("seller_state", "customer_state")
            .agg(total.alias("shipments"),
                 int_mean_half_up("delay_days", 1).alias("avg_delay_days"),
                 percent_half_up(late, total).alias("late_percentage")))


def delay_days_histogram(pairs: DataFrame) -> DataFrame:
    """Delivered pairs per (customer_state, delay_days)."""
    return (pairs.groupBy("customer_state", "delay_days")
            .agg(F.count(F.lit(1)).alias("orders")))


def monthly_late_delivery_rate(orders: DataFrame) -> DataFrame:
    """Per purchase month: delivered orders, late ones and the mean actual days."""
    rows = delivery_durations(orders).where(F.col("order_purchase_timestamp").isNotNull())
    total = F.count(F.lit(1))
    late = F.count_if(F.col("delay_days") > 0)
    return (rows.groupBy(F.date_format("order_purchase_timestamp", "yyyy-MM")
                         .alias("purchase_month"))
            .agg(total.alias("delivered"), late.alias("late"),
                 percent_half_up(late, total).alias("late_percentage"),
                 int_mean_half_up("actual_delivery_days", 1).alias("avg_actual_delivery_days")))


def delivery_days_quantiles(pairs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of actual delivery days per state."""
    values = pairs.where(F.col("actual_delivery_days").isNotNull())
    q = F.percentile_approx("actual_delivery_days", [0.5, 0.9], accuracy)
    return (values.groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("deliveries"), q.alias("_q"))
            .select("customer_state", "deliveries",
                    F.col("_q")[0].cast("int").alias("median_days"),
                    F.col("_q")[1].cast("int").alias("p90_days")))


# Reference SQL (DuckDB) over the cleaned tables.
def _reference_sql():
    from orderlake.functions.exact import sql_int_mean_half_up, sql_percent_half_up
    from orderlake.operators.enrich import DELIVERED_ORDER_DURATIONS_SQL
    base = DELIVERED_ORDER_DURATIONS_SQL
    histogram = f"""WITH d AS ({base})
SELECT c.customer_state, d.delay_days, count(*) AS orders
FROM d JOIN clean_customers c ON d.customer_id = c.customer_id GROUP BY 1, 2"""
    histogram = _inline(histogram)
    monthly = f"""{_clean()},
d AS (SELECT strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month,
             date_diff('day', order_purchase_timestamp::DATE, order_delivered_customer_date::DATE) AS a,
             date_diff('day', order_estimated_delivery_date::DATE, order_delivered_customer_date::DATE) AS dl
      FROM clean_orders
      WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
        AND order_estimated_delivery_date IS NOT NULL AND order_purchase_timestamp IS NOT NULL)
SELECT purchase_month, count(*) AS delivered, count(*) FILTER (WHERE dl > 0) AS late,
       {sql_percent_half_up('count(*) FILTER (WHERE dl > 0)', 'count(*)')} AS late_percentage,
       {sql_int_mean_half_up('a', 1)} AS avg_actual_delivery_days
FROM d GROUP BY 1"""
    return histogram, monthly


def _clean():
    from orderlake.operators.cleaning import CLEAN_TABLES_SQL
    return CLEAN_TABLES_SQL


def _inline(sql: str) -> str:
    """Lift the cleaning CTEs of an embedded query to the top level."""
    clean = _clean()
    inner = sql.replace(clean + "\n", "")
    return clean + ",\n" + inner[len("WITH "):]


DELAY_DAYS_HISTOGRAM_SQL, MONTHLY_LATE_DELIVERY_RATE_SQL = _reference_sql()


def _route_sql():
    from orderlake.functions.exact import sql_int_mean_half_up, sql_percent_half_up
    from orderlake.operators.enrich import DELIVERED_ORDER_DURATIONS_SQL
    clean = _clean()
    body = DELIVERED_ORDER_DURATIONS_SQL[len(clean):]
    return f"""{clean},
d AS (SELECT DISTINCT * FROM ({body})),
r AS (SELECT DISTINCT order_id, seller_id FROM clean_order_items),
cs AS (SELECT DISTINCT customer_id, customer_state FROM clean_customers)
SELECT s.seller_state, cs.customer_state, count(*) AS shipments,
       {sql_int_mean_half_up('delay_days', 1)} AS avg_delay_days,
       {sql_percent_half_up('count(*) FILTER (WHERE is_delayed = 1)', 'count(*)')} AS late_percentage
FROM d JOIN r USING (order_id) LEFT JOIN clean_sellers s USING (seller_id)
JOIN cs USING (customer_id)
GROUP BY 1, 2"""


DELIVERY_SLA_BY_ROUTE_SQL = _route_sql()


def seller_delivery_performance(orders: DataFrame, items: DataFrame,
                                sellers: DataFrame) -> DataFrame:
    """Per seller: delivered shipments, mean delay against the estimate and late
    share, to rank sellers by delivery reliability.

    A shipment is a distinct (delivered order, seller) pair; the seller's state
    comes from the seller registry (NULL when the seller is unknown).
    """
    deliveries = (delivered_order_durations(orders).dropDuplicates()
                  .select("order_id", "delay_days", "is_delayed"))
    routes = items.select("order_id", "seller_id").dropDuplicates()
    total = F.count(F.lit(1))
    late = F.count_if(F.col("is_delayed") == 1)
    per_seller = (deliveries.join(routes, "order_id")
                  .groupBy("seller_id")
                  .agg(total.alias("shipments"),
                       int_mean_half_up("delay_days", 1).alias("avg_delay_days"),
                       percent_half_up(late, total).alias("late_percentage")))
    states = sellers.select("seller_id", "seller_state").dropDuplicates(["seller_id"])
    return (per_seller.join(states, "seller_id", "left")
            .select("seller_id", "seller_state", "shipments", "avg_delay_days",
                    "late_percentage"))


def _seller_delivery_sql():
    from orderlake.functions.exact import sql_int_mean_half_up, sql_percent_half_up
    from orderlake.operators.enrich import DELIVERED_ORDER_DURATIONS_SQL
    clean = _clean()
    body = DELIVERED_ORDER_DURATIONS_SQL[len(clean):]
    return f"""{clean},
d AS (SELECT DISTINCT * FROM ({body})),
r AS (SELECT DISTINCT order_id, seller_id FROM clean_order_items),
p AS (SELECT r.seller_id, count(*) AS shipments,
             {sql_int_mean_half_up('delay_days', 1)} AS avg_delay_days,
             {sql_percent_half_up('count(*) FILTER (WHERE is_delayed = 1)', 'count(*)')}
               AS late_percentage
      FROM d JOIN r USING (order_id) GROUP BY 1)
SELECT p.seller_id, s.seller_state, shipments, avg_delay_days, late_percentage
FROM p LEFT JOIN clean_sellers s USING (seller_id)"""


SELLER_DELIVERY_PERFORMANCE_SQL = _seller_delivery_sql()
