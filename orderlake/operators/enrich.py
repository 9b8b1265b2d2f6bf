"""Enrichment joins and per-order derived columns.

All joins are equi-joins on one text column, compared exactly (a blank matches
only a blank).  Repeated rows multiply as inner joins do.  Orders are joined to
customers first and reduced to the few columns the facts need, so the wide line
and payment rows are shuffled once, on ``order_id``.  Dimension sizes are left
to Catalyst: the fixed product catalog falls under the broadcast threshold and
is broadcast, while customers, which grow with orders, join by sort-merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.contracts import CANCELED, DELIVERED, UNSPECIFIED_CATEGORY


def exclude_canceled(orders: DataFrame) -> DataFrame:
    """Orders whose status is not exactly 'canceled'; a NULL status drops too."""
    return orders.where(F.col("order_status") != F.lit(CANCELED))


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Status exactly 'delivered' with both delivered and estimated dates."""
    return orders.where((F.col("order_status") == F.lit(DELIVERED))
                        & F.col("order_delivered_customer_date").isNotNull()
                        & F.col("order_estimated_delivery_date").isNotNull())


def default_category(category: str = "product_category_name"):
    """The product's category, or 'unspecified' when NULL or unmatched."""
    return F.coalesce(F.col(category), F.lit(UNSPECIFIED_CATEGORY))


def orders_with_state(orders: DataFrame, customers: DataFrame,
                      order_columns: tuple[str, ...] = ("order_id", "customer_id",
                                                        "order_status")) -> DataFrame:
    """Each order row paired with every customer row of equal customer_id."""
    cust = customers.select("customer_id", "customer_state")
    return orders.select(*order_columns).join(cust, "customer_id", "inner")


ORDER_STATE_COLUMNS = ("order_id", "customer_id", "order_status", "order_purchase_timestamp",
                       "order_delivered_customer_date", "order_estimated_delivery_date")


def order_states(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every order row with every matching customer's state: the narrow join
    all three KPIs start from, so it can be computed once and shared."""
    return orders_with_state(orders, customers, ORDER_STATE_COLUMNS)


def lines_from_states(items: DataFrame, states: DataFrame, products: DataFrame) -> DataFrame:
    """The sales fact from order states: lines of non-canceled orders with
    state and category (products left-joined, so unknown products stay)."""
    kept = exclude_canceled(states).select("order_id", "customer_id", "order_status",
                                           "order_purchase_timestamp", "customer_state")
    prod = products.select("product_id", "product_category_name")
    lines = items.select("order_id", "order_item_id", "product_id", "seller_id",
                         "price", "freight_value")
    return (lines.join(kept, "order_id", "inner")
            .join(prod, "product_id", "left")
            .select("order_id", "order_item_id", "product_id", "seller_id", "price",
                    "freight_value", "customer_id", "order_status",
                    "order_purchase_timestamp", "customer_state",
                    default_category().alias("category")))


def order_lines(items: DataFrame, orders: DataFrame, customers: DataFrame,
                products: DataFrame) -> DataFrame:
    """The sales fact: lines of non-canceled orders with state and category.

    One row per (line, order row, customer row, product row or none).
    """
    kept = orders_with_state(exclude_canceled(orders), customers,
                             ("order_id", "customer_id", "order_status",
                              "order_purchase_timestamp"))
    return lines_from_states(items, kept, products)


def payments_from_states(payments: DataFrame, states: DataFrame) -> DataFrame:
    """Each payment with every order-state row of its order_id (any status)."""
    return (payments.select("order_id", "payment_sequential", "payment_type",
                            "payment_installments", "payment_value")
            .join(states.select("order_id", "customer_id", "order_status", "customer_state"),
                  "order_id", "inner")
            .select("order_id", "payment_sequential", "payment_type",
                    "payment_installments", "payment_value", "customer_id",
                    "order_status", "customer_state"))


def payment_facts(payments: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each payment with every order row of its order_id (any status) and customer."""
    return payments_from_states(payments, orders_with_state(orders, customers))


def delivery_durations(orders: DataFrame) -> DataFrame:
    """Calendar-day durations of delivered orders (UTC dates, time of day ignored).

    actual = purchase date to delivery date, estimated = purchase date to
    estimate date, delay = estimate date to delivery date (negative when early);
    is_delayed is 1 when delay > 0, so delivery on the estimated day is on time.
    """
    purchase = F.col("order_purchase_timestamp")
    delivered = F.col("order_delivered_customer_date")
    estimate = F.col("order_estimated_delivery_date")
    return delivered_orders(orders).withColumns({
        "actual_delivery_days": F.datediff(delivered, purchase),
        "estimated_delivery_days": F.datediff(estimate, purchase),
        "delay_days": F.datediff(delivered, estimate),
    }).withColumn("is_delayed", F.when(F.col("delay_days") > 0, 1).otherwise(0))


def delivered_order_durations(orders: DataFrame) -> DataFrame:
    return delivery_durations(orders).select(
        "order_id", "customer_id", "actual_delivery_days", "estimated_delivery_days",
        "delay_days", "is_delayed")


def delivery_pairs(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders with durations, paired with every customer row."""
    cust = customers.select("customer_id", "customer_state")
    return delivery_durations(orders).join(cust, "customer_id", "inner")


# Reference SQL (DuckDB) for the per-row facts, over the cleaned tables.
def _reference_sql():
    from orderlake.operators.cleaning import CLEAN_TABLES_SQL
    durations = f"""{CLEAN_TABLES_SQL}
SELECT order_id, customer_id,
       date_diff('day', order_purchase_timestamp::DATE, order_delivered_customer_date::DATE)::INTEGER AS actual_delivery_days,
       date_diff('day', order_purchase_timestamp::DATE, order_estimated_delivery_date::DATE)::INTEGER AS estimated_delivery_days,
       date_diff('day', order_estimated_delivery_date::DATE, order_delivered_customer_date::DATE)::INTEGER AS delay_days,
       CASE WHEN date_diff('day', order_estimated_delivery_date::DATE, order_delivered_customer_date::DATE) > 0 THEN 1 ELSE 0 END AS is_delayed
FROM clean_orders
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
  AND order_estimated_delivery_date IS NOT NULL"""
    payments = f"""{CLEAN_TABLES_SQL}
SELECT p.order_id, p.payment_sequential, p.payment_type, p.payment_installments, p.payment_value,
       o.customer_id, o.order_status, c.customer_state
FROM clean_order_payments p
JOIN clean_orders o ON p.order_id = o.order_id
JOIN clean_customers c ON o.customer_id = c.customer_id"""
    lines = f"""{CLEAN_TABLES_SQL}
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
       o.customer_id, o.order_status, o.order_purchase_timestamp, c.customer_state,
       coalesce(p.product_category_name, 'unspecified') AS category
FROM clean_order_items i
JOIN clean_orders o ON i.order_id = o.order_id AND o.order_status <> 'canceled'
JOIN clean_customers c ON o.customer_id = c.customer_id
LEFT JOIN clean_products p ON i.product_id = p.product_id"""
    return durations, payments, lines


DELIVERED_ORDER_DURATIONS_SQL, PAYMENT_FACTS_SQL, ORDER_LINES_SQL = _reference_sql()
