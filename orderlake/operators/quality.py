"""Data-quality reports over raw and silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.contracts import ORDER_ITEMS, ORDER_PAYMENTS, ORDERS, PRODUCTS, TopicContract
from orderlake.functions.casts import is_blank
from orderlake.functions.exact import any_special, exact_sum, round_half_up
from orderlake.operators.cleaning import cast_columns, require_keys

CAST_REPORT_CONTRACTS = (ORDERS, ORDER_ITEMS, ORDER_PAYMENTS, PRODUCTS)


def cast_failures(raw: DataFrame, contract: TopicContract) -> DataFrame:
    """Per cast column of one table: non-blank texts that cleaning turned NULL, and blanks."""
    kept = require_keys(raw.select(*contract.columns), contract.required)
    raw_cols = {f"_raw_{c}": F.col(c) for c in contract.cast_columns}
    cleaned = cast_columns(kept.withColumns(raw_cols), contract)
    aggs = []
    for c in contract.cast_columns:
        raw_c = F.col(f"_raw_{c}")
        aggs.append(F.count_if(~is_blank(raw_c) & F.col(c).isNull()).alias(f"f_{c}"))
        aggs.append(F.count_if(is_blank(raw_c)).alias(f"b_{c}"))
    totals = cleaned.agg(*aggs)
    stack = ", ".join(f"'{c}', f_{c}, b_{c}" for c in contract.cast_columns)
    return totals.selectExpr(
        f"'{contract.table}' AS table_name",
        f"stack({len(contract.cast_columns)}, {stack}) AS (column_name, failed_rows, blank_rows)")


def cast_failure_report(raw_tables: dict[str, DataFrame]) -> DataFrame:
    parts = [cast_failures(raw_tables[c.table], c) for c in CAST_REPORT_CONTRACTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_count(reference: str, referencing: DataFrame, column: str,
                 referenced: DataFrame, key: str) -> DataFrame:
    """Rows and distinct values of ``column`` with no equal ``key`` in ``referenced``."""
    keys = referenced.select(F.col(key).alias("_k")).distinct().withColumn("_hit", F.lit(True))
    probe = referencing.select(F.col(column).alias("_v"))
    joined = probe.join(keys, probe["_v"] == keys["_k"], "left")
    orphan = F.col("_hit").isNull()
    return joined.agg(
        F.count_if(orphan).alias("orphan_rows"),
        F.count_distinct(F.when(orphan, F.col("_v"))).alias("orphan_keys"),
        F.count(F.lit(1)).alias("total_rows"),
    ).select(F.lit(reference).alias("reference"), "orphan_rows", "orphan_keys", "total_rows")


def orphan_reference_report(silver: dict[str, DataFrame]) -> DataFrame:
    items, pays = silver["order_items"], silver["order_payments"]
    orders = silver["orders"]
    parts = [
        orphan_count("order_items.order_id", items, "order_id", orders, "order_id"),
        orphan_count("order_items.product_id", items, "product_id", silver["products"],
                     "product_id"),
        orphan_count("order_items.seller_id", items, "seller_id", silver["sellers"],
                     "seller_id"),
        orphan_count("order_payments.order_id", pays, "order_id", orders, "order_id"),
        orphan_count("shop_orders.customer_id", orders, "customer_id", silver["customers"],
                     "customer_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def payment_order_reconciliation(orders: DataFrame, items: DataFrame,
                                 payments: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Orders whose payments differ from their lines' price plus freight, or that
    lack lines or payments."""
    line_amount = F.coalesce(F.col("price"), F.lit(0.0)) + F.coalesce(F.col("freight_value"),
                                                                        F.lit(0.0))
    per_order_lines = (items.groupBy("order_id")
                       .agg(F.count(F.lit(1)).alias("line_count"),
                            exact_sum(line_amount).alias("_items"),
                            F.coalesce(any_special(line_amount), F.lit(0)).alias("_items_nan")))
    per_order_paid = (payments.groupBy("order_id")
                      .agg(F.count(F.lit(1)).alias("payment_count"),
                           exact_sum("payment_value").alias("_paid"),
                           F.coalesce(any_special("payment_value"), F.lit(0)).alias("_paid_nan")))
    ids = orders.select("order_id").distinct()
    joined = (ids.join(per_order_lines, "order_id", "left")
              .join(per_order_paid, "order_id", "left")
              .fillna(0, ["line_count", "payment_count", "_items_nan", "_paid_nan"]))
    zero = F.lit(0).cast("decimal(38,8)")
    items_total = F.coalesce(F.col("_items"), zero)
    paid_total = F.coalesce(F.col("_paid"), zero)
    nan = F.lit(float("nan"))
    any_nan = (F.col("_items_nan") == 1) | (F.col("_paid_nan") == 1)
    differs = F.abs(paid_total - items_total) > F.lit(tolerance).cast("decimal(10,2)")
    return (joined.withColumns({"_it": items_total, "_pt": paid_total})
            .where(any_nan | differs | (F.col("line_count") == 0) | (F.col("payment_count") == 0))
            .select("order_id",
                    F.when(F.col("_items_nan") == 1, nan)
                    .otherwise(round_half_up(F.col("_it"), 2)).alias("items_total"),
                    F.when(F.col("_paid_nan") == 1, nan)
                    .otherwise(round_half_up(F.col("_pt"), 2)).alias("paid_total"),
                    F.when(any_nan, nan)
                    .otherwise(round_half_up(F.col("_pt") - F.col("_it"), 2)).alias("difference"),
                    F.col("line_count").cast("long"), F.col("payment_count").cast("long")))



# Reference SQL (DuckDB).
def _reference_sql():
    from orderlake.functions.exact import sql_decimal, sql_nan_flag
    from orderlake.functions import sql_rules
    clean = sql_rules.CLEAN_TABLES_SQL
    parts = []
    for contract in CAST_REPORT_CONTRACTS:
        where = " AND ".join(f"{c} IS NOT NULL" for c in contract.required)
        for c in contract.cast_columns:
            if c in contract.timestamps:
                cleaned = sql_rules.sql_timestamp(c)
            elif c in contract.ints:
                cleaned = sql_rules.sql_int(c)
            else:
                cleaned = sql_rules.sql_double(c)
            blank = f"({c} IS NULL OR trim({c}, ' ') = '')"
            parts.append(f"SELECT '{contract.table}' AS table_name, '{c}' AS column_name, "
                         f"count(*) FILTER (WHERE NOT {blank} AND ({cleaned}) IS NULL) AS failed_rows, "
                         f"count(*) FILTER (WHERE {blank}) AS blank_rows "
                         f"FROM {contract.table} WHERE {where}")
    casts = "\nUNION ALL\n".join(parts)
    refs = [("order_items.order_id", "clean_order_items", "order_id", "clean_orders", "order_id"),
            ("order_items.product_id", "clean_order_items", "product_id", "clean_products",
             "product_id"),
            ("order_items.seller_id", "clean_order_items", "seller_id", "clean_sellers",
             "seller_id"),
            ("order_payments.order_id", "clean_order_payments", "order_id", "clean_orders",
             "order_id"),
            ("shop_orders.customer_id", "clean_orders", "customer_id", "clean_customers",
             "customer_id")]
    union = "\nUNION ALL\n".join(
        f"SELECT '{name}' AS reference, t.{col} AS v, "
        f"EXISTS (SELECT 1 FROM {target} x WHERE x.{key} = t.{col}) AS hit FROM {table} t"
        for name, table, col, target, key in refs)
    orphans = f"""{clean},
refs AS ({union})
SELECT reference, count(*) FILTER (WHERE NOT hit) AS orphan_rows,
       count(DISTINCT v) FILTER (WHERE NOT hit) AS orphan_keys, count(*) AS total_rows
FROM refs GROUP BY 1"""
    amount = "(coalesce(price, 0.0) + coalesce(freight_value, 0.0))"
    reconcile = f"""{clean},
ids AS (SELECT DISTINCT order_id FROM clean_orders),
l AS (SELECT order_id, count(*) AS line_count, sum({sql_decimal(amount)}) AS items,
             {sql_nan_flag(amount)} AS inan FROM clean_order_items GROUP BY 1),
p AS (SELECT order_id, count(*) AS payment_count, sum({sql_decimal('payment_value')}) AS paid,
             {sql_nan_flag('payment_value')} AS pnan FROM clean_order_payments GROUP BY 1),
j AS (SELECT ids.order_id, coalesce(line_count, 0) AS line_count,
             coalesce(payment_count, 0) AS payment_count, coalesce(items, 0) AS items,
             coalesce(paid, 0) AS paid, coalesce(inan, 0) AS inan, coalesce(pnan, 0) AS pnan
      FROM ids LEFT JOIN l USING (order_id) LEFT JOIN p USING (order_id))
SELECT order_id,
       CASE WHEN inan = 1 THEN 'NaN'::DOUBLE ELSE round(items, 2)::DOUBLE END AS items_total,
       CASE WHEN pnan = 1 THEN 'NaN'::DOUBLE ELSE round(paid, 2)::DOUBLE END AS paid_total,
       CASE WHEN inan = 1 OR pnan = 1 THEN 'NaN'::DOUBLE ELSE round(paid - items, 2)::DOUBLE END
         AS difference,
       line_count::BIGINT AS line_count, payment_count::BIGINT AS payment_count
FROM j
WHERE inan = 1 OR pnan = 1 OR abs(paid - items) > 0.01 OR line_count = 0 OR payment_count = 0"""
    return casts, orphans, reconcile


CAST_FAILURE_REPORT_SQL, ORPHAN_REFERENCE_REPORT_SQL, PAYMENT_ORDER_RECONCILIATION_SQL = \
    _reference_sql()
