"""Catalog, status and payment-mix reports, plus audit sampling and basket pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.contracts import ORDERS, UNSPECIFIED_CATEGORY
from orderlake.functions.exact import (as_decimal, percent_half_up, ratio_half_up,
                                       sum_half_up)
from orderlake.operators.enrich import exclude_canceled


def order_status_funnel(orders: DataFrame) -> DataFrame:
    """Per exact status: rows, distinct orders and how many reached each milestone."""
    return (orders.groupBy("order_status")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("order_id").alias("orders"),
                 F.count("order_approved_at").alias("approved"),
                 F.count("order_delivered_carrier_date").alias("handed_to_carrier"),
                 F.count("order_delivered_customer_date").alias("delivered_to_customer")))


def product_size_by_category(products: DataFrame) -> DataFrame:
    """Per category: listings, mean weight, mean package volume, incomplete listings."""
    rows = products.dropDuplicates().withColumn(
        "category", F.coalesce("product_category_name", F.lit(UNSPECIFIED_CATEGORY)))
    weight = F.when(~F.isnan("product_weight_g"), as_decimal("product_weight_g"))
    dims = ("product_length_cm", "product_height_cm", "product_width_cm")
    all_dims = F.lit(True)
    for d in dims:
        all_dims = all_dims & F.col(d).isNotNull() & ~F.isnan(d)
    volume = F.when(all_dims, as_decimal(dims[0]) * as_decimal(dims[1]) * as_decimal(dims[2]))
    volume_scale = 6
    return (rows.groupBy("category")
            .agg(F.count_distinct("product_id").alias("products"),
                 ratio_half_up(F.sum(weight), F.count(weight), 1, 8).alias("avg_weight_g"),
                 ratio_half_up(F.sum(volume.cast(f"decimal(38,{volume_scale})")),
                               F.count(volume), 1, volume_scale).alias("avg_volume_cm3"),
                 F.count_distinct(F.when(F.col("product_photos_qty").isNull(),
                                         F.col("product_id"))).alias("incomplete_listings")))


def installment_mix_by_payment_type(payments: DataFrame) -> DataFrame:
    """How payments of each type split over installment counts."""
    mix = (payments.groupBy("payment_type", "payment_installments")
           .agg(F.count(F.lit(1)).alias("payments"),
                sum_half_up("payment_value", 2).alias("total_value")))
    per_type = Window.partitionBy("payment_type")
    return mix.withColumn("share_percentage",
                          percent_half_up(F.col("payments"),
                                          F.sum("payments").over(per_type)))


def stratified_order_sample(orders: DataFrame, fraction: float = 0.01, seed: int = 42,
                            min_stratum: int = 100) -> DataFrame:
    """About ``fraction`` of the rows of every status, decided per row by a seeded hash.

    Each row's decision depends only on the seed, the row's values and its
    occurrence number among identical rows, so the sample is the same for the
    same input however it is partitioned.  Statuses with fewer than
    ``min_stratum`` rows are kept whole.
    """
    cols = list(ORDERS.columns)
    identical = Window.partitionBy(*cols).orderBy(F.lit(1))
    numbered = orders.select(*cols).withColumn("_copy", F.row_number().over(identical))
    sizes = orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("_n"))
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols], F.col("_copy")),
                    F.lit(1_000_000))
    keep = (F.col("_n") < min_stratum) | (bucket < F.lit(int(fraction * 1_000_000)))
    return (numbered.join(sizes, numbered["order_status"].eqNullSafe(sizes["order_status"]))
            .drop(sizes["order_status"])
            .where(keep)
            .select(F.col("order_status").alias("stratum"), "order_id", "customer_id",
                    "order_status", "order_purchase_timestamp"))


def copurchased_product_pairs(items: DataFrame, orders: DataFrame,
                              min_orders: int = 2) -> DataFrame:
    """Unordered pairs of different products bought together in at least ``min_orders`` baskets.

    Baskets are the distinct products of each non-canceled order.  A pair can
    only reach ``min_orders`` baskets if each of its products does, so products
    seen in fewer baskets are removed before the self-join on ``order_id``.
    """
    kept = exclude_canceled(orders).select("order_id").distinct()
    baskets = items.select("order_id", "product_id").distinct().join(kept, "order_id", "left_semi")
    support = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_baskets"))
    frequent = baskets.join(support.where(F.col("_baskets") >= min_orders).select("product_id"),
                            "product_id", "left_semi")
    a = frequent.select("order_id", F.col("product_id").alias("product_a"))
    b = frequent.select("order_id", F.col("product_id").alias("product_b"))
    return (a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
            .where(F.col("orders") >= min_orders))


# Reference SQL (DuckDB) over the cleaned tables.
def _reference_sql():
    from orderlake.functions.exact import sql_percent_half_up, sql_sum_half_up
    from orderlake.operators.cleaning import CLEAN_TABLES_SQL
    funnel = f"""{CLEAN_TABLES_SQL}
SELECT order_status, count(*) AS rows, count(DISTINCT order_id) AS orders,
       count(order_approved_at) AS approved, count(order_delivered_carrier_date) AS handed_to_carrier,
       count(order_delivered_customer_date) AS delivered_to_customer
FROM clean_orders GROUP BY 1"""
    mix = f"""{CLEAN_TABLES_SQL},
m AS (SELECT payment_type, payment_installments, count(*) AS payments,
             {sql_sum_half_up('payment_value', 2)} AS total_value
      FROM clean_order_payments GROUP BY 1, 2)
SELECT payment_type, payment_installments, payments, total_value,
       {sql_percent_half_up('payments', 'sum(payments) OVER (PARTITION BY payment_type)')} AS share_percentage
FROM m"""
    return funnel, mix


ORDER_STATUS_FUNNEL_SQL, INSTALLMENT_MIX_SQL = _reference_sql()


def _size_sql():
    from orderlake.functions.exact import sql_ratio_half_up
    from orderlake.operators.cleaning import CLEAN_TABLES_SQL
    w = "product_weight_g"
    dims = ("product_length_cm", "product_height_cm", "product_width_cm")
    ok = " AND ".join(f"{d} IS NOT NULL AND NOT isnan({d})" for d in dims)
    vol = f"(CASE WHEN {ok} THEN ({' * '.join(dims)})::DECIMAL(38,6) END)"
    weight = f"(CASE WHEN NOT isnan({w}) THEN {w}::DECIMAL(28,8) END)"
    return f"""{CLEAN_TABLES_SQL},
p AS (SELECT DISTINCT * FROM clean_products)
SELECT coalesce(product_category_name, 'unspecified') AS category,
       count(DISTINCT product_id) AS products,
       {sql_ratio_half_up(f'sum({weight})', f'count({weight})', 1, 8)} AS avg_weight_g,
       {sql_ratio_half_up(f'sum({vol})', f'count({vol})', 1, 6)} AS avg_volume_cm3,
       count(DISTINCT CASE WHEN product_photos_qty IS NULL THEN product_id END)
         AS incomplete_listings
FROM p GROUP BY 1"""


PRODUCT_SIZE_BY_CATEGORY_SQL = _size_sql()


def _pairs_sql():
    from orderlake.operators.cleaning import CLEAN_TABLES_SQL
    return f"""{CLEAN_TABLES_SQL},
b AS (SELECT DISTINCT i.order_id, i.product_id FROM clean_order_items i
      WHERE i.order_id IN (SELECT order_id FROM clean_orders WHERE order_status <> 'canceled'))
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING count(*) >= 2"""


COPURCHASED_PRODUCT_PAIRS_SQL = _pairs_sql()


def monthly_payment_mix(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Per purchase month and payment type: payments, value paid and mean installments.

    Each payment pairs with every order row of its order_id (any status);
    orders without a purchase time are left out.  Sums and means are exact,
    rounded half up.
    """
    from orderlake.functions.exact import int_mean_half_up
    dated = (orders.where(F.col("order_purchase_timestamp").isNotNull())
             .select("order_id", F.date_format("order_purchase_timestamp", "yyyy-MM")
                     .alias("purchase_month")))
    return (payments.join(dated, "order_id")
            .groupBy("purchase_month", "payment_type")
            .agg(F.count(F.lit(1)).alias("payments"),
                 sum_half_up("payment_value", 2).alias("total_value"),
                 int_mean_half_up("payment_installments", 1).alias("avg_installments")))


def _payment_mix_sql():
    from orderlake.functions.exact import sql_int_mean_half_up, sql_sum_half_up
    from orderlake.operators.cleaning import CLEAN_TABLES_SQL
    return f"""{CLEAN_TABLES_SQL}
SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS purchase_month, p.payment_type,
       count(*) AS payments, {sql_sum_half_up('p.payment_value', 2)} AS total_value,
       {sql_int_mean_half_up('p.payment_installments', 1)} AS avg_installments
FROM clean_order_payments p JOIN clean_orders o ON p.order_id = o.order_id
WHERE o.order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2"""


MONTHLY_PAYMENT_MIX_SQL = _payment_mix_sql()
