"""Sales analytics over the order-line fact (lines of non-canceled orders).

Every function takes the fact built by :func:`orderlake.operators.enrich.order_lines`
(one row per line, order, customer and product pairing) and aggregates it first,
so windows and joins only ever see one row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.exact import (any_special, decimal_ratio_half_up, double_sum,
                                       exact_sum, mean_half_up, plain_exact_sum, round_half_up,
                                       sum_half_up)
from orderlake.operators.enrich import exclude_canceled

QUARTERS = tuple(f"q{y}_{q}" for y in (2017, 2018) for q in (1, 2, 3, 4))


def seller_sales_summary(lines: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller: lines, orders, item revenue, freight and mean price, with its state."""
    per_seller = (lines.groupBy("seller_id")
                  .agg(F.count(F.lit(1)).alias("lines"),
                       F.count_distinct("order_id").alias("orders"),
                       sum_half_up("price", 2).alias("item_revenue"),
                       sum_half_up("freight_value", 2).alias("freight"),
                       mean_half_up("price", 2).alias("avg_price")))
    states = sellers.select("seller_id", "seller_state").dropDuplicates(["seller_id"])
    return (per_seller.join(states, "seller_id", "left")
            .select("seller_id", "seller_state", "lines", "orders", "item_revenue",
                    "freight", "avg_price"))


def _top_per_group(lines: DataFrame, group: str, item: str, k: int,
                   extra: dict) -> DataFrame:
    """Top ``k`` items per group by exact price revenue (NaN first, NULL last)."""
    agg = (lines.groupBy(group, item)
           .agg(double_sum("price").alias("_sum"), plain_exact_sum("price").alias("_exact"),
                sum_half_up("price", 2).alias("revenue"), *extra.values()))
    order = Window.partitionBy(group).orderBy(F.col("_sum").desc_nulls_last(),
                                              F.col("_exact").desc_nulls_last(),
                                              F.col(item).asc())
    return (agg.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select(group, "rank", item, "revenue", *extra.keys()))


def top_products_per_category(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest item revenue in each category."""
    return _top_per_group(lines, "category", "product_id", k,
                          {"lines": F.count(F.lit(1)).alias("lines")})


def top_sellers_per_state(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` sellers with the most item revenue among customers of each state."""
    return _top_per_group(lines, "customer_state", "seller_id", k,
                          {"orders": F.count_distinct("order_id").alias("orders")})


def daily_orders_and_revenue(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per purchase date: distinct non-canceled orders, their lines and item revenue."""
    day = F.to_date("order_purchase_timestamp").alias("purchase_date")
    per_day_orders = (exclude_canceled(orders)
                      .where(F.col("order_purchase_timestamp").isNotNull())
                      .groupBy(day).agg(F.count_distinct("order_id").alias("orders")))
    per_day_lines = (lines.where(F.col("order_purchase_timestamp").isNotNull())
                     .groupBy(day)
                     .agg(F.count(F.lit(1)).alias("lines"),
                          sum_half_up("price", 2).alias("item_revenue")))
    return (per_day_orders.join(per_day_lines, "purchase_date", "left")
            .select("purchase_date", "orders",
                    F.coalesce("lines", F.lit(0)).cast("long").alias("lines"), "item_revenue"))


def rolling_7day_revenue_by_state(lines: DataFrame) -> DataFrame:
    """Per (customer_state, date): the day's item revenue and the trailing 7 days'."""
    daily = (lines.where(F.col("order_purchase_timestamp").isNotNull())
             .groupBy("customer_state", F.to_date("order_purchase_timestamp").alias("date"))
             .agg(exact_sum("price").alias("_sum"), double_sum("price").alias("_double"),
                  F.coalesce(any_special("price"), F.lit(0)).alias("_nan")))
    week = (Window.partitionBy("customer_state")
            .orderBy(F.unix_date("date")).rangeBetween(-6, 0))
    return (daily
            .withColumn("_sum7", F.sum("_sum").over(week))
            .withColumn("_nan7", F.max("_nan").over(week))
            .withColumn("_double7", F.sum("_double").over(week))
            .select("customer_state", "date",
                    F.when(F.col("_nan") == 1, F.col("_double"))
                    .otherwise(round_half_up(F.col("_sum"), 2)).alias("day_revenue"),
                    F.when(F.col("_nan7") == 1, F.col("_double7"))
                    .otherwise(round_half_up(F.col("_sum7"), 2)).alias("revenue_7d")))


def freight_share_by_category(lines: DataFrame) -> DataFrame:
    """Per category: the share of the amount paid for lines that went to freight."""
    priced = lines.where(F.col("price").isNotNull() & F.col("freight_value").isNotNull())
    gross = F.col("price") + F.col("freight_value")
    agg = (priced.groupBy("category")
           .agg(F.count(F.lit(1)).alias("lines"),
                sum_half_up("freight_value", 2).alias("freight_total"),
                sum_half_up(gross, 2).alias("gross_total"),
                exact_sum("freight_value").alias("_f"), exact_sum(gross).alias("_g"),
                double_sum("freight_value").alias("_f_double"), double_sum(gross).alias("_g_double"),
                F.coalesce(any_special(gross), F.lit(0)).alias("_nan")))
    share = (F.when(F.col("_nan") == 1, F.try_divide("_f_double", "_g_double") * 100)
             .otherwise(decimal_ratio_half_up(F.col("_f"), F.col("_g"), 2, 100)))
    return agg.select("category", "lines", "freight_total", "gross_total",
                      share.alias("freight_share_percentage"))


def category_revenue_by_quarter(lines: DataFrame) -> DataFrame:
    """Item revenue per category, one column per calendar quarter of 2017-2018."""
    dated = lines.where(F.col("order_purchase_timestamp").isNotNull()).withColumn(
        "_q", F.concat(F.lit("q"), F.year("order_purchase_timestamp").cast("string"),
                       F.lit("_"), F.quarter("order_purchase_timestamp").cast("string")))
    per_quarter = [sum_half_up(F.when(F.col("_q") == q, F.col("price")), 2).alias(q)
                   for q in QUARTERS]
    return (dated.groupBy("category")
            .agg(*per_quarter, sum_half_up("price", 2).alias("total"))
            .select("category", *QUARTERS, "total"))


def state_revenue_share(lines: DataFrame) -> DataFrame:
    """Each state's gross revenue, its share of the total and its rank."""
    gross = F.col("price") + F.col("freight_value")
    per_state = (lines.groupBy("customer_state")
                 .agg(exact_sum(gross).alias("_g"), double_sum(gross).alias("_double"),
                      plain_exact_sum(gross).alias("_exact"),
                      F.coalesce(any_special(gross), F.lit(0)).alias("_nan"),
                      sum_half_up(gross, 2).alias("gross")))
    everything = Window.partitionBy()
    ranked = Window.orderBy(F.col("_double").desc_nulls_last(), F.col("_exact").desc_nulls_last())
    with_total = (per_state
                  .withColumn("_total", F.sum("_g").over(everything))
                  .withColumn("_double_total", F.sum("_double").over(everything))
                  .withColumn("_any_nan", F.max("_nan").over(everything)))
    share = (F.when(F.col("_any_nan") == 1, F.try_divide("_double", "_double_total") * 100)
             .otherwise(decimal_ratio_half_up(F.col("_g"), F.col("_total"), 2, 100)))
    return with_total.select("customer_state", "gross", share.alias("share_percentage"),
                             F.rank().over(ranked).cast("int").alias("rank"))


def order_values(lines: DataFrame) -> DataFrame:
    """Per (customer_state, order_id): the exact value of its distinct priced lines."""
    distinct_lines = (lines.where(F.col("price").isNotNull()
                                  & F.col("freight_value").isNotNull())
                      .select("customer_state", "order_id", "order_item_id", "product_id",
                              "seller_id", "price", "freight_value")
                      .dropDuplicates())
    gross = F.col("price") + F.col("freight_value")
    return (distinct_lines.groupBy("customer_state", "order_id")
            .agg(F.coalesce(any_special(gross), F.lit(0)).alias("_nan"),
                 exact_sum(gross).cast("double").alias("order_value")))


def order_value_quantiles_by_state(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per state."""
    values = order_values(lines).where((F.col("_nan") == 0) & F.col("order_value").isNotNull())
    q = F.percentile_approx("order_value", [0.5, 0.9, 0.99], accuracy)
    return (values.groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("customer_state", "orders", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


# Reference SQL (DuckDB) over the order-line fact.
def _reference_sql():
    from orderlake.functions.exact import sql_mean_half_up, sql_sum_half_up, sql_sum_order
    from orderlake.operators.enrich import ORDER_LINES_SQL
    from orderlake.operators.cleaning import CLEAN_TABLES_SQL
    body = ORDER_LINES_SQL[len(CLEAN_TABLES_SQL):]
    lines_cte = f"{CLEAN_TABLES_SQL},\nlines AS ({body})"
    seller = f"""{lines_cte}
SELECT l.seller_id, s.seller_state, count(*) AS lines, count(DISTINCT l.order_id) AS orders,
       {sql_sum_half_up('l.price', 2)} AS item_revenue,
       {sql_sum_half_up('l.freight_value', 2)} AS freight,
       {sql_mean_half_up('l.price', 2)} AS avg_price
FROM lines l LEFT JOIN clean_sellers s ON l.seller_id = s.seller_id
GROUP BY 1, 2"""
    top = f"""{lines_cte},
agg AS (SELECT category, product_id, count(*) AS lines,
               {sql_sum_half_up('price', 2)} AS revenue,
               row_number() OVER (PARTITION BY category
                                  ORDER BY {sql_sum_order('price')}, product_id) AS rank
        FROM lines GROUP BY 1, 2)
SELECT category, rank::INTEGER AS rank, product_id, revenue, lines FROM agg WHERE rank <= 10"""
    daily = f"""{lines_cte},
o AS (SELECT order_purchase_timestamp::DATE AS purchase_date, count(DISTINCT order_id) AS orders
      FROM clean_orders WHERE order_status <> 'canceled' AND order_purchase_timestamp IS NOT NULL
      GROUP BY 1),
l AS (SELECT order_purchase_timestamp::DATE AS purchase_date, count(*) AS lines,
             {sql_sum_half_up('price', 2)} AS item_revenue
      FROM lines WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1)
SELECT o.purchase_date, o.orders, coalesce(l.lines, 0) AS lines, l.item_revenue
FROM o LEFT JOIN l ON o.purchase_date = l.purchase_date"""
    return seller, top, daily


SELLER_SALES_SUMMARY_SQL, TOP_PRODUCTS_PER_CATEGORY_SQL, DAILY_ORDERS_AND_REVENUE_SQL = \
    _reference_sql()


def _more_reference_sql():
    from orderlake.functions.exact import (sql_decimal, sql_decimal_ratio_half_up, sql_nan_flag,
                                           sql_sum_half_up, sql_sum_order)
    from orderlake.operators.cleaning import CLEAN_TABLES_SQL
    from orderlake.operators.enrich import ORDER_LINES_SQL
    lines_cte = f"{CLEAN_TABLES_SQL},\nlines AS ({ORDER_LINES_SQL[len(CLEAN_TABLES_SQL):]})"
    gross = "(price + freight_value)"
    freight = f"""{lines_cte},
a AS (SELECT category, count(*) AS lines,
             {sql_sum_half_up('freight_value', 2)} AS freight_total,
             {sql_sum_half_up(gross, 2)} AS gross_total,
             sum({sql_decimal('freight_value')}) AS f, sum({sql_decimal(gross)}) AS g,
             {sql_nan_flag(gross)} AS nan
      FROM lines WHERE price IS NOT NULL AND freight_value IS NOT NULL GROUP BY 1)
SELECT category, lines, freight_total, gross_total,
       CASE WHEN nan = 1 THEN 'NaN'::DOUBLE ELSE {sql_decimal_ratio_half_up('f', 'g', 2, 100)} END
         AS freight_share_percentage
FROM a"""
    quarter_cols = ",\n       ".join(
        f"{sql_sum_half_up(f'CASE WHEN q = {chr(39)}{q}{chr(39)} THEN price END', 2)} AS {q}"
        for q in QUARTERS)
    quarter = f"""{lines_cte},
d AS (SELECT *, 'q' || year(order_purchase_timestamp) || '_' || quarter(order_purchase_timestamp) AS q
      FROM lines WHERE order_purchase_timestamp IS NOT NULL)
SELECT category,
       {quarter_cols},
       {sql_sum_half_up('price', 2)} AS total
FROM d GROUP BY 1"""
    share = f"""{lines_cte},
s AS (SELECT customer_state, sum({sql_decimal(gross)}) AS g, {sql_nan_flag(gross)} AS nan,
             {sql_sum_half_up(gross, 2)} AS gross,
             rank() OVER (ORDER BY {sql_sum_order(gross)}) AS rank
      FROM lines GROUP BY 1),
t AS (SELECT *, sum(g) OVER () AS total, max(nan) OVER () AS any_nan FROM s)
SELECT customer_state, gross,
       CASE WHEN any_nan = 1 THEN 'NaN'::DOUBLE
            ELSE {sql_decimal_ratio_half_up('g', 'total', 2, 100)} END AS share_percentage,
       rank::INTEGER AS rank
FROM t"""
    sellers = f"""{lines_cte},
agg AS (SELECT customer_state, seller_id, count(DISTINCT order_id) AS orders,
               {sql_sum_half_up('price', 2)} AS revenue,
               row_number() OVER (PARTITION BY customer_state
                                  ORDER BY {sql_sum_order('price')}, seller_id) AS rank
        FROM lines GROUP BY 1, 2)
SELECT customer_state, rank::INTEGER AS rank, seller_id, revenue, orders FROM agg
WHERE rank <= 5"""
    rolling = f"""{lines_cte},
d AS (SELECT customer_state, order_purchase_timestamp::DATE AS date,
             sum({sql_decimal('price')}) AS s, coalesce({sql_nan_flag('price')}, 0) AS nan
      FROM lines WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2),
w AS (SELECT *, sum(s) OVER win AS s7, max(nan) OVER win AS nan7 FROM d
      WINDOW win AS (PARTITION BY customer_state ORDER BY date
                     RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW))
SELECT customer_state, date,
       CASE WHEN nan = 1 THEN 'NaN'::DOUBLE ELSE round(s, 2)::DOUBLE END AS day_revenue,
       CASE WHEN nan7 = 1 THEN 'NaN'::DOUBLE ELSE round(s7, 2)::DOUBLE END AS revenue_7d
FROM w"""
    return freight, quarter, share, sellers, rolling


(FREIGHT_SHARE_BY_CATEGORY_SQL, CATEGORY_REVENUE_BY_QUARTER_SQL, STATE_REVENUE_SHARE_SQL,
 TOP_SELLERS_PER_STATE_SQL, ROLLING_7DAY_REVENUE_SQL) = _more_reference_sql()
