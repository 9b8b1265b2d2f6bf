"""Customer analytics: persons, repeat buying, recency-frequency-money, cohorts.

A person is a ``customer_unique_id``; each order carries its own
``customer_id``, so persons are found by joining orders to customer rows.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from orderlake.functions.exact import (any_special, exact_sum, percent_half_up,
                                       ratio_half_up, round_half_up)
from orderlake.operators.enrich import exclude_canceled

# Recency is measured in calendar days up to this date.
RECENCY_REFERENCE_DATE = "2019-01-01"


def buying_pairs(orders: DataFrame, customers: DataFrame,
                 require_purchase_time: bool = False) -> DataFrame:
    """Non-canceled orders with a status, paired with every matching customer row."""
    kept = exclude_canceled(orders)
    if require_purchase_time:
        kept = kept.where(F.col("order_purchase_timestamp").isNotNull())
    cust = customers.select("customer_id", "customer_unique_id", "customer_state")
    return (kept.select("order_id", "customer_id", "order_purchase_timestamp")
            .join(cust, "customer_id", "inner"))


def repeat_buyer_rate_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per state: persons who bought, and those with at least two distinct orders."""
    per_person = (buying_pairs(orders, customers)
                  .groupBy("customer_state", "customer_unique_id")
                  .agg(F.count_distinct("order_id").alias("_orders")))
    # Buyers without a person id count for no one, but keep their state in the result.
    buyers = F.count("customer_unique_id")
    repeat = F.count_if(F.col("customer_unique_id").isNotNull() & (F.col("_orders") >= 2))
    return (per_person.groupBy("customer_state")
            .agg(buyers.alias("buyers"), repeat.alias("repeat_buyers"),
                 percent_half_up(repeat, buyers).alias("repeat_rate_percentage")))


def customer_rfm_summary(orders: DataFrame, customers: DataFrame,
                         payments: DataFrame) -> DataFrame:
    """Per person: last purchase, recency in days, distinct orders and money paid."""
    pairs = buying_pairs(orders, customers, require_purchase_time=True)
    per_order_paid = (payments.groupBy("order_id")
                      .agg(exact_sum("payment_value").alias("_paid"),
                           F.coalesce(any_special("payment_value"), F.lit(0)).alias("_nan")))
    person_orders = (pairs.groupBy("customer_unique_id", "order_id")
                     .agg(F.max("order_purchase_timestamp").alias("_last")))
    per_person = (person_orders.join(per_order_paid, "order_id", "left")
                  .groupBy("customer_unique_id")
                  .agg(F.max("_last").alias("last_purchase"),
                       F.count(F.lit(1)).alias("frequency"),
                       F.coalesce(F.sum("_paid"), F.lit(0)).alias("_money"),
                       F.max("_nan").alias("_nan")))
    recency = F.datediff(F.lit(RECENCY_REFERENCE_DATE).cast("date"), F.to_date("last_purchase"))
    monetary = (F.when(F.col("_nan") == 1, F.lit(float("nan")))
                .otherwise(round_half_up(F.col("_money"), 2)))
    return per_person.select("customer_unique_id", "last_purchase",
                             recency.cast("int").alias("recency_days"), "frequency",
                             monetary.alias("monetary"))


def monthly_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of each first-purchase-month cohort still buying in each later month."""
    months = (buying_pairs(orders, customers, require_purchase_time=True)
              .where(F.col("customer_unique_id").isNotNull())
              .select("customer_unique_id",
                      F.date_trunc("month", "order_purchase_timestamp").alias("_month"))
              .dropDuplicates())
    cohorts = months.groupBy("customer_unique_id").agg(F.min("_month").alias("_cohort"))
    sizes = cohorts.groupBy("_cohort").agg(F.count(F.lit(1)).alias("cohort_customers"))
    offset = F.months_between("_month", "_cohort").cast("int")
    active = (months.join(cohorts, "customer_unique_id")
              .groupBy("_cohort", offset.alias("month_offset"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    return (active.join(sizes, "_cohort")
            .select(F.date_format("_cohort", "yyyy-MM").alias("cohort_month"), "month_offset",
                    "active_customers", "cohort_customers",
                    percent_half_up(F.col("active_customers"), F.col("cohort_customers"))
                    .alias("retention_percentage")))


def fold_city(text: str | None) -> str | None:
    """City text folded for matching: NFKD without combining marks, lower-case,
    white space runs collapsed to one space, ends trimmed."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(stripped.lower().split())


def _fold_cities(cities: pd.Series) -> pd.Series:
    return cities.map(fold_city)


# Python workers receive the folding code by value, so executors need not have
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
fold_city_udf = pandas_udf(_fold_cities, StringType())


def customers_by_normalized_city(customers: DataFrame) -> DataFrame:
    """Customers per (state, city) after folding case, accents and spacing.

    The folding runs once per distinct raw city text (Arrow-batched), and the
    folded keys are joined back, so the Python step scales with the number of
    spellings rather than the number of customers.
    """
    rows = customers.where(F.col("customer_city").isNotNull())
    keys = (rows.select("customer_city").distinct()
            .withColumn("city_key", fold_city_udf("customer_city")))
    return (rows.join(keys, "customer_city")
            .withColumn("state_key", F.upper(F.trim("customer_state")))
            .groupBy("state_key", "city_key")
            .agg(F.count_distinct("customer_id").alias("customers"),
                 F.count_distinct("customer_unique_id").alias("persons"),
                 F.count_distinct("customer_city").alias("spellings")))


def approx_distinct_buyers_by_state(orders: DataFrame, customers: DataFrame,
                                    relative_sd: float = 0.01) -> DataFrame:
    """Per state: exact distinct orders and a HyperLogLog++ estimate of persons.

    The two are counted apart: beside a distinct count Spark would keep a sketch of
    several kilobytes for every order instead of one for every state.
    """
    pairs = buying_pairs(orders, customers)
    counted = (pairs.select("customer_state", "order_id").distinct()
               .groupBy("customer_state").agg(F.count(F.lit(1)).alias("orders")))
    estimated = (pairs.groupBy(F.col("customer_state").alias("_state"))
                 .agg(F.approx_count_distinct("customer_unique_id", relative_sd)
                      .cast("double").alias("estimated_buyers")))
    return (counted.join(estimated, F.col("customer_state").eqNullSafe(F.col("_state")))
            .select("customer_state", "orders", "estimated_buyers"))


def fulfilment_lead_times_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per state: mean hours purchase-to-approval and mean days approval-to-carrier."""
    cust = customers.select("customer_id", "customer_state")
    pairs = orders.select("customer_id", "order_purchase_timestamp", "order_approved_at",
                          "order_delivered_carrier_date").join(cust, "customer_id")
    approval = (F.unix_seconds("order_approved_at")
                - F.unix_seconds("order_purchase_timestamp"))
    carrier = (F.unix_seconds("order_delivered_carrier_date")
               - F.unix_seconds("order_approved_at"))
    return (pairs.groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("orders"),
                 ratio_half_up(F.sum(approval), F.count(approval) * 3600, 2)
                 .alias("approval_hours"),
                 ratio_half_up(F.sum(carrier), F.count(carrier) * 86400, 2)
                 .alias("carrier_days")))


# Reference SQL (DuckDB) over the cleaned tables.
def _reference_sql():
    from orderlake.functions.exact import sql_percent_half_up, sql_ratio_half_up
    from orderlake.operators.cleaning import CLEAN_TABLES_SQL
    repeat = f"""{CLEAN_TABLES_SQL},
p AS (SELECT c.customer_state, c.customer_unique_id, count(DISTINCT o.order_id) AS n
      FROM clean_orders o JOIN clean_customers c ON o.customer_id = c.customer_id
      WHERE o.order_status <> 'canceled' AND c.customer_unique_id IS NOT NULL
      GROUP BY 1, 2)
SELECT customer_state, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       {sql_percent_half_up('count(*) FILTER (WHERE n >= 2)', 'count(*)')} AS repeat_rate_percentage
FROM p GROUP BY 1"""
    lead = f"""{CLEAN_TABLES_SQL},
p AS (SELECT c.customer_state,
             epoch(o.order_approved_at) - epoch(o.order_purchase_timestamp) AS a,
             epoch(o.order_delivered_carrier_date) - epoch(o.order_approved_at) AS b
      FROM clean_orders o JOIN clean_customers c ON o.customer_id = c.customer_id)
SELECT customer_state, count(*) AS orders,
       {sql_ratio_half_up('sum(a)', 'count(a) * 3600', 2)} AS approval_hours,
       {sql_ratio_half_up('sum(b)', 'count(b) * 86400', 2)} AS carrier_days
FROM p GROUP BY 1"""
    return repeat, lead


REPEAT_BUYER_RATE_SQL, FULFILMENT_LEAD_TIMES_SQL = _reference_sql()


def _rfm_cohort_sql():
    from orderlake.functions.exact import sql_decimal, sql_nan_flag, sql_percent_half_up
    from orderlake.operators.cleaning import CLEAN_TABLES_SQL
    pairs = """pairs AS (SELECT c.customer_unique_id, o.order_id, o.order_purchase_timestamp
      FROM clean_orders o JOIN clean_customers c ON o.customer_id = c.customer_id
      WHERE o.order_status <> 'canceled' AND o.order_purchase_timestamp IS NOT NULL)"""
    rfm = f"""{CLEAN_TABLES_SQL},
{pairs},
po AS (SELECT customer_unique_id, order_id, max(order_purchase_timestamp) AS last
       FROM pairs GROUP BY 1, 2),
pay AS (SELECT order_id, sum({sql_decimal('payment_value')}) AS paid,
               {sql_nan_flag('payment_value')} AS nan
        FROM clean_order_payments GROUP BY 1)
SELECT customer_unique_id, max(last) AS last_purchase,
       date_diff('day', max(last)::DATE, DATE '{RECENCY_REFERENCE_DATE}')::INTEGER AS recency_days,
       count(*) AS frequency,
       CASE WHEN max(nan) = 1 THEN 'NaN'::DOUBLE ELSE round(coalesce(sum(paid), 0), 2)::DOUBLE END
         AS monetary
FROM po LEFT JOIN pay USING (order_id) GROUP BY 1"""
    cohort = f"""{CLEAN_TABLES_SQL},
{pairs},
m AS (SELECT DISTINCT customer_unique_id AS u, date_trunc('month', order_purchase_timestamp) AS month
      FROM pairs WHERE customer_unique_id IS NOT NULL),
co AS (SELECT u, min(month) AS cohort FROM m GROUP BY 1),
sz AS (SELECT cohort, count(*) AS n FROM co GROUP BY 1)
SELECT strftime(co.cohort, '%Y-%m') AS cohort_month,
       date_diff('month', co.cohort, m.month)::INTEGER AS month_offset,
       count(*) AS active_customers, sz.n AS cohort_customers,
       {sql_percent_half_up('count(*)', 'sz.n')} AS retention_percentage
FROM m JOIN co USING (u) JOIN sz USING (cohort)
GROUP BY co.cohort, month_offset, sz.n"""
    return rfm, cohort


CUSTOMER_RFM_SUMMARY_SQL, MONTHLY_COHORT_RETENTION_SQL = _rfm_cohort_sql()


def _city_sql():
    from orderlake.operators.cleaning import CLEAN_TABLES_SQL
    return f"""{CLEAN_TABLES_SQL},
k AS (SELECT upper(trim(customer_state, ' ')) AS state_key,
             lower(trim(regexp_replace(strip_accents(customer_city), '\\s+', ' ', 'g'))) AS city_key,
             customer_id, customer_unique_id, customer_city
      FROM clean_customers WHERE customer_city IS NOT NULL)
SELECT state_key, city_key, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_unique_id) AS persons, count(DISTINCT customer_city) AS spellings
FROM k GROUP BY 1, 2"""


CUSTOMERS_BY_NORMALIZED_CITY_SQL = _city_sql()
