"""Batch jobs over a folder of raw export tables.

Each job takes a session and the folder holding the raw tables, cleans what it
reads exactly as ingestion does, and returns the result DataFrame lazily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import (catalog, components, customers, delivery, enrich, fulfilment, kpis,
                                 models, quality, sales)
from orderlake.plans.silver import silver_table, silver_tables
from orderlake.sources.tables import read_raw_tables


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    return silver_table(spark, folder, "orders")


def clean_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return silver_table(spark, folder, "order_items")


def clean_order_payments(spark: SparkSession, folder: str) -> DataFrame:
    return silver_table(spark, folder, "order_payments")


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    return silver_table(spark, folder, "customers")


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    return silver_table(spark, folder, "products")


def clean_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return silver_table(spark, folder, "sellers")


def kpi_revenue_by_state_category(spark: SparkSession, folder: str) -> DataFrame:
    silver = silver_tables(spark, folder, ("order_items", "orders", "customers", "products"))
    return kpis.kpi_revenue_by_state_category(silver)


def kpi_delivery_sla_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_delivery_sla_by_state(silver_tables(spark, folder, ("orders", "customers")))


def kpi_payment_type_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    silver = silver_tables(spark, folder, ("order_payments", "orders", "customers"))
    return kpis.kpi_payment_type_breakdown(silver)


def enrich_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    s = silver_tables(spark, folder, ("order_items", "orders", "customers", "products"))
    return enrich.order_lines(s["order_items"], s["orders"], s["customers"], s["products"])


def enrich_payments(spark: SparkSession, folder: str) -> DataFrame:
    s = silver_tables(spark, folder, ("order_payments", "orders", "customers"))
    return enrich.payment_facts(s["order_payments"], s["orders"], s["customers"])


def delivered_order_durations(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.delivered_order_durations(silver_table(spark, folder, "orders"))


# Analytics jobs.


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return enrich_order_lines(spark, folder)


def seller_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sales.seller_sales_summary(_lines(spark, folder), silver_table(spark, folder, "sellers"))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return sales.top_products_per_category(_lines(spark, folder))


def top_sellers_per_state(spark: SparkSession, folder: str) -> DataFrame:
    return sales.top_sellers_per_state(_lines(spark, folder))


def daily_orders_and_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales.daily_orders_and_revenue(silver_table(spark, folder, "orders"),
                                          _lines(spark, folder))


def rolling_7day_revenue_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return sales.rolling_7day_revenue_by_state(_lines(spark, folder))


def freight_share_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return sales.freight_share_by_category(_lines(spark, folder))


def category_revenue_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return sales.category_revenue_by_quarter(_lines(spark, folder))


def state_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    return sales.state_revenue_share(_lines(spark, folder))


def order_value_quantiles_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return sales.order_value_quantiles_by_state(_lines(spark, folder))


def _orders_customers(spark: SparkSession, folder: str):
    s = silver_tables(spark, folder, ("orders", "customers"))
    return s["orders"], s["customers"]


def repeat_buyer_rate_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return customers.repeat_buyer_rate_by_state(*_orders_customers(spark, folder))


def customer_rfm_summary(spark: SparkSession, folder: str) -> DataFrame:
    s = silver_tables(spark, folder, ("orders", "customers", "order_payments"))
    return customers.customer_rfm_summary(s["orders"], s["customers"], s["order_payments"])


def monthly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customers.monthly_cohort_retention(*_orders_customers(spark, folder))


def customers_by_normalized_city(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customers_by_normalized_city(silver_table(spark, folder, "customers"))


def approx_distinct_buyers_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return customers.approx_distinct_buyers_by_state(*_orders_customers(spark, folder))


def fulfilment_lead_times_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return customers.fulfilment_lead_times_by_state(*_orders_customers(spark, folder))


def _delivery_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.delivery_pairs(*_orders_customers(spark, folder))


def delivery_sla_by_route(spark: SparkSession, folder: str) -> DataFrame:
    s = silver_tables(spark, folder, ("orders", "order_items", "customers", "sellers"))
    return delivery.delivery_sla_by_route(s["orders"], s["order_items"], s["customers"],
                                          s["sellers"])


def delay_days_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.delay_days_histogram(_delivery_pairs(spark, folder))


def monthly_late_delivery_rate(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.monthly_late_delivery_rate(silver_table(spark, folder, "orders"))


def delivery_days_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.delivery_days_quantiles(_delivery_pairs(spark, folder))


def cast_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.cast_failure_report(read_raw_tables(spark, folder))


def orphan_reference_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_reference_report(silver_tables(spark, folder))


def payment_order_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    s = silver_tables(spark, folder, ("orders", "order_items", "order_payments"))
    return quality.payment_order_reconciliation(s["orders"], s["order_items"],
                                                s["order_payments"])


def order_status_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.order_status_funnel(silver_table(spark, folder, "orders"))


def product_size_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.product_size_by_category(silver_table(spark, folder, "products"))


def installment_mix_by_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.installment_mix_by_payment_type(silver_table(spark, folder, "order_payments"))


def stratified_order_sample(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.stratified_order_sample(silver_table(spark, folder, "orders"))


def copurchased_product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    s = silver_tables(spark, folder, ("order_items", "orders"))
    return catalog.copurchased_product_pairs(s["order_items"], s["orders"])


# Model-based and graph jobs.
def _model_inputs(spark: SparkSession, folder: str):
    s = silver_tables(spark, folder, ("orders", "order_items", "customers", "products",
                                      "sellers"))
    labelled = models.labelled_orders(s["orders"])
    features = models.order_features(s["orders"], s["order_items"], s["customers"],
                                     s["products"], s["sellers"])
    return labelled, features


def delivery_days_regression(spark: SparkSession, folder: str) -> DataFrame:
    return models.delivery_days_regression(*_model_inputs(spark, folder))


def late_delivery_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return models.late_delivery_classifier(*_model_inputs(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return models.customer_segments(customer_rfm_summary(spark, folder))


def category_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return models.category_demand_forecast(_lines(spark, folder))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return models.product_recommendations(_lines(spark, folder),
                                          silver_table(spark, folder, "customers"))


def buyer_seller_components(spark: SparkSession, folder: str) -> DataFrame:
    s = silver_tables(spark, folder, ("order_items", "orders", "customers"))
    return components.connected_components(
        models.buying_edges(s["order_items"], s["orders"], s["customers"]))


def seller_delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    s = silver_tables(spark, folder, ("orders", "order_items", "sellers"))
    return delivery.seller_delivery_performance(s["orders"], s["order_items"], s["sellers"])


def monthly_payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    s = silver_tables(spark, folder, ("order_payments", "orders"))
    return catalog.monthly_payment_mix(s["order_payments"], s["orders"])


def daily_open_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return fulfilment.daily_open_order_backlog(silver_table(spark, folder, "orders"))


def category_delivery_delay(spark: SparkSession, folder: str) -> DataFrame:
    s = silver_tables(spark, folder, ("orders", "order_items", "products"))
    return fulfilment.category_delivery_delay(s["orders"], s["order_items"], s["products"])


def late_delivery_causes(spark: SparkSession, folder: str) -> DataFrame:
    s = silver_tables(spark, folder, ("orders", "order_items", "customers"))
    return fulfilment.late_delivery_causes(s["orders"], s["order_items"], s["customers"])
