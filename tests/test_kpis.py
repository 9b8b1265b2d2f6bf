import pytest
from orderlake.operators.cleaning import clean_table_sql
from orderlake.plans import jobs
from tests.compare import assert_same


@pytest.mark.parametrize("topic", ["orders", "order_items", "order_payments", "customers",
                                   "products", "sellers"])
def test_cleaning_matches_reference(spark, sf01, topic):
    assert_same(getattr(jobs, f"clean_{topic}")(spark, sf01), sf01, clean_table_sql(topic))


def test_revenue_kpi_sorted_by_gross(spark, sf01):
    rows = jobs.kpi_revenue_by_state_category(spark, sf01).collect()
    gross = [r.total_gross_revenue for r in rows if r.total_gross_revenue is not None
             and r.total_gross_revenue == r.total_gross_revenue]
    assert gross == sorted(gross, reverse=True)


def test_equal_nan_sums_rank_by_id_and_infinite_ones_stay_infinite(spark):
    from orderlake.operators import sales
    nan, inf = float("nan"), float("inf")
    rows = [("c", "b", 9.0), ("c", "b", nan), ("c", "a", nan), ("c", "d", 1.0), ("c", "e", inf), ("c", "f", 1e16), ("c", "f", 0.01),
            ("c", "g", 1e16)]
    lines = spark.createDataFrame(rows, "category string, product_id string, price double")
    ranked = [r.product_id for r in sales.top_products_per_category(lines).orderBy("rank").collect()]
    assert ranked == ["a", "b", "e", "f", "g", "d"]
    states = spark.createDataFrame([("x", 1.0, nan), ("y", 2.0, nan), ("z", 1.0, 1.0)],
                                   "customer_state string, price double, freight_value double")
    assert {r.customer_state: r["rank"] for r in sales.state_revenue_share(states).collect()} == {"x": 1, "y": 1, "z": 3}
