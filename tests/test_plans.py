"""Physical plans: filters and projections reach the scans, no Python in the hot path."""

from orderlake.plans import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_revenue_kpi_pushes_filters_and_prunes_columns(spark, sf01):
    plan = _plan(jobs.kpi_revenue_by_state_category(spark, sf01))
    assert "PushedFilters: [IsNotNull(order_status), Not(EqualTo(order_status,canceled))" in plan
    assert "ReadSchema: struct<order_id:string,customer_id:string,order_status:string>" in plan
    assert "ReadSchema: struct<customer_id:string,customer_state:string>" in plan
    assert "ReadSchema: struct<product_id:string,product_category_name:string>" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_delivery_kpi_pushes_status_filter(spark, sf01):
    plan = _plan(jobs.kpi_delivery_sla_by_state(spark, sf01))
    assert "EqualTo(order_status,delivered)" in plan
    assert "Python" not in plan


def test_cleaning_runs_in_generated_code(spark, sf01):
    for topic in ("orders", "order_items", "order_payments", "products"):
        plan = _plan(getattr(jobs, f"clean_{topic}")(spark, sf01))
        assert "Python" not in plan
        assert "WholeStageCodegen" in plan or "*(" in plan
