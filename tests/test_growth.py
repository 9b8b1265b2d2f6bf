"""Jobs whose tasks must stay small when the tables grow."""

from pyspark.sql import functions as F

from orderlake.operators import customers, models
from orderlake.plans import jobs, maintenance


def test_compaction_keeps_stored_files_together(spark, tmp_path):
    source, target = str(tmp_path / "source"), str(tmp_path / "target")
    spark.range(0, 80_000, 1, 8).withColumn("file", F.spark_partition_id()).write.parquet(source)
    size = sum(f.stat().st_size for f in (tmp_path / "source").glob("*.parquet"))
    rows = maintenance.compact(spark, source, target, size // 2 + 1)
    assert rows.count() == 80_000 and rows.select("id").distinct().count() == 80_000
    files = rows.select("file", F.input_file_name().alias("into")).distinct().groupBy("file").count()
    assert files.where("count > 1").count() == 0
    assert rows.select(F.input_file_name()).distinct().count() == 2


def test_buyer_sketches_are_kept_per_state_not_per_order(spark):
    orders = spark.createDataFrame([("o1", "c1", "new", None), ("o1", "c1", "new", None), ("o2", "c2", "new", None)],
                                   "order_id string, customer_id string, order_status string, "
                                   "order_purchase_timestamp timestamp")
    people = spark.createDataFrame([("c1", "p1", None), ("c2", "p1", "SP"), ("c2", "p1", "SP")],
                                   "customer_id string, customer_unique_id string, customer_state string")
    result = customers.approx_distinct_buyers_by_state(orders, people)
    assert {tuple(r) for r in result.collect()} == {(None, 1, 1.0), ("SP", 1, 1.0)}
    steps = result._jdf.queryExecution().executedPlan().toString().splitlines()
    sketches = [s for s in steps if "approx_count_distinct" in s]
    assert sketches and not any("order_id" in s.split("functions=")[0] for s in sketches)


def test_models_read_their_features_from_one_stored_table(spark, sf01):
    files = jobs.delivery_days_regression(spark, sf01).inputFiles()
    assert files and all("model_input" in f for f in files)


def test_ten_unbought_products_for_light_and_heavy_buyers(spark):
    # Made-up purchases: person 0 buys 70 of 90 products, the others one or two.
    bought = [(0, p) for p in range(70)] + [(c, (c * 7 + i) % 90) for c in range(1, 200) for i in range(1 + c % 2)]
    lines = spark.createDataFrame([(f"c{c}", f"p{p}") for c, p in bought], "customer_id string, product_id string")
    people = spark.createDataFrame([(f"c{c}", f"u{c}") for c in range(200)],
                                   "customer_id string, customer_unique_id string")
    found = {}
    for r in models.product_recommendations(lines, people).collect():
        found.setdefault(r.customer_unique_id, {})[r.rank] = (r.product_id, r.score)
    assert len(found) == 200
    for c in range(200):
        mine = found[f"u{c}"]
        assert sorted(mine) == list(range(1, 11)) and len({p for p, _ in mine.values()}) == 10
        assert not {p for p, _ in mine.values()} & {f"p{p}" for b, p in bought if b == c}
    # These three bought the same, so they share one scoring.
    assert found["u2"] == found["u92"] == found["u182"]
