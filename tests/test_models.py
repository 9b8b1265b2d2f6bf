"""Delivery-time models meet their accuracy laws on held-out 2018 orders."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from orderlake.operators import models
from orderlake.plans import jobs


def test_regression_beats_state_means(spark, sf01):
    labelled, features = jobs._model_inputs(spark, sf01)
    pred = jobs.delivery_days_regression(spark, sf01).join(
        labelled.select("order_id", "actual_delivery_days"), "order_id")
    mae = pred.agg(F.avg(F.abs(F.col("predicted_days") - F.col("actual_delivery_days")))).first()[0]
    data = models._model_input(labelled, features)
    train, test = data.where("purchase_year = 2017"), data.where("purchase_year = 2018")
    overall = train.agg(F.avg("actual_delivery_days")).first()[0]
    means = train.groupBy("customer_state").agg(F.avg("actual_delivery_days").alias("m"))
    base = test.join(means, "customer_state", "left").agg(F.avg(F.abs(
        F.coalesce("m", F.lit(overall)) - F.col("actual_delivery_days")))).first()[0]
    assert pred.count() == test.count()
    assert mae <= 0.95 * base


def test_classifier_auc(spark, sf01):
    labelled, _ = jobs._model_inputs(spark, sf01)
    scored = jobs.late_delivery_classifier(spark, sf01).join(
        labelled.select("order_id", F.col("is_delayed").cast("double").alias("label")),
        "order_id")
    assert scored.where((F.col("late_probability") < 0) | (F.col("late_probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="late_probability",
                                        labelCol="label").evaluate(scored)
    assert auc >= 0.70
