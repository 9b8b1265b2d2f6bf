"""Learned models over the order history, trained and applied with Spark MLlib.

Features use only what is known at purchase time: the estimate, the purchase
time, the customer's state, the sellers' states, the line count, prices,
freight and product measures.  Orders of 2017 train, orders of 2018 test.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.numbering import numbered
from orderlake.operators.enrich import delivered_order_durations, exclude_canceled
from orderlake.sources.storage import stored

TRAIN_YEAR, TEST_YEAR = 2017, 2018
NUMERIC_FEATURES = ("estimated_delivery_days", "purchase_month", "purchase_dow",
                    "purchase_hour", "lines", "sellers", "price_total", "freight_total",
                    "weight_total", "volume_total", "photos_mean")


def labelled_orders(orders: DataFrame) -> DataFrame:
    """Delivered orders with one consistent duration row per order_id."""
    rows = delivered_order_durations(orders).where(
        F.col("actual_delivery_days").isNotNull()).dropDuplicates()
    consistent = rows.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n")).where("_n = 1")
    return rows.join(consistent.select("order_id"), "order_id")


def order_features(orders: DataFrame, items: DataFrame, customers: DataFrame,
                   products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per order: purchase-time features, customer state and main seller state."""
    prod = products.dropDuplicates(["product_id"]).select(
        "product_id", "product_weight_g", "product_photos_qty",
        (F.col("product_length_cm") * F.col("product_height_cm")
         * F.col("product_width_cm")).alias("_volume"))
    seller_state = sellers.dropDuplicates(["seller_id"]).select("seller_id", "seller_state")
    lines = (items.join(prod, "product_id", "left").join(seller_state, "seller_id", "left"))
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("seller_id").alias("sellers"),
        F.sum("price").alias("price_total"), F.sum("freight_value").alias("freight_total"),
        F.sum("product_weight_g").alias("weight_total"), F.sum("_volume").alias("volume_total"),
        F.avg("product_photos_qty").alias("photos_mean"),
        F.mode("seller_state").alias("seller_state"))
    cust = customers.dropDuplicates(["customer_id"]).select("customer_id", "customer_state")
    purchase = F.col("order_purchase_timestamp")
    base = orders.select(
        "order_id", "customer_id", purchase,
        F.datediff("order_estimated_delivery_date", purchase).alias("estimated_delivery_days"),
        F.month(purchase).alias("purchase_month"), F.dayofweek(purchase).alias("purchase_dow"),
        F.hour(purchase).alias("purchase_hour"), F.year(purchase).alias("purchase_year"))
    return (base.join(cust, "customer_id", "left").join(per_order, "order_id", "left")
            .dropDuplicates(["order_id"]))


def _model_input(labelled: DataFrame, features: DataFrame) -> DataFrame:
    data = labelled.select("order_id", "actual_delivery_days", "is_delayed").join(
        features.drop("estimated_delivery_days"), "order_id")
    data = data.join(labelled.select("order_id", "estimated_delivery_days"), "order_id")
    filled = {c: 0.0 for c in NUMERIC_FEATURES}
    return (data.withColumns({c: F.col(c).cast("double") for c in NUMERIC_FEATURES})
            .fillna(filled).fillna({"customer_state": "?", "seller_state": "?"}))


def _stages(label: str, estimator):
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep")
                for c in ("customer_state", "seller_state")]
    assembler = VectorAssembler(inputCols=list(NUMERIC_FEATURES)
                                + ["customer_state_ix", "seller_state_ix"],
                                outputCol="features", handleInvalid="keep")
    return Pipeline(stages=[*indexers, assembler, estimator])


def delivery_days_regression(labelled: DataFrame, features: DataFrame,
                             seed: int = 7) -> DataFrame:
    """Predicted actual delivery days for each 2018 order, from a model of 2017."""
    data = stored(_model_input(labelled, features), "model_input")
    train = data.where(F.col("purchase_year") == TRAIN_YEAR)
    test = data.where(F.col("purchase_year") == TEST_YEAR)
    gbt = GBTRegressor(labelCol="actual_delivery_days", featuresCol="features", maxIter=30,
                       maxDepth=3, stepSize=0.2, lossType="absolute", seed=seed, maxBins=64)
    model = _stages("actual_delivery_days", gbt).fit(train)
    return model.transform(test).select("order_id",
                                        F.col("prediction").alias("predicted_days"))


def late_delivery_classifier(labelled: DataFrame, features: DataFrame,
                             seed: int = 7) -> DataFrame:
    """Probability that each 2018 order arrives after its estimate."""
    data = stored(_model_input(labelled, features).withColumn("label", F.col("is_delayed").cast("double")),
                  "model_input")
    train = data.where(F.col("purchase_year") == TRAIN_YEAR)
    test = data.where(F.col("purchase_year") == TEST_YEAR)
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=30, maxDepth=3,
                        stepSize=0.2, seed=seed, maxBins=64)
    model = _stages("label", gbt).fit(train)
    return model.transform(test).select(
        "order_id", vector_to_array("probability")[1].alias("late_probability"))


def standardized_rfm(rfm: DataFrame) -> DataFrame:
    """RFM points (recency, ln(1+frequency), ln(1+monetary)) scaled to zero mean and
    unit population standard deviation."""
    pts = rfm.where(~F.isnan("monetary")).select(
        "customer_unique_id", F.col("recency_days").cast("double").alias("r"),
        F.log1p(F.col("frequency").cast("double")).alias("f"),
        F.log1p(F.col("monetary")).alias("m"))
    stats = pts.agg(*[F.avg(c).alias(f"{c}_mu") for c in "rfm"],
                    *[F.stddev_pop(c).alias(f"{c}_sd") for c in "rfm"]).first()
    scaled = {c: (F.col(c) - F.lit(stats[f"{c}_mu"]))
              / F.lit(stats[f"{c}_sd"] if stats[f"{c}_sd"] else 1.0) for c in "rfm"}
    return pts.withColumns(scaled)


def _assign(points: DataFrame, centres: list[tuple[float, float, float]]) -> DataFrame:
    """Nearest centre per point by Euclidean distance, ties to the lower number."""
    dists = [F.struct(((F.col("r") - F.lit(c[0])) ** 2 + (F.col("f") - F.lit(c[1])) ** 2
                       + (F.col("m") - F.lit(c[2])) ** 2).alias("d"), F.lit(i).alias("i"))
             for i, c in enumerate(centres)]
    return points.withColumn("segment", F.least(*dists)["i"])


def _without_empty(points: DataFrame, centres: list, means: dict) -> list:
    """The new centres; a segment without points moves to the point furthest from its centre."""
    updated = [means.get(i) for i in range(len(centres))]
    empty = [i for i, centre in enumerate(updated) if centre is None]
    if empty:
        used = [c for c in updated if c is not None]
        gap = F.least(*[(F.col("r") - F.lit(c[0])) ** 2 + (F.col("f") - F.lit(c[1])) ** 2
                        + (F.col("m") - F.lit(c[2])) ** 2 for c in used], F.lit(float("inf")))
        far = (points.select("r", "f", "m", gap.alias("gap")).where("gap > 0").distinct()
               .orderBy(F.desc("gap"), "r", "f", "m").limit(len(empty)).collect())
        for i, point in zip(empty, far):
            updated[i] = (point["r"], point["f"], point["m"])
    return [new or old for new, old in zip(updated, centres)]


def customer_segments(rfm: DataFrame, k: int = 5, seed: int = 11) -> DataFrame:
    """Five RFM segments at a fixed point of Lloyd's iteration.

    Spark's k-means (k-means|| start) gives the first centres; exact Lloyd rounds
    then repeat until no point changes segment, so every point sits with its
    nearest centre and every centre is the mean of its points.
    """
    points = standardized_rfm(rfm).cache()
    vectors = VectorAssembler(inputCols=["r", "f", "m"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=50, tol=0.0).fit(vectors)
    centres = [tuple(float(x) for x in c) for c in model.clusterCenters()]
    moved = True
    while moved:
        assigned = _assign(points, centres)
        means = {row["segment"]: (row["r"], row["f"], row["m"]) for row in
                 assigned.groupBy("segment").agg(*[F.avg(c).alias(c) for c in "rfm"]).collect()}
        updated = _without_empty(points, centres, means)
        before = assigned.withColumnRenamed("segment", "before")
        moved = not _assign(before, updated).where("segment <> before").isEmpty()
        centres = updated
    assigned = _assign(points, centres)
    centre_rows = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(c[0]).alias("cr"),
                                     F.lit(c[1]).alias("cf"), F.lit(c[2]).alias("cm"))
                            for i, c in enumerate(centres)])
    chosen = F.filter(centre_rows, lambda s: s["i"] == F.col("segment"))[0]
    return assigned.select("customer_unique_id", F.col("segment").cast("int").alias("segment"),
                           chosen["cr"].alias("centre_recency"),
                           chosen["cf"].alias("centre_frequency"),
                           chosen["cm"].alias("centre_monetary"))


def weekly_category_lines(lines: DataFrame, last_week) -> DataFrame:
    """Order lines per (category, week), every week from the category's first
    sale to ``last_week`` present (zero when nothing sold)."""
    dated = lines.where(F.col("order_purchase_timestamp").isNotNull()).withColumn(
        "week_start", F.to_date(F.date_trunc("week", "order_purchase_timestamp")))
    counts = dated.groupBy("category", "week_start").agg(F.count(F.lit(1)).alias("lines"))
    dense = (counts.groupBy("category").agg(F.min("week_start").alias("lo"))
             .select("category", F.explode(F.sequence("lo", F.lit(last_week),
                                                      F.expr("INTERVAL 1 WEEK")))
                     .alias("week_start")))
    return dense.join(counts, ["category", "week_start"], "left").fillna(0, ["lines"])


def category_demand_forecast(lines: DataFrame, horizon: int = 8) -> DataFrame:
    """Weekly order lines per category for the ``horizon`` weeks after the span.

    A least-squares trend per category (closed form from grouped sums) over
    its weekly series, floored at zero.
    """
    last_week = (lines.where(F.col("order_purchase_timestamp").isNotNull())
                 .agg(F.to_date(F.date_trunc("week", F.max("order_purchase_timestamp"))))
                 .first()[0])
    weekly = weekly_category_lines(lines, last_week)
    x = (F.datediff("week_start", F.lit(last_week)) / 7).cast("double")
    fit = weekly.withColumn("x", x).groupBy("category").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("lines").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("lines")).alias("sxy"))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom
                   ).otherwise(F.lit(0.0))
    model = fit.withColumn("b", slope).withColumn(
        "a", (F.col("sy") - F.col("b") * F.col("sx")) / F.col("n"))
    ahead = model.select("category", "a", "b",
                         F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    return ahead.select("category",
                        F.date_add(F.lit(last_week), F.col("h") * 7).alias("week_start"),
                        F.col("h").alias("weeks_ahead"),
                        F.greatest(F.lit(0.0), F.col("a") + F.col("b") * F.col("h"))
                        .alias("forecast_lines"))


def product_recommendations(lines: DataFrame, customers: DataFrame, k: int = 10,
                            rank: int = 16, seed: int = 5) -> DataFrame:
    """Ten products per person that the person has not bought, by implicit ALS.

    Persons who bought the same products equally often have the same factors, so each such
    history is scored against all products once, and all its persons get the result.
    """
    persons = customers.select("customer_id", "customer_unique_id").dropDuplicates()
    bought = stored(lines.join(persons, "customer_id")
                    .where(F.col("customer_unique_id").isNotNull())
                    .groupBy("customer_unique_id", "product_id")
                    .agg(F.count(F.lit(1)).cast("float").alias("purchases")), "bought")
    users, products = (
        numbered(bought.groupBy(name).count(), F.desc("count"), name).select(name, F.col("place").cast("int").alias(number))
        for name, number in (("customer_unique_id", "u"), ("product_id", "p")))
    ratings = stored(bought.join(users, "customer_unique_id").join(products, "product_id")
                     .select("u", "p", "purchases"), "ratings")
    # Large blocks of products leave few partial rankings to merge.
    als = ALS(userCol="u", itemCol="p", ratingCol="purchases", implicitPrefs=True, rank=rank,
              maxIter=10, regParam=0.1, alpha=10.0, seed=seed, coldStartStrategy="drop",
              blockSize=32_768)
    model = als.fit(ratings)
    histories = ratings.groupBy("u").agg(
        F.sort_array(F.collect_list(F.struct("p", "purchases"))).alias("history"))
    scored = stored(histories.groupBy("history").agg(F.min("u").alias("scored_as")), "histories")
    alike = histories.join(scored, "history").select("u", "scored_as")
    recs = (_candidates(model, scored.select(F.col("scored_as").alias("u"), F.size("history").alias("bought")), k)
            .select("u", F.explode("recommendations").alias("r"))
            .select("u", F.col("r.p").alias("p"), F.col("r.rating").alias("score"))
            .join(ratings.select("u", "p"), ["u", "p"], "left_anti"))
    top = Window.partitionBy("u").orderBy(F.col("score").desc(), F.col("p"))
    ranked = (recs.withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= k)
              .withColumnRenamed("u", "scored_as"))
    return (ranked.join(products, "p").join(alike, "scored_as").join(users, "u")
            .select("customer_unique_id", F.col("rank").cast("int").alias("rank"),
                    "product_id", F.col("score").cast("double").alias("score")))


def _candidates(model: ALSModel, users: DataFrame, k: int) -> DataFrame:
    """The best products of each user (u, bought), enough to leave ``k`` unbought ones.

    Users who bought about equally many products share one request size.
    """
    most = users.agg(F.max("bought")).first()[0] or 1
    parts, above, size = [], 0, 1
    while above < most:
        some = users.where((F.col("bought") > above) & (F.col("bought") <= size))
        parts.append(model.recommendForUserSubset(some, k + min(size, most)))
        above, size = size, size * 4
    return reduce(DataFrame.unionByName, parts)


def buying_edges(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct person-seller links: a line of a non-canceled order of the person."""
    kept = exclude_canceled(orders).select("order_id", "customer_id")
    persons = customers.select("customer_id", "customer_unique_id")
    return (items.select("order_id", "seller_id").join(kept, "order_id")
            .join(persons, "customer_id")
            .where(F.col("customer_unique_id").isNotNull())
            .select(F.concat(F.lit("p:"), "customer_unique_id").alias("a"),
                    F.concat(F.lit("s:"), "seller_id").alias("b"))
            .dropDuplicates())
