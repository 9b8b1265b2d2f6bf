"""Queries without reference SQL, checked against brute force or their laws."""

import json
import math
from collections import defaultdict

from pyspark.sql import functions as F

from orderlake.operators import models
from orderlake.plans import jobs


def test_approx_distinct_buyers_within_five_percent(spark, sf01):
    got = {r.customer_state: r for r in jobs.approx_distinct_buyers_by_state(spark, sf01).collect()}
    pairs = jobs.customers.buying_pairs(jobs.clean_orders(spark, sf01),
                                        jobs.clean_customers(spark, sf01))
    exact = pairs.groupBy("customer_state").agg(
        F.count_distinct("customer_unique_id").alias("b"),
        F.count_distinct("order_id").alias("o")).collect()
    for r in exact:
        assert got[r.customer_state].orders == r.o
        assert abs(got[r.customer_state].estimated_buyers - r.b) <= 0.05 * r.b


def test_delivery_quantiles_rank_within_one_percent(spark, sf01):
    got = {r.customer_state: r for r in jobs.delivery_days_quantiles(spark, sf01).collect()}
    values = defaultdict(list)
    for r in jobs._delivery_pairs(spark, sf01).select("customer_state",
                                                      "actual_delivery_days").collect():
        if r.actual_delivery_days is not None:
            values[r.customer_state].append(r.actual_delivery_days)
    for state, vs in values.items():
        vs.sort()
        n = len(vs)
        row = got[state]
        assert row.deliveries == n
        for q, v in ((0.5, row.median_days), (0.9, row.p90_days)):
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_stratified_sample_is_reproducible_and_sized(spark, sf01):
    a = jobs.stratified_order_sample(spark, sf01)
    b = jobs.stratified_order_sample(spark, sf01)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    sizes = {r.order_status: r["count"]
             for r in jobs.clean_orders(spark, sf01).groupBy("order_status").count().collect()}
    kept = {r.stratum: r["count"] for r in a.groupBy("stratum").count().collect()}
    for status, n in sizes.items():
        k = kept.get(status, 0)
        if n < 100:
            assert k == n
        else:
            assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_copurchased_pairs_match_brute_force(spark, sf01):
    got = {(r.product_a, r.product_b): r.orders
           for r in jobs.copurchased_product_pairs(spark, sf01).collect()}
    kept = {r.order_id for r in jobs.clean_orders(spark, sf01).collect()
            if r.order_status is not None and r.order_status != "canceled"}
    baskets = defaultdict(set)
    for r in jobs.clean_order_items(spark, sf01).select("order_id", "product_id").collect():
        if r.order_id in kept:
            baskets[r.order_id].add(r.product_id)
    counts = defaultdict(int)
    for products in baskets.values():
        ps = sorted(products)
        for i in range(len(ps)):
            for j in range(i + 1, len(ps)):
                counts[(ps[i], ps[j])] += 1
    assert got == {k: v for k, v in counts.items() if v >= 2}


def test_components_match_union_find(spark, sf01):
    got = {r.node: r.component for r in jobs.buyer_seller_components(spark, sf01).collect()}
    s = jobs.silver_tables(spark, sf01, ("order_items", "orders", "customers"))
    edges = models.buying_edges(s["order_items"], s["orders"], s["customers"]).collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for e in edges:
        ra, rb = find(e.a), find(e.b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for node in parent:
        groups[find(node)].append(node)
    want = {n: min(members) for members in groups.values() for n in members}
    assert got == want


def test_segments_are_a_fixed_point(spark, sf01):
    seg = jobs.customer_segments(spark, sf01)
    pts = models.standardized_rfm(jobs.customer_rfm_summary(spark, sf01))
    rows = seg.join(pts, "customer_unique_id").collect()
    centres = {r.segment: (r.centre_recency, r.centre_frequency, r.centre_monetary) for r in rows}
    assert sorted(centres) == [0, 1, 2, 3, 4]
    sums = defaultdict(lambda: [0.0, 0.0, 0.0, 0])
    for r in rows:
        d = [sum((a - b) ** 2 for a, b in zip((r.r, r.f, r.m), centres[i])) for i in range(5)]
        assert r.segment == d.index(min(d))
        acc = sums[r.segment]
        acc[0] += r.r
        acc[1] += r.f
        acc[2] += r.m
        acc[3] += 1
    for i, (a, b, c, n) in sums.items():
        for mean, centre in zip((a / n, b / n, c / n), centres[i]):
            assert abs(mean - centre) <= 1e-6 * max(1.0, abs(centre))


def test_city_folding_matches_brute_force(spark, sf01):
    from orderlake.operators.customers import fold_city
    got = {(r.state_key, r.city_key): (r.customers, r.persons, r.spellings)
           for r in jobs.customers_by_normalized_city(spark, sf01).collect()}
    groups = defaultdict(lambda: (set(), set(), set()))
    for r in jobs.clean_customers(spark, sf01).collect():
        if r.customer_city is None:
            continue
        state = r.customer_state.strip(" ").upper() if r.customer_state is not None else None
        ids, persons, spellings = groups[(state, fold_city(r.customer_city))]
        ids.add(r.customer_id)
        if r.customer_unique_id is not None:
            persons.add(r.customer_unique_id)
        spellings.add(r.customer_city)
    assert got == {k: (len(a), len(b), len(c)) for k, (a, b, c) in groups.items()}
    assert fold_city("  SÃO  Paulo ") == fold_city("sao paulo") == "sao paulo"
