"""Hand-computed sums and means of extreme values, and components of a long path."""

import math

from orderlake.functions.exact import mean_half_up, sum_half_up
from orderlake.operators.components import connected_components


def test_sums_and_means_of_extreme_values(spark):
    cases = {"large": ([1e20, 5.0], 1e20, 5e19), "mean": ([1e18, 1e18], 2e18, 1e18), "tie": ([0.01, 0.02], 0.03, 0.02),
             "nan": ([math.nan, 1.0], math.nan, math.nan), "infinite": ([math.inf, 1.0], math.inf, math.inf)}
    table = spark.createDataFrame([(k, v) for k, (values, _, _) in cases.items() for v in values], "k string, v double")
    got = {r.k: (r.s, r.m) for r in table.groupBy("k").agg(sum_half_up("v", 2).alias("s"), mean_half_up("v", 2).alias("m")).collect()}
    for k, (_, total, mean) in cases.items():
        for value, want in zip(got[k], (total, mean)):
            assert value == want or math.isnan(value) and math.isnan(want), (k, got[k])


def test_a_long_path_is_one_component(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1001), (1002, 1002), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(301)} | {1000: 1000, 1001: 1000, 1002: 1002}
