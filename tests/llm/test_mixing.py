"""Mixing sources: targets by hand, and the mix against its promises."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlake.llm import jobs
from orderlake.llm.mixing import mixed, source_mix, source_targets
from orderlake.llm.numbering import numbered


def test_targets_stop_at_the_most_repeats_and_share_the_rest(spark):
    sources = spark.createDataFrame([("a", 10, 1), ("b", 100, 2), (None, 890, 3), ("empty", 0, 1), ("unweighted", 50, 0)],
                                    "source string, source_size long, weight int")
    got = {r.source: r.target for r in source_targets(sources, 3).collect()}
    # a and b stop at 30 and 300; what is left of the 1,050 words goes to the null source.
    assert got == {"a": 30, "b": 300, None: 720, "empty": 0, "unweighted": 0}


def test_places_follow_the_order_whatever_the_partitions(spark):
    rows = spark.range(1000).select((F.col("id") * 7 % 10).alias("group"), "id").repartition(13)
    got = {r["id"]: r["place"] for r in numbered(rows, "group", F.desc("id")).collect()}
    want = sorted(range(1000), key=lambda i: (i * 7 % 10, -i))
    assert [got[i] for i in want] == list(range(1000))


@pytest.fixture(scope="module")
def corpus(spark):
    """A hot source, one with a single long text, a null one, and null, empty and repeated texts."""
    rows = [(i, "hot" if i % 3 else f"s{i % 4}", "w " * (i % 40)) for i in range(900)]
    rows += [(1000 + i, None, "é x y") for i in range(60)] + [(2000, "long", "word\t" * 30_000)]
    rows += [(3000, "hot", None), (3001, "hot", "")] + [(3002, "hot", "a b c")] * 30
    return spark.createDataFrame([(*r, 1, 2, "c") for r in rows],
                                 "doc_id long, source string, text string, size int, copies int, doc string")


def test_each_source_comes_near_its_target(spark, corpus):
    weights = spark.createDataFrame([("hot", 1), ("s0", 2), ("s1", 3), ("s2", 1), ("s3", 2), (None, 3), ("long", 1)],
                                    "source string, weight int")
    rows = source_mix(corpus, weights).collect()
    assert len(rows) == corpus.count()
    total = sum(r["size"] for r in rows)
    by_source = {}
    for r in rows:
        by_source.setdefault(r.source, []).append(r)
    assert sum(group[0].target for group in by_source.values()) == pytest.approx(total)
    for source, group in by_source.items():
        target, size = group[0].target, sum(r["size"] for r in group)
        assert group[0].source_size == size and target <= 3 * size
        assert abs(sum(r.copies * r["size"] for r in group) - target) <= max(r["size"] for r in group), source
        # Equal rates give every document the rate's whole number of copies or one more.
        assert {r.copies for r in group} <= {int(target / size), min(3, int(target / size) + 1)}
    assert sorted(rows) == sorted(source_mix(corpus.repartition(5), weights).collect())


def test_the_mix_repeats_whole_rows(spark, corpus):
    weights = spark.createDataFrame([("hot", 1), (None, 5)], "source string, weight int")
    plan = Counter()
    for r in source_mix(corpus, weights).collect():
        plan[r.doc_id] += r.copies
    got = mixed(corpus, weights)
    assert got.schema == corpus.schema
    # Both sample rows one by one, so the rows of a source are as many though not always the same.
    counts = Counter(r.source for r in got.collect())
    assert set(counts) == {"hot", None} and sum(counts.values()) == pytest.approx(sum(plan.values()), abs=2)


def test_nothing_to_mix(spark, corpus):
    weights = spark.createDataFrame([("hot", 1)], "source string, weight int")
    assert source_mix(corpus.limit(0), weights).collect() == []
    assert {r.copies for r in source_mix(corpus, weights.limit(0)).collect()} == {0}


def test_sources_weigh_one_two_three_in_turn(spark, tmp_path, corpus):
    corpus.select("doc_id", "source", "text").write.parquet(str(tmp_path / "documents"))
    rows = jobs.mixed_sources(spark, str(tmp_path)).collect()
    source_of = {r.doc_id: r.source for r in corpus.collect()}
    sizes = {}
    for r in rows:
        sizes[source_of[r.doc_id]] = sizes.get(source_of[r.doc_id], 0) + r["size"]
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    stopped = set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in stopped)
        share = rest / sum(weight[s] for s in order if s not in stopped)
        above = {s for s in order if weight[s] * share > 3 * sizes[s]} | stopped
        if above == stopped:
            break
        stopped = above
    assert stopped
    for r in rows:
        source = source_of[r.doc_id]
        assert r.source_size == sizes[source]
        assert r.target == pytest.approx(3 * sizes[source] if source in stopped else weight[source] * share)
        assert r.taken == r.copies * r["size"] <= 3 * r["size"]
