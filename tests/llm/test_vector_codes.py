"""Vector codes against plain Lloyd's rounds in Python."""

import hashlib
import math
import random

import numpy as np
import pytest

from orderlake.llm import jobs
from orderlake.llm.vector_codes import compressed, reassigned

SCHEMA = "vec_id long, embedding array<float>, label int, codes int, row string"


def plain_rounds(vectors, parts, n_entries, rounds, scale):
    """(codes, distances) by id, and the codebooks, all distances computed anew each round."""
    kept = sorted((i, [math.floor(scale * x) for x in v]) for i, v in vectors
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    size = len(kept[0][1]) // parts
    cut = [(i, [v[p * size:(p + 1) * size] for p in range(parts)]) for i, v in kept]
    books = [[ps[p] for _, ps in cut[:n_entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for _, ps in cut:
                groups.setdefault(nearest(ps[p], books[p])[1], []).append(ps[p])
            books[p] = [[sum(c) // len(groups[k]) for c in zip(*groups[k])] if k in groups else e
                        for k, e in enumerate(books[p])]
    final = [(i, [nearest(ps[p], books[p]) for p in range(parts)]) for i, ps in cut]
    return sorted((i, [k for _, k in n], [d for d, _ in n]) for i, n in final), books


def made_up_vectors(n, dims, seed):
    """Clusters with many equal components, so that distances tie."""
    rng = random.Random(seed)
    centres = [[rng.choice([-1.0, 0.0, 0.5]) for _ in range(dims)] for _ in range(5)]
    return [(i, [c + rng.choice([0.0, 0.0, 0.25, -0.125]) for c in rng.choice(centres)]) for i in range(n)]


@pytest.mark.parametrize("n_entries", [4, 32, 256])
def test_codes_equal_plain_rounds(spark, n_entries):
    vectors = made_up_vectors(150, 8, n_entries)
    vectors += [(900, None), (901, [None] + [0.0] * 7), (902, [math.nan] * 8), (903, [math.inf] + [0.0] * 7),
                (904, [-math.inf] * 8), vectors[3], vectors[3], (905, [3000.0] * 8)]
    table = spark.createDataFrame([(i, v, i % 3, 1, "x") for i, v in vectors], SCHEMA).repartition(5)
    coded, books = compressed(table, n_entries=n_entries, keep=("label",))
    want, want_books = plain_rounds(vectors, 4, n_entries, 4, 1024)
    assert books.entries.tolist() == want_books
    assert sorted((r.row.vec_id, r.codes, r.distances) for r in coded.collect()) == want


def test_active_entries_give_the_same_as_a_whole_scan():
    rng = np.random.default_rng(0)
    for _ in range(50):
        x, entries = rng.integers(-3, 4, (80, 2)), rng.integers(-3, 4, (12, 2))

        def scan(e):
            d = ((x[:, None] - e) ** 2).sum(2)
            return d.argmin(1), d.min(1)

        changed = entries.copy()
        changed[rng.integers(0, 12, 4)] += rng.integers(-1, 2, (4, 2))
        got = reassigned(x, *scan(entries), changed, (changed != entries).any(1))
        assert all((a == b).all() for a, b in zip(got, scan(changed)))


def test_empty_table_and_unequal_lengths(spark):
    empty, books = compressed(spark.createDataFrame([], SCHEMA))
    assert empty.count() == 0 and books.flat() == []
    with pytest.raises(ValueError, match="equal lengths"):
        compressed(spark.createDataFrame([(1, [0.0] * 8, 1, 1, ""), (2, [0.0] * 4, 1, 1, "")], SCHEMA))


def test_large_components_are_exact_or_refused(spark):
    big = [(i, [float(v)] * 4) for i, v in enumerate([2 ** 20, 2 ** 20 + 1, -2 ** 20, 2 ** 19])]
    rows = spark.createDataFrame([(i, v, 1, 1, "") for i, v in big], SCHEMA)
    coded, _ = compressed(rows, n_entries=2)
    want, _ = plain_rounds(big, 4, 2, 4, 1024)
    assert sorted((r.row.vec_id, r.codes, r.distances) for r in coded.collect()) == want
    with pytest.raises(Exception, match="too large"):
        compressed(spark.createDataFrame([(1, [1e30] * 4, 1, 1, "")], SCHEMA))


def test_codes_with_the_errors_of_their_labels(spark, tmp_path):
    vectors = made_up_vectors(400, 8, 1)
    labels = [None if i % 3 == 0 else i % 3 for i, _ in vectors]
    spark.createDataFrame([(i, v, k) for (i, v), k in zip(vectors, labels)], "vec_id long, embedding array<float>, label int"
                          ).write.parquet(str(tmp_path / "embeddings"))
    want, books = plain_rounds(vectors, 4, 256, 4, 1024)
    by_label = {k: sum(sum(d) for i, _, d in want if labels[i] == k) for k in (None, 1, 2)}
    digest = hashlib.sha256(",".join(str(c) for book in books for e in book for c in e).encode()).hexdigest()
    assert sorted(map(tuple, jobs.vector_codes_by_label(spark, str(tmp_path)).collect())) == [
        (i, bytes(codes).hex(), sum(d), by_label[labels[i]], digest) for i, codes, d in want]
