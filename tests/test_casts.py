import datetime

import pytest
from pyspark.sql import functions as F

from orderlake.functions.casts import lenient_double, lenient_int, lenient_timestamp
from orderlake.functions.exact import mean_half_up, percent_half_up, sum_half_up


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v"))).first()[0]


@pytest.mark.parametrize("text,want", [
    ("2.0", 2), (" -7 ", -7), ("1.5", 1), ("-1.9", -1), ("+3", 3), ("007", 7), (".5", 0),
    ("", None), ("1e2", None), ("12,5", None), ("abc", None), (None, None),
    ("99999999999", None), (".", None)])
def test_lenient_int(spark, text, want):
    assert _one(spark, lenient_int, text) == want


@pytest.mark.parametrize("text,want", [
    (" 12.50 ", 12.5), ("1e2", 100.0), ("300.0", 300.0), ("-0.5", -0.5), ("", None),
    ("12,50", None), ("free", None), ("1.5d", None), (None, None)])
def test_lenient_double(spark, text, want):
    assert _one(spark, lenient_double, text) == want


def test_lenient_double_nan(spark):
    value = _one(spark, lenient_double, "NaN")
    assert value != value


@pytest.mark.parametrize("text,want", [
    ("2017-01-29", datetime.datetime(2017, 1, 29)),
    ("2017-01-01 11:28:13", datetime.datetime(2017, 1, 1, 11, 28, 13)),
    ("2017-01-01T11:28:13", datetime.datetime(2017, 1, 1, 11, 28, 13)),
    ("2017-10-25T23:08:56-03:00", datetime.datetime(2017, 10, 26, 2, 8, 56)),
    ("2018-02-30 10:00:00", None), ("31/12/2017 08:15", None), ("n/a", None), ("0", None),
    ("", None), ("2017-01-01 25:00:00", None)])
def test_lenient_timestamp(spark, text, want):
    got = _one(spark, lenient_timestamp, text)
    if got is not None:
        got = got.replace(tzinfo=None)
    assert got == want


def test_half_up_rounding_is_exact(spark):
    # 1.005 is below 1.005 as a double, yet the exact sum of the texts rounds up.
    df = spark.createDataFrame([(1, 1.005), (1, 0.0), (2, -1.005), (3, 0.125), (4, None)],
                               "g int, x double")
    rows = {r.g: r for r in df.groupBy("g").agg(sum_half_up("x", 2).alias("s"),
                                                 mean_half_up("x", 2).alias("m")).collect()}
    assert rows[1].s == 1.01 and rows[1].m == 0.5
    assert rows[2].s == -1.01
    assert rows[3].s == 0.13 and rows[3].m == 0.13
    assert rows[4].s is None and rows[4].m is None


def test_percent_half_up(spark):
    df = spark.createDataFrame([(1, 8), (1, 3)], "a long, b long")
    got = [r[0] for r in df.select(percent_half_up(F.col("a"), F.col("b"))).collect()]
    assert got == [12.5, 33.33]


def _python_int(text):
    import re
    if text is None:
        return None
    t = text.strip(" ")
    m = re.fullmatch(r"([+-]?)([0-9]*)(\.[0-9]*)?", t)
    if not m or not (m.group(2) or (m.group(3) and len(m.group(3)) > 1)):
        return None
    value = int(m.group(1) + (m.group(2) or "0"))
    return value if -2 ** 31 <= value < 2 ** 31 else None


def _python_double(text):
    import re
    if text is None:
        return None
    t = text.strip(" ")
    if t == "NaN":
        return "NaN"
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return float(t)
    return None


def test_lenient_casts_match_their_rules_on_generated_text(spark):
    from hypothesis import given, settings, strategies as st
    alphabet = st.sampled_from(list("0123456789 .+-eE,aN") + ["NaN", "1e400"])
    texts = st.lists(alphabet, min_size=0, max_size=8).map("".join)
    collected = []

    @settings(max_examples=300, deadline=None, derandomize=True)
    @given(texts)
    def gather(text):
        collected.append(text)

    gather()
    samples = sorted(set(collected)) + ["2147483647", "2147483648", "-2147483648", " 7.9 "]
    df = spark.createDataFrame([(t,) for t in samples], "v string")
    rows = df.select("v", lenient_int("v").alias("i"), lenient_double("v").alias("d")).collect()
    for r in rows:
        assert r.i == _python_int(r.v), r.v
        want = _python_double(r.v)
        if want == "NaN":
            assert r.d != r.d, r.v
        else:
            assert r.d == want, r.v
