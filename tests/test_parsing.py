"""The strict number parsers against Python's own float() and int() on generated text."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from redeemkit.functions import loose_double, loose_int, strict_count


def _py_float(s):
    try:
        return float(s)
    except ValueError:
        return None


def _py_int(s):
    try:
        return int(s)
    except ValueError:
        return None


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet="0123456789.eE+- \t", max_size=8), min_size=1, max_size=60))
def test_loose_double_matches_python_float(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(loose_double(F.col("s"))).collect()]
    for t, g in zip(texts, got):
        assert _same(g, _py_float(t)), (t, g)


def test_loose_double_words(spark):
    texts = ["nan", "NaN", "-nan", "inf", "+Infinity", "-inf", " inf ", "infinit", "1d", "0x10", "１"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(loose_double(F.col("s"))).collect()]
    assert math.isnan(got[0]) and math.isnan(got[1]) and math.isnan(got[2])
    assert got[3:7] == [math.inf, math.inf, -math.inf, math.inf]
    assert got[7:] == [None, None, None, None]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet="0123456789+- \t.", max_size=10), min_size=1, max_size=60))
def test_loose_int_matches_python_int(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select(loose_int(F.col("s")).alias("i"), strict_count(F.col("s")).alias("c")).collect()
    for t, r in zip(texts, rows):
        assert r["i"] == _py_int(t), t
        assert r["c"] == (_py_int(t) if t == t.strip() else None), t


def test_numbers_end_where_the_text_ends_and_may_be_large(spark):
    from redeemkit.functions import half_up_ratio, strict_count, valid_date
    from redeemkit.operators.features import redemption_label

    one = lambda c: spark.range(1).select(c.alias("x")).first()["x"]
    assert [one(strict_count(F.lit(t))) for t in ("12", "12\n", "12\r", "+7")] == [12, None, None, 7]
    assert one(valid_date(F.lit("20210101\n"))) is None
    ratio = lambda n, d: one(half_up_ratio(F.lit(n), F.lit(d)))
    assert ratio(6 * 10**14, 8 * 10**14) == 0.75 and ratio(10**18, 3 * 10**18) == 0.3333
    assert str(ratio(-1, 100000)) == "0.0" and ratio(57, 800) == 0.0713 and ratio(1, 0) is None
    dates = lambda gap: redemption_label(F.lit("12345678901234567890"), F.lit(str(12345678901234567890 + gap)))
    assert [one(dates(g)) for g in (0, 5, 15, 16, -1)] == [1, 1, 1, 0, 0]
