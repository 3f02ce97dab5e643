"""Global ranks and top-k against a plain sort, across many partitions and with repeated keys."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from redeemkit.operators.ranking import global_rank, top_k


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 20), st.text("ab10", max_size=3)), min_size=0, max_size=300), st.integers(1, 7))
def test_global_rank_matches_sorted_positions(spark, rows, parts):
    df = spark.createDataFrame(rows, "count int, key string").repartition(parts)
    order = (F.desc("count"), F.asc("key"))
    ranked = global_rank(df, order).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, len(rows) + 1))
    expected = sorted(rows, key=lambda r: (-r[0], r[1].encode()))
    by_rank = [(r["count"], r["key"]) for r in sorted(ranked, key=lambda r: r["rank"])]
    assert by_rank == expected


def test_top_k_is_a_prefix_of_the_order(spark):
    rows = [(i % 5, str(i)) for i in range(100)]
    df = spark.createDataFrame(rows, "count int, key string").repartition(6)
    top = top_k(df, (F.desc("count"), F.asc("key")), 7).collect()
    expected = sorted(rows, key=lambda r: (-r[0], r[1]))[:7]
    assert [(r["count"], r["key"]) for r in top] == expected
    assert [r["rank"] for r in top] == list(range(1, 8))
