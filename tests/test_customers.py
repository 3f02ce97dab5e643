"""Customer history, return visits and the backtest, over made-up log rows with results worked out by hand."""

import pytest

from redeemkit import schemas
from redeemkit.operators import customers, metrics
from redeemkit.plans import customers as jobs
from redeemkit.plans import model
from redeemkit.sources.csv_io import write_csv

OFFLINE = [
    ("u1", "m1", "c1", "0.9", "1", "20210101", "20210105"),
    ("u1", "m1", "c1", "0.9", "1", "20210106", "20210107"),
    ("u1", "m1", "null", "null", "1", "null", "20210105"),  # same day as the first coupon visit
    ("u2", "m1", "fixed", "fixed", "1", "20210101", "20210103"),  # no coupon
    ("u2", "m1", "c1", "0.9", "1", "20210103", "20210230"),  # no real day
    ("u3", "m2", "c2", "0.9", "1", "2021", "null"),
]


@pytest.fixture(scope="module")
def offline(spark):
    return spark.createDataFrame(OFFLINE, schemas.OFFLINE_SCHEMA)


def test_customers_who_return(offline):
    expected = [("m1", 1, 1, 1, 0)]
    assert sorted(map(tuple, customers.customer_returns(offline).collect())) == expected
    assert sorted(map(tuple, customers.customer_returns(offline.union(offline)).collect())) == expected


def test_online_class_of_offline_receipts(spark, offline):
    online = spark.createDataFrame(
        [("u1", "m", "0", "null", "null", "null", "null"), ("u1", "m", "2", "c", "0.9", "20210101", None), ("u2", "m", "0", "", "", "", "")], schemas.ONLINE_SCHEMA
    )
    rows = customers.redemption_by_online_class(online.union(online), offline).collect()
    assert sorted(map(tuple, rows)) == [("negative", 1, 2, 2, 1.0), ("none", 1, 1, 0, 0.0), ("other", 1, 1, 0, 0.0)]


def test_history_knows_only_earlier_days(spark, offline):
    asked = spark.createDataFrame([("u1", "m1", "c9", "0.9", "1", "20210107"), ("u9", "m1", "c1", "0.9", "1", "20210108")], schemas.SCORING_SCHEMA)
    rows = customers.receipt_history(offline, asked).collect()
    assert sorted((tuple(r) for r in rows), key=str) == [
        ("test", "u1", "m1", "c9", "20210107", 2, 1, 3, 1, 0, 0, 2, 1),
        ("test", "u9", "m1", "c1", "20210108", 0, 0, 3, 2, 3, 2, 0, 0),
        ("train", "u1", "m1", "c1", "20210101", 0, 0, 0, 0, 0, 0, 0, 0),
        ("train", "u1", "m1", "c1", "20210106", 1, 1, 2, 1, 2, 1, 1, 1),
        ("train", "u2", "m1", "c1", "20210103", 0, 0, 1, 0, 1, 0, 0, 0),
        ("train", "u3", "m2", "c2", "2021", *[None] * 8),
    ]


def test_logs_load_from_csv_exactly(spark, tmp_path):
    odd = [" x ", "007", "a,b", 'q"x', "\\", 'e\\"f', "g\nh", "i\r\nj", "k\rl", "null", "ß", "#z"]
    for name, columns in (("online_records", schemas.ONLINE_COLUMNS), ("offline_records", schemas.OFFLINE_COLUMNS), ("offline_test", schemas.SCORING_COLUMNS)):
        rows = [(v, *["y"] * (len(columns) - 2), v) for v in [*odd, "", None]]
        write_csv(spark.createDataFrame(rows, schemas.text_schema(columns)), str(tmp_path / f"{name}.csv"), header=True)
    back = jobs.all_logs(spark, str(tmp_path)).collect()
    for log in ("online", "offline", "test"):
        assert sorted(r["User_id"] or "" for r in back if r["log"] == log) == sorted([*odd, "", ""])
    assert {r["User_id"] == r["Date"] for r in back if r["log"] == "online"} == {True}


def test_mean_auc_within_groups(spark):
    rows = [("a", 1, 0.5), ("a", 0, 0.5), ("a", 0, 0.1), ("b", 1, 0.2), ("b", 0, 0.9), ("c", 1, 0.3)]
    scored = spark.createDataFrame(rows, "k string, label int, score double")
    assert metrics.mean_group_auc(scored, "k") == pytest.approx((0.75 + 0.0) / 2)
    assert metrics.mean_group_auc(scored.where("k = 'c'"), "k") is None


def test_backtest_learns_from_known_outcomes_only(spark, sf0001):
    rows = model.redemption_backtest(spark, sf0001).collect()
    months = [r["month"] for r in rows]
    assert months == sorted(set(months)) and len(months) > 3
    trained = [r["train_rows"] for r in rows]
    assert trained == sorted(trained)
    assert all(0 <= r["accuracy"] <= 1 and r["positives"] <= r["validation_rows"] for r in rows)
