"""Jobs over four or five made-up log rows, against values worked out by hand."""

import pytest

from redeemkit import schemas
from redeemkit.plans import features, offline, online, summary

OFFLINE = [
    ("u1", "m1", "c1", "0.9", "1", "20210101", "20210105"),  # used after 4 days
    ("u1", "m1", "c1", "0.9", "1", "20210101", "null"),  # not used
    ("u2", "m2", "c2", "100:10", "null", "20210110", "20210126"),  # after 16 days: too late
    ("u2", "m2", "null", "null", "2", "null", "20210115"),  # bought without a coupon
    ("u3", "m2", "c2", "100:10:0", "3", "20210106", "20210121"),  # after 15 days: just in time
]
ONLINE = [
    ("u1", "m1", "2", "c1", "0.9", "20210101", "20210102"),
    ("u2", "m1", "2", "c1", "0.9", "20210101", "null"),
    ("u3", "m2", "1", "null", "null", "null", "20210103"),
    ("u3", "m2", "0", "null", "null", "null", "null"),
]
SUMMARY = [("m1", "1", "2", "3"), ("m2", "0", "0", "0"), ("m3", "n/a", "1", "1"), ("m4", "5", "0", "0")]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    for name, rows, columns in (
        ("offline_records", OFFLINE, schemas.OFFLINE_COLUMNS),
        ("online_records", ONLINE, schemas.ONLINE_COLUMNS),
        ("consumption_summary", SUMMARY, schemas.SUMMARY_COLUMNS),
    ):
        spark.createDataFrame(rows, schemas.text_schema(columns)).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize(
    "job, expected",
    [
        (online.merchant_class_counts, [("m1", "negative", 1), ("m1", "positive", 1), ("m2", "normal", 1)]),
        (summary.active_merchants, [("m1", 1, 2, 3, 6), ("m4", 5, 0, 0, 5)]),
        (offline.phases_by_coupon, [(1, "c1", 1.0, 0.0, 0.0), (2, "c2", 0.0, 0.0, 1.0)]),
        (offline.coupon_label_rates, [("c1", 2, 1, 0.5), ("c2", 2, 1, 0.5)]),
        (offline.coupon_type_label_rates, [(0, 1, 0, 0.0), (1, 3, 1, 1 / 3), (2, 1, 1, 1.0)]),
        (offline.distance_label_rates, [(1.0, 2, 1, 0.5), (11.0, 1, 0, 0.0), (3.0, 1, 1, 1.0)]),
        (offline.offline_merchant_summary, [("m1", 1, 0, 1), ("m2", 0, 1, 2)]),
        (
            features.feature_preview,
            [
                ("u1", "m1", "c1", 0.9, 1.0, 1, 2, 0, 0),
                ("u1", "m1", "c1", 0.9, 1.0, 1, 2, 0, 1),
                ("u2", "m2", "c2", 10.0, 11.0, 1, 4, 0, 0),
                ("u2", "m2", "null", None, 2.0, None, None, 0, 0),
                ("u3", "m2", "c2", 0.1, 3.0, 1, 7, 1, 1),
            ],
        ),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_job_gives_the_stated_rows(spark, tables, job, expected):
    assert sorted(map(tuple, job(spark, tables).collect()), key=str) == expected


def test_assembled_inputs_stand_in_their_order(spark, tables):
    """Discount, distance, month, weekday, weekend, year's end; missing ones are 0."""
    rows = features.assembled_features(spark, tables).collect()
    assert sorted(r["features"] for r in rows) == [
        [0.0, 2.0, 0.0, 0.0, 0.0, 0.0],
        [0.1, 3.0, 1.0, 7.0, 1.0, 0.0],
        [0.9, 1.0, 1.0, 2.0, 0.0, 0.0],
        [0.9, 1.0, 1.0, 2.0, 0.0, 0.0],
        [10.0, 11.0, 1.0, 4.0, 0.0, 0.0],
    ]


def test_jobs_leave_no_table_that_nothing_reads(spark, sf0001):
    from redeemkit import session
    from redeemkit.plans import feed, model

    before = set(session._WRITTEN)
    for job in (feed.online_feed_ingest, model.fit_redemption_model, model.model_validation_metrics):
        assert job(spark, sf0001).count() > 0
    assert session._WRITTEN == before
