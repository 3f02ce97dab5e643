"""Streaming jobs over small landed files: restarts, redeliveries, replays and the keyed upsert."""

import datetime as dt
import glob
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from redeemkit.operators import feed as feed_ops
from redeemkit.operators import usage
from redeemkit.schemas import FEED_SCHEMA, OFFLINE_COLUMNS
from redeemkit.streaming import feed as feed_streams
from redeemkit.streaming import offline as offline_streams
from redeemkit.streaming.upsert import read_upserted, upsert

HEADER = "User_id,Merchant_id,Action,Coupon_id,Discount_rate,Date_received,Date"


class Landing:
    def __init__(self):
        self.dir = tempfile.mkdtemp(prefix="redeemkit-landing-")
        self.n = 0

    def put(self, table):
        self.n += 1
        path = os.path.join(self.dir, f"{self.n:04d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_600_000_000 + self.n, 1_600_000_000 + self.n))


def _delivery(name, at, lines):
    return pa.table(
        {
            "file_name": [name] * len(lines),
            "line_no": list(range(1, len(lines) + 1)),
            "ingested_at": pa.array([at] * len(lines), pa.timestamp("us", tz="UTC")),
            "line": lines,
        }
    )


# Made-up feed files for these tests; malformed lines are malformed on purpose.
FILE_A = [HEADER, "1,10,1,c1,0.9,20210101,20210102", "2,10,0,c2,0.9,20210101,null", "x,y", ""]
FILE_B = [HEADER, "3,11,1,c1,0.9,20210101,20210105", '4,,0,"null",,,20210103', "5,11,1,c3,1,2,3,4"]
T1, T2, T3 = (dt.datetime(2021, 1, 2, h, tzinfo=dt.timezone.utc) for h in (1, 12, 20))


def _feed_df(spark):
    tables = [_delivery("online_20210101_00000.csv", T1, FILE_A), _delivery("online_20210101_00000.csv", T2, FILE_A), _delivery("online_20210102_00001.csv", T3, FILE_B)]
    return spark.createDataFrame(pa.concat_tables(tables).to_pandas(), FEED_SCHEMA), tables


def test_feed_ingest_stream_survives_restart_and_redelivery(spark):
    expected_df, tables = _feed_df(spark)
    want_records, want_rejects = feed_ops.ingest(expected_df)
    landing, out = Landing(), tempfile.mkdtemp(prefix="redeemkit-ingest-")
    records, quarantine, ckpt = (os.path.join(out, p) for p in ("records", "quarantine", "checkpoint"))
    for phase in (tables[:1], tables[1:]):
        for t in phase:
            landing.put(t)
        q = feed_streams.start_feed_ingest(spark, landing.dir, records, quarantine, ckpt, available_now=True)
        q.awaitTermination()
    got = feed_streams.read_ingested(spark, records).select(*feed_ops.RECORD_COLUMNS)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want_records.collect()), key=str)
    assert all(r["ingested_at"].replace(tzinfo=None) == T1.replace(tzinfo=None) for r in got.where(F.col("line_no") < 5).where(F.col("file_name").contains("00000")).collect())
    rej = feed_streams.read_ingested(spark, quarantine).select(*feed_ops.REJECT_COLUMNS)
    assert sorted(map(tuple, rej.collect()), key=str) == sorted(map(tuple, want_rejects.collect()), key=str)
    # A batch replayed after a failure appends nothing new.
    feed_streams.ingest_batch(expected_df, records, quarantine)
    assert feed_streams.read_ingested(spark, records).count() == want_records.count()


def test_month_phase_stream_keeps_exact_counts_across_restarts(spark):
    rows = [("u", "m", c, None, None, None, d) for c in ("c1", "c2", "") for d in ("20210101", "20210115", "20210125", "2021013x", "null")]
    schema = ", ".join(f"{c} string" for c in OFFLINE_COLUMNS)
    batch = usage.coupon_month_phases(spark.createDataFrame(rows, schema))
    landing, out = Landing(), tempfile.mkdtemp(prefix="redeemkit-phases-")
    table = os.path.join(out, "counts")
    cols = list(zip(*rows))
    full = pa.table({c: list(v) for c, v in zip(OFFLINE_COLUMNS, cols)}, schema=pa.schema([(c, pa.string()) for c in OFFLINE_COLUMNS]))
    for part in (full.slice(0, 4), full.slice(4, 6), full.slice(10)):
        landing.put(part)
        offline_streams.start_month_phase_counts(spark, landing.dir, table, os.path.join(out, "ckpt"), available_now=True).awaitTermination()
    got = sorted(map(tuple, offline_streams.month_phase_shares(spark, table).collect()), key=str)
    assert got == sorted(map(tuple, batch.collect()), key=str)


def _current(spark, path):
    return sorted(map(tuple, read_upserted(spark, path).select("k", "v").collect()), key=str)


def test_upsert_replaces_by_key_including_null(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="redeemkit-upsert-"), "t")
    schema = "k string, v bigint"
    upsert(spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], schema), path, ["k"], 0)
    upsert(spark.createDataFrame([("b", 20), (None, 30), ("c", 4)], schema), path, ["k"], 1)
    upsert(spark.createDataFrame([("b", 20), (None, 30), ("c", 4)], schema), path, ["k"], 1)
    assert _current(spark, path) == sorted([("a", 1), ("b", 20), (None, 30), ("c", 4)], key=str)


def test_a_write_broken_off_and_replayed_loses_no_key(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="redeemkit-crash-"), "t")
    batch = lambda b: spark.createDataFrame([(f"k{i}", b) for i in range(b, 20, b + 1)], "k string, v int")
    want = {}
    for b in range(5):
        upsert(batch(b), path, ["k"], b, compact_every=2)
        want |= {r["k"]: r["v"] for r in batch(b).collect()}
        for folder in glob.glob(f"{path}/*/batch={b}"):
            # As after a crash: the batch's folders stand there, but were never finished.
            os.remove(f"{folder}/_SUCCESS")
        upsert(batch(b), path, ["k"], b, compact_every=2)
        assert dict(_current(spark, path)) == want


def test_late_file_is_counted_and_late_redelivery_is_not(spark):
    landing, out = Landing(), tempfile.mkdtemp(prefix="redeemkit-late-")
    records, counts = os.path.join(out, "records"), os.path.join(out, "counts")
    early = T1 - dt.timedelta(days=40)
    # In turn: a file, one that arrived 40 days before it, and the first one again 60 days later.
    for name, at, lines in (("online_20210101_00000.csv", T1, FILE_A), ("online_20201120_00001.csv", early, FILE_B), ("online_20210101_00000.csv", T1 + dt.timedelta(days=60), FILE_A)):
        landing.put(_delivery(name, at, lines))
        feed_streams.start_feed_ingest(spark, landing.dir, records, os.path.join(out, "rejects"), os.path.join(out, "ckpt-i"), available_now=True).awaitTermination()
        feed_streams.start_coupon_usage_counts_from_records(spark, records, counts, os.path.join(out, "ckpt-c"), available_now=True).awaitTermination()
    assert {r["Coupon_id"]: r["count"] for r in feed_streams.read_table(spark, counts).collect()} == {"c1": 2}


def test_feed_ingest_stopped_mid_stream_resumes_exactly(spark):
    import time

    expected_df, tables = _feed_df(spark)
    want = sorted(map(tuple, feed_ops.ingest(expected_df)[0].collect()), key=str)
    landing, out = Landing(), tempfile.mkdtemp(prefix="redeemkit-stop-")
    records, quarantine, ckpt = (os.path.join(out, p) for p in ("records", "quarantine", "checkpoint"))
    for t in tables:
        landing.put(t)
    q = feed_streams.start_feed_ingest(spark, landing.dir, records, quarantine, ckpt, files_per_batch=1)
    deadline = time.time() + 120
    while time.time() < deadline and (q.lastProgress is None or q.lastProgress["batchId"] < 1):
        time.sleep(0.2)
    q.stop()
    feed_streams.start_feed_ingest(spark, landing.dir, records, quarantine, ckpt, available_now=True, files_per_batch=1).awaitTermination()
    got = feed_streams.read_ingested(spark, records).select(*feed_ops.RECORD_COLUMNS)
    assert sorted(map(tuple, got.collect()), key=str) == want


def test_chained_aggregates_equal_the_batch_results(spark):
    expected_df, tables = _feed_df(spark)
    batch_records = feed_ops.ingest(expected_df)[0]
    landing, out = Landing(), tempfile.mkdtemp(prefix="redeemkit-chain-")
    records, quarantine = os.path.join(out, "records"), os.path.join(out, "quarantine")
    counts, summary = os.path.join(out, "counts"), os.path.join(out, "summary")
    for phase in (tables[:1], tables[1:]):
        for t in phase:
            landing.put(t)
        feed_streams.start_feed_ingest(spark, landing.dir, records, quarantine, os.path.join(out, "ckpt-i"), available_now=True).awaitTermination()
        feed_streams.start_coupon_usage_counts_from_records(spark, records, counts, os.path.join(out, "ckpt-c"), available_now=True).awaitTermination()
        feed_streams.start_merchant_summary_from_records(spark, records, summary, os.path.join(out, "ckpt-s"), available_now=True).awaitTermination()
    got = {r["Coupon_id"]: r["count"] for r in feed_streams.read_table(spark, counts).collect()}
    assert got == {r["Coupon_id"]: r["count"] for r in usage.coupon_redemption_counts(batch_records).collect()}
    got_s = sorted(map(tuple, feed_streams.read_table(spark, summary).select("Merchant_id", "negative_count", "normal_count", "positive_count").collect()), key=str)
    assert got_s == sorted(map(tuple, usage.merchant_summary(batch_records).collect()), key=str)
