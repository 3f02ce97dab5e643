"""Exports of the report jobs: content, order, headers, overwrite and fail-if-exists."""

import glob
import os
import tempfile

import pytest
from pyspark.sql.utils import AnalysisException

from redeemkit.plans import model, offline, online, summary


def _lines(folder: str) -> list:
    return [line for f in sorted(glob.glob(os.path.join(folder, "part-*"))) for line in open(f).read().splitlines()]


@pytest.fixture()
def out():
    return tempfile.mkdtemp(prefix="redeemkit-report-")


def test_coupon_counts_export_is_in_rank_order_and_never_overwritten(spark, sf001, out):
    ranked = online.coupon_usage_report(spark, sf001, out)
    want = [f"{r['Coupon_id']},{r['count']}" for r in sorted(ranked.collect(), key=lambda r: r["rank"])]
    assert _lines(os.path.join(out, "coupon_counts")) == want
    with pytest.raises(AnalysisException):
        online.coupon_usage_report(spark, sf001, out)
    assert _lines(os.path.join(out, "coupon_counts")) == want


def test_merchant_summary_export_replaces_and_round_trips(spark, sf001, out):
    first = online.merchant_consumption_report(spark, sf001, out)
    again = online.merchant_consumption_report(spark, sf001, out)
    lines = _lines(os.path.join(out, "merchant_summary"))
    assert len(lines) == first.count() == again.count()
    assert not any(line.startswith("Merchant_id") for line in lines)


def test_month_phase_export_is_ordered_by_coupon(spark, sf001, out):
    phases = offline.coupon_time_distribution_report(spark, sf001, out)
    lines = _lines(os.path.join(out, "coupon_time_distribution"))
    assert len(lines) == phases.count()
    ids = [line.split(",")[0] for line in lines]
    assert [i.encode() for i in ids] == sorted(i.encode() for i in ids)


def test_top_merchant_export_has_four_decimal_ratios(spark, sf001, out):
    top = summary.top_merchant_ratio_report(spark, sf001, out)
    lines = _lines(os.path.join(out, "top_merchants"))
    assert len(lines) == top.count() <= 10
    for line, row in zip(lines, sorted(top.collect(), key=lambda r: r["rank"])):
        merchant, ratio, positive, total = line.rsplit(",", 3)
        assert merchant.strip('"') == row["Merchant_id"] and len(ratio.split(".")[1]) == 4
        assert float(ratio) == row["positive_ratio"] and int(total) == row["total_count"]


def test_prediction_run_writes_one_headed_file_each(spark, sf001, out):
    predictions = model.redemption_prediction_run(spark, sf001, out)
    for folder, header in (("predictions", "User_id,Merchant_id,Coupon_id,Date_received,prob,prediction"),
                           ("submission", "User_id,Coupon_id,Date_received,Probability")):
        parts = glob.glob(os.path.join(out, folder, "part-*"))
        assert len(parts) == 1
        content = open(parts[0]).read().splitlines()
        assert content[0] == header and len(content) == predictions.count() + 1


def test_prediction_run_can_write_parallel_parts(spark, sf001, out):
    predictions = model.predict_redemptions(spark, sf001, output_dir=out, single_file=False)
    parts = glob.glob(os.path.join(out, "predictions", "part-*"))
    rows = sum(len(open(p).read().splitlines()) - 1 for p in parts)
    assert rows == predictions.count()
