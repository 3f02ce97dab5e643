"""The command-line runner finds every job and runs one."""

import os
import tempfile

from redeemkit import cli


def test_every_plan_job_is_listed():
    names = cli.jobs()
    assert {"top_coupons", "coupon_usage_report", "redemption_prediction_run", "online_feed_ingest"} <= set(names)
    assert len(names) >= 60


def test_runs_a_job_and_saves_it(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="redeemkit-cli-"), "top")
    assert cli.main(["top_coupons", sf0001, "--save", out]) == 0
    assert spark.read.parquet(out).count() == 10
