"""Properties of the jobs over the stored tables: laws between results, and the shape of their plans."""

import pytest
from pyspark.sql import functions as F

from redeemkit.operators import usage
from redeemkit.plans import feed, features, model, offline, online
from redeemkit.plans._common import online_log

def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _plain_jobs():
    from redeemkit import cli

    skip = ("_report", "_run", "roundtrip", "online_feed_ingest", "fit_", "scored_validation", "model_validation_metrics", "predict_redemptions")
    return [fn for name, fn in sorted(cli.jobs().items()) if not any(k in name for k in skip)]


@pytest.mark.parametrize("job", _plain_jobs(), ids=lambda j: j.__name__)
def test_no_python_evaluation_in_plans(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_redemption_filter_reaches_the_scan(spark, sf001):
    plan = online.online_redemptions(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(Coupon_id), Not(In(Coupon_id" in plan


def test_counts_read_only_the_columns_they_need(spark, sf001):
    plan = _plan(online.top_coupons(spark, sf001))
    assert "ReadSchema: struct<Coupon_id:string,Date:string>" in plan


def test_merchant_summary_is_one_shuffle(spark, sf001):
    plan = _plan(usage.merchant_summary(online_log(spark, sf001)))
    assert plan.count("Exchange hashpartitioning") == 1


def test_redemption_laws(spark, sf001):
    total = online.redemption_total(spark, sf001).first()["redemptions"]
    ranked = online.coupon_usage_report(spark, sf001)
    assert ranked.agg(F.sum("count")).first()[0] == total
    assert sorted(r["rank"] for r in ranked.collect()) == list(range(1, ranked.count() + 1))
    summary_df = online.merchant_consumption_report(spark, sf001)
    sums = summary_df.agg(*[F.sum(c).alias(c) for c in ("negative_count", "normal_count", "positive_count")]).first()
    assert sums["positive_count"] == total
    log = online_log(spark, sf001)
    other = usage.classify_consumption(log).where(F.col("class") == "other").count()
    assert sums["negative_count"] + sums["normal_count"] + sums["positive_count"] + other == log.count()


def test_published_summary_view(spark, sf001):
    online.merchant_consumption_report(spark, sf001)
    assert spark.table(online.SUMMARY_VIEW).count() > 0


def test_month_phase_shares_sum_to_one_for_valid_days(spark, sf001):
    dated = offline.dated_redemptions(spark, sf001)
    valid_only = dated.groupBy("Coupon_id").agg(F.count_if(F.col("day_of_month").isNull()).alias("bad")).where("bad = 0")
    phases = offline.coupon_time_distribution_report(spark, sf001).join(valid_only, "Coupon_id")
    worst = phases.select(F.max(F.abs(F.col("early_prob") + F.col("mid_prob") + F.col("late_prob") - 1))).first()[0]
    assert worst <= 0.00015


@pytest.mark.parametrize(
    "job",
    [online.coupon_usage_report, online.merchant_consumption_report, offline.coupon_time_distribution_report,
     feed.online_feed_ingest, feed.online_feed_file_audit, offline.distance_label_rates],
    ids=lambda j: j.__name__,
)
def test_results_do_not_depend_on_partitioning(spark, sf001, job):
    def rows():
        return sorted((tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in job(spark, sf001).collect()), key=str)

    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = rows()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == rows()


def test_feature_tables_keep_every_row(spark, sf001):
    n = spark.read.parquet(f"{sf001}/offline_records.parquet").count()
    assert features.training_features(spark, sf001).count() == n
    assert features.filled_features(spark, sf001).where(F.isnan("distance_num") | F.col("month").isNull()).count() == 0
    split = model.train_validation_split(spark, sf001)
    assert split.count() == n
