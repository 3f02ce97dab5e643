"""Journeys, shops that share customers, reach and demand shifts, over made-up log rows."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from redeemkit import schemas
from redeemkit.operators import calibration, journeys, matching, ranking, shops
from redeemkit.plans import journeys as jobs
from redeemkit.plans import model
from tests.compare import assert_same, duck

rng = random.Random(4)


@pytest.fixture(scope="module")
def offline(spark):
    rows = [
        ("u1", "m1", "c2", "0.9", "1", "20210101", "null"),
        ("u1", "m1", "c1", "0.9", "1", "20210101", "20210120"),
        ("u1", "m1", "null", "null", "1", "null", "20210101"),
        ("u1", "m1", "null", "null", "1", "null", "20201231"),  # before any receipt
        ("u1", "m2", "fixed", "fixed", "1", "20210101", "20210117"),  # another shop, no coupon
        ("u1", "m1", "c3", "0.9", "1", "20210121", "20210230"),  # no real day of use
        ("u2", "m1", "c1", "50:5", "1", "20210110", ""),
    ]
    return spark.createDataFrame(rows, schemas.OFFLINE_SCHEMA)


def test_last_coupon_before_each_purchase(offline):
    got = journeys.attribute_purchases(offline.union(offline.limit(2))).collect()
    assert sorted(map(tuple, got), key=str) == [
        ("u1", "m1", "20201231", None, None, None, None),
        ("u1", "m1", "20210101", None, "c1", "20210101", 0),
        ("u1", "m1", "20210120", "c1", "c1", "20210101", 19),
        ("u1", "m1", "20210120", "c1", "c1", "20210101", 19),
        ("u1", "m2", "20210117", None, None, None, None),
    ]


def test_spells_end_after_a_pause(offline):
    got = [tuple(map(str, r)) for r in journeys.visit_spells(offline).orderBy("first_day").collect()]
    assert got == [("u1", "2020-12-31", "2021-01-01", "2", "2", "0", "1"), ("u1", "2021-01-17", "2021-01-20", "2", "2", "1", "2")]
    assert journeys.visit_spells(offline, longest_pause=16).count() == 1


def test_unused_coupons_are_observed_until_the_log_ends(offline):
    # 0.9: one used after 19 days; one unused for 20, to the last date of the log; one with an unreadable use is left out.
    assert [tuple(r) for r in journeys.coupon_survival(offline).collect()] == [("0.9", 19, 2, 1, 0.5)]
    assert journeys.coupon_survival(offline.where("false")).count() == 0


@pytest.mark.parametrize("many_shops", [2, 5, 1000])
def test_all_alike_shops_are_found_whoever_they_share(spark, many_shops):
    """Some customers go everywhere, and most pairs of shops share nobody else."""
    customers = {(f"m{rng.randint(0, 40)}", f"u{rng.randint(0, 400)}") for _ in range(500)}
    customers |= {(f"m{i}", u) for i in range(60) for u in ("all", "most") if u == "all" or i % 4}
    of = {}
    for m, u in customers:
        of.setdefault(m, set()).add(u)
    want = {(a, b, len(of[a]), len(of[b]), len(of[a] & of[b])) for a, b in itertools.combinations(sorted(of), 2) if 20 * len(of[a] & of[b]) >= len(of[a] | of[b])}
    got = shops.shop_affinity(spark.createDataFrame(list(customers), "Merchant_id string, User_id string"), least_percent=5, many_shops=many_shops).collect()
    assert {tuple(r)[:5] for r in got} == want and len(got) == len(want) > 100
    assert all(r["similarity"] == r["shared"] / (r["customers_a"] + r["customers_b"] - r["shared"]) for r in got)


def test_reach_is_close_to_exact_counts(spark, sf001, tmp_path):
    got = {(r[0], r[1]): r[2] for r in jobs.customer_reach(spark, sf001, str(tmp_path)).collect()}
    want = {(m, month): n for m, month, n in duck(sf001).execute(jobs.EXACT_REACH_SQL).fetchall()}
    errors = [abs(got[k] - n) / n for k, n in want.items()]
    assert got.keys() == want.keys() and max(errors) < 0.1 and sorted(errors)[int(0.95 * len(errors))] < 0.04


def test_customers_without_a_name_are_reached_too(spark):
    rows = [(u, "m1", "null", "null", "1", "null", f"202101{d:02d}") for u in ("", "u1") for d in (1, 2)]
    got = shops.reach(shops.daily_reach(spark.createDataFrame(rows, schemas.OFFLINE_SCHEMA)), "Merchant_id").collect()
    assert {r[0]: round(r[1], 3) for r in got} == {"m1": 2.0, None: 2.0}


def _cost(series, cuts):
    return sum(-2 * s * math.log(s / len(p)) for p in np.split(series, cuts) if (s := p.sum())) + 15 * len(cuts)


def test_cuts_cost_least():
    for _ in range(30):
        series = np.array([rng.choice((0, 0, 1, 9, 30)) if i % 5 else 8 for i in range(9)])
        best = min(_cost(series, list(c)) for n in range(9) for c in itertools.combinations(range(1, 9), n))
        at = np.flatnonzero(series)[::-1]
        assert _cost(series, shops.best_cuts(at, series[at], len(series), 15.0)) == pytest.approx(best)


def test_shops_change_their_level(spark):
    day = lambda k: f"202101{k + 1:02d}"
    rows = [("u", "m1", "c", "0.9", "1", day(0), day(k)) for k in range(30) for _ in range(1 if k < 12 else 9)]
    rows += [("u", "m2", "c", "0.9", "1", day(0), day(k)) for k in range(0, 30, 3)] + [("u", "m3", "null", "", "", "null", day(3))] * 50
    got = shops.demand_shifts(spark.createDataFrame(rows, schemas.OFFLINE_SCHEMA)).collect()
    assert [(r[0], str(r[1]), r[2], r[3]) for r in got] == [("m1", "2021-01-13", 1.0, 9.0)]
    assert shops.demand_shifts(spark.createDataFrame([], schemas.OFFLINE_SCHEMA)).count() == 0
    # A single date far in the future stretches every series by millions of days.
    late = spark.createDataFrame([*rows, ("u", "m4", "c", "0.9", "1", day(0), "99991231")], schemas.OFFLINE_SCHEMA)
    shifts = {(r[0], str(r[1])) for r in shops.demand_shifts(late).collect()}
    assert shifts == {("m1", "2021-01-13"), ("m1", "2021-01-31"), ("m2", "2021-01-29"), ("m4", "9999-12-31")}


def test_calibrated_rates_never_fall_and_match_the_labels(spark, sf0001, tmp_path):
    rows = model.calibrated_predictions(spark, sf0001, str(tmp_path)).collect()
    known = sorted((r["prob"], r["calibrated"], r["label"]) for r in rows if r["log"] == "validation")
    assert all(a[1] <= b[1] + 1e-12 for a, b in itertools.pairwise(known))
    for value, same in itertools.groupby(known, key=lambda r: round(r[1], 12)):
        labels = [r[2] for r in same]
        assert value == pytest.approx(sum(labels) / len(labels))
    tests = [r for r in rows if r["log"] == "test"]
    assert len(tests) == spark.read.parquet(f"{sf0001}/offline_test.parquet").count() == spark.read.csv(f"{tmp_path}/calibrated_predictions", header=True).count()
    assert all(r["label"] is None and known[0][1] <= r["calibrated"] <= known[-1][1] for r in tests)
    assert calibration.calibrate(spark.range(1), calibration.fit_calibration(spark.createDataFrame([], "prob double, label int"))).first()["calibrated"] is None


def test_best_setting_is_selected(spark):
    # The label follows the first input, so less regularisation ranks no worse.
    rows = [(*[rng.random() for _ in range(6)], fold) for fold in (0, 1) for _ in range(150)]
    inputs = ", ".join(f"{c} double" for c in schemas.MODEL_INPUTS)
    table = spark.createDataFrame([(*r, int(r[0] + 0.3 * r[1] > 0.6)) for r in rows], f"{inputs}, fold int, label int")
    got = model.compare_settings(model.model.assemble_features(table), folds=2, regularisations=(0.001, 5.0), mixings=(0.5, 1.0)).collect()
    assert len(got) == 4 and [r["selected"] for r in got].count(True) == 1
    best = max(got, key=lambda r: (r["auc"], r["regularisation"], r["mixing"]))
    assert best["selected"] and best["regularisation"] == 0.001 and best["auc"] > 0.95
    unknown = model.compare_settings(model.model.assemble_features(table.where("label = 1")), folds=2, regularisations=(0.01,), mixings=(0.5, 1.0)).collect()
    assert [(r["auc"], r["selected"]) for r in unknown] == [(None, True), (None, False)]


def test_customers_and_their_past(spark, sf0001):
    got = matching.shop_customers(jobs.offline_log(spark, sf0001)).drop("distance")
    assert_same(got, duck(sf0001), jobs.CUSTOMER_INPUTS_SQL)


def test_matches_are_close_and_none_is_missed(spark):
    """One shop holds most customers, and scores lie on the borders of cells as well as between them."""
    scores = [0.0, 0.01, 0.02, 0.5, 1.0, *(rng.random() for _ in range(300)), *(0.3 + k / 400 for k in range(40))]
    rows = [(f"u{k}", rng.choice(("m1", "m1", "m1", "m2")), rng.random() < rng.choice((0.2, 0.9)), rng.choice(scores)) for k in range(900)]
    table = spark.createDataFrame(rows, "User_id string, Merchant_id string, coupon boolean, score double")
    got = matching.match_customers(table).collect()
    assert sorted(tuple(c) for r in got for c in r if c) == sorted(rows)
    pairs, alone = [r for r in got if r["won"] and r["plain"]], [r["won"] or r["plain"] for r in got if not (r["won"] and r["plain"])]
    assert all(w["coupon"] and not p["coupon"] and w["Merchant_id"] == p["Merchant_id"] and abs(w["score"] - p["score"]) <= 0.01 for w, p in pairs)
    assert len(pairs) > 100 and not [
        (a, b) for a, b in itertools.combinations(alone, 2) if a["coupon"] != b["coupon"] and a["Merchant_id"] == b["Merchant_id"] and abs(a["score"] - b["score"]) <= 0.01
    ]


def test_matched_customers_are_alike(spark, sf001):
    customers = matching.with_coupon_score(matching.shop_customers(jobs.offline_log(spark, sf001)))
    rows = customers.select("coupon", "score", *matching.INPUTS).toPandas().astype(float)
    # Where the regression fits best, its errors are unrelated to every input.
    errors = rows["coupon"] - rows["score"]
    assert all(abs((errors * (rows[c] - rows[c].mean())).mean()) < 1e-4 * (rows[c].std() + 1) for c in matching.INPUTS) and abs(errors.mean()) < 1e-6
    found = jobs.matched_coupon_effect(spark, sf001).collect()
    assert len(found) == rows["coupon"].sum() and sum(r["matched_user"] is not None for r in found) > 100
    assert all(abs(r["after"]) < 0.1 for r in matching.balance(customers, matching.match_customers(customers)).collect())
    nobody = jobs.matching.with_coupon_score(customers.where("false"))
    assert matching.match_customers(nobody).count() == 0


def test_positions_within_hot_keys(spark):
    rows = [(rng.choice("aaaaaaab"), rng.random()) for _ in range(500)]
    got = ranking.rank_within(spark.createDataFrame(rows, "k string, v double"), ["k"], [F.desc("v")]).collect()
    want = {(k, v): i for key in "ab" for i, (k, v) in enumerate(sorted((r for r in rows if r[0] == key), key=lambda r: -r[1]), 1)}
    assert {(r[0], r[1]): r[2] for r in got} == want
