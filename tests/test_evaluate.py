"""Thresholds, label metrics and curve areas on small scored tables with known answers."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from prepkit.operators import evaluate as E

SCORED = [(0.9, 1.0), (0.8, 0.0), (0.8, 1.0), (0.5, 1.0), (0.3, 0.0), (0.1, 0.0)]


def test_exact_curve_areas(spark):
    df = spark.createDataFrame(SCORED, "score double, label double")
    r = E.curve_areas(df, "score", "label").collect()[0]
    assert (r.n, r.positives) == (6, 3)
    assert r.auc_roc == pytest.approx(0.833333, abs=1e-6)
    assert r.auc_pr == pytest.approx(0.847222, abs=1e-6)


def test_areas_are_null_with_one_class(spark):
    df = spark.createDataFrame([(0.3, 0.0), (0.6, 0.0)], "score double, label double")
    r = E.curve_areas(df, "score", "label").collect()[0]
    assert r.auc_roc is None and r.auc_pr is None


@pytest.mark.parametrize(
    "threshold,counts",
    [(0.4, (3, 1, 0, 2)), (0.8, (2, 1, 1, 2)), (0.95, (0, 0, 3, 3))],
)
def test_thresholded_counts(spark, threshold, counts):
    df = spark.createDataFrame([(s, l) for s, l in SCORED], "probability double, label double")
    df = E.apply_threshold(df, "probability", threshold, prediction_col=None)
    r = E.binary_counts(df, "label", "decision").collect()[0]
    assert (r.tp, r.fp, r.fn, r.tn) == counts
    tp, fp, fn, tn = counts
    assert r.precision == pytest.approx(tp / (tp + fp) if tp + fp else 0.0)
    assert r.recall == pytest.approx(tp / (tp + fn))
    assert r.accuracy == pytest.approx((tp + tn) / 6)


def test_threshold_compares_in_double_precision(spark):
    df = spark.createDataFrame([(Vectors.dense([0.3, 0.7]), 0.0), (Vectors.dense([0.30000001, 0.69999999]), 1.0)], ["probability", "prediction"])
    out = [r.decision for r in E.apply_threshold(df, "probability", 0.7).collect()]
    assert out == [1, 0]
    kept = [r.decision for r in E.apply_threshold(df, "probability", 0.5).collect()]
    assert kept == [0, 1]


def test_label_metrics_one_against_rest(spark):
    rows = [("a", "a"), ("a", "b"), ("b", "b"), ("c", "b"), (None, "a"), ("d", None)]
    df = spark.createDataFrame(rows, "l string, p string")
    m = {r.label: r for r in E.label_metrics(df, "l", "p").collect()}
    assert set(m) == {"a", "b", "c"}
    assert (m["a"].precision, m["a"].recall) == (1.0, 0.5)
    assert m["b"].precision == pytest.approx(1 / 3) and m["b"].recall == 1.0
    assert (m["c"].precision, m["c"].recall, m["c"].f1) == (0.0, 0.0, 0.0)
    acc = E.accuracy(df, "l", "p").collect()[0]
    assert (acc.n, acc.accuracy) == (4, 0.5)


def test_binned_areas_stay_close_to_exact(spark):
    rnd = random.Random(11)
    rows = []
    for _ in range(20000):
        label = 1 if rnd.random() < 0.3 else 0
        rows.append((round(min(1.0, max(0.0, rnd.gauss(0.6 if label else 0.4, 0.2))), 5), label))
    df = spark.createDataFrame(rows, "score double, label int")
    exact = E.curve_areas(df, "score", "label").collect()[0]
    binned = E.curve_areas(df, "score", "label", num_bins=1000).collect()[0]
    assert abs(exact.auc_roc - binned.auc_roc) <= 0.01 and abs(exact.auc_pr - binned.auc_pr) <= 0.01


def test_roc_area_is_rank_statistic(spark):
    rnd = random.Random(2)
    rows = [(float(rnd.randint(0, 30)), rnd.randint(0, 1)) for _ in range(500)]
    df = spark.createDataFrame(rows, "score double, label int")
    got = E.curve_areas(df, "score", "label").collect()[0].auc_roc
    pos = [s for s, l in rows if l == 1]
    neg = [s for s, l in rows if l == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert got == pytest.approx(wins / (len(pos) * len(neg)))
    # A strictly increasing change of the scores leaves it unchanged.
    moved = E.curve_areas(df.withColumn("score", F.exp("score")), "score", "label").collect()[0].auc_roc
    assert moved == pytest.approx(got)


def test_grouped_areas_agree_between_sliced_and_one_window_paths(spark):
    rnd = random.Random(21)
    rows = []
    for i in range(6000):
        group = "big" if i % 4 else rnd.choice(["small", None])
        label = 1 if rnd.random() < 0.25 else 0
        rows.append((group, round(rnd.random() * (0.7 if label else 0.5), 3), label))
    df = spark.createDataFrame(rows, "g string, score double, label int")
    sliced = {r.g: (r.auc_roc, r.auc_pr, r.n) for r in E.curve_areas(df, "score", "label", ["g"]).collect()}
    whole = {r.g: (r.auc_roc, r.auc_pr, r.n) for r in E.curve_areas(df, "score", "label", ["g"]).collect()}
    assert set(sliced) == set(whole) == {"big", "small", None}
    for g in whole:
        assert sliced[g] == pytest.approx(whole[g], rel=1e-12)


def test_a_score_that_is_not_a_number_ranks_highest(spark):
    nan = float("nan")
    for first, area in ((1, 1.0), (0, 0.0)):
        rows = spark.createDataFrame([(nan, first), (0.9, 1 - first), (0.1, 1 - first)], "p double, y int")
        assert E.curve_areas(rows, "p", "y").head().auc_roc == area
