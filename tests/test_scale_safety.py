"""Results that must hold for counts, keys and tables of any size, including none."""

from __future__ import annotations

from pyspark.sql import functions as F

from prepkit.operators import evaluate as E
from prepkit.operators.importance import importance_from_scores
from prepkit.operators.joins import skew_join


def test_curve_areas_of_billions_of_rows(spark):
    n = 5_000_000_000
    counts = spark.createDataFrame([(0.9, None, n, 0), (0.1, None, 0, n)], "score double, decision int, pos long, neg long")
    row = E.areas_from_counts(counts).first()
    assert (row.n, row.auc_roc, row.auc_pr) == (2 * n, 1.0, 1.0)


def test_curve_areas_of_an_empty_table(spark):
    row = E.curve_areas(spark.createDataFrame([], "score double, label int"), "score", "label").first()
    assert row.n == 0 and row.auc_roc is None


def test_unused_predictor_has_ratio_exactly_one(spark):
    rows = [(0, "baseline", 0, 0.1)] + [(0, "unused", r, 0.1) for r in range(3)] + [(1, "baseline", 0, 0.3)] + [(1, "unused", r, 0.3) for r in range(3)]
    row = importance_from_scores(spark.createDataFrame(rows, "fold int, feature string, rep int, f1 double"), 2).first()
    assert (row["mean"], row["std"]) == (1.0, 0.0)


def test_zero_over_zero_is_undefined_when_asked(spark):
    scores = spark.createDataFrame([(0, "baseline", 0, 0.0), (0, "x", 0, 0.0)], "fold int, feature string, rep int, f1 double")
    assert importance_from_scores(scores, 1, unchanged_zero=None).first()["mean"] is None


def test_identical_rows_of_a_hot_key_spread_over_its_splits(spark):
    big = spark.range(0, 4000, numPartitions=4).select(F.lit(7).alias("k"))
    lookup = spark.createDataFrame([(7, "x")], "k int, v string")
    hot = spark.range(1).select(F.xxhash64(F.lit(7).cast("int"))).first()[0]
    joined = skew_join(big, lookup, ["k"], splits={hot: 4})
    assert joined.where("v = 'x'").count() == 4000
