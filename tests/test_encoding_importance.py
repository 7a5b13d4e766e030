"""Feature encoding, folds, permutations and importance rankings."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from prepkit.functions.random import uniform_draw
from prepkit.operators import importance as I
from prepkit.operators.categories import category_index, one_hot
from prepkit.operators.encoding import FeatureSpec, encode, feature_pipeline, slot_names, split_and_prepare
from prepkit.operators.scaling import minmax_scale, standardize

TRAINING = [("b", 1.0, 5.0, 0, 0), ("a", 2.0, 5.0, 1, 0), ("b", 3.0, 5.0, 0, 1), ("c", 4.0, 5.0, 1, 1), ("a", 5.0, 5.0, 1, 1)]
SPEC = FeatureSpec(categorical=("c",), numerical=("x", "k"), binary=("f",))
STANDARD = [
    [-1.264911, 0, 0, 0, 1],
    [-0.632456, 0, 1, 1, 0],
    [0, 0, 0, 0, 1],
    [0.632456, 0, 1, 0, 0],
    [1.264911, 0, 1, 1, 0],
]
MINMAX = [[0, 0.5, 0, 0, 1], [0.25, 0.5, 1, 1, 0], [0.5, 0.5, 0, 0, 1], [0.75, 0.5, 1, 0, 0], [1, 0.5, 1, 1, 0]]


@pytest.mark.parametrize("scaling,expected", [("standard", STANDARD), ("minmax", MINMAX)])
def test_feature_vectors(spark, scaling, expected):
    df = spark.createDataFrame(TRAINING, "c string, x double, k double, f int, label int")
    model = feature_pipeline(SPEC, scaling).fit(df)
    rows = encode(model, df, SPEC).orderBy("x").select(vector_to_array("features").alias("v")).collect()
    for row, want in zip(rows, expected):
        assert row.v == pytest.approx(want, abs=1e-6)
    assert slot_names(model, SPEC) == ["x", "k", "f", "c=a", "c=b"]
    assert encode(model, df, SPEC).columns == df.columns + ["features"]


def test_category_index_and_one_hot_match_indexer(spark):
    rows = [("b",), ("a",), ("b",), ("c",), ("a",), (None,), ("A ",)]
    df = spark.createDataFrame(rows, "c string")
    index = {r.level: (r.n, r.level_index) for r in category_index(df, ["c"]).collect()}
    assert index == {"a": (2, 0), "b": (2, 1), "A ": (1, 2), "c": (1, 3)}
    encoded = [r.c_onehot for r in one_hot(df, "c", category_index(df, ["c"])).collect()]
    assert encoded[0] == [0.0, 1.0, 0.0] and encoded[3] == [0.0, 0.0, 0.0] and encoded[5] is None


def test_scaling_with_missing_rows(spark):
    rows = [(1, 1.0, 10), (2, 2.0, 10), (3, 3.0, 10), (4, None, 10), (5, float("nan"), 1)]
    df = spark.createDataFrame(rows, "id long, x double, n int")
    z = {r.id: (r.x, r.n) for r in standardize(df, ["x", "n"], keep=["id"]).collect()}
    assert z[1] == (-1.0, 0.0) and z[3] == (1.0, 0.0) and z[4] == (None, None) and z[5] == (None, None)
    m = {r.id: (r.x, r.n) for r in minmax_scale(df, ["x", "n"], keep=["id"]).collect()}
    assert m[1] == (0.0, 0.5) and m[2] == (0.5, 0.5) and m[4] == (None, None)


def test_split_fits_on_train_only(spark):
    df = spark.range(0, 400).select(
        "id",
        (F.col("id") % 3).cast("string").alias("c"),
        (F.col("id") * 1.5).alias("x"),
        F.lit(2.0).alias("k"),
        (F.col("id") % 2).cast("int").alias("f"),
    )
    train, test, model = split_and_prepare(df, SPEC, "id")
    n_train, n = train.count(), 400
    assert abs(n_train / n - 0.8) <= 4 * math.sqrt(0.16 / n)
    assert train.join(test, "id").count() == 0 and n_train + test.count() == n
    # Changing test rows does not change the fitted scaler.
    again = split_and_prepare(df.withColumn("x", F.when(uniform_draw("split", 2021, F.col("id")) >= 0.8, F.lit(1e9)).otherwise(F.col("x"))), SPEC, "id")[2]
    assert model.stages[1].mean == again.stages[1].mean


def test_folds_are_disjoint_complete_and_balanced(spark):
    df = I.assign_folds(spark.range(0, 3000), "id", 3, 2021)
    sizes = {r.fold: r["count"] for r in df.groupBy("fold").count().collect()}
    assert set(sizes) == {0, 1, 2} and sum(sizes.values()) == 3000
    assert all(abs(s / 3000 - 1 / 3) <= 4 * math.sqrt(2 / (9 * 3000)) for s in sizes.values())
    assert {r.id: r.fold for r in df.collect()} == {r.id: r.fold for r in I.assign_folds(spark.range(0, 3000).repartition(7), "id", 3, 2021).collect()}


def test_permutation_is_a_bijection_per_repeat(spark):
    rows = [(i, None if i % 17 == 0 else float(i % 50), None if i % 23 == 0 else f"s{i % 4}") for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, x double, s string")
    out = I.permute_columns(df, ["x", "s"], "id", repeats=3, seed=0, buckets=4)
    got = out.collect()
    assert len(got) == 6000
    source = {r[0]: (r[1], r[2]) for r in rows}
    for rep in range(3):
        pairs = sorted(((r.x, r.s) for r in got if r.rep == rep), key=str)
        assert pairs == sorted(source.values(), key=str)
        fixed = sum(1 for r in got if r.rep == rep and (r.x, r.s) == source[r.id])
        assert fixed < 200
    again = {(r.id, r.rep): (r.x, r.s) for r in I.permute_columns(df.repartition(5), ["x", "s"], "id", 3, 0, buckets=4).collect()}
    assert again == {(r.id, r.rep): (r.x, r.s) for r in got}
    reps = [[(r.x, r.s) for r in sorted((r for r in got if r.rep == k), key=lambda r: r.id)] for k in range(3)]
    assert reps[0] != reps[1] != reps[2]


def test_a_permutation_of_more_rows_has_more_tasks(spark):
    df = spark.range(400).withColumn("x", F.col("id"))
    assert I.permutation_buckets(1_000_000) == 10
    out = I.permute_columns(df, ["x"], "id", repeats=3, buckets=10)
    assert out.rdd.getNumPartitions() == 30
    assert sorted((r.rep, r.x) for r in out.collect()) == [(rep, i) for rep in range(3) for i in range(400)]


@pytest.fixture(scope="module")
def planted(spark):
    rows = spark.range(0, 3000).select(
        "id",
        uniform_draw("signal", 1, F.col("id")).alias("signal"),
        uniform_draw("noise", 1, F.col("id")).alias("noise"),
        F.when(uniform_draw("segment", 1, F.col("id")) < 0.5, "p").otherwise("q").alias("segment"),
        (uniform_draw("flag", 1, F.col("id")) < 0.3).cast("int").alias("flag"),
    )
    return rows.withColumn("label", (F.col("signal") > 0.5).cast("int"))


PLANTED_SPEC = FeatureSpec(categorical=("segment",), numerical=("signal", "noise"), binary=("flag",))


def test_planted_signal_ranks_first(spark, planted):
    features = feature_pipeline(PLANTED_SPEC).fit(planted)
    encoded = encode(features, planted, PLANTED_SPEC)
    tree = DecisionTreeClassifier(labelCol="label").fit(encoded)
    ranking = I.tree_importance(spark, tree, features, PLANTED_SPEC).orderBy("rank").collect()
    assert ranking[0].feature == "signal" and ranking[0].rank == 1
    assert sum(r.importance for r in ranking) == pytest.approx(1.0)
    lr = LogisticRegression(labelCol="label").fit(encoded)
    coef = I.logistic_importance(spark, lr, features, PLANTED_SPEC).orderBy("rank").collect()
    assert coef[0].feature == "signal" and coef[0].class_index == 0


def test_permutation_importance_ranks_signal_first(spark, planted):
    result = I.permutation_importance(planted, DecisionTreeClassifier(labelCol="label"), PLANTED_SPEC, "id", "label")
    rows = result.collect()
    assert [r.feature for r in rows][0] == "signal" and rows[0].mean > 1.5
    assert all(0.8 <= r.mean <= 1.2 for r in rows[1:])


def test_unused_predictor_keeps_baseline_f1(spark, planted):
    features = feature_pipeline(PLANTED_SPEC).fit(planted)
    tree = DecisionTreeClassifier(labelCol="label", maxDepth=2).fit(encode(features, planted, PLANTED_SPEC))
    used = {name.split("=")[0] for name, w in zip(slot_names(features, PLANTED_SPEC), tree.featureImportances.toArray()) if w > 0}
    unused = set(PLANTED_SPEC.columns) - used
    assert unused
    scores = {(r.feature, r.rep): r.f1 for r in I.permutation_scores(planted, features, tree, PLANTED_SPEC, "id").collect()}
    baseline = scores[("baseline", None)]
    for (feature, rep), f1 in scores.items():
        if feature in unused:
            assert f1 == baseline


def test_fold_ratios_reduce_to_mean_and_population_std(spark):
    rows = []
    for fold, (base, perm) in enumerate([(0.8, 0.4), (0.9, 0.9), (0.6, 0.2)]):
        rows.append((fold, "baseline", None, base))
        rows += [(fold, "x", rep, perm) for rep in range(3)]
        rows += [(fold, "flat", rep, 0.0 if fold == 1 else base) for rep in range(3)]
    df = spark.createDataFrame(rows, "fold int, feature string, rep int, f1 double")
    out = {r.feature: (r.mean, r.std) for r in I.importance_from_scores(df, 3).collect()}
    assert out["x"] == pytest.approx((2.0, 0.816497), abs=1e-6)
    # A positive baseline over a permuted F1 of 0 leaves the ratio undefined.
    assert out["flat"] == (None, None)
    zero = spark.createDataFrame([(0, "baseline", None, 0.0), (0, "y", 0, 0.0)], "fold int, feature string, rep int, f1 double")
    assert I.importance_from_scores(zero, 1).collect()[0].mean == 1.0
