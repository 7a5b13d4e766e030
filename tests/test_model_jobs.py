"""Jobs that fit models: what their results must satisfy, also when accounts change."""

from __future__ import annotations

import glob
import os
import random

import pytest
from pyspark.sql import functions as F

from prepkit.operators.encoding import split_column
from prepkit.operators.tuning import best_thresholds
from prepkit.plans import churn, features, segments, training_table
from prepkit.plans.common import CHURN_KEY, CHURN_SEED


def tables(spark, source: str, folder: str, **changed) -> str:
    """A copy of the account tables in which some are changed by the given functions."""
    for name in ("accounts", "outcomes", "usage_vectors"):
        df = spark.read.parquet(f"{source}/{name}.parquet")
        changed.get(name, lambda x: x)(df).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_best_threshold_is_the_lowest_with_the_highest_f1(spark):
    rng = random.Random(3)
    rows = [(c, int(rng.random() < p), round(p * 20) / 20) for c in (0.1, 1.0) for p in [rng.random() for _ in range(150)]] + [(2.0, 0, 0.3)]
    steps = [k / 20 for k in range(1, 20)]
    found = {r.candidate: r for r in best_thresholds(spark.createDataFrame(rows, "candidate double, label int, probability double"), steps).collect()}
    for c in (0.1, 1.0, 2.0):
        mine = [(y, p) for x, y, p in rows if x == c]

        def f1(t):
            tp, said, real = sum(y and p >= t for y, p in mine), sum(p >= t for _, p in mine), sum(y for y, _ in mine)
            return 2 * tp / (said + real) if said + real else 0.0

        best = max(steps, key=lambda t: (f1(t), -t))
        assert (found[c].threshold, found[c].f1) == (best, f1(best))


def test_test_rows_change_only_the_test_columns_of_tuning(spark, data_root, out_dir):
    held_out = split_column(CHURN_KEY, (0.8, 0.2), CHURN_SEED) == "test"
    flipped = lambda df: df.withColumn("churned", F.when(held_out, 1 - F.col("churned")).otherwise(F.col("churned")))
    source = f"{data_root}/sf0.001"
    runs = [churn.tune_churn_model(spark, d).orderBy("reg_param").toPandas() for d in (source, tables(spark, source, out_dir, outcomes=flipped))]
    assert list(runs[0].reg_param) == churn.PENALTIES and runs[0].chosen.sum() == 1
    same = ["reg_param", "threshold", "chosen"]
    assert runs[0][same].equals(runs[1][same])
    assert runs[0][["cv_auc_roc", "cv_f1"]].round(9).equals(runs[1][["cv_auc_roc", "cv_f1"]].round(9))
    a, b = (r[r.chosen].iloc[0] for r in runs)
    assert a.test_f1 != b.test_f1 and all(r[~r.chosen].test_auc_roc.isna().all() for r in runs)


def test_model_without_activity_is_the_plain_churn_model(spark, sf001):
    both = {r.model_name: r for r in churn.churn_model_with_activity(spark, sf001).collect()}
    plain = churn.train_churn_model(spark, sf001).head()
    assert set(both) == {"without_activity", "with_activity"} and len({r.n_test for r in both.values()}) == 1
    assert [round(x, 9) for x in both["without_activity"][1:]] == [round(x, 9) for x in plain[1:]]
    assert all(0 <= x <= 1 for r in both.values() for x in r[2:])


@pytest.mark.parametrize("kept", [None, "mass", ""])
def test_every_account_gets_a_segment(spark, data_root, out_dir, kept):
    """With all segments known, a single one, and none but blanks."""
    only = lambda df: df if kept is None else df.withColumn("segment", F.when(F.col("segment") == "mass", F.lit(kept)))
    found = segments.complete_segments(spark, tables(spark, f"{data_root}/odd", out_dir, accounts=only)).toPandas()
    assert len(found) == spark.read.parquet(f"{data_root}/odd/accounts.parquet").count()
    known = set(found.known.dropna())
    assert known == ({"mass"} if kept else set()) or kept is None
    if known:
        assert set(found.segment) <= known and found.segment.notna().all()
        assert (found.segment == found.known)[found.known.notna()].all() and found.probability[found.known.notna()].isna().all()
        assert found.probability[found.known.isna()].between(0, 1, inclusive="right").all()
    else:
        assert found.segment.isna().all() and found.probability.isna().all()


def test_training_table_holds_encoded_predictors_and_latest_usage(spark, data_root, out_dir):
    labelled = lambda df: df.join(spark.read.parquet(f"{data_root}/odd/outcomes.parquet").select(CHURN_KEY), CHURN_KEY, "left_semi")
    folder = tables(spark, f"{data_root}/odd", os.path.join(out_dir, "in"), accounts=labelled)
    found = {r.account_id: r for r in training_table.export_training_table(spark, folder, out_dir).collect()}
    names = [r.name for r in features.account_feature_names(spark, folder).orderBy("slot").collect()]
    encoded = {r.account_id: r.features for r in features.account_feature_vectors(spark, folder).collect()}
    assert found.keys() == encoded.keys()
    latest = {}
    for r in spark.read.parquet(f"{folder}/usage_vectors.parquet").collect():
        latest[r.account_id] = max(latest.get(r.account_id, (r.snapshot_month, -1)), (r.snapshot_month, r.vector_id, r), key=lambda x: x[:2])
    size = max(r[2].size for r in latest.values())
    for i, r in found.items():
        assert r.names == names + [f"usage_{k}" for k in range(size)]
        assert r.features[: len(names)] == pytest.approx(encoded[i], abs=1e-9)
        v = latest[i][2] if i in latest else None
        usage = [None] * size if v is None or None in (v.indices, v.counts) else [dict(zip(v.indices, v.counts)).get(k, 0.0) for k in range(size)]
        assert r.features[len(names):] == usage
    wide = spark.read.parquet(glob.glob(f"{out_dir}/*/training_table")[0])
    assert wide.count() == len(found) and len(wide.columns) == 2 + len(names) + size


def test_column_names_that_differ_only_in_case():
    assert training_table.column_names(["a", "A", "a#2", "b", "A "]) == ["a", "A#3", "a#2", "b", "A "]
