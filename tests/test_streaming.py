"""Streaming jobs: a stop and restart from the checkpoint neither loses nor repeats rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from prepkit.plans.features import payment_feature_table
from prepkit.operators.evaluate import curve_areas
from prepkit.sources.tables import read_table
from prepkit.streaming import jobs as S


def _land(spark, data_dir, landing, part, parts):
    payments = read_table(spark, data_dir, "payments")
    chunk = payments.where(F.pmod(F.xxhash64("payment_id", "ingested_at"), F.lit(parts)) == part)
    chunk.write.mode("overwrite").parquet(os.path.join(landing, f"batch={part}"))


def test_enrichment_restart_neither_loses_nor_repeats(spark, sf001, out_dir):
    landing = os.path.join(out_dir, "landing")
    sink, checkpoint = os.path.join(out_dir, "features"), os.path.join(out_dir, "checkpoint")
    accounts = read_table(spark, sf001, "accounts")
    _land(spark, sf001, landing, 0, 3)
    S._finish(S.run_payment_enrichment(S.read_stream(spark, landing, "payments"), accounts, sink, checkpoint))
    first = S.read_feature_table(spark, sink).count()
    _land(spark, sf001, landing, 1, 3)
    _land(spark, sf001, landing, 2, 3)
    # Restart from the same checkpoint: only the new files are processed.
    S._finish(S.run_payment_enrichment(S.read_stream(spark, landing, "payments"), accounts, sink, checkpoint))
    got = S.read_feature_table(spark, sink)
    expected = payment_feature_table(read_table(spark, sf001, "payments"), accounts)
    assert 0 < first < got.count()
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_aggregates_restart_to_the_same_final_rows(spark, sf001, out_dir):
    landing = os.path.join(out_dir, "landing")
    _land(spark, sf001, landing, 0, 2)
    paths = {k: (os.path.join(out_dir, k), os.path.join(out_dir, f"{k}-checkpoint")) for k in ("profile", "outliers")}
    def run():
        S._finish(S.run_null_profile(S.read_stream(spark, landing, "payments"), *paths["profile"]))
        S._finish(S.run_amount_outlier_monitor(S.read_stream(spark, landing, "payments"), -50.0, 300.0, *paths["outliers"]))
    run()
    _land(spark, sf001, landing, 1, 2)
    run()
    payments = read_table(spark, sf001, "payments")
    profile = {r.column_name: r.n_missing for r in S.read_latest(spark, paths["profile"][0]).collect()}
    assert profile["amount"] == payments.where(F.col("amount").isNull() | F.isnan("amount")).count()
    assert profile["memo"] == payments.where(F.col("memo").isNull()).count()
    counts = S.read_latest(spark, paths["outliers"][0]).collect()[0]
    ok = payments.where(F.col("amount").isNotNull() & ~F.isnan("amount"))
    assert counts.n_rows == payments.count()
    assert counts.n_low == ok.where(F.col("amount") < -50.0).count()
    assert counts.n_high == ok.where(F.col("amount") > 300.0).count()


def test_confusion_counts_stream(spark, sf001):
    result = S.stream_score_confusion_counts(spark, sf001)
    scores = read_table(spark, sf001, "score_log").where(F.col("label").isNotNull())
    expected = {r.model_version: r["count"] for r in scores.groupBy("model_version").count().collect()}
    assert {r.model_version: r.tp + r.fp + r.fn + r.tn for r in result.collect()} == expected


def test_replayed_batch_replaces_its_first_attempt(spark, sf001, out_dir):
    landing = os.path.join(out_dir, "landing")
    sink, checkpoint = os.path.join(out_dir, "features"), os.path.join(out_dir, "checkpoint")
    accounts = read_table(spark, sf001, "accounts")
    _land(spark, sf001, landing, 0, 2)
    S._finish(S.run_payment_enrichment(S.read_stream(spark, landing, "payments"), accounts, sink, checkpoint))
    once = S.read_feature_table(spark, sink).count()
    # Forget that batch 0 was committed, as if the query had stopped before its commit.
    commits = os.path.join(checkpoint, "commits")
    for name in os.listdir(commits):
        os.remove(os.path.join(commits, name))
    S._finish(S.run_payment_enrichment(S.read_stream(spark, landing, "payments"), accounts, sink, checkpoint))
    assert S.read_feature_table(spark, sink).count() == once


def test_curve_areas_stay_exact_in_any_order_and_after_a_restart(spark, data_root, out_dir):
    scores = read_table(spark, f"{data_root}/odd", "score_log")
    landing, sink, checkpoint = (os.path.join(out_dir, x) for x in ("landing", "areas", "checkpoint"))
    for part in (2, 0, 1):  # the lowest scores arrive last
        scores.withColumn("p", F.floor(F.col("probability") * 2.99)).where(F.col("p") == part).drop("p").write.mode("append").parquet(landing)
        S._finish(S.run_curve_areas(S.read_stream(spark, landing, "score_log"), sink, checkpoint))
    found = {r.model_version: r for r in S.read_latest(spark, sink).collect()}
    exact = {r.model_version: r for r in curve_areas(scores, "probability", "label", ["model_version"]).collect()}
    assert found.keys() == exact.keys() and exact
    for version, r in exact.items():
        got = found[version]
        assert (got.n, got.positives) == (r.n, r.positives)
        assert abs(got.auc_roc - r.auc_roc) < 1e-9 and abs(got.auc_pr - r.auc_pr) < 1e-9
