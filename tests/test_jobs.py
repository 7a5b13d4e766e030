"""Jobs whose results are not fixed exactly, checked against the laws they must satisfy."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from prepkit.plans import churn, cleaning, features, profiling, scoring
from prepkit.plans.workflow import run_churn_workflow
from prepkit.sources.tables import read_table


def _values(spark, data_dir, table, col):
    df = read_table(spark, data_dir, table)
    return sorted(r[0] for r in df.where(F.col(col).isNotNull() & ~F.isnan(col)).select(col).collect())


def _rank_ok(values, v, q, tol):
    n = len(values)
    target = max(1, math.ceil(q * n))
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    return v in values and lo - tol <= target <= hi + tol


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_summary_stays_within_rank_error(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    out = {r.column_name: r for r in profiling.accounts_summary_stats(spark, data_dir).collect()}
    for col in ("income", "balance", "tenure_months"):
        vals = _values(spark, data_dir, "accounts", col)
        r = out[col]
        assert r["count"] == len(vals) and r["min"] == vals[0] and r["max"] == vals[-1]
        for q, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert _rank_ok(vals, v, q, 0.01 * len(vals))


def test_clipped_payments_keep_rows_and_bounds(spark, sf001, out_dir):
    clipped = cleaning.clip_payment_amounts(spark, sf001, out_dir)
    payments = read_table(spark, sf001, "payments")
    assert clipped.count() == payments.count()
    missing = F.col("amount").isNull() | F.isnan("amount")
    assert clipped.where(missing).count() == payments.where(missing).count()
    vals = _values(spark, sf001, "payments", "amount")
    summary = cleaning.clipped_payment_amount_summary(spark, sf001).collect()[0]
    assert _rank_ok(vals, summary.low, 0.005, 1e-4 * len(vals)) and _rank_ok(vals, summary.high, 0.995, 1e-4 * len(vals))
    assert (summary.min, summary.max, summary["count"]) == (summary.low, summary.high, len(vals))
    assert clipped.where(~missing & ((F.col("amount") < summary.low) | (F.col("amount") > summary.high))).count() == 0


def test_account_cleaning_fills_and_keeps_columns(spark, sf001, out_dir):
    cleaned = cleaning.clean_accounts(spark, sf001, out_dir)
    accounts = read_table(spark, sf001, "accounts")
    assert cleaned.columns == accounts.columns and cleaned.count() == accounts.count()
    segs_with_income = {r.segment for r in accounts.where(F.col("income").isNotNull() & ~F.isnan("income")).select("segment").distinct().collect()}
    left = cleaned.where(F.col("income").isNull()).select("segment").distinct().collect()
    assert all(r.segment not in segs_with_income for r in left)


def test_mean_intervals_obey_their_laws(spark, sf001):
    vals = _values(spark, sf001, "payments", "amount")
    n = len(vals)
    mean = sum(vals) / n
    s = math.sqrt(sum((v - mean) ** 2 for v in vals) / (n - 1))
    ci = profiling.payment_amount_mean_interval(spark, sf001).collect()[0]
    assert ci.lower <= ci.mean <= ci.upper
    assert abs(ci.mean - mean) <= 4 * s / math.sqrt(5 * n)
    width = 3.92 * s * math.sqrt(9 / n)
    assert width / 2 <= ci.upper - ci.lower <= width * 2
    for r in profiling.segment_income_interval(spark, sf001).collect():
        assert r.replicates == 0 or r.lower <= r.mean <= r.upper


def test_profiles_have_their_series(spark, sf001, out_dir):
    prof = profiling.payment_amount_profile(spark, sf001, out_dir)
    counts = {r.series: r["count"] for r in prof.groupBy("series").count().collect()}
    assert counts == {"summary": 8, "histogram": 10, "density": 100, "interval": 3}
    cropped = profiling.income_profile_cropped(spark, sf001)
    rng = {r.label: r.x for r in cropped.where("series = 'range'").collect()}
    vals = _values(spark, sf001, "accounts", "income")
    assert rng == {"low": max(0.0, vals[0]), "high": min(200000.0, vals[-1])}


def test_quality_report_and_category_summary(spark, sf001, out_dir):
    report = profiling.payments_quality_report(spark, sf001, out_dir).collect()
    assert [r.column_name for r in report] == read_table(spark, sf001, "payments").columns
    by = {r.column_name: r for r in report}
    assert by["memo"].q1 is None and by["amount"].q1 is not None and by["amount"].n_missing > 0
    cats = profiling.merchant_category_amounts(spark, sf001).collect()
    assert all(r.min <= r.q1 <= r.median <= r.q3 <= r.max for r in cats if r["count"])


def test_usage_slot_correlation_is_symmetric(spark, sf001):
    corr = {(r.slot_a, r.slot_b): r.corr for r in profiling.usage_slot_correlation(spark, sf001).collect()}
    assert len(corr) == 64 * 64
    for (a, b), v in corr.items():
        assert v is None or (-1 - 1e-9 <= v <= 1 + 1e-9 and corr[(b, a)] == pytest.approx(v))
        if a == b and v is not None:
            assert v == pytest.approx(1.0)


def test_feature_vectors_and_names(spark, sf001):
    names = [r.name for r in features.account_feature_names(spark, sf001).orderBy("slot").collect()]
    assert names[:7] == ["income", "credit_limit", "balance", "tenure_months", "n_products", "has_mobile_app", "is_premium"]
    assert len(set(names)) == len(names)
    std = {r.account_id: r.features for r in features.account_feature_vectors(spark, sf001).collect()}
    mm = {r.account_id: r.features for r in features.account_minmax_feature_vectors(spark, sf001).collect()}
    assert set(std) == set(mm) and all(len(v) == len(names) for v in std.values())
    for k, v in mm.items():
        assert all(0.0 <= x <= 1.0 for x in v[:5]) and v[5:] == std[k][5:]


def test_split_folds_and_permutation_tables(spark, sf001, out_dir):
    split = churn.churn_split_features(spark, sf001, out_dir)
    n = split.count()
    train = split.where("split = 'train'").count()
    assert split.select("account_id").distinct().count() == n
    assert abs(train / n - 0.8) <= 4 * math.sqrt(0.16 / n)
    folds = churn.churn_folds(spark, sf001)
    assert folds.count() == read_table(spark, sf001, "outcomes").count()
    perm = churn.accounts_permuted_income_segment(spark, sf001)
    assert perm.count() == 3 * read_table(spark, sf001, "accounts").count()
    scores = churn.churn_permutation_scores(spark, sf001).collect()
    assert len(scores) == 28 and all(0.0 <= r.f1 <= 1.0 for r in scores)


def test_models_reports_and_rankings(spark, sf001, out_dir):
    base = churn.train_churn_model(spark, sf001, out_dir).collect()[0]
    high = churn.train_churn_model_high_threshold(spark, sf001).collect()[0]
    assert base.auc_roc > 0.6 and (base.auc_roc, base.auc_pr, base.n_test) == (high.auc_roc, high.auc_pr, high.n_test)
    assert high.recall <= base.recall
    tree = churn.churn_tree_importance(spark, sf001, out_dir).collect()
    assert sum(r.importance for r in tree) == pytest.approx(1.0) and sorted(r.rank for r in tree) == list(range(1, len(tree) + 1))
    coef = churn.churn_logistic_importance(spark, sf001, out_dir).collect()
    assert {r.feature for r in coef} == {r.feature for r in tree} and {r.class_index for r in coef} == {0}


def test_cross_validation_and_batch_scoring(spark, sf001, out_dir):
    cv = churn.churn_cross_validated_metrics(spark, sf001, out_dir).collect()
    assert [r.fold for r in cv] == [0, 1, 2]
    assert all(0 <= m <= 1 for r in cv for m in (r.auc_roc, r.auc_pr, r.precision, r.recall, r.f1, r.accuracy))
    scores = churn.score_all_accounts(spark, sf001, out_dir)
    accounts = read_table(spark, sf001, "accounts")
    assert scores.count() == accounts.count() and scores.select("account_id").distinct().count() == accounts.count()
    rows = scores.where(F.col("probability").isNotNull()).collect()
    assert rows and all(0 <= r.probability <= 1 and r.prediction == int(r.probability > 0.5) for r in rows)


def test_binned_areas_close_to_exact_per_version(spark, sf001):
    exact = {r.model_version: r for r in scoring.model_version_evaluation(spark, sf001).collect()}
    for r in scoring.binned_curve_areas_by_version(spark, sf001).collect():
        assert abs(r.auc_roc - exact[r.model_version].auc_roc) <= 0.01
        assert abs(r.auc_pr - exact[r.model_version].auc_pr) <= 0.01


def test_workflow_writes_every_step(spark, data_root, out_dir):
    summary = run_churn_workflow(spark, f"{data_root}/sf0.001", out_dir).collect()
    assert {r.step for r in summary} == {"profile", "clean", "encode", "train", "evaluate", "rank"}
    assert all(r.rows > 0 for r in summary)


def test_jobs_run_without_python_workers(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    jobs = [
        profiling.accounts_null_profile, profiling.accounts_summary_stats, profiling.payment_amount_summary_exact,
        profiling.channel_amount_outliers, profiling.payment_amount_histogram, profiling.accounts_income_density,
        profiling.payment_amount_mean_interval, profiling.income_profile_cropped, profiling.merchant_category_amounts,
        cleaning.fill_payment_amounts_by_channel, cleaning.clipped_payment_amount_summary,
        features.notes_digit_ratio, features.notes_punctuation_ratio, features.score_birthday_weeks,
        features.dense_usage_vectors, features.segment_one_hot, features.standardized_accounts,
        scoring.score_decisions, scoring.tier_f1, scoring.stored_score_roc_area, scoring.threshold_sweep_by_version,
    ]
    for job in jobs:
        plan = job(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan, job.__name__


def test_classifier_comparison_shares_one_split(spark, sf001, out_dir):
    rows = churn.compare_churn_classifiers(spark, sf001, out_dir).collect()
    assert sorted(r.model_name for r in rows) == sorted(churn.MODEL_NAMES)
    assert len({r.n_test for r in rows}) == 1
    assert all(0 <= m <= 1 for r in rows for m in (r.auc_roc, r.auc_pr, r.precision, r.recall, r.accuracy))
    logistic = [r for r in rows if r.model_name == "logistic_regression"][0]
    base = churn.train_churn_model_high_threshold(spark, sf001, threshold=0.5).collect()[0]
    assert (logistic.auc_roc, logistic.precision, logistic.recall) == (base.auc_roc, base.precision, base.recall)


def test_usage_slot_correlation_matches_numpy(spark, sf001):
    import numpy as np

    usage = read_table(spark, sf001, "usage_vectors").toPandas()
    width = 64
    dense = []
    for size, idx, cnt in zip(usage["size"], usage["indices"], usage["counts"]):
        if idx is None or cnt is None or len(idx) != len(cnt) or len(set(idx)) != len(idx) or any(i < 0 or i >= size for i in idx):
            continue
        row = np.zeros(width)
        row[np.asarray(idx, dtype=int)] = np.asarray(cnt, dtype=float)
        dense.append(row)
    data = np.array(dense)
    with np.errstate(invalid="ignore", divide="ignore"):
        expected = np.corrcoef(data, rowvar=False)
    constant = data.std(axis=0) == 0
    got = {(r.slot_a, r.slot_b): r.corr for r in profiling.usage_slot_correlation(spark, sf001).collect()}
    for a in range(width):
        for b in range(width):
            if constant[a] or constant[b]:
                assert got[(a, b)] is None
            else:
                assert got[(a, b)] == pytest.approx(expected[a, b], abs=1e-9)


def test_quality_report_and_merchant_summary_match_pandas(spark, sf001, out_dir):
    import numpy as np

    pay = read_table(spark, sf001, "payments").toPandas()
    report = {r.column_name: r for r in profiling.payments_quality_report(spark, sf001, out_dir).collect()}
    for col in pay.columns:
        missing = pay[col].isna().sum()
        assert report[col].n_missing == missing and report[col].n_rows == len(pay)
    merchants = read_table(spark, sf001, "merchants").toPandas()
    joined = pay.merge(merchants, on="merchant_id")
    joined["category"] = joined["category"].fillna("<none>")
    summary = {(r.category if r.category is not None else "<none>"): r for r in profiling.merchant_category_amounts(spark, sf001).collect()}
    for cat, part in joined.groupby("category"):
        vals = part["amount"].dropna()
        vals = vals[~np.isnan(vals)]
        r = summary[cat]
        assert r["count"] == len(vals)
        assert r.mean == pytest.approx(vals.mean()) and r["min"] == vals.min() and r["max"] == vals.max()


def test_account_cleaning_round_trip_with_written_bounds(spark, odd_dir, out_dir):
    import glob

    import numpy as np

    cleaned = cleaning.clean_accounts(spark, odd_dir, out_dir).toPandas().set_index("account_id")
    folder = glob.glob(f"{out_dir}/account_cleaning-*")[0]
    bounds = {r.column_name: (r.low, r.high) for r in spark.read.parquet(f"{folder}/bounds").collect()}
    raw = read_table(spark, odd_dir, "accounts").toPandas().set_index("account_id")
    segment = raw["segment"].fillna("\u0000none")
    for col in ("income", "credit_limit", "balance"):
        lo, hi = bounds[col]
        clipped = raw[col].astype(float).where(lambda x: x.isna(), raw[col].astype(float).clip(lo, hi))
        means = clipped.groupby(segment).mean()
        expected = clipped.where(clipped.notna(), segment.map(means))
        got = cleaned[col].reindex(expected.index)
        both_missing = expected.isna() & got.isna()
        assert (both_missing | np.isclose(got, expected, rtol=1e-12, atol=0)).all()
    assert list(cleaned.reset_index().columns) == list(raw.reset_index().columns)
