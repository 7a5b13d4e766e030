"""Properties that hold for any input: checked on generated tables."""

from __future__ import annotations

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.ml.classification import LogisticRegression

from prepkit.operators import clean as CL
from prepkit.operators import importance as I
from prepkit.operators import profile as P
from prepkit.operators.encoding import FeatureSpec, encode, feature_pipeline

values = st.lists(
    st.one_of(st.none(), st.just(float("nan")), st.integers(-20, 20).map(float), st.floats(-1e6, 1e6, allow_nan=False)),
    min_size=1,
    max_size=60,
)
quick = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@quick
@given(values)
def test_histogram_has_unit_area_and_counts_every_value(spark, xs):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "id long, x double")
    present = [x for x in xs if x is not None and not math.isnan(x)]
    rows = P.density_histogram(df, "x", bins=4).collect()
    if not present:
        assert rows == []
        return
    assert sum(r.n for r in rows) == len(present)
    assert sum(r.density * (r.hi - r.lo) for r in rows) == pytest.approx(1.0)


@quick
@given(values)
def test_clipping_keeps_rows_and_missing_values(spark, xs):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "id long, x double")
    clipped, bounds = CL.winsorize(df, ["x"], tail=0.1, rel_error=0)
    out = {r.id: r.x for r in clipped.collect()}
    assert len(out) == len(xs)
    b = bounds.collect()
    for i, x in enumerate(xs):
        if x is None:
            assert out[i] is None
        elif math.isnan(x):
            assert math.isnan(out[i])
        else:
            assert b[0].low <= out[i] <= b[0].high


@quick
@given(values)
def test_imputation_keeps_observed_values(spark, xs):
    df = spark.createDataFrame([(i, "g" if i % 2 else None, x) for i, x in enumerate(xs)], "id long, g string, x double")
    out = {r.id: r.x for r in CL.impute_group_mean(df, ["x"], "g").collect()}
    for i, x in enumerate(xs):
        if x is not None and not math.isnan(x):
            assert out[i] == x


def test_multinomial_coefficients_give_one_row_per_class(spark):
    rows = [(float(i % 7), float((i * 3) % 5), i % 3) for i in range(300)]
    df = spark.createDataFrame(rows, "a double, b double, label int")
    spec = FeatureSpec(numerical=("a", "b"))
    features = feature_pipeline(spec).fit(df)
    model = LogisticRegression(labelCol="label", family="multinomial").fit(encode(features, df, spec))
    coef = I.logistic_importance(spark, model, features, spec).collect()
    assert sorted((r.class_index, r.feature) for r in coef) == [(k, f) for k in range(3) for f in ("a", "b")]


def test_keyed_results_survive_repartitioning(spark, sf001):
    from prepkit.sources.tables import read_table

    payments = read_table(spark, sf001, "payments")
    shuffled = payments.repartition(13)
    report = P.outlier_report(payments, ["amount"], rel_error=0, group_cols=["channel"])
    again = P.outlier_report(shuffled, ["amount"], rel_error=0, group_cols=["channel"])
    assert sorted(map(tuple, report.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    ci = P.bootstrap_mean_ci(payments, "amount", key="payment_id").collect()[0]
    ci_again = P.bootstrap_mean_ci(shuffled, "amount", key="payment_id").collect()[0]
    assert (ci.lower, ci.mean, ci.upper) == pytest.approx((ci_again.lower, ci_again.mean, ci_again.upper), rel=1e-12)
    accounts = read_table(spark, sf001, "accounts")
    perm = {(r.account_id, r.rep): (r.income, r.segment) for r in I.permute_columns(accounts, ["income", "segment"], "account_id").collect()}
    perm_again = {(r.account_id, r.rep): (r.income, r.segment) for r in I.permute_columns(accounts.repartition(7), ["income", "segment"], "account_id").collect()}
    assert perm.keys() == perm_again.keys()
    assert all(perm[k] == perm_again[k] or (perm[k][0] != perm[k][0] and perm_again[k][0] != perm_again[k][0]) for k in perm)
