"""Clipping, group-mean imputation and correlations on small tables with known answers."""

from __future__ import annotations

import math

import pytest

from prepkit.operators import clean as CL
from prepkit.operators import correlation as C


def test_winsorize_exact_bounds_keep_rows_and_missing(spark):
    rows = [(i + 1, float(x)) for i, x in enumerate([1, 2, 3, 4, 5, 6, 7, 100])] + [(9, None), (10, float("nan"))]
    df = spark.createDataFrame(rows, "id long, x double")
    clipped, bounds = CL.winsorize(df, ["x"], tail=0.25, rel_error=0)
    b = bounds.collect()[0]
    assert (b.low, b.high) == (2.0, 6.0)
    out = {r.id: r.x for r in clipped.collect()}
    assert [out[i] for i in range(1, 9)] == [2, 2, 3, 4, 5, 6, 6, 6]
    assert out[9] is None and math.isnan(out[10])
    assert clipped.columns == df.columns


def test_winsorize_rejects_error_above_tail(spark):
    df = spark.createDataFrame([(1, 1.0)], "id long, x double")
    with pytest.raises(ValueError):
        CL.winsorize(df, ["x"], tail=0.005, rel_error=0.01)


def test_winsorize_widens_integers_and_keeps_all_missing_column(spark):
    df = spark.createDataFrame([(1, 1, None), (2, 5, None), (3, 9, None)], "id long, n int, e double")
    clipped, _ = CL.winsorize(df, ["n", "e"], tail=0.4, rel_error=0)
    rows = clipped.orderBy("id").collect()
    assert [r.n for r in rows] == [5.0, 5.0, 5.0] and all(r.e is None for r in rows)
    assert dict(clipped.dtypes)["n"] == "double"


def test_group_mean_imputation_keeps_null_key_rows(spark):
    rows = [("a", 1), ("a", 2), ("a", None), ("b", None), (None, 7), (None, None)]
    df = spark.createDataFrame(rows, "g string, x int")
    out = CL.impute_group_mean(df, ["x"], "g").collect()
    assert sorted([(r.g or "", r.x) for r in out], key=str) == sorted(
        [("a", 1.0), ("a", 2.0), ("a", 1.5), ("b", None), ("", 7.0), ("", 7.0)], key=str
    )
    assert CL.impute_group_mean(df, ["x"], "g").columns == ["g", "x"]


CORRELATED = [(1, 1, 5, 1, 3), (2, 4, 4, 1, 3), (3, 9, 3, 2, 3), (4, 16, 2, 2, 3), (5, 100, 1, 1, 3)]
PEARSON = {("a", "b"): 0.795204, ("a", "c"): -1, ("b", "c"): -0.795204, ("a", "d"): 0.288675, ("b", "d"): -0.295143}
SPEARMAN = {("a", "b"): 1, ("a", "c"): -1, ("b", "c"): -1, ("a", "d"): 0.288675, ("b", "d"): 0.288675}


@pytest.mark.parametrize("method,expected", [("pearson", PEARSON), ("spearman", SPEARMAN)])
def test_correlation_matrix(spark, method, expected):
    df = spark.createDataFrame([tuple(float(v) for v in r) for r in CORRELATED], "a double, b double, c double, d double, k double")
    corr = {(r.feature_a, r.feature_b): r.corr for r in C.correlation_matrix(df, list("abcdk"), method).collect()}
    assert len(corr) == 25
    for (x, y), v in expected.items():
        assert corr[(x, y)] == pytest.approx(v, abs=1e-6) and corr[(y, x)] == pytest.approx(v, abs=1e-6)
    assert all(corr[(x, "k")] is None and corr[("k", x)] is None for x in "abcdk")
    assert all(corr[(x, x)] == pytest.approx(1.0) for x in "abcd")


def test_correlated_partners(spark):
    df = spark.createDataFrame([tuple(float(v) for v in r) for r in CORRELATED], "a double, b double, c double, d double, k double")
    partners = C.correlated_features(C.correlation_matrix(df, list("abcdk"), "pearson"))
    got = {}
    for r in partners.collect():
        got.setdefault(r.feature, []).append((r.rank, r.partner))
    assert sorted(got["a"]) == [(1, "c"), (2, "b")]
    assert sorted(got["b"]) == [(1, "a"), (2, "c")]
    assert sorted(got["c"]) == [(1, "a"), (2, "b")]
    assert got["d"] == [(None, None)] and got["k"] == [(None, None)]


def test_average_ranks_through_large_tables_and_hot_values(spark):
    import random

    from prepkit.operators import joins, ordered

    rnd = random.Random(4)
    # Half of the rows share one value of b; a has far more distinct values than a broadcast allows.
    rows = [(float(rnd.randint(0, 50000)), 1.0 if i % 2 else float(rnd.randint(0, 9))) for i in range(30000)]
    df = spark.createDataFrame(rows, "a double, b double")
    small, slice_rows = ordered.SMALL_TABLE_ROWS, ordered.SLICE_ROWS
    seen = []
    original = joins.skew_join

    def watched(*args, **kwargs):
        seen.append(args[5] if len(args) > 5 else kwargs.get("splits"))
        return original(*args, **kwargs)

    try:
        ordered.SMALL_TABLE_ROWS, ordered.SLICE_ROWS = 5, 50
        joins.skew_join = watched
        got = {(r.feature_a, r.feature_b): r.corr for r in C.correlation_matrix(df, ["a", "b"], "spearman").collect()}
    finally:
        ordered.SMALL_TABLE_ROWS, ordered.SLICE_ROWS = small, slice_rows
        joins.skew_join = original
    # Both rank tables went through the salted join, and the value 1.0 of b was split.
    assert len(seen) == 2 and any(seen)
    import pandas as pd

    expected = pd.DataFrame(rows, columns=["a", "b"]).rank().corr().loc["a", "b"]
    assert got[("a", "b")] == pytest.approx(expected, abs=1e-9)


def test_group_mean_imputation_through_the_salted_join(spark):
    import random

    import pandas as pd

    from prepkit.operators import ordered

    rnd = random.Random(6)
    # A third of the rows share group 0, and there are more groups than a broadcast allows here.
    rows = [(i, 0 if i % 3 == 0 else rnd.randint(1, 400), None if rnd.random() < 0.2 else float(rnd.randint(0, 100))) for i in range(9000)]
    df = spark.createDataFrame(rows, "id long, g long, x double")
    small = ordered.SMALL_TABLE_ROWS
    try:
        ordered.SMALL_TABLE_ROWS = 10
        got = {r.id: r.x for r in CL.impute_group_mean(df, ["x"], "g").collect()}
    finally:
        ordered.SMALL_TABLE_ROWS = small
    pdf = pd.DataFrame(rows, columns=["id", "g", "x"])
    expected = pdf["x"].fillna(pdf.groupby("g")["x"].transform("mean"))
    for i, want in zip(pdf["id"], expected):
        assert (got[i] is None and pd.isna(want)) or got[i] == pytest.approx(want)
