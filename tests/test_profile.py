"""Profiling operators on small tables with known answers, and exact quantiles against a
brute-force sort."""

from __future__ import annotations

import datetime as dt
import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from prepkit.operators import profile as P
from prepkit.operators.ordered import exact_quantiles, running_totals

SKEWED = [(i + 1, float(x)) for i, x in enumerate([1, 2, 3, 4, 5, 6, 7, 100])]


@pytest.fixture()
def skewed(spark):
    return spark.createDataFrame(SKEWED, "id long, x double")


def test_null_profile_counts_nan_only_in_floating_columns(spark):
    rows = [
        (1, 1.0, "a", dt.date(2024, 1, 1)),
        (2, None, None, dt.date(2024, 1, 2)),
        (3, float("nan"), "", dt.date(2024, 1, 3)),
        (4, 4.0, "NaN", dt.date(2024, 1, 4)),
    ]
    df = spark.createDataFrame(rows, "id long, x double, s string, d date")
    out = [(r.column_name, r.fraction, r.rank) for r in P.null_profile(df).orderBy("rank").collect()]
    assert out == [("x", 0.5, 1), ("s", 0.25, 2), ("id", 0.0, 3), ("d", 0.0, 4)]


def test_null_profile_of_empty_table(spark):
    df = spark.createDataFrame([], "id long, x double")
    assert all(r.fraction is None and r.n_rows == 0 for r in P.null_profile(df).collect())


def test_exact_summary_and_outliers(skewed):
    s = P.summary_stats(skewed, ["x"], rel_error=0).collect()[0]
    assert (s["count"], s["mean"], s["min"], s["q1"], s["median"], s["q3"], s["max"]) == (8, 16.0, 1.0, 2.0, 4.0, 6.0, 100.0)
    assert s["stddev"] == pytest.approx(34.0)
    o = P.outlier_report(skewed, ["x"], k=1.5, rel_error=0).collect()[0]
    assert (o.low_fence, o.high_fence, o.n_low, o.n_high, o.pct_high) == (-4.0, 12.0, 0, 1, 12.5)


def test_outlier_percent_counts_missing_rows(spark):
    rows = SKEWED + [(9, None), (10, float("nan"))]
    o = P.outlier_report(spark.createDataFrame(rows, "id long, x double"), ["x"], rel_error=0).collect()[0]
    assert (o.n_low, o.n_high, o.n_rows, o.pct_high) == (0, 1, 10, 10.0)


def test_interval_with_whole_sample(skewed):
    ci = P.bootstrap_mean_ci(skewed, "x", key="id", fraction=1.0, samples=20).collect()[0]
    assert ci.lower == ci.mean == ci.upper == 16.0 and ci.replicates == 20


def test_histogram(skewed):
    rows = P.density_histogram(skewed, "x", bins=3).orderBy("bin").collect()
    assert [r.n for r in rows] == [7, 0, 1]
    assert [r.lo for r in rows] == [1.0, 34.0, 67.0]
    assert rows[-1].hi == 100.0
    assert [r.density for r in rows] == pytest.approx([7 / 264, 0, 1 / 264])
    assert sum(r.density * (r.hi - r.lo) for r in rows) == pytest.approx(1.0)


def test_histogram_of_constant_column(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0)], "id long, x double")
    rows = P.density_histogram(df, "x", bins=10).orderBy("bin").collect()
    assert rows[0].lo == 4.5 and rows[-1].hi == 5.5 and sum(r.n for r in rows) == 2


def test_kernel_density(spark):
    df = spark.createDataFrame(SKEWED[:5], "id long, x double")
    rows = P.kernel_density(df, "x", points=100).orderBy("point").collect()
    h = math.sqrt(2.5) * 5 ** -0.2
    assert h == pytest.approx(1.145977, abs=1e-6)
    assert rows[0].x == pytest.approx(1 - 3 * h) and rows[-1].x == pytest.approx(5 + 3 * h)

    def f(x):
        return sum(math.exp(-(((x - v) / h) ** 2) / 2) for v in [1, 2, 3, 4, 5]) / (5 * h * math.sqrt(2 * math.pi))

    assert f(1) == pytest.approx(0.134807, abs=1e-6) and f(3) == pytest.approx(0.195149, abs=1e-6)
    for r in rows:
        assert r.density == pytest.approx(f(r.x), rel=1e-12)
    step = rows[1].x - rows[0].x
    assert sum(r.density for r in rows) * step == pytest.approx(1.0, abs=0.01)


def test_kernel_density_is_empty_for_constant(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 2.0)], "id long, x double")
    assert P.kernel_density(df, "x").count() == 0


def test_distribution_profile_range_rows(skewed):
    prof = P.distribution_profile(skewed, "x", key="id", x_min=0, x_max=10, bins=3)
    rng = {r.label: r.x for r in prof.where(F.col("series") == "range").collect()}
    assert rng == {"low": 1.0, "high": 10.0}
    assert prof.where(F.col("series") == "interval").count() == 0
    hist = prof.where(F.col("series") == "histogram").orderBy("x").collect()
    assert [r.x for r in hist] == [1.0, 34.0, 67.0]


def test_exact_quantiles_match_brute_force_with_a_hot_group(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(6000):
        g = "hot" if i % 3 else rnd.choice(["a", "b", None])
        v = rnd.choice([None, float("nan"), float(rnd.randint(-50, 50)), rnd.gauss(0, 10)])
        rows.append((g, v))
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.005, 0.25, 0.5, 0.75, 0.995, 1.0]
    got = {r.g: (r.n, list(r.quantiles)) for r in exact_quantiles(df, "v", probs, ["g"], buckets=16).collect()}
    groups = {}
    for g, v in rows:
        if v is not None and not math.isnan(v):
            groups.setdefault(g, []).append(v)
    for g, vals in groups.items():
        vals.sort()
        n = len(vals)
        expected = [vals[max(1, math.ceil(q * n)) - 1] for q in probs]
        assert got[g] == (n, expected)


def test_running_totals_match_cumulative_sums(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["x", "y"]), float(i), rnd.randint(0, 5)) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, k double, c long")
    out = running_totals(df, "k", ["c"], ["g"], descending=True, buckets=7).collect()
    for g in ("x", "y"):
        mine = sorted([r for r in out if r.g == g], key=lambda r: -r.k)
        total = 0
        for r in mine:
            total += r.c
            assert r.cum_c == total
        assert all(r.total_c == total for r in mine)


def test_fused_profile_equals_the_separate_operators(spark):
    import random

    rnd = random.Random(8)
    rows = [(i, rnd.choice([None, float("nan"), rnd.gauss(50, 20), float(rnd.randint(0, 9))])) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, x double")
    prof = P.distribution_profile(df, "x", key="id", bins=10, points=100, confidence=0.9, samples=20)
    got = {(r.series, r.label): (r.x, r.y) for r in prof.collect()}
    for r in P.density_histogram(df, "x", bins=10).collect():
        assert got[("histogram", str(r.bin))] == pytest.approx((r.lo, r.density))
    for r in P.kernel_density(df, "x", points=100).collect():
        assert got[("density", str(r.point))] == pytest.approx((r.x, r.density), rel=1e-9)
    ci = P.bootstrap_mean_ci(df, "x", key="id", samples=20, confidence=0.9).collect()[0]
    assert [got[("interval", k)][0] for k in ("lower", "mean", "upper")] == pytest.approx([ci.lower, ci.mean, ci.upper])
    assert len([k for k in got if k[0] == "summary"]) == 8


def test_grouped_interval_lists_groups_with_empty_replicates(spark):
    rows = [(1, "big", float(i)) for i in range(500)] + [(2, "tiny", 5.0)]
    df = spark.createDataFrame([(i, g, x) for i, (_, g, x) in enumerate(rows)], "id long, g string, x double")
    out = {r.g: r for r in P.bootstrap_mean_ci(df, "x", key="id", samples=5, fraction=0.01, group_cols=["g"]).collect()}
    assert set(out) == {"big", "tiny"}
    assert out["tiny"].replicates <= 5 and (out["tiny"].replicates > 0 or out["tiny"].lower is None)


def test_count_below_matches_a_linear_count(spark):
    from prepkit.operators.ordered import count_below

    rnd = random.Random(9)
    rows = []
    for _ in range(300):
        bounds = sorted(rnd.choice([1.0, 2.0, 2.0, 3.0, 5.0, 8.0]) for _ in range(9))
        rows.append((bounds, float(rnd.randint(0, 9))))
    df = spark.createDataFrame(rows, "b array<double>, v double")
    got = [r[0] for r in df.select(count_below(F.col("b"), F.col("v"), 9)).collect()]
    assert got == [sum(1 for x in b if x < v) for b, v in rows]


@pytest.mark.parametrize("margin", [2e-4, 0.0])
def test_bracketed_quantiles_with_ties_and_missing_groups(spark, margin):
    """With no margin most quantiles fall outside their brackets, and all values are counted."""
    draw = random.Random(5)
    rows = [("hot", float(draw.choice([1, 2, 2, 2, draw.randint(0, 10**9)]))) for _ in range(30_000)]
    rows += [("few", 3.0), ("few", -1.0), ("none", None), (None, 7.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.25, 0.2501, 0.5, 0.9, 1.0]
    got = {r.g: (r.n, r.quantiles) for r in exact_quantiles(df, "v", probs, ["g"], margin=margin).collect()}
    for g in ("hot", "few", None):
        values = sorted(v for k, v in rows if k == g)
        assert got[g] == (len(values), [values[max(1, math.ceil(Fraction(str(q)) * len(values))) - 1] for q in probs])
    assert len(got) == 3


def test_density_far_from_all_values(spark):
    """Two clusters far apart: the points between them have density 0 and are still listed."""
    df = spark.createDataFrame([(float(n % 7),) for n in range(20_000)] + [(1e6,)], "v double")
    got = P.kernel_density(df, "v").orderBy("point").collect()
    values = np.array([r.v for r in df.collect()])
    h = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min() - 3 * h, values.max() + 3 * h, 100)
    expected = np.exp(-0.5 * ((grid[:, None] - values[None, :]) / h) ** 2).sum(1) / (len(values) * h * math.sqrt(2 * math.pi))
    assert [r.point for r in got] == list(range(1, 101)) and min(r.density for r in got) == 0
    assert np.allclose([r.density for r in got], expected, rtol=1e-9, atol=0)


def test_profiles_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "a double, b string")
    for rel_error in (0, 0.01):
        assert [tuple(r)[:3] for r in P.summary_stats(empty, ["a"], rel_error).collect()] == [("a", 0, None)]
        assert [tuple(r)[:4] for r in P.outlier_report(empty, ["a"], rel_error=rel_error).collect()] == [("a", 0, 0, None)]
    assert [tuple(r)[:4] for r in P.quality_report(empty).collect()] == [("a", 0, 0, None), ("b", 0, 0, None)]
