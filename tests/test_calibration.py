"""Calibration curves, quantiles of earlier periods, and the reasons of churn scores, against plain versions."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from prepkit.operators.calibration import calibrate, calibration_curve
from prepkit.plans import churn
from prepkit.plans.common import CHURN_SPEC


def rising_fit(rows):
    """The least-squares rising curve by its definition, as {score: rate}."""
    scores = sorted({x for x, _ in rows})
    mean = lambda a, b: np.mean([y for x, y in rows if a <= x <= b])
    return {x: max(min(mean(a, b) for b in scores if b >= x) for a in scores if a <= x) for x in scores}


def test_calibration_of_odd_scores(spark):
    rng = random.Random(8)
    rows = [("a", rng.randrange(30) / 30, rng.choice([0, 0, 1, None])) for _ in range(120)]
    rows += [("b", x / 10, int(x > 4)) for x in range(10)] + [("c", 0.5, None), ("d", float("nan"), 1), ("a", float("nan"), 1), ("a", None, 1), (None, 0.5, 1), ("e", 0.3, 1)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id int, v string, p double, label int").repartition(5)
    curve = calibration_curve(df, "p", "label", "v")
    asked = df.select("id", "v", "p").union(spark.createDataFrame([(1000 + i, "a", i / 97 - 0.1) for i in range(120)], "id int, v string, p double"))
    found = calibrate(asked, curve, "p", "v").collect()
    assert len(found) == asked.count()
    fits = {v: rising_fit([(p, y) for g, p, y in rows if g == v and y is not None and p is not None and not math.isnan(p)]) for v in "abe"}
    for r in found:
        if r.v not in fits or r.p is None or math.isnan(r.p):
            assert r.calibrated is None
        else:
            fit = fits[r.v]
            assert r.calibrated == pytest.approx(np.interp(r.p, list(fit), list(fit.values())), abs=1e-12)
    ordered = sorted((r.p, r.calibrated) for r in found if r.v == "a" and r.calibrated is not None)
    assert all(x[1] <= y[1] for x, y in zip(ordered, ordered[1:]))


def test_calibration_without_labels(spark):
    df = spark.createDataFrame([("a", 0.5, None)], "v string, p double, label int")
    assert [r.calibrated for r in calibrate(df, calibration_curve(df, "p", "label", "v"), "p", "v").collect()] == [None]


def test_reasons_add_up_to_the_score(spark, sf001):
    found = churn.churn_score_reasons(spark, sf001).toPandas()
    scores = churn.score_all_accounts(spark, sf001).toPandas().dropna().set_index("account_id").probability
    by_account = found.groupby("account_id")
    assert set(found.account_id) == set(scores.index) and (by_account.size() == 9).all()
    assert set(found.predictor) == set(CHURN_SPEC.columns)
    p = by_account.probability.first()
    assert np.allclose(p, scores.loc[p.index], atol=1e-9)
    total = by_account.contribution.sum()
    average = np.median(np.log(p / (1 - p)) - total)
    assert np.allclose(p, 1 / (1 + np.exp(-average - total)), rtol=0, atol=1e-12)
    ranked = found.sort_values(["account_id", "contribution", "predictor"], ascending=[True, False, True])
    assert (ranked.reason_rank.to_numpy().reshape(-1, 9) == np.arange(1, 10)).all()
    accounts = spark.read.parquet(f"{sf001}/accounts.parquet").select("account_id", "region").toPandas()
    regions = found[found.predictor == "region"].merge(accounts, on="account_id")
    assert (regions.groupby("region").contribution.nunique() == 1).all()
