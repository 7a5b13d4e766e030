"""Values in force and activity as known, against plain loops over small random histories."""

from __future__ import annotations

import random
from datetime import date

import pytest
from prepkit.operators.drift import stability_index

START = date(2025, 1, 1)


def test_stability_index_with_tied_edges(spark):
    rows = [("a", 1, 0.5)] * 50 + [("a", 2, 0.5)] * 10 + [("a", 2, 0.9)] * 10 + [("b", 3, x / 100) for x in range(100)] + [("b", 4, float("nan")), ("b", 5, None)]
    found = {(r.g, r.p): r.psi for r in stability_index(spark.createDataFrame(rows, "g string, p int, x double"), "x", "g", "p").collect()}
    assert found.keys() == {("a", 1), ("a", 2), ("b", 3)} and found["a", 1] == found["b", 3] == 0
    assert found["a", 2] == pytest.approx(-0.5 * -0.6931471805599453 + 0.4999 * 8.517193191416238, rel=1e-9)
