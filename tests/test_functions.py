"""Column expressions on small hand-built rows with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from prepkit.functions import digit_ratio, punctuation_ratio, sparse_to_dense, uniform_draw


def test_digit_and_punctuation_ratios(spark):
    texts = [("ab12",), ("a,b!",), ("a1٣²",), ("a\\b",), ("",), (None,), ("☎ “q”",)]
    df = spark.createDataFrame(texts, "text string")
    rows = df.select(digit_ratio(F.col("text")).alias("d"), punctuation_ratio(F.col("text")).alias("p")).collect()
    got = [(r.d, r.p) for r in rows]
    assert got[0] == (0.5, 0.0)
    assert got[1] == (0.0, 0.5)
    # An Arabic-Indic digit counts, a superscript two does not.
    assert got[2] == (0.5, 0.0)
    # The backslash is punctuation like the other 31 marks.
    assert got[3] == (0.0, pytest.approx(1 / 3))
    assert got[4] == (0.0, 0.0)
    assert got[5] == (None, None)
    # A telephone sign, typographic quotes and a space are not ASCII punctuation.
    assert got[6] == (0.0, 0.0)


BIRTHDAYS = [
    ("2023-06-10", "1990-06-10", 0, [1, 0, 0, 0, 0]),
    ("2023-06-04", "1990-06-10", 6, [1, 0, 0, 0, 0]),
    ("2023-06-03", "1990-06-10", 7, [0, 1, 0, 0, 0]),
    ("2023-05-07", "1990-06-10", 34, [0, 0, 0, 0, 1]),
    ("2023-05-06", "1990-06-10", 35, [0, 0, 0, 0, 0]),
    ("2023-06-11", "1990-06-10", 365, [0, 0, 0, 0, 0]),
    ("2023-12-25", "1985-01-05", 11, [0, 1, 0, 0, 0]),
    ("2023-02-28", "2000-02-29", 0, [1, 0, 0, 0, 0]),
    ("2024-02-22", "2000-02-29", 7, [0, 1, 0, 0, 0]),
    ("2024-02-29", "2000-02-29", 0, [1, 0, 0, 0, 0]),
    ("2023-06-10", None, None, [0, 0, 0, 0, 0]),
    (None, "1990-06-10", None, None),
]


def _leap(y: int) -> bool:
    return y % 4 == 0 and (y % 100 != 0 or y % 400 == 0)


def test_sparse_to_dense(spark):
    rows = [
        (4, [1, 3], [0.5, 2.0]),
        (3, [], []),
        (0, [], []),
        (3, None, None),
        (3, [0, 1], [1.0]),
        (3, [0, 3], [1.0, 2.0]),
        (3, [1, 1], [1.0, 2.0]),
        (3, [-1], [1.0]),
    ]
    df = spark.createDataFrame(rows, "size int, indices array<int>, counts array<double>")
    for bound in (None, 4, 3):
        dense = sparse_to_dense(F.col("size"), F.col("indices"), F.col("counts"), max_size=bound)
        out = [r[0] for r in df.select(dense).collect()]
        assert out[0] == [0.0, 0.5, 0.0, 2.0]
        assert out[1] == [0.0, 0.0, 0.0]
        assert out[2] == []
        assert out[3:] == [None, None, None, None, None]


def test_uniform_draw_is_stable_under_repartitioning(spark):
    df = spark.range(0, 5000).withColumn("u", uniform_draw("test", 7, F.col("id")))
    a = {r.id: r.u for r in df.collect()}
    b = {r.id: r.u for r in df.repartition(13).collect()}
    assert a == b
    values = list(a.values())
    assert all(0.0 <= v < 1.0 for v in values)
    assert abs(sum(values) / len(values) - 0.5) < 0.02
