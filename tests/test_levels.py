"""Categories with any number of levels: numbering in ranges, encoding by join, and the job that needs both."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from prepkit.functions.vectors import vector_to_dense
from prepkit.operators import level_model, ordered
from prepkit.operators.categories import LevelEncoder, category_index
from prepkit.operators.ordered import numbered
from prepkit.plans import failures


@pytest.fixture()
def many_ranges(spark):
    """Keeps small tables in several partitions, as large ones are."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_numbers_follow_the_order_across_ranges(spark, many_ranges):
    rng = random.Random(2)
    rows = [(rng.choice(["a", "a", "a", "b", None]), rng.randrange(5), str(i)) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, n int, t string")
    found = numbered(df, "g", [F.desc("n"), F.col("t")], "place")
    assert found.select(F.spark_partition_id()).distinct().count() > 1
    for g in ("a", "b", None):
        expected = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        assert [(r.g, r.n, r.t) for r in sorted((r for r in found.collect() if r.g == g), key=lambda r: r.place)] == expected
        assert sorted(r.place for r in found.collect() if r.g == g) == list(range(len(expected)))


def test_no_task_numbers_all_levels_of_a_column(spark, many_ranges):
    df = spark.range(40_000).select((F.col("id") % 20_000).cast("string").alias("c"))
    found = category_index(df, ["c"])
    sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert found.count() == 20_000 and max(sizes) < 10_000
    assert [r.level for r in found.orderBy("level_index").limit(3).collect()] == ["0", "1", "10"]


@pytest.mark.parametrize("broadcast_rows", [10_000, 1])
def test_levels_are_encoded_by_join(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(ordered, "SMALL_TABLE_ROWS", broadcast_rows)
    schema = "id int, c string, k long"
    fitted = LevelEncoder(spark.createDataFrame([(1, "x", 7), (2, "x", 8), (3, None, 8), (4, "", 8)], schema), ["c", "k"])
    rows = [(1, "x", 7), (2, None, 8), (3, "", None), (4, "new", 9)]
    encoded = fitted.encode(spark.createDataFrame(rows, schema)).select("id", *[vector_to_dense(F.col(v)).alias(v) for v in fitted.vectors]).collect()
    # "x" comes twice; NULL and the empty text once each, in order of their texts. A NULL not seen when fitting has no slot either.
    assert {r.id: (r.c_levels, r.k_levels) for r in encoded} == {
        1: ([1, 0, 0], [0, 1]), 2: ([0, 1, 0], [1, 0]), 3: ([0, 0, 1], [0, 0]), 4: ([0, 0, 0], [0, 0])}


def test_later_payments_influence_no_probability(spark, data_root, out_dir):
    payments, rates = (spark.read.parquet(f"{data_root}/odd/{t}.parquet") for t in ("payments", "exchange_rates"))
    later = F.col("paid_at") >= F.lit(failures.SCORED_FROM)
    # Some later payments go, others change their end; those left must keep their probabilities.
    changed = payments.where(~later | (F.col("payment_id") % 3 > 0)).withColumn("status", F.when(later & (F.col("status") == "settled"), "failed").otherwise(F.col("status")))
    changed.write.parquet(os.path.join(out_dir, "payments.parquet"))
    rates.write.parquet(os.path.join(out_dir, "exchange_rates.parquet"))
    before, after = ({r.payment_id: r for r in failures.predict_payment_failures(spark, d).collect()} for d in (f"{data_root}/odd", out_dir))
    expected = {r.payment_id for r in payments.where(later & F.col("status").isin("settled", "failed", "reversed")).select("payment_id").distinct().collect()}
    assert before.keys() == expected and after.keys() == {i for i in expected if i % 3}
    assert all(r.probability == pytest.approx(before[i].probability, abs=1e-6) and 0 < r.probability < 1 for i, r in after.items())


def test_regression_on_levels_equals_one_held_whole(spark, monkeypatch):
    # Small blocks: there are several, and the most frequent payers are too large for one.
    monkeypatch.setattr(level_model, "BLOCK_ROWS", 200)
    rng = random.Random(3)
    rows = [(int(rng.random() < (0.7 if payer % 3 else 0.2)), rng.gauss(0, 1), payer, rng.choice(["a", "b", None]))
            for payer in (int(rng.paretovariate(0.5)) % 300 for _ in range(1500))]
    df = spark.createDataFrame(rows, "label int, x double, payer int, kind string")
    encoder = LevelEncoder(df, ["kind", "payer"])
    model = level_model.LevelRegression(encoder.index(df), "label", "x", encoder, 0.01)
    found = model.score(encoder.index(df)).select("payer", "kind", "x", "probability").collect()

    features = VectorAssembler(inputCols=["x", *encoder.vectors], outputCol="features").transform(encoder.encode(df))
    whole = LogisticRegression(regParam=0.01, standardization=False, tol=1e-12, maxIter=500).fit(features)
    expected = {(r.payer, r.kind, r.x): r.probability[1] for r in whole.transform(features).collect()}
    assert len(found) == len(rows) and all(r.probability == pytest.approx(expected[r.payer, r.kind, r.x], abs=1e-5) for r in found)
    assert model.weights.count() == sum(encoder.counts.values())
    new = spark.createDataFrame([(0.0, -1, "new")], "x double, payer int, kind string")
    assert model.score(encoder.index(new)).head().probability == pytest.approx(1 / (1 + math.exp(-model.intercept)))


def test_the_schema_does_not_list_the_payers(spark, data_root, monkeypatch):
    written = {}

    def kept(df, label):
        written[label] = df.schema.json()
        return ordered.work_table(df, label)

    monkeypatch.setattr(failures, "work_table", kept)
    failures.predict_payment_failures(spark, f"{data_root}/sf0.001")
    assert len(written["encoded-payments"]) < 2000
