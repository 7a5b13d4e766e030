"""Predicting which payments will fail."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.operators.categories import LevelEncoder
from prepkit.operators.evaluate import curve_areas
from prepkit.operators.level_model import LevelRegression
from prepkit.operators.ordered import work_table
from prepkit.plans.payments import with_euro_amounts
from prepkit.session import run_folder
from prepkit.sources.sinks import write_table
from prepkit.sources.tables import read_table

CATEGORIES = ["account_id", "merchant_id", "channel", "currency"]
# Payments before this moment are learned from, later ones are scored.
SCORED_FROM = datetime(2026, 4, 1, tzinfo=timezone.utc)
# L2 penalty: a payer seen a few times says little about the next payment.
PENALTY = 0.01


def predict_payment_failures(spark: SparkSession, data_dir: str, out_dir: str | None = None, scored_from: datetime = SCORED_FROM) -> DataFrame:
    """The probability that a payment fails or is reversed, for every payment from ``scored_from`` on whose end is known.

    A logistic regression learns from the payments before: payer, merchant, channel and currency as categories with all their
    levels, and the amount in euro. A missing category is a level of its own; a payer or merchant not seen before adds
    nothing, and a missing amount counts as the mean. Writes the levels with their weights, the rest of the model, the scored payments, and their ROC and precision-recall areas."""
    folder = run_folder(spark, "payment_failure_model", out_dir)
    payments = read_table(spark, data_dir, "payments").select("payment_id", "account_id", "merchant_id", "paid_at", "channel", "currency", "amount", "status")
    ended = payments.where(F.col("status").isin("settled", "failed", "reversed"))
    rows = with_euro_amounts(ended, read_table(spark, data_dir, "exchange_rates")).dropDuplicates(["payment_id"]).select(
        "payment_id", (F.col("status") != "settled").cast("int").alias("label"), (F.col("paid_at") < F.lit(scored_from)).alias("past"), "account_id", "merchant_id",
        *[F.lower(F.trim(c)).alias(c) for c in ("channel", "currency")], "amount_eur")
    rows = work_table(rows, "ended-payments")
    past = rows.where("past")
    amount = past.agg(F.avg("amount_eur").alias("mean"), F.stddev_samp("amount_eur").alias("spread")).head()
    scaled = F.coalesce((F.col("amount_eur") - F.lit(amount["mean"])) / F.lit(amount["spread"] or 1.0), F.lit(0.0))

    encoder = LevelEncoder(past, CATEGORIES)
    encoded = work_table(encoder.index(rows.withColumn("scaled_amount", scaled)).select(
        "payment_id", "label", "past", "scaled_amount", *map(encoder.index_of, CATEGORIES)), "encoded-payments")
    model = LevelRegression(encoded.where("past"), "label", "scaled_amount", encoder, PENALTY)
    write_table(encoder.levels.join(model.weights, ["column_name", "level_index"]), f"{folder}/levels")
    write_table(spark.createDataFrame(
        [(amount["mean"], amount["spread"], model.number_weight, model.intercept)], "mean double, spread double, amount_weight double, intercept double"), f"{folder}/model")
    scored = write_table(model.score(encoded.where("not past")).select("payment_id", "label", "probability"), f"{folder}/scored")
    write_table(curve_areas(scored, "probability", "label"), f"{folder}/areas")
    return scored
