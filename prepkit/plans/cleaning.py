"""Cleaning jobs: clipping payment and account money columns to quantile bounds and filling
missing values with group means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prepkit.operators import clean as CL
from prepkit.operators import correlation as C
from prepkit.operators import profile as P
from prepkit.operators.ordered import attach_row
from prepkit.plans.common import ACCOUNT_MONEY, ACCOUNT_NUMERIC
from prepkit.session import run_folder
from prepkit.sources.sinks import write_table
from prepkit.sources.tables import read_table


def clip_payment_amounts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clip payment amounts to their 0.5% and 99.5% quantiles (rank error 1e-4), keeping every
    row and column; writes the clipped table and the bounds, returns the clipped table.

    The bounds side table is at ``<folder>/bounds``."""
    payments = read_table(spark, data_dir, "payments")
    clipped, bounds = CL.winsorize(payments, ["amount"], tail=0.005, rel_error=1e-4)
    folder = run_folder(spark, "winsorize_payments", out_dir)
    write_table(bounds, f"{folder}/bounds")
    return write_table(clipped, f"{folder}/clipped")


# Payment amounts with missing values filled by the mean amount of the same channel as stored.
IMPUTE_GROUP_MEAN_SQL = """
WITH m AS (SELECT channel, avg(CASE WHEN isnan(amount) THEN NULL ELSE amount END) AS mean
           FROM payments GROUP BY channel)
SELECT p.payment_id, p.account_id, p.merchant_id, p.paid_at AT TIME ZONE 'UTC' AS paid_at,
       p.ingested_at AT TIME ZONE 'UTC' AS ingested_at,
       CASE WHEN p.amount IS NULL OR isnan(p.amount) THEN m.mean ELSE p.amount END AS amount,
       p.currency, p.channel, p.status, p.memo
FROM payments p LEFT JOIN m ON m.channel IS NOT DISTINCT FROM p.channel
"""


def fill_payment_amounts_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing payment amounts (NULL, NaN) with the mean amount of the same channel."""
    payments = read_table(spark, data_dir, "payments")
    return CL.impute_group_mean(payments, ["amount"], "channel")


def clipped_payment_amount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip payment amounts as :func:`clip_payment_amounts`, then give the bounds and exact
    summary statistics of the clipped amounts in one row."""
    payments = read_table(spark, data_dir, "payments").select("amount")
    clipped, bounds = CL.winsorize(payments, ["amount"], tail=0.005, rel_error=1e-4)
    stats = P.summary_stats(clipped, ["amount"], rel_error=0)
    stats = stats.drop("column_name")
    return attach_row(stats, bounds.select("low", "high"), "left").select("low", "high", *stats.columns)


def _cleaned_accounts(accounts: DataFrame, rel_error: float):
    clipped, bounds = CL.winsorize(accounts, ACCOUNT_MONEY, tail=0.005, rel_error=rel_error)
    return CL.impute_group_mean(clipped, ACCOUNT_MONEY, "segment"), bounds


def clean_accounts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clip the account money columns to their 0.5%/99.5% quantiles, then fill their missing
    values with the segment mean of the clipped values; writes the cleaned table and the
    bounds (at ``<folder>/bounds``) and returns the cleaned table."""
    accounts = read_table(spark, data_dir, "accounts")
    cleaned, bounds = _cleaned_accounts(accounts, rel_error=1e-4)
    folder = run_folder(spark, "account_cleaning", out_dir)
    write_table(bounds, f"{folder}/bounds")
    return write_table(cleaned, f"{folder}/cleaned")


# Pearson correlations after exact clipping and segment-mean imputation of the money columns.
CLEANED_CORRELATION_SQL = """
WITH b AS (
  SELECT quantile_disc(CASE WHEN isnan(income) THEN NULL ELSE income END, 0.005) AS i_lo,
         quantile_disc(CASE WHEN isnan(income) THEN NULL ELSE income END, 0.995) AS i_hi,
         quantile_disc(CASE WHEN isnan(credit_limit) THEN NULL ELSE credit_limit END, 0.005) AS c_lo,
         quantile_disc(CASE WHEN isnan(credit_limit) THEN NULL ELSE credit_limit END, 0.995) AS c_hi,
         quantile_disc(CASE WHEN isnan(balance) THEN NULL ELSE balance END, 0.005) AS b_lo,
         quantile_disc(CASE WHEN isnan(balance) THEN NULL ELSE balance END, 0.995) AS b_hi
  FROM accounts),
c AS (
  SELECT a.segment, a.tenure_months, a.n_products,
         CASE WHEN a.income IS NULL OR isnan(a.income) THEN NULL ELSE least(greatest(a.income, b.i_lo), b.i_hi) END AS income,
         CASE WHEN a.credit_limit IS NULL OR isnan(a.credit_limit) THEN NULL ELSE least(greatest(a.credit_limit, b.c_lo), b.c_hi) END AS credit_limit,
         CASE WHEN a.balance IS NULL OR isnan(a.balance) THEN NULL ELSE least(greatest(a.balance, b.b_lo), b.b_hi) END AS balance
  FROM accounts a, b),
m AS (SELECT segment, avg(income) AS mi, avg(credit_limit) AS mc, avg(balance) AS mb FROM c GROUP BY segment),
f AS (
  SELECT coalesce(c.income, m.mi) AS income, coalesce(c.credit_limit, m.mc) AS credit_limit,
         coalesce(c.balance, m.mb) AS balance, c.tenure_months::DOUBLE AS tenure_months, c.n_products::DOUBLE AS n_products
  FROM c LEFT JOIN m ON m.segment IS NOT DISTINCT FROM c.segment),
r AS (SELECT * FROM f WHERE income IS NOT NULL AND credit_limit IS NOT NULL AND balance IS NOT NULL
      AND tenure_months IS NOT NULL AND n_products IS NOT NULL)
""" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, "
    f"CASE WHEN stddev_samp({a}) = 0 OR stddev_samp({b}) = 0 THEN NULL ELSE corr({a}, {b}) END AS corr FROM r"
    for a in ACCOUNT_NUMERIC
    for b in ACCOUNT_NUMERIC
)


def cleaned_accounts_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations among the numeric account columns after exact clipping of the money
    columns and segment-mean imputation, over rows still complete."""
    accounts = read_table(spark, data_dir, "accounts")
    cleaned, _ = _cleaned_accounts(accounts, rel_error=0)
    return C.correlation_matrix(cleaned, ACCOUNT_NUMERIC, "pearson")
