"""Column lists and shared inputs of the bank-churn jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.operators.encoding import FeatureSpec
from prepkit.sources.tables import read_table

# Numeric account columns profiled and scaled.
ACCOUNT_NUMERIC = ["income", "credit_limit", "balance", "tenure_months", "n_products"]
# Numeric account columns whose correlations are screened.
ACCOUNT_CORRELATED = ACCOUNT_NUMERIC + ["has_mobile_app", "is_premium"]
# Account money columns checked for outliers and clipped.
ACCOUNT_MONEY = ["income", "credit_limit", "balance"]

# Predictors of the churn models, by role.
CHURN_SPEC = FeatureSpec(
    categorical=("segment", "region"),
    numerical=tuple(ACCOUNT_NUMERIC),
    binary=("has_mobile_app", "is_premium"),
)
CHURN_KEY = "account_id"
CHURN_SEED = 2021


def churn_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with an observed outcome, ``label`` = churned (accounts without one are absent)."""
    accounts = read_table(spark, data_dir, "accounts")
    outcomes = read_table(spark, data_dir, "outcomes").select("account_id", F.col("churned").alias("label"))
    return accounts.join(outcomes, "account_id")
