"""The bank-churn tables: declared schemas and readers.

Reading with a declared schema means a file whose column types drift fails loudly instead of
silently changing the meaning of a job, and it spares Spark the footer scan for inference.
Only the columns a job selects are read from Parquet (column pruning), and filters on them are
pushed into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "accounts": _schema(
        ("account_id", T.LongType()),
        ("segment", T.StringType()),
        ("region", T.StringType()),
        ("birth_date", T.DateType()),
        ("opened_at", T.TimestampType()),
        ("tenure_months", T.IntegerType()),
        ("income", T.DoubleType()),
        ("credit_limit", T.DoubleType()),
        ("balance", T.DoubleType()),
        ("n_products", T.IntegerType()),
        ("has_mobile_app", T.IntegerType()),
        ("is_premium", T.IntegerType()),
        ("notes", T.StringType()),
    ),
    "outcomes": _schema(
        ("account_id", T.LongType()),
        ("churned", T.IntegerType()),
        ("observed_at", T.TimestampType()),
    ),
    "payments": _schema(
        ("payment_id", T.LongType()),
        ("account_id", T.LongType()),
        ("merchant_id", T.LongType()),
        ("paid_at", T.TimestampType()),
        ("ingested_at", T.TimestampType()),
        ("amount", T.DoubleType()),
        ("currency", T.StringType()),
        ("channel", T.StringType()),
        ("status", T.StringType()),
        ("memo", T.StringType()),
    ),
    "merchants": _schema(
        ("merchant_id", T.LongType()),
        ("merchant_name", T.StringType()),
        ("category", T.StringType()),
        ("country", T.StringType()),
        ("onboarded_on", T.DateType()),
    ),
    "exchange_rates": _schema(
        ("rate_id", T.LongType()),
        ("currency", T.StringType()),
        ("rate_date", T.DateType()),
        ("per_eur", T.DoubleType()),
    ),
    "usage_vectors": _schema(
        ("vector_id", T.LongType()),
        ("account_id", T.LongType()),
        ("snapshot_month", T.DateType()),
        ("size", T.IntegerType()),
        ("indices", T.ArrayType(T.IntegerType())),
        ("counts", T.ArrayType(T.DoubleType())),
    ),
    "score_log": _schema(
        ("score_id", T.LongType()),
        ("account_id", T.LongType()),
        ("model_version", T.StringType()),
        ("scored_at", T.TimestampType()),
        ("probability", T.DoubleType()),
        ("predicted", T.IntegerType()),
        ("label", T.IntegerType()),
        ("tier_actual", T.StringType()),
        ("tier_predicted", T.StringType()),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (a Parquet file or folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``name`` from ``data_dir``, with its declared schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
