"""A model-ready table of labelled accounts for other training tools."""

from __future__ import annotations

from collections import Counter

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.functions.vectors import sparse_to_dense
from prepkit.operators.encoding import encode, feature_pipeline, slot_names
from prepkit.operators.ordered import work_table
from prepkit.plans.churn import labelled_rows
from prepkit.plans.common import CHURN_KEY, CHURN_SPEC
from prepkit.session import run_folder
from prepkit.sources.sinks import write_table
from prepkit.sources.tables import read_table


def column_names(names) -> list[str]:
    """``names`` made unique for Spark, which doesn't tell names apart that differ only in case: the second of such names ends in ``#2``, and so on."""
    taken = {n.lower() for n in names}
    seen: Counter = Counter()
    out = []
    for name in names:
        seen[name.lower()] += 1
        number = seen[name.lower()]
        while number > 1 and f"{name}#{number}".lower() in taken:
            number += 1
        out.append(name if number == 1 else f"{name}#{number}")
        taken.add(out[-1].lower())
    return out


def latest_usage(usage: DataFrame, size: int) -> DataFrame:
    """``(account_id, usage)``: each account's latest product-usage vector as an array of ``size``, NULL if it has no dense form."""
    latest = usage.groupBy("account_id").agg(F.max_by(F.struct("size", "indices", "counts"), F.struct("snapshot_month", "vector_id")).alias("v"))
    dense = sparse_to_dense(F.col("v.size"), F.col("v.indices"), F.col("v.counts"), "float", max_size=size).cast("array<double>")
    return latest.select("account_id", F.concat(dense, F.array_repeat(F.lit(0.0), size - F.size(dense))).alias("usage"))


def export_training_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled accounts with their encoded predictors and latest product usage, each value under its feature's name.

    The encoding is that of the churn models, fitted on the rows of this table. Usage is NULL for an account without a usable
    vector. Returns ``names`` and ``features`` as lists; writes a table with a column for each feature, which tools without
    Spark's vector type can read."""
    rows = labelled_rows(spark, data_dir)
    usage = read_table(spark, data_dir, "usage_vectors")
    size = usage.agg(F.max("size")).head()[0] or 0
    model = feature_pipeline(CHURN_SPEC).fit(rows)
    names = slot_names(model, CHURN_SPEC) + [f"usage_{i}" for i in range(size)]
    encoded = encode(model, rows, CHURN_SPEC).join(latest_usage(usage, size), CHURN_KEY, "left")
    missing = F.array_repeat(F.lit(None).cast("double"), size)
    features = F.concat(vector_to_array("features", "float64"), F.coalesce("usage", missing))
    table = work_table(encoded.select(CHURN_KEY, "label", features.alias("features")), "training-rows")
    wide = [F.get("features", F.lit(i)).alias(name) for i, name in enumerate(column_names([CHURN_KEY, "label", *names])[2:])]
    write_table(table.select(CHURN_KEY, "label", *wide), f"{run_folder(spark, 'training_table_export', out_dir)}/training_table")
    return table.select(CHURN_KEY, "label", F.array(*map(F.lit, names)).alias("names"), "features")
