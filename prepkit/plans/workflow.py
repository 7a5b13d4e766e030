"""The whole churn workflow as one job: profile, clean, encode, train, evaluate, rank.

Every step writes its result under one run folder and later steps read what earlier steps
wrote, so a failure part-way leaves finished steps on storage and each step starts from
stable input rather than a long recomputed lineage.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prepkit.operators import clean as CL
from prepkit.operators import importance as I
from prepkit.operators import profile as P
from prepkit.operators.encoding import split_and_prepare, usable_rows
from prepkit.operators.training import classifier, holdout_report
from prepkit.plans.common import ACCOUNT_MONEY, CHURN_KEY, CHURN_SEED, CHURN_SPEC
from prepkit.plans.profiling import PAYMENT_NUMERIC
from prepkit.session import run_folder
from prepkit.sources.sinks import write_table
from prepkit.sources.tables import read_table


def run_churn_workflow(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the churn workflow over accounts, outcomes and payments and write every result.

    Steps and the tables they write (under one run folder):

    1. profile: ``accounts_missing``, ``accounts_outliers``, ``payments_missing``,
       ``payments_outliers`` (missing shares; quartiles and Tukey counts).
    2. clean: ``accounts_clean`` and ``clip_bounds`` (money columns clipped to their
       0.5%/99.5% quantiles, then filled with segment means).
    3. encode: ``feature_pipeline``, ``train``, ``test`` (80/20 hash split of the cleaned
       accounts with an outcome; encoding fitted on train).
    4. train: ``model`` and ``test_predictions`` (logistic regression).
    5. evaluate: ``metrics`` (exact curve areas, precision, recall, F1, accuracy).
    6. rank: ``coefficients`` and ``permutation_importance`` (3-fold, 3 repeats).

    Returns ``(step, table, path, rows)`` with one row per written table.
    """
    folder = run_folder(spark, "churn_workflow", out_dir)
    written: list[tuple[str, str, str]] = []

    def save(step: str, name: str, df: DataFrame) -> DataFrame:
        path = f"{folder}/{name}"
        out = write_table(df, path)
        written.append((step, name, path))
        return out

    accounts = read_table(spark, data_dir, "accounts")
    payments = read_table(spark, data_dir, "payments")
    outcomes = read_table(spark, data_dir, "outcomes").select(CHURN_KEY, F.col("churned").alias("label"))

    save("profile", "accounts_missing", P.null_profile(accounts))
    save("profile", "accounts_outliers", P.outlier_report(accounts, ACCOUNT_MONEY, k=1.5, rel_error=0.01))
    save("profile", "payments_missing", P.null_profile(payments))
    save("profile", "payments_outliers", P.outlier_report(payments, PAYMENT_NUMERIC, k=1.5, rel_error=0.01))

    clipped, bounds = CL.winsorize(accounts, ACCOUNT_MONEY, tail=0.005, rel_error=1e-4)
    save("clean", "clip_bounds", bounds)
    cleaned = save("clean", "accounts_clean", CL.impute_group_mean(clipped, ACCOUNT_MONEY, "segment"))

    rows = usable_rows(cleaned.join(outcomes, CHURN_KEY), CHURN_SPEC).select(CHURN_KEY, "label", *CHURN_SPEC.columns)
    rows = save("encode", "labelled_rows", rows)
    train, test, pipeline = split_and_prepare(rows, CHURN_SPEC, CHURN_KEY, (0.8, 0.2), CHURN_SEED)
    pipeline.write().overwrite().save(f"{folder}/feature_pipeline")
    encoded = [CHURN_KEY, "label", vector_to_array("features", "float64").alias("features")]
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        save("encode", "train", train.select(*encoded))
        save("encode", "test", test.select(*encoded))
        model = classifier("logistic_regression").fit(train)
    finally:
        train.unpersist()
    model.write().overwrite().save(f"{folder}/model")
    predictions = save(
        "train",
        "test_predictions",
        model.transform(test).select(
            CHURN_KEY, "label", vector_to_array("probability", "float64")[1].alias("probability"), F.col("prediction").cast("int").alias("prediction")
        ),
    )
    save("evaluate", "metrics", holdout_report(predictions, "logistic_regression", "label"))

    save("rank", "coefficients", I.logistic_importance(spark, model, pipeline, CHURN_SPEC))
    save(
        "rank",
        "permutation_importance",
        I.permutation_importance(rows, LogisticRegression(labelCol="label"), CHURN_SPEC, CHURN_KEY, "label", 3, 3, CHURN_SEED),
    )

    schema = T.StructType(
        [T.StructField(n, t) for n, t in (("step", T.StringType()), ("table", T.StringType()), ("path", T.StringType()), ("rows", T.LongType()))]
    )
    summary = [(step, name, path, spark.read.parquet(path).count()) for step, name, path in written]
    return spark.createDataFrame(summary, schema)
