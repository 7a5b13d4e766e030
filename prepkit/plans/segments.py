"""Completing missing customer segments with a model's prediction."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.functions.missing import is_missing, missing_to_null
from prepkit.operators.encoding import split_column
from prepkit.operators.evaluate import accuracy, label_metrics
from prepkit.operators.ordered import work_table
from prepkit.plans.common import ACCOUNT_CORRELATED, CHURN_KEY, CHURN_SEED
from prepkit.session import run_folder
from prepkit.sources.sinks import write_table
from prepkit.sources.tables import read_table


def filled_predictors(df: DataFrame, columns, reference: DataFrame) -> tuple[DataFrame, list[str]]:
    """``df`` with missing values of ``columns`` replaced by their mean in ``reference`` (0 if it has none), and a 0/1 column for each
    that says where, since being missing can tell something too. Returns all the predictors' names."""
    means = reference.agg(*[F.coalesce(F.avg(missing_to_null(reference, c)), F.lit(0.0)).alias(c) for c in columns]).head()
    gaps = {f"no_{c}": is_missing(df, c).cast("double") for c in columns}
    filled = df.withColumns(gaps).withColumns({c: F.coalesce(missing_to_null(df, c), F.lit(means[c])) for c in columns})
    return filled, [*columns, *gaps]


def complete_segments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every account's segment: the stored one in a common spelling, or else the one that a multi-class model finds most probable.

    Accounts without a segment would otherwise drop out of every model that uses it. A fifth of the accounts with a known
    segment is held out to measure the predictions. If only one segment is known, it is everybody's; if none is, all stay
    NULL. Writes the completed segments, the model, and its held-out accuracy and metrics per segment."""
    folder = run_folder(spark, "segment_completion", out_dir)
    known = F.nullif(F.trim(F.lower("segment")), F.lit(""))
    accounts = read_table(spark, data_dir, "accounts").select(CHURN_KEY, known.alias("known"), *ACCOUNT_CORRELATED)
    accounts = accounts.withColumn("__part", split_column(CHURN_KEY, (0.8, 0.2), CHURN_SEED))
    learned = accounts.where("known is not null and __part = 'train'")
    filled, predictors = filled_predictors(accounts, ACCOUNT_CORRELATED, learned)
    filled = work_table(filled, "segment-rows")
    levels = [r.known for r in filled.where("known is not null").groupBy("known").count().orderBy(F.desc("count"), "known").collect()]

    if len(levels) > 1:
        names = F.array(*map(F.lit, levels))
        model = Pipeline(stages=[
            VectorAssembler(inputCols=predictors, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features", withMean=True),
            LogisticRegression(labelCol="class", family="multinomial", regParam=1e-4),
        ]).fit(filled.where("known is not null and __part = 'train'").withColumn("class", F.array_position(names, F.col("known")) - 1))
        model.write().overwrite().save(f"{folder}/model")
        scored = model.transform(filled).withColumns({
            "guess": F.get(names, F.col("prediction").cast("int")), "sure": F.array_max(vector_to_array("probability", "float64"))})
    else:
        scored = filled.withColumns({"guess": F.lit(levels[0] if levels else None).cast("string"), "sure": F.lit(1.0 if levels else None).cast("double")})
    scored = work_table(scored.select(CHURN_KEY, "known", "guess", "sure", "__part"), "segment-guesses")

    held_out = scored.where("known is not null and __part = 'test'")
    write_table(accuracy(held_out, "known", "guess"), f"{folder}/accuracy")
    write_table(label_metrics(held_out, "known", "guess"), f"{folder}/segment_metrics")
    return write_table(scored.select(
        CHURN_KEY, "known", F.coalesce("known", "guess").alias("segment"), F.when(F.col("known").isNull(), F.col("sure")).alias("probability")), f"{folder}/segments")
