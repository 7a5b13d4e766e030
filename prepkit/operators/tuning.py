"""Choosing a classifier's settings and its decision threshold by cross-validation."""

from __future__ import annotations

from itertools import product

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepkit.functions.vectors import probability_of
from prepkit.operators.encoding import FeatureSpec, encode, encode_rows, feature_pipeline
from prepkit.operators.evaluate import curve_areas
from prepkit.operators.importance import fold_column
from prepkit.operators.ordered import work_table
from prepkit.operators.parallel import run_parallel


def out_of_fold_scores(rows: DataFrame, estimators: dict, spec: FeatureSpec, key: str, label: str = "label", folds: int = 3,
                       seed: int = 2021, parallelism: int = 4) -> DataFrame:
    """``(candidate, fold, label, probability)``: every row scored once by each estimator, fitted on the other folds.

    ``estimators`` maps a candidate's value to an unfitted classifier. The encoding is fitted with the models, so a
    held-out row influences neither. Models of one fold share its encoding and cached rows. The scores are written once.
    """
    parted = rows.withColumn("__fold", fold_column(key, folds, seed))
    trains, encodings = [], []
    try:
        for fold in range(folds):
            raw = parted.where(F.col("__fold") != fold)
            encodings.append(feature_pipeline(spec).fit(raw))
            trains.append(encode(encodings[fold], raw, spec).select(label, "features").persist(StorageLevel.MEMORY_AND_DISK))

        def score(candidate_fold) -> DataFrame:
            candidate, fold = candidate_fold
            model = estimators[candidate].fit(trains[fold])
            held_out = encode_rows(encodings[fold], parted.where(F.col("__fold") == fold), spec, unseen="as_last_level")
            return model.transform(held_out).select(
                F.lit(candidate).alias("candidate"), F.lit(fold).alias("fold"), F.col(label).alias("label"), probability_of(F.col("probability")).alias("probability"))

        parts = run_parallel(score, product(estimators, range(folds)), parallelism)
    finally:
        for train in trains:
            train.unpersist()
    scores = parts[0]
    for part in parts[1:]:
        scores = scores.union(part)
    return work_table(scores, "out-of-fold-scores")


def best_thresholds(scores: DataFrame, thresholds) -> DataFrame:
    """``(candidate, threshold, f1)``: the threshold with the highest F1 for label 1 over all of a candidate's ``scores``, the lowest
    on ties. A row is decided 1 when its probability is at least the threshold. All thresholds are counted in one pass."""
    hit = F.col("label") == 1
    counted = scores.groupBy("candidate").agg(F.count_if(hit).alias("positives"), F.array(*[F.struct(
        F.lit(float(t)).alias("threshold"), F.count_if(F.col("probability") >= float(t)).alias("said"),
        F.count_if((F.col("probability") >= float(t)) & hit).alias("tp")) for t in thresholds]).alias("at"))
    each = counted.select("candidate", "positives", F.inline("at"))
    f1 = F.coalesce(F.try_divide(2.0 * F.col("tp"), F.col("said") + F.col("positives")), F.lit(0.0))
    return each.withColumn("f1", f1).groupBy("candidate").agg(F.max(F.struct("f1", (-F.col("threshold")).alias("t"))).alias("best")).select(
        "candidate", (-F.col("best.t")).alias("threshold"), F.col("best.f1").alias("f1"))


def compare_candidates(scores: DataFrame, thresholds) -> DataFrame:
    """``(candidate, auc_roc, threshold, f1)``: the mean ROC area over folds, and :func:`best_thresholds`."""
    areas = curve_areas(scores, "probability", "label", ["candidate", "fold"]).groupBy("candidate").agg(F.avg("auc_roc").alias("auc_roc"))
    return areas.join(best_thresholds(scores, thresholds), "candidate")
