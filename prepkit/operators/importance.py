"""Feature importance: impurity and coefficient rankings, and cross-validated permutation
importance built from a distributed, reproducible row permutation."""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prepkit.functions.random import uniform_draw
from prepkit.operators.encoding import FeatureSpec, category_levels, encode, encode_rows, feature_pipeline, slot_names, usable_rows
from prepkit.operators.evaluate import binary_counts, class_one_score, decision
from prepkit.operators.ordered import small_table, work_table
from prepkit.operators.parallel import run_parallel


# Rows per permutation bucket: each bucket is shuffled inside one task.
ROWS_PER_BUCKET = 100_000


def tree_importance(spark: SparkSession, model, features: PipelineModel, spec: FeatureSpec,
                    descending: bool = True) -> DataFrame:
    """``(feature, importance, rank)`` from a fitted tree model's impurity importances.

    Ranks run 1, 2, ... by importance (descending by default), ties by feature name.
    """
    names = slot_names(features, spec)
    values = model.featureImportances.toArray().tolist()
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("importance", T.DoubleType())])
    rows = spark.createDataFrame([(n, float(v)) for n, v in zip(names, values)], schema)
    order = F.col("importance").desc() if descending else F.col("importance").asc()
    return rows.withColumn("rank", F.row_number().over(Window.orderBy(order, F.col("feature"))).cast("int"))


def logistic_importance(spark: SparkSession, model, features: PipelineModel, spec: FeatureSpec) -> DataFrame:
    """``(class_index, feature, coefficient, rank)``: every row of the coefficient matrix.

    A binary model has one row (class 1); a multinomial one has one row per class, none
    dropped. Ranks are by descending |coefficient| within a class, ties by feature name.
    """
    names = slot_names(features, spec)
    matrix = model.coefficientMatrix.toArray().tolist()
    schema = T.StructType(
        [T.StructField("class_index", T.IntegerType()), T.StructField("feature", T.StringType()), T.StructField("coefficient", T.DoubleType())]
    )
    rows = spark.createDataFrame(
        [(k, n, float(v)) for k, row in enumerate(matrix) for n, v in zip(names, row)], schema
    )
    order = Window.partitionBy("class_index").orderBy(F.abs("coefficient").desc(), F.col("feature"))
    return rows.withColumn("rank", F.row_number().over(order).cast("int"))


def score_contributions(features: PipelineModel, model, train: DataFrame, df: DataFrame, spec: FeatureSpec, keep=()) -> DataFrame:
    """``(keep..., probability, predictor, contribution, rank)``: how much each raw predictor moves a row's log-odds from those of the average ``train`` row.

    For a binary logistic ``model``. A contribution is the sum, over the predictor's slots, of coefficient times (slot - the slot's mean in ``train``);
    a categorical predictor has one for all its levels. Ranks run from the highest contribution down, ties by name. Every row of ``df`` needs
    all predictors, and levels that were fitted.
    """
    weights = model.coefficients.toArray().tolist()
    means = encode(features, train, spec).select(Summarizer.mean(F.col("features"))).head()[0].toArray().tolist()
    slots = vector_to_array("features", "float64")
    single = [*spec.numerical, *spec.binary]
    parts = {c: (slots[i] - means[i]) * weights[i] for i, c in enumerate(single)}
    at = len(single)
    for c, levels in category_levels(features, spec).items():
        stop = at + len(levels) - 1
        average = math.fsum(w * m for w, m in zip(weights[at:stop], means[at:stop]))
        # The last level has no slot: its row of zeros differs from the average alone.
        parts[c] = F.create_map(*[F.lit(x) for level, w in zip(levels, [*weights[at:stop], 0.0]) for x in (level, w - average)])[F.col(c)]
        at = stop
    scored = model.transform(encode_rows(features, df, spec))
    ordered = F.sort_array(F.array(*[F.struct((-x).alias("less"), F.lit(c).alias("predictor")) for c, x in parts.items()]))
    return scored.select(*keep, class_one_score(scored, "probability").alias("probability"), F.posexplode(ordered).alias("at", "part")).select(
        *keep, "probability", "part.predictor", (-F.col("part.less")).alias("contribution"), (F.col("at") + 1).cast("int").alias("rank"))


def fold_column(key: str, folds: int = 3, seed: int = 2021):
    """Fold number 0..folds-1 from a hash of ``key``: the same key always gets the same fold."""
    return F.least(F.floor(uniform_draw("fold", seed, F.col(key)) * folds), F.lit(folds - 1)).cast("int")


def assign_folds(df: DataFrame, key: str, folds: int = 3, seed: int = 2021) -> DataFrame:
    """Add ``fold``. Fold i's test part is fold == i, its train part every other row."""
    return df.withColumn("fold", fold_column(key, folds, seed))


def permutation_buckets(n_rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    return max(1, int(math.ceil(n_rows / float(rows_per_bucket))))


def permute_columns(df: DataFrame, cols, key: str, repeats: int = 3, seed: int = 0,
                    buckets: int | None = None, keep=()) -> DataFrame:
    """Pair each row with the ``cols`` of another row, one shared permutation per repeat.

    For repeat r, rows are hashed into ``buckets`` (by default one per ``ROWS_PER_BUCKET`` rows),
    and there are at least as many tasks as buckets, so that what a task sorts doesn't grow with the table. Inside a bucket, rows are ranked twice by two
    independent hashes of the key, and the row at rank i under the first order takes the
    values of the row at rank i under the second. That is a bijection, so each row is a
    source exactly once; it is reproducible on any partitioning, and about one row per bucket
    maps to itself. ``key`` must be unique. Output ``(key, rep, cols...)``, plus the row's own
    ``keep`` columns (unpermuted) prefixed ``own_``, which spares a join back to the input.
    """
    cols = list(cols)
    keep = list(keep)
    if buckets is None:
        buckets = permutation_buckets(df.count())
    own = [F.col(c).alias(f"own_{c}") for c in keep]
    reps = df.select(key, *cols, *own, F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("rep"))
    reps = reps.withColumn(
        "__bucket", F.floor(uniform_draw("permute-bucket", seed, F.col("rep"), F.col(key)) * buckets).cast("int")
    )
    tasks = repeats * buckets

    def dealt(rows: DataFrame, *by: str) -> DataFrame:
        return rows.repartition(tasks, *by) if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else rows

    reps = dealt(reps, "rep", "__bucket")
    part = Window.partitionBy("rep", "__bucket")
    ranked = reps.select(
        "*",
        F.row_number().over(part.orderBy(uniform_draw("permute-target", seed, F.col("rep"), F.col(key)), F.col(key))).alias("__target"),
        F.row_number().over(part.orderBy(uniform_draw("permute-source", seed, F.col("rep"), F.col(key)), F.col(key))).alias("__source"),
    )
    targets = ranked.select(key, "rep", "__bucket", F.col("__target").alias("__rank"), *[f"own_{c}" for c in keep])
    sources = ranked.select("rep", "__bucket", F.col("__source").alias("__rank"), *cols)
    place = ["rep", "__bucket", "__rank"]
    joined = dealt(targets, *place).join(dealt(sources, *place), place)
    return joined.select(key, F.col("rep").cast("int").alias("rep"), *cols, *[f"own_{c}" for c in keep])


def _f1(scored: DataFrame, label_col: str, threshold: float, group_cols) -> DataFrame:
    rows = scored.select(*group_cols, F.col(label_col).alias("__label"), decision(scored, "probability", threshold).alias("__decision"))
    return binary_counts(rows, "__label", "__decision", group_cols)


def permutation_scores(test: DataFrame, features: PipelineModel, model, spec: FeatureSpec, key: str,
                       label_col: str = "label", repeats: int = 3, seed: int = 0,
                       threshold: float = 0.5, buckets: int | None = None) -> DataFrame:
    """Baseline F1 (label 1) and F1 with each raw predictor permuted, per repeat.

    Raw columns are permuted before encoding, so a categorical counts as one predictor; the
    labels stay in place. All predictors and repeats are scored in one pass over
    test x repeats x predictors rows. Output ``(feature, rep, f1)``: one 'baseline' row with
    NULL rep, then one row per predictor and repeat.
    """
    cols = spec.columns
    # Held-out rows feed the baseline, the permutation and the pairing: store them once.
    base = work_table(test.select(key, label_col, *cols), "held-out")
    baseline = _f1(model.transform(encode_rows(features, base, spec, unseen="as_last_level")), label_col, threshold, [])
    baseline = baseline.select(F.lit("baseline").alias("feature"), F.lit(None).cast("int").alias("rep"), "f1")

    # Each row comes back with its own label and predictors next to the permuted ones.
    paired = permute_columns(base, cols, key, repeats, seed, buckets, keep=[label_col] + cols).select(
        "rep",
        F.col(f"own_{label_col}").alias(label_col),
        *[F.col(f"own_{c}").alias(c) for c in cols],
        *[F.col(c).alias(f"__perm_{i}") for i, c in enumerate(cols)],
    )
    variants = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                *[(F.col(f"__perm_{i}") if c == f else F.col(c)).alias(c) for i, c in enumerate(cols)],
            )
            for f in cols
        ]
    )
    exploded = paired.select(label_col, "rep", F.inline(variants))
    scored = model.transform(encode_rows(features, exploded, spec, unseen="as_last_level"))
    per_feature = _f1(scored, label_col, threshold, ["feature", "rep"]).select("feature", "rep", "f1")
    return baseline.unionByName(per_feature)


def permutation_importance(df: DataFrame, estimator, spec: FeatureSpec, key: str, label_col: str = "label",
                           repeats: int = 3, folds: int = 3, seed: int = 2021, threshold: float = 0.5,
                           permutation_seed: int = 0, scaling: str = "standard",
                           parallelism: int | None = None, unchanged_zero: float | None = 1.0) -> DataFrame:
    """Cross-validated permutation importance of each raw predictor.

    Per fold, the feature pipeline and ``estimator`` are fitted on the other folds and the
    held-out rows are scored by :func:`permutation_scores`; the fold ratio is baseline F1 over
    the mean permuted F1, so 1 means no effect (``unchanged_zero`` where permuting leaves an F1 of 0 at 0).
    Output ``(feature, mean, std)``: mean and population standard deviation of the ratios over
    folds, by descending mean; NULL when any fold's ratio is undefined (a positive baseline
    over a permuted F1 of 0). Each fold's train rows are cached while
    it is fitted and released afterwards; its small result is collected before the release.
    Folds run concurrently, ``parallelism`` at a time (all folds by default).
    """
    rows = usable_rows(df, spec).select(key, label_col, *spec.columns).withColumn("__fold", fold_column(key, folds, seed))

    def run_fold(fold: int) -> DataFrame:
        train = rows.where(F.col("__fold") != fold).drop("__fold").persist(StorageLevel.MEMORY_AND_DISK)
        test = rows.where(F.col("__fold") == fold).drop("__fold")
        try:
            features = feature_pipeline(spec, scaling).fit(train)
            model = estimator.copy().fit(encode(features, train, spec))
            scores = permutation_scores(test, features, model, spec, key, label_col, repeats, permutation_seed, threshold)
            return small_table(scores.withColumn("fold", F.lit(fold)), label="permutation-scores")
        finally:
            train.unpersist()

    results = run_parallel(run_fold, range(folds), folds if parallelism is None else parallelism)
    scores = results[0]
    for part in results[1:]:
        scores = scores.unionByName(part)
    return importance_from_scores(scores, folds, unchanged_zero)


def importance_from_scores(scores: DataFrame, folds: int, unchanged_zero: float | None = 1.0) -> DataFrame:
    """Reduce per-fold permutation scores ``(fold, feature, rep, f1)`` to ``(feature, mean, std)``.

    A fold's ratio is its 'baseline' F1 over the mean F1 of the feature's repeats. It is exactly 1
    when no repeat changed F1, ``unchanged_zero`` for 0 over 0, and NULL when only the permuted F1 is 0. Mean and population
    standard deviation run over folds and are NULL unless all ``folds`` ratios are defined.
    Rows are ordered by descending mean, undefined first.
    """
    baseline = scores.where(F.col("feature") == "baseline").select("fold", F.col("f1").alias("__base"))
    # Differences from the baseline are averaged, not F1 itself: equal values then give exactly 0.
    permuted = scores.where(F.col("feature") != "baseline").join(baseline, "fold").groupBy("fold", "feature", "__base").agg(
        (F.col("__base") + F.avg(F.col("f1") - F.col("__base"))).alias("__perm"))
    nothing = (F.col("__base") == 0) & (F.col("__perm") == 0)
    ratio = F.when(nothing, F.lit(unchanged_zero).cast("double")).otherwise(F.try_divide(F.col("__base"), F.col("__perm")))
    ratios = permuted.withColumn("__ratio", ratio)
    summary = ratios.groupBy("feature").agg(
        F.count("__ratio").alias("__defined"),
        F.avg("__ratio").alias("__mean"),
        F.stddev_pop("__ratio").alias("__std"),
    )
    complete = F.col("__defined") == folds
    return summary.select(
        "feature",
        F.when(complete, F.col("__mean")).alias("mean"),
        F.when(complete, F.col("__std")).alias("std"),
    ).orderBy(F.col("mean").desc_nulls_first(), "feature")
