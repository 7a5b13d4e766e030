"""Churn modelling jobs: split and encode, train and evaluate classifiers, rank features,
cross-validate, and score every account.

Rows are accounts with an observed outcome (``label`` = churned); predictors and their roles
are :data:`prepkit.plans.common.CHURN_SPEC`. Splits and folds hash the account id with seed
2021, so they repeat on any run or partitioning. The joined rows are written once per job and
read back, so fitting (several passes) never recomputes the join.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.operators import importance as I
from prepkit.operators.encoding import FeatureSpec, encode, encode_rows, feature_pipeline, known_levels, split_column, usable_rows
from prepkit.operators.evaluate import binary_report
from prepkit.operators.ordered import small_table, work_table
from prepkit.operators.parallel import run_parallel
from prepkit.operators.training import classifier, holdout_report, score_or_null, train_and_evaluate
from prepkit.operators.tuning import compare_candidates, out_of_fold_scores
from prepkit.plans.common import CHURN_KEY, CHURN_SEED, CHURN_SPEC, churn_rows
from prepkit.plans.payments import account_activity
from prepkit.session import run_folder
from prepkit.sources.sinks import write_table
from prepkit.sources.tables import read_table

MODEL_NAMES = ["logistic_regression", "decision_tree", "random_forest", "gradient_boosted_trees"]
# Strengths of the L2 penalty and decision thresholds among which tuning chooses.
PENALTIES = [0.0, 0.001, 0.01, 0.1, 1.0]
TUNING_THRESHOLDS = [k / 20 for k in range(1, 20)]
REPORT_COLUMNS = ["model_name", "n_test", "auc_roc", "auc_pr", "precision", "recall", "accuracy"]


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with an outcome and every predictor present, written once and read back."""
    rows = usable_rows(churn_rows(spark, data_dir), CHURN_SPEC).select(CHURN_KEY, "label", *CHURN_SPEC.columns)
    return work_table(rows, "churn-rows")


class _Split:
    """The seeded 80/20 split with the feature pipeline fitted on train only."""

    def __init__(self, rows: DataFrame, scaling: str = "standard", spec: FeatureSpec = CHURN_SPEC):
        split = rows.withColumn("split", split_column(CHURN_KEY, (0.8, 0.2), CHURN_SEED))
        self.train_raw = split.where(F.col("split") == "train").persist(StorageLevel.MEMORY_AND_DISK)
        self.test_raw = split.where(F.col("split") == "test")
        self.features = feature_pipeline(spec, scaling).fit(self.train_raw)
        self.train = encode(self.features, self.train_raw, spec)
        # A level absent from train is encoded like its column's dropped last level.
        self.test = encode_rows(self.features, self.test_raw, spec, unseen="as_last_level")

    def release(self):
        self.train_raw.unpersist()


def churn_split_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split labelled accounts 80/20 by a hash of the account id, fit the feature encoding on
    train only and encode both parts; writes the fitted encoding and both encoded tables."""
    folder = run_folder(spark, "split_and_prepare", out_dir)
    split = _Split(labelled_rows(spark, data_dir))
    try:
        split.features.write().overwrite().save(f"{folder}/feature_pipeline")
        cols = [CHURN_KEY, "split", "label", vector_to_array(F.col("features"), "float64").alias("features")]
        train = write_table(split.train.select(*cols), f"{folder}/train")
        test = write_table(split.test.select(*cols), f"{folder}/test")
    finally:
        split.release()
    return train.unionByName(test)


def churn_folds(spark: SparkSession, data_dir: str, folds: int = 3) -> DataFrame:
    """Three cross-validation folds of the labelled accounts, from a hash of the account id."""
    rows = churn_rows(spark, data_dir).select(CHURN_KEY)
    return I.assign_folds(rows, CHURN_KEY, folds, CHURN_SEED)


def accounts_permuted_income_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account paired with the income and segment of another account, one shared
    permutation per repeat (3 repeats, seed 0)."""
    accounts = read_table(spark, data_dir, "accounts").select("account_id", "income", "segment")
    return I.permute_columns(accounts, ["income", "segment"], "account_id", repeats=3, seed=0)


def churn_permutation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline test F1 of the churn logistic regression, and test F1 with each raw predictor
    permuted (3 repeats, one shared permutation per repeat)."""
    split = _Split(labelled_rows(spark, data_dir))
    try:
        model = classifier("logistic_regression").fit(split.train)
        scores = I.permutation_scores(split.test_raw.drop("split"), split.features, model, CHURN_SPEC, CHURN_KEY, "label", 3, 0)
        return small_table(scores, label="permutation-scores")
    finally:
        split.release()


def _train(spark: SparkSession, data_dir: str, names, threshold: float, folder: str | None) -> DataFrame:
    split = _Split(labelled_rows(spark, data_dir))

    def fit_one(name: str) -> DataFrame:
        model = classifier(name).fit(split.train)
        scored = model.transform(split.test)
        if folder:
            model.write().overwrite().save(f"{folder}/model_{name}")
            scored = write_table(
                scored.select(CHURN_KEY, "label", vector_to_array("probability", "float64")[1].alias("probability"), F.col("prediction").cast("int").alias("prediction")),
                f"{folder}/test_predictions_{name}",
            )
        return small_table(holdout_report(scored, name, "label", threshold), label="report")

    try:
        if folder:
            split.features.write().overwrite().save(f"{folder}/feature_pipeline")
        # The models share one split and pipeline and are fitted concurrently.
        reports = run_parallel(fit_one, names, len(names))
    finally:
        split.release()
    out = reports[0]
    for part in reports[1:]:
        out = out.unionByName(part)
    return out.select(*REPORT_COLUMNS)


def train_churn_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train the churn logistic regression on the 80% split and report test-set quality;
    writes the fitted pipeline, the model, the test predictions and the metrics row."""
    folder = run_folder(spark, "churn_model_training", out_dir)
    report = _train(spark, data_dir, ["logistic_regression"], 0.5, folder)
    return write_table(report, f"{folder}/metrics")


def train_churn_model_high_threshold(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """The churn logistic regression's test report with decisions at probability ``threshold``
    (curve areas do not depend on it)."""
    return _train(spark, data_dir, ["logistic_regression"], threshold, None)


def tune_churn_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Choose the churn model's L2 penalty and decision threshold by cross-validation on the 80% split, and report the
    chosen model on the other 20%.

    The penalty with the highest mean ROC area over three folds wins, the stronger one on ties; its threshold has the
    highest F1 over all train rows, each scored by models that haven't seen it. Test rows influence nothing but
    the two test columns. Writes the chosen encoding, model and threshold, and the table of candidates."""
    folder = run_folder(spark, "churn_model_tuning", out_dir)
    split = _Split(labelled_rows(spark, data_dir))
    try:
        estimators = {p: LogisticRegression(labelCol="label", regParam=p, elasticNetParam=0.0) for p in PENALTIES}
        scores = out_of_fold_scores(split.train_raw, estimators, CHURN_SPEC, CHURN_KEY, seed=CHURN_SEED)
        found = small_table(compare_candidates(scores, TUNING_THRESHOLDS), label="candidates")
        best = found.orderBy(F.desc_nulls_last("auc_roc"), F.desc("candidate")).head()
        model = estimators[best.candidate].fit(split.train)
        split.features.write().overwrite().save(f"{folder}/feature_pipeline")
        model.write().overwrite().save(f"{folder}/model")
        write_table(found.where(F.col("candidate") == best.candidate).select("candidate", "threshold"), f"{folder}/threshold")
        tested = model.transform(split.test).select("label", vector_to_array("probability", "float64")[1].alias("score"))
        test = binary_report(tested.withColumn("decision", (F.col("score") >= best.threshold).cast("int")), "score", "label", "decision").head()
    finally:
        split.release()
    chosen = F.col("candidate") == best.candidate
    return write_table(found.select(
        F.col("candidate").alias("reg_param"), F.col("auc_roc").alias("cv_auc_roc"), "threshold", F.col("f1").alias("cv_f1"), chosen.alias("chosen"),
        F.when(chosen, F.lit(test.auc_roc)).cast("double").alias("test_auc_roc"), F.when(chosen, F.lit(test.f1)).cast("double").alias("test_f1"),
    ), f"{folder}/tuning")


def churn_model_with_activity(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The churn model with and without seven predictors of payment activity, on the same train and test accounts, to
    measure whether payment behaviour improves it. Writes both fitted encodings and models, and the comparison.

    Accounts without payments stay in, with zeros; their first and last payment times are set to the train accounts' mean."""
    folder = run_folder(spark, "churn_model_with_activity", out_dir)
    rows = labelled_rows(spark, data_dir)
    activity = account_activity(spark, data_dir)
    added = [c for c in activity.columns if c != CHURN_KEY]
    times = ["first_paid_at", "last_paid_at"]
    joined = work_table(rows.join(activity, CHURN_KEY, "left").fillna(0, [c for c in added if c not in times]), "churn-rows-with-activity")
    means = joined.where(split_column(CHURN_KEY, (0.8, 0.2), CHURN_SEED) == "train").agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in times]).head()
    spec = FeatureSpec(CHURN_SPEC.categorical, (*CHURN_SPEC.numerical, *added), CHURN_SPEC.binary)

    def report(name: str, rows: DataFrame, spec: FeatureSpec) -> DataFrame:
        split = _Split(rows, spec=spec)
        try:
            _, model, result = train_and_evaluate(classifier("logistic_regression"), split.train, split.test, name)
            split.features.write().overwrite().save(f"{folder}/feature_pipeline_{name}")
            model.write().overwrite().save(f"{folder}/model_{name}")
            return small_table(result, label="report")
        finally:
            split.release()

    both = report("without_activity", rows, CHURN_SPEC).union(report("with_activity", joined.fillna(means.asDict()), spec))
    return write_table(both.select(*REPORT_COLUMNS), f"{folder}/comparison")


def compare_churn_classifiers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Four classifier types with default settings on one split and one fitted pipeline,
    compared on test-set quality; writes each model and the comparison table."""
    folder = run_folder(spark, "classifier_comparison", out_dir)
    report = _train(spark, data_dir, MODEL_NAMES, 0.5, folder)
    return write_table(report, f"{folder}/comparison")


def _fit_all(spark: SparkSession, data_dir: str, estimator):
    return _fit(labelled_rows(spark, data_dir), estimator)


def _fit(rows: DataFrame, estimator):
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        features = feature_pipeline(CHURN_SPEC, "standard").fit(rows)
        model = estimator.fit(encode(features, rows, CHURN_SPEC))
    finally:
        rows.unpersist()
    return features, model


def churn_tree_importance(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit a decision tree on all labelled accounts and rank the encoded features by impurity
    importance; writes the model and the ranking."""
    folder = run_folder(spark, "tree_feature_importance", out_dir)
    features, model = _fit_all(spark, data_dir, DecisionTreeClassifier(labelCol="label"))
    model.write().overwrite().save(f"{folder}/model")
    return write_table(I.tree_importance(spark, model, features, CHURN_SPEC), f"{folder}/ranking")


def churn_logistic_importance(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit a logistic regression on all labelled accounts and rank the encoded features by the
    magnitude of their coefficients; writes the model and the ranking."""
    folder = run_folder(spark, "logistic_feature_importance", out_dir)
    features, model = _fit_all(spark, data_dir, LogisticRegression(labelCol="label"))
    model.write().overwrite().save(f"{folder}/model")
    return write_table(I.logistic_importance(spark, model, features, CHURN_SPEC), f"{folder}/ranking")


def _permutation_importance(spark, data_dir, estimator, job, out_dir, unchanged_zero):
    rows = labelled_rows(spark, data_dir)
    result = I.permutation_importance(rows, estimator, CHURN_SPEC, CHURN_KEY, "label", repeats=3, folds=3, seed=CHURN_SEED,
                                      unchanged_zero=unchanged_zero)
    return write_table(result, run_folder(spark, job, out_dir)).orderBy(F.col("mean").desc_nulls_first(), "feature")


def churn_permutation_importance(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cross-validated (3 folds, 3 repeats) permutation importance of each raw churn predictor
    for the logistic regression; writes the importance table. An F1 of 0 has no ratio."""
    return _permutation_importance(spark, data_dir, LogisticRegression(labelCol="label"), "churn_permutation_importance", out_dir, None)


def churn_tree_permutation_importance(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The same cross-validated permutation importance for a default decision tree. A predictor that the
    tree never uses has ratio 1, even where F1 is 0."""
    return _permutation_importance(spark, data_dir, DecisionTreeClassifier(labelCol="label"), "tree_permutation_importance", out_dir, 1.0)


def churn_cross_validated_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None, folds: int = 3) -> DataFrame:
    """Three-fold cross-validated test metrics of the churn logistic regression, one row per
    held-out fold; writes the table. Each fold's train rows are cached while it is fitted, and
    the folds run concurrently."""
    rows = labelled_rows(spark, data_dir).withColumn("__fold", I.fold_column(CHURN_KEY, folds, CHURN_SEED))

    def run_fold(fold: int) -> DataFrame:
        train = rows.where(F.col("__fold") != fold).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            features = feature_pipeline(CHURN_SPEC, "standard").fit(train)
            model = classifier("logistic_regression").fit(encode(features, train, CHURN_SPEC))
            test = encode_rows(features, rows.where(F.col("__fold") == fold), CHURN_SPEC, unseen="as_last_level")
            report = holdout_report(model.transform(test), "logistic_regression")
            return small_table(report.withColumn("fold", F.lit(fold)), label="fold-report")
        finally:
            train.unpersist()

    # Folds are independent and run concurrently.
    reports = run_parallel(run_fold, range(folds), folds)
    out = reports[0]
    for part in reports[1:]:
        out = out.unionByName(part)
    out = out.select("fold", "n_test", "auc_roc", "auc_pr", "precision", "recall", "f1", "accuracy")
    return write_table(out, run_folder(spark, "cross_validated_metrics", out_dir)).orderBy("fold")


def score_all_accounts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train the churn logistic regression on every labelled account and score every account,
    labelled or not. A missing predictor or a level unseen in training gives NULL scores.
    Writes the fitted pipeline, the model and the scores table."""
    folder = run_folder(spark, "batch_churn_scoring", out_dir)
    features, model = _fit_all(spark, data_dir, LogisticRegression(labelCol="label"))
    features.write().overwrite().save(f"{folder}/feature_pipeline")
    model.write().overwrite().save(f"{folder}/model")
    accounts = read_table(spark, data_dir, "accounts")
    scores = score_or_null(features, model, accounts, CHURN_SPEC, keep=[CHURN_KEY])
    return write_table(scores, f"{folder}/scores")


def churn_score_reasons(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How much each predictor raises or lowers an account's churn score, so that staff know why it is at risk.

    The model is that of :func:`score_all_accounts`; accounts that get no score there have no rows. Contributions are log-odds
    against the average labelled account. Writes the table."""
    train = labelled_rows(spark, data_dir)
    features, model = _fit(train, LogisticRegression(labelCol="label"))
    accounts = usable_rows(read_table(spark, data_dir, "accounts"), CHURN_SPEC)
    reasons = I.score_contributions(features, model, train, accounts.where(known_levels(accounts, features, CHURN_SPEC)), CHURN_SPEC, keep=[CHURN_KEY])
    return write_table(
        reasons.select(CHURN_KEY, "predictor", "contribution", F.col("rank").alias("reason_rank"), "probability"), f"{run_folder(spark, 'churn_score_reasons', out_dir)}/reasons")
