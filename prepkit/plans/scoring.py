"""Evaluation jobs over the log of churn scores issued by models in service: thresholds,
customer-tier metrics, confusion counts, curve areas and per-version reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.operators import evaluate as E
from prepkit.session import run_folder
from prepkit.sources.sinks import write_table
from prepkit.sources.tables import read_table

# Probability thresholds of the sweep: 0.1, 0.2, ..., 0.9.
SWEEP_THRESHOLDS = [round(0.1 * i, 1) for i in range(1, 10)]

# Decisions at probability threshold 0.7, compared in double precision.
APPLY_THRESHOLD_SQL = """
SELECT score_id, CASE WHEN probability IS NULL THEN NULL WHEN probability >= 0.7 THEN 1 ELSE 0 END::INT AS decision
FROM score_log
"""


def score_decisions(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """0/1 decisions from the stored class-1 probabilities at ``threshold`` (at 0.5 the stored
    model decision is kept)."""
    scores = read_table(spark, data_dir, "score_log")
    return scores.select("score_id", E.decision(scores, "probability", threshold, "predicted").alias("decision"))


def _tier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = read_table(spark, data_dir, "score_log").select("tier_actual", "tier_predicted")
    return E.label_metrics(scores, "tier_actual", "tier_predicted")


_TIER_COUNTS_SQL = """
WITH k AS (SELECT tier_actual AS l, tier_predicted AS p FROM score_log
           WHERE tier_actual IS NOT NULL AND tier_predicted IS NOT NULL),
v AS (SELECT l AS label FROM k UNION SELECT p FROM k),
c AS (SELECT v.label,
             (SELECT count(*) FROM k WHERE k.l = v.label AND k.p = v.label) AS tp,
             (SELECT count(*) FROM k WHERE k.p = v.label) AS predicted,
             (SELECT count(*) FROM k WHERE k.l = v.label) AS actual
      FROM v)
"""

# One-against-the-rest precision of each customer tier.
LABEL_PRECISION_SQL = _TIER_COUNTS_SQL + "SELECT label, CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision FROM c"
# One-against-the-rest recall of each customer tier.
LABEL_RECALL_SQL = _TIER_COUNTS_SQL + "SELECT label, CASE WHEN actual = 0 THEN 0.0 ELSE tp / actual END AS recall FROM c"
# One-against-the-rest F1 of each customer tier.
LABEL_F1_SQL = _TIER_COUNTS_SQL + (
    "SELECT label, CASE WHEN tp + ((predicted - tp) + (actual - tp)) / 2 = 0 THEN 0.0 "
    "ELSE tp / (tp + ((predicted - tp) + (actual - tp)) / 2) END AS f1 FROM c"
)


def tier_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision of predicted customer tiers for every tier, one against the rest."""
    return _tier_metrics(spark, data_dir).select("label", "precision")


def tier_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall of predicted customer tiers for every tier, one against the rest."""
    return _tier_metrics(spark, data_dir).select("label", "recall")


def tier_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 of predicted customer tiers for every tier, one against the rest."""
    return _tier_metrics(spark, data_dir).select("label", "f1")


# Share of scored rows whose predicted tier equals the actual tier.
MULTICLASS_ACCURACY_SQL = """
SELECT count(*)::BIGINT AS n, avg(CASE WHEN tier_actual = tier_predicted THEN 1.0 ELSE 0.0 END) AS accuracy
FROM score_log WHERE tier_actual IS NOT NULL AND tier_predicted IS NOT NULL
"""


def tier_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of scored rows whose predicted customer tier equals the actual tier."""
    scores = read_table(spark, data_dir, "score_log")
    return E.accuracy(scores, "tier_actual", "tier_predicted")


# Count of scored rows per (actual tier, predicted tier) pair that occurs.
TIER_CONFUSION_MATRIX_SQL = """
SELECT tier_actual AS actual, tier_predicted AS predicted, count(*)::BIGINT AS n
FROM score_log WHERE tier_actual IS NOT NULL AND tier_predicted IS NOT NULL GROUP BY ALL
"""


def tier_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of scored rows for every pair of actual and predicted customer tier."""
    scores = read_table(spark, data_dir, "score_log")
    return E.confusion_matrix(scores, "tier_actual", "tier_predicted")


def _curve_sql(group: str | None) -> str:
    key = f"{group}, " if group else ""
    part = f"PARTITION BY {group} " if group else ""
    return f"""
WITH k AS (SELECT {key}probability AS s, label FROM score_log WHERE label IS NOT NULL AND probability IS NOT NULL),
d AS (SELECT {key}s, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg FROM k GROUP BY ALL),
c AS (SELECT *, sum(pos) OVER ({part}ORDER BY s DESC) AS tp, sum(neg) OVER ({part}ORDER BY s DESC) AS fp,
             sum(pos) OVER ({part.rstrip()}) AS P, sum(neg) OVER ({part.rstrip()}) AS N FROM d),
t AS (SELECT *, tp - pos AS tp0, fp - neg AS fp0, tp / (tp + fp) AS prec FROM c),
u AS (SELECT *, CASE WHEN tp0 + fp0 = 0 THEN prec ELSE tp0 / (tp0 + fp0) END AS prec0 FROM t),
a AS (SELECT {key}CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * (tp0 + pos / 2.0)) / (max(P) * max(N)) END AS auc_roc,
             CASE WHEN max(P) > 0 THEN sum(CASE WHEN pos > 0 THEN pos * (prec0 + prec) / 2.0 ELSE 0 END) / max(P) END AS auc_pr
      FROM u GROUP BY ALL)
"""


# Exact ROC area of stored probabilities against known labels, all versions together.
AREA_UNDER_ROC_SQL = _curve_sql(None) + """
SELECT (SELECT count(*) FROM k)::BIGINT AS n, (SELECT auc_roc FROM a) AS auc_roc
"""
# Exact precision-recall area of stored probabilities against known labels.
AREA_UNDER_PR_SQL = _curve_sql(None) + """
SELECT (SELECT count(*) FROM k)::BIGINT AS n, (SELECT auc_pr FROM a) AS auc_pr
"""


def stored_score_roc_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve of stored churn probabilities against known labels."""
    scores = read_table(spark, data_dir, "score_log")
    return E.curve_areas(scores, "probability", "label").select("n", "auc_roc")


def stored_score_pr_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the precision-recall curve of stored churn probabilities."""
    scores = read_table(spark, data_dir, "score_log")
    return E.curve_areas(scores, "probability", "label").select("n", "auc_pr")


def binned_curve_areas_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC and PR areas per model version with the curve down-sampled to about 1000 points."""
    scores = read_table(spark, data_dir, "score_log")
    return E.curve_areas(scores, "probability", "label", ["model_version"], num_bins=1000).select(
        "model_version", "n", "auc_roc", "auc_pr"
    )


# Confusion counts and metrics per model version at thresholds 0.1 .. 0.9 (0.5 keeps predicted).
THRESHOLD_SWEEP_SQL = """
WITH k AS (SELECT model_version, probability, predicted, label FROM score_log
           WHERE label IS NOT NULL AND probability IS NOT NULL),
t AS (SELECT unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[]) AS threshold),
d AS (SELECT k.model_version, t.threshold, k.label,
             CASE WHEN t.threshold = 0.5 THEN k.predicted WHEN k.probability >= t.threshold THEN 1 ELSE 0 END AS dec
      FROM k, t),
c AS (SELECT model_version, threshold,
             count(*) FILTER (WHERE dec = 1 AND label = 1) AS tp, count(*) FILTER (WHERE dec = 1 AND label = 0) AS fp,
             count(*) FILTER (WHERE dec = 0 AND label = 1) AS fn, count(*) FILTER (WHERE dec = 0 AND label = 0) AS tn
      FROM d GROUP BY ALL)
SELECT model_version, threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, fn::BIGINT AS fn, tn::BIGINT AS tn,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN tp + (fp + fn) / 2 = 0 THEN 0.0 ELSE tp / (tp + (fp + fn) / 2) END AS f1,
       (tp + tn) / (tp + fp + fn + tn) AS accuracy
FROM c
"""


def threshold_sweep_by_version(spark: SparkSession, data_dir: str, thresholds=None) -> DataFrame:
    """Confusion counts, precision, recall, F1 and accuracy of each model version at each
    probability threshold. Every row is tested against all thresholds inside the scan stage,
    so the sweep costs one pass and a grouped count."""
    thresholds = SWEEP_THRESHOLDS if thresholds is None else [float(t) for t in thresholds]
    scores = read_table(spark, data_dir, "score_log").where(F.col("label").isNotNull() & F.col("probability").isNotNull())
    swept = scores.select("model_version", "probability", "predicted", "label", F.explode(F.array(*[F.lit(t) for t in thresholds])).alias("threshold"))
    dec = F.when(F.col("threshold") == 0.5, F.col("predicted")).when(F.col("probability") >= F.col("threshold"), 1).otherwise(0)
    counts = E.binary_counts(swept.withColumn("__decision", dec), "label", "__decision", ["model_version", "threshold"])
    return counts.select("model_version", "threshold", "tp", "fp", "fn", "tn", "precision", "recall", "f1", "accuracy")


# Curve areas and label-1 metrics of each model version's stored scores.
SCORE_LOG_EVALUATION_SQL = _curve_sql("model_version") + """,
m AS (SELECT model_version, count(*) AS n, count(*) FILTER (WHERE label = 1) AS positives,
             count(*) FILTER (WHERE predicted = 1 AND label = 1) AS tp, count(*) FILTER (WHERE predicted = 1 AND label = 0) AS fp,
             count(*) FILTER (WHERE predicted = 0 AND label = 1) AS fn, count(*) FILTER (WHERE predicted = label) AS hits
      FROM score_log WHERE label IS NOT NULL AND probability IS NOT NULL GROUP BY ALL)
SELECT m.model_version, m.n::BIGINT AS n, m.positives::BIGINT AS positives, a.auc_roc, a.auc_pr,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN tp + (fp + fn) / 2 = 0 THEN 0.0 ELSE tp / (tp + (fp + fn) / 2) END AS f1,
       hits / n AS accuracy
FROM m JOIN a ON a.model_version = m.model_version
"""


def model_version_evaluation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quality of each model version's stored scores: exact curve areas and label-1 precision,
    recall, F1 and accuracy of its stored decisions; written as a table."""
    scores = read_table(spark, data_dir, "score_log")
    report = E.binary_report(scores, "probability", "label", "predicted", ["model_version"])
    report = report.select("model_version", "n", "positives", "auc_roc", "auc_pr", "precision", "recall", "f1", "accuracy")
    return write_table(report, run_folder(spark, "score_log_evaluation", out_dir))
