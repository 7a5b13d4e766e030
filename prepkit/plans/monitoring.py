"""Churn models in service: monitoring, calibration of their scores, and comparison with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.functions.dates import utc_date
from prepkit.operators.calibration import calibrate, calibration_curve
from prepkit.operators.drift import stability_index
from prepkit.operators.evaluate import area_variances, binary_report
from prepkit.operators.ordered import null_safe_join, small_table
from prepkit.session import run_folder
from prepkit.sources.sinks import write_table
from prepkit.sources.tables import read_table

# Standard errors to both sides of a difference that make a 95% interval.
INTERVAL_ERRORS = 1.959964

# Per model version and month: drift from the version's first month, and quality where labels are known.
SCORE_MONITORING_SQL = """
WITH s AS (SELECT model_version, date_trunc('month', scored_at AT TIME ZONE 'UTC')::DATE AS month, probability AS p, predicted, label
           FROM score_log WHERE NOT isnan(probability)),
f AS (SELECT *, month = min(month) OVER (PARTITION BY model_version) AS begun FROM s),
o AS (SELECT model_version, p, row_number() OVER w AS i, count(*) OVER (PARTITION BY model_version) AS m
      FROM f WHERE begun WINDOW w AS (PARTITION BY model_version ORDER BY p)),
e AS (SELECT DISTINCT model_version, p AS edge FROM o, range(1, 10) k(k) WHERE i = ceil(k * m / 10)),
b AS (SELECT model_version, month, begun, (SELECT count(*) FROM e WHERE e.model_version = f.model_version AND edge < f.p) AS bin, count(*) AS n FROM f GROUP BY ALL),
t AS (SELECT model_version, month, sum(n) AS n FROM b GROUP BY ALL),
a AS (SELECT t.model_version, t.month, t.n, k.bin,
             greatest(coalesce(b.n, 0) / t.n, 0.0001) AS a, greatest(coalesce(c.n, 0) / (SELECT sum(n) FROM b x WHERE x.begun AND x.model_version = t.model_version), 0.0001) AS b
      FROM t CROSS JOIN range(0, 10) k(bin) LEFT JOIN b ON b.model_version = t.model_version AND b.month = t.month AND b.bin = k.bin
      LEFT JOIN b c ON c.model_version = t.model_version AND c.begun AND c.bin = k.bin),
psi AS (SELECT model_version, month, any_value(n) AS n, sum((a - b) * ln(a / b)) AS psi FROM a GROUP BY ALL),
l AS (SELECT model_version, month, p, predicted, label, rank() OVER w + (count(*) OVER (PARTITION BY model_version, month, p) - 1) / 2 AS r
      FROM s WHERE label IS NOT NULL WINDOW w AS (PARTITION BY model_version, month ORDER BY p)),
q AS (SELECT model_version, month, count(*) AS n, count(*) FILTER (WHERE label = 1) AS pos, sum(r) FILTER (WHERE label = 1) AS ranks, avg((p - label) ** 2) AS brier,
             count(*) FILTER (WHERE predicted = 1 AND label = 1) AS tp, count(*) FILTER (WHERE predicted = 1) AS said FROM l GROUP BY ALL)
SELECT psi.model_version, psi.month, psi.n::BIGINT AS n, psi, coalesce(q.n, 0)::BIGINT AS n_labelled,
       CASE WHEN pos > 0 AND pos < q.n THEN (ranks - pos * (pos + 1) / 2) / (pos * (q.n - pos)) END AS auc_roc,
       coalesce(CASE WHEN said > 0 THEN tp / said END, 0.0) AS precision, coalesce(CASE WHEN pos > 0 THEN tp / pos END, 0.0) AS recall, brier
FROM psi LEFT JOIN q ON q.model_version = psi.model_version AND q.month = psi.month
"""


def score_monitoring_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """For every model version and month: how far its scores have drifted from its first month, and how good they
    were where labels are known. A rising ``psi`` warns before labels arrive. Scores without a probability are left out. Writes the table."""
    by = ["model_version", "month"]
    scores = read_table(spark, data_dir, "score_log").where("not isnan(probability)").select(
        "model_version", F.trunc(utc_date(F.col("scored_at")), "month").alias("month"), "probability", "predicted", "label")
    drift = stability_index(scores, "probability", "model_version", "month")
    quality = binary_report(scores, "probability", "label", "predicted", by).select(*by, "auc_roc", "precision", "recall")
    errors = scores.groupBy(*by).agg(F.count("label").alias("n_labelled"), F.avg((F.col("probability") - F.col("label")) ** 2).alias("brier"))
    report = null_safe_join(null_safe_join(drift, errors, by), quality, by)
    return write_table(report.select(
        *by, "n", "psi", "n_labelled", "auc_roc", F.coalesce("precision", F.lit(0.0)).alias("precision"), F.coalesce("recall", F.lit(0.0)).alias("recall"), "brier",
    ), f"{run_folder(spark, 'score_monitoring_report', out_dir)}/report")


# The rising curve by its definition: the highest, over all starts at or before a score, of the lowest mean label up to any end at or after it.
SCORE_CALIBRATION_SQL = """
WITH d AS (SELECT model_version AS v, probability AS p, count(*) AS n, count(*) FILTER (WHERE label = 1) AS pos
           FROM score_log WHERE label IS NOT NULL AND NOT isnan(probability) GROUP BY ALL),
c AS (SELECT *, sum(n) OVER w AS upto, sum(pos) OVER w AS pos_upto FROM d WINDOW w AS (PARTITION BY v ORDER BY p)),
m AS (SELECT b.v, b.p, min((b.pos_upto - a.pos_upto + a.pos) / (b.upto - a.upto + a.n)) OVER (PARTITION BY a.v, a.p ORDER BY b.p DESC) AS least
      FROM c a JOIN c b ON a.v = b.v AND b.p >= a.p),
f AS (SELECT v, p, max(least) AS y FROM m GROUP BY ALL)
SELECT score_id, model_version, probability,
       CASE WHEN isnan(probability) THEN NULL WHEN l.y IS NULL THEN h.y WHEN h.y IS NULL OR h.p = l.p THEN l.y
            ELSE l.y + (h.y - l.y) * (probability - l.p) / (h.p - l.p) END AS calibrated
FROM score_log ASOF LEFT JOIN f l ON l.v = model_version AND probability >= l.p ASOF LEFT JOIN f h ON h.v = model_version AND probability <= h.p
"""


def score_calibration(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every stored churn score as the churn rate observed at such scores of its model, so that scores of different models can be
    compared and multiplied with money. Writes each version's curve, which ``calibration.calibrate`` applies to new scores, and the calibrated scores."""
    folder = run_folder(spark, "score_calibration", out_dir)
    scores = read_table(spark, data_dir, "score_log").select("score_id", "model_version", "probability", "label")
    curve = write_table(calibration_curve(scores, "probability", "label", "model_version"), f"{folder}/curves")
    return write_table(calibrate(scores.drop("label"), curve, "probability", "model_version"), f"{folder}/scores")


# Differences of ROC areas between model versions, with a 95% interval.
MODEL_VERSION_COMPARISON_SQL = f"""
WITH k AS (SELECT model_version AS v, probability AS p, label = 1 AS y FROM score_log WHERE label IS NOT NULL AND NOT isnan(probability)),
s AS (SELECT v, y, CASE WHEN y THEN (count(*) FILTER (WHERE NOT y) OVER below + count(*) FILTER (WHERE NOT y) OVER upto) / 2 / nullif(count(*) FILTER (WHERE NOT y) OVER whole, 0)
                  ELSE 1 - (count(*) FILTER (WHERE y) OVER below + count(*) FILTER (WHERE y) OVER upto) / 2 / nullif(count(*) FILTER (WHERE y) OVER whole, 0) END AS share
      FROM k WINDOW whole AS (PARTITION BY v), upto AS (PARTITION BY v ORDER BY p),
                    below AS (PARTITION BY v ORDER BY p RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP)),
a AS (SELECT v, avg(share) FILTER (WHERE y) AS auc, var_samp(share) FILTER (WHERE y) / count(*) FILTER (WHERE y) + var_samp(share) FILTER (WHERE NOT y) / count(*) FILTER (WHERE NOT y) AS var
      FROM s GROUP BY v)
SELECT a.v AS version_a, b.v AS version_b, a.auc AS auc_a, b.auc AS auc_b, a.auc - b.auc AS difference, sqrt(a.var + b.var) AS std_error,
       a.auc - b.auc - {INTERVAL_ERRORS} * sqrt(a.var + b.var) AS lower, a.auc - b.auc + {INTERVAL_ERRORS} * sqrt(a.var + b.var) AS upper
FROM a JOIN a b ON a.v < b.v
"""


def model_version_comparison(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """For every two churn models in service, the difference of their ROC areas with a 95% interval: if it holds no 0, one
    ranks customers better than the other beyond chance. Writes the table."""
    scores = read_table(spark, data_dir, "score_log").where("not isnan(probability)").select("model_version", "probability", "label")
    areas = small_table(area_variances(scores, "probability", "label", "model_version"), label="areas")
    a, b = (areas.select(*[F.col(c).alias(f"{name}_{side}") for c, name in (("model_version", "version"), ("auc_roc", "auc"), ("variance", "variance"))]) for side in "ab")
    difference, error = F.col("auc_a") - F.col("auc_b"), F.sqrt(F.col("variance_a") + F.col("variance_b"))
    return write_table(a.join(b, F.col("version_a") < F.col("version_b")).select(
        "version_a", "version_b", "auc_a", "auc_b", difference.alias("difference"), error.alias("std_error"),
        (difference - INTERVAL_ERRORS * error).alias("lower"), (difference + INTERVAL_ERRORS * error).alias("upper"),
    ), f"{run_folder(spark, 'model_version_comparison', out_dir)}/comparison")
