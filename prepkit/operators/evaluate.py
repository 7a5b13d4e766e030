"""Classifier evaluation as aggregates: thresholds, confusion counts, label metrics, curve areas.

Everything is computed where the scored rows live. Confusion counts are one grouped count;
curve areas come from running totals over distinct scores (see ``prepkit.operators.ordered``),
so neither the rows nor the sorted scores ever gather in the driver or in one task.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepkit.functions.vectors import probability_of
from prepkit.operators.ordered import null_safe_join, running_totals, small_table, work_table


def class_one_score(df: DataFrame, col: str) -> Column:
    """The class-1 score of ``col``: element 1 of an MLlib probability vector, or the value."""
    if isinstance(df.schema[col].dataType, VectorUDT):
        return probability_of(F.col(col), 1)
    return F.col(col).cast("double")


def decision(df: DataFrame, prob_col: str = "probability", threshold: float = 0.5, prediction_col: str | None = "prediction") -> Column:
    """0/1 decision: 1 when the class-1 probability >= ``threshold`` (compared in double).

    At threshold 0.5 the model's own ``prediction_col`` is returned unchanged, which also
    serves models without probabilities. A NULL probability gives NULL.
    """
    if threshold == 0.5 and prediction_col is not None:
        return F.col(prediction_col).cast("int")
    p = class_one_score(df, prob_col)
    return F.when(p.isNull(), F.lit(None).cast("int")).when(p >= F.lit(float(threshold)), 1).otherwise(0)


def apply_threshold(df: DataFrame, prob_col: str = "probability", threshold: float = 0.5,
                    prediction_col: str | None = "prediction", out_col: str = "decision") -> DataFrame:
    """Add the 0/1 ``decision`` column (see :func:`decision`)."""
    return df.withColumn(out_col, decision(df, prob_col, threshold, prediction_col))


def label_metrics(df: DataFrame, label_col: str, pred_col: str, label=None) -> DataFrame:
    """One-against-the-rest precision, recall and F1 for every value seen in either column.

    Rows with a NULL label or prediction are skipped. precision = TP/(TP+FP), 0 when the value
    is never predicted; recall = TP/(TP+FN), 0 when it never occurs as label;
    f1 = TP/(TP + (FP+FN)/2), 0 when that is 0. ``label`` restricts the output to one value.
    Output ``(label, tp, fp, fn, precision, recall, f1)``.
    """
    kept = df.where(F.col(label_col).isNotNull() & F.col(pred_col).isNotNull())
    pairs = kept.groupBy(F.col(label_col).alias("__l"), F.col(pred_col).alias("__p")).agg(F.count(F.lit(1)).alias("__n"))
    # Each (label, prediction) count contributes to the label's and the prediction's totals.
    sides = pairs.select(
        F.inline(
            F.array(
                F.struct(F.col("__l").alias("label"), F.lit(0).alias("__side"), F.col("__n").alias("__n"), (F.col("__l") == F.col("__p")).alias("__hit")),
                F.struct(F.col("__p").alias("label"), F.lit(1).alias("__side"), F.col("__n").alias("__n"), (F.col("__l") == F.col("__p")).alias("__hit")),
            )
        )
    )
    totals = sides.groupBy("label").agg(
        F.sum(F.when((F.col("__side") == 0) & F.col("__hit"), F.col("__n")).otherwise(0)).alias("tp"),
        F.sum(F.when(F.col("__side") == 0, F.col("__n")).otherwise(0)).alias("__actual"),
        F.sum(F.when(F.col("__side") == 1, F.col("__n")).otherwise(0)).alias("__predicted"),
    )
    if label is not None:
        totals = totals.where(F.col("label") == F.lit(label))
    tp = F.col("tp")
    fp = F.col("__predicted") - tp
    fn = F.col("__actual") - tp
    return totals.select(
        "label",
        tp.cast("long").alias("tp"),
        fp.cast("long").alias("fp"),
        fn.cast("long").alias("fn"),
        F.coalesce(F.try_divide(tp.cast("double"), F.col("__predicted")), F.lit(0.0)).alias("precision"),
        F.coalesce(F.try_divide(tp.cast("double"), F.col("__actual")), F.lit(0.0)).alias("recall"),
        F.coalesce(F.try_divide(tp.cast("double"), tp + (fp + fn) / 2.0), F.lit(0.0)).alias("f1"),
    )


def accuracy(df: DataFrame, label_col: str, pred_col: str, group_cols=()) -> DataFrame:
    """Share of rows whose prediction equals the label, any number of classes.

    Rows with a NULL label or prediction are skipped. Output ``(group..., n, accuracy)``;
    accuracy is NULL when n is 0.
    """
    kept = df.where(F.col(label_col).isNotNull() & F.col(pred_col).isNotNull())
    return kept.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col(label_col) == F.col(pred_col)).cast("double")).alias("accuracy"),
    )


def confusion_matrix(df: DataFrame, label_col: str, pred_col: str) -> DataFrame:
    """``(actual, predicted, n)`` for every pair that occurs; NULL rows skipped."""
    kept = df.where(F.col(label_col).isNotNull() & F.col(pred_col).isNotNull())
    return kept.groupBy(F.col(label_col).alias("actual"), F.col(pred_col).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )


def binary_counts(df: DataFrame, label_col: str, decision_col: str, group_cols=()) -> DataFrame:
    """tp, fp, fn, tn for label 1 against a 0/1 decision, with precision, recall, f1, accuracy."""
    lab, dec = F.col(label_col), F.col(decision_col)
    counts = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((dec == 1) & (lab == 1)).alias("tp"),
        F.count_if((dec == 1) & (lab == 0)).alias("fp"),
        F.count_if((dec == 0) & (lab == 1)).alias("fn"),
        F.count_if((dec == 0) & (lab == 0)).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return counts.select(
        *group_cols,
        "n",
        *[F.col(c).cast("long").alias(c) for c in ("tp", "fp", "fn", "tn")],
        F.coalesce(F.try_divide(tp.cast("double"), tp + fp), F.lit(0.0)).alias("precision"),
        F.coalesce(F.try_divide(tp.cast("double"), tp + fn), F.lit(0.0)).alias("recall"),
        F.coalesce(F.try_divide(tp.cast("double"), tp + (fp + fn) / 2.0), F.lit(0.0)).alias("f1"),
        F.try_divide((tp + tn).cast("double"), tp + fp + fn + tn).alias("accuracy"),
    )


def _curve_areas(points: DataFrame, group_cols, materialized: bool = False) -> DataFrame:
    """ROC and PR trapezoid areas from per-cut-off (pos, neg) counts in descending score order.

    Each cut-off's contribution needs only its own counts and the running totals before it:
    ROC adds neg * (tp_before + pos / 2), PR adds (pos / P) * (precision_before + precision) / 2,
    where the curve starts at recall 0 with the first cut-off's precision. ``materialized`` points were just read from storage.
    """
    cum = running_totals(points, "score", ["pos", "neg"], group_cols, descending=True, materialized=materialized)
    tp, fp = F.col("cum_pos").cast("double"), F.col("cum_neg").cast("double")
    tp0, fp0 = tp - F.col("pos"), fp - F.col("neg")
    prec = tp / (tp + fp)
    prec0 = F.when(tp0 + fp0 == 0, prec).otherwise(tp0 / (tp0 + fp0))
    P, N = F.col("total_pos").cast("double"), F.col("total_neg").cast("double")
    terms = cum.select(
        *group_cols,
        "total_pos",
        "total_neg",
        (F.col("neg") * (tp0 + F.col("pos") / 2.0)).alias("__roc"),
        F.when(F.col("pos") > 0, F.col("pos") * (prec0 + prec) / 2.0).otherwise(0.0).alias("__pr"),
    )
    return terms.groupBy(*group_cols).agg(
        F.try_divide(F.sum("__roc"), F.first("total_pos").cast("double") * F.first("total_neg").cast("double")).alias("__auc_roc"),
        F.sum("__pr").alias("__pr_sum"),
        F.first("total_pos").alias("__P"),
        F.first("total_neg").alias("__N"),
    ).select(
        *group_cols,
        F.when((F.col("__P") > 0) & (F.col("__N") > 0), F.col("__auc_roc")).alias("auc_roc"),
        F.try_divide(F.col("__pr_sum"), F.col("__P").cast("double")).alias("auc_pr"),
    )


def score_decision_counts(df: DataFrame, score_col: str, label_col: str, decision_col: str | None = None,
                          group_cols=()) -> DataFrame:
    """Positive and negative counts per group, distinct score and decision, written once.

    Rows with a NULL score or label are skipped. Curve areas, row counts and confusion counts
    all follow from this table, so the scored rows are read (and a model applied) once.
    """
    kept = df.where(F.col(score_col).isNotNull() & F.col(label_col).isNotNull())
    dec = F.col(decision_col).cast("int") if decision_col else F.lit(None).cast("int")
    counts = kept.groupBy(*group_cols, F.col(score_col).cast("double").alias("score"), dec.alias("decision")).agg(
        F.count_if(F.col(label_col) == 1).alias("pos"),
        F.count_if(F.col(label_col) != 1).alias("neg"),
    )
    return work_table(counts, "score-counts")


def areas_from_counts(counts: DataFrame, group_cols=(), num_bins: int = 0, once: bool = False) -> DataFrame:
    """``(group..., n, positives, auc_roc, auc_pr)`` from a :func:`score_decision_counts` table.

    If every score stands in it ``once``, without decisions, it is used as written; otherwise it is summed by score first."""
    group_cols = list(group_cols)
    points = counts.select(*group_cols, "score", "pos", "neg")
    if not once:
        points = points.groupBy(*group_cols, "score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    if num_bins > 0:
        ranks = running_totals(points.withColumn("__one", F.lit(1)), "score", ["__one"], group_cols, descending=True, materialized=once)
        grouping = F.ceil(F.col("total___one") / F.lit(num_bins))
        chunk = F.floor((F.col("cum___one") - 1) / grouping)
        points = ranks.groupBy(*group_cols, chunk.alias("__chunk")).agg(
            F.min("score").alias("score"), F.sum("pos").alias("pos"), F.sum("neg").alias("neg")
        ).drop("__chunk")
    areas = _curve_areas(points, group_cols, once and num_bins == 0)
    sizes = counts.groupBy(*group_cols).agg(
        F.coalesce(F.sum("pos") + F.sum("neg"), F.lit(0)).alias("n"), F.sum("pos").cast("long").alias("positives")
    )
    out = null_safe_join(sizes, small_table(areas, label="curve-areas"), group_cols, "left")
    return out.select(*group_cols, F.col("n").cast("long").alias("n"), "positives", "auc_roc", "auc_pr")


def confusion_from_counts(counts: DataFrame, group_cols=()) -> DataFrame:
    """tp, fp, fn, tn for label 1 with precision, recall, f1 and accuracy, from a
    :func:`score_decision_counts` table (rows with a NULL decision are not counted)."""
    dec = F.col("decision")
    agg = counts.groupBy(*group_cols).agg(
        F.sum(F.when(dec == 1, F.col("pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(dec == 1, F.col("neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(dec == 0, F.col("pos")).otherwise(0)).alias("fn"),
        F.sum(F.when(dec == 0, F.col("neg")).otherwise(0)).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return agg.select(
        *group_cols,
        *[F.col(c).cast("long").alias(c) for c in ("tp", "fp", "fn", "tn")],
        F.coalesce(F.try_divide(tp.cast("double"), tp + fp), F.lit(0.0)).alias("precision"),
        F.coalesce(F.try_divide(tp.cast("double"), tp + fn), F.lit(0.0)).alias("recall"),
        F.coalesce(F.try_divide(tp.cast("double"), tp + (fp + fn) / 2.0), F.lit(0.0)).alias("f1"),
        F.try_divide((tp + tn).cast("double"), tp + fp + fn + tn).alias("accuracy"),
    )


def curve_areas(df: DataFrame, score_col: str, label_col: str, group_cols=(), num_bins: int = 0) -> DataFrame:
    """Exact (``num_bins=0``) or down-sampled areas under the ROC and precision-recall curves.

    Label 1 is positive. Equal scores form one step. ``auc_roc`` is NULL when only one class is
    present and ``auc_pr`` when there is no positive. With ``num_bins`` > 0, consecutive distinct
    scores are merged into at most that many groups, each taking its lowest score. Output
    ``(group..., n, positives, auc_roc, auc_pr)``.
    """
    counts = score_decision_counts(df, score_col, label_col, None, group_cols)
    return areas_from_counts(counts, group_cols, num_bins, once=True)


def binary_report(df: DataFrame, score_col: str, label_col: str, decision_col: str, group_cols=(), num_bins: int = 0) -> DataFrame:
    """Curve areas and label-1 confusion metrics per group, rows with NULL score or label skipped.

    One pass over the scored rows builds per-(group, score, decision) counts; everything else
    is computed from them. Output ``(group..., n, positives, auc_roc, auc_pr, tp, fp, fn, tn,
    precision, recall, f1, accuracy)``.
    """
    group_cols = list(group_cols)
    counts = score_decision_counts(df, score_col, label_col, decision_col, group_cols)
    areas = areas_from_counts(counts, group_cols, num_bins)
    return null_safe_join(areas, confusion_from_counts(counts, group_cols), group_cols, "left")


def area_variances(df: DataFrame, score_col: str, label_col: str, group: str) -> DataFrame:
    """``(group, auc_roc, variance)``: each group's area under the ROC curve and how much it would vary between samples.

    A row's share is the fraction of the other class's rows that it is ranked rightly against, equal scores counting one half.
    The shares' mean is the area, and the sample variances of both classes' shares, each divided by its number of rows, add up to the
    area's variance. An area needs both classes and a variance two rows of each, else it is NULL. Rows with a NULL score or label are skipped.
    """
    points = score_decision_counts(df, score_col, label_col, None, [group])
    cum = running_totals(points, "score", ["pos", "neg"], [group], materialized=True)
    pos, neg, positives, negatives = (F.col(c) for c in ("pos", "neg", "total_pos", "total_neg"))
    shares = work_table(cum.select(
        group, "pos", "neg", F.try_divide(F.col("cum_neg") - neg / 2, negatives).alias("of_pos"), F.try_divide(positives - F.col("cum_pos") + pos / 2, positives).alias("of_neg")), "shares")
    areas = shares.groupBy(group).agg(F.try_divide(F.sum(F.col("of_pos") * pos), F.sum("pos")).alias("auc_roc"))

    def spread(share: str, n) -> Column:
        rows = F.sum(n)
        return F.when(rows > 1, F.sum(n * (F.col(share) - F.col("auc_roc")) ** 2) / (F.greatest(rows, F.lit(2)) - 1) / rows)

    centred = null_safe_join(shares, small_table(areas, label="areas"), [group])
    return centred.groupBy(group).agg(F.first("auc_roc").alias("auc_roc"), (spread("of_pos", pos) + spread("of_neg", neg)).alias("variance"))
