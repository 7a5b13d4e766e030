"""Streaming jobs over payments and scores arriving as Parquet files.

Each job reads its source with the declared schema, keeps progress (and aggregate state) in a
checkpoint folder and writes to a table. The row-wise job writes every micro-batch to its own
folder, replacing any earlier attempt of the same batch, so a restart neither loses nor
repeats rows. Aggregating jobs keep running totals in the state store and write the whole small
result again after each micro-batch (complete mode), each time to a new folder, so readers always
find a finished one (:func:`read_latest`) and a restart from the checkpoint ends with the same final rows. Late rows are
ordinary rows: no watermark drops anything.

The ``run_*`` functions start a query and return it; the job functions with signature
``(spark, data_dir)`` process everything available once (``availableNow``) and return the
resulting table.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from prepkit.functions.missing import is_missing
from prepkit.operators.evaluate import areas_from_counts
from prepkit.operators.ordered import work_table
from prepkit.plans.features import payment_feature_table
from prepkit.session import run_folder
from prepkit.sources.tables import SCHEMAS, read_table, table_path


def read_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``table`` as a stream of the Parquet files at ``path``, with its declared schema.

    ``path`` is a folder that receives the table's files. A table stored as a single file is
    read from its folder with a file-name filter, since a stream source must watch a folder.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_payment_enrichment(payments: DataFrame, accounts: DataFrame, sink: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Append per-payment features (see ``payment_feature_table``) to the Parquet table ``sink``.

    Each micro-batch is enriched as a batch DataFrame, so the accounts lookup gets the same
    hot-key handling as the batch job. It is written to its own folder ``batch=<id>`` with
    overwrite, so a micro-batch replayed after a failure replaces its earlier attempt and no
    row is lost or repeated. Read the table with :func:`read_feature_table`. The accounts are prepared
    once, when the stream starts.
    """
    accounts = work_table(accounts.select("account_id", "birth_date"), "account-birthdays")

    def write(batch: DataFrame, epoch: int):
        batch = batch.persist()
        try:
            payment_feature_table(batch, accounts).write.mode("overwrite").parquet(f"{sink}/batch={epoch}")
        finally:
            batch.unpersist()

    writer = payments.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


FEATURE_SCHEMA = "payment_id bigint, digit_ratio double, punct_ratio double, weeks array<int>"


def read_feature_table(spark: SparkSession, sink: str) -> DataFrame:
    """The feature table written by :func:`run_payment_enrichment` (empty before any batch)."""
    try:
        return spark.read.schema(FEATURE_SCHEMA + ", batch bigint").parquet(sink).drop("batch")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], FEATURE_SCHEMA)


def read_latest(spark: SparkSession, sink: str) -> DataFrame:
    """The latest result of an aggregating job that writes to ``sink``. Folders of earlier batches are no longer needed."""
    results = spark.read.parquet(sink)
    return results.where(F.col("batch") == F.lit(results.agg(F.max("batch")).head()[0])).drop("batch")


def _write_each_batch(result: DataFrame, sink: str, checkpoint: str, finish, available_now: bool) -> StreamingQuery:
    def write(batch: DataFrame, epoch: int):
        finish(batch).write.mode("overwrite").parquet(f"{sink}/batch={epoch}")

    writer = result.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def outlier_counts(payments: DataFrame, low_fence: float | None, high_fence: float | None) -> DataFrame:
    """Running counts of rows, missing amounts and amounts strictly outside the fences; nothing
    lies beyond a fence that is None."""
    missing = is_missing(payments, "amount")
    amount = F.col("amount")
    return payments.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(missing).alias("n_missing"),
        F.count_if(~missing & (amount < F.lit(low_fence).cast("double"))).alias("n_low"),
        F.count_if(~missing & (amount > F.lit(high_fence).cast("double"))).alias("n_high"),
    )


def _outlier_shares(batch: DataFrame) -> DataFrame:
    return batch.select(
        *[F.col(c).cast("long").alias(c) for c in ("n_rows", "n_missing", "n_low", "n_high")],
        F.try_divide(F.col("n_low") * 100.0, F.col("n_rows")).alias("pct_low"),
        F.try_divide(F.col("n_high") * 100.0, F.col("n_rows")).alias("pct_high"),
    )


def run_amount_outlier_monitor(payments: DataFrame, low_fence: float, high_fence: float, sink: str,
                               checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``(n_rows, n_missing, n_low, n_high, pct_low, pct_high)`` up to date in ``sink``."""
    return _write_each_batch(outlier_counts(payments, low_fence, high_fence), sink, checkpoint, _outlier_shares, available_now)


def missing_counts(df: DataFrame) -> DataFrame:
    """Running count of rows and of missing values in every column (one aggregate row)."""
    return df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(is_missing(df, c)).alias(f"__m{i}") for i, c in enumerate(df.columns)],
    )


def _profile_rows(columns):
    def finish(batch: DataFrame) -> DataFrame:
        rows = batch.select(
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(c).alias("column_name"),
                            F.lit(i).alias("position"),
                            F.col(f"__m{i}").cast("long").alias("n_missing"),
                            F.col("__rows").cast("long").alias("n_rows"),
                        )
                        for i, c in enumerate(columns)
                    ]
                )
            )
        ).withColumn("fraction", F.try_divide(F.col("n_missing").cast("double"), F.col("n_rows")))
        # One row per column: this window sorts a handful of rows.
        order = Window.orderBy(F.col("fraction").desc_nulls_last(), "position")
        return rows.select("column_name", "n_missing", "n_rows", "fraction", F.row_number().over(order).cast("int").alias("rank"))

    return finish


def run_null_profile(df: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the missing-value profile of every column of ``df`` up to date in ``sink``."""
    return _write_each_batch(missing_counts(df), sink, checkpoint, _profile_rows(df.columns), available_now)


def confusion_counts(scores: DataFrame) -> DataFrame:
    """Running tp, fp, fn, tn of stored decisions per model version; rows without a label skipped."""
    dec, lab = F.col("predicted"), F.col("label")
    return scores.where(lab.isNotNull()).groupBy("model_version").agg(
        F.count_if((dec == 1) & (lab == 1)).alias("tp"),
        F.count_if((dec == 1) & (lab == 0)).alias("fp"),
        F.count_if((dec == 0) & (lab == 1)).alias("fn"),
        F.count_if((dec == 0) & (lab == 0)).alias("tn"),
    )


def _long_counts(batch: DataFrame) -> DataFrame:
    return batch.select("model_version", *[F.col(c).cast("long").alias(c) for c in ("tp", "fp", "fn", "tn")])


def run_confusion_counts(scores: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep per-version confusion counts of stored decisions up to date in ``sink``."""
    return _write_each_batch(confusion_counts(scores), sink, checkpoint, _long_counts, available_now)


def score_counts(scores: DataFrame) -> DataFrame:
    """Running counts of labels per model version and distinct probability; rows without one or the other are skipped."""
    known = scores.where(F.col("label").isNotNull() & F.col("probability").isNotNull() & ~F.isnan("probability"))
    return known.groupBy("model_version", F.col("probability").alias("score")).agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") != 1).alias("neg"))


def run_curve_areas(scores: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``(model_version, n, positives, auc_roc, auc_pr)`` up to date in ``sink``, exactly.

    The state holds one row for each version and distinct probability, not for each score, so it stops growing once the
    possible values have been seen. Any coarser state would err without bound for some distribution or order of arrival."""
    return _write_each_batch(score_counts(scores), sink, checkpoint, lambda counts: areas_from_counts(work_table(counts, "score-counts"), ["model_version"], once=True), available_now)


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_payment_features(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Payment features computed over payments read as a stream, appended to a feature table.

    ``max_files_per_trigger`` bounds how many newly arrived files one micro-batch takes."""
    folder = run_folder(spark, "stream_payment_enrichment", out_dir)
    payments = read_stream(spark, table_path(data_dir, "payments"), "payments", max_files_per_trigger)
    accounts = read_table(spark, data_dir, "accounts")
    _finish(run_payment_enrichment(payments, accounts, f"{folder}/features", f"{folder}/checkpoint"))
    return read_feature_table(spark, f"{folder}/features")


def stream_amount_outliers(spark: SparkSession, data_dir: str, low_fence: float | None = None,
                           high_fence: float | None = None, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Running counts of payment amounts outside Tukey fences over payments read as a stream.

    Without fences given, they are the exact k = 1.5 fences of the stored payment amounts.
    """
    if low_fence is None or high_fence is None:
        from prepkit.operators.profile import outlier_report

        fences = outlier_report(read_table(spark, data_dir, "payments"), ["amount"], k=1.5, rel_error=0).head()
        low_fence = fences["low_fence"] if low_fence is None else low_fence
        high_fence = fences["high_fence"] if high_fence is None else high_fence
    folder = run_folder(spark, "stream_amount_outlier_monitor", out_dir)
    payments = read_stream(spark, table_path(data_dir, "payments"), "payments", max_files_per_trigger)
    _finish(run_amount_outlier_monitor(payments, low_fence, high_fence, f"{folder}/counts", f"{folder}/checkpoint"))
    return read_latest(spark, f"{folder}/counts")


def stream_payment_null_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Missing-value profile of every payments column over payments read as a stream."""
    folder = run_folder(spark, "stream_null_profile", out_dir)
    payments = read_stream(spark, table_path(data_dir, "payments"), "payments", max_files_per_trigger)
    _finish(run_null_profile(payments, f"{folder}/profile", f"{folder}/checkpoint"))
    return read_latest(spark, f"{folder}/profile")


def stream_score_confusion_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-version confusion counts of stored decisions over score_log read as a stream."""
    folder = run_folder(spark, "stream_confusion_counts", out_dir)
    scores = read_stream(spark, table_path(data_dir, "score_log"), "score_log", max_files_per_trigger)
    _finish(run_confusion_counts(scores, f"{folder}/counts", f"{folder}/checkpoint"))
    return read_latest(spark, f"{folder}/counts")


def stream_score_curve_areas(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """ROC and precision-recall areas of every churn model in service over score_log read as a stream."""
    folder = run_folder(spark, "stream_curve_areas", out_dir)
    scores = read_stream(spark, table_path(data_dir, "score_log"), "score_log", max_files_per_trigger)
    _finish(run_curve_areas(scores, f"{folder}/areas", f"{folder}/checkpoint"))
    return read_latest(spark, f"{folder}/areas")
