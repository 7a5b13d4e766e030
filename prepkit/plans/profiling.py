"""Profiling jobs: missing values, summary statistics, outliers, densities and correlations of
the account and payment tables.

Each job has the signature ``(spark, data_dir)``. Where a job's result is fully determined,
a DuckDB statement over the same tables (as views named after them) states it independently;
the tests compare both.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prepkit.functions.vectors import sparse_to_dense
from prepkit.operators import correlation as C
from prepkit.operators import profile as P
from prepkit.operators.joins import lookup_join
from prepkit.operators.ordered import work_table
from prepkit.plans.common import ACCOUNT_CORRELATED, ACCOUNT_MONEY, ACCOUNT_NUMERIC
from prepkit.session import run_folder
from prepkit.sources.sinks import write_table
from prepkit.sources.tables import SCHEMAS, read_table

PAYMENT_NUMERIC = ["payment_id", "account_id", "merchant_id", "amount"]


def _missing_sql(table: str) -> str:
    """DuckDB text counting missing values of every column of ``table``, one row per column."""
    parts = []
    for pos, field in enumerate(SCHEMAS[table].fields):
        name = field.name
        test = f"{name} IS NULL OR isnan({name})" if isinstance(field.dataType, T.DoubleType) else f"{name} IS NULL"
        parts.append(
            f"SELECT '{name}' AS column_name, {pos} AS position, "
            f"count(*) FILTER (WHERE {test}) AS n_missing, count(*) AS n_rows FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


# Missing share of every accounts column, highest first, ties in table order.
NULL_PROFILE_SQL = f"""
WITH c AS ({_missing_sql('accounts')})
SELECT column_name, n_missing::BIGINT AS n_missing, n_rows::BIGINT AS n_rows,
       CASE WHEN n_rows = 0 THEN NULL ELSE n_missing / n_rows END AS fraction,
       (row_number() OVER (ORDER BY CASE WHEN n_rows = 0 THEN NULL ELSE n_missing / n_rows END DESC NULLS LAST, position))::INT AS rank
FROM c
"""


def accounts_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing values in every accounts column, highest first."""
    return P.null_profile(read_table(spark, data_dir, "accounts"))


def accounts_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min, approximate quartiles (1% rank error) and max of the
    numeric account columns, in one aggregate pass."""
    return P.summary_stats(read_table(spark, data_dir, "accounts"), ACCOUNT_NUMERIC, rel_error=0.01)


# Exact summary of payment amounts; quartiles are observed values at sorted position ceil(q*n).
SUMMARY_STATS_EXACT_SQL = """
WITH v AS (SELECT CASE WHEN isnan(amount) THEN NULL ELSE amount END AS v FROM payments)
SELECT 'amount' AS column_name, count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS stddev,
       min(v) AS min, quantile_disc(v, 0.25) AS q1, quantile_disc(v, 0.5) AS median,
       quantile_disc(v, 0.75) AS q3, max(v) AS max
FROM v
"""


def payment_amount_summary_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count, mean, sample stddev, min, quartiles and max of payment amounts."""
    return P.summary_stats(read_table(spark, data_dir, "payments"), ["amount"], rel_error=0)


def _outlier_sql(table: str, cols, group: str | None = None) -> str:
    key = f"{group}, " if group else ""
    parts = []
    for c in cols:
        parts.append(
            f"SELECT {key}'{c}' AS column_name, CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS v FROM {table}"
        )
    long = "\nUNION ALL\n".join(parts)
    on = f"q.{group} IS NOT DISTINCT FROM l.{group} AND " if group else ""
    return f"""
WITH l AS ({long}),
q AS (SELECT {key}column_name, quantile_disc(v, 0.25) AS q1, quantile_disc(v, 0.5) AS median,
             quantile_disc(v, 0.75) AS q3 FROM l WHERE v IS NOT NULL GROUP BY ALL),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence FROM q),
c AS (SELECT {', '.join('l.' + x for x in ([group] if group else []) + ['column_name'])},
             count(*) AS n_rows, count(*) FILTER (WHERE l.v < f.low_fence) AS n_low,
             count(*) FILTER (WHERE l.v > f.high_fence) AS n_high
      FROM l LEFT JOIN f ON {on.replace('q.', 'f.')}f.column_name = l.column_name GROUP BY ALL)
SELECT {', '.join('c.' + x for x in ([group] if group else []))}{', ' if group else ''}c.column_name, c.n_rows::BIGINT AS n_rows,
       f.q1, f.median, f.q3, f.low_fence, f.high_fence,
       c.n_low::BIGINT AS n_low, c.n_high::BIGINT AS n_high,
       100.0 * c.n_low / c.n_rows AS pct_low, 100.0 * c.n_high / c.n_rows AS pct_high
FROM c LEFT JOIN f ON {on.replace('q.', 'f.').replace('l.', 'c.')}f.column_name = c.column_name
"""


# Exact quartiles, Tukey fences (k = 1.5) and outlier counts of the account money columns.
OUTLIER_REPORT_EXACT_SQL = f"""
SELECT column_name, q1, median, q3, low_fence, high_fence, n_low, n_high, pct_low, pct_high
FROM ({_outlier_sql('accounts', ACCOUNT_MONEY)})
"""


def accounts_money_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles, Tukey fences and low/high outlier counts of the account money columns."""
    out = P.outlier_report(read_table(spark, data_dir, "accounts"), ACCOUNT_MONEY, k=1.5, rel_error=0)
    return out.select("column_name", "q1", "median", "q3", "low_fence", "high_fence", "n_low", "n_high", "pct_low", "pct_high")


# Exact quartiles, fences and outlier counts of payment amounts within each channel as stored.
CHANNEL_OUTLIER_REPORT_SQL = f"""
SELECT channel, n_rows, q1, median, q3, low_fence, high_fence, n_low, n_high, pct_low, pct_high
FROM ({_outlier_sql('payments', ['amount'], 'channel')})
"""


def channel_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles, Tukey fences and outlier counts of payment amounts per channel.

    Channels are grouped as stored (case and spaces matter; NULL is a group). The quartiles
    come from per-(channel, amount) counts, so a channel holding most payments is still spread
    over many tasks.
    """
    out = P.outlier_report(read_table(spark, data_dir, "payments"), ["amount"], k=1.5, rel_error=0, group_cols=["channel"])
    return out.select("channel", "n_rows", "q1", "median", "q3", "low_fence", "high_fence", "n_low", "n_high", "pct_low", "pct_high")


def payment_amount_mean_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentile interval (95%) of the mean payment amount from 50 subsamples of 10%.

    Every row is drawn for itself, so the copies of a payment delivered twice are independent.
    """
    out = P.bootstrap_mean_ci(read_table(spark, data_dir, "payments"), "amount",
                              fraction=0.1, samples=50, confidence=0.95, seed=0)
    return out.select("lower", "mean", "upper")


def segment_income_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subsampled mean-income interval within each customer segment (NULL a segment)."""
    return P.bootstrap_mean_ci(read_table(spark, data_dir, "accounts"), "income", key="account_id",
                               fraction=0.1, samples=50, confidence=0.95, seed=0, group_cols=["segment"])


# Ten equal-width bins over [min, max] of payment amounts, the last bin closed, unit area.
DENSITY_HISTOGRAM_SQL = """
WITH v AS (SELECT amount AS v FROM payments WHERE amount IS NOT NULL AND NOT isnan(amount)),
s AS (SELECT count(*) AS n,
             CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v),
w AS (SELECT n, lo, hi, (hi - lo) / 10 AS width FROM s),
b AS (SELECT least(floor((v.v - w.lo) / w.width) + 1, 10)::INT AS bin, count(*) AS n FROM v, w GROUP BY 1),
g AS (SELECT unnest(range(1, 11))::INT AS bin)
SELECT g.bin, w.lo + (g.bin - 1) * w.width AS lo,
       CASE WHEN g.bin = 10 THEN w.hi ELSE w.lo + g.bin * w.width END AS hi,
       coalesce(b.n, 0)::BIGINT AS n, coalesce(b.n, 0) / (w.n * w.width) AS density
FROM g CROSS JOIN w LEFT JOIN b ON b.bin = g.bin
"""


def payment_amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histogram (10 bins) of payment amounts scaled to unit area."""
    return P.density_histogram(read_table(spark, data_dir, "payments"), "amount", bins=10)


def _density_sql(table: str, col: str, group: str | None) -> str:
    key = f"{group}, " if group else ""
    join = f" ON s.{group} IS NOT DISTINCT FROM v.{group}" if group else " ON TRUE"
    return f"""
WITH v AS (SELECT {key}{col} AS v FROM {table} WHERE {col} IS NOT NULL AND NOT isnan({col})),
s AS (SELECT {key}count(*) AS n, min(v) AS lo, max(v) AS hi,
             stddev_samp(v) * pow(count(*), -0.2) AS h FROM v GROUP BY ALL),
g AS (SELECT s.*, p.point, s.lo - 3 * s.h + (p.point - 1) * (s.hi - s.lo + 6 * s.h) / 99 AS x
      FROM s, (SELECT unnest(range(1, 101)) AS point) p WHERE s.h IS NOT NULL AND s.h > 0)
SELECT {', '.join('g.' + x for x in ([group] if group else []))}{', ' if group else ''}g.point::INT AS point, g.x,
       sum(exp(-0.5 * ((g.x - v.v) / g.h) * ((g.x - v.v) / g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN v{join.replace('s.', 'g.')}
GROUP BY {', '.join('g.' + x for x in ([group] if group else []))}{', ' if group else ''}g.point, g.x, g.n, g.h
"""


# Gaussian kernel density of account income on 100 points, Scott's bandwidth.
KERNEL_DENSITY_SQL = _density_sql("accounts", "income", None)


def accounts_income_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density curve of account income on an even grid of 100 points."""
    return P.kernel_density(read_table(spark, data_dir, "accounts"), "income", points=100)


# The same density curve per customer segment (NULL a segment of its own).
SEGMENT_INCOME_DENSITY_SQL = _density_sql("accounts", "income", "segment")


def segment_income_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density curve of account income per customer segment."""
    return P.kernel_density(read_table(spark, data_dir, "accounts"), "income", points=100, group_cols=["segment"])


def income_profile_cropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary, histogram and density of account income with display range [0, 200000].

    The display range only adds the two 'range' rows; bins and grid span the whole data.
    """
    return P.distribution_profile(read_table(spark, data_dir, "accounts"), "income", x_min=0.0, x_max=200000.0)


def payment_amount_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Summary, histogram, density and 95% subsampled mean interval of payment amounts, as the
    long table behind a distribution plot, written as a table."""
    payments = read_table(spark, data_dir, "payments")
    profile = P.distribution_profile(payments, "amount", confidence=0.95)
    return write_table(profile, run_folder(spark, "payment_amount_profile", out_dir))


def _corr_sql(table: str, cols, ranked: bool) -> str:
    complete = " AND ".join(
        f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c in ACCOUNT_MONEY else "") for c in cols
    )
    if ranked:
        inner = ", ".join(f"rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2.0 AS {c}" for c in cols)
    else:
        inner = ", ".join(f"{c}::DOUBLE AS {c}" for c in cols)
    pairs = "\nUNION ALL\n".join(
        f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, "
        f"CASE WHEN stddev_samp({a}) = 0 OR stddev_samp({b}) = 0 THEN NULL ELSE corr({a}, {b}) END AS corr FROM r"
        for a in cols
        for b in cols
    )
    return f"WITH r AS (SELECT {inner} FROM {table} WHERE {complete})\n{pairs}"


# Pearson correlation of every ordered pair of numeric account columns (complete rows).
CORRELATION_PEARSON_SQL = _corr_sql("accounts", ACCOUNT_CORRELATED, ranked=False)
# Spearman correlation: Pearson on average ranks.
CORRELATION_SPEARMAN_SQL = _corr_sql("accounts", ACCOUNT_CORRELATED, ranked=True)


def accounts_pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation matrix of the numeric account columns as a long table."""
    return C.correlation_matrix(read_table(spark, data_dir, "accounts"), ACCOUNT_CORRELATED, "pearson")


def accounts_spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman rank correlation matrix of the numeric account columns as a long table."""
    return C.correlation_matrix(read_table(spark, data_dir, "accounts"), ACCOUNT_CORRELATED, "spearman")


def _partners_sql(matrix_sql: str) -> str:
    return f"""
WITH m AS ({matrix_sql}),
p AS (SELECT feature_a AS feature, feature_b AS partner, corr,
             (row_number() OVER (PARTITION BY feature_a ORDER BY abs(corr) DESC, corr DESC, feature_b))::INT AS rank
      FROM m WHERE feature_a <> feature_b AND corr IS NOT NULL AND (corr >= 0.75 OR corr <= -0.75)),
f AS (SELECT DISTINCT feature_a AS feature FROM m)
SELECT f.feature, p.partner, p.corr, p.rank FROM f LEFT JOIN p ON p.feature = f.feature
"""


# Strongly Pearson-correlated partners of each numeric account column.
CORRELATED_FEATURES_PEARSON_SQL = _partners_sql(CORRELATION_PEARSON_SQL)
# Strongly Spearman-correlated partners of each numeric account column.
CORRELATION_SCREEN_SQL = _partners_sql(CORRELATION_SPEARMAN_SQL)


def accounts_pearson_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each numeric account column's partners with Pearson |corr| >= 0.75, ranked by strength."""
    accounts = read_table(spark, data_dir, "accounts")
    return C.screen_correlations(accounts, ACCOUNT_CORRELATED, "pearson", 0.75, -0.75)


def accounts_correlation_screen(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Spearman correlations of the numeric account columns, then each column's strongly
    correlated partners ranked by strength; the partner table is written."""
    accounts = read_table(spark, data_dir, "accounts")
    partners = C.screen_correlations(accounts, ACCOUNT_CORRELATED, "spearman", 0.75, -0.75)
    return write_table(partners, run_folder(spark, "correlation_screen", out_dir))


def merchant_category_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of payment amounts per merchant category (approximate quartiles).

    Merchants is a lookup table; its size is checked and it is broadcast when small, and
    otherwise heavily used merchants are salted, so no merchant's payments meet in one task.
    """
    payments = read_table(spark, data_dir, "payments").select("merchant_id", "amount")
    merchants = read_table(spark, data_dir, "merchants").select("merchant_id", "category")
    joined = lookup_join(payments.where(F.col("merchant_id").isNotNull()), merchants, ["merchant_id"], "inner")
    out = P.summary_stats(joined, ["amount"], rel_error=0.01, group_cols=["category"])
    return out.drop("column_name")


def payments_quality_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Missing-value counts of every payments column, and Tukey outlier counts (approximate
    quartiles, k = 1.5) of its numeric columns, written as one report table."""
    report = P.quality_report(read_table(spark, data_dir, "payments"), k=1.5, rel_error=0.01)
    return write_table(report, run_folder(spark, "data_quality_report", out_dir)).orderBy(
        F.create_map(*[x for i, c in enumerate(SCHEMAS["payments"].names) for x in (F.lit(c), F.lit(i))])[F.col("column_name")]
    )


def usage_slot_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation between the slots of densified product-usage vectors.

    Vectors are padded with zeros to the largest declared size; invalid vectors are skipped. A slot
    that never varies has no correlation, not even with itself.
    """
    usage = read_table(spark, data_dir, "usage_vectors")
    max_size = usage.agg(F.max("size")).head()[0]
    dense = usage.select(
        sparse_to_dense(F.col("size"), F.col("indices"), F.col("counts"), "float", max_size=max_size).cast("array<double>").alias("dense")
    ).where(F.col("dense").isNotNull())
    dense = work_table(dense, "dense-usage")
    width = dense.agg(F.max(F.size("dense"))).head()[0] or 0
    padded = dense.select(
        F.concat("dense", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("dense"))).alias("dense")
    )
    vectors = padded.select(array_to_vector("dense").alias("__vec"))
    from pyspark.ml.stat import Correlation

    if not width:
        return C.matrix_to_long(spark, None, [], T.IntegerType(), "slot_a", "slot_b")
    slots = [F.get("dense", F.lit(i)) for i in range(width)]
    varying = padded.agg(F.array(*[F.min(s) < F.max(s) for s in slots])).head()[0]
    row = Correlation.corr(vectors, "__vec", "pearson").head()
    return C.matrix_to_long(spark, row, list(range(width)), T.IntegerType(), "slot_a", "slot_b", varying)


def _currency_code():
    return F.upper(F.trim(F.col("currency")))


# Exact payment-amount statistics per currency code, trimmed and upper-cased.
CURRENCY_AMOUNT_SUMMARY_SQL = """
WITH v AS (SELECT upper(trim(currency)) AS currency, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS v FROM payments)
SELECT currency, count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min,
       quantile_disc(v, 0.25) AS q1, quantile_disc(v, 0.5) AS median, quantile_disc(v, 0.75) AS q3, max(v) AS max
FROM v GROUP BY currency
"""


def currency_amount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact summary statistics of payment amounts per currency code.

    Amounts in different currencies are not comparable, so a table-wide profile mixes scales.
    Codes are trimmed and upper-cased first ('eur' and 'EUR ' are EUR). One raw pass builds
    per-(currency, amount) counts; quartiles are observed values at sorted position
    ceil(q * count).
    """
    payments = read_table(spark, data_dir, "payments").select(_currency_code().alias("currency"), "amount")
    out = P.summary_stats(payments, ["amount"], rel_error=0, group_cols=["currency"])
    return out.drop("column_name")
