"""Feature jobs: text ratios, birthday weeks, dense usage vectors, category indexes, one-hot
arrays, scaled columns and the encoded account feature vector."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.functions.dates import days_to_next_birthday, utc_date, week_flags
from prepkit.functions.text import digit_ratio, punctuation_ratio
from prepkit.functions.vectors import sparse_to_dense
from prepkit.operators import categories as CAT
from prepkit.operators import scaling as S
from prepkit.operators.joins import lookup_join
from prepkit.operators.encoding import encode, feature_pipeline, named_slots, usable_rows
from prepkit.plans.common import ACCOUNT_NUMERIC, CHURN_SPEC
from prepkit.session import run_folder
from prepkit.sources.sinks import write_table
from prepkit.sources.tables import read_table

# Share of Unicode decimal digits in each account's notes.
DIGIT_RATIO_SQL = r"""
SELECT account_id,
       CASE WHEN notes IS NULL THEN NULL WHEN length(notes) = 0 THEN 0.0
            ELSE length(regexp_extract_all(notes, '\p{Nd}')) / length(notes) END AS digit_ratio
FROM accounts
"""


def notes_digit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of characters in each account's notes that are decimal digits of any script."""
    accounts = read_table(spark, data_dir, "accounts")
    return accounts.select("account_id", digit_ratio(F.col("notes")).alias("digit_ratio"))


# Share of the 32 ASCII punctuation characters in each account's notes.
PUNCTUATION_RATIO_SQL = """
SELECT account_id,
       CASE WHEN notes IS NULL THEN NULL WHEN length(notes) = 0 THEN 0.0
            ELSE (length(notes) - length(translate(notes, '!"#$%&''()*+,-./:;<=>?@[\\]^_`{|}~', ''))) / length(notes) END AS punct_ratio
FROM accounts
"""


def notes_punctuation_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of characters in each account's notes that are ASCII punctuation marks."""
    accounts = read_table(spark, data_dir, "accounts")
    return accounts.select("account_id", punctuation_ratio(F.col("notes")).alias("punct_ratio"))


def _birthday_sql(table: str, key: str, ts: str, out: str) -> str:
    return f"""
WITH j AS (
  SELECT t.{key}, (t.{ts} AT TIME ZONE 'UTC')::DATE AS d, a.birth_date AS b, t.{ts} IS NULL AS no_ts
  FROM {table} t LEFT JOIN accounts a ON a.account_id = t.account_id),
n AS (
  SELECT *, CASE WHEN b + to_years(year(d) - year(b)) >= d THEN b + to_years(year(d) - year(b))
                 ELSE b + to_years(year(d) - year(b) + 1) END AS nb FROM j),
w AS (SELECT *, date_diff('day', d, nb::DATE)::INT AS days FROM n)
SELECT {key}, days,
       CASE WHEN b IS NULL THEN [0, 0, 0, 0, 0] WHEN no_ts THEN NULL
            ELSE list_transform(range(0, 5), lambda x: CASE WHEN floor(days / 7) = x THEN 1 ELSE 0 END) END::INT[] AS {out}
FROM w
"""


# Days to the next birthday from each scoring date (UTC), and five one-hot week flags.
WEEKS_TO_BIRTHDAY_SQL = _birthday_sql("score_log", "score_id", "scored_at", "flags")


def score_birthday_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from each scoring date (UTC) to the account holder's next birthday, and one-hot flags
    of the whole weeks (0..4). A missing birth date or account gives five zeros."""
    scores = read_table(spark, data_dir, "score_log").select("score_id", "account_id", "scored_at")
    births = read_table(spark, data_dir, "accounts").select("account_id", "birth_date")
    joined = lookup_join(scores, births, ["account_id"], "left")
    d = utc_date(F.col("scored_at"))
    return joined.select(
        "score_id",
        days_to_next_birthday(d, F.col("birth_date")).alias("days"),
        week_flags(d, F.col("birth_date"), 4).alias("flags"),
    )


# Dense single-precision arrays from the stored sparse usage vectors (NULL when invalid).
USAGE_VECTOR_DENSIFY_SQL = """
SELECT vector_id,
       CASE WHEN indices IS NULL OR counts IS NULL OR len(indices) <> len(counts)
                 OR len(list_distinct(indices)) <> len(indices)
                 OR len(list_filter(indices, lambda i: i IS NULL OR i < 0 OR i >= size)) > 0 THEN NULL
            ELSE list_transform(range(0, size), lambda s: coalesce(counts[list_position(indices, s::INT)], 0.0)::FLOAT) END AS dense
FROM usage_vectors
"""


def dense_usage_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored sparse product-usage vectors as dense float arrays of their declared size."""
    usage = read_table(spark, data_dir, "usage_vectors")
    # One pass over the size column bounds the vector size, so the dense arrays are built by
    # generated code rather than a per-slot lambda.
    max_size = usage.agg(F.max("size")).head()[0]
    dense = sparse_to_dense(F.col("size"), F.col("indices"), F.col("counts"), "float", max_size=max_size)
    return usage.select("vector_id", dense.alias("dense"))


def payment_feature_table(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per-payment features: digit and punctuation shares of the memo, and week flags of the
    days from the payment date (UTC) to the account holder's next birthday.

    Payments meet accounts in a left join on account_id; a settlement account holding a large
    share of payments is spread over several tasks (see ``operators.joins.lookup_join``).
    """
    births = accounts.select("account_id", "birth_date")
    joined = lookup_join(payments.select("payment_id", "account_id", "paid_at", "memo"), births, ["account_id"], "left")
    return joined.select(
        "payment_id",
        digit_ratio(F.col("memo")).alias("digit_ratio"),
        punctuation_ratio(F.col("memo")).alias("punct_ratio"),
        week_flags(utc_date(F.col("paid_at")), F.col("birth_date"), 4).alias("weeks"),
    )


# Digit and punctuation shares of the memo and birthday week flags for every payment row.
PAYMENT_FEATURE_ENRICHMENT_SQL = (
    "WITH f AS ("
    + _birthday_sql("payments", "payment_id", "paid_at", "weeks").replace("SELECT payment_id, days,", "SELECT payment_id, memo, days,").replace(
        "SELECT t.payment_id,", "SELECT t.payment_id, t.memo,"
    )
    + r""")
SELECT payment_id,
       CASE WHEN memo IS NULL THEN NULL WHEN length(memo) = 0 THEN 0.0
            ELSE length(regexp_extract_all(memo, '\p{Nd}')) / length(memo) END AS digit_ratio,
       CASE WHEN memo IS NULL THEN NULL WHEN length(memo) = 0 THEN 0.0
            ELSE (length(memo) - length(translate(memo, '!"#$%&''()*+,-./:;<=>?@[\]^_`{|}~', ''))) / length(memo) END AS punct_ratio,
       weeks
FROM f
"""
)


def payment_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The per-payment feature table (one row per payments row), written as a table."""
    features = payment_feature_table(read_table(spark, data_dir, "payments"), read_table(spark, data_dir, "accounts"))
    return write_table(features, run_folder(spark, "payment_feature_enrichment", out_dir))


# Frequency index of every segment and region level (ties by level text).
INDEX_CATEGORIES_SQL = """
WITH l AS (SELECT 'segment' AS column_name, segment AS level FROM accounts WHERE segment IS NOT NULL
           UNION ALL SELECT 'region', region FROM accounts WHERE region IS NOT NULL),
c AS (SELECT column_name, level, count(*)::BIGINT AS n FROM l GROUP BY ALL)
SELECT column_name, level, n,
       (row_number() OVER (PARTITION BY column_name ORDER BY n DESC, level) - 1)::INT AS level_index
FROM c
"""


def account_category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of every level of account segment and region, most frequent first."""
    return CAT.category_index(read_table(spark, data_dir, "accounts"), ["segment", "region"]).select(
        "column_name", "level", "n", "level_index"
    )


# One-hot segment arrays with the rarest level (ties alphabetical) dropped.
ONE_HOT_ENCODE_SQL = """
WITH c AS (SELECT segment AS level, count(*) AS n FROM accounts WHERE segment IS NOT NULL GROUP BY 1),
i AS (SELECT level, (row_number() OVER (ORDER BY n DESC, level) - 1) AS idx, count(*) OVER () AS levels FROM c)
SELECT a.account_id,
       CASE WHEN a.segment IS NULL THEN NULL
            ELSE list_transform(range(0, i.levels - 1), lambda x: CASE WHEN x = i.idx THEN 1.0 ELSE 0.0 END)::DOUBLE[] END AS segment_onehot
FROM accounts a LEFT JOIN i ON i.level = a.segment
"""


def segment_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator arrays of account segment, the least frequent level dropped."""
    accounts = read_table(spark, data_dir, "accounts").select("account_id", "segment")
    index = CAT.category_index(accounts, ["segment"])
    return CAT.one_hot(accounts, "segment", index, "segment_onehot").select("account_id", "segment_onehot")


def _scaled_sql(kind: str) -> str:
    complete = " AND ".join(
        f"{c} IS NOT NULL" + (" AND NOT isnan(" + c + ")" if c in ("income", "credit_limit", "balance") else "")
        for c in ACCOUNT_NUMERIC
    )
    if kind == "standard":
        stats = ", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in ACCOUNT_NUMERIC)
        exprs = ", ".join(
            f"CASE WHEN NOT ok THEN NULL WHEN s_{c} IS NULL OR s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}"
            for c in ACCOUNT_NUMERIC
        )
    else:
        stats = ", ".join(f"min({c})::DOUBLE AS lo_{c}, max({c})::DOUBLE AS hi_{c}" for c in ACCOUNT_NUMERIC)
        exprs = ", ".join(
            f"CASE WHEN NOT ok THEN NULL WHEN hi_{c} = lo_{c} THEN 0.5 ELSE ({c} - lo_{c}) / (hi_{c} - lo_{c}) END AS {c}"
            for c in ACCOUNT_NUMERIC
        )
    return f"""
WITH s AS (SELECT {stats} FROM accounts WHERE {complete}),
a AS (SELECT *, coalesce({complete}, FALSE) AS ok FROM accounts)
SELECT account_id, {exprs} FROM a, s
"""


# Account numeric columns standardized with mean and sample stddev of complete rows.
STANDARDIZE_SQL = _scaled_sql("standard")
# Account numeric columns rescaled to [0, 1] with min and max of complete rows.
MINMAX_SCALE_SQL = _scaled_sql("minmax")


def standardized_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account numeric columns centred and scaled by mean and sample stddev of complete rows."""
    accounts = read_table(spark, data_dir, "accounts")
    return S.standardize(accounts, ACCOUNT_NUMERIC, keep=["account_id"])


def minmax_scaled_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account numeric columns rescaled to [0, 1] by min and max of complete rows."""
    accounts = read_table(spark, data_dir, "accounts")
    return S.minmax_scale(accounts, ACCOUNT_NUMERIC, keep=["account_id"])


def _feature_vectors(spark: SparkSession, data_dir: str, scaling: str) -> DataFrame:
    accounts = usable_rows(read_table(spark, data_dir, "accounts"), CHURN_SPEC)
    model = feature_pipeline(CHURN_SPEC, scaling).fit(accounts)
    encoded = encode(model, accounts, CHURN_SPEC)
    return encoded.select("account_id", vector_to_array(F.col("features"), "float64").alias("features"))


def account_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature vector per complete account: standardized numericals, raw binaries, then
    one-hot segment and region (last level dropped)."""
    return _feature_vectors(spark, data_dir, "standard")


def account_minmax_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account feature vector with numericals rescaled to [0, 1] instead of standardized."""
    return _feature_vectors(spark, data_dir, "minmax")


def account_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The name of every slot of the account feature vector: column, or column=level."""
    accounts = usable_rows(read_table(spark, data_dir, "accounts"), CHURN_SPEC)
    model = feature_pipeline(CHURN_SPEC, "standard").fit(accounts)
    return named_slots(spark, model, CHURN_SPEC)


def account_payment_activity_table(payments: DataFrame) -> DataFrame:
    """Per-account payment activity over distinct payments: counts, totals and refund share.

    Payments delivered twice have one payment_id, so copies are removed by it (which spreads every
    account over all tasks) before a grouped aggregate, which combines partial sums map-side for heavy accounts.
    Amounts are summed as stored, whatever their currency; missing amounts are skipped.
    """
    distinct = payments.select("payment_id", "account_id", "merchant_id", "paid_at", "amount").dropDuplicates(["payment_id"])
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    return distinct.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.count(amount).alias("n_amounts"),
        F.sum(amount).alias("total_amount"),
        F.count_if(amount < 0).alias("n_refunds"),
        F.try_divide(F.count_if(amount < 0).cast("double"), F.count(amount)).alias("refund_share"),
        F.countDistinct("merchant_id").alias("n_merchants"),
        F.min("paid_at").alias("first_paid_at"),
        F.max("paid_at").alias("last_paid_at"),
    )


# Per-account activity over distinct payment rows.
ACCOUNT_PAYMENT_ACTIVITY_SQL = """
WITH d AS (SELECT DISTINCT * FROM payments),
v AS (SELECT *, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a FROM d)
SELECT account_id, count(*)::BIGINT AS n_payments, count(a)::BIGINT AS n_amounts, sum(a) AS total_amount,
       count(*) FILTER (WHERE a < 0)::BIGINT AS n_refunds,
       CASE WHEN count(a) = 0 THEN NULL ELSE count(*) FILTER (WHERE a < 0) / count(a) END AS refund_share,
       count(DISTINCT merchant_id)::BIGINT AS n_merchants,
       min(paid_at) AT TIME ZONE 'UTC' AS first_paid_at, max(paid_at) AT TIME ZONE 'UTC' AS last_paid_at
FROM v GROUP BY account_id
"""


def account_payment_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account payment counts, totals, refund share and merchant count over distinct payments,
    candidate predictors for the churn models."""
    return account_payment_activity_table(read_table(spark, data_dir, "payments"))


def _vector_sql(scaling: str) -> str:
    numeric = ACCOUNT_NUMERIC
    complete = " AND ".join(
        [f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c in ("income", "credit_limit", "balance") else "") for c in numeric]
        + ["has_mobile_app IS NOT NULL", "is_premium IS NOT NULL", "segment IS NOT NULL", "region IS NOT NULL"]
    )
    if scaling == "standard":
        stats = ", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in numeric)
        scaled = ", ".join(f"CASE WHEN s_{c} IS NULL OR s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END" for c in numeric)
    else:
        stats = ", ".join(f"min({c})::DOUBLE AS lo_{c}, max({c})::DOUBLE AS hi_{c}" for c in numeric)
        scaled = ", ".join(f"CASE WHEN hi_{c} = lo_{c} THEN 0.5 ELSE ({c} - lo_{c}) / (hi_{c} - lo_{c}) END" for c in numeric)
    return f"""
WITH k AS (SELECT * FROM accounts WHERE {complete}),
s AS (SELECT {stats} FROM k),
lv AS (SELECT 'segment' AS col, segment AS level, count(*) AS n FROM k GROUP BY 2
       UNION ALL SELECT 'region', region, count(*) FROM k GROUP BY 2),
ix AS (SELECT col, level, row_number() OVER (PARTITION BY col ORDER BY n DESC, level) - 1 AS idx,
              count(*) OVER (PARTITION BY col) AS levels FROM lv),
seg AS (SELECT level, idx, levels FROM ix WHERE col = 'segment'),
reg AS (SELECT level, idx, levels FROM ix WHERE col = 'region')
SELECT k.account_id,
       list_concat([{scaled}]::DOUBLE[], [k.has_mobile_app, k.is_premium]::DOUBLE[],
                   list_transform(range(0, seg.levels - 1), lambda x: CASE WHEN x = seg.idx THEN 1.0 ELSE 0.0 END)::DOUBLE[],
                   list_transform(range(0, reg.levels - 1), lambda x: CASE WHEN x = reg.idx THEN 1.0 ELSE 0.0 END)::DOUBLE[]) AS features
FROM k, s JOIN seg ON seg.level = k.segment JOIN reg ON reg.level = k.region
"""


# Encoded account vectors: standardized numericals, binaries, one-hot segment and region.
FEATURE_VECTORS_SQL = _vector_sql("standard")
# The same vectors with min-max scaled numericals.
MINMAX_FEATURE_VECTORS_SQL = _vector_sql("minmax")

# Slot names of the account feature vector.
NAMED_FEATURES_SQL = """
WITH k AS (SELECT * FROM accounts WHERE income IS NOT NULL AND NOT isnan(income) AND credit_limit IS NOT NULL
           AND NOT isnan(credit_limit) AND balance IS NOT NULL AND NOT isnan(balance) AND tenure_months IS NOT NULL
           AND n_products IS NOT NULL AND has_mobile_app IS NOT NULL AND is_premium IS NOT NULL
           AND segment IS NOT NULL AND region IS NOT NULL),
lv AS (SELECT 'segment' AS col, 0 AS block, segment AS level, count(*) AS n FROM k GROUP BY 3
       UNION ALL SELECT 'region', 1, region, count(*) FROM k GROUP BY 3),
ix AS (SELECT col, block, level, row_number() OVER (PARTITION BY col ORDER BY n DESC, level) AS idx,
              count(*) OVER (PARTITION BY col) AS levels FROM lv),
names AS (
  SELECT * FROM (VALUES (0, 0, 'income'), (0, 1, 'credit_limit'), (0, 2, 'balance'), (0, 3, 'tenure_months'),
                        (0, 4, 'n_products'), (0, 5, 'has_mobile_app'), (0, 6, 'is_premium')) t(block, idx, name)
  UNION ALL SELECT block + 1, idx, col || '=' || level FROM ix WHERE idx < levels)
SELECT (row_number() OVER (ORDER BY block, idx) - 1)::INT AS slot, name FROM names
"""
