"""Table jobs: loading, column handling, cleaning and profiling of the raw
credit tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.functions.expressions import nan_to_null, safe_ratio
from creditflow.operators import cleaning, columns, profiling
from creditflow.operators.aggregates import aggregate_by_spec as spec_agg
from creditflow.operators.aggregates import group_total as total_per_key
from creditflow.plans import features as fp
from creditflow.schemas import CREDIT_TABLES, DAYS_EMPLOYED_SENTINEL
from creditflow.sources.sinks import write_table
from creditflow.sources.tables import load_report, read_table, read_tables
from creditflow.sources.workspace import run_folder


def load_credit_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the five raw tables with declared schemas (failing on a missing
    or retyped column) and report rows, columns and null keys of each."""
    return load_report(read_tables(spark, data_dir, CREDIT_TABLES))


LOAD_CREDIT_TABLES_SQL = """
SELECT 'application' AS table_name, count(*) AS row_count, 19 AS column_count,
       count(*) FILTER (WHERE SK_ID_CURR IS NULL) AS null_key_rows FROM application
UNION ALL SELECT 'previous_application', count(*), 12, count(*) FILTER (WHERE SK_ID_PREV IS NULL) FROM previous_application
UNION ALL SELECT 'installments_payments', count(*), 8, count(*) FILTER (WHERE SK_ID_PREV IS NULL) FROM installments_payments
UNION ALL SELECT 'bureau', count(*), 13, count(*) FILTER (WHERE SK_ID_BUREAU IS NULL) FROM bureau
UNION ALL SELECT 'bureau_balance', count(*), 3, count(*) FILTER (WHERE SK_ID_BUREAU IS NULL) FROM bureau_balance
"""


def keep_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed application columns that exist, in table order."""
    app = read_table(spark, data_dir, "application")
    return columns.keep_columns(app, ["NAME_INCOME_TYPE", "AMT_CREDIT", "SK_ID_CURR", "NO_SUCH_COLUMN"])


KEEP_COLUMNS_SQL = "SELECT SK_ID_CURR, AMT_CREDIT, NAME_INCOME_TYPE FROM application"


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications without gender, contract type and goods price; an unknown
    name would fail."""
    app = read_table(spark, data_dir, "application")
    return columns.drop_columns(app, ["CODE_GENDER", "NAME_CONTRACT_TYPE", "AMT_GOODS_PRICE"])


DROP_COLUMNS_SQL = "SELECT * EXCLUDE (CODE_GENDER, NAME_CONTRACT_TYPE, AMT_GOODS_PRICE) FROM application"


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric columns of earlier applications, in source order."""
    return columns.select_by_type(read_table(spark, data_dir, "previous_application"), include=["numeric"])


SELECT_BY_TYPE_SQL = """
SELECT SK_ID_PREV, SK_ID_CURR, AMT_ANNUITY, AMT_APPLICATION, AMT_CREDIT, AMT_GOODS_PRICE,
       NFLAG_LAST_APPL_IN_DAY, DAYS_DECISION FROM previous_application
"""


def filter_last_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier applications that are the last of their contract."""
    return fp.last_applications(read_table(spark, data_dir, "previous_application"))


FILTER_LAST_APPLICATIONS_SQL = "SELECT * FROM previous_application WHERE FLAG_LAST_APPL_PER_CONTRACT = 'Y'"


def split_by_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each application on the ``present`` or ``absent`` side of
    ``EXT_SOURCE_3`` (NaN counts as absent)."""
    app = read_table(spark, data_dir, "application")
    present = nan_to_null("EXT_SOURCE_3").isNotNull()
    return app.select("SK_ID_CURR", F.when(present, F.lit("present")).otherwise(F.lit("absent")).alias("side"))


SPLIT_BY_PRESENCE_SQL = """
SELECT SK_ID_CURR, CASE WHEN EXT_SOURCE_3 IS NOT NULL AND NOT isnan(EXT_SOURCE_3) THEN 'present' ELSE 'absent' END AS side
FROM application
"""


def normalize_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application text columns with null-spelling text made null."""
    app = read_table(spark, data_dir, "application")
    out = cleaning.normalize_null_tokens(app)
    return out.select("SK_ID_CURR", "NAME_CONTRACT_TYPE", "CODE_GENDER", "NAME_INCOME_TYPE", "OCCUPATION_TYPE", "ORGANIZATION_TYPE")


NORMALIZE_NULL_TOKENS_SQL = "SELECT SK_ID_CURR, " + ", ".join(
    f"CASE WHEN lower({c}) IN ('nan', 'nat', 'none', 'null') THEN NULL ELSE {c} END AS {c}"
    for c in ("NAME_CONTRACT_TYPE", "CODE_GENDER", "NAME_INCOME_TYPE", "OCCUPATION_TYPE", "ORGANIZATION_TYPE")
) + " FROM application"


def replace_with_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications with the text XNA and the number 365243 nulled in every
    column."""
    app = read_table(spark, data_dir, "application")
    return cleaning.replace_with_null(app, strings=["XNA"], numbers=[DAYS_EMPLOYED_SENTINEL])


def _replace_with_null_sql() -> str:
    from creditflow.schemas import APPLICATION
    from pyspark.sql.types import StringType

    parts = []
    for f in APPLICATION.fields:
        if isinstance(f.dataType, StringType):
            parts.append(f"CASE WHEN {f.name} = 'XNA' THEN NULL ELSE {f.name} END AS {f.name}")
        else:
            parts.append(f"CASE WHEN {f.name} = 365243 THEN NULL ELSE {f.name} END AS {f.name}")
    return "SELECT " + ", ".join(parts) + " FROM application"


REPLACE_WITH_NULL_SQL = _replace_with_null_sql()


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """``DAYS_EMPLOYED`` with the not-employed sentinel cleared."""
    app = read_table(spark, data_dir, "application")
    return app.select("SK_ID_CURR", cleaning.sentinel_to_null("DAYS_EMPLOYED", DAYS_EMPLOYED_SENTINEL).alias("DAYS_EMPLOYED"))


SENTINEL_TO_NULL_SQL = "SELECT SK_ID_CURR, CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END AS DAYS_EMPLOYED FROM application"


def downcast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bureau table with each numeric column in its narrowest type
    and report the types and the bytes saved."""
    narrowed, report = cleaning.downcast_numeric(read_table(spark, data_dir, "bureau"))
    write_table(narrowed, f"{run_folder(spark, 'downcast')}/bureau")
    return report


def _downcast_numeric_sql() -> str:
    from pyspark.sql.types import DoubleType, LongType

    from creditflow.schemas import BUREAU

    width = "CASE {t} WHEN 'tinyint' THEN 1 WHEN 'smallint' THEN 2 WHEN 'int' THEN 4 WHEN 'float' THEN 4 ELSE 8 END"
    parts = []
    for f in BUREAU.fields:
        c = f.name
        if isinstance(f.dataType, LongType):
            to = (
                f"CASE WHEN min({c}) >= -128 AND max({c}) <= 127 THEN 'tinyint' "
                f"WHEN min({c}) >= -32768 AND max({c}) <= 32767 THEN 'smallint' "
                f"WHEN min({c}) >= -2147483648 AND max({c}) <= 2147483647 THEN 'int' ELSE 'bigint' END"
            )
            src = "bigint"
        elif isinstance(f.dataType, DoubleType):
            whole = (
                f"count(*) > 0 AND count(*) FILTER (WHERE {c} IS NULL OR isnan({c})) = 0 "
                f"AND coalesce(bool_and({c} = floor({c})), false)"
            )
            to = (
                f"CASE WHEN {whole} AND min({c}) >= -2147483648 AND max({c}) <= 2147483647 THEN "
                f"(CASE WHEN min({c}) >= -128 AND max({c}) <= 127 THEN 'tinyint' "
                f"WHEN min({c}) >= -32768 AND max({c}) <= 32767 THEN 'smallint' ELSE 'int' END) ELSE 'float' END"
            )
            src = "double"
        else:
            continue
        parts.append(f"SELECT '{c}' AS column_name, '{src}' AS from_type, {to} AS to_type, count(*) AS n FROM bureau")
    return (
        f"SELECT column_name, from_type, to_type, CAST(n * ({width.format(t='from_type')} - {width.format(t='to_type')}) AS BIGINT) "
        "AS bytes_saved FROM (" + " UNION ALL ".join(parts) + ")"
    )


DOWNCAST_NUMERIC_SQL = _downcast_numeric_sql()


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bureau table without the columns that have fewer than 1,000
    non-null values, and report each column's count and whether it stayed."""
    dense, report = profiling.drop_sparse_columns(read_table(spark, data_dir, "bureau"), 1000)
    if dense.columns:
        write_table(dense, f"{run_folder(spark, 'dense')}/bureau")
    return report


def _drop_sparse_columns_sql() -> str:
    from creditflow.schemas import BUREAU
    from pyspark.sql.types import DoubleType

    parts = []
    for f in BUREAU.fields:
        cond = f"{f.name} IS NOT NULL" + (f" AND NOT isnan({f.name})" if isinstance(f.dataType, DoubleType) else "")
        parts.append(f"SELECT '{f.name}' AS column_name, count(*) FILTER (WHERE {cond}) AS non_null_count FROM bureau")
    return "SELECT column_name, non_null_count, non_null_count >= 1000 AS kept FROM (" + " UNION ALL ".join(parts) + ")"


DROP_SPARSE_COLUMNS_SQL = _drop_sparse_columns_sql()


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract type and portfolio of earlier applications, each null filled
    with that column's most frequent value."""
    prev = read_table(spark, data_dir, "previous_application")
    filled = cleaning.impute_mode(prev, ["NAME_CONTRACT_TYPE", "NAME_PORTFOLIO"])
    return filled.select("SK_ID_PREV", "NAME_CONTRACT_TYPE", "NAME_PORTFOLIO")


IMPUTE_MODE_SQL = """
WITH m1 AS (SELECT NAME_CONTRACT_TYPE AS m FROM previous_application WHERE NAME_CONTRACT_TYPE IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
     m2 AS (SELECT NAME_PORTFOLIO AS m FROM previous_application WHERE NAME_PORTFOLIO IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT SK_ID_PREV, coalesce(NAME_CONTRACT_TYPE, (SELECT m FROM m1)) AS NAME_CONTRACT_TYPE,
       coalesce(NAME_PORTFOLIO, (SELECT m FROM m2)) AS NAME_PORTFOLIO
FROM previous_application
"""


def impute_class_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Third external score and annuity, nulls filled from the mean of the
    applicant's label class."""
    app = read_table(spark, data_dir, "application").select("SK_ID_CURR", "TARGET", "EXT_SOURCE_3", "AMT_ANNUITY")
    return cleaning.impute_class_mean(app, "TARGET", ["EXT_SOURCE_3", "AMT_ANNUITY"])


IMPUTE_CLASS_MEAN_SQL = """
WITH a AS (SELECT SK_ID_CURR, TARGET,
                  CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END AS EXT_SOURCE_3,
                  CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS AMT_ANNUITY FROM application),
     m AS (SELECT TARGET, avg(EXT_SOURCE_3) AS e, avg(AMT_ANNUITY) AS y FROM a WHERE TARGET IS NOT NULL GROUP BY TARGET)
SELECT a.SK_ID_CURR, a.TARGET, coalesce(a.EXT_SOURCE_3, m.e) AS EXT_SOURCE_3, coalesce(a.AMT_ANNUITY, m.y) AS AMT_ANNUITY
FROM a LEFT JOIN m ON a.TARGET = m.TARGET
"""


def credit_to_annuity_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit over annuity of each earlier application, null when not finite."""
    prev = read_table(spark, data_dir, "previous_application")
    return prev.select("SK_ID_PREV", safe_ratio("AMT_CREDIT", "AMT_ANNUITY").alias("CREDIT_TO_ANNUITY_RATIO"))


SAFE_RATIO_SQL = """
SELECT SK_ID_PREV, CASE WHEN AMT_ANNUITY = 0 OR isnan(AMT_CREDIT / AMT_ANNUITY) OR isinf(AMT_CREDIT / AMT_ANNUITY)
                        THEN NULL ELSE AMT_CREDIT / AMT_ANNUITY END AS CREDIT_TO_ANNUITY_RATIO
FROM previous_application
"""


def debt_to_income_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annuity over total income of each applicant."""
    app = read_table(spark, data_dir, "application")
    return app.select("SK_ID_CURR", safe_ratio("AMT_ANNUITY", "AMT_INCOME_TOTAL").alias("DEBT_TO_INCOME_RATIO"))


DEBT_TO_INCOME_RATIO_SQL = """
SELECT SK_ID_CURR, CASE WHEN AMT_INCOME_TOTAL = 0 OR isnan(AMT_ANNUITY / AMT_INCOME_TOTAL)
                        OR isinf(AMT_ANNUITY / AMT_INCOME_TOTAL) THEN NULL
                        ELSE AMT_ANNUITY / AMT_INCOME_TOTAL END AS DEBT_TO_INCOME_RATIO
FROM application
"""


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment rows with exact copies removed."""
    return read_table(spark, data_dir, "installments_payments").distinct()


DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM installments_payments"


def group_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment row with its applicant's total payment."""
    p = read_table(spark, data_dir, "installments_payments").select(
        "SK_ID_CURR", "SK_ID_PREV", "NUM_INSTALMENT_NUMBER", nan_to_null("AMT_PAYMENT").alias("AMT_PAYMENT")
    )
    return total_per_key(p, "SK_ID_CURR", "AMT_PAYMENT", "applicant_total")


GROUP_TOTAL_SQL = """
WITH p AS (SELECT SK_ID_CURR, SK_ID_PREV, NUM_INSTALMENT_NUMBER,
                  CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END AS AMT_PAYMENT FROM installments_payments)
SELECT SK_ID_CURR, SK_ID_PREV, NUM_INSTALMENT_NUMBER, AMT_PAYMENT,
       coalesce(sum(AMT_PAYMENT) OVER (PARTITION BY SK_ID_CURR), 0) AS applicant_total
FROM p
"""


def count_distinct_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct contracts with payments, per applicant."""
    p = read_table(spark, data_dir, "installments_payments")
    return p.where(F.col("SK_ID_CURR").isNotNull()).groupBy("SK_ID_CURR").agg(
        F.count_distinct("SK_ID_PREV").alias("n_contracts")
    )


COUNT_DISTINCT_PREVIOUS_SQL = """
SELECT SK_ID_CURR, count(DISTINCT SK_ID_PREV) AS n_contracts FROM installments_payments
WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
"""


def aggregate_by_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annuity and credit statistics of earlier applications per applicant."""
    prev = read_table(spark, data_dir, "previous_application")
    spec = {"AMT_ANNUITY": ["min", "max", "mean", "sum"], "AMT_CREDIT": ["min", "max", "mean", "sum"]}
    return spec_agg(prev, "SK_ID_CURR", spec)


AGGREGATE_BY_SPEC_SQL = "SELECT SK_ID_CURR, " + ", ".join(
    f"{f}(CASE WHEN isnan({c}) THEN NULL ELSE {c} END) AS {c}_{a}" if a != "sum"
    else f"coalesce(sum(CASE WHEN isnan({c}) THEN NULL ELSE {c} END), 0) AS {c}_sum"
    for c in ("AMT_ANNUITY", "AMT_CREDIT")
    for a, f in (("min", "min"), ("max", "max"), ("mean", "avg"), ("sum", "sum"))
) + " FROM previous_application WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR"


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per contract status of earlier applications."""
    return profiling.value_counts(read_table(spark, data_dir, "previous_application"), "NAME_CONTRACT_STATUS")


VALUE_COUNTS_SQL = """
SELECT NAME_CONTRACT_STATUS AS value, count(*) AS n FROM previous_application
WHERE NAME_CONTRACT_STATUS IS NOT NULL GROUP BY 1
"""


def top_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent portfolio among last-per-contract earlier applications."""
    kept = fp.last_applications(read_table(spark, data_dir, "previous_application"))
    return profiling.top_value(kept, "NAME_PORTFOLIO")


TOP_VALUE_SQL = """
SELECT NAME_PORTFOLIO AS value, count(*) AS n FROM previous_application
WHERE FLAG_LAST_APPL_PER_CONTRACT = 'Y' AND NAME_PORTFOLIO IS NOT NULL
GROUP BY 1 ORDER BY n DESC, value LIMIT 1
"""


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values of every application column, worst first."""
    return profiling.missing_profile(read_table(spark, data_dir, "application"))


def _missing_profile_sql() -> str:
    from creditflow.schemas import APPLICATION
    from pyspark.sql.types import DoubleType

    parts = []
    for f in APPLICATION.fields:
        cond = f"{f.name} IS NULL" + (f" OR isnan({f.name})" if isinstance(f.dataType, DoubleType) else "")
        parts.append(f"SELECT '{f.name}' AS column_name, count(*) FILTER (WHERE {cond}) AS Total_Null, count(*) AS n FROM application")
    return (
        "SELECT column_name, Total_Null, 100.0 * Total_Null / n AS Missing_Percent, "
        "CAST(row_number() OVER (ORDER BY Total_Null DESC, column_name) AS INTEGER) AS rank FROM ("
        + " UNION ALL ".join(parts) + ")"
    )


MISSING_PROFILE_SQL = _missing_profile_sql()


def target_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications and default rate per income type."""
    return profiling.target_rate(read_table(spark, data_dir, "application"), "NAME_INCOME_TYPE")


TARGET_RATE_SQL = """
SELECT NAME_INCOME_TYPE AS value, count(*) AS n_contracts, avg(TARGET) AS target_mean
FROM application WHERE NAME_INCOME_TYPE IS NOT NULL GROUP BY 1
"""

CATEGORICAL_COLUMNS = ["NAME_CONTRACT_TYPE", "CODE_GENDER", "NAME_INCOME_TYPE", "OCCUPATION_TYPE", "ORGANIZATION_TYPE"]


def categorical_target_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per categorical application column and value: applications, default
    rate and rank by default rate."""
    return profiling.categorical_target_report(read_table(spark, data_dir, "application"), CATEGORICAL_COLUMNS)


CATEGORICAL_TARGET_REPORT_SQL = (
    "WITH r AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n_contracts, avg(TARGET) AS target_mean "
        f"FROM application WHERE {c} IS NOT NULL GROUP BY {c}"
        for c in CATEGORICAL_COLUMNS
    )
    + ") SELECT column_name, value, n_contracts, target_mean, CAST(row_number() OVER (PARTITION BY column_name "
    "ORDER BY target_mean DESC NULLS LAST, value COLLATE \"binary\") AS INTEGER) AS rank FROM r"
)


DENSITY_FEATURES = ["EXT_SOURCE_2", "EXT_SOURCE_3", "DAYS_BIRTH"]


def class_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of external scores and age, for repaid and defaulted
    applicants, on a 200-point grid."""
    return profiling.class_density(read_table(spark, data_dir, "application"), DENSITY_FEATURES)


CLASS_DENSITY_SQL = """
WITH v AS (
  SELECT f.feature, CASE WHEN TARGET = 0 THEN 1 ELSE 0 END AS c0, f.v FROM application,
  LATERAL (VALUES ('EXT_SOURCE_2', CASE WHEN isnan(EXT_SOURCE_2) THEN NULL ELSE EXT_SOURCE_2 END),
                  ('EXT_SOURCE_3', CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END),
                  ('DAYS_BIRTH', CAST(DAYS_BIRTH AS DOUBLE))) AS f(feature, v)
), t AS (SELECT feature, CASE WHEN c0 = 1 THEN 0 ELSE 1 END AS class, v FROM v WHERE v IS NOT NULL),
p AS (SELECT feature, class, count(*) AS n, min(v) AS lo, max(v) AS hi, 0.5 * stddev_samp(v) AS h
      FROM t GROUP BY 1, 2 HAVING count(*) >= 2 AND stddev_samp(v) > 0),
g AS (SELECT feature, class, n, h, i AS point_index,
             (lo - 3 * h) + i * ((hi - lo + 6 * h) / 199) AS x FROM p, range(200) r(i))
SELECT g.feature, CAST(g.class AS INTEGER) AS class, CAST(g.point_index AS INTEGER) AS point_index, g.x,
       sum(exp(-0.5 * pow((g.x - t.v) / g.h, 2)) / (g.h * sqrt(2 * pi()))) / g.n AS density
FROM g JOIN t ON g.feature = t.feature AND g.class = t.class
GROUP BY g.feature, g.class, g.point_index, g.x, g.n
"""


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values, null-spelling text and distinct values of every column
    of the five raw tables."""
    return profiling.data_quality_report(read_tables(spark, data_dir, CREDIT_TABLES))


def _data_quality_report_sql() -> str:
    from pyspark.sql.types import DoubleType, StringType

    parts = []
    for t, schema in CREDIT_TABLES.items():
        for f in schema.fields:
            c = f.name
            is_d = isinstance(f.dataType, DoubleType)
            miss = f"{c} IS NULL" + (f" OR isnan({c})" if is_d else "")
            tokens = (
                f"count(*) FILTER (WHERE lower({c}) IN ('nan', 'nat', 'none', 'null'))"
                if isinstance(f.dataType, StringType) else "0"
            )
            distinct = f"count(DISTINCT CASE WHEN isnan({c}) THEN NULL ELSE {c} END)" if is_d else f"count(DISTINCT {c})"
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {miss}) AS nulls, "
                f"CAST({tokens} AS BIGINT) AS null_tokens, {distinct} AS distinct_values FROM {t}"
            )
    return (
        "SELECT table_name, column_name, rows, nulls, null_tokens, distinct_values, "
        "CASE WHEN rows > 0 THEN 100.0 * nulls / rows END AS null_percent FROM ("
        + " UNION ALL ".join(parts) + ")"
    )


DATA_QUALITY_REPORT_SQL = _data_quality_report_sql()

PROFILE_METRICS = ["nulls", "null_tokens", "distinct_values", "null_percent"]


def sort_by_metric(spark: SparkSession, data_dir: str, metrics: list[str] = PROFILE_METRICS) -> DataFrame:
    """Columns of the five raw tables, ranked by each chosen measure of their profile."""
    return profiling.sort_by_metric(data_quality_report(spark, data_dir), metrics, ["table_name", "column_name"])


SORT_BY_METRIC_SQL = f"WITH p AS ({DATA_QUALITY_REPORT_SQL}), m AS (" + " UNION ALL ".join(
    f"SELECT '{metric}' AS metric, table_name, column_name, CAST({metric} AS DOUBLE) AS value FROM p" for metric in PROFILE_METRICS
) + """)
SELECT *, CAST(row_number() OVER (PARTITION BY metric ORDER BY value DESC NULLS LAST, table_name, column_name) AS INTEGER) AS rank FROM m
"""

CORRELATION_COLUMNS = [
    "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE", "EXT_SOURCE_2", "EXT_SOURCE_3",
    "DAYS_BIRTH", "TARGET",
]


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each pair of numeric application columns."""
    return profiling.feature_correlations(read_table(spark, data_dir, "application"), CORRELATION_COLUMNS)


def _feature_correlations_sql() -> str:
    names = sorted(CORRELATION_COLUMNS)

    def v(c):
        return f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"

    parts = []
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            both = f"{v(a)} IS NOT NULL AND {v(b)} IS NOT NULL"
            parts.append(
                f"SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) FILTER (WHERE {both}) AS n, "
                f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND var_pop({v(a)}) FILTER (WHERE {both}) > 0 "
                f"AND var_pop({v(b)}) FILTER (WHERE {both}) > 0 THEN corr({v(a)}, {v(b)}) FILTER (WHERE {both}) END AS corr "
                f"FROM application"
            )
    return " UNION ALL ".join(parts)


FEATURE_CORRELATIONS_SQL = _feature_correlations_sql()
