"""Feature jobs: the per-applicant blocks, their parts and the training tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.functions.expressions import flag, nan_to_null
from creditflow.operators.aggregates import aggregate_by_segment
from creditflow.operators.columns import add_suffix, q
from creditflow.plans import features as fp
from creditflow.plans.modeling import for_each_segment
from creditflow.sources.sinks import write_table
from creditflow.sources.tables import read_table, read_tables
from creditflow.sources.workspace import run_folder


def installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant: total paid, late instalments and short instalments."""
    return fp.installment_features(read_table(spark, data_dir, "installments_payments"))


INSTALLMENT_FEATURES_SQL = """
WITH p AS (
  SELECT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_NUMBER,
         CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END AS AMT_INSTALMENT,
         CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END AS AMT_PAYMENT,
         CASE WHEN isnan(DAYS_ENTRY_PAYMENT) THEN NULL ELSE DAYS_ENTRY_PAYMENT END AS DAYS_ENTRY_PAYMENT,
         CASE WHEN isnan(DAYS_INSTALMENT) THEN NULL ELSE DAYS_INSTALMENT END AS DAYS_INSTALMENT
  FROM installments_payments
), i AS (
  SELECT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_NUMBER, AMT_INSTALMENT,
         coalesce(sum(AMT_PAYMENT), 0) AS paid, max(DAYS_ENTRY_PAYMENT) AS last_day, min(DAYS_INSTALMENT) AS due_day
  FROM p
  WHERE SK_ID_PREV IS NOT NULL AND SK_ID_CURR IS NOT NULL AND NUM_INSTALMENT_NUMBER IS NOT NULL
    AND AMT_INSTALMENT IS NOT NULL
  GROUP BY 1, 2, 3, 4
)
SELECT SK_ID_CURR, sum(paid) AS AMT_PAYMENT,
       CAST(sum(CASE WHEN due_day < last_day THEN 1 ELSE 0 END) AS BIGINT) AS LATE_PAY,
       CAST(sum(CASE WHEN paid < AMT_INSTALMENT THEN 1 ELSE 0 END) AS BIGINT) AS AMT_MISS
FROM i GROUP BY SK_ID_CURR
"""


def collapse_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial payments of one instalment merged into one row."""
    out = fp.collapse_payments(read_table(spark, data_dir, "installments_payments"))
    return out.select(*fp.INSTALMENT_KEYS, "AMT_PAYMENT", "DAYS_ENTRY_PAYMENT", "DAYS_INSTALMENT")


COLLAPSE_PAYMENTS_SQL = """
WITH p AS (
  SELECT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_NUMBER,
         CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END AS AMT_INSTALMENT,
         CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END AS AMT_PAYMENT,
         CASE WHEN isnan(DAYS_ENTRY_PAYMENT) THEN NULL ELSE DAYS_ENTRY_PAYMENT END AS DAYS_ENTRY_PAYMENT,
         CASE WHEN isnan(DAYS_INSTALMENT) THEN NULL ELSE DAYS_INSTALMENT END AS DAYS_INSTALMENT
  FROM installments_payments
)
SELECT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_NUMBER, AMT_INSTALMENT,
       coalesce(sum(AMT_PAYMENT), 0) AS AMT_PAYMENT, max(DAYS_ENTRY_PAYMENT) AS DAYS_ENTRY_PAYMENT,
       min(DAYS_INSTALMENT) AS DAYS_INSTALMENT
FROM p
WHERE SK_ID_PREV IS NOT NULL AND SK_ID_CURR IS NOT NULL AND NUM_INSTALMENT_NUMBER IS NOT NULL
  AND AMT_INSTALMENT IS NOT NULL
GROUP BY 1, 2, 3, 4
"""


def comparison_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment row flagged late and short; NaN read as null."""
    p = read_table(spark, data_dir, "installments_payments")
    rows = p.select(
        "SK_ID_PREV", "SK_ID_CURR", "NUM_INSTALMENT_NUMBER",
        *[nan_to_null(c).alias(c) for c in ("DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT", "AMT_INSTALMENT", "AMT_PAYMENT")],
    )
    return fp.payment_flags(rows)


COMPARISON_FLAGS_SQL = """
WITH p AS (
  SELECT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_NUMBER,
         CASE WHEN isnan(DAYS_INSTALMENT) THEN NULL ELSE DAYS_INSTALMENT END AS DAYS_INSTALMENT,
         CASE WHEN isnan(DAYS_ENTRY_PAYMENT) THEN NULL ELSE DAYS_ENTRY_PAYMENT END AS DAYS_ENTRY_PAYMENT,
         CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END AS AMT_INSTALMENT,
         CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END AS AMT_PAYMENT
  FROM installments_payments
)
SELECT *, CASE WHEN DAYS_INSTALMENT < DAYS_ENTRY_PAYMENT THEN 1 ELSE 0 END AS LATE_PAY,
          CASE WHEN AMT_PAYMENT < AMT_INSTALMENT THEN 1 ELSE 0 END AS AMT_MISS
FROM p
"""


def bad_status_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every monthly balance row with ``bad`` = 1 for an overdue status."""
    b = read_table(spark, data_dir, "bureau_balance")
    return b.select("SK_ID_BUREAU", "MONTHS_BALANCE", "STATUS", fp.bad_status(q("STATUS")).alias("bad"))


BAD_STATUS_FLAG_SQL = """
SELECT SK_ID_BUREAU, MONTHS_BALANCE, STATUS,
       CASE WHEN STATUS IN ('1', '2', '3', '4', '5') THEN 1 ELSE 0 END AS bad
FROM bureau_balance
"""


def balance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overdue months per bureau credit."""
    return fp.balance_features(read_table(spark, data_dir, "bureau_balance"))


BALANCE_FEATURES_SQL = """
SELECT SK_ID_BUREAU, CAST(count(*) FILTER (WHERE STATUS IN ('1', '2', '3', '4', '5')) AS BIGINT) AS BAD_STATUS_COUNT
FROM bureau_balance WHERE SK_ID_BUREAU IS NOT NULL GROUP BY SK_ID_BUREAU
"""


def join_child_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bureau credit with its overdue-month count, null without history."""
    credits = fp.credits_with_rollup(read_table(spark, data_dir, "bureau"), read_table(spark, data_dir, "bureau_balance"))
    return credits.select("SK_ID_BUREAU", "SK_ID_CURR", "BAD_STATUS_COUNT")


JOIN_CHILD_ROLLUP_SQL = """
WITH r AS (""" + BALANCE_FEATURES_SQL + """)
SELECT b.SK_ID_BUREAU, b.SK_ID_CURR, r.BAD_STATUS_COUNT
FROM bureau b LEFT JOIN r ON b.SK_ID_BUREAU = r.SK_ID_BUREAU
"""


def previous_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier applications rolled up per applicant."""
    return fp.previous_features(read_table(spark, data_dir, "previous_application"))


def _previous_features_sql() -> str:
    shares = ",\n  ".join(
        f"avg(CASE WHEN {c} IS NOT DISTINCT FROM '{v}' THEN 1 ELSE 0 END) AS \"{c}_{v.replace(' ', '_')}_mean\""
        for c, vs in fp.PREVIOUS_CATEGORIES.items()
        for v in vs
    )
    return f"""
WITH kept AS (
  SELECT * FROM previous_application WHERE FLAG_LAST_APPL_PER_CONTRACT = 'Y' AND SK_ID_CURR IS NOT NULL
), mode AS (
  SELECT NAME_PORTFOLIO AS m FROM kept WHERE NAME_PORTFOLIO IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
), rows AS (
  SELECT SK_ID_CURR, SK_ID_PREV,
    coalesce(NAME_CONTRACT_TYPE, (SELECT m FROM mode)) AS NAME_CONTRACT_TYPE,
    coalesce(NAME_PORTFOLIO, (SELECT m FROM mode)) AS NAME_PORTFOLIO,
    coalesce(NAME_CONTRACT_STATUS, (SELECT m FROM mode)) AS NAME_CONTRACT_STATUS,
    CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS AMT_ANNUITY,
    CASE WHEN AMT_ANNUITY = 0 OR isnan(AMT_CREDIT / AMT_ANNUITY) OR isinf(AMT_CREDIT / AMT_ANNUITY) THEN NULL
         ELSE AMT_CREDIT / AMT_ANNUITY END AS CREDIT_TO_ANNUITY_RATIO,
    CASE WHEN isnan(AMT_APPLICATION - AMT_CREDIT) OR isinf(AMT_APPLICATION - AMT_CREDIT) THEN NULL
         ELSE AMT_APPLICATION - AMT_CREDIT END AS APPLICATION_CREDIT_DIFF
  FROM kept
)
SELECT SK_ID_CURR,
  {shares},
  min(AMT_ANNUITY) AS AMT_ANNUITY_min, max(AMT_ANNUITY) AS AMT_ANNUITY_max, avg(AMT_ANNUITY) AS AMT_ANNUITY_mean,
  avg(CREDIT_TO_ANNUITY_RATIO) AS CREDIT_TO_ANNUITY_RATIO_mean, max(CREDIT_TO_ANNUITY_RATIO) AS CREDIT_TO_ANNUITY_RATIO_max,
  min(APPLICATION_CREDIT_DIFF) AS APPLICATION_CREDIT_DIFF_min, max(APPLICATION_CREDIT_DIFF) AS APPLICATION_CREDIT_DIFF_max,
  avg(APPLICATION_CREDIT_DIFF) AS APPLICATION_CREDIT_DIFF_mean,
  CAST(count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS DOUBLE) AS PREV_REFUSED_COUNT_mean,
  CAST(count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS DOUBLE) AS PREV_APPROVED_COUNT_mean,
  CAST(count(DISTINCT SK_ID_PREV) AS BIGINT) AS SK_ID_PREV_nunique
FROM rows GROUP BY SK_ID_CURR
"""


PREVIOUS_FEATURES_SQL = _previous_features_sql()


def application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 39 application features, nulls filled from class means."""
    return fp.application_features(read_table(spark, data_dir, "application"))


def _application_features_sql() -> str:
    from creditflow.functions.expressions import sanitize_name
    from creditflow.schemas import INCOME_TYPES, OCCUPATION_TYPES

    def nn(c):
        return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"

    inds = []
    for col, vals in (("NAME_INCOME_TYPE", INCOME_TYPES), ("OCCUPATION_TYPE", OCCUPATION_TYPES)):
        for v in vals:
            inds.append(f"CASE WHEN {col} = '{v}' THEN 1 ELSE 0 END AS {col}_{sanitize_name(v)}")
        inds.append(f"CASE WHEN {col} IS NULL OR lower({col}) IN ('nan', 'none', 'null') THEN 1 ELSE 0 END AS {col}_nan")
    feats = fp.APPLICATION_FEATURES
    types = {"CNT_CHILDREN": "BIGINT", "DAYS_BIRTH": "BIGINT", "ORGANIZATION_TYPE": "BIGINT"}
    for c in fp.INCOME_INDICATORS + fp.OCCUPATION_INDICATORS:
        types[c] = "INTEGER"
    means = ", ".join(f"avg({c}) AS {c}" for c in feats)
    filled = ", ".join(
        f"coalesce(b.{c}, CAST(m.{c} AS {types.get(c, 'DOUBLE')})) AS {c}" for c in feats
    )
    indicators = ",\n    ".join(inds)
    return f"""
WITH dict AS (
  SELECT ORGANIZATION_TYPE AS t, row_number() OVER (ORDER BY min(SK_ID_CURR), ORGANIZATION_TYPE) - 1 AS code
  FROM application WHERE ORGANIZATION_TYPE IS NOT NULL GROUP BY 1
), base AS (
  SELECT a.SK_ID_CURR, a.TARGET, a.CNT_CHILDREN, {nn('a.AMT_INCOME_TOTAL')} AS AMT_INCOME_TOTAL, a.DAYS_BIRTH,
    CAST(CASE WHEN a.DAYS_EMPLOYED = 365243 THEN NULL ELSE a.DAYS_EMPLOYED END AS DOUBLE) AS DAYS_EMPLOYED,
    CASE WHEN a.ORGANIZATION_TYPE IS NULL THEN -1 ELSE d.code END AS ORGANIZATION_TYPE,
    {nn('a.EXT_SOURCE_2')} AS EXT_SOURCE_2, {nn('a.EXT_SOURCE_3')} AS EXT_SOURCE_3,
    {nn('a.DEF_60_CNT_SOCIAL_CIRCLE')} AS DEF_60_CNT_SOCIAL_CIRCLE,
    {nn('a.AMT_REQ_CREDIT_BUREAU_DAY')} AS AMT_REQ_CREDIT_BUREAU_DAY,
    {nn('a.AMT_REQ_CREDIT_BUREAU_YEAR')} AS AMT_REQ_CREDIT_BUREAU_YEAR,
    CASE WHEN a.AMT_CREDIT = 0 OR isnan(a.AMT_ANNUITY / a.AMT_CREDIT) OR isinf(a.AMT_ANNUITY / a.AMT_CREDIT)
         THEN NULL ELSE a.AMT_ANNUITY / a.AMT_CREDIT END AS ANNUITY_OVER_CREDIT_RATIO,
    {indicators}
  FROM application a LEFT JOIN dict d ON a.ORGANIZATION_TYPE = d.t
), m AS (SELECT TARGET, {means} FROM base WHERE TARGET IS NOT NULL GROUP BY TARGET)
SELECT b.SK_ID_CURR, b.TARGET, {filled}
FROM base b LEFT JOIN m ON b.TARGET = m.TARGET
"""


APPLICATION_FEATURES_SQL = _application_features_sql()


def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 62 bureau features of applicants with an active credit."""
    return fp.bureau_features(read_table(spark, data_dir, "bureau"), read_table(spark, data_dir, "bureau_balance"))


def _bureau_features_sql() -> str:
    from creditflow.functions.expressions import sanitize_name

    doubles = {"AMT_CREDIT_SUM_OVERDUE", "AMT_CREDIT_MAX_OVERDUE", "AMT_CREDIT_SUM_DEBT"}
    fn = {"max": "max", "mean": "avg", "sum": "sum"}
    cols = []
    for suffix, seg in fp.BUREAU_SEGMENTS.items():
        in_seg = f"CREDIT_ACTIVE = '{seg}'"
        for c, vs in fp.BUREAU_CATEGORIES.items():
            for v in vs:
                cols.append(
                    f"avg(CASE WHEN {in_seg} THEN (CASE WHEN {c} IS NOT DISTINCT FROM '{v}' THEN 1 ELSE 0 END) END) "
                    f"AS \"{c}_{sanitize_name(v)}_mean{suffix}\""
                )
        for c, aggs in fp.BUREAU_SPEC.items():
            v = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c in doubles else c
            for a in aggs:
                expr = f"CAST({fn[a]}({v}) FILTER (WHERE {in_seg}) AS DOUBLE)"
                if a == "sum":
                    expr = f"CASE WHEN count(*) FILTER (WHERE {in_seg}) > 0 THEN coalesce({expr}, 0) END"
                cols.append(f"{expr} AS {c}_{a}{suffix}")
    return f"""
WITH r AS ({BALANCE_FEATURES_SQL}),
c AS (SELECT b.*, r.BAD_STATUS_COUNT FROM bureau b LEFT JOIN r ON b.SK_ID_BUREAU = r.SK_ID_BUREAU
      WHERE b.SK_ID_CURR IS NOT NULL AND b.CREDIT_ACTIVE IN ('Active', 'Closed'))
SELECT SK_ID_CURR, {", ".join(cols)}
FROM c GROUP BY SK_ID_CURR HAVING count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') > 0
"""


BUREAU_FEATURES_SQL = _bureau_features_sql()


def overdue_and_debt_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overdue days and debt of active and of closed credits per applicant."""
    bureau = read_table(spark, data_dir, "bureau")
    spec = {"CREDIT_DAY_OVERDUE": ["mean", "max"], "AMT_CREDIT_SUM_DEBT": ["sum"]}
    return aggregate_by_segment(bureau, "SK_ID_CURR", "CREDIT_ACTIVE", fp.BUREAU_SEGMENTS, spec)


AGGREGATE_BY_SEGMENT_SQL = """
SELECT SK_ID_CURR,
  avg(CREDIT_DAY_OVERDUE) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS CREDIT_DAY_OVERDUE_mean_active,
  CAST(max(CREDIT_DAY_OVERDUE) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS DOUBLE) AS CREDIT_DAY_OVERDUE_max_active,
  CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') > 0 THEN
    coalesce(sum(CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END) FILTER (WHERE CREDIT_ACTIVE = 'Active'), 0) END
    AS AMT_CREDIT_SUM_DEBT_sum_active,
  avg(CREDIT_DAY_OVERDUE) FILTER (WHERE CREDIT_ACTIVE = 'Closed') AS CREDIT_DAY_OVERDUE_mean_closed,
  CAST(max(CREDIT_DAY_OVERDUE) FILTER (WHERE CREDIT_ACTIVE = 'Closed') AS DOUBLE) AS CREDIT_DAY_OVERDUE_max_closed,
  CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') > 0 THEN
    coalesce(sum(CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END) FILTER (WHERE CREDIT_ACTIVE = 'Closed'), 0) END
    AS AMT_CREDIT_SUM_DEBT_sum_closed
FROM bureau WHERE SK_ID_CURR IS NOT NULL AND CREDIT_ACTIVE IN ('Active', 'Closed')
GROUP BY SK_ID_CURR
"""


def join_active_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debt of active credits with debt of closed credits alongside, for
    applicants with an active credit.  The active and closed rollups come
    from one grouped pass over the bureau, so the join is fused away."""
    bureau = read_table(spark, data_dir, "bureau")
    out = aggregate_by_segment(
        bureau, "SK_ID_CURR", "CREDIT_ACTIVE", fp.BUREAU_SEGMENTS, {"AMT_CREDIT_SUM_DEBT": ["sum"]}, require="_active"
    )
    return out.select(
        "SK_ID_CURR",
        F.col("AMT_CREDIT_SUM_DEBT_sum_active").alias("debt_active"),
        F.col("AMT_CREDIT_SUM_DEBT_sum_closed").alias("debt_closed"),
    )


JOIN_ACTIVE_CLOSED_SQL = """
WITH s AS (
  SELECT SK_ID_CURR, CREDIT_ACTIVE, count(*) AS n,
         coalesce(sum(CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END), 0) AS debt
  FROM bureau WHERE CREDIT_ACTIVE IN ('Active', 'Closed') AND SK_ID_CURR IS NOT NULL GROUP BY 1, 2
)
SELECT a.SK_ID_CURR, a.debt AS debt_active, c.debt AS debt_closed
FROM s a LEFT JOIN s c ON a.SK_ID_CURR = c.SK_ID_CURR AND c.CREDIT_ACTIVE = 'Closed'
WHERE a.CREDIT_ACTIVE = 'Active'
"""


def debt_statistics_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debt max and mean per applicant, named ``<column>_<aggregate>_active``."""
    from creditflow.operators.aggregates import aggregate_by_spec

    bureau = read_table(spark, data_dir, "bureau")
    agg = aggregate_by_spec(bureau, "SK_ID_CURR", {"AMT_CREDIT_SUM_DEBT": ["max", "mean"]})
    return add_suffix(agg, "_active", keep=["SK_ID_CURR"])


RENAME_COLUMNS_SQL = """
SELECT SK_ID_CURR,
  max(CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END) AS AMT_CREDIT_SUM_DEBT_max_active,
  avg(CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END) AS AMT_CREDIT_SUM_DEBT_mean_active
FROM bureau WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
"""


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each applicant's bureau credits in each activity state."""
    from creditflow.operators.aggregates import category_shares as shares
    from creditflow.schemas import CREDIT_ACTIVE_STATES

    return shares(read_table(spark, data_dir, "bureau"), "SK_ID_CURR", "CREDIT_ACTIVE", CREDIT_ACTIVE_STATES)


CATEGORY_SHARES_SQL = """
SELECT SK_ID_CURR,
  avg(CASE WHEN CREDIT_ACTIVE IS NOT DISTINCT FROM 'Active' THEN 1 ELSE 0 END) AS CREDIT_ACTIVE_Active_mean,
  avg(CASE WHEN CREDIT_ACTIVE IS NOT DISTINCT FROM 'Bad debt' THEN 1 ELSE 0 END) AS CREDIT_ACTIVE_Bad_debt_mean,
  avg(CASE WHEN CREDIT_ACTIVE IS NOT DISTINCT FROM 'Closed' THEN 1 ELSE 0 END) AS CREDIT_ACTIVE_Closed_mean,
  avg(CASE WHEN CREDIT_ACTIVE IS NOT DISTINCT FROM 'Sold' THEN 1 ELSE 0 END) AS CREDIT_ACTIVE_Sold_mean
FROM bureau WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
"""


def presence_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """``with_previous`` = 1 for applicants with a last-per-contract earlier
    application.  A left semi-style lookup: distinct applicants of the kept
    rows joined onto applications."""
    app = read_table(spark, data_dir, "application").select("SK_ID_CURR")
    having = fp.last_applications(read_table(spark, data_dir, "previous_application")).select(
        F.col("SK_ID_CURR").alias("_k")
    ).distinct()
    return app.join(having, F.col("SK_ID_CURR") == F.col("_k"), "left").select(
        "SK_ID_CURR", flag(F.col("_k").isNotNull()).alias("with_previous")
    )


PRESENCE_FLAG_SQL = """
SELECT a.SK_ID_CURR,
  CASE WHEN a.SK_ID_CURR IN (SELECT SK_ID_CURR FROM previous_application WHERE FLAG_LAST_APPL_PER_CONTRACT = 'Y'
                             AND SK_ID_CURR IS NOT NULL) THEN 1 ELSE 0 END AS with_previous
FROM application a
"""


def join_feature_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every application with one column from each joined block."""
    tables = read_tables(spark, data_dir)
    app = tables["application"].select("SK_ID_CURR")
    prev = fp.previous_features(tables["previous_application"]).select("SK_ID_CURR", "AMT_ANNUITY_mean")
    inst = fp.installment_features(tables["installments_payments"]).select("SK_ID_CURR", "AMT_PAYMENT")
    bur = fp.bureau_features(tables["bureau"], tables["bureau_balance"]).select(
        "SK_ID_CURR", "AMT_CREDIT_SUM_DEBT_sum_active"
    )
    return app.join(prev, "SK_ID_CURR", "left").join(inst, "SK_ID_CURR", "left").join(bur, "SK_ID_CURR", "left")


JOIN_FEATURE_BLOCKS_SQL = f"""
WITH prev AS ({PREVIOUS_FEATURES_SQL}), inst AS ({INSTALLMENT_FEATURES_SQL}), bur AS ({BUREAU_FEATURES_SQL})
SELECT a.SK_ID_CURR, prev.AMT_ANNUITY_mean, inst.AMT_PAYMENT, bur.AMT_CREDIT_SUM_DEBT_sum_active
FROM application a LEFT JOIN prev ON a.SK_ID_CURR = prev.SK_ID_CURR LEFT JOIN inst ON a.SK_ID_CURR = inst.SK_ID_CURR
LEFT JOIN bur ON a.SK_ID_CURR = bur.SK_ID_CURR
"""


def _build_training_tables_sql() -> str:
    feats = fp.WITH_BUREAU_FEATURES
    pick = ", ".join(f'CAST(j."{c}" AS DOUBLE) AS "{c}"' for c in feats)
    means = ", ".join(f'avg("{c}") AS "{c}"' for c in feats)
    filled = ", ".join(f'coalesce(j."{c}", m."{c}") AS "{c}"' for c in feats)

    def side(segment, cols):
        names = ", ".join(f'"{c}"' for c in cols)
        return (
            f"SELECT SK_ID_CURR, '{segment}' AS segment, TARGET, feature, value FROM {segment} "
            f"UNPIVOT INCLUDE NULLS (value FOR feature IN ({names}))"
        )

    def side_cte(segment, cols):
        names = ", ".join(f'"{c}"' for c in cols)
        return f"{segment} AS (SELECT SK_ID_CURR, TARGET, {names} FROM f WHERE segment = '{segment}')"

    return f"""
WITH app AS ({APPLICATION_FEATURES_SQL}), prev AS ({PREVIOUS_FEATURES_SQL}), inst AS ({INSTALLMENT_FEATURES_SQL}),
bur AS ({BUREAU_FEATURES_SQL}),
j0 AS (
  SELECT app.*, prev.* EXCLUDE (SK_ID_CURR), inst.* EXCLUDE (SK_ID_CURR), bur.* EXCLUDE (SK_ID_CURR),
         CASE WHEN bur.SK_ID_CURR IS NOT NULL THEN 'with_bureau' ELSE 'no_bureau' END AS segment,
         CASE WHEN prev.SK_ID_PREV_nunique IS NOT NULL THEN 1 ELSE 0 END AS with_previous
  FROM app LEFT JOIN prev ON app.SK_ID_CURR = prev.SK_ID_CURR LEFT JOIN inst ON app.SK_ID_CURR = inst.SK_ID_CURR
  LEFT JOIN bur ON app.SK_ID_CURR = bur.SK_ID_CURR
),
j AS (SELECT j.SK_ID_CURR, j.TARGET, j.segment, {pick} FROM j0 j),
m AS (SELECT segment, TARGET, {means} FROM j WHERE TARGET IS NOT NULL GROUP BY segment, TARGET),
f AS (SELECT j.SK_ID_CURR, j.TARGET, j.segment, {filled} FROM j LEFT JOIN m ON j.segment = m.segment AND j.TARGET = m.TARGET),
{side_cte("with_bureau", fp.WITH_BUREAU_FEATURES)},
{side_cte("no_bureau", fp.NO_BUREAU_FEATURES)}
{side("with_bureau", fp.WITH_BUREAU_FEATURES)}
UNION ALL
{side("no_bureau", fp.NO_BUREAU_FEATURES)}
"""


BUILD_TRAINING_TABLES_SQL = _build_training_tables_sql()
INSPECT_APPLICANT_SQL = f"SELECT * FROM ({BUILD_TRAINING_TABLES_SQL}) WHERE SK_ID_CURR IN (100002, 100006)"


def build_training_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both training tables, write them and the organisation
    dictionary to a fresh run folder, and return the stored tables in long
    form (one row per applicant and feature)."""
    out = run_folder(spark, "training-tables")
    return write_training_tables(spark, read_tables(spark, data_dir), out)


def write_training_tables(spark: SparkSession, tables: dict, out: str) -> DataFrame:
    built = fp.training_tables(tables, label_fill=True, stage_dir=f"{out}/joined")
    outputs = {"with_bureau": built.with_bureau, "no_bureau": built.no_bureau, "organisation_dictionary": built.dictionary}
    # The three writes are independent jobs over the staged table; they run
    # concurrently.
    for_each_segment(lambda name: write_table(outputs[name], f"{out}/{name}"), list(outputs))
    stored_with = spark.read.parquet(f"{out}/with_bureau")
    stored_without = spark.read.parquet(f"{out}/no_bureau")
    return fp.to_long(stored_with, "with_bureau", fp.WITH_BUREAU_FEATURES).unionByName(
        fp.to_long(stored_without, "no_bureau", fp.NO_BUREAU_FEATURES)
    )


def inspect_applicant(spark: SparkSession, data_dir: str, applicants=(100002, 100006)) -> DataFrame:
    """Chosen applicants' training features as name/value pairs."""
    return build_training_tables(spark, data_dir).where(F.col("SK_ID_CURR").isin(list(applicants)))


def split_by_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the joined applicant table on having earlier applications, write
    both sides (the side without history keeps only columns with at least
    1,000 values) and report, per side, each column's non-null count and
    whether it is kept."""
    from creditflow.operators.profiling import non_null_counts

    folder = run_folder(spark, "history-split")
    joined = fp.join_feature_blocks(fp.feature_blocks(read_tables(spark, data_dir)))
    write_table(joined, f"{folder}/joined")
    stored = spark.read.parquet(f"{folder}/joined")
    with_history, without_kept, report = fp.split_by_history(stored)
    write_table(with_history, f"{folder}/with_previous")
    if without_kept.columns:
        # A side whose every column is too sparse has nothing to store.
        write_table(without_kept, f"{folder}/without_previous")
    kept_with = non_null_counts(with_history).select(
        F.lit("with_previous").alias("side"), "column_name", "non_null_count", F.lit(True).alias("kept")
    )
    kept_without = report.select(F.lit("without_previous").alias("side"), "column_name", "non_null_count", "kept")
    return kept_with.unionByName(kept_without)


def _split_by_history_sql() -> str:
    cols = (
        ["SK_ID_CURR", "TARGET"] + fp.APPLICATION_FEATURES + fp.PREVIOUS_FEATURES + ["SK_ID_PREV_nunique"]
        + fp.INSTALLMENT_FEATURES + fp.BUREAU_FEATURES + ["segment", "with_previous"]
    )

    def present(c):
        if c == "segment":
            return f'"{c}" IS NOT NULL'
        return f'"{c}" IS NOT NULL AND NOT isnan(CAST("{c}" AS DOUBLE))'

    def side(name, cond, kept):
        return " UNION ALL ".join(
            f"SELECT '{name}' AS side, '{c}' AS column_name, count(*) FILTER (WHERE {present(c)}) AS non_null_count, "
            f"{kept.format(n=f'count(*) FILTER (WHERE {present(c)})')} AS kept FROM j0 WHERE {cond}"
            for c in cols
        )

    joined = BUILD_TRAINING_TABLES_SQL.split("\nj AS (")[0].rstrip().rstrip(",")
    return (
        joined + "\n"
        + side("with_previous", "SK_ID_PREV_nunique IS NOT NULL", "true")
        + " UNION ALL "
        + side("without_previous", "SK_ID_PREV_nunique IS NULL", "{n} >= 1000")
    )


SPLIT_BY_HISTORY_SQL = _split_by_history_sql()
