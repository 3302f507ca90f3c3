"""Reports that relate an applicant's history, age and means to default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditflow.jobs.features import BALANCE_FEATURES_SQL
from creditflow.plans import history as hp
from creditflow.sources.tables import read_table, read_tables

CREDIT_HISTORY = ["application", "previous_application", "bureau", "bureau_balance"]


def history_default_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate by each kind of earlier application, bureau credit and monthly status."""
    return hp.default_by_history(*read_tables(spark, data_dir, CREDIT_HISTORY).values())


def _history_default_sql() -> str:
    held = [
        f"SELECT SK_ID_CURR, 'previous_application' AS source, '{name}' AS column_name, {name} AS value "
        "FROM previous_application WHERE FLAG_LAST_APPL_PER_CONTRACT = 'Y'"
        for name in hp.PREVIOUS_KINDS
    ]
    held += [f"SELECT SK_ID_CURR, 'bureau', '{name}', {name} FROM bureau" for name in hp.BUREAU_KINDS]
    held.append("SELECT SK_ID_CURR, 'bureau_balance', 'STATUS', STATUS FROM bureau_balance JOIN bureau USING (SK_ID_BUREAU)")
    return f"""
WITH h AS ({" UNION ".join(held)})
SELECT source, column_name, value, count(*) AS applicants, count(TARGET) AS labelled, avg(TARGET) AS default_rate
FROM h JOIN application USING (SK_ID_CURR) WHERE value IS NOT NULL GROUP BY ALL
"""


HISTORY_DEFAULT_REPORT_SQL = _history_default_sql()


def time_delta_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate by years of age, of employment, and since the last application and bureau credit."""
    return hp.default_by_time_span(
        *[read_table(spark, data_dir, name) for name in ("application", "previous_application", "bureau")]
    )


TIME_DELTA_REPORT_SQL = """
WITH p AS (SELECT SK_ID_CURR, max(DAYS_DECISION) AS d FROM previous_application WHERE FLAG_LAST_APPL_PER_CONTRACT = 'Y' GROUP BY 1),
b AS (SELECT SK_ID_CURR, max(DAYS_CREDIT) AS d FROM bureau GROUP BY 1),
s AS (
  SELECT 'age' AS span, -DAYS_BIRTH AS days, TARGET FROM application
  UNION ALL SELECT 'employment', -nullif(DAYS_EMPLOYED, 365243), TARGET FROM application
  UNION ALL SELECT 'last_application', -p.d, TARGET FROM application a LEFT JOIN p ON a.SK_ID_CURR = p.SK_ID_CURR
  UNION ALL SELECT 'last_bureau_credit', -b.d, TARGET FROM application a LEFT JOIN b ON a.SK_ID_CURR = b.SK_ID_CURR)
SELECT span, CAST(floor(days / 365) AS BIGINT) AS years, count(*) AS applicants, count(TARGET) AS labelled, avg(TARGET) AS default_rate
FROM s GROUP BY ALL
"""


def risk_factor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per tenth of income, debt service, earlier loans, limit usage and overdue months."""
    applicants = hp.risk_factors(*read_tables(spark, data_dir, CREDIT_HISTORY).values())
    return hp.default_by_band(applicants, [name for name in applicants.columns if name != hp.LABEL])


RISK_FACTOR_REPORT_SQL = """
WITH m AS (""" + BALANCE_FEATURES_SQL + """),
p AS (SELECT SK_ID_CURR, count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS loans
      FROM previous_application WHERE FLAG_LAST_APPL_PER_CONTRACT = 'Y' GROUP BY 1),
u AS (SELECT SK_ID_CURR, round(sum(AMT_CREDIT_SUM_DEBT) / nullif(sum(AMT_CREDIT_SUM), 0), 4) AS used FROM bureau
      WHERE CREDIT_ACTIVE = 'Active' AND NOT isnan(AMT_CREDIT_SUM_DEBT) AND NOT isnan(AMT_CREDIT_SUM) GROUP BY 1),
o AS (SELECT SK_ID_CURR, sum(BAD_STATUS_COUNT) AS months FROM bureau JOIN m USING (SK_ID_BUREAU) GROUP BY 1),
f AS (
  SELECT 'income' AS factor, AMT_INCOME_TOTAL AS v, TARGET FROM application
  UNION ALL SELECT 'debt_service', AMT_ANNUITY / nullif(AMT_INCOME_TOTAL, 0), TARGET FROM application
  UNION ALL SELECT 'earlier_loans', coalesce(loans, 0), TARGET FROM application LEFT JOIN p USING (SK_ID_CURR)
  UNION ALL SELECT 'limit_usage', used, TARGET FROM application LEFT JOIN u USING (SK_ID_CURR)
  UNION ALL SELECT 'bad_months', CAST(months AS DOUBLE), TARGET FROM application LEFT JOIN o USING (SK_ID_CURR)),
k AS (SELECT factor, CASE WHEN isfinite(v) THEN v END AS v, TARGET FROM f),
r AS (SELECT *, rank() OVER (PARTITION BY factor ORDER BY v NULLS LAST) - 1 AS smaller, count(v) OVER (PARTITION BY factor) AS n FROM k)
SELECT factor, CASE WHEN v IS NOT NULL THEN CAST(1 + 10 * smaller // n AS INTEGER) END AS band, count(*) AS applicants,
       count(TARGET) AS labelled, avg(TARGET) AS default_rate, min(v) AS min_value, max(v) AS max_value
FROM r GROUP BY ALL
"""
