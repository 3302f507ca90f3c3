"""Reports that watch data, features and models: drift, links, feature choice, risk bands."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.jobs.models import fit_segments, stored_training_tables
from creditflow.jobs.requests import PARSE_REQUESTS_SQL
from creditflow.plans import features as fp
from creditflow.plans import modeling as md
from creditflow.plans import reports as rp
from creditflow.plans.requests import accepted, parse_requests
from creditflow.sources.sinks import write_table
from creditflow.sources.tables import read_table, read_tables
from creditflow.sources.workspace import run_folder

#: Child table, parent table and the key that links them.
LINKS = [
    ("previous_application", "application", "SK_ID_CURR"),
    ("installments_payments", "application", "SK_ID_CURR"),
    ("installments_payments", "previous_application", "SK_ID_PREV"),
    ("bureau", "application", "SK_ID_CURR"),
    ("bureau_balance", "bureau", "SK_ID_BUREAU"),
]


def _in_one(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def link_integrity_report(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """How many child rows of the raw credit tables lack their parent.  The
    orphan rows of each link are written to ``<folder>/<child>-<parent>``
    (by default a new run folder) for review."""
    tables = read_tables(spark, data_dir)
    folder = folder or run_folder(spark, "orphans")

    def check(link: tuple[str, str, str]) -> DataFrame:
        child, parent, key = link
        counts, rows = rp.orphans(tables[child], tables[parent], key)
        write_table(rows, f"{folder}/{child}-{parent}")
        names = {"child_table": F.lit(child), "parent_table": F.lit(parent), "key_column": F.lit(key)}
        return counts.select(*[value.alias(name) for name, value in names.items()], "row_count", "orphan_rows", "orphan_keys")

    return _in_one(md.for_each_segment(check, LINKS))


LINK_INTEGRITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{child}' AS child_table, '{parent}' AS parent_table, '{key}' AS key_column, count(*) AS row_count, "
    f"count(*) FILTER (WHERE p.k IS NULL) AS orphan_rows, count(DISTINCT c.{key}) FILTER (WHERE p.k IS NULL) AS orphan_keys "
    f"FROM {child} c LEFT JOIN (SELECT DISTINCT {key} AS k FROM {parent}) p ON c.{key} = p.k"
    for child, parent, key in LINKS
)


def request_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each week's accepted requests are, field by field, from the
    applications that the models learned from."""
    requests = accepted(parse_requests(read_table(spark, data_dir, "scoring_requests")))
    return rp.weekly_drift(requests, read_table(spark, data_dir, "application"))


def _request_drift_sql() -> str:
    weeks = "CAST(date_trunc('week', received_at) AS DATE) AS week"

    def long(table: str, first: str, names: dict[str, str], kind: str) -> str:
        null = "'nan'" if kind == "VARCHAR" else "NULL"
        return " UNION ALL ".join(
            f"SELECT {first}'{name}' AS field, coalesce(CAST({own} AS {kind}), {null}) AS v FROM {table}" for name, own in names.items()
        )

    same = lambda names: dict(zip(names, names))
    return f"""
WITH r AS (SELECT *, {weeks} FROM ({PARSE_REQUESTS_SQL}) WHERE reject_reason IS NULL),
n AS (SELECT * FROM ({long("r", "week, ", same(rp.SHARED_NUMBERS), "DOUBLE")}) WHERE v IS NOT NULL AND NOT isnan(v)),
a AS (SELECT * FROM ({long("application", "", rp.SHARED_NUMBERS, "DOUBLE")}) WHERE v IS NOT NULL AND NOT isnan(v)),
x AS (SELECT field, v FROM n UNION SELECT field, v FROM a),
w AS (SELECT DISTINCT field, week FROM n),
nc AS (SELECT field, week, v, count(*) AS k FROM n GROUP BY ALL),
ac AS (SELECT field, v, count(*) AS k FROM a GROUP BY ALL),
g AS (SELECT w.field, w.week,
        sum(coalesce(nc.k, 0)) OVER o / sum(coalesce(nc.k, 0)) OVER e AS p,
        sum(coalesce(ac.k, 0)) OVER o / nullif(sum(coalesce(ac.k, 0)) OVER e, 0) AS q
      FROM w JOIN x ON w.field = x.field LEFT JOIN nc ON nc.field = w.field AND nc.week = w.week AND nc.v = x.v
      LEFT JOIN ac ON ac.field = w.field AND ac.v = x.v
      WINDOW e AS (PARTITION BY w.field, w.week), o AS (PARTITION BY w.field, w.week ORDER BY x.v)),
t AS ({long("r", "week, ", same(rp.SHARED_TEXTS), "VARCHAR")}),
b AS ({long("application", "", rp.SHARED_TEXTS, "VARCHAR")}),
y AS (SELECT field, v FROM t UNION SELECT field, v FROM b),
d AS (SELECT field, week, max(abs(p - q)) AS distance FROM g GROUP BY ALL
      UNION ALL
      SELECT z.field, z.week, CASE WHEN (SELECT count(*) FROM application) > 0 THEN sum(abs(
          (SELECT count(*) FROM t WHERE t.field = z.field AND t.week = z.week AND t.v = z.v) / z.requests
          - (SELECT count(*) FROM b WHERE b.field = z.field AND b.v = z.v) / (SELECT count(*) FROM application))) / 2 END
      FROM (SELECT y.field, y.v, s.week, s.requests FROM y, (SELECT week, count(*) AS requests FROM r GROUP BY week) s) z GROUP BY ALL),
f AS (SELECT unnest([{", ".join(f"'{name}'" for name in [*rp.SHARED_NUMBERS, *rp.SHARED_TEXTS])}]) AS field)
SELECT f.field, s.week, s.requests, d.distance
FROM f CROSS JOIN (SELECT week, count(*) AS requests FROM r GROUP BY week) s LEFT JOIN d ON d.field = f.field AND d.week = s.week
"""


REQUEST_DRIFT_REPORT_SQL = _request_drift_sql()


def risk_band_report(spark: SparkSession, data_dir: str, params: md.TreeParams | None = None) -> DataFrame:
    """How well each segment's model ranks its hold-out: default rate and
    captured defaults per tenth of the applicants, riskiest first."""
    _, results = fit_segments(spark, data_dir, params)
    return _in_one([
        rp.risk_bands(r.test_predictions).select(F.lit(r.segment).alias("segment"), "*") for r in results
    ])


def feature_selection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which features of each training table vary and are not nearly the same as another one."""
    tables = stored_training_tables(spark, data_dir, label_fill=False)
    return _in_one([
        rp.feature_selection(tables[segment], features).select(F.lit(segment).alias("segment"), "*")
        for segment, features in fp.SEGMENT_FEATURES.items()
    ])


def scoring_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model feature, how many applicants get another value by the request
    scoring steps than in training."""
    tables = read_tables(spark, data_dir, ["application", "previous_application", "installments_payments"])
    return rp.scoring_differences(*tables.values()).select(
        "feature", "equal", "different", F.col("missing").alias("training_missing"), "mean_difference"
    )
