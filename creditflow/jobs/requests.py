"""Request jobs: typing, rejection monitoring and the scoring-time encodings
of raw scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.functions.expressions import NUMBER_PATTERN, lenient_number, sanitize_name, truncated_ratio
from creditflow.operators.encoding import apply_dictionary, contains_indicators, exact_indicators
from creditflow.operators.stages import VocabularyOneHot
from creditflow.plans import features as fp
from creditflow.plans import requests as rq
from creditflow.plans.scoring import CONTAINS_FIELDS
from creditflow.schemas import INCOME_TYPES, OCCUPATION_TYPES
from creditflow.sources.sinks import write_table
from creditflow.sources.tables import read_table
from creditflow.sources.workspace import run_folder


def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.accepted(rq.parse_requests(read_table(spark, data_dir, "scoring_requests")))


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed requests, one per id; rejected ones carry their reason and are
    also written to a quarantine table."""
    parsed = rq.parse_requests(read_table(spark, data_dir, "scoring_requests"))
    folder = run_folder(spark, "requests")
    write_table(parsed, f"{folder}/parsed")
    stored = spark.read.parquet(f"{folder}/parsed")
    write_table(stored.where(F.col("reject_reason").isNotNull()), f"{folder}/quarantine")
    return stored


def _field_sql(name: str, numeric: bool) -> tuple[str, str]:
    t = f"json_type(payload, '$.{name}')"
    s = f"json_extract_string(payload, '$.{name}')"
    if numeric:
        value = (
            f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(payload, '$.{name}') AS DOUBLE) "
            f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '{NUMBER_PATTERN}') THEN TRY_CAST({s} AS DOUBLE) END"
        )
    else:
        value = f"CASE WHEN {t} = 'VARCHAR' THEN {s} END"
    status = f"CASE WHEN {t} IS NULL OR {t} = 'NULL' THEN 1 WHEN ({value}) IS NULL THEN {2 if numeric else 3} ELSE 0 END"
    return value, status


def _parse_requests_sql(with_channel: bool = False) -> str:
    values, statuses = [], []
    for f in rq.FIELDS:
        v, st = _field_sql(f, f in rq.NUMERIC_FIELDS)
        values.append(f"{v} AS {f}")
        statuses.append(st)
    status_list = ", ".join(statuses)
    return f"""
WITH first AS (
  SELECT request_id, received_at, channel, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at, channel) AS rn FROM scoring_requests) WHERE rn = 1
), ok AS (
  SELECT request_id, received_at, channel, payload,
         coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) END = 'OBJECT', false) AS obj FROM first
), typed AS (
  SELECT request_id, received_at, channel, obj, {", ".join(values)},
         CASE WHEN obj THEN list_min(list_filter([{status_list}], lambda x: x > 0)) END AS st
  FROM (SELECT request_id, received_at, channel, obj, CASE WHEN obj THEN payload END AS payload FROM ok)
)
SELECT request_id, received_at, {"channel, " if with_channel else ""}
  CASE WHEN NOT obj THEN 'invalid_json' WHEN st = 1 THEN 'missing_field' WHEN st = 2 THEN 'bad_number'
       WHEN st = 3 THEN 'bad_text' END AS reject_reason,
  {", ".join(f"CASE WHEN obj AND st IS NULL THEN {f} END AS {f}" for f in rq.FIELDS)}
FROM typed
"""


PARSE_REQUESTS_SQL = _parse_requests_sql()


def request_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per channel and outcome, and their share of the channel."""
    parsed = rq.parse_requests(read_table(spark, data_dir, "scoring_requests"), with_channel=True)
    return rq.reject_report(parsed)


REQUEST_REJECT_REPORT_SQL = """
WITH p AS (""" + _parse_requests_sql(with_channel=True) + """),
r AS (SELECT channel, coalesce(reject_reason, 'accepted') AS outcome, count(*) AS requests FROM p GROUP BY 1, 2)
SELECT channel, outcome, requests, requests / sum(requests) OVER (PARTITION BY channel) AS share FROM r
"""


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The income field of each request as sent, and read leniently as a
    number."""
    req = rq.earliest_deliveries(read_table(spark, data_dir, "scoring_requests"), ["payload"])
    raw = F.get_json_object("payload", "$.AMT_INCOME_TOTAL")
    obj = F.coalesce(F.schema_of_variant(F.try_parse_json("payload")).startswith("OBJECT"), F.lit(False))
    with_raw = req.select("request_id", F.when(obj, raw).alias("raw"))
    return with_raw.select("request_id", "raw", lenient_number("raw").alias("value"))


COERCE_NUMERIC_SQL = f"""
WITH f AS (
  SELECT request_id, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at, channel) AS rn FROM scoring_requests) WHERE rn = 1
), r AS (
  SELECT request_id,
    CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN json_extract_string(payload, '$.AMT_INCOME_TOTAL') END AS raw
  FROM f)
SELECT request_id, raw,
  CASE WHEN regexp_full_match(raw, '{NUMBER_PATTERN}') AND NOT isinf(TRY_CAST(raw AS DOUBLE)) THEN TRY_CAST(raw AS DOUBLE) END AS value
FROM r
"""


def request_annuity_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring-time annuity-over-credit ratio of each accepted request."""
    acc = _accepted(spark, data_dir)
    return acc.select(
        "request_id", truncated_ratio("CURR_AMT_ANNUITY", "CURR_AMT_CREDIT").alias("ANNUITY_OVER_CREDIT_RATIO")
    )


TRUNCATED_RATIO_SQL = """
WITH p AS (""" + PARSE_REQUESTS_SQL + """)
SELECT request_id,
  CASE WHEN trunc(CURR_AMT_ANNUITY) = 0 OR trunc(CURR_AMT_CREDIT) = 0 THEN 0.0
       ELSE trunc(CURR_AMT_ANNUITY) / trunc(CURR_AMT_CREDIT) END AS ANNUITY_OVER_CREDIT_RATIO
FROM p WHERE reject_reason IS NULL
"""


def one_hot_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income type and occupation of accepted requests against the model
    vocabularies, by exact match; ``_nan`` for the text ``nan``."""
    acc = _accepted(spark, data_dir)
    return acc.select(
        "request_id",
        *exact_indicators("NAME_INCOME_TYPE", "NAME_INCOME_TYPE", INCOME_TYPES, nan_indicator=F.col("NAME_INCOME_TYPE") == "nan"),
        *exact_indicators("OCCUPATION_TYPE", "OCCUPATION_TYPE", OCCUPATION_TYPES, nan_indicator=F.col("OCCUPATION_TYPE") == "nan"),
    )


def _one_hot_exact_sql() -> str:
    cols = []
    for col, vals in (("NAME_INCOME_TYPE", INCOME_TYPES), ("OCCUPATION_TYPE", OCCUPATION_TYPES)):
        for v in vals:
            cols.append(f"CASE WHEN {col} = '{v}' THEN 1 ELSE 0 END AS {col}_{sanitize_name(v)}")
        cols.append(f"CASE WHEN {col} = 'nan' THEN 1 ELSE 0 END AS {col}_nan")
    return "WITH p AS (" + PARSE_REQUESTS_SQL + ") SELECT request_id, " + ", ".join(cols) + " FROM p WHERE reject_reason IS NULL"


ONE_HOT_EXACT_SQL = _one_hot_exact_sql()


def one_hot_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract type, portfolio and status of accepted requests, each
    indicator set when its full name contains the request's text."""
    acc = _accepted(spark, data_dir)
    cols = []
    for field, names in CONTAINS_FIELDS.items():
        cols += contains_indicators(field, names, naming=lambda n: n.replace(" ", "_"))
    return acc.select("request_id", *cols)


def _one_hot_contains_sql() -> str:
    cols = []
    for field, names in CONTAINS_FIELDS.items():
        for n in names:
            cols.append(f"CASE WHEN contains('{n}', {field}) THEN 1 ELSE 0 END AS {n.replace(' ', '_')}")
    return "WITH p AS (" + PARSE_REQUESTS_SQL + ") SELECT request_id, " + ", ".join(cols) + " FROM p WHERE reject_reason IS NULL"


ONE_HOT_CONTAINS_SQL = _one_hot_contains_sql()


def _category_indicators() -> dict[str, dict[str, str]]:
    """Per category field of a request, its indicators as written and their values."""
    exact = {"NAME_INCOME_TYPE": [*INCOME_TYPES, "nan"], "OCCUPATION_TYPE": [*OCCUPATION_TYPES, "nan"]}
    indicators = {field: {f"{field}_{v}": v for v in values} for field, values in exact.items()}
    for field, names in CONTAINS_FIELDS.items():
        indicators[field] = {name: name.removeprefix(f"{field}_").removesuffix("_mean") for name in names}
    return indicators


CATEGORY_INDICATORS = _category_indicators()


def category_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model indicators that each category text in accepted requests sets, by exact and by substring matching."""
    return rq.category_matches(_accepted(spark, data_dir), CATEGORY_INDICATORS)


def _category_match_sql() -> str:
    texts = " UNION ALL ".join(f"SELECT '{field}' AS field, {field} AS text FROM p WHERE reject_reason IS NULL" for field in CATEGORY_INDICATORS)
    known = ", ".join(f"('{field}', '{name}', '{value}')" for field, names in CATEGORY_INDICATORS.items() for name, value in names.items())
    return f"""
WITH p AS ({PARSE_REQUESTS_SQL}), t AS (SELECT field, text, count(*) AS requests FROM ({texts}) GROUP BY ALL),
i(field, name, value) AS (VALUES {known})
SELECT t.field, t.text, t.requests, max(i.name) FILTER (WHERE i.value = t.text) AS exact_match,
       coalesce(list(i.name ORDER BY i.name) FILTER (WHERE contains(i.name, t.text)), []) AS substring_matches
FROM t JOIN i ON t.field = i.field GROUP BY ALL
"""


CATEGORY_MATCH_REPORT_SQL = _category_match_sql()


def lookup_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organisation text of accepted requests swapped for its dictionary
    code; null for text the dictionary lacks."""
    dictionary = fp.organisation_dictionary(read_table(spark, data_dir, "application"))
    acc = _accepted(spark, data_dir).select("request_id", "ORGANIZATION_TYPE_TEXT")
    return apply_dictionary(
        acc, "ORGANIZATION_TYPE_TEXT", dictionary, "ORGANIZATION_TYPE_TEXT", "ORGANIZATION_TYPE",
        output="ORGANIZATION_TYPE", null_code=None, unseen_code=None,
    )


ORGANISATION_DICTIONARY_SQL = """
SELECT ORGANIZATION_TYPE AS ORGANIZATION_TYPE_TEXT,
       row_number() OVER (ORDER BY min(SK_ID_CURR), ORGANIZATION_TYPE) - 1 AS ORGANIZATION_TYPE
FROM application WHERE ORGANIZATION_TYPE IS NOT NULL GROUP BY 1
UNION ALL
SELECT NULL, -1 FROM (SELECT 1 FROM application WHERE ORGANIZATION_TYPE IS NULL LIMIT 1)
"""

LOOKUP_CODES_SQL = """
WITH p AS (""" + PARSE_REQUESTS_SQL + """), d AS (""" + ORGANISATION_DICTIONARY_SQL + """)
SELECT p.request_id, p.ORGANIZATION_TYPE_TEXT, d.ORGANIZATION_TYPE
FROM p LEFT JOIN d ON p.ORGANIZATION_TYPE_TEXT = d.ORGANIZATION_TYPE_TEXT
WHERE p.reject_reason IS NULL
"""


def organisation_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the organisation code dictionary, store it and read it back as
    scoring does."""
    dictionary = fp.organisation_dictionary(read_table(spark, data_dir, "application"))
    path = f"{run_folder(spark, 'dictionary')}/organisation_dictionary"
    write_table(dictionary, path)
    return spark.read.parquet(path)


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications and accepted requests in one table, matched by column
    name, with ``source`` telling them apart."""
    app = read_table(spark, data_dir, "application").select(
        F.lit("application").alias("source"), "SK_ID_CURR", "AMT_INCOME_TOTAL", "NAME_INCOME_TYPE"
    )
    req = _accepted(spark, data_dir).select(
        F.lit("request").alias("source"), "request_id", "AMT_INCOME_TOTAL", "NAME_INCOME_TYPE"
    )
    both = app.unionByName(req, allowMissingColumns=True)
    return both.select("source", "SK_ID_CURR", "request_id", "AMT_INCOME_TOTAL", "NAME_INCOME_TYPE")


APPEND_ROWS_SQL = """
WITH p AS (""" + PARSE_REQUESTS_SQL + """)
SELECT 'application' AS source, SK_ID_CURR, CAST(NULL AS VARCHAR) AS request_id, AMT_INCOME_TOTAL, NAME_INCOME_TYPE
FROM application
UNION ALL
SELECT 'request', CAST(NULL AS BIGINT), request_id, AMT_INCOME_TOTAL, NAME_INCOME_TYPE FROM p WHERE reject_reason IS NULL
"""


def fitted_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income types learned from applications, saved with the encoder,
    reloaded and applied to accepted requests; returned long, one row per
    request and learned value.  Unseen values give all zeros here."""
    from creditflow.operators.stages import VocabularyOneHotModel

    app = read_table(spark, data_dir, "application")
    model = VocabularyOneHot(inputCol="NAME_INCOME_TYPE", handleInvalid="keep").fit(app)
    path = f"{run_folder(spark, 'encoder')}/income_type_one_hot"
    model.save(path)
    loaded = VocabularyOneHotModel.load(path)
    names = loaded.indicator_names()
    encoded = loaded.transform(_accepted(spark, data_dir).select("request_id", "NAME_INCOME_TYPE"))
    return encoded.select("request_id", *names).unpivot("request_id", names, "indicator", "value")


FITTED_ONE_HOT_SQL = """
WITH p AS (""" + PARSE_REQUESTS_SQL + """),
v AS (SELECT DISTINCT NAME_INCOME_TYPE AS v FROM application WHERE NAME_INCOME_TYPE IS NOT NULL)
SELECT p.request_id, 'NAME_INCOME_TYPE_' || v.v AS indicator, CASE WHEN p.NAME_INCOME_TYPE = v.v THEN 1 ELSE 0 END AS value
FROM p, v WHERE p.reject_reason IS NULL
"""
