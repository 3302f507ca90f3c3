"""Scoring requests: de-duplication, typing and rejection.

A request is one JSON object with 30 required fields.  Each payload is
parsed once into a VARIANT; every field's JSON type is then read from the
variant, so a number sent as a JSON string can be told apart from a JSON
number, and a text field sent as a number can be rejected.

Checks, in order, give the ``reject_reason``:

* ``invalid_json``  the payload is not a JSON object
* ``missing_field`` a field is absent or JSON null
* ``bad_number``    a numeric field is neither a JSON number nor a string
  that reads wholly as a finite decimal number
* ``bad_text``      a text field is not a JSON string

Rejected requests keep their id, arrival time and reason, with every field
null, so they can be quarantined and counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.functions.expressions import NUMBER_PATTERN, sql_identifier, sql_literal

NUMERIC_FIELDS = [
    "with_previous", "CNT_CHILDREN", "AMT_INCOME_TOTAL", "DAYS_BIRTH", "DAYS_EMPLOYED", "EXT_SOURCE2",
    "EXT_SOURCE3", "DEF_60_CNT_SOCIAL_CIRCLE", "AMT_REQ_CREDIT_BUREAU_DAY", "AMT_REQ_CREDIT_BUREAU_YEAR",
    "CURR_AMT_ANNUITY", "CURR_AMT_CREDIT", "AMT_CREDIT", "AMT_ANNUITY_min", "AMT_ANNUITY_max",
    "AMT_ANNUITY_mean", "APPLICATION_CREDIT_DIFF_min", "APPLICATION_CREDIT_DIFF_max",
    "APPLICATION_CREDIT_DIFF_mean", "PREV_REFUSED_COUNT", "PREV_APPROVED_COUNT", "AMT_PAYMENT",
    "LATE_PAY", "AMT_MISS",
]
TEXT_FIELDS = [
    "ORGANIZATION_TYPE_TEXT", "NAME_INCOME_TYPE", "OCCUPATION_TYPE", "NAME_CONTRACT_TYPE",
    "NAME_PORTFOLIO", "NAME_CONTRACT_STATUS",
]
FIELDS = NUMERIC_FIELDS + TEXT_FIELDS

# Variant type names of JSON numbers.
_NUMBER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]


def _number_sql(text: str) -> str:
    """SQL for text read wholly as a finite decimal number, else null."""
    value = f"CASE WHEN {text} RLIKE {sql_literal(NUMBER_PATTERN)} THEN try_cast({text} AS DOUBLE) END"
    return f"CASE WHEN abs({value}) < CAST('Infinity' AS DOUBLE) THEN {value} END"


def parse_payloads(requests: DataFrame, keep: tuple[str, ...] = ("request_id", "received_at")) -> DataFrame:
    """Type the 30 fields of each request row and give its
    ``reject_reason`` (null when accepted).  Row-wise and stateless, so it
    serves batch and streaming input alike.

    Built as SQL text in four narrow projections (parse the payload once;
    read every field's JSON type and raw value; type the fields; derive the
    reason), so the plan costs a handful of calls to build and each
    generated method stays small."""
    ids = [sql_identifier(k) for k in keep]
    # The parser ignores text after the first value.  Inside an array and
    # inside an object, any such text is an error in at least one of them.
    parsed = requests.selectExpr(
        *ids,
        "try_parse_json(concat('[', payload, ']')) AS _a",
        "try_parse_json(concat('{\"p\":', payload, '}')) IS NOT NULL AS _whole",
    ).selectExpr(
        *ids,
        "CASE WHEN _whole AND try_variant_get(_a, '$[1]', 'variant') IS NULL"
        " THEN try_variant_get(_a, '$[0]', 'variant') END AS _v",
    )
    raw = [*ids, "coalesce(startswith(schema_of_variant(_v), 'OBJECT'), false) AS _object"]
    for i, f in enumerate(FIELDS):
        path = sql_literal(f"$.{f}")
        raw.append(f"schema_of_variant(try_variant_get(_v, {path}, 'variant')) AS _t{i}")
        if f in NUMERIC_FIELDS:
            raw.append(f"try_variant_get(_v, {path}, 'double') AS _d{i}")
        raw.append(f"try_variant_get(_v, {path}, 'string') AS _s{i}")
    fields = parsed.selectExpr(*raw)

    number_types = ", ".join(sql_literal(t) for t in _NUMBER_TYPES)
    typed_cols = [*ids, "_object"] + [f"_t{i}" for i in range(len(FIELDS))]
    for i, f in enumerate(FIELDS):
        if f in NUMERIC_FIELDS:
            typed_cols.append(
                f"CASE WHEN _t{i} IN ({number_types}) OR startswith(_t{i}, 'DECIMAL') "
                f"THEN CASE WHEN abs(_d{i}) < CAST('Infinity' AS DOUBLE) THEN _d{i} END "
                f"WHEN _t{i} = 'STRING' THEN {_number_sql(f'_s{i}')} END AS {sql_identifier(f)}"
            )
        else:
            typed_cols.append(f"CASE WHEN _t{i} = 'STRING' THEN _s{i} END AS {sql_identifier(f)}")
    typed = fields.selectExpr(*typed_cols)

    # 0 accepted, 1 missing, 2 bad number, 3 bad text
    statuses = []
    for i, f in enumerate(FIELDS):
        bad = 2 if f in NUMERIC_FIELDS else 3
        statuses.append(
            f"CASE WHEN _t{i} IS NULL OR _t{i} = 'VOID' THEN 1 WHEN {sql_identifier(f)} IS NULL THEN {bad} ELSE 0 END"
        )
    first_problem = f"array_min(filter(array({', '.join(statuses)}), x -> x > 0))"
    reason = (
        f"CASE WHEN NOT _object THEN 'invalid_json' ELSE element_at(map(1, 'missing_field', 2, 'bad_number', "
        f"3, 'bad_text'), {first_problem}) END AS reject_reason"
    )
    with_reason = typed.selectExpr(*ids, reason, *[sql_identifier(f) for f in FIELDS])
    return with_reason.selectExpr(
        *ids, "reject_reason",
        *[f"CASE WHEN reject_reason IS NULL THEN {sql_identifier(f)} END AS {sql_identifier(f)}" for f in FIELDS],
    )


def parse_requests(requests: DataFrame, with_channel: bool = False) -> DataFrame:
    """One typed row per request id, from its earliest delivery, with its
    ``reject_reason``.

    Every delivery is parsed, then one grouped aggregate keyed by request id
    keeps the earliest.  Shuffling the typed fields is cheaper than shuffling
    raw payloads, redeliveries combine map-side, and a later filter on the
    reason stops at the aggregate instead of being pushed into the parsing
    projection."""
    keep = ("request_id", "received_at", "channel")
    parsed = parse_payloads(requests, keep=keep)
    # A request id delivered with differing content keeps its earliest
    # delivery (ties broken by channel).
    rest = [c for c in parsed.columns if c != "request_id"]
    first = parsed.groupBy("request_id").agg(
        F.min_by(F.struct(*rest), F.struct("received_at", "channel")).alias("_first")
    )
    cols = ["request_id"] + [f"_first.{c}" for c in rest if with_channel or c != "channel"]
    return first.select(*cols)


def earliest_deliveries(requests: DataFrame, columns: list[str]) -> DataFrame:
    """One row per request id with ``columns`` from its earliest delivery
    (ties broken by channel); one grouped aggregate, combined map-side."""
    first = requests.groupBy("request_id").agg(
        F.min_by(F.struct(*columns), F.struct("received_at", "channel")).alias("_first")
    )
    return first.select("request_id", *[f"_first.{c}" for c in columns])


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reject_reason").isNull())


def reject_report(parsed: DataFrame) -> DataFrame:
    """Requests per channel and outcome (``accepted`` or the reject reason)
    and their share of the channel's requests.  ``parsed`` comes from
    ``parse_requests(..., with_channel=True)``."""
    per = (
        parsed.select("channel", F.coalesce("reject_reason", F.lit("accepted")).alias("outcome"))
        .groupBy("channel", "outcome")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    share = F.col("requests") / F.sum("requests").over(Window.partitionBy("channel"))
    # The window runs over the (channel, outcome) counts, a handful of rows
    # per channel.
    return per.select("channel", "outcome", "requests", share.alias("share"))


def category_matches(requests: DataFrame, indicators: dict[str, dict[str, str]]) -> DataFrame:
    """Which model indicators each category text sets, per ``field, text``.

    ``indicators`` maps a field to its indicators, as indicator name to category
    value.  ``exact_match`` is the indicator whose value equals the text, null
    if there is none; ``substring_matches`` are all indicators of the field
    whose name contains the text, sorted.  ``requests`` are accepted, typed ones."""
    counted = requests.unpivot([], list(indicators), "field", "text").groupBy("field", "text").agg(F.count(F.lit(1)).alias("requests"))
    known = F.create_map(*[
        part for field, names in indicators.items()
        for part in (F.lit(field), F.array(*[F.struct(F.lit(n).alias("name"), F.lit(v).alias("value")) for n, v in sorted(names.items())]))
    ])
    own = F.element_at(known, F.col("field"))
    matching = lambda test: F.transform(F.filter(own, test), lambda one: one["name"])
    return counted.select(
        "field", "text", "requests",
        F.get(matching(lambda one: one["value"] == F.col("text")), F.lit(0)).alias("exact_match"),
        matching(lambda one: one["name"].contains(F.col("text"))).alias("substring_matches"),
    )
