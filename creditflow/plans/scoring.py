"""Scoring: turn typed requests into the 65 no-bureau model features and
predict with a saved model.

Requests carry summaries, not histories, so a few features are derived the
way the request form defines them rather than as in training: ratios
truncate both amounts and give 0 for a zero side, the employment sentinel is
not cleared, and contract type, portfolio and status set every indicator
whose full name contains the request's text.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.functions.expressions import truncated_ratio
from creditflow.operators.encoding import apply_dictionary, contains_indicators, exact_indicators
from creditflow.plans import features as fp
from creditflow.schemas import CONTRACT_STATUSES, CONTRACT_TYPES, INCOME_TYPES, OCCUPATION_TYPES, PORTFOLIOS

# Indicator names of the earlier-application shares, as written (spaces kept).
CONTAINS_FIELDS = {
    "NAME_CONTRACT_TYPE": [f"NAME_CONTRACT_TYPE_{v}_mean" for v in CONTRACT_TYPES],
    "NAME_PORTFOLIO": [f"NAME_PORTFOLIO_{v}_mean" for v in PORTFOLIOS],
    "NAME_CONTRACT_STATUS": [f"NAME_CONTRACT_STATUS_{v}_mean" for v in CONTRACT_STATUSES],
}


def request_features(requests: DataFrame, dictionary: DataFrame, unseen_code: int = -1, keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """The 65 model features of each typed request, in model order, after
    the ``keep`` columns.  An organisation missing from the dictionary gets
    ``unseen_code``."""
    coded = apply_dictionary(
        requests, "ORGANIZATION_TYPE_TEXT", dictionary, "ORGANIZATION_TYPE_TEXT", "ORGANIZATION_TYPE",
        output="ORGANIZATION_TYPE", null_code=-1, unseen_code=unseen_code,
    )
    cols = {
        "CNT_CHILDREN": F.col("CNT_CHILDREN"),
        "AMT_INCOME_TOTAL": F.col("AMT_INCOME_TOTAL"),
        "DAYS_BIRTH": F.col("DAYS_BIRTH"),
        "DAYS_EMPLOYED": F.col("DAYS_EMPLOYED"),
        "ORGANIZATION_TYPE": F.col("ORGANIZATION_TYPE").cast("double"),
        "EXT_SOURCE_2": F.col("EXT_SOURCE2"),
        "EXT_SOURCE_3": F.col("EXT_SOURCE3"),
        "DEF_60_CNT_SOCIAL_CIRCLE": F.col("DEF_60_CNT_SOCIAL_CIRCLE"),
        "AMT_REQ_CREDIT_BUREAU_DAY": F.col("AMT_REQ_CREDIT_BUREAU_DAY"),
        "AMT_REQ_CREDIT_BUREAU_YEAR": F.col("AMT_REQ_CREDIT_BUREAU_YEAR"),
        "ANNUITY_OVER_CREDIT_RATIO": truncated_ratio("CURR_AMT_ANNUITY", "CURR_AMT_CREDIT"),
        "AMT_ANNUITY_min": F.col("AMT_ANNUITY_min"),
        "AMT_ANNUITY_max": F.col("AMT_ANNUITY_max"),
        "AMT_ANNUITY_mean": F.col("AMT_ANNUITY_mean"),
        "CREDIT_TO_ANNUITY_RATIO_mean": truncated_ratio("AMT_CREDIT", "AMT_ANNUITY_mean"),
        "CREDIT_TO_ANNUITY_RATIO_max": truncated_ratio("AMT_CREDIT", "AMT_ANNUITY_max"),
        "APPLICATION_CREDIT_DIFF_min": F.col("APPLICATION_CREDIT_DIFF_min"),
        "APPLICATION_CREDIT_DIFF_max": F.col("APPLICATION_CREDIT_DIFF_max"),
        "APPLICATION_CREDIT_DIFF_mean": F.col("APPLICATION_CREDIT_DIFF_mean"),
        "PREV_REFUSED_COUNT_mean": F.col("PREV_REFUSED_COUNT"),
        "PREV_APPROVED_COUNT_mean": F.col("PREV_APPROVED_COUNT"),
        "AMT_PAYMENT": F.col("AMT_PAYMENT"),
        "LATE_PAY": F.col("LATE_PAY"),
        "AMT_MISS": F.col("AMT_MISS"),
        "with_previous": F.col("with_previous"),
    }
    indicators = exact_indicators(
        "NAME_INCOME_TYPE", "NAME_INCOME_TYPE", INCOME_TYPES, nan_indicator=F.col("NAME_INCOME_TYPE") == "nan"
    ) + exact_indicators(
        "OCCUPATION_TYPE", "OCCUPATION_TYPE", OCCUPATION_TYPES, nan_indicator=F.col("OCCUPATION_TYPE") == "nan"
    )
    for field, names in CONTAINS_FIELDS.items():
        indicators += contains_indicators(field, names)
    wide = coded.select(*keep, *[v.cast("double").alias(k) for k, v in cols.items()], *[i.cast("double") for i in indicators])
    return wide.select(*keep, *fp.NO_BUREAU_FEATURES)


def score(model: PipelineModel, features: DataFrame, keep: list[str]) -> DataFrame:
    """Model probability of default and the 0/1 prediction, next to
    ``keep`` columns."""
    from creditflow.plans.modeling import probability_and_prediction

    return probability_and_prediction(model.transform(features), keep)


def score_requests(
    parsed: DataFrame, dictionary: DataFrame, model: PipelineModel, keep: tuple[str, ...] = ("request_id", "received_at")
) -> DataFrame:
    """Every parsed request with its outcome: accepted ones get a default
    probability and prediction, rejected ones keep their reason and null
    scores.  One row-wise pass (no filter-and-union), so the same plan
    serves a stream; the only exchange is the dictionary broadcast."""
    keep = [*keep, "reject_reason"]
    features = request_features(parsed, dictionary, keep=tuple(keep))
    out = score(model, features, keep)
    ok = F.col("reject_reason").isNull()
    return out.select(
        *keep, F.when(ok, F.col("probability")).alias("probability"), F.when(ok, F.col("prediction")).alias("prediction")
    )
