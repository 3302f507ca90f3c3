"""Per-applicant feature blocks and the two training tables.

The raw tables are rolled up to one row per applicant, block by block:

1. application: 11 columns plus 28 income/occupation indicators
2. previous applications (last per contract): 12 category shares and
   10 statistics
3. instalment payments: total paid, late and short instalment counts
4. credit bureau, active and closed credits separately: 62 columns

Blocks are left-joined onto applications.  Applicants with an active bureau
credit form the ``with_bureau`` segment (127 features); the rest form
``no_bureau`` (65 features, without the bureau block).

Every block is an aggregate keyed by ``SK_ID_CURR`` and is built before the
join, so the joins are one-to-one and cannot fan out.  The blocks leave
their final aggregation hash-partitioned on ``SK_ID_CURR``, so the joins
reuse that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.functions.expressions import (
    finite_or_null,
    flag,
    membership_flag,
    nan_to_null,
    safe_ratio,
    sanitize_name,
)
from creditflow.operators.aggregates import aggregate_by_segment, share_columns
from creditflow.operators.cleaning import class_means, column_modes, fill_by_class, sentinel_to_null
from creditflow.operators.columns import q
from creditflow.operators.encoding import apply_dictionary, code_dictionary, exact_indicators, null_like
from creditflow.operators.joins import left_join_blocks
from creditflow.schemas import (
    BAD_STATUSES,
    CONTRACT_STATUSES,
    CONTRACT_TYPES,
    CREDIT_CURRENCIES,
    CREDIT_TYPES,
    DAYS_EMPLOYED_SENTINEL,
    INCOME_TYPES,
    OCCUPATION_TYPES,
    PORTFOLIOS,
)

KEY = "SK_ID_CURR"
LABEL = "TARGET"

APPLICATION_COLUMNS = [
    "CNT_CHILDREN", "AMT_INCOME_TOTAL", "DAYS_BIRTH", "DAYS_EMPLOYED", "ORGANIZATION_TYPE",
    "EXT_SOURCE_2", "EXT_SOURCE_3", "DEF_60_CNT_SOCIAL_CIRCLE", "AMT_REQ_CREDIT_BUREAU_DAY",
    "AMT_REQ_CREDIT_BUREAU_YEAR", "ANNUITY_OVER_CREDIT_RATIO",
]
INCOME_INDICATORS = [f"NAME_INCOME_TYPE_{sanitize_name(v)}" for v in INCOME_TYPES] + ["NAME_INCOME_TYPE_nan"]
OCCUPATION_INDICATORS = [f"OCCUPATION_TYPE_{sanitize_name(v)}" for v in OCCUPATION_TYPES] + ["OCCUPATION_TYPE_nan"]
APPLICATION_FEATURES = APPLICATION_COLUMNS + INCOME_INDICATORS + OCCUPATION_INDICATORS

PREVIOUS_CATEGORIES = {
    "NAME_CONTRACT_TYPE": CONTRACT_TYPES,
    "NAME_PORTFOLIO": PORTFOLIOS,
    "NAME_CONTRACT_STATUS": CONTRACT_STATUSES,
}
PREVIOUS_SHARES = [f"{c}_{sanitize_name(v)}_mean" for c, vs in PREVIOUS_CATEGORIES.items() for v in vs]
PREVIOUS_STATS = [
    "AMT_ANNUITY_min", "AMT_ANNUITY_max", "AMT_ANNUITY_mean",
    "CREDIT_TO_ANNUITY_RATIO_mean", "CREDIT_TO_ANNUITY_RATIO_max",
    "APPLICATION_CREDIT_DIFF_min", "APPLICATION_CREDIT_DIFF_max", "APPLICATION_CREDIT_DIFF_mean",
    "PREV_REFUSED_COUNT_mean", "PREV_APPROVED_COUNT_mean",
]
PREVIOUS_FEATURES = PREVIOUS_SHARES + PREVIOUS_STATS
INSTALLMENT_FEATURES = ["AMT_PAYMENT", "LATE_PAY", "AMT_MISS"]

BUREAU_SEGMENTS = {"_active": "Active", "_closed": "Closed"}
BUREAU_CATEGORIES = {"CREDIT_CURRENCY": CREDIT_CURRENCIES, "CREDIT_TYPE": CREDIT_TYPES}
BUREAU_SPEC = {
    "AMT_CREDIT_SUM_OVERDUE": ["max", "mean"],
    "BAD_STATUS_COUNT": ["mean", "max"],
    "AMT_CREDIT_MAX_OVERDUE": ["max", "mean"],
    "CREDIT_DAY_OVERDUE": ["mean", "max"],
    "CNT_CREDIT_PROLONG": ["mean", "max"],
    "AMT_CREDIT_SUM_DEBT": ["max", "sum"],
}
BUREAU_FEATURES = [
    name
    for suffix in BUREAU_SEGMENTS
    for name in (
        [f"{c}_{sanitize_name(v)}_mean{suffix}" for c, vs in BUREAU_CATEGORIES.items() for v in vs]
        + [f"{c}_{a}{suffix}" for c, aggs in BUREAU_SPEC.items() for a in aggs]
    )
]

NO_BUREAU_FEATURES = APPLICATION_FEATURES + PREVIOUS_FEATURES + INSTALLMENT_FEATURES + ["with_previous"]
WITH_BUREAU_FEATURES = (
    APPLICATION_FEATURES + PREVIOUS_FEATURES + INSTALLMENT_FEATURES + BUREAU_FEATURES + ["with_previous"]
)
SEGMENT_FEATURES = {"with_bureau": WITH_BUREAU_FEATURES, "no_bureau": NO_BUREAU_FEATURES}


# ---------------------------------------------------------------- block 1


def organisation_dictionary(application: DataFrame) -> DataFrame:
    """Code dictionary of employer texts: ``ORGANIZATION_TYPE_TEXT`` and its
    ``ORGANIZATION_TYPE`` code, numbered by first appearance in ascending
    ``SK_ID_CURR``; a null text has code -1."""
    return code_dictionary(
        application, "ORGANIZATION_TYPE", KEY, text_name="ORGANIZATION_TYPE_TEXT", code_name="ORGANIZATION_TYPE"
    )


def application_block(application: DataFrame, dictionary: DataFrame, keep: Sequence[Column] = ()) -> DataFrame:
    """Application block before any filling: key, label, the 11 columns and
    the 28 indicators, in model order, then any columns to ``keep``."""
    base = application.select(
        KEY,
        LABEL,
        F.struct(F.lit(0).alias("_"), *keep).alias("_kept"),
        "CNT_CHILDREN",
        nan_to_null("AMT_INCOME_TOTAL").alias("AMT_INCOME_TOTAL"),
        "DAYS_BIRTH",
        sentinel_to_null("DAYS_EMPLOYED", DAYS_EMPLOYED_SENTINEL).cast("double").alias("DAYS_EMPLOYED"),
        "ORGANIZATION_TYPE",
        nan_to_null("EXT_SOURCE_2").alias("EXT_SOURCE_2"),
        nan_to_null("EXT_SOURCE_3").alias("EXT_SOURCE_3"),
        nan_to_null("DEF_60_CNT_SOCIAL_CIRCLE").alias("DEF_60_CNT_SOCIAL_CIRCLE"),
        nan_to_null("AMT_REQ_CREDIT_BUREAU_DAY").alias("AMT_REQ_CREDIT_BUREAU_DAY"),
        nan_to_null("AMT_REQ_CREDIT_BUREAU_YEAR").alias("AMT_REQ_CREDIT_BUREAU_YEAR"),
        safe_ratio("AMT_ANNUITY", "AMT_CREDIT").alias("ANNUITY_OVER_CREDIT_RATIO"),
        *exact_indicators("NAME_INCOME_TYPE", "NAME_INCOME_TYPE", INCOME_TYPES, nan_indicator=null_like("NAME_INCOME_TYPE")),
        *exact_indicators("OCCUPATION_TYPE", "OCCUPATION_TYPE", OCCUPATION_TYPES, nan_indicator=null_like("OCCUPATION_TYPE")),
    )
    coded = apply_dictionary(base, "ORGANIZATION_TYPE", dictionary, "ORGANIZATION_TYPE_TEXT", "ORGANIZATION_TYPE")
    return coded.select(KEY, LABEL, *[q(c) for c in APPLICATION_FEATURES], "_kept.*").drop("_")


def application_features(application: DataFrame, dictionary: DataFrame | None = None, label_fill: bool = True) -> DataFrame:
    """The 39 application features per application row.  With
    ``label_fill`` each null takes its column's mean among rows with the
    same ``TARGET`` (rows with a null label stay null).  That fill uses the
    label, so model training turns it off."""
    dictionary = dictionary if dictionary is not None else organisation_dictionary(application)
    block = application_block(application, dictionary)
    if not label_fill:
        return block
    return fill_by_class(block, LABEL, APPLICATION_FEATURES, class_means(block, LABEL, APPLICATION_FEATURES))


# ---------------------------------------------------------------- block 2


def last_applications(previous: DataFrame) -> DataFrame:
    """Earlier applications that are the last of their contract (flag
    exactly ``Y``)."""
    return previous.where(F.col("FLAG_LAST_APPL_PER_CONTRACT") == F.lit("Y"))


def previous_features(previous: DataFrame) -> DataFrame:
    """One row per applicant with a last-per-contract earlier application:
    12 category shares, 10 statistics and ``SK_ID_PREV_nunique``.

    Null categories take the most frequent portfolio of the kept rows, as
    the model was trained that way."""
    kept = last_applications(previous).where(q(KEY).isNotNull())
    fill = column_modes(kept, ["NAME_PORTFOLIO"])["NAME_PORTFOLIO"]
    cats = {c: F.coalesce(q(c), F.lit(fill).cast("string")) for c in PREVIOUS_CATEGORIES}
    rows = kept.select(
        KEY,
        "SK_ID_PREV",
        *[expr.alias(c) for c, expr in cats.items()],
        nan_to_null("AMT_ANNUITY").alias("AMT_ANNUITY"),
        safe_ratio("AMT_CREDIT", "AMT_ANNUITY").alias("CREDIT_TO_ANNUITY_RATIO"),
        finite_or_null(q("AMT_APPLICATION") - q("AMT_CREDIT")).alias("APPLICATION_CREDIT_DIFF"),
    )
    shares = [s for c, vs in PREVIOUS_CATEGORIES.items() for s in share_columns(c, vs)]
    return rows.groupBy(KEY).agg(
        *shares,
        F.min("AMT_ANNUITY").alias("AMT_ANNUITY_min"),
        F.max("AMT_ANNUITY").alias("AMT_ANNUITY_max"),
        F.avg("AMT_ANNUITY").alias("AMT_ANNUITY_mean"),
        F.avg("CREDIT_TO_ANNUITY_RATIO").alias("CREDIT_TO_ANNUITY_RATIO_mean"),
        F.max("CREDIT_TO_ANNUITY_RATIO").alias("CREDIT_TO_ANNUITY_RATIO_max"),
        F.min("APPLICATION_CREDIT_DIFF").alias("APPLICATION_CREDIT_DIFF_min"),
        F.max("APPLICATION_CREDIT_DIFF").alias("APPLICATION_CREDIT_DIFF_max"),
        F.avg("APPLICATION_CREDIT_DIFF").alias("APPLICATION_CREDIT_DIFF_mean"),
        F.count_if(F.col("NAME_CONTRACT_STATUS") == "Refused").cast("double").alias("PREV_REFUSED_COUNT_mean"),
        F.count_if(F.col("NAME_CONTRACT_STATUS") == "Approved").cast("double").alias("PREV_APPROVED_COUNT_mean"),
        F.count_distinct("SK_ID_PREV").alias("SK_ID_PREV_nunique"),
    )


# ---------------------------------------------------------------- block 3

INSTALMENT_KEYS = ["SK_ID_PREV", "SK_ID_CURR", "NUM_INSTALMENT_NUMBER", "AMT_INSTALMENT"]


def collapse_payments(payments: DataFrame) -> DataFrame:
    """One row per instalment (contract, applicant, number and amount due):
    ``AMT_PAYMENT`` total paid (0 if nothing), latest ``DAYS_ENTRY_PAYMENT``
    and earliest ``DAYS_INSTALMENT``.  Rows with a null key are dropped;
    NaN counts as null; repeated rows are summed each time."""
    clean = payments.select(
        "SK_ID_PREV", "SK_ID_CURR", "NUM_INSTALMENT_NUMBER",
        nan_to_null("AMT_INSTALMENT").alias("AMT_INSTALMENT"),
        nan_to_null("AMT_PAYMENT").alias("AMT_PAYMENT"),
        nan_to_null("DAYS_ENTRY_PAYMENT").alias("DAYS_ENTRY_PAYMENT"),
        nan_to_null("DAYS_INSTALMENT").alias("DAYS_INSTALMENT"),
    )
    not_null = None
    for k in INSTALMENT_KEYS:
        not_null = q(k).isNotNull() if not_null is None else not_null & q(k).isNotNull()
    return clean.where(not_null).groupBy(*INSTALMENT_KEYS).agg(
        F.coalesce(F.sum("AMT_PAYMENT"), F.lit(0.0)).alias("AMT_PAYMENT"),
        F.max("DAYS_ENTRY_PAYMENT").alias("DAYS_ENTRY_PAYMENT"),
        F.min("DAYS_INSTALMENT").alias("DAYS_INSTALMENT"),
    )


def payment_flags(df: DataFrame) -> DataFrame:
    """``LATE_PAY``: due day before payment day; ``AMT_MISS``: paid less than
    due.  A comparison with a null is not flagged."""
    return df.withColumns({
        "LATE_PAY": flag(q("DAYS_INSTALMENT") < q("DAYS_ENTRY_PAYMENT")),
        "AMT_MISS": flag(q("AMT_PAYMENT") < q("AMT_INSTALMENT")),
    })


def installment_features(payments: DataFrame) -> DataFrame:
    """Per applicant: total paid and the numbers of late and of short
    instalments.  Two stacked aggregates: the first, keyed by instalment,
    combines the many partial payments of a hot instalment map-side; the
    second then sees one row per instalment."""
    instalments = payment_flags(collapse_payments(payments))
    return instalments.groupBy(KEY).agg(
        F.sum("AMT_PAYMENT").alias("AMT_PAYMENT"),
        F.sum("LATE_PAY").cast("long").alias("LATE_PAY"),
        F.sum("AMT_MISS").cast("long").alias("AMT_MISS"),
    )


# ---------------------------------------------------------------- block 4


def bad_status(status) -> object:
    """1 when a monthly status is exactly one of 1..5 (overdue), else 0."""
    return membership_flag(status, BAD_STATUSES)


def balance_features(balance: DataFrame) -> DataFrame:
    """``BAD_STATUS_COUNT`` per bureau credit: its overdue months, repeated
    rows counted each time, 0 when none."""
    return (
        balance.where(q("SK_ID_BUREAU").isNotNull())
        .groupBy("SK_ID_BUREAU")
        .agg(F.sum(bad_status(q("STATUS"))).cast("long").alias("BAD_STATUS_COUNT"))
    )


def credits_with_rollup(bureau: DataFrame, balance: DataFrame) -> DataFrame:
    """Every bureau credit with its ``BAD_STATUS_COUNT``; null when the credit
    has no monthly history."""
    return bureau.join(balance_features(balance), "SK_ID_BUREAU", "left")


def bureau_features(bureau: DataFrame, balance: DataFrame) -> DataFrame:
    """The 62 bureau features per applicant with at least one active credit:
    currency and type shares and 12 statistics, for active and for closed
    credits, in one ``groupBy``.  Sold and bad-debt credits never count, and
    ``_closed`` columns are null for applicants without a closed credit."""
    credits = credits_with_rollup(bureau, balance)
    return aggregate_by_segment(
        credits, KEY, "CREDIT_ACTIVE", BUREAU_SEGMENTS, BUREAU_SPEC, shares=BUREAU_CATEGORIES, require="_active"
    ).select(KEY, *[q(c) for c in BUREAU_FEATURES])


# ---------------------------------------------------------------- joined


@dataclass
class Blocks:
    application: DataFrame
    previous: DataFrame
    installments: DataFrame
    bureau: DataFrame
    dictionary: DataFrame


def feature_blocks(tables: dict[str, DataFrame], label_fill: bool = True) -> Blocks:
    application = tables["application"]
    dictionary = organisation_dictionary(application)
    return Blocks(
        application=application_features(application, dictionary, label_fill=label_fill),
        previous=previous_features(tables["previous_application"]),
        installments=installment_features(tables["installments_payments"]),
        bureau=bureau_features(tables["bureau"], tables["bureau_balance"]),
        dictionary=dictionary,
    )


def join_feature_blocks(blocks: Blocks) -> DataFrame:
    """Every application row once, with the previous, instalment and bureau
    blocks left-joined by applicant; ``segment`` and ``with_previous`` mark
    which blocks matched.  Block rows of unknown applicants are dropped."""
    joined = left_join_blocks(
        blocks.application,
        [blocks.previous, blocks.installments, blocks.bureau.withColumn("_bureau_row", F.lit(True))],
        KEY,
    )
    return joined.withColumns({
        "segment": F.when(F.col("_bureau_row"), F.lit("with_bureau")).otherwise(F.lit("no_bureau")),
        "with_previous": flag(F.col("SK_ID_PREV_nunique").isNotNull()),
    }).drop("_bureau_row")


def fill_by_segment(joined: DataFrame) -> DataFrame:
    """Fill each still-null feature with its mean over the non-null rows of
    the same segment and label.  At most (segments x labels) rows of means
    reach the driver.  Pass a stored table: the means need one pass of it."""
    table = class_means(joined, ("segment", LABEL), WITH_BUREAU_FEATURES)
    # The bureau block of the no_bureau segment is dropped, so its (null)
    # means are never used.
    return fill_by_class(joined, ("segment", LABEL), WITH_BUREAU_FEATURES, table)


@dataclass
class TrainingTables:
    with_bureau: DataFrame
    no_bureau: DataFrame
    dictionary: DataFrame


def training_tables(tables: dict[str, DataFrame], label_fill: bool = True, stage_dir: str | None = None) -> TrainingTables:
    """The two per-applicant training tables: ``SK_ID_CURR``, ``TARGET`` and
    the segment's features in model order.  With ``label_fill`` (the
    feature definition the models were designed on) nulls are filled from class means, first in the
    application block and then per segment; model training uses
    ``label_fill=False`` so that no label-derived value enters a feature.

    With ``stage_dir`` the joined table is written there and read back
    before the segment means are taken, so the raw tables are aggregated
    once rather than once for the means and again for the output."""
    blocks = feature_blocks(tables, label_fill=label_fill)
    # Features become doubles before the segment fill, so a filled count
    # (such as LATE_PAY of an applicant without instalments) keeps the
    # fractional mean.
    joined = join_feature_blocks(blocks).select(
        KEY, LABEL, "segment", *[q(c).cast("double").alias(c) for c in WITH_BUREAU_FEATURES]
    )
    if stage_dir is not None:
        joined.write.mode("errorifexists").parquet(stage_dir)
        joined = joined.sparkSession.read.parquet(stage_dir)
    if label_fill:
        joined = fill_by_segment(joined)

    def side(segment: str) -> DataFrame:
        feats = SEGMENT_FEATURES[segment]
        return joined.where(F.col("segment") == segment).select(
            KEY, LABEL, *[q(c) for c in feats]
        )

    return TrainingTables(side("with_bureau"), side("no_bureau"), blocks.dictionary)


def to_long(table: DataFrame, segment: str, features: list[str]) -> DataFrame:
    """One row per applicant and feature: ``SK_ID_CURR``, ``segment``,
    ``TARGET``, ``feature``, ``value`` (double, null kept)."""
    values = table.select(KEY, LABEL, *[q(c).cast("double").alias(c) for c in features])
    return values.unpivot([KEY, LABEL], features, "feature", "value").select(
        KEY, F.lit(segment).alias("segment"), LABEL, "feature", "value"
    )


def split_by_history(joined: DataFrame, min_non_null: int = 1000):
    """Split the joined applicant table on having earlier applications.  The
    side without keeps only columns with at least ``min_non_null`` non-null
    values.  Returns (with history, without history, report of the side
    without)."""
    from creditflow.operators.profiling import drop_sparse_columns

    with_history = joined.where(F.col("SK_ID_PREV_nunique").isNotNull())
    without = joined.where(F.col("SK_ID_PREV_nunique").isNull())
    without_kept, report = drop_sparse_columns(without, min_non_null)
    return with_history, without_kept, report
