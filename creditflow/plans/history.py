"""How an applicant's credit history, age and means relate to default."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditflow.functions.expressions import nan_to_null, safe_ratio
from creditflow.operators.columns import q
from creditflow.operators.ranking import in_order
from creditflow.plans.features import KEY, LABEL, credits_with_rollup, last_applications
from creditflow.schemas import DAYS_EMPLOYED_SENTINEL

PREVIOUS_KINDS = ["NAME_CONTRACT_TYPE", "NAME_PORTFOLIO", "NAME_CONTRACT_STATUS"]
BUREAU_KINDS = ["CREDIT_ACTIVE", "CREDIT_TYPE", "CREDIT_CURRENCY"]
DAYS_PER_YEAR = 365


def default_counts() -> list[Column]:
    """Rows, labelled rows and the default rate of the labelled ones, null without any."""
    return [
        F.count(F.lit(1)).alias("applicants"),
        F.count(LABEL).alias("labelled"),
        F.avg(q(LABEL).cast("double")).alias("default_rate"),
    ]


def default_by_history(application: DataFrame, previous: DataFrame, bureau: DataFrame, balance: DataFrame) -> DataFrame:
    """Default rate of the applicants who have a kind of earlier application,
    bureau credit or monthly status, per ``source, column_name, value``.

    An applicant counts once per value, however many rows carry it.  Monthly
    statuses are reduced to one row per credit and status before they meet
    their credits, so a long history costs no more than a short one."""
    statuses = balance.select("SK_ID_BUREAU", "STATUS").distinct()
    owners = bureau.select("SK_ID_BUREAU", KEY).distinct()

    def kinds(df: DataFrame, source: str, columns: list[str]) -> DataFrame:
        return df.select(KEY, *columns).unpivot(KEY, columns, "column_name", "value").withColumn("source", F.lit(source))

    held = [
        kinds(last_applications(previous), "previous_application", PREVIOUS_KINDS),
        kinds(bureau, "bureau", BUREAU_KINDS),
        kinds(statuses.join(owners, "SK_ID_BUREAU"), "bureau_balance", ["STATUS"]),
    ]
    distinct = reduce(DataFrame.unionByName, held).where(F.col("value").isNotNull()).distinct()
    return (
        distinct.join(application.select(KEY, LABEL), KEY)
        .groupBy("source", "column_name", "value")
        .agg(*default_counts())
    )


def default_by_time_span(application: DataFrame, previous: DataFrame, bureau: DataFrame) -> DataFrame:
    """Default rate by whole years of age, of employment, and since the last
    application and the last bureau credit, per ``span, years``.

    ``years`` is null where the span is unknown: not employed, or no such
    application or credit.  Every applicant has one row's worth in each span."""
    decided = last_applications(previous).groupBy(KEY).agg(F.max("DAYS_DECISION").alias("decided"))
    lent = bureau.groupBy(KEY).agg(F.max("DAYS_CREDIT").alias("lent"))
    employed = F.when(F.col("DAYS_EMPLOYED") != DAYS_EMPLOYED_SENTINEL, F.col("DAYS_EMPLOYED"))
    starts = {"age": F.col("DAYS_BIRTH"), "employment": employed, "last_application": F.col("decided"), "last_bureau_credit": F.col("lent")}
    years = [F.floor(-start / F.lit(DAYS_PER_YEAR)).cast("long").alias(span) for span, start in starts.items()]
    spans = application.join(decided, KEY, "left").join(lent, KEY, "left").select(LABEL, *years)
    return spans.unpivot(LABEL, list(starts), "span", "years").groupBy("span", "years").agg(*default_counts())


def risk_factors(application: DataFrame, previous: DataFrame, bureau: DataFrame, balance: DataFrame) -> DataFrame:
    """Per applicant: the label, income, debt service (annuity over income),
    approved earlier loans, used share of active credit limits, and overdue
    months of all bureau credits.  Unknown factors are null."""
    loans = last_applications(previous).groupBy(KEY).agg(
        F.count_if(F.col("NAME_CONTRACT_STATUS") == "Approved").cast("double").alias("loans")
    )
    debt, limit = nan_to_null("AMT_CREDIT_SUM_DEBT"), nan_to_null("AMT_CREDIT_SUM")
    counted = (F.col("CREDIT_ACTIVE") == "Active") & debt.isNotNull() & limit.isNotNull()
    credits = credits_with_rollup(bureau, balance).groupBy(KEY).agg(
        F.round(safe_ratio(F.sum(F.when(counted, debt)), F.sum(F.when(counted, limit))), 4).alias("limit_usage"),
        F.sum("BAD_STATUS_COUNT").cast("double").alias("bad_months"),
    )
    return application.join(loans, KEY, "left").join(credits, KEY, "left").select(
        LABEL,
        nan_to_null("AMT_INCOME_TOTAL").alias("income"),
        safe_ratio("AMT_ANNUITY", "AMT_INCOME_TOTAL").alias("debt_service"),
        F.coalesce("loans", F.lit(0.0)).alias("earlier_loans"),
        "limit_usage",
        "bad_months",
    )


def default_by_band(applicants: DataFrame, factors: list[str], bands: int = 10) -> DataFrame:
    """Default rate per ``factor`` and ``band`` of equally many applicants, 1
    with the smallest values.

    Equal values share a band, so a band may be larger than others or absent.
    Applicants without a value form the band null.  Applicants are counted per
    distinct value first; the values are then sorted over all partitions, and
    each part of the order adds up on top of the totals of earlier parts."""
    per_value = applicants.unpivot(LABEL, factors, "factor", "value").groupBy("factor", "value").agg(
        F.count(F.lit(1)).alias("n"), F.count(LABEL).alias("labelled"), F.sum(LABEL).alias("defaults")
    )
    ordered = in_order(per_value, "factor", "value")
    known = F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)
    factor = Window.partitionBy("factor")
    # One row per part and factor.
    parts = ordered.groupBy("part", "factor").agg(F.sum(known).alias("n")).select(
        "part", "factor",
        F.sum("n").over(factor).alias("total"),
        F.coalesce(F.sum("n").over(factor.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
    )
    earlier = Window.partitionBy("part", "factor").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    smaller = F.col("before") + F.coalesce("smaller_in_part", F.lit(0))
    band = F.when(F.col("value").isNotNull(), (F.lit(1) + F.floor(bands * smaller / F.col("total"))).cast("int"))
    return (
        ordered.withColumn("smaller_in_part", F.sum(known).over(earlier))
        .join(parts, ["part", "factor"])
        .groupBy("factor", band.alias("band"))
        .agg(
            F.sum("n").alias("applicants"),
            F.sum("labelled").alias("labelled"),
            F.try_divide(F.sum("defaults"), F.sum("labelled")).alias("default_rate"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
