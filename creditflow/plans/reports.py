"""Reports on the feature tables, the requests and the models' ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditflow.functions.expressions import nan_to_null
from creditflow.operators.columns import q
from creditflow.operators.distributions import numeric_distances, pair_statistics, text_distances
from creditflow.operators.ranking import numbered
from creditflow.plans import features as fp
from creditflow.plans.requests import NUMERIC_FIELDS, TEXT_FIELDS
from creditflow.plans.scoring import request_features
from creditflow.sources.sinks import stored

#: Request fields that an application has too, by the application's name for them.
SHARED_NUMBERS = {
    "CNT_CHILDREN": "CNT_CHILDREN", "AMT_INCOME_TOTAL": "AMT_INCOME_TOTAL", "DAYS_BIRTH": "DAYS_BIRTH",
    "DAYS_EMPLOYED": "DAYS_EMPLOYED", "EXT_SOURCE2": "EXT_SOURCE_2", "EXT_SOURCE3": "EXT_SOURCE_3",
    "DEF_60_CNT_SOCIAL_CIRCLE": "DEF_60_CNT_SOCIAL_CIRCLE", "AMT_REQ_CREDIT_BUREAU_DAY": "AMT_REQ_CREDIT_BUREAU_DAY",
    "AMT_REQ_CREDIT_BUREAU_YEAR": "AMT_REQ_CREDIT_BUREAU_YEAR", "CURR_AMT_ANNUITY": "AMT_ANNUITY",
    "CURR_AMT_CREDIT": "AMT_CREDIT",
}
SHARED_TEXTS = {
    "ORGANIZATION_TYPE_TEXT": "ORGANIZATION_TYPE", "NAME_INCOME_TYPE": "NAME_INCOME_TYPE", "OCCUPATION_TYPE": "OCCUPATION_TYPE",
}


def week_of(moment: Column) -> Column:
    """The Monday, in UTC, of a moment's week."""
    days = F.floor(F.unix_micros(moment) / F.lit(86_400_000_000)).cast("int")
    # Day 0 is a Thursday.
    return F.date_from_unix_date(days - F.pmod(days + 3, F.lit(7)))


def weekly_drift(requests: DataFrame, application: DataFrame) -> DataFrame:
    """Per request field and week: the number of ``requests`` and their
    ``distance`` from all applications, 0 (same distribution) to 1.

    ``requests`` are accepted ones, typed.  Numbers compare by their running
    shares, texts by the share of each text; a null text counts as ``nan``."""
    requests = stored(requests.select(week_of(F.col("received_at")).alias("sample"), *SHARED_NUMBERS, *SHARED_TEXTS), "weekly-requests")

    def long(df: DataFrame, keep: list[str], names: dict[str, str], cast: str) -> DataFrame:
        values = df.select(*keep, *[q(own).cast(cast).alias(name) for name, own in names.items()])
        values = values.fillna("nan") if cast == "string" else values
        return values.unpivot(keep, list(names), "field", "value")

    distances = None
    for names, cast, measure in ((SHARED_NUMBERS, "double", numeric_distances), (SHARED_TEXTS, "string", text_distances)):
        found = measure(long(application, [], names, cast), long(requests, ["sample"], dict(zip(names, names)), cast))
        distances = found if distances is None else distances.unionByName(found)
    fields = F.array(*[F.lit(name) for name in [*SHARED_NUMBERS, *SHARED_TEXTS]])
    weeks = requests.groupBy("sample").agg(F.count(F.lit(1)).alias("requests")).withColumn("field", F.explode(fields))
    return weeks.join(distances, ["field", "sample"], "left").select("field", F.col("sample").alias("week"), "requests", "distance")


def risk_bands(predictions: DataFrame, bands: int = 10) -> DataFrame:
    """Applicants (``SK_ID_CURR, label, probability``) ordered by predicted
    risk and cut into bands of equal size, 1 the riskiest.

    Sizes differ by at most one, larger bands first.  Per band: ``applicants``,
    ``defaults``, their rate, the range of probabilities, and ``captured``, the
    share of all defaults in this band and the riskier ones."""
    ordered = numbered(predictions, F.desc("probability"), fp.KEY)
    size, larger = F.expr(f"total div {bands}"), F.expr(f"total % {bands}")
    in_larger = larger * (size + 1)
    band = F.when(F.col("position") < in_larger, F.floor(F.col("position") / (size + 1))).otherwise(
        larger + F.floor(F.try_divide(F.col("position") - in_larger, size))
    )
    total = predictions.agg(F.count(F.lit(1)).alias("total"))
    summed = (
        ordered.join(F.broadcast(total)).groupBy((band + 1).cast("int").alias("band"))
        .agg(
            F.count(F.lit(1)).alias("applicants"),
            F.count_if(F.col("label") == 1).alias("defaults"),
            F.min("probability").alias("min_probability"),
            F.max("probability").alias("max_probability"),
        )
    )
    # One row per band from here on.
    riskier = Window.orderBy("band")
    everyone = riskier.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return summed.select(
        "band", "applicants", "defaults",
        (F.col("defaults") / F.col("applicants")).alias("default_rate"),
        "min_probability", "max_probability",
        F.try_divide(F.sum("defaults").over(riskier), F.sum("defaults").over(everyone)).alias("captured"),
    )


def orphans(child: DataFrame, parent: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """A link's counts (``row_count, orphan_rows, orphan_keys``) and the child
    rows whose key the parent lacks, each as often as in the child table.

    A null key has no parent, and is not counted among the keys.  Rows are
    counted per key first, so only distinct keys meet the parent, and a key
    with a large share of the child's rows stays one row."""
    keys = child.groupBy(q(key).alias("key")).agg(F.count(F.lit(1)).alias("rows"))
    known = parent.select(q(key).alias("key"), F.lit(True).alias("known")).distinct()
    keys = stored(keys.join(known, "key", "left").withColumn("lost", F.col("known").isNull()).drop("known"), "linked-keys")
    counts = keys.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("lost"), F.col("rows"))), F.lit(0)).alias("orphan_rows"),
        F.count_if(F.col("lost") & F.col("key").isNotNull()).alias("orphan_keys"),
    )
    lost = keys.where("lost").select(F.col("key").alias("_lost_key"))
    return counts, child.join(lost, q(key).eqNullSafe(F.col("_lost_key")), "left_semi")


def feature_selection(table: DataFrame, features: list[str], most_alike: float = 0.95) -> DataFrame:
    """Which ``features`` of labelled applicants are worth keeping.

    Per feature: non-null values, their variance, the correlation with the
    label, ``redundant_with`` (the first feature by name, before this one, that
    correlates more than ``most_alike``) and ``kept``: it varies and is not redundant."""
    pairs = stored(pair_statistics(table.where(q(fp.LABEL).isNotNull()), [fp.LABEL, *features]), "feature-pairs")
    alike = (F.abs("corr") > most_alike) & (F.col("column_b") < F.col("column_a")) & (F.col("column_b") != fp.LABEL)
    return (
        pairs.where(F.col("column_a") != fp.LABEL)
        .groupBy(F.col("column_a").alias("feature"))
        .agg(
            F.max(F.when(F.col("column_a") == F.col("column_b"), F.col("n"))).alias("non_null_count"),
            F.max(F.when(F.col("column_a") == F.col("column_b"), F.col("variance_a"))).alias("variance"),
            F.max(F.when(F.col("column_b") == fp.LABEL, F.col("corr"))).alias("target_corr"),
            F.min(F.when(alike, F.col("column_b"))).alias("redundant_with"),
        )
        .withColumn("kept", F.coalesce(F.col("variance") > 0, F.lit(False)) & F.col("redundant_with").isNull())
    )


def compare_columns(pairs: DataFrame, names: list[str], tolerance: float = 1e-9) -> DataFrame:
    """Per name, how many rows agree in ``expected_<i>`` and ``found_<i>``, i the name's place.

    ``equal`` rows have both values, apart by at most ``tolerance`` of the
    larger; ``missing`` rows have no expected value; the rest is ``different``.
    ``mean_difference`` is taken over different rows with both values.  One pass."""
    counts = [F.count(F.lit(1)).alias("rows")]
    for at in range(len(names)):
        expected, found = (nan_to_null(f"{side}_{at}") for side in ("expected", "found"))
        gap = F.abs(expected - found)
        same = gap <= tolerance * F.greatest(F.abs(expected), F.abs(found))
        counts += [
            F.count_if(same).alias(f"equal_{at}"),
            F.count_if(expected.isNull()).alias(f"missing_{at}"),
            F.avg(F.when(~same, gap)).alias(f"gap_{at}"),
        ]
    rows = [
        F.struct(
            F.lit(name).alias("feature"), F.col(f"equal_{at}").alias("equal"),
            (F.col("rows") - F.col(f"equal_{at}") - F.col(f"missing_{at}")).alias("different"),
            F.col(f"missing_{at}").alias("missing"), F.col(f"gap_{at}").alias("mean_difference"),
        )
        for at, name in enumerate(names)
    ]
    return pairs.agg(*counts).select(F.inline(F.array(*rows)))


def scoring_differences(application: DataFrame, previous: DataFrame, payments: DataFrame) -> DataFrame:
    """Per model feature, where scoring an applicant by a request departs from
    the training feature (see ``compare_columns``).

    Each application becomes the request its applicant would send: the loan and
    the three contract texts come from the latest earlier application, the other
    fields from the application or from the training feature they feed.  Missing
    numbers are sent as 0 and missing texts as ``nan``."""
    dictionary = fp.organisation_dictionary(application)
    raw = {**SHARED_TEXTS, "DAYS_EMPLOYED": "DAYS_EMPLOYED", "CURR_AMT_ANNUITY": "AMT_ANNUITY", "CURR_AMT_CREDIT": "AMT_CREDIT"}
    applicants = fp.application_block(application, dictionary, keep=[q(own).alias(f"sent_{field}") for field, own in raw.items()])
    last = ["AMT_CREDIT", "NAME_CONTRACT_TYPE", "NAME_PORTFOLIO", "NAME_CONTRACT_STATUS"]
    latest = (
        fp.last_applications(previous).groupBy(fp.KEY)
        .agg(F.max(F.struct("SK_ID_PREV", *last)).alias("latest"))
        .select(fp.KEY, *[F.col(f"latest.{name}").alias(f"sent_{name}") for name in last])
    )
    joined = fp.left_join_blocks(applicants, [fp.previous_features(previous), fp.installment_features(payments), latest], fp.KEY)
    joined = joined.withColumn("with_previous", F.col("SK_ID_PREV_nunique").isNotNull().cast("int"))
    feeds = {
        "EXT_SOURCE2": "EXT_SOURCE_2", "EXT_SOURCE3": "EXT_SOURCE_3",
        "PREV_REFUSED_COUNT": "PREV_REFUSED_COUNT_mean", "PREV_APPROVED_COUNT": "PREV_APPROVED_COUNT_mean",
    }
    sent = [f"sent_{field}" if field in {*raw, *last} else feeds.get(field, field) for field in NUMERIC_FIELDS + TEXT_FIELDS]
    fields = [
        F.coalesce(nan_to_null(q(column).cast("double")), F.lit(0.0)).alias(field) if field in NUMERIC_FIELDS
        else F.coalesce(q(column), F.lit("nan")).alias(field)
        for field, column in zip(NUMERIC_FIELDS + TEXT_FIELDS, sent)
    ]
    features = fp.NO_BUREAU_FEATURES
    expected = [q(name).cast("double").alias(f"expected_{at}") for at, name in enumerate(features)]
    requests = joined.select(F.struct(*expected).alias("training"), *fields)
    scored = request_features(requests, dictionary, keep=("training",))
    pairs = scored.select("training.*", *[q(name).alias(f"found_{at}") for at, name in enumerate(features)])
    return compare_columns(pairs, features)
