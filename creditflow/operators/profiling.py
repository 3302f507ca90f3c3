"""Profiling: frequencies, missing values, target rates, densities,
correlations and variance.

Each profile scans its table once with one aggregate over all columns,
however many columns there are; only the small result is reshaped.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, NumericType, StringType

from creditflow.functions.expressions import is_null_token, nan_to_null
from creditflow.operators.columns import q
from creditflow.schemas import NULL_TOKENS


def _is_missing(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    c = q(name)
    return c.isNull() | F.isnan(c) if isinstance(dtype, FractionalType) else c.isNull()


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per distinct non-null value: ``value``, ``n``."""
    return (
        df.where(q(column).isNotNull())
        .groupBy(q(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_value(df: DataFrame, column: str) -> DataFrame:
    """The most frequent non-null value and its count; ties go to the
    smallest value.  No row when every value is null."""
    counts = value_counts(df, column)
    return (
        counts.agg(F.min_by(F.struct("value", "n"), F.struct((-F.col("n")).alias("k"), F.col("value"))).alias("t"))
        .where(F.col("t").isNotNull())
        .select("t.value", "t.n")
    )


def missing_profile(df: DataFrame) -> DataFrame:
    """Per column: ``Total_Null`` (null or NaN), ``Missing_Percent`` (0-100,
    null for an empty table) and ``rank`` by ``Total_Null`` descending, ties by name."""
    cols = df.columns
    stats = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(_is_missing(df, c)).alias(f"n{i}") for i, c in enumerate(cols)],
    )
    long = stats.select(
        "_rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("Total_Null")) for i, c in enumerate(cols)])
        ).alias("p"),
    ).select(
        "p.column_name",
        F.col("p.Total_Null").cast("long").alias("Total_Null"),
        F.try_divide(F.lit(100.0) * F.col("p.Total_Null"), F.col("_rows").cast("double")).alias("Missing_Percent"),
    )
    # The profile has one row per column, so a global ranking window is tiny.
    w = Window.orderBy(F.desc("Total_Null"), F.asc("column_name"))
    return long.withColumn("rank", F.row_number().over(w).cast("int"))


def target_rate(df: DataFrame, column: str, target: str = "TARGET") -> DataFrame:
    """Per non-null value: ``n_contracts`` rows and ``target_mean``, the mean
    of the non-null label (a fraction, null when nothing is labelled)."""
    return (
        df.where(q(column).isNotNull())
        .groupBy(q(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_contracts"), F.avg(q(target).cast("double")).alias("target_mean"))
    )


def categorical_target_report(df: DataFrame, columns: Sequence[str], target: str = "TARGET") -> DataFrame:
    """``target_rate`` for several text columns in one pass, ranked within
    each column by ``target_mean`` descending (nulls last), ties by value."""
    pairs = df.select(
        q(target).cast("double").alias("_t"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), q(c).cast("string").alias("value")) for c in columns])).alias("p"),
    ).select("p.column_name", "p.value", "_t")
    rates = (
        pairs.where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n_contracts"), F.avg("_t").alias("target_mean"))
    )
    w = Window.partitionBy("column_name").orderBy(F.desc_nulls_last("target_mean"), F.asc("value"))
    return rates.withColumn("rank", F.row_number().over(w).cast("int"))


def data_quality_report(tables: dict[str, DataFrame], tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Per table and column: ``rows``, ``nulls`` (null or NaN),
    ``null_tokens`` (text equal to a null token ignoring case, untrimmed),
    exact ``distinct_values`` of non-null values and ``null_percent``.
    One aggregate per table."""
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, f in enumerate(df.schema.fields):
            c = q(f.name)
            aggs.append(F.count_if(_is_missing(df, f.name)).alias(f"n{i}"))
            if isinstance(f.dataType, StringType):
                aggs.append(F.count_if(is_null_token(c, tokens)).alias(f"t{i}"))
            else:
                aggs.append(F.lit(0).alias(f"t{i}"))
            distinct_of = nan_to_null(c) if isinstance(f.dataType, FractionalType) else c
            aggs.append(F.count_distinct(distinct_of).alias(f"d{i}"))
        stats = df.agg(*aggs)
        structs = [
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"n{i}").cast("long").alias("nulls"),
                F.col(f"t{i}").cast("long").alias("null_tokens"),
                F.col(f"d{i}").cast("long").alias("distinct_values"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
        parts.append(
            stats.select(F.col("_rows").alias("rows"), F.explode(F.array(*structs)).alias("p")).select(
                F.lit(name).alias("table_name"),
                "p.column_name",
                "rows",
                "p.nulls",
                "p.null_tokens",
                "p.distinct_values",
                F.when(F.col("rows") > 0, F.lit(100.0) * F.col("p.nulls") / F.col("rows")).alias("null_percent"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sort_by_metric(profile: DataFrame, metrics: Sequence[str], by: Sequence[str]) -> DataFrame:
    """The rows of a column profile, ranked from 1 by each of ``metrics``,
    largest first: ``metric``, the columns ``by`` that name a row, ``value``
    and ``rank``.  Missing values come last; ties follow ``by``."""
    values = profile.select(*by, *[q(m).cast("double").alias(m) for m in metrics])
    long = values.unpivot(list(by), list(metrics), "metric", "value")
    # A profile has one row per column of the profiled tables.
    w = Window.partitionBy("metric").orderBy(F.desc_nulls_last("value"), *by)
    return long.select("metric", *by, "value", F.row_number().over(w).cast("int").alias("rank"))


def class_density(
    df: DataFrame,
    features: Sequence[str],
    target: str = "TARGET",
    points: int = 200,
    bandwidth_factor: float = 0.5,
    cut: float = 3.0,
) -> DataFrame:
    """Gaussian kernel density of each feature for class 0 (label 0) and
    class 1 (every other row, null label included), on ``points`` evenly
    spaced grid points from min - cut*h to max + cut*h, where
    h = ``bandwidth_factor`` * sample standard deviation.

    Ranges and bandwidths are one row per feature and class.  With them at
    hand, each task adds its values to all grid points, so only ``points``
    sums per feature, class and task are shuffled."""
    values = [nan_to_null(q(c).cast("double")).alias(f"v{i}") for i, c in enumerate(features)]
    wide = df.select(F.when(q(target) == 0, F.lit(0)).otherwise(F.lit(1)).alias("class"), *values)
    aggs = [
        one.alias(f"{name}{i}")
        for i in range(len(features))
        for name, one in (("n", F.count(f"v{i}")), ("lo", F.min(f"v{i}")), ("hi", F.max(f"v{i}")), ("sd", F.stddev_samp(f"v{i}")))
    ]
    curves = []
    for row in wide.groupBy("class").agg(*aggs).collect():
        for i, feature in enumerate(features):
            h = bandwidth_factor * (row[f"sd{i}"] or 0.0)
            if row[f"n{i}"] >= 2 and h > 0:
                start, end = row[f"lo{i}"] - cut * h, row[f"hi{i}"] + cut * h
                curves.append((i, feature, row["class"], start, (end - start) / (points - 1), h, row[f"n{i}"]))

    def add_up(batches):
        sums = np.zeros((len(curves), points))
        for batch in batches:
            classes = batch.column(0).to_numpy()
            for at, (i, _, label, start, step, h, _) in enumerate(curves):
                column = batch.column(1 + i).to_numpy(zero_copy_only=False).astype(float)[classes == label]
                found, counts = np.unique(column[~np.isnan(column)], return_counts=True)
                grid = start + step * np.arange(points)
                sums[at] += counts @ np.exp(-0.5 * ((grid - found[:, None]) / h) ** 2)
        if sums.any():
            curve, point = np.indices(sums.shape, np.int32)
            columns = [pa.array(curve.ravel()), pa.array(point.ravel()), pa.array(sums.ravel())]
            yield pa.RecordBatch.from_arrays(columns, ["curve", "point_index", "total"])

    names = "curve int, feature string, class int, x0 double, dx double, scale double"
    known = [
        (at, feature, label, start, step, n * h * math.sqrt(2 * math.pi))
        for at, (_, feature, label, start, step, h, n) in enumerate(curves)
    ]
    # One row per feature and class.
    described = F.broadcast(df.sparkSession.createDataFrame(known, names))
    totals = wide.mapInArrow(add_up, "curve int, point_index int, total double").groupBy("curve", "point_index").agg(F.sum("total").alias("total"))
    return totals.join(described, "curve").select(
        "feature", "class", "point_index", (F.col("x0") + F.col("point_index") * F.col("dx")).alias("x"),
        (F.col("total") / F.col("scale")).alias("density"),
    )


def feature_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of each unordered pair (``column_a`` <
    ``column_b`` by name) over rows where both are non-null: ``n`` and
    ``corr``, null when n < 2 or a side has no variance.  One aggregate."""
    names = sorted(columns)
    vals = {c: nan_to_null(q(c).cast("double")) for c in names}
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    aggs = []
    for j, (a, b) in enumerate(pairs):
        both = vals[a].isNotNull() & vals[b].isNotNull()
        x, y = F.when(both, vals[a]), F.when(both, vals[b])
        aggs += [
            F.count_if(both).alias(f"n{j}"),
            F.corr(x, y).alias(f"c{j}"),
            F.var_pop(x).alias(f"vx{j}"),
            F.var_pop(y).alias(f"vy{j}"),
        ]
    stats = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(a).alias("column_a"),
            F.lit(b).alias("column_b"),
            F.col(f"n{j}").cast("long").alias("n"),
            F.when(
                (F.col(f"n{j}") >= 2) & (F.col(f"vx{j}") > 0) & (F.col(f"vy{j}") > 0), nan_to_null(F.col(f"c{j}"))
            ).alias("corr"),
        )
        for j, (a, b) in enumerate(pairs)
    ]
    return stats.select(F.explode(F.array(*structs)).alias("p")).select("p.*")


def variance_screen(df: DataFrame, features: Sequence[str], threshold: float = 0.0) -> DataFrame:
    """Sample variance of each feature's non-null values (null when fewer
    than 2) and whether it exceeds ``threshold``.  One aggregate."""
    aggs = []
    for i, c in enumerate(features):
        v = nan_to_null(q(c).cast("double"))
        aggs += [F.var_samp(v).alias(f"v{i}"), F.count(v).alias(f"k{i}")]
    stats = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("feature"),
            F.when(F.col(f"k{i}") >= 2, nan_to_null(F.col(f"v{i}"))).alias("variance"),
        )
        for i, c in enumerate(features)
    ]
    return stats.select(F.explode(F.array(*structs)).alias("p")).select(
        "p.feature", "p.variance", F.coalesce(F.col("p.variance") > F.lit(threshold), F.lit(False)).alias("kept")
    )


def non_null_counts(df: DataFrame) -> DataFrame:
    """Per column, rows where it is neither null nor NaN.  One aggregate."""
    stats = df.agg(*[F.count_if(~_is_missing(df, c)).alias(f"n{i}") for i, c in enumerate(df.columns)])
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("long").alias("non_null_count")) for i, c in enumerate(df.columns)]
    return stats.select(F.explode(F.array(*structs)).alias("p")).select("p.*")


def drop_sparse_columns(df: DataFrame, min_non_null: int = 1000) -> tuple[DataFrame, DataFrame]:
    """The table keeping only columns with at least ``min_non_null``
    non-null values (NaN counts as null), and the per-column report.  Only
    the report (one row per column) reaches the driver."""
    report = non_null_counts(df).withColumn("kept", F.col("non_null_count") >= F.lit(min_non_null))
    kept = {r["column_name"] for r in report.where("kept").collect()}
    return df.select(*[q(c) for c in df.columns if c in kept]), report


def is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, NumericType)
