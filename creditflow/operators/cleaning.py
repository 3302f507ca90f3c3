"""Cleaning and imputation.

Imputers compute their statistics in one aggregate over all columns and
bring back only a bounded result (one row of statistics, or one row per
label class), then apply them as literal expressions: no join, no extra
shuffle, and the per-row work stays in generated code.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    ShortType,
    StringType,
)

from creditflow.functions.expressions import is_null_token, lenient_number, nan_to_null, sql_identifier, sql_literal
from creditflow.operators.columns import q
from creditflow.schemas import NULL_TOKENS

# A class label with more distinct values than this is not a class label.
MAX_CLASSES = 1000


def normalize_null_tokens(df: DataFrame, tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """Null every text value equal, ignoring case and without trimming, to one
    of ``tokens``; turn floating NaN into null.  Other values are unchanged."""
    tokens = [t.lower() for t in tokens]
    out = []
    for f in df.schema.fields:
        c = q(f.name)
        if isinstance(f.dataType, StringType):
            out.append(F.when(~is_null_token(c, tokens) | c.isNull(), c).alias(f.name))
        elif isinstance(f.dataType, (DoubleType, FloatType)):
            out.append(nan_to_null(c).cast(f.dataType).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def replace_with_null(df: DataFrame, strings: Sequence[str] = (), numbers: Sequence[float] = ()) -> DataFrame:
    """Null exact matches: ``strings`` in every text column and ``numbers`` in
    every numeric column, keys included."""
    out = []
    for f in df.schema.fields:
        c = q(f.name)
        if isinstance(f.dataType, StringType) and strings:
            out.append(F.when(~c.isin(list(strings)), c).alias(f.name))
        elif isinstance(f.dataType, NumericType) and numbers:
            hit = None
            for n in numbers:
                cond = c == F.lit(n)
                hit = cond if hit is None else (hit | cond)
            out.append(F.when(~hit, c).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def sentinel_to_null(c: Column | str, sentinel: float) -> Column:
    """The value, or null where it equals ``sentinel``; the type is kept."""
    c = q(c) if isinstance(c, str) else c
    return F.when(c != F.lit(sentinel), c)


def coerce_numeric(df: DataFrame, columns: Iterable[str], strict: bool = False) -> DataFrame:
    """Convert columns to double.  Lenient: text that is not a finite decimal
    number becomes null.  Strict: such text fails the job."""
    cols = set(columns)
    out = []
    for f in df.schema.fields:
        c = q(f.name)
        if f.name not in cols:
            out.append(c)
            continue
        if isinstance(f.dataType, StringType):
            parsed = lenient_number(c)
        else:
            parsed = nan_to_null(c.cast("double"))
        if strict:
            parsed = F.when(
                c.isNotNull() & parsed.isNull(),
                F.raise_error(F.concat(F.lit(f"not a number in {f.name}: "), c.cast("string"))),
            ).otherwise(parsed)
        out.append(parsed.alias(f.name))
    return df.select(*out)


_WIDTH = {"tinyint": 1, "smallint": 2, "int": 4, "float": 4, "bigint": 8, "double": 8}
_INT_RANGES = [
    ("tinyint", -(2**7), 2**7 - 1),
    ("smallint", -(2**15), 2**15 - 1),
    ("int", -(2**31), 2**31 - 1),
    ("bigint", -(2**63), 2**63 - 1),
]
_SPARK_TYPES = {
    "tinyint": ByteType(), "smallint": ShortType(), "int": IntegerType(),
    "bigint": LongType(), "float": FloatType(), "double": DoubleType(),
}


def downcast_plan(df: DataFrame) -> DataFrame:
    """One row per numeric column: ``column_name``, ``from_type``,
    ``to_type`` and ``bytes_saved`` (rows times the width saved).

    Integer columns take the smallest integer type holding their min and
    max.  Floating columns become float, or the smallest of tinyint,
    smallint and int when they have no null and every value is whole and
    within int range.  Computed by one aggregate over all columns."""
    numeric = [f for f in df.schema.fields if isinstance(f.dataType, (IntegralType, FractionalType))]
    if not numeric:
        raise ValueError("table has no numeric columns")
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(numeric):
        c = q(f.name)
        aggs += [F.min(c).alias(f"mn{i}"), F.max(c).alias(f"mx{i}")]
        if isinstance(f.dataType, FractionalType):
            aggs += [
                F.count_if(c.isNull() | F.isnan(c)).alias(f"nn{i}"),
                F.coalesce(F.bool_and(c == F.floor(c)), F.lit(False)).alias(f"wh{i}"),
            ]
    stats = df.agg(*aggs)

    def smallest(mn: Column, mx: Column, choices) -> Column:
        expr = None
        for name, lo, hi in reversed(choices):
            fits = (mn >= F.lit(lo)) & (mx <= F.lit(hi))
            expr = F.when(fits, F.lit(name)) if expr is None else F.when(fits, F.lit(name)).otherwise(expr)
        return expr

    rows = []
    for i, f in enumerate(numeric):
        mn, mx = F.col(f"mn{i}"), F.col(f"mx{i}")
        src = f.dataType.simpleString()
        if isinstance(f.dataType, IntegralType):
            to = F.coalesce(smallest(mn, mx, _INT_RANGES), F.lit(src))
        else:
            whole = (F.col(f"nn{i}") == 0) & F.col(f"wh{i}") & (F.col("rows") > 0)
            to = F.when(
                whole & (mn >= F.lit(_INT_RANGES[2][1])) & (mx <= F.lit(_INT_RANGES[2][2])),
                smallest(mn, mx, _INT_RANGES[:3]),
            ).otherwise(F.lit("float"))
        rows.append(F.struct(F.lit(f.name).alias("column_name"), F.lit(src).alias("from_type"), to.alias("to_type")))
    width = F.create_map(*[x for k, v in _WIDTH.items() for x in (F.lit(k), F.lit(v))])
    return stats.select(F.col("rows"), F.explode(F.array(*rows)).alias("r")).select(
        "r.column_name",
        "r.from_type",
        "r.to_type",
        (F.col("rows") * (width[F.col("r.from_type")] - width[F.col("r.to_type")])).cast("long").alias("bytes_saved"),
    )


def downcast_numeric(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The table with narrowed numeric types, and the report of
    ``downcast_plan``.  Only the report (one row per column) reaches the
    driver."""
    report = downcast_plan(df)
    target = {r["column_name"]: r["to_type"] for r in report.collect()}
    narrowed = df.select(
        *[q(c).cast(_SPARK_TYPES[target[c]]).alias(c) if c in target else q(c) for c in df.columns]
    )
    return narrowed, report


def column_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, object]:
    """Most frequent non-null value of each column; ties go to the smallest
    value.  All columns are counted in one pass: the table is unpivoted to
    (column, value) pairs, counted with map-side combining, and only one
    row per column reaches the driver."""
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), q(c).cast("string").alias("value")) for c in columns])
        ).alias("p")
    ).select("p.column", "p.value")
    counts = pairs.where(F.col("value").isNotNull()).groupBy("column", "value").count()
    best = counts.groupBy("column").agg(
        F.min_by(F.col("value"), F.struct((-F.col("count")).alias("n"), F.col("value"))).alias("mode")
    )
    found = {r["column"]: r["mode"] for r in best.collect()}
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return {c: (None if found.get(c) is None else _typed(found[c], types[c])) for c in columns}


def _typed(text: str, dtype):
    if isinstance(dtype, IntegralType):
        return int(text)
    if isinstance(dtype, FractionalType):
        return float(text)
    return text


def impute_mode(df: DataFrame, columns: Sequence[str], mode_of: str | None = None) -> DataFrame:
    """Fill nulls of ``columns`` with a most frequent value.

    By default each column takes its own mode.  With ``mode_of`` every
    column takes the mode of that one column (as the earlier-application
    features do with the portfolio)."""
    modes = column_modes(df, [mode_of] if mode_of else list(columns))
    fills = {c: modes[mode_of] if mode_of else modes[c] for c in columns}
    return df.withColumns(
        {c: F.coalesce(q(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in fills.items() if v is not None}
    )


def class_means(df: DataFrame, by: str | Sequence[str], columns: Sequence[str], max_classes: int = MAX_CLASSES) -> dict:
    """Mean of each column over its non-null (and non-NaN) values, per class.
    ``by`` is one class column or several; rows with a null class are left
    out.  One aggregate; at most ``max_classes`` rows reach the driver."""
    keys = [by] if isinstance(by, str) else list(by)
    cond = " AND ".join(f"{sql_identifier(k)} IS NOT NULL" for k in keys)
    aggs = [
        F.expr(f"avg(nanvl(CAST({sql_identifier(c)} AS DOUBLE), CAST(NULL AS DOUBLE))) AS m{i}")
        for i, c in enumerate(columns)
    ]
    means = df.where(cond).groupBy(*keys).agg(*aggs).limit(max_classes + 1).collect()
    if len(means) > max_classes:
        raise ValueError(f"{keys} has more than {max_classes} classes")

    def key(r):
        return r[keys[0]] if isinstance(by, str) else tuple(r[k] for k in keys)

    return {key(r): [r[f"m{i}"] for i in range(len(columns))] for r in means}


def fill_by_class(df: DataFrame, by: str | Sequence[str], columns: Sequence[str], means: dict) -> DataFrame:
    """Fill nulls (and NaN) from per-class means as a literal CASE per column.
    ``by`` is one column or a tuple of columns matching the keys of
    ``means``.  Built as one projection of SQL text."""
    keys = [by] if isinstance(by, str) else list(by)
    types = {f.name: f.dataType for f in df.schema.fields}

    def key_match(key) -> str:
        key = key if isinstance(key, tuple) else (key,)
        return " AND ".join(f"{sql_identifier(k)} = {sql_literal(v)}" for k, v in zip(keys, key))

    fill = set(columns)
    exprs = []
    for name in df.columns:
        ident = sql_identifier(name)
        if name not in fill:
            exprs.append(ident)
            continue
        i = columns.index(name)
        branches = [f"WHEN {key_match(k)} THEN {sql_literal(float(v[i]))}" for k, v in means.items() if v[i] is not None]
        if not branches:
            exprs.append(ident)
            continue
        dtype = types[name]
        current = f"nanvl({ident}, CAST(NULL AS DOUBLE))" if isinstance(dtype, FractionalType) else ident
        exprs.append(
            f"CAST(coalesce({current}, CAST(CASE {' '.join(branches)} END AS {dtype.simpleString()})) "
            f"AS {dtype.simpleString()}) AS {ident}"
        )
    return df.selectExpr(*exprs)


def impute_class_mean(df: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """Fill each null with its column's mean among rows of the same class.

    Rows with a null class keep their nulls, as does a class with no
    values.  Non-null values are unchanged.  Integral columns keep their
    type (the mean is cast)."""
    return fill_by_class(df, by, columns, class_means(df, by, columns))


def impute_mean(df: DataFrame, columns: Sequence[str], default: float | None = None) -> DataFrame:
    """Fill nulls (and NaN) with each column's mean over non-null values;
    ``default`` for a column without any value."""
    row = df.agg(*[F.avg(nan_to_null(q(c).cast("double"))).alias(f"m{i}") for i, c in enumerate(columns)]).first()
    fills = {}
    for i, c in enumerate(columns):
        v = row[f"m{i}"] if row[f"m{i}"] is not None else default
        if v is not None:
            fills[c] = F.coalesce(nan_to_null(q(c).cast("double")), F.lit(float(v)))
    return df.withColumns(fills) if fills else df
