"""Categorical encoding: indicators, first-appearance codes and dictionaries.

Vocabularies become column names or model state, so they are brought to the
driver.  The code dictionary is built and applied as a distributed table.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from creditflow.functions.expressions import flag, is_null_token, sanitize_name
from creditflow.operators.columns import q
from creditflow.operators.ranking import numbered


def indicator_name(column: str, value: str, naming: Callable[[str], str] = sanitize_name) -> str:
    return f"{column}_{naming(value)}"


def text_array(values: Sequence[str]) -> Column:
    """A constant array of texts, one expression however many there are."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def vocabulary(df: DataFrame, column: str) -> list[str]:
    """Distinct non-null values of a column in binary (code point) order."""
    return vocabularies(df, [column])[column]


def vocabularies(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Vocabularies of several columns in one distributed pass."""
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("c"), q(c).cast("string").alias("v")) for c in columns])).alias("p")
    ).select("p.c", "p.v").where(F.col("v").isNotNull()).distinct()
    out: dict[str, list[str]] = {c: [] for c in columns}
    for r in pairs.collect():
        out[r["c"]].append(r["v"])
    return {c: sorted(values) for c, values in out.items()}


def exact_indicators(
    c: Column | str,
    column: str,
    values: Iterable[str],
    naming: Callable[[str], str] = sanitize_name,
    nan_indicator: Column | None = None,
) -> list[Column]:
    """``<column>_<value>`` = 1 on an exact match (case and spaces count),
    else 0; plus ``<column>_nan`` from ``nan_indicator`` when given."""
    c = q(c) if isinstance(c, str) else c
    out = [flag(c == F.lit(v)).alias(indicator_name(column, v, naming)) for v in values]
    if nan_indicator is not None:
        out.append(flag(nan_indicator).alias(f"{column}_nan"))
    return out


def contains_indicators(c: Column | str, names: Iterable[str], naming: Callable[[str], str] = sanitize_name) -> list[Column]:
    """For each indicator name (as written, spaces kept), 1 when the name
    contains the text of ``c`` (case-sensitive), else 0.  Several may be set,
    and empty text sets all of them."""
    c = q(c) if isinstance(c, str) else c
    return [flag(F.lit(n).contains(c)).alias(naming(n)) for n in names]


def one_hot(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    nan_as_category: bool = True,
    vocab: dict[str, list[str]] | None = None,
) -> tuple[DataFrame, list[str]]:
    """Replace columns (default: all text columns) with 0/1 indicators
    ``<col>_<value>`` for every distinct value, sorted by value and appended
    after the other columns.  With ``nan_as_category`` each column also gets
    ``<col>_nan``, 1 for a real null, even when nothing is null.  Returns the
    new table and the indicator names.  Values are used as written in the
    names."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    vocab = vocab if vocab is not None else vocabularies(df, columns)
    keep = [q(c) for c in df.columns if c not in set(columns)]
    new_cols, names = [], []
    for c in columns:
        for v in vocab[c]:
            name = f"{c}_{v}"
            new_cols.append(flag(q(c) == F.lit(v)).alias(name))
            names.append(name)
        if nan_as_category:
            new_cols.append(flag(q(c).isNull()).alias(f"{c}_nan"))
            names.append(f"{c}_nan")
    return df.select(*keep, *new_cols), names


# Text that an indicator encoding treats as a missing category, ignoring case.
MISSING_TEXT = ["nan", "none", "null"]


def one_hot_long(df: DataFrame, key: str, columns: Sequence[str], nan_as_category: bool = True) -> DataFrame:
    """The indicators of ``one_hot`` in long form: one row per input row and
    indicator (``key``, ``indicator``, ``value``).  A text value spelled
    ``nan`` and the null indicator share the name ``<col>_nan``; both rows
    are kept."""
    vocab = vocabularies(df, columns)

    def indicators(c: str) -> Column:
        def indicator(v: Column) -> Column:
            return F.struct(F.concat(F.lit(f"{c}_"), v).alias("indicator"), flag(q(c) == v).alias("value"))

        return F.transform(text_array(vocab[c]), indicator)

    parts = []
    for c in columns:
        parts.append(indicators(c))
        if nan_as_category:
            parts.append(F.array(F.struct(F.lit(f"{c}_nan").alias("indicator"), flag(q(c).isNull()).alias("value"))))
    return df.select(q(key), F.inline(F.concat(*parts)))


def null_like(c: Column | str, tokens: Iterable[str] = MISSING_TEXT) -> Column:
    """True for a real null or text spelling a missing value (``nan``,
    ``none`` or ``null`` ignoring case, untrimmed)."""
    c = q(c) if isinstance(c, str) else c
    return c.isNull() | is_null_token(c, tokens)


def literal_table(spark, rows: list[tuple], schema: StructType) -> DataFrame:
    """A small table built from literals inside the JVM plan (no Python
    workers, no recomputation)."""
    if not rows:
        return spark.createDataFrame(rows, schema)
    structs = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)]) for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))


def code_dictionary(
    df: DataFrame, column: str, order_by: str, text_name: str | None = None, code_name: str | None = None
) -> DataFrame:
    """Dictionary of the distinct texts of ``column`` numbered 0, 1, 2... in
    order of first appearance by ``order_by``, plus (null, -1) when the
    column holds a null.

    First appearances come from one grouped ``min`` (combined map-side) and
    are numbered in a sort over all partitions."""
    firsts = df.groupBy(q(column).alias("text")).agg(F.min(q(order_by)).alias("first"))
    placed = numbered(firsts, F.col("text").isNull(), "first", "text")
    code = F.when(F.col("text").isNull(), F.lit(-1)).otherwise(F.col("position")).cast("long")
    return placed.select(F.col("text").alias(text_name or f"{column}_TEXT"), code.alias(code_name or column))


def apply_dictionary(
    df: DataFrame,
    column: str,
    dictionary: DataFrame,
    text_name: str,
    code_name: str,
    output: str | None = None,
    null_code: int | None = -1,
    unseen_code: int | None = None,
    broadcast_rows: int = 100_000,
) -> DataFrame:
    """Swap text for its dictionary code.  Texts match exactly; null text
    gets ``null_code`` and text missing from the dictionary ``unseen_code``.

    The dictionary is broadcast only when a count proves it has at most
    ``broadcast_rows`` entries; a larger one is joined by shuffle."""
    output = output or column
    entries = dictionary.where(q(text_name).isNotNull()).select(
        q(text_name).alias("_dict_text"), q(code_name).alias("_dict_code")
    )
    small = entries.limit(broadcast_rows + 1).count() <= broadcast_rows
    joined = df.join(F.broadcast(entries) if small else entries, q(column) == F.col("_dict_text"), "left")
    code = F.when(q(column).isNull(), F.lit(null_code).cast("long")).otherwise(
        F.coalesce(F.col("_dict_code"), F.lit(unseen_code).cast("long"))
    )
    if output == column:
        cols = [code.alias(column) if c == column else q(c) for c in df.columns]
    else:
        cols = [q(c) for c in df.columns if c != output] + [code.alias(output)]
    return joined.select(*cols)


def label_encode(df: DataFrame, column: str, order_by: str) -> tuple[DataFrame, DataFrame]:
    """Code a text column 0..k-1 by first appearance in ``order_by`` order,
    null as -1.  Returns the encoded table and its dictionary."""
    dictionary = code_dictionary(df, column, order_by)
    encoded = apply_dictionary(df, column, dictionary, f"{column}_TEXT", column)
    return encoded, dictionary
