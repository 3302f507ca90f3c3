"""Grouped aggregation.

Every aggregate here is algebraic (count, sum, min, max, mean), so Spark
combines rows map-side before the shuffle: a key that holds a third of all
rows still sends only one partial row per map task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.functions.expressions import flag, nan_to_null, sanitize_name, sql_identifier, sql_literal
from creditflow.operators.columns import flat_name, q

# Aggregate names of a spec and their builders over a (possibly masked) column.
_AGGREGATES: dict[str, Callable[[Column], Column]] = {
    "min": F.min,
    "max": F.max,
    "mean": F.avg,
    "sum": F.sum,
    "count": F.count,
    "nunique": F.count_distinct,
}


def spec_columns(
    spec: dict[str, Sequence[str]], where: Column | None = None, suffix: str = "", sum_default: Column | None = None
) -> list[Column]:
    """Aggregate columns for a ``{column: [aggregate, ...]}`` spec, named
    ``<column>_<aggregate><suffix>``.  Nulls and NaN are skipped.  With
    ``where`` only rows meeting it take part.  A ``sum`` with nothing to add
    is ``sum_default`` (0 unless given)."""
    out = []
    for column, aggs in spec.items():
        value = q(column)
        for agg in aggs:
            v = nan_to_null(value) if agg in ("min", "max", "mean", "sum") else value
            v = F.when(where, v) if where is not None else v
            expr = _AGGREGATES[agg](v)
            if agg in ("min", "max", "mean", "sum"):
                expr = expr.cast("double")
            if agg == "sum":
                expr = F.coalesce(expr, F.lit(0.0) if sum_default is None else sum_default)
            out.append(expr.alias(flat_name(column, agg) + suffix))
    return out


def aggregate_by_spec(df: DataFrame, keys: str | Sequence[str], spec: dict[str, Sequence[str]]) -> DataFrame:
    """Grouped aggregates from a spec.  Min, max and mean are null when the
    group has no non-null value; sum is 0 then.  Rows with a null key are
    dropped, as grouping on them would pool unrelated rows."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    cond = None
    for k in keys:
        cond = q(k).isNotNull() if cond is None else cond & q(k).isNotNull()
    return df.where(cond).groupBy(*keys).agg(*spec_columns(spec))


def share_columns(
    column: str, values: Iterable[str], where: Column | None = None, suffix: str = "_mean",
    naming: Callable[[str], str] = sanitize_name,
) -> list[Column]:
    """``<column>_<value><suffix>``: the share of rows whose value equals
    ``value`` exactly.  Rows with a null or other value stay in the
    denominator.  With ``where``, the share is among the rows meeting it and
    null when there are none."""
    out = []
    for v in values:
        hit = flag(q(column).eqNullSafe(F.lit(v)))
        hit = F.when(where, hit) if where is not None else hit
        out.append(F.avg(hit).alias(f"{column}_{naming(v)}{suffix}"))
    return out


def category_shares(df: DataFrame, key: str, column: str, values: Iterable[str], suffix: str = "_mean") -> DataFrame:
    """Per key, the share of its rows in each category, nulls counted in
    the denominator."""
    return df.where(q(key).isNotNull()).groupBy(key).agg(*share_columns(column, values, suffix=suffix))


def aggregate_by_segment(
    df: DataFrame,
    key: str,
    segment_col: str,
    segments: dict[str, str],
    spec: dict[str, Sequence[str]],
    shares: dict[str, Sequence[str]] | None = None,
    naming: Callable[[str], str] = sanitize_name,
    require: str | None = None,
) -> DataFrame:
    """One spec applied separately to each segment, in one ``groupBy``.

    ``segments`` maps an output suffix (``_active``) to the segment value
    (``Active``).  Only rows of some segment are read.  A segment without
    rows for a key gives nulls; a sum whose segment has rows but only nulls
    gives 0.  ``shares`` adds per-segment category shares.  With
    ``require`` (a suffix), only keys with rows in that segment are kept."""
    seg_values = list(segments.values())
    rows = df.where(q(key).isNotNull() & q(segment_col).isin(seg_values))
    # Built as SQL text, one expression per output: a spec with shares over
    # two segments has well over a hundred outputs.
    seg = sql_identifier(segment_col)
    aggs = [f"count_if({seg} = {sql_literal(v)}) AS {sql_identifier('_rows' + s)}" for s, v in segments.items()]
    for suffix, value in segments.items():
        in_seg = f"{seg} = {sql_literal(value)}"
        for column, values in (shares or {}).items():
            c = sql_identifier(column)
            for v in values:
                name = sql_identifier(f"{column}_{naming(v)}_mean{suffix}")
                aggs.append(
                    f"avg(CASE WHEN {in_seg} THEN (CASE WHEN {c} <=> {sql_literal(v)} THEN 1 ELSE 0 END) END) AS {name}"
                )
        for column, fns in spec.items():
            c = sql_identifier(column)
            value = f"nanvl(CAST({c} AS DOUBLE), CAST(NULL AS DOUBLE))"
            for fn in fns:
                name = sql_identifier(flat_name(column, fn) + suffix)
                if fn in ("min", "max", "mean", "sum"):
                    sql_fn = {"mean": "avg"}.get(fn, fn)
                    expr = f"CAST({sql_fn}(CASE WHEN {in_seg} THEN {value} END) AS DOUBLE)"
                    if fn == "sum":
                        expr = f"coalesce({expr}, CASE WHEN count_if({in_seg}) > 0 THEN 0.0D END)"
                elif fn == "count":
                    expr = f"count(CASE WHEN {in_seg} THEN {c} END)"
                else:
                    expr = f"count(DISTINCT CASE WHEN {in_seg} THEN {c} END)"
                aggs.append(f"{expr} AS {name}")
    out = rows.groupBy(key).agg(*[F.expr(a) for a in aggs])
    if require is not None:
        out = out.where(F.col(f"_rows{require}") > 0)
    return out.drop(*[f"_rows{s}" for s in segments])


def count_if_by(df: DataFrame, key: str, predicate: Column, name: str) -> DataFrame:
    """Per key, the number of rows meeting ``predicate``; keys whose count is
    0 are kept."""
    return df.where(q(key).isNotNull()).groupBy(key).agg(F.count_if(predicate).cast("long").alias(name))


def group_total(df: DataFrame, key: str, column: str, name: str) -> DataFrame:
    """Every row with its key's total of ``column`` (non-null values, NaN as
    null; 0 when there is none).

    Written as an aggregate joined back on the key instead of a window: the
    totals are combined map-side, and a key holding a large share of rows
    is split across tasks by adaptive skew-join handling instead of landing
    whole in one window partition."""
    totals = df.groupBy(q(key).alias("_total_key")).agg(
        F.coalesce(F.sum(nan_to_null(q(column))), F.lit(0.0)).alias(name)
    )
    joined = df.join(totals, q(key).eqNullSafe(F.col("_total_key")), "left")
    return joined.drop("_total_key")
