"""Scalar column expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditflow.schemas import NULL_TOKENS

# A decimal number, optionally signed and with an exponent, with surrounding
# whitespace allowed.  Group 1 is the number itself.
NUMBER_PATTERN = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """A floating value with NaN turned into null; other values unchanged."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def finite_or_null(c: Column | str) -> Column:
    """The value when it is a finite number, else null (NaN and infinities)."""
    c = _col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(_INF)), c)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as double; null for a null input, a zero
    divisor or any other non-finite quotient (1/0, 0/0, inf/x)."""
    q = F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
    return finite_or_null(q)


def truncated_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Scoring-time ratio: both sides truncated toward zero, then divided;
    0.0 when either truncated side is 0, null when either is not finite."""
    a, b = (finite_or_null(_col(c).cast("double")) for c in (numerator, denominator))
    # Subtracting the fraction truncates amounts of any size.
    a, b = a - a % F.lit(1.0), b - b % F.lit(1.0)
    return F.when((a == 0) | (b == 0), F.lit(0.0)).otherwise(F.try_divide(a, b))


def flag(condition: Column) -> Column:
    """1 when the condition holds, 0 when it is false or null."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def membership_flag(c: Column | str, values: Iterable[str]) -> Column:
    """1 when the value is exactly one of ``values``; anything else, null
    included, gives 0."""
    return flag(_col(c).isin(list(values)))


def is_null_token(c: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """True when text equals one of ``tokens`` ignoring case (no trimming)."""
    return F.lower(_col(c)).isin([t.lower() for t in tokens])


def lenient_number(c: Column | str) -> Column:
    """Text read as a finite decimal number; anything else gives null.

    Surrounding whitespace is allowed.  Empty text, ``n/a``, ``12,5``,
    ``NaN`` and infinities give null."""
    c = _col(c)
    # The pattern admits only digits, so the cast can yield no NaN; the
    # bound drops overflow to infinity.
    value = F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))
    return F.when(F.abs(value) < F.lit(_INF), value)


def days_from(date_text: Column | str, as_of: Column | str | None = None) -> Column:
    """Signed days from ``as_of`` (default: today) to a ``yyyy-M-d`` date
    written with or without zero padding; earlier dates are negative and
    unparseable text gives null."""
    if as_of is None:
        as_of_col = F.current_date()
    elif isinstance(as_of, str):
        as_of_col = F.to_date(F.lit(as_of))
    else:
        as_of_col = F.to_date(as_of)
    return F.datediff(F.try_to_date(_col(date_text), "yyyy-M-d"), as_of_col)


_NON_WORD = re.compile(r"[^A-Za-z0-9]")


def sanitize_name(value: str) -> str:
    """Column-name form of a category value: every character other than an
    ASCII letter or digit becomes ``_``."""
    return _NON_WORD.sub("_", value)


def sql_identifier(name: str) -> str:
    """A column name quoted for Spark SQL text."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value) -> str:
    """A Python value as an exact Spark SQL literal.

    Wide plans (a hundred features or more) are built as SQL text, one call
    per column, rather than as chains of Column objects, each of which is a
    round trip to the JVM."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, int):
        return f"CAST({value} AS BIGINT)"
    if isinstance(value, float):
        return f"CAST('{value!r}' AS DOUBLE)"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"
