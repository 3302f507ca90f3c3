"""Column selection, dropping and renaming."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType


def q(name: str):
    """Column reference that tolerates spaces, slashes and brackets in names."""
    return F.col(f"`{name}`")


def keep_columns(df: DataFrame, columns: Iterable[str], strict: bool = False) -> DataFrame:
    """Keep the listed columns.

    Lenient (default): the listed columns that exist, in the table's own
    order; unknown names are ignored.  Strict: every name must exist and the
    result follows the list's order."""
    wanted = list(columns)
    if strict:
        missing = [c for c in wanted if c not in df.columns]
        if missing:
            raise ValueError(f"unknown columns: {missing}")
        return df.select(*[q(c) for c in wanted])
    keep = set(wanted)
    return df.select(*[q(c) for c in df.columns if c in keep])


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop the listed columns, failing when a listed name does not exist
    (names compared exactly).  Spark's own ``drop`` ignores unknown names,
    so they are checked first."""
    names = list(columns)
    missing = [c for c in names if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop unknown columns: {missing}")
    lowered = {}
    for c in df.columns:
        lowered.setdefault(c.lower(), []).append(c)
    clashes = [v for v in lowered.values() if len(v) > 1 and any(n in names for n in v)]
    if clashes:
        raise ValueError(f"column names differ only in case: {clashes}")
    drop = set(names)
    return df.select(*[q(c) for c in df.columns if c not in drop])


def select_by_type(df: DataFrame, include: Iterable[str] = ("numeric",), exclude: Iterable[str] = ()) -> DataFrame:
    """Columns whose type matches ``include`` and not ``exclude``, in source
    order.  Kinds: ``numeric`` (integral or floating), ``string``, or any
    Spark simple type name such as ``double``."""

    def matches(dtype, kinds) -> bool:
        for kind in kinds:
            if kind == "numeric" and isinstance(dtype, NumericType):
                return True
            if kind == "string" and isinstance(dtype, StringType):
                return True
            if dtype.simpleString() == kind:
                return True
        return False

    inc, exc = list(include), list(exclude)
    return df.select(
        *[q(f.name) for f in df.schema.fields if matches(f.dataType, inc) and not matches(f.dataType, exc)]
    )


def flat_name(column: str, aggregate: str) -> str:
    """Name of an aggregate output: ``<column>_<aggregate>``."""
    return f"{column}_{aggregate}"


def add_suffix(df: DataFrame, suffix: str, keep: Iterable[str] = ()) -> DataFrame:
    """Append ``suffix`` to every column name except those in ``keep``."""
    keep = set(keep)
    return df.select(*[q(c) if c in keep else q(c).alias(f"{c}{suffix}") for c in df.columns])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns by an old-to-new mapping; unknown old names fail."""
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"cannot rename unknown columns: {missing}")
    return df.select(*[q(c).alias(mapping.get(c, c)) for c in df.columns])
