"""Key joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from creditflow.operators.columns import q


def join_suffixed(
    left: DataFrame, right: DataFrame, key: str | Sequence[str], how: str = "inner",
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Join on ``key`` columns; other columns present on both sides get
    ``suffixes`` (``_x`` from the left, ``_y`` from the right), the rest keep
    their names.  Useful to compare a table with a transformed copy of it."""
    keys = [key] if isinstance(key, str) else list(key)
    clash = (set(left.columns) & set(right.columns)) - set(keys)
    lsel = [q(c).alias(f"{c}{suffixes[0]}") if c in clash else q(c) for c in left.columns]
    rsel = [q(c).alias(f"{c}{suffixes[1]}") if c in clash else q(c) for c in right.columns]
    return left.select(*lsel).join(right.select(*rsel), keys, how)


def left_join_blocks(base: DataFrame, blocks: Sequence[DataFrame], key: str) -> DataFrame:
    """Left-join per-key blocks onto ``base``: every base row once, blocks
    matched by ``key`` (at most one row per key each), unmatched blocks null.
    Blocks are aggregated per key beforehand, so the joins cannot fan out."""
    out = base
    for block in blocks:
        out = out.join(block, key, "left")
    return out
