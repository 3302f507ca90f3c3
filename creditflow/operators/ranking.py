"""A global order over a whole table, with every task holding only its own part."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditflow.sources.sinks import stored


def in_order(df: DataFrame, *order: Column | str) -> DataFrame:
    """The table sorted over all partitions and stored, with each row's
    ``part`` of the order and its ``place`` within it.

    Rows that tie on every ``order`` column share a part."""
    placed = stored(df.orderBy(*order).withColumn("place", F.monotonically_increasing_id()), "in-order")
    return placed.withColumns({"part": F.expr("shiftright(place, 33)"), "place": F.expr("place & 8589934591")})


def numbered(df: DataFrame, *order: Column | str, name: str = "position") -> DataFrame:
    """The table with each row's position, from 0, in the order given.

    A row's position is its place within its part plus the size of the parts
    before.  Ties are numbered in any order."""
    placed = in_order(df, *order)
    # One row per partition of the sort, so the window is tiny.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("part").agg(F.count(F.lit(1)).alias("rows")).select(
        "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset")
    )
    return placed.join(F.broadcast(offsets), "part").withColumn(name, F.col("place") + F.col("offset")).drop(
        "part", "place", "offset"
    )
