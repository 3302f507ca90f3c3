"""Compare distributions, and relate many columns with gaps to each other."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.functions.expressions import nan_to_null
from creditflow.operators.columns import q
from creditflow.operators.ranking import in_order


def numeric_distances(reference: DataFrame, samples: DataFrame) -> DataFrame:
    """``field, sample, distance``: how far each sample's numbers are from the reference's.

    ``reference`` has ``field, value`` and ``samples`` has ``field, sample,
    value``.  The distance is the largest difference, over all x, between the
    shares of values up to x; nulls and NaN are left out.  It is null without
    reference values; a sample without values has no row.

    Distinct values are counted, then sorted over all partitions.  Shares add
    up within each part of the order, on top of the totals of earlier parts."""
    counted = (
        samples.select("field", "sample", "value")
        .unionByName(reference.select("field", F.lit(None).cast(samples.schema["sample"].dataType).alias("sample"), "value"))
        .where(F.col("value").isNotNull() & ~F.isnan("value"))
        .groupBy("field", "sample", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ordered = in_order(counted, "field", "value").drop("place")
    in_reference = F.when(F.col("sample").isNull(), F.col("n")).otherwise(0)
    sample, field = Window.partitionBy("field", "sample"), Window.partitionBy("field")
    earlier = (Window.unboundedPreceding, -1)
    # One row per part, field and sample.
    parts = (
        ordered.groupBy("part", "field", "sample").agg(F.sum("n").alias("n"))
        .select(
            "part", "field", "sample",
            F.sum("n").over(sample).alias("sample_size"),
            F.sum(in_reference).over(field).alias("reference_size"),
            F.coalesce(F.sum("n").over(sample.orderBy("part").rangeBetween(*earlier)), F.lit(0)).alias("sample_before"),
            F.coalesce(F.sum(in_reference).over(field.orderBy("part").rangeBetween(*earlier)), F.lit(0)).alias("reference_before"),
        )
        .where("sample is not null")
    )
    in_part = Window.partitionBy("part", "field")
    running = ordered.select(
        "part", "field", "sample", "n",
        F.sum("n").over(Window.partitionBy("part", "field", "sample").orderBy("value")).alias("sample_up_to"),
        F.sum(in_reference).over(in_part.orderBy("value")).alias("reference_up_to"),
        F.sum(in_reference).over(Window.partitionBy("part", "field", "value")).alias("reference_at"),
    ).where("sample is not null")
    # Between two values of a sample only the reference's share moves, so the
    # gap is widest at one of the sample's values or just before it.
    return (
        running.join(parts, ["part", "field", "sample"])
        .withColumns({
            "gap_at": F.abs(
                (F.col("sample_before") + F.col("sample_up_to")) / F.col("sample_size")
                - F.try_divide(F.col("reference_before") + F.col("reference_up_to"), F.col("reference_size"))
            ),
            "gap_before": F.abs(
                (F.col("sample_before") + F.col("sample_up_to") - F.col("n")) / F.col("sample_size")
                - F.try_divide(
                    F.col("reference_before") + F.col("reference_up_to") - F.col("reference_at"), F.col("reference_size")
                )
            ),
        })
        .groupBy("field", "sample")
        .agg(F.max(F.greatest("gap_at", "gap_before")).alias("distance"))
    )


def text_distances(reference: DataFrame, samples: DataFrame) -> DataFrame:
    """``field, sample, distance``: half the sum, over all texts, of the
    differences between their shares in a sample and in the reference.

    Inputs as in ``numeric_distances``; texts compare exactly and nulls are
    left out.  The distance is null without reference values."""
    present = F.col("value").isNotNull()
    known = reference.where(present).groupBy("field", "value").agg(F.count(F.lit(1)).alias("reference_n"))
    reference_size = known.groupBy("field").agg(F.sum("reference_n").alias("reference_size"))
    counted = samples.where(present).groupBy("field", "sample", "value").agg(F.count(F.lit(1)).alias("n"))
    sample_size = counted.groupBy("field", "sample").agg(F.sum("n").alias("sample_size"))
    share = F.col("n") / F.col("sample_size")
    expected = F.coalesce("reference_n", F.lit(0)) / F.col("reference_size")
    # Texts that a sample lacks add their whole reference share: what is left
    # of 1 after the texts that it has.
    return (
        counted.join(sample_size, ["field", "sample"])
        .join(known, ["field", "value"], "left")
        .join(reference_size, "field", "left")
        .groupBy("field", "sample")
        .agg(F.greatest(F.lit(0.0), (F.sum(F.abs(share - expected) - expected) + 1) / 2).alias("distance"))
        .join(reference_size, "field", "left")
        .select("field", "sample", F.when(F.col("reference_size").isNotNull(), F.col("distance")).alias("distance"))
    )


PAIR_MEASURES = ["n", "x", "y", "xx", "yy", "xy"]
PAIR_RANGES = ["x_min", "x_max", "y_min", "y_max"]


def _pair_sums(values: np.ndarray) -> dict[str, np.ndarray]:
    """For columns i and j over the rows that have both: count, sums, squares
    and range of i, as one matrix each."""
    present = ~np.isnan(values)
    filled, mask = np.where(present, values, 0.0), present.astype(float)
    sums = {"n": mask.T @ mask, "x": filled.T @ mask, "xx": (filled**2).T @ mask, "xy": filled.T @ filled}
    # Columns that miss the same rows have the same partners' ranges.
    patterns, at = np.unique(present, axis=1, return_inverse=True)
    low = [np.where(present[rows], values[rows], np.inf).min(axis=0, initial=np.inf) for rows in patterns.T]
    high = [np.where(present[rows], values[rows], -np.inf).max(axis=0, initial=-np.inf) for rows in patterns.T]
    return sums | {"x_min": np.array(low)[at.ravel()].T, "x_max": np.array(high)[at.ravel()].T}


def _merged(known: dict[str, np.ndarray] | None, more: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    if known is None:
        return more
    join = {"x_min": np.minimum, "x_max": np.maximum}
    return {name: join.get(name, np.add)(known[name], more[name]) for name in more}


def pair_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_a, column_b, n, variance_a, corr`` of every ordered pair of
    numeric columns, over the rows where both are present (NaN counts as null).

    ``variance_a`` is the sample variance of the first column there: null with
    fewer than two rows, and exactly 0 when all values are equal.  ``corr`` is
    null when either column has fewer than two distinct values there.

    Each task adds up matrices over its rows, so what is shuffled depends on
    the number of columns and tasks only.  Columns are centred and scaled
    first, which keeps the sums exact enough for large amounts."""
    names = list(columns)
    values = {name: nan_to_null(q(name).cast("double")) for name in names}
    row = df.agg(*[one for name in names for one in (F.avg(values[name]), F.stddev_pop(values[name]))]).first()
    centre = np.array([value or 0.0 for value in row[0::2]])
    scale = np.array([value or 1.0 for value in row[1::2]])
    fields = ["a", "b", *PAIR_MEASURES, *PAIR_RANGES]

    def run(batches):
        total = None
        for batch in batches:
            table = np.column_stack([column.to_numpy(zero_copy_only=False).astype(float) for column in batch.columns])
            if len(table):
                total = _merged(total, _pair_sums((table - centre) / scale))
        if total is not None:
            a, b = np.indices(total["n"].shape)
            mirrored = {"y": "x", "yy": "xx", "y_min": "x_min", "y_max": "x_max"}
            flat = [total[mirrored[name]].T if name in mirrored else total[name] for name in fields[2:]]
            arrays = [pa.array(a.ravel(), pa.int32()), pa.array(b.ravel(), pa.int32())]
            yield pa.RecordBatch.from_arrays([*arrays, *[pa.array(np.ascontiguousarray(m).ravel()) for m in flat]], fields)

    schema = "a int, b int, " + ", ".join(f"{name} double" for name in fields[2:])
    merged = (
        df.select(*[values[name].alias(f"c{at}") for at, name in enumerate(names)])
        .mapInArrow(run, schema)
        .groupBy("a", "b")
        .agg(
            *[F.sum(name).alias(name) for name in PAIR_MEASURES],
            *[(F.min if name.endswith("min") else F.max)(name).alias(name) for name in PAIR_RANGES],
        )
    )
    labels = F.array(*[F.lit(name) for name in names])
    spreads = F.array(*[F.lit(float(one)) for one in scale])
    spread_x, spread_y = F.expr("n * xx - x * x"), F.expr("n * yy - y * y")
    varies = F.expr("x_max > x_min and y_max > y_min") & (spread_x > 0) & (spread_y > 0)
    variance = F.when(F.col("x_max") > F.col("x_min"), spread_x / (F.col("n") * (F.col("n") - 1))).otherwise(0.0)
    return merged.select(
        F.get(labels, "a").alias("column_a"),
        F.get(labels, "b").alias("column_b"),
        F.col("n").cast("long").alias("n"),
        F.when(F.col("n") >= 2, variance * F.pow(F.get(spreads, "a"), 2)).alias("variance_a"),
        F.when(varies, F.expr("n * xy - x * y") / F.sqrt(spread_x * spread_y)).alias("corr"),
    )
