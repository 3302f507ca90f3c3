"""Reproducible splits, class weights and class rebalancing.

Row choices depend only on a seed and the row's key, never on partitioning,
row order or the other rows: a key's md5 digest under the seed gives a
uniform number.  The same rule is easy to state in SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.operators.columns import q

_SCALE = float(16**8)


def key_uniform(key: Column | str, seed: int) -> Column:
    """A number in [0, 1) from the first 8 hex digits of md5("<seed>:<key>")."""
    key = q(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(_SCALE)


def key_bucket(key: Column | str, seed: int, buckets: int = 100) -> Column:
    """Bucket 0..buckets-1: the first 8 hex digits of md5("<seed>:<key>")
    modulo ``buckets``."""
    key = q(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(buckets))


def train_test_split(df: DataFrame, key: str, seed: int = 5, test_percent: int = 30) -> DataFrame:
    """The table with a ``split`` column, ``test`` for about
    ``test_percent`` % of keys and ``train`` for the rest."""
    return df.withColumn(
        "split", F.when(key_bucket(key, seed) < F.lit(test_percent), F.lit("test")).otherwise(F.lit("train"))
    )


def class_counts(df: DataFrame, label: str) -> dict:
    rows = df.where(q(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n")).limit(3).collect()
    if len(rows) > 2:
        raise ValueError(f"{label} is not a binary label")
    return {r[label]: r["n"] for r in rows}


def class_weights(df: DataFrame, label: str, weight: str = "weight") -> DataFrame:
    """Labelled rows with ``weight``: 1 for the majority class and majority
    count / minority count for the minority class (both 1 on a tie)."""
    counts = class_counts(df, label)
    labelled = df.where(q(label).isNotNull())
    if len(counts) < 2 or len(set(counts.values())) == 1:
        return labelled.withColumn(weight, F.lit(1.0))
    (minority, n_min), (_, n_maj) = sorted(counts.items(), key=lambda kv: (kv[1], kv[0]))
    return labelled.withColumn(
        weight, F.when(q(label) == F.lit(minority), F.lit(n_maj / n_min)).otherwise(F.lit(1.0))
    )


def rebalance_sample(df: DataFrame, label: str, key: str, seed: int = 5) -> DataFrame:
    """Labelled rows with the majority class downsampled: every minority row
    is kept, each majority row independently with probability
    minority count / majority count, decided by the row's key and seed."""
    counts = class_counts(df, label)
    labelled = df.where(q(label).isNotNull())
    if len(counts) < 2:
        return labelled
    (minority, n_min), (majority, n_maj) = sorted(counts.items(), key=lambda kv: (kv[1], kv[0]))
    keep = n_min / n_maj
    return labelled.where((q(label) == F.lit(minority)) | (key_uniform(key, seed) < F.lit(keep)))
