"""Helpers shared by the document operators."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.sources.workspace import run_folder

ASCII_SPACE = " \t\n\x0b\x0c\r"
#: Stored tables of narrow rows are broadcast up to this many rows; beyond it Spark shuffles them.
BROADCAST_ROWS = 500_000


def read_documents(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table to a fresh shared folder and return it as read back, so
    that later steps neither recompute it nor depend on the executors that did."""
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hinted(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A stored table, marked for broadcast if it has few enough rows."""
    return F.broadcast(df) if df.count() <= rows else df


def hash128(value: bytes) -> tuple[int, int]:
    """Two signed 64-bit halves of a 128-bit digest; equal on every machine."""
    digest = hashlib.blake2b(value, digest_size=16).digest()
    return int.from_bytes(digest[:8], "little", signed=True), int.from_bytes(digest[8:], "little", signed=True)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one-to-one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit hash per run of ``width`` consecutive word hashes, in order."""
    count = len(words) - width + 1
    if count < 1:
        return np.empty(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for offset in range(width):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[offset : offset + count]
    return mix(out)
