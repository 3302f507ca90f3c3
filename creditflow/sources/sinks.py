"""Writers for feature tables, dictionaries and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditflow.sources.workspace import run_folder


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store a table as Parquet.  Jobs write each run to a fresh folder."""
    df.write.mode(mode).parquet(path)


def read_back(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table to a fresh run folder and return it as read back, so that
    several later passes neither recompute it nor depend on the executors that did."""
    path = run_folder(df.sparkSession, label)
    write_table(df, path)
    return read_back(df.sparkSession, path, df.schema)
