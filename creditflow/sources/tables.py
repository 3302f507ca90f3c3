"""Read the raw tables with declared schemas.

Each table lives at ``<data_dir>/<name>.parquet``.  The Parquet footer is
checked against the declared schema before any data is read, so a missing
or retyped column fails the job up front.  Only the declared columns are
selected, which lets Catalyst prune every other column at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditflow.schemas import CREDIT_TABLES, TABLES


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: StructType, table: str = "table") -> DataFrame:
    """Select the declared columns in declared order, failing when one is
    missing or typed differently."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(*[F.col(f"`{f.name}`") for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one raw table, conformed to its declared schema."""
    schema = schema if schema is not None else TABLES[name]
    return conform(spark.read.parquet(table_path(data_dir, name)), schema, name)


def read_tables(spark: SparkSession, data_dir: str, names=None) -> dict[str, DataFrame]:
    names = list(CREDIT_TABLES) if names is None else list(names)
    return {n: read_table(spark, data_dir, n) for n in names}


def load_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its row count, declared column count and the rows
    whose first (key) column is null.  One aggregate per table."""
    parts = []
    for name, df in tables.items():
        key = df.columns[0]
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(F.col(key).isNull()).alias("null_key_rows"),
            ).select(
                F.lit(name).alias("table_name"),
                "row_count",
                F.lit(len(df.columns)).cast("int").alias("column_count"),
                "null_key_rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
