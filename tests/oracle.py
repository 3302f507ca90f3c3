"""Compare a Spark DataFrame with a DuckDB query over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "application", "previous_application", "installments_payments",
    "bureau", "bureau_balance", "scoring_requests",
]

_DUCK_TYPES = {
    "BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string",
    "BOOLEAN": "boolean", "TIMESTAMP WITH TIME ZONE": "timestamp", "TIMESTAMP": "timestamp",
    "SMALLINT": "smallint", "TINYINT": "tinyint", "FLOAT": "float", "DATE": "date",
    "VARCHAR[]": "array<string>",
}


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(data_dir: str, sql: str):
    con = duck_connection(data_dir)
    rel = con.sql(sql)
    types = [_DUCK_TYPES.get(str(t), str(t).lower()) for t in rel.types]
    return rel.columns, types, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.12e}")
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(_norm(v))) for v in row)


def assert_same(df, data_dir: str, sql: str, rel_tol: float = 1e-9):
    cols, types, expected = duck_rows(data_dir, sql)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    spark_types = [f.dataType.simpleString() for f in df.schema.fields]
    assert spark_types == types, f"types differ: {spark_types} vs {types}"
    actual = [tuple(r) for r in df.collect()]
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for ra, re_ in zip(a, e):
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                if math.isnan(x) and math.isnan(y):
                    continue
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-9), f"{ra} vs {re_}"
            else:
                assert _norm(x) == _norm(y), f"{ra} vs {re_}"
