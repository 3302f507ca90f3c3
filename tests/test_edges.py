"""Unusual input: huge amounts, empty tables, column-keyed JSON, written side tables."""

import glob
import json
import os

from pyspark.sql import functions as F

from creditflow.functions.expressions import truncated_ratio
from creditflow.jobs import tables as jt
from creditflow.operators.profiling import missing_profile
from creditflow.sources.files import scan_json
from creditflow.sources.workspace import shared_root


def test_truncated_ratio_of_any_size(spark):
    rows = [(1e30, 2.0), (-7.9, 2.9), (0.9, 5.0), (5.0, -0.4), (None, 1.0), (float("nan"), 1.0), (float("inf"), 1.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    assert [r.r for r in df.select(truncated_ratio("a", "b").alias("r")).collect()] == [5e29, -3.5, 0.0, 0.0, None, None, None]


def test_missing_profile_of_an_empty_table(spark):
    rows = missing_profile(spark.createDataFrame([], "a int, b string")).collect()
    assert [(r.column_name, r.Total_Null, r.Missing_Percent) for r in rows] == [("a", 0, None), ("b", 0, None)]


def test_column_keyed_json(spark, scratch):
    schema = spark.createDataFrame([], "id long, name string, amount double").schema
    for number, doc in enumerate([
        {"id": {"0": 1, "1": 2}, "name": {"0": "a", "1": None}, "amount": {"0": 0.5, "1": 1.5}},
        {"id": {"0": 3}, "name": {"0": ""}, "amount": {"0": None}},
    ]):
        with open(f"{scratch}/{number}.json", "w") as out:
            json.dump(doc, out)
    rows = scan_json(spark, f"{scratch}/*.json", schema, form="columns").orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(1, "a", 0.5), (2, None, 1.5), (3, "", None)]


def newest(spark, label):
    folder = shared_root(spark).removeprefix("file://").removeprefix("file:")
    return max(glob.glob(f"{folder}/creditflow/{label}-*"), key=os.path.getmtime)


def test_side_tables_are_written(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    bureau = spark.read.parquet(f"{sf}/bureau.parquet")
    types = {r.column_name: r.to_type for r in jt.downcast_numeric(spark, sf).collect()}
    narrowed = spark.read.parquet(f"{newest(spark, 'downcast')}/bureau")
    assert {name: kind for name, kind in narrowed.dtypes if name in types} == types
    assert narrowed.agg(F.sum("SK_ID_BUREAU")).first() == bureau.agg(F.sum("SK_ID_BUREAU")).first()
    kept = {r.column_name for r in jt.drop_sparse_columns(spark, os.path.join(data_root, "sf0.01")).collect() if r.kept}
    assert set(spark.read.parquet(f"{newest(spark, 'dense')}/bureau").columns) == kept
