"""File sources and sinks: exact round trips on small tables built here."""

import os

import pytest
from pyspark.sql import functions as F

from creditflow.schemas import APPLICATION, BUREAU
from creditflow.sources import files
from creditflow.sources.tables import SchemaMismatch, conform, read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_csv_round_trip_keeps_text(spark, scratch):
    # Made-up text with commas, quotes, edge spaces, accents and line breaks.
    df = spark.createDataFrame(
        [(1, 'a, "quoted"', 1.5), (2, " edge ", None), (3, "Université", 0.1), (4, None, -2.0), (5, "", 3.0),
         (6, "two\nlines", 1.0), (7, "a\r\nb\rc", 2.0), (8, "\r", 2.0), (9, "end\n", None)],
        "k long, t string, x double",
    )
    path = os.path.join(scratch, "csv")
    files.write_csv(df, path)
    back = files.scan_csv(spark, path, schema=df.schema)
    assert _rows(back) == _rows(df)


def test_large_csv_is_read_in_splits_unless_text_holds_line_breaks(spark, scratch):
    # Made-up text with quotes and backslashes, but no line breaks.
    rows = [(i, f'say "{i}", \\ or "', float(i)) for i in range(4000)]
    df = spark.createDataFrame(rows, "k long, t string, x double")
    plain, broken = os.path.join(scratch, "plain"), os.path.join(scratch, "broken")
    files.write_csv(df.coalesce(1), plain)
    more = spark.createDataFrame([(-1, 'a "b\nc" d', 0.5)], df.schema)
    files.write_csv(df.unionByName(more).coalesce(1), broken)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        for path, splits, expected in ((plain, True, rows), (broken, False, [(-1, 'a "b\nc" d', 0.5), *rows])):
            back = files.scan_csv(spark, path, schema=df.schema)
            tasks = len({row.part for row in back.select(F.spark_partition_id().alias("part")).distinct().collect()})
            assert (tasks > 1) == splits and _rows(back) == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_load_tables_reads_either_json_layout(spark, scratch):
    texts = {"rows": '[{"k": 1, "v": "a"}, {"k": 2, "v": null}]', "columns": '{"k": {"0": 1, "1": 2}, "v": {"0": "a", "1": null}}'}
    for name, text in texts.items():
        with open(os.path.join(scratch, f"{name}.json"), "w") as out:
            out.write(text)
    schema = spark.createDataFrame([], "k long, v string").schema
    tables = files.load_tables(spark, [os.path.join(scratch, f"{name}.json") for name in texts], dict.fromkeys(texts, schema))
    assert _rows(tables["rows"]) == _rows(tables["columns"]) == [(1, "a"), (2, None)]


def test_json_forms(spark, scratch):
    with open(os.path.join(scratch, "records.json"), "w") as fh:
        fh.write('[{"k": 1, "v": "a"}, {"k": 2, "v": null}]')
    os.mkdir(os.path.join(scratch, "cols"))
    with open(os.path.join(scratch, "cols", "part.json"), "w") as fh:
        fh.write('{"k": {"0": 1, "1": 2}, "v": {"0": "a", "1": null}}')
    schema = spark.createDataFrame([], "k long, v string").schema
    rec = files.scan_json(spark, os.path.join(scratch, "records.json"), schema, "records")
    col = files.scan_json(spark, os.path.join(scratch, "cols"), schema, "columns")
    assert _rows(rec) == _rows(col) == [(1, "a"), (2, None)]


def test_list_files_not_recursive(spark, scratch):
    for name in ("a.csv", "b.csv", "c.json", "d.CSV"):
        open(os.path.join(scratch, name), "w").close()
    os.mkdir(os.path.join(scratch, "archive"))
    open(os.path.join(scratch, "archive", "e.csv"), "w").close()
    got = sorted(r.file_name for r in files.list_files(spark, scratch, "csv").collect())
    assert got == ["a.csv", "b.csv"]


def test_load_tables_rejects_unknown_format(spark, scratch):
    with pytest.raises(files.UnsupportedFormat):
        files.load_tables(spark, {"a": os.path.join(scratch, "a.xlsx")})


def test_conform_fails_on_retyped_column(spark):
    df = spark.createDataFrame([(1, "x")], "SK_ID_CURR string, TARGET string")
    with pytest.raises(SchemaMismatch):
        conform(df, APPLICATION, "application")


def test_declared_schema_reads(spark, data_root):
    df = read_table(spark, os.path.join(data_root, "sf0.001"), "bureau")
    assert df.schema == BUREAU
