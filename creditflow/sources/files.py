"""File scans: listing, CSV, JSON documents and format dispatch."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

SUPPORTED_FORMATS = ("csv", "json", "parquet")


class UnsupportedFormat(ValueError):
    """A file extension that no reader handles."""


def list_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Regular files directly inside ``folder`` whose name ends with
    ``.<extension>`` (case-sensitive), one row per file: ``file_name``.

    The folder is listed through the cluster's Hadoop file system, as
    Spark's own file index does, so any supported URI scheme works and
    nothing is read; subfolders are not entered.  Empty files count too."""
    from creditflow.operators.encoding import literal_table

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(conf)
    suffix = f".{extension}"
    names = sorted(
        status.getPath().getName()
        for status in fs.listStatus(root)
        if status.isFile() and status.getPath().getName().endswith(suffix)
    )
    schema = StructType([StructField("file_name", StringType(), False)])
    return literal_table(spark, [(n,) for n in names], schema)


def has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether any quoted field of a CSV file goes on over a line break.

    Such a field leaves its first line with an odd number of quotes, as quotes
    within a field are doubled or escaped by a backslash; no other line has one."""
    # A backslash escapes the character after it.
    bare = F.regexp_replace("value", r"\\.", "")
    return not spark.read.text(path, lineSep="\n").where(F.regexp_count(bare, F.lit('"')) % 2 == 1).isEmpty()


def scan_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """CSV with a header row.  With ``schema`` the columns are typed as
    declared (and matched by header name); without it types are inferred.
    Empty fields read as null; quoted text keeps its spaces.

    Files are read in splits, by several tasks each, unless quoted text holds
    line breaks; one pass over the lines tells."""
    reader = (
        spark.read.option("header", True)
        # An unquoted empty field is null and a quoted one ("") is empty
        # text: the null marker is set to a character CSV text never holds,
        # which the parser also reports for unquoted empty fields.
        .option("nullValue", "\u0000")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", False)
        # With the separator named, a carriage return inside quotes stays as it is.
        .option("multiLine", has_quoted_line_breaks(spark, path))
        .option("lineSep", "\n")
        .option("mode", "FAILFAST")
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header row, null as an empty field, text quoted as needed
    so that commas, quotes and edge spaces survive."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""')
        .csv(path)
    )


def scan_json_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Files that each hold one JSON array of row objects: one row per
    array element, typed by ``schema``."""
    return spark.read.option("multiLine", True).option("mode", "FAILFAST").schema(schema).json(path)


def scan_json_columns(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Files that each hold one JSON object mapping column name to an object
    from row position to value (the column-keyed layout).  Each file is read
    as one row of maps; every map is gone through once, and its values meet
    again by file and position, in time proportional to the values."""
    map_schema = StructType(
        [StructField(f.name, MapType(StringType(), f.dataType), True) for f in schema.fields]
    )
    docs = spark.read.option("multiLine", True).option("mode", "FAILFAST").schema(map_schema).json(path)

    def cells(field: StructField):
        """A column's values, each as a row in which the other columns are null."""
        return F.transform(
            F.coalesce(F.map_entries(F.col(f"`{field.name}`")), F.array()),
            lambda e: F.struct(
                e["key"].alias("position"),
                *[(e["value"] if f is field else F.lit(None).cast(f.dataType)).alias(f"v{i}") for i, f in enumerate(schema.fields)],
            ),
        )

    # Numbering the files comes before exploding them, so that a file's rows share its number.
    numbered = docs.select(F.monotonically_increasing_id().alias("file"), F.concat(*[cells(f) for f in schema.fields]).alias("cells"))
    rows = numbered.select("file", F.explode("cells").alias("cell")).select("file", "cell.*")
    merged = rows.groupBy("file", "position").agg(*[F.max(f"v{i}").alias(f"v{i}") for i in range(len(schema.fields))])
    return merged.select(*[F.col(f"v{i}").alias(f.name) for i, f in enumerate(schema.fields)])


def scan_json(spark: SparkSession, path: str, schema: StructType, form: str = "records") -> DataFrame:
    """One JSON document per file, as a record array or column-keyed object."""
    if form == "records":
        return scan_json_records(spark, path, schema)
    if form == "columns":
        return scan_json_columns(spark, path, schema)
    raise ValueError(f"unknown JSON form {form!r}; use 'records' or 'columns'")


def is_column_keyed(spark: SparkSession, path: str, schema: StructType) -> bool:
    """Whether JSON files are in the column-keyed layout: one object whose
    fields are objects, rather than an array of rows or one row."""
    found = spark.read.option("multiLine", True).schema(
        StructType([StructField(f.name, MapType(StringType(), StringType()), True) for f in schema.fields])
    ).json(path)
    return not found.where(F.coalesce(*[F.col(f"`{f.name}`") for f in schema.fields]).isNotNull()).isEmpty()


def file_format(path: str) -> str:
    """The format named by a path's extension; fails on anything unsupported."""
    ext = os.path.splitext(path.rstrip("/"))[1].lstrip(".").lower()
    if ext not in SUPPORTED_FORMATS:
        raise UnsupportedFormat(f"unsupported file format {ext!r} for {path}")
    return ext


def load_tables(
    spark: SparkSession, paths: dict[str, str] | list[str], schemas: dict[str, StructType] | None = None
) -> dict[str, DataFrame]:
    """Load each listed file as its own table, named after the file without
    its extension and read by the reader its extension names.  Every path is
    checked before any is read, so one unsupported file fails the whole load.
    JSON with a schema may have either layout; without one it must hold rows."""
    if not isinstance(paths, dict):
        paths = {os.path.splitext(os.path.basename(p.rstrip("/")))[0]: p for p in paths}
    formats = {name: file_format(p) for name, p in paths.items()}
    schemas = schemas or {}
    tables = {}
    for name, p in paths.items():
        fmt = formats[name]
        schema = schemas.get(name)
        if fmt == "csv":
            tables[name] = scan_csv(spark, p, schema)
        elif fmt == "json":
            if schema is None:
                tables[name] = spark.read.option("multiLine", True).json(p)
            else:
                tables[name] = scan_json(spark, p, schema, "columns" if is_column_keyed(spark, p, schema) else "records")
        else:
            tables[name] = spark.read.parquet(p)
    return tables


def loaded_report(spark: SparkSession, paths: dict[str, str], tables: dict[str, DataFrame]) -> DataFrame:
    """One row per loaded table: name, format and row count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(file_format(paths[name])).alias("file_format"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
