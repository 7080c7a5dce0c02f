"""Reading landing files."""

from __future__ import annotations

import csv
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.schemas import RAW_SCHEMA

# Options that make comma-separated text round-trip exactly: RFC 4180
# quoting, no whitespace stripping, and quoted empty text kept apart from NULL.
# Values that span lines need multiLine=true, which reads each file in one task;
# scan_csv finds the files that have any.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

#: Writes NULL as nothing and empty text as "", so that both are read back.
CSV_WRITE_OPTIONS = CSV_OPTIONS | {"nullValue": "", "emptyValue": '""'}


def scan_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: T.StructType | str,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``path`` in any Spark file format with keyword options and an explicit schema.

    The schema is never inferred.  An empty or missing folder gives an empty
    DataFrame of that schema rather than an error.
    """
    reader = spark.read.format(file_format).schema(schema).options(**(options or {}))
    try:
        return reader.load(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


@dataclass(frozen=True)
class CsvScan:
    """What :func:`scan_csv` found."""

    rows: DataFrame  # the schema's columns, then file_path and file_time (when the file was last changed)
    rejected: list[tuple[str, list[str]]]  # files that lack columns of the schema, and which


def _shapes(spark: SparkSession, paths: Sequence[str], names: Sequence[str]) -> list[Row]:
    """Files grouped by header and by whether a quoted value spans lines.

    One pass over the lines.  In a file whose values stay within their lines, every line has an even
    number of quotes.  Only lines that name a column are kept as possible headers.
    """
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(list(paths))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    number = F.monotonically_increasing_id()
    numbered = lines.select(F.col("_metadata.file_path").alias("file"), (F.col("_metadata.file_block_start") == 0).alias("first_block"), "value", (quotes % 2 == 1).alias("open"), number.alias("number"))
    lower = F.lower("value")
    named = F.col("first_block") & reduce(or_, (F.contains(lower, F.lit(n.lower())) for n in names))
    files = numbered.groupBy("file").agg(
        F.bool_or("open").alias("spans_lines"),
        F.min(F.when(F.col("first_block"), F.col("number"))).alias("first"),
        F.collect_set(F.when(named, F.struct("number", "value"))).alias("named"),
    )
    header = F.filter("named", lambda line: line["number"] == F.col("first"))
    return files.select("file", "spans_lines", F.try_element_at(header, F.lit(1))["value"].alias("header")).groupBy("header", "spans_lines").agg(F.collect_list("file").alias("files")).collect()


def as_path(url: str) -> str:
    """A file's URL as a path to read, with characters escaped that would stand for other files."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", unquote(url))


def scan_csv(spark: SparkSession, path: str | Sequence[str], schema: T.StructType = RAW_SCHEMA) -> CsvScan:
    """Read headered comma-separated files of any shape: files, or folders with all below them.

    Columns are found by name in each file's own header, ignoring case, so files may order them
    differently and have others, which are dropped.  Files that lack a column are rejected
    whole.  Values may span lines; a file with such values is read by one task, all others
    are split.  Every value comes back unchanged, with quoted empty text kept apart from NULL.

    The lines are read once to group the files and once for the rows.  The driver receives the files'
    names, as it does to list them.  Empty files and missing folders have no rows.
    """
    paths = [path] if isinstance(path, str) else list(path)
    meta = [F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_modification_time").alias("file_time")]
    parts, rejected = [], []
    try:
        shapes = _shapes(spark, paths, schema.names) if paths else []
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        shapes = []
    for shape in shapes:
        files, header = [as_path(f) for f in shape["files"]], shape["header"] or ""
        options = CSV_OPTIONS | {"enforceSchema": "true", "multiLine": str(shape["spans_lines"]).lower()}
        if not header.endswith("\r"):
            options["lineSep"] = "\n"
        if header.count('"') % 2:  # a column's name spans lines, so files with this first line may still differ
            groups = [([f], spark.read.options(**options).csv(f).columns) for f in files]
        else:
            groups = [(files, next(csv.reader([header.strip("\ufeff\r")]), []))]
        for some, names in groups:
            place = {name.lower(): i for i, name in reversed(list(enumerate(names)))}
            if missing := [n for n in schema.names if n.lower() not in place]:
                rejected += [(unquote(f), missing) for f in some]
                continue
            kinds = {place[f.name.lower()]: f.dataType for f in schema.fields}
            by_position = T.StructType([T.StructField(f"c{i}", kinds.get(i, T.StringType())) for i in range(len(names))])
            rows = spark.read.schema(by_position).options(**options).csv(some)
            parts.append(rows.select(*(F.col(f"c{place[n.lower()]}").alias(n) for n in schema.names), *meta))
    nothing = T.StructType([*schema.fields, T.StructField("file_path", T.StringType()), T.StructField("file_time", T.TimestampType())])
    rows = reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], nothing)
    return CsvScan(rows, sorted(rejected))
