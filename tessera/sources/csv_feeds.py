"""Feeds published as CSV files, taken in by column name with declared types.

Publishers reorder and add columns between files.  Spark matches a declared
schema to a CSV file by position, so the files are first sorted by their header
lines and those with the same header are read together.

Spark can split a file between tasks only where every line break ends a row, so
files with line breaks inside quotes are told apart and read whole.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def csv_headers(spark: SparkSession, path: str) -> dict[tuple[str, bool], list[str]]:
    """The files under ``path`` by their header line and whether a line break stands inside quotes.

    One line per file is kept.  Rows of a block are numbered in order.  A line that
    ends inside quotes has an odd number of them.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("row"))
    files = lines.groupBy("file").agg(
        F.min_by("value", F.when(F.col("start") == 0, F.col("row"))).alias("header"),
        F.max(F.length(F.regexp_replace("value", '[^"]', "")) % 2 == 1).alias("broken"),
    )
    groups = files.groupBy("header", "broken").agg(F.collect_list("file").alias("files"))
    return {(r["header"], r["broken"]): r["files"] for r in groups.collect()}


def read_csv_feed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` from every CSV file under ``path``, whatever order each file has them in.

    Text is kept as published: case, outer white space, quotes, commas and line
    breaks.  Empty fields are null in number columns and empty text in text
    columns.  Further columns are ignored; a file that lacks one of the columns, or
    has a field that is not of its declared type, is an error.
    """
    tables = []
    for (header, broken), files in csv_headers(spark, path).items():
        names = next(csv.reader([header.strip("\ufeff\r\n")]))
        if missing := [c for c in schema.fieldNames() if c not in names]:
            raise ValueError(f"{len(files)} files lack the columns {missing}, the first is {min(files)}")
        declared = T.StructType([schema[n] if n in schema.fieldNames() else T.StructField(n, T.StringType()) for n in names])
        reader = spark.read.schema(declared).option("header", True).option("multiLine", broken).option("escape", '"').option("mode", "FAILFAST")
        tables.append(reader.csv(files).select(*schema.fieldNames()))
    if not tables:
        return spark.createDataFrame([], schema)
    out = tables[0]
    for table in tables[1:]:
        out = out.unionByName(table)
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return out.fillna("", texts)
