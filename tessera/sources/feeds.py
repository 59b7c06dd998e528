"""Readers for the landed feeds.

Each feed is read with a declared schema, so types never depend on inference
and a column subset prunes the Parquet scan (``ReadSchema`` holds only what a
job uses).  Feeds live as ``<data_dir>/<name>.parquet``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_SCHEMAS: dict[str, T.StructType] = {
    "base_panel": T.StructType(
        [
            T.StructField("record_id", T.LongType()),
            T.StructField("region", T.StringType()),
            T.StructField("month", T.StringType()),
            T.StructField("nights_spent", T.DoubleType()),
            T.StructField("gdp", T.DoubleType()),
            T.StructField("unemployment_rate", T.DoubleType()),
            T.StructField("turnover_index", T.DoubleType()),
            T.StructField("hicp_index", T.DoubleType()),
            T.StructField("released_at", T.TimestampType()),
        ]
    ),
    "case_reports": T.StructType(
        [
            T.StructField("iso_code", T.StringType()),
            T.StructField("location", T.StringType()),
            T.StructField("date", T.StringType()),
            T.StructField("new_cases", T.DoubleType()),
            T.StructField("population", T.DoubleType()),
            T.StructField("loaded_at", T.TimestampType()),
        ]
    ),
    "policy_daily": T.StructType(
        [
            T.StructField("CountryCode", T.StringType()),
            T.StructField("CountryName", T.StringType()),
            T.StructField("RegionName", T.StringType()),
            T.StructField("RegionCode", T.StringType()),
            T.StructField("Jurisdiction", T.StringType()),
            T.StructField("Date", T.IntegerType()),
            T.StructField("StringencyIndex_Average", T.DoubleType()),
            T.StructField("StringencyIndex_Average_ForDisplay", T.DoubleType()),
            T.StructField("GovernmentResponseIndex_Average", T.DoubleType()),
            T.StructField("ConfirmedCases", T.DoubleType()),
            T.StructField("ConfirmedDeaths", T.DoubleType()),
        ]
    ),
    "area_codes": T.StructType(
        [
            T.StructField("code3", T.StringType()),
            T.StructField("code2", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("in_scope", T.BooleanType()),
        ]
    ),
    "fx_quotes": T.StructType(
        [
            T.StructField("symbol", T.StringType()),
            T.StructField("quote_ts", T.TimestampType()),
            T.StructField("close", T.DoubleType()),
        ]
    ),
    "scenario_set": T.StructType(
        [
            T.StructField("preset", T.StringType()),
            T.StructField("scenario", T.StringType()),
            T.StructField("shock_type", T.StringType()),
            T.StructField("shock", T.DoubleType()),
        ]
    ),
}


def feed_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_feed(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Reads one landed feed with its declared schema, optionally a column subset."""
    df = spark.read.schema(FEED_SCHEMAS[name]).parquet(feed_path(data_dir, name))
    return df.select(*columns) if columns else df


def read_feed_as_found(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads a feed whose columns drift between deliveries (the file's own schema)."""
    return spark.read.parquet(feed_path(data_dir, name))


def input_version(spark: SparkSession, data_dir: str, feeds: Sequence[str] = tuple(FEED_SCHEMAS)) -> str:
    """A name for the landed files as they are now; it changes when files are added, replaced or removed."""
    files = spark.read.format("binaryFile").load(feed_path(data_dir, "{" + ",".join(feeds) + "}"))
    mark = F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")
    row = files.agg(F.count("*").alias("n"), F.sum(mark).alias("mark")).first()
    return f"{row['n']}-{abs(int(row['mark'] or 0)):x}"


def resolve_column(df: DataFrame, candidates: Sequence[str], name: str) -> DataFrame:
    """Renames the first candidate column present to ``name``; fails if none is present.

    Absorbs schema drift between deliveries of the same feed.
    """
    present = set(df.columns)
    for cand in candidates:
        if cand in present:
            return df if cand == name else df.withColumnRenamed(cand, name)
    raise ValueError(f"none of the columns {list(candidates)} is present; found {df.columns}")


def load_source(
    spark: SparkSession, path: str, required: bool, schema: T.StructType | None = None
) -> DataFrame | None:
    """Loads one feed table; an absent optional feed gives None.

    A required feed that is missing or empty is an error.
    """
    from pyspark.errors import AnalysisException

    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        if required and df.isEmpty():
            raise ValueError(f"required input {path} is empty")
        return df
    except AnalysisException as exc:
        if required:
            raise ValueError(f"required input {path} is missing") from exc
        return None
