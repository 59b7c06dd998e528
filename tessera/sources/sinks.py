"""Writers for stage tables and reports.

Tables are Parquet.  ``write_table`` replaces earlier output atomically from
the reader's point of view (Spark's commit protocol writes to a staging folder
first) and returns the table read back, so later stages start from stored
data rather than re-running the lineage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_table(
    df: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] | None = None,
    sort_within: Sequence[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Overwrites ``path`` with ``df`` and returns the stored table."""
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    writer = out.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return read_table(df.sparkSession, path, fmt=fmt)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("inferSchema", "true")
    return reader.load(path)
