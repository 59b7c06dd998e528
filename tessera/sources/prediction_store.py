"""The prediction table: the panel keys plus one column per model run.

Spark cannot overwrite a table it is reading, so every update writes a new
version folder and then replaces a one-row pointer table naming the current
version.  A reader always sees a complete version; a job that stops between
the two writes leaves the old version current, so re-running it is safe.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.evaluate import upsert_predictions

_POINTER = "_current"


def current(spark: SparkSession, root: str) -> DataFrame | None:
    """The current version of the table at ``root``, or None when there is none yet."""
    try:
        rows = spark.read.parquet(f"{root}/{_POINTER}").collect()
    except AnalysisException:
        return None
    if not rows:
        return None
    return spark.read.parquet(f"{root}/{rows[0]['version']}")


def write_version(spark: SparkSession, root: str, table: DataFrame) -> DataFrame:
    """Writes ``table`` as a new version, makes it current and returns it as stored."""
    version = f"v-{uuid.uuid4().hex}"
    table.write.parquet(f"{root}/{version}")
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("overwrite").parquet(f"{root}/{_POINTER}")
    return spark.read.parquet(f"{root}/{version}")


def add_columns(
    spark: SparkSession, root: str, keys: DataFrame, run: DataFrame, cols: Sequence[str], key_cols: Sequence[str]
) -> DataFrame:
    """Replaces (or adds) whole prediction columns from a run; keys absent from the run get null.

    The table holds the keys of its current version and those of ``keys``, so
    later months and new entities join it.  Applying the same run again gives the same table.
    """
    table = current(spark, root)
    known = keys.select(*key_cols).distinct()
    table = known if table is None else table.join(known, list(key_cols), "full")
    for c in cols:
        if c not in table.columns:
            table = table.withColumn(c, F.lit(None).cast(run.schema[c].dataType))
    return write_version(spark, root, upsert_predictions(table, run.select(*key_cols, *cols), cols, key_cols))
