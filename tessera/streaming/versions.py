"""A log of table versions written by micro-batches, for exactly-once results.

Structured Streaming re-runs a micro-batch whose commit it did not record, so
each batch writes its outputs under its own batch id and then appends one row
to the log.  A batch already in the log is skipped; one that was written but
not logged is written again with the same content.  The current table is the
version of the greatest logged batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([T.StructField("batch", T.LongType()), T.StructField("version", T.StringType())])


class VersionLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.path = f"{self.root}/_versions"

    def entries(self) -> list:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.path).orderBy("batch").collect()
        except AnalysisException:
            return []

    def has(self, batch: int) -> bool:
        return any(r["batch"] == batch for r in self.entries())

    def last_batch(self) -> int | None:
        """The greatest logged batch, None before the first."""
        rows = self.entries()
        return rows[-1]["batch"] if rows else None

    def latest(self, before: int | None = None) -> str | None:
        rows = [r for r in self.entries() if before is None or r["batch"] < before]
        return rows[-1]["version"] if rows else None

    def version_path(self, batch: int) -> str:
        return f"{self.root}/versions/{batch:012d}"

    def record(self, batch: int, version: str) -> None:
        self.spark.createDataFrame([(batch, version)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def current(self) -> DataFrame | None:
        version = self.latest()
        return self.spark.read.parquet(version) if version else None
