"""Tables kept current by batches that replace whole groups of rows.

A group is, say, all rows of a region or of a month.  A batch writes the new
rows of the groups it touches under its own number, and a list of these groups
beside them; a group's rows are those of the newest batch that lists it.  Groups
that a batch does not touch are never rewritten.  Batches count once the caller
has logged them, so a batch that stopped half-way is simply written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.sinks import write_table


class SegmentTable:
    """Rows of ``schema`` under ``root``, replaced by values of the column ``group``.

    With ``by_group``, each group is a folder of its own, so that reading a few
    groups skips the files of others; meant for a bounded number of groups.
    """

    def __init__(self, spark: SparkSession, root: str, group: str, schema: T.StructType, by_group: bool = False) -> None:
        self.spark, self.root, self.group, self.schema, self.by_group = spark, root.rstrip("/"), group, schema, by_group

    def _read(self, part: str, schema: T.StructType, upto: int) -> DataFrame:
        stored = T.StructType([*schema.fields, T.StructField("_batch", T.LongType())])
        return self.spark.read.schema(stored).option("basePath", f"{self.root}/{part}").parquet(f"{self.root}/{part}").where(F.col("_batch") <= upto)

    def current(self, upto: int | None) -> DataFrame:
        """The table after batch ``upto``; empty before the first batch (None)."""
        if upto is None:
            return self.spark.createDataFrame([], self.schema)
        owners = self._read("groups", T.StructType([self.schema[self.group]]), upto).groupBy(self.group).agg(F.max("_batch").alias("_batch"))
        return self._read("rows", self.schema, upto).join(owners, [self.group, "_batch"]).select(*self.schema.fieldNames())

    def replace(self, batch: int, groups: DataFrame, rows: DataFrame) -> None:
        """Store ``rows`` as all there is of ``groups`` from this batch on."""
        rows = rows.select(*self.schema.fieldNames())
        if self.by_group:
            write_table(rows.hint("rebalance", self.group), f"{self.root}/rows/_batch={batch}", partition_by=[self.group])
        else:
            write_table(rows, f"{self.root}/rows/_batch={batch}")
        write_table(groups.select(self.group).distinct(), f"{self.root}/groups/_batch={batch}")
