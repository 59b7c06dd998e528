"""Tables derived from the landed feeds, built once for as long as the feeds stay as they are."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tessera.sources import prediction_store
from tessera.sources.feeds import input_version
from tessera.workspace import data_key, table_path


def derived_table(spark: SparkSession, data_dir: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The stored table ``name``; the first job that needs it builds it, the others read it.

    Once files are added, replaced or removed, it is built anew beside the old one.
    """
    root = table_path(spark, data_key(data_dir), "derived", name, input_version(spark, data_dir))
    stored = prediction_store.current(spark, root)
    return stored if stored is not None else prediction_store.write_version(spark, root, build())
