"""Where jobs keep their outputs, checkpoints and stored models.

The root is the shared folder the cluster names in ``spark.checkpoint.dir``.
Only when the session has none (a bare local session) does tessera fall back
to the session's warehouse folder and register a checkpoint folder there.
"""

from __future__ import annotations

import hashlib
import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_OUTPUT_KEY = "tessera.output.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, setting one only if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    root = f"{warehouse}/_tessera_checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root


def output_root(spark: SparkSession) -> str:
    """Folder for written tables and reports.

    ``tessera.output.dir`` wins when set; otherwise a ``tessera`` folder under
    the checkpoint root.
    """
    explicit = spark.conf.get(_OUTPUT_KEY, None)
    if explicit:
        return explicit.rstrip("/")
    return f"{checkpoint_root(spark)}/tessera"


def table_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, never used location (for writes that must not replace a table)."""
    return table_path(spark, *parts, uuid.uuid4().hex)


def data_key(data_dir: str) -> str:
    """A short folder name that separates outputs of different input folders, whatever their last part."""
    path = os.path.normpath(data_dir)
    base = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in os.path.basename(path)) or "data"
    return f"{base}-{hashlib.sha256(path.encode()).hexdigest()[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Used before plans that read the same intermediate several times (model
    fitting and scoring, quantile passes).  One pass computes and writes the
    data; the read-back plan starts from stored files, so a lost executor
    re-reads them instead of recomputing the lineage, and later selections
    prune columns at the scan.  Each call writes a new, never reused folder.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


_SHIPPED_KEY = "tessera.package.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make the ``tessera`` package importable in the session's Python workers.

    Operators that run Python on executors (``applyInPandas``, ``mapInPandas``)
    unpickle functions that refer to ``tessera`` modules.  When the package is
    installed on every node or passed with ``--py-files`` this is a no-op in
    effect; otherwise a zip of the package is added to the session once, and
    Spark hands it to every executor.
    """
    if spark.conf.get(_SHIPPED_KEY, "false") == "true":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="tessera-package-")
    archive = shutil.make_archive(
        os.path.join(staging, "tessera"), "zip", root_dir=os.path.dirname(package_dir), base_dir="tessera"
    )
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_KEY, "true")
