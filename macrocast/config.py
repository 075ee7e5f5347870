"""Shared constants and session helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# The eight core monthly series of a market panel, in panel column order.
CORE_SERIES = ["EQ_INDEX", "FX_RATE", "OIL", "GOLD", "CPI_INDEX", "POLICY_RATE", "M2", "FX_RESERVES"]

# Settings a session should carry for the jobs in this package.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def session_defaults(spark: SparkSession) -> SparkSession:
    """Apply the package's runtime SQL settings to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs.

    The cluster names it in ``spark.checkpoint.dir``; a session without that
    setting (a laptop or a test) gets a fresh private folder, which is then
    registered so later calls and ``DataFrame.checkpoint`` agree on it.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = tempfile.mkdtemp(prefix="macrocast-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint root for one job output."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per SparkContext).

    Equivalent to ``--py-files``: the package folder is zipped to a private
    temporary file and registered with ``addPyFile``. Clusters that install the
    package on every executor can skip this; repeated calls are free.
    """
    import zipfile

    sc = spark.sparkContext
    ident = sc.applicationId
    if ident in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    zip_path = os.path.join(tempfile.mkdtemp(prefix="macrocast-py-"), "macrocast.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zip_path)
    _SHIPPED.add(ident)


# Folders that ``materialize`` wrote in this process, in order.
_WRITTEN: list[str] = []


def materialize(df, name: str):
    """Write ``df`` once to a new folder under the checkpoint root and return it read back.

    Used for intermediates that several later steps read: the plan is cut
    (no recomputation, no growing lineage), nothing stays cached in executor
    memory after the job, and a lost executor does not lose the data.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    _WRITTEN.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def finish(spark: SparkSession, make, name: str):
    """Write the DataFrame that ``make()`` returns and delete the intermediates that were written for it."""
    first = len(_WRITTEN)
    result = materialize(make(), name)
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    for path in _WRITTEN[first:-1]:
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(conf).delete(folder, True)
    del _WRITTEN[first:-1]
    return result
