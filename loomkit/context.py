"""Session-level helpers: reading named tables and picking scratch folders.

Jobs that write files need a folder every executor can reach. On a cluster that
is the shared folder named by ``spark.checkpoint.dir``; the helpers below read
it from the session and never fall back to a machine-local folder unless the
session runs in local mode.
"""

from __future__ import annotations

import os
import tempfile
import zipfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint dir). Only a
    local-mode session without one gets a fresh temporary folder, which is then
    registered as its checkpoint dir.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="loomkit-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under :func:`checkpoint_root`."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing path under the checkpoint root.

    The path is unique per call, so a job writing there never meets output of
    an earlier run; sinks that must fail on an existing target still do.
    """
    root = checkpoint_root(spark)
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df``, computed once and read back from a new Parquet folder.

    Later readers neither repeat the work nor depend on the executors that did
    it, and the planner knows the size of what it reads.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def fresh_table_name(prefix: str) -> str:
    """A catalog table name that no earlier run used."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers.

    Only stateful stream processors run Python on executors; they are
    unpickled there by module name. The package is zipped on the driver and
    added with ``addPyFile`` (Spark copies it to every executor) and to the
    workers' ``PYTHONPATH``, once per context. Installing the package on the
    cluster makes this unnecessary but harmless.
    """
    import loomkit

    sc = spark.sparkContext
    if getattr(sc, "_loomkit_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(loomkit.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="loomkit-pyfiles-"), "loomkit.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    # the driver-side runner of a stateful processor reads PYTHONPATH from
    # the environment passed with the function rather than the added files
    paths = [archive] + [p for p in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    sc.environment["PYTHONPATH"] = os.pathsep.join(paths)
    sc._loomkit_shipped = True
