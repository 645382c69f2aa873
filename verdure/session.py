"""Session helpers: the shared work folder and lineage cuts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Streaming checkpoints, upsert tables and lineage cuts live there so that
    any executor (and a restarted driver) can read them.  The folder must be
    configured by whoever builds the session; the library never falls back to
    a machine-local temporary folder.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; configure a shared folder for "
        "checkpoints and intermediate tables"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used where a plan is reused by many later jobs (training loops); a
    reliable checkpoint survives lost executors, unlike a local checkpoint.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_dir(spark))
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers in local mode.

    With a ``local`` master and the package imported from a source folder,
    the Python workers may start in another folder; the package is zipped
    and handed to ``SparkContext.addPyFile``.  On a cluster the package is
    expected to be installed on the executors or passed with ``--py-files``,
    so nothing is staged on the driver's disk.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    _SHIPPED.add(app)
    if not sc.master.startswith("local"):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    if "site-packages" in pkg_dir or "dist-packages" in pkg_dir:
        return
    staging = tempfile.mkdtemp(prefix="verdure-py-")
    archive = os.path.join(staging, "verdure.zip")
    base = os.path.dirname(pkg_dir)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, base))
    sc.addPyFile(archive)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote, on any file system Spark can reach."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(conf).delete(p, True)
