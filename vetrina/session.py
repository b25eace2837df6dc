"""Spark session helpers: building a session, shared work folders and shipping the package.

Jobs that materialise intermediate tables, keep streaming progress or cut lineage write under
the folder named by ``spark.checkpoint.dir``.  On a cluster that setting must point at shared
storage; only a local session without it gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "vetrina", extra: dict | None = None) -> SparkSession:
    """A session tuned for the jobs of this package: AQE on, UTC, Arrow, no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for materialised tables and stream progress.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A local session
    without one gets a fresh temporary folder; a cluster session without one is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
        root = tempfile.mkdtemp(prefix="vetrina-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/vetrina/{job}/{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, for spreading work by an explicit number."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per Spark context.

    Pandas UDFs defined in the package are pickled by reference, so workers must import it.
    """
    sc = spark.sparkContext
    if getattr(sc, "_vetrina_shipped", False):
        return
    target = os.path.join(tempfile.mkdtemp(prefix="vetrina-py-"), "vetrina.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(_PACKAGE_DIR):
            if "__pycache__" in folder:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(_PACKAGE_DIR)))
    sc.addPyFile(target)
    sc._vetrina_shipped = True


def materialise(df, job: str):
    """Write ``df`` once as Parquet under the checkpoint root and read it back.

    This cuts the lineage (a lost executor re-reads the stored files instead of re-running the
    plan) and computes the input only once.
    """
    target = work_dir(df.sparkSession, job)
    df.write.parquet(target)
    return df.sparkSession.read.parquet(target)
