"""Session helpers: a tuned local session for tests and a shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. AQE re-plans joins from measured shuffle sizes
# (turning a sort-merge join into a broadcast only when the side is small) and
# splits skewed shuffle partitions; UTC keeps dates and timestamps stable.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Each Python worker is one task on one core: keep NumPy's BLAS single-threaded.
    "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
    "spark.executorEnv.OMP_NUM_THREADS": "1",
    "spark.executorEnv.MKL_NUM_THREADS": "1",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "marketbars") -> SparkSession:
    """A local session for tests and single-host runs, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
    )
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output.

    It is read from ``spark.checkpoint.dir``. Only a local-mode session without
    that setting gets a fresh private folder (as in tests); on a cluster the
    setting is required, because a machine-local folder is not visible to the
    executors.
    """
    context = spark.sparkContext
    configured = (spark.conf.get("spark.checkpoint.dir", None)
                  or context.getConf().get("spark.checkpoint.dir", None))
    if not configured:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = context.getCheckpointDir() or tempfile.mkdtemp(prefix="marketbars-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the shared folder for one job run."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def ship_package(spark: SparkSession) -> str:
    """Make this package importable in the cluster's Python workers.

    The profile-page parser runs as a pandas function on executors, which import
    ``marketbars``; this zips the installed package
    and adds it to every worker's path with ``addPyFile``.
    """
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="marketbars-zip-")
    archive = shutil.make_archive(os.path.join(staging, "marketbars"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="marketbars")
    spark.sparkContext.addPyFile(archive)
    return archive
