"""Session settings and the shared work folder.

Jobs that cut lineage, keep streaming checkpoints or stage intermediate tables
write under the folder the cluster names in ``spark.checkpoint.dir``.  Every run
takes a fresh sub-folder of it, so concurrent runs never share state by accident.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI arithmetic stays on (the expressions use
# try_* functions where input may be dirty), AQE re-plans shuffles at run time,
# coalescing small shuffle partitions towards the advisory size and splitting
# skewed ones, and Arrow batches to Python workers are bounded in bytes as
# well as rows, so a batch of whole images cannot exhaust a worker.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.execution.arrow.maxBytesPerBatch": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str, master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Get or create a session with the library's defaults, for command-line jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, or None when unset."""
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if value:
        return value
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    return None


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, choosing one only where none is set.

    On a cluster the folder must be configured (a machine-local folder would
    not survive the loss of an executor), so an unset value is an error there.
    In local mode, as in tests, a fresh folder under the system temp dir is used.
    """
    root = checkpoint_dir(spark)
    if root:
        if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
            spark.sparkContext.setCheckpointDir(root)
        return root
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    root = tempfile.mkdtemp(prefix="quarry-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext._jsc.sc().getCheckpointDir().get()


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under the shared checkpoint folder for one run."""
    root = ensure_checkpoint_dir(spark)
    path = f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
