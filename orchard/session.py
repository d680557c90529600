"""Session construction and shared scratch locations.

Jobs that must cut lineage or write intermediate tables put them under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a real cluster).  Only a
session with a ``local`` master may go without that setting; it gets a new temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "orchard", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with settings suited to these jobs.

    AQE stays on so that shuffle widths, broadcast conversion and skewed join partitions
    are decided from runtime statistics rather than fixed partition counts.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` or from the context's checkpoint directory.  With a
    local master and neither set, a new temporary folder is made and kept for the session.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or context.getCheckpointDir()
    if not root and context.master.split("[")[0] == "local":
        context.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = context.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the context checkpoints to the configured shared folder.

    ``DataFrame.checkpoint`` uses the SparkContext directory; when only the session
    setting is present, point the context at it.
    """
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return checkpoint_root(spark)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def staging_path(spark: SparkSession, label: str) -> str:
    """A new folder name for intermediate data, removed when the session's JVM ends."""
    path = scratch_path(spark, label)
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return path
