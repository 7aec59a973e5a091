"""Session helpers: a configured local session for tools and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.shiftcast.workDir"


def build_session(master: str = "local[*]", app_name: str = "shiftcast", **conf: str) -> SparkSession:
    """Create (or reuse) a session with settings that suit these jobs.

    AQE stays on so shuffle partitions coalesce and skewed joins split at run
    time; the session time zone is UTC because every calendar column here is a
    UTC wall-clock value.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written job tables.

    Order of precedence: ``spark.shiftcast.workDir``, then the configured
    ``spark.checkpoint.dir``, then a directory set with ``setCheckpointDir``.
    On a cluster the folder must be visible to every executor, so there is no
    fallback to a machine-local folder; only a local-mode session, where the
    one machine is the whole cluster, gets a fresh scratch folder when nothing
    is configured.
    """
    conf = spark.conf
    for key in (WORK_DIR_CONF, "spark.checkpoint.dir"):
        value = conf.get(key, None)
        if value:
            return value.rstrip("/")
    try:
        value = spark.sparkContext.getCheckpointDir()
    except Exception:
        value = None
    if value:
        return value.rstrip("/")
    if _is_local(spark):
        folder = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "no shared folder configured: set spark.checkpoint.dir (or spark.shiftcast.workDir) "
        "to a location every executor can reach"
    )


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder for a named job output."""
    return os.path.join(shared_dir(spark), "shiftcast", *parts)


def folder_tag(data_dir: str) -> str:
    """A short name for a data folder, to keep the outputs of different inputs apart."""
    return hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context's checkpoint folder at the shared folder if it has none."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(shared_dir(spark), "checkpoints"))
