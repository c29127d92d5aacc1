"""Session helpers: building a session for local runs and finding shared folders.

On a cluster the session is created by whoever submits the job; the library only reads
its settings. ``build_session`` is for local runs, tests and timing.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every session of this engine should carry.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Top-N per AOI uses N = 2000; let the planner push the limit below the shuffle.
    "spark.sql.optimizer.windowGroupLimitThreshold": "100000",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "terrasift", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the engine's recommended settings.

    A checkpoint folder is only created when the session has none, which is the case
    for local runs; on a cluster ``spark.checkpoint.dir`` names a shared folder.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", "8g"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a local one only when unset."""
    current = checkpoint_dir(spark)
    if current:
        return current
    local = tempfile.mkdtemp(prefix="terrasift-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return checkpoint_dir(spark) or local


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, or None."""
    ckpt = spark.sparkContext.getCheckpointDir()
    if ckpt:
        return ckpt
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir() or conf
    return None


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder iterative jobs cut their lineage into.

    On a cluster it must be named by ``spark.checkpoint.dir`` (a shared folder); only a
    local-mode session without one gets a fresh local folder.
    """
    ckpt = checkpoint_dir(spark)
    if ckpt:
        return ckpt
    if spark.sparkContext.master.startswith("local"):
        return ensure_checkpoint_dir(spark)
    raise RuntimeError("iterative jobs need a shared checkpoint folder: set spark.checkpoint.dir")


def output_root(spark: SparkSession, job: str, data_dir: str) -> str:
    """Folder where a job run over ``data_dir`` stores its tables.

    ``spark.terrasift.output.dir`` names it; otherwise it lies beside the checkpoints, which
    are shared across the cluster. The input path is part of the name so stores built
    from different inputs never mix.
    """
    base = spark.conf.get("spark.terrasift.output.dir", None)
    if not base:
        base = require_checkpoint_dir(spark).rstrip("/") + "/terrasift-output"
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/{job}/{tag}"


def _file_system(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system that Spark reads."""
    files, where = _file_system(spark, path)
    return files.exists(where) and files.getFileStatus(where).isDirectory()


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none when it doesn't exist."""
    files, where = _file_system(spark, path)
    return [f.getPath().getName() for f in files.listStatus(where)] if files.exists(where) else []
