"""Where jobs that write intermediate or result files put them.

On a cluster every executor must see the same folder, so the location comes
from the session's ``spark.checkpoint.dir`` (or a checkpoint directory set on
the context).  Only a local-mode session with neither gets a fresh folder of
its own, which is then also registered as its checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's shared folder for written tables and checkpoints."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="quarry-")
    sc.setCheckpointDir(folder)
    return folder


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared folder, named after ``label``."""
    return f"{shared_folder(spark)}/quarry/{label}-{uuid.uuid4().hex[:12]}"


def remove_fresh(spark: SparkSession, path: str) -> None:
    """Remove an intermediate folder that the caller made with :func:`fresh_path` in this run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def fresh_name(label: str) -> str:
    """A new catalog identifier (database or view name) derived from ``label``."""
    return f"{label}_{uuid.uuid4().hex[:10]}"
