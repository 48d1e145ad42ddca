"""Where jobs keep their intermediate and output data.

Jobs write lakes, tables and stream checkpoints below the shared folder the
cluster names in ``spark.checkpoint.dir``. Only a local-mode session without
that setting (tests, a laptop) gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions when unset."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder all executors share"
            )
        configured = tempfile.mkdtemp(prefix="cabflow-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def table_dir(spark: SparkSession, name: str) -> str:
    """Folder of a stored catalog table: the same for every build and session."""
    return f"{shared_dir(spark)}/cabflow/tables/{name}"


def run_dir(spark: SparkSession, name: str) -> str:
    """Path of a fresh folder for one run of a job, below the shared folder; writers create it."""
    return f"{shared_dir(spark)}/cabflow/{name}-{uuid.uuid4().hex[:12]}"
