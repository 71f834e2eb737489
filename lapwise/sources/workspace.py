"""Where jobs write the tables they produce.

Jobs write under the shared folder that the session names in `spark.checkpoint.dir`,
so every executor sees the same files and a lost executor's work can be recomputed
from them. On a local-mode session without that setting, a fresh folder is created
and registered as the checkpoint folder; on a cluster the setting is required.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up on local sessions when missing."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors before running lapwise jobs"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lapwise-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a new folder of the shared root and read it back.

    Analyses that use one table several times then share its work, still read only the
    columns they need, and restart from files when executors are lost.
    """
    path = f"{shared_root(df.sparkSession)}/lapwise/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def output_path(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for `job`'s output from input `source`; reruns replace it."""
    tag = hashlib.sha1(os.path.abspath(source).encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/lapwise/{job}/{tag}"
