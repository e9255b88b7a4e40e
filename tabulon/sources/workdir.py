"""Working folders for jobs that write intermediate or published files.

Jobs never write to a machine-local temporary folder on a cluster: they use
the shared folder the cluster names in ``spark.checkpoint.dir``.  Only in
local mode, when that setting is absent, a private temporary folder is made
and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs of this session.

    Read from the session's checkpoint folder (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``).  Only a local-mode session without
    one gets a private temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except (NotImplementedError, AttributeError):
        sc = None
    if sc is None:
        if configured:
            return configured.rstrip("/")
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = sc.getCheckpointDir() or configured
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="tabulon-")
        sc.setCheckpointDir(root)
        return (sc.getCheckpointDir() or root).rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared root."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh work folder and read from there.

    It is then computed once, and a lost executor costs nothing before it.
    The schema is known, so no job looks for it in the files.
    """
    folder = new_work_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
