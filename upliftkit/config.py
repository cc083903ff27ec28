"""Session-level settings the jobs rely on: the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Taken from the session (``SparkContext.setCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting). Only a local-mode session without the
    setting gets a fresh private folder; on a cluster every executor must see
    the same files, so there a missing setting is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
            "spark.checkpoint.dir", None
        )
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        # A single-machine session (tests, notebooks): a private local folder
        # is shared by the only executor there is.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="upliftkit-checkpoints-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder shared by the cluster."
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the checkpoint folder for one intermediate result."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete an intermediate result that this run wrote to a ``scratch_path`` and needs no longer."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    at.getFileSystem(spark._jsc.hadoopConfiguration()).delete(at, True)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """Path for reading table ``name`` as a file stream.

    The streaming file source watches folders; written as a glob that matches
    exactly the table's own path (``name.parque[t]``), it also accepts a table
    stored as a single file.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"
