"""Run folders for job outputs.

Jobs that write tables, models or files put them under the shared folder
that the cluster names in ``spark.checkpoint.dir``.  Every run takes a new
uniquely named subfolder, so concurrent or repeated runs never overwrite
each other and nothing has to be deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        # A single-machine session has no other executors to share with, so
        # a fresh local folder serves.
        import tempfile

        root = tempfile.mkdtemp(prefix="creditflow-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder path ``<shared root>/creditflow/<label>-<uuid>``."""
    return f"{shared_root(spark)}/creditflow/{label}-{uuid.uuid4().hex[:12]}"
