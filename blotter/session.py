"""Where jobs put the tables and folders they write.

Written tables go under the shared folder that the cluster names in
``spark.checkpoint.dir``. Only a local session with no such setting gets a
fresh temporary folder, so that tests and notebooks work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    When the setting is missing on a local master, a new temporary folder is
    made once for the session; on a cluster the setting is required.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_KEY} to a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="blotter-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the shared root that no earlier run has used."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"
