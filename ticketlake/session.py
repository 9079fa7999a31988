"""Session settings the jobs read.

Jobs write their outputs and checkpoints under the folder the cluster names
in ``spark.checkpoint.dir`` unless the caller gives explicit paths.  That
folder must be shared by all executors (HDFS, object store); jobs never fall
back to a machine-local temporary folder.
"""

import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def _local_master(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    When no checkpoint folder is set and Spark runs in local mode, where the
    one machine is the whole cluster, a fresh temporary folder is taken and
    made the context's checkpoint folder.  On a cluster the setting is required.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:
            folder = None
    if not folder and _local_master(spark):
        folder = tempfile.mkdtemp(prefix="ticketlake-")
        spark.sparkContext.setCheckpointDir(folder)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set: give output paths explicitly "
                           "or name a folder every executor can reach")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_folder(spark)}/ticketlake/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
