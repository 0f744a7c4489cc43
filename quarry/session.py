"""Session-level helpers: shared work folders and the settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write tables, models, quarantine files or streaming checkpoints put them
    under this folder, so every executor (and a restarted driver) sees them.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if not path and sc is not None:
        path = sc.getCheckpointDir()
    if not path:
        master = sc.master if sc is not None else spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster "
                "(for example an HDFS or object-store path)"
            )
        # A single-machine session (tests, local runs) gets a fresh folder of its own.
        path = tempfile.mkdtemp(prefix="quarry-")
        if sc is not None:
            sc.setCheckpointDir(path)
            path = sc.getCheckpointDir() or path
        else:
            spark.conf.set("spark.checkpoint.dir", path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/quarry/{job}/{uuid.uuid4().hex}"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder; what follows does not depend on how it was made or on any executor."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
