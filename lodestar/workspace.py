"""Where jobs write their tables, quarantines, models and stream checkpoints.

Jobs never invent a machine-local folder.  They write under the shared folder
the session names in ``spark.checkpoint.dir`` (the same folder Spark uses to
cut lineage), or, when that is unset, under the session's SQL warehouse
folder, inside a fresh sub-folder per run, so a run never touches files made
by another run.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (else the SQL warehouse folder)."""
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        try:
            base = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            base = None
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir", None)
    if not base:
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set: jobs write their tables under this shared folder")
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/lodestar/{job}/{stamp}-{uuid.uuid4().hex[:10]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str):
    """Read the Parquet table ``name`` from ``data_dir``, in the splits that Spark gives it."""
    return spark.read.parquet(table_path(data_dir, name))
