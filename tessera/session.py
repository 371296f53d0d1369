"""Session helpers: where jobs keep checkpoints and written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. When the session has none (a bare local
    session), a folder under the SQL warehouse is registered as the checkpoint directory so that
    ``DataFrame.checkpoint()`` and written tables share one place.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job that writes tables."""
    return f"{checkpoint_root(spark)}/tessera-out/{name}/{uuid.uuid4().hex}"
