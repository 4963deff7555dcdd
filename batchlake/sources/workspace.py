"""The shared working folder of a session.

Lineage is cut with ``checkpoint()`` and intermediate tables are written under
the checkpoint folder the cluster names in ``spark.checkpoint.dir``. That
setting is read from the session; only a local session without one gets its
own folder, created here.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up if a local session has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster session"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="batchlake-checkpoints-"))
    return sc.getCheckpointDir()


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty, uniquely named folder under the checkpoint folder."""
    root = checkpoint_root(spark)
    path = _join(root, f"{purpose}-{uuid.uuid4().hex}")
    if "://" not in path or path.startswith("file:"):
        os.makedirs(_local(path), exist_ok=True)
    return path


def _join(root: str, name: str) -> str:
    return root.rstrip("/") + "/" + name


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def durable(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the checkpoint folder, with its lineage cut.

    Used where later steps must see exactly these rows even after the tables
    they came from change, or where an iterative plan would otherwise grow.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
