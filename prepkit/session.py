"""Where jobs keep their outputs and checkpoints.

On a cluster these must be shared storage. The cluster names it in ``spark.checkpoint.dir``;
jobs read that setting from the session and never fall back to a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    A session in local mode that names none gets a fresh scratch folder, since there the one
    machine is the whole cluster. On a cluster a missing setting raises: a folder on one
    machine's disk would not be visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        named = spark.conf.get("spark.checkpoint.dir", None)
        if named:
            sc.setCheckpointDir(named)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="prepkit-"))
        else:
            raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir to a folder on shared storage")
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A fresh folder for one run of ``job``: under ``out_dir`` if given, else the checkpoint root."""
    base = out_dir.rstrip("/") if out_dir else f"{checkpoint_root(spark)}/prepkit-runs"
    return f"{base}/{job}-{uuid.uuid4().hex[:12]}"
