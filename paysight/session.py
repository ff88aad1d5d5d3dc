"""Session settings the jobs expect, and the shared work folder.

Jobs never create a session; a scheduler or notebook does, usually with
:func:`recommended_conf` applied. Intermediate tables and checkpoints go to
the folder the cluster names in ``spark.checkpoint.dir`` (shared storage on a
cluster); it is only set here when the session has none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def recommended_conf(shuffle_partitions: int = 200) -> dict[str, str]:
    """Settings the plans are tuned for.

    Adaptive execution re-plans joins at runtime (broadcasting a side only
    when its measured size is under the threshold), coalesces small shuffle
    partitions and splits skewed ones.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.ansi.enabled": "true",
        "spark.ui.enabled": "false",
    }


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the one named in ``spark.checkpoint.dir``.

    A session on this machine that names none gets a new temporary folder; on
    a cluster a missing setting is an error, since every executor has to see
    the files.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="paysight-work-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable: set the checkpoint folder only if unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    base = work_dir(spark)
    spark.sparkContext.setCheckpointDir(base)
    return spark.sparkContext.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the work folder for one run of job ``name``."""
    return f"{work_dir(spark)}/paysight/{name}/{uuid.uuid4().hex}"
