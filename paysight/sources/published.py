"""Sets of tables that appear whole or not at all.

A job writes all its tables into a draft folder and then renames the folder to
the next version under its output path. Readers take the latest version, so
they never see half a result, a stopped job leaves the last version in force,
and a rerun replaces the tables without deleting files that someone still reads.
The rename is atomic on HDFS and local disks.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def _located(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``; storage errors are raised."""
    fs, where = _located(spark, path)
    return fs.exists(where)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, as tables of several files are."""
    fs, where = _located(spark, path)
    return fs.getFileStatus(where).isDirectory()


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a finished folder to ``target``, which must not exist yet."""
    fs, where = _located(spark, target)
    if fs.exists(where):
        raise FileExistsError(target)
    fs.mkdirs(where.getParent())
    if not fs.rename(_located(spark, source)[1], where):
        raise OSError(f"cannot rename {source} to {target}")


def latest(spark: SparkSession, path: str) -> str | None:
    """Folder of the version in force under ``path``, or None before the first."""
    fs, where = _located(spark, path)
    if not fs.exists(where):
        return None
    names = [s.getPath().getName() for s in fs.listStatus(where)]
    versions = [n for n in names if n.startswith("version-")]
    return f"{path}/{max(versions)}" if versions else None


def publish(spark: SparkSession, path: str, tables: Mapping[str, DataFrame]) -> str:
    """Write ``tables`` as the next version under ``path``; returns its folder of ``<name>.parquet``."""
    draft = f"{path}/_draft-{uuid.uuid4().hex}"
    for name, table in tables.items():
        table.write.parquet(f"{draft}/{name}.parquet")
    now = latest(spark, path)
    number = int(now.rpartition("-")[2]) + 1 if now else 1
    target = f"{path}/version-{number:08d}"
    move_folder(spark, draft, target)
    return target
