"""Intermediate tables and output files in the shared work folder.

A written table cuts the lineage: when an executor is lost, later stages read
the files again instead of repeating the work that led to them.
"""

from __future__ import annotations

import contextlib
import itertools
from collections.abc import Iterator

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

from paysight.session import run_folder


class WorkFolder:
    """Tables that one run of a job writes and reads again."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = run_folder(spark, job)
        self.tables: dict[str, str] = {}
        self._numbers = itertools.count()

    def keep(self, frame: DataFrame, name: str) -> DataFrame:
        """Write ``frame`` as Parquet and return it as read back."""
        path = f"{self.path}/{name}-{next(self._numbers)}"
        frame.write.parquet(path)
        self.tables[name] = path
        return self.spark.read.schema(frame.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that this object wrote and that nothing reads any more."""
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.tables.pop(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def file_system(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a local path or a URI (file, hdfs, s3, gs), and the path in it."""
    return pafs.FileSystem.from_uri(uri)


@contextlib.contextmanager
def new_file(uri: str) -> Iterator[pafs.NativeFile]:
    """A binary file to write, with its folder."""
    system, path = file_system(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    with system.open_output_stream(path, compression=None) as out:
        yield out
