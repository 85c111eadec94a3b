"""Staging of intermediate frames as Parquet in a shared folder.

A frame that several later steps read (Silver lines, the line fact, the
customer measures) is written once and read back. This cuts its lineage,
so it is computed once instead of once per consumer, a lost executor costs
a re-read rather than a recomputation, and readers get column pruning and
filter pushdown on the stored copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from ..session import new_run_folder

# Takes about two thirds of the space that Spark's default does.
COMPRESSION = "zstd"


def stage(df: DataFrame, folder: str | None = None, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under ``folder`` (a fresh shared folder when omitted) and read it back."""
    target = folder if folder is not None else new_run_folder(df.sparkSession, name)
    df.write.mode("overwrite").option("compression", COMPRESSION).parquet(target)
    return df.sparkSession.read.parquet(target)


@contextmanager
def briefly_staged(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` stored for the length of a ``with`` block, in a folder made for it and removed with the block's end."""
    spark = df.sparkSession
    folder = new_run_folder(spark, name)
    try:
        yield stage(df, folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def briefly_kept(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` kept on the executors' disks for the length of a ``with`` block.

    Unlike a stored copy it stays dealt out as it is, so steps that group it by the same key need no shuffle.
    """
    try:
        yield df.persist(StorageLevel.DISK_ONLY)
    finally:
        df.unpersist()
