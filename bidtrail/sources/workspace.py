"""Temporary files, stored in the shared folder configured by ``spark.checkpoint.dir``.

Files written there survive executor loss.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from bidtrail.session import is_local


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="bidtrail-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/bidtrail-{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared folder and truncate its lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Stage a DataFrame as temporary Parquet files, so each reader benefits from column pruning.

    The staging folder is created on entry and deleted on exit.
    """
    folder = new_temp_path(spark, "stage")
    try:
        rows.write.parquet(folder)
        yield spark.read.schema(rows.schema).parquet(folder)
    finally:
        fs, path = _get_fs_and_path(spark, folder)
        fs.delete(path, True)


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, path = _get_fs_and_path(spark, folder)
    fs.mkdirs(path)


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return a fully qualified URI, as the catalog resolves relative paths against its warehouse."""
    fs, path = _get_fs_and_path(spark, folder)
    return fs.makeQualified(path).toString()


def publish_folder(
    spark: SparkSession, staging_folder: str, target_folder: str
) -> None:
    """Rename a staging folder to its final path, so all of its files appear atomically."""
    fs, target_path = _get_fs_and_path(spark, target_folder)
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, staging_folder)[1], target_path
    ):
        raise OSError(f"could not rename {staging_folder} to {target_folder}")


def _get_fs_and_path(spark: SparkSession, folder: str):
    """Return a folder's Hadoop FileSystem and Path, so any cluster storage is supported."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
