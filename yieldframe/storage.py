"""Hadoop FileSystem helpers and management of the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, table_path: str) -> bool:
    """Return whether a table write completed, based on its ``_SUCCESS`` marker."""
    return exists(spark, f"{table_path}/{SUCCESS_MARKER}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_path_signature(spark: SparkSession, path: str) -> list[int]:
    """Return a path's size, file count and modification time, used to detect that an input was replaced."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return [
        summary.getLength(),
        summary.getFileCount(),
        fs.getFileStatus(hadoop_path).getModificationTime(),
    ]


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent folders."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, creating any missing parent folders."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out. It gets a new temporary folder, which is
    removed when the session's JVM ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        fs, hadoop_path = _get_filesystem_and_path(spark, configured_dir)
        if not (current_dir or "").startswith(
            fs.makeQualified(hadoop_path).toString() + "/"
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_dir = "file://" + tempfile.mkdtemp(prefix="yieldframe-")
        fs, hadoop_path = _get_filesystem_and_path(spark, temp_dir)
        fs.deleteOnExit(hadoop_path)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for use when the caller specifies no output path."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder so that it is computed once and survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
