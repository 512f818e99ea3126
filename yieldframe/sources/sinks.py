"""Table writers. Each overwrites the table at its path and adds a success marker when the write completes.

A path that contains anything other than an existing table is rejected, so a typo cannot destroy unrelated data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from yieldframe.storage import SUCCESS_MARKER, list_names

# Use standard CSV quoting and no trimming, so that strings round-trip unchanged.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
    "partitionOverwriteMode": "static",
}


def _overwrite_table(
    frame: DataFrame, path: str, kind: str, partition_by: Sequence[str] = (), **options
) -> None:
    allowed_prefixes = (
        "part-",
        SUCCESS_MARKER,
        "_temporary",
        "__magic",
        *(f"{name}=" for name in partition_by),
    )
    unexpected_entries = [
        name
        for name in list_names(frame.sparkSession, path)
        if not name.startswith(allowed_prefixes)
    ]
    if unexpected_entries:
        raise FileExistsError(
            f"Not writing to {path}: {unexpected_entries[0]} is not part of an earlier table"
        )
    frame.write.save(
        path, kind, "overwrite", list(partition_by) or None, **_WRITE_OPTIONS, **options
    )


def write_parquet(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a table as Parquet and return the stored copy.

    Rows are rebalanced by ``partition_by`` first, which minimises the file count in small partitions
    while still splitting large ones across tasks.
    """
    _overwrite_table(
        frame.hint("rebalance", *partition_by) if partition_by else frame,
        path,
        "parquet",
        partition_by,
    )
    stored = frame.sparkSession.read.schema(frame.schema).parquet(path)
    return stored.select(*frame.columns) if partition_by else stored


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of :func:`write_csv`, validating each file's header against the schema."""
    strict_options = {"multiLine": True, "enforceSchema": False, "mode": "FAILFAST"}
    return spark.read.options(
        **CSV_OPTIONS, **strict_options, recursiveFileLookup=True
    ).csv(path, schema)


def write_csv(frame: DataFrame, path: str) -> DataFrame:
    """Write a table as a directory of CSV files with headers and return the stored copy."""
    _overwrite_table(frame, path, "csv", **CSV_OPTIONS)
    return read_csv(frame.sparkSession, path, frame.schema)


def write_sorted_csv(
    frame: DataFrame, path: str, order: Sequence[str | Column]
) -> DataFrame:
    """Write a table as CSV files that are globally sorted when read in path order, and return the stored copy.

    Files are grouped into zero-padded directories of up to 1,000, so lexicographic order matches numeric order.
    """
    partitioned = frame.repartitionByRange(*order).selectExpr(
        "*", "lpad(spark_partition_id() DIV 1000, 7, '0') AS files"
    )
    _overwrite_table(
        partitioned.sortWithinPartitions("files", *order),
        path,
        "csv",
        ["files"],
        **CSV_OPTIONS,
    )
    return read_csv(frame.sparkSession, path, frame.schema)


def write_report(frame: DataFrame, path: str, order: Sequence[str]) -> DataFrame:
    """Write a summary as a single sorted CSV file. Only suitable for tables with a few rows per state and year."""
    return write_csv(frame.repartition(1).sortWithinPartitions(*order), path)


def save_by_suffix(frame: DataFrame, path: str | None) -> DataFrame:
    """Write a table as CSV or Parquet based on the extension of ``path`` (case-insensitive), and return it.

    Any other path gets '.parquet' appended. If ``path`` is empty or None, nothing is written.
    """
    if not path:
        return frame
    if path.lower().endswith(".csv"):
        return write_csv(frame, path)
    return write_parquet(
        frame, path if path.lower().endswith(".parquet") else f"{path}.parquet"
    )
