"""Upserts into plain Parquet, for jobs that incrementally update a table as its sources are revised."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from yieldframe.functions.expressions import sql_column_list, quoted
from yieldframe.operators.dedup import get_latest_rows
from yieldframe.sources.sinks import write_parquet
from yieldframe.storage import (
    is_write_complete,
    list_names,
    materialize,
    read_text,
    write_text,
)


def id_range_partition_sql(column: str, width: int, n_ranges: int = 1024) -> str:
    """Return SQL that assigns ranges of ``width`` consecutive ids to at most ``n_ranges`` partitions."""
    return f"pmod({quoted(column)} DIV {width:d}, {n_ranges:d})"


class _Manifest(NamedTuple):
    """Table snapshot after part ``number`` was written: the schema, and the part numbers in each partition."""

    number: int
    schema: dict
    parts: dict[str, list[int]]


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer Parquet table with one row per key. Keys must not be null.

    Each upsert writes its rows as a new part, partitioned by ``partition_by``, and then commits a manifest.
    Committed parts are immutable, so an interrupted write leaves the previous snapshot intact. A merge reads
    only the affected partitions, and a partition is compacted only after it has received ``max_changes``
    upserts. Directories that ``folders()`` no longer lists can be deleted.

    Attributes:
        partition_by: SQL expression for a low-cardinality integer derived from the key columns.
        present: SQL predicate for live rows. Upserting a row that fails it deletes the key (a tombstone).
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    partition_by: str = "0"
    present: str = "true"
    max_changes: int = 32

    def exists(self) -> bool:
        """Return whether at least one write has been committed."""
        return self._manifest().number >= 0

    def folders(self) -> list[str]:
        """Return the data directories in the current snapshot."""
        return [
            self._folder(part, partition)
            for partition, parts in self._manifest().parts.items()
            for part in parts
        ]

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current row for each key, optionally semi-joined to ``among`` on the key columns it contains.

        ``among`` is evaluated several times and must include the columns referenced by ``partition_by``.
        """
        if among is None:
            return self._read_partitions(None, None)
        partition_rows = (
            among.selectExpr(f"string(int({self.partition_by}))").distinct().collect()
        )
        return self._read_partitions([name for (name,) in partition_rows], among)

    def upsert(self, df: DataFrame) -> DataFrame:
        """Idempotently insert or replace rows and return their stored copy. ``df`` must have at most one row per key."""
        written = self._write(df)
        if partitions_to_compact := [
            name
            for name, parts in self._manifest().parts.items()
            if len(parts) > self.max_changes
        ]:
            self._write(
                self._read_partitions(partitions_to_compact, None),
                replacing=partitions_to_compact,
            )
        return written

    def newer(self, df: DataFrame, version_columns: Sequence[str]) -> DataFrame:
        """Return each key's latest row by ``version_columns``, if newer than the stored row. ``df`` is evaluated once.

        The stored row is included as the struct column ``stored``, which is null for a new key. Only referenced fields
        are read and shuffled, so null-check a single field rather than the whole struct.
        """
        incoming = materialize(get_latest_rows(df, self.keys, version_columns))
        stored = self.read(among=incoming.select(*self.keys)).select(
            *self.keys, struct("*").alias("stored")
        )
        stored_version = ", ".join(f"stored.{quoted(name)}" for name in version_columns)
        joined = incoming.join(stored, list(self.keys), "left")
        return joined.filter(
            f"stored.{quoted(self.keys[0])} IS NULL OR struct({sql_column_list(version_columns)}) > struct({stored_version})"
        )

    def merge(self, df: DataFrame, version_columns: Sequence[str]) -> None:
        """Keep each key's latest row by ``version_columns``, regardless of batching, arrival order or duplicates."""
        if self.exists():
            self.upsert(self.newer(df, version_columns).drop("stored"))
        else:
            self.upsert(get_latest_rows(df, self.keys, version_columns))

    def _folder(self, part_number: int, partition: str) -> str:
        return f"{self.path}/_part={part_number}/_partition={partition}"

    def _manifest(self) -> _Manifest:
        """Load the latest committed manifest, skipping incomplete writes."""
        for name in reversed(list_names(self.spark, f"{self.path}/_manifests")):
            with suppress(json.JSONDecodeError):
                manifest = _Manifest(
                    **json.loads(
                        read_text(self.spark, f"{self.path}/_manifests/{name}")
                    )
                )
                if is_write_complete(
                    self.spark, f"{self.path}/_part={manifest.number}"
                ):
                    return manifest
        return _Manifest(-1, {}, {})

    def _read_partitions(
        self, partitions: Iterable[str] | None, among: DataFrame | None
    ) -> DataFrame:
        manifest = self._manifest()
        if manifest.number < 0:
            raise FileNotFoundError(f"No finished table at {self.path}")
        parts_by_partition = (
            manifest.parts
            if partitions is None
            else {name: manifest.parts.get(name, []) for name in partitions}
        )

        def scan_parts(part_slice: slice) -> DataFrame:
            paths = [
                self._folder(part, name)
                for name, parts in parts_by_partition.items()
                for part in parts[part_slice]
            ]
            schema = (
                StructType.fromJson(manifest.schema)
                .add("_part", "integer")
                .add("_partition", "string")
            )
            df = (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*paths)
            )
            if among is None:
                return df
            return df.filter(col("_partition").isin(*parts_by_partition)).join(
                among, among.columns, "left_semi"
            )

        df = scan_parts(slice(0, 1))
        if any(len(parts) > 1 for parts in parts_by_partition.values()):
            changes = scan_parts(slice(1, None))
            unchanged = df.join(
                changes.select(*self.keys), list(self.keys), "left_anti"
            )
            df = get_latest_rows(changes, self.keys, ["_part"]).unionByName(unchanged)
        return df.filter(self.present).drop("_part", "_partition")

    def _write(self, df: DataFrame, replacing: Sequence[str] = ()) -> DataFrame:
        previous_manifest = self._manifest()
        part_number = previous_manifest.number + 1
        part_dir = f"{self.path}/_part={part_number}"
        partitioned = df.selectExpr("*", f"int({self.partition_by}) AS _partition")
        written = write_parquet(partitioned, part_dir, ["_partition"])
        parts_by_partition = {
            name: parts
            for name, parts in previous_manifest.parts.items()
            if name not in replacing
        }
        for name in list_names(self.spark, part_dir):
            if name.startswith("_partition="):
                parts_by_partition.setdefault(
                    name.removeprefix("_partition="), []
                ).append(part_number)
        manifest = _Manifest(part_number, df.schema.jsonValue(), parts_by_partition)
        write_text(
            self.spark,
            f"{self.path}/_manifests/{part_number:010d}.json",
            json.dumps(manifest._asdict()),
        )
        return written.drop("_partition")
