"""Global ordering operations that avoid sorting the whole table in a single task."""

from __future__ import annotations

import re
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, row_number

from yieldframe.functions.expressions import sql_column_list, to_aliased_columns, quoted


def head_and_tail(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first and last ``n`` rows by ``order_by``, each side numbered from its end, with ``total_rows``."""
    fields = sql_column_list(
        [*order_by, *(name for name in df.columns if name not in order_by)]
    )

    def take_side(name: str, ascending: bool) -> DataFrame:
        top_n_df = df.orderBy(*order_by, ascending=ascending).limit(n)
        numbered_df = top_n_df.selectExpr(
            f"posexplode(sort_array(collect_list(struct({fields})), {ascending})) AS (i, row)"
        )
        return numbered_df.selectExpr(f"'{name}' AS side", "i + 1 AS position", "row.*")

    combined_df = take_side("head", True).unionByName(take_side("tail", False))
    return combined_df.select(
        "*", *to_aliased_columns(total_rows=df.selectExpr("count(*)").scalar())
    )


def _parse_part_numbers(file_name: str) -> list[int]:
    """Parse the task number and per-task file number from a name such as part-00012-<uuid>-c003.csv."""
    return [
        int(number)
        for number in re.findall(
            r"(?:^part-|[-.]c(?=[0-9]+\.[a-z]+(?:\.|$)))([0-9]+)", file_name
        )
    ]


def with_global_position(
    stored_df: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame:
    """Add a consecutive 1-based ``position`` to a table that was written sorted and is read from its files.

    A row's position is its row number within its file plus the row count of all preceding files. Files are
    sorted numerically by part number, because Spark zero-pads the names only up to 99999. Only the per-file row
    counts are collected to the driver: one number for each write task.
    """
    df = stored_df.selectExpr("_metadata.file_name AS _file", "*")
    file_counts = df.groupBy("_file").count().toArrow()
    file_counts = file_counts.take(
        pa.array(
            sorted(
                range(len(file_counts)),
                key=lambda i: _parse_part_numbers(file_counts["_file"][i].as_py()),
            ),
            "int64",
        )
    )
    file_offsets = file_counts.append_column(
        "_start",
        pc.subtract(pc.cumulative_sum(file_counts["count"]), file_counts["count"]),
    )
    offsets_df = stored_df.sparkSession.createDataFrame(
        file_offsets.drop_columns("count")
    )
    numbered_df = df.withColumn(
        "_place", row_number().over(Window.partitionBy("_file").orderBy(*order_by))
    )
    return numbered_df.join(broadcast(offsets_df), "_file").selectExpr(
        "_start + _place AS position", *map(quoted, stored_df.columns)
    )
