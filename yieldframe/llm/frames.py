"""What the corpus operators share on the Spark side: text UDFs, stored steps and bounded samples."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    sequence,
    sha2,
    shiftrightunsigned,
    transform,
    unhex,
    xxhash64,
)

from yieldframe.functions.linalg import register_pickle_by_value
from yieldframe.llm.arrays import lengths_to_offsets, release_memory
from yieldframe.operators.joins import BROADCAST_ROWS, NUM_SALTS, salted_join
from yieldframe.storage import materialize, new_output_path, get_path_signature

# Kernels use some tens of bytes of working memory per byte of text, so they get it in chunks.
CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 512
# Spark does not cut files into smaller pieces than this.
_MIN_SPLIT_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``. A table too small to give every core a split is dealt out by its first column."""
    path = f"{folder}/{name}.parquet"
    cores = spark.sparkContext.defaultParallelism
    table = spark.read.parquet(path)
    n_bytes = get_path_signature(spark, path)[0]
    return (
        table.repartition(cores, table.columns[0])
        if n_bytes < cores * _MIN_SPLIT_BYTES
        else table
    )


def sanitize_text(text: str | Column) -> Column:
    """A text column in which null is empty and malformed UTF-8 is U+FFFD."""
    column = col(text) if isinstance(text, str) else text
    return make_valid_utf8(coalesce(column.cast("string"), lit("")))


def text_digest(text: str | Column) -> Column:
    """128 bits that stand for a ``valid_text``."""
    return unhex(sha2(sanitize_text(text), 256).substr(1, 32))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once however often, and in whatever lambda, the body uses it."""
    return transform(F.array(value), body)[0]


def iter_chunks(
    values: pa.Array, max_size: int = CHUNK_BYTES, max_rows: int = CHUNK_ROWS
) -> Iterator[slice]:
    """Cut strings or lists into runs of rows of about ``max_size`` bytes or elements. A row is never cut."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    offsets = lengths_to_offsets(sizes.fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        end = min(
            int(np.searchsorted(offsets, offsets[start] + max_size)),
            start + max_rows,
            len(values),
        )
        yield slice(start, end)
        start = end


def chunked_udf(
    kernel: Callable[..., pa.Array],
    returns: str,
    *columns: Column,
    max_rows: int = CHUNK_ROWS,
) -> Column:
    """Apply ``kernel``, a function of one Arrow array per column, in chunks sized by the first column.

    A task keeps one copy of the kernel for all its chunks. The column is marked non-deterministic
    only to keep Spark from computing it a second time for a filter.
    """
    register_pickle_by_value()

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for rows in iter_chunks(arrays[0], max_rows=max_rows):
                yield kernel(*(array[rows] for array in arrays))
            release_memory()

    apply.__name__ = kernel.__name__
    arguments = F.struct(
        *(column.alias(f"_{place}") for place, column in enumerate(columns))
    )
    return arrow_udf(apply, returns).asNondeterministic()(arguments)


def temp_column_name() -> str:
    """A name for a working column that cannot clash with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(frame: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing columns of the same names."""
    name = temp_column_name()
    frame = frame.withColumn(name, struct)
    return frame.withColumns(
        {field: col(name)[field] for field in frame.schema[name].dataType.names}
    ).drop(name)


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a step's result as Parquet in the shared folder, where it outlives lost executors, and read it back."""
    path = new_output_path(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """A salted join that always shuffles. Spark would broadcast a lookup made by ``explode``, misjudging its size."""
    return salted_join(rows, lookup.hint("merge"), keys, spread_by, how)


def with_lookup_value(
    rows: DataFrame,
    key: Column,
    lookup: DataFrame,
    output: str,
    spread_by: Column,
    n_values: int | None = None,
) -> DataFrame:
    """Add as ``output`` the value, or null, that a table of unique keys and their values has for each row's ``key``.

    The table is broadcast if it was counted at few ``n_values``. Otherwise both sides are shuffled, and the rows of
    one key are split by ``spread_by``. No name of the rows' columns can clash with those used here.
    """
    known = temp_column_name()
    value = temp_column_name()
    salt = temp_column_name()
    lookup = lookup.toDF(known, value)
    matches = key == col(known)
    if n_values is not None and n_values <= BROADCAST_ROWS:
        lookup = broadcast(lookup)
    else:
        lookup = lookup.withColumn(
            salt, explode(sequence(lit(0), lit(NUM_SALTS - 1)))
        ).hint("merge")
        matches &= pmod(F.hash(spread_by), lit(NUM_SALTS)) == col(salt)
    return (
        rows.join(lookup, matches, "left")
        .withColumn(output, col(value))
        .drop(known, value, salt)
    )


def stratified_sample(
    frame: DataFrame, stratum: str, size: int, *identity: str
) -> DataFrame:
    """Up to ``size`` distinct rows for each value of ``stratum``, numbered from 1 in a column ``draw``.

    Rows are drawn by a hash of the ``identity`` columns, so partitioning does not matter. Each stratum
    is thinned to little more than ``size`` rows before it is brought together. There may be any number of strata;
    rows with a null one are never drawn.
    """
    rates = materialize(
        frame.groupBy(stratum).agg(
            ((1.2 * size + 50) / count("*")).alias(temp_column_name())
        )
    )
    lots = frame.withColumn(
        "lot", shiftrightunsigned(xxhash64(*identity), 11) / float(1 << 53)
    )
    rate = temp_column_name()
    rated = with_lookup_value(
        lots, col(stratum), rates, rate, col("lot"), rates.count()
    )
    thinned = (
        rated.filter(col("lot") < col(rate)).drop(rate).dropDuplicates([stratum, "lot"])
    )
    drawn = thinned.withColumn(
        "draw", row_number().over(Window.partitionBy(stratum).orderBy("lot"))
    )
    return drawn.filter(col("draw") <= size).drop("lot")
