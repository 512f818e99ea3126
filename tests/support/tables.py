"""Helpers for writing input tables, loading them in Spark and DuckDB, and comparing results."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from yieldframe import Catalog
from yieldframe.queries import get_all_queries, sql
from yieldframe.sources.tables import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the input table's declared schema. Columns missing from a row are null."""
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {column: ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].items()}
        ),
    )


def write_table(folder: Path, name: str, rows: list[dict]) -> None:
    pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a DataFrame to pandas, where NaN represents null. Assert that the input has no NaN or infinity."""
    table = df.toArrow()
    for name in table.column_names:
        if pa.types.is_floating(table[name].type):
            assert pc.all(
                pc.is_finite(table[name]), min_count=0
            ).as_py(), f"{name} is not finite"
    return table.to_pandas()


class InputTables:
    """A directory of input tables that can be queried from both Spark and DuckDB."""

    def __init__(self, spark, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.catalog = Catalog(spark, folder)
        self._outcomes: dict[str, Future] = {}
        self._columns: dict[str, str] = {}
        self.duck = duckdb.connect()
        for name in SCHEMAS:
            self.duck.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")

    def _run(self, name: str) -> pd.DataFrame:
        df = get_all_queries()[name](self.spark, self.folder)
        self._columns[name] = ", ".join(
            f"{column} {dtype}" for column, dtype in df.dtypes
        )
        return to_pandas(df)

    def run_all_queries(self) -> None:
        """Run all queries eagerly in a thread pool, since a single query leaves most cores idle."""
        with ThreadPoolExecutor(5) as pool:
            self._outcomes = {
                name: pool.submit(self._run, name) for name in get_all_queries()
            }

    def query(self, name: str) -> pd.DataFrame:
        """Return the result of the named library query."""
        return self._outcomes[name].result() if self._outcomes else self._run(name)

    def columns(self, name: str) -> str:
        """Return a query's output schema as a string of column names and types, in order."""
        self.query(name)
        return self._columns[name]

    def stated(self, name: str) -> pd.DataFrame:
        """Run the named table's reference SQL in DuckDB and return the result."""
        return self.duck.sql(sql.build_statement(name)).to_arrow_table().to_pandas()


def assert_tables_equal(
    actual, expected, rtol: float = 1e-7, atol: float = 1e-9
) -> None:
    """Assert that two tables have the same columns and rows, ignoring order."""
    actual, expected = (
        to_pandas(table) if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    expected = pd.DataFrame(expected)
    assert len(actual) == len(expected)
    if expected.empty:
        return
    assert sorted(actual.columns) == sorted(expected.columns)
    float_cols = [name for name in actual if actual[name].dtype.kind == "f"]
    exact_cols = [name for name in actual if name not in float_cols]

    def sort_rows(table: pd.DataFrame) -> pd.DataFrame:
        table = table.reset_index(drop=True).astype(dict.fromkeys(float_cols, float))
        return table.loc[table.round(6).sort_values(exact_cols + float_cols).index]

    actual, expected = sort_rows(actual), sort_rows(expected)
    for name in exact_cols:
        actual_values, expected_values = (
            [None if pd.isna(value) else value for value in table[name]]
            for table in (actual, expected)
        )
        assert actual_values == expected_values, name
    for name in float_cols:
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=rtol, atol=atol, err_msg=name
        )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )
