"""Schemas and batch and streaming readers for the input tables.

Each table is stored in the input folder as ``<name>.parquet``, either a single file or a folder of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yieldframe.operators.checks import require_columns

# Measure columns of a feature panel, in storage order.
PANEL_MEASURES = (
    "yield_bu_acre",
    "trend",
    "jun_shortfall",
    "temp_ja",
    "prec_ja",
    "prec_ja_sq",
    "dummy_2003",
    "acres_harvested",
    "harvest_ha",
)

# Fields that identify the series of a survey estimate.
SERIES_FIELDS = (
    "source_desc",
    "sector_desc",
    "group_desc",
    "commodity_desc",
    "statisticcat_desc",
    "agg_level_desc",
)

SCHEMAS = {
    "state_codes": {"state": "string", "state_code": "bigint"},
    "counties": {
        "county_id": "bigint",
        "county_name": "string",
        "state": "string",
        "district_id": "bigint",
    },
    "climate_lines": {
        "line_id": "bigint",
        "element": "string",
        "county_id": "bigint",
        "released_at": "timestamp_ntz",
        "line": "string",
    },
    "survey_pages": {
        "page_id": "bigint",
        "request_id": "bigint",
        "page_no": "int",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
    "survey_records": {
        "record_id": "bigint",
        **dict.fromkeys(SERIES_FIELDS, "string"),
        "state_alpha": "string",
        "county_id": "bigint",
        "year": "int",
        "reference_period_desc": "string",
        "unit_desc": "string",
        "value": "string",
        "week_ending": "date",
        "load_time": "timestamp_ntz",
    },
    "farm_panel": {
        "row_id": "bigint",
        "farm_id": "bigint",
        "county_id": "bigint",
        "state": "string",
        "year": "int",
        **dict.fromkeys(PANEL_MEASURES, "double"),
    },
    "panel_uploads": {
        "upload_id": "bigint",
        "farm_id": "bigint",
        "received_at": "timestamp_ntz",
        "body": "string",
    },
}

# ID column of each raw text table. Parsing these tables is much more expensive than reading them.
RAW_TEXT_ID_COLUMNS = {
    "climate_lines": "line_id",
    "survey_pages": "page_id",
    "panel_uploads": "upload_id",
}


def to_ddl(column_types: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())


def _repartition_if_few_splits(
    df: DataFrame, table_name: str, n_splits: int
) -> DataFrame:
    """Repartition a raw table across all cores if it has too few input splits. Large tables are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, RAW_TEXT_ID_COLUMNS[table_name])
        if 0 < n_splits <= parallelism / 2
        else df
    )


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an input table and cast it to its declared schema. Raise an error listing any missing columns."""
    schema = SCHEMAS[table_name]
    df = spark.read.parquet(f"{folder}/{table_name}.parquet")
    require_columns(df, schema, table_name)
    if df.dtypes != list(schema.items()):
        df = df.selectExpr(
            *(
                f"CAST({column} AS {dtype}) AS {column}"
                for column, dtype in schema.items()
            )
        )
    return (
        _repartition_if_few_splits(df, table_name, df.rdd.getNumPartitions())
        if table_name in RAW_TEXT_ID_COLUMNS
        else df
    )


def read_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a file stream.

    A backlog is processed in micro-batches of about 1 GiB per core, or of ``files_per_batch`` files if given.
    """
    schema = to_ddl(SCHEMAS[table_name])
    parallelism = spark.sparkContext.defaultParallelism
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": parallelism << 30}
    )
    # The default maxFileAge skips files more than a week older than the newest file seen.
    reader = spark.readStream.schema(schema).options(**rate_limit, maxFileAge="36500d")
    # The file source rejects a path to a single file but accepts a glob that matches it.
    stream_df = reader.parquet(f"{folder}/{{{table_name}.parquet}}")
    if table_name not in RAW_TEXT_ID_COLUMNS:
        return stream_df
    return _repartition_if_few_splits(
        stream_df,
        table_name,
        spark.read.schema(schema)
        .parquet(f"{folder}/{table_name}.parquet")
        .rdd.getNumPartitions(),
    )
