"""Spark session configuration and helpers for these jobs. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A survey response can reach 1 MB, and each column of a batch must stay under 2 GB.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
_MAX_COMPILED_METHOD_BYTES = 8000


def get_session(
    cores: int | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session on the cluster specified by ``spark-submit``, or in local mode if ``cores`` is given."""
    settings = dict(DEFAULT_SPARK_CONFIG)
    if cores is not None:
        settings |= {
            "spark.master": f"local[{cores}]",
            "spark.sql.shuffle.partitions": str(cores),
            # Survey extracts are highly compressed, so even a file of a few megabytes is worth splitting.
            "spark.sql.files.openCostInBytes": str(1 << 20),
            "spark.ui.showConsoleProgress": "false",
        }
    return (
        SparkSession.builder.appName("yieldframe")
        .config(map=settings | dict(config or {}))
        .getOrCreate()
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def wide_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower the codegen method size limit to speed up actions that compute dozens of columns.

    Whole-stage codegen fuses a stage into one method, and the JVM does not JIT-compile methods over 8,000 bytes.
    In this context, such a stage falls back to many short methods. Results are unaffected, and the previous
    setting is restored on exit.
    """
    previous_limit = int(spark.conf.get(METHOD_LIMIT_SETTING))
    # When contexts overlap (e.g. across threads), only one that lowered the limit may restore it.
    if previous_limit <= _MAX_COMPILED_METHOD_BYTES:
        yield
        return
    spark.conf.set(METHOD_LIMIT_SETTING, _MAX_COMPILED_METHOD_BYTES)
    try:
        yield
    finally:
        spark.conf.set(METHOD_LIMIT_SETTING, previous_limit)
