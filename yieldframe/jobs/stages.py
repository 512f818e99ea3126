"""Run a long job as a sequence of stages so it can resume after an interruption."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Mapping, Sequence
from itertools import dropwhile
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from yieldframe.storage import exists, is_write_complete, list_names, write_marker

log = logging.getLogger(__name__)

# Progress is tracked with empty marker files, which cannot be partially written.
RUNS_FOLDER = "_runs"


class Stage(NamedTuple):
    """A pipeline step that overwrites its output tables and reads only job inputs or upstream stage outputs."""

    name: str
    outputs: Sequence[str]
    run: Callable[[], object]


def _resolve_run_folder(
    spark: SparkSession, folder: str, settings: Mapping[str, object], last_stage: str
) -> str:
    """Return the folder for this run's stage markers: the latest run's folder when resuming, otherwise a new one."""
    settings_digest = hashlib.sha256(repr(dict(settings)).encode()).hexdigest()[:16]
    runs_folder = f"{folder}/{RUNS_FOLDER}"
    latest_run = max(list_names(spark, runs_folder), default="0-")
    run_number, _, latest_digest = latest_run.partition("-")
    if latest_digest == settings_digest and not exists(
        spark, f"{runs_folder}/{latest_run}/{last_stage}"
    ):
        return f"{runs_folder}/{latest_run}"
    return f"{runs_folder}/{int(run_number) + 1:06d}-{settings_digest}"


def run_stages(
    spark: SparkSession,
    folder: str,
    settings: Mapping[str, object],
    stages: Sequence[Stage],
) -> dict[str, Any]:
    """Run stages in order and return the results of those that ran, keyed by name. The last stage always runs.

    If the previous run in ``folder`` had the same ``settings`` and was interrupted, this run resumes at its
    first incomplete stage. A stage is complete once its marker exists and all its output tables are fully written.
    If the previous run completed or the settings changed, every stage runs again.
    """
    run_folder = _resolve_run_folder(spark, folder, settings, stages[-1].name)
    write_marker(spark, f"{run_folder}/_started")

    def is_complete(stage: Stage) -> bool:
        return exists(spark, f"{run_folder}/{stage.name}") and all(
            is_write_complete(spark, path) for path in stage.outputs
        )

    results = {}
    for stage in dropwhile(is_complete, stages):
        log.info("Running stage %s", stage.name)
        results[stage.name] = stage.run()
        write_marker(spark, f"{run_folder}/{stage.name}")
    return results
