"""Farm panel jobs: export the panel, merge uploads into it, and persist models and predictions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, inline

from yieldframe.functions.expressions import (
    sql_array,
    with_columns,
    sql_column_list,
    to_aliased_columns,
    quoted,
)
from yieldframe.operators.ordering import with_global_position
from yieldframe.operators.regression import (
    Model,
    fit_histories,
    fit_pooled,
    score,
    training_rows,
)
from yieldframe.plans.farms import FARM_KEYS, FARM_YEAR_KEYS
from yieldframe.plans.models import BASELINE
from yieldframe.session import run_concurrently
from yieldframe.sources.keyed_table import KeyedTable, id_range_partition_sql
from yieldframe.sources.panel_csv import get_rejected_uploads, parse_upload_rows
from yieldframe.sources.sinks import write_parquet, write_sorted_csv
from yieldframe.sources.tables import PANEL_MEASURES
from yieldframe.storage import materialize

# The latest upload takes precedence. Within a file, the first record for each year is kept.
_UPLOAD_ORDER = ("received_at", "upload_id", "precedence")
_METADATA_COLUMNS = ("received_at", "precedence")
_STORED_COLUMNS = (
    *FARM_YEAR_KEYS,
    "action",
    "upload_id",
    "county_id",
    "state",
    *PANEL_MEASURES,
    *_METADATA_COLUMNS,
)
_FARM_PARTITIONING = id_range_partition_sql("farm_id", 100_000)
_UPLOAD_PARTITIONING = id_range_partition_sql("upload_id", 1 << 20)


def open_panel_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the panel table that :func:`merge_uploads` maintains in ``folder``."""
    return KeyedTable(spark, f"{folder}/panel", FARM_YEAR_KEYS, _FARM_PARTITIONING)


def open_model_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the model table that :func:`refresh_models` maintains in ``folder``."""
    return KeyedTable(
        spark,
        f"{folder}/models",
        FARM_KEYS,
        _FARM_PARTITIONING,
        present="n_obs IS NOT NULL",
    )


def _open_pending_farms_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table of farms with uploads merged since their models were last checked against the panel."""
    return KeyedTable(
        spark, f"{folder}/unchecked", FARM_KEYS, _FARM_PARTITIONING, present="unchecked"
    )


def _initialize_panel(initial_panel: DataFrame, folder: str) -> None:
    """Create the panel table in ``folder`` from ``initial_panel`` if it does not exist."""
    table = open_panel_table(initial_panel.sparkSession, folder)
    if not table.exists():
        defaults = {
            "upload_id": "bigint(NULL)",
            "received_at": "CAST(NULL AS TIMESTAMP_NTZ)",
            "precedence": "0",
        }
        table.upsert(
            with_columns(initial_panel, action="'kept'", **defaults).selectExpr(
                *_STORED_COLUMNS
            )
        )


def export_sorted(panel: DataFrame, path: str) -> DataFrame:
    """Export a cleaned panel as CSV files with headers, globally sorted by state, farm and year in filename order.

    Returns the exported data read back from ``path``, with each row's global ``position``.
    """
    sort_columns = [asc_nulls_last("state"), *FARM_YEAR_KEYS]
    rows = panel.selectExpr("state", *FARM_YEAR_KEYS, *PANEL_MEASURES)
    return with_global_position(
        write_sorted_csv(rows, path, sort_columns), sort_columns
    )


def merge_uploads(
    initial_panel: DataFrame, uploads: DataFrame, folder: str
) -> DataFrame:
    """Upsert uploaded records into the panel table in ``folder`` and return the merged panel.

    The table is created from ``initial_panel`` if it does not exist. Each row records its action ('kept',
    'updated' or 'inserted') and source upload. The merge is idempotent and independent of upload batching
    and order. Rejected files and records without a year are written to ``quarantine``.
    """
    table = open_panel_table(initial_panel.sparkSession, folder)
    file_quarantine = KeyedTable(
        initial_panel.sparkSession,
        f"{folder}/quarantine/files",
        ["upload_id"],
        _UPLOAD_PARTITIONING,
    )
    record_quarantine = KeyedTable(
        initial_panel.sparkSession,
        f"{folder}/quarantine/records",
        ["upload_id", "row_no"],
        _UPLOAD_PARTITIONING,
    )

    records, *_ = run_concurrently(
        table.spark,
        lambda: materialize(parse_upload_rows(uploads)),
        lambda: file_quarantine.upsert(get_rejected_uploads(uploads)),
        lambda: _initialize_panel(initial_panel, folder),
        lambda: _open_pending_farms_table(table.spark, folder).upsert(
            uploads.selectExpr(*FARM_KEYS, "true AS unchecked").distinct()
        ),
    )
    changes = with_columns(
        table.newer(
            with_columns(records.filter("year IS NOT NULL"), precedence="-row_no"),
            _UPLOAD_ORDER,
        ),
        action="if(stored.action IS NULL OR stored.action = 'inserted', 'inserted', 'updated')",
        county_id="stored.county_id",
    )
    run_concurrently(
        table.spark,
        lambda: table.upsert(changes.selectExpr(*_STORED_COLUMNS)),
        lambda: record_quarantine.upsert(records.filter("year IS NULL")),
    )
    return table.read().drop(*_METADATA_COLUMNS)


def refresh_models(
    initial_panel: DataFrame, uploads: DataFrame, folder: str, model: Model = BASELINE
) -> DataFrame:
    """Merge uploads into the panel in ``folder`` and refit the farms whose training data changed.

    Each model is stored with a digest of its training rows, which is recomputed only for farms with uploads.
    Those farms are marked as pending before the merge and cleared after the refit, so the next run completes
    an interrupted one regardless of which uploads it receives.

    Returns a report on all models, with a ``status`` of 'added', 'dropped', 'refitted' or 'unchanged' per farm.
    """
    panel_table = open_panel_table(initial_panel.sparkSession, folder)
    model_table = open_model_table(initial_panel.sparkSession, folder)
    training_columns = ("year", model.target, *model.terms)
    # Adding zero normalizes -0.0 to 0.0, so both hash to the same digest.
    row_sql = sql_array(f"{quoted(name)} + 0D" for name in training_columns)
    digest_agg = {"digest": f"sha2(to_json(sort_array(collect_list({row_sql}))), 256)"}

    def partition_training_rows(rows: DataFrame) -> DataFrame:
        """Repartition training rows (one per farm and year) by farm, as they are smaller to shuffle than collected lists."""
        return training_rows(rows, model).repartition(*FARM_KEYS)

    def fit_farm_models(training_data: DataFrame) -> DataFrame:
        """Fit a model per farm. Training rows are complete and have a column per term, so no other columns are required."""
        projected_model = replace(
            model, terms={name: name for name in model.terms}, requires=()
        )
        return fit_histories(
            training_data, FARM_KEYS, [projected_model], carry=digest_agg
        )

    if not model_table.exists():
        _initialize_panel(initial_panel, folder)
        model_table.upsert(fit_farm_models(partition_training_rows(panel_table.read())))
    old_models = model_table.read().selectExpr(
        *FARM_KEYS, *(f"{name} AS old_{name}" for name in ("digest", "n_obs", "rmse"))
    )
    merge_uploads(initial_panel, uploads, folder)

    pending_table = _open_pending_farms_table(initial_panel.sparkSession, folder)
    pending_farms = materialize(pending_table.read().select(*FARM_KEYS))
    # Collect each farm's training rows with its digest so the refit does not have to rescan the panel.
    aggregations = to_aliased_columns(
        **digest_agg,
        training=f"collect_list(struct({sql_column_list(dict.fromkeys(training_columns))}))",
    )
    digests = (
        partition_training_rows(panel_table.read(among=pending_farms))
        .groupBy(*FARM_KEYS)
        .agg(*aggregations)
    )
    digest_comparison = digests.join(
        model_table.read(among=pending_farms).selectExpr(
            *FARM_KEYS, "digest AS old_digest"
        ),
        list(FARM_KEYS),
        "full",
    )
    changed_farms = materialize(
        digest_comparison.filter("digest IS DISTINCT FROM old_digest").select(
            *FARM_KEYS, "training"
        )
    )
    if not changed_farms.isEmpty():
        refitted_models = fit_farm_models(
            changed_farms.select(*FARM_KEYS, inline("training"))
        )
        model_table.upsert(
            changed_farms.select(*FARM_KEYS).join(
                refitted_models, list(FARM_KEYS), "left"
            )
        )
    pending_table.upsert(with_columns(pending_farms, unchecked="false"))

    status_sql = """
        CASE WHEN old_digest IS NULL THEN 'added'
             WHEN digest IS NULL THEN 'dropped'
             WHEN digest = old_digest THEN 'unchanged'
             ELSE 'refitted'
        END AS status"""
    model_comparison = old_models.join(model_table.read(), list(FARM_KEYS), "full")
    return model_comparison.selectExpr(
        *FARM_KEYS, status_sql, "old_n_obs", "old_rmse", "n_obs", "rmse", "coef.*"
    )


def fit_and_write_models(
    panel: DataFrame,
    path: str,
    keys: Sequence[str] = FARM_KEYS,
    model: Model = BASELINE,
) -> DataFrame:
    """Fit ``model`` to each group of a cleaned panel, overwrite the model table at ``path`` and return it.

    Groups coarser than a farm, such as counties or states, pool the rows of all their farms.
    """
    if set(FARM_KEYS) <= set(keys):
        return write_parquet(
            fit_histories(panel.filter(model.years.condition), keys, [model]), path
        )
    return write_parquet(fit_pooled(panel, keys, model), path)


def write_predictions(
    panel: DataFrame,
    models_path: str,
    path: str,
    keys: Sequence[str] = FARM_KEYS,
    model: Model = BASELINE,
) -> DataFrame:
    """Score every panel row with the stored models, without refitting, and overwrite the table at ``path``."""
    fitted_models = panel.sparkSession.read.parquet(models_path)
    scored = score(
        panel,
        fitted_models,
        keys,
        model,
        spread_by=None if "farm_id" in keys else "farm_id",
    )
    columns = [
        *FARM_YEAR_KEYS,
        "predicted",
        f"{quoted(model.target)} AS actual",
        f"{model.in_training} AS in_training",
    ]
    return write_parquet(scored.selectExpr(*columns), path)
