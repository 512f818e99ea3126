"""Train and save the county tree model, and generate forecasts from the saved model."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from yieldframe.catalog import Catalog
from yieldframe.operators.trees import Boosting, TreeModel
from yieldframe.plans.nonlinear import (
    COUNTY_YEAR_KEYS,
    FEATURE_TO_INPUT,
    SUMMER_INPUTS,
    build_county_examples,
    compute_feature_importance,
    compute_partial_dependence,
    compute_tree_forecasts,
)
from yieldframe.session import wide_rows
from yieldframe.settings import TRAINING_YEARS, Years
from yieldframe.sources.sinks import write_parquet
from yieldframe.storage import materialize

log = logging.getLogger(__name__)


class TreeReport(NamedTuple):
    """Forecasts for the post-training years and the model's feature importance."""

    forecasts: DataFrame
    importance: DataFrame


def _build_examples(catalog: Catalog, training_years: Years) -> DataFrame:
    return build_county_examples(
        catalog.county_detrended,
        catalog.county_monthly,
        catalog.county_features,
        training_years,
    )


def train_county_trees(
    catalog: Catalog,
    output_dir: str,
    training_years: Years = TRAINING_YEARS,
    boosting: Boosting = Boosting(),
) -> TreeReport:
    """Train and save a new ``model`` version, and overwrite ``forecasts`` and ``importance``, under ``output_dir``.

    If there is no training data, no model is saved and both tables are empty.
    """
    with wide_rows(catalog.spark):
        examples_df = materialize(_build_examples(catalog, training_years))
    model = TreeModel.train(
        examples_df.filter(training_years.condition),
        COUNTY_YEAR_KEYS,
        list(FEATURE_TO_INPUT),
        "deviation",
        boosting,
    )
    if model:
        model = model.save(catalog.spark, f"{output_dir}/model")
    else:
        log.warning(
            "No county has both weather and a yield trend in %s", training_years
        )
    return TreeReport(
        write_parquet(
            compute_tree_forecasts(
                model, examples_df.filter(f"year > {training_years.last:d}")
            ),
            f"{output_dir}/forecasts",
        ),
        write_parquet(
            compute_feature_importance(catalog.spark, model).coalesce(1),
            f"{output_dir}/importance",
        ),
    )


def score_county_trees(
    catalog: Catalog, model_dir: str, training_years: Years = TRAINING_YEARS
) -> DataFrame:
    """Forecast the years after ``training_years`` with the latest model saved under ``model_dir``."""
    scoring_df = _build_examples(catalog, training_years).filter(
        f"year > {training_years.last:d}"
    )
    return compute_tree_forecasts(
        TreeModel.load(catalog.spark, f"{model_dir}/model"), scoring_df
    )


def explain_county_trees(
    catalog: Catalog,
    model_dir: str | None = None,
    training_years: Years = TRAINING_YEARS,
    inputs: Sequence[str] = SUMMER_INPUTS,
) -> DataFrame:
    """Compute partial dependence on each input over the training years.

    Uses the latest model saved under ``model_dir``, or trains a new one if no directory is given.
    """
    with wide_rows(catalog.spark):
        examples_df = materialize(
            _build_examples(catalog, training_years).filter(training_years.condition)
        )
    if model_dir:
        model = TreeModel.load(catalog.spark, f"{model_dir}/model")
    else:
        model = TreeModel.train(
            examples_df, COUNTY_YEAR_KEYS, list(FEATURE_TO_INPUT), "deviation"
        )
    with wide_rows(catalog.spark):
        return materialize(compute_partial_dependence(model, examples_df, inputs))
