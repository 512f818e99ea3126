"""Jobs that fit the national and state models from a stored panel and report the results."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from yieldframe.operators.lines import line_points, observed_points, rank_features
from yieldframe.plans import forecasts, panels
from yieldframe.plans.conditions import CONDITION_FEATURES
from yieldframe.plans.models import NATIONAL_MODELS
from yieldframe.session import run_concurrently
from yieldframe.settings import (
    MIN_SEASONS,
    NATION,
    STATES,
    TARGET_YEAR,
    TRAINING_YEARS,
    Years,
)
from yieldframe.sources.panel_csv import read_state_panel
from yieldframe.sources.sinks import write_parquet, write_report
from yieldframe.storage import materialize

log = logging.getLogger(__name__)


def _warn_or_raise(messages: Sequence[str], strict: bool) -> None:
    if messages and strict:
        raise ValueError("; ".join(messages))
    for message in messages:
        log.warning(message)


def load_model_frame(
    panel_path: str, features: DataFrame, states: Sequence[str] = STATES
) -> DataFrame:
    """Load the stored panel, join the condition features and recompute its 'US' rows."""
    panel = read_state_panel(features.sparkSession, panel_path)
    return panels.model_frame(materialize(panels.rated_states(panel, features, states)))


def compute_validated_national_forecasts(
    model_frame: DataFrame,
    year: int = TARGET_YEAR,
    strict: bool = False,
    training: Years = TRAINING_YEARS,
) -> DataFrame:
    """Compute the national forecasts.

    A missing target row or insufficient training data logs a warning, or raises ``ValueError`` if ``strict``.
    """
    national_forecasts = materialize(
        forecasts.compute_national_forecasts(model_frame, year, training)
    )
    has_target_row = dict(
        national_forecasts.select("model", "has_target_row").collect()
    )
    unfitted_models = [
        model.name for model in NATIONAL_MODELS if model.name not in has_target_row
    ]
    messages = [f"Too few complete years to fit {name}" for name in unfitted_models]
    if not all(has_target_row.values()):
        messages.append(f"No {NATION} row for {year} to forecast from")
    _warn_or_raise(messages, strict)
    return national_forecasts.drop("has_target_row")


def write_model_report(
    panel_path: str,
    features: DataFrame,
    results_path: str,
    states: Sequence[str] = STATES,
    year: int = TARGET_YEAR,
    strict: bool = False,
    training: Years = TRAINING_YEARS,
    backtests_path: str | None = None,
) -> DataFrame:
    """Fit three national models and two models per state, write all results to a single CSV and return them.

    If ``backtests_path`` is set, both models' forecasts for the states and 'US' are also written there as Parquet.
    """
    model_frame = load_model_frame(panel_path, features, states)

    def write_backtests() -> None:
        if backtests_path:
            write_parquet(
                forecasts.backtest_states_and_nation(model_frame, year, training),
                backtests_path,
            )

    national_results, state_results, _ = run_concurrently(
        features.sparkSession,
        lambda: compute_validated_national_forecasts(
            model_frame, year, strict, training
        ),
        # Materialize because the report reads these fits twice. It also runs them concurrently with the national fits.
        lambda: materialize(forecasts.backtest_states(model_frame, year, training)),
        write_backtests,
    )
    return write_report(
        forecasts.union_model_results(national_results, state_results),
        results_path,
        ["source", "state", "metric"],
    )


def load_screening_frame(panel_path: str, features: DataFrame) -> DataFrame:
    """Load the stored panel and return national yield and condition features per year."""
    return panels.build_screening_frame(
        read_state_panel(features.sparkSession, panel_path), features
    )


def screen_condition_features(
    screening_frame: DataFrame, strict: bool = False
) -> DataFrame:
    """Rank the condition features by their univariate fit to national yield.

    A feature excluded for having too few values logs a warning, or raises ``ValueError`` if ``strict``.
    """
    ranking = materialize(
        rank_features(
            screening_frame, [], list(CONDITION_FEATURES), "yield_bu_acre", MIN_SEASONS
        )
    )
    ranked_features = {row.feature for row in ranking.select("feature").collect()}
    _warn_or_raise(
        [
            f"Left out {name}: it has under {MIN_SEASONS} values"
            for name in CONDITION_FEATURES
            if name not in ranked_features
        ],
        strict,
    )
    return ranking


class PlotData(NamedTuple):
    """Fitted lines and observed points for scatter plots of yield against each feature."""

    lines: DataFrame
    points: DataFrame


def write_plot_data(screening_frame: DataFrame, folder: str) -> PlotData:
    """Write a screening frame's ``lines`` and ``points``, both raw and centred, to one CSV each and return them."""
    plot_args = (
        materialize(screening_frame),
        [],
        list(CONDITION_FEATURES),
        "yield_bu_acre",
        MIN_SEASONS,
    )

    def write_plot_table(name: str, table: DataFrame) -> DataFrame:
        renamed = table.withColumnsRenamed(
            {"observed": "yield_bu_acre", "fitted": "fitted_yield"}
        )
        return write_report(renamed, f"{folder}/{name}", ["feature", "variant", "x"])

    lines, points = run_concurrently(
        screening_frame.sparkSession,
        lambda: write_plot_table("lines", line_points(*plot_args)),
        lambda: write_plot_table("points", observed_points(*plot_args)),
    )
    return PlotData(lines, points)
