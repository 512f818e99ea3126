"""National and regional yield forecasts from a model frame, and the combined results table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from yieldframe.functions.expressions import with_columns, exact, literal
from yieldframe.operators.regression import (
    Model,
    fit_histories,
    prediction_sql,
    with_terms,
)
from yieldframe.operators.reshape import union_tables, to_long
from yieldframe.operators.scenarios import fit_scenario, scenario_breakdown
from yieldframe.operators.validation import backtest, forecast_year, rolling_backtest
from yieldframe.plans.models import (
    AUGMENTED,
    BASELINE,
    BENCHMARK_YIELD,
    NATIONAL_B,
    NATIONAL_BP,
    NATIONAL_MODELS,
    get_average_season_assumptions,
    build_national_models,
    alias_outcome_columns,
)
from yieldframe.settings import (
    MIN_PLANNING_SEASONS,
    MIN_SEASONS,
    NATION,
    ROLLING_YEARS,
    TARGET_YEAR,
    TRAINING_YEARS,
    Years,
)

METRIC_COLUMNS = ("n_obs", "r2", "r2_adj", "rmse")

_IS_NATION = f"state = '{NATION}'"
_HAS_MIN_SEASONS = f"model != '{NATIONAL_BP.name}' OR n_obs >= {MIN_SEASONS}"


def fit_national_models(model_frame: DataFrame) -> DataFrame:
    """Fit the three national models and return their model table, including the details needed for inference."""
    return fit_histories(
        model_frame.filter(_IS_NATION), ["state"], NATIONAL_MODELS, details=True
    ).filter(_HAS_MIN_SEASONS)


def compute_national_forecasts(
    model_frame: DataFrame,
    year: int = TARGET_YEAR,
    training_years: Years = TRAINING_YEARS,
) -> DataFrame:
    """Return each national model's first training year, fit metrics, forecast and ``has_target_row`` flag.

    The model with ratings requires five seasons. It only measures the contribution of ratings, so its forecast is null.
    """
    models = build_national_models(training_years)
    first_year_entries = (
        f"{literal(model.name)}, min(year) FILTER (WHERE {model.in_training})"
        for model in models
    )
    first_year_agg = {"starts": f"map({', '.join(first_year_entries)})"}
    fits = forecast_year(
        model_frame.filter(_IS_NATION), ["state"], models, year, carry=first_year_agg
    )
    return fits.filter(_HAS_MIN_SEASONS).selectExpr(
        "model",
        "starts[model] AS first_year",
        *METRIC_COLUMNS,
        f"CASE WHEN model != '{NATIONAL_BP.name}' THEN forecast END AS forecast_{year:d}",
        "has_target_row",
    )


def forecast_national_scenario(
    model_frame: DataFrame, benchmark: float = BENCHMARK_YIELD, years_ahead: int = 0
) -> DataFrame:
    """Return the national average-season forecast broken down by term, with its ``error`` against a benchmark."""
    scenario = fit_scenario(
        model_frame.filter(_IS_NATION),
        ["state"],
        NATIONAL_B,
        get_average_season_assumptions(years_ahead),
    )
    return with_columns(
        scenario_breakdown(scenario, []), error=f"forecast - {exact(benchmark)}"
    )


def score_published_yield(features: DataFrame, model: Model = NATIONAL_B) -> DataFrame:
    """Fit the published yield for each weighting scheme in ``build_national_features`` output, and score every year.

    A weighting scheme with no training rows keeps its years, with ``n_obs`` 0 and a null prediction.
    """
    keys = ["method", "weight_column"]
    fits = fit_histories(features, keys, [model]).select(*keys, "n_obs", "coef")
    scored = with_columns(
        with_terms(features, model).join(fits, keys, "left"),
        predicted=prediction_sql(model.terms),
    )
    input_columns = ["weight_total", "jun_shortfall", "temp_ja", "prec_ja"]
    outcome_columns = [
        f"{model.target} AS actual",
        "predicted",
        f"predicted - {model.target} AS error",
    ]
    return scored.selectExpr(
        *keys, "year", *input_columns, "coalesce(n_obs, 0) AS n_obs", *outcome_columns
    )


def _run_backtests(
    model_frame: DataFrame, year: int, training_years: Years
) -> DataFrame:
    return backtest(
        model_frame,
        ["state"],
        [replace(model, years=training_years) for model in (BASELINE, AUGMENTED)],
        year,
    )


def backtest_states_and_nation(
    model_frame: DataFrame,
    year: int = TARGET_YEAR,
    training_years: Years = TRAINING_YEARS,
) -> DataFrame:
    """Backtest the baseline and augmented models for each state and 'US'. The 'US' augmented model requires five seasons."""
    has_too_few_seasons = (
        f"{_IS_NATION} AND model = '{AUGMENTED.name}' AND n_obs < {MIN_SEASONS}"
    )
    fits = _run_backtests(model_frame, year, training_years).filter(
        f"NOT ({has_too_few_seasons})"
    )
    return fits.select(
        "state", "model", "n_obs", "r2", "rmse", "actual", "forecast", "error"
    )


def backtest_states(
    model_frame: DataFrame,
    year: int = TARGET_YEAR,
    training_years: Years = TRAINING_YEARS,
) -> DataFrame:
    """Return fit metrics, a single-year backtest and the ``coef`` struct for each state's 'baseline' and 'augmented' model."""
    fits = _run_backtests(model_frame.filter(f"NOT {_IS_NATION}"), year, training_years)
    return fits.selectExpr(
        "state", "model", *METRIC_COLUMNS, *alias_outcome_columns(year), "coef"
    )


def run_rolling_state_backtests(
    model_frame: DataFrame, target_years: Years = ROLLING_YEARS
) -> DataFrame:
    """Backtest both models for each state on every target year, training only on earlier years."""
    state_rows = model_frame.filter(f"NOT {_IS_NATION}")
    return union_tables(
        [
            with_columns(
                rolling_backtest(
                    state_rows, ["state"], model, target_years, MIN_PLANNING_SEASONS
                ),
                model=literal(model.name),
            )
            for model in (BASELINE, AUGMENTED)
        ]
    )


def union_model_results(
    national_results: DataFrame, state_results: DataFrame
) -> DataFrame:
    """Union national metrics, state backtests and state coefficients into one sparse table, tagged by ``source``."""
    outcome_columns = [
        name
        for name in state_results.columns
        if name not in ("state", "model", "coef", *METRIC_COLUMNS)
    ]
    is_augmented = f"model = '{AUGMENTED.name}'"
    suffix = f"if({is_augmented}, 'aug', model)"
    combined = union_tables(
        [
            to_long(
                with_columns(national_results, source="model"),
                ["source"],
                METRIC_COLUMNS,
                "metric",
                "value",
            ),
            state_results.selectExpr(
                f"concat('state_results_', {suffix}) AS source",
                "state",
                "double(n_obs) AS n_obs",
                "r2",
                f"CASE WHEN {is_augmented} THEN r2_adj END AS r2_adj",
                f"CASE WHEN {is_augmented} THEN rmse END AS rmse",
                *outcome_columns,
            ),
            state_results.selectExpr(
                f"concat('state_coefs_', {suffix}) AS source", "state", "coef.*"
            ),
        ]
    )
    return combined.selectExpr("source", "state", "* EXCEPT (source, state)")


def compare_state_models(results: DataFrame, year: int = TARGET_YEAR) -> DataFrame:
    """Join each state's baseline and augmented backtests from :func:`union_model_results` into one row."""

    def select_model_results(
        source: str, prefix: str, *extra_columns: str
    ) -> DataFrame:
        metric_columns = {
            "r2": "r2",
            "forecast": f"y{year:d}_forecast",
            "error": f"y{year:d}_error",
        }
        aliased_columns = (
            f"{column} AS {prefix}_{name}" for name, column in metric_columns.items()
        )
        return results.filter(f"source = '{source}'").selectExpr(
            "state", *extra_columns, *aliased_columns
        )

    baseline = select_model_results(
        "state_results_baseline", "baseline", f"y{year:d}_actual AS actual"
    )
    return baseline.join(
        select_model_results("state_results_aug", "augmented"), "state", "left"
    )
