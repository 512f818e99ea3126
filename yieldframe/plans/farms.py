"""Farm panel cleaning and per-farm model outputs.

:func:`deduplicate_seasons` returns one row per farm and year. Downstream steps rely on this to
bound the work per farm, regardless of how many duplicate rows were submitted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame

from yieldframe.functions.expressions import (
    with_columns,
    with_columns_no_pushdown,
    sql_generate_rows,
    literal,
    to_aliased_columns,
    quoted,
)
from yieldframe.functions.text import finite_or_null, state_key
from yieldframe.operators.checks import numeric_columns, require_columns
from yieldframe.operators.dedup import merge_duplicate_rows, get_first_rows
from yieldframe.operators.joins import salted_join
from yieldframe.operators.regression import (
    Model,
    fit_histories,
    prediction_sql,
    training_rows,
    with_terms,
)
from yieldframe.operators.rollup import append_rollup, rollup_levels
from yieldframe.operators.scenarios import fit_scenario
from yieldframe.operators.validation import backtest, forecast_year
from yieldframe.plans.models import BASELINE, TERM_SETS, get_average_season_assumptions
from yieldframe.plans.panels import WEIGHT_COLUMN
from yieldframe.settings import (
    MIN_PLANNING_SEASONS,
    MIN_SEASONS,
    NATION,
    TARGET_YEAR,
    TREND_BASE_YEAR,
)
from yieldframe.sources.tables import SCHEMAS

FARM_KEYS = ("farm_id",)
FARM_YEAR_KEYS = ("farm_id", "year")
ID_COLUMNS = ("farm_id", "year", "row_id", "county_id")


def get_measure_columns(panel: DataFrame) -> list[str]:
    """Return the numeric columns of a farm panel, excluding ID columns."""
    return numeric_columns(panel, excluding=ID_COLUMNS)


def _normalise_panel(panel: DataFrame) -> DataFrame:
    return with_columns(
        panel,
        state=state_key("state"),
        **{name: finite_or_null(quoted(name)) for name in get_measure_columns(panel)},
    )


def _deduplicate_and_normalise(panel: DataFrame) -> DataFrame:
    require_columns(panel, SCHEMAS["farm_panel"], "The farm panel")
    return _normalise_panel(get_first_rows(panel, FARM_YEAR_KEYS, ["row_id"]))


def deduplicate_seasons(panel: DataFrame) -> DataFrame:
    """Keep the first row per farm and year in file order, normalising the state and replacing NaN with null."""
    return (
        _deduplicate_and_normalise(panel)
        .filter("year IS NOT NULL")
        .selectExpr(*ID_COLUMNS, f"* EXCEPT ({', '.join(ID_COLUMNS)})")
    )


def merge_duplicate_seasons(panel: DataFrame) -> DataFrame:
    """Merge the rows of each farm and year, averaging measures and keeping the first non-null county and state."""
    require_columns(panel, SCHEMAS["farm_panel"], "The farm panel")
    normalised = _normalise_panel(panel.filter("year IS NOT NULL"))
    return merge_duplicate_rows(
        normalised, FARM_YEAR_KEYS, "row_id", labels=["county_id", "state"]
    )


def with_county_rows(seasons: DataFrame, weight: str = WEIGHT_COLUMN) -> DataFrame:
    """Append an area-weighted rollup row per county and year to the farm rows, distinguished by ``level``."""
    farms = seasons.selectExpr(
        "'farm' AS level",
        "county_id",
        *FARM_YEAR_KEYS,
        *map(quoted, get_measure_columns(seasons)),
    )
    return append_rollup(
        farms,
        ["county_id", "year"],
        weight,
        {"level": "county"},
        ["acres_harvested"],
        ignore=FARM_KEYS,
    )


def with_condition_features(
    seasons: DataFrame, county_features: DataFrame, how: str = "left"
) -> DataFrame:
    """Join condition features on county and year. The join is salted to handle skew from counties with many farms."""
    return salted_join(
        seasons, county_features, ["county_id", "year"], spread_by="farm_id", how=how
    )


def check_eligibility(
    panel: DataFrame, model: Model = BASELINE, year: int = TARGET_YEAR
) -> DataFrame:
    """Check whether each farm in a raw panel can be fitted and scored for ``year``. ``status`` gives the reason if not."""
    farm_stats = (
        with_terms(_deduplicate_and_normalise(panel), model)
        .groupBy(*FARM_KEYS)
        .agg(
            *to_aliased_columns(
                n_train=f"count_if({model.in_training})",
                n_incomplete=f"count_if({model.years.condition} AND NOT {model.complete})",
                first_complete_year=f"min(year) FILTER (WHERE {model.complete})",
                scorable=f"bool_or({model.scorable()}) FILTER (WHERE year = {year:d})",
            )
        )
    )
    status = f"""
        CASE WHEN scorable IS NULL THEN 'no_target_row'
             WHEN NOT scorable THEN 'incomplete_target_row'
             WHEN n_train = 0 THEN 'no_training_rows'
             WHEN n_train < {MIN_SEASONS} THEN 'short_training'
             ELSE 'ok'
        END"""
    return with_columns(farm_stats, status=status).drop("scorable")


def compare_term_sets(
    seasons_with_features: DataFrame,
    models: Sequence[Model] = TERM_SETS,
    year: int = TARGET_YEAR,
    min_obs: int = MIN_PLANNING_SEASONS,
) -> DataFrame:
    """Fit several models on the same rows of each farm. ``is_best`` flags the lowest RMSE, with ties broken by model order."""
    required_columns = tuple(
        dict.fromkeys(
            name for model in models for name in (*model.terms, *model.requires)
        )
    )
    aligned_models = [replace(model, requires=required_columns) for model in models]
    model_position = f"array_position(array({', '.join(literal(model.name) for model in models)}), model)"
    fits = with_columns(
        forecast_year(seasons_with_features, FARM_KEYS, aligned_models, year, min_obs),
        contends=f"CASE WHEN rmse <= min(rmse) OVER (PARTITION BY farm_id) + 1e-9 THEN {model_position} END",
    )
    return fits.selectExpr(
        "farm_id",
        "model AS term_set",
        "n_obs",
        "r2",
        "r2_adj",
        "rmse",
        f"forecast AS y{year:d}_forecast",
        f"{model_position} <=> min(contends) OVER (PARTITION BY farm_id) AS is_best",
    )


def simulate_weather_scenarios(
    seasons: DataFrame,
    temp_shifts: Sequence[int] = (-2, 0, 2, 4),
    rain_percents: Sequence[int] = (50, 75, 100, 125),
    min_obs: int = MIN_PLANNING_SEASONS,
) -> DataFrame:
    """Compute the change in each farm's average-season forecast over a grid of summer temperature and rainfall scenarios."""
    grid = sql_generate_rows(
        ["temp_shift", "rain_pct"],
        product(map(str, temp_shifts), map(str, rain_percents)),
    )
    temp_expr = "assumed.temp_ja + temp_shift"
    rain_expr = "assumed.prec_ja * (rain_pct / 100)"
    scenario_forecast = prediction_sql(
        BASELINE.terms,
        "assumed",
        temp_ja=temp_expr,
        prec_ja=rain_expr,
        prec_ja_pow2=f"({rain_expr}) * ({rain_expr})",
    )
    base_scenario = fit_scenario(
        seasons, FARM_KEYS, BASELINE, get_average_season_assumptions(), min_obs
    )
    return base_scenario.selectExpr("*", grid).selectExpr(
        "farm_id",
        "temp_shift",
        "rain_pct",
        f"{scenario_forecast} AS forecast",
        f"{scenario_forecast} - forecast AS yield_change",
    )


def estimate_weather_risk(
    seasons: DataFrame, year: int = TARGET_YEAR, min_obs: int = MIN_PLANNING_SEASONS
) -> DataFrame:
    """Estimate each farm's yield distribution for ``year`` by simulating the summer weather of each training year."""
    summers_agg = "collect_list(struct(jun_shortfall, temp_ja, prec_ja, prec_ja_pow2))"
    fits = fit_histories(
        training_rows(seasons, BASELINE),
        FARM_KEYS,
        [BASELINE],
        {"summers": summers_agg},
        min_obs=min_obs,
    )
    prediction = prediction_sql(
        BASELINE.terms, "summer", trend=str(year - TREND_BASE_YEAR), dummy_2003="0"
    )
    simulated = with_columns_no_pushdown(
        fits, outcomes=f"sort_array(transform(summers, summer -> {prediction}))"
    )

    def percentile_sql(percent: int) -> str:
        position = f"{percent} * (n_obs - 1) / 100"
        lower = f"outcomes[int(floor({position}))]"
        upper = f"outcomes[int(ceil({position}))]"
        return f"{lower} + ({position}) % 1 * ({upper} - {lower}) AS p{percent}_yield"

    return simulated.selectExpr(
        "farm_id",
        "n_obs AS n_years",
        "aggregate(outcomes, 0D, (total, outcome) -> total + outcome) / n_obs AS mean_yield",
        "outcomes[0] AS worst_yield",
        *map(percentile_sql, (10, 50, 90)),
    )


def bottom_up_forecast(
    seasons: DataFrame,
    counties: DataFrame,
    year: int = TARGET_YEAR,
    min_obs: int = MIN_PLANNING_SEASONS,
) -> DataFrame:
    """Roll up one year's farm forecasts and actuals to county, state and national level, weighted by acres."""
    target_year_aggregates = {
        name: f"max({name}) FILTER (WHERE year = {year:d})"
        for name in ("county_id", "acres_harvested")
    }
    backtest_results = backtest(
        seasons, FARM_KEYS, [BASELINE], year, min_obs, target_year_aggregates
    )
    farms = backtest_results.filter("error IS NOT NULL AND acres_harvested > 0")
    aggregates = {
        "n_farms": "count(*)",
        "acres_harvested": "sum(acres_harvested)",
        "forecast_bu": "sum(forecast * acres_harvested)",
        "actual_bu": "sum(actual * acres_harvested)",
    }
    # Aggregate before the join so that counties with many farms do not skew it.
    by_county = (
        farms.groupBy("county_id")
        .agg(*to_aliased_columns(**aggregates))
        .join(counties, "county_id")
    )
    levels = {"county": ["state", "county_id"], "state": ["state"], "nation": []}
    return rollup_levels(
        by_county, [], levels, **{name: f"sum({name})" for name in aggregates}
    ).selectExpr(
        "level",
        f"coalesce(state, '{NATION}') AS state",
        "county_id",
        "n_farms",
        "acres_harvested",
        "forecast_bu",
        "forecast_bu / acres_harvested AS forecast_yield",
        "actual_bu / acres_harvested AS actual_yield",
        "forecast_yield - actual_yield AS error",
    )


def score_uploads(
    uploads: DataFrame, fits: DataFrame, model: Model = BASELINE
) -> DataFrame:
    """Score each uploaded record with its farm's model. ``status`` gives the reason for a missing prediction."""
    joined = salted_join(
        with_terms(uploads, model),
        fits.select("farm_id", "coef"),
        FARM_KEYS,
        spread_by="upload_id",
    )
    return with_columns(joined, predicted=prediction_sql(model.terms)).selectExpr(
        "upload_id",
        "row_no",
        "farm_id",
        "year",
        "CASE WHEN coef IS NULL THEN 'no_model' WHEN predicted IS NULL THEN 'incomplete' ELSE 'scored' END AS status",
        "predicted",
        f"{quoted(model.target)} AS actual",
    )
