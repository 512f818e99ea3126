"""In-season yield forecasts that substitute climate normals for months not yet observed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from yieldframe.functions.agronomy import mean_ignore_nulls, trend_index
from yieldframe.functions.expressions import with_columns, sql_column_list
from yieldframe.operators.regression import (
    Model,
    fit_histories,
    prediction_sql,
    with_terms,
)
from yieldframe.operators.rollup import rollup_levels
from yieldframe.plans.models import BASELINE
from yieldframe.plans.panels import feature_panel
from yieldframe.settings import MIN_PLANNING_SEASONS, NATION, OUTLOOK_YEARS, Years

MAY, JUNE, JULY, AUGUST = 5, 6, 7, 8
# Maps each summer weather column to the month after which it becomes available.
SUMMER_READING_MONTHS = {"t_jul": JULY, "p_jul": JULY, "t_aug": AUGUST, "p_aug": AUGUST}

_COUNTY_YEAR_KEYS = ["county_id", "year"]


def forecast_county_outlook(
    monthly_weather: DataFrame,
    harvest: DataFrame,
    target_years: Years = OUTLOOK_YEARS,
    model: Model = BASELINE,
    min_obs: int = MIN_PLANNING_SEASONS,
) -> DataFrame:
    """Return the yield ``forecast`` and ``acres`` per county, target year and ``known_month`` from May to August.

    Missing or not yet available readings are imputed with the county mean over the training years. The area is the
    latest positive value from an earlier year; years without one are dropped. Normals, target-year readings and
    areas are aggregated together with each county's fit, which avoids another join.
    """
    panel = feature_panel(monthly_weather, harvest, ["county_id"]).drop(
        "acres_harvested"
    )
    seasons = monthly_weather.select(*_COUNTY_YEAR_KEYS, *SUMMER_READING_MONTHS).join(
        panel, _COUNTY_YEAR_KEYS, "left"
    )
    seasons = seasons.join(
        harvest.select(*_COUNTY_YEAR_KEYS, "acres_harvested"), _COUNTY_YEAR_KEYS, "full"
    )
    weather_struct = (
        f"struct(year, struct(jun_shortfall, {sql_column_list(SUMMER_READING_MONTHS)}))"
    )
    extra_aggs = {
        **{
            name: f"avg({name}) FILTER (WHERE {model.years.condition})"
            for name in SUMMER_READING_MONTHS
        },
        "observed": f"map_from_entries(collect_list({weather_struct}) FILTER (WHERE {target_years.condition}))",
        "areas": "collect_list(struct(year, acres_harvested)) FILTER (WHERE acres_harvested > 0)",
    }
    fits = fit_histories(seasons, ["county_id"], [model], extra_aggs, min_obs=min_obs)
    county_years = with_columns(
        fits.selectExpr(
            "*",
            f"explode(sequence({target_years.first:d}, {target_years.last:d})) AS year",
        ),
        acres="array_max(filter(areas, area -> area.year < year)).acres_harvested",
        observed="try_element_at(observed, year)",
    )
    county_months = with_columns(
        county_years.filter("acres IS NOT NULL").selectExpr(
            "*", f"explode(sequence({MAY}, {AUGUST})) AS known_month"
        ),
        **{
            name: f"coalesce(if(known_month >= {month}, observed.{name}, NULL), {name})"
            for name, month in SUMMER_READING_MONTHS.items()
        },
    )
    inputs = with_columns(
        county_months,
        trend=trend_index(),
        jun_shortfall=f"coalesce(if(known_month >= {JUNE}, observed.jun_shortfall, NULL), 0D)",
        temp_ja=mean_ignore_nulls("t_jul", "t_aug"),
        prec_ja=mean_ignore_nulls("p_jul", "p_aug"),
        dummy_2003="0D",
    )
    forecast_expr = f"{prediction_sql(model.terms)} AS forecast"
    return with_terms(inputs, model).selectExpr(
        *_COUNTY_YEAR_KEYS, "known_month", "acres", forecast_expr
    )


def rollup_outlook(outlook: DataFrame, counties: DataFrame) -> DataFrame:
    """Roll up :func:`forecast_county_outlook` area, production and yield for ``counties``, their states and the nation."""
    aggs = {
        "n_counties": "count(*)",
        "acres": "sum(acres)",
        "production_bu": "sum(forecast * acres)",
    }
    levels = {"county": ["state", "county_id"], "state": ["state"], "nation": []}
    totals = rollup_levels(
        outlook.join(counties, "county_id"), ["year", "known_month"], levels, **aggs
    )
    location_exprs = ["level", f"coalesce(state, '{NATION}') AS state", "county_id"]
    return totals.selectExpr(
        "year",
        "known_month",
        *location_exprs,
        *aggs,
        "production_bu / acres AS forecast_yield",
    )
