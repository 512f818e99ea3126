"""Yields and harvested areas, from survey responses (states) and the bulk extract (counties)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame

from yieldframe.functions.agronomy import acres_to_hectares, to_tonnes_per_hectare
from yieldframe.functions.expressions import (
    with_columns,
    sql_column_list,
    sql_all_equal,
    to_aliased_columns,
    sql_in,
    quoted,
)
from yieldframe.functions.text import published_number
from yieldframe.operators.rollup import rollup_levels
from yieldframe.settings import (
    COMMODITY,
    FINAL_PERIOD,
    MIN_SEASONS,
    NATION,
    PANEL_YEARS,
    STATES,
    TRAINING_YEARS,
    Years,
)


class Statistic(NamedTuple):
    """A published series and the aggregation applied to its estimates for each location and year.

    Estimates from all reference periods are included, even in-season forecasts, unless ``period`` is set.
    """

    category: str
    unit: str
    combine: Literal["mean", "sum"]
    period: str | None = None

    @property
    def condition(self) -> str:
        """SQL predicate matching the records of this series."""
        period_filter = {"reference_period_desc": self.period} if self.period else {}
        return sql_all_equal(
            statisticcat_desc=self.category, unit_desc=self.unit, **period_filter
        )


# Survey field values that identify the series used in the study.
FIELD_CROPS_FILTER = sql_all_equal(
    source_desc="SURVEY", sector_desc="CROPS", group_desc="FIELD CROPS"
)
YIELD = Statistic("YIELD", "BU / ACRE", "mean")
AREA = Statistic("AREA HARVESTED", "ACRES", "sum")
STATE_STATISTICS = {"yield_bu_acre": YIELD, "acres_harvested": AREA}


def estimate_filter_sql(
    level: str,
    statistics: Mapping[str, Statistic],
    years: Years,
    commodity: str = COMMODITY,
) -> str:
    """Build a SQL predicate matching estimates of any of the given statistics."""
    statistic_filter = " OR ".join(
        statistic.condition for statistic in statistics.values()
    )
    series_filter = sql_all_equal(commodity_desc=commodity, agg_level_desc=level)
    return f"({FIELD_CROPS_FILTER} AND {series_filter} AND ({statistic_filter}) AND {years.condition})"


def build_statistic_aggregates(statistics: Mapping[str, Statistic]) -> dict[str, str]:
    """Build the SQL aggregate for each statistic, to apply to records grouped by location and year."""
    aggregates = {"mean": "avg(amount)", "sum": "sum(coalesce(amount, 0D))"}
    return {
        name: f"{aggregates[statistic.combine]} FILTER (WHERE {statistic.condition})"
        for name, statistic in statistics.items()
    }


def aggregate_yearly_statistics(
    records: DataFrame,
    level: str,
    keys: Sequence[str],
    statistics: Mapping[str, Statistic],
    years: Years = PANEL_YEARS,
    commodity: str = COMMODITY,
) -> DataFrame:
    """Aggregate matching records to one row per location and year, with a column for each statistic.

    Records are not deduplicated. A statistic with no records is null. If all its values are withheld,
    a mean is null and a sum is 0.
    """
    estimates = records.filter(estimate_filter_sql(level, statistics, years, commodity))
    return estimates.groupBy(*keys, "year").agg(
        *to_aliased_columns(**build_statistic_aggregates(statistics))
    )


def _filter_states(records: DataFrame, states: Sequence[str]) -> DataFrame:
    return with_columns(
        records.filter(sql_in("state_alpha", states)), state="state_alpha"
    )


def aggregate_state_harvest(
    records: DataFrame,
    states: Sequence[str] = STATES,
    years: Years = PANEL_YEARS,
    commodity: str = COMMODITY,
    period: str | None = None,
    areas: Literal["mean", "sum"] = "sum",
) -> DataFrame:
    """Compute mean yield and harvested area per state and year from flattened survey responses."""
    area_statistic = AREA._replace(period=period, combine=areas)
    statistics = {
        "yield_bu_acre": YIELD._replace(period=period),
        "acres_harvested": area_statistic,
    }
    harvest = aggregate_yearly_statistics(
        _filter_states(records, states),
        "STATE",
        ["state"],
        statistics,
        years,
        commodity,
    )
    return with_columns(harvest, harvest_ha=acres_to_hectares("acres_harvested"))


def national_yield(
    records: DataFrame,
    years: Years = PANEL_YEARS,
    period: str | None = None,
    unit: str = YIELD.unit,
) -> DataFrame:
    """Return the published national soybean yield per year, in bushels per acre and tonnes per hectare.

    ``unit`` only filters the records, for example to yields per planted acre. Values are always treated as bushels per acre.
    """
    statistics = {"yield_bu_acre": YIELD._replace(period=period, unit=unit)}
    yields = aggregate_yearly_statistics(records, "NATIONAL", [], statistics, years)
    return with_columns(yields, yield_t_ha=to_tonnes_per_hectare("yield_bu_acre"))


def aggregate_published_harvest(
    records: DataFrame,
    states: Sequence[str] = STATES,
    years: Years = PANEL_YEARS,
    national_unit: str = YIELD.unit,
) -> DataFrame:
    """Compute :func:`aggregate_state_harvest` and the published national values (as state 'US') in a single scan."""
    national_statistics = STATE_STATISTICS | {
        "yield_bu_acre": YIELD._replace(unit=national_unit)
    }
    national_filter = estimate_filter_sql("NATIONAL", national_statistics, years)
    state_filter = estimate_filter_sql("STATE", STATE_STATISTICS, years)
    estimates = records.filter(
        f"{national_filter} OR ({state_filter} AND {sql_in('state_alpha', states)})"
    )
    grouped = estimates.groupBy(
        *to_aliased_columns(
            state=f"if(agg_level_desc = 'STATE', state_alpha, '{NATION}')"
        ),
        "year",
    )
    mean_yield_any_unit = (
        f"avg(amount) FILTER (WHERE {sql_all_equal(statisticcat_desc=YIELD.category)})"
    )
    harvest = grouped.agg(
        *to_aliased_columns(
            **build_statistic_aggregates(STATE_STATISTICS)
            | {"yield_bu_acre": mean_yield_any_unit}
        )
    )
    return with_columns(
        harvest,
        harvest_ha=acres_to_hectares("acres_harvested"),
        yield_t_ha=to_tonnes_per_hectare("yield_bu_acre"),
    )


def _filter_county_estimates(
    extract: DataFrame, predicate: str, years: Years
) -> DataFrame:
    """Filter county records by ``predicate``, which is evaluated first because it excludes ratings, the majority of rows."""
    return extract.filter(
        f"{predicate} AND {FIELD_CROPS_FILTER} AND agg_level_desc = 'COUNTY' AND county_id IS NOT NULL AND {years.condition}"
    )


def _latest_value_sql(statistic: Statistic) -> str:
    return f"max_by(value, struct(load_time, record_id)) FILTER (WHERE {statistic.condition})"


def county_harvest(extract: DataFrame, years: Years = PANEL_YEARS) -> DataFrame:
    """Return the latest revision of the final yield and area per commodity, county and year.

    If the latest revision is withheld, the value is null; there is no fallback to an earlier revision.
    """
    predicate = f"reference_period_desc = '{FINAL_PERIOD}' AND ({YIELD.condition} OR {AREA.condition})"
    final_estimates = _filter_county_estimates(extract, predicate, years)
    latest = final_estimates.groupBy(
        *to_aliased_columns(commodity="commodity_desc"), "county_id", "year"
    ).agg(
        *to_aliased_columns(
            yield_bu_acre=_latest_value_sql(YIELD),
            acres_harvested=_latest_value_sql(AREA),
        )
    )
    parsed = with_columns(
        latest,
        **{
            name: published_number(name)
            for name in ("yield_bu_acre", "acres_harvested")
        },
    )
    return with_columns(parsed, harvest_ha=acres_to_hectares("acres_harvested"))


def filter_commodity(harvest: DataFrame, commodity: str = COMMODITY) -> DataFrame:
    """Filter :func:`county_harvest` output to one commodity and drop the ``commodity`` column."""
    return harvest.filter(sql_all_equal(commodity=commodity)).drop("commodity")


def detrend_yields(
    harvest: DataFrame,
    keys: Sequence[str],
    years: Years = TRAINING_YEARS,
    min_obs: int = MIN_SEASONS,
) -> DataFrame:
    """Decompose each non-null yield into its location's linear ``trend_yield``, fitted on ``years``, and a ``deviation``."""
    regr_args = f"(CASE WHEN {years.condition} THEN yield_bu_acre END, year)"
    window = f"OVER (PARTITION BY {sql_column_list(keys)})"
    fitted = harvest.filter("yield_bu_acre IS NOT NULL").selectExpr(
        *map(quoted, keys),
        "year",
        "yield_bu_acre",
        f"regr_count{regr_args} {window} AS n_obs",
        f"regr_slope{regr_args} {window} AS slope",
        f"regr_avgy{regr_args} {window} + regr_slope{regr_args} {window} * (year - regr_avgx{regr_args} {window}) AS trend_yield",
    )
    return with_columns(
        fitted.filter(f"n_obs >= {min_obs:d}"), deviation="yield_bu_acre - trend_yield"
    ).drop("n_obs")


def rollup_harvest(harvest: DataFrame, counties: DataFrame) -> DataFrame:
    """Roll up area, production and area-weighted yield per commodity and year to district, state and national level."""
    reported = harvest.filter("yield_bu_acre IS NOT NULL AND acres_harvested > 0").join(
        counties, "county_id"
    )
    totals = rollup_levels(
        reported,
        ["commodity", "year"],
        {"district": ["state", "district_id"], "state": ["state"], "nation": []},
        n_counties="count(*)",
        acres_harvested="sum(acres_harvested)",
        production_bu="sum(yield_bu_acre * acres_harvested)",
    )
    return totals.selectExpr(
        "commodity",
        "year",
        "level",
        f"coalesce(state, '{NATION}') AS state",
        "district_id",
        "n_counties",
        "acres_harvested",
        "production_bu",
        "production_bu / acres_harvested AS yield_bu_acre",
    )


def reconcile_states(
    records: DataFrame,
    harvest: DataFrame,
    counties: DataFrame,
    states: Sequence[str] = STATES,
    years: Years = PANEL_YEARS,
) -> DataFrame:
    """Reconcile each state's soybean yield and area across the panel, the final published values and the county rollup.

    The panel sums every area estimate, including forecasts and refetched duplicates. ``area_overcount`` is the
    ratio of panel area to final area, which measures how inflated the state's weight is in the US rows.
    """
    statistics = {
        "panel_yield": YIELD,
        "panel_acres": AREA,
        "final_yield": YIELD._replace(period=FINAL_PERIOD),
        "final_acres": AREA._replace(period=FINAL_PERIOD, combine="mean"),
    }
    published = aggregate_yearly_statistics(
        _filter_states(records, states), "STATE", ["state"], statistics, years
    )
    county_rollup = filter_commodity(rollup_harvest(harvest, counties)).filter(
        "level = 'state'"
    )
    return published.join(county_rollup, ["state", "year"], "left").selectExpr(
        "state",
        "year",
        "panel_yield",
        "final_yield",
        "yield_bu_acre AS county_yield",
        "panel_acres",
        "final_acres",
        "acres_harvested AS county_acres",
        "try_divide(panel_acres, final_acres) AS area_overcount",
    )


def compute_in_season_errors(
    extract: DataFrame,
    counties: DataFrame,
    years: Years = PANEL_YEARS,
    commodity: str = COMMODITY,
) -> DataFrame:
    """Compute bias, MAE and RMSE of the survey's in-season yield forecasts against the final yield, per state and period."""
    period_filter = f"(reference_period_desc = '{FINAL_PERIOD}' OR reference_period_desc LIKE '%FORECAST')"
    predicate = f"{YIELD.condition} AND {sql_all_equal(commodity_desc=commodity)} AND {period_filter}"
    estimates = _filter_county_estimates(extract, predicate, years)
    latest = estimates.groupBy(
        "county_id", "year", *to_aliased_columns(period="reference_period_desc")
    ).agg(*to_aliased_columns(value=_latest_value_sql(YIELD)))
    final_yield = f"max(CASE WHEN period = '{FINAL_PERIOD}' THEN amount END) OVER (PARTITION BY county_id, year)"
    errors = with_columns(
        with_columns(latest, amount=published_number("value")),
        error=f"amount - {final_yield}",
    )
    forecast_errors = errors.filter(
        f"period != '{FINAL_PERIOD}' AND error IS NOT NULL"
    ).join(counties, "county_id")
    return forecast_errors.groupBy("state", "period").agg(
        *to_aliased_columns(
            n_pairs="count(*)",
            bias="avg(error)",
            mae="avg(abs(error))",
            rmse="sqrt(avg(error * error))",
        )
    )
