"""Imputation of county yields that were withheld or never reported."""

from __future__ import annotations

from pyspark.sql import DataFrame

from yieldframe.functions.expressions import (
    with_columns,
    sql_column_list,
    to_aliased_columns,
)
from yieldframe.operators.joins import salted_join
from yieldframe.operators.regression import Model
from yieldframe.operators.reshape import union_tables
from yieldframe.operators.rollup import rollup_levels
from yieldframe.plans.pooled import PooledModel
from yieldframe.settings import NATION, PANEL_YEARS, TREND_BASE_YEAR, Years
from yieldframe.storage import materialize

WEATHER_FEATURES = ("jun_shortfall", "temp_ja", "prec_ja", "prec_ja_sq")
RATING_FEATURES = ("gex_ja_mean", "gex_ja_min")
# Shrinkage strength: the parent region's mean counts as this many extra counties in each subregion's mean.
PRIOR_COUNTIES = 3

_STATE_YEAR_KEYS = ("region", "year")
_DISTRICT_YEAR_KEYS = ("region", "district", "year")


def build_imputation_inputs(
    weather: DataFrame,
    harvest: DataFrame,
    features: DataFrame,
    counties: DataFrame,
    years: Years = PANEL_YEARS,
) -> DataFrame:
    """Build a dense county-year panel of the available data, for every county in ``counties`` or any other input.

    Weather and rating features are centered on the county mean, and missing values are filled with 0.
    """
    sources = [
        harvest.selectExpr("county_id", "year", "yield_bu_acre", "acres_harvested"),
        weather.selectExpr("county_id", "year", *WEATHER_FEATURES),
        features.selectExpr("county_id", "year", *RATING_FEATURES),
    ]
    combined = union_tables(
        [*sources, counties.selectExpr("county_id", f"{years.first:d} AS year")]
    )
    measures = ("yield_bu_acre", "acres_harvested", *WEATHER_FEATURES, *RATING_FEATURES)
    measure_aggs = to_aliased_columns(**{name: f"max({name})" for name in measures})
    reported = (
        combined.filter(years.condition).groupBy("county_id", "year").agg(*measure_aggs)
    )
    year_map_agg = f"map_from_entries(collect_list(struct(year, struct({sql_column_list(measures)}))))"
    histories = reported.groupBy("county_id").agg(
        *to_aliased_columns(by_year=year_map_agg)
    )
    year_grid = histories.selectExpr(
        "*", f"explode(sequence({years.first:d}, {years.last:d})) AS year"
    )
    panel = with_columns(year_grid, known="try_element_at(by_year, year)").select(
        "county_id", "year", "known.*"
    )
    centering_template = "coalesce({0} - avg({0}) OVER (PARTITION BY county_id), 0D)"
    centered = with_columns(
        panel,
        **{
            name: centering_template.format(name)
            for name in (*WEATHER_FEATURES, *RATING_FEATURES)
        },
    )
    return centered.join(
        counties.select("county_id", "state", "district_id"), "county_id", "left"
    )


def _compute_regional_means(scored: DataFrame) -> DataFrame:
    """Compute the mean county ``own_part`` and mean residual per district and year.

    Means over few counties are noisy, so district means are shrunk towards the state mean, and state means towards
    the national mean. Window functions only run over the small state-year table, never over the many districts.
    """
    components = {"own": "own_part", "residual": "yield_bu_acre - predicted"}
    aggs = {
        f"{component}_sum": f"coalesce(sum({expr}), 0D)"
        for component, expr in components.items()
    }
    aggs |= {
        f"{component}_count": f"count({expr})" for component, expr in components.items()
    }

    def national_mean_sql(component: str) -> str:
        return f"try_divide(sum({component}_sum) OVER (PARTITION BY year), sum({component}_count) OVER (PARTITION BY year))"

    def shrinkage_sql(prior: str, component: str) -> str:
        return f"({component}_sum + {PRIOR_COUNTIES} * {prior}) / ({component}_count + {PRIOR_COUNTIES})"

    districts = scored.groupBy(*_DISTRICT_YEAR_KEYS).agg(*to_aliased_columns(**aggs))
    states = (
        districts.groupBy(*_STATE_YEAR_KEYS)
        .agg(*to_aliased_columns(**{name: f"sum({name})" for name in aggs}))
        .selectExpr(
            *_STATE_YEAR_KEYS,
            *(
                f"{shrinkage_sql(national_mean_sql(component), component)} AS state_{component}"
                for component in components
            ),
        )
    )
    return salted_join(
        districts, states, _STATE_YEAR_KEYS, spread_by="district"
    ).selectExpr(
        *_DISTRICT_YEAR_KEYS,
        *(
            f"{shrinkage_sql(f'state_{component}', component)} AS nearby_{component}"
            for component in components
        ),
    )


def impute_yields(inputs: DataFrame, years: Years = PANEL_YEARS) -> DataFrame:
    """Impute missing ``yield_bu_acre`` values in :func:`build_imputation_inputs` output, keeping published yields.

    An estimate is the sum of three components: the weather and rating effects shared by all counties, the
    county's intercept and drift, and the mean residual of nearby counties in the same year. ``basis`` is
    'published', 'county_history', or 'neighbours' for a county that never published a yield and uses the
    regional mean effect. If there are no published yields at all, the result is empty.
    """
    terms = {
        "trend": f"double(year - {TREND_BASE_YEAR})",
        **{name: name for name in (*WEATHER_FEATURES, *RATING_FEATURES)},
    }
    # Counties with a null state or district are grouped together under an empty-string key.
    panel = materialize(
        with_columns(
            inputs,
            region="coalesce(state, '')",
            district="coalesce(string(district_id), '')",
        )
    )
    pooled_model = PooledModel.train(
        panel, "county_id", Model("county_yield", "yield_bu_acre", terms, years)
    )
    scored = pooled_model.score(panel, how="left")
    with_regional_means = salted_join(
        scored,
        _compute_regional_means(scored),
        _DISTRICT_YEAR_KEYS,
        spread_by="county_id",
    )
    estimate_expr = "greatest(shared_part + coalesce(own_part, nearby_own, overall_own) + coalesce(nearby_residual, 0D), 0D)"
    return (
        with_regional_means.withColumn(
            "overall_own", pooled_model.units.selectExpr("avg(level)").scalar()
        )
        .filter("overall_own IS NOT NULL")
        .selectExpr(
            "county_id",
            "year",
            "state",
            "district_id",
            f"coalesce(yield_bu_acre, {estimate_expr}) AS yield_bu_acre",
            "yield_bu_acre IS NULL AS is_estimated",
            """CASE WHEN yield_bu_acre IS NOT NULL THEN 'published'
                    WHEN own_part IS NOT NULL THEN 'county_history'
                    ELSE 'neighbours'
               END AS basis""",
            "acres_harvested",
        )
    )


def rollup_imputed_yields(imputed: DataFrame) -> DataFrame:
    """Roll up :func:`impute_yields` output to area-weighted state and national yields, including imputed values.

    A missing area is filled with the county mean; a county that never reports an area has no weight. ``n_unweighted``
    counts those among the ``n_counties``. Counties without a state contribute to the national total only.
    ``published_yield`` excludes imputed yields, and ``estimated_share`` is their share of the area.
    """
    with_acres = with_columns(
        imputed,
        acres="coalesce(acres_harvested, avg(acres_harvested) OVER (PARTITION BY county_id))",
    )
    with_weights = with_columns(with_acres, acres="CASE WHEN acres > 0 THEN acres END")
    published_filter = "FILTER (WHERE NOT is_estimated)"
    aggs = {
        "n_counties": "count(*)",
        "n_unweighted": "count_if(acres IS NULL)",
        "acres_harvested": "sum(acres)",
        "yield_bu_acre": "sum(yield_bu_acre * acres) / sum(acres)",
        "published_yield": f"sum(yield_bu_acre * acres) {published_filter} / sum(acres) {published_filter}",
        "estimated_share": "sum(if(is_estimated, acres, 0)) / sum(acres)",
    }
    levels = {"state": ["state"], "nation": []}
    totals = rollup_levels(with_weights, ["year"], levels, **aggs).filter(
        "level = 'nation' OR state IS NOT NULL"
    )
    return totals.selectExpr(
        "level", f"coalesce(state, '{NATION}') AS state", "year", *aggs
    )
