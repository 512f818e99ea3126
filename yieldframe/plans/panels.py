"""Feature panels: weather, harvests and ratings joined into one row per location and year."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import product, starmap

from pyspark.sql import DataFrame

from yieldframe.functions.agronomy import (
    RATING_BUCKETS,
    condition_index,
    event_dummy,
    acres_to_hectares,
    rating_bucket,
    trend_index,
)
from yieldframe.functions.expressions import (
    with_columns,
    sql_generate_rows,
    literal,
    sql_all_equal,
    to_aliased_columns,
    sql_in,
    quoted,
)
from yieldframe.operators.checks import drop_null_rows
from yieldframe.operators.reshape import union_tables
from yieldframe.operators.rollup import (
    append_rollup,
    weighted_mean_sql,
    weighted_rollup,
)
from yieldframe.plans.climate import (
    MONTH_COLUMNS,
    compute_season_weather,
    with_june_shortfall,
)
from yieldframe.plans.conditions import (
    CONDITION_FEATURES,
    MIDSUMMER_FILTER,
    bucket_mean_sql,
    get_rating_series_filter,
    with_week_and_label,
)
from yieldframe.plans.harvest import (
    STATE_STATISTICS,
    build_statistic_aggregates,
    estimate_filter_sql,
)
from yieldframe.settings import NATION, PANEL_YEARS, RATING_YEARS, STATES, Years
from yieldframe.sources.tables import PANEL_MEASURES, to_ddl

WEIGHT_COLUMN = "harvest_ha"
PRODUCTION_EXPR = "yield_bu_acre * acres_harvested AS production_bu"
# Methods for averaging state values into national values.
WEIGHTING_METHODS = ("weighted", "equal")

COUNTY_PANEL_SCHEMA = to_ddl(
    {
        "county_id": "bigint",
        "year": "int",
        "state": "string",
        **dict.fromkeys(PANEL_MEASURES, "double"),
    }
)


def feature_panel(
    monthly_weather: DataFrame,
    harvest: DataFrame,
    keys: Sequence[str],
    carry: Iterable[str] = (),
) -> DataFrame:
    """Build the nine model measures per location and year, passing through the ``carry`` columns of ``harvest``.

    Harvest rows without matching weather are dropped.
    """
    weather = with_june_shortfall(compute_season_weather(monthly_weather, keys), keys)
    joined = with_columns(
        weather.join(harvest, [*keys, "year"], "left"),
        trend=trend_index(),
        dummy_2003=event_dummy(),
    )
    return joined.selectExpr(
        *keys, "year", *(f"double({name}) AS {name}" for name in PANEL_MEASURES), *carry
    )


def state_surveys(
    records: DataFrame,
    states: Sequence[str] = STATES,
    years: Years = PANEL_YEARS,
    rating_years: Years = RATING_YEARS,
) -> DataFrame:
    """Aggregate yield, area and condition features per state and year, in one pass over flattened survey responses.

    Unreported values are null. Ratings are first aggregated by week, and estimates into a row with a null week.
    """
    is_rating = f"({sql_all_equal(**get_rating_series_filter('STATE'))} AND {rating_years.condition})"
    row_filter = f"{sql_in('state_alpha', states)} AND ({is_rating} OR {estimate_filter_sql('STATE', STATE_STATISTICS, years)})"
    filtered = with_columns(
        with_week_and_label(records.filter(row_filter)),
        bucket=rating_bucket("label"),
        pct="amount",
    )
    group_keys = to_aliased_columns(
        state="state_alpha",
        year="year",
        week=f"CASE WHEN {is_rating} AND bucket IS NOT NULL THEN week END",
    )
    bucket_aggs = {bucket: bucket_mean_sql(bucket) for bucket in RATING_BUCKETS}
    weekly = filtered.groupBy(*group_keys).agg(
        *to_aliased_columns(
            **bucket_aggs, **build_statistic_aggregates(STATE_STATISTICS)
        )
    )
    aggs = {name: f"max({name})" for name in STATE_STATISTICS}
    aggs |= {
        name: f"CASE WHEN bool_or({MIDSUMMER_FILTER}) THEN {expr} END"
        for name, expr in CONDITION_FEATURES.items()
    }
    yearly = (
        with_columns(weekly, cond_index=condition_index())
        .groupBy("state", "year")
        .agg(*to_aliased_columns(**aggs))
    )
    return with_columns(yearly, harvest_ha=acres_to_hectares("acres_harvested"))


def extract_condition_features(surveys: DataFrame) -> DataFrame:
    """Select the condition features from :func:`state_surveys` output, dropping rows without ratings."""
    return drop_null_rows(surveys.select("state", "year", *CONDITION_FEATURES))


def build_county_panel(
    monthly_weather: DataFrame,
    harvest: DataFrame,
    counties: DataFrame,
    years: Years = PANEL_YEARS,
) -> DataFrame:
    """Build the county-level :func:`feature_panel`. ``state`` is null for counties missing from ``counties``."""
    panel = feature_panel(
        monthly_weather.filter(years.condition), harvest, ["county_id"]
    )
    return panel.join(counties, "county_id", "left").selectExpr(
        "county_id", "year", "state", *PANEL_MEASURES
    )


def with_national_rows(
    state_panel: DataFrame,
    weight_column: str = WEIGHT_COLUMN,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Add a 'US' row per year: the area-weighted mean of the states present, not the published national figure."""
    return append_rollup(
        state_panel, ["year"], weight_column, {"state": NATION}, totals
    )


def rated_states(
    panel: DataFrame, features: DataFrame, states: Sequence[str] = STATES
) -> DataFrame:
    """Filter a state panel to ``states``, excluding 'US' rows, and join the condition features (null where unrated)."""
    return panel.filter(f"{sql_in('state', states)} AND state != '{NATION}'").join(
        features, ["state", "year"], "left"
    )


def model_frame(rated_panel: DataFrame) -> DataFrame:
    """Add recomputed 'US' rows to :func:`rated_states` output. Any unrated state makes that year's US features null."""
    return with_national_rows(rated_panel, totals=["acres_harvested"])


def build_national_frame(rated_panel: DataFrame) -> DataFrame:
    """Build only the 'US' rows of :func:`model_frame`."""
    return with_columns(
        weighted_rollup(
            rated_panel, ["year"], WEIGHT_COLUMN, totals=["acres_harvested"]
        ),
        state=literal(NATION),
    )


def build_screening_frame(panel: DataFrame, features: DataFrame) -> DataFrame:
    """Compute national yield and condition features per year, with weights normalized over the rated states only."""
    rated_panel = features.join(panel, ["state", "year"], "left")
    measures = rated_panel.selectExpr(
        "year", "yield_bu_acre", *CONDITION_FEATURES, "acres_harvested", WEIGHT_COLUMN
    )
    return weighted_rollup(
        measures, ["year"], WEIGHT_COLUMN, totals=["acres_harvested"]
    ).filter("yield_bu_acre IS NOT NULL")


def build_national_features(
    panel: DataFrame,
    national_yield: DataFrame,
    methods: Sequence[str] = WEIGHTING_METHODS,
    weight_columns: Sequence[str] = (WEIGHT_COLUMN,),
) -> DataFrame:
    """Aggregate a state panel to national predictors per year, ``method`` and ``weight_column``, with the published yield.

    Method 'weighted' weights states by the column. With any other method, or if the panel lacks the column,
    every state has weight 1. Unlike in a panel's 'US' rows, precipitation is averaged before it is squared,
    and a state with a null weight makes the means null.
    """

    def build_weighting_row(method: str, weight_column: str) -> tuple[str, str, str]:
        is_weighted = method == "weighted" and weight_column.lower() in map(
            str.lower, panel.columns
        )
        return (
            literal(method),
            literal(weight_column),
            f"double({quoted(weight_column)})" if is_weighted else "1D",
        )

    weightings_expr = sql_generate_rows(
        ["method", "weight_column", "_weight"],
        starmap(build_weighting_row, product(methods, weight_columns)),
    )
    states = panel.filter(f"state != '{NATION}'").selectExpr("*", weightings_expr)
    aggs = {
        "trend": trend_index(),
        **{
            name: weighted_mean_sql(name, "_weight")
            for name in ("jun_shortfall", "temp_ja", "prec_ja")
        },
        "prec_ja_sq": f"pow({weighted_mean_sql('prec_ja', '_weight')}, 2)",
        "dummy_2003": event_dummy(),
        "harvest_total_acres": "coalesce(sum(acres_harvested), 0D)",
        "weight_total": "coalesce(sum(_weight), 0D)",
    }
    keys = ["method", "weight_column", "year"]
    yield_columns = ["yield_bu_acre", "yield_t_ha"]
    yearly = states.groupBy(*keys).agg(*to_aliased_columns(**aggs))
    return yearly.join(
        national_yield.select("year", *yield_columns), "year", "left"
    ).select(*keys, *yield_columns, *aggs)


def compute_source_coverage(
    releases: DataFrame,
    harvest: DataFrame,
    features: DataFrame,
    years: Years = PANEL_YEARS,
) -> DataFrame:
    """Flag the sources available per county and year. ``yield_lost`` marks a reported yield that the panel drops."""
    source_flags = [
        releases.selectExpr(
            "county_id",
            "year",
            *(f"element = '{name}' AS has_{name}" for name in MONTH_COLUMNS),
        ),
        harvest.selectExpr(
            "county_id",
            "year",
            "yield_bu_acre IS NOT NULL AS has_yield",
            "acres_harvested IS NOT NULL AS has_area",
        ),
        features.selectExpr("county_id", "year", "true AS has_ratings"),
    ]
    combined = union_tables(source_flags).filter(years.condition)
    flag_aggs = to_aliased_columns(
        **{
            name: f"coalesce(bool_or({name}), false)"
            for name in combined.columns
            if name.startswith("has_")
        }
    )
    coverage = combined.groupBy("county_id", "year").agg(*flag_aggs)
    return with_columns(
        coverage, yield_lost="has_yield AND NOT (has_temperature AND has_precipitation)"
    )
