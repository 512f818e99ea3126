"""Transform raw climate lines into monthly tables, growing-season weather and anomalies.

Raw lines are always reduced with map-side partial aggregation, so a location with a large share
of the lines does not cause skew. Window functions only run afterwards, over one row per year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from yieldframe.functions.agronomy import mean_ignore_nulls
from yieldframe.functions.expressions import (
    sql_array,
    with_columns,
    exact,
    sql_column_list,
    to_aliased_columns,
    sql_in,
    quoted,
)
from yieldframe.operators.checks import drop_null_rows
from yieldframe.operators.dedup import get_latest_rows
from yieldframe.operators.rollup import rollup_levels
from yieldframe.settings import (
    NATION,
    PANEL_YEARS,
    STATES,
    TARGET_YEAR,
    TRAINING_YEARS,
    Years,
)
from yieldframe.sources.climate_text import (
    MONTHS,
    PLACEHOLDERS,
    ELEMENT_PREFIXES,
    parse_valid_lines,
    with_state,
)

MONTH_COLUMNS = {
    element: [f"{prefix}_{month}" for month in MONTHS]
    for element, prefix in ELEMENT_PREFIXES.items()
}
ALL_MONTH_COLUMNS = [column for columns in MONTH_COLUMNS.values() for column in columns]
# The monthly table columns required to compute growing-season weather.
SEASON_COLUMNS = (
    "year",
    "has_temperature",
    "has_precipitation",
    "p_jun",
    "t_jul",
    "p_jul",
    "t_aug",
    "p_aug",
)

# Deduplication key: a later release supersedes the line for the same county, year and element.
RELEASE_KEYS = ("county_id", "year", "element")
RELEASE_ORDER = ("released_at", "line_id")


def _null_if_placeholder_sql(reading: str, element: str) -> str:
    return f"CASE WHEN {reading} != {exact(PLACEHOLDERS[element])} THEN {reading} END"


def state_monthly(
    lines_df: DataFrame,
    state_codes_df: DataFrame,
    states: Sequence[str] = STATES,
    years: Years = PANEL_YEARS,
    skip_placeholders: bool = False,
) -> DataFrame:
    """Aggregate by state and year into ``t_jan`` to ``p_dec``, ``has_temperature`` and ``has_precipitation``.

    Each monthly value is the unweighted mean of all valid lines with the state's code, regardless of
    county or release. Placeholder values are included in the mean unless ``skip_placeholders`` is set.
    """
    parsed_df = parse_valid_lines(
        lines_df.filter(sql_in("element", ELEMENT_PREFIXES))
    ).filter(years.condition)
    mean_exprs = {}
    for element, columns in MONTH_COLUMNS.items():
        for i, column in enumerate(columns):
            reading = (
                _null_if_placeholder_sql(f"readings[{i}]", element)
                if skip_placeholders
                else f"readings[{i}]"
            )
            mean_exprs[column] = f"avg({reading}) FILTER (WHERE element = '{element}')"
    flag_exprs = {
        f"has_{element}": f"bool_or(element = '{element}')"
        for element in ELEMENT_PREFIXES
    }
    with_state_df = with_state(
        parsed_df, state_codes_df.filter(sql_in("state", states))
    )
    return with_state_df.groupBy("state", "year").agg(
        *to_aliased_columns(**mean_exprs, **flag_exprs)
    )


def county_releases(lines_df: DataFrame) -> DataFrame:
    """Return the valid county lines, each with its twelve monthly ``readings``."""
    parsed_df = parse_valid_lines(
        lines_df.filter(
            f"county_id IS NOT NULL AND {sql_in('element', ELEMENT_PREFIXES)}"
        )
    )
    return parsed_df.selectExpr(*RELEASE_KEYS, *RELEASE_ORDER, "readings")


def county_monthly(releases_df: DataFrame) -> DataFrame:
    """Pivot the latest release of each element per county and year into the columns of :func:`state_monthly`.

    Placeholders become null and are not backfilled from older releases. Also supports streaming DataFrames.
    """
    latest_sql_template = "max_by(readings, struct({})) FILTER (WHERE element = '{}')"
    latest_df = releases_df.groupBy("county_id", "year").agg(
        *to_aliased_columns(
            **{
                element: latest_sql_template.format(", ".join(RELEASE_ORDER), element)
                for element in ELEMENT_PREFIXES
            }
        )
    )
    return latest_df.selectExpr(
        "county_id",
        "year",
        *(
            f"{_null_if_placeholder_sql(f'{element}[{i}]', element)} AS {column}"
            for element, columns in MONTH_COLUMNS.items()
            for i, column in enumerate(columns)
        ),
        *(f"{element} IS NOT NULL AS has_{element}" for element in ELEMENT_PREFIXES),
    )


def compute_season_weather(monthly_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute June rainfall and July-August means for the years with both temperature and precipitation."""
    complete_df = monthly_df.filter("has_temperature AND has_precipitation")
    return complete_df.select(
        *keys,
        "year",
        *to_aliased_columns(
            temp_ja=mean_ignore_nulls("t_jul", "t_aug"),
            prec_ja=mean_ignore_nulls("p_jul", "p_aug"),
            prec_ja_sq="prec_ja * prec_ja",
            prec_jun="p_jun",
        ),
    )


def with_june_shortfall(
    weather: DataFrame,
    keys: Sequence[str],
    baseline: Years | None = None,
    skip_missing: bool = False,
) -> DataFrame:
    """Add each location's ``mean_jun`` and ``p10_jun``, and ``jun_shortfall``, the rainfall deficit in its driest Junes.

    June rainfall only matters when it is very low, so the shortfall is the mean minus the year's rainfall
    when that is at or below the exact 10th percentile, and 0 otherwise. Both statistics use all of the location's
    years unless ``baseline`` restricts them. A null June value in those years makes the percentile null, and
    therefore every shortfall 0, unless ``skip_missing`` is set.
    """
    location_window = f"OVER (PARTITION BY {sql_column_list(keys)})"
    baseline_filter = baseline.condition if baseline else "true"
    baseline_rain_sql = f"CASE WHEN {baseline_filter} THEN prec_jun END"
    percentile_condition = (
        "true"
        if skip_missing
        else f"count_if({baseline_filter} AND prec_jun IS NULL) {location_window} = 0"
    )
    with_normals_df = weather.selectExpr(
        "*",
        f"avg({baseline_rain_sql}) {location_window} AS mean_jun",
        f"CASE WHEN {percentile_condition} THEN percentile({baseline_rain_sql}, 0.1D) {location_window} END AS p10_jun",
    )
    # Compare with a tolerance: mathematically equal means can differ in the last bit depending on summation order.
    return with_columns(
        with_normals_df,
        jun_shortfall="if(prec_jun <= p10_jun + 1e-12, mean_jun - prec_jun, 0D)",
    )


def compute_county_normals(
    monthly_df: DataFrame, baseline: Years = TRAINING_YEARS
) -> DataFrame:
    """Average every monthly column per county over the baseline years."""
    mean_exprs = to_aliased_columns(
        **{column: f"avg({column})" for column in ALL_MONTH_COLUMNS}
    )
    return monthly_df.filter(baseline.condition).groupBy("county_id").agg(*mean_exprs)


def compute_climate_anomalies(
    releases_df: DataFrame, baseline: Years = TRAINING_YEARS
) -> DataFrame:
    """Return each monthly reading from the latest release with its county's ``normal``, ``anomaly`` and ``z_score``.

    The window statistics are computed on one row per year; the months are only exploded at the end.
    """
    placeholder_cases = " ".join(
        f"WHEN '{element}' THEN {exact(value)}"
        for element, value in PLACEHOLDERS.items()
    )
    reading_exprs = (
        f"nullif(readings[{i}], CASE element {placeholder_cases} END) AS {quoted(month)}"
        for i, month in enumerate(MONTHS)
    )
    latest_df = get_latest_rows(releases_df, RELEASE_KEYS, RELEASE_ORDER).selectExpr(
        *RELEASE_KEYS, *reading_exprs
    )
    series_window = "OVER (PARTITION BY county_id, element)"
    baseline_exprs = [
        f"CASE WHEN {baseline.condition} THEN {quoted(month)} END" for month in MONTHS
    ]
    with_normals_df = with_columns(
        latest_df,
        readings=sql_array(map(quoted, MONTHS)),
        normals=sql_array(f"avg({value}) {series_window}" for value in baseline_exprs),
        spreads=sql_array(
            f"stddev_samp({value}) {series_window}" for value in baseline_exprs
        ),
    )
    exploded_df = with_normals_df.selectExpr(
        "*", "posexplode(readings) AS (i, reading)"
    ).filter("reading IS NOT NULL")
    return exploded_df.selectExpr(
        "county_id",
        "element",
        "year",
        "i + 1 AS month",
        "reading",
        "normals[i] AS normal",
        "reading - normal AS anomaly",
        "CASE WHEN spreads[i] > 0 THEN anomaly / spreads[i] END AS z_score",
    )


def find_analog_years(
    weather: DataFrame,
    keys: Sequence[str],
    year: int = TARGET_YEAR,
    candidate_years: Years = TRAINING_YEARS,
    n: int = 3,
) -> DataFrame:
    """Find each location's ``n`` past seasons with weather most similar to ``year``, ranked by distance.

    The distance is Euclidean, with each feature scaled by its standard deviation over the location's candidate years.
    """
    features = ("temp_ja", "prec_ja", "prec_jun")
    partition_clause = f"PARTITION BY {sql_column_list(keys)}"
    squared_distance_sql = " + ".join(
        f"""coalesce(pow(try_divide(
                {name} - max(CASE WHEN year = {year:d} THEN {name} END) OVER ({partition_clause}),
                stddev_samp(CASE WHEN {candidate_years.condition} THEN round({name}, 12) END) OVER ({partition_clause})), 2), 0D)"""
        for name in features
    )
    seasons_df = drop_null_rows(weather, features).filter(
        f"{candidate_years.condition} OR year = {year:d}"
    )
    distances_df = with_columns(
        seasons_df,
        distance=f"sqrt({squared_distance_sql})",
        has_year=f"bool_or(year = {year:d}) OVER ({partition_clause})",
    )
    ranked_df = distances_df.filter(f"has_year AND year != {year:d}").selectExpr(
        *map(quoted, keys),
        f"row_number() OVER ({partition_clause} ORDER BY round(distance, 9), year) AS position",
        "year AS analog_year",
        "distance",
    )
    return ranked_df.filter(f"position <= {n:d}")


def compute_rain_percentiles(
    lines_df: DataFrame,
    state_codes_df: DataFrame,
    years: Years = PANEL_YEARS,
    accuracy: int = 1000,
) -> DataFrame:
    """Compute the 10th, 50th and 90th percentiles of county rainfall by month, per state and nationally.

    The percentiles come from mergeable sketches, with a relative rank error of at most ``1 / accuracy``.
    Months stay as columns during aggregation, so each task holds few groups and avoids sort-based aggregation.
    """
    rain_df = parse_valid_lines(
        lines_df.filter("element = 'precipitation' AND county_id IS NOT NULL")
    ).filter(years.condition)
    monthly_stats_sql = sql_array(
        f"""struct({i + 1} AS month, count_if(readings[{i}] >= 0) AS n_values,
                   percentile_approx(readings[{i}], array(0.1D, 0.5D, 0.9D), {accuracy:d})
                       FILTER (WHERE readings[{i}] >= 0) AS points)"""
        for i in range(len(MONTHS))
    )
    with_state_df = with_state(rain_df, state_codes_df.filter(f"state != '{NATION}'"))
    percentiles_df = rollup_levels(
        with_state_df, [], {"state": ["state"], "nation": []}, months=monthly_stats_sql
    )
    return (
        percentiles_df.selectExpr(
            f"coalesce(state, '{NATION}') AS state", "inline(months)"
        )
        .filter("n_values > 0")
        .selectExpr(
            "state",
            "month",
            "n_values",
            "points[0] AS p10",
            "points[1] AS p50",
            "points[2] AS p90",
        )
    )
