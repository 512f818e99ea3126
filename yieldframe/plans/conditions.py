"""Weekly crop condition ratings and the season-level features derived from them.

Ratings are first averaged per location and week using partial (map-side) aggregation, so a
county with many observers does not cause skew. All later steps operate on those weekly rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame

from yieldframe.functions.agronomy import (
    RATING_BUCKETS,
    condition_index,
    rating_bucket,
    rating_label,
)
from yieldframe.functions.expressions import (
    sql_all_not_null,
    sql_array,
    with_columns,
    with_columns_no_pushdown,
    sql_column_list,
    sql_all_equal,
    to_aliased_columns,
    sql_in,
    quoted,
)
from yieldframe.functions.text import published_number, week_number
from yieldframe.operators.checks import require_columns
from yieldframe.operators.joins import asof_join
from yieldframe.operators.lines import fit_lines
from yieldframe.operators.rollup import rollup_levels
from yieldframe.settings import (
    COMMODITY,
    MIN_SEASONS,
    NATION,
    PANEL_YEARS,
    RATING_YEARS,
    STATES,
    Years,
)

# Week numbers: the July-August range, its midpoint, and the baseline week for the June-to-August trend.
FIRST_WEEK, LAST_WEEK = 27, 35
MIDDLE_WEEK = 31
EARLY_WEEK = 24
MIDSUMMER_WEEKS = tuple(range(FIRST_WEEK, LAST_WEEK + 1))
FEATURE_WEEKS = (EARLY_WEEK, *MIDSUMMER_WEEKS)
CURVE_COLUMNS = tuple(f"week_{week}" for week in MIDSUMMER_WEEKS)

MIDSUMMER_FILTER = f"week BETWEEN {FIRST_WEEK} AND {LAST_WEEK}"
_HAS_REQUIRED_KEYS = sql_all_not_null(["county_id", "year", "week"])


def _ge_for_week_sql(week: int) -> str:
    return f"max(ge) FILTER (WHERE week = {week})"


# SQL aggregate for each season feature, over a location's weekly rows. 'gex' stands for good or excellent.
CONDITION_FEATURES = {
    "gex_ja_mean": f"avg(ge) FILTER (WHERE {MIDSUMMER_FILTER})",
    "gex_ja_min": f"min(ge) FILTER (WHERE {MIDSUMMER_FILTER})",
    "fair_ja_mean": f"avg(fair) FILTER (WHERE {MIDSUMMER_FILTER})",
    "pvp_ja_max": f"max(pvp) FILTER (WHERE {MIDSUMMER_FILTER})",
    "cond_index_ja_mean": f"avg(cond_index) FILTER (WHERE {MIDSUMMER_FILTER})",
    "gex_week31": f"coalesce({_ge_for_week_sql(MIDDLE_WEEK)}, 0D)",
    "gex_trend": f"coalesce({_ge_for_week_sql(LAST_WEEK)}, 0D) - coalesce({_ge_for_week_sql(EARLY_WEEK)}, 0D)",
}
# Sums and counts behind the weekly means. Unlike means, they can be updated incrementally as new ratings arrive.
WEEKLY_TOTAL_AGGREGATES = {
    f"{bucket}_{agg_func}": f"{agg_func}(pct) FILTER (WHERE bucket = '{bucket}')"
    for bucket in RATING_BUCKETS
    for agg_func in ("sum", "count")
}


def get_rating_series_filter(level: str, commodity: str = COMMODITY) -> dict[str, str]:
    """Return the survey column values that identify a crop's state- or county-level ratings."""
    return {
        "source_desc": "SURVEY",
        "group_desc": "FIELD CROPS",
        "commodity_desc": commodity,
        "statisticcat_desc": "CONDITION",
        "agg_level_desc": level,
    }


def with_week_and_label(records: DataFrame) -> DataFrame:
    """Add the parsed ``week`` and rating ``label`` columns to survey records."""
    return with_columns_no_pushdown(
        records,
        week=week_number("reference_period_desc"),
        label=rating_label("unit_desc"),
    )


def _select_ratings(records: DataFrame, level: str, commodity: str) -> DataFrame:
    series_filter = get_rating_series_filter(level, commodity)
    require_columns(
        records,
        [*series_filter, "year", "reference_period_desc", "unit_desc"],
        "The survey table",
    )
    return with_week_and_label(records.filter(sql_all_equal(**series_filter)))


def extract_state_ratings(
    records: DataFrame,
    states: Sequence[str] = STATES,
    years: Years = RATING_YEARS,
    commodity: str = COMMODITY,
) -> DataFrame:
    """Extract state ratings from flattened survey responses. ``week`` is null if the period has no week number."""
    filtered = records.filter(f"{sql_in('state_alpha', states)} AND {years.condition}")
    return _select_ratings(filtered, "STATE", commodity).selectExpr(
        "page_id",
        "position",
        "state_alpha AS state",
        "year",
        "week",
        "label",
        "amount AS pct",
        "reference_period_desc",
    )


def extract_county_ratings(extract: DataFrame, commodity: str = COMMODITY) -> DataFrame:
    """Return the county ratings in the bulk extract that have a non-null county, year and week number."""
    require_columns(
        extract, ["record_id", "county_id", "value", "load_time"], "The survey extract"
    )
    valid_ratings = _select_ratings(extract, "COUNTY", commodity).filter(
        _HAS_REQUIRED_KEYS
    )
    return with_columns(valid_ratings, pct=published_number("value")).selectExpr(
        "record_id", "county_id", "year", "week", "label", "pct", "load_time"
    )


def get_rejected_ratings(extract: DataFrame, commodity: str = COMMODITY) -> DataFrame:
    """Return the raw rating records rejected by :func:`extract_county_ratings`, with a ``reason`` column."""
    reason = "CASE WHEN county_id IS NULL THEN 'no_county' WHEN year IS NULL THEN 'no_year' ELSE 'no_week' END"
    return with_columns(
        _select_ratings(extract, "COUNTY", commodity).filter(
            f"NOT {_HAS_REQUIRED_KEYS}"
        ),
        reason=reason,
    ).drop("week", "label")


def assign_rating_buckets(ratings: DataFrame) -> DataFrame:
    """Add a ``bucket`` column and drop ratings with a null week or an unknown label."""
    return with_columns(ratings, bucket=rating_bucket("label")).filter(
        "week IS NOT NULL AND bucket IS NOT NULL"
    )


def bucket_mean_sql(bucket: str, predicate: str = "true") -> str:
    """Build the SQL aggregate for a bucket's mean percentage (0 if empty) over :func:`assign_rating_buckets` output."""
    return f"coalesce(avg(pct) FILTER (WHERE {predicate} AND bucket = '{bucket}'), 0D)"


def aggregate_weekly_conditions(
    ratings: DataFrame, keys: Sequence[str], combine: Literal["mean", "sum"] = "mean"
) -> DataFrame:
    """Compute ``ge``, ``fair``, ``pvp``, ``cond_index`` and ``n_ratings`` per location and week.

    The models expect each bucket to be the mean of its ratings, so excellent 10 and good 50 give 30.
    With ``combine='sum'`` the per-label means are summed instead, giving the conventional share of 60.
    """
    if combine == "mean":
        aggregates = {bucket: bucket_mean_sql(bucket) for bucket in RATING_BUCKETS}
    elif combine == "sum":
        aggregates = {
            bucket: " + ".join(
                bucket_mean_sql(bucket, sql_all_equal(label=label)) for label in labels
            )
            for bucket, labels in RATING_BUCKETS.items()
        }
    else:
        raise ValueError(f"Ratings are combined by 'mean' or 'sum', not {combine!r}")
    weekly = (
        assign_rating_buckets(ratings)
        .groupBy(*keys, "year", "week")
        .agg(*to_aliased_columns(**aggregates, n_ratings="count(*)"))
    )
    return with_columns(weekly, cond_index=condition_index()).selectExpr(
        "* EXCEPT (n_ratings)", "n_ratings"
    )


def weekly_totals(ratings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the :data:`WEEKLY_TOTAL_AGGREGATES` per location and week."""
    return (
        assign_rating_buckets(ratings)
        .groupBy(*keys, "year", "week")
        .agg(*to_aliased_columns(**WEEKLY_TOTAL_AGGREGATES))
    )


def with_weekly_means(totals: DataFrame) -> DataFrame:
    """Add the bucket means and ``cond_index`` of :func:`aggregate_weekly_conditions` to :func:`weekly_totals` output."""
    means = {
        bucket: f"coalesce(try_divide({bucket}_sum, {bucket}_count), 0D)"
        for bucket in RATING_BUCKETS
    }
    return with_columns(with_columns(totals, **means), cond_index=condition_index())


def compute_season_features(weekly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the seven :data:`CONDITION_FEATURES`, never null, for each location and year with midsummer data."""
    feature_weeks = weekly.filter(f"week = {EARLY_WEEK} OR {MIDSUMMER_FILTER}")
    seasons = feature_weeks.groupBy(*keys, "year").agg(
        *to_aliased_columns(**CONDITION_FEATURES, last_week="max(week)")
    )
    return seasons.filter(f"last_week >= {FIRST_WEEK}").drop("last_week")


def compare_to_prior_periods(weekly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare each week's ``ge`` with the previous calendar week, the previous year and the prior five-year mean."""
    partition_cols = sql_column_list(keys)
    prior_week_window = f"OVER (PARTITION BY {partition_cols}, year ORDER BY bigint(week) RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    prior_years_window = f"OVER (PARTITION BY {partition_cols}, week ORDER BY bigint(year) RANGE BETWEEN {{}} PRECEDING AND 1 PRECEDING)"
    # Repartition by location so both windows share a single shuffle.
    return weekly.repartition(*keys).selectExpr(
        *map(quoted, keys),
        "year",
        "week",
        "ge",
        f"ge - max(ge) {prior_week_window} AS week_change",
        f"ge - max(ge) {prior_years_window.format(1)} AS year_change",
        f"avg(ge) {prior_years_window.format(5)} AS five_year_mean",
        f"count(ge) {prior_years_window.format(5)} AS n_prior_years",
    )


def fill_missing_weeks(weekly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fill in ``ge`` for every week from mid-June to the end of August, in each season with a midsummer report.

    ``origin`` is 'reported', 'interpolated' (linearly, between two reports) or 'carried' (forward- or
    back-filled from the nearest report). Each report is exploded into the weeks up to the next one,
    which avoids joining a calendar table.
    """
    season_partition = f"PARTITION BY {sql_column_list(keys)}, year"
    week_window = f"OVER ({season_partition} ORDER BY week)"
    reports = weekly.selectExpr(
        *map(quoted, keys),
        "year",
        "week AS reported_week",
        "ge",
        f"lead(week) {week_window} AS next_week",
        f"lead(ge) {week_window} AS next_ge",
        f"if(lag(week) {week_window} IS NULL, {EARLY_WEEK}, greatest(week, {EARLY_WEEK})) AS from_week",
        f"bool_or({MIDSUMMER_FILTER}) OVER ({season_partition}) AS has_midsummer",
    )
    to_week = f"least(next_week - 1, {LAST_WEEK})"
    exploded = reports.filter(f"has_midsummer AND from_week <= {to_week}").selectExpr(
        "*", f"explode(sequence(from_week, {to_week})) AS week"
    )
    is_between_reports = "week > reported_week AND next_week IS NOT NULL"
    return exploded.selectExpr(
        *map(quoted, keys),
        "year",
        "week",
        f"if({is_between_reports}, ge + (next_ge - ge) * (week - reported_week) / (next_week - reported_week), ge) AS ge",
        f"if(week = reported_week, 'reported', if({is_between_reports}, 'interpolated', 'carried')) AS origin",
    )


def compute_features_as_of(
    ratings: DataFrame, keys: Sequence[str], cutoff_months: Sequence[int] = (8, 9, 10)
) -> DataFrame:
    """Compute the point-in-time midsummer mean and minimum ``ge`` from ratings loaded before each cutoff month.

    This keeps late-arriving and revised ratings from leaking into backtests. ``final_gex_ja_min`` uses
    all records. Cutoffs stay as columns until the last step to avoid duplicating ratings per cutoff.
    """
    load_month_expr = "(year(load_time) - bigint(year)) * 12 + month(load_time)"
    midsummer_ratings = with_columns(
        assign_rating_buckets(ratings).filter(MIDSUMMER_FILTER),
        months_in=load_month_expr,
    )
    as_of_aggregates = {
        f"ge_{month:d}": f"CASE WHEN min(months_in) < {month} THEN {bucket_mean_sql('ge', f'months_in < {month}')} END"
        for month in cutoff_months
    }
    weekly = midsummer_ratings.groupBy(*keys, "year", "week").agg(
        *to_aliased_columns(ge=bucket_mean_sql("ge"), **as_of_aggregates)
    )
    snapshots = sql_array(
        f"struct({month} AS cutoff_month, count({ge_col}) AS n_weeks, avg({ge_col}) AS gex_ja_mean, min({ge_col}) AS gex_ja_min)"
        for month, ge_col in zip(cutoff_months, as_of_aggregates)
    )
    seasons = weekly.groupBy(*keys, "year").agg(
        *to_aliased_columns(views=snapshots, final_gex_ja_min="min(ge)")
    )
    return seasons.selectExpr(
        *map(quoted, keys), "year", "inline(views)", "final_gex_ja_min"
    ).filter("n_weeks > 0")


def pivot_midsummer_curves(weekly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot midsummer ``ge`` into columns ``week_27`` to ``week_35``, with one row per location and year."""
    week_columns = to_aliased_columns(
        **{
            column: _ge_for_week_sql(week)
            for column, week in zip(CURVE_COLUMNS, MIDSUMMER_WEEKS)
        }
    )
    return weekly.filter(MIDSUMMER_FILTER).groupBy(*keys, "year").agg(*week_columns)


def aggregate_conditions_by_area(
    weekly: DataFrame,
    harvest: DataFrame,
    counties: DataFrame,
    harvest_years: Years = PANEL_YEARS,
) -> DataFrame:
    """Roll up weekly county conditions to state and national level, weighted by the latest prior harvested area."""
    areas = harvest.filter(f"harvest_ha > 0 AND {harvest_years.condition}").join(
        counties, "county_id"
    )
    weighted = asof_join(
        weekly,
        areas.select("county_id", "year", "state", "harvest_ha"),
        ["county_id"],
        harvest_years.last,
    )
    weighted_means = {
        name: f"sum({name} * harvest_ha) / sum(harvest_ha)"
        for name in (*RATING_BUCKETS, "cond_index")
    }
    aggregates = {
        "n_counties": "count(*)",
        "weight_ha": "sum(harvest_ha)",
        **weighted_means,
    }
    totals = rollup_levels(
        weighted, ["year", "week"], {"state": ["state"], "nation": []}, **aggregates
    )
    return totals.selectExpr(
        "level", f"coalesce(state, '{NATION}') AS state", "year", "week", *aggregates
    )


def compute_rating_skill(
    weekly: DataFrame,
    detrended: DataFrame,
    counties: DataFrame,
    min_obs: int = MIN_SEASONS,
) -> DataFrame:
    """Fit a linear regression of county yield deviations on ``ge`` for each state and week."""
    deviations = detrended.join(counties, "county_id").select(
        "county_id", "year", "state", "deviation"
    )
    fits = fit_lines(
        weekly.join(deviations, ["county_id", "year"]),
        ["state", "week"],
        "ge",
        "deviation",
    )
    return fits.filter(f"n_obs >= {min_obs:d}").selectExpr(
        "state", "week", "n_obs", "slope AS coef", "intercept", "r2"
    )
