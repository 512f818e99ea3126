"""Table profiling: shape, column coverage, centred values in long format, and correlations."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, avg, inline

from yieldframe.functions.expressions import (
    sql_array,
    sql_generate_rows,
    literal,
    to_aliased_columns,
    quoted,
)
from yieldframe.operators.moments import merge_moments, partial_moments


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row with the table's row count, column count and ``year`` range."""
    return df.agg(
        *to_aliased_columns(
            n_rows="count(*)",
            n_columns=str(len(df.columns)),
            first_year="min(year)",
            last_year="max(year)",
        )
    )


def profile_columns(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    order_by: str,
    min_values: int,
) -> DataFrame:
    """Return coverage, year range, mean, first value by ``order_by`` and a ``usable`` flag per group and measure."""
    profiles = []
    for measure in measures:
        column = quoted(measure)
        not_null_filter = f"FILTER (WHERE {column} IS NOT NULL)"
        profiles.append(
            f"""struct({literal(measure)} AS measure, count(*) AS n_rows, count({column}) AS n_values,
                min(year) {not_null_filter} AS first_year, max(year) {not_null_filter} AS last_year,
                avg(double({column})) AS mean_value,
                min_by(double({column}), {quoted(order_by)}) {not_null_filter} AS first_value,
                count({column}) >= {min_values:d} AS usable)"""
        )
    wide_df = df.groupBy(*keys).agg(*to_aliased_columns(profiles=sql_array(profiles)))
    return wide_df.select(*keys, inline("profiles"))


def center_features(
    seasons: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Unpivot the non-null feature values and add their deviations from the overall mean and the group mean.

    ``seasons`` has one row per group and year, which bounds the window size. The overall means are a
    single row, passed to the tasks as a scalar subquery.
    """
    means_expr = sql_array(f"avg({quoted(name)})" for name in features)
    group_window = Window.partitionBy(*keys)
    with_means = seasons.select(
        *keys,
        "year",
        *features,
        *to_aliased_columns(
            overall=seasons.selectExpr(means_expr).scalar(),
            own=array(*(avg(name).over(group_window) for name in features)),
        ),
    )
    unpivot_expr = sql_generate_rows(
        ["feature", "value", "overall_deviation", "group_deviation"],
        (
            (
                literal(name),
                quoted(name),
                f"{quoted(name)} - overall[{i}]",
                f"{quoted(name)} - own[{i}]",
            )
            for i, name in enumerate(features)
        ),
    )
    return with_means.selectExpr(*map(quoted, keys), "year", unpivot_expr).filter(
        "value IS NOT NULL"
    )


def pairwise_correlations(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each pair of columns over the rows where both are non-null.

    The result is null if either column is constant over those rows. Rows with the same null pattern share a
    covariance matrix, and each pair merges the patterns in which both columns are non-null. The input rows
    are therefore scanned once and are neither exploded nor shuffled.
    """
    names, n = sorted(variables), len(variables)
    not_null_flags = sql_array(f"nvl2({quoted(name)}, 'y', 'n')" for name in names)
    filled_df = df.selectExpr(
        f"concat_ws('', {not_null_flags}) AS _known",
        *(f"coalesce({quoted(name)}, 0) AS {quoted(name)}" for name in names),
    )
    pairs_expr = sql_generate_rows(
        ["a", "b"], ((str(a), str(b)) for a, b in combinations(range(n), 2))
    )
    pair_covariance = sql_array(
        f"covariance[{row} * {n} + {column}]" for row in "ab" for column in "ab"
    )
    summaries = (
        partial_moments(filled_df, ["_known"], names)
        .selectExpr("*", pairs_expr)
        .filter("substr(_known, a + 1, 1) = 'y' AND substr(_known, b + 1, 1) = 'y'")
        .selectExpr(
            "a",
            "b",
            "n_obs",
            "array(mean[a], mean[b]) AS mean",
            f"{pair_covariance} AS covariance",
        )
    )
    both_vary = "covariance[0] > pow(1e-13 * mean[0], 2) AND covariance[3] > pow(1e-13 * mean[1], 2)"
    all_pairs_df = df.sparkSession.sql(f"SELECT {pairs_expr}")
    return all_pairs_df.join(
        merge_moments(summaries, ["a", "b"]), ["a", "b"], "left"
    ).selectExpr(
        f"{sql_array(map(literal, names))}[a] AS variable_a",
        f"{sql_array(map(literal, names))}[b] AS variable_b",
        "coalesce(n_obs, 0) AS n_pairs",
        f"CASE WHEN {both_vary} THEN covariance[1] / sqrt(covariance[0] * covariance[3]) END AS correlation",
    )
