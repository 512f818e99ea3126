"""Fixed-effects panel models, in which each unit (such as a farm) has its own intercept.

Unit effects are absorbed algebraically rather than encoded as dummy columns, so there may be any number
of units. Every input has one row per unit and year, which bounds the work per unit.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from yieldframe.functions.expressions import (
    with_columns,
    exact,
    sql_column_list,
    to_aliased_columns,
    quoted,
)
from yieldframe.operators.checks import drop_null_rows
from yieldframe.operators.moments import group_moments
from yieldframe.operators.regression import Model, fit_moments, training_rows
from yieldframe.storage import materialize


def fit_within(
    panel_df: DataFrame, keys: Sequence[str], unit_col: str, model: Model
) -> DataFrame:
    """Fit the within estimator per group and return the model table, with ``n_units``.

    All units in a group share the slopes. The model is fitted to values demeaned by unit, so ``r2`` is
    the within R-squared and the intercept is 0.
    """
    columns = [*model.terms, model.target]
    unit_window = f"OVER (PARTITION BY {sql_column_list([*keys, unit_col])})"
    demean_sql = "if(min({0}) {1} = max({0}) {1}, 0D, {0} - avg({0}) {1}) AS {0}"
    demeaned_df = training_rows(panel_df, model).selectExpr(
        *map(quoted, keys),
        *(demean_sql.format(quoted(name), unit_window) for name in columns),
        f"year = min(year) {unit_window} AS _opens_unit",
    )
    moments_df = group_moments(demeaned_df, keys, [*columns, "_opens_unit"])
    return fit_moments(
        with_columns(moments_df, n_units="bigint(rint(n_obs * element_at(mean, -1)))"),
        [*keys, "n_units"],
        model,
    )


def _year_normal_equations(histories_df: DataFrame) -> DataFrame:
    """Build the normal equations for the year effects as a sparse matrix, with unit effects absorbed.

    Each batch of units computes its partial sums with one matrix product. The result has at most one row
    per pair of years, with the right-hand side stored in ``pull`` on the diagonal.
    """

    def compute_partial_sums(batches):
        for batch in batches:
            seasons = batch.column(0)
            unit_idx = seasons.value_parent_indices().to_numpy()
            year, value = (field.to_numpy() for field in seasons.flatten().flatten())
            years, year_idx = np.unique(year, return_inverse=True)
            incidence = np.zeros((len(seasons), len(years)))
            incidence[unit_idx, year_idx] = 1.0
            obs_counts = incidence.sum(axis=1)
            gram = (
                np.diag(incidence.sum(axis=0)) - (incidence.T / obs_counts) @ incidence
            )
            rhs = np.diag(
                np.bincount(
                    year_idx,
                    value - (np.bincount(unit_idx, value) / obs_counts)[unit_idx],
                )
            )
            row, column = np.nonzero((gram != 0) | np.eye(len(years), dtype=bool))
            yield pa.record_batch(
                {
                    "year": years[row],
                    "other": years[column],
                    "weight": gram[row, column],
                    "pull": rhs[row, column],
                }
            )

    partial_df = histories_df.select("_seasons").mapInArrow(
        compute_partial_sums, "year INT, other INT, weight DOUBLE, pull DOUBLE"
    )
    return partial_df.groupBy("year", "other").agg(
        *to_aliased_columns(weight="sum(weight)", pull="sum(pull)")
    )


def _solve_year_effects(equations: list[Row]) -> dict[int, float]:
    """Solve for the year effects, constrained to average 0 within each connected component of years."""
    year_to_idx = {
        year: i for i, year in enumerate(sorted({entry.year for entry in equations}))
    }
    gram = np.zeros((len(year_to_idx), len(year_to_idx)))
    rhs = np.zeros(len(year_to_idx))
    for entry in equations:
        gram[year_to_idx[entry.year], year_to_idx[entry.other]] = entry.weight
        rhs[year_to_idx[entry.year]] += entry.pull
    connected = (gram != 0) | np.eye(len(year_to_idx), dtype=bool)
    for _ in range(len(year_to_idx).bit_length()):
        connected = connected @ connected
    return dict(zip(year_to_idx, np.linalg.solve(gram + connected, rhs).tolist()))


def unit_and_year_effects(
    panel_df: DataFrame, unit_col: str, value_col: str
) -> DataFrame:
    """Fit two-way fixed effects to the non-null values, giving ``unit_effect``, ``year_effect`` and their sum ``fitted``.

    Unlike simple means, this is correct for unbalanced panels. The least-squares problem is solved exactly
    in two passes over the units, rather than by alternating projections.
    """
    history_sql = (
        f"collect_list(struct(int(year) AS year, double({quoted(value_col)}) AS value))"
    )
    histories_df = materialize(
        drop_null_rows(panel_df, ["year", value_col])
        .groupBy(unit_col)
        .agg(*to_aliased_columns(_seasons=history_sql))
    )
    year_effects = _solve_year_effects(_year_normal_equations(histories_df).collect())
    map_entries = ", ".join(
        f"{year}, {exact(effect)}" for year, effect in year_effects.items()
    )
    lookup_sql = f"CAST(map({map_entries}) AS MAP<INT, DOUBLE>)"
    total_sql = f"aggregate(_seasons, 0D, (total, season) -> total + season.value - {lookup_sql}[season.year])"
    exploded_df = with_columns(
        histories_df, unit_effect=f"{total_sql} / size(_seasons)"
    ).selectExpr("*", "inline(_seasons)")
    return exploded_df.selectExpr(
        quoted(unit_col),
        "year",
        f"value AS {quoted(value_col)}",
        "unit_effect",
        f"{lookup_sql}[year] AS year_effect",
        "unit_effect + year_effect AS fitted",
    )
