"""Out-of-sample validation of models fitted to yearly histories.

Every input has one row per group and year. Each method collects a group's history once, in a single
shuffle, regardless of the number of refits.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame

from yieldframe.functions.expressions import (
    Expression,
    sql_all_not_null,
    with_columns,
    sql_column_list,
    literal,
    to_aliased_columns,
    quoted,
)
from yieldframe.functions.linalg import (
    LeastSquares,
    batch_udf,
    to_list_array,
    to_struct_array,
)
from yieldframe.operators.regression import (
    Model,
    all_terms,
    coefficient_struct_sql,
    fit_histories,
    collect_history_sql,
    prediction_sql,
    training_rows,
    unpack_histories,
    with_terms,
)
from yieldframe.settings import Years


def _struct_sql(columns: Iterable[str]) -> str:
    return f"struct({sql_column_list(dict.fromkeys(columns))})"


def forecast_year(
    seasons_df: DataFrame,
    keys: Sequence[str],
    models: Sequence[Model],
    year: int,
    min_obs: int = 1,
    carry: Mapping[str, Expression] | None = None,
) -> DataFrame:
    """Fit the models per group and return the model table with a forecast for ``year``.

    Adds ``forecast``, ``actual`` and ``error`` (forecast minus actual), which are null when an input is null.
    ``has_target_row`` flags whether the group has a row for that year, and ``scorable`` whether that row
    has the model's inputs.
    """
    if any(year in model.years for model in models):
        raise ValueError(
            f"{year} is a training year, so its forecast would already know the outcome"
        )
    terms = all_terms(models)
    columns = [
        name
        for model in models
        for name in (model.target, *model.terms, *model.requires)
    ]
    year_filter = " OR ".join(
        [f"year = {year:d}", *dict.fromkeys(model.years.condition for model in models)]
    )
    target_row_sql = f"any_value({_struct_sql(columns)}) FILTER (WHERE year = {year:d})"
    fits_df = fit_histories(
        seasons_df.filter(year_filter),
        keys,
        models,
        {"_row": target_row_sql, **(carry or {})},
        min_obs=min_obs,
    )

    def case_by_model_sql(values: Iterable[str]) -> str:
        cases = " ".join(
            f"WHEN {literal(model.name)} THEN {value}"
            for model, value in zip(models, values)
        )
        return f"CASE model {cases} END"

    scored_df = with_columns(
        fits_df,
        has_target_row="_row IS NOT NULL",
        scorable=case_by_model_sql(model.scorable("_row") for model in models),
        actual=case_by_model_sql(f"_row.{quoted(model.target)}" for model in models),
        forecast=prediction_sql(terms, "_row"),
    )
    return scored_df.selectExpr("* EXCEPT (_row)", "forecast - actual AS error")


def backtest(
    seasons_df: DataFrame,
    keys: Sequence[str],
    models: Sequence[Model],
    year: int,
    min_obs: int = 1,
    carry: Mapping[str, Expression] | None = None,
) -> DataFrame:
    """Run :func:`forecast_year` and drop the groups that cannot be scored in that year."""
    return forecast_year(seasons_df, keys, models, year, min_obs, carry).filter(
        "scorable"
    )


def rolling_backtest(
    seasons_df: DataFrame,
    keys: Sequence[str],
    model: Model,
    test_years: Years,
    min_obs: int,
) -> DataFrame:
    """Forecast each test year from an expanding window that runs from the model's first year to the prior year.

    Returns one row per group and test year that has all terms and at least ``min_obs`` earlier training rows.
    """
    model = replace(model, years=Years(model.years.first, test_years.last - 1))
    n_terms, test_year_range, min_obs = (
        len(model.terms),
        range(test_years.first, test_years.last + 1),
        max(min_obs, 1),
    )

    def fit_expanding_windows(histories):
        years, matrices = unpack_histories(histories, n_terms)
        counts = np.zeros((len(matrices), len(test_year_range)), dtype=np.int64)
        coefficients = np.zeros((*counts.shape, n_terms + 1))
        for year_idx, test_year in enumerate(test_year_range):
            train_mask = years < test_year
            counts[:, year_idx] = train_mask.sum(axis=1)
            has_min_obs = counts[:, year_idx] >= min_obs
            if has_min_obs.any():
                train_matrices = (
                    matrices[has_min_obs] * train_mask[has_min_obs, :, None]
                )[:, : counts[:, year_idx].max()]
                coefficients[has_min_obs, year_idx] = LeastSquares(
                    train_matrices
                ).coefficients
        return to_struct_array(counts=counts, coefficients=coefficients)

    test_filter = f"{test_years.condition} AND {sql_all_not_null(model.terms)}"
    histories_df = (
        with_terms(
            seasons_df.filter(f"{model.years.condition} OR {test_years.condition}"),
            model,
        )
        .groupBy(*keys)
        .agg(
            *to_aliased_columns(
                _history=collect_history_sql(model),
                _rows=f"collect_list({_struct_sql(['year', model.target, *model.terms])}) FILTER (WHERE {test_filter})",
            )
        )
    )
    fits_df = histories_df.withColumn(
        "fits",
        batch_udf(
            fit_expanding_windows, "counts ARRAY<BIGINT>, coefficients ARRAY<DOUBLE>"
        )("_history"),
    )
    year_idx_sql = f"(_row.year - {test_years.first})"
    per_year_df = fits_df.selectExpr(
        *map(quoted, keys), "fits", "explode(_rows) AS _row"
    ).selectExpr(
        "*",
        f"fits.counts[{year_idx_sql}] AS n_obs",
        f"slice(fits.coefficients, {year_idx_sql} * {n_terms + 1} + 1, {n_terms + 1}) AS coefficients",
    )
    scorable_df = with_columns(
        per_year_df.filter(f"n_obs >= {min_obs:d}"),
        coef=coefficient_struct_sql(list(model.terms), "coefficients"),
    )
    return scorable_df.selectExpr(
        *map(quoted, keys),
        "_row.year",
        "n_obs",
        f"{prediction_sql(model.terms, '_row')} AS forecast",
        f"_row.{quoted(model.target)} AS actual",
        "forecast - actual AS error",
    )


def leave_one_year_out(
    seasons_df: DataFrame, keys: Sequence[str], model: Model, min_obs: int
) -> DataFrame:
    """Run leave-one-out cross-validation per group, returning each held-out prediction and the group's ``cv_rmse``.

    The held-out errors are derived exactly from a single full fit, so no per-fold refit is needed.
    """
    n_terms = len(model.terms)

    def cross_validate(histories):
        years, matrices = unpack_histories(histories, n_terms)
        valid_mask = ~np.isnan(years)
        errors = LeastSquares(matrices).held_out_errors() * valid_mask
        return to_struct_array(
            year=to_list_array(np.nan_to_num(years).astype(np.int32), valid_mask),
            actual=to_list_array(matrices[:, :, -1], valid_mask),
            error=to_list_array(errors, valid_mask),
            cv_rmse=np.sqrt(np.vecdot(errors, errors) / valid_mask.sum(axis=1)),
        )

    histories_df = (
        training_rows(seasons_df, model)
        .groupBy(*keys)
        .agg(*to_aliased_columns(_history=collect_history_sql(model)))
    )
    cv_udf = batch_udf(
        cross_validate,
        "year ARRAY<INT>, actual ARRAY<DOUBLE>, error ARRAY<DOUBLE>, cv_rmse DOUBLE",
    )
    cv_df = histories_df.filter(
        f"size(_history) >= {min_obs * (n_terms + 3):d}"
    ).withColumn("held", cv_udf("_history"))
    per_year_df = cv_df.selectExpr(
        "*",
        "inline(arrays_zip(held.year, held.actual, held.error)) AS (year, actual, error)",
    )
    return per_year_df.selectExpr(
        *map(quoted, keys),
        "year",
        "actual + error AS predicted",
        "actual",
        "error",
        "held.cv_rmse",
    )
