"""Grouped least-squares regression: fit a linear model for every group in a DataFrame.

There are two fitting strategies, and both return the same model table schema:

* :func:`fit_histories` is for groups with one row per year, such as farms. The training years
  bound the group size, so each group is collected into one array and decomposed directly. This
  stays accurate for the short, nearly singular histories that are common in real panel data.
* :func:`fit_pooled` is for groups of any size, such as all farms in a state. Spark aggregates each
  group to its means and covariances before the shuffle.

A model table contains the grouping keys, ``model``, ``n_obs``, ``model_rank``, the struct ``coef``
with one field per term, ``sse``, ``sst``, ``r2``, ``r2_adj`` and ``rmse``. Rank-deficient fits use
the minimum-norm solution, so a term that is always 0 gets coefficient 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from yieldframe.functions.expressions import (
    Expression,
    sql_all_not_null,
    sql_array,
    with_columns,
    sql_generate_rows,
    literal,
    to_aliased_columns,
    quoted,
)
from yieldframe.functions.linalg import (
    MOMENT_TOLERANCE,
    LeastSquares,
    batch_udf,
    rows_from_moments,
    to_list_array,
    to_moments,
    to_matrix_stack,
    to_struct_array,
)
from yieldframe.functions.text import finite_or_null
from yieldframe.operators.joins import salted_join
from yieldframe.operators.moments import group_moments
from yieldframe.settings import Years

INTERCEPT = "intercept"

_FIT_SCHEMA = "model_rank INT, coefficients ARRAY<DOUBLE>, sse DOUBLE, sst DOUBLE"
_DETAILS_SCHEMA = "n_terms INT, condition_number DOUBLE, inverse_gram ARRAY<DOUBLE>, residuals ARRAY<DOUBLE>"


@dataclass(frozen=True)
class Model:
    """Specification of a linear model with an intercept.

    Attributes:
        name: Value of the ``model`` column in a model table.
        target: The dependent variable column.
        terms: Mapping from term name to SQL expression.
        years: The years to train on.
        requires: Additional columns that must be non-null for training or scoring.
        training_only: Terms that may be null without making a row ineligible for scoring.
    """

    name: str
    target: str
    terms: Mapping[str, str]
    years: Years
    requires: tuple[str, ...] = ()
    training_only: tuple[str, ...] = ()

    def adding(self, name: str, *columns: str) -> Model:
        """Return a copy with a new name and ``columns`` added as terms."""
        return replace(
            self,
            name=name,
            terms={**self.terms, **{column: column for column in columns}},
        )

    @property
    def complete(self) -> str:
        """SQL predicate that all columns needed for training are non-null. Apply after :func:`with_terms`."""
        return sql_all_not_null([self.target, *self.terms, *self.requires])

    @property
    def in_training(self) -> str:
        """SQL predicate that a row belongs to the training set. Apply after :func:`with_terms`."""
        return f"({self.years.condition} AND {self.complete})"

    def scorable(self, struct_col: str | None = None) -> str:
        """Return a SQL predicate that the required scoring inputs are non-null in the row or in ``struct_col``."""
        return sql_all_not_null(
            [
                name
                for name in (*self.terms, *self.requires)
                if name not in self.training_only
            ],
            struct_col,
        )


def all_terms(models: Iterable[Model]) -> dict[str, str]:
    """Return the union of the models' terms, in order of first use."""
    terms: dict[str, str] = {}
    for model in models:
        for name, expression in model.terms.items():
            if terms.setdefault(name, expression) != expression:
                raise ValueError(f"The models disagree on the term {name}")
    return terms


def with_terms(df: DataFrame, *models: Model) -> DataFrame:
    """Add a column for each derived term, i.e. one whose SQL expression differs from its name."""
    derived_columns = {
        name: finite_or_null(f"({sql})")
        for name, sql in all_terms(models).items()
        if sql != name
    }
    return with_columns(df, **derived_columns) if derived_columns else df


def training_rows(df: DataFrame, model: Model) -> DataFrame:
    """Return the complete rows in the training years, with a column for every term."""
    return with_terms(df, model).filter(model.in_training)


def prediction_sql(
    terms: Iterable[str], struct_col: str | None = None, /, **values: str
) -> str:
    """Build the SQL expression that computes a prediction from the ``coef`` struct.

    Each term is read from the column of the same name, or from that field of ``struct_col``, unless
    ``values`` overrides it with a SQL expression. A null value makes the prediction null; a null
    coefficient marks a term that the model does not use.
    """
    prefix = f"{struct_col}." if struct_col else ""
    products = [
        f"nvl2(coef.{quoted(name)}, coef.{quoted(name)} * ({values.get(name, prefix + quoted(name))}), 0D)"
        for name in terms
    ]
    return "(" + " + ".join([f"coef.{INTERCEPT}", *products]) + ")"


def collect_history_sql(model: Model, terms: Iterable[str] | None = None) -> str:
    """Build a SQL aggregate that collects a group's training rows into one flat array.

    Each row is laid out as ``[year, 1, terms..., target]``. Any of ``terms`` that the model does not
    use are set to 0, which excludes them from the fit.
    """
    term_exprs = [
        quoted(name) if name in model.terms else "0" for name in terms or model.terms
    ]
    row_sql = sql_array(
        f"double({expression})"
        for expression in ("year", "1", *term_exprs, quoted(model.target))
    )
    return f"flatten(collect_list(CASE WHEN {model.in_training} THEN {row_sql} END))"


def _shared_history_sql(model: Model, models: Sequence[Model]) -> str:
    """Build one :func:`collect_history_sql` aggregate for all ``models`` with the same training rows as ``model``.

    The aggregate includes the terms of each of those models.
    """

    def get_training_key(spec: Model) -> tuple[str, Years, set[str]]:
        return spec.target, spec.years, {*spec.terms, *spec.requires}

    matching_models = [
        other for other in models if get_training_key(other) == get_training_key(model)
    ]
    return collect_history_sql(
        replace(matching_models[0], terms=all_terms(matching_models)), all_terms(models)
    )


def unpack_histories(
    histories: pa.Array, n_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a batch of histories into years and stacked ``[1, terms..., target]`` matrices, sorted by year."""
    matrices = to_matrix_stack(histories, n_terms + 3)
    years = np.where(matrices[:, :, 1] == 1, matrices[:, :, 0], np.nan)
    sort_indices = np.argsort(years, axis=1)
    years = np.take_along_axis(years, sort_indices, axis=1)
    if (np.diff(years, axis=1) == 0).any():
        raise ValueError(
            "A group has several rows for one year: remove the repeats, or use fit_pooled"
        )
    return years, matrices[np.arange(len(matrices))[:, None], sort_indices, 1:]


def coefficient_struct_sql(
    terms: Sequence[str], array_col: str, models: Sequence[Model] = ()
) -> str:
    """Build SQL that converts a coefficient array to a struct. A field is null for ``models`` without that term."""
    fields = [f"{array_col}[0] AS {INTERCEPT}"]
    for index, name in enumerate(terms, start=1):
        excluded_models = ", ".join(
            literal(model.name) for model in models if name not in model.terms
        )
        value = (
            f"CASE WHEN model NOT IN ({excluded_models}) THEN {array_col}[{index}] END"
            if excluded_models
            else f"{array_col}[{index}]"
        )
        fields.append(f"{value} AS {quoted(name)}")
    return f"struct({', '.join(fields)})"


def _summarise_fit(fit: LeastSquares) -> dict[str, np.ndarray]:
    sse, sst = fit.sums_of_squares()
    return {
        "model_rank": fit.rank,
        "coefficients": fit.coefficients,
        "sse": sse,
        "sst": sst,
    }


def _build_model_table(
    fitted_df: DataFrame, passthrough_cols: Sequence[str], models: Sequence[Model]
) -> DataFrame:
    unexplained_ratio = "try_divide(fit.sse, fit.sst)"
    return fitted_df.selectExpr(
        *map(quoted, passthrough_cols),
        "model",
        "n_obs",
        "fit.*",
        f"{coefficient_struct_sql(list(all_terms(models)), 'fit.coefficients', models)} AS coef",
        f"1 - {unexplained_ratio} AS r2",
        f"1 - {unexplained_ratio} * try_divide(n_obs - 1, n_obs - fit.model_rank) AS r2_adj",
        "sqrt(try_divide(fit.sse, n_obs - fit.model_rank)) AS rmse",
    ).drop("coefficients")


def fit_histories(
    seasons_df: DataFrame,
    keys: Sequence[str],
    models: Sequence[Model],
    carry: Mapping[str, Expression] | None = None,
    details: bool = False,
    min_obs: int = 1,
) -> DataFrame:
    """Fit every model to every group of a DataFrame with one row per group and year, in a single shuffle.

    Args:
        seasons_df: Input with a ``year`` column, unique on ``keys`` and ``year``. Missing values must be
            null, never NaN.
        keys: The grouping columns.
        models: The models to fit. Each produces one row per group with at least ``min_obs`` training rows.
            Models with the same training rows share one history array.
        carry: Additional aggregates over all of a group's rows, such as the row to forecast. They are
            returned with the fit, which avoids a second pass and a join.
        details: Whether to also return the columns needed for statistical inference: ``n_terms`` (the
            number of terms that are not always 0, including the intercept), ``condition_number``, the
            row-major ``inverse_gram``, and ``residuals`` in year order.
        min_obs: Minimum number of training rows required to fit a group.
    """
    carry = dict(carry or {})
    terms = list(all_terms(models))
    n_terms = len(terms)
    unused_term_mask = np.array(
        [
            [False, *(name not in model.terms for name in terms), False]
            for model in models
        ]
    )

    def fit_batch(histories, model_indices):
        years, matrices = unpack_histories(histories, n_terms)
        np.copyto(matrices, 0, where=unused_term_mask[model_indices.to_numpy(), None])
        fit = LeastSquares(matrices)
        if not details:
            return to_struct_array(**_summarise_fit(fit))
        return to_struct_array(
            **_summarise_fit(fit),
            n_terms=fit.used.sum(axis=1, dtype=np.int32),
            condition_number=fit.condition_number(),
            inverse_gram=fit.inverse_gram(),
            residuals=to_list_array(fit.residuals(), keep=~np.isnan(years)),
        )

    history_exprs = [_shared_history_sql(model, models) for model in models]
    history_cols = [
        f"_history_{history_exprs.index(aggregate)}" for aggregate in history_exprs
    ]
    history_aggs = dict(zip(history_cols, history_exprs))
    histories_df = (
        with_terms(seasons_df, *models)
        .groupBy(*keys)
        .agg(*to_aliased_columns(**history_aggs, **carry))
    )
    model_rows = [
        (literal(model.name), str(index), history_cols[index])
        for index, model in enumerate(models)
    ]
    unpivot_sql = sql_generate_rows(["model", "_model_number", "_history"], model_rows)
    per_model_df = with_columns(
        histories_df.selectExpr("*", unpivot_sql),
        n_obs=f"size(_history) div {n_terms + 3}",
    )
    eligible_df = per_model_df.filter(f"n_obs >= {min_obs:d}")
    fit_udf = batch_udf(
        fit_batch, f"{_FIT_SCHEMA}, {_DETAILS_SCHEMA}" if details else _FIT_SCHEMA
    )
    return _build_model_table(
        eligible_df.withColumn("fit", fit_udf("_history", "_model_number")),
        [*keys, *carry],
        models,
    )


def fit_moments(
    moments_df: DataFrame, passthrough_cols: Sequence[str], model: Model
) -> DataFrame:
    """Fit a model from ``group_moments`` output whose leading variables are the model's terms and then its target."""
    n_variables = len(model.terms) + 1

    def fit_batch(n_obs, mean, covariance):
        means, covariances = to_moments(mean, covariance)
        matrices = rows_from_moments(
            n_obs.to_numpy(),
            means[:, :n_variables],
            covariances[:, :n_variables, :n_variables],
        )
        return to_struct_array(
            **_summarise_fit(LeastSquares(matrices, MOMENT_TOLERANCE))
        )

    fitted_df = with_columns(
        moments_df,
        model=literal(model.name),
        fit=batch_udf(fit_batch, _FIT_SCHEMA)("n_obs", "mean", "covariance"),
    )
    return _build_model_table(fitted_df, passthrough_cols, [model])


def fit_pooled(df: DataFrame, keys: Sequence[str], model: Model) -> DataFrame:
    """Fit a model to every group, regardless of group size. If ``keys`` is empty, fit the whole DataFrame."""
    return fit_moments(
        group_moments(training_rows(df, model), keys, [*model.terms, model.target]),
        keys,
        model,
    )


def score(
    df: DataFrame,
    fits_df: DataFrame,
    keys: Sequence[str],
    model: Model,
    spread_by: str | None = None,
) -> DataFrame:
    """Join each row to its group's fitted model and add ``predicted``, which is null if any term is null.

    For large or skewed groups, set ``spread_by`` to a column to salt the join on, which distributes a
    group's rows across tasks.
    """
    df = with_terms(df, model)
    joined_df = (
        salted_join(df, fits_df, keys, spread_by, "inner")
        if spread_by
        else df.join(fits_df, list(keys))
    )
    return joined_df.selectExpr("*", f"{prediction_sql(model.terms)} AS predicted")
