"""Grouped Huber regression with a fixed threshold, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame

from yieldframe.functions.expressions import (
    sql_array,
    exact,
    to_aliased_columns,
    quoted,
)
from yieldframe.functions.linalg import (
    batch_udf,
    safe_divide,
    to_struct_array,
    to_vectors,
)
from yieldframe.operators.checks import drop_null_rows
from yieldframe.operators.joins import broadcast_if_small
from yieldframe.operators.moments import group_moments
from yieldframe.operators.regression import (
    Model,
    coefficient_struct_sql,
    fit_moments,
    training_rows,
)
from yieldframe.storage import materialize

# The Huber loss has zero curvature beyond the threshold. A small positive value keeps the Hessian invertible.
OUTLIER_CURVATURE = 1e-4
STEP_TOLERANCE = 1e-6

# Per-group optimiser state: the best coefficients so far, their loss, the next trial coefficients, the
# directional derivative of the loss along the step from best to trial, and a convergence flag.
_SEARCH_STATE_SCHEMA = "best ARRAY<DOUBLE>, loss DOUBLE, trial ARRAY<DOUBLE>, descent DOUBLE, settled BOOLEAN"
_INITIAL_SEARCH_STATE = """struct(
    array(coef.*) AS best, double('inf') AS loss, array(coef.*) AS trial, 0D AS descent, false AS settled)"""


def _evaluate_huber_loss(
    df: DataFrame, keys: Sequence[str], model: Model, threshold: float
) -> DataFrame:
    """Compute each group's mean loss, gradient and lower-triangular Hessian entries at the ``trial`` coefficients."""
    term_exprs = ["1D", *map(quoted, model.terms)]
    fitted_sql = " + ".join(f"trial[{i}] * {term}" for i, term in enumerate(term_exprs))
    residuals_df = df.selectExpr(
        "*",
        f"{quoted(model.target)} - ({fitted_sql}) AS _residual",
        f"greatest(least(_residual, {exact(threshold)}), {exact(-threshold)}) AS _clipped",
        f"if(_clipped = _residual, 1D, {exact(OUTLIER_CURVATURE)} * _clipped / _residual) AS _curvature",
    )
    lower_triangle = [
        (a, b) for i, a in enumerate(term_exprs) for b in term_exprs[: i + 1]
    ]
    return residuals_df.groupBy(*keys).agg(
        *to_aliased_columns(
            loss="avg(_clipped * (_residual - _clipped / 2))",
            gradient=sql_array(
                f"-sum(_clipped * {term}) / count(*)" for term in term_exprs
            ),
            hessian=sql_array(
                f"sum(_curvature * {a} * {b}) / count(*)" for a, b in lower_triangle
            ),
        )
    )


def _next_search_state(n_params: int) -> Column:
    """Return the next optimiser state: take a Newton step if the trial reduced the loss, otherwise backtrack."""

    def update_state(state, loss, gradient, hessian):
        best, trial = (to_vectors(state.field(name)) for name in ("best", "trial"))
        best_loss = state.field("loss").to_numpy()
        descent = state.field("descent").to_numpy()
        loss = loss.to_numpy()
        gradient, (row_idx, col_idx) = to_vectors(gradient), np.tril_indices(n_params)
        full_hessian = np.zeros((len(best), n_params, n_params))
        full_hessian[:, row_idx, col_idx] = full_hessian[:, col_idx, row_idx] = (
            to_vectors(hessian)
        )
        newton_step = -np.linalg.solve(full_hessian, gradient[:, :, None])[:, :, 0]

        accepted = loss <= best_loss * (1 + 1e-13)
        backtrack_factor = safe_divide(
            -descent / 2, loss - best_loss - descent, ~accepted
        ).clip(0.05, 0.5)
        new_best = np.where(accepted[:, None], trial, best)
        step = np.where(
            accepted[:, None], newton_step, (trial - best) * backtrack_factor[:, None]
        )
        return to_struct_array(
            best=new_best,
            loss=np.where(accepted, loss, best_loss),
            trial=new_best + step,
            descent=np.where(
                accepted, np.vecdot(gradient, newton_step), descent * backtrack_factor
            ),
            settled=np.abs(step).max(axis=1) <= STEP_TOLERANCE,
        )

    return batch_udf(update_state, _SEARCH_STATE_SCHEMA)(
        "search", "loss", "gradient", "hessian"
    )


def fit_huber(
    df: DataFrame,
    keys: Sequence[str],
    model: Model,
    threshold: float,
    min_obs: int,
    max_iter: int = 300,
) -> DataFrame:
    """Minimise the mean Huber loss per group, returning ``n_obs``, the ``coef`` struct and ``mean_loss``.

    The loss is quadratic for residuals up to ``threshold`` and linear beyond it. Groups with too few rows,
    linearly dependent terms or a null key are dropped. Starting from the OLS solution, Newton's method usually
    converges in four or five iterations. Each iteration shuffles only partial sums, skips converged groups, and
    checkpoints the optimiser state, which is never collected to the driver.
    """
    columns = [*model.terms, model.target]
    n_params = len(model.terms) + 1
    training_df = materialize(
        training_rows(drop_null_rows(df, keys), model).select(*keys, *columns)
    )
    ols_fits_df = fit_moments(group_moments(training_df, keys, columns), keys, model)
    eligible_df = ols_fits_df.filter(
        f"n_obs >= {min_obs:d} AND model_rank = {n_params}"
    )
    state_df = materialize(
        eligible_df.select(
            *keys, "n_obs", *to_aliased_columns(search=_INITIAL_SEARCH_STATE)
        )
    )
    converged_df = state_df.limit(0)
    for _ in range(max_iter):
        converged_df = converged_df.unionByName(state_df.filter("search.settled"))
        active_df = state_df.filter("NOT search.settled")
        n_active = active_df.count()
        if n_active == 0:
            coef_sql = coefficient_struct_sql(list(model.terms), "search.trial")
            return converged_df.select(
                *keys,
                "n_obs",
                *to_aliased_columns(coef=coef_sql, mean_loss="search.loss"),
            )
        active_df = broadcast_if_small(active_df, n_active)
        trials_df = training_df.join(active_df, list(keys)).selectExpr(
            "*", "search.trial"
        )
        evaluated_df = _evaluate_huber_loss(trials_df, keys, model, threshold).join(
            active_df, list(keys)
        )
        state_df = materialize(
            evaluated_df.select(
                *keys, "n_obs", *to_aliased_columns(search=_next_search_state(n_params))
            )
        )
    raise RuntimeError(f"The robust fit did not settle in {max_iter} passes")
