"""Classical inference on model tables from ``fit_histories(..., details=True)``.

Every statistic is computed from the fit's own row, so no extra shuffle is needed. Only regular fits
are reported; see :func:`filter_regular_fits`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from yieldframe.functions.distributions import (
    f_upper_tail,
    t_critical,
    t_two_sided_p_value,
)
from yieldframe.functions.expressions import (
    sql_all_not_null,
    with_columns,
    with_columns_no_pushdown,
    sql_generate_rows,
    sql_column_list,
    literal,
    to_aliased_columns,
    quoted,
)
from yieldframe.operators.regression import Model, fit_histories, prediction_sql

# Output columns of fit_diagnostics and residual_tests.
DIAGNOSTICS = (
    "df_model",
    "df_resid",
    "f_value",
    "f_p_value",
    "log_likelihood",
    "aic",
    "bic",
    "condition_number",
)
RESIDUAL_TESTS = (
    "durbin_watson",
    "skew",
    "kurtosis",
    "jarque_bera",
    "jarque_bera_p",
    "omnibus",
    "omnibus_p",
)


def filter_regular_fits(fits_df: DataFrame) -> DataFrame:
    """Keep the fits whose standard errors are defined, adding ``df_resid`` and the error variance ``sigma2``.

    All-zero terms are ignored. The remaining terms must be linearly independent and leave a non-zero residual.
    """
    regular_df = fits_df.filter("model_rank = n_terms AND n_obs > n_terms AND sse > 0")
    return with_columns(
        regular_df,
        df_resid="n_obs - n_terms",
        sigma2="try_divide(sse, n_obs - n_terms)",
    )


def term_inference(
    fits_df: DataFrame, keep_cols: Sequence[str], confidence_level: float = 0.95
) -> DataFrame:
    """Return the estimate, standard error, t-statistic, two-sided p-value and confidence interval per fit and term."""
    terms = fits_df.schema["coef"].dataType.names
    estimates_sql = sql_generate_rows(
        ["term", "coefficient", "std_error"],
        (
            (
                literal(name),
                f"coef.{quoted(name)}",
                f"sqrt(sigma2 * inverse_gram[{i * (len(terms) + 1)}])",
            )
            for i, name in enumerate(terms)
        ),
    )
    t_critical_df = filter_regular_fits(fits_df).withColumn(
        "reach", t_critical("df_resid", confidence_level)
    )
    terms_df = t_critical_df.selectExpr("*", estimates_sql).filter("std_error > 0")
    return terms_df.select(
        *keep_cols,
        "term",
        "coefficient",
        "std_error",
        *to_aliased_columns(
            t_value="coefficient / std_error",
            p_value=t_two_sided_p_value("coefficient / std_error", "df_resid"),
            ci_low="coefficient - reach * std_error",
            ci_high="coefficient + reach * std_error",
        ),
    )


def fit_diagnostics(fits_df: DataFrame) -> DataFrame:
    """Add the F-test, Gaussian log-likelihood, AIC and BIC to each regular fit."""
    stats_df = with_columns(
        filter_regular_fits(fits_df),
        df_model="bigint(n_terms - 1)",
        f_value="try_divide(greatest(sst - sse, 0D), n_terms - 1) / sigma2",
        log_likelihood="-n_obs / 2 * (ln(2 * pi() * sse / n_obs) + 1)",
    )
    return with_columns(
        stats_df,
        f_p_value=f_upper_tail("f_value", "df_model", "df_resid"),
        aic="2 * n_terms - 2 * log_likelihood",
        bic="n_terms * ln(n_obs) - 2 * log_likelihood",
    )


def with_omnibus_test(moments_df: DataFrame) -> DataFrame:
    """Add the K-squared statistic (D'Agostino, Belanger and D'Agostino, 1990). Requires at least 8 observations."""
    temp_exprs = {
        "_n": "CASE WHEN n_obs >= 8 THEN double(n_obs) END",
        # Z-score of the skewness.
        "_y": "skew * sqrt((_n + 1) * (_n + 3) / (6 * (_n - 2)))",
        "_beta2": "3 * (_n * _n + 27 * _n - 70) * (_n + 1) * (_n + 3) / ((_n - 2) * (_n + 5) * (_n + 7) * (_n + 9))",
        "_w2": "sqrt(2 * (_beta2 - 1)) - 1",
        "_z_skew": "asinh(_y * sqrt((_w2 - 1) / 2)) / sqrt(ln(_w2) / 2)",
        # Z-score of the kurtosis, following Anscombe and Glynn (1983).
        "_variance": "24 * _n * (_n - 2) * (_n - 3) / (pow(_n + 1, 2) * (_n + 3) * (_n + 5))",
        "_x": "(kurtosis - 3 * (_n - 1) / (_n + 1)) / sqrt(_variance)",
        "_root_beta1": """6 * (_n * _n - 5 * _n + 2) / ((_n + 7) * (_n + 9))
            * sqrt(6 * (_n + 3) * (_n + 5) / (_n * (_n - 2) * (_n - 3)))""",
        "_a": "6 + 8 / _root_beta1 * (2 / _root_beta1 + sqrt(1 + 4 / pow(_root_beta1, 2)))",
        "_z_kurtosis": """(1 - 2 / (9 * _a) - cbrt(try_divide(1 - 2 / _a, 1 + _x * sqrt(2 / (_a - 4)))))
            / sqrt(2 / (9 * _a))""",
    }
    return moments_df.select(
        "*",
        *to_aliased_columns(
            **temp_exprs, omnibus="pow(_z_skew, 2) + pow(_z_kurtosis, 2)"
        ),
    ).drop(*temp_exprs)


def residual_tests(fits_df: DataFrame) -> DataFrame:
    """Add the Durbin-Watson statistic and the Jarque-Bera and omnibus normality tests to each regular fit."""
    moment_sql = "aggregate(residuals, 0D, (total, r) -> total + pow(r, {0})) / n_obs / pow(sse / n_obs, {0} / 2)"
    diffs_sql = "zip_with(slice(residuals, 2, int(n_obs)), slice(residuals, 1, int(n_obs) - 1), (a, b) -> a - b)"
    moments_df = with_columns(
        filter_regular_fits(fits_df),
        durbin_watson=f"aggregate({diffs_sql}, 0D, (total, change) -> total + change * change) / sse",
        skew=moment_sql.format(3),
        kurtosis=moment_sql.format(4),
    )
    stats_df = with_columns(
        with_omnibus_test(moments_df),
        jarque_bera="n_obs * (skew * skew + pow(kurtosis - 3, 2) / 4) / 6",
    )
    return with_columns(
        stats_df, jarque_bera_p="exp(-jarque_bera / 2)", omnibus_p="exp(-omnibus / 2)"
    )


def prediction_intervals(
    seasons_df: DataFrame,
    keys: Sequence[str],
    model: Model,
    confidence_level: float = 0.95,
) -> DataFrame:
    """Forecast each group's post-training seasons, with a prediction interval and whether it ``covered`` the actual.

    ``seasons_df`` has one row per group and year. The rows to forecast are collected in the same aggregation
    as the fit, which avoids a join.
    """
    regressors = ["1D", *map(quoted, model.terms)]
    # The matrix is symmetric, so compute the quadratic form from its lower triangle.
    row_sums = (
        " + ".join(
            f"inverse_gram[{i * len(regressors) + j}] * {regressors[j]}"
            for j in range(i + 1)
        )
        + " / 2"
        for i in range(len(regressors))
    )
    leverage_sql = (
        "2 * ("
        + " + ".join(
            f"{regressor} * ({row_sum})"
            for regressor, row_sum in zip(regressors, row_sums)
        )
        + ")"
    )
    holdout_sql = f"""collect_list(struct({sql_column_list(["year", model.target, *model.terms])}))
        FILTER (WHERE year > {model.years.last:d} AND {sql_all_not_null(model.terms)})"""
    fits_df = filter_regular_fits(
        fit_histories(seasons_df, keys, [model], {"_later": holdout_sql}, details=True)
    )
    holdout_df = fits_df.withColumn(
        "reach", t_critical("df_resid", confidence_level)
    ).selectExpr("*", "inline(_later)")
    return with_columns_no_pushdown(holdout_df, leverage=leverage_sql).selectExpr(
        *map(quoted, keys),
        "year",
        f"{prediction_sql(model.terms)} AS predicted",
        f"{quoted(model.target)} AS actual",
        "sqrt(sigma2 * (1 + leverage)) AS std_error",
        "predicted - reach * std_error AS lower",
        "predicted + reach * std_error AS upper",
        "actual BETWEEN lower AND upper AS covered",
    )
