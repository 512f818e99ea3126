"""Scenario forecasts based on assumed rather than observed conditions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from yieldframe.functions.expressions import (
    with_columns,
    sql_generate_rows,
    literal,
    quoted,
)
from yieldframe.operators.regression import (
    INTERCEPT,
    Model,
    fit_histories,
    prediction_sql,
    training_rows,
)


def fit_scenario(
    df: DataFrame,
    keys: Sequence[str],
    model: Model,
    assumptions: Mapping[str, str],
    min_obs: int = 1,
) -> DataFrame:
    """Return the model table with an ``assumed`` struct of term values and the resulting ``forecast``.

    ``assumptions`` maps a term to a SQL constant or an aggregate over the group's training
    rows. All other terms default to their training mean.
    """
    term_values = {INTERCEPT: "1"} | {
        name: assumptions.get(name, f"avg({quoted(name)})") for name in model.terms
    }
    assumed_sql = (
        "struct("
        + ", ".join(
            f"double({value}) AS {quoted(name)}" for name, value in term_values.items()
        )
        + ")"
    )
    fits_df = fit_histories(
        training_rows(df, model),
        keys,
        [model],
        {"assumed": assumed_sql},
        min_obs=min_obs,
    )
    return fits_df.selectExpr(
        "*", f"{prediction_sql(model.terms, 'assumed')} AS forecast"
    )


def scenario_breakdown(scenarios_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return one row per scenario and term with the coefficient, assumed value, their product and total forecast."""
    terms = scenarios_df.schema["coef"].dataType.names
    term_rows_sql = sql_generate_rows(
        ["term", "coefficient", "assumed_value"],
        (
            (literal(name), f"coef.{quoted(name)}", f"assumed.{quoted(name)}")
            for name in terms
        ),
    )
    # Adding 0 normalises -0.0 (a negative coefficient times 0) to 0.0.
    products_df = with_columns(
        scenarios_df.selectExpr("*", term_rows_sql),
        product="coefficient * assumed_value + 0D",
    )
    return products_df.selectExpr(
        *map(quoted, keep_cols),
        "term",
        "coefficient",
        "assumed_value",
        "product",
        "forecast",
    )
