"""Test minimum trace (MinT) reconciliation with correlated errors against a dense matrix reference."""

from functools import cache

import numpy as np
import pandas as pd
import pytest

from tests.support import brute_force as brute
from tests.support.tables import assert_tables_equal
from tests.test_reconciliation import LEVELS, MEASURES, select_eligible_rows
from yieldframe import Years
from yieldframe.operators.minimum_trace import reconcile_correlated

NODES_SCHEMA = "level string, id int, acres double, base_forecast double, base_rmse double, residuals map<int, double>"
TWO_LEVELS = {"leaf": ["id"], "all": []}


def dense_covariance(residuals, rmse):
    n_years = residuals.shape[1]
    off_diagonal = ~np.eye(len(rmse), dtype=bool)
    scaled = (
        residuals
        * n_years**0.5
        / np.linalg.norm(residuals, axis=1, keepdims=True).clip(0.01)
    )
    correlations = scaled @ scaled.T / n_years
    variances = (scaled**2 @ scaled.T**2 / n_years - correlations**2) / (n_years - 1)
    shrinkage = min(
        variances[off_diagonal].sum() / (correlations[off_diagonal] ** 2).sum(), 1
    )
    return (shrinkage * ~off_diagonal + (1 - shrinkage) * correlations) * np.outer(
        rmse, rmse
    ), shrinkage


def reference_reconcile(shares, forecasts, covariance):
    weighted_shares = np.linalg.solve(covariance, shares).T
    return shares @ np.linalg.solve(
        weighted_shares @ shares, weighted_shares @ forecasts
    )


@cache
def dense_forecasts(tables) -> tuple[pd.DataFrame, dict[str, np.ndarray]]:
    rows = select_eligible_rows(tables)
    nodes = []
    shares = []
    residuals = []
    acres = rows.groupby("farm_id").acres_harvested.first()
    for level, keys in LEVELS.items():
        for (_, *key_values), group in rows.groupby(["intercept", *keys]):
            weights = group.acres_harvested / group.groupby(
                "year"
            ).acres_harvested.transform("sum")
            series = group[MEASURES].mul(weights, axis=0).groupby(group.year).sum()
            design = series.assign(yield_bu_acre=1.0, prec_ja_sq=series.prec_ja**2)
            coefficients, _, rank, _ = np.linalg.lstsq(
                design[:-1], series.yield_bu_acre[:-1], rcond=1e-12
            )
            node_residuals = (series.yield_bu_acre - design @ coefficients).reindex(
                range(1988, 2020), fill_value=0
            )
            member_acres = acres * acres.index.isin(group.farm_id)
            shares.append(member_acres / member_acres.sum())
            residuals.append(node_residuals)
            metrics = {
                "acres_harvested": member_acres.sum(),
                "actual_yield": series.yield_bu_acre.iloc[-1],
            }
            metrics["base_forecast"] = design.iloc[-1] @ coefficients
            metrics["base_rmse"] = (
                node_residuals @ node_residuals / (len(series) - 1 - rank)
            ) ** 0.5
            nodes.append(
                {
                    "level": level,
                    "state": "US",
                    **dict(zip(keys, key_values)),
                    **metrics,
                }
            )
    nodes = pd.DataFrame(nodes)
    shares = np.array(shares)
    base_forecasts = nodes.base_forecast.to_numpy()
    rmse = nodes.base_rmse.clip(0.01).to_numpy()
    covariance, shrinkage = dense_covariance(np.array(residuals), rmse)
    return nodes.assign(shrinkage=shrinkage), {
        "separate": base_forecasts,
        "bottom_up": shares
        @ nodes.dropna(subset="farm_id").sort_values("farm_id").base_forecast,
        "independent": reference_reconcile(shares, base_forecasts, np.diag(rmse**2)),
        "correlated": reference_reconcile(shares, base_forecasts, covariance),
    }


def test_correlated_forecast_matches_generalised_least_squares(tables):
    nodes, forecasts = dense_forecasts(tables)
    reconciled = forecasts["correlated"]
    expected = nodes.assign(
        reconciled_forecast=reconciled, production_bu=reconciled * nodes.acres_harvested
    )
    actual = tables.query("correlated_yield_forecast")
    assert_tables_equal(actual, expected, atol=1e-7)
    totals = actual.groupby("level").production_bu.sum()
    np.testing.assert_allclose(totals, totals["nation"], rtol=1e-11)
    assert np.abs(reconciled - forecasts["independent"]).max() > 1e-3


def test_skill_metrics_match_dense_reference(tables):
    (nodes, forecasts), expected = dense_forecasts(tables), []
    for level, level_nodes in nodes.groupby("level"):
        errors = {
            method: values[level_nodes.index] - level_nodes.actual_yield
            for method, values in forecasts.items()
        }
        weights = level_nodes.acres_harvested / level_nodes.acres_harvested.sum()
        baseline_rmse = (weights @ errors["separate"] ** 2) ** 0.5
        for method, error in errors.items():
            rmse = (weights @ error**2) ** 0.5
            expected.append(
                (
                    level,
                    method,
                    len(level_nodes),
                    weights @ error,
                    weights @ abs(error),
                    rmse,
                    rmse / baseline_rmse,
                )
            )
    actual = tables.query("reconciliation_skill")
    assert_tables_equal(
        actual, pd.DataFrame(expected, columns=actual.columns), rtol=1e-6, atol=1e-7
    )


@pytest.mark.parametrize(
    "total, residuals, shrinkage, expected",
    [
        (24.0, {1: 1.0, 2: -2.0}, 1.0, [20, 12, 28]),
        (24.0, None, None, [20, 12, 28]),
        (None, {1: 1.0, 3: None, 9: 5.0}, 0.2, [15, 10, 20]),
    ],
    ids=["shrunk to independence", "no residuals", "a parent without a forecast"],
)
def test_reconciles_parent_with_two_leaves(
    spark, total, residuals, shrinkage, expected
):
    rows = [
        ("all", None, 2.0, total, 1.0),
        ("leaf", 1, 1.0, 10.0, 1.0),
        ("leaf", 2, 1.0, 20.0, 2.0),
    ]
    nodes = spark.createDataFrame([(*row, residuals) for row in rows], NODES_SCHEMA)
    actual = reconcile_correlated(nodes, TWO_LEVELS, "acres", Years(1, 3), shrinkage)
    assert actual.columns == [*nodes.columns, "reconciled_forecast", "shrinkage"]
    assert [
        row.reconciled_forecast for row in actual.sort("id").collect()
    ] == pytest.approx(expected)


def test_empty_input_returns_no_rows_and_zero_shrinkage_raises(spark):
    nodes = spark.createDataFrame([], NODES_SCHEMA)
    assert reconcile_correlated(nodes, TWO_LEVELS, "acres", Years(1, 3)).isEmpty()
    with pytest.raises(ValueError, match="shrinkage"):
        reconcile_correlated(nodes, TWO_LEVELS, "acres", Years(1, 3), shrinkage=0)
