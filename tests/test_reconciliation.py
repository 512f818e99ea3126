"""Test hierarchical forecast reconciliation against a dense weighted least squares projection."""

import numpy as np
import pandas as pd
import pytest

from tests.support import brute_force as brute
from tests.support.tables import assert_tables_equal
from yieldframe.operators.reconciliation import reconcile

MEASURES = [
    "yield_bu_acre",
    "trend",
    "jun_shortfall",
    "temp_ja",
    "prec_ja",
    "prec_ja_sq",
    "dummy_2003",
]
LEVELS = {
    "farm": ["state", "county_id", "farm_id"],
    "county": ["state", "county_id"],
    "state": ["state"],
    "nation": [],
}


def select_eligible_rows(tables) -> pd.DataFrame:
    state_by_county = dict(
        tables.duck.sql("SELECT county_id, state FROM counties").fetchall()
    )
    eligible = []
    for _, rows, fit in brute.fit_by_group(
        tables.stated("panel_first_rows"), "farm_id", min_obs=15
    ):
        holdout = rows[
            (rows.year == 2020)
            & (rows.acres_harvested > 0)
            & rows.county_id.isin(state_by_county)
        ]
        for row in holdout.dropna(subset=MEASURES).itertuples():
            farm_attrs = {
                "county_id": row.county_id,
                "state": state_by_county[row.county_id],
                "acres_harvested": row.acres_harvested,
            }
            eligible.append(pd.concat([fit.rows, holdout]).assign(**farm_attrs))
    return pd.concat(eligible)


def test_reconciled_forecast_matches_dense_projection(tables):
    rows = select_eligible_rows(tables)
    nodes = []
    shares = []
    acres = rows.groupby("farm_id").acres_harvested.first()
    for level, keys in LEVELS.items():
        for (_, *key_values), group in rows.groupby(["intercept", *keys]):
            weights = group.acres_harvested / group.groupby(
                "year"
            ).acres_harvested.transform("sum")
            series = brute.with_model_terms(
                group[MEASURES]
                .mul(weights, axis=0)
                .groupby(group.year)
                .sum()
                .reset_index()
            )
            fit = brute.OlsFit(brute.training(series), brute.BASELINE_TERMS)
            member_acres = acres * acres.index.isin(group.farm_id)
            shares.append(member_acres / member_acres.sum())
            metrics = {
                "acres_harvested": member_acres.sum(),
                "actual_yield": series.yield_bu_acre.iloc[-1],
            }
            metrics |= {
                "base_forecast": fit.forecast_2020(series),
                "base_rmse": fit.metrics()["rmse"],
            }
            nodes.append(
                {
                    "level": level,
                    "state": "US",
                    **dict(zip(keys, key_values)),
                    **metrics,
                }
            )
    expected = pd.DataFrame(nodes)
    shares = np.array(shares)
    inverse_rmse = 1 / expected.base_rmse.clip(0.01).to_numpy()
    reconciled = (
        shares
        @ np.linalg.lstsq(
            shares * inverse_rmse[:, None], expected.base_forecast * inverse_rmse
        )[0]
    )
    expected = expected.assign(
        reconciled_forecast=reconciled,
        production_bu=reconciled * expected.acres_harvested,
    )
    result = tables.query("reconciled_yield_forecast")
    assert_tables_equal(result, expected, atol=1e-7)
    totals = result.groupby("level").production_bu.sum()
    np.testing.assert_allclose(totals, totals["nation"], rtol=1e-12)


@pytest.mark.parametrize(
    "total, error, expected",
    [
        (15.0, 1.0, [15, 10, 20]),
        (24.0, 1.0, [20, 12, 28]),
        (20.0, 0.0, [20, 12, 28]),
        (None, 1.0, [15, 10, 20]),
    ],
    ids=[
        "adds up already",
        "shared by variance",
        "a sure parent",
        "a parent without a forecast",
    ],
)
def test_reconciles_parent_with_two_leaves(spark, total, error, expected):
    rows = [
        ("all", None, 2.0, total, error),
        ("leaf", 1, 1.0, 10.0, 1.0),
        ("leaf", 2, 1.0, 20.0, 2.0),
    ]
    nodes_df = spark.createDataFrame(
        rows,
        "level string, id int, acres double, base_forecast double, base_rmse double",
    )
    result = (
        reconcile(nodes_df, {"leaf": ["id"], "all": []}, "acres").sort("id").collect()
    )
    assert [row.reconciled_forecast for row in result] == pytest.approx(
        expected, abs=1e-3
    )
