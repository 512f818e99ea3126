"""Tests for county-level models and estimates, using brute-force references, defining conditions or held-out yields."""

import math
from itertools import product

import numpy as np
import pandas as pd
import pytest

from tests.support import brute_force as brute
from tests.support.tables import assert_tables_equal, to_pandas
from yieldframe.functions.expressions import with_columns
from yieldframe.plans import climate, imputation
from yieldframe.plans.climate import ALL_MONTH_COLUMNS

KEYS = ["county_id", "year"]
OUTLOOK_KEYS = ["year", "known_month", "level", "state", "county_id"]


@pytest.fixture(scope="module")
def deviations(tables):
    detrended = tables.stated("county_detrended_yield").query("year <= 2019")
    return detrended.merge(tables.stated("county_climate_latest"), on=KEYS)


def standardize(df: pd.DataFrame) -> pd.DataFrame:
    return ((df - df.mean()) / df.std(ddof=0).where(df.nunique() > 1)).fillna(0.0)


def test_county_forecast(tables):
    panel = tables.stated("county_feature_panel").merge(
        tables.stated("county_condition_annual"), on=KEYS, how="left"
    )
    expected = [
        {
            "county_id": county,
            "model": model,
            **fit.metrics("n_obs", "r2", "rmse"),
            **backtest,
        }
        for model, terms in (
            ("baseline", brute.BASELINE_TERMS),
            ("augmented", brute.AUGMENTED_TERMS),
        )
        for county, rows, fit in brute.fit_by_group(panel, "county_id", terms)
        if (backtest := fit.backtest(rows))
    ]
    assert_tables_equal(tables.query("county_forecast_run"), expected)


def test_in_season_outlook(tables):
    monthly = tables.stated("county_climate_latest").set_index(KEYS)
    harvest = tables.stated("county_soybeans")
    shortfall = tables.stated("county_june_shortfall").set_index(KEYS).jun_shortfall
    state_by_county = dict(
        tables.duck.sql("SELECT county_id, state FROM counties").fetchall()
    )
    outlooks = []
    for county, _, fit in brute.fit_by_group(
        tables.stated("county_feature_panel"), "county_id", min_obs=15
    ):
        county_climate = monthly.loc[county].sort_index()
        county_harvest = harvest.query("county_id == @county and acres_harvested > 0")
        normals = county_climate.loc[1988:2019].mean()
        for year, month in product(range(2020, 2025), range(5, 9)):
            prior_acres = (
                county_harvest[county_harvest.year < year]
                .sort_values("year")
                .acres_harvested
            )
            if county not in state_by_county or prior_acres.empty:
                continue
            observed = county_climate.reindex([year]).iloc[0].fillna(normals)
            july, august = (
                observed if month >= required_month else normals
                for required_month in (7, 8)
            )
            temp, precip = (
                np.nanmean([july[f"{prefix}_jul"], august[f"{prefix}_aug"]])
                for prefix in "tp"
            )
            june_shortfall = shortfall.get((county, year), 0) * (month > 5)
            forecast = fit.at(
                dict(
                    zip(
                        brute.BASELINE_TERMS,
                        [1, year - 1987, june_shortfall, temp, precip, precip**2, 0],
                    )
                )
            )
            measures = {
                "n_counties": 1,
                "acres": prior_acres.iloc[-1],
                "production_bu": forecast * prior_acres.iloc[-1],
            }
            for region in (
                ("county", state_by_county[county], county),
                ("state", state_by_county[county], None),
                ("nation", "US", None),
            ):
                outlooks.append(
                    dict(zip(OUTLOOK_KEYS, (year, month, *region))) | measures
                )
    totals = (
        pd.DataFrame(outlooks).groupby(OUTLOOK_KEYS, dropna=False).sum().reset_index()
    )
    expected = totals.assign(forecast_yield=totals.production_bu / totals.acres)
    assert_tables_equal(tables.query("in_season_outlook_run"), expected)


def test_forward_selection(tables, deviations):
    candidates = sorted(
        f"{prefix}_{month}"
        for prefix in "tp"
        for month in ("apr", "may", "jun", "jul", "aug", "sep")
    )
    train_df = deviations.dropna(subset=candidates).merge(
        tables.duck.sql("FROM counties").df(), on="county_id"
    )
    expected = []
    for state, rows in train_df.assign(
        intercept=1.0, yield_bu_acre=train_df.deviation
    ).groupby("state"):
        selected = ["intercept"]
        for step in range(1, 5) if len(rows) >= 20 else ():
            r2 = {
                name: brute.OlsFit(rows, [*selected, name]).metrics()["r2"]
                for name in candidates
                if name not in selected
            }
            selected.append(max(r2, key=lambda name: round(r2[name], 9)))
            expected.append(
                {
                    "state": state,
                    "step": step,
                    "feature": selected[-1],
                    "n_obs": len(rows),
                    "r2": r2[selected[-1]],
                }
            )
    assert_tables_equal(tables.query("forward_month_selection"), expected)


def test_lasso_satisfies_kkt_conditions(tables, deviations):
    train_df = deviations.dropna(subset=ALL_MONTH_COLUMNS)
    result = (
        tables.query("sparse_monthly_weather_fit")
        .set_index("feature")
        .loc[ALL_MONTH_COLUMNS]
    )
    x = standardize(train_df[ALL_MONTH_COLUMNS]).to_numpy()
    beta = result.coefficient.to_numpy()
    neg_gradient = x.T @ (train_df.deviation.to_numpy() - x @ beta) / len(train_df)
    assert set(result.n_obs) == {len(train_df)}
    assert beta.any() and not beta.all()
    np.testing.assert_allclose(
        neg_gradient[beta != 0], 0.1 * np.sign(beta[beta != 0]), atol=1e-8
    )
    assert (np.abs(neg_gradient[beta == 0]) <= 0.1 + 1e-8).all()


def test_loss_risk(tables):
    labels = tables.stated("county_detrended_yield").eval(
        "is_loss = yield_bu_acre < 0.9 * trend_yield"
    )
    rows = brute.with_model_terms(
        tables.stated("county_feature_panel").dropna(subset=["temp_ja", "prec_ja"])
    )
    rows = rows.merge(labels[[*KEYS, "is_loss"]], on=KEYS, how="left")
    terms = ["intercept", "jun_shortfall", "temp_ja", "prec_ja", "prec_ja_pow2"]
    train_df = rows[rows.year <= 2019].dropna(subset="is_loss")
    test_df = rows[rows.year > 2019]
    x = train_df[terms].to_numpy()
    y = train_df.is_loss.to_numpy(float)
    beta = np.zeros(5)
    ridge = np.diag([0, 1, 1, 1, 1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x + ridge, x.T @ (p - y) + ridge @ beta
        )
    expected = test_df[[*KEYS, "is_loss"]].assign(
        probability=1 / (1 + np.exp(-test_df[terms].to_numpy() @ beta))
    )
    assert_tables_equal(tables.query("yield_loss_risk"), expected, atol=1e-5)


def test_climate_zones(tables):
    monthly = tables.stated("county_climate_latest").query("1988 <= year <= 2019")
    profiles = standardize(
        monthly.groupby("county_id")[ALL_MONTH_COLUMNS].mean().dropna()
    )
    result = tables.query("climate_zone_clusters").set_index("county_id").sort_index()
    assert list(result.index) == list(profiles.index)
    assert list(result.zone.unique()) == list(range(1, 9))

    def compute_centroid_distances(zones):
        centroids = profiles.groupby(zones).mean().to_numpy()
        return np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)

    distances = compute_centroid_distances(result.zone)
    np.testing.assert_allclose(
        result.distance,
        distances[np.arange(len(distances)), result.zone - 1],
        atol=1e-9,
    )
    assert (distances.argmin(axis=1) == result.zone - 1).mean() >= 0.98
    for seed in range(20):
        zones = np.random.default_rng(seed).permutation(len(profiles)) % 8
        for _ in range(30):
            zones = compute_centroid_distances(zones).argmin(axis=1)
        assert (result.distance**2).sum() <= 1.2 * (
            compute_centroid_distances(zones).min(axis=1) ** 2
        ).sum()


def test_condition_curve_pca(tables):
    weekly = tables.stated("county_condition_weekly").query("27 <= week <= 35")
    curves = weekly.pivot(index=KEYS, columns="week", values="ge").dropna()
    centred = (curves - curves.mean()).to_numpy()
    components = [
        v * np.sign(v[np.abs(v).argmax()])
        for v in np.linalg.svd(centred, full_matrices=False).Vh[:2]
    ]
    expected = curves.index.to_frame(index=False).assign(
        score_1=centred @ components[0], score_2=centred @ components[1]
    )
    assert_tables_equal(tables.query("condition_curve_components"), expected)


def test_approx_rain_percentiles_are_within_rank_error(tables):
    rain = tables.stated("climate_monthly_values").dropna(subset=["county_id", "state"])
    rain = rain.query(
        "element == 'precipitation' and 1988 <= year <= 2024 and state != 'US' and reading >= 0"
    )
    groups = (
        pd.concat([rain, rain.assign(state="US")]).groupby(["state", "month"]).reading
    )
    result = tables.query("approx_rain_percentiles")
    assert_tables_equal(
        result[["state", "month", "n_values"]],
        groups.size().reset_index(name="n_values"),
    )
    for row in result.itertuples():
        readings = groups.get_group((row.state, row.month))
        for q, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert (readings < estimate).sum() <= (q + 0.005) * len(readings) + 1
            assert (readings <= estimate).sum() >= (q - 0.005) * len(readings) - 1


def test_approx_distinct_county_counts_are_within_tolerance(tables):
    exact = tables.duck.sql(
        """SELECT commodity_desc, statisticcat_desc, if(year IS NULL, 'all', 'year') AS span, year::DOUBLE AS year,
                  count(*) AS n_rows, count(DISTINCT county_id) AS exact
           FROM survey_records WHERE county_id IS NOT NULL AND year IS NOT NULL
           GROUP BY commodity_desc, statisticcat_desc, ROLLUP (year)"""
    ).df()
    result = tables.query("approx_reporting_counties")
    joined = result.merge(exact)
    assert len(joined) == len(result) == len(exact)
    assert (
        (joined.approx_counties - joined.exact).abs()
        <= np.maximum(0.05 * joined.exact, 2)
    ).all()


@pytest.fixture(scope="module")
def filled(tables):
    return tables.query("withheld_yield_estimates")


def test_imputed_yield_rollup(tables, filled):
    acres = filled.acres_harvested.fillna(
        filled.groupby("county_id").acres_harvested.transform("mean")
    )
    state_rows = filled.assign(acres=acres, level="state")
    rollup_rows = pd.concat(
        [
            state_rows.dropna(subset="state"),
            state_rows.assign(level="nation", state="US"),
        ]
    )

    def weighted_mean(rows, column):
        return np.average(rows[column], weights=rows.acres) if len(rows) else math.nan

    expected = [
        {
            "level": level,
            "state": state,
            "year": year,
            "n_counties": len(counties),
            "n_unweighted": len(counties) - len(rows),
            "acres_harvested": rows.acres.sum(min_count=1),
            "yield_bu_acre": weighted_mean(rows, "yield_bu_acre"),
            "published_yield": weighted_mean(rows[~rows.is_estimated], "yield_bu_acre"),
            "estimated_share": weighted_mean(rows, "is_estimated"),
        }
        for (level, state, year), counties in rollup_rows.groupby(
            ["level", "state", "year"]
        )
        for rows in [counties[counties.acres > 0]]
    ]
    assert_tables_equal(tables.query("filled_yield_rollup"), expected)


def test_imputes_all_missing_yields_and_preserves_published_yields(tables, filled):
    harvest = tables.stated("county_soybeans")
    columns = [*KEYS, "yield_bu_acre"]
    assert_tables_equal(
        filled.loc[~filled.is_estimated, columns],
        harvest.dropna(subset="yield_bu_acre")[columns],
    )
    assert not filled.duplicated(KEYS).any()
    for source in (harvest, tables.stated("county_season_weather")):
        assert (
            source[KEYS].merge(filled, how="left").yield_bu_acre.between(5, 120).all()
        )


def test_imputes_every_year_for_listed_county_without_records(awkward):
    catalog = awkward.catalog
    counties = catalog.counties.union(
        awkward.spark.sql("SELECT 424242L, 'Nowhere', 'IA', NULL")
    )
    weather = climate.with_june_shortfall(
        catalog.county_weather, ["county_id"], skip_missing=True
    )
    inputs = imputation.build_imputation_inputs(
        weather, catalog.county_harvest, catalog.county_features, counties
    )
    imputed = to_pandas(imputation.impute_yields(inputs))
    assert set(imputed.groupby("county_id").yield_bu_acre.count()) == {37}
    assert list(imputed[imputed.county_id == 424242].basis) == ["neighbours"] * 37


def test_imputation_outperforms_naive_baselines_on_held_out_yields(sample):
    catalog = sample.catalog
    ground_truth = sample.stated("county_detrended_yield")
    holdout_condition = (
        "pmod(hash(county_id, year), 10) = 0 OR pmod(hash(county_id), 15) = 0"
    )
    harvest = with_columns(
        catalog.county_harvest,
        yield_bu_acre=f"CASE WHEN NOT ({holdout_condition}) THEN yield_bu_acre END",
    )
    weather = climate.with_june_shortfall(
        catalog.county_weather, ["county_id"], skip_missing=True
    )
    inputs = imputation.build_imputation_inputs(
        weather, harvest, catalog.county_features, catalog.counties
    )
    imputed = to_pandas(imputation.impute_yields(inputs)).rename(
        columns={"yield_bu_acre": "estimate"}
    )
    joined = imputed.merge(
        ground_truth.assign(
            year_mean=ground_truth.groupby("year").yield_bu_acre.transform("mean")
        ),
        on=KEYS,
    )

    def rmse(basis: str, prediction_col: str) -> float:
        rows = joined[joined.basis == basis]
        assert len(rows) > 100
        return math.sqrt(((rows[prediction_col] - rows.yield_bu_acre) ** 2).mean())

    assert rmse("county_history", "estimate") < 0.85 * rmse(
        "county_history", "trend_yield"
    )
    assert rmse("neighbours", "estimate") < rmse("neighbours", "year_mean")
