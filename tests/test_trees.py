"""Test the gradient-boosted tree models, including their accuracy on holdout years."""

from contextlib import ExitStack

import numpy as np
import pandas as pd
import pytest

from tests.support.tables import assert_tables_equal, collect_sorted_rows, to_pandas
from yieldframe.functions.expressions import with_columns
from yieldframe.jobs.county_trees import (
    explain_county_trees,
    score_county_trees,
    train_county_trees,
)
from yieldframe.operators.trees import Boosting, TreeModel
from yieldframe.plans import harvest, nonlinear
from yieldframe.session import METHOD_LIMIT_SETTING, wide_rows

FAST_BOOSTING = Boosting(n_trees=4, depth=3)


def rmse(df: pd.DataFrame, forecast_col: str) -> float:
    return np.sqrt(((df[forecast_col] - df.actual) ** 2).mean())


def test_every_holdout_county_year_has_a_forecast(tables):
    keys = ["county_id", "year"]
    county_years = tables.stated("county_detrended_yield").merge(
        tables.stated("county_climate_latest")[keys]
    )
    holdout = county_years.merge(
        tables.stated("county_condition_annual")[keys], how="left", indicator=True
    ).query("year > 2019")
    expected = holdout[[*keys, "trend_yield"]].assign(
        has_ratings=holdout["_merge"] == "both", actual=holdout.yield_bu_acre
    )
    actual = tables.query("county_nonlinear_yield_model")
    assert_tables_equal(actual.drop(columns="predicted"), expected)
    assert actual.predicted.notna().all()


def test_rmse_improvement_over_trend_is_comparable_to_pooled_farm_model(sample):
    trees = sample.query("county_nonlinear_yield_model")
    pooled = sample.query("pooled_yield_learner")
    rmse_ratio = rmse(trees, "predicted") / rmse(trees, "trend_yield")
    assert rmse_ratio < min(
        0.95, 1.1 * rmse(pooled, "predicted") / rmse(pooled, "trend_forecast")
    )


def test_learns_threshold_interaction_regardless_of_partitioning(spark, tmp_path):
    pdf = pd.DataFrame(
        np.random.default_rng(0).integers(10, size=(3000, 3)),
        columns=["heat", "rain", "moon"],
    )
    train_df = spark.createDataFrame(pdf.reset_index()).selectExpr(
        "*", "double(NULL) AS never", "if(heat > 6 AND rain < 3, -10D, 0D) AS loss"
    )
    features = ["heat", "rain", "moon", "never"]
    first, second = (
        TreeModel.train(
            train_df.repartition(n), ["index"], features, "loss", FAST_BOOSTING
        )
        for n in (1, 5)
    )
    second.save(spark, str(tmp_path))
    (tmp_path / "000002").mkdir()
    loaded = TreeModel.load(spark, str(tmp_path))
    cases = [
        (9.0, 0.0, 1.0, 1.0),
        (9.0, 9.0, 1.0, None),
        (9.0, np.nan, None, None),
        (np.inf, 0.0, 0.0, 0.0),
    ]
    cases = spark.createDataFrame(
        cases, ", ".join(f"{name} double" for name in features)
    )
    assert [row.predicted for row in loaded.score(cases).collect()] == pytest.approx(
        [-10, 0, 0, 0]
    )
    assert first.importance() == loaded.importance()
    assert first.importance()["heat"] + first.importance()["rain"] == pytest.approx(1)


def test_scoring_avoids_udfs_and_prunes_unused_feature_columns(spark, tmp_path, capsys):
    path = str(tmp_path / "seasons")
    with_columns(
        spark.range(200),
        heat="double(id % 10)",
        moon="1D",
        loss="if(id % 10 > 6, -10D, 0D)",
    ).write.parquet(path)
    seasons = spark.read.parquet(path)
    model = TreeModel.train(seasons, ["id"], ["moon", "heat"], "loss", FAST_BOOSTING)
    predictions = model.score(seasons).select("predicted")
    predictions.explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<heat:double>" in plan
    assert "UDF" not in plan
    assert collect_sorted_rows(predictions.groupBy("predicted").count()) == [
        (-10, 60),
        (0, 140),
    ]


@pytest.mark.parametrize(
    "boosting", [Boosting(), Boosting(n_trees=5, depth=10, min_leaf_rows=1)]
)
def test_scores_match_mllib_including_split_thresholds_and_missing_values(
    spark, boosting
):
    features = ["heat", "rain", "wind"]
    rng = np.random.default_rng(0)
    scales = np.array([1, 2.0**-14, 1e9])
    pdf = pd.DataFrame(rng.integers(-8, 8, size=(3000, 3)) * scales, columns=features)
    train_df = spark.createDataFrame(
        pdf.assign(loss=rng.normal(scale=0.01, size=len(pdf))).reset_index()
    )
    model = TreeModel.train(train_df, ["index"], features, "loss", boosting)
    # Split thresholds lie halfway between the training values.
    values = (
        rng.choice([*np.arange(-9, 9, 0.5), np.nan, np.inf, -np.inf], size=(2000, 3))
        * scales
    )
    cases = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(values.tolist())], ["index", *features]
    )
    cases = with_columns(cases, heat="if(index % 20 = 0, NULL, heat)")
    actual, expected = (
        score(cases).select("index", "predicted")
        for score in (model.score, model.pipeline.transform)
    )
    assert_tables_equal(actual, expected, rtol=0, atol=1e-16)
    assert model.score(cases).columns == [*cases.columns, "predicted"]


def test_method_limit_is_restored_after_failures_and_overlapping_jobs(spark):
    original_limit = spark.conf.get(METHOD_LIMIT_SETTING)
    with ExitStack() as stack, pytest.raises(KeyError), wide_rows(spark):
        stack.enter_context(wide_rows(spark))
        assert spark.conf.get(METHOD_LIMIT_SETTING) == "8000" != original_limit
        raise KeyError
    assert spark.conf.get(METHOD_LIMIT_SETTING) == original_limit


def test_job_ranks_feature_importance_and_saved_model_ignores_holdout_yields(
    sample, tmp_path
):
    report = train_county_trees(
        sample.catalog, str(tmp_path / "real"), boosting=FAST_BOOSTING
    )
    importance = to_pandas(report.importance).sort_values("position")
    assert sorted(importance.input) == sorted(nonlinear.INPUT_COLUMNS)
    assert (
        importance.importance.is_monotonic_decreasing
        and importance.importance.sum() == pytest.approx(1)
    )

    altered_catalog = type(sample.catalog)(sample.spark, sample.folder)
    zeroed_harvest = with_columns(
        altered_catalog.county_harvest,
        yield_bu_acre="yield_bu_acre * int(year <= 2019)",
    )
    vars(altered_catalog)["county_detrended"] = harvest.detrend_yields(
        zeroed_harvest, ["county_id"]
    )
    train_county_trees(
        altered_catalog, str(tmp_path / "altered"), boosting=FAST_BOOSTING
    )
    rescored = score_county_trees(sample.catalog, str(tmp_path / "altered"))
    assert collect_sorted_rows(rescored.select("has_ratings").distinct()) == [
        (False,),
        (True,),
    ]
    assert_tables_equal(rescored, report.forecasts)
    partial_dependence = explain_county_trees(
        sample.catalog, str(tmp_path / "real"), inputs=["t_jul"]
    )
    assert sorted(partial_dependence.select("input", "step").collect()) == [
        ("t_jul", step) for step in nonlinear.STDDEV_STEPS
    ]


def test_partial_dependence_recovers_synthetic_heat_threshold_and_rain_interaction(
    spark,
):
    """Yield drops by ten bushels at a +2 degree July anomaly, but only in the half of seasons with a dry August."""
    seasons = with_columns(
        spark.range(1000), **dict.fromkeys(nonlinear.FEATURE_TO_INPUT, "0D")
    )
    seasons = with_columns(
        seasons,
        t_jul="73D + id % 5",
        t_jul_anomaly="id % 5 - 2D",
        p_aug_anomaly="id % 2 - 0.5D",
    )
    seasons = with_columns(
        seasons, deviation="if(t_jul_anomaly = 2 AND p_aug_anomaly < 0, -10D, 0D)"
    )
    model = TreeModel.train(
        seasons,
        ["id"],
        list(nonlinear.FEATURE_TO_INPUT),
        "deviation",
        Boosting(n_trees=1, depth=2),
    )
    actual = to_pandas(
        nonlinear.compute_partial_dependence(
            model, seasons, ["t_jul", "p_aug"], [-1, 2]
        )
    )
    expected = [
        ("t_jul", -1, -(2**0.5), 1000, 0, 0, 0),
        ("t_jul", 2, 2 * 2**0.5, 1000, -5, -10, 0),
        ("p_aug", -1, -0.5, 1000, -2, -10, 0),
        ("p_aug", 2, 1, 1000, 0, 0, 0),
    ]
    assert_tables_equal(actual, pd.DataFrame(expected, columns=actual.columns))
    assert nonlinear.compute_partial_dependence(None, seasons).isEmpty()
    assert nonlinear.compute_partial_dependence(model, seasons.limit(0)).isEmpty()


def test_partial_dependence_decreases_with_midsummer_heat_and_increases_with_rain(
    sample,
):
    curves = sample.query("county_weather_responses").pivot(
        index="step", columns="input", values="mean_deviation"
    )
    change = curves.iloc[-1] - curves.iloc[0]
    assert curves.shape == (len(nonlinear.STDDEV_STEPS), len(nonlinear.SUMMER_INPUTS))
    assert change.t_jul + change.t_aug < 0 < change.p_jul + change.p_aug
