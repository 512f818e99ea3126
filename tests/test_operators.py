"""Unit tests for the DataFrame operators, using small, hand-checkable inputs."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException

from tests.support.plans import get_physical_plan
from tests.support.tables import assert_tables_equal, collect_sorted_rows, to_pandas
from yieldframe import Model, Years
from yieldframe.operators import (
    checks,
    clustering,
    components,
    dedup,
    inference,
    joins,
    lines,
    moments,
    ordering,
    profile,
    regression,
    robust,
    rollup,
    selection,
    validation,
)

LINEAR_MODEL = Model("line", "y", {"x": "x", "nothing": "0 * x"}, Years(1, 9999))
POINTS = [("a", x, float(x), y) for x, y in zip(range(1, 6), (2.0, 4.0, 5.0, 4.0, 5.0))]


@pytest.fixture
def points(spark):
    return spark.createDataFrame(POINTS, "key string, year int, x double, y double")


def test_checks_report_missing_columns_drop_nulls_and_list_numeric_columns(points):
    with pytest.raises(ValueError, match="lacks required columns: w, z"):
        checks.require_columns(points, ["w", "X", "z"])
    assert (
        checks.drop_null_rows(points.selectExpr("x", "nullif(y, 4) AS y")).count() == 3
    )
    assert checks.numeric_columns(points, excluding=["year"]) == ["x", "y"]


def test_dedup_returns_first_latest_or_merged_rows(spark):
    df = spark.createDataFrame(
        [(1, 2, "b", 70.0), (1, 1, None, None), (1, 3, "c", 50.0)],
        "k int, n int, s string, x double",
    )
    assert collect_sorted_rows(dedup.get_first_rows(df, ["k"], ["n"])) == [
        (1, 1, None, None)
    ]
    assert collect_sorted_rows(dedup.get_latest_rows(df, ["k"], ["n"])) == [
        (1, 3, "c", 50.0)
    ]
    assert collect_sorted_rows(dedup.merge_duplicate_rows(df, ["k"], "n")) == [
        (1, 3, "b", 60.0)
    ]


def test_weighted_rollup_is_null_for_missing_values_or_zero_total_weight(spark):
    cases = {
        "plain": ([(10.0, 1.0), (20.0, 3.0)], (17.5, 4.0)),
        "scaled": ([(10.0, 100.0), (20.0, 300.0)], (17.5, 400.0)),
        "no weight": ([(10.0, 1.0), (20.0, None)], (10.0, 1.0)),
        "no value": ([(10.0, 1.0), (None, 0.0)], (None, 1.0)),
        "weightless": ([(10.0, 0.0), (20.0, 0.0)], (None, 0.0)),
    }
    rows = [(name, *row) for name, (members, _) in cases.items() for row in members] + [
        (None, 1.0, 1.0)
    ]
    df = spark.createDataFrame(rows, "name string, x double, w double")
    result = {
        name: tuple(values)
        for name, *values in rollup.weighted_rollup(df, ["name"], "w").collect()
    }
    assert result == {name: expected for name, (_, expected) in cases.items()}
    assert ("plain", 30.0, 4.0) in collect_sorted_rows(
        rollup.weighted_rollup(df, ["name"], "w", totals=["x"])
    )
    with pytest.raises(ValueError, match="area"):
        rollup.weighted_rollup(df, ["name"], "area")


def test_rollup_levels_distinguishes_null_key_from_grand_total(spark):
    df = spark.createDataFrame([("a", 1), (None, 2)], "key string, x int")
    totals_df = rollup.rollup_levels(df, [], {"key": ["key"], "all": []}, x="sum(x)")
    assert collect_sorted_rows(totals_df) == [
        ("a", "key", 1),
        (None, "all", 3),
        (None, "key", 2),
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = spark.range(300).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 20 END AS key"
    )
    lookup_df = spark.range(10).selectExpr("id AS key", "-id AS value")
    assert_tables_equal(
        joins.salted_join(skewed_df, lookup_df, ["key"], "id", how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_asof_join_uses_strictly_earlier_years(spark):
    history_df = spark.createDataFrame(
        [(1, 2000, "a"), (1, 2003, "b")], "key int, year int, value string"
    )
    df = spark.createDataFrame(
        [(1, 2000), (1, 2001), (1, 2003), (1, 2004), (1, 2050), (2, 2004)],
        "key int, year int",
    )
    joined_df = joins.asof_join(df, history_df, ["key"], last_year=2003)
    assert collect_sorted_rows(joined_df) == [
        (1, 2001, "a"),
        (1, 2003, "a"),
        (1, 2004, "b"),
        (1, 2050, "b"),
    ]


def test_head_and_tail_each_contain_all_rows_of_short_table(points):
    preview_df = ordering.head_and_tail(
        points.where("year < 3").select("year"), ["year"]
    )
    assert collect_sorted_rows(preview_df) == [
        ("head", 1, 1, 2),
        ("head", 2, 2, 2),
        ("tail", 1, 2, 2),
        ("tail", 2, 1, 2),
    ]


def test_history_and_pooled_fits_match_known_ols_solution(points):
    for fits_df in (
        regression.fit_histories(points, ["key"], [LINEAR_MODEL]),
        regression.fit_pooled(points, ["key"], LINEAR_MODEL),
    ):
        fit_stats = fits_df.select(
            "n_obs", "model_rank", "coef.*", "r2", "r2_adj", "rmse"
        ).first()
        assert tuple(fit_stats) == pytest.approx(
            (5, 2, 2.2, 0.6, 0.0, 0.6, 0.4666667, 0.8944272)
        )
        assert fit_stats.nothing == 0.0


def test_models_with_same_training_rows_share_aggregation_and_match_individual_fits(
    spark,
):
    rows = [
        (key, year, year**1.5, year % 3 - 1.0, year**2 / 4)
        for key in ("a", None)
        for year in range(1, 7)
    ]
    rows += [
        ("a", 7, 1.0, None, 3.0),
        ("a", None, 1.0, 1.0, 3.0),
        ("b", 1, None, None, None),
        ("c", 2, 1.0, 2.0, 3.0),
    ]
    seasons_df = spark.createDataFrame(
        rows, "key string, year int, x double, z double, y double"
    )
    loose_model = Model("loose", "y", {"x": "x"}, Years(1, 9))
    strict_model = replace(loose_model, name="strict", requires=("z",))
    models = [
        strict_model,
        loose_model,
        loose_model.adding("both", "z"),
        replace(strict_model, name="early", years=Years(1, 4)),
    ]
    batch_fits_df = regression.fit_histories(seasons_df, ["key"], models)
    assert get_physical_plan(batch_fits_df).count("partial_collect_list") == 3
    columns = ["key", "n_obs", "model_rank", "coef.intercept", "coef.x", "r2"]
    for model in models:
        single_fit_df = regression.fit_histories(seasons_df, ["key"], [model])
        assert_tables_equal(
            batch_fits_df.where(f"model = '{model.name}'").select(columns),
            single_fit_df.select(columns),
        )
    assert (
        regression.fit_histories(seasons_df.limit(0), ["key"], models).collect() == []
    )


def test_fit_histories_rejects_duplicate_years(points):
    with pytest.raises(PythonException, match="several rows for one year"):
        regression.fit_histories(
            points.union(points), ["key"], [LINEAR_MODEL]
        ).collect()


def test_backtest_requires_holdout_year(points):
    with pytest.raises(ValueError, match="5 is a training year"):
        validation.backtest(points, ["key"], [LINEAR_MODEL], 5)
    backtest_df = validation.backtest(
        points, ["key"], [replace(LINEAR_MODEL, years=Years(1, 4))], 5
    )
    assert collect_sorted_rows(backtest_df.select("actual", "forecast", "error")) == [
        pytest.approx((5.0, 5.5, 0.5))
    ]


def test_omnibus_matches_published_example(spark):
    """The cholesterol sample of D'Agostino, Belanger and D'Agostino (1990) has K-squared 14.75."""
    moments_df = spark.sql("SELECT 62 AS n_obs, 1.02355D AS skew, 4.57739D AS kurtosis")
    assert inference.with_omnibus_test(moments_df).first().omnibus == pytest.approx(
        14.75, abs=0.01
    )


def test_rank_features_handles_constant_incomplete_and_missing_features(points):
    df = points.selectExpr(
        "*", "2D AS flat", "nullif(x, 1) AS short", "-x AS mirrored", "7D AS steady"
    )
    ranking_df = lines.rank_features(
        df, [], ["x", "flat", "short", "mirrored", "absent"], "y", min_obs=5
    )
    expected = [
        ("flat", 3, 5, 1.6, 0.8, 0.0),
        ("mirrored", 1, 5, -0.6, 2.2, 0.6),
        ("x", 2, 5, 0.6, 2.2, 0.6),
    ]
    assert collect_sorted_rows(ranking_df) == [pytest.approx(row) for row in expected]
    constant_target_df = lines.rank_features(df, [], ["x", "flat"], "steady", min_obs=5)
    assert collect_sorted_rows(
        constant_target_df.select("feature", "position", "r2")
    ) == [("flat", 1, None), ("x", 2, None)]


def test_line_points_skips_features_with_nulls(points):
    df = points.selectExpr("*", "2D AS flat", "nullif(x, 1) AS gappy")
    endpoints_df = lines.line_points(
        df, [], ["x", "flat", "gappy"], "y", min_obs=4, steps=2
    )
    expected = [
        *(
            ("flat", variant, step, x, 4.0)
            for variant, x in (("centered", 0.0), ("raw", 2.0))
            for step in (0, 1)
        ),
        ("x", "centered", 0, -2.0, 2.8),
        ("x", "centered", 1, 2.0, 5.2),
        ("x", "raw", 0, 1.0, 2.8),
        ("x", "raw", 1, 5.0, 5.2),
    ]
    assert collect_sorted_rows(endpoints_df) == [pytest.approx(row) for row in expected]


def test_correlations_use_pairwise_complete_rows(points):
    df = points.selectExpr(
        "x", "nullif(y, 2) AS y", "if(x = 1, 9D, 0.1D) AS flat", "double(NULL) AS never"
    )
    correlations = {
        (a, b): (n, r)
        for a, b, n, r in profile.pairwise_correlations(df, df.columns).collect()
    }
    assert len(correlations) == 6
    assert correlations["x", "y"] == pytest.approx((4, 0.4472136))
    assert correlations["flat", "x"] == pytest.approx((5, -0.7071068))
    assert correlations["flat", "y"] == (4, None)
    assert correlations["never", "x"] == (0, None)


def test_group_moments_are_accurate_with_skewed_high_cardinality_keys(spark):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 1000 > 1 THEN id % 13000 END AS key"
    )
    df = spark.range(60_000, numPartitions=2).selectExpr(
        key_expr, "1e9 + id % 11 AS a", "sin(id) AS b", "0.1D AS c"
    )
    summaries = (
        to_pandas(moments.group_moments(df, ["key"], ["a", "b", "c"]))
        .fillna({"key": -2})
        .set_index("key")
    )
    groups = to_pandas(df).fillna(-2).groupby("key")
    assert summaries.n_obs.sort_index().equals(groups.size())
    for key in (-2, -1, 77):
        values = groups.get_group(key)[["a", "b", "c"]]
        np.testing.assert_allclose(summaries["mean"][key], values.mean(), atol=1e-12)
        np.testing.assert_allclose(
            summaries.covariance[key], values.cov(ddof=0).to_numpy().ravel(), atol=1e-7
        )
        assert summaries.covariance[key][-1] == 0


def test_feature_selection_handles_duplicate_and_constant_features(points):
    df = points.selectExpr("y", "x AS a", "x AS b", "3D AS c")
    steps_df = selection.forward_selection(
        df, [], ["c", "b", "a"], "y", steps=3, min_obs=5
    )
    assert collect_sorted_rows(steps_df) == [
        pytest.approx((step, name, 5, 0.6)) for step, name in enumerate("abc", start=1)
    ]
    lasso_coefs = dict(
        selection.lasso(df, [], ["a", "b", "c"], "y", penalty=0.1)
        .drop("n_obs")
        .collect()
    )
    assert (lasso_coefs["a"] + lasso_coefs["b"], lasso_coefs["c"]) == pytest.approx(
        (0.6 * 2**0.5 - 0.1, 0.0)
    )


def test_pca_requires_more_rows_than_components(points):
    assert components.with_pca_scores(points.limit(2), ["x", "y"], 2).isEmpty()


def test_k_means_assigns_one_cluster_per_distinct_point_when_fewer_than_k(spark):
    df = spark.range(9).selectExpr("id", "double((id + 1) % 3) AS x")
    assert collect_sorted_rows(clustering.k_means(df, "id", ["x"], k=8)) == [
        (i, i % 3 + 1, 0.0) for i in range(9)
    ]


def test_k_means_is_independent_of_partitioning(spark):
    df = spark.range(3000).selectExpr(
        "id", "sin(id) * (id % 5) AS x", "cos(id * id) AS y"
    )
    assert_tables_equal(
        *(clustering.k_means(df.repartition(n), "id", ["x", "y"], k=4) for n in (1, 5))
    )


def test_k_means_assigns_outliers_to_separate_clusters(spark):
    df = spark.range(20_000).selectExpr(
        "id", "sin(id) + CASE id WHEN 5 THEN 1e4 WHEN 6 THEN 2e4 ELSE 0 END AS x"
    )
    cluster_sizes_df = (
        clustering.k_means(df, "id", ["x"], k=3).groupBy("cluster").count()
    )
    assert collect_sorted_rows(cluster_sizes_df) == [(1, 19_998), (2, 1), (3, 1)]


@pytest.mark.parametrize("seed", range(3))
def test_k_means_finds_small_cluster_among_large_ones(spark, seed):
    rng = np.random.default_rng(seed)
    true_labels = np.append(rng.integers(7, size=9995), [7] * 5)
    pdf = pd.DataFrame(
        rng.normal(size=(8, 24))[true_labels] + rng.normal(0, 0.01, (10_000, 24))
    ).add_prefix("x")
    true_inertia = (
        ((pdf - pdf.groupby(true_labels).transform("mean")) ** 2).to_numpy().sum()
    )
    assignments = to_pandas(
        clustering.k_means(
            spark.createDataFrame(pdf.reset_index()), "index", list(pdf), k=8
        )
    )
    assert (assignments.distance**2).sum() <= 1.5 * true_inertia


def test_k_means_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(clustering, "MAX_PASSES", 1)
    with pytest.raises(ArithmeticError):
        clustering.k_means(
            spark.range(9).selectExpr("id", "sin(id) AS x"), "id", ["x"], k=2
        )


def test_global_position_orders_part_files_numerically_beyond_five_digits(
    spark, tmp_path
):
    part_names = [
        "09999-c77-c000",
        "10000-c77-c000",
        "10001-c77.c999",
        "10001-c77.c1000",
        "100000-c77-c000",
    ]
    for x, name in enumerate(part_names):
        (tmp_path / f"part-{name}.csv").write_text(f"{2 * x}\n{2 * x + 1}\n")
    numbered_df = ordering.with_global_position(
        spark.read.csv(str(tmp_path), "x int"), ["x"]
    )
    assert collect_sorted_rows(numbered_df) == [(x + 1, x) for x in range(10)]


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 0])
def test_huber_converges_when_most_rows_are_outliers(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        {"key": np.arange(120) % 2, "year": 1, "x": rng.normal(size=120)}
    )
    pdf["y"] = 3 * pdf.x + rng.standard_cauchy(120) * np.where(pdf.key, 20, 0.1)
    fits_df = robust.fit_huber(
        spark.createDataFrame(pdf),
        ["key"],
        Model("m", "y", {"x": "x"}, LINEAR_MODEL.years),
        1.0,
        min_obs=30,
    )
    fitted = pdf.merge(
        to_pandas(fits_df.selectExpr("key", "coef.intercept", "coef.x AS slope"))
    )
    clipped_residuals = (fitted.y - fitted.intercept - fitted.slope * fitted.x).clip(
        -1, 1
    )
    assert len(fitted) == len(pdf)
    np.testing.assert_allclose(
        [
            score.groupby(fitted.key).mean()
            for score in (clipped_residuals, clipped_residuals * fitted.x)
        ],
        0,
        atol=1e-7,
    )
