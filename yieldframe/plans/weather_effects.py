"""Models of weather effects on yield, pooled across counties."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from yieldframe.functions.expressions import with_columns, exact, to_aliased_columns
from yieldframe.operators.checks import drop_null_rows
from yieldframe.operators.clustering import k_means
from yieldframe.operators.selection import forward_selection, lasso
from yieldframe.plans.climate import ALL_MONTH_COLUMNS, MONTH_COLUMNS
from yieldframe.settings import TRAINING_YEARS, Years
from yieldframe.storage import materialize

# April to September.
GROWING_SEASON_COLUMNS = [
    column for columns in MONTH_COLUMNS.values() for column in columns[3:9]
]
LOSS_FEATURES = ("jun_shortfall", "temp_ja", "prec_ja", "prec_ja_sq")


def _join_monthly_weather(
    detrended: DataFrame, monthly: DataFrame, years: Years
) -> DataFrame:
    return detrended.filter(years.condition).join(monthly, ["county_id", "year"])


def select_best_months(
    detrended: DataFrame,
    monthly: DataFrame,
    counties: DataFrame,
    steps: int = 4,
    years: Years = TRAINING_YEARS,
    min_obs: int = 20,
) -> DataFrame:
    """Forward-select the growing-season features that best explain each state's yield deviations, in selection order."""
    training = _join_monthly_weather(
        detrended.join(counties, "county_id"), monthly, years
    )
    return forward_selection(
        training, ["state"], GROWING_SEASON_COLUMNS, "deviation", steps, min_obs
    )


def fit_sparse_month_effects(
    detrended: DataFrame,
    monthly: DataFrame,
    penalty: float = 0.1,
    years: Years = TRAINING_YEARS,
) -> DataFrame:
    """Fit a lasso on the 24 monthly features. Effects are in bushels per standard deviation; weak ones shrink to 0."""
    return lasso(
        _join_monthly_weather(detrended, monthly, years),
        [],
        ALL_MONTH_COLUMNS,
        "deviation",
        penalty,
    )


def cluster_climate_zones(normals: DataFrame, n_zones: int = 8) -> DataFrame:
    """Cluster the counties that have all 24 monthly normals into climate zones using k-means."""
    clusters = k_means(
        normals, "county_id", ALL_MONTH_COLUMNS, n_zones, standardize=True
    )
    return clusters.withColumnRenamed("cluster", "zone")


def predict_loss_risk(
    weather: DataFrame,
    detrended: DataFrame,
    loss_threshold: float = 0.9,
    years: Years = TRAINING_YEARS,
    penalty: float = 1.0,
) -> DataFrame:
    """Predict the ``probability`` of a yield below ``loss_threshold`` times trend for each county-year after ``years``.

    A single logistic regression is trained on ``years``. It minimises the summed log loss plus ``penalty`` times
    half the sum of squared coefficients (L2). The result is empty unless the training data contains both classes.
    """
    is_loss = f"yield_bu_acre < {exact(loss_threshold)} * trend_yield"
    labels = detrended.selectExpr("county_id", "year", f"{is_loss} AS is_loss")
    joined = drop_null_rows(weather, LOSS_FEATURES).join(
        labels, ["county_id", "year"], "left"
    )
    seasons = materialize(
        joined.selectExpr("county_id", "year", "is_loss", *LOSS_FEATURES)
    )
    training = seasons.filter(f"{years.condition} AND is_loss IS NOT NULL")
    holdout = seasons.filter(f"year > {years.last}")

    n_obs, n_losses = training.selectExpr("count(*)", "count_if(is_loss)").first()
    if n_losses in (0, n_obs):
        return with_columns(holdout.limit(0), probability="0D").drop(*LOSS_FEATURES)
    examples = training.select(
        *to_aliased_columns(
            label="double(is_loss)", features=array_to_vector(array(*LOSS_FEATURES))
        )
    )
    model = LogisticRegression(
        regParam=penalty / n_obs, standardization=False, tol=1e-11, maxIter=1000
    ).fit(examples)
    terms_sql = " + ".join(
        f"{exact(coef)} * {name}"
        for coef, name in zip(model.coefficients.toArray(), LOSS_FEATURES)
    )
    return with_columns(
        holdout, probability=f"1 / (1 + exp(-({exact(model.intercept)} + {terms_sql})))"
    ).drop(*LOSS_FEATURES)
