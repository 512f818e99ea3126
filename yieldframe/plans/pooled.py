"""Pooled yield model: shared weather and rating effects, plus an intercept and drift for each unit (farm or county).

Thirty seasons are too few to estimate one unit's weather response, so it is estimated from all units together.
The remaining per-unit parameters, the intercept and the slow drift from the common trend, need only a few seasons.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from yieldframe.functions.expressions import (
    sql_all_not_null,
    with_columns,
    to_aliased_columns,
    quoted,
)
from yieldframe.operators.effects import fit_within
from yieldframe.operators.regression import (
    Model,
    prediction_sql,
    training_rows,
    with_terms,
)
from yieldframe.plans.models import BASE
from yieldframe.settings import EVENT_YEAR, MIN_PLANNING_SEASONS
from yieldframe.sources.sinks import write_parquet
from yieldframe.storage import materialize

# Missing ratings are filled with 0, and the `rated` indicator absorbs the resulting offset.
FARM_MODEL = replace(
    BASE,
    name="pooled",
    terms={
        **BASE.terms,
        "event": f"double(year = {EVENT_YEAR})",
        "rated": "double(gex_ja_mean IS NOT NULL)",
        "mean_rating": "coalesce(gex_ja_mean, 0D)",
        "worst_rating": "coalesce(gex_ja_min, 0D)",
    },
    requires=("prec_ja_sq", "dummy_2003"),
)

# Ridge penalty on a unit's drift, in squared years. It halves the drift estimated from 33 consecutive seasons.
DRIFT_PENALTY = 3000


@dataclass(frozen=True)
class PooledModel:
    """A trained pooled model: ``shared`` is one row of common coefficients, and ``units`` has one row per unit."""

    model: Model
    unit: str
    shared: DataFrame
    units: DataFrame

    @classmethod
    def train(cls, panel: DataFrame, unit: str, model: Model) -> PooledModel:
        """Fit the model in two passes over a panel with one row per unit and year."""
        shared = materialize(fit_within(panel, [], unit, model))
        target = quoted(model.target)
        scored = _with_shared_prediction(training_rows(panel, model), shared, model)
        residuals = with_columns(scored, residual=f"{target} - shared_part")
        units = residuals.groupBy(unit).agg(
            *to_aliased_columns(
                n_obs="count(*)",
                middle_year="avg(year)",
                level="avg(residual)",
                drift=f"covar_pop(residual, year) / (var_pop(year) + {DRIFT_PENALTY} / count(*))",
                own_mean=f"avg({target})",
                own_slope=f"regr_slope({target}, year)",
            )
        )
        return cls(model, unit, shared, materialize(units))

    def save(self, path: str) -> PooledModel:
        """Write the model as two Parquet tables under ``path`` and return a copy backed by those tables."""
        shared = write_parquet(self.shared, f"{path}/shared")
        units = write_parquet(self.units, f"{path}/units")
        return replace(self, shared=shared, units=units)

    @classmethod
    def load(
        cls, spark: SparkSession, unit: str, model: Model, path: str
    ) -> PooledModel:
        """Load a model written by :meth:`save`."""
        return cls(
            model,
            unit,
            spark.read.parquet(f"{path}/shared"),
            spark.read.parquet(f"{path}/units"),
        )

    def score(self, panel: DataFrame, how: str = "inner") -> DataFrame:
        """Add ``shared_part`` and ``own_part``, their sum ``predicted``, and the unit's linear ``trend_forecast``."""
        joined = _with_shared_prediction(
            with_terms(panel, self.model), self.shared, self.model
        ).join(self.units, self.unit, how)
        return joined.selectExpr(
            "*",
            "level + drift * (year - middle_year) AS own_part",
            "shared_part + own_part AS predicted",
            "own_mean + own_slope * (year - middle_year) AS trend_forecast",
        )


def _with_shared_prediction(
    df: DataFrame, shared: DataFrame, model: Model
) -> DataFrame:
    with_coefficients = df.withColumn("coef", shared.select("coef").scalar())
    return with_columns(
        with_coefficients, shared_part=prediction_sql(model.terms)
    ).drop("coef")


def prepare_farm_inputs(rated_panel: DataFrame) -> DataFrame:
    """Select the :data:`FARM_MODEL` inputs from a rated farm panel and materialize them for reuse across three passes."""
    columns = (
        "trend",
        "jun_shortfall",
        "temp_ja",
        "prec_ja",
        "gex_ja_mean",
        "gex_ja_min",
    )
    return materialize(
        rated_panel.selectExpr(
            "farm_id", "year", FARM_MODEL.target, *columns, *FARM_MODEL.requires
        )
    )


def forecast_holdout_seasons(
    pooled_model: PooledModel,
    rated_panel: DataFrame,
    min_obs: int = MIN_PLANNING_SEASONS,
) -> DataFrame:
    """Return forecasts for the post-training seasons, with the actual yield and the unit's trend-only forecast."""
    has_inputs = sql_all_not_null(["trend", "jun_shortfall", "temp_ja", "prec_ja"])
    scored = pooled_model.score(
        rated_panel.filter(f"year > {pooled_model.model.years.last} AND {has_inputs}")
    ).filter(f"n_obs >= {min_obs:d}")
    return scored.selectExpr(
        quoted(pooled_model.unit),
        "year",
        f"{quoted(pooled_model.model.target)} AS actual",
        "trend_forecast",
        "predicted",
    )
