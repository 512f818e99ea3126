"""Linear mixed model with fixed effects shared by all units, plus a random intercept and slopes per unit.

Random effects are assumed to be independent and normally distributed. Their variances are estimated from all
units and control the shrinkage: a unit with a long history gets close to its own fit, while a unit with a
single season stays close to the fixed-effects fit.

The input is scanned once and aggregated into one summary per unit. The likelihood and its derivatives are sums
over those summaries, so each optimiser iteration is one pass that sends a few kilobytes to the driver. The fixed
effects and the residual variance are profiled out (Lindstrom and Bates, JASA 1988).
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import chain, islice
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from yieldframe.functions.expressions import sql_array, with_columns, exact, quoted
from yieldframe.functions.linalg import batch_udf, to_struct_array, to_vectors
from yieldframe.operators.joins import salted_join
from yieldframe.operators.moments import group_moments
from yieldframe.operators.pooling import (
    SUMMARY_COLUMNS,
    PooledFit,
    pool_summaries,
    sum_batches,
)
from yieldframe.operators.regression import (
    INTERCEPT,
    Model,
    fit_moments,
    prediction_sql,
    training_rows,
    with_terms,
)
from yieldframe.sources.sinks import write_parquet
from yieldframe.storage import materialize

log = logging.getLogger(__name__)

LEVEL = "level"
# Candidate (intercept, slope) ratios of random-effect to residual variance. The optimiser starts from the most likely.
_INITIAL_VARIANCE_RATIOS = ((1.0, 0.01), (1.0, 1.0), (100.0, 1.0), (0.01, 0.01))
# Per-row deviance differences up to this size are treated as rounding error.
_DEVIANCE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class _Design:
    """The globally standardised columns ``[1, terms..., target]`` and the indices of the random-effect columns."""

    pooled: PooledFit
    places: list[int]

    def products(
        self, n_obs: pa.Array, mean: pa.Array, covariance: pa.Array
    ) -> np.ndarray:
        """Return each unit's cross products of the random-effect columns with all columns."""
        return self.pooled.products(n_obs, mean, covariance)[:, self.places]

    @property
    def scales(self) -> np.ndarray:
        return np.append(1.0, self.pooled.spread)

    def whiten(
        self, products: np.ndarray, ratios: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit's cross products weighted by its inverse covariance, and the covariance's log determinant."""
        inflation = np.eye(len(ratios)) + products[:, :, self.places] * ratios
        return (
            np.linalg.solve(inflation, products),
            np.linalg.slogdet(inflation).logabsdet,
        )

    def sums(self, products: np.ndarray, ratios: np.ndarray) -> list[np.ndarray]:
        """Return the sums ``_LikelihoodPoint`` needs for a batch of units. They do not depend on the fixed effects."""
        weighted, log_determinants = self.whiten(products, ratios)
        effect_block = weighted[:, :, self.places]
        pairs = np.ndindex(effect_block.shape[1:])
        return [
            log_determinants.sum(),
            np.einsum(
                "uki,ukj->ij", products * ratios[:, None], weighted, optimize=True
            ),
            np.einsum("ukk->k", effect_block),
            np.square(effect_block).sum(axis=0),
            weighted.transpose(1, 2, 0) @ weighted.transpose(1, 0, 2),
            np.array(
                [
                    (weighted[:, k] * effect_block[:, k, m, None]).T @ weighted[:, m]
                    for k, m in pairs
                ]
            ),
        ]


class _LikelihoodPoint:
    """The optimal coefficients, deviance and derivatives at the given variance ``ratios``, on standardised columns."""

    def __init__(self, design: _Design, ratios: np.ndarray, totals: np.ndarray) -> None:
        shapes = [
            np.shape(part)
            for part in design.sums(
                np.zeros((0, len(ratios), len(design.scales))), ratios
            )
        ]
        parts = np.split(totals, np.cumsum([math.prod(shape) for shape in shapes]))
        (
            log_determinant,
            gram_correction,
            traces,
            squares,
            gradient_terms,
            hessian_terms,
        ) = map(np.reshape, parts, shapes)
        n_obs = design.pooled.n_obs
        gram = design.pooled.gram() - gram_correction
        self.ratios = ratios
        self.inverse_gram = np.linalg.inv(gram[:-1, :-1])
        # The dot product of a row with ``contrast`` is that row's residual.
        self.contrast = np.append(-self.inverse_gram @ gram[:-1, -1], 1.0)
        self.noise = self.contrast @ gram @ self.contrast / n_obs
        self.deviance = (
            n_obs * math.log(self.noise) + float(log_determinant)
            if self.noise > 0
            else math.inf
        )

        cross_terms = (gradient_terms @ self.contrast)[:, :-1]
        explained = gradient_terms @ self.contrast @ self.contrast / self.noise
        curvature = (hessian_terms @ self.contrast @ self.contrast).reshape(
            squares.shape
        )
        curvature -= cross_terms @ self.inverse_gram @ cross_terms.T
        self._gradient = traces - explained
        self._growth = np.sqrt(np.maximum(explained, 0) / traces)
        self._hessian = (
            2 * curvature / self.noise
            - squares
            - np.outer(explained, explained) / n_obs
        )
        self._information = squares - np.outer(traces, traces) / n_obs

    def restrict(self, effect_mask: np.ndarray) -> None:
        """Fix the ratios excluded by ``effect_mask`` at 0 in all successors. They must already be 0 at this point."""
        self._gradient = np.where(effect_mask, self._gradient, 0.0)

    def _step(self, curvature: np.ndarray) -> np.ndarray:
        """Return the step that minimises the quadratic approximation, clamping any variance that goes negative to 0."""
        clamped = (self.ratios == 0) & (self._gradient >= 0)
        while True:
            step = np.where(clamped, -self.ratios, 0.0)
            free = np.flatnonzero(~clamped)
            gradient = (self._gradient + curvature @ step)[free]
            step[free] = -np.linalg.solve(curvature[np.ix_(free, free)], gradient)
            negative = self.ratios + step < 0
            if not negative.any():
                return step
            clamped |= negative

    def successors(self) -> list[np.ndarray]:
        """Return the next candidate ratios from Newton's method (where applicable), Fisher scoring and an EM-like step.

        The last one never lowers the likelihood (Zhou et al., "MM Algorithms for Variance Components Models").
        """
        scoring = self._step(self._information)
        newton = (
            self._step(self._hessian)
            if np.linalg.eigvalsh(self._hessian).min() > 0
            else scoring / 2
        )
        return [
            self.ratios + newton,
            self.ratios + scoring,
            self.ratios + scoring / 8,
            self.ratios * self._growth,
        ]

    def is_settled(self, tolerance: float) -> bool:
        """Check convergence: no ratio, optimised on its own, would change by more than the relative ``tolerance``."""
        steps = np.maximum(
            -self._gradient / np.diagonal(self._information), -self.ratios
        )
        return bool((np.abs(steps) <= tolerance * (self.ratios + 1e-3)).all())


def _evaluate_likelihood(
    summaries: DataFrame, design: _Design, candidates: Sequence[np.ndarray]
) -> list[_LikelihoodPoint]:
    """Evaluate the likelihood at all candidate variance ratios in a single pass."""

    def compute_sums(*summary: pa.Array) -> np.ndarray:
        products = design.products(*summary)
        return np.concatenate(
            [
                np.ravel(part)
                for ratios in candidates
                for part in design.sums(products, ratios)
            ]
        )

    totals = sum_batches(summaries.select(*SUMMARY_COLUMNS), compute_sums).reshape(
        len(candidates), -1
    )
    return [
        _LikelihoodPoint(design, ratios, point_totals)
        for ratios, point_totals in zip(candidates, totals)
    ]


def _maximise_likelihood(
    summaries: DataFrame,
    design: _Design,
    effect_masks: np.ndarray,
    tolerance: float,
    max_passes: int,
) -> tuple[list[_LikelihoodPoint], int]:
    """Maximise the likelihood for each mask of random effects to include. All fits share the same passes."""
    initial_ratios = [
        np.array([level, *[slope] * (len(design.places) - 1)])
        for level, slope in _INITIAL_VARIANCE_RATIOS
    ]
    candidates, best = {
        fit_id: [ratios * mask for ratios in initial_ratios]
        for fit_id, mask in enumerate(effect_masks)
    }, {}
    for n_passes in range(1, max_passes + 1):
        evaluated = iter(
            _evaluate_likelihood(summaries, design, list(chain(*candidates.values())))
        )
        for fit_id, fit_candidates in candidates.items():
            points = list(islice(evaluated, len(fit_candidates)))
            max_deviance = (
                min(point.deviance for point in points)
                + _DEVIANCE_TOLERANCE * design.pooled.n_obs
            )
            best[fit_id] = next(
                point for point in points if point.deviance <= max_deviance
            )
            best[fit_id].restrict(effect_masks[fit_id])
        candidates = {
            fit_id: best[fit_id].successors()
            for fit_id in candidates
            if not best[fit_id].is_settled(tolerance)
        }
        if not candidates:
            return list(best.values()), n_passes
    raise RuntimeError(f"The variances did not settle in {max_passes} passes")


def _has_residual_variance(summaries: DataFrame, model: Model) -> bool:
    """Check that some unit has a non-degenerate fit, which is needed to separate noise from the random effects."""
    width = len(model.terms) + 1
    nonzero_flags = (
        f"int(mean[{i}] != 0 OR covariance[{i * (width + 1)}] != 0)"
        for i in range(width - 1)
    )
    fits = fit_moments(summaries, ["mean", "covariance"], model)
    return not fits.filter(
        f"model_rank = {' + '.join(['1', *nonzero_flags])} AND n_obs > model_rank AND sse > 0"
    ).isEmpty()


def _summarise_units(
    df: DataFrame, unit: str, model: Model, slopes: Mapping[str, str]
) -> tuple[DataFrame, _Design | None]:
    """Return the per-unit summaries and the design. The design is None if a mixed model cannot be fitted."""
    if not set(slopes.values()) <= set(model.terms):
        raise ValueError(
            f"A unit's own slopes must be among the terms {', '.join(model.terms)}"
        )
    training_df = training_rows(df, model).filter(f"{quoted(unit)} IS NOT NULL")
    summaries = materialize(
        group_moments(training_df, [unit], [*model.terms, model.target])
    )
    pooled = pool_summaries(summaries, model)
    if pooled is None or not _has_residual_variance(summaries, model):
        log.warning(
            "No mixed model: the terms are dependent, or no %s has a regular fit of its own",
            unit,
        )
        return summaries, None
    return summaries, _Design(
        pooled, [0, *map([INTERCEPT, *model.terms].index, slopes.values())]
    )


def _double_fields_ddl(names: Sequence[str]) -> str:
    return ", ".join(f"{quoted(name)} DOUBLE" for name in names)


def _build_shared_row(design: _Design, point: _LikelihoodPoint, n_passes: int) -> tuple:
    """Build the row of ``MixedModel.shared``, converting the estimates back to the columns' original scale."""
    pooled = design.pooled
    target_scale = design.scales[-1]
    back_transform = np.diag(target_scale / design.scales[:-1])
    back_transform[0, 1:] = -target_scale * pooled.mean[:-1] / pooled.spread[:-1]
    coefficients = back_transform @ -point.contrast[:-1]
    coefficients[0] += pooled.mean[-1]
    std_errors = np.sqrt(
        point.noise
        * np.diagonal(back_transform @ point.inverse_gram @ back_transform.T)
    )
    variances = (
        point.noise
        * target_scale**2
        * np.append(point.ratios / design.scales[design.places] ** 2, 1.0)
    )
    log_likelihood = (
        -(point.deviance + pooled.n_obs * (1 + math.log(2 * math.pi * target_scale**2)))
        / 2
    )
    structs = (
        coefficients,
        std_errors,
        np.append(0.0, pooled.mean)[design.places],
        variances,
    )
    covariance = (
        point.noise
        * target_scale**2
        * point.inverse_gram
        / np.outer(design.scales[:-1], design.scales[:-1])
    )
    arrays = pooled.mean[:-1].tolist(), covariance.ravel().tolist()
    return (
        *(tuple(values.tolist()) for values in structs),
        pooled.n_obs,
        log_likelihood,
        n_passes,
        *arrays,
    )


@dataclass(frozen=True)
class MixedModel:
    """A fitted linear mixed model.

    Attributes:
        slopes: Maps each random slope's name to the term it multiplies. The random intercept is named ``level``.
        shared: One row with ``n_obs``, ``log_likelihood``, ``n_passes`` and four structs: ``coef`` and ``std_error``
            per term, and ``centre`` (subtracted from the term) and ``variance`` per random effect. ``variance`` also
            holds the residual variance as ``noise``. ``coef_covariance`` is the flattened covariance matrix of the
            coefficients, with the terms centred on ``term_means``.
        units: One row per unit with ``n_obs`` and the struct ``effect``, the conditional means of its random effects.
            The flattened matrix ``gain`` holds how much each effect compensates for an error in each coefficient.
    """

    model: Model
    unit: str
    slopes: Mapping[str, str]
    shared: DataFrame
    units: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        unit: str,
        model: Model,
        slopes: Mapping[str, str],
        tolerance: float = 1e-7,
        max_passes: int = 200,
    ) -> MixedModel:
        """Fit by full maximum likelihood on the training rows with a non-null unit. Variance estimates may be 0.

        Units may have any number of rows. Both tables are empty if the terms are linearly dependent over all rows,
        or if no unit has a non-degenerate fit of its own. Raises ``RuntimeError`` if the variances do not converge.
        """
        spark = df.sparkSession
        terms = [INTERCEPT, *model.terms]
        effects = [LEVEL, *slopes]
        structs = {
            "coef": terms,
            "std_error": terms,
            "centre": effects,
            "variance": [*effects, "noise"],
        }
        schema = ", ".join(
            f"{name} STRUCT<{_double_fields_ddl(fields)}>"
            for name, fields in structs.items()
        )
        schema += ", n_obs BIGINT, log_likelihood DOUBLE, n_passes INT"
        schema += ", term_means ARRAY<DOUBLE>, coef_covariance ARRAY<DOUBLE>"
        unit_schema = (
            f"STRUCT<effect STRUCT<{_double_fields_ddl(effects)}>, gain ARRAY<DOUBLE>>"
        )
        summaries, design = _summarise_units(df, unit, model, slopes)
        if design is None:
            units = (
                summaries.withColumn("own", lit(None).cast(unit_schema))
                .select(unit, "n_obs", "own.*")
                .limit(0)
            )
            return cls(model, unit, slopes, spark.createDataFrame([], schema), units)

        (point,), n_passes = _maximise_likelihood(
            summaries, design, np.ones((1, len(effects)), bool), tolerance, max_passes
        )

        def conditional_means(*summary: pa.Array) -> pa.Array:
            weighted, _ = design.whiten(design.products(*summary), point.ratios)
            gains = weighted * (point.ratios / design.scales[design.places])[:, None]
            means = gains @ point.contrast * design.scales[-1]
            return to_struct_array(
                effect=pa.StructArray.from_arrays(list(means.T + 0.0), names=effects),
                gain=(gains * design.scales)[:, :, :-1],
            )

        units = summaries.withColumn(
            "own", batch_udf(conditional_means, unit_schema)(*SUMMARY_COLUMNS)
        ).select(unit, "n_obs", "own.*")
        return cls(
            model,
            unit,
            slopes,
            spark.createDataFrame([_build_shared_row(design, point, n_passes)], schema),
            units,
        )

    def save(self, path: str) -> MixedModel:
        """Write the model as two Parquet tables under ``path`` and return a copy backed by them."""
        shared = write_parquet(self.shared, f"{path}/shared")
        units = write_parquet(self.units, f"{path}/units")
        return replace(self, shared=shared, units=units)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        unit: str,
        model: Model,
        slopes: Mapping[str, str],
        path: str,
    ) -> MixedModel:
        """Load a model written by :meth:`save`."""
        return cls(
            model,
            unit,
            slopes,
            spark.read.parquet(f"{path}/shared"),
            spark.read.parquet(f"{path}/units"),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted`` to rows that already have their unit's ``effect``. It is null if any term is null."""
        effect_exprs = [f"effect.{LEVEL}"] + [
            f"effect.{quoted(name)} * ({quoted(term)} - centre.{quoted(name)})"
            for name, term in self.slopes.items()
        ]
        shared_cols = {
            name: self.shared.select(name).scalar() for name in ("coef", "centre")
        }
        predicted = f"{prediction_sql(self.model.terms)} + coalesce({' + '.join(effect_exprs)}, 0D)"
        return with_columns(
            with_terms(df, self.model).withColumns(shared_cols), predicted=predicted
        ).drop(*shared_cols)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``n_obs``, ``effect`` and ``predicted``. Units unseen in training use the fixed effects only."""
        return self.predict(
            salted_join(df, self.units.drop("gain"), [self.unit], spread_by="year")
        )

    def intervals(self, df: DataFrame, level: float = 0.95) -> DataFrame:
        """Like :meth:`score`, but also add ``std_error`` and the ``lower`` and ``upper`` prediction interval bounds.

        The error has three components: the season's residual noise, the uncertainty in the unit's random effects,
        and the fixed-effect error that the random effects do not compensate for (Henderson, Biometrics 1975). The
        variances are treated as known. Shocks common to all units in a year are not modelled, so the intervals
        achieve ``level`` coverage across many years, not within each year.
        """
        if not 0 < level < 1:
            raise ValueError("The level must lie between 0 and 1")
        scored = self.predict(
            salted_join(df, self.units, [self.unit], spread_by="year")
        )
        margin = f"{exact(NormalDist().inv_cdf((1 + level) / 2))} * std_error"
        with_error = scored.withColumn(
            "std_error", when(col("predicted").isNotNull(), self._forecast_error())
        )
        return with_columns(
            with_error, lower=f"predicted - {margin}", upper=f"predicted + {margin}"
        ).drop("gain")

    def _forecast_error(self) -> Column:
        """Compute the forecast standard error from a row's terms and its unit's ``gain`` (0 for unseen units)."""
        shared = self.shared.first()
        terms = [INTERCEPT, *self.model.terms]
        if shared is None:
            return lit(None).cast("double")
        effect_indices, (*variances, residual_variance) = [
            0,
            *map(terms.index, self.slopes.values()),
        ], shared.variance
        covariance = np.reshape(shared.coef_covariance, (len(terms), -1))

        def forecast_error(values: pa.Array, gain: pa.Array) -> pa.Array:
            centred = to_vectors(values)
            adjusted = centred - np.vecmat(
                centred[:, effect_indices],
                to_vectors(gain).reshape(len(centred), len(effect_indices), -1),
            )
            effect_variance = np.vecdot(
                adjusted[:, effect_indices] * variances, centred[:, effect_indices]
            )
            return pa.array(
                np.sqrt(
                    residual_variance
                    + effect_variance
                    + np.vecdot(adjusted @ covariance, adjusted)
                )
            )

        means = zip(self.model.terms, shared.term_means)
        values = sql_array(
            [
                "1D",
                *(
                    f"coalesce({quoted(term)} - {exact(mean)}, 0D)"
                    for term, mean in means
                ),
            ]
        )
        gain = f"coalesce(gain, array_repeat(0D, {len(effect_indices) * len(terms):d}))"
        return batch_udf(forecast_error, "DOUBLE")(expr(values), expr(gain))


def effect_tests(
    df: DataFrame,
    unit: str,
    model: Model,
    slopes: Mapping[str, str],
    tolerance: float = 1e-7,
    max_passes: int = 200,
) -> DataFrame:
    """Return each :class:`MixedModel` random ``effect`` with its ``variance`` and a likelihood-ratio test against 0.

    The model is refitted without each effect, with all fits sharing the same passes. ``likelihood_ratio`` is twice
    the drop in log likelihood. A variance cannot be negative, so under the null hypothesis the statistic is 0 in half
    of all samples and ``p_value`` is half the chi-squared tail (Self and Liang, JASA 1987); it is 1 if the variance
    is 0. The result is empty whenever :meth:`MixedModel.fit` would return an empty model.
    """
    schema = "effect STRING, n_obs BIGINT, variance DOUBLE, likelihood_ratio DOUBLE, p_value DOUBLE"
    (summaries, design), effects, results = (
        _summarise_units(df, unit, model, slopes),
        [LEVEL, *slopes],
        [],
    )
    if design is not None:
        effect_masks = ~np.eye(len(effects) + 1, len(effects), -1, bool)
        (full_fit, *reduced_fits), _ = _maximise_likelihood(
            summaries, design, effect_masks, tolerance, max_passes
        )
        variances = (
            full_fit.noise
            * full_fit.ratios
            * (design.scales[-1] / design.scales[design.places]) ** 2
        )
        for effect, variance, reduced_fit in zip(
            effects, variances.tolist(), reduced_fits
        ):
            likelihood_ratio = (
                max(reduced_fit.deviance - full_fit.deviance, 0.0)
                if variance > 0
                else 0.0
            )
            p_value = (
                math.erfc(math.sqrt(likelihood_ratio / 2)) / 2
                if likelihood_ratio
                else 1.0
            )
            results.append(
                (effect, design.pooled.n_obs, variance, likelihood_ratio, p_value)
            )
    return df.sparkSession.createDataFrame(results, schema)
