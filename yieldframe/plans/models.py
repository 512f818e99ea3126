"""Yield model specifications: linear trend, summer temperature, quadratic summer precipitation and June shortfall."""

from __future__ import annotations

from dataclasses import replace

from yieldframe.operators.regression import Model
from yieldframe.settings import TRAINING_YEARS, Years

# The squared term is always computed from prec_ja. In rows aggregated over several locations the stored
# prec_ja_sq is a mean of squares, so it is only used as a completeness check.
BASE = Model(
    name="base",
    target="yield_bu_acre",
    terms={
        "trend": "trend",
        "jun_shortfall": "jun_shortfall",
        "temp_ja": "temp_ja",
        "prec_ja": "prec_ja",
        "prec_ja_pow2": "prec_ja * prec_ja",
    },
    years=TRAINING_YEARS,
    requires=("prec_ja_sq",),
    training_only=("dummy_2003",),
)
BASELINE = BASE.adding("baseline", "dummy_2003")
AUGMENTED = BASELINE.adding("augmented", "gex_ja_min")

TERM_SETS = (
    BASE,
    BASE.adding("base_dummy", "dummy_2003"),
    BASE.adding("base_gex", "gex_ja_min"),
    BASE.adding("base_dummy_gex", "dummy_2003", "gex_ja_min"),
)

NATIONAL_A = replace(BASE, name="national_A", years=Years(1988, 2013))
NATIONAL_B = replace(BASELINE, name="national_B")
NATIONAL_BP = replace(AUGMENTED, name="national_Bp")
NATIONAL_MODELS = (NATIONAL_A, NATIONAL_B, NATIONAL_BP)

# The official pre-season projection of the 2020 national yield, in bushels per acre.
BENCHMARK_YIELD = 49.8


def build_national_models(training_years: Years = TRAINING_YEARS) -> list[Model]:
    """Return the three national models for ``training_years``. Model A still ends in 2013 if that year is in range."""
    cutoff_year = NATIONAL_A.years.last
    model_a_years = (
        Years(training_years.first, cutoff_year)
        if cutoff_year in training_years
        else training_years
    )
    return [
        replace(model, years=model_a_years if model is NATIONAL_A else training_years)
        for model in NATIONAL_MODELS
    ]


def get_average_season_assumptions(years_ahead: int = 0) -> dict[str, str]:
    """Return SQL expressions for a pre-season forecast: mean weather, no June shortfall and no one-off event.

    The trend is that of the last training year plus ``years_ahead``.
    """
    return {
        "trend": f"max(trend) + {years_ahead:d}",
        "jun_shortfall": "0",
        "prec_ja_pow2": "avg(prec_ja) * avg(prec_ja)",
        "dummy_2003": "0",
    }


def alias_outcome_columns(year: int) -> list[str]:
    """Return SQL aliases that prefix a backtest's actual, forecast and error with the year, e.g. ``y2020_error``."""
    return [f"{name} AS y{year:d}_{name}" for name in ("actual", "forecast", "error")]
