"""Attribute each year's national yield to per-state trend, weather effects and an unexplained residual."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from yieldframe.functions.expressions import (
    sql_all_not_null,
    with_columns,
    sql_generate_rows,
    literal,
    to_aliased_columns,
    quoted,
)
from yieldframe.operators.regression import Model, prediction_sql, with_terms
from yieldframe.operators.scenarios import fit_scenario
from yieldframe.plans.models import BASELINE, get_average_season_assumptions
from yieldframe.plans.panels import WEIGHT_COLUMN
from yieldframe.settings import NATION, TARGET_YEAR
from yieldframe.storage import materialize

# Maps each cause of deviation from an average season to the model terms that capture it.
CAUSES = {
    "june": ("jun_shortfall",),
    "heat": ("temp_ja",),
    "rain": ("prec_ja", "prec_ja_pow2"),
    "event": ("dummy_2003",),
}


def state_effects(
    panel_df: DataFrame,
    model: Model = BASELINE,
    target_year: int = TARGET_YEAR,
    causes: Mapping[str, Sequence[str]] = CAUSES,
) -> DataFrame:
    """Decompose each state's yield into additive effects, for every year with complete data and a positive area.

    'trend' is the state model's prediction for an average season in that year, each of the ``causes`` is the effect of
    its terms relative to that, and 'unexplained' is the residual. ``share`` is the state's fraction of the year's
    included area. Only states whose model can be backtested on ``target_year`` are included.
    """
    seasons_df = with_terms(panel_df, model)
    scorable_df = seasons_df.filter(f"year = {target_year:d} AND {model.scorable()}")
    fits_df = fit_scenario(
        panel_df, ["state"], model, get_average_season_assumptions()
    ).join(scorable_df, "state", "left_semi")
    complete_df = seasons_df.filter(
        f"{sql_all_not_null([model.target, *model.terms])} AND {WEIGHT_COLUMN} > 0"
    )
    assumed_exprs = {
        term: f"assumed.{quoted(term)}" for terms in causes.values() for term in terms
    }
    effect_exprs = {
        "trend": prediction_sql(model.terms, **assumed_exprs),
        **{
            cause: " + ".join(
                f"coef.{quoted(term)} * ({quoted(term)} - {assumed_exprs[term]})"
                for term in terms
            )
            for cause, terms in causes.items()
        },
        "unexplained": f"{quoted(model.target)} - {prediction_sql(model.terms)}",
    }
    joined_df = complete_df.join(fits_df.select("state", "coef", "assumed"), "state")
    weighted_df = with_columns(
        joined_df,
        share=f"{WEIGHT_COLUMN} / sum({WEIGHT_COLUMN}) OVER (PARTITION BY year)",
    )
    # Adding 0 turns -0.0 into 0.0.
    unpivot_sql = sql_generate_rows(
        ["component", "effect"],
        ((literal(name), f"{sql} + 0D") for name, sql in effect_exprs.items()),
    )
    return weighted_df.selectExpr("year", "state", unpivot_sql, "share").select(
        "year", "state", "component", "share", "effect"
    )


def national_attribution(effects_df: DataFrame, published_df: DataFrame) -> DataFrame:
    """Add each effect's national ``contribution`` to the :func:`state_effects` output, plus a 'remainder' row per year.

    The remainder reconciles a year's contributions with its published ``yield_bu_acre``, and is null if that is missing.
    It accounts for excluded states and for any discrepancy between state and national figures.
    """
    contributions_df = materialize(
        with_columns(effects_df, contribution="share * effect")
    )
    totals_df = (
        contributions_df.groupBy("year")
        .agg(*to_aliased_columns(explained="sum(contribution)"))
        .join(published_df, "year", "left")
    )
    remainder_sql = "yield_bu_acre - explained"
    return contributions_df.union(
        totals_df.selectExpr(
            "year", literal(NATION), "'remainder'", "1D", remainder_sql, remainder_sql
        )
    )
