"""Command-line interface: one subcommand per job, plus ``query`` for the predefined queries."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields, replace
from datetime import date

from pyspark.sql import DataFrame

from yieldframe.catalog import COUNTY, Catalog, RawFiles
from yieldframe.jobs import (
    county_trees,
    farm_tables,
    ingest,
    state_models,
    state_tables,
    studies,
)
from yieldframe.operators.cluster_resampling import ClusteredFit
from yieldframe.operators.mixed import MixedModel
from yieldframe.operators.regression import Model
from yieldframe.operators.trees import Boosting
from yieldframe.plans import (
    analogs,
    drift,
    forecasts,
    harvest,
    hierarchy,
    nonlinear,
    panels,
    rating_curves,
    trends,
)
from yieldframe.plans.farms import FARM_KEYS
from yieldframe.plans.models import BASE, BASELINE
from yieldframe.queries import get_all_queries
from yieldframe.session import get_session
from yieldframe.settings import (
    EVENT_YEAR,
    PANEL_YEARS,
    RATING_YEARS,
    STATES,
    TARGET_YEAR,
    TRAINING_YEARS,
    SourceOptions,
    Years,
)
from yieldframe.sources.sinks import save_by_suffix
from yieldframe.storage import materialize
from yieldframe.streaming import surveys, uploads, weather

# Maps each feed to its input table and the function that starts its streaming job.
STREAMS = {
    "pages": ("survey_pages", surveys.ingest_pages),
    "conditions": ("survey_records", surveys.track_condition_features),
    "estimates": ("survey_records", surveys.track_estimates),
    "delays": ("survey_records", surveys.track_rating_delays),
    "weather": ("climate_lines", weather.track_season_weather),
}


def query(data: Catalog, args: argparse.Namespace) -> DataFrame:
    """Run a predefined query."""
    return save_by_suffix(
        get_all_queries()[args.name](data.spark, data.folder), args.save
    )


def _build_source_options(args: argparse.Namespace) -> SourceOptions:
    return SourceOptions(
        **{
            field.name: vars(args).get(field.name, field.default)
            for field in fields(SourceOptions)
        }
    )


def feature_panel(data: Catalog, args: argparse.Namespace) -> DataFrame:
    """Build the state feature panel."""
    inputs = map(data.table, ("climate_lines", "survey_pages", "state_codes"))
    return state_tables.build_feature_panel(
        *inputs,
        args.output,
        args.years,
        args.states,
        options=_build_source_options(args),
    )


def condition_features(data: Catalog, args: argparse.Namespace) -> DataFrame:
    """Build crop condition features per state and season."""
    return save_by_suffix(_features(data, args), args.save)


def _features(data: Catalog, args: argparse.Namespace) -> DataFrame:
    tables = state_tables.build_condition_features(
        data.pages, args.rating_years, args.states, options=_build_source_options(args)
    )
    return tables.annual


def national_model(data: Catalog, args: argparse.Namespace) -> DataFrame:
    """Regress the published national yield on weighted state weather, and score every year."""
    panel_df = data.state_panel.selectExpr("*", panels.PRODUCTION_EXPR)
    national_yield_df = harvest.national_yield(
        data.records_with_unit(args.unit), unit=args.unit
    )
    features_df = materialize(
        panels.build_national_features(
            panel_df, national_yield_df, [args.method], [args.weight]
        )
    )
    return save_by_suffix(
        forecasts.score_published_yield(
            features_df, replace(BASELINE, years=args.training)
        ),
        args.save,
    )


def model_report(data: Catalog, args: argparse.Namespace) -> DataFrame:
    """Fit the national and state models on a saved panel and write the report."""
    features_df = _features(data, args)
    return state_models.write_model_report(
        args.panel,
        features_df,
        args.output,
        args.states,
        args.target_year,
        args.strict,
        args.training,
    )


def screening(data: Catalog, args: argparse.Namespace) -> DataFrame:
    """Rank the condition features against the yields in a saved panel."""
    screening_df = state_models.load_screening_frame(args.panel, _features(data, args))
    if args.plots:
        state_models.write_plot_data(screening_df, args.plots)
    return save_by_suffix(
        state_models.screen_condition_features(screening_df, args.strict), args.save
    )


def state_study(data: Catalog, args: argparse.Namespace) -> DataFrame:
    """Run or resume the full state study."""
    study_args = (
        args.years,
        args.states,
        args.target_year,
        args.training,
        args.rating_years,
        _build_source_options(args),
        args.strict,
    )
    return studies.run_state_study(
        data.spark, data.folder, args.output, *study_args, data.files
    )


def attribute_yield(data: Catalog, args: argparse.Namespace) -> DataFrame:
    """Decompose each year's published national yield by state and driver."""
    return studies.run_yield_attribution(
        data, args.output, args.unit, args.states, args.training, args.target_year
    )


def field_drift(data: Catalog, args: argparse.Namespace) -> DataFrame:
    """Detect schema drift: survey fields that were added, were removed or changed type."""
    return save_by_suffix(
        drift.detect_schema_drift(data.pages, args.baseline_day).filter(
            "status != 'same'"
        ),
        args.save,
    )


def county_study(data: Catalog, args: argparse.Namespace) -> DataFrame:
    """Run or resume the full county study."""
    return studies.run_county_study(
        data.spark,
        data.folder,
        args.output,
        args.training,
        args.target_year,
        args.years,
    )


def fit_trees(data: Catalog, args: argparse.Namespace) -> DataFrame:
    """Train and save boosted trees for county yields, forecast post-training years, and compute feature importance."""
    boosting = Boosting(args.trees, args.depth)
    return county_trees.train_county_trees(
        data, args.output, args.training, boosting
    ).importance


def score_trees(data: Catalog, args: argparse.Namespace) -> DataFrame:
    """Forecast county yields for post-training years with a saved tree model."""
    return save_by_suffix(
        county_trees.score_county_trees(data, args.models, args.training), args.save
    )


def explain_trees(data: Catalog, args: argparse.Namespace) -> DataFrame:
    """Compute a saved tree model's partial dependence on selected monthly weather and rating inputs."""
    return save_by_suffix(
        county_trees.explain_county_trees(data, args.models, args.training, args.vary),
        args.save,
    )


def merge_climate(data: Catalog, args: argparse.Namespace) -> DataFrame:
    """Merge climate releases into the saved county table."""
    return ingest.merge_climate_releases(data.table("climate_lines"), args.output)


def merge_uploads(data: Catalog, args: argparse.Namespace) -> DataFrame:
    """Merge uploads into the saved farm panel."""
    return farm_tables.merge_uploads(
        data.farm_seasons, data.table("panel_uploads"), args.output
    )


def fit_farms(data: Catalog, args: argparse.Namespace) -> DataFrame:
    """Fit and save one yield model per farm or group of farms."""
    model = replace(BASELINE, years=args.training)
    return farm_tables.fit_and_write_models(
        data.farm_seasons, args.output, args.keys, model
    )


def _build_mixed_model_spec(training_years: Years) -> Model:
    return replace(
        BASELINE if EVENT_YEAR in training_years else BASE, years=training_years
    )


def fit_mixed(data: Catalog, args: argparse.Namespace) -> DataFrame:
    """Fit and save a mixed-effects model across all farms, and forecast the target year."""
    mixed_model = hierarchy.fit_farm_effects(
        data.farm_seasons, _build_mixed_model_spec(args.training)
    ).save(args.output)
    return save_by_suffix(
        hierarchy.compute_mixed_forecasts(
            mixed_model, data.farm_seasons, args.target_year
        ),
        args.save,
    )


def score_mixed(data: Catalog, args: argparse.Namespace) -> DataFrame:
    """Forecast post-training farm seasons with a saved mixed-effects model, including prediction intervals."""
    mixed_model = MixedModel.load(
        data.spark,
        "farm_id",
        _build_mixed_model_spec(args.training),
        hierarchy.FARM_SLOPES,
        args.models,
    )
    return save_by_suffix(
        hierarchy.compute_prediction_intervals(
            mixed_model, data.farm_seasons, args.level
        ),
        args.save,
    )


def resample_effects(data: Catalog, args: argparse.Namespace) -> DataFrame:
    """Test weather effects across all farms with a jackknife and bootstrap clustered by year, state or county."""
    fit = ClusteredFit.of(
        data.farm_seasons, replace(BASE, years=args.training), args.cluster
    )
    return save_by_suffix(fit.tests(args.resamples), args.save)


def reconcile(data: Catalog, args: argparse.Namespace) -> DataFrame:
    """Reconcile farm, county, state and national forecasts for the target year so production totals agree."""
    model = replace(BASELINE, years=args.training)
    inputs = (data.farm_seasons, data.counties, model, args.target_year)
    base_forecasts = hierarchy.compute_base_forecasts(
        *inputs, residuals=args.correlated
    )
    if args.correlated:
        return save_by_suffix(
            hierarchy.reconcile_with_covariance(base_forecasts, args.training),
            args.save,
        )
    return save_by_suffix(hierarchy.reconcile_forecasts(base_forecasts), args.save)


def broken_trends(data: Catalog, args: argparse.Namespace) -> DataFrame:
    """Forecast county yields for post-training years from weather and the latest piecewise trend segment."""
    panel_df = panels.feature_panel(
        data.county_monthly.filter(data.years.condition), data.county_harvest, COUNTY
    )
    model = replace(BASE, years=args.training)
    return save_by_suffix(
        trends.forecast_with_trend_breaks(
            panel_df, COUNTY, model, args.min_years, args.penalty
        ),
        args.save,
    )


def rating_shocks(data: Catalog, args: argparse.Namespace) -> DataFrame:
    """Detect level shifts and one-off outliers in weekly county ratings."""
    seasons = rating_curves.group_seasons_by_state(data.county_weekly, data.counties)
    return save_by_suffix(
        rating_curves.detect_rating_shocks(seasons, args.threshold).filter(
            "verdict != 'usual'"
        ),
        args.save,
    )


def analog_outlook(data: Catalog, args: argparse.Namespace) -> DataFrame:
    """Forecast rated seasons as of selected weeks, using the most similar historical seasons."""
    inputs = (data.county_weekly, data.counties, data.county_harvest)
    return save_by_suffix(
        analogs.analog_outlook(*inputs, args.weeks, args.analogs), args.save
    )


def refresh_farms(data: Catalog, args: argparse.Namespace) -> DataFrame:
    """Merge uploads into the saved farm panel, and refit models for farms whose training rows changed."""
    model = replace(BASELINE, years=args.training)
    return farm_tables.refresh_models(
        data.farm_seasons, data.table("panel_uploads"), args.output, model
    )


def score_farms(data: Catalog, args: argparse.Namespace) -> DataFrame:
    """Score all farm seasons with saved models."""
    model = replace(BASELINE, years=args.training)
    return farm_tables.write_predictions(
        data.farm_seasons, args.models, args.output, args.keys, model
    )


def score_uploads(data: Catalog, args: argparse.Namespace) -> DataFrame:
    """Score a stream of uploads with saved farm models."""
    return uploads.start_upload_scoring(
        data.stream("panel_uploads"), args.models, args.output, args.every
    ).wait()


def stream(data: Catalog, args: argparse.Namespace) -> DataFrame:
    """Update a table incrementally as input files arrive."""
    table_name, start_stream = STREAMS[args.feed]
    return start_stream(data.stream(table_name), args.output, args.every).wait()


def _year_range_argument(default: Years, help_text: str) -> dict:
    return {
        "type": Years.parse,
        "default": default,
        "metavar": "FIRST-LAST",
        "help": f"{help_text} ({default})",
    }


ARGUMENTS = {
    "name": {
        "choices": get_all_queries(),
        "metavar": "NAME",
        "help": "a name from 'yieldframe list'",
    },
    "feed": {"choices": STREAMS},
    "--input": {"help": "folder of input tables or raw files"},
    "--temperature": {
        "metavar": "FILE",
        "help": "monthly temperature text, in place of the folder's climate lines",
    },
    "--precipitation": {
        "metavar": "FILE",
        "help": "monthly precipitation text, likewise",
    },
    "--responses": {
        "metavar": "FOLDER",
        "help": "JSON survey responses, in place of the folder's survey pages",
    },
    "--cores": {"type": int, "help": "run locally on this many cores"},
    "--output": {"required": True, "help": "folder for the job's tables"},
    "--save": {"help": "save the result here, as CSV or Parquet by the suffix"},
    "--plots": {"help": "folder for the fitted lines and observed points"},
    "--panel": {
        "required": True,
        "help": "stored state panel: a CSV file or a folder of them",
    },
    "--models": {
        "required": True,
        "help": "what fit-farms, fit-mixed or fit-trees wrote",
    },
    "--states": {"nargs": "+", "default": STATES, "help": "postal abbreviations"},
    "--keys": {
        "nargs": "+",
        "default": FARM_KEYS,
        "help": "the columns that name a group",
    },
    "--years": _year_range_argument(PANEL_YEARS, "years of the panel"),
    "--rating-years": _year_range_argument(RATING_YEARS, "years of ratings"),
    "--training": _year_range_argument(
        TRAINING_YEARS, "years that the models train on"
    ),
    "--target-year": {"type": int, "default": TARGET_YEAR, "help": "year to forecast"},
    "--period": {
        "help": "use only yields and areas of this period, such as YEAR for final figures"
    },
    "--areas": {
        "choices": ("sum", "mean"),
        "default": "sum",
        "help": "how a year's area estimates are combined",
    },
    "--skip-placeholders": {
        "action": "store_true",
        "help": "leave unobserved months out of the climate means",
    },
    "--labels": {
        "choices": ("mean", "sum"),
        "default": "mean",
        "help": "how good and excellent are combined",
    },
    "--method": {
        "default": "weighted",
        "help": "'weighted', or anything else for equal weights",
    },
    "--weight": {
        "default": panels.WEIGHT_COLUMN,
        "help": "a panel column or production_bu; if absent, weights are equal",
    },
    "--unit": {
        "default": harvest.YIELD.unit,
        "help": "the unit of the national yield records to use",
    },
    "--baseline-day": {
        "type": date.fromisoformat,
        "help": "the day whose fields are expected (the first)",
    },
    "--trees": {"type": int, "default": Boosting.n_trees, "help": "number of trees"},
    "--depth": {
        "type": int,
        "default": Boosting.depth,
        "help": "greatest depth of a tree",
    },
    "--vary": {
        "nargs": "+",
        "default": nonlinear.SUMMER_INPUTS,
        "help": "the inputs to vary, such as t_jul",
    },
    "--level": {
        "type": float,
        "default": 0.95,
        "help": "share of outcomes that an interval should hold",
    },
    "--cluster": {
        "default": "year",
        "help": "the column whose groups of rows share their shocks",
    },
    "--resamples": {"type": int, "default": 999, "help": "number of bootstrap samples"},
    "--correlated": {
        "action": "store_true",
        "help": "allow for the errors that places have shared in the past",
    },
    "--min-years": {
        "type": int,
        "default": 8,
        "help": "fewest seasons between two breaks",
    },
    "--penalty": {
        "type": float,
        "default": 3.0,
        "help": "the higher, the fewer breaks",
    },
    "--threshold": {
        "type": float,
        "default": 3.0,
        "help": "standard errors from which a week stands out",
    },
    "--weeks": {
        "type": int,
        "nargs": "+",
        "default": analogs.OUTLOOK_WEEKS,
        "help": "weeks to forecast in, 27 to 35",
    },
    "--analogs": {
        "type": int,
        "default": 10,
        "help": "number of past seasons to match",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail, rather than warn, if data is too short",
    },
    "--every": {
        "help": "keep running at this interval, such as '10 minutes', rather than catch up and end"
    },
}
_RAW_FILE_ARGUMENTS = ("--temperature", "--precipitation", "--responses")
_PANEL_ARGUMENTS = (
    *_RAW_FILE_ARGUMENTS,
    "--years",
    "--period",
    "--areas",
    "--skip-placeholders",
)
_RATING_ARGUMENTS = ("--rating-years", "--labels")
_MODEL_ARGUMENTS = ("--training", "--target-year", "--strict")
COMMANDS = {
    query: ["name", "--save"],
    feature_panel: ["--output", "--states", *_PANEL_ARGUMENTS],
    condition_features: ["--save", "--states", *_RATING_ARGUMENTS],
    national_model: [
        *_RAW_FILE_ARGUMENTS,
        "--save",
        "--method",
        "--weight",
        "--training",
        "--unit",
    ],
    attribute_yield: [
        *_RAW_FILE_ARGUMENTS,
        "--output",
        "--states",
        "--training",
        "--target-year",
        "--unit",
    ],
    field_drift: ["--responses", "--save", "--baseline-day"],
    model_report: [
        "--panel",
        "--output",
        "--states",
        *_RATING_ARGUMENTS,
        *_MODEL_ARGUMENTS,
    ],
    screening: [
        "--panel",
        "--save",
        "--plots",
        "--states",
        *_RATING_ARGUMENTS,
        "--strict",
    ],
    state_study: [
        "--output",
        "--states",
        *_PANEL_ARGUMENTS,
        *_RATING_ARGUMENTS,
        *_MODEL_ARGUMENTS,
    ],
    county_study: ["--output", "--years", "--training", "--target-year"],
    fit_trees: ["--output", "--training", "--trees", "--depth"],
    score_trees: ["--models", "--save", "--training"],
    explain_trees: ["--models", "--save", "--training", "--vary"],
    merge_climate: ["--output"],
    merge_uploads: ["--output"],
    fit_farms: ["--output", "--keys", "--training"],
    fit_mixed: ["--output", "--save", "--training", "--target-year"],
    score_mixed: ["--models", "--save", "--training", "--level"],
    resample_effects: ["--save", "--training", "--cluster", "--resamples"],
    reconcile: ["--save", "--training", "--target-year", "--correlated"],
    broken_trends: ["--save", "--training", "--min-years", "--penalty"],
    rating_shocks: ["--save", "--threshold"],
    analog_outlook: ["--save", "--weeks", "--analogs"],
    refresh_farms: ["--output", "--training"],
    score_farms: ["--models", "--output", "--keys", "--training"],
    score_uploads: ["--models", "--output", "--every"],
    stream: ["feed", "--output", "--every"],
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="yieldframe", description="Crop-yield and weather analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for handler, arg_names in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--input", required="--responses" not in arg_names, **ARGUMENTS["--input"]
        )
        for name in (*arg_names, "--cores"):
            subparser.add_argument(name, **ARGUMENTS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query_func in get_all_queries().items():
            print(f"{name:28} {query_func.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("yieldframe").setLevel(logging.INFO)
    files = RawFiles(
        **{field.name: vars(args).get(field.name) for field in fields(RawFiles)}
    )
    args.run(Catalog(get_session(args.cores), args.input, files=files), args).show()
