"""Crop-yield and weather analytics on Apache Spark."""

from yieldframe.catalog import Catalog, RawFiles
from yieldframe.jobs.state_tables import build_condition_features, build_feature_panel
from yieldframe.jobs.studies import (
    run_county_study,
    run_state_study,
    run_yield_attribution,
)
from yieldframe.operators.regression import Model
from yieldframe.session import get_session
from yieldframe.settings import STATES, Years

__all__ = [
    "STATES",
    "Catalog",
    "Model",
    "RawFiles",
    "Years",
    "build_condition_features",
    "build_feature_panel",
    "get_session",
    "run_county_study",
    "run_state_study",
    "run_yield_attribution",
]
