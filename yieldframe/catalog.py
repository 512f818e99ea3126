"""Catalog of input tables and the derived tables shared across jobs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession

from yieldframe.plans import climate, conditions, farms, harvest, panels
from yieldframe.settings import PANEL_YEARS, Years
from yieldframe.sources.climate_text import (
    ELEMENT_PREFIXES,
    read_line_files,
    build_standard_state_codes,
)
from yieldframe.sources.panel_csv import read_upload_files
from yieldframe.sources.survey_json import (
    page_records,
    filter_pages_by_keyword,
    read_page_files,
)
from yieldframe.sources.tables import read_stream, read_table
from yieldframe.storage import exists

STATE = ("state",)
COUNTY = ("county_id",)
RAW_READERS = {
    "climate_lines": read_line_files,
    "survey_pages": read_page_files,
    "panel_uploads": read_upload_files,
}


@dataclass(frozen=True)
class RawFiles:
    """Paths to raw downloads: one climate text file per element and a folder of JSON survey responses."""

    temperature: str | None = None
    precipitation: str | None = None
    responses: str | None = None

    def __post_init__(self) -> None:
        if bool(self.temperature) != bool(self.precipitation):
            raise ValueError(
                "Give both a temperature and a precipitation file, or neither"
            )

    def paths(self, table: str) -> list[str]:
        """Return the raw file paths that override an input table, if any."""
        paths_by_table = {
            "climate_lines": [self.temperature, self.precipitation],
            "survey_pages": [self.responses],
        }
        return [path for path in paths_by_table.get(table, []) if path]

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the raw files for ``table`` into a DataFrame with that table's schema."""
        if table == "survey_pages":
            return read_page_files(spark, self.responses)
        return reduce(
            DataFrame.union,
            (
                read_line_files(spark, getattr(self, name), name)
                for name in ELEMENT_PREFIXES
            ),
        )


@dataclass(frozen=True)
class Catalog:
    """Lazy DataFrames over one input folder for the given panel years. Nothing is materialised or persisted here.

    ``files`` overrides the corresponding tables in the folder. State jobs need no folder if all three paths are set.
    """

    spark: SparkSession
    folder: str | None
    years: Years = PANEL_YEARS
    files: RawFiles = RawFiles()

    def location(self, name: str) -> str | None:
        """Resolve an input's path: ``<name>.parquet``, then a ``<name>`` folder of raw files, or None if not found."""
        candidates = [
            f"{self.folder}/{name}.parquet",
            *([f"{self.folder}/{name}"] if name in RAW_READERS else []),
        ]
        return next(
            (path for path in candidates if self.folder and exists(self.spark, path)),
            None,
        )

    def table(self, name: str) -> DataFrame:
        """Read an input table from Parquet or raw files. A missing ``state_codes`` defaults to the standard codes."""
        if self.files.paths(name):
            return self.files.read(self.spark, name)
        location = self.location(name)
        if location == f"{self.folder}/{name}":
            return RAW_READERS[name](self.spark, location)
        if location is None and name == "state_codes":
            return build_standard_state_codes(self.spark)
        if not self.folder:
            raise ValueError(
                f"Neither an input folder nor raw files are given for {name}"
            )
        return read_table(self.spark, self.folder, name)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read an input table as a streaming DataFrame."""
        return read_stream(self.spark, self.folder, name, files_per_batch)

    @cached_property
    def counties(self) -> DataFrame:
        """County lookup table with name, state and district."""
        return self.table("counties")

    @cached_property
    def extract(self) -> DataFrame:
        """The bulk survey extract."""
        return self.table("survey_records")

    @cached_property
    def pages(self) -> DataFrame:
        """The raw survey responses."""
        return self.table("survey_pages")

    @cached_property
    def page_records(self) -> DataFrame:
        """Records parsed from all valid survey responses."""
        return page_records(self.pages)

    @cached_property
    def harvest_records(self) -> DataFrame:
        """Records parsed only from responses that may contain yield or area values, which use acre-based units."""
        return page_records(filter_pages_by_keyword(self.pages, "ACRE"))

    def records_with_unit(self, unit: str) -> DataFrame:
        """Return :attr:`harvest_records` for acre-based units, otherwise all records, as the prefilter could drop matches."""
        return self.harvest_records if "ACRE" in unit else self.page_records

    @cached_property
    def state_monthly(self) -> DataFrame:
        """Monthly temperature and precipitation per state and year."""
        return climate.state_monthly(
            self.table("climate_lines"), self.table("state_codes"), years=self.years
        )

    @cached_property
    def state_panel(self) -> DataFrame:
        """The state-level feature panel, excluding national rows."""
        harvests = harvest.aggregate_state_harvest(
            self.harvest_records, years=self.years
        )
        return panels.feature_panel(self.state_monthly, harvests, STATE)

    @cached_property
    def state_weekly(self) -> DataFrame:
        """Crop conditions per state and week."""
        return conditions.aggregate_weekly_conditions(
            conditions.extract_state_ratings(self.page_records), STATE
        )

    @cached_property
    def state_features(self) -> DataFrame:
        """Condition features per state and year."""
        return conditions.compute_season_features(self.state_weekly, STATE)

    @cached_property
    def state_surveys(self) -> DataFrame:
        """Yield, area and condition features per state and year, parsing the responses only once."""
        return panels.state_surveys(self.page_records, years=self.years)

    @cached_property
    def rated_states(self) -> DataFrame:
        """The state panel with its condition features."""
        return panels.feature_panel(
            self.state_monthly,
            self.state_surveys,
            STATE,
            carry=conditions.CONDITION_FEATURES,
        )

    @cached_property
    def county_releases(self) -> DataFrame:
        """All valid county climate lines, including superseded releases."""
        return climate.county_releases(self.table("climate_lines"))

    @cached_property
    def county_monthly(self) -> DataFrame:
        """Latest monthly temperature and precipitation per county and year, not filtered to the panel years."""
        return climate.county_monthly(self.county_releases)

    @cached_property
    def county_weather(self) -> DataFrame:
        """Growing-season weather per county and year."""
        return climate.compute_season_weather(
            self.county_monthly.filter(self.years.condition), COUNTY
        )

    @cached_property
    def county_harvest(self) -> DataFrame:
        """Final soybean yield and area per county and year."""
        return harvest.filter_commodity(
            harvest.county_harvest(self.extract, self.years)
        )

    @cached_property
    def county_detrended(self) -> DataFrame:
        """County soybean yields decomposed into trend and deviation."""
        return harvest.detrend_yields(self.county_harvest, COUNTY)

    @cached_property
    def county_weekly(self) -> DataFrame:
        """Crop conditions per county and week."""
        return conditions.aggregate_weekly_conditions(
            conditions.extract_county_ratings(self.extract), COUNTY
        )

    @cached_property
    def county_features(self) -> DataFrame:
        """Condition features per county and year."""
        return conditions.compute_season_features(self.county_weekly, COUNTY)

    @cached_property
    def farm_seasons(self) -> DataFrame:
        """The cleaned farm panel, deduplicated to one row per farm and year."""
        return farms.deduplicate_seasons(self.table("farm_panel"))

    @cached_property
    def rated_farms(self) -> DataFrame:
        """The cleaned farm panel joined with county condition features."""
        return farms.with_condition_features(self.farm_seasons, self.county_features)
