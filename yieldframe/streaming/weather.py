"""Streaming job that computes season weather from climate releases."""

from __future__ import annotations

from pyspark.sql import DataFrame

from yieldframe.plans.climate import (
    county_monthly,
    county_releases,
    compute_season_weather,
)
from yieldframe.sources.climate_text import parse_lines
from yieldframe.sources.keyed_table import KeyedTable
from yieldframe.streaming.feeds import StreamingJob, start_appends, start_upserts


def track_season_weather(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamingJob:
    """Incrementally update each county's season weather and write invalid lines to ``quarantine``.

    The state for each county and year holds the latest line per element. The two elements are therefore matched
    without a stream-stream join, however far apart they arrive, and a late-arriving older release has no effect.
    """
    weather_table = KeyedTable(
        lines.sparkSession,
        f"{folder}/weather",
        ["county_id", "year"],
        partition_by="year",
    )
    weather_df = compute_season_weather(
        county_monthly(county_releases(lines)), ["county_id"]
    )
    invalid_df = (
        parse_lines(lines)
        .filter("defect IS NOT NULL")
        .selectExpr(*lines.columns, "defect AS reason")
    )
    queries = [
        start_upserts(weather_df, weather_table, f"{folder}/checkpoint/weather", every),
        start_appends(
            invalid_df, f"{folder}/quarantine", f"{folder}/checkpoint/quarantine", every
        ),
    ]
    return StreamingJob(queries, weather_table.read)
