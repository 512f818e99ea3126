"""Tests for national yield attribution by state and factor, against a brute-force reference and from raw files."""

import json

import pandas as pd
import pytest

from tests.support import brute_force as brute
from tests.support.awkward import make_climate_line, make_survey_record
from tests.support.tables import assert_tables_equal, collect_sorted_rows, to_pandas
from yieldframe import Catalog, RawFiles, cli, run_state_study, run_yield_attribution
from yieldframe.plans import harvest
from yieldframe.sources.climate_text import read_line_files, parse_valid_lines

FACTOR_TERMS = {
    "june": ["jun_shortfall"],
    "heat": ["temp_ja"],
    "rain": ["prec_ja"],
    "event": ["dummy_2003"],
}


def test_components_match_brute_force_and_sum_to_published_yield(tables):
    components = []
    for _, rows, fit in brute.fit_by_group(
        tables.stated("model_frame").query("state != 'US'"), "state"
    ):
        if fit.backtest(rows) is None:
            continue
        rows = rows[rows.harvest_ha > 0].dropna(
            subset=["yield_bu_acre", *brute.BASELINE_TERMS]
        )
        baseline = rows.assign(
            **fit.rows[["temp_ja", "prec_ja"]].mean(), jun_shortfall=0, dummy_2003=0
        )
        trend = fit.predict(brute.with_model_terms(baseline))
        scenarios = {
            name: brute.with_model_terms(baseline.assign(**rows[terms]))
            for name, terms in FACTOR_TERMS.items()
        }
        effects = {
            name: fit.predict(seasons) - trend for name, seasons in scenarios.items()
        }
        effects |= {
            "trend": trend,
            "unexplained": rows.yield_bu_acre - trend - sum(effects.values()),
        }
        components += [
            rows[["year", "state", "harvest_ha"]].assign(component=name, effect=e)
            for name, e in effects.items()
        ]
    components = pd.concat(components, ignore_index=True)
    share = components.harvest_ha / components.groupby(
        ["year", "component"]
    ).harvest_ha.transform("sum")
    components = components.drop(columns="harvest_ha").assign(
        share=share, contribution=share * components.effect
    )
    explained = components.groupby("year").contribution.sum()
    remainder = (
        tables.stated("national_yield")
        .set_index("year")
        .yield_bu_acre.reindex(explained.index)
        - explained
    )
    national_rows = pd.DataFrame(
        {
            "state": "US",
            "component": "remainder",
            "share": 1.0,
            "effect": remainder,
            "contribution": remainder,
        }
    )
    assert_tables_equal(
        tables.query("national_yield_attribution_run"),
        pd.concat([components, national_rows.reset_index()]),
        atol=1e-7,
    )


@pytest.fixture(scope="module")
def downloads(sample, tmp_path_factory) -> RawFiles:
    """Export the sample tables as two climate files and a directory of responses, plus one response in another unit."""
    folder = tmp_path_factory.mktemp("downloads")
    lines_by_element = sample.duck.sql(
        "SELECT element, string_agg(line, chr(10)) FROM climate_lines GROUP BY element"
    )
    for element, lines in lines_by_element.fetchall():
        (folder / f"{element}.txt").write_text(lines)
    (folder / "responses").mkdir()
    for page_id, body in sample.duck.sql(
        "SELECT page_id, body FROM survey_pages WHERE http_status = 200"
    ).fetchall():
        (folder / f"responses/{page_id}.json").write_text(body or "")
    other_unit_record = make_survey_record(
        "YIELD", "BU / FIELD", "NATIONAL", 2001, "YEAR", state_alpha="US", Value="77"
    )
    (folder / "responses/other.json").write_text(
        json.dumps({"data": [other_unit_record]})
    )
    return RawFiles(
        *(
            str(folder / name)
            for name in ("temperature.txt", "precipitation.txt", "responses")
        )
    )


def test_raw_files_match_tables_and_rerun_with_other_unit_overwrites_output(
    sample, downloads, tmp_path
):
    cli.main(
        [
            "attribute-yield",
            "--output",
            str(tmp_path),
            *(f"--{k}={path}" for k, path in vars(downloads).items()),
        ]
    )
    assert_tables_equal(
        sample.spark.read.parquet(str(tmp_path)),
        sample.query("national_yield_attribution_run"),
    )

    catalog = Catalog(sample.spark, None, files=downloads)
    rerun = to_pandas(run_yield_attribution(catalog, str(tmp_path), unit="BU / FIELD"))
    assert rerun.query("state == 'US'").dropna().year.tolist() == [2001]
    assert rerun.query("year == 2001").contribution.sum() == pytest.approx(77)
    published_df = harvest.national_yield(
        catalog.records_with_unit("BU / FIELD"), unit="BU / FIELD"
    )
    assert collect_sorted_rows(published_df.select("year", "yield_bu_acre")) == [
        (2001, 77)
    ]


def test_state_study_runs_from_raw_files(sample, downloads, tmp_path):
    assert_tables_equal(
        run_state_study(sample.spark, None, str(tmp_path), files=downloads),
        sample.query("forecast_study_run"),
    )


def test_rejects_incomplete_raw_inputs(spark):
    with pytest.raises(ValueError, match="both"):
        RawFiles(temperature="t.txt")
    with pytest.raises(ValueError, match="climate_lines"):
        Catalog(spark, None, files=RawFiles(responses="pages")).table("climate_lines")


def test_embedded_carriage_return_in_file_is_parsed_as_whitespace(spark, tmp_path):
    line = make_climate_line(13, 2001, range(1, 13))
    (tmp_path / "t.txt").write_bytes(f"{line[:17]}\r{line[18:]}\r\n{line}\n".encode())
    readings_df = parse_valid_lines(
        read_line_files(spark, str(tmp_path / "t.txt"), "temperature")
    ).select("readings")
    assert collect_sorted_rows(readings_df) == [(list(range(1, 13)),)] * 2
