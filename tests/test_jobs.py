"""Tests for batch job outputs, reporting, resumption after failure and idempotent reruns."""

import json
import re
import shutil
from collections import Counter
from dataclasses import replace
from datetime import datetime

import pandas as pd
import pytest

from tests.support import brute_force as brute
from tests.support.awkward import make_survey_record
from tests.support.tables import assert_tables_equal, collect_sorted_rows, to_pandas
from yieldframe import Years, cli
from yieldframe.jobs import farm_tables, ingest, state_models, state_tables, studies
from yieldframe.jobs.stages import RUNS_FOLDER, Stage, run_stages
from yieldframe.plans.farms import deduplicate_seasons
from yieldframe.plans.models import BASELINE
from yieldframe.sources.panel_csv import PANEL_HEADER, write_state_panel
from yieldframe.sources.sinks import write_parquet
from yieldframe.sources.tables import SCHEMAS, to_ddl


def read_single_csv(directory) -> pd.DataFrame:
    (part_file,) = directory.glob("part-*.csv")
    return pd.read_csv(part_file)


def list_data_files(directory) -> set[str]:
    return {path.name for path in directory.rglob("part-*")}


def stop(*_args, **_options):
    raise InterruptedError


class TestStages:
    @pytest.fixture
    def run(self, spark, tmp_path):
        def run_until(stop_at=None, settings=None):
            def make_stage(name):
                table_path = f"{tmp_path}/{name}"
                return Stage(
                    name,
                    [table_path],
                    (
                        stop
                        if name == stop_at
                        else lambda: write_parquet(spark.range(1), table_path)
                    ),
                )

            return list(
                run_stages(
                    spark,
                    str(tmp_path),
                    settings or {},
                    [make_stage(name) for name in "abc"],
                )
            )

        with pytest.raises(InterruptedError):
            run_until("c")
        return run_until

    def test_interrupted_run_resumes_and_completed_run_restarts(self, run):
        assert run() == ["c"]
        assert run() == ["a", "b", "c"]

    def test_partially_written_table_is_rebuilt(self, run, tmp_path):
        (tmp_path / "b" / "_SUCCESS").unlink()
        assert run() == ["b", "c"]

    def test_changed_settings_rerun_all_stages(self, run):
        assert run(settings={"years": Years(2000, 2001)}) == ["a", "b", "c"]

    def test_intervening_run_with_different_settings_prevents_resume(self, run):
        with pytest.raises(InterruptedError):
            run("a", settings={"years": Years(2000, 2001)})
        assert run() == ["a", "b", "c"]

    def test_stale_tables_from_previous_run_are_not_reused(self, run):
        run()
        with pytest.raises(InterruptedError):
            run("b")
        assert run() == ["b", "c"]


def test_feature_panel_job_writes_output_tables(awkward, tmp_path):
    inputs = [
        awkward.catalog.table(name)
        for name in ("climate_lines", "survey_pages", "state_codes")
    ]
    state_tables.build_feature_panel(*inputs, str(tmp_path))
    assert_tables_equal(
        read_single_csv(tmp_path / state_tables.STATE_PANEL_PATH).rename(
            columns=str.lower
        ),
        awkward.stated("build_feature_panel"),
    )
    for sql_name, paths in (
        (
            "state_climate_wide",
            (state_tables.TEMPERATURE_PATH, state_tables.PRECIPITATION_PATH),
        ),
        (
            "state_yield_area",
            (state_tables.STATE_YIELD_PATH, state_tables.STATE_AREA_PATH),
        ),
    ):
        assert_tables_equal(
            pd.merge(
                *(read_single_csv(tmp_path / path) for path in paths), how="outer"
            ),
            awkward.stated(sql_name),
        )
    unusable_pages = pd.concat(
        map(pd.read_csv, (tmp_path / state_tables.UNUSABLE_PAGES_PATH).glob("part-*"))
    )
    assert set(unusable_pages.page_id) == set(
        awkward.stated("page_contents").dropna(subset="failure").page_id
    )

    filtered_df = state_tables.build_feature_panel(
        *inputs, str(tmp_path), Years(2001, 2001), ["KS"]
    )
    assert collect_sorted_rows(filtered_df.select("state", "year")) == [
        ("KS", 2001),
        ("US", 2001),
    ]
    with pytest.raises(ValueError, match="planted_ha"):
        state_tables.build_feature_panel(*inputs, str(tmp_path), weight="planted_ha")


def test_condition_job_returns_weekly_features_and_rejects_ratings_without_week(
    awkward, tmp_path
):
    pages = awkward.catalog.table("survey_pages")
    result = state_tables.build_condition_features(
        pages, save_path=f"{tmp_path}/features.CSV"
    )
    assert_tables_equal(result.annual, awkward.stated("build_condition_features"))
    assert_tables_equal(
        result.weekly.drop("cond_index", "n_ratings"),
        awkward.stated("state_condition_weekly"),
    )
    assert {row.reference_period_desc for row in result.set_aside.collect()} == {
        "SEASON",
        "WEEK #99999999999",
        None,
    }
    assert [path.name for path in tmp_path.iterdir()] == ["features.CSV"]


def test_condition_job_error_lists_fields_missing_from_all_records(spark):
    body = json.dumps(
        {
            "data": [
                make_survey_record(
                    "CONDITION", None, "STATE", 2001, "WEEK #27", state_alpha="IA"
                )
            ]
        }
    )
    pages = spark.createDataFrame(
        [(1, 200, body)], "page_id bigint, http_status int, body string"
    )
    with pytest.raises(ValueError, match="unit_desc, Value$"):
        state_tables.build_condition_features(pages)


def test_model_jobs_report_insufficient_data(awkward, tmp_path, caplog):
    panel_path = str(tmp_path / "panel")
    features = awkward.catalog.state_features
    write_state_panel(
        awkward.catalog.state_panel.where("year BETWEEN 2015 AND 2018"), panel_path
    )
    results = state_models.write_model_report(
        panel_path, features, str(tmp_path / "results")
    )
    assert {row.source for row in results.collect()} == {"national_B"}
    assert len(read_single_csv(tmp_path / "results")) == 4
    assert state_models.screen_condition_features(
        state_models.load_screening_frame(panel_path, features)
    ).isEmpty()
    for message in (
        "fit national_A",
        "fit national_Bp",
        "No US row for 2020",
        "Left out gex_trend",
    ):
        assert message in caplog.text
    with pytest.raises(ValueError, match="No US row for 2020"):
        state_models.write_model_report(
            panel_path, features, str(tmp_path / "results"), strict=True
        )


def test_state_study_resumes_after_interruption_and_is_idempotent(
    awkward, tmp_path, monkeypatch
):
    def run_study():
        return to_pandas(
            studies.run_state_study(awkward.spark, awkward.folder, str(tmp_path))
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(studies, "write_model_report", stop)
        run_study()
    files_before = list_data_files(tmp_path / "processed")
    resumed = run_study()
    assert list_data_files(tmp_path / "processed") == files_before
    assert_tables_equal(run_study(), resumed)
    assert list_data_files(tmp_path / "processed").isdisjoint(files_before)
    assert {path.name for path in tmp_path.iterdir()} == {
        "raw",
        "processed",
        "results",
        RUNS_FOLDER,
    }


def test_state_study_from_raw_files_with_custom_years(sample, tmp_path):
    raw_dir = tmp_path / "raw"
    output_dir = tmp_path / "out"
    lines_by_element = sample.duck.sql(
        "SELECT element, string_agg(line, chr(10)) FROM climate_lines GROUP BY element"
    )
    for element, lines in lines_by_element.fetchall():
        (raw_dir / f"climate_lines/element={element}").mkdir(parents=True)
        (raw_dir / f"climate_lines/element={element}/all.txt").write_text(lines)
    (raw_dir / "survey_pages").mkdir()
    for page_id, body in sample.duck.sql(
        "SELECT page_id, body FROM survey_pages WHERE http_status = 200"
    ).fetchall():
        (raw_dir / f"survey_pages/{page_id}.json").write_text(body or "")
    year_args = "--training 1988-2014 --target-year 2015"
    options = "--period YEAR --areas mean --skip-placeholders --labels sum"
    cli.main(
        f"state-study --input {raw_dir} --output {output_dir} {year_args} {options}".split()
    )
    assert_tables_equal(
        sample.spark.read.parquet(str(output_dir / studies.BACKTESTS_PATH)),
        sample.query("raw_file_study_run"),
    )
    features = sample.spark.read.parquet(
        str(output_dir / "processed/condition_features.parquet")
    )
    expected = sample.stated("build_condition_features")[
        ["state", "year", "fair_ja_mean"]
    ]
    assert expected.year.max() == 2025
    assert_tables_equal(features.select(*expected), expected)


def test_county_study_uses_custom_years_and_resumes_only_with_unchanged_inputs(
    awkward, tmp_path, monkeypatch
):
    input_dir = shutil.copytree(awkward.folder, tmp_path / "in")
    output_dir = tmp_path / "out"

    def run_study():
        return studies.run_county_study(
            awkward.spark,
            str(input_dir),
            str(output_dir),
            Years(1988, 2009),
            target_year=2012,
        )

    def interrupt_and_list_panel_files():
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(studies, "forecast_year", stop)
            run_study()
        return list_data_files(output_dir / "processed")

    first_files = interrupt_and_list_panel_files()
    (input_dir / "counties.parquet").touch()
    second_files = interrupt_and_list_panel_files()
    result = to_pandas(run_study())
    assert (
        first_files.isdisjoint(second_files)
        and list_data_files(output_dir / "processed") == second_files
    )
    assert result.n_obs.max() <= 22 and result.y2012_forecast.notna().all()
    assert len(list((output_dir / "processed/county_panel").glob("year=*"))) == 37


def test_rejected_lines_and_ratings_are_quarantined_unchanged(awkward, tmp_path):
    catalog = awkward.catalog
    lines = catalog.table("climate_lines")
    rejected_lines = ingest.quarantine_climate_lines(
        lines, catalog.table("state_codes"), str(tmp_path / "lines")
    )
    assert rejected_lines.drop("reason").exceptAll(lines).isEmpty()
    valid_ratings = ingest.validate_county_ratings(
        catalog.extract, str(tmp_path / "ratings")
    )
    rejected_ratings = awkward.spark.read.parquet(str(tmp_path / "ratings"))
    assert (
        valid_ratings.count() + rejected_ratings.count()
        == catalog.extract.where("statisticcat_desc = 'CONDITION'").count()
    )
    assert {row.reason for row in rejected_ratings.collect()} == {
        "no_county",
        "no_year",
        "no_week",
    }


def test_climate_merge_is_order_independent_and_idempotent(awkward, tmp_path):
    lines = awkward.catalog.table("climate_lines")
    for batch in (2, 0, 2, 1):
        merged = ingest.merge_climate_releases(
            lines.where(f"line_id % 3 = {batch}"), str(tmp_path)
        )
    assert_tables_equal(
        merged.drop("has_temperature", "has_precipitation"),
        awkward.stated("county_climate_latest"),
    )


def test_incremental_merge_parses_once_and_prunes_year_partitions(
    awkward, tmp_path, plans
):
    lines = awkward.catalog.table("climate_lines")
    ingest.merge_climate_releases(lines, str(tmp_path))
    plans.clear()
    ingest.merge_climate_releases(
        lines.where("line LIKE '0_____2001 %'"), str(tmp_path)
    )
    assert "".join(plans).count("RLIKE(line") == 1
    assert re.search(
        r"InMemoryFileIndex\(1 paths\).*PartitionFilters: \[.*_partition.* = 2001",
        plans[-1],
    )


def test_out_of_order_and_interrupted_refresh_matches_full_refit(awkward, tmp_path):
    catalog = awkward.catalog
    output_dir = str(tmp_path / "refresh")
    model_table = farm_tables.open_model_table(awkward.spark, output_dir)
    first_batch, second_batch = (
        catalog.table("panel_uploads").where(f"upload_id % 2 = {batch}")
        for batch in (0, 1)
    )
    farm_tables.refresh_models(catalog.farm_seasons, second_batch, output_dir)
    # Simulate the next refresh being interrupted after its merge step.
    panel = farm_tables.merge_uploads(catalog.farm_seasons, first_batch, output_dir)
    farm_tables.refresh_models(catalog.farm_seasons, first_batch, output_dir)
    columns = ["farm_id", "n_obs", "coef.*"]
    assert_tables_equal(
        model_table.read().select(columns),
        farm_tables.fit_and_write_models(panel, str(tmp_path / "fit")).select(columns),
    )
    folders_before = model_table.folders()
    assert (
        farm_tables.refresh_models(catalog.farm_seasons, first_batch, output_dir)
        .where("status != 'unchanged'")
        .isEmpty()
    )
    assert model_table.folders() == folders_before


def test_refresh_with_different_uploads_completes_interrupted_refresh(
    awkward, tmp_path
):
    catalog = awkward.catalog
    output_dir = str(tmp_path / "refresh")
    other_uploads, interrupted_uploads = (
        catalog.table("panel_uploads").where(f"farm_id {op} 1") for op in ("=", "!=")
    )
    farm_tables.refresh_models(catalog.farm_seasons, other_uploads, output_dir)
    panel = farm_tables.merge_uploads(
        catalog.farm_seasons, interrupted_uploads, output_dir
    )
    farm_tables.refresh_models(catalog.farm_seasons, other_uploads, output_dir)
    model_table = farm_tables.open_model_table(awkward.spark, output_dir)
    expected = farm_tables.fit_and_write_models(panel, f"{tmp_path}/fit")
    assert_tables_equal(
        *(
            models.select("farm_id", "n_obs", "coef.*")
            for models in (model_table.read(), expected)
        )
    )


def test_refresh_deduplicates_panel_once_and_refits_without_rescanning(
    spark, tmp_path, plans
):
    # Synthetic farms: 1 is corrected, 2 resends a value, 3 loses its only row, 4 is new, and 5 and null have no uploads.
    existing = [
        (1, 2000, 40.0),
        (1, 2000, 99.0),
        (1, 2001, None),
        (1, None, 7.0),
        (2, 2000, 41.0),
        (3, 2000, 42.0),
    ]
    existing += [(5, 2000, 43.0), (None, 2000, 44.0)]
    measures = (1.0, 0.0, 70.0, 4.0, 16.0, 0.0, 100.0, 40.0)
    rows = [
        (row_id, farm_id, None, "IA", year, value, *measures)
        for row_id, (farm_id, year, value) in enumerate(existing)
    ]
    seasons = deduplicate_seasons(
        spark.createDataFrame(rows, to_ddl(SCHEMAS["farm_panel"]))
    )
    updates = [(1, 2001, 45.0), (2, 2000, 41.0), (3, 2000, ""), (4, 2000, 46.0)]
    files = [
        (
            farm_id,
            farm_id,
            datetime(2024, 1, 1),
            f"{','.join(PANEL_HEADER)}\nIA,{','.join(map(str, (*values, *measures)))}",
        )
        for farm_id, *values in updates
    ]
    uploads = spark.createDataFrame(files * 2, to_ddl(SCHEMAS["panel_uploads"]))
    report = farm_tables.refresh_models(seasons, uploads, str(tmp_path))
    assert sum("row_id" in plan for plan in plans) == 1
    initial_fit_plan, refit_plan = (plan for plan in plans if "ArrowEvalPython" in plan)
    assert "FileScan" in initial_fit_plan and "FileScan" not in refit_plan
    assert Counter(
        map(tuple, report.select("farm_id", "status", "old_n_obs", "n_obs").collect())
    ) == {
        (1, "refitted", 1, 2): 1,
        (2, "unchanged", 1, 1): 1,
        (3, "dropped", 1, None): 1,
        (4, "added", None, 1): 1,
        (5, "unchanged", 1, 1): 1,
        (None, "dropped", 1, None): 1,
        (None, "added", None, 1): 1,
    }


def test_upload_merge_is_order_independent_and_idempotent(awkward, tmp_path):
    catalog = awkward.catalog
    for batch in (2, 0, 2, 1):
        uploads = catalog.table("panel_uploads").where(f"upload_id % 3 = {batch}")
        merged = farm_tables.merge_uploads(catalog.farm_seasons, uploads, str(tmp_path))
    assert_tables_equal(merged, awkward.stated("panel_upsert"))
    rejected_files, rejected_records = (
        awkward.spark.read.parquet(f"{tmp_path}/quarantine/{name}")
        for name in ("files", "records")
    )
    audit = awkward.stated("panel_upload_audit")
    assert (
        rejected_files.select("upload_id").distinct().count()
        == audit.status.isin(["empty", "missing_columns"]).sum()
    )
    assert (
        rejected_records.select("upload_id", "row_no").distinct().count()
        == audit.n_bad_years.sum()
    )


def test_merge_prunes_measure_columns_from_stored_panel_scan(awkward, tmp_path, plans):
    catalog = awkward.catalog
    awkward.spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    try:
        farm_tables.merge_uploads(
            catalog.farm_seasons, catalog.table("panel_uploads"), str(tmp_path)
        )
    finally:
        awkward.spark.conf.unset("spark.sql.maxMetadataStringLength")
    (read_schema,) = re.findall(
        r"/panel/_part=0.*ReadSchema: struct<(.*)>", "".join(plans)
    )
    expected_columns = {
        "farm_id",
        "year",
        "action",
        "county_id",
        "received_at",
        "upload_id",
        "precedence",
    }
    assert {
        field.partition(":")[0] for field in read_schema.split(",")
    } == expected_columns


def test_export_is_globally_sorted_and_idempotent(sample, tmp_path):
    sample.spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for _ in range(2):
            exported = to_pandas(
                farm_tables.export_sorted(sample.catalog.farm_seasons, str(tmp_path))
            )
    finally:
        sample.spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sorted(tmp_path.rglob("part-*.csv"))
    stored = pd.concat(
        [pd.read_csv(path, float_precision="round_trip") for path in files],
        ignore_index=True,
    )
    assert len(files) > 1
    assert stored.sort_values(
        ["state", "farm_id", "year"]
    ).index.is_monotonic_increasing
    assert_tables_equal(
        exported, stored.assign(position=stored.index + 1), rtol=0, atol=0
    )


def test_fits_models_per_state_with_custom_training_years(awkward, tmp_path):
    model = replace(BASELINE, years=Years(1988, 2010))
    seasons = awkward.catalog.farm_seasons.where("state IS NOT NULL")
    fits = farm_tables.fit_and_write_models(
        seasons, str(tmp_path / "models"), ["state"], model
    )
    rows = brute.training(
        brute.with_model_terms(awkward.stated("panel_first_rows")), last_year=2010
    )
    expected = [
        {"state": state, **brute.OlsFit(group, brute.BASELINE_TERMS).coefficients}
        for state, group in rows.groupby("state")
    ]
    assert_tables_equal(fits.select("state", "coef.*"), expected)
    predictions = farm_tables.write_predictions(
        seasons, str(tmp_path / "models"), str(tmp_path / "scores"), ["state"], model
    )
    assert predictions.where("in_training").selectExpr(
        "avg(predicted - actual)"
    ).first()[0] == pytest.approx(0, abs=1e-9)


@pytest.mark.parametrize(
    "commands",
    [
        [
            "query national_yield --save {out}/yield.csv",
            "condition-features --rating-years 2000-2001",
        ],
        ["national-model --method median --weight production_bu"],
        [
            "feature-panel --output {out}/built --states IA IL --years 1990-2021",
            "model-report --panel {out}/built/processed/state_panel --output {out}/report --target-year 2021",
            "screening --panel {out}/built/processed/state_panel --states IA IL --strict --plots {out}/plots",
        ],
        [
            "fit-farms --output {out}/models --training 1990-2015",
            "score-farms --models {out}/models --output {out}/scores --training 1990-2015",
            "score-uploads --models {out}/models --output {out}/feed",
        ],
        [
            "fit-trees --output {out}/trees --trees 2 --depth 2",
            "score-trees --models {out}/trees",
        ],
        [
            "fit-mixed --output {out}/mixed --target-year 2021",
            "reconcile --training 1990-2015 --target-year 2016",
        ],
        [
            "fit-trees --output {out}/stumps --trees 1 --depth 1",
            "explain-trees --models {out}/stumps --vary t_jul",
        ],
        [
            "fit-mixed --output {out}/mixed",
            "score-mixed --models {out}/mixed --level 0.8",
        ],
        ["resample-effects --cluster county_id --resamples 99"],
        ["reconcile --correlated --training 1990-2015 --target-year 2016"],
        [
            "broken-trends --training 1988-2015 --min-years 5 --penalty 1",
            "rating-shocks --threshold 1.5",
        ],
        ["analog-outlook --weeks 30 --analogs 3"],
        ["field-drift --save {out}/drift.csv"],
        ["state-study --output {out}/states", "county-study --output {out}/counties"],
        [
            "merge-climate --output {out}/climate",
            "merge-uploads --output {out}/farms",
            "refresh-farms --output {out}/farms",
            "stream delays --output {out}/feed",
        ],
    ],
)
def test_cli_commands_print_result_tables(awkward, tmp_path, capsys, commands):
    for command in commands:
        cli.main([*command.format(out=tmp_path).split(), "--input", awkward.folder])
        assert capsys.readouterr().out.count("\n|") > 5


def test_every_listed_query_has_description(capsys):
    cli.main(["list"])
    assert all(line.endswith(".") for line in capsys.readouterr().out.splitlines())
