"""Tests for readers, writers and stored tables. The malformed input files are synthetic."""

import json
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.support.awkward import HEADER, make_climate_line, make_survey_record
from tests.support.tables import assert_tables_equal, collect_sorted_rows
from yieldframe import storage
from yieldframe.sources import climate_text, panel_csv, sinks, survey_json
from yieldframe.sources.keyed_table import KeyedTable
from yieldframe.sources.tables import read_table

VALID_CLIMATE_LINE = make_climate_line(13, 2001, range(1, 13))


def write(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(content)


def test_read_table_error_names_table_and_missing_columns(spark, tmp_path):
    spark.sql("SELECT 1 AS county_id, 'IA' AS state").write.parquet(
        f"{tmp_path}/counties.parquet"
    )
    with pytest.raises(
        ValueError, match="counties lacks required columns: county_name, district_id"
    ):
        read_table(spark, str(tmp_path), "counties")


def test_read_table_casts_to_declared_schema(spark, tmp_path):
    spark.sql("SELECT 13 AS state_code, 'IA' AS state").write.parquet(
        f"{tmp_path}/state_codes.parquet"
    )
    assert dict(read_table(spark, str(tmp_path), "state_codes").dtypes) == {
        "state": "string",
        "state_code": "bigint",
    }


def test_parse_lines_reports_first_matching_defect(spark):
    cases = {
        VALID_CLIMATE_LINE: None,
        f"\xa0{VALID_CLIMATE_LINE} extra": None,
        make_climate_line(110, 2001, [-99.9] * 12): None,
        " \xa0": "blank",
        "013": "bad_header",
        "104" + VALID_CLIMATE_LINE[3:20]: "other_region",
        VALID_CLIMATE_LINE[:-7]: "too_few_values",
        make_climate_line(13, 2001, [1000.5] * 12): "too_few_values",
        VALID_CLIMATE_LINE.replace("3.00", "3,00"): "bad_value",
        VALID_CLIMATE_LINE.replace("3.00", "1e999"): "bad_value",
    }
    parsed = climate_text.parse_lines(
        spark.createDataFrame([(line,) for line in cases], "line string")
    ).collect()
    assert {row.line: row.defect for row in parsed} == cases
    assert [(row.state_code, row.year, row.readings) for row in parsed[:2]] == [
        (13, 2001, list(range(1, 13)))
    ] * 2


def test_reads_climate_lines_from_text_files(awkward, tmp_path):
    write(
        tmp_path / "element=temperature/county_id=7/a.txt",
        f"{VALID_CLIMATE_LINE}\r\njunk\n{VALID_CLIMATE_LINE}\n",
    )
    write(tmp_path / "element=precipitation/county_id=8/b.txt", VALID_CLIMATE_LINE)
    lines_df = climate_text.read_line_files(awkward.spark, str(tmp_path))
    state_codes_df = awkward.catalog.table("state_codes")
    assert lines_df.dtypes == awkward.catalog.table("climate_lines").dtypes
    may_df = climate_text.explode_monthly_values(lines_df, state_codes_df).filter(
        "month = 5"
    )
    assert len({row.line_id for row in may_df.collect()}) == 3
    expected = [("precipitation", 8, "IA", 5.0), *[("temperature", 7, "IA", 5.0)] * 2]
    assert (
        collect_sorted_rows(may_df.select("element", "county_id", "state", "reading"))
        == expected
    )
    single_element_df = climate_text.read_line_files(
        awkward.spark, f"{tmp_path}/element=temperature/county_id=7", "wind"
    )
    assert collect_sorted_rows(
        single_element_df.select("element", "county_id").distinct()
    ) == [("wind", None)]


def test_reads_survey_pages_from_json_files(spark, tmp_path):
    record = make_survey_record(
        "YIELD", "BU / ACRE", "STATE", 2001, state_alpha="IA", Value="1,234"
    )
    write(
        tmp_path / "a.json",
        json.dumps(
            {"data": [record, record | {"year": "2002", "Value": "(D)"}]}, indent=2
        ),
    )
    write(tmp_path / "more/b.json", '{"data": [')
    pages_df = survey_json.read_page_files(spark, str(tmp_path))
    records_df = survey_json.page_records(pages_df)
    assert collect_sorted_rows(records_df.select("position", "year", "amount")) == [
        (1, 2001, 1234.0),
        (2, 2002, None),
    ]
    audit_df = survey_json.audit_pages(pages_df)
    assert collect_sorted_rows(audit_df.select("status", "needs_refetch")) == [
        ("malformed", True),
        ("ok", False),
    ]


def test_response_body_must_be_single_json_object(spark):
    valid = '{"data":[{"year":2001}]}'
    cases = {
        f" \n{valid}\r\n\t": None,
        '{"data":[{"year":2001}],"seal":[1]}': None,
        '{"data":[{"year":2001},5]}': "no_data",
        '{"data":{"year":2001}}': "no_data",
        "{}": "no_data",
        **dict.fromkeys(
            [
                "",
                "null",
                "5",
                f"[{valid}]",
                valid[:-1],
                f"{valid}{valid}",
                f"{valid},{valid}",
            ],
            "malformed",
        ),
        **dict.fromkeys(
            [
                f'{valid},"x":1',
                f'{valid},"whole":true}} junk',
                f'{valid},{{"seal":"0"}}]',
            ],
            "malformed",
        ),
        **dict.fromkeys(
            [f"{valid}]", f"{valid},", f"{valid} x", f"[{valid}"], "malformed"
        ),
    }
    pages_df = spark.createDataFrame(
        [(200, body) for body in cases], "http_status int, body string"
    )
    assert (
        dict(survey_json.parse_pages(pages_df).select("body", "failure").collect())
        == cases
    )


def test_years_and_amounts_are_parsed_strictly(spark):
    raw_values = [
        (-5, "5"),
        ("-5", "5\x00"),
        ("5", "55\x00"),
        (5.0, "-5"),
        (-5.5, "05"),
    ]
    body = json.dumps(
        {"data": [{"year": year, "Value": value} for year, value in raw_values]}
    )
    pages_df = spark.createDataFrame(
        [(1, 200, body)], "page_id bigint, http_status int, body string"
    )
    records_df = survey_json.page_records(pages_df).select("position", "year", "amount")
    assert collect_sorted_rows(records_df) == [
        (1, -5, 5.0),
        (2, None, None),
        (3, 5, None),
        (4, None, -5.0),
        (5, None, 5.0),
    ]


def test_standard_state_codes_match_sample_data(sample):
    assert_tables_equal(
        climate_text.build_standard_state_codes(sample.spark),
        sample.catalog.table("state_codes"),
    )


def test_reads_uploads_from_csv_files(spark, tmp_path):
    write(
        tmp_path / "farm_id=1/a.csv", f'note,{HEADER}\r\n"a, ""b""", ia ,2020.0,50\r\n'
    )
    write(
        tmp_path / "farm_id=2/b.csv", HEADER.replace("temp_JA", "temp_ja") + "\nIA,2020"
    )
    uploads_df = panel_csv.read_upload_files(spark, str(tmp_path))
    parsed_df = panel_csv.parse_upload_rows(uploads_df).select(
        "farm_id", "state", "year", "yield_bu_acre", "trend"
    )
    assert collect_sorted_rows(parsed_df) == [(1, "IA", 2020, 50.0, None)]
    assert collect_sorted_rows(
        panel_csv.get_rejected_uploads(uploads_df).select("farm_id", "missing_columns")
    ) == [(2, "temp_JA")]


def test_read_state_panel_normalises_keys_and_keeps_first_row_per_key(spark, tmp_path):
    rows = [
        "IA,2020,50",
        "IA,2020,70",
        " ia,2020.0,60",
        "IL,n/a,1",
        ",2020,1",
        "MO,2020,NaN",
        "OH,2020,1d",
    ]
    write(
        tmp_path / "panel.csv",
        "\n".join([f",{HEADER}", *(f"{i},{row}" for i, row in enumerate(rows))]),
    )
    panel_df = panel_csv.read_state_panel(spark, str(tmp_path / "panel.csv"))
    expected = [("IA", 2020, 50.0), ("MO", 2020, None), ("OH", 2020, None)]
    assert (
        collect_sorted_rows(panel_df.select("state", "year", "yield_bu_acre"))
        == expected
    )


def test_read_state_panel_rejects_missing_columns(spark, tmp_path):
    write(tmp_path / "panel.csv", HEADER.removesuffix(",harvest_ha"))
    with pytest.raises(ValueError, match="lacks required columns: harvest_ha"):
        panel_csv.read_state_panel(spark, str(tmp_path / "panel.csv"))


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rows = [(' a,"b"\nc\\ ', 0.1 + 0.2), ("#x", 5e-324), (None, -1e308), ("é", None)]
    assert collect_sorted_rows(
        sinks.write_csv(
            spark.createDataFrame(rows, "a string, b double"), str(tmp_path / "t")
        )
    ) == collect_sorted_rows(spark.createDataFrame(rows))


@pytest.mark.parametrize(
    ("name", "written", "kind"),
    [
        ("a.CSV", "a.CSV", "csv"),
        ("b.Parquet", "b.Parquet", "parquet"),
        ("c.txt", "c.txt.parquet", "parquet"),
    ],
)
def test_output_format_is_inferred_from_suffix(spark, tmp_path, name, written, kind):
    for _ in range(2):
        assert_tables_equal(
            sinks.save_by_suffix(spark.range(5), str(tmp_path / name)), spark.range(5)
        )
    assert [path.name for path in tmp_path.iterdir()] == [written]
    assert list((tmp_path / written).glob(f"part-*.{kind}"))


@pytest.mark.parametrize("target", ["", "notes.csv"])
def test_write_csv_does_not_overwrite_non_table_paths(spark, tmp_path, target):
    write(tmp_path / "notes.csv", "kept")
    with pytest.raises(FileExistsError, match="notes.csv"):
        sinks.write_csv(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.csv").read_text() == "kept"


def test_intermediate_tables_use_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in storage.new_output_path(
        spark, "test"
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


class TestKeyedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return KeyedTable(spark, str(tmp_path / "table"), ["key"], max_changes=3)

    @pytest.fixture
    def rows(self, spark):
        return lambda *values: spark.createDataFrame(
            values, "key int, version int, value string"
        )

    def test_merge_keeps_latest_version_regardless_of_arrival_order(self, table, rows):
        table.merge(rows((1, 2, "b"), (1, 1, "a"), (2, 1, "x")), ["version"])
        for _ in range(2):
            table.merge(rows((1, 1, "a"), (2, 2, None), (3, 1, "new")), ["version"])
        assert collect_sorted_rows(table.read()) == [
            (1, 2, "b"),
            (2, 2, None),
            (3, 1, "new"),
        ]
        assert len(table.folders()) == 2
        assert collect_sorted_rows(
            table.read(among=rows((2, 0, "")).select("key"))
        ) == [(2, 2, None)]

    def test_failed_upsert_leaves_table_unchanged(self, table, rows):
        table.upsert(rows((1, 1, "a")))
        with pytest.raises(PySparkException, match="stopped"):
            table.upsert(
                rows((1, 2, "b")).selectExpr(
                    "key", "version", "string(raise_error('stopped')) AS value"
                )
            )
        assert collect_sorted_rows(table.read()) == [(1, 1, "a")]
        table.upsert(rows((1, 3, "c")))
        assert collect_sorted_rows(table.read()) == [(1, 3, "c")]

    def test_read_ignores_part_without_success_marker(self, table, rows, tmp_path):
        table.upsert(rows((1, 1, "a")))
        table.upsert(rows((1, 2, "b")))
        (tmp_path / "table/_part=1/_SUCCESS").unlink()
        assert collect_sorted_rows(table.read()) == [(1, 1, "a")]

    def test_read_ignores_truncated_manifest(self, table, rows):
        table.upsert(rows((1, 1, "a")))
        table.upsert(rows((1, 2, "b")))
        storage.write_text(
            table.spark,
            f"{table.path}/_manifests/0000000001.json",
            '{"number": 1, "sch',
        )
        assert collect_sorted_rows(table.read()) == [(1, 1, "a")]
        table.upsert(rows((2, 1, "c")))
        assert collect_sorted_rows(table.read()) == [(1, 1, "a"), (2, 1, "c")]

    def test_only_affected_partitions_are_read_and_compacted(self, table, rows):
        table = replace(table, partition_by="key DIV 10")
        table.upsert(rows((1, 0, ""), (2, 0, ""), (11, 0, "")))
        for version in range(1, 4):
            table.upsert(rows((1, version, "")))
        assert set(table.folders()) == {
            f"{table.path}/_part=4/_partition=0",
            f"{table.path}/_part=0/_partition=1",
        }
        assert collect_sorted_rows(table.read()) == [
            (1, 3, ""),
            (2, 0, ""),
            (11, 0, ""),
        ]
        (input_file,) = table.read(
            among=rows((11, 0, ""), (99, 0, "")).select("key")
        ).inputFiles()
        assert "_partition=1" in input_file

    def test_tombstone_row_deletes_key(self, table, rows):
        table = replace(table, present="value IS NOT NULL")
        table.upsert(rows((1, 1, "a"), (2, 1, "b")))
        table.upsert(rows((1, 2, None)))
        assert collect_sorted_rows(table.read()) == [(2, 1, "b")]

    def test_repeated_upserts_trigger_compaction(self, table, rows):
        for version in range(5):
            table.upsert(rows((version % 2, version, "")))
        assert table.folders() == [
            f"{table.path}/_part={part_number}/_partition=0" for part_number in (4, 5)
        ]
        assert collect_sorted_rows(table.read()) == [(0, 4, ""), (1, 3, "")]

    def test_read_raises_for_missing_table(self, table):
        with pytest.raises(FileNotFoundError):
            table.read()
