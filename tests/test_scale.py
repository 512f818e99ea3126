"""Test the physical plan properties that let queries scale to very large or heavily skewed tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.plans import get_physical_plan
from tests.support.tables import write_table
from yieldframe.queries import get_all_queries
from yieldframe.sources.tables import SCHEMAS


def get_plan_operators(df) -> list[str]:
    """Return the operators of a join-free physical plan, ordered from the scan to the root."""
    return [
        line.lstrip(" +-:")
        for line in reversed(get_physical_plan(df).strip().split("+- "))
    ]


def test_all_queries_handle_empty_tables_and_avoid_unscalable_operators(
    spark, tmp_path, plans
):
    for name in SCHEMAS:
        write_table(tmp_path, name, [])

    def run_query(query):
        df = query(spark, str(tmp_path))
        return get_physical_plan(df), len(df.collect())

    with ThreadPoolExecutor(4) as pool:
        results = dict(
            zip(get_all_queries(), pool.map(run_query, get_all_queries().values()))
        )
    assert {name: n for name, (_, n) in results.items() if n} == {
        "panel_shape": 1,
        "panel_correlations": 66,
    }
    unpartitioned_window = r"Window \[.*\n(?:.*Sort \[.*\n)?.*Exchange SinglePartition"
    banned_operators = re.compile(
        f"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|FlatMapGroups|{unpartitioned_window}"
    )
    assert [
        name for name, (plan, _) in results.items() if banned_operators.search(plan)
    ] == []
    assert len(plans) > 2 * len(results)
    assert [plan for plan in plans if banned_operators.search(plan)] == []


@pytest.mark.parametrize(
    "name", ["state_model_fits", "yield_model_report", "national_feature_table"]
)
def test_survey_responses_are_parsed_once(awkward, plans, name):
    get_all_queries()[name](awkward.spark, awkward.folder).collect()
    assert "".join(plans).count("from_json(") == 1


def test_series_filters_are_pushed_down_and_columns_are_pruned(sample, capsys):
    sample.catalog.county_features.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "EqualTo(statisticcat_desc,CONDITION)" in re.search("PushedFilters.*", plan)[0]
    )
    assert not re.search(
        "ReadSchema.*(record_id|load_time|state_alpha|week_ending)", plan
    )


def test_year_filter_is_pushed_down_through_deduplication(sample, capsys):
    sample.catalog.farm_seasons.filter("year = 2020").select(
        "farm_id", "temp_ja"
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(year,2020)" in plan
    assert (
        "ReadSchema: struct<row_id:bigint,farm_id:bigint,year:int,temp_ja:double>"
        in plan
    )


@pytest.mark.parametrize(
    "table",
    [
        "farm_seasons",
        "county_features",
        "county_detrended",
        "county_weather",
        "state_monthly",
        "state_features",
    ],
)
def test_map_side_reduction_precedes_shuffle_on_potentially_skewed_key(sample, table):
    operators = get_plan_operators(getattr(sample.catalog, table))
    first_shuffle = next(
        i for i, operator in enumerate(operators) if "ENSURE_REQUIREMENTS" in operator
    )
    assert re.search("partial_|WindowGroupLimit.*Partial", operators[first_shuffle - 1])


def test_filters_on_parsed_columns_do_not_reparse_text(sample):
    catalog = sample.catalog
    assert get_physical_plan(catalog.state_features).count("from_json(") == 1
    assert (
        get_physical_plan(catalog.county_features).count(
            "regexp_extract(reference_period_desc"
        )
        == 1
    )
    assert get_physical_plan(catalog.county_weather).count("RLIKE(line") == 1


@pytest.mark.parametrize(
    "name",
    [
        "farm_backtest",
        "farm_rolling_backtest",
        "farm_residual_tests",
        "farm_weather_risk",
    ],
)
def test_farm_models_use_one_scan_two_shuffles_and_one_udf_evaluation(sample, name):
    plan = get_physical_plan(get_all_queries()[name](sample.spark, sample.folder))
    assert [
        plan.count(operator) for operator in ("FileScan", "Exchange", "ArrowEvalPython")
    ] == [1, 2, 1]
