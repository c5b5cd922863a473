"""Tests comparing each query with its reference SQL on sample data and edge cases."""

import re

import pytest
from pyspark.sql import DataFrame

from smogmill.queries import catalog, lookups
from smogmill.sources import inputs
from tests.builders import write_input
from tests.checks import (
    assert_matches,
    collect_multiset,
    get_physical_plan,
    recording_plans,
    run_sql,
)
from tests.statements import STATEMENTS

QUERIES = catalog.all_queries()

# Surrogate keys, load IDs, load timestamps, compressed sizes and data files are tested separately.
IMPLEMENTATION_DEFINED_COLUMNS = {
    *("date_pk", "date_fk", "location_pk", "location_fk", "aqi_pk"),
    *("id", "_copy_data_ts", "stored_bytes", "stored_file"),
}

UNSCALABLE_OPERATORS = "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
# Unpartitioned windows are only acceptable for numbering the few rows left after a limit.
UNPARTITIONED_WINDOW = r"windowspecdefinition\((specifiedwindowframe|\S+ (ASC|DESC))"


@pytest.fixture(scope="module")
def no_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in inputs.ALL:
        write_input(data_dir, table, [])
    return str(data_dir)


def run_with_plan_checks(spark, name: str, data_dir: str) -> DataFrame:
    """Run a query and assert that its intermediate and final plans use no unscalable operators."""
    with recording_plans() as plans:
        df = QUERIES[name](spark, data_dir)
    for plan in (*plans, get_physical_plan(df)):
        assert not re.search(UNSCALABLE_OPERATORS, plan)
        assert name.startswith("first_") or not re.search(UNPARTITIONED_WINDOW, plan)
    return df


def check_against_sql(df: DataFrame, name: str, data_dir: str) -> None:
    expected = run_sql(STATEMENTS[name], data_dir)
    assert expected.num_rows > 0
    assert (
        set(df.columns) - set(expected.column_names) <= IMPLEMENTATION_DEFINED_COLUMNS
    )
    assert_matches(df, expected)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_sample_data(spark, sample_data, name):
    data_dir = str(sample_data / "sf0.001")
    check_against_sql(QUERIES[name](spark, data_dir), name, data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_edge_cases_with_scalable_plans(
    spark, awkward_data, as_on_a_cluster, name
):
    df = run_with_plan_checks(spark, name, awkward_data)
    if name in STATEMENTS:
        check_against_sql(df, name, awkward_data)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, no_data, name):
    df = QUERIES[name](spark, no_data)
    if name in STATEMENTS:
        assert_matches(df, run_sql(STATEMENTS[name], no_data))
    else:
        assert df.collect() == []


def test_preview_returns_ten_rows_from_source_table(spark, awkward_data):
    preview = collect_multiset(lookups.preview_station_hours(spark, awkward_data))
    assert preview.total() == 10
    assert preview <= collect_multiset(inputs.STATION_HOURS.read(spark, awkward_data))
