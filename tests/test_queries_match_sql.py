"""Compare each query that has a SQL equivalent with DuckDB on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_data import generate_edge_case_tables, write_dataset
from tests.helpers import LARGE_DATA_CONF, assert_equals_sql, get_physical_plan
from tillhouse.queries.catalog import QUERIES, equivalent_sql
from tillhouse.session import temporary_settings

STATED_IN_SQL = [name for name in QUERIES if equivalent_sql(name)]
UNWANTED_OPERATORS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
]


def compare(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    assert_equals_sql(result_df, equivalent_sql(name), data_dir)
    assert find_unwanted_operators(get_physical_plan(result_df)) == []


def find_unwanted_operators(plan):
    return [operator for operator in UNWANTED_OPERATORS if operator in plan]


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark, written_plans, tmp_path_factory):
    """Run the selected comparisons on one dataset concurrently, as small jobs leave cores idle."""
    use_edge_cases = request.param == "awkward"
    if request.param == "sample":
        data_dir = request.getfixturevalue("small_data")
    else:
        tables = generate_edge_case_tables(seed=1) if use_edge_cases else {}
        data_dir = write_dataset(tmp_path_factory.mktemp(request.param), tables)
    selected_tests = [
        item for item in request.session.items if "its_statement" in item.name
    ]
    names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    with temporary_settings(
        spark, LARGE_DATA_CONF if use_edge_cases else {}
    ), ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(compare, spark, name, data_dir) for name in names}


@pytest.mark.parametrize("name", STATED_IN_SQL)
def test_query_equals_its_statement(comparisons, name):
    comparisons[name].result()


def test_write_plans_have_no_unwanted_operators(comparisons, written_plans):
    assert [
        plan for plan in written_plans.values() if find_unwanted_operators(plan)
    ] == []
