"""Test that every entry point with a SQL definition matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from skyledger.queries import by_name, sql_definitions
from tests.helpers import assert_same_rows, connect_duckdb

DEFINITIONS = sql_definitions()


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Yield futures keyed by selected test case. Cases run concurrently because a single one leaves most cores idle."""

    def run_query(name, data_dir):
        return by_name()[name](spark, str(data_dir)).toArrow()

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    )
    cases = [
        (params["name"], data_dirs[params["data_dir"]])
        for params in selected_params
        if params["data_dir"] in data_dirs
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


def test_every_sql_definition_has_an_entry_point():
    assert DEFINITIONS.keys() <= by_name().keys()


@pytest.mark.parametrize("name", DEFINITIONS)
def test_result_matches_sql_definition(results, data_dir, name):
    expected = connect_duckdb(data_dir).sql(DEFINITIONS[name]).to_arrow_table()
    actual = results[name, data_dir].result()
    assert actual.column_names == expected.column_names
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
