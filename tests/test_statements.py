"""Check that every query with a reference SQL statement returns exactly the same result as that statement."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from hitloom.specification import load_sql_statements
from tests.compare import assert_matches_sql

QUERIES_WITH_SQL = {
    name: (getattr(import_module(f"{package}.queries"), name), statement)
    for package in ("hitloom.jobs", "hitloom.plans", "hitloom.streaming")
    for name, statement in load_sql_statements(package).items()
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, empty_dir):
    """Yield futures for the selected comparisons, run concurrently because no single one keeps all cores busy."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}

    def compare(name, tables):
        query, statement = QUERIES_WITH_SQL[name]
        assert_matches_sql(
            query(spark, data_dirs[tables]).drop("request_id"),
            statement,
            data_dirs[tables],
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
