"""Every query with an equivalent SQL statement must return the same rows as DuckDB.

Planning dominates the runtime on small tables, so the queries for each data directory run concurrently.
"""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from runlens.queries import all_queries, get_equivalent_sql
from runlens.session import settings
from runlens.sources.tables import SCHEMAS
from tests.helpers import (
    CLUSTER_LIKE_CONF,
    assert_same_records,
    query_duckdb,
    records,
    write_export,
)

QUERIES = all_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_equivalent_sql(query)
]
# JSON string columns, where whitespace and key order are not significant.
JSON_COLUMNS = {
    "ingest_run_pages": ["parameters"],
    "build_catalog": ["properties"],
    "parse_json_payloads": ["parsed"],
}


def run_selected_queries(
    request, spark, data_dir, overrides: dict[str, str]
) -> dict[str, Future]:
    """Return a future of (Spark rows, DuckDB rows) per query, for selected tests that use the requesting fixture."""
    session = spark.newSession()

    def run_on_both_engines(name: str) -> tuple[list[dict], list[dict]]:
        sql = get_equivalent_sql(QUERIES[name])
        return records(QUERIES[name](session, str(data_dir))), (
            query_duckdb(data_dir, sql) if sql else []
        )

    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with settings(session, overrides), ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_on_both_engines, name)
            for name in (test.callspec.params["name"] for test in tests)
        }


@pytest.fixture(scope="module")
def on_an_export(request, spark, data_root):
    return run_selected_queries(request, spark, data_root / "sf0.01", {})


@pytest.fixture(scope="module")
def on_messy_rows(request, spark, messy_dir):
    return run_selected_queries(request, spark, messy_dir, CLUSTER_LIKE_CONF)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        write_export(data_dir, table_name, [])
    return run_selected_queries(request, spark, data_dir, {})


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_duckdb_on_exported_data(on_an_export, name):
    actual, expected = on_an_export[name].result()
    assert expected
    assert_same_records(actual, expected, JSON_COLUMNS.get(name, ()))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_duckdb_on_messy_data(on_messy_rows, name):
    actual, expected = on_messy_rows[name].result()
    assert expected
    assert_same_records(actual, expected, JSON_COLUMNS.get(name, ()))
