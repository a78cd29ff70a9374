"""Searches over runs and artifacts. Each job writes its matches to ``output`` and returns the published table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from runlens.jobs.paging import seek_page
from runlens.operators import catalog, code, runs, saved_queries
from runlens.operators.run_query import RunQuery
from runlens.sources.store import Table, publish


def find_runs(run_history: DataFrame, output: str, request: str = "{}") -> DataFrame:
    """Execute a run query and rank the results in its sort order. Invalid requests fail before any data is read."""
    return publish(runs.rank_runs(run_history, RunQuery.from_request(request)), output)


def next_page(
    run_history: DataFrame | Table,
    output: str,
    cursor_updated: datetime | None = None,
    cursor_run_id: str | None = None,
    page_size: int = 100,
) -> DataFrame:
    """Fetch the page of runs after a cursor, or the first page.

    For a published history table, only the day partitions needed to fill the page are read.
    """
    cursor = runs.Cursor.of(cursor_updated, cursor_run_id)
    fetch_page = seek_page if isinstance(run_history, Table) else runs.next_page
    return publish(fetch_page(run_history, cursor, page_size), output)


def answer_saved_queries(
    run_queries: DataFrame, run_history: DataFrame, output: str
) -> DataFrame:
    """Execute every saved run query. An invalid query produces a single row with the reason."""
    return publish(saved_queries.execute_queries(run_queries, run_history), output)


def search_artifacts(
    artifacts: DataFrame, output: str, pattern: str, kinds: Sequence[str] | None = None
) -> DataFrame:
    """Find artifacts whose name matches a case-insensitive pattern, and include the total match count."""
    matches = catalog.search(artifacts, pattern, kinds).select(*catalog.SUMMARY_COLUMNS)
    return publish(catalog.with_total_count(matches), output)


def search_code(artifacts: DataFrame, output: str, pattern: str) -> DataFrame:
    """Find the lines of notebooks and SQL scripts that match a pattern."""
    return publish(code.search_code(artifacts, pattern), output)
