"""Fixtures for testing each built-in query's business rules against small inputs with hand-computed results.

The synthetic rows cover edge cases: range boundaries, ties, nulls, duplicates, misspellings and malformed JSON.
Lookback windows end at ``at(31)``.
"""

import pytest

from runlens.session import settings
from runlens.sources.tables import SCHEMAS
from tests.helpers import SMALL_DATA_CONF, rows, write_export


@pytest.fixture
def answer(spark, tmp_path_factory):
    """Provide a function that runs a query on the given tables, leaving all other tables empty.

    The function returns the requested columns (all by default) as sorted tuples.
    """

    def run_query(query, *columns, **tables):
        export_dir = tmp_path_factory.mktemp("export")
        for table in SCHEMAS | tables:
            write_export(export_dir, table, tables.get(table, []))
        with settings(spark, SMALL_DATA_CONF):
            return rows(query(spark, str(export_dir)), *columns)

    return run_query
