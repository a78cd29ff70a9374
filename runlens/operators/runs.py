"""Filter, sort and paginate runs. These operators expect one row per run."""

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.times import instant, prune_day_partitions
from runlens.operators.run_query import Filter, RunQuery
from runlens.plans.ordered import (
    descending,
    top_n_per_group,
    number_and_count,
    number_rows,
    sort_columns,
)
from runlens.vocabulary import ACTIVE_STATUSES, FAILED

NEWEST_START_FIRST = (descending("run_start"), "run_id")
PAGING_ORDER = ("last_updated", "run_id")


class Cursor(NamedTuple):
    """Keyset pagination cursor identifying the last run of a page.

    The timestamp must be timezone-aware. ``collect`` returns naive local datetimes; convert them with ``astimezone``.
    """

    last_updated: datetime | None
    run_id: str

    @classmethod
    def of(cls, last_updated: datetime | None, run_id: str | None) -> "Cursor | None":
        """Create a cursor, or return None (the first page) if both arguments are None."""
        if run_id is None and last_updated is not None:
            raise ValueError("a cursor needs the id of its run")
        return None if run_id is None else cls(last_updated, run_id)


def filter_runs(runs: DataFrame, query: RunQuery) -> DataFrame:
    """Return the runs that match a query, in no particular order.

    If the runs are partitioned by the ``day`` of their last update, partitions outside the time range are pruned.
    """
    return prune_day_partitions(runs, query.updated_after, query.updated_before).filter(
        query.condition()
    )


def rank_runs(runs: DataFrame, query: RunQuery, *columns: str) -> DataFrame:
    """Return the runs that match a query, numbered by ``row_no`` in the query's sort order.

    Pass ``columns`` to prune unneeded columns before the sort.
    """
    order = query.total_order()
    columns = columns or runs.columns
    required_cols = dict.fromkeys([*columns, *(key.column for key in order)])
    return number_rows(filter_runs(runs, query).select(*required_cols), order).select(
        *columns, "row_no"
    )


def active(runs: DataFrame) -> DataFrame:
    """Return the runs that are queued, running or being cancelled, regardless of age."""
    return runs.filter(F.col("status").isin(*ACTIVE_STATUSES))


def recent_failures(as_of: datetime, hours: float = 24) -> RunQuery:
    """Build a query for failed runs updated since ``hours`` before ``as_of``, most recently updated first."""
    return RunQuery(
        filters=[Filter("status", "Equals", [FAILED])],
        updated_after=as_of - timedelta(hours=hours),
        order=[descending("last_updated")],
    )


def get_latest_per_workflow(runs: DataFrame, limit: int = 10) -> DataFrame:
    """Return each workflow's most recently started runs, ranked by ``row_no``."""
    return top_n_per_group(runs, ["pipeline_name"], NEWEST_START_FIRST, limit)


def get_latest_for_workflow(runs: DataFrame, name: str, limit: int = 10) -> DataFrame:
    """Return the most recently started runs of one workflow, ranked by ``row_no``."""
    return get_latest_per_workflow(runs.filter(F.col("pipeline_name") == name), limit)


def build_page_index(runs: DataFrame, page_size: int = 100) -> DataFrame:
    """Paginate runs by ascending update time and return one row per page with its size, first run and cursor."""
    _check_page_size(page_size)
    numbered, n_runs = number_and_count(runs.select(*PAGING_ORDER), PAGING_ORDER)
    return numbered.groupBy(
        F.expr(f"(row_no - 1) DIV {page_size} + 1").alias("page_no")
    ).agg(
        F.count("*").alias("runs"),
        F.min_by("run_id", "row_no").alias("first_run_id"),
        F.max_by("last_updated", "row_no").alias("cursor_updated"),
        F.max_by("run_id", "row_no").alias("cursor_run_id"),
        (F.max("row_no") < n_runs).alias("has_next"),
    )


def next_page(
    runs: DataFrame, cursor: Cursor | None = None, page_size: int = 100
) -> DataFrame:
    """Return the sorted page of runs immediately after ``cursor``, or the first page if there is no cursor."""
    _check_page_size(page_size)
    if cursor is not None:
        updated = F.col("last_updated")
        is_later_id = F.col("run_id") > cursor.run_id
        if cursor.last_updated is None:
            runs = runs.filter(updated.isNull() & is_later_id)
        elif cursor.last_updated.tzinfo is None:
            raise ValueError("the cursor's time needs a zone or an offset")
        else:
            cursor_time = instant(cursor.last_updated)
            runs = runs.filter(
                updated.isNull()
                | (updated > cursor_time)
                | ((updated == cursor_time) & is_later_id)
            )
    return runs.orderBy(*sort_columns(PAGING_ORDER)).limit(page_size)


def _check_page_size(page_size: int) -> None:
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
