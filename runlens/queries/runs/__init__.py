"""Queries that filter, sort and analyze runs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from runlens.jobs import details, searches
from runlens.operators import audits, run_state, run_trends, runs, tool_calls
from runlens.operators.run_query import Filter, RunQuery
from runlens.plans.ordered import SortKey, descending
from runlens.queries import CLOCK
from runlens.session import new_scratch_path
from runlens.sources.tables import read_table, read_tables

_SUMMARY_COLUMNS = (
    "run_id",
    "pipeline_name",
    "status",
    "run_start",
    "duration_ms",
    "last_updated",
)

# Finished runs, slowest first per status. Excludes the two core workflows and runs stopped on request or superseded.
_FINISHED_RUNS_REQUEST = {
    "lastUpdatedAfter": "2024-01-08T00:00:00Z",
    "lastUpdatedBefore": "2024-01-29T00:00:00Z",
    "filters": [
        {"operand": "isLatest", "operator": "Equals", "values": ["true"]},
        {
            "operand": "status",
            "operator": "In",
            "values": ["Failed", "Cancelled", "Succeeded"],
        },
        {
            "operand": "pipelineName",
            "operator": "NotIn",
            "values": ["pl_core_ingest", "pl_core_notify"],
        },
        {
            "operand": "message",
            "operator": "NotEquals",
            "values": ["Stopped on request"],
        },
    ],
    "orderBy": [
        {"orderBy": "status", "order": "ASC"},
        {"orderBy": "durationInMs", "order": "DESC"},
    ],
}


def query_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute a run query that uses all four filter operators, a time range and a sort order."""
    query = RunQuery.from_request(_FINISHED_RUNS_REQUEST)
    return runs.rank_runs(
        _read_history(spark, data_dir), query, *_SUMMARY_COLUMNS, "message"
    )


def runs_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The runs of the workflow ``pl_core_ingest``."""
    return _read_matching_runs(
        spark,
        data_dir,
        RunQuery([Filter("pipeline_name", "Equals", ["pl_core_ingest"])]),
    )


def runs_not_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The runs that were not stopped on request, those without a message included."""
    return _read_matching_runs(
        spark,
        data_dir,
        RunQuery([Filter("message", "NotEquals", ["Stopped on request"])]),
    )


def runs_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs that failed or were cancelled."""
    return _read_matching_runs(
        spark, data_dir, RunQuery([Filter("status", "In", ["Failed", "Cancelled"])])
    )


def runs_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs that are not in a terminal status, including those with an unrecognized status."""
    return _read_matching_runs(
        spark,
        data_dir,
        RunQuery([Filter("status", "NotIn", ["Succeeded", "Failed", "Cancelled"])]),
    )


def runs_updated_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs last updated in the week starting 8 January."""
    query = RunQuery(
        updated_after=datetime(2024, 1, 8, tzinfo=UTC),
        updated_before=datetime(2024, 1, 15, tzinfo=UTC),
    )
    return _read_matching_runs(spark, data_dir, query)


def answer_run_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved run query's ranked results, or one rejection row. The stored output includes the reason."""
    tables = read_tables(spark, data_dir, "run_queries", "run_history")
    return searches.answer_saved_queries(
        *tables, new_scratch_path(spark, "answers")
    ).drop("reason")


def get_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run requested by each logged lookup by ID."""
    requested_runs = tool_calls.get_requested_runs(
        *read_tables(spark, data_dir, "tool_calls", "run_history")
    )
    return requested_runs.select("call_id", *_SUMMARY_COLUMNS, "run_end", "message")


def active_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs that are queued, running or being cancelled."""
    return runs.active(_read_history(spark, data_dir)).select(*_SUMMARY_COLUMNS)


def recent_failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed runs updated in the last 24 hours, ranked by most recent update."""
    return runs.rank_runs(
        _read_history(spark, data_dir),
        runs.recent_failures(CLOCK),
        *_SUMMARY_COLUMNS,
        "message"
    )


def latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most recently started runs of ``pl_core_ingest``."""
    return runs.get_latest_for_workflow(
        _read_history(spark, data_dir).select(*_SUMMARY_COLUMNS), "pl_core_ingest"
    )


def latest_runs_per_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently started runs of each workflow."""
    return runs.get_latest_per_workflow(
        _read_history(spark, data_dir).select(*_SUMMARY_COLUMNS)
    )


def order_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the full run history by workflow name, then by start time descending."""
    query = RunQuery(order=[SortKey("pipeline_name"), descending("run_start")])
    return runs.rank_runs(_read_history(spark, data_dir), query, *_SUMMARY_COLUMNS)


def page_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the history into pages of 100 runs, each with the cursor from which ``runs.next_page`` resumes."""
    return runs.build_page_index(_read_history(spark, data_dir))


def publish_run_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each run's origin and progress, stored for lookups by ID and pagination."""
    tables = read_tables(
        spark, data_dir, "run_history", "activity_runs", "trigger_runs"
    )
    published = details.publish_run_details(*tables, new_scratch_path(spark, "details"))
    added_columns = [
        column for column in published.columns if column not in tables[0].columns
    ]
    return published.select(
        "run_id", "pipeline_name", "status", "last_updated", *added_columns
    )


def current_run_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot of each polled run."""
    return run_state.get_latest_snapshots(
        read_table(spark, data_dir, "run_snapshots").select(
            *_SUMMARY_COLUMNS, "poll_id"
        )
    )


def run_status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each polled run's time in each status, flagging transitions that occurred after it finished."""
    return run_state.build_status_periods(read_table(spark, data_dir, "run_snapshots"))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each workflow's streaks of consecutive failures and when it recovered."""
    return run_trends.find_failure_streaks(_read_history(spark, data_dir))


def rerun_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the final outcome and total duration of each rerun group."""
    return run_trends.summarize_rerun_outcomes(_read_history(spark, data_dir))


def elapsed_time_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find finished and in-progress runs that exceed the elapsed-time limit in their workflow definition."""
    return run_trends.find_elapsed_time_breaches(
        *read_tables(spark, data_dir, "run_history", "artifacts"), CLOCK
    )


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each workflow's peak number of concurrent runs with its concurrency limit."""
    return run_trends.compute_peak_concurrency(
        *read_tables(spark, data_dir, "run_history", "artifacts"), CLOCK
    )


def duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful runs that took much longer than is typical for their workflow."""
    return run_trends.find_duration_outliers(_read_history(spark, data_dir))


def first_run_after_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first run after each save of a workflow definition, with its outcome."""
    return run_trends.find_first_run_after_change(
        *read_tables(spark, data_dir, "artifact_changes", "run_history")
    )


def run_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistencies within the run history and between the history and the activity attempts."""
    return audits.find_integrity_issues(
        *read_tables(spark, data_dir, "run_history", "activity_runs")
    )


def check_run_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's undeclared, missing and wrongly typed parameters, omitting their values."""
    return audits.find_parameter_issues(
        *read_tables(spark, data_dir, "run_history", "artifacts")
    )


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_history")


def _read_matching_runs(
    spark: SparkSession, data_dir: str, query: RunQuery
) -> DataFrame:
    return runs.filter_runs(_read_history(spark, data_dir), query).select(
        *_SUMMARY_COLUMNS
    )
