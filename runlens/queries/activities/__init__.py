"""Queries on activity attempts: failures and their causes, data volumes, and dependency graphs."""

from pyspark.sql import DataFrame, SparkSession

from runlens.jobs import reports
from runlens.operators import (
    activities,
    activity_graphs,
    error_templates,
    failures,
    tool_calls,
)
from runlens.queries import CLOCK
from runlens.session import new_scratch_path
from runlens.sources.tables import read_table, read_tables


def get_activity_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attempts matching each logged request for a run's activities, within the request's time range."""
    calls, attempts = read_tables(spark, data_dir, "tool_calls", "activity_runs")
    columns = (
        "activity_name",
        "activity_type",
        "status",
        "activity_run_start",
        "duration_ms",
    )
    return tool_calls.get_requested_attempts(
        calls, attempts.select("activity_run_id", "pipeline_run_id", *columns)
    )


def monitoring_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all active runs, plus failed runs from the last 24 hours with their attempts."""
    runs, attempts = read_tables(spark, data_dir, "run_history", "activity_runs")
    return reports.monitoring_digest(
        runs, attempts, new_scratch_path(spark, "digest"), CLOCK
    )


def failed_run_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join failed runs from the last seven days to their attempts, keeping one row for a run with no attempts."""
    runs, attempts = read_tables(spark, data_dir, "run_history", "activity_runs")
    return failures.get_failed_runs_with_attempts(runs, attempts, CLOCK, hours=7 * 24)


def failure_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each failed attempt with its linked service and the state of that service's runtime."""
    tables = read_tables(
        spark, data_dir, "activity_runs", "artifacts", "compute_resources"
    )
    return failures.with_connection_state(*tables)


def first_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each workflow's failed runs by the activity and error code of the first failure."""
    return failures.count_first_failure_causes(
        *read_tables(spark, data_dir, "run_history", "activity_runs")
    )


def activity_retry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit retried activities for time lost to failures and compliance with their retry policy."""
    return failures.audit_retries(
        *read_tables(spark, data_dir, "activity_runs", "artifacts")
    )


def activity_timeout_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find completed and running attempts that exceed the timeout in their activity's policy."""
    return failures.find_timeout_breaches(
        *read_tables(spark, data_dir, "activity_runs", "artifacts"), CLOCK
    )


def frequent_error_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find error messages that account for at least 1% of all activity failures."""
    return failures.find_frequent_messages(_read_attempts(spark, data_dir))


def error_message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recurring templates from run and activity failure messages, flagging those that are new this week."""
    return error_templates.extract_templates(
        *read_tables(spark, data_dir, "run_history", "activity_runs"), CLOCK
    )


def connection_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempts, failures, and the runs and workflows affected by failures, per linked service and day."""
    return activities.aggregate_linked_service_health(_read_attempts(spark, data_dir))


def distinct_runs_per_connection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct runs using each linked service, per day and over the trailing week."""
    return activities.estimate_runs_per_linked_service(_read_attempts(spark, data_dir))


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail durations per workflow and activity type."""
    return activities.compute_duration_percentiles(_read_attempts(spark, data_dir))


def copy_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rows and bytes transferred by copy activities, per workflow and day."""
    return activities.compute_copy_throughput(_read_attempts(spark, data_dir))


def pool_usage_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time and cores used by notebook activities, per Spark pool and hour."""
    return activities.compute_hourly_pool_usage(
        *read_tables(spark, data_dir, "activity_runs", "artifacts")
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types in untyped payloads, including when each was first and last seen."""
    return activities.profile_payload_fields(_read_attempts(spark, data_dir))


def export_masked_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all attempts for debugging, with secure inputs and outputs masked."""
    attempts, artifacts = read_tables(spark, data_dir, "activity_runs", "artifacts")
    return reports.export_masked_attempts(
        attempts, artifacts, new_scratch_path(spark, "export")
    )


def nested_run_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each child run to its top-level run."""
    return activities.find_nested_run_roots(_read_attempts(spark, data_dir))


def activity_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the execution level of each defined activity, identifying cycles and unknown predecessors."""
    return activity_graphs.compute_activity_levels(
        read_table(spark, data_dir, "artifacts")
    )


def run_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's critical path: the slowest chain of dependent activities, a lower bound on its duration."""
    return activity_graphs.compute_critical_paths(
        *read_tables(spark, data_dir, "activity_runs", "artifacts")
    )


def skipped_activity_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each skipped activity to the upstream failure that caused the skip."""
    return activity_graphs.find_skip_causes(
        *read_tables(spark, data_dir, "activity_runs", "artifacts")
    )


def restart_from_failure_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a restart plan for each failed run: the activities to rerun, the results to reuse, and the time saved."""
    return activity_graphs.build_restart_plans(
        *read_tables(spark, data_dir, "run_history", "activity_runs", "artifacts")
    )


def _read_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_runs")
