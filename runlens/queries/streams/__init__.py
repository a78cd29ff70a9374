"""Backfills of the streaming jobs: each replays full exports in several micro-batches and returns the final table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from runlens.session import new_scratch_path
from runlens.sources.tables import read_table
from runlens.streaming import api_errors, catalog, incidents, log, runs
from runlens.streaming.feeds import backfill


def stream_run_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest state of each run from the stream of poll snapshots."""
    output_path = _run_backfill(spark, data_dir, runs.start_run_state, "run_snapshots")
    columns = (
        "pipeline_name",
        "status",
        "run_start",
        "run_end",
        "duration_ms",
        "message",
        "last_updated",
        "is_active",
    )
    return runs.read_run_state(spark, output_path).select("run_id", "poll_id", *columns)


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit exactly one alert for each run that a poll reported as failed."""
    output_path = _run_backfill(
        spark, data_dir, runs.start_failure_alerts, "run_snapshots"
    )
    return runs.read_failure_alerts(spark, output_path)


def stream_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five health metrics per hour, updating them as runs change state."""
    output_path = _run_backfill(
        spark, data_dir, runs.start_hourly_metrics, "run_snapshots"
    )
    return runs.read_hourly_metrics(spark, output_path)


def stream_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update run counts per workflow and status from the poll snapshots."""
    output_path = _run_backfill(
        spark, data_dir, runs.start_status_counts, "run_snapshots"
    )
    return runs.read_status_counts(spark, output_path)


def stream_stalled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track active runs that have had no update for over an hour."""
    output_path = _run_backfill(
        spark, data_dir, runs.start_stalled_runs, "run_snapshots"
    )
    return runs.read_stalled_runs(spark, output_path)


def stream_failed_run_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the snapshot and attempt streams to find the failed attempts of failed runs."""
    output_path = _run_backfill(
        spark, data_dir, runs.start_failed_attempts, "run_snapshots", "activity_runs"
    )
    return runs.read_failed_attempts(spark, output_path)


def stream_connection_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group activity failures into incidents per linked service."""
    output_path = _run_backfill(
        spark, data_dir, incidents.start_incidents, "activity_runs"
    )
    return incidents.read_incidents(spark, output_path)


def stream_catalog_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the stored catalog with the stream of save and delete events."""
    start_query = partial(
        catalog.start_catalog_sync, read_table(spark, data_dir, "artifacts")
    )
    return catalog.read_catalog(
        spark, _run_backfill(spark, data_dir, start_query, "artifact_changes")
    ).drop("type")


def stream_api_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the API error rate over 15-minute windows that slide every 5 minutes."""
    output_path = _run_backfill(
        spark, data_dir, api_errors.start_api_error_rate, "log_lines"
    )
    return api_errors.read_api_error_rate(spark, output_path)


def stream_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all lines into the stored log and report the loaded, malformed and missing lines per host."""
    return log.read_log_account(
        spark, _run_backfill(spark, data_dir, log.start_log_append, "log_lines")
    )


def _run_backfill(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[..., StreamingQuery],
    *tables: str
) -> str:
    output_path = new_scratch_path(spark, "backfill")
    backfill(spark, data_dir, tables, start_query, output_path)
    return output_path
