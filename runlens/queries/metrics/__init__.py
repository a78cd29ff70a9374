"""Queries for the five health metrics: total, successful and failed runs, mean duration and success rate."""

from pyspark.sql import DataFrame, SparkSession

from runlens.functions.health import METRIC_COLUMNS
from runlens.jobs import history, lookups, reports
from runlens.operators import metrics
from runlens.queries import CLOCK
from runlens.session import new_scratch_path
from runlens.sources.tables import read_table, read_tables


def run_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute health metrics for the last seven days directly from the exported run pages."""
    pages = read_table(spark, data_dir, "list_pages")
    return reports.health_report(
        pages, new_scratch_path(spark, "health"), CLOCK
    ).select(*METRIC_COLUMNS)


def workflow_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The health of ``pl_core_ingest`` over the last seven days, from the stored history."""
    return metrics.aggregate_overall(
        read_table(spark, data_dir, "run_history"), CLOCK, name="pl_core_ingest"
    )


def metrics_by_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute health metrics per workflow over the last seven days."""
    return metrics.aggregate_by_workflow(
        read_table(spark, data_dir, "run_history"), CLOCK
    )


def workflow_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every workflow with its health metrics for the last seven days, latest run and last success."""
    return lookups.list_workflows(
        *read_tables(spark, data_dir, "artifacts", "run_history", "activity_runs"),
        CLOCK
    )


def answer_metrics_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute health metrics for each logged metrics request, using its workflow and lookback window."""
    return metrics.compute_metrics_for_calls(
        *read_tables(spark, data_dir, "tool_calls", "run_history")
    )


def rolling_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling seven-day health metrics per workflow and day."""
    return metrics.aggregate_rolling(read_table(spark, data_dir, "run_history"))


def folder_health_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up health metrics to every level of the workflow folder hierarchy."""
    return metrics.aggregate_by_folder(
        *read_tables(spark, data_dir, "run_history", "artifacts")
    )


def metrics_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute health metrics per workflow and definition version."""
    return metrics.aggregate_by_version(
        *read_tables(spark, data_dir, "run_history", "artifact_changes")
    )


def refresh_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stored daily metrics table from the run history, then refresh it with the poll snapshots."""
    runs, snapshots = read_tables(spark, data_dir, "run_history", "run_snapshots")
    return history.refresh_daily_metrics(
        runs, snapshots, new_scratch_path(spark, "daily")
    )
