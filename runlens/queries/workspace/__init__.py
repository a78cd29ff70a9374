"""Queries for triggers, pools, runtimes and overall workspace status."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from runlens.jobs import lookups
from runlens.operators import resources, triggers
from runlens.operators.run_query import Filter
from runlens.queries import CLOCK
from runlens.sources.tables import read_table, read_tables


def workspace_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs, trigger firings, pools and runtimes by state."""
    tables = read_tables(
        spark, data_dir, "run_history", "trigger_runs", "compute_resources"
    )
    return resources.summarize_workspace_status(*tables)


def operations_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every trigger, pool and runtime with its state, and its usage and failures over the last seven days."""
    tables = read_tables(
        spark,
        data_dir,
        "compute_resources",
        "artifacts",
        "trigger_runs",
        "activity_runs",
    )
    return lookups.list_operations(*tables, CLOCK)


def query_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single typed inventory of all Spark pools, SQL pools and integration runtimes."""
    return resources.build_inventory(read_table(spark, data_dir, "compute_resources"))


def query_trigger_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the firings from 3 to 29 January that did not succeed, excluding the high-volume ``tr_core_arrival``."""
    filters = [
        Filter("status", "NotEquals", ["Succeeded"]),
        Filter("trigger_name", "NotIn", ["tr_core_arrival"]),
    ]
    period = datetime(2024, 1, 3, tzinfo=UTC), datetime(2024, 1, 30, tzinfo=UTC)
    return triggers.find_firings(
        read_table(spark, data_dir, "trigger_runs"), filters, *period
    )


def trigger_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each trigger's firing count and the outcomes of the runs it started."""
    return triggers.summarize_outcomes(
        *read_tables(spark, data_dir, "trigger_runs", "run_history")
    )


def trigger_state_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find triggers that fired after being stopped or deleted, or that have not fired since being started."""
    tables = read_tables(
        spark, data_dir, "trigger_runs", "artifacts", "artifact_changes"
    )
    return triggers.find_state_mismatches(
        *tables, since=datetime(2024, 1, 1, tzinfo=UTC)
    )


def missed_trigger_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time ranges that each tumbling-window trigger needs to backfill."""
    return triggers.find_missed_windows(read_table(spark, data_dir, "trigger_runs"))
