"""Queries that ingest raw pages, poll snapshots and log lines into typed tables."""

from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from runlens.functions.times import in_time_range
from runlens.jobs import catalog, history, ingest
from runlens.operators import ingest as listings
from runlens.session import new_scratch_path
from runlens.sources.tables import read_table, read_tables

_RUN_COLUMNS = (
    "run_id",
    "run_group_id",
    "pipeline_name",
    "status",
    "run_start",
    "run_end",
    "duration_ms",
    "message",
    "last_updated",
    "is_latest",
)
_ATTEMPT_COLUMNS = (
    "activity_run_id",
    "pipeline_run_id",
    "pipeline_name",
    "activity_name",
    "activity_type",
    "status",
    "linked_service_name",
    "activity_run_start",
    "activity_run_end",
    "duration_ms",
)
_EXPORT_TIMES = (datetime(2024, 1, 11, tzinfo=UTC), datetime(2024, 1, 21, tzinfo=UTC))


def ingest_run_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the exported run pages into a typed table with the latest record for each run."""
    runs = ingest.ingest_runs(
        read_table(spark, data_dir, "list_pages"), new_scratch_path(spark, "runs")
    )
    return runs.select(*_RUN_COLUMNS, "parameters")


def ingest_activity_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the exported activity pages into the attempt table, listing each record's undeclared keys."""
    attempts = ingest.ingest_attempts(
        read_table(spark, data_dir, "list_pages"), new_scratch_path(spark, "attempts")
    )
    return attempts.select(*_ATTEMPT_COLUMNS, "extra_keys")


def merge_activity_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the month's activity pages into the stored attempts in ten-day batches and return the result."""
    attempts, pages = read_tables(spark, data_dir, "activity_runs", "list_pages")
    output_path = new_scratch_path(spark, "attempts")
    for period in pairwise([None, *_EXPORT_TIMES, None]):
        merged = ingest.ingest_attempts(
            pages.filter(in_time_range("fetched_at", *period)), output_path, attempts
        )
    return merged.select(*_ATTEMPT_COLUMNS, "page_id")


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single catalog from the exported listings of the five artifact kinds."""
    return ingest.ingest_catalog(
        read_table(spark, data_dir, "list_pages"), new_scratch_path(spark, "catalog")
    )


def sync_catalog_from_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the catalog with the exported listings and return each artifact's action: insert, replace, delete or keep."""
    artifacts, pages = read_tables(spark, data_dir, "artifacts", "list_pages")
    return catalog.sync_catalog(artifacts, pages, new_scratch_path(spark, "catalog"))


def ingest_call_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the client's log lines into a typed log table."""
    log = ingest.ingest_log(
        read_table(spark, data_dir, "log_lines"), new_scratch_path(spark, "log")
    )
    return log.drop("start_byte", "line_bytes", "parameters", "stack", "day")


def merge_run_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all poll snapshots into the run history and return it with each run's merge action."""
    snapshots, runs = read_tables(spark, data_dir, "run_snapshots", "run_history")
    merged = history.merge_snapshots(
        snapshots, new_scratch_path(spark, "history"), runs
    )
    return merged.select(*_RUN_COLUMNS, "poll_id", "action")


def page_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each entity's valid records, and its invalid pages and records by reason."""
    return listings.summarize_page_quality(read_table(spark, data_dir, "list_pages"))


def listing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each exported listing is complete and, if not, where its pagination breaks or loops."""
    return listings.check_listing_completeness(
        read_table(spark, data_dir, "list_pages")
    )
