"""Common lookups with scalar parameters. Each job returns its result and publishes it if ``output`` is set."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.operators import (
    attempts,
    catalog,
    metrics,
    operations,
    overview,
    resources,
    runs,
    triggers,
)
from runlens.operators.definitions import deduplicate_artifacts
from runlens.operators.run_query import Filter
from runlens.sources.store import publish_if_requested
from runlens.vocabulary import ARTIFACT_KEY


def list_workflows(
    artifacts: DataFrame,
    run_history: DataFrame,
    activity_runs: DataFrame,
    clock: datetime,
    days: float = metrics.DEFAULT_DAYS,
    skip: int = 0,
    top: int = 0,
    output: str | None = None,
) -> DataFrame:
    """List workflows by name, each with its health metrics, latest run and last success."""
    return publish_if_requested(
        overview.workflows(
            artifacts, run_history, activity_runs, clock, days, skip, top
        ),
        output,
    )


def show_workflow(
    run_history: DataFrame,
    name: str,
    clock: datetime,
    days: float = metrics.DEFAULT_DAYS,
    limit: int = 10,
    output: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the five health metrics of one workflow and its most recently started runs."""
    workflow_runs = run_history.filter(F.col("pipeline_name") == name)
    return (
        publish_if_requested(
            metrics.aggregate_overall(workflow_runs, clock, days),
            output and f"{output}/health",
        ),
        publish_if_requested(
            runs.get_latest_per_workflow(workflow_runs, limit),
            output and f"{output}/latest_runs",
        ),
    )


def show_run(
    run_history: DataFrame, run_id: str, output: str | None = None
) -> DataFrame:
    """Look up a run by id. Returns no rows if it is not found.

    History tables written by the jobs have Bloom filters on the id, so row groups without the run are skipped.
    """
    return publish_if_requested(run_history.filter(F.col("run_id") == run_id), output)


def show_attempts(
    activity_runs: DataFrame,
    run_id: str,
    start: datetime | None = None,
    end: datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Return one run's activity attempts that started between ``start`` (inclusive) and ``end`` (exclusive)."""
    return publish_if_requested(
        attempts.get_run_attempts(activity_runs, run_id, start, end), output
    )


def show_artifact(
    artifacts: DataFrame, kind: str, name: str, output: str | None = None
) -> DataFrame:
    """Look up an artifact and its definition by kind and name. Returns no rows if it is not found."""
    return publish_if_requested(
        artifacts.filter((F.col("kind") == kind) & (F.col("name") == name)), output
    )


def list_artifacts(
    artifacts: DataFrame,
    kind: str,
    skip: int = 0,
    top: int = 0,
    output: str | None = None,
) -> DataFrame:
    """List the artifacts of one kind by name."""
    return publish_if_requested(
        catalog.list_by_name(artifacts, kind, skip, top), output
    )


def list_operations(
    compute_resources: DataFrame,
    artifacts: DataFrame,
    trigger_runs: DataFrame,
    activity_runs: DataFrame,
    clock: datetime,
    days: float = metrics.DEFAULT_DAYS,
    kind: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """List triggers, pools and runtimes with their state, recent usage and failures, optionally filtered by kind."""
    summary = operations.build_overview(
        compute_resources, artifacts, trigger_runs, activity_runs, clock, days, kind
    )
    return publish_if_requested(summary, output)


def show_resource(
    compute_resources: DataFrame, kind: str, name: str, output: str | None = None
) -> DataFrame:
    """Look up a pool or runtime and its settings by kind and name. Returns no rows if it is not found."""
    resource = deduplicate_artifacts(
        compute_resources.filter((F.col("kind") == kind) & (F.col("name") == name))
    )
    settings = resource.select(*ARTIFACT_KEY, "sku", "properties")
    return publish_if_requested(
        resources.build_inventory(resource, kind, name).join(settings, ARTIFACT_KEY),
        output,
    )


def list_firings(
    trigger_runs: DataFrame,
    name: str | None = None,
    status: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """List trigger runs from ``start`` (inclusive) to ``end`` (exclusive), optionally filtered by name and status."""
    filter_values = {"trigger_name": name, "status": status}
    filters = [
        Filter(column, "Equals", [value])
        for column, value in filter_values.items()
        if value is not None
    ]
    return publish_if_requested(
        triggers.find_firings(trigger_runs, filters, start, end), output
    )
