"""Reports and exports. Each job writes its result to ``output`` and returns the published table."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from runlens.functions.columns import ColumnOrName, total
from runlens.operators import activities, activity_graphs, errors, failures, metrics
from runlens.operators.tool_calls import validate_calls
from runlens.plans.materialize import cached
from runlens.sources.store import publish

log = logging.getLogger(__name__)


def health_report(
    list_pages: DataFrame,
    output: str,
    clock: datetime,
    days: float = metrics.DEFAULT_DAYS,
    name: str | None = None,
) -> DataFrame:
    """Report the five health metrics from exported run pages, with counts of invalid pages and records."""
    report = metrics.aggregate_from_pages(list_pages, clock, days, name)
    return _publish_and_warn(
        report,
        output,
        "Left out %d bad pages and %d bad records",
        "bad_pages",
        "bad_records",
    )


def monitoring_digest(
    run_history: DataFrame,
    activity_runs: DataFrame,
    output: str,
    clock: datetime,
    hours: float = 24,
) -> DataFrame:
    """List active runs, and recently failed runs with their activities, partitioned by section."""
    return publish(
        failures.digest(run_history, activity_runs, clock, hours), output, "section"
    )


def plan_restarts(
    run_history: DataFrame, activity_runs: DataFrame, artifacts: DataFrame, output: str
) -> DataFrame:
    """Build a restart plan for each failed run: activities to rerun, results to reuse, and the time saved."""
    return publish(
        activity_graphs.build_restart_plans(run_history, activity_runs, artifacts),
        output,
    )


def error_report(call_errors: DataFrame, output: str) -> DataFrame:
    """Write the long and short message for each error, excluding its payload."""
    return publish(errors.format_error_messages(call_errors), output)


def check_payloads(call_errors: DataFrame, output: str) -> DataFrame:
    """Parse each error payload as strict JSON and log the number of invalid payloads."""
    parsed = errors.parse_payloads(call_errors).select(
        "error_id", "is_valid", "json_type", "member_count", "parsed"
    )
    return _publish_and_warn(
        parsed, output, "%d payloads are not valid JSON", F.expr("int(NOT is_valid)")
    )


def gate_tool_calls(tool_calls: DataFrame, output: str) -> DataFrame:
    """Split calls into the tables ``valid`` and ``quarantine`` (which lists missing arguments). Returns their union."""
    with cached(validate_calls(tool_calls)) as validated:
        invalid = publish(validated.filter("NOT is_valid"), f"{output}/quarantine")
        return publish(validated.filter("is_valid"), f"{output}/valid").unionByName(
            invalid
        )


def export_masked_attempts(
    activity_runs: DataFrame, artifacts: DataFrame, output: str
) -> DataFrame:
    """Export activity attempts for debugging, masking secure inputs and outputs before anything is written."""
    return publish(activities.mask_secure_payloads(activity_runs, artifacts), output)


def _publish_and_warn(
    rows: DataFrame,
    output: str,
    warning_template: str,
    *error_count_columns: ColumnOrName,
) -> DataFrame:
    """Publish rows, summing the error counts during the write, and log a warning if any total is nonzero."""
    observation = Observation()
    published = publish(
        rows.observe(observation, *map(total, error_count_columns)), output
    )
    if any(error_totals := list(observation.get.values())):
        log.warning(warning_template, *error_totals)
    return published
