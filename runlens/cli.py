"""Command-line interface with one subcommand per job.

Options are derived from the job's parameters. An option named after an export (``--run-history``, ``--list-pages``,
...) takes the location of that export: Parquet data, a table published by another job, or a folder of raw files.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from runlens.jobs import (
    catalog,
    details,
    history,
    ingest,
    lookups,
    reports,
    scoring,
    searches,
)
from runlens.models import activity_load, failure_types, run_outcomes
from runlens.queries import all_queries
from runlens.session import build_session
from runlens.sources.locations import open_export
from runlens.sources.store import Table, publish_if_requested
from runlens.sources.tables import SCHEMAS
from runlens.streaming import api_errors, incidents, log, runs
from runlens.streaming.catalog import start_catalog_sync
from runlens.streaming.feeds import follow


class Command(NamedTuple):
    """A job and the CLI settings for reading its inputs and displaying its result."""

    job: Callable
    # Inputs that are folders to read as streaming sources.
    streams: tuple[str, ...] = ()
    # Inputs passed as a Table when partitioned by day, so the job can choose which partitions to read.
    seeks: tuple[str, ...] = ()
    # Sensitive columns that the job intentionally displays.
    reveals: tuple[str, ...] = ()

    def open(self, spark: SparkSession, location: str, table: str) -> DataFrame | Table:
        """Open a job input as a batch DataFrame, a streaming DataFrame or a day-partitioned Table."""
        if (
            table in self.seeks
            and (published_table := Table(spark, location)).partition_by == "day"
        ):
            return published_table
        return (follow if table in self.streams else open_export)(
            spark, location, table
        )


def run_named_query(
    spark: SparkSession, name: str, data: str, output: str | None = None
) -> DataFrame:
    """Run a predefined query on a folder of exports, and publish its result if an output is given."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(
            f"unknown query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    return publish_if_requested(queries[name](spark, data), output)


COMMANDS = {
    "list-workflows": Command(lookups.list_workflows),
    "show-workflow": Command(lookups.show_workflow),
    "show-run": Command(lookups.show_run),
    "show-attempts": Command(lookups.show_attempts),
    "show-artifact": Command(lookups.show_artifact, reveals=("properties",)),
    "list-artifacts": Command(lookups.list_artifacts),
    "list-operations": Command(lookups.list_operations),
    "show-resource": Command(lookups.show_resource, reveals=("properties",)),
    "list-firings": Command(lookups.list_firings),
    "publish-run-details": Command(details.publish_run_details),
    "show-run-details": Command(details.show_run_details),
    "page-run-details": Command(details.page_run_details),
    "ingest-runs": Command(ingest.ingest_runs),
    "ingest-attempts": Command(ingest.ingest_attempts),
    "ingest-catalog": Command(ingest.ingest_catalog),
    "ingest-log": Command(ingest.ingest_log),
    "merge-snapshots": Command(history.merge_snapshots),
    "refresh-daily-metrics": Command(history.refresh_daily_metrics),
    "update-catalog": Command(catalog.update_catalog),
    "sync-catalog": Command(catalog.sync_catalog),
    "check-listings": Command(catalog.check_listings),
    "artifact-versions": Command(catalog.publish_versions),
    "artifact-references": Command(catalog.publish_references),
    "health-report": Command(reports.health_report),
    "monitoring-digest": Command(reports.monitoring_digest),
    "plan-restarts": Command(reports.plan_restarts),
    "error-report": Command(reports.error_report),
    "check-payloads": Command(reports.check_payloads),
    "gate-tool-calls": Command(reports.gate_tool_calls),
    "export-masked-attempts": Command(reports.export_masked_attempts),
    "find-runs": Command(searches.find_runs),
    "next-page": Command(searches.next_page, seeks=("run_history",)),
    "answer-saved-queries": Command(searches.answer_saved_queries),
    "search-artifacts": Command(searches.search_artifacts),
    "search-code": Command(searches.search_code),
    "train-failure-model": Command(run_outcomes.train_failure_model),
    "train-duration-model": Command(run_outcomes.train_duration_model),
    "train-failure-type-model": Command(failure_types.train_failure_type_model),
    "predict-failures": Command(scoring.predict_failures),
    "predict-durations": Command(scoring.predict_durations),
    "predict-failure-types": Command(scoring.predict_failure_types),
    "forecast-load": Command(activity_load.forecast_load),
    "stream-run-state": Command(runs.start_run_state, ("run_snapshots",)),
    "stream-failure-alerts": Command(runs.start_failure_alerts, ("run_snapshots",)),
    "stream-hourly-metrics": Command(runs.start_hourly_metrics, ("run_snapshots",)),
    "stream-run-changes": Command(runs.start_run_changes, ("run_snapshots",)),
    "stream-status-counts": Command(runs.start_status_counts, ("run_snapshots",)),
    "stream-stalled-runs": Command(runs.start_stalled_runs, ("run_snapshots",)),
    "stream-failed-attempts": Command(
        runs.start_failed_attempts, ("run_snapshots", "activity_runs")
    ),
    "stream-incidents": Command(incidents.start_incidents, ("activity_runs",)),
    "stream-catalog-sync": Command(start_catalog_sync, ("artifact_changes",)),
    "stream-api-error-rate": Command(api_errors.start_api_error_rate, ("log_lines",)),
    "stream-log": Command(log.start_log_append, ("log_lines",)),
    "tail-log": Command(log.start_log_tail),
    "query": Command(run_named_query),
}

# Job parameters exposed as CLI options, in addition to the export locations.
OPTIONS = {
    "output": {"help": "where to publish the result"},
    "daily_output": {"help": "where the daily health table is kept"},
    "data": {"help": "the folder that holds the exports, each as <table>.parquet"},
    "store": {"help": "where the run details have been published"},
    "raw_logs": {
        "help": "the folder that holds each host's log as <host>/combined.log"
    },
    "model": {"help": "where the trained model is kept"},
    "clock": {
        "type": datetime.fromisoformat,
        "required": False,
        "help": "the end of the look-back (default: now)",
    },
    "split": {
        "type": datetime.fromisoformat,
        "help": "train on what started before this time, and score the rest",
    },
    "first_day": {"type": date.fromisoformat, "help": "the first day to forecast"},
    "days": {"type": int, "help": "how many days to cover (default: %(default)s)"},
    "training_days": {
        "type": int,
        "help": "how many days to learn from (default: %(default)s)",
    },
    "hours": {"type": float, "help": "how many hours to cover (default: %(default)s)"},
    "name": {"help": "the name of the workflow, artifact, trigger, resource or query"},
    "kind": {
        "help": "the kind of artifact or resource, such as notebooks or sparkPools"
    },
    "status": {"help": "the status to list, such as Failed"},
    "run_id": {"help": "the id of the run"},
    "start": {"type": datetime.fromisoformat, "help": "the start of the time range"},
    "end": {"type": datetime.fromisoformat, "help": "the end of the time range"},
    "skip": {
        "type": int,
        "help": "how many to leave out at the beginning (default: %(default)s)",
    },
    "top": {
        "type": int,
        "help": "how many to list; 0 means all (default: %(default)s)",
    },
    "limit": {"type": int, "help": "how many runs to list (default: %(default)s)"},
    "request": {"help": "a run query as JSON text"},
    "pattern": {"help": "a Java regular expression"},
    "kinds": {"nargs": "*", "help": "the artifact kinds to search"},
    "cursor_updated": {
        "type": datetime.fromisoformat,
        "help": "the update time of the previous page's last run",
    },
    "cursor_run_id": {"help": "the id of the previous page's last run"},
    "page_size": {"type": int, "help": "runs per page (default: %(default)s)"},
    "every": {
        "help": 'keep running at this interval, such as "1 minute" (default: catch up, then stop)'
    },
}
# Columns that may contain secrets and are therefore omitted from job logs.
_SENSITIVE_COLUMNS = (
    "arguments",
    "body",
    "input",
    "line",
    "output",
    "parameters",
    "properties",
    "raw",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and show the first rows of its result."""
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    name = args.pop("command")
    num_rows = args.pop("rows")
    command = COMMANDS[name]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("runlens").setLevel(logging.INFO)

    spark = build_session(f"runlens {name}")
    for table in SCHEMAS:
        if args.get(table):
            args[table] = command.open(spark, args[table], table)
    if "clock" in args:
        args["clock"] = args["clock"] or datetime.now(UTC)
    if "spark" in inspect.signature(command.job).parameters:
        args["spark"] = spark

    try:
        result = command.job(**args)
    except ValueError as error:
        parser.exit(2, f"runlens {name}: {error}\n")
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    for table in result if isinstance(result, tuple) else [result]:
        if isinstance(table, DataFrame):
            display_df = table.drop(
                *(
                    column
                    for column in _SENSITIVE_COLUMNS
                    if column not in command.reveals
                )
            )
            (
                display_df.orderBy("row_no")
                if "row_no" in display_df.columns
                else display_df
            ).show(num_rows, 0 if command.reveals else 60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="runlens", description="Spark jobs over the exports of a workspace."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in COMMANDS.items():
        description = inspect.getdoc(command.job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--rows",
            type=int,
            default=20,
            help="how many result rows to show (default: %(default)s)",
        )
        for parameter in inspect.signature(command.job).parameters.values():
            option_kwargs = OPTIONS.get(parameter.name)
            if parameter.name in SCHEMAS:
                help_prefix = (
                    "the folder to follow for"
                    if parameter.name in command.streams
                    else "the location of"
                )
                option_kwargs = {
                    "metavar": "PATH",
                    "help": f"{help_prefix} the {parameter.name.replace('_', ' ')}",
                }
            if option_kwargs is not None:
                is_required = parameter.default is parameter.empty
                base_kwargs = (
                    {"required": True}
                    if is_required
                    else {"default": parameter.default}
                )
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **base_kwargs | option_kwargs,
                )
    return parser
