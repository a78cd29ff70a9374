"""Aggregate the five run health metrics by workflow, day, folder, definition version and request."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions import health
from runlens.functions import strict_json as J
from runlens.functions.columns import null_if_empty, coalesce_array, total
from runlens.functions.times import MICROS_PER_DAY, utc_day
from runlens.operators.definitions import parse_workflow_definitions
from runlens.operators.ingest import FETCH_ORDER
from runlens.operators.run_query import Filter, RunQuery
from runlens.operators.run_state import recency_order
from runlens.operators.runs import filter_runs
from runlens.operators.tool_calls import parse_tool_calls
from runlens.plans.ordered import before, descending, running
from runlens.sources.fields import only
from runlens.sources.pages import RUN_ENTITY, RUN_FIELDS, explode_records
from runlens.vocabulary import PIPELINES

DEFAULT_DAYS = 7
MAX_DAYS = 36_500


def build_lookback_query(
    as_of: datetime, days: float = DEFAULT_DAYS, name: str | None = None
) -> RunQuery:
    """Build a query for runs updated at or after ``as_of - days``. A missing or empty name matches all workflows."""
    filters = [Filter("pipeline_name", "Equals", [name])] if name else []
    return RunQuery(filters, updated_after=as_of - timedelta(days=days))


def aggregate_overall(
    runs: DataFrame,
    as_of: datetime,
    days: float = DEFAULT_DAYS,
    name: str | None = None,
) -> DataFrame:
    """Return one row of metrics over the lookback window, for one workflow or all of them."""
    return health.compute_health_metrics(
        filter_runs(runs, build_lookback_query(as_of, days, name))
    )


def aggregate_by_workflow(
    runs: DataFrame, as_of: datetime, days: float = DEFAULT_DAYS
) -> DataFrame:
    """Compute metrics over the lookback window for each workflow with a run in that window."""
    return health.compute_health_metrics(
        filter_runs(runs, build_lookback_query(as_of, days)), "pipeline_name"
    )


def aggregate_from_pages(
    pages: DataFrame,
    as_of: datetime,
    days: float = DEFAULT_DAYS,
    name: str | None = None,
) -> DataFrame:
    """Compute ``aggregate_overall`` directly from exported run pages, with ``bad_pages`` and ``bad_records`` counts.

    Invalid input is counted in the same pass, as an extra group alongside the runs.
    """
    records = explode_records(
        pages, [RUN_ENTITY], only(RUN_FIELDS, "last_updated", "duration_ms")
    )
    state = F.struct("pipeline_name", "status", "duration_ms", "last_updated")
    runs = (
        records.groupBy(F.expr("if(problem IS NULL, run_id, NULL)").alias("run"))
        .agg(
            F.max_by(state, F.struct(*recency_order(*FETCH_ORDER))).alias("state"),
            F.expr("count_if(position IS NULL) AS bad_pages"),
            F.expr(
                "count_if(position IS NOT NULL AND problem IS NOT NULL) AS bad_records"
            ),
        )
        .select("*", "state.*")
    )
    is_matching_run = (
        F.isnotnull("run") & build_lookback_query(as_of, days, name).condition()
    )
    error_cols = ("bad_pages", "bad_records")
    return (
        runs.withColumns(
            {
                counter: F.when(is_matching_run, expr)
                for counter, expr in health.run_counter_exprs().items()
            }
        )
        .agg(
            *health.sum_counter_exprs(),
            *(total(col_name).alias(col_name) for col_name in error_cols),
        )
        .select(*health.measures(), *error_cols)
    )


def daily(runs: DataFrame) -> DataFrame:
    """Compute metrics by workflow and UTC date of last update. Runs without an update time are excluded."""
    return health.compute_health_metrics(_with_update_day(runs), "day", "pipeline_name")


def aggregate_rolling(runs: DataFrame, days: int = DEFAULT_DAYS) -> DataFrame:
    """Compute metrics over the trailing ``days`` calendar days (inclusive) for each workflow and day with a run."""
    # Pre-aggregating to one row per day keeps window partitions small, even for the busiest workflow.
    trailing_window = (
        Window.partitionBy("pipeline_name")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - days, 0)
    )
    return (
        health.aggregate_counters(_with_update_day(runs), "pipeline_name", "day")
        .withColumns(
            {
                counter: F.sum(counter).over(trailing_window)
                for counter in health.COUNTER_COLUMNS
            }
        )
        .select("pipeline_name", "day", *health.measures())
    )


def aggregate_by_folder(runs: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Roll up metrics through the folder hierarchy: a run in ``a/b`` counts under ``/``, ``/a`` and ``/a/b``."""
    folders = parse_workflow_definitions(artifacts).select(
        "pipeline_name",
        F.array_remove(F.split(J.string("definition", "$.folder.name"), "/"), "").alias(
            "pieces"
        ),
    )
    return (
        health.aggregate_counters(runs, "pipeline_name")
        .join(folders, "pipeline_name", "left")
        .withColumn("pieces", coalesce_array("pieces"))
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.size("pieces"))))
        .groupBy(
            F.expr("'/' || array_join(slice(pieces, 1, depth), '/')").alias("path")
        )
        .agg(*health.sum_counter_exprs())
        .select("path", *health.measures())
    )


def aggregate_by_version(runs: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute metrics by workflow and definition version, to show which change caused a regression.

    Each run is attributed to the change with the highest ``change_seq`` made at or before its start time.
    ``change_seq`` is null for runs with no prior change.
    """
    versions = (
        changes.filter(F.col("kind") == PIPELINES)
        .groupBy(
            F.col("name").alias("pipeline_name"), F.col("changed_at").alias("time")
        )
        .agg(F.max(F.struct("change_seq", "is_delete")).alias("version"))
    )
    run_starts = runs.filter("run_start IS NOT NULL").selectExpr(
        "pipeline_name", "run_start AS time", "run_id", "status", "duration_ms"
    )
    # Runs have a null version and nulls sort last, so a change sorts before runs with the same timestamp.
    timeline = run_starts.unionByName(versions, allowMissingColumns=True)
    with_active_version = running(
        timeline,
        ["pipeline_name"],
        ["time", "version", "run_id"],
        in_force=before(F.max, "version"),
    )
    versioned_runs = with_active_version.filter("run_id IS NOT NULL").selectExpr(
        "*", "in_force.change_seq", "coalesce(in_force.is_delete, false) AS was_deleted"
    )
    return health.compute_health_metrics(
        versioned_runs, "pipeline_name", "change_seq", "was_deleted"
    )


def compute_metrics_for_calls(tool_calls: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute metrics for each ``get_pipeline_metrics`` call, using its lookback window and optional workflow filter.

    To avoid a join, calls and runs are unioned into one timeline per workflow, plus one for all workflows (null
    name), sorted newest first. Each call's result is the running total of the runs sorted before its cutoff.
    """
    requested_days = J.integer("argument", "$.days")
    days = F.when(requested_days.between(0, MAX_DAYS), requested_days).otherwise(
        DEFAULT_DAYS
    )
    cutoffs = parse_tool_calls(tool_calls, "get_pipeline_metrics").select(
        null_if_empty(J.string("argument", "$.pipelineName")).alias("scope"),
        (F.unix_micros("called_at") - days * MICROS_PER_DAY).alias("time"),
        F.lit(True).alias("is_call"),
        "call_id",
    )
    scoped_runs = runs.filter("last_updated IS NOT NULL").selectExpr(
        "explode(array(pipeline_name, NULL)) AS scope",
        "unix_micros(last_updated) AS time",
        "status",
        "duration_ms",
    )
    run_counters = health.aggregate_counters(scoped_runs, "scope", "time").withColumn(
        "is_call", F.lit(False)
    )
    running_totals = running(
        run_counters.unionByName(cutoffs, allowMissingColumns=True),
        ["scope"],
        [descending("time"), "is_call", "call_id"],
        **{
            f"since_{counter}": before(F.sum, counter)
            for counter in health.COUNTER_COLUMNS
        },
    )
    return (
        running_totals.filter("is_call")
        .selectExpr(
            "call_id",
            *(
                f"coalesce(since_{counter}, 0) AS {counter}"
                for counter in health.COUNTER_COLUMNS
            ),
        )
        .select("call_id", *health.measures())
    )


def _with_update_day(runs: DataFrame) -> DataFrame:
    return runs.filter("last_updated IS NOT NULL").withColumn(
        "day", utc_day("last_updated")
    )
