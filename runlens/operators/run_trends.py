"""Workflow run trends: failure streaks, reruns, concurrency, slow runs and the impact of definition changes."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions import strict_json as J
from runlens.functions.columns import floor_divide, null_if_non_positive, total
from runlens.functions.times import instant, milliseconds_until, parse_span_ms
from runlens.operators.definitions import parse_workflow_definitions
from runlens.plans.ordered import after, running, through
from runlens.vocabulary import FAILED, PIPELINES, RUNNING_STATUSES, SUCCEEDED


def find_failure_streaks(runs: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive workflow failures, with the start time of the next successful run.

    Only succeeded and failed runs with a start time are considered; other runs neither extend nor break a streak.
    """
    order = ["run_start", "run_id"]
    outcomes = runs.filter(
        F.col("status").isin(SUCCEEDED, FAILED) & F.isnotnull("run_start")
    )
    success_key = F.when(F.col("status") == SUCCEEDED, F.struct(*order))
    with_recovery = running(
        outcomes.select("pipeline_name", "status", *order),
        ["pipeline_name"],
        order,
        recovery=after(F.min, success_key),
    )
    return (
        with_recovery.filter(F.col("status") == FAILED)
        .groupBy("pipeline_name", "recovery")
        .agg(
            F.min_by("run_id", F.struct(*order)).alias("first_run_id"),
            F.min("run_start").alias("first_failed_at"),
            F.max("run_start").alias("last_failed_at"),
            F.count("*").alias("failures"),
        )
        .withColumn("recovered_at", F.col("recovery.run_start"))
        .drop("recovery")
    )


def summarize_rerun_outcomes(runs: DataFrame) -> DataFrame:
    """Return the first status, final status and total duration of each run group that has reruns.

    ``flag_agrees`` is true if the service marks the final run, and no other, as the latest.
    """
    start_order = F.struct(F.isnull("run_start"), "run_start", "run_id")
    groups = (
        runs.filter("run_group_id != ''")
        .groupBy("run_group_id")
        .agg(
            F.count("*").alias("runs"),
            F.min_by(F.struct("pipeline_name", "status"), start_order).alias("first"),
            F.max_by(F.struct("run_id", "status", "is_latest"), start_order).alias(
                "final"
            ),
            total(null_if_non_positive("duration_ms")).alias("total_duration_ms"),
            F.count_if("is_latest").alias("flagged"),
        )
    )
    return groups.filter("runs > 1").selectExpr(
        "run_group_id",
        "first.pipeline_name",
        "runs",
        "first.status AS first_status",
        "final.run_id AS final_run_id",
        "final.status AS final_status",
        "total_duration_ms",
        "final.is_latest <=> true AND flagged = 1 AS flag_agrees",
    )


def find_elapsed_time_breaches(
    runs: DataFrame, artifacts: DataFrame, as_of: datetime
) -> DataFrame:
    """Return finished or in-progress runs that exceed the elapsed-time limit in their workflow definition."""
    limit_ms = parse_span_ms(
        J.string("definition", "$.policy.elapsedTimeMetric.duration")
    )
    limits = parse_workflow_definitions(artifacts).select(
        "pipeline_name", limit_ms.alias("limit_ms")
    )
    ms_since_start = milliseconds_until(as_of, "run_start")
    elapsed_ms = F.when(
        F.col("status").isin(*RUNNING_STATUSES), ms_since_start
    ).otherwise(F.col("duration_ms"))
    return (
        runs.withColumn("elapsed_ms", elapsed_ms)
        .join(limits, "pipeline_name")
        .filter("elapsed_ms > limit_ms")
        .select("run_id", "pipeline_name", "status", "elapsed_ms", "limit_ms")
    )


def compute_peak_concurrency(
    runs: DataFrame, artifacts: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each workflow's peak number of concurrent runs, when it was first reached, and the concurrency limit.

    In-progress runs are treated as ending at ``as_of``. A run that ends exactly as another starts does not overlap it.
    """
    effective_end = F.coalesce(
        "run_end", F.when(F.col("status").isin(*RUNNING_STATUSES), instant(as_of))
    )
    deltas = (
        runs.withColumn("run_end", effective_end)
        .filter("run_end > run_start")
        .selectExpr(
            "pipeline_name", "stack(2, run_start, 1, run_end, -1) AS (time, step)"
        )
        .groupBy("pipeline_name", "time")
        .agg(F.sum("step").alias("step"))
    )
    peaks = (
        running(deltas, ["pipeline_name"], ["time"], under_way=through(F.sum, "step"))
        .groupBy("pipeline_name")
        .agg(
            F.max("under_way").alias("peak_runs"),
            F.min_by("time", F.struct(F.negative("under_way"), "time")).alias(
                "peak_at"
            ),
        )
    )
    limits = parse_workflow_definitions(artifacts).select(
        "pipeline_name",
        J.integer("definition", "$.concurrency").alias("concurrency_limit"),
    )
    return peaks.join(limits, "pipeline_name", "left").selectExpr(
        "*", "coalesce(peak_runs > concurrency_limit, false) AS over_limit"
    )


def find_duration_outliers(
    runs: DataFrame, deviations: int = 5, min_runs: int = 10
) -> DataFrame:
    """Return successful runs whose duration is more than ``deviations`` median absolute deviations above the median.

    Both medians are exact and computed per workflow. Workflows with fewer than ``min_runs`` successful runs of
    positive duration are skipped.
    """
    timed_runs = runs.filter(
        (F.col("status") == SUCCEEDED) & (F.col("duration_ms") > 0)
    )
    medians = _compute_lower_median(
        timed_runs, "duration_ms", min_runs
    ).withColumnRenamed("median", "median_ms")
    abs_deviations = timed_runs.join(medians, "pipeline_name").selectExpr(
        "*", "abs(duration_ms - median_ms) AS distance_ms"
    )
    mad_stats = _compute_lower_median(
        abs_deviations, "distance_ms", min_runs, "median_ms"
    ).withColumnRenamed("median", "deviation_ms")
    return (
        timed_runs.join(mad_stats, "pipeline_name")
        .filter(
            F.col("duration_ms") - F.col("median_ms")
            > F.try_multiply("deviation_ms", F.lit(deviations))
        )
        .select("run_id", "pipeline_name", "duration_ms", "median_ms", "deviation_ms")
    )


def _compute_lower_median(
    df: DataFrame, value_col: str, min_rows: int, *passthrough_cols: str
) -> DataFrame:
    """Compute each workflow's exact lower median from cumulative counts, so no single task holds all of its values."""
    counts = df.groupBy(
        "pipeline_name", *passthrough_cols, F.col(value_col).alias("median")
    ).agg(F.count("*").alias("here"))
    cumulative = running(
        counts,
        ["pipeline_name"],
        ["median"],
        so_far=through(F.sum, "here"),
        rest=after(F.sum, "here"),
    )
    n_rows = F.col("so_far") + F.zeroifnull("rest")
    median_rank = floor_divide(n_rows + 1, 2)
    is_median = median_rank.between(
        F.col("so_far") - F.col("here") + 1, F.col("so_far")
    )
    return cumulative.filter(is_median & (n_rows >= min_rows)).select(
        "pipeline_name", *passthrough_cols, "median"
    )


def find_first_run_after_change(changes: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the first run started at or after each workflow definition upsert, with null run columns if none did."""
    upserts = (
        changes.filter((F.col("kind") == PIPELINES) & ~F.col("is_delete"))
        .selectExpr("name", "changed_at AS time", "change_seq")
        .distinct()
    )
    run_starts = runs.filter("run_start IS NOT NULL").selectExpr(
        "pipeline_name AS name", "run_start AS time", "run_id", "status"
    )
    # Runs have no change_seq and nulls sort last, so a change precedes runs that start at the same timestamp.
    timeline = upserts.unionByName(run_starts, allowMissingColumns=True)
    run_struct = F.when(F.isnotnull("run_id"), F.struct("time", "run_id", "status"))
    with_next_run = running(
        timeline,
        ["name"],
        ["time", "change_seq", "run_id"],
        next_run=after(F.min, run_struct),
    )
    return with_next_run.filter("change_seq IS NOT NULL").selectExpr(
        "change_seq",
        "name",
        "time AS changed_at",
        "next_run.run_id",
        "next_run.time AS run_start",
        "next_run.status",
    )
