"""Summarize all workflows that have a definition, run history, or both."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.columns import percentage
from runlens.operators.metrics import DEFAULT_DAYS, build_lookback_query
from runlens.plans.ordered import number_rows
from runlens.vocabulary import ACTIVE_STATUSES, FAILED, PIPELINES, SUCCEEDED


def workflows(
    artifacts: DataFrame,
    runs: DataFrame,
    attempts: DataFrame,
    as_of: datetime,
    days: float = DEFAULT_DAYS,
    skip: int = 0,
    top: int = 0,
) -> DataFrame:
    """Return one row per workflow, numbered by name as ``row_no`` and paginated by ``skip`` and ``top`` (0: no limit).

    ``total_runs`` and ``success_rate`` cover the lookback window. Active runs, the last successful run's end time, and
    the most recently started run with its failed attempts cover all history. Workflows with no runs have counts of 0.
    """
    if skip < 0 or top < 0:
        raise ValueError("skip and top must not be negative")
    status = F.col("status")
    is_recent = build_lookback_query(as_of, days).condition()
    newest_first = F.struct(
        F.isnull("run_start"), -F.unix_micros("run_start"), "run_id", "status"
    )
    run_stats = runs.groupBy("pipeline_name").agg(
        F.count_if(is_recent).alias("total_runs"),
        F.count_if(is_recent & (status == SUCCEEDED)).alias("successful_runs"),
        F.count_if(status.isin(*ACTIVE_STATUSES)).alias("active_runs"),
        F.max(F.when(status == SUCCEEDED, F.col("run_end"))).alias("last_success_at"),
        F.min(newest_first).alias("latest"),
    )
    defined_workflows = (
        artifacts.filter(F.col("kind") == PIPELINES)
        .selectExpr("name AS pipeline_name", "kind")
        .distinct()
    )
    numbered = number_rows(
        run_stats.join(defined_workflows, "pipeline_name", "full"), ["pipeline_name"]
    )
    page = numbered.filter(
        F.col("row_no").between(skip + 1, skip + top if top else F.col("row_no"))
    ).select(
        "pipeline_name",
        "row_no",
        F.isnotnull("kind").alias("is_defined"),
        "total_runs",
        percentage("successful_runs", "total_runs").alias("success_rate"),
        "active_runs",
        "last_success_at",
        F.col("latest.run_id").alias("latest_run_id"),
        F.col("latest.status").alias("latest_status"),
    )
    failure_counts = (
        attempts.filter(status == FAILED)
        .selectExpr("pipeline_run_id AS latest_run_id", "activity_run_id")
        .join(page, "latest_run_id", "left_semi")
        .groupBy("latest_run_id")
        .agg(F.count_distinct("activity_run_id").alias("latest_failed_attempts"))
    )
    count_cols = ["total_runs", "active_runs", "latest_failed_attempts"]
    return (
        page.join(failure_counts, "latest_run_id", "left")
        .select(*page.columns, count_cols[-1])
        .fillna(0, count_cols)
    )
