"""The five health metrics for a set of runs.

The metrics are derived from five counters that can be added and subtracted. Rollups, rolling windows and streaming
corrections combine the counters first and derive the metrics last, to avoid averaging averages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.columns import exact, percentage, total
from runlens.vocabulary import FAILED, SUCCEEDED

COUNTER_COLUMNS = (
    "total_runs",
    "successful_runs",
    "failed_runs",
    "timed_runs",
    "summed_duration_ms",
)
METRIC_COLUMNS = (
    "total_runs",
    "successful_runs",
    "failed_runs",
    "average_duration_ms",
    "success_rate",
)


def run_counter_exprs() -> dict[str, Column]:
    """Return one run's contribution to each counter. Zero duration means "not measured"; negative durations count."""
    status = F.col("status")
    duration = F.zeroifnull("duration_ms")
    return {
        "total_runs": F.lit(1),
        "successful_runs": (status == SUCCEEDED).cast("int"),
        "failed_runs": (status == FAILED).cast("int"),
        "timed_runs": (duration != 0).cast("int"),
        "summed_duration_ms": exact(duration),
    }


def sum_counter_exprs() -> list[Column]:
    """Return aggregate expressions that sum the counter columns."""
    return [total(name).alias(name) for name in COUNTER_COLUMNS]


def measures() -> list[Column]:
    """Derive the five metrics from the counter columns. All are zero when there are no runs."""
    avg_duration = F.try_divide(
        F.col("summed_duration_ms").cast("double"), "timed_runs"
    )
    return [
        F.col("total_runs"),
        F.col("successful_runs"),
        F.col("failed_runs"),
        F.coalesce(avg_duration, F.lit(0.0)).alias("average_duration_ms"),
        percentage("successful_runs", "total_runs").alias("success_rate"),
    ]


def aggregate_counters(runs: DataFrame, *group_columns: str) -> DataFrame:
    """Aggregate the counters for each group of runs."""
    return (
        runs.withColumns(run_counter_exprs())
        .groupBy(*group_columns)
        .agg(*sum_counter_exprs())
    )


def compute_health_metrics(runs: DataFrame, *group_columns: str) -> DataFrame:
    """Compute the five metrics for each group of runs, or a single global row if no grouping columns are given."""
    return aggregate_counters(runs, *group_columns).select(*group_columns, *measures())
