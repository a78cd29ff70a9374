"""Shared preprocessing for the operators over activity attempts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions import strict_json as J
from runlens.functions.columns import ColumnOrName, null_if_empty
from runlens.functions.times import prune_day_partitions, in_time_range
from runlens.plans.latest import deduplicate_rows
from runlens.vocabulary import FAILED


def once(attempts: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select ``activity_run_id`` and the given columns, and deduplicate the rows.

    Exports contain exact duplicate rows. Projecting first keeps the large payloads out of the shuffle.
    """
    return deduplicate_rows(attempts.select("activity_run_id", *columns))


def get_run_attempts(
    attempts: DataFrame,
    run_id: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return one run's deduplicated attempts that started in ``[start, end)``. Other days' partitions are pruned."""
    in_range = prune_day_partitions(attempts, start, end).filter(
        in_time_range("activity_run_start", start, end)
    )
    return in_range.filter(F.col("pipeline_run_id") == run_id).distinct()


def failed(attempts: DataFrame) -> DataFrame:
    """Return the failed attempts, with ``error_code``, ``error_message`` and ``failure_type`` parsed from ``error``."""
    return J.parse(
        attempts.filter(F.col("status") == FAILED), parsed_error="error"
    ).select(
        *attempts.columns,
        J.string("parsed_error", "$.errorCode").alias("error_code"),
        null_if_empty(J.string("parsed_error", "$.message")).alias("error_message"),
        null_if_empty(J.string("parsed_error", "$.failureType")).alias("failure_type"),
    )
