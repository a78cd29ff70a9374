"""Streaming job that computes the API error rate over sliding windows from log lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from runlens.operators.logs import compute_api_error_rate
from runlens.sources.store import Table
from runlens.streaming.feeds import for_each_batch
from runlens.streaming.keyed_table import KeyedTable


def start_api_error_rate(
    log_lines: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains requests, failures and error rate per window. Late lines update their windows."""
    # A window's request count only increases, so the row with the highest count is the latest.
    windows_table = KeyedTable(
        log_lines.sparkSession, f"{output}/windows", ["window_start"], ["requests"]
    )
    return for_each_batch(
        compute_api_error_rate(log_lines),
        lambda batch, _: windows_table.upsert(batch),
        output,
        every,
    )


def read_api_error_rate(spark: SparkSession, output: str) -> DataFrame:
    """Read the API error rates, one row per window with at least one request."""
    return Table(spark, f"{output}/windows").read()
