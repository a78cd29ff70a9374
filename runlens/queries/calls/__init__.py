"""Queries on the workspace management client's tool calls, errors and logs."""

from pyspark.sql import DataFrame, SparkSession

from runlens.jobs import reports
from runlens.operators import errors, logs
from runlens.session import new_scratch_path
from runlens.sources.tables import read_table, read_tables


def validate_tool_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each call has its required arguments, and report any that are missing."""
    validated_df = reports.gate_tool_calls(
        read_table(spark, data_dir, "tool_calls"), new_scratch_path(spark, "calls")
    )
    return validated_df.select("call_id", "tool_name", "is_valid", "problem")


def error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the long and short user-facing messages for each error."""
    return reports.error_report(
        _read_errors(spark, data_dir), new_scratch_path(spark, "errors")
    )


def classify_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each error a category, and classify it as an invalid request or an internal error."""
    return errors.classify(_read_errors(spark, data_dir)).select(
        "error_id", "category", "error_code"
    )


def extract_error_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a readable message from each error payload, regardless of its structure."""
    return errors.extract_messages(_read_errors(spark, data_dir)).select(
        "error_id", "extracted"
    )


def parse_json_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each error payload as strict JSON; invalid payloads are flagged and default to ``{}``."""
    return reports.check_payloads(
        _read_errors(spark, data_dir), new_scratch_path(spark, "payloads")
    )


def truncate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each error message to 1000 characters for logging."""
    return errors.truncate(_read_errors(spark, data_dir).select("error_id", "message"))


def retry_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether and when to retry each failed attempt."""
    return errors.apply_retry_policy(_read_errors(spark, data_dir)).select(
        "error_id", "decision", "delay_ms", "retry_at"
    )


def retry_outcomes_by_tool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize error-free, recovered and abandoned calls per tool, along with the backoff time."""
    return errors.summarize_retry_outcomes(
        *read_tables(spark, data_dir, "tool_calls", "call_errors")
    )


def api_endpoint_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic, error and latency statistics for each API endpoint."""
    return logs.compute_endpoint_stats(read_table(spark, data_dir, "log_lines"))


def tool_call_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and duration of each tool call in the logs."""
    return logs.compute_tool_call_durations(read_table(spark, data_dir, "log_lines"))


def auth_failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of consecutive authentication failures per host, with their end times."""
    return logs.find_auth_failure_episodes(read_table(spark, data_dir, "log_lines"))


def _read_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "call_errors")
