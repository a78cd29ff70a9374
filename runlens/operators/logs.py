"""Analyze API traffic, tool calls and authentication events in the client logs."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.columns import percentage
from runlens.functions.times import to_micros
from runlens.plans.ordered import after, running
from runlens.sources.fields import Field, only
from runlens.sources.logs import LINE_KEY, LOG_FIELDS, parse_records_by_type

API_TYPES = ("api_call", "api_error")
TOOL_TYPES = ("tool_call", "tool_result", "tool_error")
AUTH_TYPES = ("auth_error", "auth_success")
TOO_MANY_REQUESTS = 429


def compute_endpoint_stats(lines: DataFrame) -> DataFrame:
    """Aggregate requests, failures, throttling and latency by HTTP method and endpoint.

    URLs are normalized to endpoints by dropping the query string and replacing the item name with ``*``:
    ``/notebooks/x?v=1`` becomes ``/notebooks/*``.
    """
    fields = [
        *only(LOG_FIELDS, "method", "url", "status_code"),
        Field("duration", "duration"),
    ]
    endpoint = F.regexp_replace(
        F.substring_index("url", "?", 1), "^([^/]*/[^/]*/)[^/]*", "$1*"
    )
    duration_ms = F.regexp_extract("duration", r"^(\d{1,18})ms\z", 1).try_cast("bigint")
    return (
        parse_records_by_type(lines, API_TYPES, fields)
        .dropna(subset=["method", "url"])
        .withColumn("duration_ms", duration_ms)
        .groupBy("method", endpoint.alias("endpoint"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("type") == "api_error").alias("failed"),
            F.count_if(F.col("status_code") == TOO_MANY_REQUESTS).alias("throttled"),
            F.avg("duration_ms").alias("average_ms"),
            F.max("duration_ms").alias("max_ms"),
        )
    )


def compute_api_error_rate(
    lines: DataFrame,
    window_duration: timedelta = timedelta(minutes=15),
    slide_duration: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Compute the API error rate across all hosts per sliding window. Supports batch and streaming input."""
    window = F.window(
        "logged_at",
        f"{to_micros(window_duration)} microseconds",
        f"{to_micros(slide_duration)} microseconds",
    )
    return (
        parse_records_by_type(lines, API_TYPES, only(LOG_FIELDS, "logged_at"))
        .groupBy(window)
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("type") == "api_error").alias("failed"),
        )
        .selectExpr("window.start AS window_start", "requests", "failed")
        .withColumn("error_rate", percentage("failed", "requests"))
    )


def compute_tool_call_durations(lines: DataFrame) -> DataFrame:
    """Match each tool call's start and end events to get its outcome and duration.

    The logs have no call ID, so the end event is the next record for the same host and tool. If that record is
    another start, the outcome is ``unknown``.
    """
    records = parse_records_by_type(
        lines, TOOL_TYPES, only(LOG_FIELDS, "tool_name", "logged_at")
    )
    with_next_record = running(
        records.dropna(subset="tool_name"),
        ["host_name", "tool_name"],
        ["line_no"],
        following=after(F.min, F.struct("line_no", "type", "logged_at")),
    )
    return (
        with_next_record.filter("type = 'tool_call'")
        .withColumn(
            "ending", F.expr("if(following.type != 'tool_call', following, NULL)")
        )
        .selectExpr(
            "host_name",
            "line_no",
            "tool_name",
            "CASE ending.type WHEN 'tool_result' THEN 'ok' WHEN 'tool_error' THEN 'error' ELSE 'unknown' END outcome",
            "ending.line_no AS end_line_no",
            "unix_seconds(ending.logged_at) - unix_seconds(logged_at) AS seconds",
        )
    )


def find_auth_failure_episodes(lines: DataFrame) -> DataFrame:
    """Return one row per series of consecutive auth failures on a host, with the time of the next success."""
    records = parse_records_by_type(lines, AUTH_TYPES, only(LOG_FIELDS, "logged_at"))
    success_event = F.when(
        F.col("type") == "auth_success", F.struct("line_no", "logged_at")
    )
    return (
        running(
            records, ["host_name"], ["line_no"], recovery=after(F.min, success_event)
        )
        .filter("type = 'auth_error'")
        .groupBy("host_name", "recovery")
        .agg(
            F.min("line_no").alias("first_line_no"),
            F.min_by("logged_at", "line_no").alias("started_at"),
            F.count("*").alias("failures"),
        )
        .withColumns(
            {
                "recovered": F.isnotnull("recovery"),
                "recovered_at": F.col("recovery.logged_at"),
            }
        )
        .drop("recovery")
    )


def reconcile_line_counts(records: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Return each host's latest timestamp and its counts of loaded, quarantined and missing lines (sequence gaps)."""
    loaded = records.selectExpr(*LINE_KEY, "logged_at", "true AS is_loaded")
    lines = loaded.unionByName(
        quarantined.selectExpr(*LINE_KEY, "false AS is_loaded"),
        allowMissingColumns=True,
    )
    return lines.groupBy("host_name").agg(
        F.expr("count_if(is_loaded) AS loaded_lines"),
        F.expr("count_if(NOT is_loaded) AS bad_lines"),
        F.expr("max(line_no) AS last_line_no"),
        F.expr("greatest(max(line_no), 0) - count_if(line_no >= 1) AS missing_lines"),
        F.expr("max(logged_at) AS last_logged_at"),
    )
