"""Drill down from failed runs to the underlying activities, connections and errors."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions import strict_json as J
from runlens.functions.columns import null_if_non_positive, total
from runlens.functions.times import (
    to_micros,
    milliseconds_until,
    parse_span_ms,
    time_bucket_index,
)
from runlens.operators.attempts import failed, once
from runlens.operators.definitions import parse_activity_definitions, parse_definitions
from runlens.operators.resources import with_state
from runlens.operators.runs import active, filter_runs, recent_failures
from runlens.plans.joins import join_summary
from runlens.plans.materialize import Stages
from runlens.vocabulary import FAILED, IN_PROGRESS, LINKED_SERVICES, RUNTIMES, SUCCEEDED

INCIDENT_GAP = timedelta(minutes=30)
_RUN_SUMMARY = (
    "run_id",
    "pipeline_name",
    "status AS run_status",
    "last_updated",
    "message",
)
_ATTEMPT_SUMMARY = (
    "pipeline_run_id AS run_id",
    "activity_run_id",
    "activity_name",
    "status AS activity_status",
    "activity_run_start",
)


def get_failed_runs_with_attempts(
    runs: DataFrame, attempts: DataFrame, as_of: datetime, hours: float = 24
) -> DataFrame:
    """Join recently failed runs to all their attempts, excluding payloads. A run with no attempts keeps one row."""
    failed_runs = filter_runs(runs, recent_failures(as_of, hours)).selectExpr(
        *_RUN_SUMMARY
    )
    # Use an inner join plus an anti join, because Spark cannot split a skewed key on the nullable side of an outer
    # join. Materialize the matches so that the anti join does not rescan all attempts.
    matches = failed_runs.join(
        attempts.selectExpr(*_ATTEMPT_SUMMARY), "run_id"
    ).distinct()
    with_attempts = Stages(runs.sparkSession, "failed-runs").save(matches)
    without_attempts = failed_runs.join(
        with_attempts.select("run_id").distinct(), "run_id", "left_anti"
    )
    return with_attempts.unionByName(without_attempts, allowMissingColumns=True)


def digest(
    runs: DataFrame, attempts: DataFrame, as_of: datetime, hours: float = 24
) -> DataFrame:
    """Return ``active`` runs, plus recently ``failed`` runs with their attempts, labeled by ``section``."""
    failed_section = get_failed_runs_with_attempts(
        runs, attempts, as_of, hours
    ).selectExpr("'failed' AS section", "*")
    active_section = active(runs).selectExpr("'active' AS section", *_RUN_SUMMARY)
    return failed_section.unionByName(active_section, allowMissingColumns=True)


def with_connection_state(
    attempts: DataFrame, artifacts: DataFrame, resources: DataFrame
) -> DataFrame:
    """Enrich each failed attempt with its linked service and that service's runtime state, where available."""
    failures = once(
        failed(attempts),
        "pipeline_run_id",
        "activity_name",
        "error_code",
        "linked_service_name",
    )
    services = parse_definitions(artifacts, LINKED_SERVICES).select(
        F.col("name").alias("linked_service_name"),
        F.lit(True).alias("service_found"),
        J.string("definition", "$.type").alias("service_type"),
        J.string("definition", "$.connectVia.referenceName").alias("runtime_name"),
    )
    runtimes = with_state(resources, RUNTIMES).selectExpr(
        "name AS runtime_name", "state AS runtime_state"
    )
    return (
        failures.join(
            services.join(runtimes, "runtime_name", "left"),
            "linked_service_name",
            "left",
        )
        .select(
            *failures.columns,
            "service_found",
            "service_type",
            "runtime_name",
            "runtime_state"
        )
        .fillna({"service_found": False})
    )


def count_first_failure_causes(runs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Count each workflow's failed runs by the activity and error code of their first unrecovered failure.

    Runs with no such failure recorded are counted under a null activity and error code.
    """
    activity_key = ["pipeline_run_id", "activity_name"]
    failure = F.struct(
        F.isnull("activity_run_start"),
        "activity_run_start",
        "activity_run_id",
        "activity_name",
        "error_code",
    )
    successes = attempts.filter(F.col("status") == SUCCEEDED).select(*activity_key)
    causes = (
        failed(attempts)
        .select(*activity_key, failure.alias("failure"))
        .unionByName(successes, allowMissingColumns=True)
        .groupBy(*activity_key)
        .agg(
            F.min("failure").alias("first"),
            F.bool_or(F.isnull("failure")).alias("recovered"),
        )
        .filter("NOT recovered")
        .groupBy(F.col("pipeline_run_id").alias("run_id"))
        .agg(F.min("first").alias("cause"))
    )
    return (
        runs.filter(F.col("status") == FAILED)
        .join(causes, "run_id", "left")
        .groupBy("pipeline_name", "cause.activity_name", "cause.error_code")
        .agg(F.count("*").alias("failed_runs"))
    )


def audit_retries(attempts: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Return the activities retried within a run, with time lost to failures and a check against their retry limit."""
    activity_key = ["pipeline_run_id", "pipeline_name", "activity_name"]
    retried = (
        once(attempts, *activity_key, "status", "duration_ms")
        .groupBy(*activity_key)
        .agg(
            F.count("*").alias("attempts"),
            F.bool_or(F.col("status") == SUCCEEDED).alias("recovered"),
            total(
                F.when(F.col("status") == FAILED, null_if_non_positive("duration_ms"))
            ).alias("lost_ms"),
        )
        .filter("attempts > 1")
    )
    policies = (
        parse_activity_definitions(artifacts)
        .withColumn("retries", J.integer("activity", "$.policy.retry"))
        .groupBy("pipeline_name", "activity_name")
        .agg(F.min_by("retries", "position").alias("allowed_retries"))
    )
    return join_summary(
        retried, policies, ["pipeline_name", "activity_name"], "left"
    ).selectExpr(
        *retried.columns,
        "allowed_retries",
        "coalesce(attempts - 1 > allowed_retries, false) AS over_policy"
    )


def find_timeout_breaches(
    attempts: DataFrame, artifacts: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the attempts that exceeded their activity's timeout, measuring in-progress attempts up to ``as_of``.

    The service should have stopped these. If an activity name is duplicated, the first definition's timeout applies.
    """
    timeouts = (
        parse_activity_definitions(artifacts)
        .withColumn("timeout", J.string("activity", "$.policy.timeout"))
        .groupBy("pipeline_name", "activity_name")
        .agg(parse_span_ms(F.min_by("timeout", "position")).alias("timeout_ms"))
    )
    ms_since_start = milliseconds_until(as_of, "activity_run_start")
    elapsed_ms = F.when(F.col("status") == IN_PROGRESS, ms_since_start).otherwise(
        F.col("duration_ms")
    )
    with_elapsed = attempts.withColumn("elapsed_ms", elapsed_ms)
    breaches = join_summary(
        with_elapsed, timeouts, ["pipeline_name", "activity_name"]
    ).filter("elapsed_ms > timeout_ms")
    return once(
        breaches,
        "pipeline_run_id",
        "pipeline_name",
        "activity_name",
        "status",
        "elapsed_ms",
        "timeout_ms",
    )


def find_frequent_messages(attempts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the messages that account for at least ``min_share`` of all failures with a message.

    Counts are exact: map-side aggregation combines duplicates, and the many rare messages distribute evenly across
    shuffle partitions.
    """
    counts = (
        once(failed(attempts), F.col("error_message").alias("message"))
        .dropna(subset="message")
        .groupBy("message")
        .agg(F.count("*").alias("estimated_count"))
    )
    total_failures = counts.agg(F.sum("estimated_count")).scalar()
    return counts.filter(F.col("estimated_count") / total_failures >= min_share)


def get_connection_failures(attempts: DataFrame) -> DataFrame:
    """Return deduplicated failed attempts that reference a linked service, with their end time as ``failed_at``."""
    service_attempts = attempts.filter(
        "linked_service_name != '' AND activity_run_end IS NOT NULL"
    )
    failed_at = F.col("activity_run_end").alias("failed_at")
    return once(
        service_attempts.filter(F.col("status") == FAILED),
        "linked_service_name",
        "pipeline_run_id",
        failed_at,
    )


def group_into_incidents(
    failures: DataFrame, gap: timedelta = INCIDENT_GAP
) -> DataFrame:
    """Sessionize the output of ``get_connection_failures`` into incidents per linked service.

    A new incident starts when consecutive failures are more than ``gap`` apart. Failures in the same time bucket of
    width ``gap`` always share an incident, so only the buckets need sorting, and the time range bounds their number.
    """
    service_col = "linked_service_name"
    bucketed = failures.withColumn(
        "slot", time_bucket_index("failed_at", to_micros(gap))
    )
    service_window = Window.partitionBy(service_col).orderBy("slot")
    idle_micros = F.unix_micros("earliest") - F.unix_micros(
        F.lag("latest").over(service_window)
    )
    bucket_incidents = (
        bucketed.groupBy(service_col, "slot")
        .agg(F.min("failed_at").alias("earliest"), F.max("failed_at").alias("latest"))
        .withColumn("follows_pause", idle_micros > to_micros(gap))
        .select(
            service_col,
            "slot",
            F.count_if("follows_pause").over(service_window).alias("incident"),
        )
    )
    return (
        bucketed.join(bucket_incidents, [service_col, "slot"])
        .groupBy(service_col, "incident")
        .agg(
            F.min("failed_at").alias("first_failure"),
            F.max("failed_at").alias("last_failure"),
            F.count("*").alias("failures"),
            F.count_distinct("pipeline_run_id").alias("runs_hit"),
        )
        .drop("incident")
    )
