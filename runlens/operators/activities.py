"""Volume, performance and payload analyses of activity attempts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions import strict_json as J
from runlens.functions.columns import percentage, total
from runlens.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    time_bucket_index,
    utc_day,
)
from runlens.operators.attempts import once
from runlens.operators.definitions import parse_activity_definitions, parse_definitions
from runlens.plans.graphs import find_roots
from runlens.plans.joins import join_summary
from runlens.vocabulary import FAILED, NOTEBOOKS, SUCCEEDED

PAYLOAD_COLUMNS = ("input", "output", "error", "raw")
HIDDEN = "[hidden]"


def aggregate_linked_service_health(attempts: DataFrame) -> DataFrame:
    """Count attempts, failures, and the distinct runs and workflows with failures, per linked service and day."""
    is_failure = F.col("status") == FAILED
    deduplicated = once(
        _filter_linked_service_attempts(attempts),
        "linked_service_name",
        "day",
        "status",
        F.when(is_failure, F.col("pipeline_run_id")).alias("run_hit"),
        F.when(is_failure, F.col("pipeline_name")).alias("workflow_hit"),
    )
    daily_counts = deduplicated.groupBy("linked_service_name", "day").agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("status") == SUCCEEDED).alias("succeeded"),
        F.count_if(is_failure).alias("failed"),
        F.count_distinct("run_hit").alias("runs_hit"),
        F.count_distinct("workflow_hit").alias("workflows_hit"),
    )
    failure_rate = percentage("failed", F.col("succeeded") + F.col("failed")).alias(
        "failure_rate"
    )
    return daily_counts.select(
        "linked_service_name",
        "day",
        "attempts",
        "succeeded",
        "failed",
        failure_rate,
        "runs_hit",
        "workflows_hit",
    )


def estimate_runs_per_linked_service(
    attempts: DataFrame, days: int = 7, precision: int = 14
) -> DataFrame:
    """Estimate how many distinct runs used each linked service, per day and over a trailing window of ``days`` days.

    Each day gets one HyperLogLog sketch of ``2 ** precision`` buckets (14 gives about 0.8% error). Sketches merge
    without double-counting runs, so the rolling estimate needs no second pass over the attempts.
    """
    trailing_window = (
        Window.partitionBy("linked_service_name")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - days, 0)
    )
    return (
        _filter_linked_service_attempts(attempts)
        .groupBy("linked_service_name", "day")
        .agg(F.hll_sketch_agg(F.xxhash64("pipeline_run_id"), precision).alias("sketch"))
        .select(
            "linked_service_name",
            "day",
            F.hll_sketch_estimate("sketch").alias("day_runs"),
            F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(trailing_window)
            ).alias("week_runs"),
        )
    )


def compute_duration_percentiles(
    attempts: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Approximate duration percentiles per workflow and activity type, with relative rank error ``1 / accuracy``."""
    return (
        once(
            attempts.filter("duration_ms > 0"),
            "pipeline_name",
            "activity_type",
            "duration_ms",
        )
        .groupBy("pipeline_name", "activity_type")
        .agg(
            F.count("*").alias("attempts"),
            F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], accuracy).alias("at"),
            F.max("duration_ms").alias("max_ms"),
        )
        .selectExpr(
            "pipeline_name",
            "activity_type",
            "attempts",
            "at[0] p50_ms",
            "at[1] p95_ms",
            "at[2] p99_ms",
            "max_ms",
        )
    )


def compute_copy_throughput(attempts: DataFrame) -> DataFrame:
    """Compute rows, bytes and throughput per workflow and day from the output of successful Copy attempts."""
    copy_attempts = attempts.filter(
        "activity_type = 'Copy' AND activity_run_start IS NOT NULL"
    )
    copy_metrics = once(
        J.parse(copy_attempts.filter(F.col("status") == SUCCEEDED), report="output"),
        "pipeline_name",
        utc_day("activity_run_start").alias("day"),
        "duration_ms",
        J.integer("report", "$.rowsRead").alias("read"),
        J.integer("report", "$.rowsCopied").alias("copied"),
        J.integer("report", "$.dataWritten").alias("written"),
    )
    rate_filter = "FILTER (WHERE copied IS NOT NULL AND duration_ms > 0)"
    return copy_metrics.groupBy("pipeline_name", "day").agg(
        F.count("*").alias("copies"),
        total("read").alias("rows_read"),
        total("copied").alias("rows_copied"),
        total("written").alias("bytes_written"),
        F.expr(
            f"sum(double(copied)) {rate_filter} * 1000 / sum(double(duration_ms)) {rate_filter}"
        ).alias("rows_per_second"),
    )


def compute_hourly_pool_usage(attempts: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Compute busy time and core-seconds per Spark pool and hour, splitting notebook attempts over the hours they span.

    Attempts whose notebook or pool is unknown are reported under a null pool; unknown cores count as 0.
    """
    driver_cores, executor_cores, num_executors = (
        J.integer("definition", f"$.sessionProperties.{key}").cast("double")
        for key in ("driverCores", "executorCores", "numExecutors")
    )
    notebooks = parse_definitions(artifacts, NOTEBOOKS).select(
        F.col("name").alias("notebook"),
        J.string("definition", "$.bigDataPool.referenceName").alias("pool_name"),
        (driver_cores + executor_cores * num_executors).alias("cores"),
    )
    sessions = once(
        J.parse(
            attempts.filter(
                "activity_type = 'Notebook' AND activity_run_end > activity_run_start"
            ),
            given="input",
        ),
        J.string("given", "$.notebook").alias("notebook"),
        "activity_run_start",
        "activity_run_end",
    )
    # Explode into days first and then hours, so a far-future end time does not create a huge array in a single row.
    first_hour, last_hour = (
        time_bucket_index(time_col, MICROS_PER_HOUR)
        for time_col in ("activity_run_start", "activity_run_end")
    )
    day_starts = F.sequence(first_hour, last_hour, F.lit(24).cast("long"))
    hours = F.sequence("from_hour", F.least(F.col("from_hour") + 23, last_hour))
    hour_start = F.col("hour") * MICROS_PER_HOUR
    overlap_start = F.greatest(F.unix_micros("activity_run_start"), hour_start)
    overlap_end = F.least(
        F.unix_micros("activity_run_end"), hour_start + MICROS_PER_HOUR
    )
    return (
        sessions.join(notebooks, "notebook", "left")
        .withColumn("from_hour", F.explode(day_starts))
        .withColumn("hour", F.explode(hours))
        .withColumn("busy_micros", (overlap_end - overlap_start).cast("double"))
        .filter("busy_micros > 0")
        .groupBy("pool_name", F.timestamp_micros(hour_start).alias("hour_start"))
        .agg(
            F.count("*").alias("attempts"),
            (F.sum("busy_micros") / MICROS_PER_SECOND).alias("busy_seconds"),
            (F.expr("sum(busy_micros * coalesce(cores, 0))") / MICROS_PER_SECOND).alias(
                "core_seconds"
            ),
        )
    )


def profile_payload_fields(attempts: DataFrame) -> DataFrame:
    """Profile each payload's top-level fields per activity type: JSON type, count, and first and last occurrence."""
    payloads = (
        once(attempts, "activity_type", "activity_run_start", *PAYLOAD_COLUMNS)
        .unpivot(
            ["activity_type", "activity_run_start"], PAYLOAD_COLUMNS, "payload", "text"
        )
        .dropna(subset="text")
    )
    return (
        J.parse(payloads, document="text")
        .select(
            "activity_type",
            "activity_run_start",
            "payload",
            F.explode(J.members("document")),
        )
        .groupBy(
            "activity_type",
            "payload",
            F.col("key").alias("field"),
            J.type_of("value").alias("json_type"),
        )
        .agg(
            F.count("*").alias("attempts"),
            F.min("activity_run_start").alias("first_seen"),
            F.max("activity_run_start").alias("last_seen"),
        )
    )


def mask_secure_payloads(attempts: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Return each attempt with its input and output, masked where its definition marks them secure.

    This fails closed: if the activity's definition cannot be found or parsed, both are masked.
    """
    visibility_flags = (
        parse_activity_definitions(artifacts)
        .groupBy("pipeline_name", "activity_name")
        .agg(
            (F.count_if(J.boolean("activity", "$.policy.secureInput")) == 0).alias(
                "show_input"
            ),
            (F.count_if(J.boolean("activity", "$.policy.secureOutput")) == 0).alias(
                "show_output"
            ),
        )
    )

    def mask_payload(payload: str) -> Column:
        return (
            F.when(F.col(f"show_{payload}") | F.isnull(payload), F.col(payload))
            .otherwise(HIDDEN)
            .alias(payload)
        )

    flagged = join_summary(
        attempts, visibility_flags, ["pipeline_name", "activity_name"], "left"
    )
    return once(
        flagged,
        "pipeline_run_id",
        "activity_name",
        "status",
        mask_payload("input"),
        mask_payload("output"),
    )


def find_nested_run_roots(attempts: DataFrame) -> DataFrame:
    """Return the parent run, root run and nesting depth of each run that was started by another run.

    If several runs report the same child run, the one with the smallest id is its parent. Root and depth are null
    where the parent chain contains a cycle.
    """
    parents = (
        J.parse(attempts.filter("activity_type = 'ExecutePipeline'"), report="output")
        .select(J.string("report", "$.pipelineRunId").alias("node"), "pipeline_run_id")
        .filter("node != ''")
        .groupBy("node")
        .agg(F.min("pipeline_run_id").alias("parent"))
    )
    return find_roots(parents).toDF("run_id", "parent_run_id", "root_run_id", "depth")


def _filter_linked_service_attempts(attempts: DataFrame) -> DataFrame:
    service_attempts = attempts.filter(
        "linked_service_name != '' AND activity_run_start IS NOT NULL"
    )
    return service_attempts.withColumn("day", utc_day("activity_run_start"))
