"""Streaming views of runs, built from a stream of polled snapshots.

Each ``start_`` function stores its tables and checkpoint under ``output``, and each ``read_`` function returns the
current result. With a trigger interval ``every`` (such as "1 minute"), a query runs until stopped; without one, it
processes the available data and terminates.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runlens.functions import health
from runlens.functions.times import to_micros, utc_hour
from runlens.operators.attempts import failed, once
from runlens.operators.run_state import STATUS_RANK, recency_order
from runlens.operators.runs import active
from runlens.plans.latest import deduplicate_rows, latest
from runlens.plans.materialize import cached
from runlens.sources.store import Table
from runlens.streaming.changes import (
    limit_arrow_batch_size,
    stream_run_changes,
    start_health_aggregation,
)
from runlens.streaming.feeds import start_parquet_sink, for_each_batch
from runlens.streaming.keyed_table import KeyedTable
from runlens.vocabulary import ACTIVE_STATUSES, FAILED


def start_run_state(
    run_snapshots: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each run's latest poll into the ``run_states`` table."""
    order_by = ["last_updated", STATUS_RANK, "poll_id"]
    states_table = KeyedTable(
        run_snapshots.sparkSession, f"{output}/run_states", ["run_id"], order_by
    )
    polls = run_snapshots.withColumn(
        "is_active", F.col("status").isin(*ACTIVE_STATUSES)
    )
    return for_each_batch(
        polls, lambda batch, _: states_table.upsert(batch), output, every
    )


def read_run_state(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest poll for each run, with an ``is_active`` flag."""
    return Table(spark, f"{output}/run_states").read()


def start_failure_alerts(
    run_snapshots: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append one alert per run as soon as any poll reports it as failed. Alerts are never updated or retracted."""
    # Unlike dropDuplicates, an aggregation combines a hot key's polls before the shuffle. It re-emits a row whenever
    # its run is polled again, so only rows seen in a single micro-batch are new.
    new_alerts = (
        run_snapshots.filter(F.col("status") == FAILED)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("run_id")
        .agg(
            F.min(
                F.struct("poll_id", "pipeline_name", "last_updated", "message")
            ).alias("poll"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .select("run_id", "poll.*")
    )
    alerts_table = KeyedTable(
        run_snapshots.sparkSession, f"{output}/alerts", ["run_id"], ["poll_id"]
    )
    return for_each_batch(
        new_alerts, lambda batch, _: alerts_table.upsert(batch), output, every
    )


def read_failure_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Return every alert raised so far, with the poll that triggered it."""
    return Table(spark, f"{output}/alerts").read()


def start_run_changes(
    run_snapshots: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append each change to a run's latest poll, with its before and after states, to the ``changes`` directory."""
    with limit_arrow_batch_size(run_snapshots.sparkSession):
        return start_parquet_sink(
            stream_run_changes(run_snapshots), "changes", output, every
        )


def read_run_changes(spark: SparkSession, output: str) -> DataFrame:
    """Return the change log. Each run's changes form an unbroken sequence from no state to its latest state."""
    return spark.read.parquet(f"{output}/changes")


def start_hourly_metrics(
    run_snapshots: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the five health metrics per hour of ``last_updated``, counting each run once by its latest poll.

    An updated run is retracted from its previous hour and added to its new one. No other run is read.
    """
    timestamped_polls = run_snapshots.filter("last_updated IS NOT NULL")
    return start_health_aggregation(
        timestamped_polls,
        {"hour_start": utc_hour("last_updated")},
        "hours",
        output,
        every,
    )


def read_hourly_metrics(spark: SparkSession, output: str) -> DataFrame:
    """Return the five health metrics for each hour that has runs."""
    return (
        Table(spark, f"{output}/hours").read().select("hour_start", *health.measures())
    )


def start_status_counts(
    run_snapshots: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain run counts per workflow and status, reassigning a run as soon as a newer poll for it arrives."""
    group_columns = {name: F.col(name) for name in ("pipeline_name", "status")}
    return start_health_aggregation(
        run_snapshots, group_columns, "statuses", output, every
    )


def read_status_counts(spark: SparkSession, output: str) -> DataFrame:
    """Return the number of ``runs`` for each workflow and status with at least one run."""
    return (
        Table(spark, f"{output}/statuses")
        .read()
        .selectExpr("pipeline_name", "status", "total_runs AS runs")
    )


def start_stalled_runs(
    run_snapshots: DataFrame,
    output: str,
    every: str | None = None,
    patience: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Flag active runs as stalled when their last update lags the stream's clock by more than ``patience``.

    The clock is the latest arrival time across all polls, so a run can be flagged without being polled again.
    """
    # Finished runs stay in the streaming state so that a late, out-of-order poll cannot mark them active again.
    state = F.struct("pipeline_name", "status", "last_updated", "poll_id")
    polled_runs = run_snapshots.groupBy("run_id").agg(
        F.max_by(state, F.struct(*recency_order("poll_id"))).alias("state"),
        F.max(F.unix_micros("received_at")).alias("last_arrival"),
    )
    active_runs = Table(run_snapshots.sparkSession, f"{output}/active_runs")

    def process_batch(batch: DataFrame, _: int) -> None:
        candidates = batch.select("run_id", "state.*", "last_arrival")
        if active_runs.exists:
            candidates = active_runs.read().drop("is_stalled").unionByName(candidates)
        with cached(
            latest(candidates, ["run_id"], recency_order("poll_id", "last_arrival"))
        ) as latest_states:
            [clock] = latest_states.agg(
                F.greatest(
                    F.max("last_arrival"), F.lit(active_runs.version.notes.get("clock"))
                )
            ).first()
            idle_micros = F.lit(clock) - F.unix_micros("last_updated")
            active_runs.replace(
                active(latest_states).withColumn(
                    "is_stalled", idle_micros > to_micros(patience)
                ),
                clock=clock,
            )
        active_runs.expire()

    return for_each_batch(polled_runs, process_batch, output, every)


def read_stalled_runs(spark: SparkSession, output: str) -> DataFrame:
    """Return the runs currently flagged as stalled."""
    active_runs = Table(spark, f"{output}/active_runs").read()
    return active_runs.filter("is_stalled").select(
        "run_id", "pipeline_name", "status", "last_updated"
    )


def start_failed_attempts(
    run_snapshots: DataFrame,
    activity_runs: DataFrame,
    output: str,
    every: str | None = None,
    spread: int = 16,
) -> StreamingQuery:
    """Append each failed attempt of a run that any poll reports as failed, regardless of which arrives first.

    The join key is salted into ``spread`` buckets so that a run with many attempts does not skew a single task. The
    value is part of the checkpointed state and must not change across restarts.
    """
    failed_runs = deduplicate_rows(
        run_snapshots.filter(F.col("status") == FAILED).select("run_id")
    )
    columns = (
        "run_id",
        "pipeline_name",
        "activity_name",
        "linked_service_name",
        "activity_run_start",
        "error_code",
    )
    failed_attempts = once(
        failed(activity_runs).withColumnRenamed("pipeline_run_id", "run_id"), *columns
    )
    matches = failed_attempts.withColumn(
        "salt", F.pmod(F.hash("activity_run_id"), F.lit(spread))
    ).join(
        failed_runs.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(spread - 1)))
        ),
        ["run_id", "salt"],
    )
    return start_parquet_sink(
        matches.select("activity_run_id", *columns), "matches", output, every
    )


def read_failed_attempts(spark: SparkSession, output: str) -> DataFrame:
    """Return the failed attempts matched to failed runs so far."""
    return spark.read.parquet(f"{output}/matches")
