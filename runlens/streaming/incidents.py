"""Streaming job that sessionizes failed activity attempts into incidents per linked service.

Spark's session windows close once the watermark passes and cannot count distinct runs, but a failure that arrives days
late must still extend an incident or merge two. Failures are therefore stored by day, and each batch regroups only the
affected time ranges for each service and day.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runlens.functions.times import utc_day
from runlens.operators.failures import (
    INCIDENT_GAP,
    get_connection_failures,
    group_into_incidents,
)
from runlens.plans.joins import join_summary
from runlens.plans.materialize import cached
from runlens.sources.store import Table
from runlens.sources.updates import append_new_rows, collect_distinct_days
from runlens.streaming.feeds import for_each_batch
from runlens.streaming.keyed_table import KeyedTable

_SERVICE_COLUMN = "linked_service_name"


def start_incidents(
    activity_runs: DataFrame,
    output: str,
    every: str | None = None,
    gap: timedelta = INCIDENT_GAP,
) -> StreamingQuery:
    """Start a query that groups each linked service's failures into incidents, split by gaps longer than ``gap``."""
    spark = activity_runs.sparkSession
    key = [_SERVICE_COLUMN, "first_failure"]
    failures_table = Table(spark, f"{output}/failures", "day")
    incidents_table = KeyedTable(
        spark,
        f"{output}/incidents",
        key,
        ["batch_id", "NOT withdrawn"],
        "withdrawn",
        "last_day",
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with (
            cached(
                get_connection_failures(batch).withColumn("day", utc_day("failed_at"))
            ) as new_failures,
            cached(
                _find_extendable_incidents(incidents_table, new_failures, gap)
                if incidents_table.exists
                else group_into_incidents(new_failures.limit(0))
            ) as affected_incidents,
        ):
            append_new_rows(failures_table, new_failures, ["activity_run_id"])
            regrouped = group_into_incidents(
                _get_failures_in_affected_ranges(
                    failures_table, new_failures, affected_incidents
                ),
                gap,
            )
            # Tombstone each affected incident. A regrouped incident with the same start overrides the tombstone.
            rows = regrouped.selectExpr("*", "false AS withdrawn").union(
                affected_incidents.selectExpr("*", "true")
            )
            incidents_table.upsert(
                rows.withColumns(
                    {
                        "batch_id": F.expr(f"{batch_id}L"),
                        "last_day": utc_day("last_failure"),
                    }
                )
            )
        failures_table.expire()

    return for_each_batch(activity_runs, process_batch, output, every)


def read_incidents(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per incident, including those that are still open."""
    return Table(spark, f"{output}/incidents").read().drop("batch_id", "last_day")


def _find_extendable_incidents(
    incidents_table: KeyedTable, new_failures: DataFrame, gap: timedelta
) -> DataFrame:
    """Find the incidents that the new failures could extend.

    Incidents only grow, so a superseded row never covers a wider time range than the current one.
    """
    search_spans = _merge_spans_by_day(
        new_failures.select(
            _SERVICE_COLUMN, F.col("failed_at") - gap, F.col("failed_at") + gap
        )
    )
    earliest_day = min(collect_distinct_days(search_spans), default=date.max)
    stored_incidents = incidents_table.read_stored(
        partitions={day for day in incidents_table.days() if day >= earliest_day}
    )
    incident_days = stored_incidents.withColumn(
        "day", _explode_days("first_failure", "last_failure")
    )
    overlapping = join_summary(
        incident_days, search_spans, [_SERVICE_COLUMN, "day"]
    ).filter("last_failure >= since AND first_failure <= until")
    return incidents_table.current_rows.of(
        overlapping.select(*stored_incidents.columns)
    ).drop("batch_id", "last_day")


def _get_failures_in_affected_ranges(
    failures_table: Table, new_failures: DataFrame, affected_incidents: DataFrame
) -> DataFrame:
    """Return each service's stored failures within the time ranges covered by new failures and affected incidents."""
    failure_spans = new_failures.select(
        _SERVICE_COLUMN, "failed_at", F.col("failed_at").alias("until")
    )
    spans = _merge_spans_by_day(
        failure_spans.union(
            affected_incidents.select(_SERVICE_COLUMN, "first_failure", "last_failure")
        )
    )
    stored_failures = failures_table.read_stored(
        partitions=collect_distinct_days(spans)
    )
    return (
        join_summary(stored_failures, spans, [_SERVICE_COLUMN, "day"])
        .filter("failed_at BETWEEN since AND until")
        .select(*stored_failures.columns)
    )


def _merge_spans_by_day(spans: DataFrame) -> DataFrame:
    """Merge (service, start, end) rows into one span per service and ``day``, covering all that overlap that day."""
    daily_spans = spans.toDF(_SERVICE_COLUMN, "since", "until").withColumn(
        "day", _explode_days("since", "until")
    )
    return daily_spans.groupBy(_SERVICE_COLUMN, "day").agg(
        F.min("since").alias("since"), F.max("until").alias("until")
    )


def _explode_days(start_col: str, end_col: str) -> Column:
    return F.explode(F.sequence(utc_day(start_col), utc_day(end_col)))
