"""Query trigger firings, summarize their outcomes, and detect definition mismatches and schedule gaps."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions import strict_json as J
from runlens.functions.times import instant, parse_iso, in_time_range
from runlens.operators.catalog_changes import get_latest_changes
from runlens.operators.definitions import parse_definitions
from runlens.operators.run_query import Filter
from runlens.plans.ordered import before, running
from runlens.vocabulary import FAILED, SUCCEEDED, TRIGGERS


def find_firings(
    firings: DataFrame,
    filters: Sequence[Filter] = (),
    after: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Return distinct firings in ``[after, until)`` that pass all filters, with the number of runs each started."""
    filtered = firings.filter(in_time_range("trigger_run_timestamp", after, until))
    for firing_filter in filters:
        filtered = filtered.filter(firing_filter.condition())
    started_count = F.zeroifnull(F.array_size(F.map_keys("triggered_pipelines"))).cast(
        "bigint"
    )
    columns = [
        "trigger_run_id",
        "trigger_name",
        "trigger_type",
        "trigger_run_timestamp",
        "status",
        "message",
    ]
    return filtered.select(*columns, started_count.alias("started_count")).distinct()


def summarize_outcomes(firings: DataFrame, runs: DataFrame) -> DataFrame:
    """Count each trigger's total and failed firings, and the distinct runs it started by outcome."""
    firing_stats = (
        firings.select("trigger_run_id", "trigger_name", "status")
        .distinct()
        .groupBy("trigger_name")
        .agg(
            F.count("*").alias("firings"),
            F.count_if(F.col("status") == FAILED).alias("failed_firings"),
        )
    )
    run_stats = (
        firings.select(
            "trigger_name",
            F.explode(F.map_values("triggered_pipelines")).alias("run_id"),
        )
        .dropna(subset="run_id")
        .distinct()
        .join(runs.select("run_id", "status"), "run_id", "left")
        .groupBy("trigger_name")
        .agg(
            F.count("*").alias("started_runs"),
            F.count_if(F.col("status") == SUCCEEDED).alias("successful_runs"),
            F.count_if(F.col("status") == FAILED).alias("failed_runs"),
            F.count_if(F.isnull("status")).alias("unknown_runs"),
        )
    )
    return firing_stats.join(run_stats, "trigger_name", "left").fillna(0)


def find_state_mismatches(
    firings: DataFrame, artifacts: DataFrame, changes: DataFrame, since: datetime
) -> DataFrame:
    """Return triggers whose firings are inconsistent with their current definition, labelled by ``issue``.

    A trigger that fired can be flagged ``undefined`` or ``fired_while_off``; a started trigger with no firings is
    ``never_fired``. Only firings under the current definition count: those since the trigger's latest change or,
    if it has none, from ``since``, the time of the ``artifacts`` snapshot.
    """
    is_trigger = F.col("kind") == TRIGGERS
    snapshot = artifacts.filter(is_trigger).withColumn("is_delete", F.lit(False))
    current_state = get_latest_changes(
        changes.filter(is_trigger).unionByName(snapshot, allowMissingColumns=True)
    )
    firing_stats = (
        firings.join(
            current_state.selectExpr("name AS trigger_name", "changed_at"),
            "trigger_name",
            "left",
        )
        .filter(
            F.col("trigger_run_timestamp") >= F.coalesce("changed_at", instant(since))
        )
        .select("trigger_run_id", "trigger_name", "trigger_run_timestamp")
        .distinct()
        .groupBy("trigger_name")
        .agg(
            F.count("*").alias("firings"),
            F.max("trigger_run_timestamp").alias("last_fired_at"),
        )
    )
    definitions = parse_definitions(current_state.filter("NOT is_delete")).select(
        F.col("name").alias("trigger_name"),
        "kind",
        J.string("definition", "$.runtimeState").alias("runtime_state"),
    )
    issue = """CASE WHEN kind IS NULL THEN 'undefined'
                    WHEN firings > 0 AND runtime_state IN ('Stopped', 'Disabled') THEN 'fired_while_off'
                    WHEN firings = 0 AND runtime_state = 'Started' THEN 'never_fired' END"""
    return (
        firing_stats.join(definitions, "trigger_name", "full")
        .fillna({"firings": 0})
        .selectExpr(
            "trigger_name",
            f"{issue} AS issue",
            "runtime_state",
            "firings",
            "last_fired_at",
        )
        .dropna(subset="issue")
    )


def find_missed_windows(firings: DataFrame) -> DataFrame:
    """Return the gaps between the windows covered by each tumbling-window trigger's successful firings."""
    covered_windows = (
        firings.filter(
            (F.col("trigger_type") == "TumblingWindowTrigger")
            & (F.col("status") == SUCCEEDED)
        )
        .groupBy(
            "trigger_name",
            parse_iso(F.col("properties")["windowStart"]).alias("window_start"),
        )
        .agg(F.max(parse_iso(F.col("properties")["windowEnd"])).alias("window_end"))
        .filter("window_end > window_start")
    )
    return (
        running(
            covered_windows,
            ["trigger_name"],
            ["window_start"],
            covered_until=before(F.max, "window_end"),
        )
        .filter("window_start > covered_until")
        .selectExpr(
            "trigger_name", "covered_until AS gap_start", "window_start AS gap_end"
        )
    )
