"""Summarize the state and usage of triggers, pools and runtimes."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions import strict_json as J
from runlens.functions.columns import translate
from runlens.functions.times import in_time_range
from runlens.operators.attempts import once
from runlens.operators.definitions import parse_definitions, deduplicate_artifacts
from runlens.operators.metrics import DEFAULT_DAYS
from runlens.operators.resources import with_state
from runlens.vocabulary import (
    ARTIFACT_KEY,
    FAILED,
    LINKED_SERVICES,
    NOTEBOOKS,
    RESOURCE_KINDS,
    RUNTIMES,
    SPARK_POOLS,
    SQL_POOLS,
    TRIGGERS,
)

KINDS = (TRIGGERS, *RESOURCE_KINDS)

_COUNT_COLUMNS = ("recent_uses", "recent_failures")
# Artifact kinds that link an attempt to a resource, mapped to (resource kind, JSON path of the resource name).
_RESOURCE_REFERENCES = {
    LINKED_SERVICES: (RUNTIMES, "$.connectVia.referenceName"),
    NOTEBOOKS: (SPARK_POOLS, "$.bigDataPool.referenceName"),
}


def build_overview(
    resources: DataFrame,
    artifacts: DataFrame,
    firings: DataFrame,
    attempts: DataFrame,
    as_of: datetime,
    days: float = DEFAULT_DAYS,
    kind: str | None = None,
) -> DataFrame:
    """Return the ``state`` and usage of each trigger, pool and runtime that is stored (``is_stored``) or was used.

    A firing counts toward its trigger, and an attempt toward its linked service's runtime and its notebook's pool.
    ``recent_uses`` and ``recent_failures`` count from ``days`` before ``as_of`` onward, while ``last_used_at`` covers
    all history. SQL pool usage is not recorded, so those counts are null. If ``kind`` is given, only the usage
    sources relevant to that kind are read.
    """
    if kind is not None and kind not in KINDS:
        raise ValueError(f"kind must be one of {', '.join(KINDS)}, not {kind!r}")
    since = as_of - timedelta(days=days)
    usage = _aggregate_trigger_usage(firings, since)
    if kind not in (TRIGGERS, SQL_POOLS):
        usage = usage.unionByName(_aggregate_resource_usage(attempts, artifacts, since))
    kind_filter = F.col("kind") == kind if kind else F.lit(True)
    overview = (
        _get_stored_states(resources, artifacts)
        .filter(kind_filter)
        .join(usage.filter(kind_filter), ARTIFACT_KEY, "full")
    )
    count_exprs = (
        F.when(F.col("kind") != SQL_POOLS, F.zeroifnull(col_name)).alias(col_name)
        for col_name in _COUNT_COLUMNS
    )
    return overview.select(
        *ARTIFACT_KEY,
        F.isnotnull("is_stored").alias("is_stored"),
        "state",
        *count_exprs,
        "last_used_at",
    )


def _get_stored_states(resources: DataFrame, artifacts: DataFrame) -> DataFrame:
    columns = (*ARTIFACT_KEY, "id", "properties")
    is_trigger = F.col("kind") == TRIGGERS
    stored = deduplicate_artifacts(
        resources.select(*columns).union(artifacts.filter(is_trigger).select(*columns))
    )
    state = F.when(is_trigger, J.string("definition", "$.runtimeState")).otherwise(
        F.col("state")
    )
    return with_state(stored).select(
        *ARTIFACT_KEY, F.lit(True).alias("is_stored"), state.alias("state")
    )


def _aggregate_trigger_usage(firings: DataFrame, since: datetime) -> DataFrame:
    distinct_firings = firings.select(
        "trigger_run_id", "trigger_name", "status", "trigger_run_timestamp"
    ).distinct()
    by_trigger = distinct_firings.groupBy(
        F.lit(TRIGGERS).alias("kind"), F.col("trigger_name").alias("name")
    )
    return by_trigger.agg(*_usage_aggregates("trigger_run_timestamp", since))


def _aggregate_resource_usage(
    attempts: DataFrame, artifacts: DataFrame, since: datetime
) -> DataFrame:
    """Compute usage in one scan of attempts, aggregating by linked service and notebook before the catalog join."""
    with_notebook_input = attempts.withColumn(
        "input", F.when(F.col("activity_type") == "Notebook", F.col("input"))
    )
    notebook = J.string("given", "$.notebook").alias("notebook")
    names_by_kind = F.create_map(
        F.lit(LINKED_SERVICES), "linked_service_name", F.lit(NOTEBOOKS), "notebook"
    )
    artifact_usage = (
        once(
            J.parse(with_notebook_input, given="input"),
            "linked_service_name",
            notebook,
            "status",
            "activity_run_start",
        )
        .select(
            F.explode(names_by_kind).alias(*ARTIFACT_KEY),
            "status",
            "activity_run_start",
        )
        .groupBy(*ARTIFACT_KEY)
        .agg(*_usage_aggregates("activity_run_start", since))
    )
    targets = {
        kind: F.struct(
            F.lit(target_kind).alias("kind"), J.string("definition", path).alias("name")
        )
        for kind, (target_kind, path) in _RESOURCE_REFERENCES.items()
    }
    resource = translate(F.col("kind"), targets).alias("to")
    resource_lookup = parse_definitions(artifacts, *_RESOURCE_REFERENCES).select(
        *ARTIFACT_KEY, "id", resource
    )
    return (
        artifact_usage.join(
            deduplicate_artifacts(resource_lookup).filter("to.name IS NOT NULL"),
            ARTIFACT_KEY,
        )
        .groupBy("to.kind", "to.name")
        .agg(
            *(F.sum(col_name).alias(col_name) for col_name in _COUNT_COLUMNS),
            F.max("last_used_at").alias("last_used_at"),
        )
    )


def _usage_aggregates(timestamp_col: str, since: datetime) -> list[Column]:
    is_recent = in_time_range(timestamp_col, since)
    return [
        F.count_if(is_recent).alias("recent_uses"),
        F.count_if(is_recent & (F.col("status") == FAILED)).alias("recent_failures"),
        F.max(timestamp_col).alias("last_used_at"),
    ]
