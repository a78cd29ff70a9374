"""Enrich runs with their origin and activity progress."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions import strict_json as J
from runlens.operators.attempts import once
from runlens.plans.joins import join_summary
from runlens.plans.latest import split_duplicate_candidates
from runlens.vocabulary import FAILED

_ORIGIN = """CASE WHEN firing IS NOT NULL THEN 'trigger'
                  WHEN parent_run_id IS NOT NULL THEN 'parent'
                  WHEN is_rerun THEN 'rerun'
                  ELSE 'unknown' END"""


def enrich_runs(runs: DataFrame, attempts: DataFrame, firings: DataFrame) -> DataFrame:
    """Add each run's ``origin``, trigger firing, parent run, attempt counts and last activity.

    The origin is, in order of precedence: ``trigger`` if a trigger fired the run, ``parent`` if another run executed
    it, ``rerun`` if another run in its group started earlier, or ``unknown``. With multiple firings or parents, the
    smallest ID is used. The last activity comes from the most recently started attempt, with ties broken by
    smallest ID. Each joined DataFrame is first reduced to one row per run, so ``runs`` is shuffled only once.
    """
    enriched = runs
    for run_attributes in (
        _get_first_firings(firings),
        _get_parent_runs(attempts),
        _find_reruns(runs),
        _aggregate_attempts(attempts),
    ):
        enriched = enriched.join(run_attributes, "run_id", "left")
    return enriched.select(
        *runs.columns,
        F.expr(_ORIGIN).alias("origin"),
        "firing.*",
        "parent_run_id",
        *(
            F.zeroifnull(col_name).alias(col_name)
            for col_name in ("attempts", "failed_attempts")
        ),
        F.col("last_attempt.activity_name").alias("last_activity_name"),
        F.col("last_attempt.status").alias("last_activity_status"),
    )


def _get_first_firings(firings: DataFrame) -> DataFrame:
    triggered_runs = firings.withColumn(
        "run_id", F.explode(F.map_values("triggered_pipelines"))
    )
    return triggered_runs.groupBy("run_id").agg(
        F.min(F.struct("trigger_run_id", "trigger_name")).alias("firing")
    )


def _get_parent_runs(attempts: DataFrame) -> DataFrame:
    pipeline_calls = J.parse(
        attempts.filter("activity_type = 'ExecutePipeline'"), report="output"
    )
    child_run_id = J.string("report", "$.pipelineRunId").alias("run_id")
    return pipeline_calls.groupBy(child_run_id).agg(
        F.min("pipeline_run_id").alias("parent_run_id")
    )


def _find_reruns(runs: DataFrame) -> DataFrame:
    runs_with_group = runs.filter("run_group_id != ''").select(
        "run_id", "run_group_id", "run_start"
    )
    start_bounds = runs_with_group.groupBy("run_group_id").agg(
        F.min("run_start").alias("first"), F.max("run_start").alias("last")
    )
    reruns = join_summary(
        runs_with_group, start_bounds.filter("first < last"), "run_group_id"
    ).filter("run_start > first")
    return reruns.selectExpr("run_id", "true AS is_rerun")


def _aggregate_attempts(attempts: DataFrame) -> DataFrame:
    """Aggregate attempts per run. Attempts with a unique ID skip the deduplication shuffle."""
    start_time = F.col("activity_run_start")
    newest_first = F.struct(
        F.isnull(start_time),
        -F.unix_micros(start_time),
        "activity_run_id",
        "activity_name",
        "status",
    )
    columns = (
        F.col("pipeline_run_id").alias("run_id"),
        "activity_name",
        "status",
        start_time,
    )
    duplicate_candidates, unique_attempts = split_duplicate_candidates(
        attempts, ["activity_run_id"]
    )
    return (
        once(duplicate_candidates, *columns)
        .unionByName(unique_attempts.select("activity_run_id", *columns))
        .groupBy("run_id")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(F.col("status") == FAILED).alias("failed_attempts"),
            F.min(newest_first).alias("last_attempt"),
        )
    )
