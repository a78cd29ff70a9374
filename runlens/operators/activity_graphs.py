"""Activity dependency graphs of workflows, and the run analyses built on them.

A definition is a single row, so its graph is small regardless of the number of runs. Data collected per run is
first aggregated to one value per defined activity, and so is bounded by the size of that row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions import small_graphs
from runlens.functions import strict_json as J
from runlens.functions.columns import (
    with_columns_evaluated_once,
    coalesce_array,
    null_if_non_positive,
    total,
)
from runlens.operators.attempts import once
from runlens.operators.definitions import (
    deduplicate_artifacts,
    parse_workflow_definitions,
)
from runlens.vocabulary import FAILED, SKIPPED, SUCCEEDED

RUN_KEY = ("pipeline_run_id", "pipeline_name")


def compute_activity_levels(artifacts: DataFrame) -> DataFrame:
    """Compute each activity's topological ``level`` and the number of its dependencies that are undefined.

    Level 0 can start immediately, and every other activity is one level above its highest predecessor. The level is
    null for an activity that can never start because of a cycle.
    """
    return _explode_activities(_build_activity_graphs(artifacts)).selectExpr(
        "pipeline_name",
        "activity_name",
        "level",
        "bigint(size(depends_on) - size(inputs)) AS unknown_dependencies",
    )


def compute_critical_paths(attempts: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Compute each run's total activity duration (``total_ms``) and critical path duration (``critical_ms``).

    An activity's duration is the sum over its attempts. Runs whose definition is unparseable, empty or cyclic are
    excluded.
    """
    dags = _build_activity_graphs(artifacts).filter(
        "size(nodes) > 0 AND forall(nodes.level, level -> level IS NOT NULL)"
    )
    positions = _explode_activities(dags).select(
        "pipeline_name", "activity_name", "position"
    )

    is_defined = F.isnotnull("position")
    runs = (
        once(attempts, *RUN_KEY, "activity_name", "duration_ms")
        .join(positions, ["pipeline_name", "activity_name"], "left")
        .groupBy(*RUN_KEY, "position")
        .agg(
            total(F.when(is_defined, null_if_non_positive("duration_ms"))).alias(
                "value"
            )
        )
        .groupBy(*RUN_KEY)
        .agg(
            F.sum("value").alias("total_ms"),
            F.sort_array(
                F.collect_list(F.when(is_defined, F.struct("position", "value")))
            ).alias("times"),
        )
        .join(dags.select("pipeline_name", "nodes.inputs"), "pipeline_name")
    )
    weighted = with_columns_evaluated_once(
        runs, weights=small_graphs.to_dense_array(F.col("times"))
    )
    critical_path_ms = small_graphs.longest_path_weight(
        F.col("inputs"), F.col("weights")
    )
    return weighted.select(*RUN_KEY, "total_ms", critical_path_ms.alias("critical_ms"))


def find_skip_causes(attempts: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Find the nearest upstream failure for each skipped activity in a run, traversing only skipped activities.

    An activity has failed if an attempt failed and none succeeded. Cause and ``hops`` are null if no failure is found.
    """
    status = F.col("status")
    outcomes = (
        attempts.groupBy(*RUN_KEY, "activity_name")
        .agg(
            F.bool_and(status == SKIPPED).alias("skipped"),
            (F.bool_or(status == FAILED) & ~F.bool_or(status == SUCCEEDED)).alias(
                "failed"
            ),
        )
        .filter("skipped OR failed")
    )
    # An activity referenced as a dependency can be a cause even if it has no entry in the definition.
    referenced_activities = (
        _build_activity_graphs(artifacts)
        .selectExpr(
            "pipeline_name",
            "array_union(nodes.name, flatten(nodes.depends_on)) AS name",
            "nodes.depends_on",
        )
        .select("pipeline_name", F.inline(F.arrays_zip("name", "depends_on")))
        .selectExpr(
            "pipeline_name",
            "name AS activity_name",
            "coalesce(depends_on, array()) AS depends_on",
        )
    )
    # Each activity that the definition does not reference forms its own graph, which keeps collect_list bounded.
    unmatched_key = F.expr("if(depends_on IS NULL, activity_name, NULL)")
    node = F.expr("struct(activity_name AS name, depends_on, failed AS is_source)")
    runs = (
        outcomes.join(referenced_activities, ["pipeline_name", "activity_name"], "left")
        .groupBy(*RUN_KEY, unmatched_key.alias("stray"))
        .agg(F.collect_list(node).alias("nodes"))
        .filter("array_contains(nodes.is_source, false)")
    )
    return (
        runs.withColumn("causes", small_graphs.find_nearest_sources(F.col("nodes")))
        .select(*RUN_KEY, F.inline(F.arrays_zip("nodes", "causes")))
        .filter("NOT nodes.is_source")
        .selectExpr(
            *RUN_KEY,
            "nodes.name AS activity_name",
            "causes.source AS cause_activity",
            "causes.step AS hops",
        )
    )


def build_restart_plans(
    runs: DataFrame, attempts: DataFrame, artifacts: DataFrame
) -> DataFrame:
    """Assign a restart ``action`` to every defined activity of each failed run that no rerun has superseded.

    An activity that failed and never succeeded must ``restart``, and its dependents are ``downstream``. Of the
    others, one that succeeded can ``reuse`` its result, which saves its duration, and the rest have
    ``no_result``. A run without defined activities yields a single ``no_definition`` row.
    """
    status = F.col("status")
    failed_runs = runs.filter(
        (status == FAILED) & F.expr("is_latest IS NOT FALSE")
    ).select("run_id", "pipeline_name")
    graphs = _build_activity_graphs(deduplicate_artifacts(artifacts))

    finished_attempts = attempts.filter(status.isin(FAILED, SUCCEEDED)).drop(
        "pipeline_name"
    )
    failed_run_attempts = finished_attempts.withColumnRenamed(
        "pipeline_run_id", "run_id"
    ).join(failed_runs, "run_id")
    activity_result = F.struct(
        F.bool_or(status == SUCCEEDED).alias("succeeded"),
        total(F.when(status == SUCCEEDED, null_if_non_positive("duration_ms"))).alias(
            "duration_ms"
        ),
    )
    run_results = (
        once(
            failed_run_attempts,
            *failed_runs.columns,
            "activity_name",
            "status",
            "duration_ms",
        )
        .join(_explode_activities(graphs), ["pipeline_name", "activity_name"])
        .groupBy("run_id", "pipeline_name", "position")
        .agg(activity_result.alias("value"))
        .groupBy("run_id", "pipeline_name")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "value"))).alias("results")
        )
    )
    flagged_nodes_sql = "zip_with(nodes, result, (n, r) -> struct(n.name, n.depends_on, NOT r.succeeded AS is_source))"
    with_causes = with_columns_evaluated_once(
        failed_runs.join(run_results, ["run_id", "pipeline_name"], "left").join(
            graphs, "pipeline_name", "left"
        ),
        names=F.col("nodes.name"),
        result=coalesce_array(small_graphs.to_dense_array(F.col("results"))),
        cause=small_graphs.find_nearest_sources(F.expr(flagged_nodes_sql)),
    )
    action_sql = """CASE WHEN names IS NULL THEN 'no_definition'
                     WHEN cause.step = 0 THEN 'restart'
                     WHEN cause.step > 0 THEN 'downstream'
                     WHEN result.succeeded THEN 'reuse'
                     ELSE 'no_result' END"""
    return with_causes.select(
        *failed_runs.columns, F.inline_outer(F.arrays_zip("names", "result", "cause"))
    ).selectExpr(
        *failed_runs.columns,
        "names AS activity_name",
        f"{action_sql} AS action",
        "if(action = 'reuse', result.duration_ms, 0) AS saved_ms",
    )


def _build_activity_graphs(artifacts: DataFrame) -> DataFrame:
    """Return one row per workflow, with its distinct activities as ``nodes``."""

    def build_node(activity: Column) -> Column:
        deps = F.transform(
            J.get_array_elements(activity, "$.dependsOn"),
            lambda dep: J.string(dep, "$.activity"),
        )
        return F.struct(
            J.string(activity, "$.name").alias("name"),
            F.array_compact(deps).alias("depends_on"),
        )

    nodes = small_graphs.assign_topological_levels(
        F.transform(J.get_array_elements("definition", "$.activities"), build_node)
    )
    return with_columns_evaluated_once(
        parse_workflow_definitions(artifacts), nodes=nodes
    ).select("pipeline_name", "nodes")


def _explode_activities(graphs: DataFrame) -> DataFrame:
    nodes = graphs.select(
        "pipeline_name", F.posexplode("nodes").alias("position", "node")
    )
    return nodes.select("pipeline_name", "position", "node.*").withColumnRenamed(
        "name", "activity_name"
    )
