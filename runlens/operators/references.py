"""Build the dependency graph between artifacts, and from artifacts to compute resources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions import strict_json as J
from runlens.operators.definitions import parse_definitions
from runlens.operators.resources import find_unavailable_runtimes
from runlens.plans.graphs import compute_longest_paths, find_nodes_reaching
from runlens.plans.joins import join_summary
from runlens.vocabulary import (
    ARTIFACT_KEY,
    DATASETS,
    LINKED_SERVICES,
    NOTEBOOKS,
    PIPELINES,
    RUNTIMES,
    SPARK_POOLS,
    SQL_POOLS,
)

# JSON paths of references in a definition, mapped to the target kind. "[]" matches every element of an array.
REFERENCE_PATHS = {
    ".activities[].pipeline.referenceName": PIPELINES,
    ".pipelines[].pipelineReference.referenceName": PIPELINES,
    ".activities[].notebook.referenceName": NOTEBOOKS,
    ".activities[].inputs[].referenceName": DATASETS,
    ".activities[].outputs[].referenceName": DATASETS,
    ".activities[].linkedServiceName.referenceName": LINKED_SERVICES,
    ".linkedServiceName.referenceName": LINKED_SERVICES,
    ".connectVia.referenceName": RUNTIMES,
    ".bigDataPool.referenceName": SPARK_POOLS,
    ".content.currentConnection.poolName": SQL_POOLS,
}
# Artifact kinds that can be referenced. Scripts and triggers cannot be, so they are never reported as unused.
REFERABLE_KINDS = (PIPELINES, NOTEBOOKS, DATASETS, LINKED_SERVICES)
_TARGET_KEY = ["target_kind", "target_name"]


def mentions(artifacts: DataFrame) -> DataFrame:
    """Return ``kind, name, target_kind, target_name`` for each occurrence of a reference in the catalog."""
    reference_arrays = [
        _extract_references(F.col("definition"), path, kind)
        for path, kind in REFERENCE_PATHS.items()
    ]
    return (
        parse_definitions(artifacts)
        .select(*ARTIFACT_KEY, F.inline(F.concat(*reference_arrays)))
        .dropna(subset="target_name")
    )


def references(artifacts: DataFrame, resources: DataFrame) -> DataFrame:
    """Count references per artifact and target, and flag whether the target exists (``resolved``)."""
    reference_counts = (
        mentions(artifacts)
        .groupBy(*ARTIFACT_KEY, *_TARGET_KEY)
        .agg(F.count("*").alias("mentions"))
    )
    existing_targets = (
        _select_target_keys(artifacts)
        .union(_select_target_keys(resources))
        .distinct()
        .withColumn("resolved", F.lit(True))
    )
    resolved = join_summary(reference_counts, existing_targets, _TARGET_KEY, "left")
    return resolved.selectExpr(
        *reference_counts.columns, "resolved IS NOT NULL AS resolved"
    )


def find_unused_artifacts(
    artifacts: DataFrame, runs: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Return cleanup candidates: artifacts neither referenced by another artifact nor used by any run or attempt."""
    referenced_targets = (
        mentions(artifacts)
        .filter("target_kind != kind OR target_name != name")
        .select(*_TARGET_KEY)
    )
    used_pipelines = runs.select(F.lit(PIPELINES), "pipeline_name")
    used_linked_services = attempts.select(
        F.lit(LINKED_SERVICES), "linked_service_name"
    )
    in_use = (
        referenced_targets.union(used_pipelines)
        .union(used_linked_services)
        .distinct()
        .toDF(*ARTIFACT_KEY)
    )
    candidates = artifacts.filter(F.col("kind").isin(*REFERABLE_KINDS)).select(
        *ARTIFACT_KEY, "id"
    )
    return candidates.join(in_use, ARTIFACT_KEY, "left_anti")


def compute_deployment_waves(artifacts: DataFrame) -> DataFrame:
    """Assign each artifact a deployment ``wave``: one more than the highest wave among its dependencies.

    The wave is null if the dependencies lead into a cycle, because no topological order exists.
    """
    referable_keys = _select_target_keys(
        artifacts.filter(F.col("kind").isin(*REFERABLE_KINDS))
    )
    dependencies = mentions(artifacts).join(referable_keys, _TARGET_KEY, "left_semi")
    depths = compute_longest_paths(_build_edges(dependencies)).selectExpr(
        "node.*", "length", "true AS has_references"
    )
    return artifacts.join(depths, ARTIFACT_KEY, "left").selectExpr(
        *ARTIFACT_KEY, "if(has_references, length, 0) AS wave"
    )


def compute_outage_blast_radius(
    artifacts: DataFrame, resources: DataFrame
) -> DataFrame:
    """Return all artifacts that depend on each unavailable runtime, with the shortest path length (``hops``)."""
    unavailable_runtimes = find_unavailable_runtimes(resources).selectExpr(
        "struct(kind, name) AS goal"
    )
    dependencies = mentions(artifacts).filter(
        F.col("target_kind").isin(*REFERABLE_KINDS, RUNTIMES)
    )
    affected = find_nodes_reaching(unavailable_runtimes, _build_edges(dependencies))
    return affected.selectExpr("goal.name AS runtime_name", "node.*", "hops")


def _extract_references(value: Column, path: str, kind: str) -> Column:
    prefix, array_marker, suffix = path.partition("[]")
    if array_marker:
        return F.flatten(
            F.transform(
                J.get_array_elements(value, f"${prefix}"),
                lambda item: _extract_references(item, suffix, kind),
            )
        )
    return F.array(
        F.struct(
            F.lit(kind).alias("target_kind"),
            J.string(value, f"${prefix}").alias("target_name"),
        )
    )


def _select_target_keys(df: DataFrame) -> DataFrame:
    return df.select(*ARTIFACT_KEY).toDF(*_TARGET_KEY)


def _build_edges(dependencies: DataFrame) -> DataFrame:
    return dependencies.selectExpr(
        "struct(kind, name) AS node",
        "struct(target_kind AS kind, target_name AS name) AS target",
    ).distinct()
