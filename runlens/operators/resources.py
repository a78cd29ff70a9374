"""Report on Spark pools, SQL pools, integration runtimes and overall workspace status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions import strict_json as J
from runlens.functions.columns import translate
from runlens.operators.definitions import parse_definitions
from runlens.vocabulary import RESOURCE_KINDS, RUNTIMES, SPARK_POOLS, SQL_POOLS

# JSON path of the state field for each resource kind.
STATE_PATHS = {
    SPARK_POOLS: "$.provisioningState",
    SQL_POOLS: "$.status",
    RUNTIMES: "$.state",
}
# States in which a runtime is available.
RUNTIME_UP_STATES = ("Online", "Started")


def with_state(resources: DataFrame, *kinds: str) -> DataFrame:
    """Return resources of the given kinds (all by default) with their parsed ``definition`` and ``state``."""
    state_exprs = {
        kind: J.string("definition", path) for kind, path in STATE_PATHS.items()
    }
    return parse_definitions(resources, *kinds).withColumn(
        "state", translate(F.col("kind"), state_exprs)
    )


def build_inventory(
    resources: DataFrame, kind: str | None = None, name: str | None = None
) -> DataFrame:
    """List pools and runtimes with typed state and size columns, optionally filtered by kind, or by kind and name."""
    if kind is not None and kind not in RESOURCE_KINDS:
        raise ValueError(
            f"kind must be one of {', '.join(RESOURCE_KINDS)}, not {kind!r}"
        )
    if name is not None:
        if kind is None:
            raise ValueError(
                "a name is unique only within a kind, so give the kind as well"
            )
        resources = resources.filter(F.col("name") == name)
    filtered_resources = with_state(resources, *([kind] if kind else RESOURCE_KINDS))
    return J.parse(filtered_resources, parsed_sku="sku").select(
        "kind",
        "name",
        "location",
        "state",
        J.string("definition", "$.type").alias("runtime_type"),
        J.string("definition", "$.nodeSize").alias("node_size"),
        J.integer("definition", "$.nodeCount").alias("node_count"),
        J.integer("definition", "$.autoScale.maxNodeCount").alias("max_node_count"),
        J.integer("definition", "$.maxSizeBytes").alias("max_size_bytes"),
        J.string("parsed_sku", "$.name").alias("sku_name"),
    )


def find_unavailable_runtimes(resources: DataFrame) -> DataFrame:
    """Return the ``kind`` and ``name`` of integration runtimes that are down or in an unknown state."""
    is_down = F.isnull("state") | ~F.col("state").isin(*RUNTIME_UP_STATES)
    return with_state(resources, RUNTIMES).filter(is_down).select("kind", "name")


def summarize_workspace_status(
    runs: DataFrame, firings: DataFrame, resources: DataFrame
) -> DataFrame:
    """Count runs, trigger firings and resources of each kind by state."""
    states = (
        runs.selectExpr("'pipelineRuns' AS entity", "status AS state")
        .union(
            firings.select("trigger_run_id", "status")
            .distinct()
            .selectExpr("'triggerRuns'", "status")
        )
        .union(with_state(resources).select("kind", "state"))
    )
    return states.groupBy("entity", "state").agg(F.count("*").alias("item_count"))
