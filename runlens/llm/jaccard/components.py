"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.plans.joins import join_summary
from runlens.plans.materialize import Stages


def find_component_roots(edges: DataFrame, stages: Stages) -> DataFrame:
    """Reduce edges from ``node`` to a smaller ``parent`` to one edge per node, pointing to its component's minimum.

    The edge count never grows, long paths shrink geometrically, and adjacency lists are never collected.
    """
    edges = stages.save(edges.select("node", "parent"))
    while not _is_star_forest(edges):
        edges = stages.save(_link_to_min_parent(_compress_paths(edges)))
    return edges


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _compress_paths(edges: DataFrame) -> DataFrame:
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return join_summary(edges, grandparents, "parent", "left").select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    )


def _link_to_min_parent(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest parent, and attach its other parents to that parent."""
    joined = join_summary(edges, _get_min_parents(edges), "node")
    return joined.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether no node has multiple parent edges, or both a parent and a child."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node AS end, 1 AS up), struct(parent AS end, 0 AS up)))"
    )
    return (
        endpoints.groupBy("end")
        .agg(F.expr("max(up) = 1 AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .count()
        == 0
    )
