"""Distributed graph traversals, implemented as iterative joins for graphs too large for a single task.

Traversals have no depth limit and always terminate on cyclic input. All except the breadth-first search use pointer
jumping (path doubling), so a chain of n nodes needs about log2(n) iterations. Resolved nodes are not rewritten in
later iterations, and the resolved results are unioned once at the end.
"""

import itertools
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.plans.materialize import Stages

# Above this many visited nodes, it is cheaper to materialize the BFS candidates and prefilter the visited set by them.
_MANY_VISITED = 1_000_000


def find_roots(parents: DataFrame) -> DataFrame:
    """Find each node's root and depth from ``(node, parent)`` edges, with one edge per node.

    Returns ``node, parent, root, depth``; root and depth are null if the node's ancestor chain contains a cycle.
    """
    stages = Stages(parents.sparkSession, "roots")
    unrooted_count_expr = F.count_if(~F.col("rooted"))
    initial_paths = parents.selectExpr(
        "node", "parent", "parent AS ancestor", "1L AS depth", "false AS rooted"
    )
    paths, remaining = stages.save_and_measure(initial_paths, unrooted_count_expr)
    resolved_dfs, prev_remaining = [], None
    while remaining not in (0, prev_remaining):
        ancestor_paths = _union_all(*resolved_dfs, paths).selectExpr(
            "node AS ancestor", "struct(ancestor, depth, rooted) AS onward"
        )
        extended_paths = (
            paths.filter("NOT rooted")
            .join(ancestor_paths, "ancestor", "left")
            .selectExpr(
                "node",
                "parent",
                "coalesce(onward.ancestor, ancestor) AS ancestor",
                "depth + coalesce(onward.depth, 0) AS depth",
                "coalesce(onward.rooted, true) AS rooted",
            )
        )
        resolved_dfs = [*resolved_dfs, paths.filter("rooted")]
        prev_remaining = remaining
        paths, remaining = stages.save_and_measure(extended_paths, unrooted_count_expr)
    return _union_all(*resolved_dfs, paths).selectExpr(
        "node",
        "parent",
        "if(rooted, ancestor, NULL) AS root",
        "if(rooted, depth, NULL) AS depth",
    )


def walk_chains(links: DataFrame) -> DataFrame:
    """Traverse the chain from each start node, in a graph where every node has at most one successor.

    ``links`` has the columns ``node, successor, is_start, bound``. ``bound`` is an upper bound on the chain's node
    count and must be the same for every node in the chain. Start nodes must not share a chain. Returns ``node, step``
    for each visited node, with step 0 at the start node.
    """
    stages = Stages(links.sparkSession, "chains")
    # The state table holds jump pointers (node -> target, `stride` hops ahead) and visits (target reached at `step`).
    jump_pointers = links.filter("successor IS NOT NULL").selectExpr(
        "node", "successor AS target", "bound"
    )
    visits = links.filter("is_start").selectExpr(
        "node AS target", "0L AS step", "bound"
    )
    state = stages.save(jump_pointers.unionByName(visits, allowMissingColumns=True))
    stride, max_step = 1, 0
    # Invariant: all steps below the stride have been visited. If no chain reached stride - 1, all chains have ended.
    while max_step == stride - 1:
        next_hops = state.filter("node IS NOT NULL").selectExpr(
            "node AS target", "target AS onward"
        )
        extended_paths = (
            state.filter(f"coalesce(step, {stride}L) + {stride}L < bound")
            .join(next_hops, "target")
            .selectExpr(
                "node", "onward AS target", "bound", f"step + {stride}L AS step"
            )
        )
        state, max_step = stages.save_and_measure(
            state.filter("step IS NOT NULL").unionByName(extended_paths), F.max("step")
        )
        stride *= 2
    return (
        state.filter("step IS NOT NULL")
        .groupBy(F.col("target").alias("node"))
        .agg(F.min("step").alias("step"))
    )


def compute_longest_paths(edges: DataFrame) -> DataFrame:
    """Compute the longest path length, in edges, from each node with outgoing ``(node, target)`` edges.

    Returns ``node, length``; the length is null if the node is on a cycle or can reach one. In-degree is unlimited,
    but a node's outgoing edges must fit in one row.
    """
    stages = Stages(edges.sparkSession, "paths")
    open_count_expr = F.sum(F.size("open"))
    nodes, remaining = stages.save_and_measure(
        _aggregate_paths_by_node(edges.selectExpr("*", "1L AS length")), open_count_expr
    )
    resolved_dfs, prev_remaining = [], None
    while remaining not in (0, prev_remaining):
        resolved_dfs = [*resolved_dfs, nodes.filter("size(open) = 0")]
        prev_remaining = remaining
        nodes, remaining = stages.save_and_measure(
            _aggregate_paths_by_node(_extend_paths(nodes)), open_count_expr
        )
    return _union_all(*resolved_dfs, nodes).selectExpr(
        "node", "if(size(open) = 0, longest, NULL) AS length"
    )


def _aggregate_paths_by_node(paths: DataFrame) -> DataFrame:
    """Return each node's ``longest`` path length so far and its ``open`` paths, which still have a target to expand."""
    open_path = F.when(F.isnotnull("target"), F.struct("target", "length"))
    return paths.groupBy("node").agg(
        F.max("length").alias("longest"), F.collect_set(open_path).alias("open")
    )


def _extend_paths(nodes: DataFrame) -> DataFrame:
    """Extend each open path through its target, deferring targets with multiple open paths to avoid fan-out.

    A path that reaches a resolved node is closed immediately, because that node is excluded from the next iteration.
    """
    targets = nodes.selectExpr(
        "node AS target",
        "longest AS beyond",
        "size(open) AS ways",
        "get(open, 0) AS way",
    )
    paths = nodes.selectExpr("node", "longest", "inline(open)").join(
        targets, "target", "left"
    )
    # Path lengths on a cycle double every iteration and may overflow; they never appear in the final result.
    extended_paths = paths.selectExpr(
        "node",
        "greatest(longest, try_add(length, beyond)) AS longest",
        "if(ways > 1 OR way IS NULL, target, way.target) AS target",
        "if(ways > 1 OR way IS NULL, length, try_add(length, way.length)) AS length",
    )
    return extended_paths.join(targets, "target", "left").selectExpr(
        "node",
        """inline(array(
            struct(if(ways > 0, target, NULL) AS target, length),
            struct(NULL AS target, greatest(longest, try_add(length, beyond)) AS length)
        ))""",
    )


def find_nodes_reaching(goals: DataFrame, edges: DataFrame) -> DataFrame:
    """Run a breadth-first search over reversed ``(node, target)`` edges, from all goal nodes in parallel.

    ``goals`` has the column ``goal``. Returns ``goal, node, hops`` for every other node that can reach a goal, where
    ``hops`` is the shortest path length.
    """
    stages = Stages(edges.sparkSession, "search")
    join_keys = ["goal", "node"]
    edges = stages.save(edges)
    visited, visited_count = stages.accumulate(
        goals.distinct().selectExpr("goal", "goal AS node", "0L AS hops")
    )
    for level in itertools.count():
        frontier = visited.filter(F.col("hops") == level).selectExpr(
            "goal", "node AS target", "hops + 1 AS hops"
        )
        candidates = frontier.join(edges, "target").drop("target").distinct()
        visited_lookup = visited
        if visited_count > _MANY_VISITED:
            candidates = stages.save(candidates)
            visited_lookup = visited.join(candidates, join_keys, "left_semi")
        visited, added_count = stages.accumulate(
            candidates.join(visited_lookup, join_keys, "left_anti")
        )
        visited_count += added_count
        if not added_count:
            return visited.filter("hops > 0")


def _union_all(*parts: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)
