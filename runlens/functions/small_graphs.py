"""Algorithms for graphs that fit in a single row, such as the activities of one workflow definition.

Each graph is processed within its row, so deep graphs need no shuffles or extra jobs, and the cost scales with the
number of nodes and edges. Spark arrays are immutable, which makes a traversal written as column expressions
quadratic, so the two traversals here run as Arrow UDFs.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

_NODE_TYPE = pa.struct(
    {
        "name": pa.string(),
        "depends_on": pa.list_(pa.string()),
        "inputs": pa.list_(pa.int32()),
        "level": pa.int64(),
    }
)
_NEAREST_SOURCE_TYPE = pa.struct({"step": pa.int64(), "source": pa.string()})
_PAGE_BITS = 6


def assign_topological_levels(entries: Column) -> Column:
    """Merge an array of ``name, depends_on`` entries into one node per name, ordered by level and name.

    Each node also gets ``inputs``, the zero-based indices of its known dependencies, and ``level``, the number of
    edges on the longest path to it. Nodes on or downstream of a cycle have a null level and sort last.
    Entries with a null name are dropped.
    """
    return _apply_graph_udf(_level, _NODE_TYPE, entries)


def find_nearest_sources(nodes: Column) -> Column:
    """Find the nearest upstream ``source`` and its hop count (``step``) for each ``name, depends_on, is_source`` node.

    Nodes that no source reaches get null. Ties are broken by the smallest source name.
    """
    return _apply_graph_udf(_multi_source_bfs, _NEAREST_SOURCE_TYPE, nodes)


def longest_path_weight(inputs: Column, weights: Column) -> Column:
    """Return the maximum path weight, given each node's ``inputs`` and weight. Nodes must be in topological order.

    Appending to an array copies it, so the path weights are accumulated in small pages.
    """
    page_size = 1 << _PAGE_BITS

    def append_page(pages: Column, page_offset: Column) -> Column:
        def append_node(page: Column, input_indices: Column) -> Column:
            def get_path_weight(index: Column) -> Column:
                return F.coalesce(F.get(pages, F.shiftright(index, _PAGE_BITS)), page)[
                    index % page_size
                ]

            upstream_weight = F.array_max(F.transform(input_indices, get_path_weight))
            node_weight = F.get(weights, page_offset + F.size(page))
            return F.concat(
                page, F.array(F.zeroifnull(upstream_weight) + F.zeroifnull(node_weight))
            )

        path_weights = F.aggregate(
            F.slice(inputs, page_offset + 1, page_size),
            F.array().cast("array<bigint>"),
            append_node,
        )
        return F.concat(pages, F.array(path_weights))

    page_offsets = F.sequence(F.lit(0), F.size(inputs), F.lit(page_size))
    return F.array_max(
        F.flatten(
            F.aggregate(
                page_offsets, F.array().cast("array<array<bigint>>"), append_page
            )
        )
    )


def to_dense_array(entries: Column) -> Column:
    """Convert ``position, value`` entries with strictly increasing positions to an array with nulls in the gaps.

    The array gives constant-time access to a node's value, whereas Spark map lookups are linear scans.
    """

    def pad_entry(entry: Column, index: Column) -> Column:
        gap = entry["position"] - F.zeroifnull(
            F.get(entries, index - 1)["position"] + 1
        )
        return F.concat(F.array_repeat(F.lit(None), gap), F.array(entry["value"]))

    return F.flatten(F.transform(entries, pad_entry))


def _apply_graph_udf(
    graph_fn: Callable[[list[dict]], list], element_type: pa.DataType, nodes: Column
) -> Column:
    def process_batch(graphs: pa.Array) -> pa.Array:
        return pa.array(
            [graph and graph_fn(graph) for graph in graphs.to_pylist()],
            pa.list_(element_type),
        )

    return F.arrow_udf(process_batch, from_arrow_type(pa.list_(element_type)))(nodes)


def _level(entries: list[dict]) -> list[tuple]:
    """Assign topological levels with Kahn's algorithm, processing each node after all of its inputs."""
    declared_deps: dict[str, dict] = {}
    for entry in entries:
        declared_deps.setdefault(entry["name"], {}).update(
            dict.fromkeys(entry["depends_on"])
        )
    declared_deps.pop(None, None)
    inputs = {
        name: [dep for dep in deps if dep in declared_deps]
        for name, deps in declared_deps.items()
    }
    dependents = {name: [] for name in inputs}
    for name, deps in inputs.items():
        for dep in deps:
            dependents[dep].append(name)

    in_degree = {name: len(deps) for name, deps in inputs.items()}
    ready = [name for name, count in in_degree.items() if not count]
    levels = {}
    while ready:
        name = ready.pop()
        levels[name] = max((levels[dep] + 1 for dep in inputs[name]), default=0)
        for dependent in dependents[name]:
            in_degree[dependent] -= 1
            if not in_degree[dependent]:
                ready.append(dependent)

    sorted_names = sorted(
        inputs, key=lambda name: (levels.get(name, len(inputs)), name)
    )
    index_by_name = {name: index for index, name in enumerate(sorted_names)}
    return [
        (
            name,
            list(declared_deps[name]),
            [index_by_name[dep] for dep in inputs[name]],
            levels.get(name),
        )
        for name in sorted_names
    ]


def _multi_source_bfs(nodes: list[dict]) -> list[tuple | None]:
    """Run a multi-source breadth-first search. Sources are enqueued in name order so the smallest name wins ties."""
    dependents: dict[str, list[int]] = {}
    for index, node in enumerate(nodes):
        for dep in node["depends_on"] or ():
            dependents.setdefault(dep, []).append(index)

    nearest_sources = [
        (0, node["name"]) if node["is_source"] and node["name"] is not None else None
        for node in nodes
    ]
    queue = sorted(
        (index for index, nearest in enumerate(nearest_sources) if nearest),
        key=nearest_sources.__getitem__,
    )
    for index in queue:
        distance, source = nearest_sources[index]
        for dependent in dependents.pop(nodes[index]["name"], ()):
            if nearest_sources[dependent] is None:
                nearest_sources[dependent] = (distance + 1, source)
                queue.append(dependent)
    return nearest_sources
