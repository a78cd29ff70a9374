"""Search blocks for matches in tiles of bounded size.

A block that is too large for one task is partitioned into slices. A tile compares one slice with itself or another.
Tile assignments are rows of ``block, first, second, doc_id, node, indexed``. The tile's R-tree is built from the
indexed rows and probed with the others. In a single-slice tile, every row is also a probe.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from runlens.llm.jaccard.rtree import CountTree, count_vector
from runlens.llm.jaccard.shingles import SimilaritySettings

SLICE_SHINGLES = 500_000

# Fixed per-document cost, in shingles, so that slices of very short documents are also bounded in size.
_DOCUMENT_OVERHEAD = 2000
_LINK_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "parent": pa.int64(),
        "shared": pa.int64(),
        "combined": pa.int64(),
    }
)


def compute_slice_count(
    n_docs: Column, n_shingles: Column, slice_shingles: int
) -> Column:
    """Return the number of slices needed for the given document count and total shingle count."""
    return F.least(
        F.ceil((n_shingles + n_docs * _DOCUMENT_OVERHEAD) / slice_shingles), n_docs
    )


def compute_slice_id(n_slices: Column) -> Column:
    """Return each row's slice id by hash partitioning on ``doc_id``."""
    return F.pmod(F.xxhash64("doc_id"), n_slices)


def plan_tiles(
    members: DataFrame, slice_shingles: int, by: Sequence[str] = ("block",)
) -> DataFrame:
    """Choose the cheapest slicing plan for each block, given that members of the same ``party`` need no comparison.

    The largest party, ``main``, gets ``inner`` slices that are only compared with the ``outer`` slices holding all
    other members. If that is no cheaper, ``inner`` is 0 and all members go in outer slices. ``tile_rows`` is the total
    number of rows the plan assigns to tiles. Blocks with only one party are omitted.
    """
    party_stats = members.groupBy(*by, "party").agg(
        F.count("*").alias("size"), F.sum("n_shingles").alias("shingles")
    )
    block_stats = party_stats.groupBy(*by).agg(
        F.max(F.struct("size", "shingles", "party")).alias("largest"),
        F.sum("size").alias("size"),
        F.sum("shingles").alias("shingles"),
    )
    n_docs = F.col("size")
    n_shingles = F.col("shingles")
    n_other_docs = F.expr("size - largest.size")

    def build_plan(n_inner: Column, n_outer: Column) -> Column:
        return F.struct(
            (n_docs * n_outer + n_other_docs * n_inner).alias("tile_rows"),
            n_inner.alias("inner"),
            n_outer.alias("outer"),
        )

    all_pairs_plan = build_plan(
        F.lit(0).cast("long"), compute_slice_count(n_docs, n_shingles, slice_shingles)
    )
    separate_main_plan = build_plan(
        compute_slice_count(
            F.col("largest.size"), F.col("largest.shingles"), slice_shingles
        ),
        compute_slice_count(
            n_other_docs, n_shingles - F.col("largest.shingles"), slice_shingles
        ),
    )
    best_plans = block_stats.where(n_other_docs > 0).withColumn(
        "plan", F.least(all_pairs_plan, separate_main_plan)
    )
    return best_plans.select(*by, F.col("largest.party").alias("main"), "plan.*")


def assign_tiles(planned_members: DataFrame) -> DataFrame:
    """Assign members to tiles according to their block's plan. Outer slices are numbered first."""
    n_inner = F.col("inner")
    n_outer = F.col("outer")
    is_inner = F.expr("inner > 0 AND party <=> main")
    member_slices = planned_members.withColumn(
        "slice",
        F.when(is_inner, n_outer + compute_slice_id(n_inner)).otherwise(
            compute_slice_id(n_outer)
        ),
    )
    n_paired_slices = F.when(is_inner, n_outer).otherwise(n_outer + n_inner)
    slice_pairs = member_slices.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_paired_slices - 1))
    )
    return slice_pairs.selectExpr(
        "block",
        "least(slice, partner) AS first",
        "greatest(slice, partner) AS second",
        "doc_id",
        "node",
        "slice >= partner AS indexed",
    )


def search_tiles(
    placed: DataFrame, texts: DataFrame, similarity: SimilaritySettings, spanning: bool
) -> DataFrame:
    """Return verified matches as edges of ``node, parent, shared, combined``, with the smaller node as the parent.

    With ``spanning``, already connected pairs are skipped and each node gets one edge, to the smallest node reachable
    within the tile. The intersection and union sizes (``shared``, ``combined``) are then null, and a cluster of n
    near-duplicates produces O(n) rows instead of O(n^2).
    """

    def search_tile(rows: pa.Table) -> pa.Table:
        tile = _Tile(rows, similarity)
        edges = tile.spanning_links() if spanning else tile.all_links()
        return pa.Table.from_pylist(
            [dict(zip(_LINK_SCHEMA.names, edge, strict=False)) for edge in edges],
            _LINK_SCHEMA,
        )

    tiles = placed.join(texts, "doc_id").groupBy("block", "first", "second")
    return tiles.applyInArrow(search_tile, from_arrow_schema(_LINK_SCHEMA))


class _Tile:
    def __init__(self, rows: pa.Table, similarity: SimilaritySettings):
        self._similarity = similarity
        self._sets = [similarity.shingles(text.as_py()) for text in rows["text"]]
        self._nodes = rows["node"].to_numpy()
        self._one_slice = rows["first"][0] == rows["second"][0]
        has_shingles = np.array([len(shingles) > 0 for shingles in self._sets])
        is_indexed = rows["indexed"].to_numpy()
        self._indexed = np.flatnonzero(has_shingles & is_indexed)
        self._probes = (
            self._indexed
            if self._one_slice
            else np.flatnonzero(has_shingles & ~is_indexed)
        )

    def all_links(self) -> Iterator[tuple[int, ...]]:
        for probe, candidates in self._candidates():
            for candidate in candidates[self._nodes[candidates] != self._nodes[probe]]:
                if self._similarity.is_met(*(sizes := self._overlap(probe, candidate))):
                    yield *sorted(
                        self._nodes[[probe, candidate]].tolist(), reverse=True
                    ), *sizes

    def spanning_links(self) -> set[tuple[int, int]]:
        roots = self._nodes.copy()
        for probe, candidates in self._candidates():
            while len(candidates := candidates[roots[candidates] != roots[probe]]):
                candidate = candidates[0]
                candidates = candidates[1:]
                if self._similarity.is_met(*self._overlap(probe, candidate)):
                    roots[roots == max(roots[probe], roots[candidate])] = min(
                        roots[probe], roots[candidate]
                    )
        return {
            (node, root)
            for node, root in zip(self._nodes.tolist(), roots.tolist(), strict=True)
            if node != root
        }

    def _candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each probe row's index with the indices of its candidate matches from the R-tree."""
        if not len(self._indexed) or not len(self._probes):
            return
        # With about two buckets per shingle, few differences cancel out, so the bound is close to the true overlap.
        dimensions = max(16, 2 * sum(map(len, self._sets)) // len(self._sets))
        points = np.stack(
            [count_vector(shingles, dimensions) for shingles in self._sets]
        )
        tree = CountTree(points[self._indexed])
        for probe in self._probes:
            candidates = self._indexed[tree.search(points[probe], self._similarity)]
            yield probe, (
                candidates[candidates < probe] if self._one_slice else candidates
            )

    def _overlap(self, probe: int, candidate: int) -> tuple[int, int]:
        left = self._sets[probe]
        right = self._sets[candidate]
        intersection_size = int(
            np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
        )
        return intersection_size, len(left) + len(right) - intersection_size
