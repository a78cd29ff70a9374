"""Similarity join, connected components and near-duplicate removal.

All operators read ``doc_id`` (an integer) and ``text``, and handle edge cases the same way. Rows with a null id, null
text or no words never match. Rows with the same id count as one document, which matches anything that any of its texts
matches. Shingles are compared by their 64-bit hashes. Texts are never truncated, other input columns cannot collide
with the operators' internal columns, and empty input produces an empty result.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.frames import materialize_lookup
from runlens.llm.jaccard.blocks import assign_blocks
from runlens.llm.jaccard.components import find_component_roots
from runlens.llm.jaccard.shingles import SimilaritySettings
from runlens.llm.jaccard.splitting import plan_with_splits
from runlens.llm.jaccard.tiles import (
    SLICE_SHINGLES,
    assign_tiles,
    search_tiles,
    compute_slice_id,
)
from runlens.plans.materialize import Stages

# Anchor documents are replicated to every slice of a large block and make up roughly this fraction of one slice.
_ANCHOR_FRACTION = 1 / 16


@dataclass(frozen=True)
class JoinResult:
    """All matches in a corpus, without enumerating the pairs among identical shingle sets."""

    # left_id < right_id, jaccard: matching pairs of representatives of distinct sets.
    links: DataFrame
    # doc_id, representative: maps each duplicate document to the smallest id with the same shingle set.
    copies: DataFrame


def similarity_join(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    slice_shingles: int = SLICE_SHINGLES,
) -> JoinResult:
    """Find all pairs of documents that meet the similarity threshold.

    A cluster of n distinct near-duplicates has up to n^2 / 2 pairs; ``find_connected_components`` avoids listing them.
    """
    stages = Stages(docs.sparkSession, "jaccard")
    blocking = assign_blocks(docs, similarity, stages, slice_shingles)
    members = blocking.members.selectExpr(
        "block", "doc_id", "n_shingles", "doc_id AS node"
    )
    tile_assignments = assign_tiles(
        plan_with_splits(members, blocking.texts, similarity, slice_shingles, stages)
    )
    edges = search_tiles(tile_assignments, blocking.texts, similarity, spanning=False)
    pairs = edges.groupBy(
        F.col("parent").alias("left_id"), F.col("node").alias("right_id")
    )
    return JoinResult(
        pairs.agg(F.max(F.col("shared") / F.col("combined")).alias("jaccard")),
        blocking.copies,
    )


def find_connected_components(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    slice_shingles: int = SLICE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for each row, identifying each component by its smallest id.

    The first pass searches each slice independently. In multi-slice blocks, a few anchor documents are replicated to
    every slice, which connects large clusters at linear cost. A second pass compares documents that are still in
    different components, so no match is missed. Unmatched documents use their own id as ``component_id``.
    """
    stages = Stages(docs.sparkSession, "jaccard")
    blocking = assign_blocks(docs, similarity, stages, slice_shingles)

    def merge_components(
        tile_assignments: DataFrame, known_edges: DataFrame
    ) -> DataFrame:
        new_edges = search_tiles(
            tile_assignments, blocking.texts, similarity, spanning=True
        )
        return find_component_roots(
            new_edges.select("node", "parent").unionByName(known_edges), stages
        )

    roots = merge_components(
        _build_intra_slice_tiles(blocking.members),
        blocking.copies.toDF("node", "parent"),
    )
    large_block_members = blocking.members.filter("slices > 1")
    if not large_block_members.isEmpty():
        members = stages.save(_with_roots(large_block_members, roots))
        planned_members = plan_with_splits(
            members, blocking.texts, similarity, slice_shingles, stages
        )
        roots = merge_components(assign_tiles(planned_members), roots)
    sizes_with_roots = blocking.sizes.join(
        roots.toDF("doc_id", "root"), "doc_id", "left"
    )
    return sizes_with_roots.select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the row with the smallest id in each component, breaking ties by text. All columns are preserved."""
    stages = Stages(docs.sparkSession, "duplicates")
    id_counts = (
        find_connected_components(docs, similarity)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "component_id")
        .count()
    )
    duplicate_ids = materialize_lookup(
        stages, id_counts.filter("doc_id != component_id OR count > 1")
    )
    duplicate_root_rows = docs.join(
        duplicate_ids.filter("doc_id = component_id").select("doc_id"),
        "doc_id",
        "left_semi",
    )
    deduplicated_roots = (
        duplicate_root_rows.groupBy("doc_id")
        .agg(F.min_by(F.struct("*"), F.struct("text")).alias("row"))
        .select("row.*")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    ).unionByName(deduplicated_roots)


def _build_intra_slice_tiles(members: DataFrame) -> DataFrame:
    n_slices = F.col("slices")
    is_anchor = (
        F.pmod(F.xxhash64("block", "doc_id"), F.ceil(n_slices / _ANCHOR_FRACTION)) == 0
    )
    slice_ids = F.when(is_anchor, F.sequence(F.lit(0), n_slices - 1)).otherwise(
        F.array(compute_slice_id(n_slices))
    )
    assignments = members.withColumn("first", F.explode(slice_ids))
    return assignments.selectExpr(
        "block",
        "first",
        "first AS second",
        "doc_id",
        "doc_id AS node",
        "true AS indexed",
    )


def _with_roots(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Set each member's ``node`` to the smallest id it is known to be connected to."""
    joined = members.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    return joined.select(
        "block", "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("node")
    )
