"""Split oversized blocks whose members are similar but below the threshold, such as texts from one template.

Comparing all slices of such a block is quadratic in its size, so it is split into sub-blocks that preserve every match.

1. Shingles that occur in exactly the same members form one *feature*, weighted by its number of shingles.
2. Shingles unique to a member count as differences against every other member. Its *budget* is the allowed number of
   differences minus these. Members that have used more than half of their allowance cannot match each other.
3. Features are divided into units of w shingles, and the units are hashed into buckets. A matching pair differs in at
   most budget / w units, so it agrees exactly on at least one of the first budget / w + 1 buckets.
4. Each distinct (bucket, contents) pair defines a sub-block. Sub-blocks that are still oversized are split again on
   their remaining features.

A split is only applied if it significantly reduces the number of tile rows. The matches are the same either way.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.frames import materialize_lookup
from runlens.llm.jaccard.shingles import SimilaritySettings
from runlens.llm.jaccard.tiles import plan_tiles
from runlens.plans.joins import join_summary
from runlens.plans.materialize import Stages

# Up to this many slices, comparing them pairwise is cheaper than counting their shingles.
_SPLIT_THRESHOLD_SLICES = 8
# Maximum ratio of tile rows after a split to tile rows before it. This also keeps the split depth logarithmic.
_MAX_SPLIT_COST_RATIO = 0.75
_CANDIDATE_UNITS = [1, 2, 3, 4, 5, 6, 8, 12, 16, 32]


def plan_with_splits(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilaritySettings,
    slice_shingles: int,
    stages: Stages,
) -> DataFrame:
    """Split oversized blocks and return rows of ``block, doc_id, n_shingles, node`` with their block's tile plan."""
    members = members.withColumn("party", F.col("node"))
    is_oversized = F.col("outer") > _SPLIT_THRESHOLD_SLICES
    plans, max_slices = stages.save_and_measure(
        plan_tiles(members, slice_shingles), F.max("outer")
    )
    planned_members = join_summary(members, plans, "block")
    finalized = []
    if max_slices <= _SPLIT_THRESHOLD_SLICES:
        return planned_members

    sets = stages.save(
        _sets(
            texts.join(planned_members.filter(is_oversized), "doc_id", "left_semi"),
            similarity,
        )
    )
    while max_slices > _SPLIT_THRESHOLD_SLICES:
        sub_blocks = stages.save(
            _parts(planned_members.filter(is_oversized), sets, similarity, stages)
        )
        candidate_plans = stages.save(
            plan_tiles(sub_blocks, slice_shingles, by=("origin", "block"))
        )
        split_costs = candidate_plans.groupBy(F.col("origin").alias("block")).agg(
            F.sum("tile_rows").alias("once_split")
        )
        skip_split = ~is_oversized | (
            F.col("once_split") > _MAX_SPLIT_COST_RATIO * F.col("tile_rows")
        )
        unsplit_blocks = materialize_lookup(
            stages,
            plans.join(split_costs, "block", "left").filter(skip_split).select("block"),
        )
        finalized.append(planned_members.join(unsplit_blocks, "block", "left_semi"))
        accepted_plans = candidate_plans.join(
            unsplit_blocks.toDF("origin"), "origin", "left_anti"
        ).drop("origin")
        plans, max_slices = stages.save_and_measure(accepted_plans, F.max("outer"))
        planned_members = join_summary(sub_blocks.drop("origin"), plans, "block")
    return reduce(DataFrame.unionByName, finalized, planned_members)


def _sets(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return ``doc_id, set_id, shingles, n_shingles`` for each text. A document id may have multiple texts."""

    @F.arrow_udf("array<long>")
    def hash_shingles(batch: pa.Array) -> pa.Array:
        return pa.array(
            [similarity.shingles(text.as_py()).view(np.int64) for text in batch],
            pa.list_(pa.int64()),
        )

    sets = texts.select(
        "doc_id",
        F.xxhash64("doc_id", "text").alias("set_id"),
        hash_shingles("text").alias("shingles"),
    )
    return sets.withColumn("n_shingles", F.size("shingles").cast("long"))


def _parts(
    crowded: DataFrame, sets: DataFrame, similarity: SimilaritySettings, stages: Stages
) -> DataFrame:
    """Assign members to sub-blocks, with the sub-block id as ``block`` and the parent block id as ``origin``."""
    members = crowded.select("block", "doc_id", "node").distinct().join(sets, "doc_id")
    member_shingles = members.select(
        "block", "set_id", F.explode("shingles").alias("shingle")
    )
    features = stages.save(_group_shingles_by_signature(member_shingles))
    member_budgets = stages.save(
        _with_difference_budgets(members.drop("shingles"), features, similarity)
    )
    unit_options = _enumerate_unit_options(features, member_budgets)
    best_units = materialize_lookup(stages, _select_best_units(unit_options))

    feature_units = unit_options.join(best_units, ["block", "unit"]).withColumn(
        "place", F.expr("explode(sequence(1, places))")
    )
    bucket_id = F.expr(
        "pmod(pmod(xxhash64(block, shingle), groups) + place, groups)"
    ).alias("group")
    bucketed_shingles = member_shingles.join(
        materialize_lookup(stages, feature_units.select("block", "shingle", bucket_id)),
        ["block", "shingle"],
    )
    bucket_hashes = bucketed_shingles.groupBy("block", "set_id", "group").agg(
        F.bit_xor("shingle").alias("content")
    )

    # A block with no discriminating feature has no unit size, so all its members share one empty bucket.
    prefix_buckets = F.expr("explode(sequence(0, coalesce(budget DIV unit, 0)))")
    member_buckets = member_budgets.join(best_units, "block", "left").withColumn(
        "group", prefix_buckets
    )
    return member_buckets.join(
        bucket_hashes, ["block", "set_id", "group"], "left"
    ).selectExpr(
        "block AS origin",
        "xxhash64(block, group, content) AS block",
        "doc_id",
        "n_shingles",
        "node",
        "party",
    )


def _group_shingles_by_signature(member_shingles: DataFrame) -> DataFrame:
    """Group shingles that occur in the same sets into features, each represented by one ``shingle``.

    If a feature occurs in only one set, its ``signature`` is that set's id.
    """
    shingle_stats = member_shingles.groupBy("block", "shingle").agg(
        F.count("*").alias("holders"), F.bit_xor("set_id").alias("signature")
    )
    return shingle_stats.groupBy("block", "holders", "signature").agg(
        F.count("*").alias("weight"), F.min("shingle").alias("shingle")
    )


def _with_difference_budgets(
    members: DataFrame, features: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Add each member's remaining difference ``budget`` and drop members that can no longer match.

    Members that have used more than half of their allowed differences get a null ``party``.
    """
    block_stats = members.groupBy("block").agg(
        F.count("*").alias("size"), F.max("n_shingles").alias("largest")
    )
    unique_counts = features.filter("holders = 1").selectExpr(
        "block", "signature AS set_id", "weight AS spent"
    )
    percent = similarity.percent
    n_unique = F.zeroifnull("spent")
    max_differences = F.least(
        F.expr(f"n_shingles * {100 - percent} DIV {percent}"),
        F.expr(f"(n_shingles + largest) * {100 - percent} DIV {100 + percent}"),
    )
    return (
        join_summary(members, block_stats, "block")
        .join(unique_counts, ["block", "set_id"], "left")
        .withColumns(
            {
                "budget": max_differences - n_unique,
                "party": F.when(2 * n_unique <= max_differences, F.col("node")),
            }
        )
        .filter("budget >= 0")
    )


def _enumerate_unit_options(
    features: DataFrame, member_budgets: DataFrame
) -> DataFrame:
    """Pair each discriminating feature with each candidate ``unit`` size that fits it.

    ``groups`` is the block's bucket count, and ``places`` is the number of buckets the feature occupies.
    """
    block_stats = member_budgets.groupBy("block").agg(
        F.max("size").alias("size"), F.max("budget").alias("budget")
    )
    return (
        join_summary(features.filter("holders > 1"), block_stats, "block")
        .filter("holders < size")
        .withColumn("unit", F.explode(F.lit(_CANDIDATE_UNITS)))
        .withColumn("groups", F.expr("budget DIV unit + 1"))
        .withColumn("places", F.expr("least(weight DIV unit, groups)"))
        .filter("places > 0")
    )


def _select_best_units(unit_options: DataFrame) -> DataFrame:
    """Select the unit size for each block that best trades off bucket selectivity against member replication."""
    frequency = F.col("holders") / F.col("size")
    information = F.sum(
        -F.log1p(-2 * frequency * (1 - frequency)) * F.col("places") / F.col("groups")
    )
    unit_scores = unit_options.groupBy("block", "unit", "groups").agg(
        information.alias("information")
    )
    return unit_scores.groupBy("block").agg(
        F.expr("max_by(unit, struct(information / ln(groups + 1), unit)) AS unit")
    )
