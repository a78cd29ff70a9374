"""Assign documents to blocks so that every matching pair shares at least one block.

Two matching sets differ in at most d shingles. When hashed into d + k buckets, they therefore agree exactly on at
least k buckets and, by prefix filtering, on k of their d + k largest. A *blocking key* hashes one bucket's contents.

1. Drop documents that share fewer than k keys with the rest of the corpus, as they cannot match. This removes most.
2. Deduplicate identical sets, keeping one representative of each.
3. Ignore each representative's k - 1 most frequent keys, which cover boilerplate. A matching pair still shares a key.
4. Map each key to a block. Keys found in the same documents map to the same block, so few documents are replicated.
5. Filter blocks that are too large for one task again, using individual shingles as keys. This costs more but is far
   more selective, and removes documents that only quote the same passage, no matter how many there are.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from runlens.llm.frames import materialize_lookup
from runlens.llm.jaccard.shingles import SimilaritySettings, hash_bucket, mix64
from runlens.llm.jaccard.tiles import SLICE_SHINGLES, compute_slice_count
from runlens.plans.joins import join_summary
from runlens.plans.materialize import Stages

_BLOCKING_KEYS_TYPE = pa.struct({"needed": pa.int32(), "keys": pa.list_(pa.int64())})
_SUMMARY_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "scales": pa.list_(_BLOCKING_KEYS_TYPE),
    }
)


@dataclass(frozen=True)
class BlockingResult:
    """Block assignments and the supporting data needed to search them for matches."""

    # doc_id, n_shingles: one row per input row.
    sizes: DataFrame
    # doc_id, representative: documents with the same shingle set as a document with a smaller id.
    copies: DataFrame
    # block, doc_id, n_shingles, slices: the representatives in each block of two or more, with its slice count.
    members: DataFrame
    # doc_id, text: the texts of those representatives.
    texts: DataFrame


def assign_blocks(
    docs: DataFrame,
    similarity: SimilaritySettings,
    stages: Stages,
    slice_shingles: int = SLICE_SHINGLES,
) -> BlockingResult:
    """Assign rows of ``doc_id, text`` to blocks. Text is only shuffled for documents that may have a match."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))

    @F.arrow_udf(from_arrow_schema(pa.schema(_SUMMARY_TYPE)))
    def summarise_texts(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                _summarise_shingles(similarity.shingles(text.as_py()), similarity)
                for text in batch
            ],
            _SUMMARY_TYPE,
        )

    summaries = stages.save(
        texts.select("doc_id", summarise_texts("text").alias("summary")).select(
            "doc_id", "summary.*"
        )
    )
    valid_summaries = summaries.where("doc_id IS NOT NULL AND n_shingles > 0")
    candidates = valid_summaries.join(
        materialize_lookup(stages, _filter_by_shared_keys(valid_summaries)),
        "doc_id",
        "left_semi",
    )
    representatives = stages.save(
        candidates.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            F.min("n_shingles").alias("n_shingles"),
            F.first("scales").alias("scales"),
        )
    )
    with_representatives = candidates.join(
        representatives.select("digest", F.col("doc_id").alias("representative")),
        "digest",
    )

    members, max_slices = stages.save_and_measure(
        _with_block_sizes(_build_block_members(representatives), slice_shingles),
        F.max("slices"),
    )
    member_ids = materialize_lookup(stages, members.select("doc_id").distinct())
    texts = stages.save(texts.join(member_ids, "doc_id", "left_semi").distinct())
    if max_slices > 1:
        members = stages.save(
            _with_block_sizes(
                stages.save(_prune_large_blocks(members, texts, similarity)),
                slice_shingles,
            )
        )
    return BlockingResult(
        sizes=summaries.select("doc_id", "n_shingles"),
        copies=stages.save(
            with_representatives.where("doc_id != representative").select(
                "doc_id", "representative"
            )
        ),
        members=members,
        texts=texts,
    )


def generate_blocking_keys(
    shingles: np.ndarray, similarity: SimilaritySettings
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield k (the minimum number of shared keys) and the largest buckets' keys for each scale a match can occur at.

    Both sets in a pair must use the same buckets, so the bucket count depends only on the smaller set's scale, which
    is the bit length of its size.
    """
    size = len(shingles)
    for scale in range(
        max(similarity.smallest_partner(size).bit_length(), 1), size.bit_length() + 1
    ):
        max_size = 2**scale - 1
        min_shared_keys = 1 + similarity.most_differences(max_size) // 5
        n_buckets = similarity.most_differences(max_size) + min_shared_keys
        bucket_ids = hash_bucket(shingles, n_buckets)
        keys = mix64(np.arange(n_buckets, dtype=np.uint64) + np.uint64(scale << 40))
        np.add.at(keys, bucket_ids, shingles)
        buckets_by_size = np.argsort(
            -np.bincount(bucket_ids, minlength=n_buckets), kind="stable"
        )
        yield min_shared_keys, keys[
            buckets_by_size[
                : similarity.most_differences(min(size, max_size)) + min_shared_keys
            ]
        ].view(np.int64)


def _summarise_shingles(shingles: np.ndarray, similarity: SimilaritySettings) -> dict:
    scales = [
        {"needed": min_shared_keys, "keys": keys}
        for min_shared_keys, keys in generate_blocking_keys(shingles, similarity)
    ]
    return {
        "n_shingles": len(shingles),
        "digest": xxhash.xxh3_128_digest(shingles.tobytes()),
        "scales": scales,
    }


def _filter_by_shared_keys(summaries: DataFrame) -> DataFrame:
    """Return the ids of documents that share enough keys with other documents to possibly match.

    For a key that occurs once, the aggregation also yields its document, so no join is needed. Partial aggregation
    reduces hot keys before the shuffle.
    """
    scales = summaries.select("doc_id", F.inline("scales"))
    unique_key_deductions = (
        scales.select("doc_id", F.explode("keys").alias("key"))
        .groupBy("key")
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .where("holders = 1")
        .select("doc_id", F.lit(-1).alias("shared"))
    )
    key_counts = scales.select("doc_id", F.size("keys").alias("shared"), "needed")
    counts_by_doc = key_counts.unionByName(
        unique_key_deductions, allowMissingColumns=True
    ).groupBy("doc_id")
    return (
        counts_by_doc.agg((F.sum("shared") >= F.min("needed")).alias("enough"))
        .where("enough")
        .select("doc_id")
    )


def _build_block_members(representatives: DataFrame) -> DataFrame:
    """Assign representatives to blocks by their least frequent shared keys.

    A pair is matched at the smaller set's scale, so a key is only used if some document has it at its own scale.
    """
    doc_keys = representatives.select(
        "doc_id",
        "n_shingles",
        F.posexplode(F.reverse("scales")).alias("below_own", "scale"),
    )
    doc_keys = doc_keys.select(
        "doc_id",
        "n_shingles",
        "below_own",
        "scale.needed",
        F.explode("scale.keys").alias("key"),
    )
    key_stats = doc_keys.groupBy("key").agg(
        F.count("*").alias("holders"),
        F.min("doc_id").alias("first_holder"),
        F.min("below_own").alias("nearest"),
    )
    keys_by_frequency = F.sort_array(
        F.collect_list(F.struct("holders", "key", "first_holder"))
    )
    routes = (
        join_summary(doc_keys, key_stats.where("holders > 1 AND nearest = 0"), "key")
        .groupBy("doc_id", "n_shingles", "below_own", "needed")
        .agg(keys_by_frequency["first_holder"].alias("routes"))
        .where("size(routes) >= needed")
        .selectExpr(
            "doc_id",
            "n_shingles",
            "array_distinct(slice(routes, 1, size(routes) - needed + 1)) AS routes",
        )
        .select(
            "doc_id",
            "n_shingles",
            F.array_min("routes").alias("lowest"),
            F.explode("routes").alias("route"),
        )
    )
    # Any block assignment that depends only on the key is correct. One step of label propagation puts a cluster of
    # near-duplicates in one block and, unlike a transitive closure, cannot chain unrelated clusters together.
    route_blocks = routes.groupBy("route").agg(F.min("lowest").alias("block"))
    return (
        join_summary(routes, route_blocks, "route")
        .groupBy("block", "doc_id")
        .agg(F.max("n_shingles").alias("n_shingles"))
    )


def _with_block_sizes(members: DataFrame, slice_shingles: int) -> DataFrame:
    n_slices = compute_slice_count(F.count("*"), F.sum("n_shingles"), slice_shingles)
    block_stats = members.groupBy("block").agg(
        F.count("*").alias("size"), n_slices.alias("slices")
    )
    return join_summary(members, block_stats.where("size > 1").drop("size"), "block")


def _prune_large_blocks(
    members: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Drop members of multi-slice blocks that share too few shingles with all other such members combined."""

    @F.arrow_udf("array<struct<needed:int,keys:array<long>>>")
    def build_shingle_keys(batch: pa.Array) -> pa.Array:
        shingle_sets = (
            similarity.shingles(text.as_py()).view(np.int64) for text in batch
        )
        scales = [
            [{"needed": similarity.smallest_partner(len(shingles)), "keys": shingles}]
            for shingles in shingle_sets
        ]
        return pa.array(scales, pa.list_(_BLOCKING_KEYS_TYPE))

    large_block_members = members.where("slices > 1")
    shingle_keys = texts.join(large_block_members, "doc_id", "left_semi").select(
        "doc_id", build_shingle_keys("text").alias("scales")
    )
    candidates = large_block_members.join(
        _filter_by_shared_keys(shingle_keys), "doc_id", "left_semi"
    )
    return members.where("slices = 1").unionByName(candidates).drop("slices")
