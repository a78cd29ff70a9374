"""Tests for weighted source mixing."""

import math
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import count, cycle, islice

import pytest
from pyspark.sql import functions as F

from runlens.llm import mixing, queries
from runlens.llm.mixing import (
    MixSettings,
    compute_document_sizes,
    plan_mix,
    resample_documents,
)
from tests.helpers import make_df, sort_nulls_first, records, rows
from tests.llm.corpus import (
    assert_runs_in_the_jvm,
    plan_of,
    read_sample_rows,
    split_words,
)

SIZES_SCHEMA = "doc_id long, source string, size long"


def plan(spark, docs, weights, partitions=3, **settings):
    sizes_df = compute_document_sizes(
        make_df(spark, SIZES_SCHEMA, docs).repartition(partitions), F.col("size")
    )
    return plan_mix(
        sizes_df,
        make_df(spark, "source string, weight double", weights.items()),
        MixSettings(**settings),
    )


def compute_redistributed_targets(sizes, weights, budget_share, max_repeats):
    budget, capped = sum(sizes.values()) * budget_share, {}
    while True:
        uncapped_weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        targets = {
            name: (budget - sum(capped.values()))
            * weight
            / sum(uncapped_weights.values())
            for name, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                name: max_repeats * sizes[name]
                for name in uncapped_weights
                if targets[name] > max_repeats * sizes[name]
            }
        ):
            return targets | capped
        capped |= newly_capped


def compute_expected_selection(spark, docs, targets, settings, shards=None):
    """Return ``(doc_id, taken, first_shard)`` rows by allocating blocks sequentially and filling each token by token."""
    sort_keys = dict(
        rows(
            make_df(spark, SIZES_SCHEMA, docs).select(
                "doc_id", F.xxhash64(F.lit(settings.seed), "doc_id")
            )
        )
    )
    shuffled_docs = sorted(docs, key=lambda doc: sort_keys[doc[0]])
    tokens = {
        name: cycle(
            [
                i
                for i, source, size in shuffled_docs
                if source == name
                for _ in range(size)
            ]
        )
        for name in targets
    }
    remaining = {
        name: math.floor(target + 0.5) for name, target in sorted(targets.items())
    }
    block_counts = Counter()
    token_counts = Counter()
    first_shards = {}
    for block in (
        count() if shards is None else range(shards * settings.blocks_per_shard)
    ):
        if not (
            eligible_sources := [name for name in remaining if remaining[name] > 0]
        ):
            break
        next_source = max(
            eligible_sources,
            key=lambda name: targets[name] / (2 * block_counts[name] + 1),
        )
        for doc_id in islice(
            tokens[next_source], min(settings.block_tokens, remaining[next_source])
        ):
            token_counts[doc_id] += 1
            first_shards.setdefault(doc_id, block // settings.blocks_per_shard)
        block_counts[next_source] += 1
        remaining[next_source] -= settings.block_tokens
    return sorted(
        (doc_id, token_counts[doc_id], first_shards.get(doc_id)) for doc_id, *_ in docs
    )


def test_selection_matches_sequential_block_allocation(spark, for_few_rows):
    rng = random.Random(8)
    docs = [(i, rng.choice("aaabbc"), rng.randint(0, 40)) for i in range(200)]
    mix = plan(
        spark,
        docs,
        {"a": 1, "b": 2.3, "c": 5},
        budget_share=1.4,
        block_tokens=32,
        blocks_per_shard=11,
        seed=3,
    )
    targets = dict(rows(mix.sources, "key.source", "target"))
    for shards in (None, 4):
        actual = rows(mix.selection(shards), "doc_id", "taken", "first_shard")
        assert actual == compute_expected_selection(
            spark, docs, targets, mix.settings, shards
        )


def test_only_allocated_blocks_are_selected_or_resampled(
    spark, monkeypatch, for_few_rows
):
    original_apportion = mixing.apportion
    docs = [(1, "a", 10), (2, "b", 10)]
    monkeypatch.setattr(
        mixing,
        "apportion",
        lambda *args: original_apportion(*args).filter("key.source = 'b'"),
    )
    mix = plan(spark, docs, {"a": 1, "b": 1})
    assert rows(mix.selection(), "doc_id", "taken") == [(1, 0), (2, 10)]
    assert (
        rows(
            resample_documents(
                make_df(spark, SIZES_SCHEMA, docs), mix, F.col("size") > 0
            )
        )
        == docs[1:]
    )


def test_shard_quotas_follow_sainte_lague_apportionment(spark, as_on_a_cluster):
    weights = {"a": 53, "b": 24, "c": 23}
    docs = [(i, "abc"[i % 3], 100) for i in range(30)]
    mix = plan(
        spark, docs, weights, budget_share=0.7, block_tokens=100, blocks_per_shard=7
    )
    block_counts, expected = Counter(), Counter()
    for block in range(21):
        next_source = max(
            weights,
            key=lambda name: Fraction(weights[name], 2 * block_counts[name] + 1),
        )
        block_counts[next_source] += 1
        expected[block // 7, next_source] += 1
    # The targets are 1113, 504 and 483 tokens, so the first two each need an extra partial block.
    expected.update([(3, "a"), (3, "b")])
    assert mix.block_tokens == 100
    assert rows(mix.quotas) == sorted(
        (*key, blocks) for key, blocks in expected.items()
    )
    assert rows(mix.quotas.filter("shard = 0"), "source", "blocks") == [
        ("a", 3),
        ("b", 2),
        ("c", 2),
    ]


def test_quotient_ties_are_broken_by_source_name(spark):
    docs = [(1, "b", 10), (2, None, 10), (3, "a", 10)]
    mix = plan(
        spark,
        docs,
        dict.fromkeys(["a", "b", None], 1),
        block_tokens=15,
        blocks_per_shard=2,
    )
    assert rows(mix.quotas) == [(0, "a", 1), (0, "b", 1), (1, None, 1)]


def test_targets_blocks_and_pieces_are_consistent_with_skewed_and_null_sources(
    spark, as_on_a_cluster
):
    rng = random.Random(2)
    weights = {"hot": 1, "small": 9, "mid": 3, None: 1}
    docs = [
        (i, *rng.choices(list(weights), [60, 2, 15, 23]), rng.randint(0, 900))
        for i in range(1500)
    ]
    sizes = {
        name: sum(size for _, source, size in docs if source == name)
        for name in weights
    }
    targets = compute_redistributed_targets(sizes, weights, 1.1, 2)
    settings = {
        "budget_share": 1.1,
        "block_tokens": math.ceil(sum(targets.values()) / 400),
        "blocks_per_shard": 100,
    }
    mix = plan(spark, docs, weights, **settings)

    token_counts = Counter()
    for row in (planned_docs := records(mix.documents)):
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert 0 <= row["taken"] <= 2 * row["size"]
        token_counts[row["source"]] += row["taken"]
    assert len(planned_docs) == len(docs) and targets["small"] == 2 * sizes["small"]
    assert all(abs(token_counts[name] - targets[name]) <= 0.5 for name in weights)
    assert sum(
        row["taken"] % row["size"] > 0 for row in planned_docs if row["size"]
    ) <= len(weights)

    selected_df = mix.documents.filter("taken > 0")
    assert rows(mix.pieces.groupBy("doc_id").sum("n_tokens")) == rows(
        selected_df, "doc_id", "taken"
    )
    block_sizes = [
        tokens for _, tokens in rows(mix.pieces.groupBy("block").sum("n_tokens"))
    ]
    assert max(block_sizes) == mix.block_tokens and sum(
        tokens < mix.block_tokens for tokens in block_sizes
    ) <= len(weights)
    assert_runs_in_the_jvm(mix.pieces)
    first_shards = dict(rows(mix.pieces.groupBy("doc_id").min("shard")))
    assert rows(mix.selection(), "doc_id", "first_shard") == [
        (i, first_shards.get(i)) for i, *_ in docs
    ]

    resampled_df = resample_documents(
        make_df(spark, SIZES_SCHEMA, docs), mix, F.col("size") > 0
    )
    expected_copies = {
        row["doc_id"]: (2 * row["taken"] + row["size"]) // (2 * row["size"])
        for row in planned_docs
        if row["size"]
    }
    assert Counter(doc_id for (doc_id,) in rows(resampled_df, "doc_id")) == +Counter(
        expected_copies
    )
    assert "hashpartitioning" not in plan_of(resampled_df)

    assert rows(
        plan(spark, docs[::-1], weights, partitions=7, **settings).documents
    ) == rows(mix.documents)
    assert rows(plan(spark, docs, weights, seed=1, **settings).documents) != rows(
        mix.documents
    )


def test_budget_above_total_capacity_is_capped_at_max_repeats(spark):
    mix = plan(
        spark,
        [(1, "a", 7), (2, "b", 10**12)],
        {"a": 1, "b": 1},
        budget_share=5,
        max_repeats=3,
    )
    assert rows(mix.documents, "doc_id", "target") == [(1, 21.0), (2, 3e12)]
    assert rows(mix.documents, "doc_id", "taken") == [(1, 21), (2, 3 * 10**12)]


def test_small_sources_reach_their_targets_under_extreme_skew(spark):
    docs = [
        (1, "tiny", 3),
        (2, None, 5241),
        (3, "small", 80_000),
        (4, "huge", 7 * 10**9),
    ]
    mix = plan(spark, docs, {source: 1 for _, source, _ in docs}, budget_share=1.5)
    assert rows(mix.documents, "doc_id", "taken")[:3] == [
        (1, 6),
        (2, 10_482),
        (3, 160_000),
    ]
    resampled_df = resample_documents(
        make_df(spark, SIZES_SCHEMA, docs), mix, F.col("size") > 0
    )
    assert [i for (i,) in rows(resampled_df, "doc_id")] == [1, 1, 2, 2, 3, 3, 4]
    # The mix has over ten million blocks, so expect a sort-merge join.
    block_joins = re.findall(r"(\w+Join) .*source_block", plan_of(mix.selection()))
    assert block_joins == ["SortMergeJoin"]


def test_large_corpus_increases_block_count_not_block_size(spark):
    mix = plan(
        spark,
        [(1, "a", 100 * 1024 * 1024), (2, "b", 7)],
        {"a": 1, "b": 1},
        max_repeats=1,
    )
    assert rows(mix.pieces.groupBy("source", "n_tokens").count()) == [
        ("a", 1024, 102_400),
        ("b", 7, 1),
    ]
    assert rows(mix.quotas) == [
        *((shard, "a", 1024) for shard in range(100)),
        (100, "b", 1),
    ]


def test_handles_nulls_duplicate_rows_and_unweighted_sources(spark):
    docs = [
        (None, "a", 5),
        (1, "a", 5),
        (1, "a", 5),
        (2, "a", None),
        (3, "unlisted", 10),
        (4, "zero", 5),
        (5, "b", 0),
    ]
    mix = plan(spark, docs, {"a": 1, "b": 1, "zero": 0, "absent": 3})
    assert rows(mix.documents, "doc_id", "target", "taken") == sort_nulls_first(
        [
            (None, 30.0, 10),
            (1, 30.0, 10),
            (1, 30.0, 10),
            (2, 30.0, 0),
            (3, 0.0, 0),
            (4, 0.0, 0),
            (5, 0.0, 0),
        ]
    )
    conflicting_df = make_df(spark, SIZES_SCHEMA, docs).withColumns(
        dict.fromkeys(["copies", "row", "identity", "taken"], F.lit("x"))
    )
    resampled_df = resample_documents(conflicting_df, mix, F.col("size") > 0)
    assert resampled_df.columns == conflicting_df.columns
    assert rows(resampled_df, "doc_id", "copies") == [(None, "x")] * 2 + [(1, "x")] * 4


def test_handles_empty_input(spark):
    mix = plan(spark, [], {"a": 1})
    assert rows(mix.documents) == rows(mix.quotas) == rows(mix.pieces) == []


def test_sample_corpus_mix_matches_reference(spark, data_root):
    docs = [
        (doc["doc_id"], doc["source"], len(split_words(doc["text"])))
        for doc in read_sample_rows(data_root, "documents")
    ]
    sizes = Counter()
    for _, source, size in docs:
        sizes[source] += size
    targets = compute_redistributed_targets(
        sizes, {name: (3, 1, 2)[i % 3] for i, name in enumerate(sorted(sizes))}, 1.5, 2
    )
    selected_df = queries.source_mix(spark, data_root / "sf0.01")
    expected = compute_expected_selection(
        spark, docs, dict(rows(selected_df, "source", "target")), queries.MIX_SETTINGS
    )
    assert rows(selected_df, "doc_id", "taken", "first_shard") == expected
    source_totals_df = selected_df.groupBy("source", "source_size", "target").sum(
        "taken"
    )
    assert rows(source_totals_df) == [
        (
            name,
            sizes[name],
            pytest.approx(targets[name]),
            pytest.approx(targets[name], rel=0.002),
        )
        for name in sorted(sizes)
    ]
