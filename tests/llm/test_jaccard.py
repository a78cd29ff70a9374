"""Tests comparing the Jaccard similarity join with a brute-force reference on synthetic text."""

import random
import string
from itertools import combinations

import numpy as np
import pytest

from runlens.llm import frames, queries
from runlens.llm.jaccard import join, splitting
from runlens.llm.jaccard.blocks import assign_blocks, generate_blocking_keys
from runlens.llm.jaccard.components import find_component_roots
from runlens.llm.jaccard.join import (
    find_connected_components,
    drop_near_duplicates,
    similarity_join,
)
from runlens.llm.jaccard.rtree import CountTree
from runlens.llm.jaccard.shingles import SimilaritySettings
from runlens.plans.materialize import Stages
from tests.helpers import make_df, sort_nulls_first, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    random_text,
    random_words,
    read_sample_rows,
    split_words,
)

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_shingles(text, width):
    words = split_words((text or "").translate(ASCII_LOWERCASE_MAP))
    return frozenset(
        " ".join(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def find_similar_pairs(sets, percent):
    pairs = combinations(sorted(sets), 2)
    candidates = (
        (i, j)
        for i, j in pairs
        if 0 < len(sets[i]) <= 2 * len(sets[j]) <= 4 * len(sets[i])
    )
    sizes = (
        (i, j, overlap := len(sets[i] & sets[j]), len(sets[i]) + len(sets[j]) - overlap)
        for i, j in candidates
    )
    return [
        (i, j, overlap / union)
        for i, j, overlap, union in sizes
        if 100 * overlap >= percent * union
    ]


def roots_of(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for left, right, *_ in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def compute_expected_components(texts, similarity):
    sets = {i: get_shingles(text, similarity.shingle_words) for i, text in texts}
    return [
        (i, len(sets[i]), root)
        for i, root in sorted(
            roots_of(sets, find_similar_pairs(sets, similarity.percent)).items()
        )
    ]


def make_edge_case_corpus():
    """Generate clusters near the threshold and scale boundaries, a chain of overlapping texts, and a shared passage."""
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "É", "é"]
    for size in (9, 18, 34, 67, 130, 260, 520):
        original = random_words(size, size)
        texts += [
            edited(original, hash((size, copy)), copy * size // 400 + copy % 3)
            for copy in range(25)
        ]
    chain = random_words("chain", 400)
    passage = random_words("passage", 80)
    texts += [" ".join(chain[start : start + 150]) for start in range(0, 250, 6)]
    texts += [" ".join(passage + random_words(i, i // 2)) for i in range(60)]
    random.Random(1).shuffle(texts)
    return texts


def make_templated_texts(count, length=200, values=4, seed=0):
    """Generate texts from one template, with every tenth word drawn from a few variants."""
    rng = random.Random(seed)
    template = random_words(f"template {seed}", length)
    return [
        " ".join(
            word if i % 10 else f"{word}{rng.randrange(values)}"
            for i, word in enumerate(template)
        )
        for _ in range(count)
    ]


def replace_with_unique_words(text, doc_id, positions):
    return " ".join(
        f"own{doc_id}at{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the number of rows passed to each ``search_tiles`` call."""
    counts, original_search = [], join.search_tiles

    def count_and_search(tiled_df, *args, **kwargs):
        counts.append(tiled_df.count())
        return original_search(tiled_df, *args, **kwargs)

    monkeypatch.setattr(join, "search_tiles", count_and_search)
    return counts


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
def test_similar_sets_share_enough_blocking_keys(percent):
    rng = np.random.default_rng(percent)
    similarity = SimilaritySettings(percent=percent)
    for n_shared in [*range(1, 300), 511, 512, 1000]:
        n_differing = n_shared * (100 - percent) // percent
        hashes = rng.integers(0, 2**64, n_shared + n_differing, dtype=np.uint64)
        for offset in (0, n_differing // 2):
            left, right = (
                list(generate_blocking_keys(subset, similarity))
                for subset in (hashes[: n_shared + offset], hashes[offset:])
            )
            assert any(
                len(np.intersect1d(left_keys, right_keys)) >= min_matches
                for min_matches, left_keys in left
                for _, right_keys in right
            )


def test_tree_search_returns_exactly_the_points_within_bound():
    rng = np.random.default_rng(1)
    similarity = SimilaritySettings()
    centres = rng.integers(1, 12, (7, 24))
    points = (centres[rng.integers(0, 7, 700)] + rng.integers(0, 4, (700, 24))).astype(
        "int32"
    )
    tree = CountTree(points)
    for point in points[::7]:
        within_bound = similarity.is_met(
            np.minimum(points, point).sum(axis=1), np.maximum(points, point).sum(axis=1)
        )
        assert (
            sorted(tree.search(point, similarity))
            == np.flatnonzero(within_bound).tolist()
        )


@pytest.mark.parametrize(
    ("similarity", "slice_shingles"),
    [(SimilaritySettings(3, 90), 10**6), (SimilaritySettings(), 12_000)],
)
def test_components_match_brute_force(spark, similarity, slice_shingles):
    texts = make_edge_case_corpus()
    components_df = find_connected_components(
        documents(spark, texts), similarity, slice_shingles
    )
    assert rows(components_df) == compute_expected_components(
        enumerate(texts), similarity
    )


def test_similar_pairs_match_brute_force_without_broadcast(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    texts = make_edge_case_corpus()
    sets = [get_shingles(text, 5) for text in texts]
    canonical_ids = [
        sets.index(shingles) if shingles else i for i, shingles in enumerate(sets)
    ]
    result = similarity_join(documents(spark, texts), slice_shingles=20_000)
    assert rows(result.links) == find_similar_pairs(
        {i: sets[i] for i in canonical_ids}, 80
    )
    assert rows(result.copies) == [
        (i, canonical_id)
        for i, canonical_id in enumerate(canonical_ids)
        if i != canonical_id
    ]


def test_threshold_is_inclusive(spark):
    words = random_words(1, 100)
    texts = [" ".join(words), " ".join(words[:90]), " ".join(words[11:])]
    assert rows(
        find_connected_components(documents(spark, texts), SimilaritySettings(1, 90))
    ) == [(0, 100, 0), (1, 90, 0), (2, 89, 2)]


def test_shared_passage_forms_no_block_and_large_cluster_forms_one(spark):
    passage = random_text("passage", 60)
    original = random_words("family", 300)
    texts = [f"{random_text(i, 100)} {passage}" for i in range(1000)] + [
        edited(original, i, 2) for i in range(1000)
    ]
    members_df = assign_blocks(
        documents(spark, texts), SimilaritySettings(), Stages(spark, "test")
    ).members
    assert rows(members_df.select("block").distinct()) == [(1000,)]
    assert members_df.filter("doc_id < 1000").isEmpty()
    components_df = find_connected_components(
        documents(spark, texts), slice_shingles=200_000
    )
    assert rows(components_df, "doc_id", "component_id") == [
        (i, min(i, 1000)) for i in range(2000)
    ]


def test_blocking_prunes_documents_that_only_share_a_long_passage(spark):
    passage = random_text("passage", 170)
    texts = [f"{random_text(i, 80)} {passage}" for i in range(600)] + [
        f"{random_text(7, 78)} {passage}"
    ]
    docs_df = documents(spark, texts)
    assert rows(
        assign_blocks(docs_df, SimilaritySettings(), Stages(spark, "test")).members,
        "doc_id",
    ) == [(7,), (600,)]
    assert rows(
        find_connected_components(docs_df).filter("doc_id != component_id"),
        "doc_id",
        "component_id",
    ) == [(600, 7)]


def test_tile_rows_scale_near_linearly_for_templated_texts(spark, tile_rows):
    texts = make_templated_texts(8000)
    similarity = SimilaritySettings(3, 90)
    texts[1999] = replace_with_unique_words(texts[0], 1999, {15, 55, 95})
    for count in (2000, 8000):
        components_df = find_connected_components(
            documents(spark, texts[:count]), similarity
        )
        assert (1999, 0) in rows(
            components_df.filter("doc_id != component_id"), "doc_id", "component_id"
        )
    assert sum(tile_rows[2:]) <= 6 * sum(tile_rows[:2])


def test_variants_matching_only_the_original_are_not_compared_pairwise(
    spark, tile_rows
):
    original = " ".join(random_words("original", 200))
    texts = [
        *(
            replace_with_unique_words(original, i, {20, 60, 100}) + f" a{i} b{i}"
            for i in range(600)
        ),
        original,
    ]
    components_df = find_connected_components(
        documents(spark, texts), SimilaritySettings(3, 90), slice_shingles=40_000
    )
    assert rows(components_df) == compute_expected_components(
        enumerate(texts), SimilaritySettings(3, 90)
    )
    assert sum(tile_rows) < 3 * len(texts)


@pytest.mark.parametrize(
    "similarity", [SimilaritySettings(3, 90), SimilaritySettings()]
)
def test_recursive_splitting_preserves_all_similar_pairs(
    spark, similarity, monkeypatch
):
    split_calls, original_split = [], splitting._parts
    monkeypatch.setattr(
        splitting,
        "_parts",
        lambda *args: split_calls.append(1) or original_split(*args),
    )
    texts = make_templated_texts(900, length=100, values=3)
    texts += [
        replace_with_unique_words(text, i, {5 + 10 * (i % 9)})
        for i, text in enumerate(texts[:60])
    ]
    texts += [f"{text} and so on" for text in texts[60:120]]
    # IDs wrap around, so the last documents reuse the IDs of the first.
    docs = [(i % 990, text) for i, text in enumerate(dict.fromkeys(texts))]
    sets = {
        index: get_shingles(text, similarity.shingle_words)
        for index, (_, text) in enumerate(docs)
    }
    pairs = {
        tuple(sorted((docs[i][0], docs[j][0])))
        for i, j, _ in find_similar_pairs(sets, similarity.percent)
    }
    result = similarity_join(
        make_df(spark, "doc_id long, text string", docs),
        similarity,
        slice_shingles=20_000,
    )
    assert rows(result.links, "left_id", "right_id") == sorted(
        pair for pair in pairs if pair[0] != pair[1]
    )
    assert len(pairs) > 100 and len(split_calls) > 1


def test_finds_component_roots_in_long_chains_and_random_graphs(spark):
    rng = random.Random(6)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:], strict=False),
        *(rng.sample(range(300, 700), 2) for _ in range(250)),
    ]
    edges_df = make_df(
        spark, "node long, parent long", [(max(edge), min(edge)) for edge in edges * 2]
    )
    expected = [
        (node, root)
        for node, root in roots_of(range(700), edges).items()
        if node != root
    ]
    assert rows(find_component_roots(edges_df, Stages(spark, "test"))) == expected


def test_handles_null_and_duplicate_ids_long_texts_and_conflicting_columns(spark):
    long_words = random_words(1, 200_000)
    short_text = random_text(2, 50)
    docs = [(None, short_text), (-5, short_text), (-5, short_text), (3, short_text)]
    docs += [(7, edited(long_words, 1, 50)), (8, " ".join(long_words)), (9, None)]
    docs_df = make_df(spark, "doc_id long, text string", docs)
    docs_df = docs_df.selectExpr("1 AS count", "*", "2 AS component_id", "3 AS row")
    expected = [(None, None), (-5, -5), (-5, -5), (3, -5), (7, 7), (8, 7), (9, 9)]
    assert (
        rows(find_connected_components(docs_df), "doc_id", "component_id") == expected
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id", "component_id") == sort_nulls_first(
        [(None, 2), (-5, 2), (7, 2), (9, 2)]
    )


def test_handles_empty_input(spark):
    assert (
        rows(find_connected_components(documents(spark, [])))
        == rows(similarity_join(documents(spark, [])).links)
        == []
    )


def test_sample_corpus_components_match_brute_force(spark, data_root):
    texts = [
        (doc["doc_id"], doc["text"]) for doc in read_sample_rows(data_root, "documents")
    ]
    assert rows(
        queries.jaccard_components(spark, data_root / "sf0.01")
    ) == compute_expected_components(texts, SimilaritySettings(3, 90))
