"""Tests comparing hard negative mining with a brute-force reference. The vectors are synthetic."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from runlens.llm.negatives import join
from runlens.llm.negatives.index import MAX_SCORE, PrefixIndex, exact_scores
from runlens.llm.negatives.mining import MiningSettings, mine_hard_negatives
from tests.helpers import make_df, rows
from tests.llm.corpus import read_sample_rows

pytestmark = pytest.mark.usefixtures("for_few_rows")

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def compute_expected_negatives(embeddings, anchor_stride, settings=MiningSettings()):
    quantized = {
        vec_id: ([math.floor(settings.scale * x) for x in vector], label)
        for vec_id, vector, label in embeddings
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    for anchor, (query, anchor_label) in quantized.items():
        if anchor % anchor_stride:
            continue
        scores = {
            i: sum(x * y for x, y in zip(query, vector, strict=False))
            for i, (vector, _) in quantized.items()
        }
        ranked_ids = sorted(scores.keys() - {anchor}, key=lambda i: (-scores[i], i))
        for positive in [i for i in ranked_ids if quantized[i][1] == anchor_label][
            : settings.positives
        ]:
            low, high = (
                settings.lowest_percent * scores[positive],
                settings.highest_percent * scores[positive],
            )
            hard_negatives = [
                i
                for i in ranked_ids
                if quantized[i][1] != anchor_label and low <= 100 * scores[i] <= high
            ]
            for rank, negative in enumerate(hard_negatives[: settings.negatives], 1):
                yield anchor, positive, rank, negative, scores[positive], scores[
                    negative
                ]


def run_negative_mining(spark, embeddings, anchor_stride, settings=MiningSettings()):
    return rows(
        mine_hard_negatives(
            make_df(spark, EMBEDDINGS_SCHEMA, embeddings),
            F.col("vec_id") % anchor_stride == 0,
            settings,
        )
    )


def test_score_window_is_inclusive_and_ties_prefer_smaller_id(spark):
    scores = {0: 1, 1: 101, 2: 102, 3: 81, 4: 80, 5: 101, 6: 81}
    embeddings = [(i, [score / 256], int(i > 1)) for i, score in scores.items()]
    assert run_negative_mining(spark, embeddings, 100) == [
        (0, 1, 1, 5, 101, 101),
        (0, 1, 2, 3, 101, 81),
        (0, 1, 3, 6, 101, 81),
    ]


@pytest.mark.parametrize(
    "settings",
    [
        MiningSettings(block_values=300),
        MiningSettings(2, 9, lowest_percent=50, highest_percent=95, scale=3),
    ],
)
def test_edge_cases_match_brute_force_across_many_tiles(spark, settings):
    rng = np.random.default_rng(2)
    vectors = [
        rng.normal(size=rng.choice([3, 6, 6, 6])) * rng.choice([0.01, 1, 1, 300])
        for _ in range(150)
    ]
    vectors = (
        [vector.tolist() for vector in vectors]
        + [[0.5, -0.5, 0.25]] * 80
        + [[0.0] * 6, []] * 5
    )
    vectors += [None, [1.0, None], [math.nan], [math.inf, 1.0], [-math.inf]] * 3
    embeddings = [
        (i - 20, vector, [0, 0, 0, 1, 2, None][rng.integers(6)])
        for i, vector in enumerate(vectors)
    ]
    embeddings += [
        *embeddings[:40],
        (None, [1.0], 0),
        (400, [1.0], 7),
        (404, [1.0], 8),
        (405, [-1.0], 8),
    ]
    expected = sorted(compute_expected_negatives(embeddings, 2, settings))
    assert (
        len(expected) > 300
        and run_negative_mining(spark, embeddings, 2, settings) == expected
    )


def test_sample_embeddings_match_brute_force_and_only_unfilled_windows_are_searched_again(
    spark, data_root, monkeypatch
):
    window_counts = []
    original_join = join._threshold_join

    def record_and_join(windows, n_windows, vectors, same_label, size):
        window_counts.extend([n_windows] * (not same_label))
        return original_join(windows, n_windows, vectors, same_label, size)

    monkeypatch.setattr(join, "_threshold_join", record_and_join)
    embeddings = [
        tuple(row.values())
        for row in read_sample_rows(data_root, "embeddings", "sf0.1")
    ]
    assert run_negative_mining(spark, embeddings, 100) == sorted(
        compute_expected_negatives(embeddings, 100)
    )
    assert (
        window_counts[0] == 100
        and window_counts[0] > window_counts[1] > window_counts[2] > 0
    )


def test_handles_conflicting_columns_no_anchors_and_empty_input(spark):
    conflicting_columns = (
        f"'mine' AS {name}" for name in ("id", "vector", "score", "rank", "is_anchor")
    )
    embeddings_df = make_df(
        spark, EMBEDDINGS_SCHEMA, [(i, [1e30], i // 2) for i in range(3)]
    ).selectExpr("*", *conflicting_columns)
    assert rows(mine_hard_negatives(embeddings_df, F.col("vec_id") == 0)) == [
        (0, 1, 1, 2, MAX_SCORE, MAX_SCORE)
    ]
    assert rows(mine_hard_negatives(embeddings_df, F.lit(False))) == []
    assert rows(mine_hard_negatives(embeddings_df.limit(0), F.lit(True))) == []


def test_index_candidates_include_all_rows_in_score_range():
    rng = np.random.default_rng(1)
    for _ in range(300):
        n_dims, max_value = rng.integers(1, 40), rng.choice([2, 100, 10**7])
        vectors, queries = (
            rng.integers(-max_value, max_value, (count, n_dims)) for count in (60, 5)
        )
        vectors[:5], queries[0] = queries, 0
        scores = queries @ vectors.T
        lower_bounds, upper_bounds = np.sort(scores, axis=1)[
            :, np.sort(rng.integers(30, 60, 2))
        ].T
        lower_bounds[0] = rng.choice([0, lower_bounds[1:].max()])
        candidates = PrefixIndex(vectors, queries, lower_bounds).candidates(
            upper_bounds
        )
        for query_scores, low, high, query_candidates in zip(
            scores, lower_bounds, upper_bounds, candidates, strict=True
        ):
            assert set(
                np.flatnonzero((low <= query_scores) & (query_scores <= high))
            ) <= set(query_candidates)


def test_high_threshold_shrinks_index_and_prunes_nearly_all_rows():
    vectors = np.random.default_rng(3).normal(size=(2000, 64))
    vectors = np.floor(
        256 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ).astype(np.int64)
    index = PrefixIndex(vectors, vectors[:20], np.full(20, int(0.6 * 256**2)))
    assert index.indexed_values < 0.7 * vectors.size
    assert max(map(len, index.candidates(np.full(20, MAX_SCORE)))) < 0.05 * len(vectors)


def test_scores_are_exact_beyond_double_precision():
    vectors = np.array([[2**62, -(2**62), 3], [2**31 + 1, 0, 0]])
    assert exact_scores(vectors, np.array([2**31 + 1, 2**31 + 1, 1])).tolist() == [
        3,
        (2**31 + 1) ** 2,
    ]
