"""Tests for scaled hash sketches. All text is synthetic."""

import pytest
from pyspark.sql import functions as F

from runlens.llm import fingerprints as P
from tests.helpers import make_df, records, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_runs_in_the_jvm,
    documents,
    edited,
    random_text,
    random_words,
    split_words,
)


def compare_fingerprints(spark, left, right, *metrics):
    pair = make_df(spark, "a string, b string", [(left, right)])
    sketches = pair.select(P.sketch("a").alias("a"), P.sketch("b").alias("b"))
    return rows(
        sketches.select(*(metric.alias(f"m{i}") for i, metric in enumerate(metrics)))
    )[0]


def test_sketch_contains_all_hashes_below_threshold(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b " * 50,
        random_text(1, 500),
        random_text(2, 200_000),
    ]
    sketches = documents(spark, texts).select(
        "doc_id", P.sketch("text", 1), P.sketch("text", 1 / 4)
    )
    for text, (_, full_sketch, quarter_sketch) in zip(
        texts, rows(sketches), strict=True
    ):
        words = split_words(text)
        assert len(full_sketch) == len(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
        assert quarter_sketch == sorted(
            value for value in full_sketch if value < -(2**62)
        )
    assert len(quarter_sketch) == pytest.approx(len(full_sketch) / 4, rel=0.02)


def test_sketch_ignores_case_and_whitespace(spark):
    text = random_text(1, 300)
    first, second = compare_fingerprints(
        spark,
        text,
        text.upper().replace(" ", "\n "),
        P.sketch_to_hex("a"),
        P.sketch_to_hex("b"),
    )
    assert first == second and len(first) % 16 == 0 and first


def test_containment_handles_texts_of_very_different_lengths(spark):
    book = random_words(1, 100_000)
    half_quoted = " ".join(book[5000:5600] + random_words(2, 600))
    containment, jaccard = compare_fingerprints(
        spark,
        half_quoted,
        " ".join(book),
        P.containment("a", "b"),
        P.estimate_jaccard("a", "b"),
    )
    assert containment == pytest.approx(0.5, abs=0.12)
    assert jaccard == pytest.approx(0.006, abs=0.002)


def test_merged_and_downsampled_sketches_match_recomputed_sketches(spark):
    words = random_words(3, 2000)
    halves = " ".join(words[:1004]), " ".join(words[1000:])
    full_text = F.lit(" ".join(words))
    assert compare_fingerprints(
        spark, *halves, P.merge("a", "b") == P.sketch(full_text)
    ) == (True,)
    assert compare_fingerprints(
        spark,
        *halves,
        P.downsample_sketch(P.merge("a", "b"), 0.01) == P.sketch(full_text, 0.01),
    ) == (True,)


def test_similarity_is_null_when_denominator_sketch_is_empty(spark):
    metrics = (
        P.estimate_jaccard("a", "a"),
        P.containment("a", "b"),
        P.containment("b", "a"),
        P.estimate_jaccard("b", "b"),
    )
    assert compare_fingerprints(spark, None, random_text(1, 200), *metrics) == (
        None,
        None,
        0.0,
        1.0,
    )


def test_similarity_is_derived_from_fingerprints_and_approximates_exact_jaccard(spark):
    def jaccard(left: set, right: set) -> float:
        return len(left & right) / (len(left | right) or 1)

    def parse_hashes(fingerprint: str) -> set[str]:
        return {fingerprint[i : i + 16] for i in range(0, fingerprint.index(":"), 16)}

    def get_shingles(text: str) -> set[tuple]:
        return set(zip(*(split_words(text)[i:] for i in range(5)), strict=False))

    words = random_words(1, 8000)
    long_pairs = [
        (" ".join(words), edited(words, n_edits, n_edits))
        for n_edits in (0, 30, 300, 1500)
    ]
    pairs = [
        *long_pairs,
        *((left, right) for left in EDGE_CASE_TEXTS for right in EDGE_CASE_TEXTS),
    ]
    indexed_pairs = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    versions = make_df(
        spark, "doc_id long, text string, edited_text string", indexed_pairs
    )
    result = P.evaluate_edit_robustness(
        versions.withColumn("next_text", F.col("edited_text"))
    )
    assert_runs_in_the_jvm(result)
    for row, pair in zip(records(result.orderBy("doc_id")), pairs, strict=True):
        left, right = row["fingerprint"], row["edited_fingerprint"]
        assert (left == right) == ((pair[0] or "") == (pair[1] or ""))
        assert (
            row["near_edited"]
            == row["near_next"]
            == (
                1 if left == right else jaccard(parse_hashes(left), parse_hashes(right))
            )
        )
        if pair in long_pairs:
            assert row["near_edited"] == pytest.approx(
                jaccard(*map(get_shingles, pair)), abs=0.05
            )


def test_containment_in_merged_groups(spark):
    chapters = [
        (1, random_text(1, 4000), "book"),
        (2, random_text(2, 4000), "book"),
        (3, random_text(3, 4000), None),
    ] * 2
    group_sketches = P.merge_sketches_by_group(
        P.fingerprint_documents(
            make_df(spark, "doc_id long, text string, s string", chapters)
        ),
        "s",
    )
    texts = [
        f"{random_text(1, 2000)} {random_text(2, 2000)}",
        random_text(3, 4000),
        "",
        "new",
    ]
    probes = P.fingerprint_documents(documents(spark, texts))
    assert rows(P.containment_in_groups(probes, group_sketches)) == [
        (0, "book", pytest.approx(1, abs=0.02)),
        (1, None, 1.0),
    ]


def test_handles_duplicate_rows_null_ids_column_name_collisions_and_empty_input(spark):
    docs = make_df(spark, "doc_id long, text string, sketch int", [(None, None, 1)] * 2)
    assert rows(P.fingerprint_documents(docs)) == [(None, None, [])] * 2
    assert rows(P.fingerprint_documents(docs.limit(0))) == []
    assert_runs_in_the_jvm(P.fingerprint_documents(docs))


@pytest.mark.parametrize("fraction", [0, -1, 1.5])
def test_rejects_invalid_fraction(spark, fraction):
    with pytest.raises(ValueError):
        P.sketch("text", fraction)
