"""Tests for word tokenization and n-gram hashing on synthetic text."""

import random

import pytest

from runlens.llm.text import ngram_hashes, words
from tests.helpers import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, split_words


@pytest.mark.parametrize("width", [1, 2, 3, 5, 8, 13])
def test_ngram_hashes_match_if_and_only_if_words_match(spark, width):
    rng = random.Random(width)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(rng.choices(["a", "a", "b", "ab"], k=size))
            for size in (*range(16), 20_000)
        ),
    ]
    hashed_rows = rows(
        documents(spark, texts).select("doc_id", ngram_hashes(words("text"), width))
    )
    pairs = set()
    for text, (_, hashes) in zip(texts, hashed_rows, strict=True):
        tokens = split_words(text)
        pairs.update(
            zip(
                (tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)),
                hashes,
                strict=True,
            )
        )
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )
