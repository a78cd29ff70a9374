"""Tests for length bucketing and batch packing."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from runlens.llm import queries
from runlens.llm.packing import (
    PackingSettings,
    optimal_boundaries,
    pack_batches,
    pack_tokens,
)
from tests.helpers import make_df, records, rows
from tests.llm.corpus import read_sample_rows, split_words

SMALL_SETTINGS = PackingSettings(max_length=64, buckets=4, batch_tokens=256)


def padding(histogram, boundaries):
    return sum(
        count * (min(b for b in boundaries if b >= length) - length)
        for length, count in histogram.items()
    )


def pack(spark, lengths, settings=SMALL_SETTINGS, partitions=3):
    return pack_batches(
        make_df(spark, "doc_id long, n long", lengths).repartition(partitions),
        F.col("n"),
        settings,
    )


def test_optimal_boundaries_minimize_padding():
    rng = random.Random(3)
    for _ in range(300):
        histogram = {
            rng.randint(1, 60): rng.choice([1, 2, 50, 10**9])
            for _ in range(rng.randint(1, 11))
        }
        n_buckets = rng.randint(1, 5)
        *shorter_lengths, max_length = sorted(histogram)
        candidates = combinations(
            shorter_lengths, min(n_buckets - 1, len(shorter_lengths))
        )
        boundaries = optimal_boundaries(histogram, n_buckets)
        assert len(boundaries) <= n_buckets
        assert padding(histogram, boundaries) == min(
            padding(histogram, [*candidate, max_length]) for candidate in candidates
        )


def test_batches_are_filled_within_budget_and_cover_all_tokens(spark, as_on_a_cluster):
    rng = random.Random(4)
    lengths = [
        (i, rng.choice([10, rng.randint(1, 64), rng.randint(1, 200)]))
        for i in range(1200)
    ]
    packed_rows = records(pack(spark, lengths))
    assert sorted(
        (row["doc_id"], row["token_start"], row["n_tokens"]) for row in packed_rows
    ) == [
        (i, start, min(64, n - start)) for i, n in lengths for start in range(0, n, 64)
    ]
    histogram = Counter(row["n_tokens"] for row in packed_rows)
    assert sum(row["padding"] for row in packed_rows) == padding(
        histogram, optimal_boundaries(histogram, 4)
    )

    batches = defaultdict(list)
    for row in packed_rows:
        batches[row["batch_id"], row["bucket_length"]].append(row["slot"])
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    assert all(sorted(slots) == list(range(len(slots))) for slots in batches.values())
    assert all(len(slots) * length <= 256 for (_, length), slots in batches.items())
    partial_batch_buckets = [
        length for (_, length), slots in batches.items() if len(slots) < 256 // length
    ]
    assert len(partial_batch_buckets) == len(set(partial_batch_buckets))
    assert rows(pack(spark, lengths[::-1], partitions=7)) == sorted(
        tuple(row.values()) for row in packed_rows
    )


def test_handles_nulls_empty_documents_and_duplicate_rows(spark):
    packed_df = pack(spark, [(1, None), (2, 0), (None, 5), (3, 5), (3, 5)])
    expected = [(None, 5, 0), (1, 0, None), (2, 0, None), (3, 5, 0), (3, 5, 0)]
    assert rows(packed_df, "doc_id", "n_tokens", "batch_id") == expected
    assert rows(packed_df.dropna(subset="slot"), "slot") == [(0,), (1,), (2,)]


def test_very_long_document_is_chunked_without_truncation(spark):
    assert rows(
        pack(spark, [(1, 1_000_001)]).agg(F.sum("n_tokens"), F.max("n_tokens"))
    ) == [(1_000_001, 64)]


def test_handles_conflicting_columns_and_empty_input(spark):
    docs_df = make_df(
        spark, "doc_id long, length long, n_tokens long, slot string", [(1, 9, 3, "x")]
    )
    assert rows(pack_batches(docs_df, F.col("n_tokens"))) == [(1, 0, 3, 3, 0, 0, 0)]
    assert rows(pack(spark, [])) == []


def test_rejects_batch_budget_below_max_length():
    with pytest.raises(ValueError):
        PackingSettings(max_length=100, batch_tokens=99)


def test_sample_corpus_is_fully_packed_with_low_padding_overhead(spark, data_root):
    batches = records(queries.length_batches(spark, data_root / "sf0.01"))
    columns = ("doc_id", "token_start", "n_tokens", "tokens")
    tokens_by_doc, n_pad_tokens = defaultdict(list), 0
    slots = (
        slot for row in batches for slot in zip(*map(row.get, columns), strict=True)
    )
    for doc_id, _, count, tokens in sorted(slots):
        tokens_by_doc[doc_id] += tokens[:count]
        n_pad_tokens += len(tokens) - count
    assert tokens_by_doc == {
        doc["doc_id"]: split_words(doc["text"])
        for doc in read_sample_rows(data_root, "documents")
    }
    assert all(
        len(tokens) == row["bucket_length"]
        for row in batches
        for tokens in row["tokens"]
    )
    assert n_pad_tokens < 0.2 * sum(map(len, tokens_by_doc.values()))


def test_batches_contain_planned_tokens_and_padding(spark, as_on_a_cluster):
    tokens_by_doc = {
        i: list(range(100 * i + 1, 100 * i + 1 + i * 7 % 23)) for i in range(60)
    } | {None: [5], 60: None}
    docs_df = make_df(spark, "doc_id long, ids array<int>", tokens_by_doc.items())
    settings = PackingSettings(max_length=10, buckets=3, batch_tokens=30)
    plan_df = pack_batches(docs_df, F.array_size("ids"), settings).filter(
        "n_tokens > 0"
    )
    actual = []
    for batch in records(pack_tokens(docs_df, F.col("ids"), 0, settings)):
        slots = zip(
            batch["doc_id"],
            batch["token_start"],
            batch["n_tokens"],
            batch["tokens"],
            strict=True,
        )
        for slot, (doc_id, start, count, tokens) in enumerate(slots):
            assert tokens == tokens_by_doc[doc_id][start : start + count] + [0] * (
                batch["bucket_length"] - count
            )
            actual.append((batch["batch_id"], slot, doc_id, start, count))
    assert sorted(actual) == rows(
        plan_df, "batch_id", "slot", "doc_id", "token_start", "n_tokens"
    )


def test_rows_with_duplicate_ids_are_each_packed_once(spark):
    duplicate_id_rows = [
        (1, ["a"], 7),
        (1, ["a"], 7),
        (1, ["b"], 7),
        (1, ["c", "d"], 7),
    ]
    docs_df = make_df(
        spark, "doc_id long, tokens array<string>, slot int", duplicate_id_rows
    )
    [batch] = records(
        pack_tokens(docs_df, F.col("tokens"), "", PackingSettings(buckets=1))
    )
    assert sorted(batch["tokens"]) == [["a", ""], ["a", ""], ["b", ""], ["c", "d"]]
    assert rows(pack_tokens(docs_df.limit(0), F.col("tokens"), "")) == []
