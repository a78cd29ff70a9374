"""Batch sequences of similar length, using length buckets that minimise padding.

Each sequence is padded to the upper boundary of its bucket, so the model sees only one input shape per bucket.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.columns import floor_divide, let, translate
from runlens.plans import ordered
from runlens.plans.materialize import Stages


@dataclass(frozen=True)
class PackingSettings:
    """The model's context length, the number of length buckets, and the token budget per batch including padding."""

    max_length: int = 4096
    buckets: int = 16
    batch_tokens: int = 65_536
    seed: int = 0

    def __post_init__(self):
        if not 1 <= self.max_length <= self.batch_tokens or self.buckets < 1:
            raise ValueError(
                "a batch must hold a sequence of max_length, and there must be at least one bucket"
            )


def pack_batches(
    docs: DataFrame, length: Column, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Split documents into sequences and assign each to a batch slot. ``length`` is a document's token count.

    Returns one row per sequence: ``doc_id, token_start, n_tokens, bucket_length, padding, batch_id, slot``. A batch
    holds ``batch_tokens // bucket_length`` sequences from one bucket, in seeded random order; only the last batch of a
    bucket may hold fewer. Batch ids are consecutive and start at 0.

    A document longer than ``max_length`` is split into several sequences. A null, zero or negative length produces
    a row with 0 tokens and no bucket or batch. Duplicate rows are each packed, a null id is treated like any other id,
    and other input columns are ignored. Empty input returns no rows.
    """
    return _assign_batch_slots(
        _chunk_sequences(docs, length, settings.max_length), settings
    )


def pack_tokens(
    docs: DataFrame,
    tokens: Column,
    pad_token: int | str,
    settings: PackingSettings = PackingSettings(),
    are_words: bool = False,
) -> DataFrame:
    """Build batches as in ``pack_batches``, with their tokens. ``tokens`` is a document's array of token ids or words.

    Returns one row per batch: ``batch_id, bucket_length`` and the per-slot arrays ``doc_id, token_start, n_tokens``
    and ``tokens``, padded to the bucket length with ``pad_token``. Row size is bounded by the token budget.
    Documents without tokens are omitted; other edge cases are handled as in ``pack_batches``.

    Slots are assigned without the tokens, which are then read again and joined back, so ``docs`` and ``tokens`` must
    be deterministic. Set ``are_words`` if the tokens are non-null words without spaces: they are then shuffled as one
    string per sequence, which uses much less disk than an array.
    """
    sequences = _chunk_tokens(docs, tokens, settings.max_length, are_words)
    # Cast the join key to a string so that null ids also match. Duplicate sequences share one content row.
    join_key = (
        F.struct("doc_id", "token_start", "n_tokens", "digest")
        .cast("string")
        .alias("key")
    )
    contents = sequences.select(join_key, "tokens").dropDuplicates(["key"])
    assigned = (
        _assign_batch_slots(sequences.drop("tokens"), settings)
        .select("*", join_key)
        .join(contents.hint("merge"), "key")
    )
    slots = F.sort_array(
        F.collect_list(
            F.struct("slot", "doc_id", "token_start", "n_tokens", "padding", "tokens")
        )
    )
    batches = (
        assigned.repartition("batch_id")
        .groupBy("batch_id", "bucket_length")
        .agg(slots.alias("slots"))
    )

    def pad_sequence(slot: Column) -> Column:
        content = F.split(slot["tokens"], " ") if are_words else slot["tokens"]
        return F.concat(
            content, F.array_repeat(F.lit(pad_token), slot["padding"].cast("int"))
        )

    slot_columns = (f"slots.{name}" for name in ("doc_id", "token_start", "n_tokens"))
    return batches.select(
        "batch_id",
        "bucket_length",
        *slot_columns,
        F.transform("slots", pad_sequence).alias("tokens"),
    )


def optimal_boundaries(histogram: Mapping[int, int], max_buckets: int) -> list[int]:
    """Return up to ``max_buckets`` upper boundaries that minimise padding, given the sequence count per length.

    Uses dynamic programming: ``cost[k, j]`` is the minimum token count, including padding, for the j shortest lengths
    in k buckets. The last bucket ends at length j and starts after some shorter length i, found by trying every i.
    """
    lengths = sorted(histogram)
    if len(lengths) <= max_buckets:
        return lengths
    cumulative_counts = np.array(
        [0, *accumulate(histogram[length] for length in lengths)], dtype=np.int64
    )
    cost = np.full((max_buckets + 1, len(lengths) + 1), 2**62, dtype=np.int64)
    cost[0, 0] = 0
    best_split = np.zeros_like(cost)
    for j, length in enumerate(lengths, 1):
        split_costs = (
            cost[:-1, :j] + (cumulative_counts[j] - cumulative_counts[:j]) * length
        )
        best_split[1:, j] = split_costs.argmin(axis=1)
        cost[1:, j] = split_costs[np.arange(max_buckets), best_split[1:, j]]

    boundaries, end = [], len(lengths)
    for k in range(max_buckets, 0, -1):
        boundaries.append(lengths[end - 1])
        end = best_split[k, end]
    return boundaries[::-1]


def _chunk_sequences(docs: DataFrame, length: Column, max_length: int) -> DataFrame:
    doc_lengths = docs.select(
        "doc_id", F.greatest(length, F.lit(0)).cast("long").alias("length")
    )
    last_chunk = floor_divide(F.greatest(F.col("length") - 1, F.lit(0)), max_length)
    chunks = doc_lengths.select(
        "doc_id", "length", F.explode(F.sequence(F.lit(0), last_chunk)).alias("chunk")
    )
    start = F.col("chunk") * max_length
    n_tokens = F.least(F.col("length") - start, F.lit(max_length))
    return chunks.select(
        "doc_id", start.alias("token_start"), n_tokens.alias("n_tokens")
    )


def _chunk_tokens(
    docs: DataFrame, tokens: Column, max_length: int, are_words: bool
) -> DataFrame:
    def split_into_chunks(doc_tokens: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.nullifzero(F.array_size(doc_tokens)), F.lit(max_length)
        )
        return F.transform(starts, lambda start: F.slice(doc_tokens, start, max_length))

    content = F.array_join("tokens", " ") if are_words else F.col("tokens")
    return docs.select(
        "doc_id", F.posexplode(let(tokens, split_into_chunks)).alias("chunk", "tokens")
    ).select(
        "doc_id",
        (F.col("chunk").cast("long") * max_length).alias("token_start"),
        F.size("tokens").cast("long").alias("n_tokens"),
        # Hashing an array skips nulls, so also hash its string form to capture their positions.
        F.xxhash64("tokens", content.cast("string")).alias("digest"),
        content.alias("tokens"),
    )


def _assign_batch_slots(sequences: DataFrame, settings: PackingSettings) -> DataFrame:
    """Add each sequence's bucket, padding, batch and slot. All input columns are tie-breakers for the seeded order."""
    sequences = Stages(sequences.sparkSession, "sequences").save(sequences)
    non_empty = sequences.filter("n_tokens > 0")
    # Safe to collect: the histogram has at most max_length rows, regardless of corpus size.
    histogram = dict(non_empty.groupBy("n_tokens").count().collect())
    boundaries = optimal_boundaries(histogram, settings.buckets) or [
        settings.max_length
    ]

    eligible_boundaries = F.filter(
        F.lit(boundaries), lambda boundary: boundary >= F.col("n_tokens")
    )
    sort_hash = F.xxhash64(F.lit(settings.seed), "doc_id", "token_start")
    bucketed = non_empty.withColumns(
        {
            "bucket_length": F.array_min(eligible_boundaries).cast("long"),
            "draw": sort_hash,
        }
    )
    numbered = ordered.number_rows(
        bucketed, ["bucket_length", "draw", *sequences.columns]
    )

    layout = translate(
        F.col("bucket_length"),
        _bucket_layouts(histogram, boundaries, settings.batch_tokens),
    )
    index_in_bucket = F.col("row_no") - 1 - layout["first_row"]
    assigned = numbered.select(
        *sequences.columns,
        "bucket_length",
        (F.col("bucket_length") - F.col("n_tokens")).alias("padding"),
        (
            layout["first_batch"]
            + F.call_function("div", index_in_bucket, layout["slots"])
        ).alias("batch_id"),
        (index_in_bucket % layout["slots"]).alias("slot"),
    )
    return assigned.unionByName(
        sequences.filter("n_tokens = 0"), allowMissingColumns=True
    )


def _bucket_layouts(
    histogram: Mapping[int, int], boundaries: list[int], batch_tokens: int
) -> dict[int, Column]:
    """Map each bucket boundary to the bucket's row offset, first batch id and number of slots per batch."""
    bucket_counts = Counter()
    for length, count in histogram.items():
        bucket_counts[boundaries[bisect_left(boundaries, length)]] += count
    layouts, first_row, first_batch = {}, 0, 0
    for boundary in boundaries:
        slots = batch_tokens // boundary
        fields = {"first_row": first_row, "first_batch": first_batch, "slots": slots}
        layouts[boundary] = F.struct(
            *(F.lit(value).cast("long").alias(name) for name, value in fields.items())
        )
        first_row += bucket_counts[boundary]
        first_batch += -(-bucket_counts[boundary] // slots)
    return layouts
