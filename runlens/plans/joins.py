"""Join helpers that handle skewed keys.

Most joins in the library match one definition to many fact rows. They use no broadcast hint, because the catalog
grows with the workspace: Spark broadcasts it while its measured size allows, and otherwise shuffles both sides and
splits skewed partitions across multiple tasks.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.columns import with_columns_evaluated_once, total

# Maximum broadcast size, and the per-row overhead in a join hash table.
BROADCAST_BYTES = 48 << 20
_ROW_OVERHEAD_BYTES = 96

# The Bloom filter has at most 2 ** 20 64-bit words, and each key sets up to _BITS_PER_KEY bits in a single word.
_WORD_INDEX_BITS = 20
_BITS_PER_KEY = 5


def estimate_join_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression estimating the DataFrame's size in bytes as the build side of a hash join."""
    return total(estimate_join_row_bytes(*df.columns))


def estimate_join_row_bytes(*columns: str) -> Column:
    """Estimate the bytes that one row with these columns contributes to ``estimate_join_bytes``."""
    return F.octet_length(F.struct(*columns).cast("string")) + _ROW_OVERHEAD_BYTES


def by_size(df: DataFrame, size: int) -> DataFrame:
    """Hint a broadcast join if ``size`` (from ``estimate_join_bytes``) is within the limit, else a sort-merge join.

    This overrides Spark's own size estimate, which does not account for the rows added by an explode.
    """
    return df.hint("broadcast" if size <= BROADCAST_BYTES else "merge")


def bloom_filter_by_keys(
    rows: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is in ``batch``, plus some false positives, without shuffling ``rows``.

    Key matching is null-safe. The batch's keys are stored in a Bloom filter, represented as a table of its nonzero
    words. Its size is bounded regardless of the batch size: the false positive rate is below 1% for up to four
    million keys, and increases beyond that.
    """
    return split_by_keys(rows, batch, key)[0]


def split_by_keys(
    rows: DataFrame, batch: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``batch`` and definite non-matches; see ``bloom_filter_by_keys``."""
    key_hash = F.xxhash64(*key)
    word_index = key_hash.bitwiseAND(2**_WORD_INDEX_BITS - 1)
    bit_positions = (
        F.shiftright(key_hash, _WORD_INDEX_BITS + 6 * i).bitwiseAND(63)
        for i in range(_BITS_PER_KEY)
    )
    mask = reduce(
        lambda acc, place: acc.bitwiseOR(_bit_mask(place)), bit_positions, F.lit(0)
    )
    bloom_filter = batch.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi"), rows.join(
        F.broadcast(bloom_filter), might_contain, "left_anti"
    )


def join_summary(
    facts: DataFrame, summary: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join fact rows to a summary that has just been aggregated by the join key.

    Spark splits a skewed partition only if both sides come directly from a shuffle, but it would reuse the summary's
    existing partitioning. Re-deriving the key columns hides that partitioning from the optimizer.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return facts.join(
        with_columns_evaluated_once(summary, **{key: F.col(key) for key in join_keys}),
        join_keys,
        how,
    )


def range_join(
    points: DataFrame, ranges: DataFrame, key: str, time: str, start: str, end: str
) -> DataFrame:
    """Join each range to the distinct points with the same key whose time is in ``[start, end)``.

    Joining on the key alone would compare every range of a hot key with all its points. Instead, time is split into
    bins with a power-of-two width, chosen per range so that the range overlaps at most three bins. Each point is
    replicated only for the bin widths used by its key's ranges, and compared only with ranges that overlap its bin.
    """
    duration_micros = F.unix_micros(end) - F.unix_micros(start)
    ranges = ranges.filter(duration_micros > 0).withColumn(
        "_scale", F.floor(F.log2(duration_micros)).cast("int")
    )
    scales_by_key = ranges.groupBy(key).agg(F.collect_set("_scale").alias("_scales"))
    binned_points = (
        join_summary(points, scales_by_key, key)
        .select(*points.columns, F.explode("_scales").alias("_scale"))
        .distinct()
        .withColumn("_cell", _cell(time))
    )
    binned_ranges = ranges.withColumn(
        "_cell", F.explode(F.sequence(_cell(start), _cell(end)))
    )
    return (
        binned_ranges.join(binned_points, [key, "_scale", "_cell"])
        .filter((F.col(time) >= F.col(start)) & (F.col(time) < F.col(end)))
        .drop("_scale", "_cell")
    )


def _cell(time: str) -> Column:
    return F.call_function("shiftright", F.unix_micros(time), F.col("_scale"))


def _bit_mask(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), place.cast("int"))
