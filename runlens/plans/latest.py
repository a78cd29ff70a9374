"""Helpers for deduplicating rows and selecting the latest row per key."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.columns import ColumnOrName
from runlens.plans.joins import split_by_keys
from runlens.plans.materialize import Stages

# Above this many duplicate keys, the Bloom filter has too many false positives to justify an extra scan.
_MOST_REPEATED_KEYS = 16_000_000


def latest(
    df: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the full row with the highest ``order`` values for each key; nulls rank lowest.

    Uses an aggregate instead of a window to get map-side partial aggregation, so even a key with a billion rows
    shuffles only one row per task.
    """
    value_columns = [column for column in df.columns if column not in key]
    latest_df = df.groupBy(*key).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order)).alias("_latest")
    )
    return latest_df.selectExpr(
        *(column if column in key else f"_latest.{column}" for column in df.columns)
    )


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Remove duplicate rows, with map-side deduplication before the shuffle.

    Spark does this automatically for batch input. For a stream it would shuffle every duplicate of a hot row to the
    task that holds its state, so each task first deduplicates its own Arrow batches.
    """
    return (
        df.mapInArrow(_deduplicate_batches, df.schema) if df.isStreaming else df
    ).distinct()


def deduplicate_wide_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Remove duplicate rows from a wide table whose narrow ``key`` is mostly unique.

    Counts the keys first, and shuffles full rows only for keys that may be duplicated. Input backed by fewer than two
    files is shuffled in full: a micro-batch is expensive to read twice, and a single file may get only one task.
    """
    if len(df.inputFiles()) < 2:
        return df.distinct()
    duplicate_counts = (
        df.groupBy(*key).agg(F.count("*").alias("_rows")).filter("_rows > 1")
    )
    duplicate_keys, key_count = Stages(df.sparkSession, "copies").save_and_measure(
        duplicate_counts, F.count("*")
    )
    if key_count == 0:
        return df
    if key_count > _MOST_REPEATED_KEYS:
        return df.distinct()
    candidates_df, unique_df = split_by_keys(df, duplicate_keys, key)
    return unique_df.unionByName(candidates_df.distinct())


def split_duplicate_candidates(
    df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``key`` may be duplicated and those whose key is guaranteed to be unique.

    Key matching is null-safe. Only key hashes are shuffled, so hash collisions count as possible duplicates.
    """
    hashed_df = df.withColumn("_hash", F.xxhash64(*key))
    duplicate_counts = hashed_df.groupBy("_hash").count().filter("count > 1")
    duplicate_hashes, hash_count = Stages(df.sparkSession, "repeats").save_and_measure(
        duplicate_counts, F.count("*")
    )
    if hash_count == 0:
        return df.limit(0), df
    if hash_count > _MOST_REPEATED_KEYS:
        return df, df.limit(0)
    candidates_df, unique_df = split_by_keys(hashed_df, duplicate_hashes, ["_hash"])
    return candidates_df.drop("_hash"), unique_df.drop("_hash")


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        deduplicated = (
            pa.table(batch)
            .group_by(batch.schema.names, use_threads=False)
            .aggregate([])
        )
        yield from deduplicated.cast(batch.schema).to_batches()
