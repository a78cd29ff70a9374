"""Incremental upserts and appends for stored tables. A batch with no changes does not publish a new version."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from runlens.functions.columns import ColumnOrName
from runlens.plans.joins import bloom_filter_by_keys
from runlens.plans.materialize import Stages, cached
from runlens.sources.store import Table

KNOWN_NEW = "_known_new"

# After this many consecutive appends smaller than _SMALL_WRITE_BYTES, the next append compacts them.
_COMPACTION_WRITE_COUNT = 8
_SMALL_WRITE_BYTES = 64 << 20
# A day partition spread across this many writes is compacted the next time it receives rows.
_MOST_WRITES_PER_DAY = 8


def collect_distinct_days(
    rows: DataFrame, day: ColumnOrName = "day"
) -> set[date | None]:
    """Collect the distinct days to the driver. The result size is bounded by the date range."""
    return {row[0] for row in rows.select(day).distinct().collect()}


def upsert_by_day(
    table: Table,
    rows: DataFrame,
    key: str,
    order: Sequence[ColumnOrName],
    initial: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``rows`` (one per key), updating an existing row only if the incoming one is newer by ``order``.

    The table is partitioned by ``day``. A partition that gains or loses rows is rewritten if it contains a key from the
    batch, and appended to otherwise. For partitions that are not rewritten, only the key and ordering columns are read,
    and a Bloom filter on the batch's keys keeps their rows out of the shuffle. A new table is seeded from ``initial``.
    Columns missing on either side are filled with null. Returns the key and ``action`` (inserted or updated) of each
    upserted row.
    """
    existing = table.read() if table.exists else initial
    if existing is None:
        table.replace(rows)
        return rows.selectExpr(key, "'inserted' AS action")

    version = F.struct(*order)
    stored_versions = existing.unionByName(
        rows.limit(0), allowMissingColumns=True
    ).select(key, F.struct(version.alias("version"), "day").alias("stored"))
    is_newer = F.isnull("stored") | (version > F.col("stored.version"))
    stored_days = _day_set("stored.day", F.isnotnull("stored"))
    match_observation = Observation()
    joined = rows.join(
        bloom_filter_by_keys(stored_versions, rows, [key]), key, "left"
    ).observe(match_observation, stored_days.alias("days"))
    changes, affected_days = Stages(table.spark, "changes").save_and_observe(
        joined.filter(is_newer), F.concat(_day_set("day", F.lit(True)), stored_days)
    )

    def apply_changes(target: DataFrame) -> DataFrame:
        unchanged = target.join(changes.select(key), key, "left_anti")
        return unchanged.unionByName(changes.drop("stored"), allowMissingColumns=True)

    if not table.exists:
        table.replace(apply_changes(existing))
    elif affected_days:
        fragmented_days = {
            day
            for day, write_count in table.writes_per_day().items()
            if write_count >= _MOST_WRITES_PER_DAY
        }
        days_to_rewrite = set(affected_days) & {
            *match_observation.get["days"],
            *fragmented_days,
        }
        table.replace_days(
            apply_changes(table.read_stored(partitions=days_to_rewrite)),
            days_to_rewrite,
        )
    return changes.selectExpr(
        key, "if(stored IS NULL, 'inserted', 'updated') AS action"
    )


def append_new_rows(
    table: Table, rows: DataFrame, key: Sequence[str], all_new: bool = False
) -> None:
    """Append the ``rows`` (one per key) whose key is not already in the table. Key comparison is null-safe.

    If the table is partitioned by ``day``, the key must determine the day, and only the batch's partitions are read.
    Rows flagged in the ``KNOWN_NEW`` column trigger no reads. Small appends are compacted periodically.
    With ``all_new``, the caller guarantees that the batch is non-empty and has no existing keys, saving a pass over it.
    """
    needs_lookup = ~F.col(KNOWN_NEW) if KNOWN_NEW in rows.columns else F.lit(True)
    if not table.exists:
        table.replace(rows.drop(KNOWN_NEW))
        return
    if all_new:
        _append_with_compaction(table, rows.drop(KNOWN_NEW))
        return
    needs_lookup_by_day = dict(
        rows.groupBy("day" if table.partition_by else F.lit("all"))
        .agg(F.bool_or(needs_lookup))
        .collect()
    )
    if days := [day for day, should_read in needs_lookup_by_day.items() if should_read]:
        existing = bloom_filter_by_keys(
            table.read_stored(partitions=days if table.partition_by else None),
            rows,
            key,
        )
        keys_match = F.struct(*key) == F.col("stored_key")
        with cached(
            rows.join(
                existing.select(F.struct(*key).alias("stored_key")),
                keys_match,
                "left_anti",
            )
        ) as new_rows:
            if new_rows.count():
                _append_with_compaction(table, new_rows.drop(KNOWN_NEW))
    elif needs_lookup_by_day:
        _append_with_compaction(table, rows.drop(KNOWN_NEW))


def _day_set(day: str, condition: Column) -> Column:
    """Aggregate the distinct days of rows matching ``condition``. Wrapping each day in a struct preserves null."""
    return F.collect_set(F.when(condition, F.struct(F.col(day).alias("day"))))["day"]


def _append_with_compaction(table: Table, rows: DataFrame) -> None:
    recent_writes = table.version.writes[-_COMPACTION_WRITE_COUNT:]
    if len(recent_writes) == _COMPACTION_WRITE_COUNT and all(
        table.folder.size(write_dir) < _SMALL_WRITE_BYTES for write_dir in recent_writes
    ):
        table.replace_writes(
            rows.unionByName(
                table.read_stored(recent_writes), allowMissingColumns=True
            ),
            recent_writes,
        )
    else:
        table.append(rows)
