"""A merge-on-read table that supports streaming upserts without a full rewrite on every batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from runlens.sources.store import MergeOnReadSpec, Table


class KeyedTable(Table):
    """A table that exposes the latest upserted row for each key, as ranked by the SQL expressions in ``order``.

    The result does not depend on when or how often a row arrives, so late rows and replayed batches are safe.
    An upsert only adds a write, and readers deduplicate by key. Recent writes are compacted once their combined size
    reaches that of the preceding write, so the number of writes stays logarithmic in the table's size.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: Sequence[str],
        order: Sequence[str],
        delete_marker: str | None = None,
        partition_by: str | None = None,
    ):
        sort_by = [column for column in key if column != partition_by]
        super().__init__(
            spark,
            location,
            partition_by,
            MergeOnReadSpec(list(key), list(order), delete_marker),
            sort_by,
        )

    def upsert(self, rows: DataFrame) -> None:
        """Upsert ``rows``. A row replaces the current row for its key only if it is newer by ``order``."""
        writes_to_compact = self._outgrown_writes()
        if writes_to_compact:
            rows = rows.unionByName(self.read_stored(writes=writes_to_compact))
        self.replace_writes(self.current_rows.winners(rows), writes_to_compact).expire()

    def _outgrown_writes(self) -> list[str]:
        writes = self.version.writes
        sizes = [self.folder.size(write_dir) for write_dir in writes]
        return next(
            (
                writes[index:]
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            ),
            [],
        )
