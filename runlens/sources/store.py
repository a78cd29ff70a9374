"""Versioned Parquet tables with atomic commits.

Plain Parquet cannot be updated safely in place: an interrupted overwrite leaves a partial table. Here every write
goes to a new folder and is committed by creating a small version file that lists the table's folders::

    <location>/_versions/0000000002.json
    <location>/write=0000000001-9f2c41d7/day=2024-01-29/part-....parquet
    <location>/write=0000000002-03ab77e1/day=2024-01-30/part-....parquet

Readers use the latest version file, so an interrupted job leaves the previous version current. Files are never
overwritten, and a writer deletes only its own expired data. A table supports one writer at a time.
"""

import json
import uuid
from collections import Counter
from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from runlens.plans.latest import latest
from runlens.session import configure
from runlens.sources.folder import Folder

# Number of versions a streaming writer retains, so that readers of an older version can still find its files.
RETAINED_VERSIONS = 100

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_EMPTY_PARTITION = "(empty)"


class MergeOnReadSpec(NamedTuple):
    """Merge-on-read rule: keep the latest row per key by the SQL expressions in ``order``, unless it is a tombstone."""

    key: list[str]
    order: list[str]
    delete_marker: str | None = None

    def winners(self, stored_rows: DataFrame) -> DataFrame:
        """Return the latest row for each key, including tombstones."""
        return latest(stored_rows, self.key, [F.expr(expr) for expr in self.order])

    def of(self, stored_rows: DataFrame) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        rows = self.winners(stored_rows)
        return (
            rows.filter(~F.col(self.delete_marker)).drop(self.delete_marker)
            if self.delete_marker
            else rows
        )


@dataclass(frozen=True)
class Version:
    """A table snapshot. ``notes`` holds writer-defined metadata, committed atomically with the data."""

    number: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)
    # The MergeOnReadSpec fields, if the table also stores superseded rows.
    current_rows: Sequence | None = None
    sort_by: Sequence[str] = ()

    @property
    def writes(self) -> list[str]:
        """The write directories that hold this version's data, oldest first."""
        return list(dict.fromkeys(_parse_write_dir(folder) for folder in self.folders))


class Table:
    """A versioned Parquet table. An instance sees the latest version as of its creation, plus its own writes.

    Each file is sorted by the ``sort_by`` columns. If the first is a string column, such as an id, it also gets a
    Parquet Bloom filter, so point lookups skip the row groups and pages that do not contain the value.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition_by: str | None = None,
        merge_spec: MergeOnReadSpec | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.spark = configure(spark)
        self.folder = Folder(spark, location)
        latest_file = self.folder.last_name("_versions/*.json")
        self.version = (
            Version(**json.loads(self.folder.read_text(f"_versions/{latest_file}")))
            if latest_file
            else Version()
        )
        self.partition_by = partition_by or self.version.partition_by
        self.current_rows = merge_spec
        self.sort_by = list(sort_by or self.version.sort_by)
        self._own_versions: list[Version] = []
        self._own_writes: set[str] = set()

    @property
    def exists(self) -> bool:
        """Whether any version has been published."""
        return self.version.number > 0

    def read(self) -> DataFrame:
        """Read the table's current rows. Filters on the partition column prune partitions."""
        spec_fields = self.version.current_rows
        return (
            MergeOnReadSpec(*spec_fields).of(self.read_stored())
            if spec_fields
            else self.read_stored()
        )

    def read_stored(
        self,
        writes: Collection[str] | None = None,
        partitions: Iterable[date | int | None] | None = None,
    ) -> DataFrame:
        """Read unmerged rows, optionally limited to the given writes or partitions. Other folders are not listed."""
        if not self.exists:
            raise FileNotFoundError(
                f"No table has been published at {self.folder.location}"
            )
        schema = StructType.fromJson(self.version.schema)
        folders = [
            folder
            for folder in self.version.folders
            if writes is None or _parse_write_dir(folder) in writes
        ]
        if partitions is not None:
            partition_dirs = self._partitions(partitions)
            folders = [
                folder
                for folder in folders
                if _parse_partition_dir(folder) in partition_dirs
            ]
        reader = self.spark.read.schema(schema).option("basePath", self.folder.location)
        rows = reader.parquet(*map(self.folder.url, folders)).select(*schema.names)
        partition_col = self.version.partition_by
        if _is_string_column(schema, partition_col):
            rows = rows.withColumn(
                partition_col,
                F.url_decode(F.replace(partition_col, F.lit(_EMPTY_PARTITION))),
            )
        return rows

    def days(self, written_after: int = 0) -> set[date | None]:
        """Return the non-empty date partitions, optionally only those written after version ``written_after``."""
        min_prefix = _write_prefix(written_after + 1)
        return {
            _parse_partition_day(folder)
            for folder in self.version.folders
            if folder >= min_prefix
        }

    def writes_per_day(self) -> Counter[date | None]:
        """Count the writes that hold data for each date partition."""
        return Counter(map(_parse_partition_day, self.version.folders))

    def append(self, rows: DataFrame, **notes) -> "Table":
        """Append ``rows`` to the table."""
        return self._publish(rows, self.version.folders, notes)

    def replace(self, rows: DataFrame, **notes) -> "Table":
        """Replace the table's entire contents with ``rows``."""
        return self._publish(rows, [], notes)

    def replace_days(
        self, rows: DataFrame, days: Iterable[date | None], **notes
    ) -> "Table":
        """Replace the given date partitions with ``rows``, appending any rows that belong to other days.

        A replaced partition that receives no rows is dropped.
        """
        replaced_dirs = self._partitions(days)
        retained_folders = [
            folder
            for folder in self.version.folders
            if _parse_partition_dir(folder) not in replaced_dirs
        ]
        return self._publish(rows, retained_folders, notes)

    def replace_writes(
        self, rows: DataFrame, writes: Sequence[str], **notes
    ) -> "Table":
        """Replace the data from the given writes with ``rows``."""
        retained_folders = [
            folder
            for folder in self.version.folders
            if _parse_write_dir(folder) not in writes
        ]
        return self._publish(rows, retained_folders, notes)

    def expire(self, keep: int | None = None) -> None:
        """Expire all but this instance's last ``keep`` versions and delete the data it wrote that becomes unreferenced.

        This stops a long-running stream from filling up storage. Use ``unused_writes`` to find data from earlier runs.
        """
        while len(self._own_versions) > max(
            RETAINED_VERSIONS if keep is None else keep, 1
        ):
            expired = self._own_versions.pop(0)
            successor = self._own_versions[0]
            self.folder.remove(_version_file(expired.number))
            for unused_dir in {*expired.folders, *expired.writes} - {
                *successor.folders,
                *successor.writes,
            }:
                if _parse_write_dir(unused_dir) in self._own_writes:
                    self.folder.remove(unused_dir)

    def unused_writes(self) -> list[str]:
        """List superseded and incomplete write directories, which can be deleted once old versions have no readers."""
        active_writes = set(self.version.writes)
        next_prefix = _write_prefix(self.version.number + 1)
        return [
            self.folder.url(name)
            for name in self.folder.names("write=*")
            if name not in active_writes and name < next_prefix
        ]

    def _partitions(self, values: Iterable[date | int | None]) -> set[str]:
        return {
            f"{self.partition_by}={_NULL_PARTITION if value is None else value}"
            for value in values
        }

    def _publish(
        self, rows: DataFrame, retained_folders: list[str], notes: dict
    ) -> "Table":
        if retained_folders and self.partition_by != self.version.partition_by:
            raise ValueError(
                f"{self.folder.location} is partitioned by {self.version.partition_by}"
            )
        version_number = self.version.number + 1
        write_dir = _write_prefix(version_number) + uuid.uuid4().hex[:8]
        folders = retained_folders + self._write(rows, write_dir)
        schema = rows.schema.jsonValue()
        version = Version(
            version_number,
            schema,
            self.partition_by,
            folders,
            notes,
            self.current_rows,
            self.sort_by,
        )
        self.folder.create_text(
            _version_file(version_number), json.dumps(asdict(version))
        )
        self.version = version
        self._own_versions.append(version)
        self._own_writes.add(write_dir)
        return self

    def _write(self, rows: DataFrame, write_dir: str) -> list[str]:
        partition_col = self.partition_by
        if partition_col is None:
            self._writer(rows).parquet(self.folder.url(write_dir))
            return [write_dir]
        if _is_string_column(rows.schema, partition_col):
            # Spark reads an empty partition value back as null, and not every file system supports non-ASCII names.
            encoded = F.when(F.col(partition_col) == "", _EMPTY_PARTITION).otherwise(
                F.url_encode(partition_col)
            )
            rows = rows.withColumn(partition_col, encoded)
        # Rebalance so that small partitions produce one file and large ones are split across tasks.
        self._writer(rows.hint("rebalance", partition_col), partition_col).partitionBy(
            partition_col
        ).parquet(self.folder.url(write_dir))
        return [
            f"{write_dir}/{name}"
            for name in self.folder.names(f"{write_dir}/{partition_col}=*")
        ]

    def _writer(self, rows: DataFrame, *partition_by: str) -> DataFrameWriter:
        if not self.sort_by:
            return rows.write
        writer = rows.sortWithinPartitions(*partition_by, *self.sort_by).write
        sort_key = self.sort_by[0]
        # Parquet builds candidate filters of up to 1 MB and keeps the smallest one that fits the row group.
        bloom_filter_options = {
            f"parquet.bloom.filter.enabled#{sort_key}": "true",
            f"parquet.bloom.filter.candidates.number#{sort_key}": "10",
            "parquet.bloom.filter.adaptive.enabled": "true",
        }
        return (
            writer.options(**bloom_filter_options)
            if _is_string_column(rows.schema, sort_key)
            else writer
        )


def publish(
    rows: DataFrame, location: str, partition_by: str | None = None
) -> DataFrame:
    """Replace the contents of the table at ``location`` with ``rows`` and read it back."""
    return Table(rows.sparkSession, location, partition_by).replace(rows).read()


def publish_if_requested(rows: DataFrame, output: str | None) -> DataFrame:
    """Return a query result, publishing it first if ``output`` is set."""
    return publish(rows, output) if output else rows


def _version_file(version_number: int) -> str:
    return f"_versions/{version_number:010d}.json"


def _write_prefix(version_number: int) -> str:
    return f"write={version_number:010d}-"


def _parse_write_dir(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition_dir(folder: str) -> str:
    return folder.partition("/")[2]


def _parse_partition_day(folder: str) -> date | None:
    value = folder.rpartition("=")[2]
    return None if value == _NULL_PARTITION else date.fromisoformat(value)


def _is_string_column(schema: StructType, column: str | None) -> bool:
    return column is not None and isinstance(schema[column].dataType, StringType)
