"""A streaming source that tails files as lines are appended, one file per host.

Spark's file source reads a file only once, when it first appears. This source uses the size of each file as its offset,
so a micro-batch contains the bytes appended since the previous one. The driver only lists the files. Executors read
the new bytes in non-overlapping ranges and split them on newlines; Spark then merges the fragments at range boundaries
and assigns line numbers. Files are opened through PyArrow, which must have access to the file system.
"""

import json
import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from runlens.sources.folder import Folder

RANGE_BYTES = 32 << 20
LINE_COLUMNS = (
    "host_name",
    "line_no",
    "start_byte",
    "content",
    "is_ended",
    "file_size",
)

_PIECE_SCHEMA = """
    host_name string, file_size bigint, range_start bigint, place bigint, start_byte bigint, content binary,
    is_ended boolean
"""
_IS_INNER = "place > 0 AND is_ended"
_PIECES_PER_BATCH = 10_000
# Estimated cost of opening a file, added to each range's size when packing small ranges into one task.
_FILE_OPEN_COST_BYTES = 256 << 10
# Sentinel range starts that sort the pending partial line and a replaced file's terminator before a batch's ranges.
_WAITING, _REPLACED = -2, -1


def tail_files(
    spark: SparkSession,
    folder: str,
    file_name: str,
    start_offsets: Mapping[str, int],
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Stream line fragments from each ``<folder>/<host>/<file_name>``, starting at the host's given byte offset."""
    if range_bytes < 1:
        raise ValueError("range_bytes must be at least 1")
    # Without this, an availableNow query would stop right after replaying an uncommitted batch.
    spark.conf.set("spark.sql.streaming.triggerAvailableNowWrapper.enabled", "true")
    spark.dataSource.register(_FileTailDataSource)
    reader = spark.readStream.format(_FileTailDataSource.name())
    options = {
        "file_name": file_name,
        "sizes": json.dumps(start_offsets),
        "range_bytes": range_bytes,
    }
    return reader.load(folder=Folder(spark, folder).qualified, **options)


def merge_boundary_fragments(
    fragments: DataFrame, pending_lines: DataFrame | None
) -> DataFrame:
    """Merge the first and last fragments of a batch's byte ranges into numbered lines with ``LINE_COLUMNS``.

    ``pending_lines`` holds each file's unterminated line before the batch, and the result includes the one after it;
    that line may be empty. Fragments already covered by ``pending_lines`` are ignored, so replays are idempotent.
    """
    boundary_fragments = fragments.filter(f"NOT ({_IS_INNER})")
    if pending_lines is not None:
        pending_fragments = pending_lines.withColumns(
            {"range_start": F.lit(_WAITING), "place": F.col("line_no") - 1}
        )
        boundary_fragments = boundary_fragments.unionByName(
            pending_fragments.drop("line_no")
        )
    # The index of a range's last fragment equals the number of newlines in that range.
    window = Window.partitionBy("host_name").orderBy("range_start", "place")
    previous_size = F.max(F.when(F.col("range_start") == _WAITING, F.col("file_size")))
    fragment = F.struct(
        "range_start",
        "place",
        "start_byte",
        "file_size",
        F.col("content").cast("string").alias("text"),
    )
    return (
        boundary_fragments.withColumns(
            {
                "line_no": 1 + F.sum("place").over(window),
                "size_before": previous_size.over(window),
            }
        )
        .filter(f"range_start = {_WAITING} OR NOT file_size <=> size_before")
        .groupBy("host_name", "line_no")
        .agg(
            F.sort_array(F.collect_list(fragment)).alias("parts"),
            F.bool_or("is_ended").alias("is_ended"),
        )
        .selectExpr(
            "host_name",
            "line_no",
            "parts[0].start_byte AS start_byte",
            "binary(array_join(parts.text, '')) AS content",
            "is_ended",
            "element_at(parts, -1).file_size AS file_size",
            "filter(parts, part -> part.place = 0).range_start AS ranges_begun",
        )
    )


def get_complete_lines(fragments: DataFrame, boundary_lines: DataFrame) -> DataFrame:
    """Return all lines completed by a batch, given the result of ``merge_boundary_fragments``.

    Interior fragments are numbered without a shuffle.
    """
    ranges = boundary_lines.select(
        "host_name", F.explode("ranges_begun").alias("range_start"), "line_no"
    )
    # Safe to broadcast: the driver already held all of these ranges in memory when planning them.
    interior_lines = fragments.filter(_IS_INNER).join(
        F.broadcast(ranges), ["host_name", "range_start"]
    )
    numbered = interior_lines.withColumn("line_no", F.col("line_no") + F.col("place"))
    return numbered.select(*LINE_COLUMNS).union(
        boundary_lines.filter("is_ended").select(*LINE_COLUMNS)
    )


class _ByteRange(NamedTuple):
    host_name: str
    file_size: int
    start: int
    length: int


class _FileTailDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "growing_files"

    def schema(self) -> str:
        return _PIECE_SCHEMA

    def streamReader(self, schema) -> "_Reader":
        return _Reader(self.options, schema.names)


class _Reader(DataSourceStreamReader):
    def __init__(self, options: Mapping[str, str], columns: list[str]):
        self._uri = quote(re.sub("^s3a:", "s3:", options["folder"]), safe=":/@")
        self._file_name = options["file_name"]
        self._range_bytes = int(options["range_bytes"])
        self._initial_sizes = self._sizes = dict(
            sorted(json.loads(options["sizes"]).items())
        )
        self._columns = columns

    def initialOffset(self) -> dict[str, int]:
        return self._initial_sizes

    def latestOffset(self) -> dict[str, int]:
        """Return each host's file size, keeping the last known size for missing files.

        Hosts are sorted because Spark compares offsets as serialized strings.
        """
        fs, folder = FileSystem.from_uri(self._uri)
        entries = fs.get_file_info(FileSelector(folder, allow_not_found=True))
        hosts = [entry for entry in entries if entry.type == FileType.Directory]
        files = fs.get_file_info([f"{host.path}/{self._file_name}" for host in hosts])
        current_sizes = {
            host.base_name: file.size
            for host, file in zip(hosts, files, strict=True)
            if file.is_file
        }
        self._sizes = dict(sorted((self._sizes | current_sizes).items()))
        return self._sizes

    def partitions(
        self, start: dict[str, int], end: dict[str, int]
    ) -> list[InputPartition]:
        input_partitions, remaining_bytes = [], 0
        for byte_range in self._ranges(start, end):
            if byte_range.length > remaining_bytes:
                input_partitions.append(InputPartition([]))
                remaining_bytes = self._range_bytes
            input_partitions[-1].value.append(byte_range)
            remaining_bytes -= byte_range.length + _FILE_OPEN_COST_BYTES
        return input_partitions

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        """Split each byte range on newlines. A range with n newlines yields n + 1 fragments, the last unterminated."""
        for byte_range in partition.value:
            fragments = pc.split_pattern(
                pa.array([self._bytes(byte_range)]), b"\n"
            ).flatten()
            indices = np.arange(len(fragments))
            lengths = pc.binary_length(fragments).to_numpy().astype(np.int64) + 1
            range_columns = [
                pa.repeat(value, len(fragments))
                for value in (
                    byte_range.host_name,
                    byte_range.file_size,
                    byte_range.start,
                )
            ]
            fragment_columns = [
                indices,
                byte_range.start + lengths.cumsum() - lengths,
                fragments,
                indices < len(fragments) - 1,
            ]
            yield from pa.table(
                [*range_columns, *fragment_columns], self._columns
            ).to_batches(_PIECES_PER_BATCH)

    def _ranges(
        self, start: dict[str, int], end: dict[str, int]
    ) -> Iterator[_ByteRange]:
        """Yield the byte ranges between two offsets. A file that shrank is treated as replaced and read from byte 0."""
        for host_name, size in end.items():
            offset = start.get(host_name, 0)
            if size < offset:
                yield _ByteRange(host_name, size, _REPLACED, 1)
                offset = 0
            for range_start in range(offset, size, self._range_bytes):
                yield _ByteRange(
                    host_name,
                    size,
                    range_start,
                    min(self._range_bytes, size - range_start),
                )

    def _bytes(self, byte_range: _ByteRange) -> bytes:
        if byte_range.start == _REPLACED:
            return b"\n"
        fs, folder = FileSystem.from_uri(self._uri)
        path = f"{folder}/{byte_range.host_name}/{self._file_name}"
        with fs.open_input_file(path) as file:
            content = file.read_at(byte_range.length, byte_range.start)
        if len(content) < byte_range.length:
            raise OSError(
                f"{path} lost bytes before they were read; to go on without them, use a new checkpoint"
            )
        return content
