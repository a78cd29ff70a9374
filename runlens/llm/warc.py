"""Write, index and read web archives (WARC 1.1).

An archive compressed as a single gzip stream can only be read sequentially. ``normalise_archives`` decompresses it
once, rewrites each record as a separate gzip member, and writes a sidecar offset index. This gives random access to
records and makes the archive splittable across tasks.
"""

import base64
import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from runlens.functions.columns import let
from runlens.llm.frames import materialize_lookup
from runlens.llm.text import coalesce_text
from runlens.plans.materialize import Stages
from runlens.sources.folder import Folder

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SUFFIX = ".idx"

_RECORD_END = "\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CHUNK_BYTES, _BATCH_BYTES = 1 << 20, 16 << 20

_REPORT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "records": pa.int64(),
        "damage": pa.string(),
    }
)
_INDEX_SCHEMA = "archive string, offset long, length long, record_id string, record_type string, url string"
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to_record": pa.string(),
        "refers_to_page": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


class CorruptArchiveError(ValueError):
    """Raised when a WARC record is malformed or truncated."""


def write_archives(
    pages_df: DataFrame, location: str, date: str, min_revisit_bytes: int = 1000
) -> None:
    """Write one record per row of ``page_id, url, html`` to a new folder, as single-stream gzip archives.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID is stored as a
    response and the rest as revisit records. ``date`` is the crawl timestamp, e.g. ``2024-01-31T00:00:00Z``.

    Null HTML becomes an empty payload, and a null URL becomes ``about:blank``. Line breaks in URLs are
    percent-encoded. Duplicate rows produce duplicate records, and a page with a null ID is never a revisit target.
    Other input columns are ignored. Pages are never truncated, and empty input produces no records.
    """
    url = F.expr(
        r"replace(replace(coalesce(url, 'about:blank'), '\r', '%0D'), '\n', '%0A')"
    )
    records_df = pages_df.select(
        "page_id", url.alias("url"), coalesce_text("html").alias("payload")
    )
    records_df = records_df.withColumn("digest", F.sha1("payload"))
    originals_df = (
        records_df.where(F.octet_length("payload") >= min_revisit_bytes)
        .select("digest", F.struct("page_id", "url").alias("page"))
        .groupBy("digest")
        .agg(F.max("page").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1 AND original.page_id IS NOT NULL")
        .select(
            "digest",
            F.col("original.page_id").alias("original_page"),
            _record_id("original.").alias("original"),
        )
    )
    records_df = records_df.join(
        materialize_lookup(Stages(pages_df.sparkSession, "revisits"), originals_df),
        "digest",
        "left",
    )
    # These are intermediate files, so favour speed over compression ratio.
    options = {
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
        "lineSep": _RECORD_END,
    }
    records_df.select(_format_record(date)).write.options(**options).format(
        "text"
    ).save(location)


def normalise_archives(
    spark: SparkSession, source: str, target: str, compression_level: int = 6
) -> DataFrame:
    """Rewrite every ``*.gz`` archive under ``source`` into the new folder ``target``, each with a sidecar index.

    Saves and returns a report with one row per file: ``source, archive, records, damage``. Record bytes and order are
    preserved. For a corrupt file, records before the error are kept and ``damage`` holds the error message.
    Multi-member gzip input is also supported. Each task streams its file and buffers one compressed record at a time.
    """
    folder = Folder(spark, target).create()
    target_url = folder.qualified

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reports = [
                _normalise_file(path, target_url, compression_level)
                for path in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(reports, _REPORT_SCHEMA)

    files_df = spark.read.load(
        source, format="binaryFile", pathGlobFilter="*.gz", recursiveFileLookup=True
    )
    report_df = files_df.select("path").mapInArrow(
        normalise_partition, from_arrow_schema(_REPORT_SCHEMA)
    )
    report_df.write.parquet(folder.url("report"))
    return spark.read.schema(report_df.schema).parquet(folder.url("report"))


def read_index(spark: SparkSession, location: str) -> DataFrame:
    """Read ``archive, offset, length, record_id, record_type, url`` per record from a folder of normalised archives."""
    index_df = spark.read.json(
        location,
        schema=_INDEX_SCHEMA,
        pathGlobFilter=f"*{INDEX_SUFFIX}",
        mode="FAILFAST",
    )
    return index_df.withColumn(
        "archive", F.concat(F.lit(f"{Folder(spark, location).qualified}/"), "archive")
    )


def read_records(index_df: DataFrame) -> DataFrame:
    """Fetch the records referenced by ``read_index`` rows. Filter the index first to read a subset.

    Returns ``record_id, record_type, url, page_id, refers_to_record, refers_to_page, payload_digest, payload_bytes,
    payload``. The payload is the HTTP body as stored, or the entire content block for non-HTTP records, and the digest
    is its hexadecimal SHA-1. Revisit records have a null payload and the digest and size of the original payload.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for record in _fetch_records(
            entry for batch in batches for entry in batch.to_pylist()
        ):
            buffer.append(_parse_record(record))
            buffered_bytes += len(record)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)

    return index_df.select("archive", "offset", "length").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _record_id(prefix: str = "") -> Column:
    """Build a deterministic, name-based UUID so that task retries write identical records."""
    name_hash = F.md5(F.concat_ws(" ", f"{prefix}page_id", f"{prefix}url", "digest"))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_record(date: str) -> Column:
    def format_header(start_line: str, fields: dict[str, Column]) -> Column:
        """Format a header, omitting fields with null values."""
        field_lines = (
            F.concat(F.lit(f"{name}: "), value.cast("string"))
            for name, value in fields.items()
        )
        return F.concat_ws("\r\n", F.lit(start_line), *field_lines, F.lit("\r\n"))

    def format_warc_header(block: Column) -> Column:
        fields = {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _record_id(),
            "WARC-Date": F.lit(date),
            "WARC-Target-URI": F.col("url"),
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
            "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": F.when(is_revisit, F.col("original")),
            "Page-ID": F.col("page_id"),
            "Refers-To-Page-ID": F.when(is_revisit, F.col("original_page")),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.octet_length(block),
        }
        return format_header("WARC/1.1", fields)

    is_revisit = F.isnotnull("original_page") & ~F.col("page_id").eqNullSafe(
        F.col("original_page")
    )
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.octet_length("payload"),
    }
    response = F.concat(
        format_header("HTTP/1.1 200 OK", http_fields),
        F.when(is_revisit, "").otherwise(F.col("payload")),
    )
    return let(response, lambda block: F.concat(format_warc_header(block), block))


def _normalise_file(source: str, target: str, compression_level: int) -> dict:
    stem = re.sub(r"(\.warc|\.txt)?\.gz$", "", source.rpartition("/")[2])
    name = f"{stem}-{hashlib.sha1(source.encode()).hexdigest()[:12]}.warc.gz"
    fs, path = _resolve_filesystem(source)
    offset, num_records, error_message = 0, 0, None
    # Commit the index last so that it never references a missing archive.
    with (
        _atomic_write(f"{target}/{name}{INDEX_SUFFIX}") as index,
        _atomic_write(f"{target}/{name}") as archive,
        fs.open_input_stream(path, compression=None) as compressed,
        gzip.open(compressed) as stream,
    ):
        try:
            for fields, member in _iter_gzip_members(stream, compression_level):
                entry = {
                    "archive": name,
                    "offset": offset,
                    "length": len(member),
                } | _extract_id_fields(fields)
                index.write(f"{json.dumps(entry)}\n".encode())
                archive.write(member)
                offset, num_records = offset + len(member), num_records + 1
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            error_message = str(error)
    return {
        "source": source,
        "archive": name,
        "records": num_records,
        "damage": error_message,
    }


def _iter_gzip_members(
    stream: BinaryIO, compression_level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and a gzip member for each record. Blocks are copied by length without being scanned."""
    while header := _read_header(stream):
        fields = _fields(header)
        remaining = _try_parse_int(fields.get("content-length"))
        if remaining is None or remaining < 0:
            raise CorruptArchiveError("a record has no valid Content-Length")
        compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
        parts = [compressor.compress(header)]
        while remaining:
            chunk = stream.read(min(remaining, _CHUNK_BYTES))
            if not chunk:
                raise CorruptArchiveError("the last record is cut off")
            parts.append(compressor.compress(chunk))
            remaining -= len(chunk)
        yield fields, b"".join(
            [*parts, compressor.compress(_RECORD_END.encode()), compressor.flush()]
        )


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next record header, including its terminating blank line. Return empty bytes at EOF."""
    while (line := stream.readline(_CHUNK_BYTES)).isspace():
        pass
    if not line:
        return b""
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError("a record does not begin with a WARC version")
    lines = [line]
    while lines[-1] not in (b"\r\n", b"\n"):
        lines.append(stream.readline())
        if not lines[-1]:
            raise CorruptArchiveError("the last header is cut off")
    return b"".join(lines)


def _fetch_records(entries: Iterable[dict]) -> Iterator[bytes]:
    for archive, archive_entries in groupby(
        entries, key=lambda entry: entry["archive"]
    ):
        fs, path = _resolve_filesystem(archive)
        with fs.open_input_file(path) as file:
            # Read ahead so that adjacent records share one request, which matters on object stores.
            buffer, start = b"", 0
            for entry in archive_entries:
                offset, length = entry["offset"], entry["length"]
                if not start <= offset <= start + len(buffer) - length:
                    buffer, start = (
                        file.read_at(max(length, _CHUNK_BYTES), offset),
                        offset,
                    )
                yield zlib.decompress(
                    buffer[offset - start : offset - start + length], _GZIP_WBITS
                )


def _parse_record(record: bytes) -> dict:
    stream = io.BytesIO(record)
    fields = _fields(_read_header(stream))
    http_header = b""
    payload = stream.read(int(fields["content-length"]))
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(b"\r\n\r\n")
    if fields.get("warc-type") == "revisit":
        digest = _sha1_to_hex(fields.get("warc-payload-digest", ""))
        payload = None
        size = _try_parse_int(_fields(http_header).get("content-length"))
    else:
        digest = hashlib.sha1(payload).hexdigest()
        size = len(payload)
    return _extract_id_fields(fields) | {
        "page_id": _try_parse_int(fields.get("page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
        "refers_to_page": _try_parse_int(fields.get("refers-to-page-id")),
        "payload_digest": digest,
        "payload_bytes": size,
        "payload": payload,
    }


def _fields(header: bytes) -> dict[str, str]:
    """Parse header fields into a dict keyed by lowercase name, skipping the start line."""
    unfolded = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace"))
    pairs = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {name.lower(): value.strip(" \t\r") for name, colon, value in pairs if colon}


def _extract_id_fields(fields: dict[str, str]) -> dict:
    header_by_column = {
        "record_id": "warc-record-id",
        "record_type": "warc-type",
        "url": "warc-target-uri",
    }
    return {column: fields.get(name) for column, name in header_by_column.items()}


def _try_parse_int(text: str | None) -> int | None:
    is_int64 = (
        text is not None
        and re.fullmatch(r"-?[0-9]{1,19}", text)
        and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_int64 else None


def _sha1_to_hex(digest: str) -> str | None:
    """Convert a ``sha1:``-prefixed digest to hex. Crawlers use either base16 or base32."""
    match = re.fullmatch(r"sha1:(?:([0-9a-f]{40})|([a-z2-7]{32}))", digest.lower())
    return match and (match[1] or base64.b32decode(match[2].upper()).hex())


def _resolve_filesystem(url: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", url), safe=":/@")
    )


@contextmanager
def _atomic_write(url: str) -> Iterator[BinaryIO]:
    """Write a file atomically. All attempts of a task write identical bytes, so any of them can safely commit."""
    fs, path = _resolve_filesystem(url)
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/_{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, path)
