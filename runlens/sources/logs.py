"""Readers and parsers for the client's log files, which contain one JSON object per line."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.functions import strict_json as J
from runlens.functions.times import parse_log_time
from runlens.plans.joins import by_size, estimate_join_bytes
from runlens.plans.latest import deduplicate_rows, deduplicate_wide_rows
from runlens.plans.materialize import Stages
from runlens.sources.fields import Field, only, with_fields
from runlens.sources.tables import read_text_files

# The file that contains every line. The client's other file only duplicates the error lines.
MAIN_LOG = "combined.log"
LINE_KEY = ["host_name", "line_no"]
# A line's position in its file. The byte offset and length are only known if the raw file was tailed.
LINE_POSITION_COLUMNS = [*LINE_KEY, "start_byte", "line_bytes"]
# Identifies an input split: the block of a raw file that one task reads.
_BLOCK_KEY = ["host_name", "file_name", "file_path", "file_block_start"]


def _extract_log_time(record: str, path: str) -> Column:
    return parse_log_time(F.try_variant_get(record, path, "string"))


def _extract_milliseconds(record: str, path: str) -> Column:
    return F.regexp_extract(
        F.try_variant_get(record, path, "string"), r"^(\d+)ms\z", 1
    ).try_cast("bigint")


LOG_FIELDS = (
    Field("logged_at", "timestamp", _extract_log_time),
    Field("level", "level"),
    Field("message", "message"),
    Field("service", "service"),
    Field("version", "version"),
    Field("type", "type"),
    Field("method", "method"),
    Field("url", "url"),
    Field("status_code", "statusCode", J.integer),
    Field("duration_ms", "duration", _extract_milliseconds),
    Field("tool_name", "toolName"),
    Field("error", "error"),
    Field("parameters", "parameters", J.text),
    Field("stack", "stack"),
)


def read_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw log files, laid out as ``<folder>/<host>/<file>.log``, as numbered log lines.

    To avoid sorting or shuffling lines, a line's number is its position in its block plus the line count of the
    file's preceding blocks.
    """
    stages = Stages(spark, "log-files")
    files = read_text_files(spark, folder, "*.log")
    indexed = files.selectExpr(
        "parent AS host_name",
        "file.*",
        "monotonically_increasing_id() AS place",
        "text",
    )
    # Materialize the blocks and row IDs, since another scan might split the files differently.
    lines = stages.save(indexed.select(*_BLOCK_KEY, "place", "text"))
    blocks = lines.groupBy(*_BLOCK_KEY).agg(
        F.count("*").alias("lines"), F.max("place").alias("last_place")
    )
    window = Window.partitionBy("host_name", "file_name").orderBy(
        "file_path", "file_block_start"
    )
    offsets = blocks.select(
        *_BLOCK_KEY, (F.sum("lines").over(window) - F.col("last_place")).alias("shift")
    )
    numbered = lines.join(
        by_size(*stages.save_and_observe(offsets, estimate_join_bytes(offsets))),
        _BLOCK_KEY,
    )
    return numbered.selectExpr(
        "host_name", "file_name", "place + shift AS line_no", "text AS line"
    )


def get_main_log_lines(lines: DataFrame) -> DataFrame:
    """Return the deduplicated lines of the main log, with ``LINE_POSITION_COLUMNS`` and ``line``."""
    deduplicated = deduplicate_wide_rows(
        lines.filter(F.col("file_name") == MAIN_LOG).select(*LINE_KEY, "line"), LINE_KEY
    )
    return deduplicated.selectExpr(
        *LINE_KEY, "bigint(NULL) AS start_byte", "bigint(NULL) AS line_bytes", "line"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into typed fields. ``bad_line`` holds the raw text of any line that is not a JSON object."""
    is_object = F.isnotnull("record") & F.col("line").rlike(r"^\s*\{")
    parsed = with_fields(J.parse_verbatim(lines, record="line"), "record", LOG_FIELDS)
    return parsed.withColumn("bad_line", F.when(~is_object, F.col("line"))).drop(
        "line", "record"
    )


def parse_records_by_type(
    lines: DataFrame, types: Sequence[str], fields: Sequence[Field]
) -> DataFrame:
    """Return deduplicated main log records of the given types, with ``type`` and the given fields. Supports streaming.

    Lines are prefiltered before parsing: a line can only match if it contains a type name literally, or a Unicode
    escape that could encode one.
    """
    may_match = F.col("line").contains("\\u")
    for type_name in types:
        may_match |= F.col("line").contains(type_name)
    candidates = lines.filter((F.col("file_name") == MAIN_LOG) & may_match)
    parsed = J.parse(candidates, record="line").select(*LINE_KEY, "record")
    typed = with_fields(parsed, "record", [*only(LOG_FIELDS, "type"), *fields])
    return deduplicate_rows(typed.filter(F.col("type").isin(*types)).drop("record"))
