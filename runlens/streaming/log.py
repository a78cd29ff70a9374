"""Streaming ingestion into the stored log, from a stream of log lines or by tailing the client's raw files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runlens.jobs.ingest import StoredLog
from runlens.operators.logs import reconcile_line_counts
from runlens.plans.materialize import Stages, cached
from runlens.sources import growing_files, logs
from runlens.sources.store import Table
from runlens.streaming.feeds import for_each_batch


def start_log_append(
    log_lines: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append incoming lines to the stored log at ``output``, or to its quarantine. The log may already contain data.

    The query is stateless: the stored log itself drops duplicate and replayed lines.
    """
    stored_log = StoredLog(log_lines.sparkSession, output)
    return for_each_batch(
        log_lines,
        lambda batch, _: stored_log.add(logs.get_main_log_lines(batch)),
        output,
        every,
    )


def read_log_account(spark: SparkSession, output: str) -> DataFrame:
    """Return the number of stored, quarantined and still missing lines per host."""
    stored_log = StoredLog(spark, output)
    return reconcile_line_counts(
        stored_log.records.read(), stored_log.quarantine.read()
    )


def start_log_tail(
    spark: SparkSession,
    raw_logs: str,
    output: str,
    every: str | None = None,
    range_bytes: int = growing_files.RANGE_BYTES,
) -> StreamingQuery:
    """Follow each ``<raw_logs>/<host>/combined.log`` as it grows, and add its lines to the stored log at ``output``.

    Only new bytes are read, in tasks of ``range_bytes``. Only a line feed ends a line; until it arrives, the line
    waits in the table ``open_lines``. That table is written last in each batch, so a restart neither loses nor doubles
    a line, even with a new checkpoint. Bytes that are not UTF-8 become replacement characters.

    A file that shrinks counts as replaced. That ends its open line, even an empty one, and the line numbers go on.
    """
    stored_log = StoredLog(spark, output)
    open_lines = Table(spark, f"{output}/open_lines")

    def process_batch(fragments: DataFrame, _: int) -> None:
        with cached(fragments), Stages(spark, "log-edges") as stages:
            boundary_lines = stages.save(
                growing_files.merge_boundary_fragments(
                    fragments, open_lines.read() if open_lines.exists else None
                )
            )
            line = F.make_valid_utf8(F.col("content").cast("string")).alias("line")
            stored_log.add(
                _select_with_line_position(
                    growing_files.get_complete_lines(fragments, boundary_lines), line
                )
            )
            open_lines.replace(
                boundary_lines.filter("NOT is_ended").select(
                    *growing_files.LINE_COLUMNS
                )
            ).expire()

    # Collects only one size per file, as each of the stream's offsets already holds.
    file_sizes = (
        dict(open_lines.read().select("host_name", "file_size").collect())
        if open_lines.exists
        else {}
    )
    stream = growing_files.tail_files(
        spark, raw_logs, logs.MAIN_LOG, file_sizes, range_bytes
    )
    return for_each_batch(stream, process_batch, output, every)


def read_line_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """Return every line read so far, with its file position and its ``outcome``: loaded, quarantined or waiting.

    Loaded lines include their typed fields. Counting line feeds, the lines of a file account for all of its bytes.
    """
    stored_log = StoredLog(spark, output)
    open_lines = Table(spark, f"{output}/open_lines")
    loaded = stored_log.records.read().withColumn("outcome", F.lit("loaded"))
    quarantined = stored_log.quarantine.read().select(
        *logs.LINE_POSITION_COLUMNS, F.lit("quarantined").alias("outcome")
    )
    waiting = _select_with_line_position(open_lines.read(), F.lit("waiting")).filter(
        "line_bytes > 0"
    )
    return loaded.unionByName(quarantined.union(waiting), allowMissingColumns=True)


def _select_with_line_position(lines: DataFrame, *columns: Column) -> DataFrame:
    return lines.withColumn("line_bytes", F.length("content").cast("bigint")).select(
        *logs.LINE_POSITION_COLUMNS, *columns
    )
