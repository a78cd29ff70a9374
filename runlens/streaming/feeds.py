"""Streaming sources for export files and helpers for starting streaming queries."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from runlens.session import configure, new_scratch_path, settings
from runlens.sources.folder import Folder
from runlens.sources.tables import SCHEMAS, read_table, table_path

# Late data is always accepted, so state is never evicted. Unless the session overrides these settings, keep state on
# disk in RocksDB and use changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_BACKFILL_BYTES_PER_PARTITION = 8 * 2**20
_MIN_BACKFILL_PARTITIONS = 4


def follow(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder, using the schema declared for ``table``."""
    reader = configure(spark).readStream.schema(SCHEMAS[table])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(str(folder))


def replay(
    spark: SparkSession, data_dir: str, table: str, num_batches: int = 3
) -> DataFrame:
    """Stream a stored export unchanged, in roughly ``num_batches`` micro-batches.

    The file source reads whole files, so an export with too few files is first copied into smaller ones.
    """
    rows = read_table(spark, data_dir, table)
    folder = table_path(data_dir, table)
    num_files = len(rows.inputFiles())
    if num_files < num_batches:
        folder = new_scratch_path(spark, table)
        rows.write.option(
            "maxRecordsPerFile", math.ceil(rows.count() / num_batches)
        ).parquet(folder)
        num_files = len(spark.read.schema(rows.schema).parquet(folder).inputFiles())
    return follow(spark, folder, table, math.ceil(num_files / num_batches))


def backfill(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    start_query: Callable[..., StreamingQuery],
    output: str,
) -> None:
    """Run a streaming job, started as ``start_query(*streams, output)``, over entire stored exports.

    A stream commits one state store per partition in every batch and cannot coalesce partitions at runtime, so the
    number of shuffle partitions is capped according to the size of the exports.
    """
    streams = [replay(spark, data_dir, table) for table in tables]
    total_bytes = sum(
        Folder(spark, table_path(data_dir, table)).size() for table in tables
    )
    num_partitions = max(
        _MIN_BACKFILL_PARTITIONS, total_bytes // _BACKFILL_BYTES_PER_PARTITION
    )
    with settings(
        spark,
        {
            _SHUFFLE_PARTITIONS: str(
                min(num_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS)))
            )
        },
    ):
        query = start_query(*streams, output)
    query.awaitTermination()


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    every: str | None,
    mode: str = "update",
) -> StreamingQuery:
    """Start a query that passes each batch of new or updated rows to ``process_batch``, which must be idempotent."""
    return _start(
        stream,
        stream.writeStream.outputMode(mode).foreachBatch(process_batch),
        output,
        every,
    )


def start_parquet_sink(
    stream: DataFrame, name: str, output: str, every: str | None
) -> StreamingQuery:
    """Start a query that appends its rows, exactly once, to the Parquet folder ``<output>/<name>``."""
    return _start(
        stream,
        stream.writeStream.format("parquet").option("path", f"{output}/{name}"),
        output,
        every,
    )


def _start(
    stream: DataFrame, writer: DataStreamWriter, output: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every`` (such as "1 minute"). If unset, process available data and stop."""
    spark = stream.sparkSession
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with settings(
        spark,
        {key: spark.conf.get(key, default) for key, default in _STATE_SETTINGS.items()},
    ):
        return writer.option("checkpointLocation", f"{output}/_checkpoint").start()
