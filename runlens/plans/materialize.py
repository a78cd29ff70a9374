"""Helpers for materializing DataFrames for reuse. All of them tolerate executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from runlens.session import new_scratch_path, get_shared_folder
from runlens.sources.folder import Folder


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame, by default to the shared folder, making its partition assignment stable."""
    spark_context = frame.sparkSession.sparkContext
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(get_shared_folder(frame.sparkSession))
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for reuse across writes within a ``with`` block; lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


class Stages:
    """Stores the intermediate tables of an iterative computation in a dedicated subfolder of the shared folder.

    Unlike a checkpoint, a written table gives the optimizer accurate size statistics. Estimates would otherwise
    compound with every self-join in a loop, becoming useless and slow to compute. The tables are deleted when the
    application ends, or on exit from a ``with`` block.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._folder = Folder(spark, new_scratch_path(spark, label)).create_temporary()
        self._saved = 0

    def __enter__(self) -> "Stages":
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove_temporary()

    def save(self, frame: DataFrame) -> DataFrame:
        """Write the DataFrame to Parquet and read it back, truncating its lineage."""
        self._saved += 1
        path = self._folder.url(f"stage-{self._saved}")
        frame.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        ).parquet(path)
        return frame.sparkSession.read.schema(frame.schema).parquet(path)

    def accumulate(self, frame: DataFrame) -> tuple[DataFrame, int]:
        """Write the rows to a single append-only table. Returns the full table and the number of rows appended."""
        observation = Observation()
        path = self._folder.url("accumulated")
        frame.observe(observation, F.count("*").alias("rows")).write.mode(
            "append"
        ).parquet(path)
        return (
            frame.sparkSession.read.schema(frame.schema).parquet(path),
            observation.get["rows"],
        )

    def save_and_observe(
        self, frame: DataFrame, metric: Column
    ) -> tuple[DataFrame, Any]:
        """Like ``save``, but also return a small aggregate metric computed in the same pass."""
        observation = Observation()
        saved_df = self.save(frame.observe(observation, metric.alias("value")))
        return saved_df, observation.get["value"]

    def save_and_measure(
        self, frame: DataFrame, metric: Column
    ) -> tuple[DataFrame, int]:
        """Like ``save_and_observe``, for a numeric metric that defaults to 0 on empty input."""
        return self.save_and_observe(frame, F.zeroifnull(metric))
