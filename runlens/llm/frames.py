"""DataFrame helpers shared by the corpus operators."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.plans.joins import BROADCAST_BYTES, estimate_join_bytes
from runlens.plans.materialize import Stages


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, evaluating it once per row.

    The fields replace input columns with the same names. All other input columns are preserved, regardless of name.
    """
    temp_column = f"_{uuid.uuid4().hex}"
    with_struct = df.withColumn(temp_column, F.explode(F.array(struct)))
    field_names = with_struct.schema[temp_column].dataType.names
    return with_struct.withColumns(
        {name: F.col(temp_column)[name] for name in field_names}
    ).drop(temp_column)


def materialize_lookup(stages: Stages, lookup: DataFrame) -> DataFrame:
    """Materialize the small side of a join, adding a broadcast hint if its size is at most ``BROADCAST_BYTES``.

    Broadcasting avoids shuffling the texts on the other side. A larger table falls back to a shuffle join.
    """
    materialized, size_bytes = stages.save_and_observe(
        lookup, estimate_join_bytes(lookup)
    )
    return F.broadcast(materialized) if size_bytes <= BROADCAST_BYTES else materialized


def repartition_if_single_file(df: DataFrame) -> DataFrame:
    """Repartition a single-file input across all cores before expensive per-row work.

    Such a file often has one row group, which only one task can read. Any other input is returned unchanged.
    """
    if df.isStreaming or len(df.inputFiles()) != 1:
        return df
    return df.repartition(
        max(df.sparkSession.sparkContext.defaultParallelism, get_shuffle_partitions(df))
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
