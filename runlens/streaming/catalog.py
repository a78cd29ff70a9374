"""Streaming job that syncs a stored catalog with upserts and deletes that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from runlens.operators.catalog_changes import RECORD_COLUMNS
from runlens.sources.store import Table
from runlens.streaming.feeds import for_each_batch
from runlens.streaming.keyed_table import KeyedTable
from runlens.vocabulary import ARTIFACT_KEY


def start_catalog_sync(
    artifacts: DataFrame,
    artifact_changes: DataFrame,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that applies a change stream to the ``catalog`` table, seeded from ``artifacts`` on the first run.

    Deletes are stored as tombstones so that an older, late-arriving upsert cannot restore a deleted artifact.
    """
    catalog = KeyedTable(
        artifacts.sparkSession,
        f"{output}/catalog",
        ARTIFACT_KEY,
        ["change_seq"],
        "is_delete",
        "kind",
    )
    if not catalog.exists:
        catalog.replace(
            artifacts.selectExpr(
                *RECORD_COLUMNS, "bigint(NULL) AS change_seq", "false AS is_delete"
            )
        )
    records = artifact_changes.select(*RECORD_COLUMNS, "change_seq", "is_delete")
    return for_each_batch(
        records, lambda batch, _: catalog.upsert(batch), output, every
    )


def read_catalog(spark: SparkSession, output: str) -> DataFrame:
    """Read the current catalog. ``change_seq`` is null for artifacts unchanged since the initial load."""
    return Table(spark, f"{output}/catalog").read()
