"""Count, search and list the artifact catalog, and build typed views of its kinds."""

from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions import strict_json as J
from runlens.operators.definitions import parse_definitions
from runlens.plans.ordered import top_n_per_group, number_rows
from runlens.sources.fields import Field, with_fields
from runlens.vocabulary import (
    COMPONENT_KINDS,
    DATASETS,
    LINKED_SERVICES,
    NOTEBOOKS,
    SQL_SCRIPTS,
)

SUMMARY_COLUMNS = ("kind", "name", "id", "etag")
_COUNT_COLUMNS = {
    NOTEBOOKS: "notebooks",
    SQL_SCRIPTS: "sql_scripts",
    DATASETS: "datasets",
    LINKED_SERVICES: "linked_services",
}


def _array_length(document: str, path: str) -> Column:
    return F.array_size(J.array(document, path)).cast("bigint")


_METADATA_FIELDS = (Field("folder", "folder.name"), Field("description", "description"))
# The fields in each kind's typed view. Connection settings are deliberately excluded, since they can hold secrets.
VIEW_FIELDS = {
    NOTEBOOKS: (
        Field("pool_name", "bigDataPool.referenceName"),
        *_METADATA_FIELDS,
        Field("cell_count", "cells", _array_length),
    ),
    SQL_SCRIPTS: (
        Field("pool_name", "content.currentConnection.poolName"),
        Field("database_name", "content.currentConnection.databaseName"),
        *_METADATA_FIELDS,
        Field("query", "content.query"),
    ),
    DATASETS: (
        Field("dataset_type", "type"),
        Field("linked_service", "linkedServiceName.referenceName"),
        *_METADATA_FIELDS,
        Field("column_count", "structure", _array_length),
    ),
    LINKED_SERVICES: (
        Field("service_type", "type"),
        Field("runtime_name", "connectVia.referenceName"),
        *_METADATA_FIELDS,
    ),
}


def count_artifacts(artifacts: DataFrame) -> DataFrame:
    """Return one row with the number of artifacts of each component kind, and their ``total``."""
    kind = F.col("kind")
    return artifacts.filter(kind.isin(*COMPONENT_KINDS)).agg(
        *(
            F.count_if(kind == name).alias(column)
            for name, column in _COUNT_COLUMNS.items()
        ),
        F.count("*").alias("total"),
    )


def build_typed_view(artifacts: DataFrame, kind: str) -> DataFrame:
    """Return all artifacts of one component kind, with the main fields of their definition as typed columns."""
    if kind not in VIEW_FIELDS:
        raise ValueError(f"kind must be one of {', '.join(VIEW_FIELDS)}, not {kind!r}")
    parsed = parse_definitions(artifacts, kind).select(
        "name", "id", "etag", "definition"
    )
    return with_fields(parsed, "definition", VIEW_FIELDS[kind]).drop("definition")


def list_by_name(
    artifacts: DataFrame, kind: str, skip: int = 0, top: int = 0
) -> DataFrame:
    """List artifacts of one kind by name, numbered as ``row_no``, with offset ``skip`` and limit ``top`` (0 for all)."""
    if skip < 0 or top < 0:
        raise ValueError("skip and top must not be negative")
    summaries = artifacts.filter(F.col("kind") == kind).select(*SUMMARY_COLUMNS)
    numbered = (
        top_n_per_group(summaries, ["kind"], ["name"], skip + top)
        if top
        else number_rows(summaries, ["name"])
    )
    return numbered.filter(F.col("row_no") > skip)


def search(
    artifacts: DataFrame, pattern: str, kinds: Sequence[str] | None = None
) -> DataFrame:
    """Return the artifacts whose name contains a case-insensitive match for a Java regular expression.

    Only component kinds are searched: all four by default, or those listed in ``kinds``.
    """
    pattern = validate_pattern(artifacts.sparkSession, f"(?iu){pattern}")
    selected_kinds = [
        kind for kind in COMPONENT_KINDS if kinds is None or kind in kinds
    ]
    return artifacts.filter(
        F.col("kind").isin(selected_kinds) & F.col("name").rlike(pattern)
    )


def with_total_count(matches: DataFrame) -> DataFrame:
    """Add the total row count to each row, as ``total_found``."""
    return matches.withColumn("total_found", matches.agg(F.count("*")).scalar())


def validate_pattern(spark: SparkSession, pattern: str) -> str:
    """Return the pattern if it compiles. An invalid one would otherwise fail only inside a task, after reading data."""
    try:
        spark.sql(
            "SELECT text RLIKE :pattern FROM VALUES ('') AS probe(text)",
            {"pattern": pattern},
        ).first()
    except PySparkException as error:
        raise ValueError(f"invalid regular expression: {pattern}") from error
    return pattern
