"""Apply the catalog's change feed, and derive version history and diffs from it.

``change_seq`` is the authoritative ordering; ``changed_at`` can have ties or be out of order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions import strict_json as J
from runlens.plans.latest import latest
from runlens.plans.ordered import after, running, through
from runlens.vocabulary import ARTIFACT_KEY, DATASETS, LISTED_KINDS

RECORD_COLUMNS = (*ARTIFACT_KEY, "id", "type", "etag", "properties")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each artifact, by ``change_seq``."""
    return latest(changes, ARTIFACT_KEY, ["change_seq"])


def apply_changes(artifacts: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a batch of upserts and deletes to the catalog. Upserted rows carry their ``change_seq``.

    The operation is idempotent: an upsert replaces the whole record, and deleting a missing artifact is a no-op.
    """
    upserts = (
        get_latest_changes(changes)
        .filter("NOT is_delete")
        .select(*RECORD_COLUMNS, "change_seq")
    )
    unchanged = artifacts.join(
        changes.select(*ARTIFACT_KEY).distinct(), ARTIFACT_KEY, "left_anti"
    )
    return upserts.unionByName(
        unchanged.select(*RECORD_COLUMNS), allowMissingColumns=True
    )


def versions(artifacts: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each artifact, starting from its stored record.

    Returns one row per version, with its validity interval and whether an update or a delete ended it.
    """
    stored = artifacts.selectExpr(
        *ARTIFACT_KEY, "etag", "properties", "false AS is_change", "false AS is_delete"
    )
    change_events = changes.selectExpr(
        *ARTIFACT_KEY,
        "etag",
        "properties",
        "true AS is_change",
        "is_delete",
        "change_seq",
        "changed_at",
    )
    order_by = ["is_change", "change_seq"]
    events = running(
        change_events.distinct().unionByName(stored, allowMissingColumns=True),
        ARTIFACT_KEY,
        order_by,
        version_no=through(F.sum, F.expr("if(is_delete, 0, 1)")),
        following=after(F.min, F.struct(*order_by, "changed_at", "is_delete")),
    )
    return events.filter("NOT is_delete").selectExpr(
        *ARTIFACT_KEY,
        "version_no",
        "change_seq",
        "etag",
        "changed_at AS valid_from",
        "following.changed_at AS valid_to",
        "CASE following.is_delete WHEN true THEN 'delete' WHEN false THEN 'update' END AS ended_by",
        "properties",
    )


def diff_dataset_columns(artifacts: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the columns added, dropped or retyped in each stored dataset that a batch of changes updates."""
    is_dataset = F.col("kind") == DATASETS
    latest_changes = get_latest_changes(
        changes.filter(is_dataset).select(
            *ARTIFACT_KEY, "change_seq", "is_delete", "properties"
        )
    )
    definitions = (
        artifacts.filter(is_dataset)
        .selectExpr("name", "properties AS stored")
        .join(latest_changes.filter("NOT is_delete"), "name")
        .selectExpr(
            "name", "stack(2, 'old', stored, 'new', properties) AS (side, text)"
        )
    )
    columns = (
        J.parse(definitions, definition="text")
        .select(
            "name",
            "side",
            F.posexplode(J.array("definition", "$.structure")).alias(
                "position", "entry"
            ),
        )
        .withColumns(
            {
                "column_name": J.string("entry", "$.name"),
                "type": J.string("entry", "$.type"),
            }
        )
        .dropna(subset="column_name")
    )

    def get_first_occurrence(side: str) -> Column:
        return F.min(F.when(F.col("side") == side, F.struct("position", "type"))).alias(
            side
        )

    change_sql = """CASE WHEN old IS NULL THEN 'added'
                     WHEN new IS NULL THEN 'dropped'
                     WHEN NOT old.type <=> new.type THEN 'retyped' END"""
    return (
        columns.groupBy("name", "column_name")
        .agg(get_first_occurrence("old"), get_first_occurrence("new"))
        .selectExpr(
            "name",
            "column_name",
            f"{change_sql} AS change",
            "old.type AS old_type",
            "new.type AS new_type",
        )
        .dropna(subset="change")
    )


def drift(listed: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Return artifacts that are only in the service listing, only in the stored catalog, or whose etags differ."""
    stored = artifacts.filter(F.col("kind").isin(*LISTED_KINDS)).selectExpr(
        *ARTIFACT_KEY, "struct(etag) AS stored"
    )
    drift_sql = """CASE WHEN stored IS NULL THEN 'listed_only'
                         WHEN listed IS NULL THEN 'stored_only'
                         WHEN NOT stored.etag <=> listed.etag THEN 'etag_differs' END"""
    return (
        listed.selectExpr(*ARTIFACT_KEY, "struct(etag) AS listed")
        .join(stored, ARTIFACT_KEY, "full")
        .selectExpr(
            *ARTIFACT_KEY,
            f"{drift_sql} AS drift",
            "stored.etag AS stored_etag",
            "listed.etag AS listed_etag",
        )
        .dropna(subset="drift")
    )
