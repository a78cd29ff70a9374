"""Jobs that maintain the catalog and its derived tables. Each job returns the published table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.jobs.ingest import quarantining
from runlens.operators import catalog_changes, references
from runlens.operators.ingest import check_listing_completeness, reconcile_artifacts
from runlens.plans.materialize import cached
from runlens.sources.pages import ARTIFACT_FIELDS
from runlens.sources.store import publish
from runlens.vocabulary import LISTED_KINDS

log = logging.getLogger(__name__)


def update_catalog(
    artifacts: DataFrame, artifact_changes: DataFrame, output: str
) -> DataFrame:
    """Apply a batch of upserts and deletes to a catalog, partitioned by kind. ``output`` may be the catalog itself."""
    return publish(
        catalog_changes.apply_changes(artifacts, artifact_changes), output, "kind"
    )


def sync_catalog(artifacts: DataFrame, list_pages: DataFrame, output: str) -> DataFrame:
    """Sync a catalog with a new export, deleting artifacts only where the listings are verified as complete.

    Writes four tables under ``output``: the updated ``catalog`` (which may overwrite the input), ``quarantine``,
    ``listings`` (the link at which each incomplete listing breaks) and ``actions`` (the action taken on each
    artifact). Returns ``actions``.
    """
    pages = list_pages.filter(F.col("entity").isin(*LISTED_KINDS))
    listings = check_listings(pages, f"{output}/listings")
    with (
        quarantining(pages, LISTED_KINDS, ARTIFACT_FIELDS, output) as records,
        cached(reconcile_artifacts(artifacts, records, listings)) as reconciled,
    ):
        actions = publish(reconciled.drop("type", "properties"), f"{output}/actions")
        remaining = reconciled.filter("action != 'deleted'").select(
            *catalog_changes.RECORD_COLUMNS
        )
        publish(remaining, f"{output}/catalog", "kind")
    return actions


def check_listings(list_pages: DataFrame, output: str) -> DataFrame:
    """Report whether each listing in an export is complete and, if not, where its pagination breaks or loops."""
    entities = list_pages.select("listing_id", "entity").distinct()
    listings = publish(
        entities.join(check_listing_completeness(list_pages), "listing_id"), output
    )
    if incomplete_count := listings.filter("outcome != 'complete'").count():
        log.warning(
            "%d listings are not whole; %s says where they break",
            incomplete_count,
            output,
        )
    return listings


def publish_versions(
    artifacts: DataFrame, artifact_changes: DataFrame, output: str
) -> DataFrame:
    """Write the version history of every artifact, including definitions, partitioned by kind."""
    return publish(
        catalog_changes.versions(artifacts, artifact_changes), output, "kind"
    )


def publish_references(
    artifacts: DataFrame, compute_resources: DataFrame, output: str
) -> DataFrame:
    """Write each artifact's references, flagging dangling ones."""
    return publish(references.references(artifacts, compute_resources), output)
