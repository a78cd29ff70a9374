"""Deduplicate exploded list pages into one row per run, attempt or artifact, and validate the listings.

Listings overlap and pages can be refetched, so the same item can appear many times.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.columns import total
from runlens.operators.definitions import deduplicate_artifacts
from runlens.operators.run_state import recency_order
from runlens.plans.graphs import walk_chains
from runlens.plans.joins import join_summary
from runlens.plans.latest import latest
from runlens.plans.materialize import Stages
from runlens.sources.fields import only
from runlens.sources.pages import (
    FIELDS_BY_ENTITIES,
    get_valid_records,
    extract_page_metadata,
    explode_records,
)
from runlens.vocabulary import ARTIFACT_KEY

# page_id increases with fetch time, and position within a page increases with write time.
FETCH_ORDER = ("page_id", "position")


def get_latest_runs(page_records: DataFrame) -> DataFrame:
    """Return the most recently updated record for each run."""
    return latest(
        get_valid_records(page_records).drop("entity"),
        ["run_id"],
        recency_order(*FETCH_ORDER),
    )


def get_latest_attempts(page_records: DataFrame) -> DataFrame:
    """Return the last fetched record for each activity attempt."""
    return latest(
        get_valid_records(page_records).drop("entity"), ["activity_run_id"], FETCH_ORDER
    )


def get_latest_artifacts(page_records: DataFrame) -> DataFrame:
    """Return the last fetched record for each artifact, using the page's entity as its ``kind``."""
    valid_records = get_valid_records(page_records).withColumnRenamed("entity", "kind")
    return latest(valid_records, ARTIFACT_KEY, FETCH_ORDER)


def reconcile_artifacts(
    artifacts: DataFrame, page_records: DataFrame, listings: DataFrame
) -> DataFrame:
    """Reconcile the stored catalog with an export, returning each artifact's resulting record and ``action``.

    Listed artifacts are ``inserted`` or ``replaced``. An unlisted artifact is ``deleted`` only if all ``listings`` of
    its kind are complete and none of their records, including those without a name, has its id.
    Otherwise it is ``kept``. Unlisted artifacts have a null ``page_id``.
    """
    record_sql = "struct(id, type, etag, properties)"
    listed = get_latest_artifacts(page_records).selectExpr(
        *ARTIFACT_KEY, f"{record_sql} AS listed", "page_id"
    )
    stored = deduplicate_artifacts(artifacts).selectExpr(
        *ARTIFACT_KEY, f"{record_sql} AS stored", "id"
    )
    completeness = listings.groupBy(F.col("entity").alias("kind")).agg(
        F.expr("every(outcome = 'complete') AS is_whole")
    )
    listed_ids = page_records.selectExpr(
        "entity AS kind", "id", "true AS id_is_listed"
    ).distinct()
    action_sql = """CASE WHEN stored IS NULL THEN 'inserted'
                     WHEN listed IS NOT NULL THEN 'replaced'
                     WHEN is_whole AND id_is_listed IS NULL THEN 'deleted'
                     ELSE 'kept' END"""
    return (
        join_summary(
            stored.join(listed_ids, ["kind", "id"], "left"),
            completeness,
            "kind",
            "left",
        )
        .join(listed, ARTIFACT_KEY, "full")
        .selectExpr(
            *ARTIFACT_KEY,
            f"{action_sql} AS action",
            "coalesce(listed, stored) AS record",
            "page_id",
        )
        .select(*ARTIFACT_KEY, "action", "record.*", "page_id")
    )


def summarize_page_quality(pages: DataFrame) -> DataFrame:
    """Dry-run ingestion: per entity, count valid records (null ``problem``) and rejected records by reason."""
    record_dfs = [
        explode_records(pages, entities, only(fields))
        for entities, fields in FIELDS_BY_ENTITIES.items()
    ]
    validation_results = reduce(
        DataFrame.union, (df.select("entity", "problem") for df in record_dfs)
    )
    return validation_results.groupBy("entity", "problem").agg(
        F.count("*").alias("items")
    )


def check_listing_completeness(pages: DataFrame) -> DataFrame:
    """Follow each listing's ``nextLink`` chain from its first page and report where pagination ends.

    The outcome is ``complete`` at a page with no next link, ``loop`` at a link to a visited page, and ``broken``
    at a missing or unreadable page. If a page was fetched more than once, the last readable copy is used.
    """
    stages = Stages(pages.sparkSession, "pages")
    fetches = (
        extract_page_metadata(pages, stages)
        .withColumn("node", F.struct("listing_id", "page_id"))
        .drop("page_id")
    )
    deduplicated_pages = stages.save(
        latest(fetches, ["listing_id", "link"], [F.isnotnull("records"), "node"])
    )

    readable_pages = deduplicated_pages.filter("records IS NOT NULL")
    successors = readable_pages.selectExpr(
        "listing_id", "link AS next_link", "node AS successor"
    )
    linked_pages = deduplicated_pages.join(
        successors, ["listing_id", "next_link"], "left"
    )
    page_counts = readable_pages.groupBy("listing_id").agg(F.count("*").alias("bound"))
    edges = join_summary(
        linked_pages.filter("records IS NOT NULL"), page_counts, "listing_id"
    )
    visited_nodes = walk_chains(
        edges.selectExpr("node", "successor", "link IS NULL AS is_start", "bound")
    )

    listing_stats = (
        linked_pages.join(visited_nodes, "node", "left")
        .groupBy("listing_id")
        .agg(
            F.count("step").alias("pages"),
            total(F.when(F.isnotnull("step"), F.col("records"))).alias("records"),
            F.max_by(F.struct("next_link", "successor"), "step").alias("last"),
        )
    )
    outcome_sql = """CASE WHEN last.successor IS NOT NULL THEN 'loop'
                      WHEN pages > 0 AND last.next_link IS NULL THEN 'complete'
                      ELSE 'broken' END"""
    return listing_stats.selectExpr(
        "listing_id",
        f"{outcome_sql} AS outcome",
        "pages",
        "records",
        "last.next_link AS stop_link",
    )
