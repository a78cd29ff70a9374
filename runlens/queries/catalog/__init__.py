"""Queries on the artifact catalog: contents, changes, references and source code."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from runlens.jobs import catalog as catalog_jobs
from runlens.operators import (
    catalog,
    catalog_changes,
    code,
    ingest,
    lineage,
    references,
    tool_calls,
)
from runlens.session import new_scratch_path
from runlens.sources.fields import only
from runlens.sources.pages import ARTIFACT_FIELDS, explode_records
from runlens.sources.tables import read_table, read_tables
from runlens.vocabulary import DATASETS, LISTED_KINDS, NOTEBOOKS, PIPELINES, SQL_SCRIPTS


def artifact_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count notebooks, SQL scripts, datasets and linked services."""
    return catalog.count_artifacts(_read_artifacts(spark, data_dir))


def artifacts_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all datasets as a typed view."""
    return catalog.build_typed_view(_read_artifacts(spark, data_dir), DATASETS)


def list_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three pages ordered by name: datasets 6 to 55, notebooks 4 onward, and the first 20 workflows."""
    artifacts = _read_artifacts(spark, data_dir)
    page_requests = ((DATASETS, 5, 50), (NOTEBOOKS, 3, 0), (PIPELINES, 0, 20))
    return reduce(
        DataFrame.unionByName,
        (catalog.list_by_name(artifacts, *request) for request in page_requests),
    )


def get_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artifact definition requested by each logged lookup by name."""
    requested_artifacts = tool_calls.get_requested_artifacts(
        *read_tables(spark, data_dir, "tool_calls", "artifacts")
    )
    return requested_artifacts.select("call_id", *catalog.SUMMARY_COLUMNS, "properties")


def missing_artifact_hints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the likely intended name for each logged lookup of an unknown artifact."""
    return tool_calls.suggest_artifact_names(
        *read_tables(spark, data_dir, "tool_calls", "artifacts")
    )


def search_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artifacts whose names refer to ledgers, cafés or raw data, with the total match count."""
    matches = catalog.search(
        _read_artifacts(spark, data_dir), "(ledger|café)[_ ]|_raw_"
    )
    return catalog.with_total_count(matches.select(*catalog.SUMMARY_COLUMNS))


def search_hit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the notebooks and SQL scripts whose names contain "audit" or "backfill"."""
    matches = catalog.search(
        _read_artifacts(spark, data_dir), "audit|backfill", [NOTEBOOKS, SQL_SCRIPTS]
    )
    return catalog.count_artifacts(matches).select("notebooks", "sql_scripts", "total")


def apply_catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored catalog after applying all upserts and deletes."""
    return catalog_jobs.update_catalog(
        *_read_artifacts_and_changes(spark, data_dir),
        new_scratch_path(spark, "catalog")
    )


def upsert_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only upserts to the catalog, returning the latest definition of every artifact that ever existed."""
    artifacts, changes = _read_artifacts_and_changes(spark, data_dir)
    return catalog_changes.apply_changes(artifacts, changes.filter("NOT is_delete"))


def delete_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only deletes to the catalog, returning the stored artifacts that were never deleted."""
    artifacts, changes = _read_artifacts_and_changes(spark, data_dir)
    return catalog_changes.apply_changes(artifacts, changes.filter("is_delete")).drop(
        "change_seq"
    )


def artifact_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of every artifact."""
    history = catalog_jobs.publish_versions(
        *_read_artifacts_and_changes(spark, data_dir),
        new_scratch_path(spark, "versions")
    )
    return history.drop("properties")


def dataset_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's schema changes: added columns, dropped columns and type changes."""
    return catalog_changes.diff_dataset_columns(
        *_read_artifacts_and_changes(spark, data_dir)
    )


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift between the service's artifact listing and the stored catalog."""
    pages, artifacts = read_tables(spark, data_dir, "list_pages", "artifacts")
    listed_artifacts = ingest.get_latest_artifacts(
        explode_records(pages, LISTED_KINDS, only(ARTIFACT_FIELDS, "etag"))
    )
    return catalog_changes.drift(listed_artifacts, artifacts)


def artifact_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each artifact's references to artifacts and resources, flagging dangling references."""
    artifacts, resources = read_tables(
        spark, data_dir, "artifacts", "compute_resources"
    )
    return catalog_jobs.publish_references(
        artifacts, resources, new_scratch_path(spark, "references")
    )


def unused_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unreferenced artifacts that have not been used by any run."""
    return references.find_unused_artifacts(
        *read_tables(spark, data_dir, "artifacts", "run_history", "activity_runs")
    )


def deployment_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all artifacts into deployment waves so that each is published after its dependencies."""
    return references.compute_deployment_waves(_read_artifacts(spark, data_dir))


def outage_blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the direct and transitive dependents of each unavailable integration runtime."""
    return references.compute_outage_blast_radius(
        *read_tables(spark, data_dir, "artifacts", "compute_resources")
    )


def notebook_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each notebook's language, pool, cells, code size and stored outputs."""
    return code.build_notebook_inventory(_read_artifacts(spark, data_dir))


def search_artifact_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all notebook and SQL script lines that reference a staging ledger table."""
    return code.search_code(_read_artifacts(spark, data_dir), "stg[.]ledger_[a-z]+")


def sql_table_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the tables that each SQL script reads and writes."""
    return lineage.extract_table_lineage(_read_artifacts(spark, data_dir))


def _read_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "artifacts")


def _read_artifacts_and_changes(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "artifacts", "artifact_changes")
