"""Schemas and readers for the workspace exports."""

from pyspark.sql import DataFrame, SparkSession

from runlens.session import configure

_RUN_SCHEMA = """
    run_id string, run_group_id string, pipeline_name string, parameters string, run_start timestamp,
    run_end timestamp, duration_ms bigint, status string, message string, last_updated timestamp,
    annotations string, run_dimension string, is_latest boolean
"""

SCHEMAS = {
    "run_history": _RUN_SCHEMA,
    "run_snapshots": f"poll_id bigint, received_at timestamp, {_RUN_SCHEMA}",
    "activity_runs": """
        activity_run_id string, pipeline_run_id string, pipeline_name string, activity_name string,
        activity_type string, linked_service_name string, status string, activity_run_start timestamp,
        activity_run_end timestamp, duration_ms bigint, input string, output string, error string, raw string
    """,
    "trigger_runs": """
        trigger_run_id string, trigger_name string, trigger_type string, trigger_run_timestamp timestamp,
        status string, message string, properties map<string,string>, triggered_pipelines map<string,string>,
        run_dimension map<string,string>, dependency_status string
    """,
    "artifacts": "id string, kind string, name string, type string, etag string, properties string",
    "artifact_changes": """
        change_seq bigint, changed_at timestamp, is_delete boolean, kind string, name string, id string,
        type string, etag string, properties string
    """,
    "compute_resources": """
        id string, kind string, name string, type string, location string, etag string, sku string,
        properties string
    """,
    "list_pages": "page_id bigint, listing_id bigint, entity string, fetched_at timestamp, link string, body string",
    "run_queries": "query_id bigint, request string",
    "tool_calls": "call_id bigint, called_at timestamp, host_name string, tool_name string, arguments string",
    "call_errors": """
        error_id bigint, call_id bigint, occurred_at timestamp, context string, error_class string, message string,
        status_code bigint, system_code string, service_code string,
        details array<struct<code: string, message: string, target: string>>, request_id string, attempt bigint,
        payload string
    """,
    "log_lines": "host_name string, file_name string, line_no bigint, line string",
}


def table_path(data_dir: str, table: str) -> str:
    """Return an export's path, ``<data_dir>/<table>.parquet``, which may be a file or a folder."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_export(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet data using the schema declared for ``table``."""
    return configure(spark).read.schema(SCHEMAS[table]).parquet(path)


def read_text_files(
    spark: SparkSession, folder: str, pattern: str, whole: bool = False
) -> DataFrame:
    """Recursively read matching text files, one row per line, or one per file if ``whole`` is set.

    Each row includes its ``file`` metadata and the names of its ``parent`` and ``grandparent`` folders.
    """
    text_rows = spark.read.text(
        str(folder), wholetext=whole, pathGlobFilter=pattern, recursiveFileLookup=True
    )
    segment_expr = "url_decode(replace(split_part(_metadata.file_path, '/', {}), '+', '%2B')) AS {}".format
    return text_rows.selectExpr(
        "value AS text",
        "_metadata AS file",
        segment_expr(-2, "parent"),
        segment_expr(-3, "grandparent"),
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one export from a data folder."""
    return read_export(spark, table_path(data_dir, table), table)


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several exports from a data folder."""
    return [read_table(spark, data_dir, table) for table in tables]
