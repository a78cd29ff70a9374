"""Helpers for building small test inputs and comparing results."""

import json
import math
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runlens.sources.tables import SCHEMAS, table_path

# Plan small inputs like large ones: disable automatic broadcast joins and partition coalescing.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
# On tiny inputs, code generation and task startup would dominate the runtime.
SMALL_DATA_CONF = {
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
}


def at(day: int, hour: float = 0) -> datetime:
    """Return a UTC timestamp in January 2024."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=day - 1, hours=hour)


def make_arrow_table(schema: str, data: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table. ``schema`` is an export name or a DDL string. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    row_dicts = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in data
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, data: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, data))


def write_export(data_dir, table: str, data: Iterable[dict]) -> None:
    pq.write_table(make_arrow_table(table, data), table_path(data_dir, table))


def records(result: DataFrame) -> list[dict]:
    """Collect the rows as dicts, with timestamps as timezone-aware datetimes."""
    return result.toArrow().to_pylist()


def rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sort_nulls_first(
        tuple(record.values())
        for record in records(result.select(*columns) if columns else result)
    )


def sort_nulls_first(tuples: Iterable[tuple]) -> list[tuple]:
    """Sort tuples in ascending order, with nulls first."""
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def plan_of(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


def sum_plan_metric(result: DataFrame, node_prefix: str, metric: str) -> int:
    """Execute the query and sum a metric over the physical plan nodes whose name starts with ``node_prefix``."""

    def sum_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric).value()
            if node.nodeName().startswith(node_prefix)
            else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    fresh_df = result.select("*")
    fresh_df.collect()
    return sum_subtree(fresh_df._jdf.queryExecution().executedPlan())


def query_duckdb(data_dir, statement: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'"
            )
        return connection.sql(statement).to_arrow_table().to_pylist()


def assert_same_records(
    actual: list[dict], expected: list[dict], json_columns: Iterable[str] = ()
) -> None:
    """Assert that the rows match in any order, comparing floats to nine digits and ``json_columns`` as parsed JSON."""

    def normalize(record: dict) -> tuple:
        for column in json_columns:
            if record[column] is not None:
                record = record | {
                    column: json.dumps(
                        json.loads(record[column], parse_int=float), sort_keys=True
                    )
                }
        return tuple(record.values())

    def values_match(left, right) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return math.isclose(left, right, rel_tol=1e-9) if both_floats else left == right

    if actual and expected:
        assert list(actual[0]) == list(expected[0])
    for actual_row, expected_row in zip(
        sort_nulls_first(map(normalize, actual)),
        sort_nulls_first(map(normalize, expected)),
        strict=False,
    ):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


def run(
    run_id: str, status: str = "Succeeded", pipeline_name: str = "load", **columns
) -> dict:
    """Build a run history row, or a poll if ``poll_id`` and ``received_at`` are given."""
    return {
        "run_id": run_id,
        "status": status,
        "pipeline_name": pipeline_name,
        **columns,
    }


def attempt(
    activity_run_id: str,
    activity_name: str = "step",
    status: str = "Succeeded",
    **columns,
) -> dict:
    defaults = {
        "pipeline_run_id": "r1",
        "pipeline_name": "load",
        "activity_type": "Copy",
    }
    return (
        defaults
        | {
            "activity_run_id": activity_run_id,
            "activity_name": activity_name,
            "status": status,
        }
        | columns
    )


def artifact(kind: str, name: str, properties: dict | str = "{}", **columns) -> dict:
    text = properties if isinstance(properties, str) else json.dumps(properties)
    return {
        "id": f"/{kind}/{name}",
        "kind": kind,
        "name": name,
        "type": kind,
        "properties": text,
        **columns,
    }


def page(
    page_id: int,
    entity: str,
    body: dict | str | None,
    listing_id: int = 1,
    link: str | None = None,
) -> dict:
    text = json.dumps(body) if isinstance(body, dict) else body
    return {
        "page_id": page_id,
        "listing_id": listing_id,
        "entity": entity,
        "link": link,
        "body": text,
    }


def change(
    change_seq: int,
    kind: str,
    name: str,
    properties: dict | str | None = "{}",
    **columns,
) -> dict:
    """Build an artifact change record: an upsert, or a delete if ``properties`` is None."""
    record = (
        {"kind": kind, "name": name}
        if properties is None
        else artifact(kind, name, properties)
    )
    return (
        record
        | {
            "change_seq": change_seq,
            "changed_at": at(1),
            "is_delete": properties is None,
        }
        | columns
    )


def workflow(name: str = "load", **dependencies: str) -> dict:
    """Build a workflow definition. Each keyword names an activity, and each letter of its value names a dependency."""
    activities = [
        {"name": activity_name, "dependsOn": [{"activity": dep} for dep in deps]}
        for activity_name, deps in dependencies.items()
    ]
    return artifact("pipelines", name, {"activities": activities})


def call(call_id: int, tool_name: str, arguments: dict | str | None, **columns) -> dict:
    text = json.dumps(arguments) if isinstance(arguments, dict) else arguments
    return {
        "call_id": call_id,
        "tool_name": tool_name,
        "arguments": text,
        "called_at": at(31),
    } | columns


def log_line(
    line_no: int,
    record: dict | str,
    host_name: str = "h",
    file_name: str = "combined.log",
) -> dict:
    line = json.dumps(record) if isinstance(record, dict) else record
    return {
        "host_name": host_name,
        "file_name": file_name,
        "line_no": line_no,
        "line": line,
    }


def make_api_run(
    run_id: str, status: str = "Succeeded", day: int = 30, **fields
) -> dict:
    return {
        "runId": run_id,
        "pipelineName": "load",
        "status": status,
        "lastUpdated": at(day).isoformat(),
        **fields,
    }


def make_api_attempt(
    activity_run_id: str, status: str = "Succeeded", day: int = 1, **fields
) -> dict:
    defaults = {
        "pipelineRunId": "r1",
        "pipelineName": "load",
        "activityName": "step",
        "activityType": "Copy",
    }
    start = at(day).isoformat()
    return {
        "activityRunId": activity_run_id,
        **defaults,
        "status": status,
        "activityRunStart": start,
        **fields,
    }


def corrupt_files(directory, pattern: str) -> None:
    """Corrupt the matching files so that a test fails if it reads them."""
    files = list(directory.glob(pattern))
    assert files
    for file in files:
        file.write_text("corrupted on purpose for this test")
