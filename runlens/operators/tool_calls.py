"""Validate the tool calls made to the client and resolve their lookups in bulk."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions import strict_json as J
from runlens.functions.columns import null_if_empty, translate
from runlens.operators.name_matching import find_nearest_names
from runlens.plans.joins import join_summary, range_join
from runlens.vocabulary import (
    ARTIFACT_KEY,
    DATASETS,
    LINKED_SERVICES,
    NOTEBOOKS,
    PIPELINES,
    SQL_SCRIPTS,
)

# Maps each lookup tool to the kind of artifact it requests.
LOOKUP_TOOLS = {
    "get_pipeline": PIPELINES,
    "get_notebook": NOTEBOOKS,
    "get_sql_script": SQL_SCRIPTS,
    "get_dataset": DATASETS,
    "get_linked_service": LINKED_SERVICES,
}

# Required arguments by tool name and by tool name prefix. Other tools have no required arguments.
REQUIRED_BY_TOOL = {
    "get_activity_runs": ["pipelineName", "runId", "startTime", "endTime"],
    "get_pipeline_run": ["runId"],
    "cancel_pipeline_run": ["runId"],
    "run_pipeline": ["pipelineName"],
    **{tool: ["name"] for tool in LOOKUP_TOOLS},
}
REQUIRED_BY_PREFIX = {
    "create_": ["name", "definition"],
    "update_": ["name", "definition"],
    "delete_": ["name"],
}


def parse_tool_calls(tool_calls: DataFrame, *tools: str) -> DataFrame:
    """Return calls to the given tools, with ``arguments`` parsed into ``argument`` (null if invalid)."""
    return J.parse(
        tool_calls.filter(F.col("tool_name").isin(*tools)), argument="arguments"
    )


def validate_calls(tool_calls: DataFrame) -> DataFrame:
    """Add ``is_valid`` and a ``problem`` message listing required arguments that are missing, null or empty."""
    tool = F.col("tool_name")
    required = translate(
        tool, {name: F.lit(arguments) for name, arguments in REQUIRED_BY_TOOL.items()}
    )
    for prefix, arguments in REQUIRED_BY_PREFIX.items():
        required = required.when(tool.startswith(prefix), F.lit(arguments))
    missing = F.filter(
        required,
        lambda name: J.is_blank(J.value("argument", F.concat(F.lit("$."), name))),
    )
    error = F.concat(
        F.lit("Missing required parameters: "),
        null_if_empty(F.array_join(missing, ", ")),
    )
    validated = J.parse(tool_calls, argument="arguments").withColumn("problem", error)
    return validated.select(
        *tool_calls.columns, F.isnull("problem").alias("is_valid"), "problem"
    )


def get_requested_runs(tool_calls: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the run requested by each ``get_pipeline_run`` call, with its ``call_id``. Unknown IDs are dropped."""
    calls = parse_tool_calls(tool_calls, "get_pipeline_run")
    return calls.select(
        "call_id", J.string("argument", "$.runId").alias("run_id")
    ).join(runs, "run_id")


def get_requested_attempts(tool_calls: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the attempts matching each ``get_activity_runs`` call's run and start time range, with its ``call_id``.

    The call's workflow name is ignored because the run ID alone identifies the run.
    """
    requests = parse_tool_calls(tool_calls, "get_activity_runs").select(
        "call_id",
        J.string("argument", "$.runId").alias("pipeline_run_id"),
        J.timestamp("argument", "$.startTime").alias("range_start"),
        J.timestamp("argument", "$.endTime").alias("range_end"),
    )
    matched = range_join(
        attempts,
        requests,
        "pipeline_run_id",
        "activity_run_start",
        "range_start",
        "range_end",
    )
    return matched.select("call_id", *attempts.columns)


def get_requested_artifacts(tool_calls: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Return the artifact requested by each lookup call, with its ``call_id``. Unknown names are dropped."""
    return _parse_artifact_lookups(tool_calls).join(artifacts, ARTIFACT_KEY)


def suggest_artifact_names(tool_calls: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Return lookups for names missing from the catalog, each with the closest matching catalog name.

    The ``suggestion`` is a name of the same kind that differs only in case (``distance`` 0) or, failing that, by a
    single-character insertion, deletion or substitution (``distance`` 1). Ties are broken by code point order.
    """
    lookups = _parse_artifact_lookups(tool_calls).filter("name != ''")
    catalog_keys = artifacts.select(*ARTIFACT_KEY)
    unmatched_keys = (
        lookups.select(*ARTIFACT_KEY)
        .distinct()
        .join(catalog_keys, ARTIFACT_KEY, "left_anti")
    )
    suggestions = join_summary(
        lookups, find_nearest_names(unmatched_keys, catalog_keys), ARTIFACT_KEY
    )
    return suggestions.select("call_id", *ARTIFACT_KEY, "suggestion", "distance")


def _parse_artifact_lookups(tool_calls: DataFrame) -> DataFrame:
    return parse_tool_calls(tool_calls, *LOOKUP_TOOLS).select(
        "call_id",
        translate(F.col("tool_name"), LOOKUP_TOOLS).alias("kind"),
        J.string("argument", "$.name").alias("name"),
    )
