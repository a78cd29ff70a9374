"""Data quality audits for inconsistencies within runs, and between runs and their activities or definitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions import strict_json as J
from runlens.functions.columns import exact, coalesce_array, translate
from runlens.operators.definitions import parse_workflow_definitions
from runlens.vocabulary import FINISHED_STATUSES, IN_PROGRESS

# The JSON types that are valid for each declared parameter type. Unlisted parameter types accept any value.
ACCEPTED_JSON_TYPES = {
    "String": ["string"],
    "SecureString": ["string"],
    "Int": ["integer"],
    "Float": ["integer", "number"],
    "Bool": ["boolean"],
    "Array": ["array"],
    "Object": ["object"],
}


def find_integrity_issues(
    runs: DataFrame, attempts: DataFrame, tolerance_ms: int = 1000
) -> DataFrame:
    """Return one ``(run_id, issue)`` row per inconsistency within a run or between a run and its activity attempts."""
    attempt_summary = attempts.groupBy(F.col("pipeline_run_id").alias("run_id")).agg(
        F.bool_or(F.col("status") == IN_PROGRESS).alias("any_open"),
        F.min("pipeline_name").alias("least_name"),
        F.max("pipeline_name").alias("greatest_name"),
    )
    is_finished = F.col("status").isin(*FINISHED_STATUSES)
    elapsed_micros = F.unix_micros("run_end") - F.unix_micros("run_start")
    checks = {
        "ends_before_start": F.expr("run_end < run_start"),
        "duration_mismatch": F.abs(exact(F.col("duration_ms")) * 1000 - elapsed_micros)
        > tolerance_ms * 1000,
        "missing_time": is_finished
        & F.expr("run_start IS NULL OR run_end IS NULL OR last_updated IS NULL"),
        "no_activities": is_finished & F.isnull("any_open"),
        "open_activity": is_finished & F.col("any_open"),
        "name_mismatch": F.expr(
            "least_name != pipeline_name OR greatest_name != pipeline_name"
        ),
        "unknown_run": F.isnull("status"),
    }
    issues = F.array(*(F.when(condition, issue) for issue, condition in checks.items()))
    return (
        runs.join(attempt_summary, "run_id", "full")
        .select("run_id", F.explode(issues).alias("issue"))
        .dropna(subset="issue")
    )


def find_parameter_issues(runs: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Return one ``(run_id, parameter, issue)`` row per ``undeclared``, ``missing`` or ``wrong_type`` parameter.

    Parameters can be secrets, so each value is immediately replaced by its type and never reaches a shuffle file or
    the result. Runs whose definition has no parseable parameter declarations are skipped.
    """

    def parse_declaration(_: Column, spec: Column) -> Column:
        has_default = F.isnotnull(J.text(spec, "$.defaultValue"))
        return F.struct(
            J.string(spec, "$.type").alias("type"), has_default.alias("has_default")
        )

    declared_params = (
        parse_workflow_definitions(artifacts)
        .select("pipeline_name", J.members("definition", "$.parameters").alias("specs"))
        .filter("specs IS NOT NULL")
        .withColumn("specs", F.transform_values("specs", parse_declaration))
    )
    run_params = J.parse_verbatim(runs, document="parameters").select(
        "run_id",
        "pipeline_name",
        F.transform_values(
            J.members("document"), lambda _, value: _infer_value_type(value)
        ).alias("kinds"),
    )
    param_names = F.array_union(
        F.map_keys("specs"), coalesce_array(F.map_keys("kinds"))
    )
    parameters = (
        run_params.join(declared_params, "pipeline_name")
        .withColumn("parameter", F.explode(param_names))
        .selectExpr(
            "run_id",
            "parameter",
            "specs[parameter] AS spec",
            "coalesce(kinds[parameter], 'blank') AS kind",
        )
    )
    value_type = F.col("kind")
    is_valid_type = translate(
        F.col("spec.type"),
        {name: value_type.isin(types) for name, types in ACCEPTED_JSON_TYPES.items()},
    )
    issue = (
        F.when(F.isnull("spec"), "undeclared")
        .when(value_type == "blank", F.when(~F.col("spec.has_default"), "missing"))
        .when(~is_valid_type, "wrong_type")
    )
    return parameters.select("run_id", "parameter", issue.alias("issue")).dropna(
        subset="issue"
    )


def _infer_value_type(value: Column) -> Column:
    """Return the JSON type, or ``blank`` for a blank value, or ``integer`` for a number with no fraction or exponent."""
    raw_text = J.written(value)
    return (
        F.when(J.is_blank(value), "blank")
        .when(raw_text.rlike(r"^-?\d+$"), "integer")
        .when(raw_text.rlike(r"^-?\d"), "number")
        .otherwise(J.type_of(value))
    )
