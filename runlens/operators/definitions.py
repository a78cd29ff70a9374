"""Parse artifact definitions for the operators that check runs against them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions import strict_json as J
from runlens.vocabulary import ARTIFACT_KEY, PIPELINES


def deduplicate_artifacts(artifacts: DataFrame) -> DataFrame:
    """Deduplicate artifacts by kind and name, keeping the row with the smallest id (nulls first)."""
    first_record = F.min_by(F.struct("*"), F.struct("id")).alias("first")
    return artifacts.groupBy(*ARTIFACT_KEY).agg(first_record).select("first.*")


def parse_definitions(artifacts: DataFrame, *kinds: str) -> DataFrame:
    """Parse ``properties`` into ``definition`` (null if invalid), filtering to ``kinds`` if any are given."""
    filtered = artifacts.filter(F.col("kind").isin(*kinds)) if kinds else artifacts
    return J.parse(filtered, definition="properties")


def parse_workflow_definitions(artifacts: DataFrame) -> DataFrame:
    """Return the ``pipeline_name`` and parsed ``definition`` of every workflow."""
    return parse_definitions(artifacts, PIPELINES).selectExpr(
        "name AS pipeline_name", "definition"
    )


def parse_activity_definitions(artifacts: DataFrame) -> DataFrame:
    """Explode each workflow's activities into rows of ``pipeline_name, position, activity, activity_name``.

    Definitions are not validated upstream, so activity names may not be unique within a workflow.
    """
    activities = F.posexplode(J.array("definition", "$.activities")).alias(
        "position", "activity"
    )
    return (
        parse_workflow_definitions(artifacts)
        .select("pipeline_name", activities)
        .withColumn("activity_name", J.string("activity", "$.name"))
    )
