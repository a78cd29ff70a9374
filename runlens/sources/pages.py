"""Parse the service's paginated list responses, which have the form ``{"value": [record, ...], "nextLink": ...}``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions import strict_json as J
from runlens.functions.columns import with_columns_evaluated_once, null_if_empty
from runlens.plans.materialize import Stages
from runlens.session import configure
from runlens.sources.fields import Field, has_json_text_fields, with_fields
from runlens.sources.tables import read_text_files
from runlens.vocabulary import LISTED_KINDS

RUN_ENTITY = "pipelineRuns"
ACTIVITY_ENTITY = "activityRuns"

RUN_FIELDS = (
    Field("run_id", "runId", required=True),
    Field("run_group_id", "runGroupId"),
    Field("pipeline_name", "pipelineName", required=True),
    Field("parameters", "parameters", J.object_text),
    Field("run_start", "runStart", J.timestamp),
    Field("run_end", "runEnd", J.timestamp),
    Field("duration_ms", "durationInMs", J.integer),
    Field("status", "status", required=True),
    Field("message", "message"),
    Field("last_updated", "lastUpdated", J.timestamp),
    Field("annotations", "annotations", J.text),
    Field("run_dimension", "runDimension", J.object_text),
    Field("is_latest", "isLatest", J.boolean),
)

_DECLARED_ACTIVITY_FIELDS = (
    Field("activity_run_id", "activityRunId", required=True),
    Field("pipeline_run_id", "pipelineRunId", required=True),
    Field("pipeline_name", "pipelineName", required=True),
    Field("activity_name", "activityName", required=True),
    Field("activity_type", "activityType", required=True),
    Field("status", "status", required=True),
    Field("linked_service_name", "linkedServiceName"),
    Field("activity_run_start", "activityRunStart", J.timestamp),
    Field("activity_run_end", "activityRunEnd", J.timestamp),
    Field("duration_ms", "durationInMs", J.integer),
    Field("input", "input", J.text),
    Field("output", "output", J.text),
    Field("error", "error", J.text),
)


def _undeclared(record: str, path: str) -> Column:
    declared_keys = [field.key for field in _DECLARED_ACTIVITY_FIELDS]
    return F.map_filter(
        J.members(record, path), lambda key, _: ~key.isin(declared_keys)
    )


def _undeclared_as_json(record: str, path: str) -> Column:
    return F.nullif(J.written(_undeclared(record, path)), F.lit("{}"))


def _undeclared_keys(record: str, path: str) -> Column:
    return F.array_join(F.sort_array(F.map_keys(_undeclared(record, path))), ",")


# Activity records have an open schema: undeclared keys are listed in `extra_keys` and kept as a JSON object in `raw`.
ACTIVITY_FIELDS = (
    *_DECLARED_ACTIVITY_FIELDS,
    Field("raw", None, _undeclared_as_json),
    Field("extra_keys", None, _undeclared_keys),
)

ARTIFACT_FIELDS = (
    Field("name", "name", required=True),
    Field("id", "id"),
    Field("type", "type"),
    Field("etag", "etag"),
    Field("properties", "properties", J.text),
)

FIELDS_BY_ENTITIES = {
    (RUN_ENTITY,): RUN_FIELDS,
    (ACTIVITY_ENTITY,): ACTIVITY_FIELDS,
    LISTED_KINDS: ARTIFACT_FIELDS,
}

# Marker column for pages read from files, which do not record the link they were fetched from.
_FROM_FILE = "from_file"
# Each record is nested inside the page object and its value array.
_RECORD_NESTING_DEPTH = 2


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read response bodies stored as ``<folder>/<entity>/<first page>/<name>.json``, one row per page.

    The last number in a file name is its ``page_id``, which must increase in fetch order and be consecutive within a
    listing. If the name has no number, the modification time is used. Each listing's folder is named after its first
    page number; files directly under an entity folder form one listing starting at page 1. After the first page,
    ``link`` holds the file path as a placeholder for ``extract_page_metadata`` to resolve.
    """
    page_number = F.regexp_extract("file.file_name", r"(\d+)\D*$", 1).try_cast("bigint")
    first_page = F.col("parent").try_cast("bigint")
    files = read_text_files(spark, folder, "*.json", whole=True).select(
        F.coalesce(page_number, F.unix_micros("file.file_modification_time")).alias(
            "page_id"
        ),
        F.nvl2(first_page, "grandparent", "parent").alias("entity"),
        F.coalesce(first_page, F.lit(1)).alias("first_page"),
        F.col("text").alias("body"),
        "file",
    )
    return files.selectExpr(
        "page_id",
        "xxhash64(entity, first_page) AS listing_id",
        "entity",
        "file.file_modification_time AS fetched_at",
        "if(page_id = first_page, NULL, file.file_path) AS link",
        "body",
        f"true AS {_FROM_FILE}",
    )


def extract_page_metadata(pages: DataFrame, stages: Stages) -> DataFrame:
    """Return each page's ``listing_id, page_id, link, next_link`` and ``records`` count (null if unreadable).

    For pages read from files, ``link`` is taken from the previous page's ``next_link``. If that page is missing,
    ``link`` remains the file path, which no page links to. Bodies are parsed once and never shuffled.
    """
    page_key = ["listing_id", "page_id"]
    metadata = parse_pages(pages).select(
        *page_key,
        "link",
        next_link().alias("next_link"),
        F.array_size("records").alias("records"),
    )
    if _FROM_FILE not in pages.columns:
        return metadata
    metadata = stages.save(metadata)
    links = metadata.groupBy("listing_id", (F.col("page_id") + 1).alias("page_id")).agg(
        F.max("next_link").alias("given")
    )
    joined = metadata.join(links, page_key, "left")
    return joined.withColumn(
        "link", F.when(F.isnotnull("link"), F.coalesce("given", "link"))
    ).drop("given")


def parse_pages(pages: DataFrame, verbatim: bool = False) -> DataFrame:
    """Add the parsed ``page`` and its ``records``, which are null unless the body is an object with a value array.

    If Spark's parser rejects a valid page, the page is split and its records are returned as unparsed source text.
    """
    configure(pages.sparkSession)
    parsed_pages = with_columns_evaluated_once(
        pages, page=J.to_variant("body", verbatim, _RECORD_NESTING_DEPTH)
    )
    return parsed_pages.withColumn("records", J.array("page", "$.value"))


def next_link() -> Column:
    """Return a parsed page's link to the next page, or null on the last page."""
    return null_if_empty(J.string("page", "$.nextLink"))


def explode_records(
    pages: DataFrame, entities: Sequence[str], fields: Sequence[Field]
) -> DataFrame:
    """Explode the given entities' pages into one row per record, plus one row per unreadable page.

    Rows have ``entity``, ``page_id``, ``position`` in the page (null for an unreadable page) and the declared fields.
    ``problem`` is null for a valid record; otherwise it holds the error and ``content`` holds the offending text.
    Records never affect each other: if one exceeds the parser's limits, each record in its page is parsed separately.
    """
    verbatim = has_json_text_fields(fields)
    parsed_pages = parse_pages(pages.filter(F.col("entity").isin(*entities)), verbatim)
    page_error_reason = (
        F.when(F.isnull(F.regexp_substr("body", F.lit(r"\S"))), "empty body")
        .when(F.isnull("page"), "invalid JSON")
        .otherwise("no value array")
    )
    page_error = F.when(
        F.isnull("records"), F.struct(page_error_reason.alias("problem"), "body")
    )
    rows = (
        with_columns_evaluated_once(parsed_pages, fault=page_error)
        .select(
            "entity",
            "page_id",
            "fault",
            F.posexplode_outer("records").alias("position", "record"),
        )
        .filter("fault IS NOT NULL OR position IS NOT NULL")
        .withColumn("source", J.get_unparsed_text("record"))
    )
    rows = with_columns_evaluated_once(
        rows, record=F.nvl2("source", J.to_variant("source", verbatim), "record")
    ).drop("source")
    error_reason = F.coalesce("fault.problem", _missing_fields_error(fields))
    rows = with_columns_evaluated_once(
        with_fields(rows, "record", fields), problem=error_reason
    )
    content = F.when(
        F.isnotnull("problem"), F.coalesce("fault.body", J.written("record"))
    )
    return rows.withColumn("content", content).drop("fault", "record")


def get_valid_records(records: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return records.filter("problem IS NULL").drop("problem", "content")


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return unreadable pages and invalid records, each with its rejection reason and offending text."""
    return records.filter("problem IS NOT NULL").selectExpr(
        "entity",
        "page_id",
        "position",
        "if(position IS NULL, 'page', 'record') AS scope",
        "problem",
        "content",
    )


def _missing_fields_error(fields: Sequence[Field]) -> Column:
    missing_keys = [
        F.when(F.isnull(null_if_empty(field.column)), field.key)
        for field in fields
        if field.required
    ]
    return F.concat(
        F.lit("missing required fields: "),
        null_if_empty(F.concat_ws(", ", *missing_keys)),
    )
