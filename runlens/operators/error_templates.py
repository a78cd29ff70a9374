"""Group failure messages into templates to show which kinds of error are common and which are new."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.columns import null_if_empty
from runlens.functions.times import instant
from runlens.operators.attempts import failed, once
from runlens.plans.joins import join_summary
from runlens.plans.materialize import checkpoint
from runlens.vocabulary import FAILED

WILDCARD = "<*>"

# Matches from the first stack frame to the next "Caused by" line or the end of the message.
_STACK_TRACE = r"\n[ \t]++at [^\n]*+(?:\n(?!Caused by)[^\n]*+)*+"
# (pattern, placeholder) pairs for the variable parts of a message, applied in order.
MASKS = (
    (_STACK_TRACE, " "),
    (r""""[^"\n]*+"|«[^»\n]*+»|(?<![\p{L}\p{N}])'[^'\n]*+'""", "<text>"),
    (r"(?<!\S)\w++://\S++", "<url>"),
    (
        r"\b\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\b|\b\p{XDigit}{8,}+\b",
        "<id>",
    ),
    (r"(?<![\p{L}\p{N}_.])\d++(?:\.\d++)?(?![\p{L}_]|\.[\p{L}\p{N}])", "<n>"),
    (r"(?<![\p{L}\p{N}])[\p{L}\p{N}]++(?:[_./\\@]++[\p{L}\p{N}-]++)++", "<name>"),
    (r"\s++", " "),
)


def mask_message(message: Column) -> Column:
    """Strip stack traces, mask quoted text, URLs, ids, numbers and names, and normalize whitespace."""
    for pattern, placeholder in MASKS:
        message = F.regexp_replace(message, pattern, placeholder)
    return F.trim(message)


def extract_templates(
    runs: DataFrame,
    attempts: DataFrame,
    as_of: datetime,
    new_for_days: float = 7,
    min_variants: int = 8,
) -> DataFrame:
    """Return one row per ``template`` found in the failure messages of runs and activity attempts.

    Each row has counts of ``failed_runs``, ``failed_attempts`` and ``workflows``, first and last seen timestamps, and
    an ``example``. ``is_new`` is true if the template first appeared within ``new_for_days`` of ``as_of``. Two
    data-driven rules apply after the fixed masks: a message that only wraps another with a prefix is grouped with
    the wrapped message, and a token becomes ``<*>`` if at least ``min_variants`` messages differ only in that token.
    """
    aggregations = [
        F.sum("failed_runs").alias("failed_runs"),
        F.sum("failed_attempts").alias("failed_attempts"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min_by("example", F.struct(F.length("example"), "example")).alias("example"),
    ]
    messages = _get_failure_messages(runs, attempts).withColumn(
        "shape", mask_message(F.col("example"))
    )
    shape_stats = checkpoint(
        messages.groupBy("pipeline_name", "shape").agg(*aggregations)
    )
    unwrapped = checkpoint(
        _strip_wrapper_prefixes(shape_stats.select("shape").distinct())
    )
    templates = _generalise(
        unwrapped.selectExpr("core AS shape").distinct(), min_variants
    ).withColumnRenamed("shape", "core")
    template_lookup = unwrapped.join(templates, "core", "left").selectExpr(
        "shape", "coalesce(template, core) AS template"
    )
    return (
        join_summary(shape_stats, template_lookup, "shape")
        .groupBy("template")
        .agg(F.count_distinct("pipeline_name").alias("workflows"), *aggregations)
        .withColumn(
            "is_new",
            F.col("first_seen") >= instant(as_of - timedelta(days=new_for_days)),
        )
        .fillna({"is_new": False})
    )


def _get_failure_messages(runs: DataFrame, attempts: DataFrame) -> DataFrame:
    run_messages = runs.filter(F.col("status") == FAILED).selectExpr(
        "pipeline_name",
        "message AS example",
        "coalesce(run_end, last_updated, run_start) AS time",
        "1 AS failed_runs",
    )
    attempt_messages = once(
        failed(attempts),
        "pipeline_name",
        F.col("error_message").alias("example"),
        F.coalesce("activity_run_end", "activity_run_start").alias("time"),
    )
    return (
        run_messages.unionByName(
            attempt_messages.drop("activity_run_id").withColumn("failed_runs", F.lit(0))
        )
        .filter("example != ''")
        .selectExpr(
            "*",
            "1 - failed_runs AS failed_attempts",
            "time AS first_seen",
            "time AS last_seen",
        )
    )


def _strip_wrapper_prefixes(masked_messages: DataFrame) -> DataFrame:
    """Map each masked message (``shape``) to its unwrapped form (``core``).

    ``core`` is the text after the first sentence or colon if that text is also a known shape, else the shape itself.
    """
    suffix = null_if_empty(F.regexp_extract("shape", "[.:] (.+)", 1))
    shape_lookup = masked_messages.selectExpr("shape AS quoted", "shape AS core")
    joined = join_summary(
        masked_messages.withColumn("quoted", suffix), shape_lookup, "quoted", "left"
    )
    return joined.selectExpr("shape", "coalesce(core, shape) AS core")


def _generalise(masked_messages: DataFrame, min_variants: int) -> DataFrame:
    """Return ``shape, template`` for groups of at least ``min_variants`` shapes that differ at one token position.

    A shape's fingerprint is the XOR of its (position, token) hashes. XORing out one token gives a key shared by the
    shapes that differ only at that position, so a group-by counts the variants in time linear in the text size.
    """
    tokens = (
        masked_messages.withColumn(
            "hashes",
            F.transform(
                F.split("shape", " "), lambda token, pos: F.xxhash64(pos, token)
            ),
        )
        .filter("size(hashes) > 2")
        .selectExpr(
            "md5(shape) AS shape_id",
            "hashes",
            "aggregate(hashes, 0L, (all, one) -> all ^ one) AS fingerprint",
        )
        .select(
            "shape_id", "fingerprint", F.posexplode("hashes").alias("place", "hash")
        )
        .selectExpr(
            "shape_id", "place", "xxhash64(place, fingerprint ^ hash) AS family"
        )
    )
    variant_groups = (
        tokens.groupBy("family")
        .agg(F.count("*").alias("variants"))
        .filter(F.col("variants") >= min_variants)
    )
    wildcard_positions = (
        join_summary(tokens, variant_groups, "family")
        .groupBy("shape_id")
        .agg(F.max_by("place", F.struct("variants", "place")).alias("varying"))
    )
    template_tokens = F.transform(
        F.split("shape", " "),
        lambda token, pos: F.when(pos == F.col("varying"), WILDCARD).otherwise(token),
    )
    return masked_messages.join(
        wildcard_positions, F.md5("shape") == F.col("shape_id")
    ).select("shape", F.array_join(template_tokens, " ").alias("template"))
