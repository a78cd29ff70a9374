"""Parse, classify and format the errors from failed client calls, and apply the retry policy."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions import strict_json as J
from runlens.functions.columns import null_if_empty, total, translate

# Error classes assigned by the client; used directly as categories.
CLIENT_CLASSES = ("api", "auth", "config")
# System error codes for an unreachable service and for a timeout.
NETWORK_CODES = ("ENOTFOUND", "ECONNREFUSED")
TIMEOUT_CODE = "ETIMEDOUT"
# HTTP statuses that indicate an invalid request.
INVALID_REQUEST_STATUSES = (400, 401, 403, 404, 429)

# JSON paths to the message in an error payload, in order of preference.
MESSAGE_PATHS = ("$.message", "$.error.message", "$.response.data.error.message")

# Fixed user-facing messages.
UNKNOWN_ERROR = "Unknown error occurred"
UNSPECIFIED_ERROR = "An error occurred"
NETWORK_TEXT = "Network error: Unable to connect to the service. Please check your workspace URL and network connectivity."
TIMEOUT_TEXT = (
    "Request timeout: The operation took too long to complete. Please try again."
)
TRUNCATION_MARK = "... (truncated)"


@dataclass(frozen=True)
class RetryPolicy:
    """Exponential backoff policy. API errors with a 4xx status are never retried because they would fail again."""

    max_retries: int = 3
    base_delay_ms: int = 1000

    def decision(self) -> Column:
        """Return ``retry``, ``client_error`` or ``exhausted`` for a failed attempt. Attempt numbers are 0-based."""
        is_client_error = (F.col("error_class") == "api") & F.col(
            "status_code"
        ).between(400, 499)
        return (
            F.when(~F.col("attempt").between(0, self.max_retries - 1), "exhausted")
            .when(is_client_error, "client_error")
            .otherwise("retry")
        )

    def delay_ms(self) -> Column:
        """Return the backoff delay before the next attempt, or null if there is no retry."""
        return F.when(
            self.decision() == "retry",
            (F.pow(2, "attempt") * self.base_delay_ms).cast("bigint"),
        )


DEFAULT_RETRY_POLICY = RetryPolicy()


def classify(errors: DataFrame) -> DataFrame:
    """Add each error's ``category`` and ``error_code`` (``InvalidRequest`` or ``InternalError``)."""
    error_class = F.col("error_class")
    system_code = F.col("system_code")
    category = (
        F.when(error_class.isin(*CLIENT_CLASSES), error_class)
        .when(system_code.isin(*NETWORK_CODES), "network")
        .when(
            (system_code == TIMEOUT_CODE) | F.col("message").contains("timeout"),
            "timeout",
        )
        .otherwise("generic")
    )
    is_rejected = (error_class == "api") & F.col("status_code").isin(
        *INVALID_REQUEST_STATUSES
    )
    error_code = F.when(
        is_rejected | error_class.isin("auth", "config"), "InvalidRequest"
    ).otherwise("InternalError")
    return errors.withColumns({"category": category, "error_code": error_code})


def format_error_messages(errors: DataFrame) -> DataFrame:
    """Return ``error_id`` with the user-facing ``long_text`` and ``short_text``. Payloads are never read."""
    message = F.coalesce("message", F.lit(""))
    has_details = F.isnotnull("service_code") & (F.array_size("details") > 0)
    details = F.when(has_details, F.array_join("details.message", ", ", ""))
    # Each category's message format matches what the client displays.
    api_summary = _concat_non_null(
        "API error: ",
        message,
        _wrap_if_not_null(" (Code: ", F.col("service_code"), ")"),
    )
    config_text = _concat_non_null("Configuration error: ", message)
    long_texts = {
        "api": _concat_non_null(
            api_summary,
            _wrap_if_not_null(" Details: ", details),
            _wrap_if_not_null(" (Request ID: ", null_if_empty("request_id"), ")"),
        ),
        "auth": _concat_non_null("Authentication failed: ", message),
        "config": config_text,
        "network": NETWORK_TEXT,
        "timeout": TIMEOUT_TEXT,
        "generic": _concat_non_null(
            F.col("context"),
            ": ",
            F.coalesce(null_if_empty("message"), F.lit(UNKNOWN_ERROR)),
        ),
    }
    summaries = {
        "api": api_summary,
        "auth": _concat_non_null("Authentication error: ", message),
        "config": config_text,
    }
    summary = F.coalesce(
        translate(F.col("category"), summaries),
        null_if_empty("message"),
        F.lit(UNSPECIFIED_ERROR),
    )
    return classify(errors).select(
        "error_id",
        translate(F.col("category"), long_texts).alias("long_text"),
        _concat_non_null("Error in ", F.col("context"), ": ", summary).alias(
            "short_text"
        ),
    )


def extract_messages(errors: DataFrame, column: str = "payload") -> DataFrame:
    """Add ``extracted``: the payload itself if it is a JSON string, else its first non-empty message."""
    nested_messages = [
        null_if_empty(J.string("_payload", path)) for path in MESSAGE_PATHS
    ]
    extracted = F.coalesce(J.string("_payload"), *nested_messages, F.lit(UNKNOWN_ERROR))
    return (
        J.parse(errors, _payload=column)
        .withColumn("extracted", extracted)
        .drop("_payload")
    )


def parse_payloads(
    errors: DataFrame, column: str = "payload", default: str = "{}"
) -> DataFrame:
    """Add ``is_valid``, and the ``json_type``, ``member_count`` and JSON text (``parsed``) of the payload.

    Valid payloads keep their original text. Invalid or missing ones fall back to ``default``, which must be JSON text.
    """
    parsed = J.parse(errors, _payload=column).withColumn(
        "is_valid", F.isnotnull("_payload")
    )
    value = F.coalesce("_payload", F.parse_json(F.lit(default)))
    member_count = F.coalesce(
        F.array_size(J.array(value)), F.array_size(F.map_keys(J.members(value)))
    )
    json_text = F.when(F.col("is_valid"), F.col(column)).otherwise(default)
    return parsed.withColumns(
        {
            "json_type": J.type_of(value),
            "member_count": member_count.cast("bigint"),
            "parsed": json_text,
        }
    ).drop("_payload")


def truncate(df: DataFrame, column: str = "message", limit: int = 1000) -> DataFrame:
    """Truncate text over ``limit`` code points and append a marker; add ``original_length`` and ``was_truncated``."""
    if limit < 0:
        raise ValueError("limit must not be negative")
    exceeds_limit = F.coalesce(F.length(column) > limit, F.lit(False))
    truncated = F.concat(F.substring(column, 1, limit), F.lit(TRUNCATION_MARK))
    flagged = df.withColumns(
        {
            "original_length": F.length(column).cast("bigint"),
            "was_truncated": exceeds_limit,
        }
    )
    return flagged.withColumn(
        column, F.when(F.col("was_truncated"), truncated).otherwise(F.col(column))
    )


def apply_retry_policy(
    errors: DataFrame, policy: RetryPolicy = DEFAULT_RETRY_POLICY
) -> DataFrame:
    """Add the policy's ``decision`` for each failed attempt, with ``delay_ms`` and ``retry_at`` for retries."""
    decisions = errors.withColumns(
        {"decision": policy.decision(), "delay_ms": policy.delay_ms()}
    )
    return decisions.selectExpr(
        "*", "timestamp_micros(unix_micros(occurred_at) + delay_ms * 1000) AS retry_at"
    )


def summarize_retry_outcomes(
    tool_calls: DataFrame, errors: DataFrame, policy: RetryPolicy = DEFAULT_RETRY_POLICY
) -> DataFrame:
    """Per tool, count the calls that had no errors, recovered on retry or failed permanently, and sum the backoff."""
    call_stats = (
        errors.filter("call_id IS NOT NULL")
        .withColumn("delay_ms", policy.delay_ms())
        .groupBy("call_id")
        .agg(
            F.bool_and(F.isnotnull("delay_ms")).alias("all_retried"),
            F.sum("delay_ms").alias("backoff_ms"),
        )
    )
    return (
        tool_calls.join(call_stats, "call_id", "left")
        .groupBy("tool_name")
        .agg(
            F.count("*").alias("calls"),
            F.count_if(F.isnull("all_retried")).alias("clean"),
            F.count_if("all_retried").alias("recovered"),
            F.count_if(~F.col("all_retried")).alias("given_up"),
            total("backoff_ms").alias("backoff_ms"),
        )
    )


def _concat_non_null(*parts: Column | str) -> Column:
    """Concatenate string literals and columns, skipping nulls."""
    return F.concat_ws("", *map(F.lit, parts))


def _wrap_if_not_null(prefix: str, value: Column, suffix: str = "") -> Column:
    """Wrap ``value`` in ``prefix`` and ``suffix``, or return null if ``value`` is null."""
    return F.concat(F.lit(prefix), value, F.lit(suffix))
