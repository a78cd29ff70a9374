"""Tests for queries over client tool calls, errors and logs."""

from datetime import timedelta

from runlens.queries import calls as Q
from tests.helpers import at, call, log_line


def errors(*records):
    defaults = {
        "error_class": "other",
        "context": "listing",
        "attempt": 0,
        "occurred_at": at(1),
    }
    return [
        defaults | {"error_id": error_id} | record
        for error_id, record in enumerate(records)
    ]


def api(status_code=None, **columns):
    return {"error_class": "api", "status_code": status_code, **columns}


def assert_error_cases(answer, query, cases):
    """Assert that the query returns the expected row for each (error record, *expected values) case."""
    actual = answer(query, call_errors=errors(*(error for error, *_ in cases)))
    assert actual == [
        (error_id, *expected) for error_id, (_, *expected) in enumerate(cases)
    ]


def test_validation_lists_missing_arguments_in_declared_order(answer):
    calls = [
        call(
            0, "get_activity_runs", {"endTime": None, "runId": " ", "pipelineName": ""}
        ),
        call(1, "update_notebook", {"name": 0, "definition": False}),
        call(2, "delete_dataset", '{"name": "cut off'),
        call(3, "run_pipeline", {"PipelineName": "a"}),
        call(4, "list_datasets", None),
    ]
    assert answer(
        Q.validate_tool_calls, "call_id", "is_valid", "problem", tool_calls=calls
    ) == [
        (0, False, "Missing required parameters: pipelineName, startTime, endTime"),
        (1, True, None),
        (2, False, "Missing required parameters: name"),
        (3, False, "Missing required parameters: pipelineName"),
        (4, True, None),
    ]


def test_classify_errors_uses_first_matching_category(answer):
    cases = [
        *(
            (api(status), "api", "InvalidRequest")
            for status in (400, 401, 403, 404, 429)
        ),
        *(
            (api(status, system_code="ENOTFOUND"), "api", "InternalError")
            for status in (409, 500, None)
        ),
        ({"error_class": "auth", "message": "timeout"}, "auth", "InvalidRequest"),
        ({"error_class": "config"}, "config", "InvalidRequest"),
        (
            {"system_code": "ECONNREFUSED", "message": "timeout"},
            "network",
            "InternalError",
        ),
        ({"system_code": "ETIMEDOUT"}, "timeout", "InternalError"),
        ({"message": "a timeout struck"}, "timeout", "InternalError"),
        ({"message": "Timeout", "status_code": 404}, "generic", "InternalError"),
    ]
    assert_error_cases(answer, Q.classify_errors, cases)


def test_error_report_formats_long_and_short_messages(answer):
    details = [{"message": "one"}, {"message": None}, {"message": "three"}]
    network_message = "Unable to connect to the service. Please check your workspace URL and network connectivity."
    timeout_message = "The operation took too long to complete. Please try again."
    cases = [
        (
            api(message="no", service_code="X", details=details, request_id="7"),
            "API error: no (Code: X) Details: one, , three (Request ID: 7)",
            "API error: no (Code: X)",
        ),
        (
            api(message="no", details=details, request_id=""),
            "API error: no",
            "API error: no",
        ),
        (
            api(service_code="", details=[]),
            "API error:  (Code: )",
            "API error:  (Code: )",
        ),
        (
            {"error_class": "auth", "message": "who"},
            "Authentication failed: who",
            "Authentication error: who",
        ),
        (
            {"error_class": "config", "message": "unset"},
            "Configuration error: unset",
            "Configuration error: unset",
        ),
        (
            {"system_code": "ENOTFOUND", "message": "dns"},
            f"Network error: {network_message}",
            "dns",
        ),
        ({"message": "timeout"}, f"Request timeout: {timeout_message}", "timeout"),
        ({"message": "odd"}, "listing: odd", "odd"),
        ({"message": ""}, "listing: Unknown error occurred", "An error occurred"),
    ]
    assert_error_cases(
        answer,
        Q.error_report,
        [(error, long, f"Error in listing: {short}") for error, long, short in cases],
    )


def test_error_message_extraction_follows_field_precedence(answer):
    fallback_message = "Unknown error occurred"
    cases = {
        '""': "",
        '"caf\\u00e9"': "café",
        '{"error": {"message": "second"}, "message": " "}': " ",
        '{"message": "", "error": {"message": "second"}}': "second",
        '{"message": 7, "error": "x", "response": {"data": {"error": {"message": "third"}}}}': "third",
        '{"message": "first", "message": "last"}': "last",
        '{"Message": "x"}': fallback_message,
        '[{"message": "x"}]': fallback_message,
        '{"message": "x"} and more': fallback_message,
        None: fallback_message,
    }
    assert_error_cases(
        answer,
        Q.extract_error_messages,
        [({"payload": text}, message) for text, message in cases.items()],
    )


def test_json_parsing_preserves_valid_payloads_regardless_of_size_or_depth(answer):
    valid = [
        ("null", "null", None),
        (" true\n", "boolean", None),
        ("1e400", "number", None),
        ("1" * 1100, "number", None),
        ('{"a": 1, "a": 5.0, "b": []}', "object", 2),
        (f'{{"{"k" * 60_000}": 1}}', "object", 1),
        ("[" * 1001 + "]" * 1001, "array", 1),
        (f'"{"x" * 21_000_000}"', "string", None),
    ]
    invalid = [None, "", "{'a': 1}", "[1,]", "NaN", "1 2", "[" * 1001 + "]" * 1000]
    cases = [
        ({"payload": text}, True, json_type, member_count, text)
        for text, json_type, member_count in valid
    ]
    assert_error_cases(
        answer,
        Q.parse_json_payloads,
        cases + [({"payload": text}, False, "object", 0, "{}") for text in invalid],
    )


def test_truncation_counts_code_points_and_excludes_suffix_from_limit(answer):
    max_length_message = "😀" * 1000
    cases = [
        ({"message": max_length_message}, max_length_message, 1000, False),
        (
            {"message": f"{max_length_message}x"},
            f"{max_length_message}... (truncated)",
            1001,
            True,
        ),
        ({"message": None}, None, None, False),
    ]
    assert_error_cases(answer, Q.truncate_messages, cases)


def test_retries_skip_client_errors_and_stop_after_four_attempts(answer):
    cases = [
        *((api(status), "client_error", None, None) for status in (400, 408, 429, 499)),
        (api(500), "retry", 1000, at(1) + timedelta(seconds=1)),
        (api(None, attempt=1), "retry", 2000, at(1) + timedelta(seconds=2)),
        (
            {"error_class": "auth", "status_code": 401, "attempt": 2},
            "retry",
            4000,
            at(1) + timedelta(seconds=4),
        ),
        (api(404, attempt=3), "exhausted", None, None),
        ({"attempt": -1}, "exhausted", None, None),
    ]
    assert_error_cases(answer, Q.retry_triage, cases)


def test_retry_outcomes_count_error_free_recovered_and_failed_calls(answer):
    transient = [{"call_id": 1}, {"call_id": 1, "attempt": 1}]
    permanent = [{"call_id": 2}, api(404, call_id=2)]
    failures = errors(*transient, *permanent, {"call_id": 9}, {"call_id": None})
    calls = [call(call_id, "get", None) for call_id in range(3)] + [
        call(3, "list", None)
    ]
    assert answer(Q.retry_outcomes_by_tool, tool_calls=calls, call_errors=failures) == [
        ("get", 3, 1, 1, 1, 4000),
        ("list", 1, 1, 0, 0, 0),
    ]


def test_endpoint_stats_mask_resource_names_and_strip_query_strings(answer):
    def make_request(url, event_type="api_call", **fields):
        return {"type": event_type, "method": "GET", "url": url, **fields}

    throttled_request = make_request("/notebooks/y", "api_error", statusCode=429)
    lines = [
        *[log_line(1, make_request("/notebooks/x?v=1", duration="10ms"))] * 2,
        log_line(2, make_request("/notebooks/z", duration="30ms", statusCode="429")),
        log_line(3, throttled_request),
        log_line(1, throttled_request, file_name="error.log"),
        log_line(4, make_request("/notebooks?a/b", duration="NaNms")),
        log_line(5, make_request(None)),
    ]
    assert answer(Q.api_endpoint_stats, log_lines=lines) == [
        ("GET", "/notebooks", 1, 0, 0, None, None),
        ("GET", "/notebooks/*", 3, 1, 1, 20.0, 30),
    ]


def test_tool_call_is_paired_with_next_record_for_same_host_and_tool(answer):
    events = [("call", "a", 0), ("call", "b", 1), ("result", "a", 5)]
    events += [("call", "b", 6), ("error", "b", 99), ("call", "a", 9)]
    lines = [
        log_line(
            line_no,
            {
                "type": f"tool_{kind}",
                "toolName": tool,
                "timestamp": f"2024-01-01 00:00:{second:02}",
            },
        )
        for line_no, (kind, tool, second) in enumerate(events, 1)
    ]
    lines.append(log_line(7, {"type": "tool_result", "toolName": "a"}, "elsewhere"))
    assert answer(Q.tool_call_durations, log_lines=lines) == [
        ("h", 1, "a", "ok", 3, 5),
        ("h", 2, "b", "unknown", None, None),
        ("h", 4, "b", "error", 5, None),
        ("h", 6, "a", "unknown", None, None),
    ]


def test_auth_success_ends_failure_episode(answer):
    events = ["auth_error", "api_call", "auth_error", "auth_success", "auth_success"]
    lines = [
        log_line(n, {"type": kind, "timestamp": f"2024-01-0{n} 00:00:00"})
        for n, kind in enumerate(events, 1)
    ]
    assert answer(
        Q.auth_failure_episodes,
        log_lines=[*lines, lines[0], log_line(6, {"type": "auth_error"})],
    ) == [
        ("h", 1, at(1), 2, True, at(4)),
        ("h", 6, None, 1, False, None),
    ]
