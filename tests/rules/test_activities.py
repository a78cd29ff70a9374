"""Tests for queries on activity attempts, failures and dependency graphs."""

import json

from runlens.queries import activities as Q
from tests.helpers import artifact, at, attempt, call, run, workflow


def failure(number, name="step", code=None, message=None, **columns):
    return attempt(
        str(number),
        name,
        "Failed",
        error=json.dumps({"errorCode": code, "message": message}),
        **columns,
    )


def make_artifacts_with_policy(**policy):
    return [
        artifact(
            "pipelines",
            "load",
            {"activities": [{"name": "step", "policy": policy}, {"name": "step"}]},
        )
    ]


def test_get_activity_runs_filters_by_run_and_time_range_ignoring_pipeline_name(answer):
    attempts = [
        attempt(str(day), activity_run_start=day and at(day))
        for day in (1, 2, 2, 3, None)
    ]
    request = {
        "runId": "r1",
        "startTime": "2024-01-02T01:00:00+01:00",
        "endTime": "2024-01-03T00:00:00Z",
    }
    overrides = [
        {"pipelineName": "wrong"},
        {"runId": "R1"},
        {"endTime": "2024-01-03T00:00:00"},
        {},
    ]
    calls = [
        call(i, "get_activity_runs", request | override)
        for i, override in enumerate(overrides)
    ]
    actual = answer(
        Q.get_activity_runs,
        "call_id",
        "activity_run_id",
        tool_calls=calls,
        activity_runs=attempts,
    )
    assert actual == [(0, "2"), (3, "2")]


def test_keeps_failed_runs_without_attempts_and_omits_attempts_of_active_runs(answer):
    history = [
        run("r1", "Failed", last_updated=at(30)),
        run("bare", "Failed", last_updated=at(40)),
        run("older", "Failed", last_updated=at(24)),
        run("untimed", "Failed"),
        run("busy", "Queued", last_updated=at(1)),
    ]
    attempts = [
        attempt("1"),
        attempt("1"),
        failure(2, pipeline_name="other"),
        attempt("3", pipeline_run_id="busy"),
    ]
    tables = {"run_history": history, "activity_runs": attempts}
    assert answer(
        Q.monitoring_digest, "section", "run_id", "activity_run_id", **tables
    ) == [
        ("active", "busy", None),
        ("failed", "bare", None),
        ("failed", "r1", "1"),
        ("failed", "r1", "2"),
    ]
    actual = answer(Q.failed_run_activities, "run_id", "activity_status", **tables)
    assert actual == [
        ("bare", None),
        ("older", None),
        ("r1", "Failed"),
        ("r1", "Succeeded"),
    ]


def test_failure_context_returns_nulls_for_unresolved_references(answer):
    services = [
        artifact(
            "linkedServices",
            "lake",
            {"type": "Blob", "connectVia": {"referenceName": "edge"}},
        ),
        artifact("linkedServices", "torn", '{"type": "cut off'),
        artifact("datasets", "Lake"),
    ]
    resources = [
        artifact(kind, "edge", {"state": kind[:3]})
        for kind in ("integrationRuntimes", "sqlPools")
    ]
    attempts = [
        failure(i, code="E", linked_service_name=name)
        for i, name in enumerate(["lake", "torn", "Lake", None])
    ]
    tables = {"artifacts": services, "compute_resources": resources}
    assert answer(
        Q.failure_context,
        activity_runs=[*attempts, attempts[0], attempt("9")],
        **tables,
    ) == [
        ("0", "r1", "step", "E", "lake", True, "Blob", "edge", "int"),
        ("1", "r1", "step", "E", "torn", True, None, None, None),
        ("2", "r1", "step", "E", "Lake", False, None, None, None),
        ("3", "r1", "step", "E", None, False, None, None, None),
    ]


def test_first_failure_causes_exclude_recovered_activities(answer):
    attempts = [
        failure(1, "recovered", "A", activity_run_start=at(1)),
        attempt("2", "recovered"),
        failure(3, "untimed", "B"),
        failure(5, "second", "D", activity_run_start=at(2)),
        failure(4, "first", "C", activity_run_start=at(2)),
    ]
    history = [run("r1", "Failed"), run("r2", "Failed")]
    actual = answer(Q.first_failure_causes, run_history=history, activity_runs=attempts)
    assert actual == [("load", None, None, 1), ("load", "first", "C", 1)]


def test_retry_audit_uses_policy_from_first_activity_definition(answer):
    attempts = [
        failure(1, duration_ms=5),
        failure(2, duration_ms=-1),
        attempt("3", duration_ms=7),
    ]
    attempts += [
        failure(4, "free"),
        failure(5, "free"),
        failure(6, "copied"),
        failure(6, "copied"),
    ]
    assert answer(
        Q.activity_retry_audit,
        activity_runs=attempts,
        artifacts=make_artifacts_with_policy(retry=1),
    ) == [
        ("r1", "load", "free", 2, False, 0, None, False),
        ("r1", "load", "step", 3, True, 5, 1, True),
    ]


def test_timeout_breaches_use_elapsed_time_for_running_attempts(answer):
    attempts = [attempt(str(ms), duration_ms=ms) for ms in (60_000, 60_001)]
    attempts.append(attempt("open", status="InProgress", activity_run_start=at(30, 23)))
    attempts.append(attempt("unlimited", "free", duration_ms=10**9))
    tables = {
        "activity_runs": attempts,
        "artifacts": make_artifacts_with_policy(timeout="00:01:00"),
    }
    actual = answer(
        Q.activity_timeout_breaches, "activity_run_id", "elapsed_ms", **tables
    )
    assert actual == [("60001", 60_001), ("open", 3_600_000)]


def test_frequent_error_messages_use_inclusive_one_percent_threshold(answer):
    messages = ["common"] * 4 + [f"rare {i}" for i in range(396)] + [""] * 9
    attempts = [failure(i, message=message) for i, message in enumerate(messages)]
    assert answer(
        Q.frequent_error_messages, activity_runs=attempts + attempts[4:5] * 9
    ) == [("common", 4)]


def test_messages_that_differ_by_a_number_share_a_template(answer):
    day_by_message = {
        "Disk 17 is full": 1,
        "Disk 4 is full": 30,
        "Access was denied": 29,
    }
    attempts = [
        failure(
            day, message=message, activity_run_start=at(day), activity_run_end=at(day)
        )
        for message, day in day_by_message.items()
    ]
    actual = answer(
        Q.error_message_templates,
        "failed_attempts",
        "first_seen",
        "is_new",
        activity_runs=attempts,
    )
    assert actual == [(1, at(29), True), (2, at(1), False)]


def test_linked_service_failure_rate_ignores_unfinished_attempts(answer):
    common_fields = {"linked_service_name": "lake", "activity_run_start": at(1, 23.9)}
    attempts = [
        failure(i, pipeline_run_id=f"r{i % 2}", **common_fields) for i in (1, 1, 2, 3)
    ]
    attempts += [
        attempt("4", **common_fields),
        attempt("5", status="Skipped", **common_fields),
        failure(6, linked_service_name="lake"),
    ]
    attempts += [failure(7, **common_fields | {"linked_service_name": ""})]
    assert answer(Q.connection_health, activity_runs=attempts) == [
        ("lake", at(1).date(), 5, 1, 3, 75.0, 2, 1)
    ]


def test_weekly_run_count_is_distinct_per_linked_service(answer):
    run_days = [("a", 1), ("a", 1), ("b", 1), ("a", 7), ("c", 8)]
    attempts = [
        attempt(
            str(i),
            pipeline_run_id=run_id,
            linked_service_name="lake",
            activity_run_start=at(day),
        )
        for i, (run_id, day) in enumerate(run_days)
    ]
    actual = answer(
        Q.distinct_runs_per_connection,
        "day",
        "day_runs",
        "week_runs",
        activity_runs=attempts,
    )
    assert actual == [(at(1).date(), 2, 2), (at(7).date(), 1, 2), (at(8).date(), 1, 2)]


def test_duration_percentiles_are_not_interpolated(answer):
    attempts = [attempt(str(ms), duration_ms=ms) for ms in [*range(-1, 101), 1, 1, 1]]
    assert answer(Q.duration_percentiles, activity_runs=attempts) == [
        ("load", "Copy", 100, 50, 95, 99, 100)
    ]


def test_copy_throughput_uses_only_integer_metrics_and_positive_durations(answer):
    copy_results = [
        ('{"rowsRead": 9, "rowsCopied": 8, "dataWritten": "7"}', 500),
        ('{"rowsCopied": 2}', 0),
        ("{", 100),
    ]
    attempts = [
        attempt(output, output=output, duration_ms=ms, activity_run_start=at(1))
        for output, ms in copy_results
    ]
    attempts += [
        attempts[0],
        failure(1, output='{"rowsRead": 1}', activity_run_start=at(1)),
    ]
    assert answer(Q.copy_throughput, activity_runs=attempts) == [
        ("load", at(1).date(), 3, 9, 10, 0, 16.0)
    ]


def test_pool_usage_is_split_into_hourly_buckets_across_days(answer):
    def make_notebook_attempt(notebook, start_hour, end_hour):
        timestamps = {
            "activity_run_start": at(1, start_hour),
            "activity_run_end": at(1, end_hour),
        }
        return attempt(
            notebook,
            activity_type="Notebook",
            input=json.dumps({"notebook": notebook}),
            **timestamps,
        )

    session_props = {"driverCores": 2, "executorCores": 4, "numExecutors": 2}
    notebook = artifact(
        "notebooks",
        "known",
        {"bigDataPool": {"referenceName": "big"}, "sessionProperties": session_props},
    )
    attempts = [
        make_notebook_attempt("known", 0.5, 2),
        make_notebook_attempt("unknown", 0, 49),
    ]
    assert answer(
        Q.pool_usage_by_hour, activity_runs=attempts, artifacts=[notebook]
    ) == [
        *((None, at(1, hour), 1, 3600.0, 0.0) for hour in range(49)),
        ("big", at(1), 1, 1800.0, 18_000.0),
        ("big", at(1, 1), 1, 3600.0, 36_000.0),
    ]


def test_payload_profile_groups_fields_by_type(answer):
    attempts = [
        attempt(str(day), output='{"n": "x", "n": 1}', activity_run_start=at(day))
        for day in (1, 2, 2)
    ]
    attempts.append(
        attempt("3", output='{"n": "1"}', raw='{"n": null}', input="[1]", error="{")
    )
    assert answer(Q.payload_field_profile, activity_runs=attempts) == [
        ("Copy", "output", "n", "number", 2, at(1), at(2)),
        ("Copy", "output", "n", "string", 1, None, None),
        ("Copy", "raw", "n", "null", 1, None, None),
    ]


def test_masks_payloads_only_if_secure_flag_is_true_or_activity_is_unknown(answer):
    payloads = {"input": "in", "output": " out "}
    attempts = [
        attempt("1", **payloads),
        attempt("2"),
        attempt("3", "unknown", **payloads),
    ]
    tables = {
        "activity_runs": attempts,
        "artifacts": make_artifacts_with_policy(secureInput=True, secureOutput="true"),
    }
    actual = answer(
        Q.export_masked_activities, "activity_run_id", "input", "output", **tables
    )
    assert actual == [
        ("1", "[hidden]", " out "),
        ("2", None, None),
        ("3", "[hidden]", "[hidden]"),
    ]


def test_nested_run_roots_use_smallest_parent_id_and_are_null_for_cycles(answer):
    attempts = [
        attempt(
            parent_id + child_id,
            pipeline_run_id=parent_id,
            output=json.dumps({"pipelineRunId": child_id}),
        )
        | {"activity_type": "ExecutePipeline"}
        for parent_id, child_id in ("ab", "bc", "zc", "xx", "xy")
    ]
    assert answer(Q.nested_run_roots, activity_runs=attempts) == [
        ("b", "a", "a", 1),
        ("c", "b", "a", 2),
        ("x", "x", None, None),
        ("y", "x", None, None),
    ]


def test_activity_levels_ignore_unknown_dependencies_and_are_null_downstream_of_cycles(
    answer,
):
    pipelines = [workflow(a="??", b="a", c="ab", d="d", e="ad")]
    actual = answer(
        Q.activity_levels,
        "activity_name",
        "level",
        "unknown_dependencies",
        artifacts=pipelines,
    )
    assert actual == [
        ("a", 0, 1),
        ("b", 1, 0),
        ("c", 2, 0),
        ("d", None, 0),
        ("e", None, 0),
    ]


def test_critical_path_includes_retries_and_excludes_cyclic_pipelines(answer):
    durations = [("a", 1), ("b", 4), ("b", 3), ("c", 5), ("d", -9), ("stray", 99)]
    attempts = [
        attempt(str(i), name, duration_ms=ms) for i, (name, ms) in enumerate(durations)
    ]
    attempts += [attempts[0], attempt("9", "a", pipeline_name="loop")]
    pipelines = [workflow(a="", b="a", c="a", d="bc"), workflow("loop", a="a")]
    assert answer(Q.run_critical_path, activity_runs=attempts, artifacts=pipelines) == [
        ("r1", "load", 13, 8)
    ]


def test_skip_causes_are_traced_only_through_skipped_activities(answer):
    attempts = [failure(1, "a"), failure(2, "b"), failure(3, "e"), attempt("4", "e")]
    attempts += [attempt(name, name, "Skipped") for name in "cdf"]
    tables = {
        "activity_runs": attempts,
        "artifacts": [workflow(a="", b="", c="ba", d="c", e="a", f="e")],
    }
    actual = answer(
        Q.skipped_activity_causes, "activity_name", "cause_activity", "hops", **tables
    )
    assert actual == [("c", "a", 1), ("d", "a", 2), ("f", None, None)]


def test_restart_plan_reruns_failed_and_downstream_activities(answer):
    history = [
        run("r1", "Failed"),
        run("r2", "Failed", "other", is_latest=True),
        run("r3", "Failed", is_latest=False),
    ]
    reused = attempt("2", "a", duration_ms=5)
    attempts = [
        failure(1, "a", duration_ms=9),
        reused,
        reused,
        failure(3, "b"),
        attempt("4", "c", duration_ms=7),
    ]
    attempts += [attempt("5", "e", "Cancelled"), failure(6, "?")]
    pipelines = [
        workflow(a="", b="ad", c="b", d="c", e="a?"),
        workflow(ignored="") | {"id": "~larger"},
    ]
    assert answer(
        Q.restart_from_failure_plan,
        run_history=history,
        activity_runs=attempts,
        artifacts=pipelines,
    ) == [
        ("r1", "load", "a", "reuse", 5),
        ("r1", "load", "b", "restart", 0),
        ("r1", "load", "c", "downstream", 0),
        ("r1", "load", "d", "downstream", 0),
        ("r1", "load", "e", "no_result", 0),
        ("r2", "other", None, "no_definition", 0),
    ]


def test_restart_plan_marks_all_activities_no_result_without_finished_attempts(answer):
    tables = {
        "run_history": [run("r1", "Failed")],
        "artifacts": [workflow(a="", b="a")],
    }
    assert answer(Q.restart_from_failure_plan, "activity_name", "action", **tables) == [
        ("a", "no_result"),
        ("b", "no_result"),
    ]
