"""Tests for filtering, sorting and analyzing pipeline runs."""

import json
from datetime import timedelta

from runlens.queries import runs as Q
from tests.helpers import artifact, at, attempt, call, change, run

ONE_MICROSECOND = timedelta(microseconds=1)


def test_filter_operators_match_exactly_and_negations_keep_nulls(answer):
    history = [
        run("a", "Failed", "pl_core_ingest", message="Stopped on request"),
        run("b", "Cancelled", "pl_core_ingest ", message="stopped on request"),
        run("c", "failed", "PL_CORE_INGEST"),
        run("d", "Succeeded"),
    ]
    assert answer(Q.runs_equals, "run_id", run_history=history) == [("a",)]
    assert answer(Q.runs_not_equals, "run_id", run_history=history) == [
        ("b",),
        ("c",),
        ("d",),
    ]
    assert answer(Q.runs_in, "run_id", run_history=history) == [("a",), ("b",)]
    assert answer(Q.runs_not_in, "run_id", run_history=history) == [("c",)]


def test_time_range_includes_start_and_excludes_end_and_nulls(answer):
    timestamps = {
        "early": at(8) - ONE_MICROSECOND,
        "first": at(8),
        "last": at(15) - ONE_MICROSECOND,
        "late": at(15),
        "unknown": None,
    }
    history = [
        run(run_id, last_updated=timestamp) for run_id, timestamp in timestamps.items()
    ]
    assert answer(Q.runs_updated_between, "run_id", run_history=history) == [
        ("first",),
        ("last",),
    ]


def test_query_runs_combines_filters_and_sorts_nulls_last(answer):
    def make_run(run_id, status="Failed", **columns):
        return run(
            run_id, status, **{"is_latest": True, "last_updated": at(8)} | columns
        )

    history = [
        make_run("untimed"),
        make_run("b", duration_ms=5),
        make_run("a", duration_ms=5),
        make_run("slow", duration_ms=9),
        make_run("cancelled", "Cancelled"),
        make_run("no flag", is_latest=None),
        make_run("queued", "Queued"),
        make_run("core", pipeline_name="pl_core_notify"),
        make_run("stopped", message="Stopped on request"),
        make_run("late", last_updated=at(29)),
    ]
    assert answer(Q.query_runs, "row_no", "run_id", run_history=history) == list(
        enumerate(["cancelled", "slow", "a", "b", "untimed"], 1)
    )


def test_saved_queries_are_sorted_independently_or_rejected_if_invalid(answer):
    history = [
        run("a", message="ab", duration_ms=-1, last_updated=at(30)),
        run("b", message="a", duration_ms=3, last_updated=at(30) - ONE_MICROSECOND),
        run("c", message="😀"),
        run("d", duration_ms=0),
    ]
    requests = [
        {"orderBy": [{"orderBy": "message", "order": "DESC"}]},
        {"orderBy": [{"orderBy": "durationInMs", "order": "ASC"}], "ignored": 1},
        {"lastUpdatedAfter": "2024-01-30"},
        {"lastUpdatedBefore": "2024-01-30T00:00:00"},
        {
            "filters": [
                {"operand": "message", "operator": "NotIn", "values": ["a", "ab"]}
            ]
        },
        {"filters": [{"operand": "runId", "operator": "In", "values": []}]},
        {"lastUpdatedAfter": "2024-01-30x00:00:00Z"},
        {
            "filters": [
                {"operand": "isLatest", "operator": "Equals", "values": ["true"]}
            ]
        },
    ]
    query_rows = list(enumerate(map(json.dumps, requests)))
    columns = ("query_id", "row_no", "run_id", "rejected")
    actual = answer(
        Q.answer_run_queries, *columns, run_queries=query_rows, run_history=history
    )
    expected_ids = ["cabd", "adbc", "a", "b", "cd", ""]
    expected = [
        (query_id, *row, False)
        for query_id, ids in enumerate(expected_ids)
        for row in enumerate(ids, 1)
    ]
    assert actual == [*expected, (6, None, None, True), (7, None, None, True)]


def test_get_runs_matches_exact_run_id_once_per_call(answer):
    arguments = [
        {"runId": "a"},
        {"runId": "a"},
        {"runId": "a "},
        {"runId": 7},
        '{"runId": "a"',
        None,
    ]
    calls = [
        call(call_id, "get_pipeline_run", call_args)
        for call_id, call_args in enumerate(arguments)
    ]
    calls.append(call(9, "cancel_pipeline_run", {"runId": "a"}))
    actual = answer(
        Q.get_runs,
        "call_id",
        "run_id",
        tool_calls=calls,
        run_history=[run("a"), run("7")],
    )
    assert actual == [(0, "a"), (1, "a")]


def test_active_runs_are_filtered_by_status_only(answer):
    history = [
        run(status, status, run_end=at(1))
        for status in ("Queued", "InProgress", "Cancelling", "Inprogress")
    ]
    assert answer(Q.active_runs, "run_id", run_history=history) == [
        ("Cancelling",),
        ("InProgress",),
        ("Queued",),
    ]


def test_recent_failures_filter_on_last_updated_without_upper_bound(answer):
    history = [
        run("b", "Failed", last_updated=at(30), run_start=at(1)),
        run("a", "Failed", last_updated=at(30)),
        run("future", "Failed", last_updated=at(33)),
        run(
            "old", "Failed", last_updated=at(30) - ONE_MICROSECOND, run_start=at(30, 5)
        ),
        run("untimed", "Failed"),
        run("fine", last_updated=at(30, 5)),
    ]
    assert answer(Q.recent_failed_runs, "row_no", "run_id", run_history=history) == [
        (1, "future"),
        (2, "a"),
        (3, "b"),
    ]


def test_latest_runs_are_limited_to_ten_even_with_ties(answer):
    tied_runs = [
        run(run_id, pipeline_name="pl_core_ingest", run_start=at(1))
        for run_id in "kjihgfedcba"
    ]
    other_runs = [
        run("x", pipeline_name=""),
        run("y", pipeline_name="", run_start=at(1)),
    ]
    history = [
        *tied_runs,
        *other_runs,
        run("z", "Queued", "pl_core_ingest", run_start=at(2)),
    ]
    expected_core = [("pl_core_ingest", *row) for row in enumerate("zabcdefghi", 1)]
    columns = ("pipeline_name", "row_no", "run_id")
    assert answer(Q.latest_runs, *columns, run_history=history) == expected_core
    assert answer(Q.latest_runs_per_workflow, *columns, run_history=history) == [
        ("", 1, "y"),
        ("", 2, "x"),
        *expected_core,
    ]


def test_order_runs_sorts_by_code_point_with_nulls_last(answer):
    sort_keys = [
        ("a", None),
        ("a", at(1)),
        ("a", at(2)),
        ("a", at(2)),
        ("Z", at(1)),
        ("", None),
    ]
    history = [
        run(str(n), pipeline_name=name, run_start=start)
        for n, (name, start) in enumerate(sort_keys)
    ]
    assert answer(Q.order_runs, "row_no", "run_id", run_history=history) == list(
        enumerate("542310", 1)
    )


def test_pagination_splits_ties_and_sorts_null_timestamps_last(answer):
    history = [run("000"), *(run(f"{n:03}", last_updated=at(1)) for n in range(1, 102))]
    assert answer(Q.page_runs, run_history=history) == [
        (1, 100, "001", at(1), "100", True),
        (2, 2, "101", None, "000", False),
    ]


def test_latest_snapshot_is_selected_by_last_updated_then_status_then_poll_id(answer):
    snapshots = [
        run("a", "Queued", last_updated=at(2), poll_id=1),
        run("a", "Succeeded", last_updated=at(1), poll_id=2),
        run("a", "Succeeded", poll_id=3),
        run("b", "Failed", last_updated=at(1), poll_id=4),
        run("b", "Failed", last_updated=at(1), poll_id=5),
        run("b", "Cancelled", last_updated=at(1), poll_id=6),
        run("b", "Unheard of", last_updated=at(1), poll_id=7),
    ]
    assert answer(
        Q.current_run_state, "run_id", "poll_id", run_snapshots=snapshots
    ) == [("a", 1), ("b", 5)]


def test_status_periods_deduplicate_snapshots_and_flag_changes_after_terminal_status(
    answer,
):
    states = [
        ("Queued", 1),
        ("Queued", 2),
        ("Failed", 3),
        ("InProgress", 3),
        ("InProgress", 4),
    ]
    snapshots = [
        run("a", status, last_updated=at(day), poll_id=n)
        for n, (status, day) in enumerate(states)
    ]
    assert answer(
        Q.run_status_periods,
        run_snapshots=[*snapshots, snapshots[0], run("a", poll_id=9)],
    ) == [
        ("a", 1, "Queued", at(1), at(3), 2, False),
        ("a", 2, "InProgress", at(3), at(3), 1, False),
        ("a", 3, "Failed", at(3), at(4), 1, False),
        ("a", 4, "InProgress", at(4), None, 1, True),
    ]


def test_only_success_ends_failure_streak(answer):
    states = [
        ("Failed", 1),
        ("Cancelled", 2),
        ("Failed", 3),
        ("Succeeded", 3),
        ("Failed", 3),
    ]
    history = [
        run(str(n), status, run_start=at(day)) for n, (status, day) in enumerate(states)
    ]
    assert answer(
        Q.failure_streaks, run_history=[*history, run("unstarted", "Failed")]
    ) == [
        ("load", "0", at(1), at(3), 2, at(3)),
        ("load", "4", at(3), at(3), 1, None),
    ]


def test_rerun_groups_require_at_least_two_runs_and_sum_positive_durations(answer):
    history = [
        run("a", "Failed", run_group_id="g", run_start=at(1), duration_ms=5),
        run(
            "b",
            "Succeeded",
            "renamed",
            run_group_id="g",
            duration_ms=-9,
            is_latest=True,
        ),
        *(run(run_id, "Failed", run_group_id="h", is_latest=True) for run_id in "cd"),
        *(run(run_id, run_group_id="") for run_id in "ef"),
        run("alone", run_group_id="i"),
    ]
    assert answer(Q.rerun_outcomes, run_history=history) == [
        ("g", "load", 2, "Failed", "b", "Succeeded", 5, True),
        ("h", "load", 2, "Failed", "d", "Failed", 0, False),
    ]


def test_elapsed_time_breach_requires_strictly_exceeding_limit(answer):
    limits = {"load": "1.00:00:00", "sloppy": "0:00:01"}
    pipelines = [
        artifact("pipelines", k, {"policy": {"elapsedTimeMetric": {"duration": v}}})
        for k, v in limits.items()
    ]
    history = [
        run("exact", duration_ms=86_400_000),
        run("over", duration_ms=86_400_001),
        run("running", "Cancelling", run_start=at(29), duration_ms=1),
        run("waiting", "Queued", run_start=at(1)),
        run("unlimited", pipeline_name="sloppy", duration_ms=10**9),
    ]
    assert answer(
        Q.elapsed_time_breaches, run_history=history, artifacts=pipelines
    ) == [
        ("over", "load", "Succeeded", 86_400_001, 86_400_000),
        ("running", "load", "Cancelling", 172_800_000, 86_400_000),
    ]


def test_peak_concurrency_uses_half_open_intervals_and_extends_ongoing_runs_to_now(
    answer,
):
    history = [
        run("a", run_start=at(1), run_end=at(2)),
        run("b", run_start=at(2), run_end=at(4)),
        run("c", "InProgress", run_start=at(3)),
        run("d", run_start=at(5), run_end=at(6)),
        run("endless", "Failed", run_start=at(1)),
        run("e", pipeline_name="free", run_start=at(1), run_end=at(2)),
        run("instant", pipeline_name="never", run_start=at(1), run_end=at(1)),
    ]
    pipelines = [
        artifact("pipelines", "load", {"concurrency": 1}),
        artifact("pipelines", "free", {"concurrency": "0"}),
    ]
    assert answer(Q.peak_concurrency, run_history=history, artifacts=pipelines) == [
        ("free", 1, at(1), None, False),
        ("load", 2, at(3), 1, True),
    ]


def test_duration_outliers_use_lower_medians_and_require_at_least_ten_runs(answer):
    history = [
        run(str(ms), duration_ms=ms) for ms in (0, 1, 2, 3, 4, 5, 6, 7, 8, 15, 16)
    ]
    history += [
        run(f"rare {n}", pipeline_name="rare", duration_ms=1 + 999 * (n == 0))
        for n in range(9)
    ]
    assert answer(Q.duration_outliers, run_history=history) == [
        ("16", "load", 16, 5, 2)
    ]


def test_first_run_after_change_includes_runs_starting_at_change_time(answer):
    upserts = [change(n, "pipelines", "load", changed_at=at(n)) for n in (1, 2, 3)]
    changes = [
        *upserts,
        upserts[0],
        change(4, "pipelines", "load", None),
        change(5, "notebooks", "load"),
    ]
    history = [
        run("b", run_start=at(2)),
        run("a", "Failed", run_start=at(2)),
        run("unstarted"),
    ]
    assert answer(
        Q.first_run_after_change, artifact_changes=changes, run_history=history
    ) == [
        (1, "load", at(1), "a", at(2), "Failed"),
        (2, "load", at(2), "a", at(2), "Failed"),
        (3, "load", at(3), None, None, None),
    ]


def test_integrity_audit_reports_each_violation_once(answer):
    timestamps = {"run_start": at(1), "run_end": at(1, 1), "last_updated": at(2)}
    history = [
        run("r1", duration_ms=3_601_000, **timestamps),
        run("r2", duration_ms=3_601_001, **timestamps),
        run("r3", "Queued", run_start=at(2), run_end=at(1)),
        run("r4", "Cancelled"),
    ]
    open_attempts = [
        attempt(n, status="InProgress", pipeline_run_id="r2", pipeline_name="Load")
        for n in "23"
    ]
    attempts = [attempt("1"), *open_attempts, attempt("4", pipeline_run_id="r9")]
    assert answer(
        Q.run_integrity_audit, run_history=history, activity_runs=attempts
    ) == [
        ("r2", "duration_mismatch"),
        ("r2", "name_mismatch"),
        ("r2", "open_activity"),
        ("r3", "ends_before_start"),
        ("r4", "missing_time"),
        ("r4", "no_activities"),
        ("r9", "unknown_run"),
    ]


def test_run_parameters_are_validated_without_type_coercion(answer):
    optional = {"defaultValue": 0}
    declared_params = {
        "n": {"type": "Int"},
        "x": {"type": "Float", **optional},
        "o": {"type": "Object", **optional},
    }
    params_by_run = {
        "fine": f'{{"n": {"9" * 40}, "x": 1e400}}',
        "fraction": '{"n": 1000000000000000000.0}',
        "exponent": '{"n": 1e3, "o": 5.0}',
        "quoted": '{"n": 1, "x": "1"}',
        "blank": '{"n": "", "N": null}',
        "broken": "{",
    }
    history = [
        run(run_id, parameters=text) for run_id, text in params_by_run.items()
    ] + [run("skipped", pipeline_name="other")]
    pipelines = [artifact("pipelines", "load", {"parameters": declared_params})]
    assert answer(Q.check_run_parameters, run_history=history, artifacts=pipelines) == [
        ("blank", "N", "undeclared"),
        ("blank", "n", "missing"),
        ("broken", "n", "missing"),
        ("exponent", "n", "wrong_type"),
        ("exponent", "o", "wrong_type"),
        ("fraction", "n", "wrong_type"),
        ("quoted", "x", "wrong_type"),
    ]


def test_run_details_report_first_matching_origin_and_latest_attempt(answer):
    history = [
        run(run_id, run_group_id="g", run_start=at(day))
        for day, run_id in enumerate(["r1", "r2", "r3", "r4"], 1)
    ]
    history += [
        run("r5", run_group_id="g"),
        *(run(f"r{n}", run_group_id="", run_start=at(n)) for n in (6, 7)),
    ]
    trigger_runs = [
        {
            "trigger_run_id": n,
            "trigger_name": f"t{n}",
            "triggered_pipelines": [("a", None), ("b", "r2")],
        }
        for n in ("9", "10")
    ]
    calls = [
        ("r7", '{"pipelineRunId": "r2"}'),
        ("r7", '{"pipelineRunId": "r3"}'),
        ("r6", '{"pipelineRunId": "r3"}'),
    ]
    attempts = [
        attempt(
            f"c{n}",
            "call",
            activity_type="ExecutePipeline",
            pipeline_run_id=parent_run_id,
            output=output,
        )
        for n, (parent_run_id, output) in enumerate(
            [*calls, ("gone", '{"pipelineRunId": "r4"} x')]
        )
    ]
    attempts += [
        attempt("1", "undated"),
        attempt("3", "tied", activity_run_start=at(2)),
    ]
    attempts += [
        attempt(
            "2",
            "last",
            "Failed",
            activity_run_start=at(2),
            output='{"pipelineRunId": "r5"}',
        )
    ] * 2
    columns = (
        "run_id",
        "origin",
        "trigger_name",
        "parent_run_id",
        "attempts",
        "failed_attempts",
        "last_activity_name",
    )
    tables = {
        "run_history": history,
        "activity_runs": attempts,
        "trigger_runs": trigger_runs,
    }
    assert answer(Q.publish_run_details, *columns, **tables) == [
        ("r1", "unknown", None, None, 3, 1, "last"),
        ("r2", "trigger", "t10", "r7", 0, 0, None),
        ("r3", "parent", None, "r6", 0, 0, None),
        ("r4", "rerun", None, None, 0, 0, None),
        ("r5", "unknown", None, None, 0, 0, None),
        ("r6", "unknown", None, None, 1, 0, "call"),
        ("r7", "unknown", None, None, 2, 0, "call"),
    ]
